"""End-to-end pipelines that build the processed table via landing files or a topic."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickmill.plans.archive import archive_conforming
from clickmill.plans.avro_archive import transform_avro_files
from clickmill.plans.landing import publish_avro
from clickmill.publishing import require_equal_counts
from clickmill.schema import (
    ARCHIVED_EVENT_SCHEMA,
    AVRO_TOPIC,
    PROCESSED_SCHEMA,
    PROCESSED_FIELDS,
    RUN_TIME,
)
from clickmill.session import new_scratch_path
from clickmill.sources.folders import (
    read_file_lines,
    with_line_numbers,
    register_archive,
    stream_options,
    qualified_table_name,
    read_outbox_stream,
)
from clickmill.sources.inbox import watch_landing
from clickmill.streaming.batchers import AvroArchiver
from clickmill.streaming.ingest import transform_incrementally
from clickmill.streaming.runtime import open_source_journal


@dataclass(frozen=True)
class LakePaths:
    """Directories for each pipeline stage under a common root."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def landing_to_processed(
    spark: SparkSession,
    landing: str,
    lake: LakePaths,
    database: str,
    table: str = "raw_events",
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Archive new conforming landing lines, register the archive and transform it incrementally.

    Both stages checkpoint their progress, so a stopped or failed run resumes where it left off.
    All files are ingested regardless of name. The returned counts are cumulative across runs and
    must match between the stages.
    """
    inbox = watch_landing(spark, landing, every_file=True)
    outputs = {"archive": lake.archive, "quarantine": lake.quarantine}
    journal = open_source_journal(inbox, f"{lake.state}/archive", **outputs)
    inbox.take(
        journal,
        lambda files, commit: archive_conforming(
            commit, with_line_numbers(read_file_lines(files))
        ),
    )
    register_archive(spark, database, table, lake.archive)
    archive_stream = spark.readStream.options(**stream_options()).table(
        qualified_table_name(database, table)
    )
    counts = transform_incrementally(
        archive_stream, lake.processed, lake.state, "transform", run_time
    )
    require_equal_counts(
        archived=journal.totals["archived"], processed=counts["processed"]
    )
    return {**journal.totals, **counts}


def run_process_through_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Avro pipeline (topic, hourly files, transform) and return the processed table."""
    scratch_dir = new_scratch_path(spark, "through-topic")
    outbox_dir = f"{scratch_dir}/outbox"
    archive_dir = f"{scratch_dir}/archive"
    output_dir = f"{scratch_dir}/processed"
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    publish_avro(events, AVRO_TOPIC, outbox_dir, f"{scratch_dir}/rejected")
    messages = read_outbox_stream(spark, outbox_dir, AVRO_TOPIC)
    quarantine_dir = f"{scratch_dir}/quarantine"
    state_dir = f"{scratch_dir}/state"
    AvroArchiver(
        messages, archive_dir, quarantine_dir, state_dir, whole_keys=True
    ).start().awaitTermination()
    transform_avro_files(
        spark, archive_dir, output_dir, f"{scratch_dir}/report", RUN_TIME
    )
    return (
        spark.read.schema(PROCESSED_SCHEMA)
        .parquet(output_dir)
        .select(*PROCESSED_FIELDS)
    )
