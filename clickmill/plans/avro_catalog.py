"""A catalog table over a growing Avro archive, partitioned by date and hour.

The archive layout is <producer>/event_date=/hour=/<name>.avro. Each directory is registered as a
partition, with producer as a third key, so partition pruning avoids listing or opening unrelated
directories. A refresh scans only files not yet in the manifest and updates only their partitions.

The table reads files in place, up to the point of corruption. If Spark would misread a file or skip
it as hidden, the partition points to a repaired copy of its directory instead. The archive itself
is never modified. Table readers cannot distinguish storage errors from corruption; jobs that need
to should read through `sources.avro_files`.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.publishing import PendingCommit, Storage
from clickmill.schema import (
    AVRO_FORMAT,
    EVENT_SCHEMA,
    HOURLY_PARTITION_SCHEMA,
    HOURLY_PARTITIONS,
    avro_schema,
)
from clickmill.sources.avro_files import read_valid_blocks
from clickmill.sources.folders import (
    PARTITION_BATCH_SIZE,
    create_database,
    sql_string_literal,
    qualified_table_name,
)
from clickmill.sources.inbox import Inbox
from clickmill.sources.listing import Files, copy_files, is_hidden
from clickmill.streaming.runtime import StepJournal

# Columns an Avro file manifest stores in addition to `outcome` (the file's status).
FILE_DETAILS_SCHEMA = "n_records bigint, n_bytes bigint, is_misread boolean"

_PARTITION_PATH_PATTERN = r"^([^/]+)/event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])/[^/]*\.avro\z"
_LAST_STEP_PROPERTY = "clickmill.last_step"


def to_manifest_rows(file_statuses: DataFrame) -> DataFrame:
    """Convert per-file validation results to manifest rows."""
    return file_statuses.drop("writer_fields").withColumnRenamed("status", "outcome")


def _partition_keys() -> dict[str, Column]:
    """Extract producer, event_date and hour from the path. The date is null outside a partition."""
    producer, day, hour = (
        F.regexp_extract("file_path", _PARTITION_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    return {"producer": producer, "event_date": day.try_cast("date"), "hour": hour}


def update_table(
    manifest: DataFrame,
    last_step: int,
    root: str,
    database: str,
    table: str,
    repaired_dir: str,
) -> None:
    """Apply any new `manifest` steps to the table.

    The last applied step is stored as a table property, so an interrupted update is retried and
    all partitions are re-registered if the table is missing from the catalog.
    """
    spark = manifest.sparkSession
    table_name = qualified_table_name(database, table)
    root, repaired_dir = Storage(spark, root).uri(root), Storage(
        spark, repaired_dir
    ).uri(repaired_dir)
    Storage(spark, repaired_dir).make_folder(repaired_dir)
    create_database(spark, database)
    # Keep the table location outside the archive so writes to it cannot add files to the archive.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({EVENT_SCHEMA}, {HOURLY_PARTITION_SCHEMA}, producer string) "
        f"USING {AVRO_FORMAT} OPTIONS (avroSchema {sql_string_literal(avro_schema())}, "
        "ignoreCorruptFiles 'true', ignoreExtension 'false') "
        f"PARTITIONED BY (event_date, hour, producer) LOCATION {sql_string_literal(repaired_dir)}"
    )
    applied_step = int(
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
            _LAST_STEP_PROPERTY, -1
        )
    )
    if applied_step < last_step:
        files = manifest.withColumns(_partition_keys()).dropna(subset="event_date")
        files = files.withColumn(
            "folder", F.regexp_extract("file_path", "(?s)^(.*)/", 1)
        )
        needs_repair = F.coalesce("is_misread", F.lit(False)) | is_hidden("file_path")
        partitions = (
            files.groupBy("folder", *HOURLY_PARTITIONS, "producer")
            .agg(F.min("step"), F.max("step"), F.bool_or(needs_repair))
            .toDF(
                "folder", *HOURLY_PARTITIONS, "producer", "first", "last", "is_mended"
            )
            .where(
                (F.col("last") > applied_step)
                & (F.col("is_mended") | (F.col("first") > applied_step))
            )
            .withColumns(
                {"day": F.col("event_date").cast("string"), "copy": F.sha1("folder")}
            )
            .coalesce(1)
            .checkpoint()
        )
        for batch in itertools.batched(
            partitions.toLocalIterator(), PARTITION_BATCH_SIZE
        ):
            to_repair = [row for row in batch if row.is_mended]
            if to_repair:
                files_to_copy = files.where(
                    F.col("folder").isin([row.folder for row in to_repair])
                )
                _copy_valid_blocks(files_to_copy, root, repaired_dir)
            partition_clauses = (
                f"{_partition_spec(row)} LOCATION {sql_string_literal(f'{root}/{row.folder}')}"
                for row in batch
            )
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
            for row in to_repair:
                Storage(spark, repaired_dir).make_folder(
                    location := f"{repaired_dir}/{row.copy}"
                )
                spark.sql(
                    f"ALTER TABLE {table_name} {_partition_spec(row)} SET LOCATION {sql_string_literal(location)}"
                )
        spark.sql(
            f"ALTER TABLE {table_name} SET TBLPROPERTIES ('{_LAST_STEP_PROPERTY}' = '{last_step}')"
        )
    spark.catalog.refreshTable(table_name)


def _partition_spec(row) -> str:
    keys = f"event_date = '{row.day}', hour = '{row.hour}', producer = {sql_string_literal(row.producer)}"
    return f"PARTITION ({keys})"


def _copy_valid_blocks(files: DataFrame, root: str, repaired_dir: str) -> None:
    target_path = F.format_string("%s/%s.avro", F.sha1("folder"), F.sha1("file_path"))
    readable_files = files.where(F.col("n_records") > 0).withColumn(
        "size", F.col("n_bytes")
    )
    copy_files(readable_files.withColumn("copy", target_path), root, repaired_dir)


class AvroCatalog:
    """Maintains `database`.`table` over the archive at `root`, with its manifest under `state`."""

    def __init__(
        self, spark: SparkSession, root: str, database: str, table: str, state: str
    ):
        self.spark = spark
        self._table = root, database, table, f"{state}/mended"
        self._inbox = Inbox(spark, root, details=f"{FILE_DETAILS_SCHEMA}, refresh int")
        self._journal = StepJournal(spark, state, manifest=f"{state}/manifest")

    def refresh(self) -> dict[str, int]:
        """Validate new files, register new partitions and return a summary of this refresh.

        Refreshes are numbered from 1. A failed refresh is retried with the same number.
        """
        journal = self._journal
        refresh_id = journal.lasting.get("refresh", 0) + 1

        def validate_files(files: Files, commit: PendingCommit) -> DataFrame:
            commit.notes["stamps"] = {"refresh": refresh_id}
            return to_manifest_rows(read_valid_blocks(files).verdicts)

        self._inbox.take(journal, validate_files)
        update_table(
            self._inbox.manifest(journal), journal.lasting.get("step", -1), *self._table
        )
        with journal.commit(f"refresh-{refresh_id}") as commit:
            commit.lasting["refresh"] = refresh_id
        return {
            "refresh": refresh_id,
            "new_partitions": self.partitions()
            .where(F.col("added_in") == refresh_id)
            .count(),
            "problem_files": self.problems()
            .where(F.col("refresh") == refresh_id)
            .count(),
        }

    def _files(self) -> DataFrame:
        return self._inbox.manifest(self._journal).withColumns(_partition_keys())

    def partitions(self) -> DataFrame:
        """Return each event_date and hour with the refresh that first added it (`added_in`)."""
        files = self._files().dropna(subset="event_date")
        return files.groupBy(*HOURLY_PARTITIONS).agg(F.min("refresh").alias("added_in"))

    def problems(self) -> DataFrame:
        """Return files outside any partition or not fully read, with the reason in `problem`."""
        problem = F.when(F.isnull("event_date"), "outside").otherwise(F.col("outcome"))
        files = self._files().select(
            "file_path", problem.alias("problem"), "n_records", "refresh"
        )
        return files.where(F.col("problem") != "intact")
