"""Directory-based sources: landing files, hourly archives, Avro files, catalog tables and topics.

Line readers include every file, even those with hidden names. For incremental ingestion,
see `sources.inbox`.
"""

import itertools
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.file_tasks import split_into_lines
from clickmill.functions.columns import to_millis, extract_producer
from clickmill.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    number_positioned_rows,
)
from clickmill.operators.parsing import (
    fail_on_malformed,
    extract_origin,
    parse_events,
    strip_origin,
)
from clickmill.publishing import Storage
from clickmill.schema import (
    AVRO_FORMAT,
    BATCHED_LINE_ORIGIN_SCHEMA,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    HOURLY_PARTITION_SCHEMA,
    HOURLY_PARTITIONS,
    LINE_ORIGIN_SCHEMA,
    OUTGOING_MESSAGE_SCHEMA,
    avro_schema,
)
from clickmill.session import ensure_checkpoint_dir, new_scratch_path
from clickmill.sources.listing import Files, relative_path

# By default a file stream ignores files that are a week older than the newest one it has seen.
# Those files must not be skipped when a table is restored or backfilled.
UNLIMITED_AGE = timedelta(days=36_500)

# Maximum number of partitions added to the catalog per statement.
PARTITION_BATCH_SIZE = 1000

_SMALL_FILE_BYTES = 1 << 22

# Target bytes of small files per task, including a fixed open cost for each file.
_TASK_BYTES = 1 << 26
_OPEN_COST_BYTES = 1 << 12


def stream_options(max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Return file stream options that include every new file, regardless of its age."""
    rate_limit = (
        {"maxFilesPerTrigger": str(max_files_per_trigger)}
        if max_files_per_trigger
        else {}
    )
    return {"maxFileAge": f"{to_millis(UNLIMITED_AGE)}ms", **rate_limit}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that appear under `path`, recursively."""
    Storage(spark, path).make_folder(path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**stream_options(max_files_per_trigger)).parquet(path)


def read_file_lines(files: Files) -> DataFrame:
    """Read lines with file_path, producer and arrived_at, as input for `with_line_numbers`.

    arrived_at is the file's modification time.
    """
    text = files.scan(
        files.listed.sparkSession.read.format("text").schema("value string")
    )
    return text.select(
        "file_path",
        SLICE_COLUMN,
        F.col("modified_at").alias("arrived_at"),
        F.col("value").alias("line"),
        extract_producer("file_path").alias("producer"),
    )


def read_small_file_lines(listing: DataFrame, root: str) -> DataFrame:
    """Read files that each fit in one row. Equivalent to `with_line_numbers(read_file_lines(...))`.

    Spark's reader would look up every file on the driver, and plan a task for every few files.
    Here each task reads all files in its partition of the listing, without a shuffle.
    """
    return (
        split_into_lines(listing, root)
        .select(
            "file_path", "modified_at", F.posexplode("lines").alias("place", "line")
        )
        .select(
            "file_path",
            F.col("modified_at").alias("arrived_at"),
            F.col("line").cast("string"),
            extract_producer("file_path").alias("producer"),
            (F.col("place") + 1).alias("line_no"),
        )
    )


def read_folder_lines(
    files: Files, selected_paths: DataFrame | None = None, with_line_no: bool = False
) -> DataFrame:
    """Read the lines of a directory that may hold millions of small files alongside other files.

    `selected_paths` restricts the read by file_path. `with_line_no` also checkpoints the lines.
    Small files are numbered as they are read, so only the others need `with_line_numbers`.
    """

    def filter_selected(df: DataFrame) -> DataFrame:
        return (
            df
            if selected_paths is None
            else df.join(selected_paths, "file_path", "semi")
        )

    def read_in_splits(subset: Files) -> DataFrame:
        lines = filter_selected(read_file_lines(subset))
        return with_line_numbers(lines) if with_line_no else lines.drop(SLICE_COLUMN)

    # A small file with any other extension might be compressed.
    is_small = (F.col("size") <= _SMALL_FILE_BYTES) & F.col("file_path").rlike(
        r"\.(jsonl?|txt)\z"
    )
    read_cost = F.sum(F.when(is_small, F.col("size") + _OPEN_COST_BYTES))
    n_bytes, n_other_files = files.listed.agg(read_cost, F.count_if(~is_small)).first()
    if not n_bytes:
        return read_in_splits(files)
    n_cores = files.listed.sparkSession.sparkContext.defaultParallelism
    small_files = filter_selected(files.listed.where(is_small)).repartition(
        max(n_bytes // _TASK_BYTES, n_cores)
    )
    lines = read_small_file_lines(small_files, files.root)
    lines = lines.checkpoint() if with_line_no else lines.drop("line_no")
    return (
        lines.unionByName(read_in_splits(files.where(~is_small)))
        if n_other_files
        else lines
    )


def discover_files(spark: SparkSession, root: str) -> Files:
    """List every file under `root`. Copies of hidden files remain in the shared directory."""
    return Files.below(spark, root, new_scratch_path(spark, "copies"))


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every line of every file under `root`, with its file_path, producer and arrived_at."""
    return read_folder_lines(discover_files(spark, root))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read lines like `scan_lines` and add line_no, at the cost of a checkpoint."""
    return read_folder_lines(discover_files(spark, root), with_line_no=True)


def read_events(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Parse the JSON objects under `root` into the event schema, with their origin columns.

    Malformed lines are skipped. If `strict`, the first one fails the query instead.
    """
    lines = read_lines(spark, root)
    return parse_events(fail_on_malformed(lines) if strict else lines)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based line_no to freshly read lines, unless the column already exists.

    Spark reads a large file in many splits, each in order. A line's number is its position in its
    split plus the line count of the file's earlier splits, so no file has to fit in one task.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    if "line_no" in lines.columns:
        return lines
    positioned = lines.withColumn(
        POSITION_COLUMN, F.monotonically_increasing_id()
    ).checkpoint()
    line_no = (F.col("line_no") + 1).cast("int")
    return number_positioned_rows(positioned, ["file_path"], "line_no").withColumn(
        "line_no", line_no
    )


def read_hourly_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines in event_date=/hour= partitions as event_date, hour, line and file."""
    # Without partition directories, Spark would look for the partition columns in the text files.
    if not Storage(spark, root).names(root):
        return spark.createDataFrame(
            [], f"{HOURLY_PARTITION_SCHEMA}, line string, file string"
        )
    text = spark.read.schema(f"value string, {HOURLY_PARTITION_SCHEMA}").text(root)
    return text.select(
        *HOURLY_PARTITIONS,
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
    )


def read_archived_lines(
    spark: SparkSession, root: str, origin_schema: str = LINE_ORIGIN_SCHEMA
) -> DataFrame:
    """Read an archiver's output as the `origin_schema` columns, event_date, hour and the raw line."""
    return (
        read_hourly_lines(spark, root)
        .withColumn("_origin", extract_origin("line", origin_schema))
        .select("_origin.*", *HOURLY_PARTITIONS, strip_origin("line").alias("line"))
    )


def read_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the streaming archiver's lines with one file_path per batch, as the audits expect.

    The path is <producer>/event_date=/hour=/<batch_no>.json, whichever file holds the batch.
    """
    parts = "producer", F.col("event_date").cast("string"), "hour", "batch_no"
    path = F.format_string("%s/event_date=%s/hour=%s/%d.json", *parts)
    archived = read_archived_lines(spark, root, BATCHED_LINE_ORIGIN_SCHEMA)
    return archived.select(path.alias("file_path"), "line")


def read_hour(
    spark: SparkSession,
    root: str,
    event_date: date,
    hour: int,
    schema: str = "value string",
    file_format: str = "text",
) -> DataFrame:
    """Read one hourly partition, or return an empty DataFrame if it does not exist.

    Partition pruning would open the same files, but Spark would first list the
    whole archive.
    """
    partition_path = f"{root}/event_date={event_date.isoformat()}/hour={hour:02d}"
    if not Storage(spark, root).exists(partition_path):
        return spark.createDataFrame([], schema)
    return spark.read.format(file_format).schema(schema).load(partition_path)


def read_avro_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the Avro records under `root` in the event schema, with their file_path.

    Fields are resolved by name: missing fields take their defaults, and extra fields are
    ignored. Any error fails the read. For directories written by other programs, which may
    contain corrupt or hidden files, use `sources.avro_files`.
    """
    records = (
        spark.read.format(AVRO_FORMAT)
        .schema(EVENT_SCHEMA)
        .options(avroSchema=avro_schema(), recursiveFileLookup=True)
        .load(root)
    )
    return records.select(relative_path(spark, root).alias("file_path"), *EVENT_FIELDS)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def qualified_table_name(database: str, table: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _qualified_location(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with a full URI, since relative paths resolve against the warehouse."""
    return f"LOCATION {sql_string_literal(Storage(spark, path).uri(path))}"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")


def scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared directory and return its name."""
    location = new_scratch_path(spark, "clickmill")
    database = location.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} {_qualified_location(spark, location)}")
    return database


def register_archive(
    spark: SparkSession, database: str, table: str, root: str
) -> list[str]:
    """Register JSON events in event_date=/hour= partitions as a table; return the added partitions.

    Call it again to register new partitions. It lists partition directories, never their files, and
    adds only those missing from the catalog.
    """
    table_name = qualified_table_name(database, table)
    storage = Storage(spark, root)
    create_database(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({EVENT_SCHEMA}, {HOURLY_PARTITION_SCHEMA}) USING json "
        f"PARTITIONED BY (event_date, hour) {_qualified_location(spark, root)}"
    )
    registered = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    partition_paths = storage.matches(root, "event_date=????-??-??/hour=[0-2][0-9]")
    new_partitions = sorted(
        {path.removeprefix(f"{storage.uri(root)}/") for path in partition_paths}
        - registered
    )
    for batch in itertools.batched(new_partitions, PARTITION_BATCH_SIZE):
        values = (
            [
                sql_string_literal(segment.partition("=")[2])
                for segment in path.split("/")
            ]
            for path in batch
        )
        specs = (
            f"PARTITION (event_date = {day}, hour = {hour})" for day, hour in values
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(table_name)
    return new_partitions


def from_kafka(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source, batch or streaming, to the delivery schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def read_outbox_stream(
    spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream an outbox's messages for `topic` in the delivery schema, to run without a broker.

    Each file acts as a partition, in which a message's offset is its row index. A partition
    therefore arrives entirely within one micro-batch, and no message batch spans two files.
    """
    messages = read_parquet_stream(
        spark, path, OUTGOING_MESSAGE_SCHEMA, max_files_per_trigger
    )
    return messages.where(F.col("topic") == topic).select(
        F.xxhash64("_metadata.file_name").alias("partition_id"),
        F.col("_metadata.row_index").alias("message_offset"),
        F.col("_metadata.file_modification_time").alias("appended_at"),
        F.col("value").alias("payload"),
    )
