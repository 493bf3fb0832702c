"""Column expressions for event timestamps, file names, properties and prices.

None of them triggers a shuffle or depends on the session time zone. The `run_` functions at the
end apply them to whole tables.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.schema import (
    ACTION_SCHEMA,
    ARCHIVED_EVENT_SCHEMA,
    PRICE_RANGE,
    PRODUCT_PREFIX,
    PURCHASE,
    USER_PREFIX,
)

ColumnOrName = Column | str

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# The last millisecond of the year 9999; later timestamps cannot be formatted as yyyy-MM-dd.
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_HOUR_PARTITION_PATTERN = (
    r"(?:^|/)event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([0-9]{2})/[^/]*\z"
)

# Stricter than Spark's cast, which also accepts 1.5f, 0x1p3 and inf.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def floor_div(value: ColumnOrName, denominator: int) -> Column:
    """Floor-divide `value` by `denominator`. The result is exact, including for negative values."""
    value = as_column(value)
    divisor = F.lit(denominator)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a `select` so that downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline generator output. The columns are therefore emitted by a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def to_millis(value: timedelta | datetime) -> int:
    """Convert a timedelta to whole milliseconds, or a datetime to epoch milliseconds."""
    return to_micros(value) // 1000


def to_micros(value: timedelta | datetime) -> int:
    """Like `to_millis`, but in microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=UTC)) - _EPOCH
    return value // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def to_epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down. TIMESTAMP_NTZ is treated as UTC."""
    timestamp = as_column(timestamp)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = (timestamp.cast("timestamp_ntz") - epoch).cast("decimal(20,6)")
    ntz_millis = F.floor(seconds * 1000).cast("bigint")
    ltz_millis = F.unix_millis(timestamp.cast("timestamp"))
    return F.when(F.typeof(timestamp) == "timestamp_ntz", ntz_millis).otherwise(
        ltz_millis
    )


def is_valid_epoch_millis(ms: ColumnOrName) -> Column:
    """Return true for epoch milliseconds in the years 1970 to 9999."""
    return as_column(ms).between(0, MAX_EPOCH_MS)


def utc_date(ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def utc_hour(ms: ColumnOrName) -> Column:
    """Return the UTC hour of the day as a two-digit string."""
    return F.lpad(F.pmod(floor_div(ms, HOUR_MS), F.lit(24)).cast("string"), 2, "0")


def partition_keys(ms: ColumnOrName) -> dict[str, Column]:
    """Derive the archive partition columns from epoch milliseconds, for use in `withColumns`."""
    return {"event_date": utc_date(ms), "hour": utc_hour(ms)}


def format_epoch_millis(ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd HH:mm:ss in UTC, truncating to the second."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = F.timestamp_add("MILLISECOND", as_column(ms), epoch)
    return F.substring(timestamp_ntz.cast("string"), 1, 19)


def prefixed_id(prefix: str, identifier: ColumnOrName) -> Column:
    """Prepend `prefix` to the identifier. Return null if the identifier is null."""
    return F.concat(F.lit(prefix), as_column(identifier).cast("string"))


def _format_file_timestamp(ms: ColumnOrName) -> Column:
    return F.translate(format_epoch_millis(ms), " -:", "_")


def landing_file_name(ms: ColumnOrName) -> Column:
    """Build the file name events_yyyyMMdd_HHmmss.json from an event's timestamp, in UTC."""
    return F.concat(F.lit("events_"), _format_file_timestamp(ms), F.lit(".json"))


def archive_file_path(
    first_event_ms: ColumnOrName, flushed_at_ms: ColumnOrName
) -> Column:
    """Build a batch's archive path from its first event's timestamp and its flush time."""
    return F.concat(
        F.lit("event_date="),
        utc_date(first_event_ms).cast("string"),
        F.lit("/hour="),
        utc_hour(first_event_ms),
        F.lit("/events_"),
        _format_file_timestamp(first_event_ms),
        F.lit("_"),
        floor_div(flushed_at_ms, 1000).cast("string"),
        F.lit(".json"),
    )


def extract_producer(file_path: ColumnOrName) -> Column:
    """Extract the producer, which is the top-level directory of a relative path."""
    return F.substring_index(file_path, "/", 1)


def partition_keys_from_path(file_path: ColumnOrName) -> dict[str, Column]:
    """Parse event_date and hour from a file's partition directory; both are null if it has none."""
    date, hour = (
        F.regexp_extract(file_path, _HOUR_PARTITION_PATTERN, group) for group in (1, 2)
    )
    return {"event_date": date.try_cast("date"), "hour": F.nullif(hour, F.lit(""))}


def is_landing_file(file_path: ColumnOrName) -> Column:
    """Return true for a completed (.json) file directly under a producer's directory."""
    return as_column(file_path).rlike(r"^[^/]*/[^/]*\.json\z")


def properties_or_empty() -> Column:
    """Return the event's properties, replacing null with the schema default, an empty map."""
    return F.coalesce("event_properties", F.create_map().cast("map<string,string>"))


def property_count() -> Column:
    """Return the number of properties, or 0 for a null map."""
    return F.size(properties_or_empty())


def property_summary() -> list[Column]:
    """Summarize the properties map as two scalar columns: n_properties and price."""
    price = F.col("event_properties")["price"]
    return [property_count().alias("n_properties"), price.alias("price")]


def format_properties() -> Column:
    """Format properties as a sorted array of key=value strings; null values yield only the key."""
    entries = F.map_entries("event_properties")
    return F.sort_array(
        F.transform(entries, lambda entry: F.concat_ws("=", entry.key, entry.value))
    )


def has_null_property() -> Column:
    """Check for a null property value. Sorts nulls first, since a lambda would disable codegen."""
    first_value = F.get(F.sort_array(F.map_values("event_properties")), 0)
    return (property_count() > 0) & first_value.isNull()


def parse_price(text: ColumnOrName) -> Column:
    """Parse a string as a 32-bit float, returning null if it is not numeric.

    Uses Spark's cast, which also accepts surrounding whitespace, NaN, inf, 1.5f and 0x1p3.
    """
    return as_column(text).try_cast("float")


def purchase_price() -> Column:
    """Return the price as a float for purchases, and null for other event types."""
    price = F.col("event_properties")["price"]
    return F.when(F.col("event_type") == PURCHASE, parse_price(price))


def format_price(amount: ColumnOrName) -> Column:
    """Round an amount half-even to cents and format it with one or two decimals: 87.5, 20.0, 9.99.

    Never uses scientific notation. Returns null for NaN and Infinity.
    """
    amount = as_column(amount)
    amount_double = amount.cast("double")
    formatted = F.coalesce(
        F.bround(amount, 2).try_cast("decimal(38,2)").cast("string"),
        F.when(
            F.abs(amount_double) < float("inf"), F.format_string("%.2f", amount_double)
        ),
    )
    return F.regexp_replace(formatted, "0$", "")


def price_error_reason(
    text: ColumnOrName, price_range: tuple[float, float] = PRICE_RANGE
) -> Column:
    """Return a price's validation error (missing, not_numeric, out_of_range), or null if valid."""
    text = as_column(text)
    low, high = (F.lit(str(bound)).cast("decimal(38,24)") for bound in price_range)
    # The double check handles any exponent; the decimal check adds precision near the bounds.
    approx_in_range = text.try_cast("double").between(*price_range).eqNullSafe(True)
    return (
        F.when(text.isNull(), "missing")
        .when(~text.rlike(_DECIMAL_PATTERN), "not_numeric")
        .when(~approx_in_range, "out_of_range")
        .when(~text.try_cast("decimal(38,24)").between(low, high), "out_of_range")
    )


def valid_price() -> Column:
    """Return the validated price for reports: plain digits, at most two decimals, within range.

    The low decimal precision lets Spark sum prices as 64-bit integers.
    """
    text = F.col("event_properties")["price"]
    amount = text.try_cast("decimal(8,2)")
    return F.when(text.rlike(_PRICE_PATTERN) & amount.between(*PRICE_RANGE), amount)


def amount_paid() -> Column:
    """Return the validated price for purchases, and null for other event types."""
    return F.when(F.col("event_type") == PURCHASE, valid_price())


def sum_amounts(amounts: ColumnOrName) -> Column:
    """Return the exact sum of `amounts`, or 0 if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast("decimal(20,2)")


def run_action_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each action's timestamp in epoch milliseconds."""
    actions = spark.read.schema(ACTION_SCHEMA).parquet(f"{sf_dir}/app_actions.parquet")
    return actions.select(
        "action_id", to_epoch_millis("occurred_at").alias("event_timestamp")
    )


def run_action_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each action's user and product numbers to the prefixed IDs used by events."""
    actions = spark.read.schema(ACTION_SCHEMA).parquet(f"{sf_dir}/app_actions.parquet")
    return actions.select(
        "action_id",
        prefixed_id(USER_PREFIX, "user_no").alias("user_id"),
        prefixed_id(PRODUCT_PREFIX, "product_no").alias("product_id"),
    )


def run_action_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each action's amount as a price string."""
    actions = spark.read.schema(ACTION_SCHEMA).parquet(f"{sf_dir}/app_actions.parquet")
    return actions.select("action_id", format_price("amount").alias("price"))


def run_readable_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each event's timestamp as a UTC string."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return events.select(
        "event_timestamp", format_epoch_millis("event_timestamp").alias("event_time")
    )


def run_event_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archive partition keys for each event."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return events.select("event_timestamp").withColumns(
        partition_keys("event_timestamp")
    )


def run_file_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's landing file name and the archive path of a batch that starts with it."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return events.select(
        "event_timestamp",
        landing_file_name("event_timestamp").alias("landing_name"),
        archive_file_path("event_timestamp", F.unix_millis("archived_at")).alias(
            "archive_name"
        ),
    )


def run_parsed_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's price property as a string and as a float, regardless of event type."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    text = F.col("event_properties")["price"]
    return events.select(text.alias("price_text"), parse_price(text).alias("price"))


def run_purchase_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event with its price as in the processed table: null except for purchases."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return events.select(
        "session_id", "event_timestamp", "event_type", purchase_price().alias("price")
    )
