"""Data quality checks for raw lines and events, and profiling of producer data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    has_null_property,
    to_millis,
    price_error_reason,
    utc_date,
)
from clickmill.operators.ordering import exact_percentiles
from clickmill.operators.parsing import (
    json_type,
    raw_member_text,
    json_members,
    string_members,
    with_event,
    with_json,
)
from clickmill.schema import (
    ARCHIVED_EVENT_SCHEMA,
    EVENT_FIELDS,
    EVENT_TYPES,
    LANDED_LINE_SCHEMA,
    MAX_WAIT,
    PRICE_RANGE,
    PURCHASE,
    REQUIRED_FIELDS,
)
from clickmill.session import ensure_checkpoint_dir

# The JSON types that the schema allows for each field.
_EXPECTED_TYPES = {
    "user_id": ["string"],
    "event_timestamp": ["integer"],
    "event_type": ["string"],
    "product_id": ["json_null", "string"],
    "session_id": ["string"],
    "event_properties": ["object"],
}


@dataclass(frozen=True)
class EventRules:
    """Business rules that an event must satisfy in addition to the schema."""

    allowed_types: Sequence[str] = EVENT_TYPES
    price_range: tuple[float, float] = PRICE_RANGE


def with_verdict(lines: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Validate each line and add a `verdict` column with the first matching result.

    In order: malformed, not_object, missing_field, wrong_type, unknown_type, bad_purchase, ok.
    """
    price = F.col("event_properties")["price"]
    is_bad_price = price_error_reason(price, rules.price_range).isNotNull()
    is_bad_purchase = (F.col("event_type") == PURCHASE) & (
        F.col("product_id").isNull() | is_bad_price
    )
    rule_verdict = (
        F.when(~F.col("event_type").isin(*rules.allowed_types), "unknown_type")
        .when(is_bad_purchase, "bad_purchase")
        .otherwise("ok")
    )
    verdict = (
        F.when(F.col("json").isNull(), "malformed")
        .when(F.col("well_typed"), rule_verdict)
        .when(json_members("json").isNull(), "not_object")
        .when(F.size(_missing_keys(REQUIRED_FIELDS)) > 0, "missing_field")
        .otherwise("wrong_type")
    )
    return with_event(lines).select(*lines.columns, verdict.alias("verdict"))


def _missing_keys(required: Sequence[str]) -> Column:
    present_keys = F.coalesce(
        F.map_keys(json_members("json")), F.array().cast("array<string>")
    )
    return F.array_except(F.lit(list(required)).cast("array<string>"), present_keys)


def schema_violation() -> Column:
    """Return the reason a typed row violates the Avro schema, or null if it is valid."""
    null_checks = [
        F.when(F.col(name).isNull(), f"missing_{name}") for name in REQUIRED_FIELDS
    ]
    return F.coalesce(*null_checks, F.when(has_null_property(), "null_property"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not exactly one strict JSON value, labeled `blank` or `invalid`."""
    reason = F.when(F.col("line").rlike(r"^[ \t]*\z"), "blank").otherwise("invalid")
    return (
        with_json(lines)
        .where(F.col("json").isNull())
        .select("file_path", "line_no", reason.alias("reason"), "line")
    )


def file_readability(lines: DataFrame) -> DataFrame:
    """Report each file's first malformed line, where a fail-fast reader would stop.

    Lines are pre-aggregated into blocks by line number to keep the window small for large files.
    lines_read sums the blocks before the first malformed line and the earlier lines in its block.
    """
    block_first_bad = F.min(F.when(F.col("json").isNull(), F.col("line_no")))
    readable_lines = F.filter(
        "numbers", lambda n: F.col("first_bad").isNull() | (n < F.col("first_bad"))
    )
    block_stats = (
        with_json(lines)
        .groupBy("file_path", F.shiftright("line_no", 16).alias("block"))
        .agg(
            F.collect_list("line_no").alias("numbers"),
            block_first_bad.alias("first_bad"),
        )
        .select(
            "file_path",
            "block",
            "first_bad",
            F.size("numbers").alias("n_lines"),
            F.size(readable_lines).alias("n_read"),
        )
    )
    first_bad_line = F.min("first_bad").over(Window.partitionBy("file_path"))
    first_bad_block = F.shiftright("first_bad_line", 16)
    is_block_read = first_bad_block.isNull() | (F.col("block") <= first_bad_block)
    return (
        block_stats.withColumn("first_bad_line", first_bad_line)
        .groupBy("file_path")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_bad").alias("first_bad_line"),
            F.sum(F.when(is_block_read, F.col("n_read"))).alias("lines_read"),
            F.min("first_bad").isNull().alias("readable"),
        )
    )


def run_file_readability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which landing files would fail a strict read, and at which line."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return file_readability(lines)


def missing_keys(
    lines: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return one row per JSON line and missing required key. A null value counts as present."""
    return (
        with_json(lines)
        .where(F.col("json").isNotNull())
        .select(
            "file_path",
            "line_no",
            F.explode(_missing_keys(required)).alias("missing_key"),
        )
    )


def run_check_required(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the required keys missing from each landed line."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return missing_keys(lines)


def explode_json_fields(lines: DataFrame) -> DataFrame:
    """Explode JSON objects into one row per top-level field: field_name, value and json_type."""
    field_type = json_type(F.col("value"), raw_member_text("line", F.col("field_name")))
    return (
        with_json(lines)
        .select(
            *lines.columns, F.explode(json_members("json")).alias("field_name", "value")
        )
        .withColumn("json_type", field_type)
    )


def type_violations(lines: DataFrame) -> DataFrame:
    """Return one row per declared field whose JSON type violates the schema, with the actual type.

    For event_properties, `object` means that it contains a non-string value.
    """
    expected_types = F.create_map(
        *(F.lit(item) for pair in _EXPECTED_TYPES.items() for item in pair)
    )
    is_valid_type = F.array_contains(
        expected_types[F.col("field_name")], F.col("json_type")
    )
    has_non_string_value = F.exists(
        F.map_values(string_members(F.col("value"))), F.isnull
    )
    has_bad_properties = (
        F.col("field_name") == "event_properties"
    ) & has_non_string_value
    return (
        explode_json_fields(lines)
        .where(
            F.col("field_name").isin(*EVENT_FIELDS)
            & (~is_valid_type | has_bad_properties)
        )
        .select(
            "file_path", "line_no", "field_name", F.col("json_type").alias("found_type")
        )
    )


def run_check_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report fields in landed lines whose JSON type violates the schema."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return type_violations(lines)


def unknown_event_types(
    events: DataFrame, allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return counts and the archive time range for each type not in `allowed`, including null."""
    return (
        events.where(F.col("event_type").isNull() | ~F.col("event_type").isin(*allowed))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("archived_at").alias("first_archived"),
            F.max("archived_at").alias("last_archived"),
        )
    )


def run_check_event_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report archived event types that are not in the configured allowlist."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return unknown_event_types(events)


def bad_purchases(
    events: DataFrame, price_range: tuple[float, float] = PRICE_RANGE
) -> DataFrame:
    """Return purchases that lack a product_id or a numeric price within `price_range`."""
    price = F.col("event_properties")["price"]
    return (
        events.where(F.col("event_type") == PURCHASE)
        .select(
            "user_id",
            "session_id",
            "event_timestamp",
            price.alias("price"),
            F.col("product_id").isNull().alias("no_product"),
            price_error_reason(price, price_range).alias("price_problem"),
        )
        .where(F.col("no_product") | F.col("price_problem").isNotNull())
    )


def run_check_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report archived purchases that lack a product_id or a valid price."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return bad_purchases(events)


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return line and producer counts and first/last seen times per top-level key and JSON type."""
    return (
        explode_json_fields(lines)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("producer").alias("n_producers"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*EVENT_FIELDS))
    )


def run_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in producer data."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    return schema_drift(lines)


def property_profile(events: DataFrame) -> DataFrame:
    """Profile coverage, null count, cardinality and mode per event type and property key."""
    sort_key = F.struct((-F.col("count")).alias("rank"), "value")
    top_value = F.min(F.when(F.col("value").isNotNull(), sort_key))["value"]
    profiles = (
        events.select(
            "event_type", F.explode("event_properties").alias("property_key", "value")
        )
        .groupBy("event_type", "property_key", "value")
        .count()
        .groupBy("event_type", "property_key")
        .agg(
            F.sum("count").alias("n_events"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
                "n_null"
            ),
            F.count("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
            top_value.alias("top_value"),
        )
    )
    totals = events.groupBy(F.col("event_type").alias("type")).agg(
        F.count("*").alias("n_of_type")
    )
    return profiles.join(totals, F.col("event_type").eqNullSafe(F.col("type"))).select(
        "event_type",
        "property_key",
        "n_events",
        (F.col("n_events") / F.col("n_of_type")).alias("coverage"),
        "n_null",
        "n_distinct",
        "max_length",
        "top_value",
    )


def run_property_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the property keys and values of archived events by event type."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return property_profile(events)


def lateness_profile(events: DataFrame) -> DataFrame:
    """Compute the exact distribution of event-to-archive delay per archive date."""
    ensure_checkpoint_dir(events.sparkSession)
    archived_ms = F.unix_millis("archived_at")
    delay_histogram = (
        events.where(F.col("event_timestamp").isNotNull())
        .withColumn("delay", archived_ms - F.col("event_timestamp"))
        .groupBy(utc_date(archived_ms).alias("archive_date"), "delay")
        .agg(F.count("*").alias("n_events"))
        .checkpoint()
    )
    delay = F.col("delay")
    n_events = F.col("n_events")
    tail_stats = delay_histogram.groupBy("archive_date").agg(
        F.sum(F.when(delay < 0, n_events).otherwise(0)).alias("n_early"),
        F.sum(F.when(delay > to_millis(MAX_WAIT), n_events).otherwise(0)).alias(
            "n_over_5min"
        ),
        F.sum(F.when(delay > DAY_MS, n_events).otherwise(0)).alias("n_over_day"),
        F.max("delay").alias("max_ms"),
    )
    percentiles = exact_percentiles(
        delay_histogram,
        ["archive_date"],
        "delay",
        "n_events",
        {"p50_ms": 50, "p99_ms": 99},
    )
    return percentiles.join(tail_stats, "archive_date").select(
        "archive_date",
        "n_events",
        "n_early",
        "n_over_5min",
        "n_over_day",
        "p50_ms",
        "p99_ms",
        "max_ms",
    )


def run_lateness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily statistics on event-to-archive delay."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return lateness_profile(events)


def clock_problems(events: DataFrame, tolerance: timedelta = MAX_WAIT) -> DataFrame:
    """Count events with anomalous timestamps per archive date and problem type.

    The first matching problem is reported: `missing`; `in_seconds`, if the timestamp multiplied
    by 1000 is within a week of archived_at; `unset`, if it is before 1971; `ahead` of archived_at
    by more than `tolerance`; or `stale`, more than a day behind it. These events may land in the
    wrong hourly partition; n_partitions counts the partitions affected.
    """
    event_ms = F.col("event_timestamp")
    archived_ms = F.unix_millis("archived_at")
    problem = (
        F.when(event_ms.isNull(), "missing")
        .when(
            F.abs(event_ms.cast("double") * 1000 - archived_ms) <= 7 * DAY_MS,
            "in_seconds",
        )
        .when(event_ms < 365 * DAY_MS, "unset")
        .when(event_ms > archived_ms + to_millis(tolerance), "ahead")
        .when(event_ms < archived_ms - DAY_MS, "stale")
    )
    return (
        events.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .groupBy(utc_date(archived_ms).alias("archive_date"), "problem")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct(floor_div(event_ms, HOUR_MS)).alias("n_partitions"),
        )
    )


def run_audit_client_clocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily counts of missing, invalid or stale client timestamps by problem type."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return clock_problems(events)
