"""Product price history (SCD Type 2) with support for late-arriving events.

A late observation can split a validity period or merge two, so the table stores one price point
per product and timestamp. The point that starts a period holds its end time and observation count.
Points are never deleted, so each load is a single upsert of only the new and changed points.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.columns import DAY_MS, floor_div, timestamp_literal
from clickmill.operators.ordering import with_running_max
from clickmill.publishing import KeyedTable
from clickmill.schema import ARCHIVED_EVENT_SCHEMA, COMMERCE_TYPES, PRICE_RANGE
from clickmill.session import ensure_checkpoint_dir, new_scratch_path

LOAD_STARTS = datetime(2025, 3, 1, tzinfo=UTC), datetime(2025, 3, 10, tzinfo=UTC)

_PRICE_POINT_KEY = ["product_id", "at_ms"]
_PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def extract_price_observations(events: DataFrame) -> DataFrame:
    """Extract well-formed, in-range prices by product and time from cart and purchase events."""
    raw_price = F.col("event_properties")["price"]
    price = F.when(raw_price.rlike(_PRICE_PATTERN), raw_price.try_cast("decimal(12,2)"))
    return events.where(
        F.col("event_type").isin(*COMMERCE_TYPES)
        & (F.col("product_id") != "")
        & F.col("event_timestamp").isNotNull()
        & price.between(*PRICE_RANGE)
    ).select(
        "product_id",
        F.col("event_timestamp").alias("at_ms"),
        price.alias("price"),
        F.lit(1).cast("bigint").alias("n_seen"),
    )


def _merge(observations: DataFrame) -> DataFrame:
    """Aggregate observations to one point per product and timestamp, keeping the lowest price."""
    aggregations = F.min("price").alias("price"), F.sum("n_seen").alias("n_seen")
    return observations.groupBy(*_PRICE_POINT_KEY).agg(*aggregations)


def _with_validity_periods(points: DataFrame) -> DataFrame:
    """Add valid_to_ms and n_observations, which are null unless the point starts a period.

    Each product is processed by hour, so a hot key never ends up in a single task.
    """
    window_keys = ["product_id"], ["at_ms"]
    points = points.withColumn("point", F.struct("at_ms", "price"))
    points = with_running_max(
        points, *window_keys, "point", "previous", include_own=False
    )
    period_start = F.when(
        ~F.col("price").eqNullSafe(F.col("previous.price")), F.col("at_ms")
    )
    points = points.select(
        *_PRICE_POINT_KEY, "price", "n_seen", period_start.alias("opens_at")
    ).checkpoint()
    points = with_running_max(
        points, *window_keys, "opens_at", "opened_before", include_own=False
    )

    # Every point counts toward its own period. A period's first point also closes the previous one.
    null_bigint = F.lit(None).cast("bigint")
    current_period = (
        F.coalesce("opens_at", "opened_before"),
        F.col("n_seen"),
        null_bigint,
    )
    previous_period = F.col("opened_before"), null_bigint, F.col("opens_at")
    periods = (
        points.select(
            "product_id",
            F.stack(F.lit(2), *current_period, *previous_period).alias(
                "at_ms", "n", "end"
            ),
        )
        .groupBy(*_PRICE_POINT_KEY)
        .agg(F.max("end").alias("valid_to_ms"), F.sum("n").alias("n_observations"))
    )
    return points.select(*_PRICE_POINT_KEY, "price", "n_seen").join(
        periods, _PRICE_POINT_KEY, "left"
    )


def _table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(
        spark, table_path, _PRICE_POINT_KEY, floor_div("at_ms", 28 * DAY_MS)
    )


def load_prices(events: DataFrame, load_id: str, table_path: str) -> bool:
    """Upsert a load of events into the price history; return False if it was already applied.

    Each product is recomputed from the first period that its new observations can affect. The
    load is atomic: readers see the history either before or after it, even if it fails.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    table = _table(spark, table_path)
    if load_id in table:
        return False
    new_points = _merge(extract_price_observations(events)).checkpoint()
    if not table.exists:
        table.upsert(load_id, _with_validity_periods(new_points))
        return True

    earliest_new = new_points.groupBy("product_id").agg(
        F.min("at_ms").alias("earliest_ms")
    )
    prior_start = F.when(F.col("at_ms") < F.col("earliest_ms"), F.col("at_ms"))
    recompute_from = (
        table.read()
        .dropna(subset="n_observations")
        .join(earliest_new, "product_id")
        .groupBy("product_id")
        .agg(F.coalesce(F.max(prior_start), F.min("earliest_ms")).alias("since_ms"))
    )
    existing = (
        table.read()
        .join(recompute_from, "product_id")
        .where(F.col("at_ms") >= F.col("since_ms"))
    )
    existing = existing.drop("since_ms").checkpoint()
    recomputed = _with_validity_periods(
        _merge(new_points.union(existing.select(*new_points.columns))).checkpoint()
    )
    table.upsert(load_id, recomputed.subtract(existing.select(*recomputed.columns)))
    return True


def read_price_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Return one row per product and period. valid_to_ms is null for the current period."""
    periods = _table(spark, table_path).read().dropna(subset="n_observations")
    valid_from = F.col("at_ms").alias("valid_from_ms")
    return periods.select(
        "product_id", valid_from, "valid_to_ms", "price", "n_observations"
    )


def run_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the price history from the archived events in three incremental loads."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    table_path = new_scratch_path(spark, "price-history")
    event_load_no = sum(
        (F.col("archived_at") >= timestamp_literal(start)).cast("int")
        for start in LOAD_STARTS
    )
    for load_no in range(len(LOAD_STARTS) + 1):
        load_prices(
            events.where(event_load_no == load_no), f"load-{load_no}", table_path
        )
    return read_price_history(spark, table_path)
