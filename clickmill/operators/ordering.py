"""Skew-resistant operators for order-dependent computations within a key.

A window partitioned by key sends all rows of a key to one task, and a single producer, user or
session may account for a third of a table. These operators split each key into bounded chunks,
process each chunk independently, and combine only one summary row per chunk across the key.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import HOUR_MS, floor_div
from clickmill.session import ensure_checkpoint_dir

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"

MAX_BROADCAST_ROWS = 1_000_000

_BAND_WIDTH = 1 << 20
_BUCKETS_PER_TASK = 16


def materialize_and_count(table: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint a table and count the rows matching `condition` in the same pass."""
    ensure_checkpoint_dir(table.sparkSession)
    observation = Observation()
    checkpointed = table.observe(
        observation, F.count_if(condition).alias("n_rows")
    ).checkpoint()
    return checkpointed, observation.get["n_rows"]


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if it has at most `max_rows` rows.

    Assumes narrow, fixed-width rows. Larger tables fall back to a shuffle join.
    """
    table, n_rows = materialize_and_count(table, F.lit(True))
    return F.broadcast(table) if n_rows <= max_rows else table


def materialize_and_detect_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Checkpoint `rows` and return them with a predicate that matches all rows of skewed keys.

    Any other key has at most a quarter of an average shuffle partition's rows, so it is safe for
    a regular window. Rows are counted by hash bucket, so the driver collects fewer than four
    buckets per task. A small key in a skewed bucket is also treated as skewed.
    """
    rows, n_rows = materialize_and_count(rows, F.lit(True))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), n_partitions * _BUCKETS_PER_TASK)
    skewed_buckets = (
        rows.groupBy(bucket).count().where(F.col("count") > n_rows / n_partitions / 4)
    )
    return rows, bucket.isin([bucket_id for bucket_id, _ in skewed_buckets.collect()])


def range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort `rows` into range partitions of similar size and checkpoint the result.

    SLICE_COLUMN is the partition ID, which increases with the sort order, and POSITION_COLUMN
    increments by one within a partition. Range boundaries are sampled over the full sort key, so
    a hot key spans multiple partitions. Rows that tie on every column of `order` cannot be split
    across partitions; end it with a unique column.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return sorted_rows.withColumns(position_cols).checkpoint()


def join_position_ranges(
    positioned_rows: DataFrame, piece: Column, ranges: DataFrame
) -> DataFrame:
    """Join each row to the range (_piece, _first, _last, ...) that contains its position.

    `piece` is a hashed join key that limits each row to a few candidate ranges. Positions are
    unique, so hash collisions do not affect the result.
    """
    join_condition = (piece == F.col("_piece")) & F.col(POSITION_COLUMN).between(
        F.col("_first"), F.col("_last")
    )
    return positioned_rows.join(broadcast_if_small(ranges), join_condition)


def number_positioned_rows(
    positioned_rows: DataFrame,
    keys: Sequence[str],
    name: str,
    total_col: str | None = None,
) -> DataFrame:
    """Like `number_rows`, for rows that already have SLICE_COLUMN and POSITION_COLUMN."""
    join_key = F.xxhash64(*keys, SLICE_COLUMN)
    n_rows = F.col("_last") - F.col("_first") + 1
    key_window = Window.partitionBy(*keys)
    count_cols = {
        "_before": F.sum(n_rows).over(key_window.orderBy(SLICE_COLUMN)) - n_rows
    }
    if total_col:
        count_cols[total_col] = F.sum(n_rows).over(key_window)
    ranges = (
        positioned_rows.groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.min(POSITION_COLUMN).alias("_first"),
            F.max(POSITION_COLUMN).alias("_last"),
        )
        .withColumns({"_piece": join_key, **count_cols})
        .drop(*keys, SLICE_COLUMN)
    )
    return (
        join_position_ranges(positioned_rows, join_key, ranges)
        .withColumn(name, F.col("_before") + F.col(POSITION_COLUMN) - F.col("_first"))
        .drop(SLICE_COLUMN, POSITION_COLUMN, "_piece", "_first", "_last", "_before")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add column `name`: a 0-based row number per key, sorted by `order`. `keys` may be empty.

    If `total_col` is set, also add a column of that name with the key's row count.
    """
    return number_positioned_rows(
        range_partition_and_sort(rows, [*keys, *order]), keys, name, total_col
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    *,
    include_own: bool = True,
    block_width: int = HOUR_MS,
) -> DataFrame:
    """Add column `name`: the running maximum of `value` per key, ignoring nulls.

    If the value increases with `order`, such as a struct whose first field is the timestamp, this
    acts as an as-of join, or as a `lag` when the current row is excluded.

    The first `order` column must be an integer; it splits each key into blocks of `block_width`.
    Aggregate duplicate rows first: a block then has at most one row per millisecond and
    tie-breaker, and a key at most one block per hour, regardless of data volume. For null keys,
    the maximum does not propagate across blocks.
    """
    rows = rows.withColumn("_block", floor_div(order[0], block_width))
    block_keys = [*keys, "_block"]
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        rows.groupBy(*block_keys)
        .agg(F.max(value).alias("_top"))
        .select(
            *block_keys, F.max("_top").over(preceding_blocks_window).alias("_carried")
        )
        .where(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_own else -1
        )
    )
    return (
        rows.withColumn(name, F.max(value).over(running_window))
        .join(preceding_max, block_keys, "left")
        .withColumn(name, F.greatest(name, "_carried"))
        .drop("_block", "_carried")
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the total `weight` and exact weighted percentiles of the integer `value` per key.

    Each percentile is the smallest value whose cumulative weight reaches that share of the total.
    `histogram` has one row per key and value, and is scanned twice. Totals per band of about a
    million values locate each percentile; only the bands that contain one are then sorted.
    """
    histogram = histogram.withColumn("_band", floor_div(value, _BAND_WIDTH))
    band_keys = [*keys, "_band"]
    key_window = Window.partitionBy(*keys)
    targets = {name: F.col("_total") * percent for name, percent in percentiles.items()}
    low = F.col("_before") * 100
    high = (F.col("_before") + F.col("_size")) * 100
    has_percentile = reduce(
        or_, [(low < target) & (target <= high) for target in targets.values()]
    )
    bands = (
        histogram.groupBy(*band_keys)
        .agg(F.sum(weight).alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(key_window))
        .where(has_percentile)
    )
    band_running_weight = F.sum(weight).over(
        Window.partitionBy(*band_keys).orderBy(value)
    )
    percentile_aggs = [
        F.min(F.when(F.col("_up_to") * 100 >= target, F.col(value))).alias(name)
        for name, target in targets.items()
    ]
    join_condition = [
        F.col(f"histogram.{key}").eqNullSafe(F.col(f"bands.{key}")) for key in band_keys
    ]
    return (
        histogram.alias("histogram")
        .join(bands.alias("bands"), join_condition)
        .select("histogram.*", "_before", "_total")
        .withColumn("_up_to", F.col("_before") + band_running_weight)
        .groupBy(*keys)
        .agg(F.max("_total").alias(weight), *percentile_aggs)
    )
