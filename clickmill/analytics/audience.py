"""Audience metrics: user and session counts, retention and identity resolution.

The approximate metrics use mergeable sketches, which shuffle kilobytes instead of raw ids.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import DAY_MS, floor_div, utc_date
from clickmill.publishing import Storage, publishing
from clickmill.schema import ARCHIVED_EVENT_SCHEMA
from clickmill.session import ensure_checkpoint_dir, new_scratch_path

# The Unix epoch (1970-01-01) was a Thursday, three days after the start of its week.
_EPOCH_WEEKDAY_OFFSET = 3

# Each theta sketch retains the 2^14 smallest hashes (128 kB), for a standard error below 1%.
_LG_NOMINAL_ENTRIES = 14

_SKETCH_SCHEMA = "event_date date, n_events bigint, users binary"

# Tracking this many items limits the count error to a few hundredths of a percent.
_MAX_ITEMS_TRACKED = 10_000

# Each event expands to at most 16 rows in a cube task: two ids in eight grouping sets.
_CUBE_EVENTS_PER_TASK = 100_000


def activity_cube(events: DataFrame) -> DataFrame:
    """Count events, users and sessions for every grouping set of date, event type and device.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. A built-in cube
    with two exact distinct counts would shuffle every event up to 24 times. Instead, ids are
    pre-aggregated to one row per cell and repartitioned by id. Each task can then expand its rows
    into the eight grouping sets and count distinct ids without another large shuffle.

    Spark would size those partitions by their row count before the expansion, so the events are
    counted first and the number of partitions is scaled to keep their size bounded.
    """
    n_cores = events.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(events.count() // _CUBE_EVENTS_PER_TASK + 1, n_cores)
    dimension_bits = {"event_date": 4, "event_type": 2, "device_type": 1}
    stacked_ids = F.stack(F.lit(2), F.lit(True), "user_id", F.lit(False), "session_id")
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        events.select(
            utc_date("event_timestamp").alias("event_date"),
            "event_type",
            F.col("event_properties")["device_type"].alias("device_type"),
            stacked_ids.alias("is_user", "id"),
        )
        .groupBy(*dimension_bits, "is_user", "id")
        .count()
        .repartition(n_partitions, "id")
        .withColumn("rolled_up", F.explode(F.lit(list(range(8)))))
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimension_bits, "is_user", "id")
        .agg(F.sum("count").alias("count"))
        .groupBy("rolled_up", *dimension_bits)
        .agg(
            F.sum(F.when(F.col("is_user"), F.col("count")).otherwise(0)).alias(
                "n_events"
            ),
            F.count_if(F.col("is_user") & F.col("id").isNotNull()).alias("n_users"),
            F.count_if(~F.col("is_user") & F.col("id").isNotNull()).alias("n_sessions"),
        )
    )


def run_activity_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events, users and sessions by day, event type and device, with all subtotals."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return activity_cube(events)


def active_users(events: DataFrame) -> DataFrame:
    """Return exact daily active, weekly active and new user counts for each date with activity.

    Each active day opens an interval in which the user counts as weekly active. It ends after
    seven days or on the user's next active day, whichever comes first. A running sum over interval
    starts and ends avoids a distinct count per window. Each user's array of days is bounded by
    the date range.
    """
    epoch_day = floor_div("event_timestamp", DAY_MS).cast("int")
    intervals = F.transform(
        "days",
        lambda active_day, i: F.struct(
            active_day.alias("day"),
            F.least(active_day + 7, F.get("days", i + 1)).alias("exit_day"),
            (i == 0).alias("is_new"),
        ),
    )
    n_users = F.col("count")
    zero = F.lit(0).cast("bigint")
    start_row = [
        "day",
        n_users,
        n_users,
        F.when(F.col("is_new"), n_users).otherwise(zero),
    ]
    end_row = ["exit_day", -n_users, zero, zero]
    deltas = F.stack(F.lit(2), *start_row, *end_row)
    return (
        events.where(
            F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(epoch_day)).alias("days"))
        .select(F.inline(intervals))
        .groupBy("day", "exit_day", "is_new")
        .count()
        .select(deltas.alias("day", "change", "daily_users", "new_users"))
        .groupBy("day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("change", "daily_users", "new_users")
            )
        )
        .withColumn("weekly_users", F.sum("change").over(Window.orderBy("day")))
        .where(F.col("daily_users") > 0)
        .select(
            F.date_from_unix_date("day").alias("event_date"),
            "daily_users",
            "weekly_users",
            "new_users",
        )
    )


def run_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily active, weekly active and new users."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return active_users(events)


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute each cohort's weekly retention."""
    week = floor_div(
        F.col("event_timestamp") + _EPOCH_WEEKDAY_OFFSET * DAY_MS, 7 * DAY_MS
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        events.where(
            F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(week.cast("int"))).alias("weeks"))
        .select(F.col("weeks")[0].alias("cohort"), F.explode("weeks").alias("week"))
        .groupBy("cohort", "week")
        .agg(F.count("*").alias("n_active"))
        .select(
            F.date_from_unix_date(F.col("cohort") * 7 - _EPOCH_WEEKDAY_OFFSET).alias(
                "cohort_week"
            ),
            (F.col("week") - F.col("cohort")).alias("week_no"),
            cohort_size.alias("cohort_size"),
            "n_active",
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def run_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort in subsequent weeks."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return retention_cohorts(events)


def link_user_ids(events: DataFrame) -> DataFrame:
    """Group user ids that are linked by shared sessions, directly or transitively.

    Each id is returned with its group's minimum id and size. Users in a session are linked to the
    session's minimum user id rather than pairwise, so a large session adds at most one edge per row.
    """
    ensure_checkpoint_dir(events.sparkSession)
    user_sessions = (
        events.where(F.col("user_id") != "")
        .select("user_id", "session_id")
        .distinct()
        .checkpoint()
    )
    shared_sessions = (
        user_sessions.where(F.col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("smallest"), F.count("*").alias("n_users"))
        .where(F.col("n_users") > 1)
    )
    # AQE splits a skewed join key only if both sides come directly from a shuffle.
    edges = user_sessions.join(shared_sessions.hint("rebalance"), "session_id").select(
        "user_id", "smallest"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return members.join(group_sizes.hint("rebalance"), "group_id", "left").select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows, where root is the minimum node in the connected component.

    `edges` is a two-column list of undirected edges. Alternates large-star and small-star steps,
    as in Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
    iterations is logarithmic in the path length, and the number of edges never grows.

    Root nodes have no row of their own. Each iteration is written to the checkpoint directory,
    which truncates the lineage and gives the planner accurate size statistics for the next one.
    """
    spark = edges.sparkSession
    checkpoint_dir = ensure_checkpoint_dir(spark)
    edges = (
        edges.toDF("a", "b")
        .where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    endpoints = F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias(
        "id", "points_down"
    )
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    with Storage(spark, checkpoint_dir).workspace(
        f"{checkpoint_dir}/components"
    ) as work_dir:
        for iteration in itertools.count():
            edges.write.parquet(f"{work_dir}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/{iteration}")

            # At convergence (a star forest), a node has one smaller neighbour or only larger ones.
            unconverged_nodes = (
                edges.select(endpoints)
                .groupBy("id")
                .agg(F.count("*").alias("n"), F.sum("points_down").alias("n_down"))
                .where((F.col("n_down") > 0) & (F.col("n") > 1))
            )
            if unconverged_nodes.isEmpty():
                return edges.checkpoint()

            # Large-star: link each node's larger neighbours to the minimum of its neighbourhood.
            min_neighbours = (
                edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
            )
            edges = (
                edges.join(min_neighbours.hint("rebalance"), "root", "left")
                .select("node", F.coalesce("smallest", "root").alias("root"))
                .distinct()
            )

            # Small-star: link each node and its smaller neighbours to their minimum.
            min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
            edges = (
                edges.join(min_neighbours.hint("rebalance"), "node")
                .select(child_node.alias("node"), F.col("smallest").alias("root"))
                .distinct()
            )


def run_link_user_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group user ids that are connected through shared sessions."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return link_user_ids(events)


def write_user_sketches(events: DataFrame, sketch_dir: str) -> None:
    """Append one theta sketch of user ids per day to `sketch_dir`. Loads may overlap in dates."""
    sketches = (
        events.where(
            F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("n_events"),
            # Hash the id first, because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("user_id"), _LG_NOMINAL_ENTRIES).alias(
                "users"
            ),
        )
    )
    with publishing(events.sparkSession, summaries=sketch_dir) as staging:
        sketches.write.parquet(staging.path("summaries"))


def estimate_distinct_users(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users using only the stored sketches.

    A theta sketch depends only on the set of ids, so ordering and duplicates have no effect.
    """
    merged_sketch = F.theta_union_agg("users", _LG_NOMINAL_ENTRIES)
    cumulative_window = Window.orderBy("event_date")
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(sketch_dir)
        .groupBy("event_date")
        .agg(F.sum("n_events").alias("n_events"), merged_sketch.alias("users"))
        .select(
            "event_date",
            "n_events",
            F.theta_sketch_estimate("users").alias("daily_users"),
            F.theta_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
                "users_to_date"
            ),
        )
    )


def run_approx_distinct_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily and cumulative distinct users."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    sketch_dir = new_scratch_path(spark, "user-summaries")
    write_user_sketches(events, sketch_dir)
    return estimate_distinct_users(spark, sketch_dir)


def hot_keys(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find users, products and pages that make up at least `share` of their field's values.

    One frequent-items sketch per field avoids shuffling all values. The threshold is 75% of
    `share`, so that estimation error cannot cause false negatives.
    """
    threshold = 0.75 * share
    top_k = int(2 / share)
    max_tracked = max(_MAX_ITEMS_TRACKED, 20 * top_k)
    top_values = F.call_function(
        "approx_top_k", F.col("value"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        events.withColumn("page_url", F.col("event_properties")["page_url"])
        .unpivot([], ["user_id", "product_id", "page_url"], "field_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("field_name")
        .agg(top_values.alias("top"), F.count("*").alias("n_total"))
        .select(
            "field_name", F.inline("top").alias("hot_value", "n_estimate"), "n_total"
        )
        .where(F.col("n_estimate") >= threshold * F.col("n_total"))
    )


def run_approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users, products and pages that account for at least one percent of traffic."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return hot_keys(events)
