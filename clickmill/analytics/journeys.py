"""User journeys: session summaries, sessionization, conversion funnel and page transitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import (
    HOUR_MS,
    amount_paid,
    floor_div,
    to_millis,
    sum_amounts,
    utc_date,
)
from clickmill.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    with_running_max,
    exact_percentiles,
    range_partition_and_sort,
    materialize_and_detect_skew,
)
from clickmill.schema import ADD_TO_CART, ARCHIVED_EVENT_SCHEMA, PAGE_VIEW, PURCHASE
from clickmill.session import ensure_checkpoint_dir


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's start and end times, counts, revenue, and entry and exit pages."""
    url = F.col("event_properties")["page_url"]
    view = F.when(
        (F.col("event_type") == PAGE_VIEW) & url.isNotNull(),
        F.struct("event_timestamp", url.alias("url")),
    )
    return (
        events.where(
            F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .withColumns({"view": view, "paid": amount_paid()})
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("start_ms"),
            F.max("event_timestamp").alias("end_ms"),
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.col("event_type") == PAGE_VIEW).alias("n_views"),
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("n_carts"),
            F.count_if(F.col("event_type") == PURCHASE).alias("n_purchases"),
            sum_amounts("paid").alias("revenue"),
            F.min("view")["url"].alias("entry_page"),
            F.max("view")["url"].alias("exit_page"),
        )
    )


def run_session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's time range, activity, revenue, and entry and exit pages."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return session_summary(events)


def sessionize_by_gap(
    events: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each user's events into visits, numbered from 1, on inactivity longer than `gap`.

    Events in the same time bucket of length `gap` always belong to the same visit. Buckets are
    pre-aggregated, so the window sees only one row per bucket even for the most active user.
    """
    gap_ms = to_millis(gap)
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    inactivity_ms = F.col("start_ms") - F.lag("end_ms").over(user_window)
    return (
        events.where(
            F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy(
            "user_id", floor_div("event_timestamp", max(gap_ms, 1)).alias("period")
        )
        .agg(
            F.min("event_timestamp").alias("start_ms"),
            F.max("event_timestamp").alias("end_ms"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == PURCHASE).alias("n_purchases"),
        )
        .withColumn("starts_visit", F.when(inactivity_ms <= gap_ms, 0).otherwise(1))
        .withColumn("visit_no", F.sum("starts_visit").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_purchases").alias("n_purchases"),
        )
    )


def run_sessionize_by_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each user's events into visits using a 30-minute inactivity timeout."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return sessionize_by_gap(events)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions reaching each ordered stage (view, add to cart, purchase) by start date.

    The cart stage uses the first add-to-cart at or after the session's first view. Each hour has
    only two candidates: its first add-to-cart, and its first at or after a view in that hour.
    A session of any size therefore reduces to two candidates per hour.
    """

    def timestamp_if(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_timestamp"))

    first_cart = F.array_min(F.filter("carts", lambda ms: ms >= F.col("first_view")))
    session_hours = (
        events.where(
            F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy("session_id", floor_div("event_timestamp", HOUR_MS).alias("hour"))
        .agg(
            F.min("event_timestamp").alias("start_ms"),
            F.min(timestamp_if(PAGE_VIEW)).alias("first_view"),
            F.collect_set(timestamp_if(ADD_TO_CART)).alias("carts"),
            F.max(timestamp_if(PURCHASE)).alias("last_purchase"),
        )
        .withColumn("carts", F.array(F.array_min("carts"), first_cart))
    )
    sessions = (
        session_hours.groupBy("session_id")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.min("first_view").alias("first_view"),
            F.flatten(F.collect_list("carts")).alias("carts"),
            F.max("last_purchase").alias("last_purchase"),
        )
        .withColumn("first_cart", first_cart)
    )
    return (
        sessions.groupBy(utc_date("start_ms").alias("start_date"))
        .agg(
            F.count("*").alias("n_sessions"),
            F.count("first_view").alias("n_viewed"),
            F.count("first_cart").alias("n_carted"),
            F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias(
                "n_purchased"
            ),
        )
        .withColumn("conversion", F.try_divide("n_purchased", "n_viewed"))
    )


def run_conversion_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily session funnel from page view to add-to-cart to purchase."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return conversion_funnel(events)


def get_page_views(events: DataFrame) -> DataFrame:
    """Return deduplicated page views (session_id, ms, to_page) with the session's previous view.

    `previous` is a struct of that view's ms and page, or null if there is none. Timestamp ties
    are broken by URL. Non-skewed sessions are shuffled once, without being split. Skewed sessions
    are range-partitioned evenly by timestamp and URL rather than bucketed by time, because a
    crawler can fetch any number of URLs at the same timestamp.
    """
    views = (
        events.where(F.col("event_type") == PAGE_VIEW)
        .select(
            "session_id",
            F.col("event_timestamp").alias("ms"),
            F.col("event_properties")["page_url"].alias("to_page"),
        )
        .dropna()
    )
    views, is_skewed = materialize_and_detect_skew(views, ["session_id"])
    view = F.struct("ms", F.col("to_page").alias("page"))
    session_window = Window.partitionBy("session_id").orderBy("ms", "to_page")
    prev_ms = F.lag("ms").over(session_window)
    prev_page = F.lag("to_page").over(session_window)
    prev_view = F.struct(prev_ms.alias("ms"), prev_page.alias("page"))
    non_skewed = (
        views.where(~is_skewed).withColumn(
            "previous", F.when(prev_ms.isNotNull(), prev_view)
        )
        # Duplicates are adjacent in sort order, so comparing with the previous row removes them.
        .where(~view.eqNullSafe(F.col("previous")))
    )
    sorted_views = range_partition_and_sort(
        views.where(is_skewed).distinct(), ["session_id", "ms", "to_page"]
    )
    skewed = with_running_max(
        sorted_views.withColumn("view", view),
        keys=["session_id"],
        order=[SLICE_COLUMN, POSITION_COLUMN],
        value="view",
        name="previous",
        include_own=False,
        block_width=1,
    ).select("session_id", "ms", "to_page", "previous")
    return non_skewed.unionByName(skewed)


def page_transitions(events: DataFrame) -> DataFrame:
    """Return the transition count, share of outgoing transitions and median gap per page pair.

    Each non-skewed pair is sorted in a single task. Skewed pairs are pre-aggregated by gap.
    """
    ensure_checkpoint_dir(events.sparkSession)
    pair_cols = ["from_page", "to_page"]
    transitions = (
        get_page_views(events)
        .where(F.col("previous").isNotNull())
        .withColumn("from_page", F.col("previous.page"))
        .withColumn("gap", F.col("ms") - F.col("previous.ms"))
        .select(*pair_cols, "gap")
    )
    transitions, is_skewed = materialize_and_detect_skew(transitions, pair_cols)
    gap_window = Window.partitionBy(*pair_cols).orderBy("gap")
    full_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed = (
        transitions.where(~is_skewed)
        .withColumns(
            {
                "place": F.row_number().over(gap_window),
                "n_moves": F.count("*").over(full_window),
            }
        )
        .where(F.col("place") == F.ceil(F.col("n_moves") / 2))
        .select(*pair_cols, "n_moves", F.col("gap").alias("median_gap_ms"))
    )
    gap_counts = (
        transitions.where(is_skewed)
        .groupBy(*pair_cols, "gap")
        .agg(F.count("*").alias("n_moves"))
    )
    skewed = exact_percentiles(
        gap_counts.checkpoint(), pair_cols, "gap", "n_moves", {"median_gap_ms": 50}
    )
    medians = non_skewed.unionByName(skewed)
    outgoing_counts = transitions.groupBy("from_page").agg(
        F.count("*").alias("n_departures")
    )
    # AQE splits a skewed join key only if both sides come directly from a shuffle.
    return medians.join(outgoing_counts.hint("rebalance"), "from_page").select(
        *pair_cols,
        "n_moves",
        (F.col("n_moves") / F.col("n_departures")).alias("share"),
        "median_gap_ms",
    )


def run_page_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate page-to-page transitions within sessions."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return page_transitions(events)


def page_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Return each viewed page's view count and PageRank score (its stationary probability).

    The random walk follows an outgoing transition with probability `damping`. Otherwise, or from
    a dangling page, it teleports to a random page. `tolerance` bounds each score's relative error.
    """
    ensure_checkpoint_dir(events.sparkSession)
    incoming_counts = (
        get_page_views(events)
        .groupBy(F.col("previous.page").alias("from_page"), "to_page")
        .count()
        .checkpoint()
    )
    # URLs can be kilobytes long, so iterate on numeric ids instead.
    pages = (
        incoming_counts.groupBy(F.col("to_page").alias("page_url"))
        .agg(F.sum("count").alias("n_views"))
        .withColumn("page", F.monotonically_increasing_id())
        .checkpoint()
    )
    transitions = incoming_counts.where(F.col("from_page").isNotNull())
    outgoing_counts = transitions.groupBy("from_page").agg(
        F.sum("count").alias("n_departures")
    )
    edges = (
        transitions.join(outgoing_counts.hint("rebalance"), "from_page")
        .join(pages.select("page_url", "page").toDF("from_page", "source"), "from_page")
        .join(pages.select("page_url", "page").toDF("to_page", "page"), "to_page")
        .withColumn("chance", F.col("count") / F.col("n_departures") * damping)
        .select("source", "page", "chance")
        .checkpoint()
    )
    scores = _compute_page_rank(pages.select("page"), edges, damping, tolerance)
    return pages.join(scores, "page").select("page_url", "n_views", "score")


def _compute_page_rank(
    pages: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until no score changes by more than `tolerance` * teleport probability.

    The remaining error is that residual propagated through the same edges as the teleport mass
    that makes up the scores, so each score's relative error is at most `tolerance`.
    """
    n_pages = max(pages.count(), 1)
    scores = pages.withColumn("score", F.lit(1 / n_pages))
    while True:
        contributions = edges.join(
            scores.withColumnRenamed("page", "source"), "source"
        ).select(
            "page",
            (F.col("score") * F.col("chance")).alias("inflow"),
            F.lit(0.0).alias("before"),
        )
        prev_scores = scores.select(
            "page", F.lit(0.0).alias("inflow"), F.col("score").alias("before")
        )
        page_totals = (
            contributions.unionByName(prev_scores)
            .groupBy("page")
            .agg(F.sum("inflow").alias("inflow"), F.sum("before").alias("before"))
            .checkpoint()
        )
        delta = F.col("inflow") - F.col("before")
        total_inflow, min_delta, max_delta = page_totals.agg(
            F.coalesce(F.sum("inflow"), F.lit(1.0)), F.min(delta), F.max(delta)
        ).first()
        teleport_prob = (1 - total_inflow) / n_pages
        scores = page_totals.select(
            "page", (F.col("inflow") + teleport_prob).alias("score")
        )
        residual = max(
            abs(teleport_prob + (min_delta or 0)), abs(teleport_prob + (max_delta or 0))
        )
        if residual <= tolerance * (1 - damping) / n_pages:
            return scores


def run_page_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return page_rank(events)
