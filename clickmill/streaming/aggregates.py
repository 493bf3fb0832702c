"""Streaming aggregations over archived events.

Live tables hold running totals, and are updated whenever an event arrives, however late.
Windowed jobs write each event-time window once, after the watermark finalizes it.
"""

import json
import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.columns import (
    DAY_MS,
    MAX_EPOCH_MS,
    amount_paid,
    to_millis,
    sum_amounts,
    partition_keys,
    valid_price,
)
from clickmill.publishing import KeyedTable, Storage
from clickmill.schema import (
    ADD_TO_CART,
    ARCHIVED_EVENT_SCHEMA,
    COMMERCE_TYPES,
    HOURLY_PARTITIONS,
    PURCHASE,
)
from clickmill.session import new_scratch_path
from clickmill.streaming.runtime import (
    AVAILABLE_NOW,
    Replay,
    Trigger,
    format_interval,
    require_checkpoint,
    state_settings,
)

HOURLY_COUNTS_KEY = (*HOURLY_PARTITIONS, "event_type")
USER_PROFILES_KEY = ("user_id",)

MAX_SKEW = timedelta(hours=1)

_END_OF_INPUT_MS = MAX_EPOCH_MS - 366 * DAY_MS
_CART_BLOCK = 64

_WINDOW_CONF = {
    # Windows are emitted one micro-batch after the watermark advances, even without new input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge sessions within each partition first, so a hot user key shuffles few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def upsert_totals(
    totals: DataFrame,
    table: KeyedTable,
    state: str,
    trigger: Trigger = AVAILABLE_NOW,
    partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch.

    The rows hold totals, not increments, so retrying a batch is idempotent. Partial aggregation
    before the shuffle limits skew from hot keys. There is no watermark, so the state store holds
    one row per table key.
    """
    spark = totals.sparkSession
    if table.exists:
        require_checkpoint(spark, state)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if f"step-{batch_id}" in table:
            # A retried batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(f"step-{batch_id}", batch_df)

    with state_settings(spark, partitions):
        return (
            totals.writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
            .option("checkpointLocation", f"{state}/checkpoint/totals")
            .trigger(**trigger)
            .start()
        )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Aggregate event counts and revenue by UTC hour and event type."""
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .withColumns(partition_keys("event_timestamp"))
        .groupBy(*HOURLY_COUNTS_KEY)
        .agg(
            F.count("*").alias("n_events"), sum_amounts(amount_paid()).alias("revenue")
        )
    )


def run_stream_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all events and return the final counts and revenue per hour and event type."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    root = new_scratch_path(spark, "hourly-counts")
    replay = Replay(events, F.unix_micros("archived_at"), f"{root}/input")
    totals = hourly_counts(replay.stream)
    table = KeyedTable(spark, f"{root}/table", HOURLY_COUNTS_KEY, F.year("event_date"))
    for _ in replay:
        query = upsert_totals(
            totals, table, f"{root}/state", partitions=replay.state_partitions
        )
        query.awaitTermination()
    return table.read() if table.exists else spark.createDataFrame([], totals.schema)


def user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate each user's first and last activity, counts, spend, and last product purchased."""
    is_purchase = F.col("event_type") == PURCHASE
    purchase_struct = F.when(
        is_purchase & F.col("product_id").isNotNull(),
        F.struct("event_timestamp", "product_id"),
    )
    return (
        events.where(
            F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy(*USER_PROFILES_KEY)
        .agg(
            F.min("event_timestamp").alias("first_ms"),
            F.max("event_timestamp").alias("last_ms"),
            F.count("*").alias("n_events"),
            F.count_if(is_purchase).alias("n_purchases"),
            sum_amounts(amount_paid()).alias("spend"),
            F.max(purchase_struct)["product_id"].alias("last_product"),
        )
    )


def run_stream_user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all events and return the final user profiles table."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    root = new_scratch_path(spark, "user-profiles")
    replay = Replay(events, F.unix_micros("archived_at"), f"{root}/input")
    totals = user_profiles(replay.stream)
    table = KeyedTable(spark, f"{root}/table", USER_PROFILES_KEY)
    for _ in replay:
        query = upsert_totals(
            totals, table, f"{root}/state", partitions=replay.state_partitions
        )
        query.awaitTermination()
    return table.read() if table.exists else spark.createDataFrame([], totals.schema)


def split_by_clock_skew(
    events: DataFrame, state: str, max_skew: timedelta, condition: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split events into a watermarked stream of valid events and a stream of rejected events.

    An event is valid if it meets `condition` and its timestamp is within `max_skew` of its
    archived_at. Since rows arrive in archived_at order, a valid event is never more than twice
    `max_skew` behind the latest one. The watermark delay on event_time covers that, so no valid
    event is late, and every finalized window is evicted from the state store.

    The valid stream also carries the sentinel row from `signal_end_of_input`. That row has only
    an event_time, and must not be filtered out before the aggregation.
    """
    spark = events.sparkSession
    sentinel_dir = f"{state}/end-of-input"
    Storage(spark, state).make_folder(sentinel_dir)
    end_signal = spark.readStream.schema("ms bigint").json(sentinel_dir)
    archived_ms = F.unix_micros("archived_at") / 1000
    skew_ms = to_millis(max_skew)
    is_valid = (
        F.col("event_timestamp").between(archived_ms - skew_ms, archived_ms + skew_ms)
        & condition
    )
    sentinel = end_signal.select(F.timestamp_millis("ms").alias("event_time"))
    valid_df = (
        events.where(is_valid)
        .withColumn("event_time", F.timestamp_millis("event_timestamp"))
        .unionByName(sentinel, allowMissingColumns=True)
        .withWatermark(
            "event_time", format_interval(2 * max_skew + timedelta(seconds=1))
        )
    )
    return valid_df, events.where(is_valid.isNull() | ~is_valid)


def write_windows(
    windowed_df: DataFrame,
    rejected_df: DataFrame,
    output_path: str,
    rejected_path: str,
    state: str,
    trigger: Trigger = AVAILABLE_NOW,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Append finalized windows to `output_path` and rejected events to `rejected_path`."""
    spark = windowed_df.sparkSession
    if Storage(spark, output_path).exists(f"{output_path}/_spark_metadata"):
        require_checkpoint(spark, state)
    with state_settings(spark, partitions, _WINDOW_CONF):
        windowed_query = (
            windowed_df.writeStream.format("parquet")
            .option("checkpointLocation", f"{state}/checkpoint/windows")
            .trigger(**trigger)
            .start(output_path)
        )
    rejected_query = (
        rejected_df.writeStream.format("parquet")
        .option("checkpointLocation", f"{state}/checkpoint/set_aside")
        .trigger(**trigger)
        .start(rejected_path)
    )
    return [windowed_query, rejected_query]


def signal_end_of_input(spark: SparkSession, state: str) -> None:
    """Drain a windowed job: all windows close permanently after its next micro-batch.

    Only a newer event advances the watermark, so this writes a far-future sentinel event.
    """
    storage = Storage(spark, state)
    sentinel_dir = f"{state}/end-of-input"
    if not storage.exists(f"{sentinel_dir}/end.json"):
        temp_path = f"{sentinel_dir}/.{uuid.uuid4().hex}"
        storage.write_text(temp_path, json.dumps({"ms": _END_OF_INPUT_MS}))
        storage.rename(temp_path, f"{sentinel_dir}/end.json")


def require_no_late_rows(query: StreamingQuery) -> None:
    """Raise if recent batches dropped rows behind the watermark, which Spark does silently."""
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise RuntimeError(
                f"Step {progress.batchId} held rows behind the watermark. The input is out of "
                "archived_at order, or the job was already drained."
            )


def sliding_revenue(
    events: DataFrame,
    state: str,
    max_skew: timedelta = MAX_SKEW,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> tuple[DataFrame, DataFrame]:
    """Return purchase counts and revenue per sliding window, and the rejected purchases."""
    purchases = events.where(F.col("event_type") == PURCHASE)
    valid_df, rejected_df = split_by_clock_skew(purchases, state, max_skew)
    windowed_df = (
        valid_df.withColumn("price", valid_price())
        .groupBy(
            F.window("event_time", format_interval(length), format_interval(slide))
        )
        .agg(F.count("*").alias("n_purchases"), sum_amounts("price").alias("revenue"))
        .select(
            F.unix_millis("window.start").alias("window_start_ms"),
            "n_purchases",
            "revenue",
        )
    )
    return windowed_df, rejected_df


def run_stream_sliding_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchase counts and revenue in one-hour windows that slide every 15 minutes."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    root = new_scratch_path(spark, "sliding-revenue")
    output_path = f"{root}/output"
    rejected_path = f"{root}/aside"
    state = f"{root}/state"
    replay = Replay(events, F.unix_micros("archived_at"), f"{root}/input")
    windowed_df, rejected_df = sliding_revenue(replay.stream, state)
    for is_last in replay:
        if is_last:
            signal_end_of_input(spark, state)
        for query in write_windows(
            windowed_df,
            rejected_df,
            output_path,
            rejected_path,
            state,
            partitions=replay.state_partitions,
        ):
            query.awaitTermination()
            require_no_late_rows(query)
    return spark.read.schema(windowed_df.schema).parquet(output_path)


def visits(
    events: DataFrame,
    state: str,
    max_skew: timedelta = MAX_SKEW,
    gap: timedelta = timedelta(minutes=30),
) -> tuple[DataFrame, DataFrame]:
    """Sessionize events by user, returning the visits and the rejected events.

    A visit is a session window of events at most `gap` apart, regardless of arrival order.
    """
    valid_df, rejected_df = split_by_clock_skew(
        events, state, max_skew, F.col("user_id").isNotNull()
    )
    windowed_df = (
        valid_df.groupBy(
            "user_id", F.session_window("event_time", format_interval(gap))
        )
        .agg(
            F.min("event_timestamp").alias("start_ms"),
            F.max("event_timestamp").alias("end_ms"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == PURCHASE).alias("n_purchases"),
        )
        .drop("session_window")
    )
    return windowed_df, rejected_df


def run_stream_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all events and return the visits that the stream emitted for each user."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    root = new_scratch_path(spark, "visits")
    output_path = f"{root}/output"
    rejected_path = f"{root}/aside"
    state = f"{root}/state"
    replay = Replay(events, F.unix_micros("archived_at"), f"{root}/input")
    windowed_df, rejected_df = visits(replay.stream, state)
    for is_last in replay:
        if is_last:
            signal_end_of_input(spark, state)
        for query in write_windows(
            windowed_df,
            rejected_df,
            output_path,
            rejected_path,
            state,
            partitions=replay.state_partitions,
        ):
            query.awaitTermination()
            require_no_late_rows(query)
    return spark.read.schema(windowed_df.schema).parquet(output_path)


def cart_conversions(
    events: DataFrame,
    state: str,
    max_skew: timedelta = MAX_SKEW,
    patience: timedelta = timedelta(minutes=30),
) -> tuple[DataFrame, DataFrame]:
    """Match cart additions to purchases, returning the pairs and the rejected events.

    An addition matches each purchase of the same product in the same session that follows within
    the conversion window, `patience`. An unmatched addition gets one row with a null purchase_ms.

    A stream-stream join would keep every retry of a hot session in one task. Instead, each window
    of twice `patience` collects the distinct timestamps of the additions in its first half and of
    all its purchases. This deduplicates before the shuffle and bounds each group by the window.
    Additions are then repartitioned in small chunks to spread a hot session's pairs across tasks.
    """
    commerce_events = events.where(F.col("event_type").isin(*COMMERCE_TYPES))
    has_keys = F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
    valid_df, rejected_df = split_by_clock_skew(
        commerce_events, state, max_skew, has_keys
    )
    event_ms = F.col("event_timestamp")
    max_delay_ms = to_millis(patience)
    window = F.window(
        "event_time", format_interval(2 * patience), format_interval(patience)
    )
    in_first_half = event_ms < F.unix_millis("window.start") + max_delay_ms
    cart_ms = F.when((F.col("event_type") == ADD_TO_CART) & in_first_half, event_ms)
    purchase_ms = F.when(F.col("event_type") == PURCHASE, event_ms)
    matches = F.filter(
        "purchases", lambda ms: (ms - F.col("cart_ms")).between(0, max_delay_ms)
    )
    conversions = (
        valid_df.withColumn("window", window)
        .groupBy("session_id", "product_id", "window")
        .agg(
            F.collect_set(cart_ms).alias("carts"),
            F.collect_set(purchase_ms).alias("purchases"),
        )
        .where(F.size("carts") > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("carts"), F.lit(_CART_BLOCK))),
        )
        .withColumn("carts", F.slice("carts", F.col("first"), _CART_BLOCK))
        .repartition("session_id", "product_id", "first")
        .withColumn("cart_ms", F.explode("carts"))
        .withColumn("purchase_ms", F.explode_outer(matches))
        .select("session_id", "product_id", "cart_ms", "purchase_ms")
    )
    return conversions, rejected_df


def run_stream_cart_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cart addition with the purchases that followed it within 30 minutes, if any."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    root = new_scratch_path(spark, "cart-conversions")
    output_path = f"{root}/output"
    rejected_path = f"{root}/aside"
    state = f"{root}/state"
    replay = Replay(events, F.unix_micros("archived_at"), f"{root}/input")
    windowed_df, rejected_df = cart_conversions(replay.stream, state)
    for is_last in replay:
        if is_last:
            signal_end_of_input(spark, state)
        for query in write_windows(
            windowed_df,
            rejected_df,
            output_path,
            rejected_path,
            state,
            partitions=replay.state_partitions,
        ):
            query.awaitTermination()
            require_no_late_rows(query)
    return spark.read.schema(windowed_df.schema).parquet(output_path)
