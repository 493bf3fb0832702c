"""Sales metrics: revenue, referrer attribution, cart conversion and market basket analysis.

Revenue includes only valid prices; see `functions.columns.valid_price`. Duplicate rows are
counted, so run `drop_redelivered` first if they should be excluded.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import (
    amount_paid,
    to_millis,
    sum_amounts,
    utc_date,
    valid_price,
)
from clickmill.operators.ordering import with_running_max
from clickmill.schema import (
    ADD_TO_CART,
    ARCHIVED_EVENT_SCHEMA,
    COMMERCE_TYPES,
    PAGE_VIEW,
    PURCHASE,
)
from clickmill.session import ensure_checkpoint_dir

_USER_PRODUCT_KEY = ["user_id", "product_id"]

# Target block size for the basket self-join. One task pairs a block with the rest of its basket.
_PRODUCTS_PER_BLOCK = 256


def daily_revenue(events: DataFrame) -> DataFrame:
    """Return daily purchases, buyers and revenue, with a running revenue total."""
    running_revenue = (
        F.sum("revenue").over(Window.orderBy("event_date")).cast("decimal(20,2)")
    )
    return (
        events.where(
            (F.col("event_type") == PURCHASE) & F.col("event_timestamp").isNotNull()
        )
        .withColumn("price", valid_price())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("n_purchases"),
            F.count("price").alias("n_priced"),
            F.count_distinct("user_id").alias("n_buyers"),
            sum_amounts("price").alias("revenue"),
        )
        .withColumn("running_revenue", running_revenue)
    )


def run_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily purchases, buyers and revenue, with a running total."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return daily_revenue(events)


def top_products(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue per day, breaking ties by lowest product id."""
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        events.where(
            (F.col("event_type") == PURCHASE) & F.col("event_timestamp").isNotNull()
        )
        .withColumns(
            {"event_date": utc_date("event_timestamp"), "price": valid_price()}
        )
        .where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("event_date", "product_id")
        .agg(
            sum_amounts("price").alias("revenue"),
            F.count("*").alias("n_purchases"),
            F.count_distinct("user_id").alias("n_buyers"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count)
        .select(
            "event_date", "place", "product_id", "revenue", "n_purchases", "n_buyers"
        )
    )


def run_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue per day."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return top_products(events)


def price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of valid prices per day and commerce type (0.1% rank error)."""
    quantiles = F.percentile_approx(
        (F.col("price") * 100).cast("int"), [0.5, 0.9, 0.99], 1000
    )
    return (
        events.where(F.col("event_type").isin(*COMMERCE_TYPES))
        .select(
            utc_date("event_timestamp").alias("event_date"),
            "event_type",
            valid_price().alias("price"),
        )
        .where(F.col("event_date").isNotNull() & F.col("price").isNotNull())
        .groupBy("event_date", "event_type")
        .agg(F.count("*").alias("n_prices"), quantiles.alias("cents"))
        .select(
            "event_date",
            "event_type",
            "n_prices",
            *(
                (F.col("cents")[i] * Decimal("0.01")).cast("decimal(12,2)").alias(name)
                for i, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def run_approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily price quantiles for add-to-cart and purchase events."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return price_quantiles(events)


def referrer_attribution(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return purchases and revenue per referrer, using last-touch attribution within `lookback`.

    A touch is a page view by the same user that has a referrer. Unattributed purchases are
    grouped under a null referrer.
    """
    is_purchase = F.col("event_type") == PURCHASE
    referrer = F.col("event_properties")["referrer"]
    is_touch = (
        (F.col("event_type") == PAGE_VIEW)
        & F.col("user_id").isNotNull()
        & (referrer != "")
    )
    timeline = (
        events.where(F.col("event_timestamp").isNotNull() & (is_purchase | is_touch))
        .groupBy("user_id", F.col("event_timestamp").alias("ms"))
        .agg(
            F.min(F.when(is_touch, referrer)).alias("referrer"),
            F.count_if(is_purchase).alias("n_purchases"),
            F.sum(amount_paid()).alias("paid"),
        )
        .withColumn(
            "touch", F.when(F.col("referrer").isNotNull(), F.struct("ms", "referrer"))
        )
    )
    is_within_lookback = F.col("ms") - F.col("last_touch.ms") <= to_millis(lookback)
    return (
        with_running_max(timeline, ["user_id"], ["ms"], "touch", "last_touch")
        .where(F.col("n_purchases") > 0)
        .groupBy(
            F.when(is_within_lookback, F.col("last_touch.referrer")).alias("referrer")
        )
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            sum_amounts("paid").alias("revenue"),
        )
    )


def run_referrer_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute purchases and revenue to the last-touch referrer within a seven-day lookback."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return referrer_attribution(events)


def abandoned_carts(
    events: DataFrame, patience: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return add-to-cart events where the user did not purchase the product within `patience`."""
    # Negate the timestamps so that a running max finds the next purchase.
    timeline = (
        events.where(F.col("event_type").isin(*COMMERCE_TYPES))
        .dropna(subset=[*_USER_PRODUCT_KEY, "event_timestamp"])
        .groupBy(*_USER_PRODUCT_KEY, (-F.col("event_timestamp")).alias("reversed_ms"))
        .agg(
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("n_rows"),
            F.bool_or(F.col("event_type") == PURCHASE).alias("bought"),
        )
        .withColumn("purchase", F.when(F.col("bought"), F.col("reversed_ms")))
    )
    wait_ms = F.col("next_purchase_ms") - F.col("cart_ms")
    return (
        with_running_max(
            timeline, _USER_PRODUCT_KEY, ["reversed_ms"], "purchase", "next_purchase"
        )
        .where(F.col("n_rows") > 0)
        .select(
            *_USER_PRODUCT_KEY,
            (-F.col("reversed_ms")).alias("cart_ms"),
            "n_rows",
            (-F.col("next_purchase")).alias("next_purchase_ms"),
        )
        .where(wait_ms.isNull() | (wait_ms > to_millis(patience)))
    )


def run_abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return add-to-cart events with no matching purchase within 24 hours."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return abandoned_carts(events)


def cart_to_purchase(events: DataFrame) -> DataFrame:
    """Return each purchase's elapsed time and price change since the latest matching add-to-cart.

    If several add-to-cart events share a timestamp, the lowest valid price is used.
    """
    is_purchase = F.col("event_type") == PURCHASE
    timeline = (
        events.where(F.col("event_type").isin(*COMMERCE_TYPES))
        .dropna(subset=[*_USER_PRODUCT_KEY, "event_timestamp"])
        .withColumn("price", valid_price().cast("decimal(12,2)"))
        .groupBy(
            *_USER_PRODUCT_KEY,
            F.col("event_timestamp").alias("ms"),
            is_purchase.alias("is_purchase"),
            F.when(is_purchase, F.col("price")).alias("paid_price"),
        )
        .agg(F.count("*").alias("n_rows"), F.min("price").alias("price"))
        .withColumn("addition", F.when(~F.col("is_purchase"), F.struct("ms", "price")))
    )
    purchases = (
        with_running_max(
            timeline, _USER_PRODUCT_KEY, ["ms", "is_purchase"], "addition", "cart"
        )
        .where(F.col("is_purchase"))
        .select(
            *_USER_PRODUCT_KEY,
            F.col("ms").alias("purchase_ms"),
            (F.col("ms") - F.col("cart.ms")).alias("wait_ms"),
            "paid_price",
            F.col("cart.price").alias("cart_price"),
            (F.col("paid_price") - F.col("cart.price"))
            .cast("decimal(12,2)")
            .alias("price_change"),
            "n_rows",
        )
    )
    return repeat_rows(purchases, "n_rows")


def repeat_rows(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Replicate each row by its value in the `count` column, spreading large counts across tasks."""
    chunk_starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1, F.lit(chunk))
    )
    rows_in_chunk = F.least(F.col(count) - F.col("_start"), F.lit(chunk)).cast("int")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_start", chunk_starts)
        .repartition(n_partitions, *df.columns, "_start")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), rows_in_chunk)))
        .drop(count, "_start", "_copy")
    )


def run_cart_to_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each purchase with the elapsed time and price change since its add-to-cart event."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return cart_to_purchase(events)


def bought_together(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs purchased together in at least `min_baskets` sessions, with their lift.

    A full self-join of one crawler's basket could be quadratic in the catalog size. However, a
    frequent pair must occur in at least one basket outside its first product's `min_baskets - 1`
    largest. Candidate pairs are therefore generated from the other baskets, and the largest are
    only probed for those candidates. Counts remain exact for baskets of any size.
    """
    ensure_checkpoint_dir(events.sparkSession)
    items = (
        events.where(F.col("event_type") == PURCHASE)
        .select("session_id", "product_id")
        .dropna()
        .distinct()
        .checkpoint()
    )
    n_baskets = items.select("session_id").distinct().count()
    frequent_products = (
        items.groupBy("product_id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_baskets)
        .checkpoint()
    )
    items = items.join(frequent_products, "product_id", "semi")
    basket_sizes = (
        items.groupBy("session_id")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    # AQE splits a skewed join key only if both sides come directly from a shuffle.
    items = items.join(basket_sizes.hint("rebalance"), "session_id").checkpoint()
    pairs = _count_pairs(items, max(min_baskets - 1, 0)).where(
        F.col("n_both") >= min_baskets
    )
    n_both = F.col("n_both").cast("double")
    n_a = F.col("n_a").cast("double")
    return (
        pairs.join(frequent_products.toDF("product_a", "n_a"), "product_a")
        .join(frequent_products.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b")
        .withColumn("lift", n_both * n_baskets / (n_a * F.col("n_b")))
    )


def _count_pairs(items: DataFrame, n_largest: int) -> DataFrame:
    """Return exact counts for pairs that occur outside their first product's largest baskets."""
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "session_id")
    ranked = items.withColumn("rank", F.row_number().over(size_window))
    largest_baskets = ranked.where(F.col("rank") <= n_largest)
    n_blocks = F.ceil(F.col("size") / _PRODUCTS_PER_BLOCK)
    left_items = items.join(
        largest_baskets, ["session_id", "product_id"], "anti"
    ).select(
        "session_id",
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_blocks - 1)).alias("block"),
        F.col("product_id").alias("product_a"),
    )
    right_items = items.select(
        "session_id",
        F.pmod(F.xxhash64("product_id"), n_blocks).alias("block"),
        F.col("product_id").alias("product_b"),
    )
    candidate_pairs = (
        left_items.join(right_items, ["session_id", "block"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_both"))
        .checkpoint()
    )
    large_basket_matches = (
        candidate_pairs.join(
            largest_baskets.withColumnRenamed("product_id", "product_a"), "product_a"
        )
        .join(right_items, ["session_id", "product_b"], "semi")
        .select("product_a", "product_b", F.lit(1).alias("n_both"))
    )
    return (
        candidate_pairs.unionByName(large_basket_matches)
        .groupBy("product_a", "product_b")
        .agg(F.sum("n_both").alias("n_both"))
    )


def run_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return bought_together(events)
