"""Shopper models: purchase prediction, product recommendation and user segmentation."""

import logging
import math
import sys
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import to_millis
from clickmill.operators.ordering import (
    broadcast_if_small,
    number_rows,
    materialize_and_count,
)
from clickmill.schema import (
    ADD_TO_CART,
    ARCHIVED_EVENT_SCHEMA,
    COMMERCE_TYPES,
    HOLDOUT_START,
    PAGE_VIEW,
    PURCHASE,
)
from clickmill.session import ensure_checkpoint_dir, new_scratch_path

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SESSION_FEATURES = ("first_type", "device", "referrer", "section", "has_campaign")

# Smooth each user's purchase rate with pseudo-sessions, so short histories stay near the prior.
_PRIOR_SESSIONS = 5
_PRIOR_RATE = 0.2

_USER_PRODUCT_KEY = ["user_id", "product_id"]

# Approximate number of users or products per scoring block.
_BLOCK_SIZE = 20_000

# Number of highest-norm products scored for every user before pruning starts.
_FIRST_TIER_SIZE = 512

_SCORE_SCHEMA = "user_id string, product_id string, score double"

# Factors are 32-bit floats, so the upper bound on their dot product needs a rounding tolerance.
_ROUNDING_MARGIN = 1 + 1e-5

_COUNT_COLUMNS = ("n_views", "n_carts", "n_purchases")


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's start_ms, first-event features and `purchased` label."""
    properties = F.col("event_properties")
    event_features = F.struct(
        F.col("event_timestamp").alias("start_ms"),
        "user_id",
        F.col("event_type").alias("first_type"),
        properties["device_type"].alias("device"),
        properties["referrer"].alias("referrer"),
        F.regexp_extract(properties["page_url"], "^/([a-z]*)", 1).alias("section"),
        properties["campaign"].isNotNull().alias("has_campaign"),
    )
    return (
        events.where(
            F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy("session_id")
        .agg(
            F.min(event_features).alias("first"),
            F.bool_or(F.col("event_type").eqNullSafe(PURCHASE)).alias("purchased"),
        )
        .select("session_id", "first.*", "purchased")
    )


def _with_purchase_propensity(
    sessions: DataFrame, history: DataFrame, leave_out_own: bool
) -> DataFrame:
    """Add `habit`: the smoothed purchase log-odds of the user's other sessions, rounded to 0.1."""
    n_sessions = F.col("n_sessions")
    n_purchased = F.col("n_purchased")
    if leave_out_own:
        n_sessions = n_sessions - 1
        n_purchased = n_purchased - F.col("purchased").cast("int")
    smoothed_purchases = (
        F.coalesce(n_purchased, F.lit(0)) + _PRIOR_SESSIONS * _PRIOR_RATE
    )
    smoothed_sessions = F.coalesce(n_sessions, F.lit(0)) + _PRIOR_SESSIONS
    log_odds = F.round(
        F.ln(smoothed_purchases / (smoothed_sessions - smoothed_purchases)), 1
    )
    return sessions.join(history, "user_id", "left").withColumn("habit", log_odds)


@dataclass(frozen=True)
class PurchaseModel:
    """Logistic regression on a session's first-event features and the user's purchase history."""

    regression: PipelineModel
    history: DataFrame

    @classmethod
    def fit(cls, events: DataFrame, before: datetime) -> "PurchaseModel":
        """Train on events with a timestamp earlier than `before`.

        Sessions with the same features and label are aggregated into one weighted row, so the
        training set that the optimizer iterates over barely grows with traffic.
        """
        ensure_checkpoint_dir(events.sparkSession)
        training_events = events.where(F.col("event_timestamp") < to_millis(before))
        sessions = build_session_features(training_events).checkpoint()
        history = (
            sessions.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_sessions"),
                F.count_if("purchased").alias("n_purchased"),
            )
            .checkpoint()
        )
        examples = (
            _with_purchase_propensity(sessions, history, leave_out_own=True)
            .groupBy(
                *_SESSION_FEATURES,
                "habit",
                F.col("purchased").cast("double").alias("label"),
            )
            .agg(F.count("*").cast("double").alias("weight"))
        )
        # One pseudo-observation per class keeps the fit finite when the data has only one class.
        prior = events.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double").alias("label"), F.lit(1.0).alias("weight")
        )
        stages = [
            FeatureHasher(
                inputCols=[*_SESSION_FEATURES, "habit"],
                outputCol="features",
                numFeatures=1 << 14,
            ),
            LogisticRegression(
                weightCol="weight", regParam=0.001, maxIter=30, tol=1e-5
            ),
        ]
        training_data = examples.unionByName(
            prior, allowMissingColumns=True
        ).checkpoint()
        # Save and reload the model to drop its training summary. The summary references the
        # SparkSession, which cannot be serialized to executors once it has observed metrics.
        model_path = new_scratch_path(events.sparkSession, "regression")
        Pipeline(stages=stages).fit(training_data).save(model_path)
        return cls(PipelineModel.load(model_path), history)

    def score(self, sessions: DataFrame) -> DataFrame:
        """Return session_id, start_ms, purchased and score for `build_session_features` rows."""
        features = _with_purchase_propensity(
            sessions, self.history, leave_out_own=False
        )
        predictions = self.regression.transform(features)
        score = vector_to_array("probability")[1]
        return predictions.select(
            "session_id", "start_ms", "purchased", score.alias("score")
        )

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.history.write.parquet(f"{path}/history")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        regression = PipelineModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/history"))


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, with scores binned to three decimal places, and calibration metrics."""
    score_bins = predictions.groupBy(F.round("score", 3).alias("step")).agg(
        F.count_if("purchased").cast("double").alias("bought"),
        F.count_if(~F.col("purchased")).cast("double").alias("left"),
        F.sum("score").alias("expected"),
    )
    negatives_below = F.sum("left").over(Window.orderBy("step")) - F.col("left") / 2
    n_concordant = F.sum(F.col("bought") * F.col("outranked"))
    n_sessions = F.sum(F.col("bought") + F.col("left"))
    return (
        score_bins.withColumn("outranked", negatives_below)
        .agg(
            F.coalesce(n_sessions, F.lit(0)).cast("bigint").alias("n_sessions"),
            F.try_divide(n_concordant, F.sum("bought") * F.sum("left")).alias(
                "area_under_roc"
            ),
            (F.sum("expected") / n_sessions).alias("mean_score"),
            (F.sum("bought") / n_sessions).alias("purchase_rate"),
        )
        .first()
        .asDict()
    )


def run_predict_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the purchase probability of each session that starts in the holdout period."""
    ensure_checkpoint_dir(spark)
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    model = PurchaseModel.fit(events, before=HOLDOUT_START)
    model_path = new_scratch_path(spark, "purchase-model")
    model.save(model_path)
    holdout = build_session_features(events).where(
        F.col("start_ms") >= to_millis(HOLDOUT_START)
    )
    predictions = model.score(holdout).checkpoint()
    log.info("Purchase model in %s: %s", model_path, evaluate_predictions(predictions))
    return predictions


def build_interactions(events: DataFrame) -> DataFrame:
    """Return user-product pairs from cart and purchase events, with the first interaction time."""
    return (
        events.where(F.col("event_type").isin(*COMMERCE_TYPES))
        .dropna(subset=[*_USER_PRODUCT_KEY, "event_timestamp"])
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("event_timestamp").alias("first_ms"))
    )


class Recommender:
    """Matrix factorisation for implicit feedback (Hu, Koren and Volinsky, ICDM 2008).

    Alternating least squares (ALS) trains on every interaction at linear cost. Users with many
    products are down-weighted, so a shared guest account does not make all products look related.
    `n_scored` counts the user-product pairs scored so far.
    """

    def __init__(
        self, interactions: DataFrame, rank: int = 16, block_size: int = _BLOCK_SIZE
    ):
        ensure_checkpoint_dir(interactions.sparkSession)
        self.known = interactions.checkpoint()
        self._rank = rank
        self._users, self._products = (
            number_rows(
                self.known.groupBy(key).count(), [], [key], index_col
            ).checkpoint()
            for key, index_col in (("user_id", "user"), ("product_id", "item"))
        )
        self._block_size = block_size
        self._n_users, self._n_products = self._users.count(), self._products.count()
        self.n_scored = 0
        self._ratings = (
            self.known.join(broadcast_if_small(self._users), "user_id")
            .join(broadcast_if_small(self._products.drop("count")), "product_id")
            .select("user", "item", F.pow("count", -0.5).alias("rating"))
            .checkpoint()
        )

    def recommend(self, count: int = 10) -> DataFrame:
        """Return up to `count` unseen products per known user: user_id, place, product_id, score."""
        if not self._n_users:
            return self.most_popular(count)
        als = ALS(
            rank=self._rank,
            maxIter=8,
            regParam=0.1,
            implicitPrefs=True,
            alpha=10,
            seed=0,
        )
        n_blocks = self.known.sparkSession.sparkContext.defaultParallelism
        model = als.setNumBlocks(n_blocks).fit(self._ratings)
        users = self._users.join(
            model.userFactors.withColumnRenamed("id", "user"), "user"
        )
        products = self._products.join(
            model.itemFactors.withColumnRenamed("id", "item"), "item"
        )
        return self._best_unseen(users, products, count)

    def most_popular(self, count: int = 10) -> DataFrame:
        """Return the baseline: each user's top `count` unseen products by distinct user count."""
        users = self._users.withColumn("features", F.array(F.lit(1.0)))
        products = self._products.withColumn(
            "features", F.array(F.col("count").cast("double"))
        )
        return self._best_unseen(users, products, count)

    def _best_unseen(
        self, users: DataFrame, products: DataFrame, count: int
    ) -> DataFrame:
        """Return each user's exact top `count` unseen products without scoring every pair.

        A score is bounded by the product of the two factor norms (Cauchy-Schwarz). Products are
        scanned in descending norm order, in tiers that grow fourfold, and a user is pruned once
        no remaining product can enter their top `count`.
        """
        norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
        products = products.withColumn("minus_norm", -norm)
        products = number_rows(
            products, [], ["minus_norm", "item"], "rank"
        ).checkpoint()
        users = users.withColumn("norm", norm)
        n_users = self._n_users
        score_window = Window.partitionBy("user_id").orderBy(
            F.desc("score"), "product_id"
        )
        top_k = users.sparkSession.createDataFrame([], _SCORE_SCHEMA).withColumn(
            "place", F.lit(0)
        )
        tier_start = 0
        tier_end = min(_FIRST_TIER_SIZE, self._block_size)
        while n_users and tier_start < self._n_products:
            tier = products.where(F.col("rank").between(tier_start, tier_end - 1))
            tier_size = min(tier_end, self._n_products) - tier_start
            top_k = (
                self._score(users, n_users, tier, tier_size, count)
                .union(top_k.drop("place"))
                .withColumn("place", F.row_number().over(score_window))
                .where(F.col("place") <= count)
                .checkpoint()
            )
            self.n_scored += n_users * tier_size
            tier_start, tier_end = tier_end, 4 * tier_end
            if next_product := products.where(F.col("rank") == tier_start).first():
                kth_scores = top_k.where(F.col("place") == count).select(
                    "user_id", "score"
                )
                upper_bound = (
                    F.col("norm") * -next_product.minus_norm * _ROUNDING_MARGIN
                )
                can_improve = F.isnull("score") | (F.col("score") <= upper_bound)
                users = (
                    users.join(kth_scores, "user_id", "left")
                    .where(can_improve)
                    .drop("score")
                )
                users, n_users = materialize_and_count(users, F.lit(True))
        return top_k.select("user_id", "place", "product_id", "score")

    def _score(
        self,
        users: DataFrame,
        n_users: int,
        products: DataFrame,
        n_products: int,
        count: int,
    ) -> DataFrame:
        """Score every pair of user and product blocks, keeping each user's top `count` per block.

        Each user row includes only the seen products in that product block, which bounds its size
        regardless of how long the user's history is.
        """
        n_rows, n_columns = (
            math.ceil(n / self._block_size) for n in (n_users, n_products)
        )
        block_row = F.pmod(F.xxhash64("user"), n_rows)
        block_column = F.col("rank") % n_columns
        all_block_rows, all_block_columns = (
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))
            for n in (n_rows, n_columns)
        )
        seen_items = (
            self._ratings.join(products.select("item", "rank"), "item")
            .groupBy("user", block_column.alias("column"))
            .agg(F.collect_list("item").alias("seen"))
        )
        user_blocks = (
            users.select("user", "user_id", "features", block_row.alias("row"))
            .withColumn("column", all_block_columns)
            .join(seen_items, ["user", "column"], "left")
            .groupBy("row", "column")
        )
        product_blocks = (
            products.select(
                "item", "product_id", "features", block_column.alias("column")
            )
            .withColumn("row", all_block_rows)
            .groupBy("row", "column")
        )
        return user_blocks.cogroup(product_blocks).applyInArrow(
            lambda users, products: _top_k_in_block(users, products, count),
            _SCORE_SCHEMA,
        )

    def hit_report(
        self, recommendations: DataFrame, holdout: DataFrame, count: int = 10
    ) -> dict[str, int]:
        """Count known users with unseen holdout products, and those with model or baseline hits."""
        candidates = recommendations.select(
            *_USER_PRODUCT_KEY, F.lit("hits").alias("source")
        ).union(
            self.most_popular(count).select(*_USER_PRODUCT_KEY, F.lit("baseline_hits"))
        )
        known_users = self.known.select("user_id").distinct()
        unseen = holdout.join(self.known, _USER_PRODUCT_KEY, "anti").join(
            known_users, "user_id", "semi"
        )
        per_user = (
            unseen.join(candidates, _USER_PRODUCT_KEY, "left")
            .groupBy("user_id")
            .agg(F.collect_set("source").alias("sources"))
        )
        hit_counts = [
            F.count_if(F.array_contains("sources", name)).alias(name)
            for name in ("hits", "baseline_hits")
        ]
        return (
            per_user.agg(F.count("*").alias("test_users"), *hit_counts).first().asDict()
        )


def _top_k_in_block(users: pa.Table, products: pa.Table, count: int) -> pa.Table:
    """Return each user's top `count` unseen products in a block, breaking ties by smallest id."""
    rows = []
    if len(products):
        products = products.sort_by("item")
        items = products["item"].to_numpy()
        product_ids = products["product_id"].to_pylist()
        factors = np.array(products["features"].to_pylist())
        cutoff_index = max(len(items) - count, 0)
        for user in users.to_pylist():
            scores = factors @ user["features"]
            scores[items.searchsorted(user["seen"] or [])] = -np.inf
            top_k = np.flatnonzero(
                scores >= np.partition(scores, cutoff_index)[cutoff_index]
            )
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:count]]
            rows += [
                (user["user_id"], product_ids[i], scores[i])
                for i in top_k
                if scores[i] > -np.inf
            ]
    schema = pa.struct(
        {"user_id": pa.string(), "product_id": pa.string(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(rows, schema))


def recommend_products(events: DataFrame, count: int = 10) -> DataFrame:
    """Train on all of `events` and recommend up to `count` unseen products per shopper."""
    return Recommender(build_interactions(events)).recommend(count)


def run_recommend_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend up to ten unseen products for each shopper in the training period."""
    ensure_checkpoint_dir(spark)
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    in_training = F.col("event_timestamp") < to_millis(HOLDOUT_START)
    model = Recommender(build_interactions(events.where(in_training)))
    recommendations = model.recommend().checkpoint()
    holdout = build_interactions(events.where(~in_training))
    log.info("Recommendations: %s", model.hit_report(recommendations, holdout))
    return recommendations


def segment_users(
    events: DataFrame, n_segments: int = 4, restarts: int = 2
) -> DataFrame:
    """Segment users with k-means on their log-transformed view, cart and purchase counts.

    Returns each user's counts and segment. Users with identical counts are aggregated into one
    weighted point, so the training set barely grows with traffic. Of `restarts` runs, the model
    with the lowest training cost is kept.
    """
    ensure_checkpoint_dir(events.sparkSession)
    features = array_to_vector(F.array(*(F.log1p(name) for name in _COUNT_COLUMNS)))
    users = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("event_type") == PAGE_VIEW).alias("n_views"),
            F.count_if(F.col("event_type") == ADD_TO_CART).alias("n_carts"),
            F.count_if(F.col("event_type") == PURCHASE).alias("n_purchases"),
        )
        .checkpoint()
    )
    points = (
        users.groupBy(*_COUNT_COLUMNS)
        .count()
        .checkpoint()
        .withColumn("features", features)
    )
    if points.isEmpty():
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=n_segments, weightCol="count", predictionCol="segment", maxIter=100, tol=1e-6
    )
    models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = F.array(
        *(
            sum(
                (F.log1p(name) - float(coord)) ** 2
                for name, coord in zip(_COUNT_COLUMNS, centroid)
            )
            for centroid in best_model.clusterCenters()
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_cluster.cast("int"))


def describe_segments(user_segments: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted from log scale back to event counts."""
    centroid = [F.expm1(F.avg(F.log1p(name))).alias(name) for name in _COUNT_COLUMNS]
    return user_segments.groupBy("segment").agg(
        F.count("*").alias("n_users"), *centroid
    )


def run_segment_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of four activity segments."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    user_segments = segment_users(events)
    log.info("Segments: %s", describe_segments(user_segments).collect())
    return user_segments
