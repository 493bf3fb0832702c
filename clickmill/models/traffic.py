"""Traffic models: hourly volume forecasting, volume anomaly detection and crawler detection."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from clickmill.functions.columns import HOUR_MS, floor_div, to_millis
from clickmill.schema import ARCHIVED_EVENT_SCHEMA, EVENT_TYPES, HOLDOUT_START
from clickmill.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

WEEK_HOURS = 7 * 24

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_NORMAL_MEDIAN_ERROR = 0.6745

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Keeps the scale positive when most sessions have exactly the same event rate.
_MIN_SPREAD = 0.25


def forecast_hourly_volume(
    events: DataFrame,
    start: datetime,
    training_weeks: int = 3,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Return n_actual, forecast and baseline per event type and hour of the week from `start`.

    The forecast is the weekday's median total times the hour's share of daily volume, both
    estimated from the `training_weeks` before `start`. Using the median keeps a one-off sale or
    outage from being treated as weekly seasonality. The baseline is the mean hourly count over
    the training period.
    """
    hourly_counts = _hourly_counts(
        events, to_millis(start), -training_weeks * WEEK_HOURS, event_types
    )
    training_count = F.when(F.col("hour") < 0, F.col("n_actual"))

    def window_by(*keys: str) -> WindowSpec:
        return Window.partitionBy("event_type", *keys)

    training_sum = F.sum(training_count)
    hour_share = F.try_divide(
        training_sum.over(window_by("hour_of_day")), training_sum.over(window_by())
    )
    weekday_median = F.median("day_total").over(window_by("weekday"))
    return (
        hourly_counts.withColumns(
            {
                "day": floor_div("hour", 24),
                "weekday": F.pmod(floor_div("hour", 24), F.lit(7)),
                "hour_of_day": F.pmod("hour", F.lit(24)),
            }
        )
        .withColumn("day_total", training_sum.over(window_by("day")))
        .select(
            "event_type",
            "hour",
            (F.col("hour") * HOUR_MS + to_millis(start)).alias("hour_start_ms"),
            "n_actual",
            F.coalesce(weekday_median * hour_share, F.lit(0.0)).alias("forecast"),
            F.avg(training_count).over(window_by()).alias("baseline"),
        )
        .where(F.col("hour") >= 0)
        .drop("hour")
    )


def _hourly_counts(
    events: DataFrame, start_ms: int, first_hour: int, event_types: Sequence[str]
) -> DataFrame:
    """Return n_actual per event type and hour offset from `start_ms`, zero-filling empty hours."""
    ensure_checkpoint_dir(events.sparkSession)
    event_ms = F.col("event_timestamp")
    in_range = event_ms.between(
        start_ms + first_hour * HOUR_MS, start_ms + WEEK_HOURS * HOUR_MS - 1
    )
    event_hours = events.where(
        F.col("event_type").isin(*event_types) & in_range
    ).select(
        "event_type",
        floor_div(event_ms - start_ms, HOUR_MS).alias("hour"),
        F.lit(1).alias("n"),
    )
    time_spine = events.sparkSession.range(
        first_hour, WEEK_HOURS, numPartitions=1
    ).select(F.explode(F.lit(list(event_types))), "id", F.lit(0))
    return (
        event_hours.union(time_spine)
        .groupBy("event_type", "hour")
        .agg(F.sum("n").alias("n_actual"))
        .checkpoint()
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the constant baseline per event type."""
    return forecasts.groupBy("event_type").agg(
        F.avg(F.abs(F.col("forecast") - F.col("n_actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("n_actual"))).alias("baseline_error"),
    )


def run_forecast_hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume per event type for the week after training."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    forecasts = forecast_hourly_volume(events, HOLDOUT_START)
    log.info("Forecast errors: %s", compute_forecast_errors(forecasts).collect())
    return forecasts.drop("baseline")


def detect_volume_anomalies(forecasts: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return drop or surge alerts for hours whose absolute robust z-score exceeds `threshold`.

    Residuals use the Anscombe transform to stabilize variance across small and large counts.
    The scale comes from the week's median absolute residual, so an outage cannot mask itself by
    inflating it, and is floored at the level of Poisson noise.
    """
    residual = 2 * (
        F.sqrt(F.col("n_actual") + 3 / 8) - F.sqrt(F.col("forecast") + 3 / 8)
    )
    scale = (
        F.median(F.abs("error")).over(Window.partitionBy("event_type"))
        / _NORMAL_MEDIAN_ERROR
    )
    return (
        forecasts.withColumn("error", residual)
        .withColumn("deviation", F.col("error") / F.greatest(scale, F.lit(1.0)))
        .where(F.abs("deviation") > threshold)
        .withColumn("alert", F.when(F.col("deviation") < 0, "drop").otherwise("surge"))
        .select(
            "event_type", "hour_start_ms", "n_actual", "forecast", "deviation", "alert"
        )
    )


def run_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect hourly drops and surges against each type's forecast in the week after training."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return detect_volume_anomalies(forecast_hourly_volume(events, HOLDOUT_START))


def compute_session_event_rate(events: DataFrame) -> DataFrame:
    """Compute n_events, active_minutes and events_per_minute for each session.

    Counting distinct timestamps deduplicates retries. Only minutes containing an event are
    active, so idle periods and clock skew have little effect on the rate.
    """
    return (
        events.where(
            F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
        )
        .groupBy("session_id", floor_div("event_timestamp", 60_000).alias("minute"))
        .agg(F.size(F.collect_set("event_timestamp")).alias("n_events"))
        .groupBy("session_id")
        .agg(F.sum("n_events").alias("n_events"), F.count("*").alias("active_minutes"))
        .withColumn("events_per_minute", F.col("n_events") / F.col("active_minutes"))
    )


@dataclass(frozen=True)
class NormalPace:
    """Robust location and scale of the log event rate (events per active minute).

    Both are estimated from session-level quartiles, so they are robust to crawlers regardless of
    event volume, as long as crawlers are a minority of sessions.
    """

    centre: float
    spread: float

    @classmethod
    def fit(cls, sessions: DataFrame) -> "NormalPace":
        """Fit on all `compute_session_event_rate` rows; assume two events per minute if empty."""
        quartiles = sessions.approxQuantile(
            "events_per_minute", [0.25, 0.5, 0.75], 0.001
        )
        q1, median, q3 = map(math.log, quartiles or [2, 2, 2])
        return cls(median, max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD))

    def flag(self, sessions: DataFrame, threshold: float = 3.5) -> DataFrame:
        """Add `score`, the z-score of the log event rate, and the `is_crawler` flag.

        The log of a count n has a sampling variance of about 1 / n. This is added to the fitted
        variance, so a short session needs a higher rate than a long one to be flagged.
        """
        stddev = F.sqrt(self.spread**2 + 1 / F.col("n_events"))
        z_score = (F.ln("events_per_minute") - self.centre) / stddev
        return sessions.withColumns(
            {"score": z_score, "is_crawler": z_score > threshold}
        )


def detect_crawlers(events: DataFrame) -> DataFrame:
    """Fit the event rate model on the sessions in `events`, then score them and flag crawlers."""
    ensure_checkpoint_dir(events.sparkSession)
    sessions = compute_session_event_rate(events).checkpoint()
    return NormalPace.fit(sessions).flag(sessions)


def exclude_crawler_sessions(
    events: DataFrame, scored_sessions: DataFrame
) -> DataFrame:
    """Filter out events from sessions flagged as crawlers."""
    crawlers = (
        scored_sessions.where(F.col("is_crawler"))
        .select("session_id")
        .hint("rebalance")
    )
    return events.join(crawlers, "session_id", "anti").select(*events.columns)


def compare_with_reviews(scored_sessions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count sessions by is_crawler and the majority verdict of their manual reviews.

    The verdict is crawler, person, disputed (a tie) or unreviewed.
    """
    vote = F.when(F.col("verdict") == "crawler", 1).when(
        F.col("verdict") == "person", -1
    )
    votes = reviews.groupBy("session_id").agg(F.sum(vote).alias("balance"))
    net_votes = F.col("balance")
    verdict = (
        F.when(net_votes > 0, "crawler")
        .when(net_votes < 0, "person")
        .when(net_votes == 0, "disputed")
        .otherwise("unreviewed")
    )
    return (
        scored_sessions.join(votes, "session_id", "left")
        .groupBy("is_crawler", verdict.alias("verdict"))
        .agg(F.count("*").alias("n_sessions"))
    )


def run_crawler_review_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the crawler model's predictions with manual reviews."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    reviews = spark.read.parquet(f"{sf_dir}/session_reviews.parquet")
    return compare_with_reviews(detect_crawlers(events), reviews)


def run_detect_crawler_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's event rate, anomaly score and crawler flag."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    return detect_crawlers(events)
