"""Quality filtering: reject documents whose features are outliers for their language and source.

Low-quality documents would bias the sample mean and covariance. The minimum covariance
determinant (MCD) estimator uses only the most concentrated 75% of each group, and is fitted with
the concentration steps (C-steps) of Rousseeuw and Van Driessen (Technometrics, 1999). As in
Boudt et al. (Statistics and Computing, 2020), it is regularised, because many features are
exactly zero in most clean text: each variance is increased by the group's mean sampling variance,
or by the document's own if it is short. Each source's estimate is shrunk towards its language's,
and each language's towards the corpus estimate, with stronger shrinkage for smaller groups.

All computation, including the linear algebra, uses Column expressions, so the estimates stay in a
DataFrame and scale to any number of groups. The text is read once and never shuffled; each C-step
is one partial aggregation.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.operators.ordering import broadcast_if_small, materialize_and_count
from clickmill.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature to its sampling variance column. The sampling unit is the word for
# character features and the line for repetition features.
FEATURE_NOISE = {
    "word_length": "word_noise",
    "symbols": "word_noise",
    "dup_lines": "line_noise",
    "repeat_words": "line_noise",
    "capitals": "word_noise",
    "non_letters": "word_noise",
}
FEATURES = tuple(FEATURE_NOISE)
FEATURE_PAIRS = tuple(
    (a, b) for row, a in enumerate(FEATURES) for b in FEATURES[: row + 1]
)

# The fraction of each group used for its estimate, and the factor that corrects for trimming
# the rest of a six-dimensional normal distribution.
SUPPORT_FRACTION = 0.75
CONSISTENCY_FACTOR = 1.3616

# Square root of the 99.99th percentile of chi-squared with six degrees of freedom.
MAX_DISTANCE = 5.278

# Group size at which a group's own estimate and its parent's have equal weight.
HALF_WEIGHT_SIZE = 30

# Each estimate takes 300 bytes. Above this limit, use a shuffle join and let Spark split
# skewed partitions.
_MAX_BROADCAST_GROUPS = 200_000

_NOISE_COLUMNS = ("word_noise", "line_noise")
_GROUP_COLUMNS = ("level", "group", "parent", "n_docs", *_NOISE_COLUMNS)
_CENTRE_COLUMNS = tuple(f"centre_{a}" for a in FEATURES)
_COVARIANCE_COLUMNS = tuple(f"covariance_{a}_{b}" for a, b in FEATURE_PAIRS)

_BINS_PER_LOG_UNIT = 64
_LOG_DETERMINANT_TOLERANCE = 1e-3


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    half_weight_size: float = HALF_WEIGHT_SIZE,
    max_steps: int = 20,
) -> DataFrame:
    """Evaluate the quality of each row of `docs` (doc_id, text, lang, source).

    Returns doc_id, the BASE_COLUMNS, `base_failed`, `kept`, the Mahalanobis `distance`, whether
    the underlying estimates `converged` within `max_steps`, and a `fingerprint` that distinguishes
    rows with duplicate or null ids. Null, empty, short and mostly repeated texts fail the base
    rule; they get a null distance and are excluded from fitting. All other texts are scored
    without truncation and kept if their distance is at most `max_distance`.

    A group of n such documents gives its own estimate the weight n^2 / (n^2 + half_weight_size^2).
    A null language or source forms its own group. Duplicate rows all count and get the same result.
    Other columns are ignored, and empty input produces an empty result.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be positive.")
    ensure_checkpoint_dir(docs.sparkSession)
    features_df = _compute_features(docs).checkpoint()
    has_distance = ~F.col("base_failed")
    points = (
        features_df.where(has_distance)
        .select("*", F.posexplode("groups").alias("level", "group"))
        .withColumn("parent", F.get("groups", F.col("level") - 1))
    )
    estimates = _shrink_estimates(_fit_mcd(points, max_steps), half_weight_size)
    distance = F.when(has_distance, F.sqrt(_squared_distance()))
    scored_df = (
        features_df.withColumnsRenamed({name: f"own_{name}" for name in _NOISE_COLUMNS})
        .join(estimates, F.element_at("groups", -1) == estimates.group, "left")
        .withColumns({f"covariance_{a}_{a}": _document_variance(a) for a in FEATURES})
        .transform(_cholesky_step())
    )
    # Checkpoint the distances to block predicate pushdown. Spark would otherwise inline the whole
    # factorisation into a caller's filter, producing an expression too large to plan.
    scored_df = scored_df.select(
        "doc_id",
        *BASE_COLUMNS,
        "base_failed",
        distance.alias("distance"),
        F.when(has_distance, F.col("converged")).alias("converged"),
        "fingerprint",
    ).checkpoint()
    return scored_df.select(
        "doc_id",
        *BASE_COLUMNS,
        "base_failed",
        F.coalesce(F.col("distance") <= max_distance, F.lit(False)).alias("kept"),
        F.round("distance", 6).alias("distance"),
        "converged",
        "fingerprint",
    )


def drop_low_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    rejected_df = broadcast_if_small(
        evaluate_quality(docs, max_distance)
        .where(~F.col("kept"))
        .select(F.struct("doc_id", "fingerprint").alias("row"))
        .distinct()
    )
    join_key = F.struct(
        docs.doc_id, F.xxhash64(docs.text, docs.lang, docs.source).alias("fingerprint")
    )
    return docs.join(rejected_df, join_key == rejected_df.row, "left_anti")


def _compute_features(docs: DataFrame) -> DataFrame:
    """Compute each document's counts, features and group keys (corpus, language, source)."""
    text, words, trigrams, starts = map(F.col, ("text", "words", "windows", "starts"))
    language_key = (F.col("lang").isNull(), F.col("lang"))
    group_keys = [
        F.lit(0),
        F.xxhash64(*language_key),
        F.xxhash64(*language_key, F.isnull("source"), "source"),
    ]
    n_words = F.size(words)

    def equals(left: Column, right: Column) -> Column:
        return (left.a == right.a) & (left.b == right.b) & (left.c == right.c)

    # Sorting a text's word trigrams makes duplicates adjacent. The last two are padded with
    # nulls, so they never match.
    indexed_trigrams = F.arrays_zip(
        words.alias("a"),
        F.slice(words, 2, n_words).alias("b"),
        F.slice(words, 3, n_words).alias("c"),
        F.sequence(F.lit(1), n_words).alias("start"),
    )
    repeated_trigrams = F.filter(
        trigrams,
        lambda t, i: equals(t, F.get(trigrams, i - 1))
        | equals(t, F.get(trigrams, i + 1)),
    )
    coverage_increments = F.transform(
        starts, lambda pos, i: F.least(F.lit(3), pos - F.get(starts, i - 1))
    )
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            coverage_increments, F.lit(0), lambda acc, n: acc + n
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
    }
    counts_df = (
        docs.select(
            "doc_id",
            F.xxhash64("text", "lang", "source").alias("fingerprint"),
            F.array(*group_keys).alias("groups"),
            F.coalesce(text, F.lit("")).alias("text"),
        )
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", F.sort_array(indexed_trigrams))
        .withColumn("starts", F.sort_array(repeated_trigrams.start))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
    )

    def arcsine_sqrt(numerator: str, denominator: Column) -> Column:
        """Apply the variance-stabilising arcsine square root transform to a proportion."""
        return F.asin(F.sqrt(F.least(F.try_divide(numerator, denominator), F.lit(1.0))))

    # Smooth the line count so that one duplicate does not dominate a text with few lines.
    word_chars = F.col("word_chars")
    smoothed_n_lines = F.col("n_lines") + 5
    features = {
        "word_length": F.log(F.try_divide(word_chars, "n_words")),
        "symbols": arcsine_sqrt("n_symbols", word_chars),
        "dup_lines": arcsine_sqrt("n_dup_lines", smoothed_n_lines),
        "repeat_words": arcsine_sqrt("n_repeat_words", F.col("n_words")),
        "capitals": arcsine_sqrt("n_capitals", word_chars),
        "non_letters": arcsine_sqrt("n_non_letters", word_chars),
    }
    mostly_repeated = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.select(
        "doc_id",
        "fingerprint",
        "groups",
        *BASE_COLUMNS,
        ((F.col("n_words") < MIN_WORDS) | mostly_repeated).alias("base_failed"),
        *(features[name].alias(name) for name in FEATURES),
        # An arcsine-transformed proportion of n trials has variance 1 / (4n). The same holds
        # approximately for log word length.
        F.try_divide(F.lit(0.25), "n_words").alias("word_noise"),
        (0.25 / smoothed_n_lines).alias("line_noise"),
    )


def _fit_mcd(points: DataFrame, max_steps: int) -> DataFrame:
    """Fit the MCD centre and covariance of each group, and report whether the fit `converged`.

    Starts from the medians and iterates until no group's determinant decreases, up to `max_steps`.
    """
    # Rounding limits each median to a few thousand distinct values to count.
    medians = [F.median(F.round(a, 3)).alias(f"centre_{a}") for a in FEATURES]
    noise_means = [F.avg(name).alias(name) for name in _NOISE_COLUMNS]
    initial_factor = {
        f"factor_{a}_{b}": F.sqrt(FEATURE_NOISE[a]) if a == b else F.lit(0.0)
        for a, b in FEATURE_PAIRS
    }
    estimates, n_groups = materialize_and_count(
        points.groupBy("level", "group", "parent")
        .agg(F.count("*").alias("n_docs"), *noise_means, *medians)
        .withColumns(initial_factor | {"log_determinant": F.lit(float("inf"))}),
        F.lit(True),
    )
    points = points.select("group", *FEATURES)
    apply_c_step = _concentration_step()
    for _ in range(max_steps):
        lookup_df = (
            F.broadcast(estimates) if n_groups <= _MAX_BROADCAST_GROUPS else estimates
        )
        updated_estimates = apply_c_step(points.join(lookup_df, "group"))
        estimates, n_unconverged = materialize_and_count(
            updated_estimates, ~F.col("converged")
        )
        if not n_unconverged:
            return estimates
    log.warning(
        "%d of %d estimates still changed in step %d.",
        n_unconverged,
        n_groups,
        max_steps,
    )
    return estimates


def _concentration_step() -> Callable[[DataFrame], DataFrame]:
    """Return a transform that re-estimates each group from the points nearest to its centre.

    Points are aggregated into narrow distance bins to avoid sorting large groups. The bin at the
    support boundary gets a fractional weight, which also treats tied points equally.
    """
    sums = {a: F.sum(a) for a in FEATURES}
    sums |= {f"{a}_{b}": F.sum(F.col(a) * F.col(b)) for a, b in FEATURE_PAIRS}
    sum_columns = [expr.alias(name) for name, expr in sums.items()]
    distance_bin = F.floor(F.log1p(_squared_distance()) * _BINS_PER_LOG_UNIT)
    group_window = Window.partitionBy("group")
    bin_size = F.col("size")
    weight = F.col("share")
    n_closer = F.sum(bin_size).over(group_window.orderBy("shell")) - bin_size
    remaining_support = SUPPORT_FRACTION * F.sum(bin_size).over(group_window) - n_closer
    means = [
        (F.sum(weight * F.col(name)) / F.sum(weight * bin_size)).alias(name)
        for name in sums
    ]

    def compute_covariance(a: str, b: str) -> Column:
        covariance = CONSISTENCY_FACTOR * (F.col(f"{a}_{b}") - F.col(a) * F.col(b))
        return covariance + F.col(FEATURE_NOISE[a]) if a == b else covariance

    moments = [F.col(a).alias(f"centre_{a}") for a in FEATURES]
    moments += [
        compute_covariance(a, b).alias(f"covariance_{a}_{b}") for a, b in FEATURE_PAIRS
    ]
    factorise = _cholesky_step()
    log_det_decrease = F.col("before") - F.col("log_determinant")
    return lambda points: (
        points.groupBy(
            *_GROUP_COLUMNS,
            F.col("log_determinant").alias("before"),
            distance_bin.alias("shell"),
        )
        .agg(F.count("*").alias("size"), *sum_columns)
        .withColumn("share", F.least(remaining_support / bin_size, F.lit(1.0)))
        .where(weight > 0)
        .groupBy(*_GROUP_COLUMNS, "before")
        .agg(*means)
        .select(*_GROUP_COLUMNS, "before", *moments)
        .transform(factorise)
        .withColumn("converged", log_det_decrease <= _LOG_DETERMINANT_TOLERANCE)
        .drop("before")
    )


def _cholesky_step() -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each covariance matrix's Cholesky factor and log determinant."""

    def compute_residual(a: str, b: str) -> Column:
        preceding_features = FEATURES[: FEATURES.index(b)]
        dot_product = sum(
            F.col(f"factor_{a}_{c}") * F.col(f"factor_{b}_{c}")
            for c in preceding_features
        )
        return F.col(f"covariance_{a}_{b}") - dot_product

    projections = []
    for i, b in enumerate(FEATURES):
        pivot = F.sqrt(compute_residual(b, b))
        projections.append(
            {f"factor_{a}_{b}": compute_residual(a, b) / pivot for a in FEATURES[i:]}
        )
    projections.append(
        {"log_determinant": 2 * sum(F.log(f"factor_{a}_{a}") for a in FEATURES)}
    )
    return lambda estimates: reduce(
        lambda df, columns: df.withColumns(columns), projections, estimates
    )


def _shrink_estimates(estimates: DataFrame, half_weight_size: float) -> DataFrame:
    """Return source estimates shrunk towards their language's, itself shrunk towards the corpus.

    A few outliers can dominate a very small group, so its weight scales with its size squared.
    """
    weight = F.pow("n_docs", 2) / (F.pow("n_docs", 2) + half_weight_size**2)
    shrinkage_exprs = {
        name: weight * F.col(name) + (1 - weight) * F.col(f"prior.{name}")
        for name in (*_CENTRE_COLUMNS, *_COVARIANCE_COLUMNS, *_NOISE_COLUMNS)
    }
    shrinkage_exprs["converged"] = F.col("converged") & F.col("prior.converged")
    shrunk_df = estimates.where(F.col("level") == 0)
    for level in (1, 2):
        priors_df = shrunk_df.select(
            F.col("group").alias("parent"), F.struct(*shrinkage_exprs).alias("prior")
        )
        shrunk_df = estimates.where(F.col("level") == level).join(priors_df, "parent")
        shrunk_df = shrunk_df.withColumns(shrinkage_exprs)
    return broadcast_if_small(
        shrunk_df.select("group", *shrinkage_exprs), _MAX_BROADCAST_GROUPS
    )


def _document_variance(a: str) -> Column:
    """Return the group variance of feature `a` plus the document's excess sampling variance."""
    excess_variance = F.col(f"own_{FEATURE_NOISE[a]}") - F.col(FEATURE_NOISE[a])
    return F.col(f"covariance_{a}_{a}") + F.greatest(excess_variance, F.lit(0.0))


def _squared_distance() -> Column:
    """Compute the squared Mahalanobis distance to the group centre by forward substitution."""
    whitened: dict[str, Column] = {}
    for a in FEATURES:
        dot_product = sum(F.col(f"factor_{a}_{b}") * z for b, z in whitened.items())
        whitened[a] = (F.col(a) - F.col(f"centre_{a}") - dot_product) / F.col(
            f"factor_{a}_{a}"
        )
    return sum(F.pow(z, 2) for z in whitened.values())


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and quality result for every document in `sf_dir`."""
    return evaluate_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop(
        "fingerprint"
    )
