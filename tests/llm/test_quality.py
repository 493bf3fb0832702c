import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset, make_df, get_executed_plan, collect_tuples


def reference_quality_metrics(text):
    words = re.findall(quality.WORD_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(quality.WORD_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    half_repeated = " ".join([f"w{n}" for n in range(25)] + ["a"] * 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c d",
        "x\nx\n \n \nx\r",
        half_repeated,
        f"{half_repeated} a",
    ]
    texts += [
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 150_000),
        "la " * 100_000,
    ]
    quality_df = quality.evaluate_quality(make_documents_df(spark, texts))
    actual = collect_multiset(
        quality_df, "doc_id", *quality.BASE_COLUMNS, "base_failed"
    )
    assert actual == Counter(
        (n, *reference_quality_metrics(text)) for n, text in enumerate(texts)
    )
    assert quality_df.where(F.col("base_failed") & F.col("kept")).isEmpty()


def test_stored_documents_match_reference_metrics_and_labels(spark, data_dir):
    quality_df = quality.run_quality_rules(spark, f"{data_dir}/sf0.01")
    assert "Python" not in get_executed_plan(quality_df)
    actual = {row[0]: row[1:] for row in collect_tuples(quality_df)}
    for doc in read_table_rows(data_dir, "documents"):
        assert actual[doc["doc_id"]][:6] == reference_quality_metrics(doc["text"])
    for label in read_table_rows(data_dir, "labels"):
        *_, base_failed, is_kept, _, converged = actual[label["doc_id"]]
        assert is_kept == (label["quality"] == 1 and not base_failed)
        assert converged is (None if base_failed else True)


def test_baselines_are_per_source_and_small_sources_shrink_to_parent(
    spark, many_slices
):
    def generate_table_text(seed):
        return generate_prose(seed, 120).replace(" ", " | ")

    rows = [(n, generate_prose(n, 120), "aa", "books") for n in range(450)]
    rows += [(1000 + n, generate_table_text(n), "aa", None) for n in range(100)]
    rows += [
        (2000, generate_table_text(1), "aa", "books"),
        (2001, generate_prose(1, 120), "aa", None),
    ]
    rows += [
        (2002, generate_table_text(2), "aa", "rare"),
        (2003, generate_prose(2, 120), None, "rare"),
    ]
    rows += [
        (None, generate_table_text(3), "aa", "books"),
        (None, generate_prose(3, 120), "aa", "books"),
        rows[0],
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [*range(450), *range(1000, 1100), 2003, None, 0]
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected
    )


def test_many_duplicates_do_not_make_other_documents_outliers(spark):
    texts = [generate_prose(0, 200)] * 300 + [
        generate_prose(n, 50 + 40 * n) for n in range(1, 40)
    ]
    assert collect_multiset(
        quality.evaluate_quality(make_documents_df(spark, texts)), "kept"
    ) == {(True,): len(texts)}


def test_mcd_estimate_matches_numpy_concentration_steps(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 6)) @ rng.normal(size=(6, 6)) * 5
    points[:400] += 200
    centre = np.median(points, axis=0)
    covariance = np.eye(6)
    for _ in range(50):
        squared_distances = (
            (points - centre) @ np.linalg.inv(covariance) * (points - centre)
        ).sum(axis=1)
        support = points[np.argsort(squared_distances)[:1500]]
        centre = support.mean(axis=0)
        covariance = quality.CONSISTENCY_FACTOR * np.cov(support.T, bias=True) + np.eye(
            6
        )

    schema = ", ".join(
        [
            "level int, group long",
            *(f"{feature} double" for feature in quality.FEATURES),
        ]
    )
    features_df = make_df(spark, schema, [(0, 0, *point) for point in points.tolist()])
    features_df = features_df.withColumns(
        dict.fromkeys(["parent", "word_noise", "line_noise"], F.lit(1))
    )
    (estimate,) = quality._fit_mcd(features_df, max_steps=30).collect()
    assert [
        estimate[f"centre_{feature}"] for feature in quality.FEATURES
    ] == pytest.approx(centre, abs=0.2)
    assert estimate.log_determinant == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.01
    )


def generate_catalogue_text(seed, uppercase_fraction, numeric_fraction):
    """Generate prose with some words uppercased and others replaced by equal-length numbers."""
    rng = random.Random(seed)
    words = generate_prose(seed, 400).split()
    indices = rng.sample(range(400), 400)
    for i in indices[: int(400 * uppercase_fraction)]:
        words[i] = words[i].upper()
    for i in indices[::-1][: int(400 * numeric_fraction)]:
        words[i] = "".join(rng.choices("0123456789", k=len(words[i])))
    return " ".join(words)


def plain_point(text):
    """Return the six quality features of a text and the sampling variance of each."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = (
        reference_quality_metrics(text)
    )
    n_lines = text.count("\n") + 6
    letters = [char for char in text if char.isalpha()]
    ratios = [n_symbols / word_chars, n_dup_lines / n_lines, n_repeat_words / n_words]
    ratios += [
        sum(map(str.isupper, letters)) / word_chars,
        1 - len(letters) / word_chars,
    ]
    sample_sizes = np.array([n_words, n_words, n_lines, n_lines, n_words, n_words])
    return [np.log(word_chars / n_words), *np.arcsin(np.sqrt(ratios))], 1 / (
        4 * sample_sizes
    )


def reference_mahalanobis_distances(points, centre, covariance):
    return np.sqrt(
        ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(axis=1)
    )


def reference_robust_estimate(points, variances, parent_estimate=None):
    """Run sort-based concentration steps, then shrink towards the parent estimate, if given."""
    n = len(points)
    variance_floor = np.diag(variances.mean(axis=0))
    centre, covariance = np.median(points, axis=0), variance_floor
    weights = np.clip(quality.SUPPORT_FRACTION * n - np.arange(n), 0, 1)
    for _ in range(30):
        sorted_points = points[
            np.argsort(reference_mahalanobis_distances(points, centre, covariance))
        ]
        centre = np.average(sorted_points, axis=0, weights=weights)
        covariance = (
            quality.CONSISTENCY_FACTOR
            * np.cov(sorted_points.T, aweights=weights, bias=True)
            + variance_floor
        )
    if parent_estimate is None:
        return centre, covariance, variance_floor
    group_weight = n**2 / (n**2 + quality.HALF_WEIGHT_SIZE**2)
    return [
        group_weight * a + (1 - group_weight) * b
        for a, b in zip((centre, covariance, variance_floor), parent_estimate)
    ]


def test_distances_match_numpy_and_detect_multivariate_outlier(spark):
    fractions = np.random.default_rng(0).uniform(0.1, 0.7, 300) ** 2
    rows = [
        (generate_catalogue_text(n, fraction, fraction), "aa", "parts")
        for n, fraction in enumerate(fractions)
    ]
    rows += [(generate_catalogue_text(300, 0.35, 0.04), "aa", "parts")]
    rows += [
        (generate_catalogue_text(n, 0.2, 0.2), "aa", f"shop{n % 3 % 2}")
        for n in range(301, 330)
    ]
    rows += [
        (generate_prose(n, 60 + n % 200, "bb"), "bb", "books") for n in range(330, 400)
    ]
    docs_df = make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    actual = quality.evaluate_quality(docs_df).orderBy("doc_id").collect()

    texts, langs, sources = map(np.array, zip(*rows))
    points, variances = map(np.array, zip(*map(plain_point, texts)))
    corpus_estimate = reference_robust_estimate(points, variances)
    expected = np.zeros(len(rows))
    for lang, source in set(zip(langs, sources)):
        lang_estimate = reference_robust_estimate(
            points[langs == lang], variances[langs == lang], corpus_estimate
        )
        group_mask = (langs == lang) & (sources == source)
        centre, covariance, variance_floor = reference_robust_estimate(
            points[group_mask], variances[group_mask], lang_estimate
        )
        for n in np.flatnonzero(group_mask):
            excess_variance = np.maximum(np.diag(variances[n]) - variance_floor, 0)
            expected[[n]] = reference_mahalanobis_distances(
                points[[n]], centre, covariance + excess_variance
            )
    assert [row.distance for row in actual] == pytest.approx(
        expected, rel=0.02, abs=0.05
    )

    assert [row.doc_id for row in actual if not row.kept] == [300]
    low, high = np.quantile(points[:300], [0.01, 0.99], axis=0)
    assert ((low <= points[300]) & (points[300] <= high)).all()


def test_filtering_results_does_not_inline_covariance_expressions(spark):
    quality_df = quality.evaluate_quality(
        make_documents_df(spark, [generate_prose(n, 80) for n in range(5)] + [None])
    )
    rejected_df = quality_df.where(~F.col("kept"))
    assert "covariance" not in get_executed_plan(rejected_df)
    assert collect_tuples(rejected_df, "doc_id") == [(5,)]


def test_reports_non_convergence_at_max_steps(spark, caplog):
    docs_df = make_documents_df(spark, [generate_prose(n, 80) for n in range(5)])
    assert collect_multiset(
        quality.evaluate_quality(docs_df, max_steps=1), "converged"
    ) == {(False,): 5}
    assert "3 of 3 estimates still changed" in caplog.text


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_input_with_no_documents_to_fit(spark, texts):
    assert collect_tuples(
        quality.evaluate_quality(make_documents_df(spark, texts)), "kept"
    ) == [(False,)] * len(texts)
