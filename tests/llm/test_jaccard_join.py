import itertools
import random
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import jaccard_join
from clickmill.llm.jaccard_join import (
    JaccardSimilarity,
    TileIndex,
    join_similar,
    run_jaccard_join,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset


def reference_shingles(text: str | None, n_words: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words, 0) + 1) if words else ()
    return frozenset(tuple(words[i : i + n_words]) for i in starts)


def reference_components(rows: list[tuple], n_words: int, min_percent: int) -> Counter:
    """Compute the expected (doc_id, n_shingles, component_id) rows by comparing all pairs."""
    shingle_sets = [reference_shingles(text, n_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return Counter(
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for label, shingles, (doc_id, _) in zip(labels, shingle_sets, rows)
    )


def make_near_threshold_texts() -> list[str]:
    """Generate near-duplicates, edit chains and templated pages, many near the threshold."""
    rng, texts = random.Random(0), []
    for cluster in range(12):
        base = generate_prose(cluster, rng.choice([8, 40, 150, 400]))
        texts += [
            replace_random_words(base, n, rng.randint(0, len(base.split()) // 25))
            for n in range(14)
        ]
        texts += [" ".join(base.split()[: -n or None]) for n in range(0, 40, 9)]
    for step in range(25):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_prose(50, 200), step, 3
            )
        )
    sentences = [generate_prose(100 + n, 10) for n in range(9)]
    texts += [
        " ".join([generate_prose(60, 200), *rng.sample(sentences, 4)])
        for _ in range(70)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "n_words, min_percent, block_shingles, counter_bits",
    [(4, 85, 100_000, 16), (5, 80, 1500, 3), (1, 60, 2000, 10), (3, 100, 1, 10)],
)
def test_components_match_brute_force(
    spark, no_broadcasts, n_words, min_percent, block_shingles, counter_bits
):
    rows = list(enumerate(make_near_threshold_texts()))
    result = join_similar(
        make_documents_df(spark, rows),
        n_words,
        min_percent,
        block_shingles,
        counter_bits,
    )
    assert collect_multiset(result) == reference_components(rows, n_words, min_percent)


def test_dataset_components_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_multiset(
        run_jaccard_join(spark, f"{data_dir}/sf0.01")
    ) == reference_components(rows, 4, 85)


def test_handles_edge_case_rows(spark):
    text = generate_prose(1, 80)
    long_text = generate_prose(2, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (None, text),
            (40, text.upper()),
            (40, text.upper()),
            (40, generate_prose(3, 80)),
        ],
        *[
            (None, "alone"),
            (51, long_text),
            (50, replace_random_words(long_text, 0, 100)),
        ],
    ]
    assert collect_multiset(
        join_similar(make_documents_df(spark, rows))
    ) == reference_components(rows, 5, 80)
    assert join_similar(make_documents_df(spark, [])).count() == 0


def test_filters_keep_all_matches_and_suffix_filter_prunes_candidates(monkeypatch):
    texts = [text for text in make_near_threshold_texts() if text]
    index = TileIndex(
        [text.encode() for text in texts],
        JaccardSimilarity(4, 85),
        np.zeros(1, np.uint32),
    )

    def get_candidate_pairs():
        later_row_masks = (np.arange(len(texts)) > row for row in range(len(texts)))
        return {
            (a, b)
            for a, mask in enumerate(later_row_masks)
            for b in index.candidates(a, mask)[0]
        }

    all_pairs = itertools.combinations(range(len(texts)), 2)
    matching_pairs = {pair for pair in all_pairs if index.are_linked(*pair)}
    filtered_pairs = get_candidate_pairs()
    monkeypatch.setattr(index, "_suffix_bound", lambda row, *_: index.sizes[row])
    assert matching_pairs <= filtered_pairs < get_candidate_pairs()


def test_large_near_duplicate_cluster_creates_no_pool_tiles(spark, monkeypatch):
    original_pool_tiles = jaccard_join._pool_tiles
    tiles = []
    monkeypatch.setattr(
        jaccard_join,
        "_pool_tiles",
        lambda *args: tiles.append(original_pool_tiles(*args)) or tiles[0],
    )
    base = generate_prose(0, 200)
    docs = make_documents_df(spark, [base, *(f"{base} tail{n}" for n in range(3000))])
    assert collect_multiset(
        join_similar(docs, block_shingles=20_000), "component_id"
    ) == {(0,): 3001}
    assert tiles[0].count() == 0
