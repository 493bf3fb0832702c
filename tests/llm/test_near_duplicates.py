import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickmill.llm import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_components(texts: dict, n_words, min_percent):
    """Compute the expected (doc_id, n_shingles, component_id, kept) rows by comparing all pairs."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - n_words, 0) + 1) if words else ()
        shingle_sets[doc_id] = {" ".join(words[i : i + n_words]) for i in starts}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b)) > 0:
            if 100 * len(a & b) >= min_percent * len(a | b):
                merged = components[id_a] | components[id_b]
                components |= dict.fromkeys(merged, merged)
    return Counter(
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in shingle_sets
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(1 << 64, size=4000, dtype=np.uint64)
    minhash = near_duplicates.CirculantMinHash(n_bands=400)
    matches = minhash.signature(hashes[:3000]) == minhash.signature(hashes[1000:])
    assert matches.mean() == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize("block_shingles", [4000, 150_000])
def test_large_cluster_near_threshold_matches_brute_force(
    spark, many_slices, block_shingles
):
    cluster = [
        replace_random_words(generate_prose(1, 120), seed, seed % 7)
        for seed in range(250)
    ]
    cluster += [
        replace_random_words(text, seed, 2) for seed, text in enumerate(cluster[::3])
    ]
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[i : i + 100]) for i in range(0, 300, 5)]
    # Sets of 17 and 20 shingles exactly meet the threshold; sets of 20 and 24 fall just below it.
    boundary_cases = [" ".join(string.ascii_lowercase[: n + 2]) for n in (17, 20, 24)]
    extra_cases = [
        "ONE  two",
        "É a b",
        "é a b",
        "",
        None,
        generate_prose(2, 80_000),
        generate_prose(2, 80_000)[50:],
    ]
    texts = [
        *reversed(cluster),
        *chain,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        *extra_cases,
    ]
    result = near_duplicates.group_near_duplicates(
        make_documents_df(spark, texts), 3, 85, block_shingles=block_shingles
    )
    assert collect_multiset(result, *COLUMNS) == reference_components(
        dict(enumerate(texts)), 3, 85
    )


def make_templated_page(page, n_unique_words):
    """Build a page from a shared 200-word template and `n_unique_words` page-specific words."""
    return " ".join(
        [
            *(f"t{n}" for n in range(200)),
            *(f"p{page}w{n}" for n in range(n_unique_words)),
        ]
    )


def test_templated_page_components_match_brute_force(spark, many_slices, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MATES_PER_SHARE", 100)
    # Two pages are near-duplicates if they have at most 34 page-specific words combined.
    texts = [make_templated_page(page, 16 + page % 25) for page in range(300)]
    texts += [make_templated_page(page, 20 + page % 50) for page in range(0, 300, 7)]
    texts += [
        text.split(maxsplit=1 + page % 30)[-1] for page, text in enumerate(texts[::5])
    ]
    result = near_duplicates.group_near_duplicates(
        make_documents_df(spark, texts), 3, 85, block_shingles=2000
    )
    assert collect_multiset(result, *COLUMNS) == reference_components(
        dict(enumerate(texts)), 3, 85
    )


def test_pages_that_share_only_a_template_are_not_compared(spark, monkeypatch):
    def fail_if_called(tile, shingle_words, min_percent):
        raise AssertionError("Pages were compared with each other.")

    monkeypatch.setattr(near_duplicates, "_link_tile", fail_if_called)
    monkeypatch.setattr(near_duplicates, "_FEW_BLOCKS", 0)
    docs = make_documents_df(
        spark, [make_templated_page(page, 18 + page % 20) for page in range(400)]
    )
    assert collect_multiset(
        near_duplicates.group_near_duplicates(docs, 3, 85), "kept"
    ) == {(True,): 400}


def test_groups_pages_with_recurring_differences_without_blockwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(tile, shingle_words, min_percent):
        raise AssertionError("A crowd was compared block by block.")

    monkeypatch.setattr(near_duplicates, "_link_tile", fail_if_called)
    monkeypatch.setattr(near_duplicates, "_FEW_BLOCKS", 0)
    rng = random.Random(0)
    sentences = [" ".join(f"s{n}w{w}" for w in range(10)) for n in range(30)]
    texts = [
        " ".join([make_templated_page(0, 0), *rng.sample(sentences, 4)])
        for _ in range(400)
    ]
    result = near_duplicates.group_near_duplicates(
        make_documents_df(spark, texts), 3, 85
    )
    assert collect_multiset(result, *COLUMNS) == reference_components(
        dict(enumerate(texts)), 3, 85
    )


def test_dataset_components_match_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    result = near_duplicates.run_near_duplicates(spark, f"{data_dir}/sf0.01")
    assert collect_multiset(result) == reference_components(texts, 3, 85)


def test_keeps_exactly_one_row_per_component(spark):
    a, b, c, d = (generate_prose(seed, 200) for seed in range(4))
    rows = [(5, a, "cc"), (5, a, "aa"), (5, a, "aa"), (5, a, "bb")]
    rows += [
        (6, replace_random_words(a, 0, 1)),
        (None, a),
        (None, b),
        (None, replace_random_words(b, 0, 1)),
    ]
    rows += [
        (7, c),
        (7, replace_random_words(c, 0, 1)),
        (7, d),
        (8, None),
        (9, None),
        (10, replace_random_words(d, 0, 30)),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (5,): 1,
        (None,): 1,
        (7,): 2,
        (8,): 1,
        (9,): 1,
        (10,): 1,
    }
    assert collect_multiset(deduplicated_df.where("doc_id = 5"), "lang") == {("aa",): 1}


def test_handles_empty_input(spark):
    assert (
        near_duplicates.drop_near_duplicates(make_documents_df(spark, [])).collect()
        == []
    )
