import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset, make_df


def reference_remove_repeats(texts, length):
    """Yield (byte count, removed spans, retained bytes) for each text by counting all windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        encoded[i : i + length]
        for encoded in encoded_texts
        for i in range(len(encoded) - length + 1)
    )
    for data in encoded_texts:
        keep_mask = bytearray(b"\1" * len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield len(data), spans, bytes(compress(data, keep_mask))


def assert_matches_reference(spark, rows, length, **options):
    actual = repeats.remove_repeats(
        make_documents_df(spark, rows), length, **options
    ).collect()
    expected = reference_remove_repeats([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_lcp_match_naive_reference(seed):
    rng = random.Random(seed)
    pattern = rng.choices(
        range(1, rng.choice([2, 3, 4, 200])), k=rng.choice([0, 1, 7, 300, 2000])
    )
    text = bytes(pattern * rng.choice([1, 3]) + [1] * rng.choice([0, 400]) + [0])
    symbols = np.frombuffer(text, np.uint8).astype(np.int16)
    suffix_array = repeats.suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    lcp_lengths = repeats.permuted_lcp(symbols, predecessors)
    for offset in rng.sample(range(len(text) - 1), min(len(text) - 1, 100)):
        assert lcp_lengths[offset] == len(
            os.path.commonprefix([text[offset:], text[predecessors[offset] :]])
        )


@pytest.mark.parametrize("max_anchor_bytes", [0, 2000, 1 << 30])
def test_handles_boundaries_duplicates_and_edge_case_rows(
    spark, no_broadcasts, max_anchor_bytes
):
    a, b, c, shared = (generate_prose(seed, 100) for seed in range(4))
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{a[:199]}1",
        f"2{a[:199]}2",
        f"3{b[:200]}3",
        b[:200],
        c[:150],
        c[150:],
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "ab" * 101,
        "la " * 3000,
        f"é{'ü' * 99}ö",
        f"©{'ü' * 99}ä",
    ]
    texts += [
        f"{generate_prose(n, 30)} {shared} {generate_prose(-n - 99, 30)}"
        for n in range(10, 50)
    ]
    texts += [
        replace_random_words(generate_prose(5, 300), seed, 3) for seed in range(10)
    ]
    rows = [
        *enumerate(texts),
        (None, c),
        (None, generate_prose(6, 90)),
        (0, generate_prose(7, 90) * 2),
    ]
    rows += [(500, generate_prose(8, 90))] * 2
    assert_matches_reference(spark, rows, 200, max_anchor_bytes=max_anchor_bytes)


@pytest.mark.parametrize("length", [8, 13, 50])
def test_short_windows_over_small_alphabet_match_reference(spark, length):
    rng = random.Random(length)
    fragments = ["a", "b", "c", "é"] if length < 50 else ["abababab", "aaaaaaa", "c"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(100)
    ]
    assert_matches_reference(spark, rows, length, max_anchor_bytes=20 * length)


def test_shard_size_is_bounded_for_frequent_short_passage(spark, monkeypatch):
    original_search = repeats._search_shards
    max_shard_sizes = []

    def search_spy(runs_df, min_length):
        shard_sizes_df = runs_df.groupBy("home").agg(
            F.sum(F.length("data")).alias("n_bytes")
        )
        max_shard_sizes.append(shard_sizes_df.agg(F.max("n_bytes")).first()[0] or 0)
        return original_search(runs_df, min_length)

    monkeypatch.setattr(repeats, "_search_shards", search_spy)
    # The passage is shorter than a window, so its anchors group texts that mostly have no repeats.
    passage = generate_prose(0, 50)[:185]
    rows = [
        (n, f"{generate_prose(n % 290 + 1, 40)}{passage}{generate_prose(n + 1000, 40)}")
        for n in range(300)
    ]
    assert_matches_reference(spark, rows, 200, max_anchor_bytes=500)
    assert len(max_shard_sizes) > 2
    assert max(max_shard_sizes) <= 500 * repeats._ANCHORS_PER_SHARD


def test_each_duplicate_of_hot_anchor_run_adds_one_range(spark):
    data = generate_prose(0, 100).encode()[:330]
    n_copies = 200
    schema = "key long, doc_id long, home long, start int, data binary, copies int"
    runs_df = make_df(
        spark, schema, [(n, n or None, 0, n + 7, data, 1) for n in range(n_copies)]
    )
    ranges = repeats._search_hot_anchors(
        runs_df, 200, 198, max_shard_bytes=300
    ).collect()
    assert {
        (row.key, offset) for row in ranges for offset in range(row.start, row.end)
    } == {(n, n + 7 + offset) for n in range(n_copies) for offset in range(len(data))}
    assert len(ranges) <= n_copies + len(data) - 200


def test_finds_repeats_across_chunk_boundaries(spark):
    long_text = generate_prose(1, 60_000)
    rows = [
        (1, long_text),
        (2, long_text[65_400:65_800]),
        (3, long_text[131_072:131_272]),
        (4, "x" * 150_000),
    ]
    assert_matches_reference(spark, rows, 200)


def test_repeat_removal_matches_reference_on_stored_documents(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "sf0.001")
    expected = reference_remove_repeats([doc["text"] for doc in docs], 200)
    assert collect_multiset(
        repeats.run_remove_repeats(spark, f"{data_dir}/sf0.001")
    ) == Counter(
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc, (n_bytes, spans, retained) in zip(docs, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).collect() == []
