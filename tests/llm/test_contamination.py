import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_tuples

COLUMNS = "doc_id", "contaminated", "n_items", "item_id", "coverage"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def reference_greedy_tiling(item, text, min_match):
    """Repeatedly mark the longest common run of unmarked words, taking the leftmost on ties."""
    item = [*item, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while item[i + n] is not None and item[i + n] == text[t + n]:
                    n += 1
                best = (i, t, n) if n > best[2] else best
        i, t, n = best
        if n < min_match:
            return tiles
        item[i : i + n] = text[t : t + n] = [None] * n
        tiles.append(best)


WORD_HASH_LISTS = st.lists(st.sampled_from([-5, 1, 1 << 62]), max_size=40)


@settings(max_examples=500, deadline=None)
@given(WORD_HASH_LISTS, WORD_HASH_LISTS, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(item, text, min_match):
    assert contamination.greedy_string_tiling(
        item, text, min_match
    ) == reference_greedy_tiling(item, text, min_match)


def test_handles_reordered_matches_partial_matches_and_edge_cases(spark):
    words = [f"w{n}" for n in range(24)]
    item = " ".join(words)
    chunks = [" ".join(words[i : i + 8]) for i in (16, 0, 8)]
    items = [
        (3, item),
        (3, item),
        (4, item),
        (5, None),
        (6, "one"),
        (None, "这是一个测试问题"),
    ]
    contaminated = [
        f"{generate_prose(1, 100_000)} {item.upper().replace(' ', ', ')}",
        f" {generate_prose(2, 20)} ".join(chunks),
        f"“{' '.join(words[:12])}”",
        "好，这是一个测试问题。",
    ]
    clean = [
        " ".join(words[:11]),
        f"{chunks[0]} " * 9,
        " x ".join(words),
        *EDGE_CASE_TEXTS,
    ]
    id_edge_cases = [(None, item), (None, "a"), (1, contaminated[1])]
    docs = make_documents_df(spark, [*enumerate(contaminated + clean), *id_edge_cases])
    result = contamination.find_contamination(docs, make_benchmark_df(spark, items))
    assert collect_multiset(result.where(result.contaminated), *COLUMNS) == {
        (0, True, 2, 3, 1.0): 1,
        (1, True, 2, 3, 1.0): 2,
        (2, True, 2, 3, 0.5): 1,
        (3, True, 1, None, 1.0): 1,
        (None, True, 2, 3, 1.0): 1,
    }
    clean_df = contamination.drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "text") == Counter(
        (text,) for text in [*clean, "a"]
    )


def test_common_phrases_do_not_affect_results(spark, many_slices):
    rng = random.Random(0)
    common_phrase = "which of the following is true".split()
    items = [
        common_phrase + rng.choices("abcd", k=rng.randrange(3, 14)) for _ in range(30)
    ]
    texts = [
        common_phrase[rng.randrange(6) :] + rng.choices("abcd", k=25) for _ in range(40)
    ]
    expected = Counter()
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(n for *_, n in reference_greedy_tiling(item, text, 4)) / len(item)
            for item in items
        ]
        n_items = sum(coverage >= 0.5 for coverage in coverages)
        best = max(coverages)
        best_match = (
            (coverages.index(best), float(f"{best:.10g}")) if n_items else (None, None)
        )
        expected[doc_id, n_items > 0, n_items, *best_match] += 1
    result = contamination.find_contamination(
        make_documents_df(spark, list(map(" ".join, texts))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    assert collect_multiset(result, *COLUMNS) == expected


def test_flags_dataset_documents_containing_a_benchmark_item(spark, data_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_table_rows(data_dir, "benchmark")))
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_table_rows(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = contamination.run_contamination(spark, f"{data_dir}/sf0.01")
    assert dict(collect_tuples(result, "doc_id", "contaminated")) == expected and any(
        expected.values()
    )


def test_handles_empty_inputs(spark):
    benchmark_df = make_benchmark_df(spark, [(1, generate_prose(1, 20))])
    assert (
        contamination.find_contamination(
            make_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
    result = contamination.find_contamination(
        make_documents_df(spark, [generate_prose(1, 20)]), make_benchmark_df(spark, [])
    )
    assert collect_tuples(result, *COLUMNS) == [(0, False, 0, None, None)]


def test_frequent_item_is_counted_once_per_document(spark, many_slices, monkeypatch):
    monkeypatch.setattr(contamination, "_DOCS_PER_SHARE", {"seed": 7, "item": 4})
    items = [" ".join(f"i{item}w{n}" for n in range(30)) for item in range(2)]
    item_by_doc = {doc_id: 0 for doc_id in range(0, 90, 3)} | {1: 1}
    texts = [
        f"{generate_prose(n, 40)} {items[item_by_doc[n]] if n in item_by_doc else ''}"
        for n in range(90)
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    result = contamination.find_contamination(
        make_documents_df(spark, texts), benchmark_df
    ).collect()
    assert sorted((row.doc_id, row.n_items, row.item_id) for row in result) == [
        (n, int(n in item_by_doc), item_by_doc.get(n)) for n in range(90)
    ]
