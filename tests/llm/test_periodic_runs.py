import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickmill.llm.periodic_runs import collapse_runs, summarize_runs, z_function
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset, collect_tuples


def reference_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(len(words) - period + 1):
            if end == len(words) - period or words[end] != words[end + period]:
                if end - start + period >= max(min_words, 2 * period):
                    min_periods.setdefault((start, end - start + period), period)
                start = end + 1
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def reference_collapse_runs(text: str | None, min_words: int = 12) -> tuple[list, str]:
    words = (text or "").encode().split()
    runs = reference_runs(words, min_words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        runs,
        b" ".join(word for i, word in enumerate(words) if i not in dropped).decode(),
    )


def reference_summary(doc_id: int | None, text: str | None) -> tuple:
    runs, collapsed = reference_collapse_runs(text)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
    exponent = 1000 * longest[1] // longest[2] if runs else None
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(part.encode()).hexdigest() for part in (serialized_runs, collapsed)
    )
    return doc_id, len(runs), *longest, exponent, *digests


def looping(seed: int) -> str:
    """Generate text from a tiny vocabulary, with nested runs of many different periods."""
    rng, words = random.Random(seed), []
    while len(words) < 250:
        words += rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 9))
        unit = words[-rng.randint(1, 90) :]
        words += (unit * 4)[: rng.randint(0, 3 * len(unit))]
    return " ".join(words)


def collect_collapsed_runs(docs, **options) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.runs)), row.text)
        for row in collapse_runs(docs, **options).collect()
    )


@given(st.lists(st.integers(0, 2), max_size=40))
def test_z_function_returns_common_prefix_lengths(items):
    def common_prefix_length(start):
        suffix = items[start:]
        return max(n for n in range(len(suffix) + 1) if suffix[:n] == items[:n])

    assert z_function(items) == [
        common_prefix_length(start) for start in range(len(items))
    ]


@pytest.mark.parametrize("min_words", [1, 7, 12, 40])
def test_runs_match_brute_force(spark, many_slices, min_words):
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    tandem_repeats = [
        generate_prose(n, shift) + f" {generate_prose(n, n)}" * 2
        for n in range(1, 70)
        for shift in (0, 5)
    ]
    texts = [
        *map(looping, range(60)),
        fibonacci[-1],
        *tandem_repeats,
        "a " * 11,
        "a " * 12,
        *EDGE_CASE_TEXTS,
    ]
    expected = [reference_collapse_runs(text, min_words) for text in texts]
    assert collect_collapsed_runs(
        make_documents_df(spark, texts), min_words=min_words
    ) == Counter(
        (doc_id, tuple(runs), text) for doc_id, (runs, text) in enumerate(expected)
    )


def test_dataset_summaries_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_dir, "documents", "sf0.001")
    ]
    result = collect_multiset(
        summarize_runs(collapse_runs(make_documents_df(spark, rows)))
    )
    assert result == Counter(reference_summary(*row) for row in rows)


def test_breaks_ties_by_earliest_run_and_handles_edge_case_rows(spark):
    tied_text = "x " + "a b " * 6 + "y " + "c " * 12
    rows = [
        (1, tied_text),
        (1, tied_text),
        (1, "z " * 30),
        (None, tied_text),
        (None, None),
    ]
    result = summarize_runs(collapse_runs(make_documents_df(spark, rows)))
    assert collect_multiset(result) == Counter(reference_summary(*row) for row in rows)
    assert reference_summary(1, tied_text)[1:6] == (2, 1, 12, 2, 6000)
    assert (
        collect_tuples(summarize_runs(collapse_runs(make_documents_df(spark, []))))
        == []
    )


def test_detects_very_long_runs_without_splitting(spark):
    unit = " ".join(f"w{n}" for n in range(30_011))
    docs = make_documents_df(spark, ["a " * 200_000, f"start {unit} {unit} {unit}"])
    assert collect_collapsed_runs(docs) == {
        (0, ((0, 200_000, 1),), "a"): 1,
        (1, ((1, 3 * 30_011, 30_011),), f"start {unit}"): 1,
    }
