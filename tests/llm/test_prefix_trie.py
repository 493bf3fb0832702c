"""All chat turns in these tests are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from clickmill.llm import prefix_trie
from clickmill.llm.prefix_trie import (
    build_trie,
    subtree_totals,
    walk_conversations,
    with_ends_digest,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_multiset, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    """Compute the expected trie rows by listing the conversations that share each prefix."""
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows, n_leaves, saved_chars = Counter(), {}, {}
    for node in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = conv_ids_by_prefix[node], children[node]
        n_leaves[node] = sum(n_leaves[child] for child in child_nodes) or 1
        saved_chars[node] = sum(saved_chars[child] for child in child_nodes)
        saved_chars[node] += (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = conv_ids_by_prefix[node[:-1]][0] if node else None
        totals = len(conv_ids), len(child_nodes), n_leaves[node], saved_chars[node]
        rows[
            conv_ids[0],
            len(node),
            parent,
            *totals,
            sha256(terminal_ids.encode()).hexdigest(),
        ] += 1
    return rows


def collect_trie_rows(spark, rows: list[tuple], conv_ids_df=None) -> Counter:
    turns_df = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows)).withColumn(
        "depth", F.lit("extra")
    )
    visits_df = walk_conversations(turns_df, conv_ids_df)
    return collect_multiset(
        with_ends_digest(build_trie(visits_df), visits_df).drop("node", "parent")
    )


def test_trie_matches_brute_force_reference(spark, many_slices, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK", 7)
    rng, conversations = random.Random(0), {-5: [("user", "😀 é")]}
    for conv_id in range(120):
        base_turns = rng.choice(list(conversations.values()))
        new_turns = [
            (rng.choice("ub"), "ab"[: rng.randint(0, 2)]) for _ in range(conv_id % 23)
        ]
        conversations[conv_id] = base_turns[: rng.randint(1, 60)] + new_turns
    conversations |= dict.fromkeys(range(990, 1030), conversations[50])
    rows = [
        (conv_id, 10 * turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert collect_trie_rows(spark, rows) == reference_trie(conversations)


def test_handles_nulls_ties_duplicates_and_empty_conversations(spark):
    long_text = "x" * 1_000_000
    rows = [
        *[(1, None, None, "a"), (1, 0, "user", None), (1, 0, "user", "")],
        *[(2, 5, "", "a"), (2, 6, "user", ""), (3, 0, "a", "")],
        *[
            (4, 0, "u", long_text),
            (4, 0, "u", "tie"),
            (5, 0, "u", "tie"),
            (5, 0, "u", long_text),
        ],
        (None, 0, "user", "belongs nowhere"),
    ]
    tied_turns = sorted(
        [("u", long_text), ("u", "tie")],
        key=lambda turn: sha256((sha256(b"u").hexdigest() + turn[1]).encode()).digest(),
    )
    conversations = {
        0: [],
        1: [("", "a"), ("user", ""), ("user", "")],
        2: [("", "a"), ("user", "")],
        3: [("a", "")],
        4: tied_turns,
        5: tied_turns,
    }
    conv_ids_df = make_df(spark, "conv_id long", [(0,), (0,), (1,), (None,)])
    assert collect_trie_rows(spark, rows, conv_ids_df) == reference_trie(conversations)
    assert collect_trie_rows(spark, [], conv_ids_df) == reference_trie({0: [], 1: []})
    assert collect_trie_rows(spark, []) == {}


def test_long_chain_contracts_in_logarithmic_rounds(spark, monkeypatch):
    original_rake, rake_calls = prefix_trie._rake, []
    monkeypatch.setattr(
        prefix_trie, "_rake", lambda *args: rake_calls.append(1) or original_rake(*args)
    )
    chain = [(n, n - 1 if n else None, n, n == 999, n) for n in range(1000)]
    schema = "node long, parent long, depth long, is_leaf boolean, weight long"
    totals_df = subtree_totals(
        make_df(spark, schema, [*chain, (-1, None, 0, True, 7)]), ["weight"]
    )
    assert collect_multiset(totals_df) == Counter(
        [(-1, 7), *((n, sum(range(n, 1000))) for n in range(1000))]
    )
    assert len(rake_calls) <= 11
