import hashlib
import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm import tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset, make_df, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    "'",
    "l",
    "s",
    "S",
    "re",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "1",
    "²",
    ".",
    "。",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "É",
    "é",
    "İ",
    "ΟΣ",
    "中",
    "😀",
    "_",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)
LONG_TEXTS = [generate_prose(1, 100_000), "a" * 30_000, " " * 9000 + "x", "中文" * 5000]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks()


@pytest.fixture(scope="module")
def byte_library(ranks):
    return tiktoken.Encoding(
        "library",
        pat_str=tokens.BYTE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codecs(ranks):
    return [tokens.TreeCodec(ranks, leaf_size) for leaf_size in (1, 3, 16)]


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def word_tokenizer(word_library):
    return tokens.WordTokenizer(word_library.to_str())


@settings(max_examples=1000, deadline=None)
@given(TEXTS)
def test_tree_codec_matches_tiktoken_for_any_leaf_size(codecs, byte_library, text):
    for codec in codecs:
        ids = codec.encode(text).ids
        assert ids == byte_library.encode_ordinary(text)
        assert codec.decode(pa.array(ids, pa.int32())) == text.encode()


@settings(deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_encodings_form_a_monoid(codecs, first, second, third):
    join = codecs[-1].join
    a, b, c, empty = map(codecs[-1].encode, (first, second, third, ""))
    assert join(join(a, b), c) == join(a, join(b, c))
    assert join(empty, a) == a == join(a, empty)


def test_edge_case_rows_round_trip(spark, byte_library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        (None, "<|endoftext|>"),
        (0, None),
    ]
    decoded_df = tokens.decode_tokens(
        tokens.encode_texts(make_documents_df(spark, rows))
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, tuple(byte_library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encodes_whitespace_run_too_long_for_tiktoken(ranks, byte_library):
    ids = tokens.TreeCodec(ranks, leaf_size=400_000).encode(" " * 1_100_000 + "x").ids
    space_id, last_id = byte_library.encode_ordinary("  x")
    assert ids == [space_id] * 1_099_999 + [last_id]


def test_decode_propagates_nulls_and_rejects_unknown_ids(spark):
    schema = "doc_id long, token_ids array<int>"
    assert collect_multiset(
        tokens.decode_tokens(make_df(spark, schema, [(1, None)]))
    ) == {(1, None, None): 1}
    with pytest.raises(Exception, match="IndexError"):
        tokens.decode_tokens(make_df(spark, schema, [(1, [60_000])])).collect()


def test_digests_match_reference_on_stored_documents(spark, data_dir, byte_library):
    def compute_count_and_digests(text):
        ids = byte_library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    assert collect_multiset(
        tokens.run_bpe_round_trip(spark, f"{data_dir}/sf0.01")
    ) == Counter(
        (doc["doc_id"], *compute_count_and_digests(doc["text"]))
        for doc in read_table_rows(data_dir, "documents")
    )


@settings(max_examples=1000, deadline=None)
@given(TEXTS | st.text(st.characters(max_codepoint=255)))
def test_pre_token_lengths_sum_to_reference_token_count(
    word_tokenizer, word_library, text
):
    n_tokens = sum(map(word_tokenizer.length, word_tokenizer.pre_tokens(text)))
    assert n_tokens == len(word_library.encode(text, add_special_tokens=False))


def test_length_lookup_matches_only_known_pre_tokens():
    rng = random.Random(0)
    lengths = {f"p{n}": rng.randint(1, 90) for n in range(0, 5000, 2)}
    pre_tokens = np.array([f"p{n}" for n in range(5000)], object)
    for known_lengths in (lengths, {}):
        actual = tokens.look_up_lengths(
            tokens.build_length_table(known_lengths), pre_tokens
        )
        assert actual.tolist() == [
            known_lengths.get(pre_token, 0) for pre_token in pre_tokens
        ]


@pytest.mark.parametrize("table_size", [0, 50, 100_000])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, word_library, table_size
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        (None, " ".join(EDGE_CASE_FRAGMENTS)),
        (0, None),
    ]
    counts_df = tokens.count_tokens(
        make_documents_df(spark, rows), table_size=table_size
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_multiset(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(word_library.encode(text or "")))
        for doc_id, text in rows
    )


def test_token_counts_match_reference_on_stored_documents(
    spark, data_dir, word_library
):
    docs = read_table_rows(data_dir, "documents")
    token_counts = map(len, word_library.encode_batch([doc["text"] for doc in docs]))
    assert collect_multiset(
        tokens.run_token_counts(spark, f"{data_dir}/sf0.01")
    ) == Counter(
        (doc["doc_id"], len(doc["text"].encode()), n, n > 2048)
        for doc, n in zip(docs, token_counts)
    )


def test_rejects_unsupported_tokenizer():
    byte_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    with pytest.raises(ValueError, match="Not a lower-casing word tokenizer"):
        tokens.WordTokenizer(byte_tokenizer.to_str())


def test_empty_input_returns_no_rows(spark):
    assert (
        tokens.encode_texts(make_documents_df(spark, []), decode=True).collect() == []
    )
    assert tokens.count_tokens(make_documents_df(spark, [])).collect() == []
