"""Byte-level BPE encoding and decoding, and fast token counting.

Both jobs are map-only. Vocabulary files are read once on the driver and broadcast, so executors
do not need access to them. Each Python worker stores its tokenizer and cache in its copy of the
broadcast value, so later tasks in the same job can reuse them.
"""

import base64
import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm import SMALL_ARROW_BATCH_CONF

# Pre-tokenization patterns of the public vocabularies. Merges never cross pre-token boundaries.
BYTE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Positions where BYTE_SPLIT_PATTERN always splits, regardless of wider context: before whitespace
# that follows non-whitespace, and before punctuation that follows a letter or digit.
_FIXED_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@、。，])")

CONTEXT_TOKENS = 2048
PIECE_CACHE_SIZE = 1 << 18

# tiktoken's regex engine overflows its stack on a million whitespace characters.
_LIBRARY_SPLIT_CHARS = 500_000

_SHORT_PIECE_CHARS = 32
_SLICE_BYTES = 1 << 22


class EncodedText(NamedTuple):
    text: str
    ids: list[int]


class TreeCodec:
    """Byte-level BPE codec implemented as a binary tree reduction.

    Encoded texts form a monoid under `join`: joining two encodings gives the encoding of the
    concatenated text, regardless of the split point. Each half can therefore be encoded
    independently, and the merge loop only processes a leaf or the window around a split point.
    """

    def __init__(self, ranks: dict[bytes, int], leaf_size: int = 2048):
        self._leaf_size = leaf_size
        self._ranks = ranks
        self._library = tiktoken.Encoding(
            "pieces",
            pat_str=BYTE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def encode(self, text: str) -> EncodedText:
        if len(text) <= self._leaf_size:
            return EncodedText(text, self._merge(text))
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def _merge(self, text: str) -> list[int]:
        if len(text) <= _LIBRARY_SPLIT_CHARS:
            return self._library.encode_ordinary(text)
        piece_encoder = tiktoken.Encoding(
            "one piece",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return list(
            chain(
                *map(
                    piece_encoder.encode_ordinary,
                    regex.findall(BYTE_SPLIT_PATTERN, text),
                )
            )
        )

    def join(self, left: EncodedText, right: EncodedText) -> EncodedText:
        """Concatenate two encoded texts, re-encoding a window around the split point.

        The window doubles until it reaches a fixed boundary or the end of the text on each side.
        Tokens outside it cannot change: the split pattern has no lookbehind and never looks past
        such a boundary, and merges stay within pre-tokens.
        """
        width = 8
        while True:
            start = max(len(left.text) - width, 0)
            left_boundary = _FIXED_BOUNDARY.search(left.text, start)
            right_boundary = _FIXED_BOUNDARY.search(right.text, 0, width)
            if (left_boundary or start == 0) and (
                right_boundary or width >= len(right.text)
            ):
                break
            width *= 2
        tail = left.text[left_boundary.start() :] if left_boundary else left.text
        head = right.text[: right_boundary.start()] if right_boundary else right.text
        prefix_ids = (
            left.ids[: len(left.ids) - len(self._merge(tail))] if left_boundary else []
        )
        suffix_ids = right.ids[len(self._merge(head)) :] if right_boundary else []
        window_ids = self._merge(tail + head)
        return EncodedText(left.text + right.text, prefix_ids + window_ids + suffix_ids)

    def decode(self, ids: pa.Array) -> bytes:
        if len(ids) > self._leaf_size:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary.")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


def encode_texts(
    docs_df: DataFrame, ranks_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Tokenize the full text of each (doc_id, text) row and return (doc_id, token_ids).

    If `decode` is true, also decode the tokens to bytes in the same pass, as a `decoded` column.
    Special tokens are treated as ordinary text, and null text as an empty string. `doc_id` may be
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"ranks": read_ranks(ranks_path)}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = TreeCodec(broadcast_state.value["ranks"])
        codec = broadcast_state.value["codec"]
        for batch in _split_batches(batches):
            rows = [
                np.array(codec.encode(text.as_py()).ids, np.int32)
                for text in batch["text"]
            ]
            token_ids = pa.array(rows, pa.list_(pa.int32()))
            columns = {"doc_id": batch["doc_id"], "token_ids": token_ids}
            if decode:
                columns["decoded"] = pa.array(
                    [codec.decode(row.values) for row in token_ids]
                )
            yield pa.record_batch(columns)

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>" + (", decoded binary" if decode else ""),
    )


def decode_tokens(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode each (doc_id, token_ids) row and return both columns plus the `decoded` bytes.

    A null array decodes to null. An out-of-vocabulary token ID fails the job.
    """
    broadcast_state = encoded_df.sparkSession.sparkContext.broadcast(
        {"ranks": read_ranks(ranks_path)}
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = TreeCodec(broadcast_state.value["ranks"])
        codec = broadcast_state.value["codec"]
        for batch in _split_batches(batches):
            rows = [
                codec.decode(r.values) if r.is_valid else None
                for r in batch["token_ids"]
            ]
            yield batch.append_column("decoded", pa.array(rows, pa.binary()))

    return encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    ).mapInArrow(decode_batches, "doc_id long, token_ids array<int>, decoded binary")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a `.tiktoken` file (default: byte_bpe_50k.tiktoken in TOKENIZER_DIR)."""
    path = path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve oversized batches, since tokens use far more memory than their text."""
    for batch in batches:
        if batch.nbytes <= _SLICE_BYTES or len(batch) == 1:
            yield batch
        else:
            yield from _split_batches(
                iter([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
            )


def run_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token IDs and decoded bytes."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)

    @F.arrow_udf("string")
    def hash_token_ids(rows: pa.Array) -> pa.Array:
        packed_ids = (row.values.to_numpy().astype("<u4") for row in rows)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed_ids], pa.string()
        )

    return (
        encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), decode=True)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            hash_token_ids("token_ids").alias("ids_sha256"),
            "decoded_sha256",
        )
    )


class WordTokenizer:
    """Wrapper for a `tokenizers` BPE that lowercases text and splits it with WORD_SPLIT_PATTERN.

    Merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers", [])
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [
            s.get("pattern", {}).get("Regex", s["type"])
            for s in normalizers + pre_tokenizers
        ]
        if steps != ["NFC", r"\s+", "Lowercase", WORD_SPLIT_PATTERN, "ByteLevel"]:
            raise ValueError(
                f"Not a lower-casing word tokenizer: its steps are {steps}."
            )
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._cached = lru_cache(PIECE_CACHE_SIZE)(self._encoded_length)

        # Expanding the character classes to Latin-1 literals makes matching over twice as fast.
        pattern = WORD_SPLIT_PATTERN
        latin1_chars = bytes(range(256)).decode("latin-1")
        for char_class in (r"\p{L}", r"\p{N}", r"\s"):
            pattern = pattern.replace(
                char_class, "".join(regex.findall(char_class, latin1_chars))
            )
        self._split = re.compile(pattern).findall
        special_prefixes = re.escape(
            "".join({token["content"][0] for token in config["added_tokens"]})
        )
        self._unusual = re.compile(rf"[Ā-\U0010ffff{special_prefixes}]").search
        # The vocabulary maps unprintable bytes to code points starting at U+0100.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._stand_ins = {byte: 256 + i for i, byte in enumerate(unprintable)}

    def pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens, in no guaranteed order.

        Outside Latin-1, normalization depends on the library's Unicode version. Words containing
        such characters, or the first character of a special token, are left unsplit for the
        library to tokenize.
        """
        if not self._unusual(text):
            return self._split(text.lower())
        fast_path_words, fallback_words = [], []
        for word in re.findall(r"[^ \n]+", text):
            (fallback_words if self._unusual(word) else fast_path_words).append(word)
        return self._split(" ".join(fast_path_words).lower()) + fallback_words

    def length(self, piece: str) -> int:
        """Return the token count of a piece from `pre_tokens`. Short pieces use an LRU cache."""
        is_short = len(piece) <= _SHORT_PIECE_CHARS
        return self._cached(piece) if is_short else self._encoded_length(piece)

    def _encoded_length(self, piece: str) -> int:
        if self._unusual(piece):
            return len(self._library.encode(piece, add_special_tokens=False))
        byte_level_piece = piece.encode().decode("latin-1").translate(self._stand_ins)
        return len(self._library.model.tokenize(byte_level_piece))


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    table_size: int = 1 << 18,
    sample_bytes: int = 1 << 24,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for the full text of each (doc_id, text) row.

    Token counts are looked up in a broadcast hash table of the `table_size` most frequent
    pre-tokens. Misses fall back to the tokenizer, which has a per-worker cache. The table is built
    from about `sample_bytes` of the corpus and affects only performance, not the counts.

    Null text is treated as an empty string with no tokens. `doc_id` may be null or duplicated.
    Other columns are ignored, and empty input produces empty output. The tokenizer defaults to
    word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    definition = Path(path).read_text(encoding="utf-8")
    text = F.coalesce("text", F.lit(""))
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text).alias("text"),
    )
    table = build_length_table(
        _frequent_lengths(texts_df, definition, table_size, sample_bytes)
    )
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": table}
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in broadcast_state.value:
            broadcast_state.value["tokenizer"] = WordTokenizer(
                broadcast_state.value["definition"]
            )
        tokenizer = broadcast_state.value["tokenizer"]
        for batch in _split_batches(batches):
            rows = [
                pa.array(tokenizer.pre_tokens(t.as_py()), pa.string())
                for t in batch["text"]
            ]
            dict_encoded = pa.concat_arrays(rows).dictionary_encode()
            distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            lengths = look_up_lengths(broadcast_state.value["table"], distinct_pieces)
            is_miss = lengths == 0
            lengths[is_miss] = list(map(tokenizer.length, distinct_pieces[is_miss]))
            prefix_sums = np.cumulative_sum(
                lengths[dict_encoded.indices], include_initial=True
            )
            n_tokens = np.diff(prefix_sums[np.cumsum([0, *map(len, rows)])])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )

    return texts_df.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _frequent_lengths(
    texts_df: DataFrame, definition: str, table_size: int, sample_bytes: int
) -> dict[str, int]:
    """Return token counts for the most frequent short pre-tokens in a sample of lines."""

    def find_frequent_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        counts = Counter()
        for batch in batches:
            for line in batch["line"].to_pylist():
                counts.update(tokenizer.pre_tokens(line))
        top_pieces = [
            p for p, _ in counts.most_common(table_size) if len(p) <= _SHORT_PIECE_CHARS
        ]
        lengths = pa.array(map(tokenizer.length, top_pieces), pa.int32())
        yield pa.record_batch(
            {"piece": pa.array(top_pieces, pa.string()), "length": lengths}
        )

    total_bytes = texts_df.agg(F.sum("n_bytes")).first()[0] or 1
    piece_lengths = (
        texts_df.select(F.explode(F.split("text", "\n")).alias("line"))
        .sample(min(sample_bytes / total_bytes, 1.0), seed=0)
        .repartition(1)
        .mapInArrow(find_frequent_pieces, "piece string, length int")
        .toArrow()
    )
    return dict(
        zip(piece_lengths["piece"].to_pylist(), piece_lengths["length"].to_pylist())
    )


def _fingerprints(pieces: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, pieces)), np.uint64
    )


def build_length_table(lengths: dict[str, int]) -> np.ndarray:
    """Build a linear-probing hash table that maps pre-token fingerprints to token counts.

    The load factor is about 0.5 and each slot takes 10 bytes. Length 0 marks an empty slot.
    """
    slots = [(0, 0)] * (2 * len(lengths) + 1)
    for fingerprint, length in zip(_fingerprints(lengths).tolist(), lengths.values()):
        slot = fingerprint % len(slots)
        while slots[slot][1]:
            slot = (slot + 1) % len(slots)
        slots[slot] = fingerprint, length
    return np.array(slots, [("fingerprint", "u8"), ("length", "u2")])


def look_up_lengths(table: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Look up each pre-token's token count with vectorized probing, returning 0 for misses."""
    fingerprints = _fingerprints(pieces)
    lengths = np.zeros(len(pieces), np.int64)
    pending_idx = np.arange(len(pieces))
    slots = fingerprints % len(table)
    while len(pending_idx):
        entries = table[slots]
        is_hit = entries["fingerprint"] == fingerprints[pending_idx]
        lengths[pending_idx[is_hit]] = entries["length"][is_hit]
        is_collision = ~is_hit & (entries["length"] > 0)
        pending_idx = pending_idx[is_collision]
        slots = (slots[is_collision] + 1) % len(table)
    return lengths


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
