"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Tiling covers a benchmark item with the longest passages it shares with a document, using each
word on either side at most once. Matching is position-independent, so it also detects items whose
sentences were reordered or interleaved with other text.

Only document-item pairs that share enough seeds (word n-grams) are tiled. The corpus is scanned
once. A fixed-size bitmap of the benchmark's seeds filters each document down to the words that
could be part of a tile, and only these excerpts are shuffled.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.operators.ordering import broadcast_if_small
from clickmill.session import ensure_checkpoint_dir

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The bitmap takes 16 MB. Saturating it raises the false positive rate but does not affect results.
_BITMAP_WORDS = 1 << 21

# A seed that occurs in more items than this is treated as common (boilerplate).
_COMMON_SEED_THRESHOLD = 16

# Approximate maximum number of documents per salt bucket, by join key.
_DOCS_PER_SHARE = {"seed": 1_000_000, "item": 10_000}

_ROW_KEY_TYPE = "struct<id: long, hash: long>"

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 0x1E3779B97F4A7C15

# Placeholder for words omitted from an excerpt.
_GAP_MARKER = 0

# In scripts without spaces, each character is a word. Non-ASCII punctuation separates words.
_UNICODE_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Check each row of `docs` (doc_id, text) against all of `benchmark` (item_id, text).

    A document matches an item if tiles of `min_match` or more words cover at least `min_coverage`
    of the item's words, ignoring case and punctuation. Returns doc_id, `contaminated`, the number
    of matched items, the item_id and coverage of the best match (smallest ID on ties, null if there
    is no match), and a `fingerprint` that distinguishes rows with duplicate or null IDs.

    Null and empty texts are never flagged. Items shorter than `min_match` words never match, and
    duplicate items count once. Other columns are ignored, and either table may be empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    list_type = pa.list_(pa.int64())

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, seeds = zip(*_hash_words_and_seeds(batch["text"], min_match))
            columns = [
                batch["item"],
                pa.array(words, list_type),
                pa.array(seeds, list_type),
            ]
            yield pa.record_batch(columns, ["item", "words", "seeds"])

    item_key = F.struct(
        F.col("item_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")
    )
    items = (
        benchmark.select(item_key.alias("item"), text)
        .distinct()
        .mapInArrow(
            hash_items, f"item {_ROW_KEY_TYPE}, words array<long>, seeds array<long>"
        )
        .checkpoint()
    )
    item_seeds = items.select(
        "item",
        F.size("words").alias("n_words"),
        F.posexplode("seeds").alias("position", "seed"),
    )

    seed = F.col("seed")
    nonzero_words = (
        item_seeds.groupBy(F.pmod(F.shiftright(seed, 6), _BITMAP_WORDS).alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(seed, 64))
            )
        )
        .toArrow()
    )
    bits = np.zeros(_BITMAP_WORDS, np.int64)
    bits[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    bitmap = spark.sparkContext.broadcast(bits)

    def prefilter_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts, hits = [], []
            for words, seeds in _hash_words_and_seeds(batch["text"], min_match):
                is_set = bitmap.value[(seeds >> 6) % _BITMAP_WORDS] >> (seeds & 63) & 1
                starts = np.flatnonzero(is_set)
                excerpts.append(
                    _extract_seed_words(words, starts, min_match)
                    if len(starts)
                    else None
                )
                hits.append(np.unique(seeds[starts]) if len(starts) else None)
            columns = [
                batch["doc"],
                pa.array(excerpts, list_type),
                pa.array(hits, list_type),
            ]
            yield pa.record_batch(columns, ["doc", "excerpt", "hits"])

    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash")
    )
    scanned_docs = (
        docs.select(doc_key.alias("doc"), text)
        .mapInArrow(
            prefilter_docs,
            f"doc {_ROW_KEY_TYPE}, excerpt array<long>, hits array<long>",
        )
        .checkpoint()
    )
    candidate_docs = scanned_docs.where(F.col("hits").isNotNull()).dropDuplicates(
        ["doc"]
    )

    @F.arrow_udf("double")
    def compute_coverage(items: pa.Array, excerpts: pa.Array) -> pa.Array:
        coverage_ratios = [
            sum(
                n
                for _, _, n in greedy_string_tiling(
                    item.as_py(), excerpt.as_py(), min_match
                )
            )
            / len(item)
            for item, excerpt in zip(items, excerpts)
        ]
        return pa.array(coverage_ratios, pa.float64())

    # Upper bound on coverage: each item seed found in a document adds at most `min_match` words.
    max_coverage = (F.col("count") * min_match + F.col("n_stock_words")) / F.col(
        "n_words"
    )
    doc_seeds, lookup_seeds = _salt_hot_keys(
        candidate_docs.select("doc", F.explode("hits").alias("seed")),
        _select_lookup_seeds(item_seeds, min_match, min_coverage),
        "seed",
    )
    candidate_pairs = (
        doc_seeds.join(broadcast_if_small(lookup_seeds), ["seed", "share"])
        .groupBy("doc", "item", "n_words", "n_stock_words")
        .count()
        .where(max_coverage >= min_coverage)
        .select("doc", "item")
        .checkpoint()
    )

    candidate_pairs, item_words = _salt_hot_keys(
        candidate_pairs, items.select("item", "words"), "item"
    )
    best_match = F.min(F.struct(-F.col("coverage"), "item.id", "coverage"))
    contaminated_docs = (
        candidate_pairs.join(candidate_docs.select("doc", "excerpt"), "doc")
        .join(item_words, ["item", "share"])
        .withColumn(
            "coverage", compute_coverage.asNondeterministic()("words", "excerpt")
        )
        .where(F.col("coverage") >= min_coverage)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return scanned_docs.join(
        broadcast_if_small(contaminated_docs), "doc", "left"
    ).select(
        F.col("doc.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.col("best.id").alias("item_id"),
        "best.coverage",
        F.col("doc.hash").alias("fingerprint"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of `docs` that match no item in `benchmark`, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        find_contamination(docs, benchmark, min_match, min_coverage)
        .where(F.col("contaminated"))
        .select(F.struct("doc_id", "fingerprint").alias("row"))
        .distinct()
    )
    doc_key = F.struct(docs.doc_id.cast("long"), F.xxhash64(docs.text))
    return docs.join(contaminated_keys, doc_key == contaminated_keys.row, "left_anti")


def _salt_hot_keys(
    docs: DataFrame, items: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `share`, to both DataFrames to reduce skew when joining on `key`.

    A leaked passage may appear in a third of the corpus. The documents of a hot key are hashed
    into salt buckets of bounded size, and the benchmark rows are replicated to every bucket.
    """
    hot_keys = broadcast_if_small(
        docs.groupBy(key)
        .agg(F.ceil(F.count("*") / _DOCS_PER_SHARE[key]).alias("n_shares"))
        .where(F.col("n_shares") > 1)
    )
    n_salts = F.coalesce("n_shares", F.lit(1))
    doc_salt = F.pmod(F.xxhash64("doc"), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        docs.join(hot_keys, key, "left").select(*docs.columns, doc_salt.alias("share")),
        items.join(hot_keys, key, "left").select(
            *items.columns, all_salts.alias("share")
        ),
    )


def _select_lookup_seeds(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's lookup seeds and the number of its words covered by common seeds.

    Joining on a common seed would pair many items with many documents, so an item's common seeds
    are dropped unless they can reach `min_coverage` on their own.
    """
    common_seeds = broadcast_if_small(
        item_seeds.groupBy("seed")
        .agg(F.count_distinct("item").alias("n_items"))
        .where(F.col("n_items") > _COMMON_SEED_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    position = F.col("position")
    is_common = F.col("n_items").isNotNull()
    preceding_window = item_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_common_position = F.max(F.when(is_common, position)).over(preceding_window)
    n_new_words = F.least(position - prev_common_position, F.lit(min_match))
    return (
        item_seeds.join(common_seeds, "seed", "left")
        .withColumn("new_words", F.when(is_common, n_new_words).otherwise(0))
        .withColumn("n_stock_words", F.sum("new_words").over(item_window))
        .where(~is_common | (F.col("n_stock_words") / F.col("n_words") >= min_coverage))
        .select("seed", "item", "n_words", "n_stock_words")
    )


def _hash_words_and_seeds(
    texts: pa.Array, min_match: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize each text and yield the hashes of its words and its `min_match`-word n-grams."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
    )
    for text in normalized.cast(pa.large_binary()):
        tokens = text.as_py().translate(_PUNCTUATION_TO_SPACE).split()
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64).view(
            np.int64
        )
        seeds = words
        for offset in range(1, min_match):
            seeds = seeds[:-1] * _HASH_BASE + words[offset:]
        yield words, seeds


def _extract_seed_words(
    words: np.ndarray, starts: np.ndarray, min_match: int
) -> np.ndarray:
    """Return the words of the seeds at `starts`, with a gap marker between non-adjacent spans."""
    indices = np.unique(starts[:, None] + np.arange(min_match))
    return np.insert(
        words[indices], np.flatnonzero(np.diff(indices) > 1) + 1, _GAP_MARKER
    )


def greedy_string_tiling(
    item: list[int], text: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (start in item, start in text, length), longest first, then leftmost.

    Each pass uses Karp-Rabin hashing to find the maximal unmarked matches of at least the search
    length, and marks them in order. If a match overlaps an earlier tile, its unmarked segments
    are requeued. The search length is halved after each pass.
    """
    item_hashes, text_hashes = (
        list(
            accumulate(
                words,
                lambda acc, word: (acc * _HASH_BASE + word) % _HASH_MODULUS,
                initial=0,
            )
        )
        for words in (item, text)
    )
    # A trailing marked sentinel terminates every match and, as index -1, also guards the start.
    item_unmarked = [True] * len(item) + [False]
    text_unmarked = [True] * len(text) + [False]

    def hash_unmarked_windows(
        hashes: list[int], unmarked: list[bool], width: int
    ) -> Iterator[tuple[int, int]]:
        base_power = pow(_HASH_BASE, width, _HASH_MODULUS)
        run_length = 0
        for end, is_unmarked in enumerate(unmarked, 1):
            run_length = run_length + 1 if is_unmarked else 0
            if run_length >= width:
                yield end - width, (
                    hashes[end] - hashes[end - width] * base_power
                ) % _HASH_MODULUS

    def matches(i: int, t: int) -> bool:
        return item_unmarked[i] and text_unmarked[t] and item[i] == text[t]

    tiles = []
    for search_length in (4 * min_match, 2 * min_match, min_match):
        starts_by_hash = defaultdict(list)
        for i, window_hash in hash_unmarked_windows(
            item_hashes, item_unmarked, search_length
        ):
            starts_by_hash[window_hash].append(i)
        queue = []
        for t, window_hash in (
            hash_unmarked_windows(text_hashes, text_unmarked, search_length)
            if starts_by_hash
            else ()
        ):
            for i in starts_by_hash.get(window_hash, ()):
                if not matches(i - 1, t - 1):
                    length = 0
                    while matches(i + length, t + length):
                        length += 1
                    heapq.heappush(queue, (-length, i, t))
        while queue and -queue[0][0] >= search_length:
            neg_length, i, t = heapq.heappop(queue)
            length = -neg_length
            for is_unmarked, segment in groupby(
                range(length), lambda n: matches(i + n, t + n)
            ):
                offsets = list(segment)
                if is_unmarked and len(offsets) < length:
                    heapq.heappush(
                        queue, (-len(offsets), i + offsets[0], t + offsets[0])
                    )
                elif is_unmarked:
                    item_unmarked[i : i + length] = text_unmarked[t : t + length] = [
                        False
                    ] * length
                    tiles.append((i, t, length))
    return tiles


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination status and best-matching benchmark item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).drop("fingerprint")
