"""Detect and collapse periodic runs: spans of text that repeat the same word sequence.

Malformed pages and looping text generators produce periods from one word to thousands. A run of
period q is a long interval of positions i where word[i] == word[i + q]. Periods are grouped into
power-of-two ranges, each with a grid of boundaries dense enough that every such interval has one:

1. Build an overlapping tile around each boundary. Hashes of the words at the boundary show whether
   a run with a period in the range can cross it. This prefilter discards most tiles.
2. Repartition the remaining tiles across the cluster. Two Z-functions, one in each direction from
   the boundary, find the fragment of each period's interval that the tile covers.
3. Shuffle the fragments by document and period, and merge those that overlap or are adjacent.

Hashes are used only for pruning; matches are verified by exact word comparison. A text of n words
takes O(n log n) time regardless of its content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.session import ensure_checkpoint_dir

MIN_RUN_WORDS = 12

_TILE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "stride": pa.int32(),
        "lowest": pa.int32(),
        "boundary": pa.int32(),
        "words": pa.list_(pa.int32()),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {"key": pa.binary(), "period": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
_RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"

# Prefilter texts in slices of this size so that the working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Find the periodic runs in each row of `docs` (doc_id, text) and remove their repeats.

    Returns (doc_id, runs, text). A run is a maximal span of at least `min_words` words that
    contains its smallest period at least twice. Each run is (start, length, period) in words, with
    a zero-based start. Runs are sorted by start and period, and may overlap or nest. A word is
    dropped if it lies in any run beyond that run's first period. The remaining words are joined
    by single spaces.

    Texts that are null or have no words produce no runs and an empty string. IDs may be null or
    duplicated, and duplicate rows get identical results. Long texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    @F.arrow_udf("boolean")
    def has_candidate_tiles(texts: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(texts), bool)
        for slice_start, word_ids, offsets in _encode_words(texts):
            for _, _, text_indices, _ in _find_candidate_tiles(
                word_ids, offsets, min_words
            ):
                is_candidate[slice_start + text_indices] = True
        return pa.array(is_candidate)

    @F.arrow_udf("binary")
    def remove_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs.to_pylist())
        return pa.array(
            (_collapse_text(data.as_py(), text_runs) for data, text_runs in pairs),
            pa.binary(),
        )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    join_key = F.unhex(
        F.md5(F.concat(F.format_string("%d ", "doc_id").cast("binary"), "data"))
    )
    candidates = (
        texts.where(has_candidate_tiles("data"))
        .withColumn("key", join_key)
        .checkpoint()
    )
    fragments = (
        candidates.mapInArrow(
            lambda batches: _build_tiles(batches, min_words),
            "key binary, stride int, lowest int, boundary int, words array<int>",
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "boundary"
        )
        .mapInArrow(_find_run_fragments, "key binary, period int, start int, end int")
    )
    # Prefiltering twice is cheaper than shuffling or persisting the many texts that have no runs.
    return (
        candidates.join(_merge_fragments(fragments, min_words), "key", "left")
        .unionByName(
            texts.where(~has_candidate_tiles("data")), allowMissingColumns=True
        )
        .withColumn("runs", F.coalesce("runs", F.array().cast(_RUNS_TYPE)))
        .select(
            "doc_id",
            "runs",
            remove_repeats("data", "runs").cast("string").alias("text"),
        )
    )


def _encode_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Tokenize `texts` and yield (first row index, word IDs, text offsets) for each slice.

    Words are dictionary-encoded, so within a slice two words share an ID only if they are equal.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    slice_bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    for slice_start, slice_end in zip(slice_bounds, slice_bounds[1:]):
        trimmed = pc.ascii_trim_whitespace(
            texts[slice_start:slice_end].cast(pa.string(), safe=False)
        )
        words = pc.ascii_split_whitespace(trimmed)
        word_ids = words.flatten().dictionary_encode().indices
        yield slice_start, word_ids.to_numpy(), words.offsets.to_numpy()


def _period_ranges(max_text_length: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Yield (stride, min_period) for each period range [min_period, 2 * stride).

    Boundaries are `stride` words apart. A run's interval is at least as long as its period and at
    least half of `min_words`, so the first few power-of-two ranges can share one grid.
    """
    stride = 1 << max((min_words // 2).bit_length() - 1, 0)
    min_period = 1
    while 2 * min_period <= max_text_length:
        yield stride, min_period
        stride = min_period = 2 * stride


def _find_candidate_tiles(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each period range's candidate tiles as (stride, min_period, text indices, boundaries).

    An interval that contains a boundary extends at least half a stride to one side of it. Those
    words must recur one period later, which is tested with one n-gram hash per position. Each
    text's tiles are independent of the other texts.
    """
    text_lengths = np.diff(offsets)
    ngram_hashes = word_ids.astype(np.uint64) + np.uint64(1)
    ngram_size = 1
    for stride, min_period in _period_ranges(text_lengths.max(initial=0), min_words):
        while 2 * ngram_size <= max(stride, (min_words + 1) // 2) // 2 + 1:
            mixed = ngram_hashes * _HASH_MULTIPLIER
            ngram_hashes = (mixed ^ (mixed >> np.uint64(29))) + np.roll(
                ngram_hashes, -ngram_size
            )
            ngram_size = 2 * ngram_size
        n_tiles = np.where(
            text_lengths >= max(2 * min_period, min_words),
            -((min_period - text_lengths) // stride),
            0,
        )
        text_indices = np.repeat(np.arange(len(text_lengths)), n_tiles)
        boundaries = (
            np.arange(len(text_indices)) - (np.cumsum(n_tiles) - n_tiles)[text_indices]
        ) * stride
        periods = np.arange(min_period, 2 * stride)
        is_candidate = np.zeros(len(text_indices), bool)
        for positions in (boundaries, np.maximum(boundaries - ngram_size + 1, 0)):
            flat_indices = (offsets[text_indices] + positions)[:, None]
            in_bounds = (
                periods
                <= (text_lengths[text_indices] - positions - ngram_size)[:, None]
            )
            is_candidate |= (
                (
                    ngram_hashes.take(flat_indices + periods, mode="clip")
                    == ngram_hashes[flat_indices]
                )
                & in_bounds
            ).any(axis=1)
        yield stride, min_period, text_indices[is_candidate], boundaries[is_candidate]


def _build_tiles(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield tiles spanning one stride before their boundary and a stride plus a period after it."""
    for batch in batches:
        for slice_start, word_ids, offsets in _encode_words(batch["data"]):
            for stride, min_period, text_indices, boundaries in _find_candidate_tiles(
                word_ids, offsets, min_words
            ):
                tile_starts = offsets[text_indices] + np.maximum(boundaries - stride, 0)
                tile_ends = np.minimum(
                    offsets[text_indices] + boundaries + 3 * stride,
                    offsets[text_indices + 1],
                )
                yield pa.record_batch(
                    [
                        batch["key"].take(slice_start + text_indices),
                        np.full(len(text_indices), stride, np.int32),
                        np.full(len(text_indices), min_period, np.int32),
                        boundaries.astype(np.int32),
                        pa.array(
                            [
                                word_ids[start:end]
                                for start, end in zip(tile_starts, tile_ends)
                            ],
                            pa.list_(pa.int32()),
                        ),
                    ],
                    _TILE_SCHEMA,
                )


def z_function(items: list[int]) -> list[int]:
    """Return the longest common prefix length of `items` and each of its suffixes."""
    n_items, left, right = len(items), 0, 0
    lengths = [n_items] * n_items
    for i in range(1, n_items):
        length = min(right - i, lengths[i - left]) if i < right else 0
        while i + length < n_items and items[length] == items[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths


def find_periodic_intervals(
    word_ids: list[int], stride: int, min_period: int, boundary: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, end) for intervals crossing the boundary, clipped to a stride each way.

    Intervals shorter than a stride cannot belong to a run and are skipped. Periods that only
    repeat a smaller period are also skipped, so each run is reported once.
    """
    n_before = min(boundary, stride)
    forward_z = z_function(word_ids[n_before:])
    reversed_ids = (
        word_ids[:n_before][::-1] + [-1] + word_ids[: n_before + 2 * stride][::-1]
    )
    backward_z = z_function(reversed_ids)
    prefix_period = 1
    for period in range(min_period, min(2 * stride, len(forward_z))):
        # The smallest period of the first `period` words never decreases as the prefix grows.
        while prefix_period + forward_z[prefix_period] < period:
            prefix_period += 1
        if forward_z[period] and (prefix_period == period or period % prefix_period):
            left_length = backward_z[len(reversed_ids) - n_before - period]
            right_length = min(forward_z[period], stride)
            if left_length + right_length >= stride:
                yield period, boundary - left_length, boundary + right_length


def _find_run_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_metadata = zip(
            *(
                batch[name].to_pylist()
                for name in ("key", "stride", "lowest", "boundary")
            )
        )
        fragments = [
            dict(zip(_FRAGMENT_SCHEMA.names, (key, *fragment)))
            for (key, *tile_params), word_ids in zip(tile_metadata, batch["words"])
            for fragment in find_periodic_intervals(
                word_ids.values.to_numpy().tolist(), *tile_params
            )
        ]
        yield pa.RecordBatch.from_pylist(fragments, _FRAGMENT_SCHEMA)


def _merge_fragments(fragments: DataFrame, min_words: int) -> DataFrame:
    """Merge fragments into runs per key, first deduplicating those from duplicate rows."""
    start = F.col("start")
    end = F.col("end")
    period = F.col("period")
    window = Window.partitionBy("key", "period").orderBy("start", "end")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.distinct()
        .withColumn("opens", F.when(prev_max_end >= start, None).otherwise(start))
        .withColumn("start", F.max("opens").over(window))
        .groupBy("key", "period", "start")
        .agg((F.max(end) - start + period).alias("length"))
        .where(F.col("length") >= F.greatest(2 * period, F.lit(min_words)))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias(
                "runs"
            )
        )
        .withColumn(
            "runs", F.transform("runs", lambda r: F.struct(r.start, r.length, r.period))
        )
        .withColumn("runs", F.col("runs").cast(_RUNS_TYPE))
    )


def _collapse_text(data: bytes, runs: list[dict]) -> bytes:
    words = data.split()
    if not runs:
        return b" ".join(words)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep_mask).tolist())


def summarize_runs(collapsed_df: DataFrame) -> DataFrame:
    """Return the run count, longest run, and run and text digests for each `collapse_runs` row.

    Ties on length are broken by earliest start, then smallest period. For rows with no runs,
    start, length, period and exponent_milli are null.
    """
    ranked_runs = F.transform(
        "runs",
        lambda run: F.struct(
            (-run.length).alias("rank"), run.start, run.period, run.length
        ),
    )
    serialized_runs = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return collapsed_df.withColumn("longest", F.array_min(ranked_runs)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("longest")[name].alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
