"""Exact substring deduplication: remove every long repeated passage using suffix arrays.

A window is a substring of `min_length` bytes. Identical windows are adjacent in a suffix array, but
the array for a whole corpus does not fit on one machine, so the corpus is sharded by content:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings. Identical windows
   have the same anchor. Consecutive windows usually share an anchor too, and form a segment.
2. Only the anchors are shuffled and counted. Text whose anchor occurs once is unique.
3. All other segments are partitioned by their anchor's shard key (`home`), which identifies one
   of the text blocks containing the anchor. This colocates the segments of a duplicated passage
   as one contiguous run.
4. Each shard builds a suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, DCC 2009) and
   a permuted longest common prefix array (PLCP; Karkkainen, Manzini and Puglisi, CPM 2009), which
   identify exactly which windows repeat.

A hot anchor would skew its shard, so its segments are deduplicated and given a dedicated shard.
If that shard is still too large, they are resegmented with longer anchors until every shard fits.
The recursion stops at the latest when an anchor covers the whole window.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.operators.ordering import broadcast_if_small
from clickmill.session import ensure_checkpoint_dir, settings

MIN_LENGTH = 200

# A shard key identifies a block of this many windows. Texts are hashed in multi-block chunks.
_BLOCK = 1 << 12
_CHUNK_BYTES = 1 << 16

# Shard keys with little data are batched into one suffix array over about this many bytes.
# Building it takes 100 times as much memory.
_SHARD_BYTES = 1 << 20

# An anchor with a dedicated shard may be this many times larger than one that shares a shard key.
_ANCHORS_PER_SHARD = 32

_RANGE_SCHEMA = "key long, doc_id long, start int, end int"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PENDING = -1
_PREFIX_STEP = 16


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_anchor_bytes: int = 1 << 16
) -> DataFrame:
    """Remove repeated passages from each row of `docs` (doc_id, text).

    Returns doc_id, n_bytes, the removed `spans` and the remaining bytes in `kept`.

    A byte is removed if it lies in a window of `min_length` UTF-8 bytes that also occurs at another
    position in any document, overlapping or not. All occurrences are removed, including those in
    duplicate rows. Spans are maximal half-open ranges [start, end) and may split a multi-byte
    character. `max_anchor_bytes` limits the data one anchor may add to a shared shard; it bounds
    task memory and does not affect the result.

    Null text is treated as empty. Ids may be null or duplicated, other columns are ignored, and
    empty input produces an empty result.
    """
    if min_length < 8:
        raise ValueError("min_length must be 8 or more.")
    ensure_checkpoint_dir(docs.sparkSession)
    start, end = F.col("start"), F.col("end")
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("key"),
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )

    # Clean up the intermediate shuffle files, which are much larger than the checkpointed runs.
    with settings(docs.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        runs = _candidate_runs(texts, min_length, max_anchor_bytes).checkpoint()

    runs = runs.withColumn("copies", F.lit(1))
    is_hot = F.col("crowded")
    regular_ranges = _search_shards(runs.where(~is_hot), min_length)
    hot_ranges = _search_hot_anchors(
        runs.where(is_hot),
        min_length,
        _first_anchor_length(min_length),
        _ANCHORS_PER_SHARD * max_anchor_bytes,
    )

    doc_window = Window.partitionBy("key", "doc_id").orderBy("start")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        regular_ranges.unionByName(hot_ranges)
        .withColumn("opens_span", F.when(start <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens_span").over(doc_window))
        .groupBy("key", "doc_id", "span")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .groupBy("key", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .withColumnsRenamed({"key": "cut_key", "doc_id": "cut_id"})
    )

    spans, n_bytes = F.col("spans"), F.col("n_bytes")
    retained_ranges = F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: F.struct(
            F.coalesce(F.get(spans, i - 1).end, F.lit(0)).alias("start"),
            F.coalesce(F.get(spans, i).start, n_bytes).alias("end"),
        ),
    )
    join_condition = (F.col("key") == F.col("cut_key")) & F.col("doc_id").eqNullSafe(
        F.col("cut_id")
    )
    retained_bytes = F.array_join(
        _cut(F.col("data"), retained_ranges).cast("array<string>"), ""
    ).cast("binary")
    return (
        texts.join(spans_df, join_condition, "left")
        .withColumns(
            {"n_bytes": F.length("data"), "spans": F.coalesce(spans, F.array())}
        )
        .select("doc_id", n_bytes.cast("long"), spans, retained_bytes.alias("kept"))
    )


def _first_anchor_length(min_length: int) -> int:
    """Return the initial anchor length: about a third of a window, as a multiple of eight bytes."""
    return max(min_length // 24, 1) * 8


def _candidate_runs(
    texts: DataFrame, min_length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return (key, doc_id, home, crowded, start, end, data) for runs of text with repeated anchors.

    For a hot anchor (`crowded`), each segment is its own run and the anchor is the shard key.
    """
    start, end = F.col("start"), F.col("end")
    # Stored as arrays, segments take about a fifth of the space of their text.
    segments = (
        texts.select("key", "data")
        .mapInArrow(
            lambda batches: _segment_texts(batches, min_length),
            "key long, anchor array<long>, start array<int>, end array<int>, n_sites array<short>",
        )
        .checkpoint()
        .select("key", F.inline(F.arrays_zip("anchor", "start", "end", "n_sites")))
    )
    anchor_shards = (
        segments.groupBy("anchor")
        .agg(
            F.sum("n_sites").alias("n_sites"),
            F.sum(end - start).alias("n_bytes"),
            F.min(F.xxhash64("key", F.floor(start / _BLOCK))).alias("home"),
        )
        .where(F.col("n_sites") > 1)
        .withColumn("crowded", F.col("n_bytes") > max_anchor_bytes)
        .withColumn(
            "home", F.when(F.col("crowded"), F.col("anchor")).otherwise(F.col("home"))
        )
        .select("anchor", "home", "crowded")
    )
    doc_window = Window.partitionBy("key").orderBy("start")
    is_same_shard = F.lag("home").over(doc_window) == F.col("home")
    is_adjacent = F.lag(end).over(doc_window) == start + min_length - 1
    # Spark's skew join optimisation splits a hot anchor across tasks only if both sides come
    # directly from a shuffle.
    return (
        segments.join(anchor_shards.hint("rebalance"), "anchor")
        .withColumn(
            "opens_run",
            F.when(is_same_shard & is_adjacent & ~F.col("crowded"), 0).otherwise(1),
        )
        .withColumn("run", F.sum("opens_run").over(doc_window))
        .groupBy("key", "run", "home", "crowded")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("home", "crowded", "start", "end")).alias("runs"))
        .join(texts, "key")
        .withColumn("pieces", _cut(F.col("data"), F.col("runs")))
        .select("key", "doc_id", F.inline(F.arrays_zip("runs", "pieces")))
        .select("key", "doc_id", "runs.*", F.col("pieces").alias("data"))
    )


def _cut(data: Column, ranges: Column) -> Column:
    """Extract the bytes of each range. Binding `data` in a lambda avoids copying it per range."""
    return F.transform(
        F.array(data),
        lambda buffer: F.transform(
            ranges, lambda r: buffer.substr(r.start + 1, r.end - r.start)
        ),
    )[0]


def _search_hot_anchors(
    runs: DataFrame, min_length: int, anchor_length: int, max_shard_bytes: int
) -> DataFrame:
    """Find the repeated ranges in the runs of hot anchors.

    Most of these runs are duplicates, so only the first occurrence of each is searched, along with
    its copy count. The others are repeats in their entirety and each becomes one range, which
    avoids joining the results back. Oversized shards are resegmented with longer anchors and
    searched recursively.
    """
    position_columns = "key", "doc_id", "start"
    distinct_runs = (
        runs.groupBy("home", "data")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*position_columns)).alias("first"),
        )
        .select("first.*", "home", "data", "copies")
        .checkpoint()
    )
    oversized_shards = broadcast_if_small(
        distinct_runs.groupBy("home")
        .agg(F.sum(F.length("data")).alias("n_bytes"))
        .where(F.col("n_bytes") > max_shard_bytes)
    )
    if anchor_length == min_length or oversized_shards.isEmpty():
        ranges = _search_shards(distinct_runs, min_length)
    else:
        next_anchor_length = min_length - (min_length - anchor_length) // 4
        split_runs = _resegment(
            distinct_runs.join(oversized_shards, "home", "left_semi"),
            min_length,
            next_anchor_length,
        )
        ranges = _search_shards(
            distinct_runs.join(oversized_shards, "home", "left_anti"), min_length
        )
        ranges = ranges.unionByName(
            _search_hot_anchors(
                split_runs, min_length, next_anchor_length, max_shard_bytes
            )
        )
    end = (F.col("start") + F.length("data")).alias("end")
    duplicate_ranges = (
        runs.select(*position_columns, end, F.lit(False).alias("is_searched"))
        .union(distinct_runs.select(*position_columns, end, F.lit(True)))
        .groupBy(*position_columns, "end")
        .agg(F.bool_or("is_searched").alias("is_searched"))
        .where(~F.col("is_searched"))
    )
    return ranges.unionByName(duplicate_ranges.drop("is_searched"))


def _resegment(runs: DataFrame, min_length: int, anchor_length: int) -> DataFrame:
    """Split `runs` with longer anchors into one run per segment, each sharded by its anchor."""
    arrow_schema = pa.schema(
        dict.fromkeys(["key", "doc_id", "home", "copies"], "int64")
        | {"start": "int32", "data": "binary"}
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for run in (run for batch in batches for run in batch.to_pylist()):
            data, offset = run["data"], run["start"]
            anchors, starts, ends, _ = find_segments(data, min_length, anchor_length)
            rows += [
                run | {"home": anchor, "start": offset + start, "data": data[start:end]}
                for anchor, start, end in zip(
                    anchors.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            if len(rows) * min_length >= _SHARD_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    spark_schema = (
        "key long, doc_id long, home long, copies long, start int, data binary"
    )
    return runs.mapInArrow(split_runs, spark_schema).checkpoint()


def _segment_texts(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    anchor_length = _first_anchor_length(min_length)
    for batch in batches:
        rows = []
        for key, text in zip(batch["key"].to_pylist(), batch["data"]):
            data = text.as_py()
            for offset in range(0, len(data) - min_length + 1, _CHUNK_BYTES):
                chunk = data[offset : offset + _CHUNK_BYTES + min_length - 1]
                anchors, starts, ends, n_occurrences = find_segments(
                    chunk, min_length, anchor_length
                )
                rows.append(
                    (key, anchors, starts + offset, ends + offset, n_occurrences)
                )
        if rows:
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch(columns, ["key", "anchor", "start", "end", "n_sites"])


def find_segments(
    data: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, start offset, end offset and anchor occurrence count.

    In periodic text, the same anchor occurs at many positions. A segment that only continues the
    previous one across a block boundary has a count of zero.
    """
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * 0x9E3779B97F4A7C15
    width = 8
    while step := min(width, anchor_length - width):
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * 0xBF58476D1CE4E5B9 + hashes[step:]
        width += step
    min_hashes, width = hashes, 1
    while step := min(width, min_length - anchor_length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step

    is_segment_start = np.ones(len(min_hashes), bool)
    is_segment_start[1:] = min_hashes[1:] != min_hashes[:-1]
    is_new_occurrence = is_segment_start.copy()
    is_new_occurrence[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    is_segment_start[::_BLOCK] = True
    starts = np.flatnonzero(is_segment_start)
    ends = np.append(starts[1:], len(min_hashes)) + min_length - 1
    n_occurrences = np.add.reduceat(is_new_occurrence, starts, dtype=np.int16)
    return (
        min_hashes[starts].view(np.int64),
        starts.astype(np.int32),
        ends.astype(np.int32),
        n_occurrences,
    )


def _search_shards(runs: DataFrame, min_length: int) -> DataFrame:
    """Find the repeated ranges in `runs`, building one suffix array per batch of shard keys."""
    schema = pa.schema(
        {"key": "int64", "doc_id": "int64", "start": "int32", "end": "int32"}
    )

    def search_shard(shard: list[dict]) -> pa.RecordBatch:
        text_counts: Counter[bytes] = Counter()
        for run in shard:
            text_counts[run["data"]] += run["copies"]
        ranges = repeated_ranges(text_counts, min_length)
        rows = [
            run | {"start": run["start"] + start, "end": run["start"] + end}
            for run in shard
            for start, end in ranges[run["data"]]
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n_bytes = [], 0
        for batch in batches:
            for run in batch.to_pylist():
                if n_bytes >= _SHARD_BYTES and run["home"] != shard[-1]["home"]:
                    yield search_shard(shard)
                    shard, n_bytes = [], 0
                shard.append(run)
                n_bytes += len(run["data"])
        if shard:
            yield search_shard(shard)

    return (
        runs.select("key", "doc_id", "home", "start", "data", "copies")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(search_partition, _RANGE_SCHEMA)
    )


def repeated_ranges(
    text_counts: Counter[bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    """Map each text in a shard to the byte ranges covered by its consecutive repeated windows."""
    # Encode bytes as 2 to 257, reserving 1 as the text separator and 0 as the final sentinel.
    lengths = np.array([len(text) + 1 for text in text_counts])
    ends = np.cumsum(lengths)
    symbols = (
        np.frombuffer(b"\0".join([*text_counts, b"\0"]), np.uint8).astype(np.int16) + 2
    )
    symbols[ends - 1], symbols[-1] = 1, 0

    order = suffix_array(symbols)
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    match_starts = np.flatnonzero(permuted_lcp(symbols, predecessors) >= min_length)
    is_repeated = np.append(
        np.repeat([n > 1 for n in text_counts.values()], lengths), False
    )
    is_repeated[match_starts] = is_repeated[predecessors[match_starts]] = True
    is_repeated[:-1] &= np.arange(ends[-1]) + min_length < np.repeat(ends, lengths)

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(ends, starts, side="right")
    offsets = (ends - lengths)[text_indices]
    texts = list(text_counts)
    ranges = {text: [] for text in text_counts}
    for text_index, start, stop in zip(
        text_indices, (starts - offsets).tolist(), (stops - offsets).tolist()
    ):
        ranges[texts[text_index]].append((start, stop + min_length - 1))
    return ranges


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array using SA-IS. `symbols` must end with a unique zero sentinel."""
    n = len(symbols)
    if n == 1:
        return np.zeros(1, np.int32)

    # Classify each suffix as S-type (smaller than the next suffix) or L-type (larger), based on
    # the first change of symbol.
    deltas = np.append(np.diff(symbols), 1)
    change_positions = np.flatnonzero(deltas)
    is_s_type = np.repeat(
        deltas[change_positions] > 0, np.diff(change_positions, prepend=-1)
    )
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = order[is_lms[order]]
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_indices]
    tie_candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_distinct = np.ones(len(sorted_lms), bool)
    if len(tie_candidates):
        offsets = np.cumsum(lengths[tie_candidates]) - lengths[tie_candidates]
        flat_indices = np.arange(lengths[tie_candidates].sum())
        current = symbols[
            np.repeat(sorted_lms[tie_candidates] - offsets, lengths[tie_candidates])
            + flat_indices
        ]
        previous = symbols[
            np.repeat(sorted_lms[tie_candidates - 1] - offsets, lengths[tie_candidates])
            + flat_indices
        ]
        is_distinct[tie_candidates] = np.logical_or.reduceat(
            current != previous, offsets
        )

    # Break ties between LMS substrings by recursing on the reduced string of their ranks.
    if not is_distinct.all():
        reduced_string = np.empty(len(sorted_lms), np.int32)
        reduced_string[lms_indices] = np.cumsum(is_distinct) - 1
        sorted_lms = lms_positions[suffix_array(reduced_string)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from `lms_positions`, then S-type suffixes from those.

    Each symbol has a bucket in which L-type suffixes precede S-type suffixes. Slots unused by a
    pass hold suffix 0, which has no predecessor to insert.
    """
    n = len(symbols)
    bucket_sizes = np.bincount(symbols)
    bucket_heads = np.cumsum(bucket_sizes) - bucket_sizes
    s_type_heads = bucket_heads + np.bincount(
        symbols[~is_s_type], minlength=len(bucket_sizes)
    )
    is_l_slot = np.arange(n) < np.repeat(s_type_heads, bucket_sizes)
    prev_symbols = np.roll(symbols, 1)
    prev_is_s_type = np.roll(is_s_type, 1)
    prev_symbols[0] = -1

    order = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    _append_to_buckets(order, s_type_heads, symbols[lms_positions], lms_positions)
    _induction_pass(
        order, bucket_heads.copy(), np.where(prev_is_s_type, -1, prev_symbols)
    )
    order[~is_l_slot] = _PENDING
    order[0] = n - 1
    _induction_pass(
        order[::-1],
        n - bucket_heads - bucket_sizes,
        np.where(prev_is_s_type, prev_symbols, -1),
    )
    return order


def _induction_pass(
    order: np.ndarray, next_free: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan `order` once, appending each suffix's predecessor to its bucket unless the bucket is -1.

    All slots before the next pending one are final and are processed as a vectorised batch. For
    small batches, as in a run of one symbol, a scalar loop is faster.
    """
    order_view, next_free_view, prev_buckets_view = map(
        memoryview, (order, next_free, prev_buckets)
    )
    pos, lookahead = 0, 256
    while pos < len(order):
        batch = order[pos : pos + lookahead]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        if len(batch) >= 128:
            buckets = prev_buckets.take(batch)
            valid_indices = (buckets >= 0).nonzero()[0]
            _append_to_buckets(
                order,
                next_free,
                buckets.take(valid_indices),
                batch.take(valid_indices) - 1,
            )
            pos += len(batch)
        else:
            for suffix in order_view[pos : pos + 256]:
                if (bucket := prev_buckets_view[suffix]) >= 0:
                    order_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += 1
            pos += 256
        lookahead = 2 * len(batch) + 1024


def _append_to_buckets(
    order: np.ndarray, next_free: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append `suffixes` to their `buckets` in stable order and advance the `next_free` pointers."""
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets.take(sort_indices)
    slots = (
        next_free.take(buckets)
        + np.arange(len(buckets))
        - buckets.searchsorted(buckets)
    )
    order[slots] = suffixes.take(sort_indices)
    np.add.at(next_free, buckets, 1)


def permuted_lcp(symbols: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous
    text position. Only the remaining (irreducible) pairs need to be compared.
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    prev_symbols = np.roll(symbols, 1)
    blocks = sliding_window_view(np.pad(symbols, (0, _PREFIX_STEP)), _PREFIX_STEP)
    match_ends = positions.copy()
    active = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    n_matched = 0
    while len(active):
        mismatches = (
            blocks[active + n_matched] != blocks[predecessors[active] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[active] = active + n_matched + first_mismatch
        active = active[(first_mismatch == 0) & ~mismatches[:, 0]]
        n_matched += _PREFIX_STEP
    return np.maximum.accumulate(match_ends) - positions


def run_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's removed byte and span counts, and a SHA-256 of its remaining bytes."""
    lengths = F.transform("spans", lambda span: span.end - span.start)
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0), lambda acc, n: acc + n)
        .cast("long")
        .alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
