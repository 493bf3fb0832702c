"""Exact similarity join on word n-grams using PPJoin+ (Xiao, Wang, Lin and Yu, WWW 2008).

Shingles are globally ordered by ascending frequency. Two sufficiently similar texts must share
a shingle early in that order, so texts are joined only on those prefixes. Length, positional and
suffix filters prune most candidate pairs, and the rest are verified on their full shingle sets.
Shingles are compared as 64-bit hashes until the final check, which confirms a link on the
original words.

A single prefix shingle can occur in a third of the corpus, so candidate pairs are never
materialised. They are generated only within bounded-size tiles, which return just the links that
merge components:

1. Deduplicate identical texts into a single node.
2. Assign each node to a block of its leader, the text with the highest mean prefix frequency among
   those sharing a prefix shingle with it. Self-joining each block connects most of a
   near-duplicate cluster at linear cost.
3. Where a prefix shingle still spans several components, join their blocks with each other. A pair
   is verified only in the tile of its first common shingle, and only if it was not compared in
   step 2.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.analytics.audience import connected_components
from clickmill.llm import SMALL_ARROW_BATCH_CONF
from clickmill.llm.shingling import shingles
from clickmill.operators.ordering import broadcast_if_small
from clickmill.session import ensure_checkpoint_dir

# Frequencies are counted in 2 ** 22 hash buckets, which are aggregated in 2 ** 8 slices.
COUNTER_BITS = 22
_SLICE_BITS = 8

BLOCK_SHINGLES = 100_000

# Fixed per-text overhead used when sizing blocks, measured in shingles.
_ROW_OVERHEAD = 100

# Target segment size and maximum segment count for the suffix filter.
_SHINGLES_PER_SEGMENT = 16
_MAX_SEGMENTS = 64

# Extend the prefix by one shingle per this many. Each extra shingle requires one more match.
_SHINGLES_PER_EXTRA = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links texts whose shingle sets have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int
    min_percent: int

    def prefix_size(self, size: int) -> int:
        """Return the prefix length that guarantees a common shingle with any similar set."""
        return min(size, size * (100 - self.min_percent) // 100 + 1)

    def extended_size(self, size: int) -> int:
        """Return the extended prefix length (Wang, Li and Feng, SIGMOD 2012).

        Each extra shingle guarantees one more match with any similar set.
        """
        return self.prefix_size(size) + size * self.min_percent // (
            100 * _SHINGLES_PER_EXTRA
        )

    def least_matches(self, size: Column) -> Column:
        """Return the minimum extended-prefix overlap with any similar set, even the smallest."""
        return F.floor(size * self.min_percent**2 / (100**2 * _SHINGLES_PER_EXTRA)) + 1

    def reaches(self, overlap, size, other_size):
        """Return whether `overlap` meets the similarity threshold. Accepts scalars or arrays."""
        return (100 + self.min_percent) * overlap >= self.min_percent * (
            size + other_size
        )

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a similar set whose first common shingle is at `position`.

        This is the bound used by the positional filter.
        """
        return (
            F.floor((100 + self.min_percent) * (size - position) / self.min_percent)
            - size
        )


def shingle_hashes(data: bytes, n_words: int) -> np.ndarray:
    """Return a text's distinct shingles as sorted 64-bit hashes, combined from its word hashes."""
    words = data.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - n_words, 0) + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(n_words, len(words))):
        hashes = hashes * _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> np.uint64(29))) + word_hashes[
            offset : offset + n_shingles
        ]
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def join_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of `docs` (doc_id, text).

    Text is split on ASCII whitespace with A-Z lowercased. A text shorter than `shingle_words`
    words forms a single shingle. `component_id` is the smallest doc_id in the connected component.
    `block_shingles` bounds task memory and `counter_bits` sizes the frequency table, at four bytes
    per bucket; neither affects the result.

    Null texts and texts without words are never linked. Null ids sort last, and duplicate rows
    get identical results. Texts are never truncated. Other columns are ignored. Empty input
    yields empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100."
        )
    similarity = JaccardSimilarity(shingle_words, min_percent)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    ).withColumn("digest", F.unhex(F.sha2("data", 256)).substr(1, 16))
    nodes, links = link_texts(texts, similarity, block_shingles, counter_bits)
    nodes_with_root = (
        nodes.join(connected_components(links), "node", "left")
        .select("digest", "doc_id", "size", F.coalesce("root", "node").alias("root"))
        .checkpoint()
    )
    min_doc_ids = nodes_with_root.groupBy("root").agg(F.min("doc_id").alias("first"))
    components = (
        nodes_with_root.join(min_doc_ids, "root")
        .select("digest", "size", "first")
        .checkpoint()
    )
    component_id = F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return (
        texts.select("doc_id", "digest")
        .join(components, "digest")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )
    )


def link_texts(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int = BLOCK_SHINGLES,
    counter_bits: int = COUNTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate `texts` (doc_id, digest, data) into nodes and connect all similar ones.

    Returns (nodes, links). Each node has a `node` id, a digest, its smallest doc_id and the `size`
    of its shingle set. Each link is a pair of node ids.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    counts = count_shingles(texts, similarity.shingle_words, counter_bits)
    nodes = _build_prefixes(texts, similarity, counts)
    postings = _shared_postings(nodes, similarity)
    members = _fetch_texts(nodes, postings, texts)

    def join_tiles(tiles: DataFrame, *key_cols: str) -> DataFrame:
        return tiles.groupBy(*key_cols).applyInArrow(
            lambda tile: _join_tile(tile, similarity, counts.value),
            "node long, label long",
        )

    assignments = _assign_blocks(members, postings, block_shingles)
    block_links = join_tiles(
        _build_leader_tiles(members, assignments), "leader", "block"
    )
    labels = (
        assignments.join(block_links, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .checkpoint()
    )
    pool_tiles = _pool_tiles(members, postings, labels, block_shingles)
    links = labels.select("node", "label").union(
        join_tiles(pool_tiles, "core", "low", "high")
    )
    return nodes.select("node", "digest", "doc_id", "size"), links


def count_shingles(
    texts: DataFrame, shingle_words: int, counter_bits: int
) -> Broadcast:
    """Count shingle document frequencies in a fixed-size hash table and broadcast it.

    Colliding shingles share a counter, so a rare shingle may be ranked too late. This costs time
    but never loses a link, since any ordering is correct as long as all tasks use the same one.
    """
    n_slices = 1 << min(_SLICE_BITS, counter_bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << counter_bits, np.uint32)
        for batch in batches:
            for data in batch["data"]:
                counts[shingle_hashes(data.as_py(), shingle_words) % len(counts)] += 1
        if counts.any():
            yield _pack_count_slices(dict(enumerate(counts.reshape(n_slices, -1))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, cells in zip(batch["slice"].to_pylist(), batch["cells"]):
                sums[slice_id] = _unpack_counts(cells.as_py()) + sums.get(slice_id, 0)
        yield _pack_count_slices(sums)

    schema = "slice int, cells binary"
    slices = (
        texts.select("data").mapInArrow(count_partition, schema).repartition("slice")
    )
    table = np.zeros((n_slices, (1 << counter_bits) // n_slices), np.uint32)
    for row in slices.mapInArrow(merge_counts, schema).collect():
        table[row.slice] = _unpack_counts(row.cells)
    return texts.sparkSession.sparkContext.broadcast(table.ravel())


def _pack_count_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Byte-shuffle and compress each slice. Most counts are small, so byte planes compress well."""
    planes = (
        counts.view(np.uint8).reshape(-1, 4).T.tobytes() for counts in slices.values()
    )
    cells = pa.array([zlib.compress(buffer, 1) for buffer in planes], pa.binary())
    return pa.record_batch({"slice": pa.array(slices, pa.int32()), "cells": cells})


def _unpack_counts(cells: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(cells), np.uint8).reshape(4, -1)
    return planes.T.copy().view(np.uint32).ravel()


def _order_by_frequency(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return indices that order sorted `hashes` by ascending frequency, with ties in hash order."""
    return np.argsort(counts[hashes % len(counts)], kind="stable")


def _build_prefixes(
    texts: DataFrame, similarity: JaccardSimilarity, counts: Broadcast
) -> DataFrame:
    """Build one node per distinct text, with its size, prefix and mean prefix frequency, `typical`.

    Edits introduce rare shingles, so in a near-duplicate cluster the text with the highest mean
    prefix frequency is closest to all the others.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = counts.value
        for batch in batches:
            sizes, prefixes, mean_freqs = [], [], []
            for data in batch["data"]:
                hashes = shingle_hashes(data.as_py(), similarity.shingle_words)
                prefix = hashes[
                    _order_by_frequency(hashes, freqs)[
                        : similarity.extended_size(len(hashes))
                    ]
                ]
                sizes.append(len(hashes))
                prefixes.append(prefix.view(np.int64))
                mean_freqs.append(
                    freqs[prefix % len(freqs)].mean() if len(prefix) else 0.0
                )
            yield (
                batch.drop_columns("data")
                .append_column("size", pa.array(sizes, pa.int64()))
                .append_column("typical", pa.array(mean_freqs, pa.float64()))
                .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
            )

    schema = "doc_id long, digest binary, size long, typical double, prefix array<long>"
    return (
        texts.select("doc_id", "digest", "data")
        .mapInArrow(extract_prefixes, schema)
        .groupBy("digest")
        .agg(F.min("doc_id"), F.first("size"), F.first("typical"), F.first("prefix"))
        .toDF("digest", "doc_id", "size", "typical", "prefix")
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )


def _shared_postings(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return postings (token, node, size, reach) for prefix shingles that could yield a match.

    `reach` is the maximum size of a matching set. Long texts share a few rare shingles by chance,
    so nodes below the minimum extended-prefix overlap are pruned.
    """
    reach = similarity.largest_partner(F.col("size"), F.col("position"))
    postings = nodes.select(
        "node", "size", F.posexplode("prefix").alias("position", "token")
    )
    # The set of shared tokens grows with the corpus and quickly becomes too large to broadcast.
    shared_tokens = (
        postings.groupBy("token").count().where(F.col("count") > 1).select("token")
    )
    postings = (
        postings.join(shared_tokens.checkpoint(), "token")
        .select("token", "node", "size", reach.alias("reach"))
        .checkpoint()
    )
    match_counts = postings.groupBy("node", "size").count()
    eligible_nodes = match_counts.where(
        F.col("count") >= similarity.least_matches(F.col("size"))
    ).select("node")
    postings = postings.join(broadcast_if_small(eligible_nodes), "node").checkpoint()
    bounds = postings.groupBy("token").agg(
        F.count("*").alias("n"), *_size_bounds(F.lit(True))
    )
    bounds = bounds.where(F.col("n") > 1)
    return (
        _filter_postings(postings.join(bounds, "token"))
        .select(*postings.columns)
        .checkpoint()
    )


def _size_bounds(condition: Column) -> tuple[Column, Column]:
    return (
        F.min(F.when(condition, F.col("size"))).alias("least_size"),
        F.max(F.when(condition, F.col("reach"))).alias("most_reach"),
    )


def _filter_postings(postings: DataFrame) -> DataFrame:
    """Apply the length and positional filters using each token's loosest size bounds."""
    size, reach = F.col("size"), F.col("reach")
    return postings.where(
        (F.col("least_size") <= reach) & (size <= F.col("most_reach"))
    )


def _fetch_texts(nodes: DataFrame, postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach one row's text to each node with postings, so exact duplicates are never compared."""
    join_key = F.struct("doc_id", "digest")
    candidates = nodes.join(postings.select("node").distinct(), "node")
    lookup = broadcast_if_small(
        candidates.select(join_key.alias("row"), "node", "size", "typical")
    )
    return (
        texts.join(lookup, join_key == lookup.row)
        .select("node", "size", "typical", "data")
        .dropDuplicates(["node"])
        .checkpoint()
    )


def _block_fraction(block_shingles: int) -> Column:
    """Return the fraction of a block's capacity that a node uses, capped at 1."""
    return F.least((F.col("size") + _ROW_OVERHEAD) / block_shingles, F.lit(1))


def _assign_blocks(
    members: DataFrame, postings: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each node a `leader`, and hash-partition each leader's followers into blocks."""
    scored = postings.join(members.select("node", "typical"), "node")
    leaders = scored.groupBy("token").agg(
        F.max(F.struct("typical", "node")).alias("best")
    )
    followers = (
        postings.join(leaders, "token")
        .groupBy("node", "size")
        .agg(F.max("best").node.alias("leader"))
        .checkpoint()
    )
    block_counts = followers.groupBy("leader").agg(
        F.ceil(F.sum(_block_fraction(block_shingles))).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("node"), "n_blocks").alias("block")
    return (
        followers.join(block_counts, "leader")
        .select("node", "leader", block)
        .checkpoint()
    )


def _build_leader_tiles(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader into each of its blocks.

    The leader keeps its label in these tiles, so they emit no link row for it.
    """
    followers = assignments.where(F.col("node") != F.col("leader"))
    leaders = followers.select(
        F.col("leader").alias("node"), "leader", "block"
    ).distinct()
    return members.select("node", "data").join(
        broadcast_if_small(followers.union(leaders)), "node"
    )


def _pool_tiles(
    members: DataFrame, postings: DataFrame, labels: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles for comparing nodes that share a token but have different labels.

    Tokens are pooled by their most common label, the core, so each text is shuffled once per pool
    rather than once per token. Each pool is hash-partitioned into core and non-core blocks. Every
    pair of blocks is joined once, except core-core pairs, which are already connected.
    """
    labelled_postings = postings.join(
        labels.select("node", "label"), "node"
    ).checkpoint()
    is_non_core = F.col("label") != F.col("core")
    label_stats = labelled_postings.groupBy("token", "label").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    core_labels = (
        label_stats.groupBy("token")
        .agg(
            F.count("*").alias("n_labels"),
            F.max(F.struct("n", "label")).label.alias("core"),
        )
        .where(F.col("n_labels") > 1)
    )
    bounds = broadcast_if_small(
        label_stats.join(core_labels, "token")
        .groupBy("token", "core")
        .agg(*_size_bounds(is_non_core))
    )
    pooled = labelled_postings.join(bounds, "token")
    pooled = (
        pooled.where(is_non_core)
        .union(_filter_postings(pooled.where(~is_non_core)))
        .groupBy("core", "node", "label", "size")
        .agg(F.collect_list("token").alias("tokens"))
        .checkpoint()
    )
    block_fraction = _block_fraction(block_shingles)
    pool_sizes = pooled.groupBy("core").agg(
        F.ceil(F.sum(F.when(~is_non_core, block_fraction).otherwise(0))).alias(
            "n_core"
        ),
        F.ceil(F.sum(F.when(is_non_core, block_fraction))).alias("n_strangers"),
        F.count("*").alias("n_members"),
    )
    n_core = F.col("n_core")
    n_non_core = F.col("n_strangers")
    node_hash = F.xxhash64("node", "core")
    pool_block = F.when(is_non_core, n_core + F.pmod(node_hash, n_non_core)).otherwise(
        F.pmod(node_hash, n_core)
    )
    paired_blocks = F.sequence(
        F.when(is_non_core, 0).otherwise(n_core), n_core + n_non_core - 1
    )
    pooled = pooled.join(pool_sizes.where(F.col("n_members") > 1), "core")
    pooled = pooled.join(labels.select("node", "leader", "block"), "node").checkpoint()
    return (
        members.select("node", "data")
        .join(broadcast_if_small(pooled.select("node").distinct()), "node")
        .join(pooled, "node")
        .withColumns({"part": pool_block, "partner": F.explode(paired_blocks)})
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .select(
            "core",
            "low",
            "high",
            "part",
            "node",
            "label",
            "leader",
            "block",
            "tokens",
            "data",
        )
    )


class TileIndex:
    """A tile's shingle sets as ascending-frequency ranks, with an inverted index of prefixes."""

    def __init__(
        self, texts: list[bytes], similarity: JaccardSimilarity, counts: np.ndarray
    ):
        hash_sets = [shingle_hashes(data, similarity.shingle_words) for data in texts]
        hashes, inverse = np.unique(np.concatenate(hash_sets), return_inverse=True)
        order = _order_by_frequency(hashes, counts)
        ranks = np.argsort(order)[inverse]
        self.texts, self.similarity = texts, similarity
        self.tokens = hashes[order].view(np.int64)
        self.sizes = np.array([len(hash_set) for hash_set in hash_sets])
        self.sets = [
            np.sort(rank_set)
            for rank_set in np.split(ranks, np.cumsum(self.sizes)[:-1])
        ]
        self.prefixes = [
            rank_set[: similarity.prefix_size(len(rank_set))] for rank_set in self.sets
        ]

        rows = np.concatenate(
            [np.full(len(prefix), row) for row, prefix in enumerate(self.prefixes)]
        )
        positions = np.concatenate([np.arange(len(prefix)) for prefix in self.prefixes])
        prefix_ranks = np.concatenate(self.prefixes)
        by_rank = np.argsort(prefix_ranks, kind="stable")
        self._posted = prefix_ranks[by_rank]
        self._rows = rows[by_rank]
        self._positions = positions[by_rank]
        # Store all sets in one sorted array, so a single search can locate a pivot in many sets.
        self._all = np.concatenate(
            [rank_set + row * len(order) for row, rank_set in enumerate(self.sets)]
        )
        self._starts = np.cumsum(self.sizes) - self.sizes

    def candidates(
        self, row: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return eligible rows that pass all filters for `row`, and their first common tokens."""
        prefix, size = self.prefixes[row], self.sizes[row]
        start, end = (
            np.searchsorted(self._posted, prefix, side) for side in ("left", "right")
        )
        probe_pos = np.repeat(np.arange(len(prefix)), end - start)
        hits = np.arange(len(probe_pos)) + (end - np.cumsum(end - start))[probe_pos]
        hit_mask = is_eligible[self._rows[hits]]
        candidates, first_hits = np.unique(
            self._rows[hits[hit_mask]], return_index=True
        )
        probe_pos = probe_pos[hit_mask][first_hits]
        candidate_pos = self._positions[hits[hit_mask]][first_hits]

        # Length and positional filters: there is no overlap before the first common shingle.
        max_overlap = np.minimum(
            size - probe_pos, self.sizes[candidates] - candidate_pos
        )
        passes = self.similarity.reaches(max_overlap, size, self.sizes[candidates])
        candidates = candidates[passes]
        probe_pos = probe_pos[passes]
        candidate_pos = candidate_pos[passes]
        max_overlap = self._suffix_bound(row, probe_pos, candidates, candidate_pos)
        passes = self.similarity.reaches(max_overlap, size, self.sizes[candidates])
        return candidates[passes], self.tokens[prefix[probe_pos[passes]]]

    def _suffix_bound(
        self,
        row: int,
        probe_pos: np.ndarray,
        candidates: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the suffix overlap between `row` and each candidate.

        Both suffixes are split at the same pivots. Each pair of segments can overlap by at most
        the length of the shorter one.
        """
        size = self.sizes[row]
        n_segments = min(size // _SHINGLES_PER_SEGMENT + 1, _MAX_SEGMENTS)
        splits = np.arange(n_segments + 1) * size // n_segments
        pivots = np.concatenate([[0], self.sets[row][splits[1:-1]], [len(self.tokens)]])
        pivot_offsets = np.searchsorted(
            self._all, pivots + candidates[:, None] * len(self.tokens)
        )
        candidate_splits = np.maximum(
            pivot_offsets - self._starts[candidates, None], candidate_pos[:, None]
        )
        return np.minimum(
            np.diff(np.maximum(splits, probe_pos[:, None])), np.diff(candidate_splits)
        ).sum(axis=1)

    def are_linked(self, row: int, candidate: int) -> bool:
        """Verify a pair on its full hashed sets, then on the words to rule out hash collisions."""
        left, right = self.sets[row], self.sets[candidate]
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        if not self.similarity.reaches(overlap, len(left), len(right)):
            return False
        left, right = (
            shingles(self.texts[i], self.similarity.shingle_words)
            for i in (row, candidate)
        )
        return self.similarity.reaches(len(left & right), len(left), len(right))


def _join_tile(
    tile: pa.Table, similarity: JaccardSimilarity, counts: np.ndarray
) -> pa.Table:
    """Self-join a leader's block, or join two blocks of a pool.

    Returns (node, label) for each component that was merged into another. In a leader's block,
    every node starts as its own component and the leader keeps its label.
    """
    nodes, leaders, blocks = (
        tile[name].to_numpy() for name in ("node", "leader", "block")
    )
    is_pool_tile = "core" in tile.column_names
    if is_pool_tile:
        old_labels = tile["label"].to_numpy()
        pool_blocks = tile["part"].to_numpy()
        probe_rows = np.flatnonzero(pool_blocks == tile["low"][0].as_py())
        unvisited = pool_blocks == tile["high"][0].as_py()
    else:
        old_labels = nodes
        probe_rows = np.argsort(nodes != leaders, kind="stable")
        unvisited = np.ones(len(tile), bool)

    labels, index = old_labels.copy(), None
    for row in probe_rows:
        unvisited[row] = False
        is_eligible = unvisited & (labels != labels[row])
        if is_pool_tile:
            both_followers = (nodes != leaders) & (nodes[row] != leaders[row])
            already_compared = (
                both_followers & (leaders == leaders[row]) & (blocks == blocks[row])
            )
            is_eligible &= ~(
                already_compared | (leaders == nodes[row]) | (nodes == leaders[row])
            )
        if not is_eligible.any():
            continue
        index = index or TileIndex(tile["data"].to_pylist(), similarity, counts)
        candidates, tokens = index.candidates(row, is_eligible)
        if is_pool_tile:
            candidates = candidates[np.isin(tokens, tile["tokens"][row].values)]
        for candidate in candidates:
            if labels[candidate] != labels[row] and index.are_linked(row, candidate):
                target_label, source_label = labels[
                    (
                        [candidate, row]
                        if labels[candidate] == leaders[row]
                        else [row, candidate]
                    )
                ]
                labels[labels == source_label] = target_label
    merged = np.unique(
        np.column_stack([old_labels, labels])[old_labels != labels], axis=0
    )
    return pa.table({"node": merged[:, 0].copy(), "label": merged[:, 1].copy()})


def run_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents using an 85 percent Jaccard threshold on four-word shingles."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return join_similar(docs, shingle_words=4, min_percent=85)
