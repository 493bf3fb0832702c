"""Near-duplicate document clustering with circulant MinHash (Li and Li, ICML 2022).

One permutation maps a document's shingles to positions, and a second, circularly shifted for each
signature coordinate, ranks them. Documents that match on a band of coordinates share an LSH bucket,
and are linked if the Jaccard similarity of their full shingle sets meets the threshold.

A skewed bucket can hold a third of the corpus, so its pairs are never materialized:

1. Identical texts are deduplicated into one node.
2. Each node is compared with at most two leaders, the most central nodes of its buckets. This
   connects most of a duplicate cluster at linear cost.
3. Where a bucket still holds nodes that are not known to be connected, those are compared with
   the rest in tiles (block pairs) of bounded size. A tile returns only links that merge components.
4. Pages that share a template can fill a bucket without being duplicates, and would need a
   quadratic number of tiles. These use an exact prefix filter on their rare shingles instead.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.analytics.audience import connected_components
from clickmill.llm import SMALL_ARROW_BATCH_CONF
from clickmill.llm.jaccard_join import JaccardSimilarity, link_texts
from clickmill.llm.shingling import shingles
from clickmill.operators.ordering import broadcast_if_small
from clickmill.session import ensure_checkpoint_dir

ROWS_PER_BAND = 6

# Size of the shingle hash space, in bits. Collisions only add candidates.
_UNIVERSE_BITS = 20
_SHINGLES_PER_BATCH = 1024

# Fixed overhead per document in a tile, measured in shingles.
_ROW_OVERHEAD = 100

# Up to this many non-core blocks per group, pairwise comparison is cheaper than prefix filtering.
_FEW_BLOCKS = 4

# The leader join is salted, with one salt value per this many bucket neighbours of the leader.
_MATES_PER_SHARE = 4096


class CirculantMinHash:
    """Computes signatures and LSH buckets from two seeded permutations, identical in every task."""

    def __init__(self, n_bands: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        self._scatter = rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32)
        ranks = rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32)
        # Row x holds the rank of position x under every circular shift. This is a zero-copy view.
        n_shifts = n_bands * ROWS_PER_BAND
        self._shifted = sliding_window_view(
            np.append(ranks, ranks[: n_shifts - 1]), n_shifts
        )
        self._mixers = (
            rng.randint(1 << 63, size=(n_bands, ROWS_PER_BAND), dtype=np.int64) | 1
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        positions = self._scatter[hashes >> (64 - _UNIVERSE_BITS)]
        batch_starts = range(0, len(positions), _SHINGLES_PER_BATCH)
        return np.minimum.reduce(
            [
                self._shifted[positions[i : i + _SHINGLES_PER_BATCH]].min(axis=0)
                for i in batch_starts
            ]
        )

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        bands = self.signature(hashes).reshape(self._mixers.shape)
        return (bands * self._mixers).sum(axis=1)


def shingle_hashes(data: bytes, n_words: int) -> np.ndarray:
    """Return an unsigned 64-bit hash for each distinct shingle in the text."""
    shingle_set = shingles(data, n_words)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, shingle_set), np.uint64, len(shingle_set)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    false_negative_rate: float = 1e-6,
    block_shingles: int = 150_000,
) -> DataFrame:
    """Assign each row in `docs` (doc_id, text) to a near-duplicate cluster.

    Returns (doc_id, n_shingles, component_id, kept, digest). Documents are linked if their shingle
    sets have a Jaccard similarity of at least `min_percent`. The band count is chosen so that a
    pair at this threshold is missed with probability at most `false_negative_rate`.
    `component_id` is the smallest ID in the connected component, and that document is kept.
    `block_shingles` bounds task memory and does not affect the result.

    Texts that are null or have no words are never linked and are always kept. Null IDs sort last,
    ties on ID are broken by text digest, and duplicate rows get identical results. Other columns
    are ignored, and empty input produces empty output.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    band_miss_prob = 1 - (min_percent / 100) ** ROWS_PER_BAND
    n_bands = (
        math.ceil(math.log(false_negative_rate, band_miss_prob))
        if band_miss_prob
        else 1
    )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(n_bands)
        for batch in batches:
            shingle_counts, buckets = [], []
            for data in batch["data"]:
                hashes = shingle_hashes(data.as_py(), shingle_words)
                shingle_counts.append(len(hashes))
                buckets.append(minhash.buckets(hashes) if len(hashes) else None)
            yield (
                batch.drop_columns("data")
                .append_column("n_shingles", pa.array(shingle_counts, pa.int64()))
                .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        _digest(F.col("text")).alias("node"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    sketches = texts.mapInArrow(
        compute_sketches,
        "doc_id long, node binary, n_shingles long, buckets array<long>",
    ).checkpoint()

    candidates = _find_candidates(sketches, texts).checkpoint()
    labels = _assign_leaders(candidates, shingle_words, min_percent).checkpoint()
    remaining_links = _link_remaining_candidates(
        candidates, labels, shingle_words, min_percent, block_shingles
    )
    components = connected_components(labels.union(remaining_links))

    has_words = F.col("n_shingles") > 0
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "node")
    clustered_docs = sketches.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical_docs = (
        clustered_docs.where(has_words)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    canonical_key = F.coalesce("first", sort_key)
    return clustered_docs.join(canonical_docs.checkpoint(), "root", "left").select(
        "doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
        F.col("node").alias("digest"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate `docs` to one row per near-duplicate cluster, preserving all columns.

    Among rows with the same ID and text, keep the one whose other columns sort first as JSON.
    """
    duplicate_counts = (
        group_near_duplicates(docs, shingle_words, min_percent)
        .groupBy(F.struct("doc_id", "digest").alias("row"), "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    duplicates = broadcast_if_small(duplicate_counts)
    join_condition = (
        F.struct(docs.doc_id.cast("long"), _digest(docs.text)) == duplicates.row
    )
    tied_rows = docs.join(duplicates, join_condition & duplicates.kept, "left_semi")
    tiebreaker = F.to_json(
        F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))
    )
    deduplicated = tied_rows.groupBy("doc_id", "text").agg(
        F.min_by(F.struct("*"), tiebreaker).alias("first")
    )
    return docs.join(duplicates, join_condition, "left_anti").union(
        deduplicated.select("first.*")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).substr(1, 16)


def _find_candidates(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, along with their text.

    `shared` lists those buckets by ascending size, and `centrality` sums the node's neighbour
    counts across them.
    """
    nodes = sketches.dropDuplicates(["node"]).checkpoint()
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = broadcast_if_small(
        node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    buckets_by_size = F.sort_array(F.collect_list(F.struct("count", "bucket")))
    candidates = (
        node_buckets.join(bucket_sizes, "bucket")
        .groupBy("node")
        .agg(F.sum(F.col("count") - 1), buckets_by_size.bucket)
        .toDF("node", "centrality", "shared")
        .join(nodes, "node")
        .checkpoint()
    )
    # Fetch each text from one of its rows to avoid shuffling all its duplicates into one task.
    join_key = F.struct("doc_id", "node")
    candidate_keys = broadcast_if_small(candidates.select(join_key.alias("row")))
    return (
        texts.join(candidate_keys, join_key == candidate_keys.row, "left_semi")
        .select("node", "data")
        .dropDuplicates(["node"])
        .join(candidates, "node")
    )


def _assign_leaders(
    candidates: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return (node, label), where the label is a similar leader or, failing that, the node itself.

    The primary leader is the most central node across the node's buckets. The fallback is the
    leader of its smallest bucket, which tends to hold true duplicates rather than pages that only
    share a template.
    """

    @F.arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        matches = []
        for pair in zip(left_texts, right_texts):
            a, b = (shingles(data.as_py(), shingle_words) for data in pair)
            overlap = len(a & b)
            matches.append(100 * overlap >= min_percent * (len(a) + len(b) - overlap))
        return pa.array(matches, pa.bool_())

    def verify_pairs(node_leaders: DataFrame) -> DataFrame:
        """Keep the similar (node, leader) pairs, replicating each leader's text once per salt."""
        n_salts = F.ceil(F.col("leader.centrality") / _MATES_PER_SHARE)
        pairs = node_leaders.where(F.col("leader.node") != F.col("node")).select(
            "node",
            F.col("leader.node").alias("label"),
            F.pmod(F.xxhash64("node"), n_salts).alias("share"),
        )
        leader_texts = candidates.select(
            F.col("node").alias("label"), F.col("data").alias("other")
        ).join(broadcast_if_small(pairs.select("label", "share").distinct()), "label")
        return (
            candidates.select("node", "data")
            .join(broadcast_if_small(pairs), "node")
            .join(leader_texts, ["label", "share"])
            .where(is_near_duplicate("data", "other"))
            .select("node", "label")
        )

    rank_key = F.struct("centrality", "node")
    node_buckets = candidates.select(
        "node", "centrality", F.posexplode("shared").alias("nth", "bucket")
    )
    bucket_leaders = broadcast_if_small(
        node_buckets.groupBy("bucket").agg(F.max(rank_key).alias("leader"))
    )
    node_leaders = (
        node_buckets.join(bucket_leaders, "bucket")
        .groupBy("node")
        .agg(F.max("leader").alias("leader"), F.min_by("leader", "nth").alias("second"))
        .checkpoint()
    )
    primary_matches = verify_pairs(node_leaders).checkpoint()
    fallback_matches = verify_pairs(
        node_leaders.where(F.col("second") != F.col("leader"))
        .join(primary_matches, "node", "left_anti")
        .select("node", F.col("second").alias("leader"))
    )
    return candidates.join(
        primary_matches.union(fallback_matches), "node", "left"
    ).select("node", F.coalesce("label", "node").alias("label"))


def _link_remaining_candidates(
    candidates: DataFrame,
    labels: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return enough links between labels to connect all similar nodes that share a bucket.

    Buckets with multiple labels are grouped by their most frequent label, the core, so that a text
    is shuffled once per group rather than once per band. Each group is hash-partitioned into core
    and non-core blocks. Every block pair is compared once, except pairs of core blocks, whose
    nodes are already connected.
    """
    node_buckets = candidates.select("node", "n_shingles", "shared").join(
        labels, "node"
    )
    node_buckets = node_buckets.select(
        "node", "label", "n_shingles", F.explode("shared").alias("bucket")
    )
    multi_label_buckets = broadcast_if_small(
        node_buckets.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_labels"),
            F.max(F.struct("count", "label")).label.alias("core"),
        )
        .where(F.col("n_labels") > 1)
    )
    members = (
        node_buckets.join(multi_label_buckets, "bucket")
        .select("core", "node", "label", "n_shingles")
        .distinct()
        .withColumn(
            "load",
            F.least((F.col("n_shingles") + _ROW_OVERHEAD) / block_shingles, F.lit(1)),
        )
        .checkpoint()
    )
    is_core = F.col("label") == F.col("core")
    n_core_blocks = F.col("n_core")
    n_non_core_blocks = F.col("n_strangers")
    block_count_exprs = (
        F.ceil(F.sum(F.when(condition, F.col("load"))))
        for condition in (is_core, ~is_core)
    )
    block_counts = (
        members.groupBy("core")
        .agg(*block_count_exprs)
        .toDF("core", "n_core", "n_strangers")
    )
    block_counts = broadcast_if_small(block_counts)
    members = members.join(block_counts, "core")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_core, F.pmod(node_hash, n_core_blocks)).otherwise(
        n_core_blocks + F.pmod(node_hash, n_non_core_blocks)
    )
    paired_block_ids = F.sequence(
        F.when(is_core, n_core_blocks).otherwise(0),
        n_core_blocks + n_non_core_blocks - 1,
    )
    links = (
        members.where(n_non_core_blocks <= _FEW_BLOCKS)
        .join(candidates.select("node", "buckets", "data"), "node")
        .withColumns({"block": block_id, "partner": F.explode(paired_block_ids)})
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("core", "low", "high", "block", "label", "buckets", "data")
        .groupBy("core", "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, shingle_words, min_percent),
            "node binary, label binary",
        )
    )
    if block_counts.where(n_non_core_blocks > _FEW_BLOCKS).isEmpty():
        return links
    skewed_candidates = candidates.join(
        members.where(n_non_core_blocks > _FEW_BLOCKS), "node", "left_semi"
    )
    return links.union(
        _link_by_prefix_filter(
            skewed_candidates,
            JaccardSimilarity(shingle_words, min_percent),
            block_shingles,
        )
    )


def _link_by_prefix_filter(
    candidates: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    """Link similar nodes by prefix filtering. Frequent template shingles fall outside prefixes."""
    texts = candidates.select(F.lit(0).cast("long"), "node", "data").toDF(
        "doc_id", "digest", "data"
    )
    indexed_nodes, links = link_texts(texts.checkpoint(), similarity, block_shingles)
    for endpoint in ("node", "label"):
        digests = indexed_nodes.select("node", "digest").toDF(
            endpoint, f"{endpoint}_digest"
        )
        links = links.join(digests, endpoint)
    return links.select("node_digest", "label_digest")


def _link_tile(tile: pa.Table, shingle_words: int, min_percent: int) -> pa.Table:
    """Return a spanning forest of the links between same-bucket nodes in a tile's two blocks."""
    shingle_ids: dict[bytes, int] = {}
    shingle_sets = [
        np.array(
            [
                shingle_ids.setdefault(s, len(shingle_ids))
                for s in shingles(data, shingle_words)
            ]
        )
        for data in tile["data"].to_pylist()
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    labels = tile["label"].combine_chunks()
    components = labels.dictionary_encode().indices.to_numpy().copy()
    block_ids = tile["block"].to_numpy()
    unvisited = block_ids == tile["high"][0].as_py()

    links = []
    shingle_mask = np.zeros(len(shingle_ids), bool)
    for row in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (components != components[row]))
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if not len(candidates):
            continue
        shingle_mask[shingle_sets[row]] = True
        is_shared = shingle_mask[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        shingle_mask[shingle_sets[row]] = False
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for candidate in candidates[
            100 * overlaps >= min_percent * (sizes[row] + sizes[candidates] - overlaps)
        ]:
            if components[candidate] != components[row]:
                components[components == components[candidate]] = components[row]
                links.append((row, candidate))
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table(
        {"node": labels.take(endpoints[:, 0]), "label": labels.take(endpoints[:, 1])}
    )


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all documents using three-word shingles and an 85% Jaccard similarity threshold."""
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return group_near_duplicates(docs, shingle_words=3, min_percent=85).drop("digest")
