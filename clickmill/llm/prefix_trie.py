"""Build a trie of conversation prefixes and measure the training tokens saved by prefix sharing.

Conversations that begin with the same turns share a path from the root. A node's id is a running
hash of its turns, so one aggregation builds the trie and no text is shuffled.

Subtree totals are computed by parallel tree contraction (Miller and Reif, FOCS 1985). Each round
merges leaves into their parents (rake) and halves the length of single-child chains (compress), so
the number of rounds is logarithmic in the depth. Compressed nodes are then expanded in reverse
round order. Children are partially aggregated before the shuffle, regardless of a node's fan-out.
"""

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clickmill.functions.columns import floor_div
from clickmill.operators.ordering import (
    POSITION_COLUMN,
    range_partition_and_sort,
    number_rows,
)
from clickmill.publishing import Storage
from clickmill.session import ensure_checkpoint_dir

_HASH_COLUMNS = ("high", "low")

# Block size for processing a conversation's turns and a node's conversation ids.
_BLOCK = 4096


def walk_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's path through the trie, with one row per visited node.

    `turns` has conv_id, turn, role and text. The result has conv_id, depth, the ids of the `node`
    and its `parent`, the `n_chars` of the node's turn, and whether the conversation `ends` there.
    The root has depth 0. `conv_ids` may include conversations without turns, which end at the root.

    Null turn numbers sort first, and a null role or text is treated as empty. Ties are broken by a
    digest of role and text, and duplicate rows count as separate turns. Rows with a null conv_id
    are dropped, and other columns are ignored. Conversation length is not limited.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    turn_digests = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
    ).dropna(subset="conv_id")
    ensure_checkpoint_dir(turns.sparkSession)
    numbered_turns = number_rows(
        turn_digests.checkpoint(), ["conv_id"], ["turn", "digest"], "place", "n_turns"
    )

    # Hash each turn's position and content to 128 bits. A node's id is the running XOR of these.
    turn_hash = F.sha2(F.concat(F.hex("place").cast("binary"), "digest"), 256)
    hashed_turns = numbered_turns.select(
        "conv_id",
        "n_chars",
        (F.col("place") + 1).alias("depth"),
        (F.col("place") + 1 == F.col("n_turns")).alias("ends"),
        floor_div("place", _BLOCK).alias("block"),
        *(
            F.conv(turn_hash.substr(16 * i + 1, 16), 16, -10)
            .cast("long")
            .alias(hash_col)
            for i, hash_col in enumerate(_HASH_COLUMNS)
        ),
    ).checkpoint()
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    block_prefixes = (
        hashed_turns.groupBy("conv_id", "block")
        .agg(*(F.bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS))
        .select(
            "conv_id",
            "block",
            *(
                F.bit_xor(h).over(conv_window).bitwiseXOR(F.col(h)).alias(f"{h}_0")
                for h in _HASH_COLUMNS
            ),
        )
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    running_xor = {
        h: F.bit_xor(h).over(block_window).bitwiseXOR(F.col(f"{h}_0"))
        for h in _HASH_COLUMNS
    }
    visits = hashed_turns.join(block_prefixes, ["conv_id", "block"]).select(
        "conv_id",
        "depth",
        _node_id(*running_xor.values()).alias("node"),
        _node_id(*(running_xor[h].bitwiseXOR(F.col(h)) for h in _HASH_COLUMNS)).alias(
            "parent"
        ),
        "n_chars",
        "ends",
    )

    conversations = hashed_turns.where(F.col("depth") == 1).select(
        "conv_id", F.lit(False).alias("ends")
    )
    if conv_ids is not None:
        supplied_ids = conv_ids.select(
            F.col("conv_id").cast("long"), F.lit(True)
        ).dropna()
        conversations = (
            conversations.union(supplied_ids)
            .groupBy("conv_id")
            .agg(F.bool_and("ends").alias("ends"))
        )
    zero = F.lit(0).cast("long")
    root_visits = conversations.withColumns(
        {"depth": zero, "node": _node_id(zero, zero), "n_chars": zero}
    )
    return visits.unionByName(root_visits, allowMissingColumns=True).checkpoint()


def _node_id(high: Column, low: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))


def build_trie(visits: DataFrame) -> DataFrame:
    """Aggregate `walk_conversations` output to one row per `node`, with its `parent` and `depth`.

    `n_convs` counts the conversations that visit the node, and `conv_id` is their minimum id.
    `parent_conv_id` is the parent's `conv_id`, or null for the root. `n_children` counts direct
    children, and `n_leaves` counts leaves in the subtree, which includes the node itself.
    `saved_tokens` is the subtree sum of each node's turn length in code points times
    (`n_convs` - 1). Empty input gives an empty result, with no root node.
    """
    nodes = (
        visits.groupBy("node", "parent", "depth", "n_chars")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .checkpoint()
    )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = (
        nodes.join(child_counts, "node", "left").fillna(0, "n_children").checkpoint()
    )
    weighted_nodes = nodes.select(
        "node",
        "parent",
        "depth",
        (F.col("n_children") == 0).alias("is_leaf"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
    )
    totals = subtree_totals(weighted_nodes, ["n_leaves", "saved_tokens"])
    parents = nodes.where(F.col("n_children") > 0).select("node", "conv_id")
    # The parent join is skewed if most nodes are children of the root. Spark splits skewed
    # partitions when the join is the last step of a stage.
    return (
        nodes.join(totals, "node")
        .join(parents.toDF("parent", "parent_conv_id"), "parent", "left")
        .select(
            "node",
            "parent",
            *"conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split(),
        )
        .checkpoint()
    )


def subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the `weights` columns over the subtree of each node in a forest.

    `nodes` has a unique `node`, its `parent` (null for a root), its `depth`, `is_leaf` and the
    weights. Each round is written to shared storage, so losing an executor recomputes only that
    round.
    """
    spark = nodes.sparkSession
    checkpoint_dir = ensure_checkpoint_dir(spark)
    live = nodes.select(
        "node",
        "parent",
        "is_leaf",
        *weights,
        *(F.lit(0).cast("long").alias(f"{weight}_above") for weight in weights),
        _rank(F.col("depth")).alias("rank"),
        _rank(F.col("depth") - 1).alias("parent_rank"),
    )
    with Storage(spark, checkpoint_dir).workspace(
        f"{checkpoint_dir}/contraction"
    ) as work_dir:

        def materialize(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{work_dir}/{name}")
            return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

        leaves_by_round = [live.where(F.col("is_leaf"))]
        compressed_by_round = []
        for round_no in itertools.count():
            observation = Observation()
            metrics = F.count_if(~F.col("is_leaf")), F.count_if(F.col("is_compressed"))
            contracted = _compress_paths(_rake(live, weights), weights).observe(
                observation, *metrics
            )
            contracted = materialize(f"contracted-{round_no}", contracted)
            n_internal, n_compressed = observation.get.values()
            live = contracted.where(~F.col("is_compressed")).select(*live.columns)
            leaves_by_round.append(live.where(F.col("is_leaf")))
            compressed_by_round.append(
                contracted.where(F.col("is_compressed")) if n_compressed else None
            )
            if n_internal == n_compressed:
                break

        # A leaf's weights are already its totals. A compressed node's totals depend on its child,
        # which was removed in a later round, so expand in reverse order.
        totals_by_round = [
            leaves.select("node", *weights) for leaves in leaves_by_round
        ]
        for round_no, compressed in reversed(list(enumerate(compressed_by_round))):
            if compressed is not None:
                child_totals = reduce(DataFrame.union, totals_by_round[round_no + 1 :])
                child_totals = child_totals.toDF(
                    "child", *(f"{weight}_below" for weight in weights)
                )
                sums = (
                    (F.col(w) + F.col(f"{w}_between") + F.col(f"{w}_below")).alias(w)
                    for w in weights
                )
                expanded = compressed.join(child_totals, "child").select("node", *sums)
                totals_by_round[round_no] = totals_by_round[round_no].union(
                    materialize(f"expanded-{round_no}", expanded)
                )
        return reduce(DataFrame.union, totals_by_round).checkpoint()


def _rank(depth: Column) -> Column:
    """Return the lowest set bit of `depth`. In a chain, alternate nodes rank below both neighbours."""
    return F.when(depth > 0, depth.bitwiseAND(-depth)).otherwise(1 << 62)


def _rake(live: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Remove the leaves and add their weights to their parents.

    The `_above` columns hold the weights of the compressed nodes directly above a node. Each
    remaining node records one remaining `child`, and is marked for compression if that is its only
    child and both neighbours have a higher rank. Adjacent nodes are therefore never compressed in
    the same round.
    """
    is_leaf = F.col("is_leaf")
    child = F.struct("node", "rank", *(f"{weight}_above" for weight in weights))
    child_stats = live.groupBy(F.col("parent").alias("top")).agg(
        F.count_if(~is_leaf).alias("n_staying"),
        F.min(F.when(~is_leaf, child)).alias("child"),
        *(
            F.sum(F.when(is_leaf, F.col(w) + F.col(f"{w}_above")).otherwise(0)).alias(
                f"{w}_raked"
            )
            for w in weights
        ),
    )
    has_lowest_rank = F.col("rank") < F.least("parent_rank", "child.rank")
    return (
        live.where(~is_leaf)
        .join(child_stats, F.col("node") == F.col("top"))
        .withColumns({w: F.col(w) + F.col(f"{w}_raked") for w in weights})
        .withColumns({f"{w}_between": F.col(f"child.{w}_above") for w in weights})
        .withColumn("is_leaf", F.col("n_staying") == 0)
        .withColumn("is_compressed", (F.col("n_staying") == 1) & has_lowest_rank)
        .withColumn("child", F.col("child.node"))
        .drop("top", "n_staying", *(f"{weight}_raked" for weight in weights))
    )


def _compress_paths(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Reparent the child of each compressed node to that node's parent."""
    parent_updates = nodes.where(F.col("is_compressed")).select(
        F.col("child").alias("node"),
        F.col("parent").alias("new_parent"),
        F.col("parent_rank").alias("new_parent_rank"),
        *((F.col(w) + F.col(f"{w}_above")).alias(f"{w}_passed") for w in weights),
    )
    updated_columns = {
        "parent": F.coalesce("new_parent", "parent"),
        "parent_rank": F.coalesce("new_parent_rank", "parent_rank"),
    }
    for weight in weights:
        above_col = f"{weight}_above"
        updated_columns[above_col] = F.col(above_col) + F.coalesce(
            f"{weight}_passed", F.lit(0)
        )
    return (
        nodes.join(parent_updates, "node", "left")
        .withColumns(updated_columns)
        .select(*nodes.columns)
    )


def with_ends_digest(trie: DataFrame, visits: DataFrame) -> DataFrame:
    """Add `ends_sha256`: the SHA-256 of the sorted, comma-separated conv_ids that end at each node.

    Conversations that end at the same node are exact duplicates, and one node can hold a large
    share of the dataset. Their ids are therefore sorted and concatenated in parallel blocks. Only
    the hashing is sequential, and it streams over the blocks.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (node.as_py(), ids.as_py())
            for batch in batches
            for node, ids in zip(batch["node"], batch["ids"])
        )

        def hash_node_blocks(
            node: bytes, node_blocks: Iterator[tuple[bytes, str]]
        ) -> dict:
            hasher = hashlib.sha256(next(node_blocks)[1].encode())
            for _, ids in node_blocks:
                hasher.update(f",{ids}".encode())
            return {"node": node, "ends_sha256": hasher.hexdigest()}

        rows = itertools.starmap(
            hash_node_blocks, itertools.groupby(blocks, lambda block: block[0])
        )
        for row_batch in itertools.batched(rows, _BLOCK):
            yield pa.RecordBatch.from_pylist(list(row_batch))

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    digests = (
        range_partition_and_sort(
            visits.where(F.col("ends")).select("node", "conv_id"), ["node", "conv_id"]
        )
        .groupBy("node", floor_div(POSITION_COLUMN, _BLOCK).alias("block"))
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "block")
        .mapInArrow(hash_partition, "node binary, ends_sha256 string")
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.join(digests, "node", "left").fillna(empty_digest, "ends_sha256")
