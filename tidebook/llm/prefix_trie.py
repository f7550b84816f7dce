"""Build a trie of shared conversation prefixes and compute the prefix cache savings at each node.

1. Each turn is hashed to a 128-bit digest on the map side, so no text is shuffled.
2. Conversations are sorted by their digests and range-partitioned into shards of bounded size. This avoids skew, as a
   common prefix or a large group of duplicates is spread across many shards.
3. Each shard builds a balanced ternary search tree over its dictionary-encoded turns and aggregates it in one
   traversal.
4. Only nodes on the path of a shard's first or last conversation can occur in another shard. These boundary nodes are
   merged.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.corpus import sanitize_text
from tidebook.llm.ternary_tree import ROOT, TernaryTree
from tidebook.llm.words import to_list_array, slice_by_size
from tidebook.operators.joins import make_dimension_joiner
from tidebook.sources.scratch import checkpoint_as_parquet

SHARD_TURNS = 200_000
DIGEST_BYTES = 16

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "turn_length")
# Schema of a shard-local node. `prefix` identifies a boundary node across shards and is null for all other nodes.
_SHARD_NODE_SCHEMA = f"{' long, '.join(_NODE_COLUMNS)} long, shard long, prefix binary, parent_prefix binary, ends array<long>"
_ID_RANGE_BITS, _DIGESTS_PER_BATCH = 16, 10_000


class PrefixTrie(NamedTuple):
    """A trie in which each node is a distinct prefix of `depth` turns, and its members are the conversations sharing it.

    A node is keyed by its smallest member id, `conv_id`, and its `depth`. The root has depth 0.

    nodes: conv_id, depth, parent_conv_id (null for the root), n_convs (member count), n_children, n_leaves (leaves in
    the subtree), saved_tokens (sum of `turn_length * (n_convs - 1)` over the subtree), and turn_length (length of the
    last turn's text in code points).
    ends: the conv_id and depth of the terminal node of each conversation (`member`).
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from `turns` (conv_id, turn, role, text).

    Any `conversations` (conv_id) are included even if they have no turns. Turns are compared by role and text, with
    null treated as empty. They are ordered by `turn`, nulls first, with ties broken by digest. Duplicate rows count as
    separate turns, and rows with a null conv_id are dropped. Other columns are ignored, texts and conversations may
    have any length, and an input with no conversations produces no nodes.
    """

    def build_shard_tries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_slices = slice_by_size(
                batch["path"].value_lengths().to_numpy() + 1, shard_turns
            )
            yield from (
                _build_shard_trie(batch[shard_slice]) for shard_slice in shard_slices
            )

    sorted_df = (
        _build_conversation_paths(turns, conversations)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    # The sort is a total order, so a retried task assigns the same row ids.
    indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    shard_nodes_df = checkpoint_as_parquet(
        indexed_df.mapInArrow(build_shard_tries, _SHARD_NODE_SCHEMA), "trie-shards"
    )
    interior_df = shard_nodes_df.where("prefix IS NULL")
    boundary_df = shard_nodes_df.where("prefix IS NOT NULL")
    merged_df = checkpoint_as_parquet(
        _merge_boundary_nodes(boundary_df), "trie-boundaries"
    )
    join_min_conv_id = make_dimension_joiner(
        merged_df.select("prefix", F.col("conv_id").alias("smallest"))
    )

    nodes_df = interior_df.unionByName(merged_df, allowMissingColumns=True).select(
        *_NODE_COLUMNS, F.col("parent_prefix").alias("prefix")
    )
    boundary_children_df = join_min_conv_id(
        nodes_df.where("prefix IS NOT NULL"), ["prefix"], "inner"
    )
    nodes_df = (
        nodes_df.where("prefix IS NULL")
        .select(*_NODE_COLUMNS)
        .union(
            boundary_children_df.withColumn("parent_conv_id", F.col("smallest")).select(
                *_NODE_COLUMNS
            )
        )
    )
    boundary_ends_df = join_min_conv_id(
        boundary_df.select("shard", "prefix", "depth", "ends"), ["prefix"], "inner"
    )
    ends_df = interior_df.select("conv_id", "depth", "ends").union(
        boundary_ends_df.select("smallest", "depth", "ends")
    )
    return PrefixTrie(
        nodes_df, ends_df.select("conv_id", "depth", F.explode("ends").alias("member"))
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the ascending, comma-separated ids that end at each node.

    A node's ids are sorted and serialized in parallel, one id range at a time. Only the hashing cannot be
    parallelized, so the serialized chunks are streamed through it in order.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer = []
        for (conv_id, depth), chunks in groupby(rows, itemgetter(0, 1)):
            hasher = hashlib.sha256(next(chunks)[-1].encode())
            for *_, chunk in chunks:
                hasher.update(f",{chunk}".encode())
            buffer.append(
                {"conv_id": conv_id, "depth": depth, "ends_sha256": hasher.hexdigest()}
            )
            if len(buffer) == _DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    node_key = ["conv_id", "depth"]
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    ).alias("ids")
    ranges_df = trie.ends.groupBy(
        *node_key, F.shiftright("member", _ID_RANGE_BITS).alias("range")
    ).agg(serialized_ids)
    sorted_df = ranges_df.repartition(*node_key).sortWithinPartitions(
        *node_key, "range"
    )
    digests_df = sorted_df.mapInArrow(
        compute_digests, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests_df, node_key, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conv_id with the digests (`path`) and `lengths` of its turns, in turn order."""
    role = sanitize_text("role")
    text = sanitize_text()
    conv_id = F.col("conv_id").cast("long")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).substr(
        1, DIGEST_BYTES
    )
    step = F.struct("turn", digest.alias("digest"), F.length(text).alias("length"))
    steps_df = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps_df = steps_df.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    grouped_df = (
        steps_df.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )
    return grouped_df.selectExpr(
        "conv_id", "steps.digest AS path", "steps.length AS lengths"
    )


def _build_shard_trie(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes for one shard of consecutive conversations, independently of other shards."""
    digests = shard["path"].flatten()
    turn_ids = pc.rank(digests, tiebreaker="dense").to_numpy().astype(np.int64)
    tree = TernaryTree()
    terminal_nodes = np.array(
        tree.insert_balanced(
            to_list_array(
                turn_ids, shard["path"].value_lengths().to_numpy()
            ).to_pylist()
        )
    )
    # For each non-root node, the index in `digests` of one occurrence of its last turn.
    turn_indices = np.unique(turn_ids, return_index=True)[1][
        np.array(tree.symbols[1:], np.int64) - 1
    ]
    turn_lengths = [0, *shard["lengths"].flatten().take(turn_indices).to_pylist()]

    conv_ids = shard["conv_id"].to_numpy()
    end_counts = np.bincount(terminal_nodes, minlength=len(tree))
    min_conv_ids = np.full(len(tree), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, terminal_nodes, conv_ids)
    parents, node_stats = _aggregate_node_stats(
        tree, min_conv_ids.tolist(), end_counts.tolist(), turn_lengths
    )

    prefixes = [b"", *[None] * (len(tree) - 1)]
    for node in terminal_nodes[[0, -1]]:
        unhashed_nodes = []
        while prefixes[node] is None:
            unhashed_nodes.append(node)
            node = parents[node]
        for node in reversed(unhashed_nodes):
            prefixes[node] = hashlib.sha256(
                prefixes[parents[node]] + digests[turn_indices[node - 1]].as_py()
            ).digest()

    columns = {
        name: pa.array(values, pa.int64()) for name, values in node_stats.items()
    }
    parents = pa.array(parents, pa.int64())
    prefixes = pa.array(prefixes, pa.binary())
    columns["parent_conv_id"] = columns["conv_id"].take(parents)
    return pa.record_batch(
        {
            **{name: columns[name] for name in _NODE_COLUMNS},
            "shard": pa.repeat(shard["place"][0], len(tree)),
            "prefix": prefixes,
            "parent_prefix": prefixes.take(parents),
            "ends": to_list_array(
                conv_ids[np.argsort(terminal_nodes, kind="stable")], end_counts
            ),
        }
    )


def _aggregate_node_stats(
    tree: TernaryTree,
    min_conv_ids: list[int],
    conv_counts: list[int],
    turn_lengths: list[int],
) -> tuple[list[int | None], dict[str, list[int]]]:
    """Return each node's parent and statistics, given the minimum id and count of the conversations ending there."""
    parents = [None] * len(tree)
    depths, child_counts, leaf_counts, saved_tokens = (
        [0] * len(tree) for _ in range(4)
    )
    top_down_order = list(tree.walk())
    for node, parent in top_down_order:
        parents[node], depths[node] = parent, depths[parent] + 1
        child_counts[parent] += 1
    for node, parent in reversed(top_down_order):
        leaf_counts[node] = leaf_counts[node] or 1
        saved_tokens[node] += (conv_counts[node] - 1) * turn_lengths[node]
        min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
        conv_counts[parent] += conv_counts[node]
        leaf_counts[parent] += leaf_counts[node]
        saved_tokens[parent] += saved_tokens[node]
    leaf_counts[ROOT] = leaf_counts[ROOT] or 1
    sums = dict(
        zip(_SUM_COLUMNS, (conv_counts, child_counts, leaf_counts, saved_tokens))
    )
    return parents, {
        "conv_id": min_conv_ids,
        "depth": depths,
        **sums,
        "turn_length": turn_lengths,
    }


def _merge_boundary_nodes(boundary_df: DataFrame) -> DataFrame:
    """Return one row per boundary node, adjusting the per-shard statistics so that they can be summed.

    A node that also occurs in an earlier shard is not counted as a child again, and saves its turn for one more
    member. For a node that continues in a later shard, counting it as a leaf is deferred to that shard. Each of these
    two sets of nodes forms a single path from the shard's root.
    """
    # Window partitions are small: one row per shard for a node, and the first and last conversation for a shard.
    node_window = Window.partitionBy("prefix")
    shard_window = Window.partitionBy("shard")
    bottom_up_window = shard_window.orderBy(F.desc("depth"))
    shard = F.col("shard")
    in_earlier_shard = F.col("was_begun")
    in_later_shard = F.col("goes_on")
    flagged_df = boundary_df.withColumns(
        {
            "was_begun": shard > F.min(shard).over(node_window),
            "goes_on": shard < F.max(shard).over(node_window),
        }
    )
    has_duplicate_child = in_earlier_shard & (
        F.count_if(in_earlier_shard).over(bottom_up_window) > 1
    )
    has_deferred_leaf = in_later_shard & F.bool_or(
        in_later_shard & (F.col("n_children") == 0)
    ).over(shard_window)
    extra_savings = F.when(
        in_earlier_shard,
        F.sum(F.when(in_earlier_shard, F.col("turn_length"))).over(bottom_up_window),
    ).otherwise(0)
    adjusted_df = flagged_df.withColumns(
        {
            "n_children": F.col("n_children") - has_duplicate_child.cast("long"),
            "n_leaves": F.col("n_leaves") - has_deferred_leaf.cast("long"),
            "saved_tokens": F.col("saved_tokens") + extra_savings,
        }
    )
    return adjusted_df.groupBy("prefix", "parent_prefix", "depth", "turn_length").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
