"""Prefix tree of conversations: which beginnings they share and what sharing them saves.

Conversations become sequences of turn keys.  Equal sequences are one row before anything else,
so copies don't crowd a task.  The distinct sequences are sorted into range shards of limited
size.  In a shard, turns get small integers from a dictionary, and the sequences go into a
ternary search tree, the middle one of each range first, which balances it.  A pass from the
deepest nodes up sums conversations, leaves and savings.

A node whose sequences lie in several shards appears in each.  Every shard knows its neighbours'
adjacent sequences, so it counts such a node's children, leaves and savings only where no other
shard does; sums over the parts are then exact.

Defined results: null roles and texts count as empty ones; a row without a position only says
that the conversation exists, also without turns; turns with equal positions are ordered by role
and text, repeated rows are turns of their own; rows without a conversation id are left out;
other columns are dropped; an empty table gives no nodes.  The keys of one conversation's turns
(16 bytes each) must fit into a task's memory, its texts need not.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.joins import bounded_broadcast
from newslens.storage import materialize

#: Turns of distinct sequences per shard; sizes a task's memory.
SHARD_TURNS = 400_000
NO_ID = np.iinfo(np.int64).max


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, path, sizes) of ``turns`` (conv_id, position, role, text): a key of each turn's role
    and text, and the texts' code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("position"), F.coalesce("role", F.lit("")).alias("role"), key.alias("key"), F.char_length(text).alias("size"))
    listed = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.when(F.col("position").isNotNull(), turn).alias("turn"))
              .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    return listed.select("conv_id", F.col("turns.key").alias("path"), F.col("turns.size").alias("sizes"))


class TernarySearchTree:
    """Sequences of integers; ``parent``, ``depth`` and ``symbol`` describe the tree's nodes."""

    def __init__(self):
        self.symbol, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.first_child = [-1], [-1], [-1]

    def node(self, symbol: int, parent: int) -> int:
        self.symbol.append(symbol)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.lower, self.higher, self.first_child):
            links.append(-1)
        return len(self.symbol) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node at which ``sequence`` ends."""
        at = 0
        for symbol in sequence:
            parent, links, last = at, self.first_child, at
            at = links[last]
            while at >= 0 and self.symbol[at] != symbol:
                links, last = (self.lower if symbol < self.symbol[at] else self.higher), at
                at = links[last]
            if at < 0:
                at = links[last] = self.node(symbol, parent)
        return at


def from_the_middle(n: int) -> list[int]:
    """0 to n - 1, the middle of each range before its halves."""
    order, ranges = [], [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            order.append(middle)
            ranges += [(low, middle), (middle + 1, high)]
    return order


def in_common(a: list[bytes] | None, b: list[bytes] | None) -> int:
    """How many first turns two sequences share; -1 where there is no other sequence."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


NODE_COLUMNS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, end_id long")
NODE_SCHEMA = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in NODE_COLUMNS.split(", ")])


def shard_nodes(shard: pa.Table, neighbours: pa.Table) -> pa.Table:
    """The nodes of one shard's sequences.  Those that other shards have as well carry a key
    and hold this shard's part of each sum."""
    before, after = (neighbours.column(c)[0].as_py() for c in ("before", "after"))
    paths = shard.column("path").combine_chunks()
    cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(paths).to_numpy())]).astype(np.int64)
    text_sizes = shard.column("sizes").combine_chunks().flatten().to_numpy()
    encoded = paths.flatten().dictionary_encode()
    codes = np.argsort(pc.sort_indices(encoded.dictionary).to_numpy())[encoded.indices.to_numpy()]  # in the order of the keys
    sequences = [codes[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    order = sorted(range(len(sequences)), key=sequences.__getitem__)

    tree, ends, size = TernarySearchTree(), np.zeros(len(sequences), np.int64), [0]
    for i in map(order.__getitem__, from_the_middle(len(order))):
        known = len(tree.parent)
        ends[i] = tree.insert(sequences[i])
        size += text_sizes[cuts[i + 1] - (len(tree.parent) - known) : cuts[i + 1]].tolist()
    parent, depth, size = np.array(tree.parent), np.array(tree.depth), np.array(size, np.int64)

    # Nodes that the shards before and after have as well lead to the first and the last sequence.
    keys: dict[int, bytes] = {}

    def shared(i: int, neighbour: list[bytes] | None) -> list[int]:
        nodes, node, path = [], int(ends[i]), paths[i].as_py()
        while node >= 0:
            nodes.append(node)
            node = tree.parent[node]
        nodes, digest = nodes[::-1][: in_common(path, neighbour) + 1], hashlib.blake2b(digest_size=16)
        for node, turn in zip(nodes, [b"", *path]):
            digest.update(turn)
            keys[node] = digest.digest()
        return nodes

    continued, continuing = shared(order[0], before), shared(order[-1], after)
    n, first, end_id = np.zeros(len(parent), np.int64), np.full(len(parent), NO_ID), np.full(len(parent), NO_ID)
    n[ends] = shard.column("n_convs").to_numpy()
    first[ends] = end_id[ends] = shard.column("conv_id").to_numpy()
    children = np.bincount(parent[1:], minlength=len(parent))
    leaves = (children == 0).astype(np.int64)
    if ends[order[-1]] in continuing:
        leaves[ends[order[-1]]] = 0  # the next shard has its children
    counted = np.ones(len(parent), np.int64)
    counted[continued] = 0
    children = children - np.bincount(parent[continued[1:]], minlength=len(parent))
    levels = [np.flatnonzero(depth == d) for d in range(depth.max(), 0, -1)]
    for level in levels:
        np.add.at(n, parent[level], n[level])
        np.minimum.at(first, parent[level], first[level])
        np.add.at(leaves, parent[level], leaves[level])
    saved = (n - counted) * size
    for level in levels:
        np.add.at(saved, parent[level], saved[level])

    column = lambda values, missing=None: pa.array(values, pa.int64(), mask=missing)
    return pa.Table.from_arrays([
        pa.array(map(keys.get, range(len(parent))), pa.binary()), pa.array(map(keys.get, parent.tolist()), pa.binary()), column(first),
        column(depth), column(first[parent], parent < 0), column(n), column(children), column(leaves), column(saved), column(end_id, end_id == NO_ID)],
        schema=NODE_SCHEMA)


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """One row per node of the tree of ``sequences`` (conv_id, path, sizes).

    A node is known by its smallest conversation and its depth.  ``n_leaves`` and ``saved_tokens``
    cover its subtree: nodes without children, and the last text of each node times the
    conversations that needn't repeat it.  ``end_id`` is the smallest conversation that ends there.
    """
    distinct = materialize(sequences.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("sizes").alias("sizes")),
                           "turn-sequences")
    shards = max(1, -(-(distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // SHARD_TURNS))
    sharded = materialize(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "sequence-shards")
    in_order = Window.orderBy("shard")  # one row per shard
    neighbours = (sharded.groupBy("shard").agg(F.min("path").alias("least"), F.max("path").alias("most"))
                  .select("shard", F.lag("most").over(in_order).alias("before"), F.lead("least").over(in_order).alias("after")))
    nodes = materialize(sharded.groupBy("shard").cogroup(neighbours.groupBy("shard")).applyInArrow(shard_nodes, NODE_COLUMNS), "shard-nodes")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = (nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in sums), F.min("end_id").alias("end_id")))
    named = materialize(shared, "shared-nodes")
    parents = bounded_broadcast(named.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    own = nodes.where("key is null").drop("key")
    both = own.unionByName(named.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return both.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), *sums, "end_id")


def sequence_members(sequences: DataFrame) -> DataFrame:
    """(end_id, conv_id) of every conversation: the smallest one with the same turns."""
    path = F.md5(F.concat_ws("", F.transform("path", lambda key: F.hex(key)))).alias("path")
    members = sequences.select("conv_id", path)
    several = members.groupBy("path").agg(F.min("conv_id").alias("end_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return members.join(bounded_broadcast(several), "path", "left").select(F.coalesce("end_id", "conv_id").alias("end_id"), "conv_id")
