"""Prefix tree of conversations: which turns conversations begin with together, and what sharing them saves.

The distinct sequences of turns are sorted and cut into ranges. Each range grows a ternary search tree of its
own; the nodes that ranges have in common are added up afterwards. All counts are such that this sum is exact.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import salted_join
from tracelens.llm.storage import stored

SHARD_TURNS = 100_000
ID_BYTES = 16
NO_IDS = hashlib.sha256(b"").hexdigest()

SEQUENCES = "shard int, path binary, words array<int>, n_convs bigint, conv_id bigint, ends_sha256 string"
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, shared binary, parent binary"
)
_SEQUENCES = pa.schema([("shard", pa.int32()), ("path", pa.binary()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
_NODES = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("shared", pa.binary()), ("parent", pa.binary())]
)


def _members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct sequences of turns with the conversations that hold them, in blocks of neighbouring ids.

    ``path`` strings the 16-byte digests of the turns together, so that a sequence sorts right before all
    that continue it. Blocks keep a sequence that very many conversations share out of any single row.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+"))
    steps = turns.select("conv_id", F.struct("turn", digest.alias("id"), words.alias("words")).alias("step"))
    steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True).where("conv_id is not null")
    whole = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    whole = whole.select("conv_id", F.unhex(F.array_join("steps.id", "")).alias("path"), F.col("steps.words").alias("words"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return whole.groupBy("path", F.shiftright("conv_id", 12).alias("block")).agg(
        F.first("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), ids.alias("ids")
    )


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence, from its blocks in order; the ids pass through the digest block by block."""
    row, digest = None, None
    for batch in batches:
        done = []
        for block in batch.to_pylist():
            if row and row["path"] == block["path"]:
                row["n_convs"] += block["n_convs"]
                digest.update(b",")
            else:
                if row:
                    done.append(row | {"ends_sha256": digest.hexdigest()})
                row, digest = block, hashlib.sha256()
            digest.update(block["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, _SEQUENCES)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest()}], _SEQUENCES)


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class _Tree:
    """Ternary search tree of sequences of turn numbers; node 0 is the root, which holds no turn."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.first, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.first, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node that a sequence ends at."""
        at = 0
        for turn in turns:
            links, node = self.first, at
            while links[node]:
                node = links[node]
                if turn == self.turn[node]:
                    break
                links = self.low if turn < self.turn[node] else self.high
            else:
                links[node] = self._add(turn, at)
                node = links[node]
            at = node
        return at

    def start(self, node: int, depth: int) -> list[int]:
        """The nodes from the given depth on a node's way up to the root."""
        found = []
        while node:
            if self.depth[node] <= depth:
                found.append(node)
            node = self.parent[node]
        return found


def _grow(sequences: pa.Table, edges: pa.Table) -> pa.Table:
    """Nodes of one range of sequences.

    ``edges`` has the last sequence before the range and the first one after it. Nodes on these are shared
    with other ranges: they carry a digest of their turns to be added up by. A node counts as a new one, with
    its parent and for its words, only in the first range that has it.
    """
    sequences = sequences.sort_by("path")
    paths = sequences["path"].to_pylist()
    sizes = np.array([len(path) // ID_BYTES for path in paths])
    numbers = np.unique(np.frombuffer(b"".join(paths), f"S{ID_BYTES}"), return_inverse=True)[1].tolist()
    begins = (np.cumsum(sizes) - sizes).tolist()
    tree, ends = _Tree(), [0] * len(paths)
    for i in _medians(len(paths)):
        ends[i] = tree.insert(numbers[begins[i] : begins[i] + sizes[i]])

    n = len(tree.turn)
    n_convs, least, ids, words = [0] * n, [None] * n, [None] * n, [0] + [None] * (n - 1)
    for end, size, count, conv, digest, counts in zip(ends, sizes, *(sequences[c].to_pylist() for c in ("n_convs", "conv_id", "ends_sha256", "words"))):
        n_convs[end], least[end], ids[end] = count, conv, digest
        node = end
        while words[node] is None:
            words[node] = counts[tree.depth[node] - 1]
            node = tree.parent[node]

    before, after = (edges[c][0].as_py() for c in ("before", "after"))
    common = [0 if edge is None else len(os.path.commonprefix([path, edge])) // ID_BYTES for path, edge in ((paths[0], before), (paths[-1], after))]
    known = set(tree.start(ends[0], common[0]))
    shared = {0: hashlib.md5(b"").digest()}
    for path, end, depth in ((paths[0], ends[0], common[0]), (paths[-1], ends[-1], common[1])):
        shared |= {node: hashlib.md5(path[: tree.depth[node] * ID_BYTES]).digest() for node in tree.start(end, depth)}
    continued = ends[-1] if after is not None and after.startswith(paths[-1]) else None

    children, leaves, saved, bare = [0] * n, [0] * n, [0] * n, [True] * n
    for node in range(n - 1, -1, -1):  # children always come after their parent
        if bare[node] and node != continued:
            leaves[node] = 1
        saved[node] += (n_convs[node] - (node not in known)) * words[node]
        if node:
            up = tree.parent[node]
            bare[up] = False
            n_convs[up] += n_convs[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += node not in known
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    parents = [None] + [None if up in shared else least[up] for up in tree.parent[1:]]
    above = [None] + [shared.get(up) for up in tree.parent[1:]]
    columns = [least, tree.depth, parents, n_convs, children, leaves, saved, ids, [shared.get(node) for node in range(n)], above]
    return pa.table(columns, schema=_NODES)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of conversations, one row for each node.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id of further conversations, which
    have no turns. A node stands for the first ``depth`` turns of its ``n_convs`` members; conv_id is the
    smallest of these, and that of the parent stands beside it. ``n_leaves`` and ``saved_tokens`` cover the
    whole subtree: saved are the words that members after the first repeat. ``ends_sha256`` is the digest of
    the comma-joined ids of the members that end at the node.

    A null role or text is empty, and a null turn comes first. Turns with the same number follow each other by the digest of
    what they say, and repeated rows are repeated turns. Rows without conv_id are left out. Without
    conversations there are no nodes, not even the root. One conversation has to fit into memory, in
    20 bytes for each of its turns; a group of conversations need not.
    """
    members = stored(_members(turns, conversations))
    shards = (members.agg(F.sum(F.size("words"))).first()[0] or 0) // SHARD_TURNS + 1
    ranges = members.repartitionByRange(shards, "path").sortWithinPartitions("path", "block")
    sequences = stored(ranges.withColumn("shard", F.spark_partition_id()).mapInArrow(_join_blocks, SEQUENCES))

    in_order = Window.orderBy("shard")  # one row for each range
    edges = sequences.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    edges = edges.select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    nodes = stored(sequences.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_grow, NODES))

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("shared is not null").groupBy("shared", "parent", "depth", "parent_conv_id")
    merged = merged.agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    parents = merged.select(F.col("shared").alias("parent"), F.col("conv_id").alias("above"))
    every = nodes.where("shared is null").unionByName(merged)
    return salted_join(every, parents, ["parent"], "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
