"""The tree of all beginnings that conversations share, and how much text sharing them saves.

A beginning is known by a hash of all its turns. Tasks put their conversations into z-fast tries:
nodes without a branching stand on one edge, and a table finds an edge by the hash at its handle, the
depth on it that is divisible by the highest power of two. A binary search over such depths leads to
the node where a conversation leaves the trie, in as many steps as its length has bits. The edges are
then expanded into one row for each beginning, and Spark adds up the rows of all tasks, so a beginning
that every conversation shares is one row from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.grouping import join_groups
from tessera.session import checkpoint

ROOT = bytes(16)
MOST_TURNS = 300_000  # turns in one task's trie before it is sent on and a new one begun
PIECE_IDS = 5_000  # ids joined at once
NODES = "key binary, parent binary, depth bigint, size bigint, n_convs bigint, conv_id bigint"


def handle_depth(above: int, depth: int) -> int:
    """The number in (above, depth] that is divisible by the highest power of two."""
    return depth & -(1 << ((above ^ depth).bit_length() - 1))


class Node:
    """An edge from depth ``above`` down to ``depth``, along ``keys``; counts are of conversations that end there."""

    __slots__ = ("above", "depth", "keys", "sizes", "parent", "ends", "first")

    def __init__(self, above: int, depth: int, keys: list[bytes], sizes: list[int], parent: "Node | None"):
        self.above, self.depth, self.keys, self.sizes, self.parent = above, depth, keys, sizes, parent
        self.ends, self.first = 0, None


class ZFastTrie:
    """Conversations as lists of hashes, one for each beginning, the empty one first."""

    def __init__(self):
        self.root = Node(-1, 0, [ROOT], [0], None)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.children: dict[bytes, Node] = {}  # by the first hash below the parent
        self.turns = 0

    def _add(self, node: Node) -> None:
        self.handles[node.keys[handle_depth(node.above, node.depth)]] = node
        self.children[node.keys[node.above + 1]] = node

    def exit_node(self, keys: list[bytes]) -> tuple[Node, Node | None]:
        """The deepest node whose whole edge lies on ``keys``, and the node below it into whose edge they lead."""
        node, least, most = self.root, 0, len(keys) - 1
        while least < most:
            at = handle_depth(least, most)
            found = self.handles.get(keys[at])
            if found is None:
                most = at - 1
            elif found.depth < len(keys) and keys[found.depth] == found.keys[found.depth]:
                node, least = found, found.depth
            else:
                return found.parent, found
        below = self.children.get(keys[node.depth + 1]) if node.depth + 1 < len(keys) else None
        return node, below

    def _split(self, node: Node, depth: int) -> Node:
        """Cut the edge of ``node`` at ``depth`` and return the new upper node."""
        del self.handles[node.keys[handle_depth(node.above, node.depth)]]
        upper = Node(node.above, depth, node.keys, node.sizes, node.parent)
        node.above, node.parent = depth, upper
        self.nodes.append(upper)
        self._add(upper)
        self._add(node)
        return upper

    def insert(self, batch: list[tuple[int, list[bytes], list[int]]]) -> None:
        """Add conversations ``(id, keys, sizes)``."""
        for conv_id, keys, sizes in batch:
            node, below = self.exit_node(keys)
            last = len(keys) - 1
            if below is not None:
                least, most = below.above + 1, min(below.depth, last)
                while least < most:  # how far both go together
                    middle = (least + most + 1) // 2
                    if keys[middle] == below.keys[middle]:
                        least = middle
                    else:
                        most = middle - 1
                node = self._split(below, least) if least < below.depth else below
            if node.depth < last:
                leaf = Node(node.depth, last, keys, sizes, node)
                self.nodes.append(leaf)
                self._add(leaf)
                self.turns += last - node.depth
                node = leaf
            node.ends += 1
            node.first = conv_id if node.first is None else min(node.first, conv_id)

    def beginnings(self) -> pa.RecordBatch:
        """One row for each beginning with its conversations: the edges, expanded."""
        rows = []
        for node in sorted(self.nodes, key=lambda n: -n.depth):
            if not node.ends:
                continue  # the root of an empty trie
            if node.parent is not None:
                node.parent.ends += node.ends
                node.parent.first = node.first if node.parent.first is None else min(node.parent.first, node.first)
            for d in range(node.above + 1, node.depth + 1):
                rows.append((node.keys[d], node.keys[d - 1] if d else None, d, node.sizes[d], node.ends, node.first))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 4]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["key", "parent", "depth", "size", "n_convs", "conv_id"])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn digests into hashes of beginnings."""
    for batch in batches:
        keys = []
        for turns in batch.column("digests").to_pylist():
            chain = [ROOT]
            for digest in turns:
                chain.append(hashlib.blake2b(chain[-1] + digest, digest_size=16).digest())
            keys.append(chain)
        yield pa.record_batch({"conv_id": batch.column("conv_id"), "keys": pa.array(keys, pa.list_(pa.binary())), "sizes": batch.column("sizes")})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, keys, sizes``: hash of every beginning of a conversation and code points of its last text.

    Only digests of the texts are brought together, so a conversation takes about 30 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.length(text).cast("bigint").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    sizes = F.concat(F.array(F.lit(0).cast("bigint")), F.col("t.size"))
    return lists.select("conv_id", F.col("t.digest").alias("digests"), sizes.alias("sizes")).mapInArrow(
        _chained, "conv_id bigint, keys array<binary>, sizes array<bigint>")


def shared_beginnings(paths: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """One row for each distinct beginning: ``key, parent, depth, size, n_convs, conv_id`` (the smallest)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            trie.insert(list(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "sizes")))))
            if trie.turns > most_turns:
                yield trie.beginnings()
                trie = ZFastTrie()
        yield trie.beginnings()

    return paths.mapInArrow(build, NODES).groupBy("key").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "depth", "size")], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one key as text, at most ``PIECE_IDS`` at once."""
    for batch in batches:
        pieces: list[tuple[bytes, int, list[str]]] = []
        for key, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if not pieces or pieces[-1][0] != key or len(pieces[-1][2]) == PIECE_IDS:
                pieces.append((key, conv_id, []))
            pieces[-1][2].append(str(conv_id))
        yield pa.record_batch({"key": pa.array([p[0] for p in pieces], pa.binary()), "first": pa.array([p[1] for p in pieces], pa.int64()),
                               "ids": pa.array([",".join(p[2]) for p in pieces], pa.string())})


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which arrive in order."""
    now, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key != now:
                if state is not None:
                    done.append((now, state.hexdigest()))
                now, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], k) for i, k in enumerate((pa.binary(), pa.string()))], names=["key", "ends_sha256"])
    if state is not None:
        yield pa.record_batch({"key": pa.array([now], pa.binary()), "ends_sha256": [state.hexdigest()]})


def end_digests(paths: DataFrame) -> DataFrame:
    """``key, ends_sha256``: digest of the ids of all conversations that end with a beginning, in ascending
    order. A third of all conversations may end alike, so their ids are joined in pieces by many tasks."""
    ends = paths.select(F.element_at("keys", -1).alias("key"), "conv_id")
    pieces = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_joined_ids, "key binary, first bigint, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_digested, "key binary, ends_sha256 string")


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``key, n_leaves, saved_tokens`` summed over everything below each beginning.

    Each node is credited to its smallest conversation. On that conversation's way, what lies at or below a
    depth is a running sum, and every beginning adds up the sums of the conversations that pass it.
    """
    own = nodes.select("key", "conv_id", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("int").alias("leaf"))
    steps = paths.select("conv_id", F.posexplode("keys").alias("depth", "key")).join(own, ["key", "conv_id"], "left")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("key", F.sum("leaf").over(upwards).alias("leaf"), F.sum("saved").over(upwards).alias("saved"))
    return sums.groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = MOST_TURNS) -> DataFrame:
    """The prefix tree of ``turns`` (``conv_id, turn, role, text``), one row for each distinct beginning.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id``
    the parent's ``conv_id`` (null for the empty beginning), ``n_convs`` all conversations that begin so and
    ``n_children`` the beginnings one turn longer. ``n_leaves`` counts the childless nodes at or below,
    ``saved_tokens`` the code points that needn't be repeated there, and ``ends_sha256`` is a digest of the ids of
    the conversations that end here, comma-joined in ascending order.

    Turns are ordered by ``turn``, null first; turns that share a number are put in a fixed order. Null roles and
    texts are empty. ``conversations`` may name ids that have no turns: they end at the root. Rows without
    ``conv_id`` are left out. An empty table gives no rows. A conversation's digests must fit into one task.
    """
    paths = checkpoint(conversation_paths(turns, conversations), "paths")
    nodes = checkpoint(shared_beginnings(paths, most_turns), "beginnings")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "key")
    nodes = checkpoint(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes")
    full = (nodes.join(subtree_sums(paths, nodes), "key").join(end_digests(paths), "key", "left"))
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("size_here"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return join_groups(checkpoint(full, "tree"), parents, "parent", "size_here").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
