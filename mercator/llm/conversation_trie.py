"""The tree of shared beginnings of conversations, and what training on each beginning once would save.

Every distinct sequence of first turns is a node; conversations that begin
alike share nodes. Conversations are sorted by their turns, which lists the
tree depth first, and cut into shards of that order. Each shard keeps its part
of the tree as balanced parentheses. The partner of a parenthesis delimits a
subtree, so counts of leaves, conversations and savings are differences of
running sums. Only nodes on the edge between two shards lie in more than one;
these shared spines are summed up over the shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.session import scratch_path

#: Turns in a shard, about.
SHARD_TURNS = 1 << 18
#: Ids of equal conversations are put together in runs of so many consecutive numbers.
_IDS_TOGETHER = 1024

#: One turn in a path: a digest of role and text, and the number of bytes of the text.
_TURN = np.dtype([("digest", "S16"), ("size", ">i8")])
_NOTHING = sha256().digest()

_SHARD = "shard int, first binary, last binary, parens binary, sizes binary, ended binary, least binary, digests binary"
_SPINE = "shard int, node long, key binary, n_convs long, least long, n_children long, n_leaves long, saved long, ends binary"
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and its path: the turns' digests and sizes in order, so equal beginnings have equal first bytes."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.lower(F.hex(F.octet_length(text).cast("long"))), 16, "0")).alias("turn_hex"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("t.turn_hex", "")).alias("path"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with alike."""
    shorter = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, shorter) != np.frombuffer(b, np.uint8, shorter)
    return (int(differ.argmax()) if differ.any() else shorter) // _TURN.itemsize


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted paths of one partition as one shard.

    Rows of equal paths follow each other, with ascending ids, so their digest
    is made as they pass. For each node, in depth-first order: the bytes of its
    last text, how many conversations end there, the smallest of them, and the
    digest of their ids.
    """
    paths, ended, least, digests = [], [], [], []
    for batch in batches:
        for path, ids, many, low in zip(*(batch[name].to_pylist() for name in ("path", "ids", "many", "least"))):
            if paths and path == paths[-1]:
                digests[-1].update(f",{ids}".encode())
                ended[-1] += many
            else:
                paths.append(path)
                ended.append(many)
                least.append(low)
                digests.append(sha256(ids.encode()))
    if not paths:
        return
    shared = np.array([0, *map(_shared_turns, paths, paths[1:])])
    lengths = np.array([len(path) for path in paths]) // _TURN.itemsize
    last = np.cumsum(lengths - shared)  # the node each path ends at; node 0 is the root
    nodes = int(last[-1]) + 1
    depth, sizes = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    for path, known, length, end in zip(paths, shared.tolist(), lengths.tolist(), last.tolist()):
        new = slice(end - (length - known) + 1, end + 1)
        depth[new] = np.arange(known + 1, length + 1)
        sizes[new] = np.frombuffer(path, _TURN)["size"][known:]
    parens = np.zeros(2 * nodes, np.uint8)
    parens[2 * np.arange(nodes) - depth] = 1
    per_node = np.zeros((2, nodes), np.int64)
    per_node[1] = np.iinfo(np.int64).max
    per_node[0, last], per_node[1, last] = ended, least
    columns = [paths[0], paths[-1], np.packbits(parens).tobytes(), sizes.tobytes(), per_node[0].tobytes(), per_node[1].tobytes()]
    ends = b"".join(digest.digest() for digest in digests)
    yield pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()], pa.int32()), *(pa.array([x], pa.binary()) for x in (*columns, ends))],
        ["shard", "first", "last", "parens", "sizes", "ended", "least", "digests"],
    )


def find_closes(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis its partner: the first later place with a smaller excess.

    A tree of blocks holds the smallest excess of ever longer stretches. The
    search climbs until a block to the right is low enough, then descends in it.
    """
    blocks = [excess]
    while len(blocks[-1]) > 1:
        if len(blocks[-1]) % 2:
            blocks[-1] = np.append(blocks[-1], np.iinfo(excess.dtype).max)
        blocks.append(blocks[-1].reshape(-1, 2).min(axis=1))
    target, at = excess[opens], opens.copy()
    height, waiting = np.zeros(len(opens), np.int64), np.arange(len(opens))
    for level, lowest in enumerate(blocks[:-1]):
        place = at[waiting]
        hit = (place % 2 == 0) & (lowest[place | 1] < target[waiting])
        at[waiting[hit]] += 1
        height[waiting[hit]] = level
        waiting = waiting[~hit]
        at[waiting] //= 2
    for level in range(len(blocks) - 2, -1, -1):
        inside = np.flatnonzero(height > level)
        left = 2 * at[inside]
        at[inside] = left + (blocks[level][left] >= target[inside])
    return at


def _least_of_ranges(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The smallest of ``size`` values from each ``first`` on, from the minima of stretches of 1, 2, 4, ... values."""
    found, stretch, width = np.empty(len(first), values.dtype), values, 1
    while width <= size.max(initial=0):
        fitting = np.flatnonzero((size >= width) & (size < 2 * width))
        found[fitting] = np.minimum(stretch[first[fitting]], stretch[first[fitting] + size[fitting] - width])
        stretch = np.minimum(stretch[:-width], stretch[width:]) if len(stretch) > width else stretch[:0]
        width *= 2
    return found


class Shard(NamedTuple):
    """A shard's nodes, depth first. ``left`` and ``right`` are those that the shards before and after it hold too."""

    depth: np.ndarray
    parent: np.ndarray
    n_convs: np.ndarray
    least: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved: np.ndarray
    ends: list[bytes | None]
    left: np.ndarray
    right: np.ndarray


def _decode(row: dict) -> Shard:
    """Counts of every node, from its parentheses. What a neighbour holds too is counted in the first shard that has it."""
    sizes, ended, least = (np.frombuffer(row[name], np.int64) for name in ("sizes", "ended", "least"))
    nodes = np.arange(len(sizes))
    parens = np.unpackbits(np.frombuffer(row["parens"], np.uint8), count=2 * len(nodes))
    excess = np.cumsum(2 * parens.astype(np.int64) - 1)
    opens = np.flatnonzero(parens)
    depth = excess[opens] - 1
    closes = find_closes(excess, opens)
    subtree = (closes - opens + 1) // 2

    # The parent is the last node before with one turn less.
    order = np.lexsort((nodes, depth))
    ranked = depth[order] * len(nodes) + order
    parent = order[np.searchsorted(ranked, (depth - 1) * len(nodes) + nodes) - 1]
    parent[0] = -1

    latest = np.zeros(depth.max() + 1, np.int64)
    latest[depth] = nodes
    left = nodes[: _shared_turns(row["before"], row["first"]) + 1] if row["before"] is not None else nodes[:0]
    right = latest[: _shared_turns(row["last"], row["after"]) + 1] if row["after"] is not None else nodes[:0]
    own = np.ones(len(nodes), bool)
    own[left] = False

    leaf = np.append(parens[:-1] & (1 - parens[1:]), 0)
    if len(right) * _TURN.itemsize > len(row["last"]):  # the next shard goes on from where this one ends
        leaf[opens[-1]] = 0
    leaves = np.concatenate(([0], np.cumsum(leaf, dtype=np.int64)))
    convs = np.concatenate(([0], np.cumsum(ended)))
    n_convs = convs[nodes + subtree] - convs[nodes]
    savings = np.concatenate(([0], np.cumsum((n_convs - own) * sizes)))
    ends: list[bytes | None] = [None] * len(nodes)
    for place, node in enumerate(np.flatnonzero(ended).tolist()):
        ends[node] = row["digests"][32 * place : 32 * place + 32]
    return Shard(
        depth, parent, n_convs, _least_of_ranges(least, nodes, subtree), np.bincount(parent[own & (nodes > 0)], minlength=len(nodes)),
        leaves[closes] - leaves[opens], savings[nodes + subtree] - savings[nodes], ends, left, right,
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield {name: batch[name][at].as_py() for name in batch.schema.names}


def _list_spines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard knows of the nodes it shares, each under a key made from its turns."""
    for row in _rows(batches):
        shard, keys = _decode(row), {}
        for path, spine in ((row["first"], shard.left), (row["last"], shard.right)):
            key = b""
            for depth, node in enumerate(spine.tolist()):
                if depth:
                    key = blake2b(key + path[(depth - 1) * _TURN.itemsize : depth * _TURN.itemsize], digest_size=16).digest()
                keys[node] = key
        nodes = np.array(list(keys), dtype=np.int64)
        counts = (x[nodes] for x in (shard.n_convs, shard.least, shard.n_children, shard.n_leaves, shard.saved))
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["shard"]] * len(nodes), pa.int32()), pa.array(nodes), pa.array(list(keys.values()), pa.binary()),
             *map(pa.array, counts), pa.array([shard.ends[node] for node in keys], pa.binary())],
            ["shard", "node", "key", "n_convs", "least", "n_children", "n_leaves", "saved", "ends"],
        )


def _list_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The final counts of every node that no earlier shard lists."""
    for row in _rows(batches):
        shard = _decode(row)
        for node in row["spine"] or ():
            at = node["node"]
            for name in ("n_convs", "least", "n_children", "n_leaves", "saved"):
                getattr(shard, name)[at] = node[name]
            shard.ends[at] = node["ends"]
        listed = np.ones(len(shard.depth), bool)
        listed[shard.left] = False
        nodes = np.flatnonzero(listed)
        parent = pa.array(shard.least[shard.parent[nodes]], mask=shard.parent[nodes] < 0)
        ends = [(shard.ends[node] or _NOTHING).hex() for node in nodes.tolist()]
        counts = (x[nodes] for x in (shard.n_convs, shard.n_children, shard.n_leaves, shard.saved))
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard.least[nodes]), pa.array(shard.depth[nodes]), parent, *map(pa.array, counts), pa.array(ends, pa.string())],
            ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"],
        )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ids (``conv_id``) that have no turns.
    Turns are ordered by ``turn``, null first, equal ones by a digest of role
    and text; a null role or text counts as empty. Rows with a null
    ``conv_id`` are left out. Without conversations there are no nodes.

    A node is named by ``conv_id``, the smallest conversation that begins like
    it, and ``depth``, its number of turns; the root has none. ``n_convs``
    counts these conversations and ``n_leaves`` the nodes below it, itself
    included, that no conversation goes on from. ``saved_tokens`` are the UTF-8
    bytes that need not be repeated when each text of the subtree is used once.
    ``ends_sha256`` tells which conversations end there: a digest of their ids,
    ascending and joined by commas.

    A task holds 24 bytes for each turn of a conversation, never its texts.
    Equal conversations are put together before they are sorted, so any number
    of copies is one path.
    """
    spark = turns.sparkSession
    run = F.floor(F.col("conv_id") / _IDS_TOGETHER)
    path = scratch_path(spark, "conversation-paths")
    alike = _paths(turns, conversations).groupBy("path", run.alias("run")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    alike = alike.select("path", "run", F.array_join("ids", ",").alias("ids"), F.size("ids").cast("long").alias("many"), F.col("ids")[0].alias("least"))
    alike.write.parquet(path)
    alike = spark.read.schema(alike.schema).parquet(path)

    count = (alike.agg(F.sum(F.length("path"))).first()[0] or 0) // _TURN.itemsize
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // shard_turns))
    path = scratch_path(spark, "conversation-shards")
    ordered = alike.repartitionByRange(parts, "path").sortWithinPartitions("path", "run")
    ordered.select("path", "ids", "many", "least").mapInArrow(_encode, _SHARD).write.parquet(path)
    shards = spark.read.schema(_SHARD).parquet(path)

    in_order = Window.orderBy("shard")  # one row a shard
    edges = shards.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    shards = shards.join(edges, "shard")
    spines = shards.mapInArrow(_list_spines, _SPINE)
    same = Window.partitionBy("key")
    totals = {name: F.sum(name).over(same) for name in ("n_convs", "n_children", "n_leaves", "saved")}
    totals |= {"least": F.min("least").over(same), "ends": F.max("ends").over(same)}
    node = F.struct("node", *(column.alias(name) for name, column in totals.items()))
    merged = spines.select("shard", node.alias("node")).groupBy("shard").agg(F.collect_list("node").alias("spine"))
    return shards.join(merged, "shard", "left").mapInArrow(_list_nodes, _NODES)
