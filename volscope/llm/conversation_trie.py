"""What conversations share: a trie of their turns in balanced parentheses.

Conversations with equal turns are counted together first. The distinct ones
are dealt to tasks by range and sorted, so that those with a common beginning
are neighbours, and each run of bounded length becomes a shard: its trie,
written as one parenthesis opened and one closed per node. The excess of open
over closed ones, with the least excess of every block, finds where a node
closes and thereby its subtree; pairs "()" are leaves and running sums give
what the subtree saves. Only nodes at a shard's edges (above its first and its
last conversation) can go on in a neighbour. These are few, and are merged by
joins at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volscope.llm.store import stored

#: Bytes of a turn in a path: a digest, then the code points of its text.
CODE = 16
#: Turns in a shard before it is closed.
SHARD_TURNS = 1 << 19
#: Ids that are equal but for so many last bits are joined to one text at once.
ID_BITS = 10
NO_ENDS = sha256().hexdigest()

SHARD = (
    "shard long, slot int, parent_slot int, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string, size long, above array<long>"
)


def turn_codes(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to one row per conversation: conv_id
    and codes, its turns in order of turn (null first, then by role and text),
    each as a digest of role and text and the text's length. A null role or
    text is empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.substring(F.md5(F.concat_ws(":", F.length("role"), "role", "text")), 1, 2 * CODE - 8)
    code = F.unhex(F.concat(digest, F.lpad(F.hex(F.length("text")), 8, "0")))
    lists = told.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", code.alias("code")))).alias("t"))
    return lists.select("conv_id", F.col("t.code").alias("codes"))


def closes(excess: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each parenthesis opened at `at` is closed: the first later place
    with less excess. Climbs a tree of blocks, each twice as long as the one
    below, to the next block that goes low enough, then descends into it."""
    levels = [excess]
    while len(levels[-1]) > 1:
        x = np.append(levels[-1], np.iinfo(excess.dtype).max) if len(levels[-1]) % 2 else levels[-1]
        levels.append(x.reshape(-1, 2).min(1))
    block, depth, goal = at.copy(), np.zeros(len(at), np.int64), excess[at]
    waiting, level = np.arange(len(at)), 0
    while len(waiting):
        b = block[waiting]
        right = np.minimum(b + 1, len(levels[level]) - 1)
        found = (b % 2 == 0) & (b + 1 < len(levels[level])) & (levels[level][right] < goal[waiting])
        block[waiting[found]] += 1
        depth[waiting[found]] = level
        waiting, level = waiting[~found], level + 1
        block[waiting] //= 2
    for level in range(len(levels) - 1, 0, -1):
        here = np.flatnonzero(depth == level)
        left = block[here] * 2
        block[here] = left + (levels[level - 1][left] >= goal[here])
        depth[here] = level - 1
    return block


def shard_rows(number: int, paths: list[bytes], n: list[int], first: list[int], ends: list[str]) -> pa.RecordBatch:
    """Every node of the trie of sorted, distinct `paths`. `n` conversations
    follow each path to its end, `first` is the smallest of them. Nodes at the
    shard's edges get a slot and hold partial sums without their own part."""
    k, size = len(paths), np.array([len(p) // CODE for p in paths])
    flat, start = np.frombuffer(b"".join(paths), ">u4").reshape(-1, CODE // 4), np.cumsum(size) - size

    shared = np.minimum(size[1:], size[:-1])
    pair = np.repeat(np.arange(k - 1), shared)
    depth = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = np.flatnonzero((flat[start[1:][pair] + depth] != flat[start[:-1][pair] + depth]).any(1))
    np.minimum.at(shared, pair[differ], depth[differ])
    shared = np.append(-1, shared)  # the first path opens the root as well

    opened = size - shared
    turns = np.ravel([np.append(0, size[:-1] - shared[1:]), opened], "F")
    brackets = np.append(np.repeat(np.tile([-1, 1], k), turns), np.full(size[-1] + 1, -1))
    excess = np.cumsum(brackets)
    at = np.flatnonzero(brackets == 1)
    end = closes(excess, at)
    node, last = np.arange(len(at)), np.arange(len(at)) + (end - at) // 2
    depth = excess[at] - 1
    path = np.repeat(np.arange(k), opened)
    stop = path[last] + 1

    key = depth * len(at) + node
    order = np.sort(key)
    parent = order[np.searchsorted(order, key - len(at)) - 1] % len(at)
    parent[0] = -1
    members = np.append(0, np.cumsum(n))
    members = members[stop] - members[path]
    lowest = np.minimum.reduceat(np.append(first, 0), np.ravel([path, stop], "F"))[::2]
    chars = np.where(depth > 0, flat[np.minimum(start[path] + depth - 1, len(flat) - 1), -1], 0) if len(flat) else depth * 0

    edge = (path == 0) | (stop == k)
    inner = np.flatnonzero(~edge)
    leaf = np.append(0, np.cumsum((brackets[at + 1] == -1) & ~edge))
    saved = np.append(0, np.cumsum(np.where(edge, 0, (members - 1) * chars)))
    ended = np.where(edge, None, NO_ENDS)
    ended[np.cumsum(opened) - 1] = ends

    above: list[list[int] | None] = [None] * len(at)
    for side, nodes in ((paths[0], node[path == 0]), (paths[-1], node[stop == k])):
        chain, seen = blake2b(digest_size=8), []
        for i in nodes:
            chain.update(side[CODE * (depth[i] - 1) : CODE * depth[i]] if depth[i] else b"")
            seen.append(int.from_bytes(chain.digest(), "little", signed=True))
            above[i] = list(seen)

    under_edge = (parent >= 0) & edge[parent]
    return pa.RecordBatch.from_pydict(
        {
            "shard": pa.array(np.full(len(at), number)),
            "slot": pa.array(node.astype(np.int32), mask=~edge),
            "parent_slot": pa.array(parent.astype(np.int32), mask=~under_edge),
            "conv_id": lowest,
            "depth": depth,
            "parent_conv_id": pa.array(lowest[parent], mask=under_edge | (parent < 0)),
            "n_convs": members,
            "n_children": np.bincount(parent[inner], minlength=len(at)),
            "n_leaves": leaf[last + 1] - leaf[node],
            "saved_tokens": saved[last + 1] - saved[node],
            "ends_sha256": pa.array(ended, pa.string()),
            "size": pa.array(chars.astype(np.int64)),
            "above": pa.array(above, pa.list_(pa.int64())),
        }
    )


def build_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows (path, block, n, first, ids) to the nodes of their shards.
    Rows of one path follow each other; only a running hash of them is kept."""
    task, number = TaskContext.get().partitionId() << 32, 0
    paths, n, first, ends, turns, ids = [], [], [], [], 0, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "first", "ids"))):
            if paths and row[0] == paths[-1]:
                n[-1], first[-1] = n[-1] + row[1], min(first[-1], row[2])
                ids.update(b"," + row[3].encode())
                continue
            if paths:
                ends.append(ids.hexdigest())
            if turns >= shard_turns:
                yield shard_rows(task + number, paths, n, first, ends)
                paths, n, first, ends, turns, number = [], [], [], [], 0, number + 1
            paths.append(row[0])
            n.append(row[1])
            first.append(row[2])
            ids, turns = sha256(row[3].encode()), turns + len(row[0]) // CODE
    if paths:
        yield shard_rows(task + number, paths, n, first, [*ends, ids.hexdigest()])


def merge_edges(edges: DataFrame) -> DataFrame:
    """Nodes at the edges of shards, each once: key, parent_key and the columns
    of a node. Its subtree is what lies inside the shards plus other edge nodes
    below it; these are found by the keys that lead to them, which costs the
    square of the turns of the two conversations at a shard's edges."""
    nodes = edges.groupBy(F.element_at("above", -1).alias("key")).agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "size")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
        F.any_value("above").alias("above"),
    )
    nodes = stored(nodes.withColumn("parent_key", F.get("above", F.size("above") - 2)), "edge-nodes")
    kids = nodes.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("kids"))
    nodes = nodes.join(kids, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("kids", F.lit(0)))
    own = nodes.select(
        F.explode("above").alias("key"),
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    below = own.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    return nodes.join(below, "key").select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of `conversations` (conv_id, codes as made by
    `turn_codes`; conv_id unique), the empty one included, as a node:

    conv_id (the smallest that begins so), depth (turns), parent_conv_id,
    n_convs (how many begin so), n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (code points that needn't be stored again if each
    node of the subtree is stored once) and ends_sha256 (of the ids that end
    here, ascending, joined by commas).

    A conversation without turns (null or empty codes) belongs to the root
    alone. Rows without conv_id are ignored; no conversations give no nodes. A
    shard ends after about `shard_turns` turns, which bounds a task's memory.
    """
    path = F.unhex(F.array_join(F.transform("codes", F.hex), ""))
    told = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(path, F.lit(b"")).alias("path")
    )
    # Blocks of ids bound what is gathered of turns that very many conversations share.
    block = F.shiftright("conv_id", ID_BITS)
    parts = told.groupBy("path", block.alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"),
    )
    parts = stored(parts, "conversation-paths")
    ranged = parts.repartitionByRange("path").sortWithinPartitions("path", "block")
    nodes = stored(ranged.mapInArrow(lambda rows: build_shards(rows, shard_turns), SHARD), "conversation-shards")

    edges = nodes.where("slot is not null")
    merged = stored(merge_edges(edges), "merged-edges")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    known = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    top = merged.join(known, "parent_key", "left")
    slots = edges.select("shard", F.col("slot").alias("parent_slot"), F.element_at("above", -1).alias("parent_key"))
    inner = nodes.where("slot is null")
    hanging = inner.where("parent_slot is not null").drop("parent_conv_id").join(slots.join(known, "parent_key"), ["shard", "parent_slot"])
    return inner.where("parent_slot is null").select(columns).union(hanging.select(columns)).union(top.select(columns))
