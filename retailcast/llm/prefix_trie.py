"""The trie of conversation prefixes: what conversations share from their first turn on.

Every distinct sequence of first turns is a node. Sorted by their turns,
conversations with a common prefix are neighbours, and how many turns two of them
share is the least number that neighbours between them share. A sparse table answers
such range minima in constant time, so every prefix of every conversation finds the
first and the last conversation that have it by binary search, each by itself.

Conversations are sorted over all partitions, by turns and id, so that one that a third
of all share is spread too. A partition knows the conversations before and after it. Only
prefixes that reach into a neighbour are summed up further: a few for each partition.

Null roles and texts count as empty, and so does a null list of turns. Conversations
without an id are members, but their ids are not listed. Repeated ids are members each
time. A table without conversations has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcast.operators.joins import bounded_broadcast
from retailcast.session import materialize

NO_ID = 2**63 - 1
BROADCAST_ROWS = 1_000_000
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = pa.schema([
    ("node", pa.binary()), ("part", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent", pa.binary()),
    ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("ends", pa.string())])
NODES_SQL = ("node binary, part int, conv_id long, depth long, parent binary, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends string")


class RangeMinimum:
    """A sparse table over the turns that each conversation shares with the one before:
    level k holds the minimum of 2^k neighbours from each place on."""

    def __init__(self, shared: np.ndarray):
        self.levels = [shared]
        while 2 ** len(self.levels) < len(shared):
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def extent(self, at: np.ndarray, depth: np.ndarray, direction: int) -> np.ndarray:
        """How far the conversations around ``at`` share ``depth`` turns, in one direction:
        a binary search, for all places at once."""
        end = at.copy()
        for k in reversed(range(len(self.levels))):
            first = end + 1 if direction > 0 else end - 2 ** k + 1
            inside = (first >= 1) & (first < len(self.levels[k]))
            reached = inside & (self.levels[k][np.where(inside, first, 0)] >= depth)
            end = np.where(reached, end + direction * 2 ** k, end)
        return end


def shared_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it. ``turns``
    has two hashes for every turn."""
    out = np.zeros(len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - starts[owner]
    other = np.maximum(owner - 1, 0)
    both = (owner > 0) & (place < sizes[other])
    both[both] = (turns[both] == turns[(starts[other] + place)[both]]).all(axis=1)
    full = np.flatnonzero(sizes)
    if len(full):
        out[full] = np.minimum.reduceat(np.where(both, sizes[owner], place), starts[full])
    return out


def _prefixes(turns: np.ndarray) -> list[bytes]:
    """A digest of every prefix of a conversation, from none of its turns to all."""
    digest = md5()
    out = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        out.append(digest.digest())
    return out


def part_nodes(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one sorted partition. Where a prefix may go on in another partition,
    ``node`` names it and ``ends`` lists ids; else the row is complete."""
    side = rows["side"].to_numpy()
    lists = rows["turns"].combine_chunks()
    sizes = lists.value_lengths().to_numpy() // 2
    turns, starts = lists.flatten().to_numpy().reshape(-1, 2), np.cumsum(sizes) - sizes
    shared = shared_turns(turns, starts, sizes)
    own = np.flatnonzero(side == 0)
    # Shared with the partition before, and with the one after; -1 if there is none.
    after = shared[own[-1] + 1] if own[-1] + 1 < len(side) else -1
    n, sizes, turns = len(own), sizes[own], turns[starts[own[0]]:starts[own[-1]] + sizes[own[-1]]]
    starts, shared = starts[own] - starts[own[0]], np.append(shared[own], after)
    ids = rows["conv_id"].to_numpy()[own]
    chars = np.append(0, np.cumsum(rows["chars"].combine_chunks().flatten().to_numpy(), dtype=np.int64))
    ends = starts + sizes

    # Every prefix of every conversation looks for its extent; the first one speaks.
    table = RangeMinimum(shared[:n])
    owner = np.repeat(np.arange(n), sizes)
    depth = np.arange(len(owner)) - starts[owner] + 1
    left, right = table.extent(owner, depth, -1), table.extent(owner, depth, 1)
    speaks = np.flatnonzero(left == owner)
    new = speaks[depth[speaks] > shared[owner[speaks]]]
    # The root is one more place, after all others.
    place = np.append(speaks, len(owner))
    left, right, depth = np.append(left, 0), np.append(right, n - 1), np.append(depth, 0)
    # The first conversation with one turn less speaks for the node above.
    parent = np.where(depth > 1, starts[np.roll(left, 1)] + depth - 2, len(owner))
    children = np.bincount(parent[new], minlength=len(owner) + 1)[place]
    a, b, d, parent = left[place], right[place], depth[place], parent[place]

    # Text that a shared prefix saves: what its members would hold, less one copy each.
    before = np.maximum(d - 1, 0)
    held = chars[ends[b]] - chars[starts[a]] - (b - a + 1) * (chars[starts[a] + before] - chars[starts[a]])
    first_copy = np.append(0, np.cumsum(chars[ends] - chars[starts + shared[:n]]))
    copies = first_copy[b + 1] - first_copy[a + 1] + chars[ends[a]] - chars[starts[a] + np.maximum(before, shared[a])]
    leaves = np.append(0, np.cumsum(shared[1:] < sizes))
    least = np.minimum.reduceat(np.append(ids, NO_ID), np.stack([a, b + 1], 1).ravel())[::2]
    least_of = np.zeros(len(owner) + 1, np.int64)
    least_of[place] = least

    # Conversations that end at a node come first in it, by id.
    repeated = np.append((shared[1:n] == sizes[1:]) & (sizes[1:] == sizes[:-1]), False)
    last = np.flatnonzero(~repeated)
    same = last[np.searchsorted(last, a)]
    listed = [",".join(map(str, ids[i:j + 1][ids[i:j + 1] != NO_ID])) if full else ""
              for i, j, full in zip(a.tolist(), same.tolist(), (sizes[a] == d).tolist())]
    reaches_back, reaches_on = (a == 0) & (d <= shared[0]), (b == n - 1) & (d <= after)
    is_open = reaches_back | reaches_on | (d == 0)
    names = [_prefixes(turns[starts[i]:ends[i]]) for i in (0, n - 1)]
    name = [names[int(not back)][k] if o else None for back, k, o in zip(reaches_back.tolist(), d.tolist(), is_open.tolist())]
    open_at = np.zeros(len(owner) + 1, bool)
    open_at[place] = is_open
    name_at = dict(zip(place[is_open].tolist(), (x for x in name if x)))
    above = [name_at[p] if o and k else None for p, o, k in zip(parent.tolist(), open_at[parent].tolist(), d.tolist())]
    return pa.RecordBatch.from_arrays([
        pa.array(name, pa.binary()), pa.array(np.full(len(a), rows["part"][0].as_py()), pa.int32()), pa.array(least), pa.array(d),
        pa.array(above, pa.binary()), pa.array(least_of[parent], mask=open_at[parent]), pa.array(b - a + 1), pa.array(children),
        pa.array(leaves[b + 1] - leaves[a]), pa.array(held - copies),
        pa.array([x if o else sha256(x.encode()).hexdigest() for x, o in zip(listed, is_open.tolist())], pa.string())], schema=NODES)


def find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each sorted partition that the task was dealt."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        parts = table["part"].to_numpy()
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for first, last in zip(starts, np.append(starts[1:], len(parts))):
            if held and held[-1]["part"][0].as_py() != parts[first]:
                yield part_nodes(pa.concat_tables(held))
                held.clear()
            held.append(table.slice(first, last - first))
    if held:
        yield part_nodes(pa.concat_tables(held))


def join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from those of several partitions, which come in order.
    Lists of ids pass through the digest and are not kept."""
    row, digest, listed = None, sha256(), False
    for batch in batches:
        for part in batch.to_pylist():
            if row is None or part["node"] != row["node"]:
                if row:
                    yield pa.RecordBatch.from_pylist([row | {"ends": digest.hexdigest()}], NODES)
                row, digest, listed = part, sha256(), False
            else:
                row["conv_id"] = min(row["conv_id"], part["conv_id"])
                for c in COUNTS:
                    row[c] += part[c]
            if part["ends"]:
                digest.update(("," * listed + part["ends"]).encode())
                listed = True
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends": digest.hexdigest()}], NODES)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie, from rows of ``conv_id`` and ``turns``, an array of structs
    of ``role`` and ``text``.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above (null for
    the root), ``n_convs`` counts members, ``n_leaves`` the nodes below (or the node itself)
    without children. ``saved_tokens`` is the text in code points that need not be stored or
    read again if each node at or below this one is held once. ``ends_sha256`` digests the
    ids of conversations that end here.
    """
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    told = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), told.alias("t")).select(
        "conv_id", F.flatten(F.transform("t", lambda t: F.array(*[F.xxhash64(F.lit(i), t["role"], t["text"]) for i in (1, 2)]))).alias("turns"),
        F.transform("t", lambda t: F.length(t["text"])).alias("chars"))
    ordered = materialize(rows.repartitionByRange(parts, "turns", "conv_id").select(
        F.spark_partition_id().alias("part"), F.lit(0).alias("side"), "*"), "sorted-conversations")
    # The last conversation before each partition and the first after it.
    edges = ordered.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    by_part = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(by_part).alias("back"), F.lead("first").over(by_part).alias("on"))
    around = edges.select("part", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("back").alias("turns")), F.struct(F.lit(1).alias("side"), F.col("on").alias("turns"))))
        .alias("e")).where("e.turns is not null").select(
        "part", "e.side", F.lit(NO_ID).alias("conv_id"), "e.turns", F.array().cast("array<int>").alias("chars"))
    found = materialize(ordered.unionByName(around).repartition(parts, "part").sortWithinPartitions("part", "side", "turns", "conv_id")
                        .mapInArrow(find_nodes, NODES_SQL), "trie-nodes")
    joined = materialize(found.where("node is not null").repartition("node").sortWithinPartitions("node", "part")
                         .mapInArrow(join_open, NODES_SQL), "open-nodes")
    above = bounded_broadcast(joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), BROADCAST_ROWS)
    known = found.where("node is null").union(joined).join(above, "parent", "left")
    return known.select(
        F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "depth",
        F.nullif(F.coalesce("above", "parent_conv_id"), F.lit(NO_ID)).alias("parent_conv_id"), *COUNTS, F.col("ends").alias("ends_sha256"))
