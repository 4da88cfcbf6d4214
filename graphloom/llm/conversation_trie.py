"""The prefix tree of conversations: which of them begin with the same turns.

Conversations are sorted by their turns, so those that share a prefix lie next to each
other. The longest common prefixes (LCP) of neighbours are kept in a sparse table of range
minima. Every prefix of every conversation then searches by bisection how far its
neighbours to the left and to the right share it, which gives the members of its node as
an interval.

The sorted table is cut into ranges that are worked on apart. What a node needs is a sum
or a minimum over its rows, so nodes that reach over a cut are added up afterwards. Only
the hashes and lengths of turns are sorted, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.text import mix
from graphloom.session import cut_lineage

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PART = (
    "conv_id long, depth long, path long, parent_conv_id long, parent_path long, open boolean, open_parent boolean, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, part long, ends binary, ends_sha256 string"
)
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, sizes): hash and length of each turn of a conversation, in order.

    ``conversations`` (conv_id) adds those without turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("hash"), F.length(text).alias("size")).alias("at"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return ordered.select("conv_id", F.col("at.hash").alias("turns"), F.col("at.size").alias("sizes"))


def _ranges(sequences: DataFrame, parts: int | None) -> DataFrame:
    """The sequences in sorted ranges (part, place), each with its neighbours at places -1 and -2."""
    order = ["turns", "conv_id"]
    ranged = sequences.repartitionByRange(*([parts] if parts else []), *order).sortWithinPartitions(*order)
    placed = cut_lineage(
        ranged.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33))
    )
    row = F.struct("turns", "conv_id", "sizes")
    ends = placed.groupBy("part").agg(F.min_by(row, "place").alias("first"), F.max_by(row, "place").alias("last"))
    by_part = Window.orderBy("part")  # one row per range
    ends = ends.select("part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after"))
    for place, beside in ((-1, "before"), (-2, "after")):
        rows = ends.filter(F.col(beside).isNotNull()).select("part", F.lit(place).cast("long").alias("place"), f"{beside}.*")
        placed = placed.unionByName(rows)
    return placed


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry k holds the minimum of the 2**k values from each place on."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _extent(levels: list[np.ndarray], rows: np.ndarray, depth: np.ndarray, way: int) -> np.ndarray:
    """The farthest row to the left (way -1) or right (1) with which each row shares its prefix."""
    at, last = rows.copy(), len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        begin = at + 1 if way > 0 else at - step + 1
        fits = (begin >= 1) & (begin + step - 1 <= last)
        shared = levels[k][np.where(fits, begin, 0)] >= depth
        at += np.where(fits & shared, way * step, 0)
    return at


def _common(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the row before; -1 for the first."""
    lcp = np.zeros(len(sizes), np.int64)
    lcp[:1] = -1
    both = np.minimum(sizes[1:], sizes[:-1])
    alive, depth = np.flatnonzero(both > 0) + 1, 0
    while len(alive):
        alive = alive[turns[begins[alive] + depth] == turns[begins[alive - 1] + depth]]
        depth += 1
        lcp[alive] = depth
        alive = alive[both[alive - 1] > depth]
    return lcp


def _nodes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The nodes of one range. Those that reach over its ends are open and hold its share only."""
    place = table["place"].to_numpy()
    order = np.argsort(np.where(place == -2, np.iinfo(np.int64).max, place), kind="stable")
    table = table.take(pa.array(order)).combine_chunks()
    before, after = int((place == -1).any()), int((place == -2).any())
    conv, turns = table["conv_id"].to_numpy(), table["turns"].combine_chunks()
    length = np.diff(turns.offsets.to_numpy())
    hashes = turns.flatten().to_numpy().view(np.uint64)
    chars = table["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
    begins = np.cumsum(length) - length
    lcp = _common(hashes, begins, length)

    # One candidate per row and depth, from the root (depth 0) to the whole conversation.
    wide = length + 1
    first = np.cumsum(wide) - wide
    row = np.repeat(np.arange(len(conv)), wide)
    depth = np.arange(len(row)) - first[row]
    turn = begins[row] + depth - 1
    text, step = np.zeros(len(row), np.int64), np.zeros(len(row), np.uint64)
    text[depth > 0] = chars[turn[depth > 0]]
    step[depth > 0] = mix(hashes[turn[depth > 0]] + depth[depth > 0].astype(np.uint64) * _STEP)
    total, path = np.cumsum(text), np.cumsum(step)
    chars_to = total - total[first[row]]
    path_to = (path - path[first[row]]).view(np.int64)

    # Rows of the range itself lie between its neighbours.
    low, high = before, len(conv) - after - 1
    levels = _minima(lcp)
    left = np.maximum(_extent(levels, row, depth, -1), low)
    mine = (row >= low) & (row <= high)
    node = np.flatnonzero(mine & (left == row))
    l, d = row[node], depth[node]
    reach = _extent(levels, l, d, 1)
    r = np.minimum(reach, high)
    goes_on = np.zeros(len(node), bool) if not before else (l == low) & (lcp[low] >= d)
    is_open = goes_on | (reach > high)

    def spans(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[r + 1] - sums[l]

    ids = _minima(conv)
    level = np.frexp(r - l + 1)[1] - 1
    smallest = np.empty(len(node), np.int64)
    for k in np.unique(level):
        at = level == k
        smallest[at] = np.minimum(ids[k][l[at]], ids[k][r[at] + 1 - (1 << k)])

    # Turns shared with the row before are what storing a prefix once saves.
    shared = np.where(lcp >= 0, chars_to[first + np.maximum(lcp, 0)], 0)
    above = np.where(d > 0, chars_to[np.maximum(node - 1, 0)], 0)
    saved = spans(shared) - (r - l + 1) * above - np.where(goes_on, 0, shared[l] - above)
    next_lcp = np.append(lcp[1:], -1)
    leaves = spans(next_lcp < length)

    number = np.full(len(row), -1)
    number[node] = np.arange(len(node))
    has_parent = d > 0
    parent = np.where(has_parent, number[first[left[np.maximum(node - 1, 0)]] + np.maximum(d - 1, 0)], -1)
    children = np.bincount(parent[has_parent & ~goes_on], minlength=len(node))

    # Conversations that end at a node come first among its rows, in the order of their ids.
    new = np.flatnonzero(~((lcp == length) & (np.concatenate([[-1], length[:-1]]) == length)) | (np.arange(len(conv)) == low))
    same = np.append(new[1:], len(conv))[np.searchsorted(new, l, "right") - 1]
    stop = np.where(length[l] == d, np.minimum(same, high + 1), l)
    ends = [b",".join(b"%d" % c for c in conv[a:b].tolist()) for a, b in zip(l.tolist(), stop.tolist())]

    return pa.table({
        "conv_id": smallest, "depth": d, "path": path_to[node],
        "parent_conv_id": pa.array(smallest[parent], type=pa.int64(), mask=~has_parent),
        "parent_path": pa.array(path_to[node][parent], type=pa.int64(), mask=~has_parent),
        "open": is_open, "open_parent": has_parent & is_open[parent],
        "n_convs": r - l + 1, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "part": np.full(len(node), key[0].as_py()),
        "ends": pa.array([e if o and e else None for e, o in zip(ends, is_open)], pa.binary()),
        "ends_sha256": pa.array([None if o else hashlib.sha256(e).hexdigest() for e, o in zip(ends, is_open)], pa.string()),
    })


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, whose pieces come one after another."""
    node, digest = None, None
    for batch in batches:
        for depth, path, ends in zip(*(batch.column(c).to_pylist() for c in ("depth", "path", "ends"))):
            if (depth, path) == node:
                digest.update(b"," + ends)
                continue
            if node:
                yield _digest_row(node, digest)
            node, digest = (depth, path), hashlib.sha256(ends)
    if node:
        yield _digest_row(node, digest)


def _digest_row(node: tuple[int, int], digest) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"depth": [node[0]], "path": [node[1]], "ends_sha256": [digest.hexdigest()]})


def _merged(shares: DataFrame) -> DataFrame:
    """Nodes that reach over several ranges, added up from their shares."""
    sums = [F.sum(c).alias(c) for c in _SUMS]
    whole = shares.groupBy("depth", "path").agg(F.min("conv_id").alias("conv_id"), F.first("parent_path").alias("parent_path"), *sums)
    pieces = shares.filter("ends is not null").select("depth", "path", "part", "ends")
    pieces = pieces.repartition("depth", "path").sortWithinPartitions("depth", "path", "part")
    digests = pieces.mapInArrow(_digests, "depth long, path long, ends_sha256 string")
    return whole.join(digests, ["depth", "path"], "left").fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id`` the smallest member, ``depth`` in turns, ``parent_conv_id``, ``n_convs``
    members, ``n_children``, ``n_leaves`` below or at the node, ``saved_tokens`` characters that
    storing shared turns once saves from here down, and ``ends_sha256`` of the ids that end here.

    Turns follow ``turn``, null first; ties follow a hash of role and text. A null role or
    text counts as empty, and repeated rows as repeated turns. ``conversations`` (conv_id)
    adds those without turns, which belong to the root. Empty tables give no rows; other
    columns are ignored. ``parts`` sets the number of sorted ranges. The hashes of one
    conversation must fit into a task.
    """
    ranges = _ranges(turn_sequences(turns, conversations), parts)
    nodes = cut_lineage(ranges.groupBy("part").applyInArrow(_nodes, _PART))
    merged = cut_lineage(_merged(nodes.filter("open")))
    inner = nodes.filter("not open and not open_parent")
    below = nodes.filter("not open and open_parent").drop("parent_conv_id").select(*merged.columns).unionByName(merged)
    parents = merged.select(
        (F.col("depth") + 1).alias("depth"), F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id")
    )
    return inner.select(_NODE).unionByName(below.join(parents, ["depth", "parent_path"], "left").select(_NODE))
