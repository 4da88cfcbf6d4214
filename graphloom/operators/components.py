"""Connected components of an undirected edge set, by alternating star contractions.

Every round points each vertex's larger neighbours at its smallest one (large
star), then its smaller neighbours at their smallest one (small star). Edges
never leave their component and the number of rounds grows with the logarithm of
the longest path, so long chains do not need one round per link. What is left of a small
edge set after each partition has dropped its needless edges is joined in one task instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage

# Edges up to which one task joins them; a dictionary of their vertices takes about 100 MB.
TASK_EDGES = 500_000


def _hooked(edges: DataFrame) -> DataFrame:
    """Distinct edges as (u, v) with u > v; self loops and nulls go."""
    return (
        edges.filter("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return _hooked(
        both.filter("v > u").join(low, "u").select("v", F.least("u", "low").alias("u"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _hooked(moved.unionByName(low.withColumnRenamed("low", "v")))


class _Forest:
    """Trees of joined vertices, each with its smallest vertex as root."""

    def __init__(self):
        self.root: dict[int, int] = {}

    def find(self, node: int) -> int:
        root = self.root
        while root.setdefault(node, node) != node:
            root[node] = node = root[root[node]]
        return node

    def join(self, batch: pa.RecordBatch) -> list[bool]:
        """Join the ends of each edge; tells which edges joined two trees."""
        joined = []
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            a, b = self.find(u), self.find(v)
            self.root[max(a, b)] = min(a, b)
            joined.append(a != b)
        return joined


def _spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a partition that join two trees of its forest; the others say nothing new."""
    forest = _Forest()
    for batch in batches:
        yield batch.filter(pa.array(forest.join(batch), pa.bool_()))


def _rooted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The component of each vertex of a partition that holds all edges."""
    forest = _Forest()
    for batch in batches:
        forest.join(batch)
    nodes = list(forest.root)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(map(forest.find, nodes), pa.int64())], ["u", "component"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(u, component) for each vertex of ``edges`` (u, v: bigint) that has a real neighbour.

    ``component`` is the smallest vertex id that can be reached. A vertex that is
    its own component's smallest member is part of the result; vertices with no
    edge, or with self loops only, are not. An empty edge set gives no rows.
    """
    edges = cut_lineage(cut_lineage(_hooked(edges)).mapInArrow(_spanning, "u long, v long"))
    if edges.count() <= TASK_EDGES:
        return cut_lineage(edges.coalesce(1).mapInArrow(_rooted, "u long, component long"))
    seen = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("u"), F.col("v").alias("component")).distinct()
    return edges.withColumnRenamed("v", "component").unionByName(roots)
