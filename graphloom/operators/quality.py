"""Partition quality and reporting: members, degrees, modularity, colour codes.

Neighbour sets are sets: parallel and reciprocal edge rows count once, and a
self loop makes a vertex its own neighbour. With m the number of edge rows of
the graph, modularity is Q = sum_c (inner_c / m - (degree_c / 2m)^2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.ranking import dense_codes


def reference_partition(groupings: DataFrame) -> DataFrame:
    """graph_id, scheme, node_id, group_id: null groups dropped, smallest group per vertex."""
    return (
        groupings.select("graph_id", "scheme", "node_id", "group_id")
        .filter(F.col("group_id").isNotNull())
        .groupBy("graph_id", "scheme", "node_id")
        .agg(F.min("group_id").alias("group_id"))
    )


def community_members(partition: DataFrame) -> DataFrame:
    return partition.groupBy("graph_id", "scheme", "group_id").agg(
        F.array_sort(F.collect_list("node_id")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def neighbour_sets(edges: DataFrame) -> DataFrame:
    """Distinct (graph_id, node_id, neighbor) over both directions of every edge row."""
    both = F.explode(
        F.array(
            F.struct(F.col("src").alias("node_id"), F.col("dst").alias("neighbor")),
            F.struct(F.col("dst").alias("node_id"), F.col("src").alias("neighbor")),
        )
    )
    return (
        edges.select("graph_id", both.alias("e"))
        .select("graph_id", "e.node_id", "e.neighbor")
        .dropDuplicates()
    )


def community_degrees(partition: DataFrame, nsets: DataFrame) -> DataFrame:
    """Per group: degree = summed neighbour-set sizes, inner = member pairs within / 2.

    partition: graph_id, scheme, node_id, group_id.
    """
    member = partition.select("graph_id", "scheme", "node_id", F.col("group_id").alias("gu"))
    other = partition.select(
        "graph_id", "scheme", F.col("node_id").alias("neighbor"), F.col("group_id").alias("gv")
    )
    pairs = (
        nsets.join(member, ["graph_id", "node_id"])
        .join(other, ["graph_id", "scheme", "neighbor"], "left")
        .groupBy("graph_id", "scheme", F.col("gu").alias("group_id"))
        .agg(
            F.count(F.lit(1)).alias("degree"),
            (F.sum(F.when(F.col("gv") == F.col("gu"), 1).otherwise(0)) / 2.0).alias("inner"),
        )
    )
    groups = partition.select("graph_id", "scheme", "group_id").distinct()
    return groups.join(pairs, ["graph_id", "scheme", "group_id"], "left").select(
        "graph_id", "scheme", "group_id",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.coalesce("inner", F.lit(0.0)).alias("inner"),
    )


def modularity(degrees: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """graph_id, scheme, groups, modularity for graphs with m > 0 (edge_rows: graph_id, m)."""
    m = F.col("m")
    return (
        degrees.join(edge_rows.filter(m > 0), "graph_id")
        .groupBy("graph_id", "scheme")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum(F.col("inner") / m - F.pow(F.col("degree") / (2 * m), 2)).alias("modularity"),
        )
    )


def category_codes(partition: DataFrame, vertices: DataFrame, schemes: DataFrame) -> DataFrame:
    """Colour code per vertex and scheme: rank of its group from 0, -1 if unlisted.

    schemes: graph_id, scheme pairs to report; vertices: graph_id, node_id.
    """
    codes = dense_codes(partition, ["graph_id", "scheme"], "group_id")
    return (
        vertices.select("graph_id", "node_id")
        .join(schemes.select("graph_id", "scheme").distinct(), "graph_id")
        .join(partition, ["graph_id", "scheme", "node_id"], "left")
        .join(codes, ["graph_id", "scheme", "group_id"], "left")
        .select(
            "graph_id", "scheme", "node_id",
            F.coalesce(F.col("code"), F.lit(-1)).cast("int").alias("code"),
        )
    )


def partition_agreement(members: DataFrame, keys: list[str]) -> DataFrame:
    """How well two partitions of the same vertices agree, per value of ``keys``.

    members: one row per vertex with its groups ``a`` and ``b``. Returns vertices, the number
    of groups ``a_groups`` and ``b_groups``, ``same`` (equal up to the groups' names) and
    ``agreement``, the adjusted Rand index, which is 1 where it has no denominator. Only
    the sizes of groups and of their overlaps are needed, never pairs of vertices.
    """
    def pairs(n):
        return F.col(n) * (F.col(n) - 1) / 2

    both = members.groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    overlaps = both.groupBy(*keys).agg(
        F.sum("n").alias("vertices"), F.count(F.lit(1)).alias("overlaps"), F.sum(pairs("n")).alias("in_both")
    )
    for side in ("a", "b"):
        sizes = both.groupBy(*keys, side).agg(F.sum("n").alias("size"))
        sizes = sizes.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{side}_groups"), F.sum(pairs("size")).alias(f"in_{side}"))
        overlaps = overlaps.join(sizes, keys)
    every, in_a, in_b = pairs("vertices"), F.col("in_a"), F.col("in_b")
    trivial = (in_a == in_b) & ((in_a == 0) | (in_a == every))
    expected = in_a * in_b / F.when(every > 0, every)
    index = F.when(trivial, 1.0).otherwise((F.col("in_both") - expected) / ((in_a + in_b) / 2 - expected))
    same = (F.col("overlaps") == F.col("a_groups")) & (F.col("overlaps") == F.col("b_groups"))
    return overlaps.select(*keys, "vertices", "a_groups", "b_groups", same.alias("same"), index.alias("agreement"))


def best_overlaps(members: DataFrame, keys: list[str], side: str, other: str, name: str) -> DataFrame:
    """Per group ``side``: the group ``other`` that shares most vertices with it, ties by the smallest.

    members: one row per shared vertex with both groups. Returns keys, side, ``name``, shared.
    """
    shared = members.groupBy(*keys, side, other).agg(F.count(F.lit(1)).alias("shared"))
    best = F.min_by(F.struct(F.col(other).alias("group"), "shared"), F.struct(-F.col("shared"), F.col(other)))
    return shared.groupBy(*keys, side).agg(best.alias("best")).select(
        *keys, side, F.col("best.group").alias(name), F.col("best.shared").alias("shared")
    )
