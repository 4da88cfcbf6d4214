"""Synchronous label propagation for many graphs at once.

Every vertex starts with its own id as label. In each round every vertex
takes the label carried by most of its neighbour rows (repeats count, a self
loop votes twice for the own label), ties by the smallest label; all vertices
update from the previous round's labels. Repeated neighbour rows are first
collapsed into (vertex, neighbour, multiplicity). Graphs that fit into a task are
labelled there, see ``small_graphs``. For larger ones, a round is one join of
that table with the labels, one partial aggregation of votes per
(vertex, label) and one arg-max per vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators import small_graphs
from graphloom.session import cut_lineage, materialize, maybe_broadcast


def neighbour_counts(symmetric: DataFrame) -> DataFrame:
    """graph_id, node_id, neighbor, mult = number of neighbour rows."""
    return symmetric.groupBy("graph_id", "node_id", "neighbor").agg(
        F.count(F.lit(1)).alias("mult")
    )


def first_round_votes(symmetric: DataFrame) -> DataFrame:
    """Votes per (vertex, label) when every label is still the vertex id."""
    return neighbour_counts(symmetric).select(
        "graph_id", "node_id", F.col("neighbor").alias("label"), F.col("mult").alias("votes")
    )


@dataclass
class LabelResult:
    labels: DataFrame    # graph_id, node_id, label
    counts: DataFrame    # graph_id, rounds, labels, vertices (at requested snapshots)
    after: dict[int, DataFrame]    # labels after each requested snapshot's round


def _vote(nbrs: DataFrame, labels: DataFrame) -> DataFrame:
    votes = (
        nbrs.join(
            labels.select("graph_id", F.col("node_id").alias("neighbor"), "label"),
            ["graph_id", "neighbor"],
        )
        .groupBy("graph_id", "node_id", "label")
        .agg(F.sum("mult").alias("votes"))
    )
    return votes.groupBy("graph_id", "node_id").agg(
        F.min(F.struct((-F.col("votes")).alias("v"), F.col("label").alias("l"))).alias("w")
    ).select("graph_id", "node_id", F.col("w.l").alias("new_label"))


def propagate(
    nbrs: DataFrame, rounds: DataFrame | int, snapshots: tuple[int, ...] = (), keep_last: bool = False
) -> LabelResult:
    """Run label rounds; ``rounds`` is a count for all graphs or a table graph_id, label_rounds.

    With a table, only the graphs listed are labelled, each for its own rounds. ``keep_last``
    adds the labels of the two rounds before the last, ``before`` and ``before_that``.
    """
    if isinstance(rounds, int):
        limits = nbrs.select("graph_id").distinct().withColumn("limit", F.lit(rounds))
    else:
        limits = rounds.select("graph_id", F.col("label_rounds").alias("limit"))
        nbrs = nbrs.join(limits.select("graph_id"), "graph_id", "left_semi")
    limits = materialize(limits)
    n_graphs = limits.count()
    nbrs = cut_lineage(nbrs)
    small, _, n_large = small_graphs.small_and_large(nbrs.select("graph_id", "node_id", "neighbor"))
    found = cut_lineage(small_graphs.labelled(
        nbrs.join(small, "graph_id", "left_semi").join(maybe_broadcast(limits, n_graphs), "graph_id"), snapshots
    ))
    shown = ["graph_id", "node_id", "label", *(["before", "before_that"] if keep_last else [])]
    labels, after = found.select(*shown), {r: found.select("graph_id", "node_id", F.col(f"after_{r}").alias("label")) for r in snapshots}
    if n_large:
        large = nbrs.join(small, "graph_id", "left_anti")
        rest, later = _joined_rounds(large, limits, n_graphs, snapshots, keep_last)
        labels, after = labels.unionByName(rest), {r: after[r].unionByName(later[r]) for r in snapshots}
    counts = labels.sparkSession.createDataFrame([], "graph_id bigint, rounds int, labels bigint, vertices bigint")
    for r in snapshots:
        counts = counts.unionByName(after[r].groupBy("graph_id").agg(
            F.lit(r).alias("rounds"), F.countDistinct("label").alias("labels"), F.count(F.lit(1)).alias("vertices")
        ))
    return LabelResult(labels=labels, counts=counts, after=after)


def _joined_rounds(nbrs, limits, n_graphs, snapshots, keep_last) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Labels of large graphs, and those after each of ``snapshots``."""
    parts = int(nbrs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nbrs = nbrs.repartition(parts, "graph_id", "neighbor").persist()
    labels = cut_lineage(
        nbrs.select("graph_id", "node_id").distinct().withColumn("label", F.col("node_id"))
    )
    if keep_last:
        labels = labels.select("*", F.col("label").alias("before"), F.lit(None).cast("bigint").alias("before_that"))
    top = max([*snapshots, 0] + [r[0] or 0 for r in limits.agg(F.max("limit")).collect()])
    after: dict[int, DataFrame] = {}
    for r in range(1, top + 1):
        live = maybe_broadcast(limits.filter(F.col("limit") >= r).select("graph_id"), n_graphs)
        winners = _vote(nbrs.join(live, "graph_id", "left_semi"), labels)
        # Every vertex of a graph that still runs has a winner.
        runs = F.col("new_label").isNotNull()
        kept = [F.when(runs, F.col(new)).otherwise(F.col(old)).alias(old)
                for old, new in (("before", "label"), ("before_that", "before"))] if keep_last else []
        nxt = labels.join(winners, ["graph_id", "node_id"], "left").select(
            "graph_id", "node_id", F.coalesce("new_label", "label").alias("label"), *kept
        )
        labels = cut_lineage(nxt)
        if r in snapshots:
            after[r] = labels.select("graph_id", "node_id", "label")
    nbrs.unpersist()
    return labels, after
