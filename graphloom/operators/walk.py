"""Teleporting random walk (weighted PageRank) for many graphs at once.

One step maps x to x' with
    x'(v) = tau/N + (1 - tau) * (sum_u x(u) P(u, v) + D/N),
where P are transition probabilities, D is the rate held by dangling
vertices and N the vertex count of the graph. All graphs advance in the same
Spark job; a graph stops advancing once its stop rule holds, and its rates are
carried unchanged from then on. Graphs that fit into a task are walked there, see
``small_graphs``. For larger ones, each step is one join of the transition table
with the rate vector and one partial aggregation by target. The rate vector
carries its graph's parameters and the previous rates, so that one aggregate of
it gives both the dangling mass and whether the graph has stopped; that table
has one row per graph and is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators import small_graphs
from graphloom.session import cut_lineage, maybe_broadcast

CHECK_EVERY = 4


def _graph_totals(x: DataFrame, done) -> DataFrame:
    """graph_id, dmass (rate held by dangling vertices), done (stop rule holds)."""
    change = F.col("rank") - F.col("prev")
    return x.groupBy("graph_id", "n", "tau", "err_factor").agg(
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dmass"),
        F.sqrt(F.sum(change * change)).alias("dist"),
        F.sum(F.abs(change)).alias("l1"),
    ).select("graph_id", "dmass", F.coalesce(done, F.lit(False)).alias("done"))


def _step(x: DataFrame, transitions: DataFrame, totals: DataFrame) -> DataFrame:
    """The rate vector after one step of the graphs that still advance."""
    active = totals.filter(~F.col("done")).select("graph_id")
    inflow = (
        transitions.join(active, "graph_id", "left_semi")
        .join(x.select("graph_id", F.col("node_id").alias("src"), "rank"), ["graph_id", "src"])
        .groupBy("graph_id", F.col("dst").alias("node_id"))
        .agg(F.sum(F.col("rank") * F.col("prob")).alias("inflow"))
    )
    stepped = F.col("tau") / F.col("n") + (1 - F.col("tau")) * (
        F.coalesce(F.col("inflow"), F.lit(0.0)) + F.col("dmass") / F.col("n")
    )
    return (
        x.join(inflow, ["graph_id", "node_id"], "left")
        .join(totals, "graph_id")
        .select(
            "graph_id", "node_id", "dangling", "n", "tau", "err_factor",
            F.when(F.col("done"), F.col("rank")).otherwise(stepped).alias("rank"),
            F.col("rank").alias("prev"),
            (F.col("iterations") + F.when(F.col("done"), 0).otherwise(1)).alias("iterations"),
        )
    )


def random_walk(
    vertices: DataFrame,
    transitions: DataFrame,
    params: DataFrame,
    *,
    steps: int | None = None,
    max_steps: int = 100,
    stop: str = "distance",
    l1_tolerance: float = 1e-4,
) -> DataFrame:
    """Walk rates per vertex.

    vertices: graph_id, node_id, dangling (bool); transitions: graph_id, src,
    dst, prob; params: graph_id, tau, err_factor, n. With ``steps`` set, exactly
    that many steps run. Otherwise ``stop='distance'`` stops a graph at the
    first step whose Euclidean change is below 1/(N * err_factor), at most
    ``max_steps``; ``stop='l1_bound'`` stops when the proven L1 distance to
    the fixed point, (1 - tau)/tau times the L1 change of the last step, is
    below ``l1_tolerance``, and raises an error if ``max_steps`` don't suffice.

    Returns graph_id, node_id, rank, iterations.
    """
    n_graphs = params.count()
    limit = steps if steps is not None else max_steps
    vertices = cut_lineage(
        vertices.join(maybe_broadcast(params.select("graph_id", "n", "tau", "err_factor"), n_graphs), "graph_id")
        .select("graph_id", "node_id", "dangling", "n", "tau", "err_factor")
    )
    transitions = cut_lineage(transitions.select("graph_id", "src", "dst", "prob"))
    rows = transitions.select("graph_id", "src", "dst").unionByName(
        vertices.select("graph_id", F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    )
    small, _, n_large = small_graphs.small_and_large(rows)
    ranks = cut_lineage(small_graphs.walked(
        vertices.join(small, "graph_id", "left_semi"), transitions.join(small, "graph_id", "left_semi"),
        limit, None if steps is not None else stop, l1_tolerance,
    ))
    if n_large:
        x = vertices.join(small, "graph_id", "left_anti").select(
            "*", (1.0 / F.col("n")).alias("rank"), F.lit(None).cast("double").alias("prev"), F.lit(0).alias("iterations")
        )
        # Kept where the rates of their sources are sent, so a step moves rates and inflows only.
        parts = int(transitions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = transitions.join(small, "graph_id", "left_anti").repartition(parts, "graph_id", "src").persist()
        x = _joined_walk(cut_lineage(x), placed, n_graphs, steps, limit, stop, l1_tolerance)
        placed.unpersist()
        ranks = ranks.unionByName(x.select("graph_id", "node_id", "rank", F.col("iterations").cast("int").alias("iterations")))
    return ranks


def _joined_walk(x, transitions, n_graphs, steps, limit, stop, l1_tolerance) -> DataFrame:
    """The rate vector of large graphs after their last step."""
    if steps is not None:
        done = F.lit(False)
    elif stop == "distance":
        done = F.col("dist") < 1.0 / (F.col("n") * F.col("err_factor"))
    else:
        done = (1 - F.col("tau")) / F.col("tau") * F.col("l1") <= l1_tolerance
    for k in range(1, limit + 1):
        x = cut_lineage(_step(x, transitions, maybe_broadcast(_graph_totals(x, done), n_graphs)))
        if steps is None and (k % CHECK_EVERY == 0 or k == limit):
            going = _graph_totals(x, done).filter(~F.col("done")).count()
            if not going:
                break
            if k == limit and stop == "l1_bound":
                raise ArithmeticError(f"{going} graphs are not within {l1_tolerance} of their rates after {k} steps")
    return x
