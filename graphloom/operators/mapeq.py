"""Map-equation quantities: module tables, code length and merge candidates.

A module has n vertices, visit rate p (sum of member rates), exit flow w and
exit probability q = Q(n, p, w). The two-level code length of a partition is
    L = sum_m (-2 plogp(q_m) + plogp(p_m + q_m)) + plogp(sum_m q_m) - prob_sum
(or -prob_sum with one module), prob_sum = sum_v plogp(x_v).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.formulas import exit_prob, merge_delta, module_term, plogp

MODULE_COLUMNS = ["graph_id", "module", "n", "p", "w", "q"]


def edge_flow(rank: DataFrame, transitions: DataFrame) -> DataFrame:
    """Flow on each loop-free edge: rate of the source times transition probability."""
    r = rank.select("graph_id", F.col("node_id").alias("src"), "rank")
    return transitions.join(r, ["graph_id", "src"]).select(
        "graph_id", "src", "dst", (F.col("rank") * F.col("prob")).alias("flow")
    )


def vertex_exit_flow(flow: DataFrame) -> DataFrame:
    return flow.groupBy("graph_id", F.col("src").alias("node_id")).agg(
        F.sum("flow").alias("exit_flow")
    )


def singleton_modules(rank: DataFrame, exit_flow: DataFrame, params: DataFrame) -> DataFrame:
    """Each vertex its own module: n = 1, p = x; w = q = x with out-edges, else w = 0, q = tau x."""
    has_out = exit_flow.select("graph_id", "node_id", F.lit(True).alias("has_out"))
    x = F.col("rank")
    single = F.col("n_vertices") == 1
    out = F.coalesce(F.col("has_out"), F.lit(False))
    return (
        rank.join(has_out, ["graph_id", "node_id"], "left")
        .join(params.select("graph_id", F.col("tele").alias("tau"), "n_vertices"), "graph_id")
        .select(
            "graph_id",
            F.col("node_id").alias("module"),
            F.lit(1).cast("bigint").alias("n"),
            F.when(single, F.lit(1.0)).otherwise(x).alias("p"),
            F.when(single, F.lit(0.0)).when(out, x).otherwise(F.lit(0.0)).alias("w"),
            F.when(single, F.lit(0.0)).when(out, x).otherwise(F.col("tau") * x).alias("q"),
        )
    )


def rank_entropy(rank: DataFrame) -> DataFrame:
    return rank.groupBy("graph_id").agg(F.sum(plogp(F.col("rank"))).alias("prob_sum"))


def codelength(modules: DataFrame, entropy: DataFrame) -> DataFrame:
    """Code length per graph of a module table: modules, q_sum, codelength."""
    per_graph = modules.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("modules"),
        F.sum("q").alias("q_sum"),
        F.sum(module_term(F.col("p"), F.col("q"))).alias("terms"),
    )
    length = F.when(F.col("modules") == 1, -F.col("prob_sum")).otherwise(
        F.col("terms") + plogp(F.col("q_sum")) - F.col("prob_sum")
    )
    return per_graph.join(entropy, "graph_id").select(
        "graph_id", "modules", "q_sum", length.alias("codelength"), "terms", "prob_sum"
    )


def pair_flows(flow: DataFrame, membership: DataFrame | None = None) -> DataFrame:
    """Flow between two different modules, both directions summed: graph_id, m1 < m2, w1221.

    Without ``membership`` every vertex is its own module.
    """
    f = flow
    if membership is not None:
        m = membership.select("graph_id", "node_id", "module")
        f = (
            flow.join(m.withColumnRenamed("node_id", "src").withColumnRenamed("module", "ms"),
                      ["graph_id", "src"])
            .join(m.withColumnRenamed("node_id", "dst").withColumnRenamed("module", "md"),
                  ["graph_id", "dst"])
            .select("graph_id", F.col("ms").alias("src"), F.col("md").alias("dst"), "flow")
        )
    return (
        f.filter(F.col("src") != F.col("dst"))
        .groupBy(
            "graph_id",
            F.least("src", "dst").alias("m1"),
            F.greatest("src", "dst").alias("m2"),
        )
        .agg(F.sum("flow").alias("w1221"))
    )


def candidates_with_stats(pairs: DataFrame, modules: DataFrame) -> DataFrame:
    """Pairs with both modules' statistics attached (n1, p1, w1, q1, n2, ...)."""
    def side(k: str) -> DataFrame:
        return modules.select(
            "graph_id",
            F.col("module").alias(f"m{k}"),
            *[F.col(c).alias(f"{c}{k}") for c in ("n", "p", "w", "q")],
        )

    return pairs.join(side("1"), ["graph_id", "m1"]).join(side("2"), ["graph_id", "m2"])


def with_delta(cands: DataFrame, graph_state: DataFrame) -> DataFrame:
    """Attach dl and q12 to candidates; graph_state has q_sum, codelength, prob_sum, n_vertices, tau."""
    c = F.col
    dl, q12 = merge_delta(
        c("n1"), c("p1"), c("w1"), c("q1"), c("n2"), c("p2"), c("w2"), c("q2"),
        c("w1221"), c("q_sum"), c("codelength"), c("prob_sum"), c("n_vertices"), c("tau"),
    )
    return cands.join(graph_state, "graph_id").withColumn("dl", dl).withColumn("q12", q12)


def best_key():
    """Order of merge choice: dL rounded to 12 decimals, then m1, then m2."""
    return F.struct(F.round(F.col("dl"), 12).alias("k"), F.col("m1"), F.col("m2"))
