"""Jobs over the stored graph tables of one folder.

``TableGraphs`` derives, once per instance, every table a clustering or
scoring job needs: usable and quarantined edge rows, merged and loop-free
edges, vertices, parameters, walk rates, flows, module tables and the results
of merging and label propagation. Each public function below takes
(spark, base_dir) and returns one DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators import cleaning, labels, mapeq, merging, quality, walk
from graphloom.sources.tables import read_table
from graphloom.sources.writers import community_documents, membership_lines, write_documents, write_lines, write_table
from graphloom.session import cut_lineage


class TableGraphs:
    """Derived tables of the stored graphs below ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, links: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._links = links

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    # edges and vertices -------------------------------------------------
    @cached_property
    def links(self) -> DataFrame:
        return self._links if self._links is not None else self.table("links")

    @cached_property
    def valid_links(self) -> DataFrame:
        return cleaning.valid_links(self.links)

    @cached_property
    def quarantined_links(self) -> DataFrame:
        return cleaning.quarantined_links(self.links)

    @cached_property
    def merged_edges(self) -> DataFrame:
        return cut_lineage(cleaning.merged_edges(self.valid_links))    # many tables below derive from it

    @cached_property
    def loop_free_edges(self) -> DataFrame:
        return cleaning.loop_free_edges(self.merged_edges)

    @cached_property
    def vertex_out_weight(self) -> DataFrame:
        return cleaning.vertex_out_weight(self.loop_free_edges)

    @cached_property
    def normalized_edges(self) -> DataFrame:
        return cleaning.normalized_edges(self.loop_free_edges)

    @cached_property
    def graph_vertices(self) -> DataFrame:
        return cut_lineage(cleaning.graph_vertices(self.table("nodes"), self.merged_edges))

    @cached_property
    def dangling_vertices(self) -> DataFrame:
        return cleaning.dangling_vertices(self.graph_vertices, self.loop_free_edges)

    @cached_property
    def symmetric_edges(self) -> DataFrame:
        return cleaning.symmetric_edges(self.valid_links)

    @cached_property
    def graph_parameters(self) -> DataFrame:
        return cut_lineage(
            cleaning.graph_parameters(self.table("graph_catalog"), self.graph_vertices)
        )

    @cached_property
    def valid_params(self) -> DataFrame:
        return self.graph_parameters.filter("valid")

    @cached_property
    def graph_summary(self) -> DataFrame:
        return cleaning.graph_summary(
            self.graph_vertices, self.valid_links, self.merged_edges,
            self.dangling_vertices, self.quarantined_links,
        )

    # random walk ----------------------------------------------------------
    def walk_inputs(self):
        params = self.valid_params.select(
            "graph_id", F.col("tele").alias("tau"), "err_factor", F.col("n_vertices").alias("n")
        )
        dangling = self.dangling_vertices.select("graph_id", "node_id", F.lit(True).alias("d"))
        vertices = (
            self.graph_vertices.select("graph_id", "node_id")
            .join(params.select("graph_id"), "graph_id", "left_semi")
            .join(dangling, ["graph_id", "node_id"], "left")
            .select("graph_id", "node_id", F.coalesce("d", F.lit(False)).alias("dangling"))
        )
        transitions = self.normalized_edges.join(params.select("graph_id"), "graph_id", "left_semi")
        return vertices, transitions, params

    def walk(self, **kw) -> DataFrame:
        return walk.random_walk(*self.walk_inputs(), **kw)

    @cached_property
    def pagerank(self) -> DataFrame:
        return self.walk()

    @cached_property
    def rank(self) -> DataFrame:
        return self.pagerank.select("graph_id", "node_id", "rank")

    @cached_property
    def edge_flow(self) -> DataFrame:
        return cut_lineage(mapeq.edge_flow(self.rank, self.normalized_edges))

    @cached_property
    def vertex_exit_flow(self) -> DataFrame:
        return mapeq.vertex_exit_flow(self.edge_flow)

    # map equation -----------------------------------------------------------
    @cached_property
    def singleton_modules(self) -> DataFrame:
        return cut_lineage(
            mapeq.singleton_modules(self.rank, self.vertex_exit_flow, self.valid_params)
        )

    @cached_property
    def rank_entropy(self) -> DataFrame:
        return mapeq.rank_entropy(self.rank)

    @cached_property
    def singleton_codelength(self) -> DataFrame:
        return cut_lineage(mapeq.codelength(self.singleton_modules, self.rank_entropy))

    @cached_property
    def merge_state(self) -> DataFrame:
        return merging.initial_state(self.singleton_codelength, self.valid_params)

    @cached_property
    def candidates(self) -> DataFrame:
        pairs = mapeq.pair_flows(self.edge_flow)
        return mapeq.candidates_with_stats(pairs, self.singleton_modules)

    def scored_candidates(self) -> DataFrame:
        return mapeq.with_delta(
            self.candidates,
            self.merge_state.select(
                "graph_id", "q_sum", "codelength", "prob_sum", "n_vertices", "tau"
            ),
        )

    def merge(self, mode: str = "exact", **kw) -> merging.MergeResult:
        return merging.greedy_merge(self.candidates, self.merge_state, mode=mode, **kw)

    @cached_property
    def exact_merge(self) -> merging.MergeResult:
        return self.merge("exact")

    @cached_property
    def mapeq_membership(self) -> DataFrame:
        return cut_lineage(
            merging.resolve_membership(
                self.graph_vertices.join(self.valid_params.select("graph_id"), "graph_id", "left_semi"),
                self.exact_merge.merges,
            )
        )

    def membership_of(self, result: merging.MergeResult) -> DataFrame:
        return merging.resolve_membership(
            self.graph_vertices.join(self.valid_params.select("graph_id"), "graph_id", "left_semi"),
            result.merges,
        )

    # label propagation -------------------------------------------------------
    @cached_property
    def label_graph(self):
        return labels.neighbour_counts(self.symmetric_edges)

    def propagate(self, rounds: DataFrame | int, snapshots=()):
        return labels.propagate(self.label_graph, rounds, snapshots=snapshots)

    @cached_property
    def label_propagation(self) -> DataFrame:
        rounds = self.valid_params.select("graph_id", "label_rounds")
        return cut_lineage(self.propagate(rounds).labels)

    # reference partitions ----------------------------------------------------------
    @cached_property
    def reference_partitions(self) -> DataFrame:
        return quality.reference_partition(self.table("groupings"))

    @cached_property
    def neighbour_sets(self) -> DataFrame:
        return cut_lineage(quality.neighbour_sets(self.valid_links))

    @cached_property
    def edge_row_counts(self) -> DataFrame:
        return self.valid_links.groupBy("graph_id").agg(F.count(F.lit(1)).alias("m"))


# ---------------------------------------------------------------------------
# Jobs: each takes (spark, base_dir) and returns one DataFrame.
# ---------------------------------------------------------------------------

def valid_links(spark, base_dir):
    """Distinct usable edge rows, null weight read as 1.0."""
    return TableGraphs(spark, base_dir).valid_links


def quarantined_links(spark, base_dir, out_dir: str | None = None):
    """Invalid edge rows with their reason; also written to ``out_dir`` if given."""
    bad = TableGraphs(spark, base_dir).quarantined_links
    if out_dir:
        write_table(bad, out_dir)
    return bad


def merged_edges(spark, base_dir):
    return cleaning.merged_edges(TableGraphs(spark, base_dir).valid_links)


def loop_free_edges(spark, base_dir):
    return TableGraphs(spark, base_dir).loop_free_edges


def vertex_out_weight(spark, base_dir):
    return TableGraphs(spark, base_dir).vertex_out_weight


def normalized_edges(spark, base_dir):
    return TableGraphs(spark, base_dir).normalized_edges


def graph_vertices(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    return cleaning.graph_vertices(tg.table("nodes"), tg.valid_links)


def dangling_vertices(spark, base_dir):
    return TableGraphs(spark, base_dir).dangling_vertices


def symmetric_edges(spark, base_dir):
    return TableGraphs(spark, base_dir).symmetric_edges


def graph_summary(spark, base_dir):
    return TableGraphs(spark, base_dir).graph_summary


def graph_parameters(spark, base_dir):
    return TableGraphs(spark, base_dir).graph_parameters


def duplicate_declarations(spark, base_dir):
    return cleaning.duplicate_declarations(read_table(spark, base_dir, "nodes"))


def grouping_conflicts(spark, base_dir):
    return cleaning.grouping_conflicts(read_table(spark, base_dir, "groupings"))


def pagerank(spark, base_dir):
    """Walk rates iterated to the per-graph stop rule (at most 100 steps)."""
    return TableGraphs(spark, base_dir).pagerank


def pagerank_step(spark, base_dir):
    """Rates after one step from the uniform vector."""
    return TableGraphs(spark, base_dir).walk(steps=1).select("graph_id", "node_id", "rank")


def pagerank_ten_steps(spark, base_dir):
    return TableGraphs(spark, base_dir).walk(steps=10).select("graph_id", "node_id", "rank")


def pagerank_bounded(spark, base_dir):
    """Rates within L1 distance 1e-4 of the fixed point, by the contraction bound of the step."""
    return TableGraphs(spark, base_dir).walk(stop="l1_bound", max_steps=10_000).select(
        "graph_id", "node_id", "rank"
    )


def rank_change(spark, base_dir):
    """Euclidean change of the first step from uniform, and the stop threshold."""
    tg = TableGraphs(spark, base_dir)
    step = tg.walk(steps=1)
    params = tg.valid_params
    return (
        step.join(params.select("graph_id", "n_vertices", "err_factor"), "graph_id")
        .groupBy("graph_id", "n_vertices", "err_factor")
        .agg(F.sqrt(F.sum(F.pow(F.col("rank") - 1.0 / F.col("n_vertices"), 2))).alias("distance"))
        .select(
            "graph_id", "distance",
            (1.0 / (F.col("n_vertices") * F.col("err_factor"))).alias("threshold"),
        )
    )


def top_ranked_vertices(spark, base_dir):
    """Ten highest-ranked vertices per graph (ties by smaller id), with names."""
    tg = TableGraphs(spark, base_dir)
    ranked = tg.rank.join(tg.graph_vertices.select("graph_id", "node_id", "name"),
                          ["graph_id", "node_id"])
    # Spark keeps the first ten of each partition before the shuffle, so no task holds a whole graph.
    order = Window.partitionBy("graph_id").orderBy(F.desc("rank"), "node_id")
    return ranked.withColumn("position", F.row_number().over(order)).filter("position <= 10").select(
        "graph_id", "position", "node_id", "name", "rank"
    )


def edge_flow(spark, base_dir):
    return TableGraphs(spark, base_dir).edge_flow


def vertex_exit_flow(spark, base_dir):
    return TableGraphs(spark, base_dir).vertex_exit_flow


def singleton_modules(spark, base_dir):
    return TableGraphs(spark, base_dir).singleton_modules


def rank_entropy(spark, base_dir):
    return TableGraphs(spark, base_dir).rank_entropy


def singleton_codelength(spark, base_dir):
    return TableGraphs(spark, base_dir).singleton_codelength.select(
        "graph_id", "modules", "q_sum", "codelength"
    )


def merge_candidates(spark, base_dir):
    return TableGraphs(spark, base_dir).scored_candidates().select(
        "graph_id", "m1", "m2", "w1221", "dl"
    )


def best_merge(spark, base_dir):
    """The first merge each graph would make: smallest dL, then m1, then m2."""
    return _best_merge(TableGraphs(spark, base_dir).scored_candidates())


def _best_merge(scored):
    return (
        scored.groupBy("graph_id")
        .agg(F.min_by(F.struct("m1", "m2", "dl"), mapeq.best_key()).alias("b"))
        .select("graph_id", "b.m1", "b.m2", "b.dl", (F.col("b.dl") <= 0).alias("merges"))
    )


def first_merge_modules(spark, base_dir):
    """Module table after applying each graph's best first merge (if its dL <= 0)."""
    tg = TableGraphs(spark, base_dir)
    scored = cut_lineage(tg.scored_candidates())
    best = _best_merge(scored).filter("merges").select(
        "graph_id", F.col("m1").alias("a"), F.col("m2").alias("b")
    )
    merged = scored.join(best, "graph_id").filter((F.col("m1") == F.col("a")) & (F.col("m2") == F.col("b"))).select(
        "graph_id", "a", "b",
        (F.col("n1") + F.col("n2")).alias("n12"), (F.col("p1") + F.col("p2")).alias("p12"),
        (F.col("w1") + F.col("w2") - F.col("w1221")).alias("w12"), "q12",
    )
    mods = tg.singleton_modules.join(merged, "graph_id", "left")
    is_a = F.col("module") == F.col("a")
    return mods.filter(F.col("b").isNull() | (F.col("module") != F.col("b"))).select(
        "graph_id", "module",
        F.when(is_a, F.col("n12")).otherwise(F.col("n")).alias("n"),
        F.when(is_a, F.col("p12")).otherwise(F.col("p")).alias("p"),
        F.when(is_a, F.col("w12")).otherwise(F.col("w")).alias("w"),
        F.when(is_a, F.col("q12")).otherwise(F.col("q")).alias("q"),
    )


def merge_trace(spark, base_dir):
    return TableGraphs(spark, base_dir).exact_merge.trace


def mapeq_membership(spark, base_dir):
    """Module of each vertex after exact greedy merging (module = smallest member id)."""
    return TableGraphs(spark, base_dir).mapeq_membership


def community_summary(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    return community_summary_of(tg.mapeq_membership, tg.rank)


def community_summary_of(membership, rank):
    return membership.join(rank, ["graph_id", "node_id"]).groupBy("graph_id", "module").agg(
        F.count(F.lit(1)).alias("count"), F.sum("rank").alias("size")
    )


def community_flows(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    return community_flows_of(tg.mapeq_membership, tg.edge_flow)


def community_flows_of(membership, flow):
    m = membership.select("graph_id", "node_id", "module")
    return (
        flow.join(m.withColumnRenamed("node_id", "src").withColumnRenamed("module", "source"),
                  ["graph_id", "src"])
        .join(m.withColumnRenamed("node_id", "dst").withColumnRenamed("module", "target"),
              ["graph_id", "dst"])
        .filter(F.col("source") != F.col("target"))
        .groupBy("graph_id", "source", "target")
        .agg(F.sum("flow").alias("value"))
    )


def codelength_gain(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    trace = tg.exact_merge.trace
    ends = trace.groupBy("graph_id").agg(
        F.min_by("codelength", "round").alias("start"),
        F.max_by("codelength", "round").alias("final"),
        F.max("round").cast("bigint").alias("merges"),
    )
    mods = tg.mapeq_membership.groupBy("graph_id").agg(
        F.countDistinct("module").alias("modules")
    )
    return ends.join(mods, "graph_id").select(
        "graph_id", "start", "final", "merges", "modules",
        (F.col("start") - F.col("final")).alias("gain"),
    )


def partition_codelength(spark, base_dir):
    """Code length of each reference grouping; unlisted vertices form one extra module."""
    tg = TableGraphs(spark, base_dir)
    part = tg.reference_partitions
    schemes = part.select("graph_id", "scheme").distinct().join(
        tg.valid_params.select("graph_id"), "graph_id", "left_semi"
    )
    verts = tg.rank.select("graph_id", "node_id").join(schemes, "graph_id")
    # Unlisted vertices share one module, keyed by a null group.
    member = verts.join(part, ["graph_id", "scheme", "node_id"], "left").select(
        "graph_id", "scheme", "node_id", "group_id"
    )
    keyed = member.select(
        F.struct("graph_id", "scheme").alias("g"), "node_id",
        F.coalesce(F.col("group_id").cast("string"), F.lit("unlisted")).alias("module"),
    )
    return _scheme_codelength(tg, keyed)


def _scheme_codelength(tg, keyed):
    """Code length per (graph_id, scheme) for a membership keyed by struct g and string module."""
    graph_of = keyed.select("g", F.col("g.graph_id").alias("graph_id")).distinct()
    membership = keyed.select(F.col("g.graph_id").alias("graph_id"), "g", "node_id", "module")
    rank = tg.rank
    sizes = membership.join(rank, ["graph_id", "node_id"]).groupBy("g", "module").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rank").alias("p")
    )
    ms = membership.select("graph_id", "g", F.col("node_id").alias("src"), F.col("module").alias("ms"))
    md = membership.select("graph_id", "g", F.col("node_id").alias("dst"), F.col("module").alias("md"))
    exits = (
        tg.edge_flow.join(ms, ["graph_id", "src"]).join(md, ["graph_id", "g", "dst"])
        .filter(F.col("ms") != F.col("md"))
        .groupBy("g", F.col("ms").alias("module")).agg(F.sum("flow").alias("w"))
    )
    from graphloom.functions.formulas import exit_prob, module_term, plogp
    params = tg.valid_params.select("graph_id", "tele", "n_vertices")
    w = F.coalesce(F.col("w"), F.lit(0.0))
    mods = (
        sizes.join(exits, ["g", "module"], "left")
        .join(graph_of, "g").join(params, "graph_id")
        .withColumn("q", exit_prob(F.col("n"), F.col("p"), w, F.col("n_vertices"), F.col("tele")))
    )
    per = mods.groupBy("g", "graph_id").agg(
        F.count(F.lit(1)).alias("modules"), F.sum("q").alias("q_sum"),
        F.sum(module_term(F.col("p"), F.col("q"))).alias("terms"),
    ).join(tg.rank_entropy, "graph_id")
    length = F.when(F.col("modules") == 1, -F.col("prob_sum")).otherwise(
        F.col("terms") + plogp(F.col("q_sum")) - F.col("prob_sum")
    )
    return per.select("g.*", F.col("modules").cast("bigint").alias("modules"),
                      length.alias("codelength"))


def _batch_membership(spark, base_dir, mode):
    tg = TableGraphs(spark, base_dir)
    return tg.membership_of(tg.merge(mode))


def mapeq_batch_merge(spark, base_dir):
    """Clustering with many greedy merges per round, in bounded sets of pairs; none raises the code length."""
    return _batch_membership(spark, base_dir, "batch")


def mapeq_mutual_merge(spark, base_dir):
    """Clustering merging every mutual-best pair of modules per round."""
    return _batch_membership(spark, base_dir, "mutual")


# label propagation ---------------------------------------------------------

def label_votes(spark, base_dir):
    return labels.first_round_votes(TableGraphs(spark, base_dir).symmetric_edges)


def label_one_round(spark, base_dir):
    return TableGraphs(spark, base_dir).propagate(1).labels


def label_propagation(spark, base_dir):
    return TableGraphs(spark, base_dir).label_propagation


def label_count_by_round(spark, base_dir):
    return TableGraphs(spark, base_dir).propagate(10, snapshots=(1, 2, 3, 5, 10)).counts.select(
        "graph_id", F.col("rounds").cast("int").alias("rounds"), "labels", "vertices"
    )


# reference partitions -------------------------------------------------------

def community_members(spark, base_dir):
    return quality.community_members(TableGraphs(spark, base_dir).reference_partitions)


def community_degrees(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    return quality.community_degrees(tg.reference_partitions, tg.neighbour_sets)


def modularity(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    return quality.modularity(
        quality.community_degrees(tg.reference_partitions, tg.neighbour_sets), tg.edge_row_counts
    )


def partition_comparison(spark, base_dir):
    """Modularity of planted, coarse, map-equation and label partitions per graph."""
    tg = TableGraphs(spark, base_dir)
    found = tg.mapeq_membership.select(
        "graph_id", F.lit("map_equation").alias("scheme"), "node_id", F.col("module").alias("group_id")
    ).unionByName(
        tg.label_propagation.select(
            "graph_id", F.lit("labels").alias("scheme"), "node_id", F.col("label").alias("group_id")
        )
    )
    part = tg.reference_partitions.unionByName(found)
    scores = quality.modularity(quality.community_degrees(part, tg.neighbour_sets), tg.edge_row_counts)
    return scores.select("graph_id", F.col("scheme").alias("partition"), "groups", "modularity")


def category_codes(spark, base_dir):
    tg = TableGraphs(spark, base_dir)
    schemes = tg.table("groupings").select("graph_id", "scheme").distinct()
    return quality.category_codes(tg.reference_partitions, tg.graph_vertices, schemes)


class GivenGraphs(TableGraphs):
    """The same derived tables for graphs given as DataFrames instead of stored tables.

    vertices: graph_id, node_id, name, declared; edge_rows: graph_id, src, dst,
    weight (one row per observation); params: graph_id, tele, err_factor,
    label_rounds. The key column is called graph_id whatever it holds (a file
    path, a configuration id).
    """

    def __init__(self, spark, vertices: DataFrame, edge_rows: DataFrame, params: DataFrame):
        super().__init__(spark, base_dir="")
        self._vertices = vertices
        self._rows = edge_rows
        self._params = params

    @cached_property
    def valid_links(self) -> DataFrame:
        return self._rows

    @cached_property
    def graph_vertices(self) -> DataFrame:
        return self._vertices

    @cached_property
    def graph_parameters(self) -> DataFrame:
        sizes = self._vertices.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_vertices"))
        p = self._params
        return cut_lineage(sizes.join(p, "graph_id").select(
            "graph_id", "tele", "err_factor", F.col("label_rounds").cast("int").alias("label_rounds"),
            "n_vertices",
            ((F.col("tele") > 0) & (F.col("tele") < 1) & (F.col("err_factor") > 0)
             & (F.col("label_rounds") > 0)).alias("valid"),
        ))


def default_params(keys: DataFrame) -> DataFrame:
    """Default run parameters for every key of ``keys`` (column graph_id)."""
    return keys.select("graph_id").distinct().select(
        "graph_id",
        F.lit(cleaning.DEFAULT_TELE).alias("tele"),
        F.lit(cleaning.DEFAULT_ERR_FACTOR).alias("err_factor"),
        F.lit(cleaning.DEFAULT_LABEL_ROUNDS).alias("label_rounds"),
    )


def community_graph_document(spark, base_dir, out_dir: str | None = None):
    """Reduced community graph of each clustered graph as one JSON document; one file each in ``out_dir``."""
    docs = community_documents_of(TableGraphs(spark, base_dir))
    if out_dir:
        write_documents(docs, out_dir, ["graph_id"])
    return docs


def community_documents_of(tg):
    summary = community_summary_of(tg.mapeq_membership, tg.rank)
    flows = community_flows_of(tg.mapeq_membership, tg.edge_flow)
    return community_documents(summary, flows, tg.valid_params.select("graph_id"))


def label_text_lines(spark, base_dir, out_dir: str | None = None):
    """'id label' lines per graph, ordered by label then id; written per graph with ``out_dir``."""
    lines = membership_lines(
        TableGraphs(spark, base_dir).label_propagation, ["graph_id"], "node_id", "label", by_group=True
    )
    if out_dir:
        write_lines(lines, out_dir, ["graph_id"], ["line_no"])
    return lines


def membership_text_lines(spark, base_dir, out_dir: str | None = None):
    """'id group' lines per reference partition, ordered by vertex id."""
    part = TableGraphs(spark, base_dir).reference_partitions
    lines = membership_lines(part, ["graph_id", "scheme"], "node_id", "group_id", by_group=False)
    if out_dir:
        write_lines(lines, out_dir, ["graph_id", "scheme"], ["line_no"])
    return lines


def table_graph_clustering(spark, base_dir, out_dir: str | None = None, state_dir: str | None = None):
    """End-to-end map-equation clustering of every stored graph with valid parameters.

    With ``out_dir``: writes the quarantined link rows, the graphs skipped for
    invalid parameters, the membership table, the code-length trace and one
    reduced-graph JSON document per graph. ``state_dir`` keeps the merge state;
    running again with the same folder after a stop resumes from it.
    """
    tg = TableGraphs(spark, base_dir)
    result = tg.merge("exact", state_dir=state_dir)
    tg.__dict__["exact_merge"] = result
    membership = tg.mapeq_membership
    if out_dir:
        write_table(tg.quarantined_links, f"{out_dir}/quarantined_links")
        write_table(tg.graph_parameters.filter(~F.col("valid")), f"{out_dir}/skipped_graphs")
        write_table(membership, f"{out_dir}/membership")
        write_table(result.trace, f"{out_dir}/codelength_trace")
        write_documents(community_documents_of(tg), f"{out_dir}/community_graph", ["graph_id"])
    return membership


def table_graph_labels(spark, base_dir, out_dir: str | None = None):
    """Label propagation of every stored graph with its configured rounds."""
    tg = TableGraphs(spark, base_dir)
    labels_df = tg.label_propagation
    if out_dir:
        write_table(tg.quarantined_links, f"{out_dir}/quarantined_links")
        write_table(labels_df, f"{out_dir}/labels")
        lines = membership_lines(labels_df, ["graph_id"], "node_id", "label", by_group=True)
        write_lines(lines, f"{out_dir}/label_text", ["graph_id"], ["line_no"])
    return labels_df


def approx_vertex_counts(spark, base_dir):
    from graphloom.operators import approx

    return approx.vertex_counts(TableGraphs(spark, base_dir).valid_links)


def approx_degree_quantiles(spark, base_dir):
    from graphloom.operators import approx

    return approx.degree_quantiles(TableGraphs(spark, base_dir).valid_links)


def approx_hub_vertices(spark, base_dir):
    from graphloom.operators import approx

    return approx.hub_vertices(TableGraphs(spark, base_dir).valid_links)
