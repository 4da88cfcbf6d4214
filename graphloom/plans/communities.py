"""Jobs that describe, check and follow the communities of the stored graphs.

Each function takes (spark, base_dir) and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.ranking import position_within
from graphloom.operators import cleaning, components, labels, quality
from graphloom.plans.table_graphs import TableGraphs
from graphloom.session import cut_lineage, scratch_path
from graphloom.sources.writers import write_table

VERTEX = ["graph_id", "node_id"]
COMMUNITY = ["graph_id", "month", "label"]
# Label rounds that compete for the best partition.
ROUNDS = (1, 2, 3, 5, 10)


def community_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label communities of every graph and calendar month (UTC), each with the one it came from.

    ``previous`` is the community of the month before that shares most vertices; ``continues``
    is true for the one community of a month that carries ``previous`` on.
    """
    tg = TableGraphs(spark, base_dir)
    month = F.trunc(F.to_date("observed_at"), "month")
    rows = tg.valid_links.join(tg.valid_params.select("graph_id", "label_rounds"), "graph_id").select(
        F.concat_ws(" ", F.coalesce(month.cast("string"), F.lit("")), "graph_id").alias("graph_id"), "src", "dst", "weight", "label_rounds"
    )
    rounds = rows.groupBy("graph_id").agg(F.first("label_rounds").alias("label_rounds"))
    found = labels.propagate(labels.neighbour_counts(cleaning.symmetric_edges(rows)), rounds).labels
    part = F.split("graph_id", " ")
    found = found.select(part[1].cast("bigint").alias("graph_id"), F.nullif(part[0], F.lit("")).cast("date").alias("month"), "node_id", "label")
    sizes = found.groupBy(*COMMUNITY).agg(F.count(F.lit(1)).alias("size"))

    earlier = found.select("graph_id", "node_id", F.add_months("month", 1).alias("month"), F.col("label").alias("previous"))
    stayed = cut_lineage(found.join(earlier, ["graph_id", "month", "node_id"]))
    came_from = quality.best_overlaps(stayed, ["graph_id", "month"], "label", "previous", "from")
    went_to = quality.best_overlaps(stayed, ["graph_id", "month"], "previous", "label", "to").drop("shared")
    linked = came_from.withColumnRenamed("from", "previous").join(went_to, ["graph_id", "month", "previous"])
    return sizes.join(linked, COMMUNITY, "left").select(
        *COMMUNITY, "size", "previous", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
        F.coalesce(F.col("to") == F.col("label"), F.lit(False)).alias("continues"),
    )


def label_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per graph, how many vertices changed their label in the last round, and how many of them changed it back."""
    tg = TableGraphs(spark, base_dir)
    rounds = tg.valid_params.select("graph_id", "label_rounds")
    last = labels.propagate(tg.label_graph, rounds, keep_last=True).labels
    changed = F.col("label") != F.col("before")
    returned = changed & (F.col("label") == F.col("before_that")) & (F.col("label_rounds") > 1)
    return last.join(rounds, "graph_id").groupBy("graph_id", F.col("label_rounds").alias("rounds")).agg(
        F.count(F.lit(1)).alias("vertices"), F.count_if(changed).alias("changed"), F.count_if(returned).alias("returned")
    )


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest vertex that each vertex is connected with, whatever the edges' direction, and how many are."""
    tg = TableGraphs(spark, base_dir)
    # One number per vertex over all graphs, in the order of the ids.
    numbered = cut_lineage(position_within(tg.graph_vertices.select(*VERTEX), [], VERTEX, "number"))
    ends = [numbered.select("graph_id", F.col("node_id").alias(end), F.col("number").alias(n)) for end, n in (("src", "u"), ("dst", "v"))]
    edges = tg.loop_free_edges.join(ends[0], ["graph_id", "src"]).join(ends[1], ["graph_id", "dst"]).select("u", "v")
    found = components.connected_components(edges).withColumnRenamed("u", "number")
    roots = numbered.select(F.col("number").alias("component"), F.col("node_id").alias("smallest"))
    joined = numbered.join(found, "number", "left").withColumn("component", F.coalesce("component", "number"))
    sizes = joined.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return joined.join(roots.join(sizes, "component"), "component").select(*VERTEX, F.col("smallest").alias("component"), "size")


def pagerank_mass_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per graph, whether the walk's visit rates add up to 1, and the part on vertices without a way out."""
    tg = TableGraphs(spark, base_dir)
    dangling = tg.dangling_vertices.select(*VERTEX, F.lit(True).alias("dangling"))
    rates = tg.pagerank.join(dangling, VERTEX, "left")
    mass = F.sum("rank")
    return rates.groupBy("graph_id").agg(
        F.max("iterations").alias("iterations"),
        mass.alias("mass"),
        F.count_if("dangling").alias("dangling"),
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        (F.abs(mass - 1) <= 1e-9).alias("conserved"),
    )


def community_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, separation and leading vertex of every map-equation community.

    ``conductance`` is the cut weight over the smaller side's total; it is null for a community
    that holds all edges of its graph or none.
    """
    tg = TableGraphs(spark, base_dir)
    member = tg.mapeq_membership
    sides = [member.select("graph_id", F.col("node_id").alias(end), F.col("module").alias(f"{end}_in")) for end in ("src", "dst")]
    edges = tg.loop_free_edges.join(sides[0], ["graph_id", "src"]).join(sides[1], ["graph_id", "dst"])
    within = F.col("src_in") == F.col("dst_in")
    touched = edges.select("graph_id", "weight", within.alias("within"), F.explode(F.array_distinct(F.array("src_in", "dst_in"))).alias("module"))
    weights = touched.groupBy("graph_id", "module").agg(
        F.sum(F.when(F.col("within"), F.col("weight")).otherwise(0)).alias("inner"),
        F.sum(F.when(F.col("within"), 0).otherwise(F.col("weight"))).alias("cut"),
        F.count_if("within").alias("inner_edges"),
    )
    graphs = tg.loop_free_edges.groupBy("graph_id").agg((2 * F.sum("weight")).alias("t"), F.count(F.lit(1)).alias("edges"))
    named = member.join(tg.rank, VERTEX).join(tg.graph_vertices.select(*VERTEX, "name"), VERTEX)
    hub = F.max_by(F.struct("node_id", "name"), F.struct(F.round("rank", 12), -F.col("node_id")))
    leads = named.groupBy("graph_id", "module").agg(F.count(F.lit(1)).alias("vertices"), hub.alias("hub"))
    v = 2 * F.col("inner") + F.col("cut")
    apart = F.col("inner_edges") < F.col("edges")
    inner, cut = (F.coalesce(c, F.lit(0.0)).alias(c) for c in ("inner", "cut"))
    return leads.join(weights, ["graph_id", "module"], "left").join(graphs, "graph_id", "left").select(
        "graph_id", "module", "vertices", inner, cut,
        F.when(apart, F.least(F.col("cut") / F.least(v, F.col("t") - v), F.lit(1.0))).alias("conductance"),
        F.col("hub.node_id").alias("hub"), F.col("hub.name").alias("hub_name"),
    )


def group_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every known group and both algorithms, the found community that matches it best, by f1."""
    tg = TableGraphs(spark, base_dir)
    known = tg.reference_partitions
    group = ["graph_id", "scheme", "group_id"]
    found = tg.mapeq_membership.select(*VERTEX, F.col("module").alias("community"), F.lit("map_equation").alias("algorithm"))
    found = cut_lineage(found.unionByName(
        tg.label_propagation.select(*VERTEX, F.col("label").alias("community"), F.lit("labels").alias("algorithm"))
    ))
    shared = known.join(found, VERTEX).groupBy(*group, "algorithm", "community").agg(F.count(F.lit(1)).alias("shared"))
    reduced = shared.groupBy("graph_id", "scheme", "algorithm", "community").agg(F.sum("shared").alias("size"))
    sizes = known.groupBy(*group).agg(F.count(F.lit(1)).alias("vertices"))
    scored = shared.join(reduced, ["graph_id", "scheme", "algorithm", "community"]).join(sizes, group)
    f1 = 2 * F.col("shared") / (F.col("vertices") + F.col("size"))
    best = scored.withColumn("f1", f1).groupBy(*group, "algorithm").agg(
        F.min_by(F.struct("community", "shared", "f1"), F.struct(-F.col("f1"), "community")).alias("best")
    )
    every = sizes.join(found.select("graph_id", "algorithm").distinct(), "graph_id")
    return every.join(best, [*group, "algorithm"], "left").select(
        *group, "algorithm", "vertices", "best.community",
        F.coalesce("best.shared", F.lit(0)).cast("bigint").alias("shared"), F.coalesce("best.f1", F.lit(0.0)).alias("f1"),
    )


def best_partition(spark: SparkSession, base_dir: str, scores_dir: str | None = None) -> DataFrame:
    """The best of six partitions of every graph: map-equation modules, and labels after 1, 2, 3, 5 and 10 rounds.

    They are compared by modularity over distinct neighbours, so that repeated links don't
    favour one big community; the first named wins ties. The scores of all runs are written to
    ``scores_dir``, a new folder below the checkpoint folder if not given.
    """
    tg = TableGraphs(spark, base_dir)
    nsets = tg.neighbour_sets
    links = nsets.groupBy("graph_id").agg((F.count(F.lit(1)) / 2).alias("m"))
    graphs = tg.valid_params.select("graph_id").join(links, "graph_id", "left_semi")
    runs = {"map_equation": tg.mapeq_membership.withColumnRenamed("module", "label")}
    after = tg.propagate(max(ROUNDS), snapshots=ROUNDS).after
    runs |= {f"labels_{r}": after[r] for r in ROUNDS}
    found = None
    for name, rows in runs.items():
        rows = rows.select(*VERTEX, F.lit(name).alias("scheme"), F.col("label").alias("group_id"))
        found = rows if found is None else found.unionByName(rows)
    found = found.join(graphs, "graph_id", "left_semi")

    scores = quality.modularity(quality.community_degrees(found, nsets), links)
    scores_dir = scores_dir or scratch_path(spark, "partition-scores")
    write_table(scores.select("graph_id", F.col("scheme").alias("run"), "groups", F.round("modularity", 9).alias("score")), scores_dir)
    place = F.array_position(F.array(*map(F.lit, runs)), F.col("run"))
    best = spark.read.parquet(scores_dir).groupBy("graph_id").agg(
        F.min_by(F.struct("run", "score"), F.struct(-F.col("score"), place)).alias("best")
    )
    won = best.select("graph_id", F.col("best.run").alias("scheme"), "best.score")
    return found.join(won, ["graph_id", "scheme"]).select(
        *VERTEX, F.col("scheme").alias("run"), F.col("group_id").alias("community"), "score"
    )
