"""Edge and vertex preparation for stored graphs.

Raw edge observations (``links``) are split into usable rows and quarantined
rows, parallel observations are summed, self loops removed for the random
walk, and out-weights, transition probabilities, vertex lists, dangling
vertices and the symmetric neighbour relation are derived. Every step is a
filter, projection, aggregation or equi-join keyed by ``graph_id`` first, so
many graphs share the same Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ["graph_id", "src", "dst", "weight", "observed_at"]

# Run parameters used when a graph has no setting of its own.
DEFAULT_TELE = 0.15
DEFAULT_ERR_FACTOR = 20.0
DEFAULT_LABEL_ROUNDS = 5


def _finite(c):
    return ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def valid_links(links: DataFrame) -> DataFrame:
    """Distinct usable edge rows: dst present, weight null (read as 1.0) or finite and > 0."""
    w = F.col("weight")
    usable = F.col("dst").isNotNull() & (w.isNull() | (_finite(w) & (w > 0)))
    return (
        links.select(*LINK_COLUMNS)
        .filter(usable)
        .withColumn("weight", F.coalesce(w, F.lit(1.0)))
        .dropDuplicates()
    )


def quarantined_links(links: DataFrame) -> DataFrame:
    """Distinct invalid edge rows with the reason they cannot be used."""
    w = F.col("weight")
    reason = (
        F.when(F.col("dst").isNull(), "null_dst")
        .when(F.isnan(w), "nan_weight")
        .when(w < 0, "negative_weight")
    )
    return (
        links.select(*LINK_COLUMNS)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .dropDuplicates()
    )


def merged_edges(valid: DataFrame) -> DataFrame:
    """One directed edge per (graph_id, src, dst) with the summed weight; self loops kept."""
    return valid.groupBy("graph_id", "src", "dst").agg(F.sum("weight").alias("weight"))


def loop_free_edges(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("src") != F.col("dst"))


def vertex_out_weight(loop_free: DataFrame) -> DataFrame:
    return loop_free.groupBy("graph_id", F.col("src").alias("node_id")).agg(
        F.sum("weight").alias("out_weight")
    )


def normalized_edges(loop_free: DataFrame) -> DataFrame:
    """Transition probability of each loop-free edge: weight / out-weight of its source.

    The out-weight is a partial aggregate joined back on (graph_id, src); a
    hub's edges are split by the skew-join handling of adaptive execution
    instead of landing in one window partition.
    """
    loop_free = loop_free.filter("weight > 0")  # an edge of weight 0 is never taken
    out = vertex_out_weight(loop_free).withColumnRenamed("node_id", "src")
    return loop_free.join(out, ["graph_id", "src"]).select(
        "graph_id", "src", "dst", (F.col("weight") / F.col("out_weight")).alias("prob")
    )


def graph_vertices(nodes: DataFrame, valid: DataFrame) -> DataFrame:
    """Declared vertices plus every end of a usable edge, each with one display name.

    The name is that of the latest declaration (ties: smaller name, nulls
    last); a missing, null or empty name becomes the id in decimal.
    """
    declared = nodes.groupBy("graph_id", "node_id").agg(
        F.min_by(
            "name",
            F.struct(
                F.expr("timestamp_ntz'1970-01-01 00:00:00' - added_at").alias("k1"),
                F.col("name").isNull().alias("k2"),
                F.col("name").alias("k3"),
            ),
        ).alias("name"),
        F.lit(True).alias("declared"),
    )
    ends = valid.select(
        "graph_id", F.explode(F.array("src", "dst")).alias("node_id")
    ).dropDuplicates()
    name = F.col("name")
    return (
        ends.join(declared, ["graph_id", "node_id"], "full")
        .select(
            "graph_id",
            "node_id",
            F.when(name.isNull() | (F.length(name) == 0), F.col("node_id").cast("string"))
            .otherwise(name)
            .alias("name"),
            F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
        )
    )


def dangling_vertices(vertices: DataFrame, loop_free: DataFrame) -> DataFrame:
    sources = loop_free.select("graph_id", F.col("src").alias("node_id"))
    return vertices.select("graph_id", "node_id").join(
        sources, ["graph_id", "node_id"], "left_anti"
    )


def symmetric_edges(valid: DataFrame) -> DataFrame:
    """Each usable edge row in both directions, repeats kept, weights dropped."""
    both = F.explode(
        F.array(
            F.struct(F.col("src").alias("node_id"), F.col("dst").alias("neighbor")),
            F.struct(F.col("dst").alias("node_id"), F.col("src").alias("neighbor")),
        )
    )
    return valid.select("graph_id", both.alias("e")).select("graph_id", "e.node_id", "e.neighbor")


def graph_parameters(catalog: DataFrame, vertices: DataFrame) -> DataFrame:
    """Run parameters per graph with defaults filled and a validity flag."""
    sizes = vertices.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n_vertices"))
    cat = catalog.select("graph_id", "tele", "err_factor", "label_rounds")
    tele = F.coalesce(F.col("tele"), F.lit(DEFAULT_TELE))
    err = F.coalesce(F.col("err_factor"), F.lit(DEFAULT_ERR_FACTOR))
    rounds = F.coalesce(F.col("label_rounds"), F.lit(DEFAULT_LABEL_ROUNDS)).cast("int")
    return sizes.join(cat, "graph_id", "left").select(
        "graph_id",
        tele.alias("tele"),
        err.alias("err_factor"),
        rounds.alias("label_rounds"),
        "n_vertices",
        ((tele > 0) & (tele < 1) & (err > 0) & (rounds > 0)).alias("valid"),
    )


def graph_summary(
    vertices: DataFrame,
    valid: DataFrame,
    merged: DataFrame,
    dangling: DataFrame,
    quarantined: DataFrame,
) -> DataFrame:
    """Size and health counts per graph that has at least one vertex."""
    per_vertex = vertices.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum(F.when(~F.col("declared"), 1).otherwise(0)).alias("undeclared"),
    )
    rows = valid.groupBy("graph_id").agg(F.count(F.lit(1)).alias("edge_rows"))
    edges = merged.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).alias("self_loops"),
    )
    dang = dangling.groupBy("graph_id").agg(F.count(F.lit(1)).alias("dangling"))
    touched = merged.select(
        "graph_id", F.explode(F.array("src", "dst")).alias("node_id")
    ).dropDuplicates()
    isolated = (
        vertices.select("graph_id", "node_id")
        .join(touched, ["graph_id", "node_id"], "left_anti")
        .groupBy("graph_id")
        .agg(F.count(F.lit(1)).alias("isolated"))
    )
    bad = quarantined.groupBy("graph_id").agg(F.count(F.lit(1)).alias("invalid_rows"))
    out = per_vertex
    for part in (rows, edges, dang, isolated, bad):
        out = out.join(part, "graph_id", "left")
    counts = ["edge_rows", "edges", "self_loops", "dangling", "isolated", "invalid_rows", "undeclared"]
    return out.select(
        "graph_id",
        "vertices",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def duplicate_declarations(nodes: DataFrame) -> DataFrame:
    """Vertices declared at least twice (after removing identical rows), with their names."""
    distinct = nodes.dropDuplicates()
    return (
        distinct.groupBy("graph_id", "node_id")
        .agg(
            F.count(F.lit(1)).alias("declarations"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .filter(F.col("declarations") >= 2)
    )


def grouping_conflicts(groupings: DataFrame) -> DataFrame:
    """Vertices of a reference partition with a null group or several groups."""
    distinct = groupings.select("graph_id", "scheme", "node_id", "group_id").dropDuplicates()
    return (
        distinct.groupBy("graph_id", "scheme", "node_id")
        .agg(
            F.array_sort(F.collect_set("group_id")).alias("groups"),
            F.max(F.col("group_id").isNull()).alias("has_null"),
        )
        .filter(F.col("has_null") | (F.size("groups") >= 2))
    )
