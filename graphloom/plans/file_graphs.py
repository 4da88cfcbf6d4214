"""Jobs over raw text files: Pajek graphs, edge lists and membership files.

Each function takes (spark, base_dir) where base_dir holds the
``source_lines`` table, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from graphloom.operators import quality
from graphloom.plans.table_graphs import GivenGraphs, TableGraphs, default_params
from graphloom.session import cut_lineage, scratch_path
from graphloom.sources import edgelist, folders, pajek, textfiles
from graphloom.sources.tables import read_table


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "source_lines")


def graph_file_kinds(spark, base_dir):
    return textfiles.file_kinds(_lines(spark, base_dir))


def _pajek(spark, base_dir):
    return pajek.parse_pajek(_lines(spark, base_dir))


def pajek_file_errors(spark, base_dir):
    """First offending line and reason of every invalid Pajek file."""
    return _pajek(spark, base_dir).errors


def pajek_vertices(spark, base_dir):
    return _pajek(spark, base_dir).vertices


def pajek_edges(spark, base_dir):
    return _pajek(spark, base_dir).edges


def pajek_file_summary(spark, base_dir):
    return pajek.file_summary(_pajek(spark, base_dir))


def edge_list_edges(spark, base_dir):
    return edgelist.edge_list_edges(_lines(spark, base_dir))


def membership_file_rows(spark, base_dir):
    return edgelist.membership_rows(_lines(spark, base_dir))


def dense_ids(spark, base_dir, out_dir: str | None = None):
    """Edge lists renumbered 1..n by first appearance; with ``out_dir`` also written."""
    from graphloom.sources.writers import write_lines, write_table

    edges, id_map = edgelist.dense_ids(edgelist.edge_list_edges(_lines(spark, base_dir)))
    if out_dir:
        write_lines(edges, f"{out_dir}/edges", ["path"], ["line_no"])
        write_table(id_map, f"{out_dir}/id_map")
    return edges


def pajek_graphs(files: pajek.PajekFiles, tele=None, err_factor=None) -> GivenGraphs:
    """The valid Pajek files as a graph set keyed by path (graph_id = path)."""
    spark = files.vertices.sparkSession
    vertices = files.vertices.select(
        F.col("path").alias("graph_id"), F.col("id").alias("node_id"), "name", "declared"
    )
    rows = files.raw_pairs.select(F.col("path").alias("graph_id"), "src", "dst", "weight")
    params = default_params(vertices)
    if tele is not None:
        params = params.withColumn("tele", F.lit(tele))
    if err_factor is not None:
        params = params.withColumn("err_factor", F.lit(err_factor))
    return GivenGraphs(spark, vertices, rows, params)


def pajek_file_clustering(spark, base_dir, out_dir: str | None = None):
    """Map-equation clustering of every valid Pajek file (tau 0.15, stop factor 20).

    With ``out_dir``: writes the file errors, 'id module' text per file sorted
    by id, the reduced-graph JSON per file and the code-length trace.
    """
    from graphloom.plans.table_graphs import community_documents_of
    from graphloom.sources.writers import membership_lines, write_documents, write_lines, write_table

    files = _pajek(spark, base_dir)
    g = pajek_graphs(files)
    membership = g.mapeq_membership.select(
        F.col("graph_id").alias("path"), F.col("node_id").alias("id"), "module"
    )
    if out_dir:
        write_table(files.errors, f"{out_dir}/file_errors")
        lines = membership_lines(membership, ["path"], "id", "module", by_group=False)
        write_lines(lines, f"{out_dir}/membership_text", ["path"], ["line_no"])
        write_documents(community_documents_of(g).withColumnRenamed("graph_id", "path"),
                        f"{out_dir}/community_graph", ["path"])
        write_table(g.exact_merge.trace.withColumnRenamed("graph_id", "path"), f"{out_dir}/codelength_trace")
    return membership


def edge_list_graphs(edges, rounds=5) -> GivenGraphs:
    spark = edges.sparkSession
    rows = edges.select(F.col("path").alias("graph_id"), "src", "dst", F.lit(1.0).alias("weight"))
    ends = rows.select("graph_id", F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    vertices = ends.select("graph_id", "node_id", F.col("node_id").cast("string").alias("name"),
                           F.lit(False).alias("declared"))
    params = default_params(ends).withColumn("label_rounds", F.lit(rounds))
    return GivenGraphs(spark, vertices, rows, params)


def edge_list_file_labels(spark, base_dir, out_dir: str | None = None):
    """Label propagation with five rounds on every valid edge-list file."""
    from graphloom.sources.writers import membership_lines, write_lines

    g = edge_list_graphs(edgelist.edge_list_edges(_lines(spark, base_dir)))
    labels_df = g.propagate(5).labels.select(
        F.col("graph_id").alias("path"), F.col("node_id").alias("id"), "label"
    )
    if out_dir:
        lines = membership_lines(labels_df, ["path"], "id", "label", by_group=True)
        write_lines(lines, out_dir, ["path"], ["line_no"])
    return labels_df


def partition_file_scoring(spark, base_dir):
    """Modularity of each membership file against the Pajek file of the same stem.

    partitions/T/S/community.txt is scored on the valid file graphs/T/S.<ext>,
    with the raw pairs of that file as edges (m = number of pairs read).
    """
    lines = _lines(spark, base_dir)
    files = pajek.parse_pajek(lines)
    rows = edgelist.membership_rows(lines)
    member = rows.withColumn(
        "graph_stem", F.regexp_extract("path", r"^partitions/(.+)/community\.txt$", 1)
    ).filter(F.col("graph_stem") != "")
    graphs = files.sizes.select(
        F.col("path").alias("graph"),
        F.regexp_extract("path", r"^graphs/(.+)\.[A-Za-z0-9_]+$", 1).alias("graph_stem"),
    )
    part = (
        member.join(graphs, "graph_stem")
        .groupBy(F.col("graph").alias("graph_id"), F.col("path").alias("scheme"), F.col("id").alias("node_id"))
        .agg(F.min("community").alias("group_id"))
    )
    pairs = files.raw_pairs.select(F.col("path").alias("graph_id"), "src", "dst")
    nsets = quality.neighbour_sets(pairs)
    m = pairs.groupBy("graph_id").agg(F.count(F.lit(1)).alias("m"))
    scores = quality.modularity(quality.community_degrees(part, nsets), m)
    return scores.select(F.col("scheme").alias("path"), "groups", "modularity")


def published_result_check(spark, base_dir):
    """Repeat published clusterings from their graph files and compare the communities.

    partitions/T/S/community.txt belongs to the Pajek file graphs/T/S.<ext>, and
    results/T/S/labels_R.txt to R label rounds on edgelists/T/S.txt. Only vertices that both the
    published file and the graph have are compared. ``agreement`` is the adjusted Rand index.
    """
    lines = _lines(spark, base_dir)
    published = edgelist.membership_rows(lines).unionByName(
        edgelist.membership_rows(read_table(spark, base_dir, "result_lines"), "results/")
    )
    published = published.groupBy("path", F.col("id").alias("node_id")).agg(F.min("community").alias("a"))
    published = cut_lineage(published)
    names = published.select("path").distinct()
    stem = F.regexp_extract("path", r"^partitions/(.+)/community\.txt$", 1)
    list_of, rounds = (F.regexp_extract("path", r"^results/(.+)/labels_([0-9]+)\.txt$", k) for k in (1, 2))

    files = pajek.parse_pajek(lines)
    graphs = files.sizes.select(
        F.col("path").alias("graph_id"), F.regexp_extract("path", r"^graphs/(.+)\.[A-Za-z0-9_]+$", 1).alias("stem")
    )
    modules = pajek_graphs(files).mapeq_membership.join(
        names.select("path", stem.alias("stem")).filter("stem <> ''").join(graphs, "stem"), "graph_id"
    ).select("path", "node_id", F.col("module").alias("b"))

    # Each published file is a run of its own, since files of one edge list differ in their rounds.
    runs = names.select(
        "path", F.concat(F.lit("edgelists/"), list_of, F.lit(".txt")).alias("edges_of"),
        rounds.try_cast("int").alias("label_rounds"),
    ).filter("label_rounds > 0")
    edges = edgelist.edge_list_edges(lines).withColumnRenamed("path", "edges_of").join(runs, "edges_of")
    repeated = edge_list_graphs(edges).propagate(runs.withColumnRenamed("path", "graph_id")).labels
    found = cut_lineage(modules.unionByName(
        repeated.select(F.col("graph_id").alias("path"), "node_id", F.col("label").alias("b"))
    ))

    compared = cut_lineage(found.join(published, ["path", "node_id"]))
    sizes = found.groupBy("path").agg(F.count(F.lit(1)).alias("graph_vertices"))
    return quality.partition_agreement(compared, ["path"]).join(sizes, "path").select(
        "path", "vertices", (F.col("graph_vertices") - F.col("vertices")).alias("missing"),
        F.col("a_groups").alias("published"), F.col("b_groups").alias("found"), "same",
        F.round("agreement", 9).alias("agreement"),
    )


def graph_pajek_export(spark, base_dir, out_dir: str | None = None):
    """Write every stored graph as ``graph_<id>.net`` and read the arcs back from the files.

    Without ``out_dir`` the files go to a new folder below the checkpoint folder.
    """
    tg = TableGraphs(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "pajek")
    lines = pajek.pajek_lines(tg.graph_vertices, tg.merged_edges)
    name = F.concat(F.lit("graph_"), F.col("graph_id").cast("string"), F.lit(".net"))
    folders.publish_files(lines.withColumn("path", name), out_dir)
    files = pajek.parse_pajek(folders.read_lines(spark, out_dir))
    sides = [files.vertices.select("path", F.col("id").alias(end), F.col("name").alias(f"{end}_name")) for end in ("src", "dst")]
    arcs = files.edges.join(sides[0], ["path", "src"]).join(sides[1], ["path", "dst"])
    graph_id = F.regexp_extract("path", r"graph_(-?[0-9]+)\.net$", 1).cast("bigint")
    return arcs.select(graph_id.alias("graph_id"), "src", "dst", "src_name", "dst_name", "weight")
