"""Sinks: text lines per key, JSON documents per key, and tables.

Text outputs are written with Spark's text writer: one folder per key, holding one
file with the lines in order. The rows of a key meet in one task for that, which sorts
them on disk if need be and writes them as a stream. No sink replaces an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, key_cols: list[str], order_cols: list[str],
                line_col: str = "line") -> None:
    (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, *order_cols)
        .select(*key_cols, line_col)
        .write.partitionBy(*key_cols)
        .text(path)
    )


def write_documents(df: DataFrame, path: str, key_cols: list[str], doc_col: str = "document") -> None:
    df.select(*key_cols, doc_col).write.partitionBy(*key_cols).text(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def membership_lines(membership: DataFrame, key_cols: list[str], id_col: str, group_col: str,
                     by_group: bool) -> DataFrame:
    """'id group' text lines with 1-based line numbers per key.

    Ordered by id (``by_group`` False) or by group, then id.
    """
    from graphloom.functions.ranking import position_within

    order = [group_col, id_col] if by_group else [id_col]
    numbered = position_within(membership, key_cols, order, "line_no")
    return numbered.select(
        *key_cols, "line_no",
        F.concat_ws(" ", F.col(id_col).cast("string"), F.col(group_col).cast("string")).alias("line"),
    )


def community_documents(summary: DataFrame, flows: DataFrame, graphs: DataFrame) -> DataFrame:
    """One JSON document per graph: {"nodes": [...], "links": [...]}, values as strings.

    summary: graph_id, module, count, size; flows: graph_id, source, target, value;
    graphs: graph_id of every graph to report (empty arrays when it has none).
    """
    s = F.col
    nodes = summary.groupBy("graph_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                s("module").alias("k"),
                F.struct(
                    s("module").cast("string").alias("id"),
                    s("size").cast("string").alias("size"),
                    s("count").cast("string").alias("count"),
                    s("module").cast("string").alias("name"),
                    s("module").cast("string").alias("group"),
                ).alias("v"),
            ))),
            lambda x: x["v"],
        ).alias("nodes")
    )
    links = flows.groupBy("graph_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                s("source").alias("k1"), s("target").alias("k2"),
                F.struct(
                    s("source").cast("string").alias("source"),
                    s("target").cast("string").alias("target"),
                    s("value").cast("string").alias("value"),
                ).alias("v"),
            ))),
            lambda x: x["v"],
        ).alias("links")
    )
    node_t = "array<struct<id:string,size:string,count:string,name:string,group:string>>"
    link_t = "array<struct<source:string,target:string,value:string>>"
    return graphs.select("graph_id").distinct().join(nodes, "graph_id", "left").join(
        links, "graph_id", "left"
    ).select(
        "graph_id",
        F.to_json(F.struct(
            F.coalesce(s("nodes"), F.array().cast(node_t)).alias("nodes"),
            F.coalesce(s("links"), F.array().cast(link_t)).alias("links"),
        )).alias("document"),
    )
