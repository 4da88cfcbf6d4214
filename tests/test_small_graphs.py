"""Graphs that fit into a task, against plain merging, and against the joins that larger graphs take."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from graphloom.operators import small_graphs, walk
from graphloom.plans import table_graphs
from tests import brute
from tests.test_iterative import built
from tests.test_set_merging import TAU, _graph, _pairs


@pytest.mark.parametrize("job", ["pagerank", "mapeq_membership", "label_count_by_round", "label_propagation"])
def test_large_graphs_get_the_same_rows(spark, built, job, monkeypatch):
    def rows():
        found = getattr(table_graphs, job)(spark, built[0]).collect()
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found)

    within_tasks = rows()
    monkeypatch.setattr(small_graphs, "TASK_ROWS", 12)    # some graphs are larger, some are not
    assert within_tasks and rows() == within_tasks


@pytest.mark.parametrize("many", [3, 24])
@pytest.mark.parametrize("hub", [True, False])
@pytest.mark.parametrize("seed", range(6))
def test_all_merges_of_a_graph_are_those_of_plain_merging(seed, hub, many, monkeypatch):
    monkeypatch.setattr(small_graphs, "MANY", many)
    vertices, edges, x = _graph(seed, seed % 2 == 0, hub)
    frame, _ = _pairs(vertices, edges, x, set(vertices))
    modules, root = small_graphs.Modules(frame), {v: v for v in vertices}
    for a, b, _, length in modules.merges():
        kept, gone = modules.ids[a], modules.ids[b]
        root = {v: kept if r == gone else r for v, r in root.items()}
    want, best = brute.greedy_mapeq(vertices, edges, x, TAU)
    assert root == want
    assert math.isclose(length, best, rel_tol=1e-9)


def test_more_steps_write_no_more_tables(spark, built, monkeypatch):
    written = []
    cut = walk.cut_lineage
    monkeypatch.setattr(walk, "cut_lineage", lambda df: written.append(1) or cut(df))
    table_graphs.pagerank_step(spark, built[0]).collect()
    once = len(written)
    table_graphs.pagerank_ten_steps(spark, built[0]).collect()
    assert len(written) == 2 * once


def test_graphs_of_few_bytes_are_merged_in_several_tasks(spark):
    vertices, edges, x = _graph(1, True, hub=False)
    frame = _pairs(vertices, edges, x, set(vertices))[0].drop(columns=["out_k", "out_m1", "out_m2"])
    pairs = spark.createDataFrame(pd.concat([frame.assign(graph_id=g) for g in range(16)]))
    merges = small_graphs.merged(pairs).groupBy(F.spark_partition_id().alias("task"), "graph_id").count().collect()
    assert len(merges) == 16 and len({r["count"] for r in merges}) == 1
    assert len({r.task for r in merges}) > 1
