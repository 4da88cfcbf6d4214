"""Files at exact paths, folders of graph files, Pajek export and the history of edges."""

from __future__ import annotations

import pytest
from graphloom.plans import file_graphs
from graphloom.plans.table_graphs import TableGraphs
from tests.test_iterative import built


def test_exported_pajek_files_give_back_every_edge(spark, built):
    base, _ = built
    got = sorted(tuple(r) for r in file_graphs.graph_pajek_export(spark, base).select("graph_id", "src", "dst", "weight").collect())
    tg, numbers = TableGraphs(spark, base), {}
    for r in sorted(tg.graph_vertices.collect(), key=lambda r: (r.graph_id, r.node_id)):
        numbers.setdefault(r.graph_id, {})[r.node_id] = len(numbers.get(r.graph_id, {})) + 1
    want = [(r.graph_id, numbers[r.graph_id][r.src], numbers[r.graph_id][r.dst], r.weight) for r in tg.merged_edges.collect()]
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in sorted(want)])
