"""Random walk, greedy map-equation merging and label propagation against
plain-Python versions on small graphs that the tests build.

The graphs are made up for the test. They include odd rows: exact copies,
null dst, NaN, zero and negative weights, self loops, parallel edges, a
dangling vertex, a declared isolated vertex and an invalid teleport setting.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Row

from graphloom.plans import table_graphs
from tests import brute

T0 = dt.datetime(2026, 1, 1)


def _stamped(rows):
    """Observation times: one per row, except that a repeat of (1, 2, 1.0) is an exact copy."""
    out = []
    for i, (s, d, w) in enumerate(rows):
        minute = 0 if (s, d, w) == (1, 2, 1.0) else i
        out.append((s, d, w, T0 + dt.timedelta(minutes=minute)))
    return out


def _graph_rows():
    rows = {}
    # two triangles joined by one edge, one dangling vertex, odd rows
    g1 = [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (2, 1, 2.0), (4, 5, 1.0), (5, 6, 1.0),
          (6, 4, 1.0), (3, 4, 0.5), (6, 7, None), (1, 1, 3.0), (1, 2, 1.0), (2, 3, 0.0),
          (5, None, 1.0), (4, 6, float("nan")), (5, 4, -1.0)]
    rows[1] = g1
    # a weighted directed cycle with chords
    rows[2] = [(10, 11, 2.0), (11, 12, 1.5), (12, 13, 1.0), (13, 10, 0.25), (10, 12, 1.0),
               (13, 11, 3.0)]
    # a single edge
    rows[3] = [(20, 21, 1.0)]
    # invalid teleport setting: skipped by the per-graph jobs
    rows[4] = [(30, 31, 1.0), (31, 30, 1.0)]
    # a random sparse graph with clusters
    rng = random.Random(7)
    g5 = []
    for c in range(4):
        members = list(range(100 + 10 * c, 108 + 10 * c))
        for _ in range(20):
            a, b = rng.sample(members, 2)
            g5.append((a, b, float(rng.randint(1, 4))))
    for _ in range(5):
        g5.append((rng.randrange(100, 140), rng.randrange(100, 140), 1.0))
    rows[5] = g5
    return {g: _stamped(r) for g, r in rows.items()}


CATALOG = {1: (0.15, 20.0, 3), 2: (0.3, 50.0, 2), 3: (None, None, None), 4: (0.0, 20.0, 5),
           5: (0.15, 20.0, 4)}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("graphs"))
    graphs = _graph_rows()
    links = []
    for g, rows in graphs.items():
        for s, d, w, t in rows:
            links.append(Row(graph_id=g, src=s, dst=d, weight=w, observed_at=t))
    links_df = spark.createDataFrame(
        links, "graph_id bigint, src bigint, dst bigint, weight double, observed_at timestamp")
    links_df.write.parquet(f"{base}/links.parquet")
    nodes = [Row(graph_id=1, node_id=8, name="ISOLATED ", added_at=T0),
             Row(graph_id=1, node_id=1, name="one", added_at=T0)]
    spark.createDataFrame(nodes, "graph_id bigint, node_id bigint, name string, added_at timestamp") \
        .write.parquet(f"{base}/nodes.parquet")
    cat = [Row(graph_id=g, title=f"g{g}", directed=True, tele=t, err_factor=e, label_rounds=r, created_at=T0)
           for g, (t, e, r) in CATALOG.items()]
    spark.createDataFrame(
        cat, "graph_id bigint, title string, directed boolean, tele double, err_factor double, "
             "label_rounds int, created_at timestamp").write.parquet(f"{base}/graph_catalog.parquet")
    spark.createDataFrame([], "graph_id bigint, scheme string, node_id bigint, group_id bigint") \
        .write.parquet(f"{base}/groupings.parquet")
    return base, graphs


def _expected(graphs):
    out = {}
    for g, rows in graphs.items():
        tau, err, rounds = CATALOG[g]
        tau = 0.15 if tau is None else tau
        err = 20.0 if err is None else err
        rounds = 5 if rounds is None else rounds
        if not (0 < tau < 1):
            continue
        merged, usable = brute.clean_edges(rows)
        vertices = sorted({v for s, d, *_ in usable for v in (s, d)} | ({8, 1} if g == 1 else set()))
        x, k = brute.pagerank(vertices, merged, tau, err)
        modules, cl = brute.greedy_mapeq(vertices, merged, x, tau)
        labels = brute.label_propagation(usable, rounds)
        out[g] = dict(x=x, k=k, modules=modules, cl=cl, labels=labels)
    return out


def test_pagerank_matches_power_iteration(spark, built):
    base, graphs = built
    want = _expected(graphs)
    got = table_graphs.pagerank(spark, base).collect()
    assert {r.graph_id for r in got} == set(want)
    for r in got:
        w = want[r.graph_id]
        assert r.iterations == w["k"], (r.graph_id, r.iterations, w["k"])
        assert math.isclose(r.rank, w["x"][r.node_id], rel_tol=1e-9), r
    for g in want:
        assert math.isclose(sum(r.rank for r in got if r.graph_id == g), 1.0, rel_tol=1e-9)


def test_top_ranked_vertices_are_the_ten_largest_rates(spark, built):
    base, graphs = built
    got = {(r.graph_id, r.position): r.node_id for r in table_graphs.top_ranked_vertices(spark, base).collect()}
    rates = {}
    for r in table_graphs.pagerank(spark, base).collect():
        rates.setdefault(r.graph_id, []).append((-r.rank, r.node_id))
    want = {(g, k): v for g, rs in rates.items() for k, (_, v) in enumerate(sorted(rs)[:10], 1)}
    assert got == want


def test_first_merge_leaves_one_module_less(spark, built):
    base, _ = built
    merging = {r.graph_id: r for r in table_graphs.best_merge(spark, base).filter("merges").collect()}
    before = {(r.graph_id, r.module): r for r in table_graphs.singleton_modules(spark, base).collect()}
    after = {(r.graph_id, r.module): r for r in table_graphs.first_merge_modules(spark, base).collect()}
    assert merging and set(before) - set(after) == {(g, r.m2) for g, r in merging.items()}
    for g, r in merging.items():
        assert after[g, r.m1].n == before[g, r.m1].n + before[g, r.m2].n
        assert math.isclose(after[g, r.m1].p, before[g, r.m1].p + before[g, r.m2].p)


def test_mapeq_membership_matches_greedy_merging(spark, built):
    base, graphs = built
    want = _expected(graphs)
    got = table_graphs.mapeq_membership(spark, base).collect()
    assert len(got) == sum(len(w["modules"]) for w in want.values())
    for r in got:
        assert r.module == want[r.graph_id]["modules"][r.node_id], r


def test_codelength_gain_ends_at_greedy_codelength(spark, built):
    base, graphs = built
    want = _expected(graphs)
    for r in table_graphs.codelength_gain(spark, base).collect():
        assert math.isclose(r.final, want[r.graph_id]["cl"], rel_tol=1e-9, abs_tol=1e-9), r
        assert r.final <= r.start + 1e-12


def test_label_propagation_matches_synchronous_votes(spark, built):
    base, graphs = built
    want = _expected(graphs)
    got = table_graphs.label_propagation(spark, base).collect()
    assert len(got) == sum(len(w["labels"]) for w in want.values())
    for r in got:
        assert r.label == want[r.graph_id]["labels"][r.node_id], r


@pytest.mark.parametrize("job", ["mapeq_mutual_merge", "mapeq_batch_merge"])
def test_batch_modes_never_end_above_the_start(spark, built, job):
    base, graphs = built
    want = _expected(graphs)
    got = getattr(table_graphs, job)(spark, base).collect()
    assert len(got) == sum(len(w["modules"]) for w in want.values())
    members = {}
    for r in got:
        members.setdefault((r.graph_id, r.module), []).append(r.node_id)
    for (g, m), ns in members.items():
        assert m == min(ns), (g, m, ns)
