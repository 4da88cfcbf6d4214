"""Jobs that describe, compare and follow communities, on small graphs that the tests build."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from graphloom.operators import quality
from graphloom.plans import communities
from tests import brute
from tests.test_iterative import CATALOG, _expected, built


def rounds_of(graph):
    return CATALOG[graph][2] or 5


def test_components_match_a_search(spark, built):
    base, graphs = built
    got = {(r.graph_id, r.node_id): (r.component, r.size) for r in communities.connected_components(spark, base).collect()}
    for g, rows in graphs.items():
        merged, usable = brute.clean_edges(rows)
        root = {v: v for s, d, _ in usable for v in (s, d)} | ({8: 8} if g == 1 else {})
        for _ in root:
            for s, d in merged:
                root[s] = root[d] = min(root[s], root[d])
        sizes = Counter(root.values())
        assert {v: c for (h, v), c in got.items() if h == g} == {v: (c, sizes[c]) for v, c in root.items()}


def test_walk_keeps_its_mass(spark, built):
    base, graphs = built
    want = _expected(graphs)
    got = {r.graph_id: r for r in communities.pagerank_mass_check(spark, base).collect()}
    assert set(got) == set(want) and all(r.conserved and r.iterations == want[g]["k"] for g, r in got.items())
    assert (got[1].dangling, got[3].dangling) == (2, 1)


def test_changed_and_returned_labels(spark, built):
    base, graphs = built
    got = {r.graph_id: r for r in communities.label_stability(spark, base).collect()}
    assert set(got) == set(_expected(graphs))
    for g, row in got.items():
        usable, n = brute.clean_edges(graphs[g])[1], rounds_of(g)
        last, before, earlier = (brute.label_propagation(usable, r) for r in (n, n - 1, n - 2))
        changed = [v for v in last if last[v] != before[v]]
        returned = sum(last[v] == earlier[v] for v in changed)
        assert (row.rounds, row.vertices, row.changed, row.returned) == (n, len(last), len(changed), returned)


def modularity(usable, group):
    near = defaultdict(set)
    for s, d, _ in usable:
        near[s].add(d)
        near[d].add(s)
    m = sum(map(len, near.values())) / 2
    inner, degree = Counter(), Counter()
    for u, others in near.items():
        degree[group[u]] += len(others)
        inner[group[u]] += sum(group[v] == group[u] for v in others) / 2
    return sum(inner[c] / m - (degree[c] / (2 * m)) ** 2 for c in degree)


def test_best_partition_has_the_highest_modularity(spark, built, tmp_path):
    base, graphs = built
    want, got = _expected(graphs), defaultdict(dict)
    for r in communities.best_partition(spark, base, f"{tmp_path}/scores").collect():
        got[r.graph_id, r.run, r.score][r.node_id] = r.community
    assert len(got) == len(want)
    for (g, run, score), members in got.items():
        usable = brute.clean_edges(graphs[g])[1]
        runs = {"map_equation": want[g]["modules"]} | {f"labels_{n}": brute.label_propagation(usable, n) for n in communities.ROUNDS}
        scores = {name: round(modularity(usable, group), 9) for name, group in runs.items()}
        assert score == pytest.approx(max(scores.values()), abs=2e-9) and members == runs[run]
        assert scores[run] == pytest.approx(score, abs=2e-9)
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 6 * len(want)


def test_report_splits_the_edge_weight(spark, built):
    base, graphs = built
    want, total = _expected(graphs), Counter()
    rows = communities.community_report(spark, base).collect()
    for r in rows:
        total[r.graph_id] += r.inner + r.cut / 2
        assert r.conductance is None or 0 <= r.conductance <= 1
        modules, rate = want[r.graph_id]["modules"], want[r.graph_id]["x"]
        members = [v for v, m in modules.items() if m == r.module]
        assert r.vertices == len(members) and r.hub == min(members, key=lambda v: (-round(rate[v], 12), v))
    for g in want:
        assert total[g] == pytest.approx(sum(brute.clean_edges(graphs[g])[0].values()))


def test_communities_are_followed_from_month_to_month(spark, tmp_path):
    # Two triangles in January. In February one goes on with a new member, the other one is gone.
    months = {1: [(1, 2), (2, 3), (3, 1), (11, 12), (12, 13), (13, 11)], 2: [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (21, 22)],
              4: [(1, 2)]}
    rows = [(7, s, d, 1.0, dt.datetime(2026, m, 5)) for m, edges in months.items() for s, d in edges]
    spark.createDataFrame(rows, "graph_id long, src long, dst long, weight double, observed_at timestamp").write.parquet(f"{tmp_path}/links.parquet")
    spark.createDataFrame([], "graph_id long, node_id long, name string, added_at timestamp").write.parquet(f"{tmp_path}/nodes.parquet")
    spark.createDataFrame([(7, "t", False, None, None, 6, dt.datetime(2026, 1, 1))], "graph_id long, title string, directed boolean, "
                          "tele double, err_factor double, label_rounds int, created_at timestamp").write.parquet(f"{tmp_path}/graph_catalog.parquet")
    got = communities.community_tracking(spark, str(tmp_path)).collect()
    of = defaultdict(list)
    for r in got:
        of[r.month.month].append(r)
    assert {m: sum(r.size for r in found) for m, found in of.items()} == {1: 6, 2: 6, 4: 2}
    assert all(r.previous is None and not r.continues for m in (1, 4) for r in of[m])
    carried = [(r.month, r.previous) for r in got if r.continues]
    assert len(carried) == len(set(carried)) == 1
    assert all(r.shared == 0 for r in of[2] if r.previous is None)


def test_agreement_matches_pairs_of_vertices(spark):
    rng = random.Random(2)
    rows = [(k, v, rng.randrange(k + 1), rng.randrange(3)) for k in range(5) for v in range(3 * k + 1)]
    rows += [(9, v, v % 4, 10 - v % 4) for v in range(20)]
    got = {r.k: r for r in quality.partition_agreement(spark.createDataFrame(rows, "k int, v int, a int, b int"), ["k"]).collect()}
    for k in got:
        pairs = list(itertools.combinations([(a, b) for j, _, a, b in rows if j == k], 2))
        a, b = [x[0] == y[0] for x, y in pairs], [x[1] == y[1] for x, y in pairs]
        expected = sum(a) * sum(b) / max(len(pairs), 1)
        top, most = sum(x and y for x, y in zip(a, b)) - expected, (sum(a) + sum(b)) / 2 - expected
        assert got[k].agreement == pytest.approx(top / most if abs(most) > 1e-12 else 1.0) and got[k].same == (a == b)
