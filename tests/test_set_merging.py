"""Merging within one graph's set of pairs, against plain greedy merging and recomputed code lengths."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pandas as pd
import pytest

from graphloom.operators.certified import replay
from graphloom.operators.small_graphs import mutual_merges
from tests import brute

TAU = 0.15


def _graph(seed: int, weighted: bool, hub: bool):
    rng = random.Random(seed)
    edges = {}
    for v in range(1, 25):
        for u in rng.sample(range(1, 25), 2) + [1] * hub:
            if u != v:
                edges[v, u] = edges[u, v] = rng.random() + 0.1 if weighted else 1.0
    vertices = sorted({v for e in edges for v in e})
    return vertices, edges, brute.pagerank(vertices, edges, TAU, 20.0)[0]


def _codelength(vertices, edges, x, module):
    """(code length, module table) of a partition, from the edges."""
    out = defaultdict(float)
    for (s, _), w in edges.items():
        out[s] += w
    stats = defaultdict(lambda: [0, 0.0, 0.0])
    for v in vertices:
        stats[module[v]][0] += 1
        stats[module[v]][1] += x[v]
    for (s, d), w in edges.items():
        if module[s] != module[d]:
            stats[module[s]][2] += x[s] * w / out[s]
    n_all, entropy = len(vertices), sum(brute.plogp(x[v]) for v in vertices)
    table = {
        m: (n, p, w, TAU * (n_all - n) / (n_all - 1) * p + (1 - TAU) * w) for m, (n, p, w) in stats.items()
    }
    if len(table) == 1:
        return -entropy, table
    terms = sum(-2 * brute.plogp(q) + brute.plogp(p + q) for _, p, _, q in table.values())
    return terms + brute.plogp(sum(s[3] for s in table.values())) - entropy, table


def _pairs(vertices, edges, x, complete):
    out, flow = defaultdict(float), defaultdict(float)
    for (s, _), w in edges.items():
        out[s] += w
    for (s, d), w in edges.items():
        flow[min(s, d), max(s, d)] += x[s] * w / out[s]
    length, table = _codelength(vertices, edges, x, {v: v for v in vertices})
    rows = [
        {"graph_id": 1, "m1": a, "m2": b, "w1221": w, "c1": a in complete, "c2": b in complete,
         **dict(zip(("n1", "p1", "w1", "q1"), table[a])), **dict(zip(("n2", "p2", "w2", "q2"), table[b]))}
        for (a, b), w in flow.items() if a in complete or b in complete
    ]
    frame = pd.DataFrame(rows).assign(
        q_sum=sum(s[3] for s in table.values()), codelength=length, tau=TAU, modules=len(vertices),
        prob_sum=sum(brute.plogp(x[v]) for v in vertices), n_vertices=len(vertices),
        out_k=None, out_m1=None, out_m2=None,
    )
    return frame, length


def _partition(vertices, result):
    renamed = result[result["kind"] == "map"]
    module = dict(zip(renamed["module"].astype(int), renamed["a"].astype(int)))
    return {v: module.get(v, v) for v in vertices}


def _first_pair(vertices, edges, x):
    """The pair whose merge shortens the code most, found by trying all of them."""
    keys = []
    for a, b in {(min(e), max(e)) for e in edges}:
        length, _ = _codelength(vertices, edges, x, {v: a if v == b else v for v in vertices})
        keys.append((length, a, b))
    low = min(keys)[0]
    return min((a, b) for length, a, b in keys if length < low + 1e-11)


@pytest.mark.parametrize("weighted", [True, False])
@pytest.mark.parametrize("seed", range(6))
def test_whole_graph_in_the_set_gives_plain_greedy_merging(seed, weighted):
    vertices, edges, x = _graph(seed, weighted, hub=False)
    frame, _ = _pairs(vertices, edges, x, set(vertices))
    b1, b2 = _first_pair(vertices, edges, x)
    result = replay(frame.assign(b1=b1, b2=b2))
    want, length = brute.greedy_mapeq(vertices, edges, x, TAU)
    assert math.isclose(result[result["kind"] == "state"]["cl"].iloc[0], length, rel_tol=1e-9)
    assert _partition(vertices, result) == want


@pytest.mark.parametrize("hub", [True, False])
@pytest.mark.parametrize("seed", range(6))
def test_partly_known_modules_keep_the_code_length_exact(seed, hub):
    vertices, edges, x = _graph(seed, True, hub)
    complete = set(random.Random(seed).sample(vertices[1:], 14))
    frame, start = _pairs(vertices, edges, x, complete)
    b1, b2 = _first_pair(vertices, edges, x)
    if not ((frame["m1"] == b1) & (frame["m2"] == b2)).any():
        pytest.skip("the best pair has no complete module here")
    result = replay(frame.assign(b1=b1, b2=b2), certified=False)
    told = result[result["kind"] == "state"]["cl"].iloc[0]
    real, _ = _codelength(vertices, edges, x, _partition(vertices, result))
    assert math.isclose(told, real, rel_tol=1e-9)
    assert real <= start + 1e-12
    assert (result[result["kind"] == "merge"]["dl"].astype(float) <= 0).all()


@pytest.mark.parametrize("hub", [True, False])
@pytest.mark.parametrize("seed", range(6))
def test_mutual_rounds_merge_best_pairs_and_keep_the_code_length_exact(seed, hub):
    vertices, edges, x = _graph(seed, True, hub)
    frame, start = _pairs(vertices, edges, x, set(vertices))
    row = frame.iloc[0]
    found, rest, sizes = mutual_merges(frame.assign(terms=start + row.prob_sum - brute.plogp(row.q_sum)), 3)
    assert sum(k for k, _ in sizes) == len(found) and sizes[0][1] == len(vertices)
    assert found[0][:2] == _first_pair(vertices, edges, x)
    parent = {b: a for a, b, *_ in found}
    module = {}
    for v in vertices:
        module[v] = v
        while module[v] in parent:
            module[v] = parent[module[v]]
    real, table = _codelength(vertices, edges, x, module)
    assert math.isclose(found[-1][3], real, rel_tol=1e-9) and real <= start
    assert found[-1][5] == len(table) == len(vertices) - len(found)
    flows = {(min(module[s], module[d]), max(module[s], module[d])) for s, d in edges if module[s] != module[d]}
    assert set(zip(rest["m1"], rest["m2"])) == flows
    for end in "12":
        for m, *stats in rest[[f"{c}{end}" for c in "mnpwq"]].itertuples(index=False):
            assert stats == pytest.approx(table[m])
