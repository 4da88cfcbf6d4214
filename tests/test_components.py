"""Connected components and positions within a group against plain versions."""

from __future__ import annotations

import random

import pytest
from graphloom.operators import components
from graphloom.operators.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 180)]
    star = [(500, k) for k in range(501, 560)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (901, 900), (900, 901)], "u long, v long").repartition(5)
    got = {r.u: r.component for r in connected_components(edges).collect()}
    want = {k: 100 for k in range(100, 181)} | {k: 500 for k in range(500, 560)} | {900: 900, 901: 900}
    assert got == want
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [0, 1000])
def test_components_are_the_same_by_rounds_and_in_one_task(spark, monkeypatch, limit):
    monkeypatch.setattr(components, "TASK_EDGES", limit)
    rng = random.Random(3)
    rows = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    want = {k: k for row in rows if row[0] != row[1] for k in row}
    for _ in want:
        for u, v in rows:
            if u != v:
                want[u] = want[v] = min(want[u], want[v])
    edges = spark.createDataFrame(rows, "u long, v long").repartition(4)
    found = connected_components(edges).collect()
    assert {r.u: r.component for r in found} == want and len(found) == len(want)
