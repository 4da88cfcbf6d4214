"""Weekly mixing counted from a stream equals a count over all rows, also after a stop."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from graphloom.plans.table_graphs import TableGraphs
from graphloom.streaming.group_mixing import streaming_group_mixing

LINK = "graph_id bigint, src bigint, dst bigint, weight double, observed_at timestamp_ntz"


def _expected(tg):
    groups = {}
    for r in tg.reference_partitions.collect():
        groups.setdefault((r.graph_id, r.scheme), {})[r.node_id] = r.group_id
    found = {}
    for r in tg.valid_links.collect():
        day = r.observed_at.date()
        for (graph, scheme), group in groups.items():
            if graph == r.graph_id:
                a, b = group.get(r.src), group.get(r.dst)
                kind = "unlisted" if a is None or b is None else "inside" if a == b else "across"
                found.setdefault((graph, scheme, day - timedelta(day.weekday())), Counter())[kind] += 1
    return {key: (n["inside"], n["across"], n["unlisted"]) for key, n in found.items()}


def _found(df):
    rows = df.collect()
    for r in rows:
        grouped = r.inside + r.across
        assert r.inside_share == (pytest.approx(r.inside / grouped) if grouped else None)
    found = {(r.graph_id, r.scheme, r.week): (r.inside, r.across, r.unlisted) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_equals_count_over_all_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert _found(streaming_group_mixing(spark, base)) == _expected(TableGraphs(spark, base))


def test_goes_on_after_a_stop_and_counts_copies_once(spark, tmp_path):
    base, state = str(tmp_path), str(tmp_path / "state")
    spark.createDataFrame(
        [(1, "teams", 1, 10), (1, "teams", 2, 10), (1, "teams", 3, 20)],
        "graph_id bigint, scheme string, node_id bigint, group_id bigint",
    ).write.parquet(f"{base}/groupings.parquet")

    def arrive(name, *links):
        rows = [(1, src, dst, 1.0, datetime(2026, 3, day)) for src, dst, day in links]
        spark.createDataFrame(rows, LINK).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")

    arrive("links_backup", (1, 2, 2), (3, 3, 3))  # a neighbouring table that must not be read
    arrive("links", (1, 2, 2), (1, 3, 8), (1, 4, 9))
    monday, next_monday = datetime(2026, 3, 2).date(), datetime(2026, 3, 9).date()
    first = {(1, "teams", monday): (1, 1, 0), (1, "teams", next_monday): (0, 0, 1)}
    assert _found(streaming_group_mixing(spark, base, state)) == first
    assert _found(streaming_group_mixing(spark, base, state)) == first
    arrive("links", (1, 2, 2), (3, 3, 3))
    assert _found(streaming_group_mixing(spark, base, state)) == first | {(1, "teams", monday): (2, 1, 0)}


def test_small_files_share_a_batch(spark, tmp_path):
    base, state = str(tmp_path), str(tmp_path / "state")
    spark.createDataFrame(
        [(1, "teams", 1, 10)], "graph_id bigint, scheme string, node_id bigint, group_id bigint"
    ).write.parquet(f"{base}/groupings.parquet")
    links = spark.createDataFrame([(1, 1, k, 1.0, datetime(2026, 3, 2)) for k in range(1, 7)], LINK)
    links.repartition(3).write.parquet(f"{base}/links.parquet")
    assert _found(streaming_group_mixing(spark, base, state)) == {(1, "teams", datetime(2026, 3, 2).date()): (1, 0, 5)}
    assert spark.read.parquet(f"{state}/commits").count() == 1
