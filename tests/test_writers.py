"""Text files are read back: one file per key, with its lines in order."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from graphloom.sources import writers


def test_one_ordered_text_file_per_key(spark, tmp_path):
    rows = spark.range(30_000).selectExpr("id % 3 as graph_id", "id as node_id", "id % 7 as module").repartition(8)
    lines = writers.membership_lines(rows, ["graph_id"], "node_id", "module", by_group=True)
    out = tmp_path / "text"
    writers.write_lines(lines, str(out), ["graph_id"], ["line_no"])
    for g in range(3):
        (file,) = Path(out, f"graph_id={g}").glob("part-*")
        want = sorted((i % 7, i) for i in range(g, 30_000, 3))
        assert file.read_text().splitlines() == [f"{i} {m}" for m, i in want]


def test_an_existing_folder_is_never_replaced(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        writers.write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"
