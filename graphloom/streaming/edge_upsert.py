"""An edge table kept current from the change feed, in batch or as a stream.

The table is a folder of versions; each applied batch of changes writes its deciding
changes as a new version and then a commit that names its folder, so a stopped job resumes
from the last committed version and never reads what it left unfinished. Readers merge the
changes into the last whole version; after ``CHANGE_VERSIONS`` of them the table is
written whole again. The state keeps per edge the key of its deciding change, which makes
applying a batch twice, or out of order, give the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import changes as ch
from graphloom.session import file_stream, scratch_path
from graphloom.sources.tables import table_pattern

# Versions of changes alone that readers merge before the table is written whole again.
CHANGE_VERSIONS = 50


class EdgeTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _current(self) -> list:
        """Commits (version, folder) of the last whole version and of the changes since; empty without a table."""
        try:
            commits = self.spark.read.parquet(f"{self.path}/commits")
        except AnalysisException:
            return []
        whole = commits.filter(F.col("folder").startswith("v")).agg(F.max("version")).first()[0]
        return commits.filter(F.col("version") >= whole).orderBy("version").collect()

    def state(self) -> DataFrame:
        whole, *changes = (f"{self.path}/{c.folder}" for c in self._current())
        state = self.spark.read.parquet(whole)
        return ch.merge_state(state, self.spark.read.parquet(*changes)) if changes else state

    def create(self, edges: DataFrame, key_type: str) -> None:
        """Start from ``edges`` unless the table exists; ``key_type`` is that of the changes to come."""
        if not self._current():
            self._commit(0, "v", ch.edge_state(edges, key_type))

    def quarantine(self) -> DataFrame | None:
        """Changes that could not be applied, each once; None before the first batch."""
        try:
            return self.spark.read.parquet(f"{self.path}/quarantine")
        except AnalysisException:
            return None

    def apply(self, link_changes: DataFrame) -> None:
        """Apply a batch of raw change rows; invalid ones go to the quarantine folder."""
        normalized = ch.normalized_changes(link_changes)
        bad = normalized.filter(F.col("reason").isNotNull()).select("change_id", "graph_id", "reason")
        known = self.quarantine()
        if known is not None:
            bad = bad.join(known.select("change_id"), "change_id", "left_anti")
        bad.write.mode("append").parquet(f"{self.path}/quarantine")
        current, decided = self._current(), ch.deciding_changes(normalized)
        if len(current) > CHANGE_VERSIONS:
            self._commit(current[-1].version + 1, "v", ch.merge_state(self.state(), decided))
        else:
            self._commit(current[-1].version + 1, "c", decided)

    def live(self) -> DataFrame:
        return ch.live_edges(self.state())

    def _commit(self, version: int, kind: str, state: DataFrame) -> None:
        """Write a version: the whole table (kind v) or changes alone (kind c)."""
        folder = f"{kind}{version:08d}-{uuid.uuid4().hex}"
        state.write.parquet(f"{self.path}/{folder}")
        commit = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def stream_changes(spark: SparkSession, source: str, table: EdgeTable, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Read the change feed as a stream and upsert each micro-batch into ``table``.

    ``source`` is a path pattern that matches Parquet files or folders of part files.

    Runs until all available input is processed; progress is kept in
    ``checkpoint`` so a restarted stream continues where it stopped, and files
    already processed are not read again.
    """
    query = (
        file_stream(spark, source, files_per_batch).writeStream.foreachBatch(lambda batch, _epoch: table.apply(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_edge_upsert(spark, base_dir, table_dir: str | None = None):
    """The merged edges of the stored graphs kept current by the streamed change feed."""
    from graphloom.plans.table_graphs import TableGraphs

    root = table_dir or scratch_path(spark, "edge-table")
    table = EdgeTable(spark, f"{root}/table")
    source = table_pattern(base_dir, "link_changes")
    table.create(TableGraphs(spark, base_dir).merged_edges, ch.key_type(spark.read.parquet(source)))
    stream_changes(spark, source, table, f"{root}/stream-checkpoint")
    return table.live()
