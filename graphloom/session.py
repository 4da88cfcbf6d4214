"""Session-level helpers: checkpoint folder and broadcast policy."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a per-graph table (one row per graph or per merge of
# a round) is broadcast. Above it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000

# Size of the files that a stream reads in one batch. Small files share a batch, so the
# number of batches depends on how much there is, not on how it was cut into files.
BATCH_BYTES = 256 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` is used when it is set. Only
    a local-mode session without that setting gets a fresh temporary folder;
    on a cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of a path pattern as a stream, in batches of ``BATCH_BYTES`` or of so many files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(spark.read.parquet(source).schema).option(*limit).parquet(source)


def maybe_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast ``df`` if its proven row bound is small, else leave it to a shuffle join."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df


def materialize(df: DataFrame) -> DataFrame:
    """Cache ``df`` and compute it once; returns the cached frame."""
    df = df.persist()
    df.count()
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the checkpoint folder and continue from the files.

    Loop states that refer to the previous state, even cached, carry its whole
    plan; plans and their descriptions would grow with every round. The
    returned frame is a plain scan of a shared folder, so it is cheap to plan
    and survives the loss of executors. One job per cut.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "state")
    df.write.parquet(path)
    return spark.read.parquet(path)
