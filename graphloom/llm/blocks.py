"""Comparing the members of groups with each other in tasks of bounded size.

A group of up to ``size`` members is one block. A larger one is dealt into parts by a
hash, and each pair of parts is a block of its own, so no task holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Adds ``block`` and ``side``: any two members of a group meet in one block.

    In a block with side 0 all members meet each other; else those of side 1 meet
    those of side 2. Groups with a single row are dropped.
    """
    parts = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1")
    parts = parts.select(*keys, F.ceil(F.col("n") / size).cast("int").alias("parts"))
    own, other = F.col("own"), F.col("other")
    return (
        rows.join(parts, keys)
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64(*keys, F.least(own, other), F.greatest(own, other)))
        .withColumn("side", F.when(own == other, 0).when(own < other, 1).otherwise(2))
        .drop("own", "other", "parts")
    )


def by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pd.DataFrame]]:
    """The blocks of batches that come sorted by block; a block may span batches."""
    kept = None
    for batch in batches:
        frame = batch.to_pandas()
        if not len(frame):
            continue
        frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
        closed = frame["block"].to_numpy() != frame["block"].iloc[-1]
        if closed.any():
            yield _split(frame[closed])
        kept = frame[~closed]
    if kept is not None:
        yield _split(kept)


def _split(frame: pd.DataFrame) -> list[pd.DataFrame]:
    keys = frame["block"].to_numpy()
    cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
    return [frame.iloc[a:b] for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
