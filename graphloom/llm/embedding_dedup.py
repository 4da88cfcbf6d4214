"""Near-duplicate embeddings by cross-polytope hashing.

A vector is padded to a power of two and rotated at random: three rounds of sign
flips, each followed by a fast Hadamard transform. Its hash is the nearest corner of
the cross-polytope, that is the coordinate with the largest size and its sign. A
table's bucket joins two such hashes. Each vector is stored in its own bucket and
also looks into the buckets of its next-best corners. Vectors that meet are compared
in double precision. A pair counts only in the first table and bucket where it meets,
so counts need no list of pairs. Equal vectors are stored once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.blocks import by_block, deal, whole_blocks
from graphloom.llm.text import read_table
from graphloom.operators.components import connected_components
from graphloom.session import cut_lineage

TABLES = 6
BLOCK = 1024


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``x`` (a power of two wide) after three random sign flips and Hadamard transforms."""
    n, d = x.shape
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, d)):
        x, half = x * signs, 1
        while half < d:
            pairs = x.reshape(n, d // (2 * half), 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
    return x


def buckets(x: np.ndarray) -> np.ndarray:
    """Buckets of each row per table: its own, and the two with one next-best corner."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    found = np.empty((len(x), TABLES, 3), np.int64)
    rows = np.arange(len(x))
    for table in range(TABLES):
        corners = []
        for part in range(2):
            turned = _rotated(x, 2 * table + part)
            size = np.abs(turned)
            best = size.argmax(axis=1)
            size[rows, best] = -1
            second = size.argmax(axis=1)
            corners.append([2 * c + (turned[rows, c] < 0) for c in (best, second)])
        (a, a2), (b, b2) = corners
        found[:, table] = np.stack([a * 2 * width + b, a2 * 2 * width + b, a * 2 * width + b2], axis=1)
    return found


def _vectors(column: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in column])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two vectors meet in a table: one's own bucket is among the other's."""
    own = a[:, None, 0] == b[None, :, 0]
    for k in (1, 2):
        own |= (a[:, None, k] == b[None, :, 0]) | (a[:, None, 0] == b[None, :, k])
    return own


def _links(rows: pd.DataFrame, x: np.ndarray, found: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per member: linked vectors that are counted here, and the smallest id they reach here."""
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    if not near.any():
        return np.zeros(len(x), np.int64), rows["vec_id"].to_numpy()
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    table, bucket, side = int(rows["tbl"].iloc[0]), rows["bucket"].iloc[0], rows["side"].to_numpy()
    own = found[:, table, 0]
    near &= (side[:, None] != side[None, :]) | (side[0] == 0)
    here = own == bucket
    both = here[:, None] & here[None, :]
    # Where only one of two is at home here, they may meet at the other's home as well;
    # the smaller bucket has the pair.
    back = (found[:, table, 1:] == bucket).any(axis=1)
    visits = here[:, None] & back[None, :] & ~here[None, :]
    returns = np.zeros_like(visits)
    for k in (1, 2):
        returns |= found[:, table, k][:, None] == own[None, :]
    visits &= ~returns | (own[None, :] > bucket)
    near &= both | visits | visits.T
    for earlier in range(table):
        near &= ~_meet(found[:, earlier], found[:, earlier])
    low = ids.copy()
    while near.any():
        reach = np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(low, reach)
        if (lower == low).all():
            break
        low = lower
    return near @ copies, low


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors of one label link if their cosine is at least ``least``. Rows without a
    label, and vectors that are null, empty, zero or hold null or non-finite numbers,
    link with nothing and stay. An empty table gives no rows; other columns are ignored.
    """
    x = F.col("embedding").cast("array<double>")
    valid = F.col("label").isNotNull() & F.coalesce(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0),
        F.lit(False),
    )
    names = [F.xxhash64(F.lit(k), "label", "embedding").alias(f"name{k}") for k in (1, 2)]
    usable = vectors.filter(valid).select("vec_id", "label", "embedding", *names)
    classes = usable.groupBy("name1", "name2").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding"),
    )
    classes = cut_lineage(classes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for width, rows in frame.groupby(frame["embedding"].map(len)):
                found = buckets(_vectors(rows["embedding"]))
                n = found[0].size if len(found) else 0
                yield pa.RecordBatch.from_pydict({
                    "vec_id": np.repeat(rows["vec_id"].to_numpy(), n),
                    "label": np.repeat(rows["label"].to_numpy().astype(np.int64), n),
                    "width": np.full(len(rows) * n, width, np.int64),
                    "tbl": np.tile(np.repeat(np.arange(TABLES), 3), len(rows)),
                    "bucket": found.ravel(),
                })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in whole_blocks(batches):
            blocks.sort(key=lambda rows: len(rows["embedding"].iloc[0]))
            for _, alike in groupby(blocks, key=lambda rows: len(rows["embedding"].iloc[0])):
                alike = list(alike)
                every = pd.concat(alike)
                x = _vectors(every["embedding"])
                found, at, out = buckets(x), 0, []
                for rows in alike:
                    part = slice(at, at + len(rows))
                    out.append(_links(rows, x[part], found[part], least))
                    at += len(rows)
                n, low = (np.concatenate(c) for c in zip(*out))
                hit = n > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every["vec_id"].to_numpy()[hit]), pa.array(n[hit]), pa.array(low[hit])], ["u", "n", "v"]
                )

    placed = classes.select("vec_id", "label", "embedding").mapInArrow(
        place, "vec_id long, label long, width long, tbl long, bucket long"
    )
    met = deal(cut_lineage(placed), ["label", "width", "tbl", "bucket"], "vec_id", BLOCK)
    met = met.join(classes.select("vec_id", "embedding", "copies"), "vec_id")
    met = by_block(met.select("block", "side", "tbl", "bucket", "vec_id", "copies", "embedding"))
    found = cut_lineage(met.mapInArrow(compare, "u long, n long, v long"))
    links = found.groupBy(F.col("u").alias("first")).agg(F.sum("n").alias("others"))
    reached = connected_components(found.select("u", "v")).withColumnRenamed("u", "first")
    firsts = classes.select("name1", "name2", F.col("vec_id").alias("first"), "copies")
    members = usable.select("vec_id", "name1", "name2").join(firsts, ["name1", "name2"])
    known = (
        members.join(links, "first", "left")
        .join(reached, "first", "left")
        .groupBy("vec_id")  # a repeated id has one answer
        .agg(
            F.max(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.min(F.coalesce("component", "first")).alias("component_id"),
        )
    )
    every = vectors.select("vec_id").join(known, "vec_id", "left")
    return every.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def vector_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate families of all embeddings: equal label, cosine 0.98 or more."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
