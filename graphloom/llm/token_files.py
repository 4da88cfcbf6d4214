"""Token ids of a corpus in files of compressed planes.

A dataset is a folder of Parquet part files; each row is a chunk of at most
``CHUNK`` ids of consecutive documents. The ids of a chunk are transposed: plane k
holds byte (or bit) k of every id, so that like bits lie side by side, and each
plane is compressed with zstandard by itself. Beside the planes a row holds the
chunk index: its part and number, its size, and the documents that begin in it with
their places and sizes. Parts and chunks follow ascending document ids. Spark writes
the files, so a lost executor costs a repeated task and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.encoding import encoder, le32, vocabulary
from graphloom.llm.text import read_table, slices
from graphloom.session import scratch_path

CHUNK = 1 << 17
CHUNKS = (
    "part long, chunk long, n_ids long, width int, bits boolean, planes array<binary>, "
    "docs array<struct<doc_id:long,at:long,n_tokens:long>>"
)


def to_planes(ids: np.ndarray, width: int, bits: bool) -> list[bytes]:
    """The ids' bytes by place, or their bits by place, each plane compressed."""
    cells = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    if bits:
        cells = np.unpackbits(cells, axis=1, bitorder="little")
        planes = [np.packbits(c, bitorder="little") for c in cells.T]
    else:
        planes = [np.ascontiguousarray(c) for c in cells.T]
    packer = zstandard.ZstdCompressor(level=1)
    return [packer.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n: int, width: int, bits: bool) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    opener = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(opener.decompress(p), np.uint8) for p in planes]
    cells = np.zeros((n, 4), np.uint8)
    if bits:
        table = np.stack([np.unpackbits(p, count=n, bitorder="little") for p in raw], axis=1)
        cells[:, :width] = np.packbits(table, axis=1, bitorder="little")
    else:
        cells[:, :width] = np.stack(raw, axis=1)
    return cells.view("<u4").ravel()


def write_token_files(
    docs: DataFrame, path: str, vocabulary_json: str, end_id: int, keeps_space: bool = False, bits: bool = False
) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order."""
    text = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk = TaskContext.get().partitionId(), 0
        waiting, size, begun = [], 0, []

        def close(ids: np.ndarray) -> pa.RecordBatch:
            width = 4 if len(ids) and int(ids.max()) > 0xFFFF else 2
            row = {"part": part, "chunk": chunk, "n_ids": len(ids), "width": width, "bits": bits,
                   "planes": to_planes(ids, width, bits), "docs": begun}
            return pa.RecordBatch.from_pylist([row], _CHUNK_TYPE)

        encode = encoder(text.value, end_id, keeps_space).encode
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for texts in slices(batch.column("text")):
                ids, bounds = encode(texts)
                at = 0
                while at < len(texts):
                    # The documents that begin in the open chunk; the last one may run on.
                    end = min(int(np.searchsorted(bounds, bounds[at] + CHUNK - size, "left")), len(texts))
                    begun += [
                        {"doc_id": doc_ids[texts.first + k], "at": size + int(bounds[k] - bounds[at]),
                         "n_tokens": int(bounds[k + 1] - bounds[k])}
                        for k in range(at, end)
                    ]
                    waiting.append(ids[bounds[at] : bounds[end]])
                    size += int(bounds[end] - bounds[at])
                    at = end
                    while size >= CHUNK:
                        joined = np.concatenate(waiting)
                        yield close(joined[:CHUNK])
                        waiting, size, begun, chunk = [joined[CHUNK:]], size - CHUNK, [], chunk + 1
        if size:
            yield close(np.concatenate(waiting))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNKS).write.parquet(path)


_CHUNK_TYPE = pa.schema(
    [("part", pa.int64()), ("chunk", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
     ("bits", pa.bool_()), ("planes", pa.list_(pa.binary())),
     ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64())])))]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document: its ids as little-endian 32-bit
    integers, and how many ids all documents before it have."""
    table = spark.read.schema(CHUNKS).parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row per written part file: the running sum over them is small at any size.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], row["width"], row["bits"])
                rows, first = [], row["docs"][0]["at"] if row["docs"] else len(ids)
                if first:  # the end of a document that began in an earlier chunk
                    rows.append((None, None, 0, le32(ids[:first])))
                for d in row["docs"]:
                    rows.append((d["doc_id"], d["n_tokens"], d["at"], le32(ids[d["at"] : d["at"] + d["n_tokens"]])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(rows), pa.int64()), pa.array([row["chunk"]] * len(rows), pa.int64())]
                    + [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["part", "chunk", "doc_id", "n_tokens", "at", "ids"],
                )

    runs = table.mapInArrow(split, "part long, chunk long, doc_id long, n_tokens long, at long, ids binary")
    place = F.col("chunk") * CHUNK + F.col("at")
    whole = F.length("ids") == 4 * F.col("n_tokens")
    complete = runs.filter(whole).select("part", "doc_id", "n_tokens", place.alias("place"), "ids")
    # Documents that cross a chunk's end: their pieces follow each other within the part.
    cut = runs.filter(~F.coalesce(whole, F.lit(False))).withColumn("place", place)
    owner = F.last("doc_id", ignorenulls=True).over(Window.partitionBy("part").orderBy("place"))
    joined = (
        cut.withColumn("owner", owner)
        .groupBy("part", F.col("owner").alias("doc_id"))
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.min("place").alias("place"),
            F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("runs"),
        )
        .withColumn("ids", F.aggregate("runs", F.lit(b""), lambda all_, run: F.concat(all_, run["ids"])))
        .select(complete.columns)
    )
    return complete.unionByName(joined).join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def stored_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the word-level ids of all documents to token files and describe what they hold.

    A null or empty text is its end id 1 alone; an empty table gives no rows.
    """
    with open(vocabulary_path or vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary_json = f.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, vocabulary_json, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
