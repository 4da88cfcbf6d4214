"""Packing of token sequences into training windows by multiway differencing.

A document's ids are cut into full windows and a rest of a few smaller pieces. The
rests are dealt into groups of bounded size. Within a group, each piece starts as a
partial partition over all windows, with one window filled. The two partitions with
the largest imbalance are merged again and again, the fullest windows of one upon
the emptiest of the other, until one partition is left. Its windows are nearly
equal. If the fullest one is over capacity, there is one more window and the group
is partitioned anew.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.encoding import encoder, le32, vocabulary
from graphloom.llm.text import read_table, slices
from graphloom.session import cut_lineage

# Windows' worth of ids, full ones included, that one group gets on average.
GROUP_WINDOWS = 2048


def partition(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Window of each piece, and the size of the fullest window."""
    heap, merges = [], []
    for item, length in enumerate(lengths.tolist()):
        heap.append((-length, item))
    heapq.heapify(heap)
    filled: dict[int, np.ndarray] = {}

    def take() -> tuple[int, np.ndarray]:
        spread, node = heapq.heappop(heap)
        if node in filled:
            return node, filled.pop(node)
        alone = np.zeros(windows, np.int64)
        alone[-1] = -spread
        return node, alone

    while len(heap) > 1:
        (a, sums_a), (b, sums_b) = take(), take()
        sums = sums_a + sums_b[::-1]
        order = np.argsort(sums, kind="stable")
        node = len(lengths) + len(merges)
        merges.append((a, b, order.astype(np.int32)))
        filled[node] = sums[order]
        heapq.heappush(heap, (int(sums[order[0]] - sums[order[-1]]), node))
    root, sums = take()
    slots = {root: np.arange(windows)}
    for at in range(len(merges) - 1, -1, -1):
        a, b, order = merges[at]
        above = slots.pop(len(lengths) + at)
        for node, places in ((a, order), (b, windows - 1 - order)):
            slots[node] = np.empty(windows, np.int64)
            slots[node][places] = above
            if node < len(lengths):
                slots[node] = slots[node][-1:]
    return np.array([slots[item][-1] for item in range(len(lengths))], np.int64), int(sums[-1])


def token_pieces(docs: DataFrame, vocabulary_json: str, end_id: int, window: int) -> DataFrame:
    """Full windows and smaller rest pieces of each document's ids, the end id included."""
    text = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    smallest = max(window // 8, 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(text.value, end_id, True).encode
        for batch in batches:
            ids_of = batch.column("doc_id").to_pylist()
            for texts in slices(batch.column("text")):
                ids, bounds = encode(texts)
                raw, rows = memoryview(le32(ids)), []
                for k, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    at, size = begin, window
                    while at < end:
                        while size > smallest and end - at < size:
                            size //= 2
                        length = size if end - at >= size else end - at
                        crc = zlib.crc32(raw[4 * at : 4 * (at + length)])
                        rows.append((ids_of[texts.first + k], at - begin, length, crc, end - begin))
                        at += length
                values = np.array(rows, np.int64).reshape(-1, len(names))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in values.T.copy()], names)

    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def pack(
    docs: DataFrame, vocabulary_json: str, end_id: int = 0, window: int = 1024
) -> DataFrame:
    """One row per piece: where it lies in its document and in its training sequence.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset. Every
    id of ``docs`` (doc_id, text) lies in exactly one piece; no sequence has more than
    ``window`` ids. A null or empty text is its end id alone. An empty table gives no
    rows; other columns are ignored.
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary_json, end_id, window))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, -(-total // (GROUP_WINDOWS * window)))
    schema = f"{', '.join(f'{c} long' for c in pieces.columns)}, sequence_id long, offset long"

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="grp").sort_values(["length", "doc_id", "start"]).reset_index(drop=True)
        lengths = rows["length"].to_numpy()
        rest = lengths[lengths < window]
        windows = -(-int(rest.sum()) // window)
        place, fullest = np.zeros(0, np.int64), 0
        while len(rest):
            place, fullest = partition(rest, windows)
            if fullest <= window:
                break
            windows += 1
        full = windows + np.arange(len(lengths) - len(rest))
        rows["sequence_id"] = np.concatenate([place, full]) + (key[0] << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows

    grp = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("grp")
    return pieces.select("*", grp).groupBy("grp").applyInPandas(fill, schema)


def packed_documents(
    spark: SparkSession, base_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """All documents packed into sequences of at most 1024 byte-level ids, end id 0."""
    with open(vocabulary_path or vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        return pack(read_table(spark, base_dir, "documents"), f.read())
