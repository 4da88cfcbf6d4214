"""Exact n-gram Jaccard join of documents over a token-group matrix.

A document is the set of its distinct word shingles. Shingles are ordered by how
often the corpus holds them, rare ones first. A document that shares none of its
first ``n - ceil(0.8 n) + 1`` shingles with another one can't reach a Jaccard
similarity of 0.8 with it, so only those few go into the matrix.

1. Groups. Each shingle belongs to the group of the smallest document that holds
   it, so similar documents meet in one group. The shingles of a group are its
   token union.
2. Bound. A document opens a group only if its rare shingles meet the group's
   union; with any other group its overlap stays below the threshold.
3. Open. Within an opened group, parity sketches of the sets give a lower bound of
   each pair's difference. Only pairs below the allowed difference leave the group.
4. Check. The texts of these pairs are compared exactly, first each member's nearest
   pair, then all pairs whose ends are not yet in one family.

Equal sets are joined first and take part once, however many copies there are.
The order of shingles comes from one fixed-size table of counters over the whole
corpus; it decides how much work there is, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.blocks import by_block, deal, whole_blocks
from graphloom.llm.text import mix, read_table, shingles, slices
from graphloom.operators.components import connected_components
from graphloom.session import cut_lineage

# Counters of the shingle frequency table (a power of two) and the parts it travels in.
COUNTERS = 1 << 23
PARTS = 64
# Members of a group that one task compares with each other; larger groups are dealt
# out as pairs of blocks.
BLOCK = 2048


def shingle_ranks(docs: DataFrame, width: int) -> bytes:
    """One byte per counter: 0 for shingles of usual frequency, more for commoner ones.

    The table has a fixed size at every size of the corpus. Counters are compared
    with their mean load, so a rank says how much a shingle stands out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = [s for s in shingles(texts, width) if len(s)]
                if found:
                    np.add.at(seen, _counter(np.concatenate(found)), 1)
        for part, block in enumerate(seen.reshape(PARTS, -1)):
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "seen": [pa.compress(block.tobytes(), "zstd", asbytes=True)]}
            )

    def add(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS // PARTS, np.int64)
        for frame in rows:
            for packed in frame["seen"]:
                total += np.frombuffer(pa.decompress(packed, total.nbytes // 2, "zstd"), np.uint32)
        packed = pa.compress(total.tobytes(), "zstd", asbytes=True)
        yield pd.DataFrame({"part": [key[0]], "seen": [packed]})

    parts = (
        docs.select("text")
        .mapInArrow(count, "part long, seen binary")
        .groupBy("part")
        .applyInPandas(add, "part long, seen binary")
        .collect()
    )
    size = COUNTERS // PARTS

    def total(packed: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(packed, size * 8, "zstd"), np.int64)

    # One part is open at a time, since all of them take many times the room of the ranks.
    load = sum(int(total(row.seen).sum()) for row in parts) / COUNTERS
    usual = load + 4 * np.sqrt(load) + 4
    ranks = np.zeros((PARTS, size), np.uint8)
    for row in parts:
        ranks[row.part] = np.minimum(np.ceil(8 * np.log2(np.maximum(total(row.seen), usual) / usual)), 255)
    return ranks.tobytes()


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _parity_sketch(tokens: np.ndarray) -> bytes:
    """Parity of the tokens in each of at least 2n cells: two sketches differ in at
    most as many cells as the sets have different tokens."""
    cells = 1 << max(6, int(2 * len(tokens) - 1).bit_length())
    hits = np.bincount((mix(tokens) % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((hits & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    while len(sketch) > words:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def shingle_sets(docs: DataFrame, width: int, percent: int, ranks: bytes) -> DataFrame:
    """Per document: set size, 128-bit name of the set, its rare shingles and its sketch."""
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = "doc_id long, n long, set_a long, set_b long, rare array<long>, sketch binary"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            ids = batch.column("doc_id")
            for texts in slices(batch.column("text")):
                sizes, names_a, names_b, rare, sketches = [], [], [], [], []
                for s in shingles(texts, width):
                    n = len(s)
                    sizes.append(n)
                    names_a.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                    names_b.append(int(mix(s ^ np.uint64(n)).sum(dtype=np.uint64).view(np.int64)))
                    order = np.argsort(rank[_counter(s)], kind="stable")
                    rare.append(s[order[: n - -(-percent * n // 100) + 1]].view(np.int64))
                    sketches.append(_parity_sketch(s) if n else b"")
                ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rare), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(names_a, pa.int64()), pa.array(names_b, pa.int64()), lists,
                     pa.array(sketches, pa.binary())],
                    ["doc_id", "n", "set_a", "set_b", "rare", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _open_block(percent: int, nearest: bool):
    """Pairs of one opened group that the sketches can't rule out and that lie in different
    families; with ``nearest`` only the nearest one of each member."""

    def close_pairs(rows: pd.DataFrame) -> tuple[list[int], list[int]]:
        rows = rows.sort_values("n", kind="stable")
        ids, n, side = (rows[c].to_numpy() for c in ("doc_id", "n", "side"))
        family = rows["family"].to_numpy()
        opened, here = [set(g) for g in rows["groups"]], rows["grp"].iloc[0]
        words = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
        by_length: dict[int, np.ndarray] = {}
        left, right = [], []
        reach = np.searchsorted(n, n * 100 // percent, "right")
        for i in range(len(ids) - 1):
            if reach[i] <= i + 1:
                continue
            size = len(words[i])
            if size not in by_length:
                by_length[size] = np.stack(
                    [_folded(w, size) if len(w) >= size else np.zeros(size, np.uint64) for w in words]
                )
            rest = by_length[size][i + 1 : reach[i]]
            apart = np.bitwise_count(rest ^ words[i]).sum(axis=1, dtype=np.int64)
            both = n[i + 1 : reach[i]] + n[i]
            near = apart * (100 + percent) <= both * (100 - percent)
            near &= (side[i + 1 : reach[i]] != side[i]) | (side[i] == 0)
            near &= family[i + 1 : reach[i]] != family[i]
            if nearest and near.any():
                near = np.arange(len(near)) == np.where(near, apart / both, np.inf).argmin()
            # A pair that opens several groups together leaves the first of them only.
            hits = [k for k in (np.flatnonzero(near) + i + 1).tolist() if nearest or min(opened[i] & opened[k]) == here]
            left += [ids[i]] * len(hits)
            right += ids[hits].tolist()
        return left, right

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in whole_blocks(batches):
            left, right = [], []
            for rows in blocks:
                a, b = close_pairs(rows)
                left += a
                right += b
            a, b = np.array(left, np.int64), np.array(right, np.int64)
            both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["u", "v"])

    return run


def opened_groups(sets: DataFrame) -> DataFrame:
    """The members of each group that more than one document opens, dealt into blocks."""
    rare = sets.select(F.explode("rare").alias("token"), "doc_id")
    matrix = (
        rare.groupBy("token")
        .agg(F.collect_list("doc_id").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.array_min("members").alias("grp"), F.explode("members").alias("doc_id"))
        .distinct()
    )
    matrix = cut_lineage(matrix)
    members = matrix.groupBy("doc_id").agg(F.collect_list("grp").alias("groups"))
    members = members.join(sets.select("doc_id", "n", "sketch").dropDuplicates(["doc_id"]), "doc_id")
    opened = deal(matrix, ["grp"], "doc_id", BLOCK).join(members, "doc_id")
    return opened.select("block", "side", "grp", "doc_id", "n", "sketch", "groups")


def candidate_pairs(opened: DataFrame, families: DataFrame | None, percent: int) -> DataFrame:
    """Pairs (u > v) that may reach the threshold and lie in different ``families``.

    Without families it is each member's nearest pair of a group only: enough to join most
    of a large family, so that its many other pairs need no check.
    """
    if families is None:
        rows = opened.withColumn("family", F.col("doc_id"))
    else:
        known = families.select(F.col("u").alias("doc_id"), "component")
        rows = opened.join(known, "doc_id", "left").withColumn("family", F.coalesce("component", "doc_id"))
        rows = rows.drop("component")
    pairs = by_block(rows).mapInArrow(_open_block(percent, families is None), "u long, v long")
    return pairs.distinct() if families is None else pairs


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose texts have 100 * intersection >= percent * union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for t in slices(batch.column(c)) for s in shingles(t, width)] for c in ("text_u", "text_v")]
            keep = []
            for a, b in zip(*sets):
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (
        pairs.join(texts.toDF("u", "text_u"), "u")
        .join(texts.toDF("v", "text_v"), "v")
        .select("u", "v", "text_u", "text_v")
        .mapInArrow(check, "u long, v long")
    )


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when their shingle sets have 100 * intersection >= percent *
    union; ``component_id`` is the smallest doc_id that links reach. Null, empty
    and blank texts have an empty set, link with nothing and are their own
    component. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = cut_lineage(shingle_sets(docs, width, percent, shingle_ranks(docs, width)))
    names = ["set_a", "set_b", "n"]
    first = sets.filter("n > 0").groupBy(*names).agg(F.min("doc_id").alias("first"))
    first = cut_lineage(first)
    distinct = sets.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    opened = opened_groups(distinct)
    links = cut_lineage(confirmed_pairs(cut_lineage(candidate_pairs(opened, None, percent)), docs, width, percent))
    rest = cut_lineage(candidate_pairs(opened, connected_components(links), percent))
    linked = connected_components(links.unionByName(confirmed_pairs(rest, docs, width, percent)))
    classes = first.join(linked.withColumnRenamed("u", "first"), "first", "left")
    return sets.join(classes, names, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "first", "doc_id").alias("component_id"),
    )


def document_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate families of all documents: five-word shingles, similarity 0.8 or more."""
    return similar_documents(read_table(spark, base_dir, "documents"))


def one_per_family(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id names its family; a repeated doc_id stays once."""
    families = similar_documents(docs, width, percent).filter("doc_id = component_id").select("doc_id")
    return docs.join(families, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
