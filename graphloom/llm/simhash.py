"""Document fingerprints by signed votes of weighted term hashes.

Terms are the words of a text and its runs of three words. A word weighs the root of its
count, so that common words don't decide alone; a run weighs half a word. Each term's
128-bit hash votes with its weight for or against each bit, and the majority gives the
fingerprint. Texts with like terms get fingerprints that differ in few bits.

``within_radius`` finds all pairs of fingerprints in a Hamming radius: they are cut
into blocks, of which near fingerprints share several. Those that share one meet in a
bucket, and large buckets are cut further by a second and third shared block, very large
ones before they reach a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.text import Texts, mix, slices, word_hashes
from graphloom.session import cut_lineage

RUN, RUN_WEIGHT = 3, 0.5
# Of copies whose sets of five-word runs have a similarity of 0.8 or more, 97 % lie within this
# many bits (91 % of those up to 0.85); 99.9 % of unrelated texts are more than 36 apart.
RADIUS = 12
# Blocks that fingerprints within the radius share at least, and the size up to which a
# bucket is compared without a further cut.
SHARED, SMALL = 3, 1024
# Fingerprints of one bucket that go to one task at most.
LARGE = 2_000_000
_BIT = (2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1).astype(np.float32)


def _votes(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weights per byte place and byte value of the terms' 128-bit hashes."""
    wide = np.stack([terms, mix(terms + np.uint64(0x2545F4914F6CDD1D))], axis=1).view(np.uint8)
    places = wide.astype(np.int32) + np.arange(16, dtype=np.int32) * 256
    return np.bincount(places.ravel(), np.repeat(weights, 16), 4096)


def simhashes(texts: Texts) -> np.ndarray:
    """The 16 fingerprint bytes of each text; without words they are zero."""
    words, before = word_hashes(texts)
    runs = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
    runs = mix(runs)
    table = np.zeros((len(texts), 4096), np.float32)
    for row, (begin, end) in enumerate(zip(before[:-1], before[1:])):
        if end > begin:
            distinct, counts = np.unique(words[begin:end], return_counts=True)
            inside = runs[begin : max(end - RUN + 1, begin)]
            weights = np.concatenate([np.sqrt(counts), np.full(len(inside), RUN_WEIGHT)])
            table[row] = _votes(np.concatenate([distinct, inside]), weights)
    sums = table.reshape(len(texts), 16, 256) @ _BIT
    return np.packbits((sums > 0).reshape(len(texts), 128), axis=1)


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of each text as 32 hex digits; all zeros for null, empty and blank ones."""
    found = [row.tobytes().hex() for texts in slices(text) for row in simhashes(texts)]
    return pa.array(found, pa.string())


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for each row of ``docs`` (doc_id, text).

    Equal texts have equal fingerprints. An empty table gives no rows; other columns
    are ignored.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _half(fingerprint: Column, start: int) -> Column:
    """16 hex digits as a 64-bit integer, by way of two 32-bit parts."""
    high, low = (F.conv(F.substring(fingerprint, s, 8), 16, 10).cast("long") for s in (start, start + 8))
    return F.shiftleft(high, 32).bitwiseOR(low)


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_half(a, s).bitwiseXOR(_half(b, s))) for s in (1, 17)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / 128


def _blocks(prints: np.ndarray, radius: int) -> np.ndarray:
    """Value of each of the radius + SHARED blocks of bits, one row per block."""
    bits, n = np.unpackbits(prints, axis=1), radius + SHARED
    cuts = [128 * k // n for k in range(n + 1)]
    return np.stack([bits[:, p:q] @ (1 << np.arange(q - p)) for p, q in zip(cuts[:-1], cuts[1:])])


def _equal_rows(values: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The given rows by equal value, groups of one left out."""
    order = rows[np.argsort(values[rows], kind="stable")]
    value = values[order]
    return [part for part in np.split(order, np.flatnonzero(value[1:] != value[:-1]) + 1) if len(part) > 1]


def near_rows(prints: np.ndarray, first: int, radius: int, second: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within the radius whose first shared block is ``first``.

    With ``second``, only those whose second shared block is this one. ``prints`` are distinct.
    A pair is found only by way of the first blocks it shares, so it comes once.
    """
    blocks, halves = _blocks(prints, radius), np.ascontiguousarray(np.ascontiguousarray(prints).view(np.uint64).T)
    todo = [(part, first, 1) for part in _equal_rows(blocks[first], np.arange(len(prints)))]
    if second:
        todo = [(part, second, 2) for rows, _, _ in todo for part in _equal_rows(blocks[second], rows)]
    while todo:
        rows, last, shared = todo.pop()
        if len(rows) > SMALL and shared < SHARED:
            for block in range(last + 1, radius + shared + 1):
                todo += [(part, block, shared + 1) for part in _equal_rows(blocks[block], rows)]
            continue
        step = max(2**16 // len(rows), 1)
        for at in range(0, len(rows), step):
            some, rest = rows[at : at + step], rows[at:]
            i, j = np.nonzero(np.bitwise_count(halves[0][some, None] ^ halves[0][rest]) <= radius)
            a, b = some[i[i < j]], rest[j[i < j]]
            near = sum(np.bitwise_count(half[a] ^ half[b]) for half in halves) <= radius
            a, b = a[near], b[near]
            once = (blocks[: last + 1, a] == blocks[: last + 1, b]).sum(axis=0) == shared
            yield a[once], b[once]


def _raw(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 16)


def _search(prints: DataFrame, radius: int, found: Callable[[pa.Table, Iterator], pa.Table], schema: str) -> DataFrame:
    """What ``found`` makes of the near rows of each group of buckets of distinct fingerprints."""
    if not 0 <= radius <= 64:
        raise ValueError("radius must lie between 0 and 64")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, value in enumerate(_blocks(_raw(batch.column("print")), radius)[: radius + 1]):
                values, n = np.unique(value, return_counts=True)
                yield pa.RecordBatch.from_pydict({"first": np.full(len(n), first), "value": values, "n": n})

    def spread(large: dict[int, list[int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = _blocks(_raw(batch.column("print")), radius)
            for first, value in enumerate(blocks[: radius + 1]):
                cut = np.isin(value, large.get(first, []))
                yield _placed(batch, np.flatnonzero(~cut), first, 0, value % 64)
                for second in range(first + 1, radius + 2) if cut.any() else ():
                    yield _placed(batch, np.flatnonzero(cut), first, second, (value << 32) + blocks[second])

    def compare(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        return found(bucket, near_rows(_raw(bucket["print"]), key[0].as_py(), radius, key[1].as_py()))

    distinct = prints.filter("fingerprint is not null").select(F.unhex("fingerprint").alias("print")).distinct()
    distinct = cut_lineage(distinct)
    sizes = distinct.mapInArrow(count, "first long, value long, n long").groupBy("first", "value").agg(F.sum("n").alias("n"))
    large: dict[int, list[int]] = {}
    for row in sizes.filter(F.col("n") > LARGE).collect():  # never more than all / LARGE rows a block
        large.setdefault(row.first, []).append(row.value)
    spread_out = distinct.mapInArrow(partial(spread, large), "first long, second long, part long, print binary")
    return spread_out.groupBy("first", "second", "part").applyInArrow(compare, schema)


def _placed(batch: pa.RecordBatch, rows: np.ndarray, first: int, second: int, part: np.ndarray) -> pa.RecordBatch:
    places = [pa.array(np.full(len(rows), place)) for place in (first, second)]
    return pa.RecordBatch.from_arrays(
        [*places, pa.array(part[rows]), batch.column("print").take(pa.array(rows))], ["first", "second", "part", "print"]
    )


def within_radius(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``radius`` bits."""

    def pairs(bucket: pa.Table, near: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        ends = [np.concatenate(rows) for rows in zip((np.zeros(0, int),) * 2, *near)]
        return pa.table({name: bucket["print"].take(pa.array(rows)) for name, rows in zip("ab", ends)})

    ends = [F.lower(F.hex(end("a", "b"))).alias(name) for end, name in ((F.least, "a"), (F.greatest, "b"))]
    return _search(prints, radius, pairs, "a binary, b binary").select(*ends)


def with_near_prints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Adds ``near_prints``: how many other fingerprints of the table lie within the radius."""

    def counts(bucket: pa.Table, near: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        n = np.zeros(len(bucket), np.int64)
        for ends in near:
            for rows in ends:
                n += np.bincount(rows, minlength=len(n))
        return pa.table({"print": bucket["print"], "n": n}).filter(pa.array(n > 0))

    found = _search(prints, radius, counts, "print binary, n long").groupBy("print").agg(F.sum("n").alias("near_prints"))
    # Joined as bytes, which take half the room of hex digits in a shuffle.
    raw = prints.withColumn("fingerprint", F.unhex("fingerprint"))
    counted = raw.join(found.withColumnRenamed("print", "fingerprint"), "fingerprint", "left")
    return counted.withColumn("fingerprint", F.lower(F.hex("fingerprint"))).fillna(0, ["near_prints"])
