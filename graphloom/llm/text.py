"""Reading documents, and numpy kernels that hash the words of whole Arrow batches.

The kernels work on the UTF-8 bytes of many texts at once. A word is a run of bytes
other than the space and the control characters 9 to 13; A-Z count as a-z. Word
hashes are differences of a running polynomial sum modulo 2**64, so their cost
depends on the number of bytes and not on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text that a kernel handles at once; longer single texts are taken whole.
SLICE_BYTES = 2_000_000

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Texts:
    """Some consecutive texts of a batch: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of bounded size; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes."""
    up, down = _power_tables(len(data) + 1)
    terms = np.take(_LOWER, data) if fold_case else data.astype(np.uint64) + np.uint64(1)
    terms *= up[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text (and in all)."""
    inside = ~SPACES[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = texts.offsets[:-1]
    cuts = cuts[cuts < len(inside)]
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets)


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words before each text (and in all)."""
    starts, ends, before = word_spans(texts)
    return span_hashes(texts.data, starts, ends), before


def shingles(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes of ``width`` words in a row.

    A text with fewer words has one shingle, the whole sequence; one without words
    has none.
    """
    words, before = word_hashes(texts)
    step = np.uint64(_BASE)
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined = joined * step + words[k : k + len(joined)]
    joined = mix(joined)
    for begin, end in zip(before[:-1].tolist(), before[1:].tolist()):
        if end - begin >= width:
            run = np.sort(joined[begin : end - width + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for at in range(begin, end):
                whole = whole * step + words[at : at + 1]
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)
