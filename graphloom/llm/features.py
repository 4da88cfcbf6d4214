"""Hashed word and character n-gram counts of whole texts, and their inverse document frequencies."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text import Texts, mix, slices, span_hashes, word_hashes

Counter = Callable[[Texts], np.ndarray]


def _hashed(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    gram = np.zeros(max(len(codes) - length + 1, 0), np.uint64)
    for k in range(length):
        gram = gram * np.uint64(257) + codes[k : k + len(gram)]
    return (mix(gram + np.uint64(length)) >> np.uint64(64 - bits)).astype(np.int32)


def _counts(texts: Texts, codes: np.ndarray, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    grams = [(_hashed(codes, n, bits), n) for n in lengths]
    table = np.zeros((len(texts), 1 << bits), np.float32)
    for row, (begin, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        for gram, n in grams:
            if end - begin >= n:
                table[row] += np.bincount(gram[begin : end - n + 1], minlength=1 << bits)
    return table


def letter_grams(bits: int) -> Counter:
    """Counts of 1 to 3 bytes in a row; A-Z count as a-z, digits as one sign."""
    code = np.arange(256, dtype=np.uint64)
    code[65:91] += np.uint64(32)
    code[48:58] = 48
    return lambda texts: _counts(texts, code[texts.data], (1, 2, 3), bits)


def shape_grams(bits: int) -> Counter:
    """Counts of 2 and 4 character shapes in a row, and of words that repeat the one before.

    All small letters and all bytes beyond ASCII have one shape, as have capitals and
    digits; marks and spaces stand for themselves. Cell 0 holds the repeated words.
    """
    code = np.arange(256, dtype=np.uint64)
    code[97:123] = code[128:] = 97
    code[65:91], code[48:58] = 65, 48

    def count(texts: Texts) -> np.ndarray:
        table = _counts(texts, code[texts.data], (2, 4), bits)
        words, before = word_hashes(texts)
        again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1, int)
        for row, (begin, end) in enumerate(zip(before[:-1], before[1:])):
            table[row, 0] = 6 * (again[end - 1] - again[begin]) if end - begin > 1 else 0
        return table

    return count


def word_and_shape_grams(bits: int) -> Counter:
    """Counts of words in three quarters of the cells, after those of ``shape_grams`` in the first.

    Six bytes in a row beyond ASCII count like a word, so that scripts without spaces have
    words too: two Chinese characters, for example.
    """
    shapes, first = shape_grams(bits - 2), 1 << (bits - 2)
    cells = np.uint64((1 << bits) - first)

    def count(texts: Texts) -> np.ndarray:
        table = np.zeros((len(texts), 1 << bits), np.float32)
        table[:, :first] = shapes(texts)
        words, before = word_hashes(texts)
        beyond = np.concatenate([[0], np.cumsum(texts.data >= 128)])
        starts = np.flatnonzero(beyond[6:] - beyond[:-6] == 6)
        starts = starts[texts.data[starts] >= 192]  # where a character begins
        runs = span_hashes(texts.data, starts, starts + 6)
        ends = np.searchsorted(starts, texts.offsets)
        words, runs = ((h % cells).astype(np.int32) for h in (words, runs))
        for row in range(len(texts)):
            found = np.concatenate([words[before[row] : before[row + 1]], runs[ends[row] : ends[row + 1]]])
            table[row, first:] = np.bincount(found, minlength=int(cells))
        return table

    return count


def inverse_frequency(docs: DataFrame, count: Counter, bits: int) -> np.ndarray:
    """log((1 + N) / (1 + df)) + 1 of each cell over all rows of ``docs`` (text)."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << bits) + 1, np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                total[:-1] += np.count_nonzero(count(texts), axis=0)
                total[-1] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    rows = (
        docs.select("text").mapInArrow(seen, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    )
    total = np.zeros((1 << bits) + 1)
    for row in rows:
        total[row.cell] = row.n
    return (np.log((1 + total[-1]) / (1 + total[:-1])) + 1).astype(np.float32)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times ``idf``, each row of length 1 (or 0 for an empty text)."""
    values = np.log1p(counts) * idf
    norm = np.linalg.norm(values, axis=1, keepdims=True)
    return values / np.where(norm > 0, norm, 1)


def described(docs: DataFrame, label: str, count: Counter, idf: np.ndarray) -> DataFrame:
    """(doc_id, label, features): the features of each row as 16-bit floats."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows = tf_idf(count(texts), idf).astype(np.float16)
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["doc_id", "label", "features"],
                )

    rows = docs.select("doc_id", F.col(label).cast("string").alias("label"), "text")
    return rows.mapInArrow(describe, "doc_id long, label string, features binary")


def opened(column: pa.Array | pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    """The rows of a binary column as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)
