"""Spelling variants: words one edit apart, and the more frequent form each belongs to.

Each word is a row of letter counts. The product of two blocks of rows gives the squared
distances between all their words; an inserted or deleted letter moves a word by 1, a
replaced one by 2, so only pairs at most 2 apart are compared letter by letter.

One edit leaves the first or the second half of a word as it is. So blocks hold words of
neighbouring lengths that share a half, or a hash cell of halves where few words do. Their
number grows with the vocabulary while their size stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.blocks import by_block, deal, whole_blocks
from graphloom.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
# A form is at least this many times as frequent as its variant.
RATIO = 2
# Words that a hash cell of halves holds on average, and the size from which a block is cut.
CELL, BLOCK = 512, 2048
# Letter counts go to this many columns, in which a-z and the Latin-1 letters don't clash.
COLUMNS = 160


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of letters of ``docs`` (doc_id, text), A-Z as a-z; a null text has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def counted_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words long and frequent enough, of a table with one row per occurrence."""
    long = words.filter(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _halved(words: DataFrame) -> DataFrame:
    """Each word with the halves by which it can meet a word one edit away.

    Lengths 2k to 2k + 2 meet by their first or last k letters; an even length belongs to two k.
    """
    size = F.length("word")
    halves = F.array(F.floor(size / 2), F.floor((size - 1) / 2))
    by_size = words.select("word", "n", F.explode(F.array_distinct(halves)).alias("k"))
    by_size = by_size.withColumn("k", F.col("k").cast("int"))
    half = F.explode(F.array(
        F.struct(F.lit(True).alias("front"), F.left("word", F.col("k")).alias("half")),
        F.struct(F.lit(False).alias("front"), F.right("word", F.col("k")).alias("half")),
    ))
    return by_size.select("word", "n", "k", half.alias("by")).select("word", "n", "k", "by.front", "by.half")


class _Block:
    """The words of a block as padded code points, and their letter counts."""

    def __init__(self, frame: pd.DataFrame):
        self.words = frame["word"].to_numpy()
        self.n = frame["n"].to_numpy()
        self.side = frame["side"].to_numpy()
        self.k, self.front = int(frame["k"].iloc[0]), bool(frame["front"].iloc[0])
        coded = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in self.words]
        self.size = np.array([len(c) for c in coded])
        rows = np.repeat(np.arange(len(coded)), self.size)
        flat = np.concatenate(coded)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        # Words start at the left edge of one table and end at the right edge of the other.
        self.left = np.zeros((len(coded), self.size.max() + 1), np.uint32)
        self.right = np.zeros_like(self.left)
        self.left[rows, place] = flat
        self.right[rows, place + (self.left.shape[1] - self.size)[rows]] = flat
        used, column = np.unique(flat % COLUMNS, return_inverse=True)
        counts = np.bincount(rows * len(used) + column, minlength=len(coded) * len(used))
        exact = np.float32 if self.size.max() < 2048 else np.float64
        self.counts = counts.reshape(len(coded), len(used)).astype(exact)

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all pairs one edit apart that no other block finds."""
        ones = np.flatnonzero(self.side <= 1)
        others = ones if self.side[0] == 0 else np.flatnonzero(self.side == 2)
        if not len(ones) or not len(others):
            return np.zeros(0, int), np.zeros(0, int)
        norm = (self.counts * self.counts).sum(axis=1)
        found = []
        for at in range(0, len(ones), 1024):
            some = ones[at : at + 1024]
            gram = self.counts[some] @ self.counts[others].T
            i, j = np.nonzero(gram * 2 >= norm[some, None] + norm[others] - 2)
            a, b = some[i], others[j]
            if others is ones:
                a, b = a[a < b], b[a < b]
            ok = (np.abs(self.size[a] - self.size[b]) <= 1) & (np.minimum(self.size[a], self.size[b]) // 2 == self.k)
            found.append(self._verified(a[ok], b[ok]))
        a, b = (np.concatenate(ends) for ends in zip(*found))
        return a, b

    def _verified(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose common beginning and common end leave one letter of the longer word."""
        kept, step = [], max((1 << 23) // self.left.shape[1], 1)
        for at in range(0, len(a), step):
            x, y = a[at : at + step], b[at : at + step]
            start = (self.left[x] != self.left[y]).argmax(axis=1)
            end = (self.right[x, ::-1] != self.right[y, ::-1]).argmax(axis=1)
            longer = np.maximum(self.size[x], self.size[y])
            near = start + end >= longer - 1
            # Pairs that share both halves meet by the first one.
            near &= start >= self.k if self.front else (start < self.k) & (end >= self.k)
            kept.append((x[near], y[near]))
        if not kept:
            return np.zeros(0, int), np.zeros(0, int)
        return tuple(np.concatenate(ends) for ends in zip(*kept))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and word with near words: their number, and the most frequent, first in order."""
    for blocks in whole_blocks(batches):
        for frame in blocks:
            block = _Block(frame)
            a, b = block.near_pairs()
            if not len(a):
                continue
            order = np.lexsort((block.words.astype(str), -block.n))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            count, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
            for one, other in ((a, b), (b, a)):
                count += np.bincount(one, minlength=len(order))
                np.minimum.at(best, one, rank[other])
            has = np.flatnonzero(count)
            form = order[best[has]]
            yield pa.RecordBatch.from_pydict({
                "word": block.words[has], "n_near": count[has], "near": block.words[form], "near_n": block.n[form],
            })


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each word of ``words`` (word, n) that has words one edit away.

    ``near`` is the most frequent of them, the smallest in code-point order among equals.
    """
    halved = _halved(words)
    cells = halved.groupBy("k", "front").agg(F.ceil(F.count("*") / CELL).alias("cells"))
    celled = halved.join(cells, ["k", "front"]).withColumn("cell", F.pmod(F.xxhash64("half"), F.col("cells")))
    dealt = by_block(deal(celled.drop("cells", "half"), ["k", "front", "cell"], "word", BLOCK))
    found = dealt.select("block", "side", "k", "front", "word", "n").mapInArrow(
        _near_words, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def _rooted(forms: DataFrame) -> DataFrame:
    """Adds ``root``: the last word reached from each by following ``form``; the word itself if none.

    Each step doubles the distance covered. A form is more frequent than its variant, so
    there are no cycles.
    """
    steps = cut_lineage(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(further, "root", "left"))
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """The form and root of each word of ``words``, a table with a row per occurrence in column ``word``.

    Returns (word, form, root, n, n_near, form_n): ``n`` occurrences, ``n_near`` words one
    inserted, deleted or replaced code point away, ``form`` the most frequent of these if it
    has at least twice the occurrences, else null. ``root`` ends the chain of forms. Null
    words are ignored, other columns too; an empty table gives no rows.
    """
    counted = cut_lineage(counted_words(words, min_length, min_count))
    is_form: Column = F.col("near_n") >= RATIO * F.col("n")
    forms = counted.join(near_words(counted), "word", "left").select(
        "word",
        F.when(is_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    return _rooted(cut_lineage(forms)).select("word", "form", "root", "n", "n_near", "form_n")
