"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is a sequence of lower-cased words, each with a blank behind it, and an end, which
is an empty word. Every byte is told bit by bit. Four predictors know how often a bit was 0
or 1 after the last 1, 2 and 3 bytes of the word and after its whole beginning. A mixer adds
their logits with weights chosen by a gate, which tells how well the beginning is known. The
weights are learned online from words whose counts the predictors do not see. An adaptive
table then maps each mixed probability to the frequency with which it came true.

Equal words have equal chances, so each distinct word is scored once. Words go to the shard
of their first three bytes, where all that begin alike are together; it counts them, learns
its weights and answers each bundle of texts. Shorter contexts reach over shards; they share
a hashed table of fixed size that every task gets.

What a text is about changes the chances of its words. Training texts are put into classes by
their most frequent word, which mostly tells the language. For each class the model knows how
much likelier a word is there; a text's score is the mean over all classes it may belong to. In
every class the chances of all words are scaled to a sum of 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.text import Texts, fold, mix, read_table, slices, span_hashes, word_spans
from graphloom.session import cut_lineage

BUNDLE_BYTES = 2_000_000
FOLDS = 10
TUNING_FOLD = 9
# Bytes of a word that choose its shard; shorter contexts are counted in SLOTS cells.
HEAD, SLOTS, SEGMENTS = 3, 1 << 20, 16
BLANK, BEFORE = 32, 1
# Bytes of words whose chances are told at once; each takes some hundred bytes of memory meanwhile.
RUN = 1 << 16
# Weight of the whole beginning at first, by how often it was seen (0, 1, 3, 7, ... times).
TRUST = np.array([0, 0.5, 0.65, 0.75, 0.8, 0.85, 0.9, 0.95, 1, 1])
# Classes of texts, the part of texts in none, and the occurrences that a word's usual mix counts as.
CLASSES, NO_CLASS, USUAL = 16, 0.1, 1.0
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(packed: Iterable[bytes], dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(p), dtype) for p in packed]


def _packed_cells(cells: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending cell numbers, as steps from one to the next, and their counts."""
    return _packed(np.diff(cells, prepend=0).astype(np.int32)), _packed(counts.astype(np.int64))


def _unpacked_cells(cells: Iterable[bytes], counts: Iterable[bytes], kinds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of several rows in one numbering, where each row takes ``kinds`` words, and their counts."""
    before = np.cumsum([0, *kinds[:-1]]) * CLASSES
    cells = [np.cumsum(steps, dtype=np.int64) + at for steps, at in zip(_unpacked(cells, np.int32), before)]
    return np.concatenate(cells), np.concatenate(_unpacked(counts, np.int64))


def bundled(docs: DataFrame) -> DataFrame:
    """Some megabytes of texts per row: (bundle, ids, folds, ends, data)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def close() -> pa.RecordBatch:
            ids, folds, ends, data = (np.concatenate(c) for c in zip(*waiting))
            row = {"bundle": number, "ids": ids, "folds": folds, "ends": np.cumsum(ends), "data": _packed(data)}
            return pa.RecordBatch.from_pandas(pd.DataFrame([row]), preserve_index=False)

        for batch in batches:
            for texts in slices(batch.column("text")):
                part = batch.slice(texts.first, len(texts))
                keys = [part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "fold")]
                waiting.append((*keys, np.diff(texts.offsets), texts.data))
                size += len(texts.data)
                if size > BUNDLE_BYTES:
                    yield close()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield close()

    rows = docs.select("doc_id", fold("doc_id", FOLDS).cast("long").alias("fold"), "text")
    return rows.mapInArrow(run, "bundle long, ids array<long>, folds array<long>, ends array<long>, data binary")


def _opened(row: dict) -> tuple[Texts, np.ndarray]:
    ends = np.asarray(row["ends"], np.int64)
    (data,) = _unpacked([row["data"]], np.uint8)
    return Texts(0, data, np.concatenate([[0], ends])), np.asarray(row["folds"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield {name: batch.column(name)[at].as_py() for name in batch.schema.names}


@dataclass
class Vocabulary:
    """The distinct words of some texts by shard, and the texts as runs of word numbers."""

    data: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    shard: np.ndarray
    tokens: np.ndarray
    begins: np.ndarray

    def classes(self) -> np.ndarray:
        """The class of each text, by a hash of its most frequent word."""
        text = np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins))
        pairs, n = np.unique(text * len(self.sizes) + self.tokens, return_counts=True)
        text, word = np.divmod(pairs, len(self.sizes))
        order = np.lexsort((word, n, text))
        top = word[order][np.append(text[order][1:] != text[order][:-1], True)]
        return (self.hashes[top] % np.uint64(CLASSES)).astype(np.int64)


def _spelled(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the given spans one after another; places beyond the data give any byte."""
    place = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return data[np.minimum(place, len(data) - 1)]


def vocabulary(texts: Texts, shards: int) -> Vocabulary:
    """Each text's words and its end, and the distinct words spelled with a blank behind."""
    plain = np.append(texts.data, np.uint8(0))
    plain += np.where((plain >= 65) & (plain <= 90), 32, 0).astype(np.uint8)
    starts, ends, before = word_spans(texts)
    hashes, at, number = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
    start, sizes = np.append(starts[at], 0), np.append(ends[at] - starts[at] + 1, 1)
    head = np.zeros(len(sizes), np.uint64)
    for k in range(HEAD):
        head = (head << np.uint64(8)) | np.where(sizes > k + 1, plain[np.minimum(start + k, len(plain) - 1)], 0).astype(np.uint64)
    shard = (mix(head) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    start, sizes = start[order], sizes[order]
    data = _spelled(plain, start, sizes)
    data[np.cumsum(sizes) - 1] = BLANK
    tokens = np.insert(rank[number], before[1:], rank[-1])
    return Vocabulary(data, sizes, np.append(hashes, np.uint64(0))[order], shard[order], tokens, before + np.arange(len(before)))


def _asked(bundles: DataFrame, shards: int) -> DataFrame:
    """(bundle, part, data, tuning, cells, counts): a bundle's distinct words of a shard, their
    counts in the tuning part, and all training counts by word and class of text, without zeros."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts, folds = _opened(row)
            words = vocabulary(texts, shards)
            size, owner = len(words.sizes), np.repeat(folds, np.diff(words.begins))
            tuning = np.bincount(words.tokens, owner == TUNING_FOLD, size).astype(np.int32)
            cell = words.tokens * CLASSES + np.repeat(words.classes(), np.diff(words.begins))
            cells, counts = np.unique(cell[owner != 0], return_counts=True)
            parts, cuts = np.unique(words.shard, return_index=True)
            cuts = [*cuts.tolist(), size]
            spans, edges = list(zip(cuts[:-1], cuts[1:])), np.concatenate([[0], np.cumsum(words.sizes)])
            at = np.searchsorted(cells, np.array(cuts) * CLASSES)
            found = [_packed_cells(cells[x:y] - a * CLASSES, counts[x:y]) for a, x, y in zip(cuts, at, at[1:])]
            yield pa.RecordBatch.from_pydict({
                "bundle": [row["bundle"]] * len(parts),
                "part": parts,
                "data": [_packed(words.data[edges[a] : edges[b]]) for a, b in spans],
                "tuning": [_packed(tuning[a:b]) for a, b in spans],
                "cells": [c for c, _ in found],
                "counts": [n for _, n in found],
            })

    return bundles.select("bundle", "folds", "ends", "data").mapInArrow(
        ask, "bundle long, part long, data binary, tuning binary, cells binary, counts binary"
    )


class ShardWords:
    """The distinct words that several bundles ask a shard for."""

    def __init__(self, asked: pd.DataFrame):
        # One bundle's words at a time: all together, they are many times the distinct ones.
        hashes = [span_hashes(data, ends - sizes, ends, fold_case=False) for data, ends, sizes in map(self._spans, asked["data"])]
        self.kinds = [len(h) for h in hashes]
        distinct = np.unique(np.concatenate(hashes))
        self.inverse = np.empty(sum(self.kinds), np.int64)
        self.tuning, classes = np.zeros(len(distinct)), np.zeros(len(distinct) * CLASSES)
        place, known, first = np.full(len(distinct), -1), 0, 0
        found, found_sizes = [], []
        for row, own in zip(asked.itertuples(), hashes):
            data, ends, sizes = self._spans(row.data)
            number = np.searchsorted(distinct, own)
            self.inverse[first : first + len(own)] = number
            new = np.flatnonzero(place[number] < 0)
            place[number[new]] = known + np.arange(len(new))
            known, first = known + len(new), first + len(own)
            found.append(_spelled(data, (ends - sizes)[new], sizes[new]))
            found_sizes.append(sizes[new])
            self.tuning[number] += _unpacked([row.tuning], np.int32)[0]
            cells, counts = _unpacked_cells([row.cells], [row.counts], [len(sizes)])
            word, kind = np.divmod(cells, CLASSES)
            classes[number[word] * CLASSES + kind] += counts
        data, sizes = np.concatenate(found), np.concatenate(found_sizes)
        self.sizes = sizes[place]
        self.data = _spelled(data, (np.cumsum(sizes) - sizes)[place], self.sizes)
        self.classes = classes.reshape(-1, CLASSES)
        self.fitted = self.classes.sum(axis=1) - self.tuning

    @staticmethod
    def _spans(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A bundle's spelled words, where each ends, and its size with the blank."""
        (data,) = _unpacked([packed], np.uint8)
        ends = np.flatnonzero(data == BLANK) + 1
        return data, ends, np.diff(ends, prepend=0)


def _leanings(classes: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 of how much likelier each word is in each class than in all texts, by its counts."""
    n = classes.sum(axis=1, keepdims=True)
    usual = np.where(share > 0, share, 1)
    return np.where(share > 0, np.log10((classes / usual + USUAL) / (n + USUAL)), 0)


class WordMixer:
    """The predictors and the mixer over all bytes of distinct words."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.begins = np.cumsum(sizes) - sizes
        self.place = (np.arange(len(data)) - np.repeat(self.begins, sizes)).astype(np.int32)
        self.byte = data
        last, self.contexts = np.zeros(len(data), np.uint64), []
        for k in range(1, HEAD + 1):
            before = np.where(self.place >= k, data[np.maximum(np.arange(len(data)) - k, 0)], BEFORE)
            last = last | (before.astype(np.uint64) << np.uint64(8 * k))
            self.contexts.append(mix(last + np.uint64(k)))
        self.beginning = span_hashes(data, np.repeat(self.begins, sizes), np.arange(len(data)), fold_case=False)

    def _bit(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """The bits of the byte told before this one, and this one."""
        return mix(np.uint64(1 << bit) | (self.byte >> (8 - bit)).astype(np.uint64)), (self.byte >> (7 - bit)) & 1

    def shared_counts(self, counts: np.ndarray) -> np.ndarray:
        """How often a 0 and a 1 came in each cell of the table of short contexts."""
        table = np.zeros(2 * SLOTS)
        for bit in range(8):
            told, one = self._bit(bit)
            for context in self.contexts:
                table += np.bincount(2 * _cell(context, told) + one, counts, 2 * SLOTS)
        return table.reshape(SLOTS, 2)

    def log2_chances(self, fitted: np.ndarray, tuning: np.ndarray, table: np.ndarray) -> np.ndarray:
        """log2 of the chance of each byte after those before it in its word."""
        result, seen = np.zeros(len(self.byte)), np.flatnonzero(tuning > 0)
        order, cases = np.random.default_rng(5).permutation(len(seen)), tuning[seen]
        usual = table.astype(np.float64)
        usual = np.log((usual[:, 1] + 0.05) / (usual[:, 0] + 0.05))
        for bit in range(8):
            told, one = self._bit(bit)
            _, slot = np.unique(self.beginning ^ told, return_inverse=True)

            def by_beginning(counts: np.ndarray) -> np.ndarray:
                return np.stack([np.bincount(slot, counts * (one == b)) for b in (0, 1)], axis=1)

            def inputs(rows: np.ndarray | slice, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                cells = [_cell(c[rows], told[rows]) for c in self.contexts]
                own = np.where((self.place[rows] < HEAD)[:, None], table[cells[-1]], counts[slot[rows]])
                known = np.minimum(np.log2(own.sum(axis=1) + 1), len(TRUST) - 1).astype(np.int64)
                x = np.full((len(own), HEAD + 2), 0.3)
                for k, cell in enumerate(cells):
                    x[:, k] = usual[cell]
                x[:, HEAD] = np.log((own[:, 1] + 0.05) / (own[:, 0] + 0.05))
                return x, known

            # Weights are learned from the tuning part's bytes, so only these have all inputs at once.
            x, gate = inputs(seen, by_beginning(fitted))
            came = one[seen]
            rest = 1 - TRUST
            weights = np.stack([0 * rest, 0.3 * rest, 0.7 * rest, TRUST, 0 * rest], axis=1)
            for rows in np.array_split(order, max(1, min(len(seen) // 64, 200))) if len(seen) else ():
                p = _squash((x[rows] * weights[gate[rows]]).sum(axis=1))
                pull = np.sqrt(cases[rows]) * (came[rows] - p)
                step = np.zeros_like(weights)
                np.add.at(step, gate[rows], pull[:, None] * x[rows].clip(-8, 8))
                weights += 0.02 * step / np.maximum(np.bincount(gate[rows], np.sqrt(cases[rows]), len(weights)), 1)[:, None]
            mixed = np.concatenate([np.zeros(0), *((x[rows] * weights[gate[rows]]).sum(axis=1) for rows in _runs(len(seen)))])
            refined = _came_true(mixed, gate, cases, came, len(weights))
            del x, gate, mixed
            counts = by_beginning(fitted + tuning)
            for rows in _runs(len(told)):
                x, gate = inputs(rows, counts)
                mixed = (x * weights[gate]).sum(axis=1)
                p = (3 * _squash(mixed) + refined[gate, _step(mixed)]) / 4
                result[rows] += np.log2(np.where(one[rows] > 0, p, 1 - p))
        return result


def _runs(n: int) -> Iterator[slice]:
    """``n`` rows in runs of ``RUN``."""
    return (slice(at, at + RUN) for at in range(0, n, RUN))


def _cell(context: np.ndarray, told: np.ndarray) -> np.ndarray:
    return (((context ^ told) * _ODD) >> np.uint64(44)).astype(np.int64)


def _squash(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit.clip(-14, 14)))


def _step(logit: np.ndarray) -> np.ndarray:
    return (2 * logit.clip(-14, 14) + 28.5).astype(np.int64)


def _came_true(mixed: np.ndarray, gate: np.ndarray, n: np.ndarray, one: np.ndarray, gates: int) -> np.ndarray:
    """How often a 1 came, per gate and step of the mixed logit; the logit's own chance counts as some cases."""
    cell = gate * 57 + _step(mixed)
    prior = np.tile(_squash((np.arange(57) - 28) / 2), gates)
    ones, every = (np.bincount(cell, w, gates * 57) for w in (n * one, n))
    return ((ones + 30 * prior) / (every + 30)).reshape(gates, 57)


def _shared_counts(asked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The counts of short contexts and the classes' shares of words over the whole training part.

    Both have a fixed size.
    """

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words = ShardWords(rows)
        n = np.repeat(words.fitted + words.tuning, words.sizes)
        parts = WordMixer(words.data, words.sizes).shared_counts(n).astype(np.float32).reshape(SEGMENTS, -1)
        cells = [np.flatnonzero(p) for p in parts]
        parts, cells = [*parts, words.classes.sum(axis=0).astype(np.float32)], [*cells, np.arange(CLASSES)]
        return pd.DataFrame({
            "segment": range(SEGMENTS + 1), "cells": [c.astype(np.int32).tobytes() for c in cells],
            "n": [p[c].tobytes() for p, c in zip(parts, cells)],
        })

    def add(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * SLOTS // SEGMENTS)
        for frame in frames:
            for cells, n in zip(frame["cells"], frame["n"]):
                total[np.frombuffer(cells, np.int32)] += np.frombuffer(n, np.float32)
        yield pd.DataFrame({"segment": [key[0]], "n": [total.astype(np.float32).tobytes()]})

    counts = asked.groupBy("part").applyInPandas(count, "segment int, cells binary, n binary")
    rows = counts.groupBy("segment").applyInPandas(add, "segment int, n binary").collect()
    if not rows:
        return np.zeros((SLOTS, 2), np.float32), np.zeros(CLASSES)
    *table, classes = (np.frombuffer(r.n, np.float32) for r in sorted(rows, key=lambda r: r.segment))
    return np.concatenate(table).reshape(-1, 2), classes[:CLASSES] / max(classes.sum(), 1)


def word_chances(bundles: DataFrame, shards: int) -> tuple[DataFrame, np.ndarray]:
    """What each bundle needs to know of its words, and the classes' shares of all words.

    (bundle, part, chance, cells, counts, tokens, kinds, surplus): log10 chance and training counts by
    class of a bundle's distinct words of a shard; ``tokens`` and ``kinds`` are the shard's totals,
    ``surplus`` is what its words' leanings add to the sum of all chances in each class.
    """

    def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        words = ShardWords(asked)
        mixer = WordMixer(words.data, words.sizes)
        fitted, tuning = (np.repeat(n, words.sizes) for n in (words.fitted, words.tuning))
        chance = np.add.reduceat(mixer.log2_chances(fitted, tuning, table.value), mixer.begins) * math.log10(2)
        total = words.fitted + words.tuning
        surplus = 10**chance @ (10 ** _leanings(words.classes, share) - 1)
        rows = []
        for bundle, at in zip(asked["bundle"], np.split(words.inverse, np.cumsum(words.kinds)[:-1])):
            counts = words.classes[at].ravel()
            cells = np.flatnonzero(counts)
            rows.append((bundle, key[0], _packed(chance[at].astype(np.float32)), *_packed_cells(cells, counts[cells]),
                         int(total.sum()), int((total > 0).sum()), surplus))
        return pd.DataFrame(rows, columns=["bundle", "part", "chance", "cells", "counts", "tokens", "kinds", "surplus"])

    asked = cut_lineage(_asked(bundles, shards))
    counts, share = _shared_counts(asked)
    table = bundles.sparkSession.sparkContext.broadcast(counts)
    schema = "bundle long, part long, chance binary, cells binary, counts binary, tokens long, kinds long, surplus array<double>"
    answers = cut_lineage(asked.groupBy("part").applyInPandas(answer, schema))
    table.destroy()
    return answers, share


def _mean_chance(fits: np.ndarray, share: np.ndarray) -> np.ndarray:
    """log10 of the mean of 10**fits over the classes, and of 1 for a text in none."""
    fits = np.column_stack([fits, np.zeros(len(fits))])
    most = fits.max(axis=1)
    return most + np.log10(10 ** (fits - most[:, None]) @ np.append((1 - NO_CLASS) * share, NO_CLASS))


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its log10 probability by the mixed model and by word counts.

    Documents whose id's crc32 is divisible by 10 are held out from learning. Columns:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte
    (null for a text without bytes). A null or empty text is its end alone. An empty
    table gives no rows; other columns are ignored.
    """
    bundles = cut_lineage(bundled(docs))
    shards = 8 * math.ceil(math.sqrt(max(bundles.count(), 1)))
    words, share = word_chances(bundles, shards)
    of_part = [F.any_value(c).alias(c) for c in ("tokens", "kinds", "surplus")]
    surplus = [F.sum(F.get("surplus", F.lit(k))) for k in range(CLASSES)]
    totals = words.groupBy("part").agg(*of_part).agg(F.sum("tokens"), F.sum("kinds"), *surplus).first()
    tokens, kinds, *surplus = (v or 0 for v in totals)
    scale = np.log10(1 + np.array(surplus))
    answers = words.groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("part", "chance", "cells", "counts"))).alias("words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts, folds = _opened(row)
            words = vocabulary(texts, shards)
            chances = _unpacked((w["chance"] for w in row["words"]), np.float32)
            found = _unpacked_cells(*([w[c] for w in row["words"]] for c in ("cells", "counts")), [len(c) for c in chances])
            classes = np.bincount(*found, len(words.sizes) * CLASSES).reshape(-1, CLASSES)
            n = classes.sum(axis=1)[words.tokens]
            chance = np.concatenate(chances).astype(np.float64)[words.tokens]
            base = np.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1)))
            begins, size = words.begins[:-1], np.diff(texts.offsets)
            fits = np.add.reduceat(_leanings(classes, share).astype(np.float32)[words.tokens], begins, axis=0)
            fits = fits - np.diff(words.begins)[:, None] * scale
            score = np.add.reduceat(chance, begins) + _mean_chance(fits, share)
            yield pa.RecordBatch.from_pydict({
                "doc_id": row["ids"],
                "held_out": folds == 0,
                "n_tokens": np.diff(words.begins),
                "n_known": np.add.reduceat((n > 0).astype(np.int64), begins),
                "train_tokens": np.full(len(size), tokens),
                "base_score": np.add.reduceat(base, begins),
                "score": score,
                "bits_per_byte": pa.array(-score / math.log10(2) / np.maximum(size, 1), mask=size == 0),
            })

    return bundles.join(answers, "bundle").mapInArrow(
        run,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double, bits_per_byte double",
    )


def scored_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, base_dir, "documents"))
