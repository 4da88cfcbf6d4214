"""What a shard holds of the words that many bundles of texts ask it for. The words are made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from graphloom.llm import context_mixing as mixing


def _asked(bundles: int) -> pd.DataFrame:
    words = [f"word{k}" for k in range(3000)]
    cells, counts = mixing._packed_cells(np.arange(3000) * mixing.CLASSES, np.full(3000, 2))
    row = {"data": mixing._packed(np.frombuffer("".join(w + " " for w in words).encode(), np.uint8)),
           "tuning": mixing._packed(np.ones(3000, np.int32)), "cells": cells, "counts": counts}
    return pd.DataFrame([row | {"bundle": b, "part": 0} for b in range(bundles)])


def _peak(bundles: int) -> tuple[int, mixing.ShardWords]:
    asked = _asked(bundles)
    tracemalloc.start()
    words = mixing.ShardWords(asked)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak, words


def test_words_asked_for_again_take_little_memory():
    _peak(50)    # what is only made once doesn't count
    (few, _), (many, words) = _peak(10), _peak(50)
    assert many - few < 40 * 3000 * 40    # bytes for each word that is asked for again
    assert len(words.sizes) == 3000
    assert set(words.tuning) == {50} and set(words.classes[:, 0]) == {100}


def _mixing_peak(kinds: int) -> int:
    sizes = np.full(kinds, 8)
    data = np.random.default_rng(3).integers(97, 123, 8 * kinds).astype(np.uint8)
    data[7::8] = mixing.BLANK
    mixer, table = mixing.WordMixer(data, sizes), np.zeros((mixing.SLOTS, 2), np.float32)
    tracemalloc.start()
    mixer.log2_chances(np.full(len(data), 2.0), np.repeat(np.arange(kinds) % 4 == 0, 8).astype(float), table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_mixing_takes_bounded_memory_for_each_byte_of_the_words():
    _mixing_peak(10)
    assert _mixing_peak(60_000) - _mixing_peak(20_000) < 160 * 8 * 40_000
