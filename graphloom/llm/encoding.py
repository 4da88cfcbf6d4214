"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

Both kinds of vocabulary used here split a text at white space before they merge
characters, so the ids of a text are those of its words in a row. A worker hands
each distinct word to the tokenizer once and keeps its ids for later texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from graphloom.llm.text import Texts, span_hashes, word_spans

# Distinct words that one worker remembers before it starts anew.
REMEMBERED = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PLAIN = re.compile("(?: (?=.))?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies write a byte as the character of its number, and those that
# can't be printed as the characters from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
_BYTE_CHARS = {b: 256 + k for k, b in enumerate(_UNPRINTED)}


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes batches of texts without special tokens and adds an end id to each.

    ``keeps_space``: the vocabulary joins a space to the word after it, as
    byte-level ones do; else white space has no ids.
    """

    def __init__(self, vocabulary_json: str, end_id: int, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.end_id, self.keeps_space = end_id, keeps_space
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.array([self.end_id], np.uint32)
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of pieces that the vocabulary encodes independently of each other."""
        data, offsets = texts.data, texts.offsets
        full = offsets[:-1][offsets[1:] > offsets[:-1]]
        # A full stop or comma is no part of the letters before it.
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        mark = (data == 44) | (data == 46)
        mark[1:] &= letter[:-1]
        mark[full] = False
        if not self.keeps_space:
            starts, ends, _ = word_spans(texts)
            mark = np.flatnonzero(mark)
            starts, ends = (np.sort(np.concatenate([x, mark])) for x in (starts, ends))
            return starts, ends, np.searchsorted(starts, offsets)
        # A space belongs to the ASCII or Latin character after it.
        mark[:-1] |= (data[:-1] == 32) & (((data[1:] > 32) & (data[1:] < 127)) | (data[1:] == 0xC3))
        last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        mark[last[data[last] == 32]] = False
        mark[full] = True
        starts = np.flatnonzero(mark)
        return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    def _learn(self, texts: Texts, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        words = [texts.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends)]
        found: list[list[int]] = [[]] * len(words)
        rest = []
        merge = self.tokenizer.model.tokenize
        for at, word in enumerate(words):
            if _PLAIN.fullmatch(word):  # one piece for any split pattern; only the merges are left
                word = word if self.keeps_space else word.lower()
                found[at] = [t.id for t in merge(word.encode().decode("latin-1").translate(_BYTE_CHARS))]
            else:
                rest.append(at)
        batch = self.tokenizer.encode_batch_fast([words[at] for at in rest], add_special_tokens=False)
        for at, encoding in zip(rest, batch):
            found[at] = encoding.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        first, begin = len(self.sizes), len(self.ids)
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, begin + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.known.update(zip(names.tolist(), range(first, first + len(found))))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (and the end)."""
        if len(self.known) > REMEMBERED:
            self.forget()
        starts, ends, before = self._units(texts)
        names, first, inverse = np.unique(
            span_hashes(texts.data, starts, ends, fold_case=not self.keeps_space), return_index=True, return_inverse=True
        )
        at = np.fromiter((self.known.get(x, -1) for x in names.tolist()), np.int64, len(names))
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.sizes) + np.arange(len(new))
            self._learn(texts, names[new], starts[first[new]], ends[first[new]])
        units = np.insert(at[inverse], before[1:], 0)
        sizes = self.sizes[units]
        total = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.arange(total[-1]) + np.repeat(self.starts[units] - total[:-1], sizes)
        return self.ids[flat], total[before + np.arange(len(before))]


@lru_cache(maxsize=2)
def encoder(vocabulary_json: str, end_id: int, keeps_space: bool) -> WordEncoder:
    """The worker's encoder; it stays between tasks, with the words it knows."""
    return WordEncoder(vocabulary_json, end_id, keeps_space)


def le32(ids: np.ndarray) -> bytes:
    """The ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()


def columns(schema: list[tuple[str, pa.DataType]], rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, (_, t) in zip(rows, schema)], [name for name, _ in schema]
    )
