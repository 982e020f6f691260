"""Token ids of whole text columns."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from volscope.llm import arrays as A

#: Words a task remembers at most; beyond that it starts afresh.
REMEMBERED = 1_000_000
JOINED = 1000
#: Words of these letters alone are one unit for the tokenizer.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def picked(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices values[start : start + size], end to end."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


class Encoder:
    """Token ids by word, for tokenizers that mark the end of words and drop
    white space. Words repeat a lot, so each is encoded when first met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.sizes = array("I"), array("q")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Add the ids of `words`, in this order. Plain words go to the
        tokenizer many at a time and are told apart by their final tokens."""
        plain = np.fromiter((LETTERS.fullmatch(w) is not None for w in words), bool, len(words))
        sizes, parts = np.zeros(len(words), np.int64), []
        for these, step in ((np.flatnonzero(plain), JOINED), (np.flatnonzero(~plain), 1)):
            found = self.encode([" ".join(words[i] for i in these[k : k + step]) for k in range(0, len(these), step)])
            flat = np.fromiter((i for x in found for i in x), np.uint32)
            ends = np.flatnonzero(self.final[flat]) + 1 if step > 1 else np.cumsum([len(x) for x in found], dtype=np.int64)
            sizes[these] = np.diff(ends, prepend=0)
            parts.append((flat, these))
        starts, shift = np.zeros(len(words), np.int64), 0
        for flat, these in parts:
            starts[these] = np.cumsum(sizes[these]) - sizes[these] + shift
            shift += len(flat)
        self.ids.frombytes(picked(np.concatenate([x for x, _ in parts]), starts, sizes).tobytes())
        self.sizes.frombytes(sizes.tobytes())

    def rows(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and where each text starts. `end_id`
        is put after each text; a null text is empty."""
        data, rows = A.text_bytes(column)
        raw = data.tobytes()
        start, end, _ = A.words(data, rows)
        # A stop after a letter is a unit of its own and is cut off, so that
        # fewer words are distinct.
        stop = (end - start > 1) & np.isin(data[end - 1], (44, 46))
        letter = data[np.maximum(end - 2, 0)] | 32
        cuts = end[stop & (letter >= 97) & (letter <= 122)] - 1
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        before = np.searchsorted(start, rows)
        # Case matters only in the names of special tokens.
        codes = A.CODES if b"<|" in raw else A.LOWER_CODES
        which, distinct = pd.factorize(A.span_hashes(data, start, end, codes))
        if len(self.known) > REMEMBERED:
            self.forget()
        number = [self.known.get(h, -1) for h in distinct.tolist()]
        place = np.array(number, np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            self.learn([raw[start[i] : end[i]].decode("utf-8") for i in first[new]])
            place[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(distinct[new].tolist(), place[new].tolist()))
        which = place[which]
        ids, sizes = np.array(self.ids, np.uint32), np.array(self.sizes, np.int64)
        starts = np.cumsum(sizes) - sizes
        if end_id is not None:
            which = np.insert(which, before[1:], len(sizes))
            before = before + np.arange(len(before))
            ids, sizes, starts = np.append(ids, np.uint32(end_id)), np.append(sizes, 1), np.append(starts, len(ids))
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        return picked(ids, starts[which], sizes[which]), total[before]


@cache
def encoder(path: str) -> Encoder:
    """One for each worker process."""
    return Encoder(path)


def token_ids(column: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """See `Encoder.rows`."""
    return encoder(path).rows(column, end_id)
