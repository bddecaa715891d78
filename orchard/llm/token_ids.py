"""Token ids of many texts at once, with each distinct word encoded only once per worker.

The tokenizers this serves never join characters across white space, so a text's ids are
its words' ids in a row. Frequent words are then looked up instead of encoded again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered by one worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000


def ragged_take(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[begin : begin + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(begins - (ends - lengths), lengths)]


class WordEncoder:
    """Encodes texts through a memory of word ids; ids are those of the tokenizer itself."""

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # Where the tokenizer only lowers the case of plain letters, its model alone gives their ids.
        probe = self.tokenizer.encode("Plain", add_special_tokens=False).ids
        self.lowers = probe == [t.id for t in self.tokenizer.model.tokenize("plain")]
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ".,;:!?"}
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and the number of ids of each text; a null text has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = parts.flatten().dictionary_encode()
        slots = self._slots(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        parts_of = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
        return ragged_take(self.ids, self.begins[slots], lengths), np.diff(ends[parts_of.astype(np.int64)])

    def _slots(self, words: list[str]) -> np.ndarray:
        if len(self.slots) + len(words) > REMEMBERED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.slots]
        if new:
            encoded = self._encode_words(new)
            lengths = np.fromiter(map(len, encoded), np.int64, len(new))
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new)), strict=True))
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, flat])
        return np.fromiter((self.slots[w] for w in words), np.int64, len(words))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        model, found = self.tokenizer.model, dict.fromkeys(words)
        if self.lowers:
            for word in words:
                mark = self.marks.get(word[-1:], [])
                letters = word[:-1] if mark else word
                if letters.isascii() and letters.isalpha():
                    found[word] = [*(t.id for t in model.tokenize(letters.lower())), *mark]
        rest = [word for word, ids in found.items() if ids is None]
        found.update(zip(rest, (e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)), strict=True))
        return list(found.values())


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(tokenizer_path)


def append_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1


def binary_runs(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each run of ids as one binary value of little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int64)
    data = pa.py_buffer(ids.astype("<u4", copy=False))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), data]).cast(pa.binary())
