"""Removal of passages that an earlier document already holds.

A passage repeats if ``window`` consecutive words of it occur in a document with a smaller
id. Every window is filed under its anchor, the smallest hash among the short n-grams in
it, so equal windows meet under one anchor wherever they stand. Neighbouring windows with
one anchor travel as one segment of text. Segments whose anchor several documents share
are the reference. It is cut into shards by anchor, a suffix automaton is built over each
shard, and the segments are streamed through it: their matching statistics give, for every
window, the first document that has it. Documents then lose all words of windows that are
older than themselves.

A short n-gram in many surroundings would put them all into one automaton. Windows of such
an anchor are filed under the hash of all their words instead. Equal windows still meet,
and each different one is a segment of its own, so every automaton stays small.

The reference grows with the corpus, so shards are dealt out by anchor to the segments that
can match them instead of being sent to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.shared_keys import KeyFilter, key_filter
from orchard.llm.text_hashing import Words, gram_hashes, hash_words, mix, signed, slices
from orchard.llm.token_ids import ragged_take
from orchard.session import run_folder

ANCHOR_WORDS = 4
#: Bytes of text whose windows are held at once.
SLICE_BYTES = 4_000_000
#: Segments that one automaton is built over.
SHARD_SEGMENTS = 2_000
#: One in 16 segments sets one of 64 bits of its anchor. With so many bits set, the anchor
#: has about 1,400 different segments or more and its windows are filed one by one.
CROWDED_BITS = 48


class SuffixAutomaton:
    """A suffix automaton over sequences of words that knows the first owner of every substring."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner: list[int] = [2**63 - 1]

    def add(self, words: list[bytes], owner: int) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)
            self.owner[last] = min(self.owner[last], owner)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(2**63 - 1)
        return len(self.next) - 1

    def close(self) -> None:
        """Pass owners on to shorter substrings, longest first."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            shorter = self.link[state]
            self.owner[shorter] = min(self.owner[shorter], self.owner[state])

    def first_owners(self, words: list[bytes], window: int) -> list[int]:
        """For each window of the sequence the smallest owner that has it, or the largest integer."""
        state, matched, found = 0, 0, []
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if at >= window:
                found.append(self.owner[state] if matched >= window else 2**63 - 1)
        return found


@dataclass
class Segments:
    """Runs of windows with one anchor: text, first word in it, number of windows, anchor, hash of the words."""

    words: Words
    text: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def where(self, chosen: np.ndarray) -> Segments:
        return Segments(self.words, *(x[chosen] for x in (self.text, self.place, self.windows, self.anchor, self.key)))

    def passages(self, window: int) -> pa.Array:
        """The segments' text, from the first to the last word."""
        first = self.words.firsts[self.text] + self.place
        begin, end = self.words.begin[first], self.words.end[first + self.windows + window - 2]
        offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int64)
        data = ragged_take(self.words.data, begin, end - begin)
        return pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def find_segments(texts: pa.Array, window: int, crowded: KeyFilter | None = None) -> tuple[Segments, np.ndarray]:
    """Every window of every text, in segments of at most ``window`` windows, and which segments had a crowded anchor.

    A window with a crowded anchor is a segment of its own, with the hash of its words as anchor.
    """
    words = hash_words(texts)
    text = words.text_index()
    count = len(text) - window + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return Segments(words, none, none, none, none.view(np.uint64), none.view(np.uint64)), none.astype(bool)
    short = min(ANCHOR_WORDS, window)
    grams = gram_hashes(words.hashes, short)
    anchor = grams[:count].copy()
    for i in range(1, window - short + 1):
        np.minimum(anchor, grams[i : count + i], out=anchor)
    inside = np.flatnonzero(text[:count] == text[window - 1 :])
    text, anchor = text[inside], anchor[inside]
    hashes = gram_hashes(words.hashes, window)[inside]
    alone = np.zeros(len(text), bool) if crowded is None else crowded.passes(anchor)
    anchor = np.where(alone, hashes, anchor)
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]) | alone[1:]
    begin = np.flatnonzero(fresh)
    within = (np.arange(len(text)) - np.repeat(begin, np.diff(np.append(begin, len(text))))) % window
    begin = np.flatnonzero(within == 0)
    windows = np.diff(np.append(begin, len(text)))
    # Weighed by place, as the same windows may come in another order.
    weighed = hashes * (2 * within + 1).astype(np.uint64)
    key = mix(np.add.reduceat(weighed, begin) + windows.astype(np.uint64)) if len(begin) else hashes
    return Segments(words, text[begin], inside[begin] - words.firsts[text[begin]], windows, anchor[begin], key), alone[begin]


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the remaining words, one space between) of every document.

    ``documents`` has doc_id and text. Words are runs of anything but ASCII white space,
    compared as they are. Rows that share an id count as one document. A document with a
    null id keeps all its words, and others keep what only it shares with them. A null text
    has no words. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = documents.where("doc_id is not null")

    met, crowded = _shared_anchors(known, window)
    shards = reference_segments(known, window, met, crowded).sortWithinPartitions("anchor")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            keys, passages, owners = (shard.column(c).to_pylist() for c in ("key", "passage", "first_id"))
            sequences = [p.split() for p in passages]
            automaton = SuffixAutomaton()
            for words, owner in zip(sequences, owners, strict=True):
                automaton.add(words, owner)
            automaton.close()
            firsts = [automaton.first_owners(words, window) for words in sequences]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))], ["key", "firsts"])

    owned = shards.mapInArrow(match, "key long, firsts array<long>").groupBy("key").agg(F.min("firsts").alias("firsts"))
    uses = known.mapInArrow(_shared_segments(met, crowded, window, False), "doc_id long, place long, key long")
    older = F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("place") + i))
    repeats = (
        uses.join(owned, "key").select("doc_id", F.array_compact(older).alias("starts")).where(F.size("starts") > 0)
        .groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words = [t.encode().split() if t else [] for t in part.column("text").to_pylist()]
                removed, kept = [], []
                for own, starts in zip(words, part.column("starts"), strict=True):
                    gone = np.zeros(len(own) + window + 1, np.int64)
                    if starts.is_valid:
                        at = starts.values.to_numpy()
                        np.add.at(gone, at[at + window <= len(own)], 1)
                        np.add.at(gone, at[at + window <= len(own)] + window, -1)
                    gone = np.cumsum(gone)[: len(own)] > 0
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(w for w, g in zip(own, gone.tolist(), strict=True) if not g).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(w) for w in words], pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return documents.join(repeats, "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def _shared_anchors(known: DataFrame, window: int) -> tuple[KeyFilter, KeyFilter | None]:
    """Anchors that several documents share, and those with too many different segments, if there are any."""

    def owners(crowded: KeyFilter | None) -> DataFrame:
        def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, limit=SLICE_BYTES):
                    found, alone = find_segments(part.column("text"), window, crowded)
                    if crowded is not None:
                        found = found.where(alone)
                    bit = np.where(found.key % np.uint64(16) == 0, np.uint64(1) << (found.key >> np.uint64(58)), np.uint64(0))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(found.text)), pa.array(signed(found.anchor)), pa.array(signed(bit))], ["doc_id", "anchor", "bit"]
                    )

        found = known.mapInArrow(anchors, "doc_id long, anchor long, bit long").groupBy("anchor")
        return found.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.bit_or("bit").alias("bits")).where("a < b")

    spark = known.sparkSession
    folder = f"{run_folder(spark, 'repeated_passages')}/anchors"
    owners(None).select("anchor", (F.bit_count("bits") >= CROWDED_BITS).alias("crowded")).write.parquet(folder)
    shared = spark.read.parquet(folder)
    many = shared.where("crowded").select("anchor")
    if many.isEmpty():
        return key_filter(shared.select("anchor")), None
    crowded = key_filter(many)
    return key_filter(shared.where("not crowded").select("anchor").union(owners(crowded).select("anchor"))), crowded


def reference_segments(known: DataFrame, window: int, met: KeyFilter, crowded: KeyFilter | None) -> DataFrame:
    """Each different segment with a shared anchor and the first document that has it, dealt out by anchor."""
    first = known.mapInArrow(_shared_segments(met, crowded, window, True), "doc_id long, place long, key long, anchor long, passage binary")
    return first.repartition("anchor").groupBy("anchor", "key", "passage").agg(F.min("doc_id").alias("first_id"))


def _shared_segments(met: KeyFilter, crowded: KeyFilter | None, window: int, with_text: bool):
    """Segments whose anchor may be shared: document, first word and hash.

    With text, each different segment comes once per slice of rows, from its first
    document, together with its anchor: a passage in many documents is merged before it is
    dealt out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                found, _ = find_segments(part.column("text"), window, crowded)
                found = found.where(met.passes(found.anchor))
                if with_text:
                    order = np.lexsort((part.column("doc_id").to_numpy()[found.text], found.key))
                    found = found.where(order[np.unique(found.key[order], return_index=True)[1]])
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(found.text)), "place": pa.array(found.place), "key": pa.array(signed(found.key))
                }
                if with_text:
                    columns |= {"anchor": pa.array(signed(found.anchor)), "passage": found.passages(window)}
                yield pa.RecordBatch.from_pydict(columns)

    return find


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in runs of about ``SHARD_SEGMENTS``, never cut within an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        begin = 0
        for end in (np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist():
            if sum(map(len, held)) + end - begin >= SHARD_SEGMENTS:
                yield pa.Table.from_batches([*held, batch.slice(begin, end - begin)])
                held, begin = [], end
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)
