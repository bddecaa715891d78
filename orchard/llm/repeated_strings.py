"""Removal of long byte strings that occur more than once anywhere in a collection.

Every ``window`` bytes of a text are filed under their anchor, the gram with the smallest
hash in them, so equal windows meet under one anchor, at the same distance from it.
Neighbouring windows with one anchor travel as one strip of text. Only strips whose anchor
occurs again are dealt out by anchor, through Spark's sorted shuffle files, which a task
reads in sequence, one bounded collection of strips at a time.

Over each collection the Burrows-Wheeler transform and the common prefixes are built column
by column, from the last byte to the first: every round inserts one byte of each strip in
front of its suffix, and sorting the transform's column gives the next order. Strips lie
side by side with their anchors in one column, so a suffix only needs comparing with those
of its own column. A window occurs again where a neighbour in that order has a common
prefix of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.shared_keys import KeyFilter, key_filter
from orchard.llm.text_hashing import BYTE_WEIGHTS, INVERSES, POWERS, mix, signed, slices, text_bytes
from orchard.llm.token_ids import ragged_take
from orchard.session import run_folder

#: Windows whose hashes are held at once. Their places fit in the low bits of a hash.
BLOCK_BITS = 19
#: Strips in one collection, but for those that share its last anchor.
COLLECTION_STRIPS = 20_000
#: One in 256 strips sets one of 64 bits of its anchor. With so many bits set, the anchor
#: has about 20,000 different strips or more and its windows are filed one by one.
CROWDED_SAMPLE, CROWDED_BITS = 256, 48

STRIPS = "doc_id long, text_key long, begin long, windows long, anchor long, key long, lead long, passage binary"


@dataclass
class Strips:
    """Runs of windows with one anchor: first byte, number of windows, bytes before the anchor, its hash and the run's."""

    begin: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def where(self, chosen: np.ndarray) -> Strips:
        return Strips(*(x[chosen] for x in (self.begin, self.windows, self.lead, self.anchor, self.key)))


def anchor_bytes(window: int) -> int:
    return max(window // 4, 1)


def find_strips(data: np.ndarray, begins: np.ndarray, window: int, crowded: KeyFilter | None = None, only_crowded: bool = False) -> Strips:
    """All windows of the texts that begin in ``data`` at ``begins``.

    A window with a crowded anchor is a strip of its own, with the hash of its bytes as anchor.
    """
    found = []
    for first in range(0, len(data) - window + 1, 1 << BLOCK_BITS):
        last = min(first + (1 << BLOCK_BITS), len(data) - window + 1)
        found.append(_strips_between(data, begins, first, last, window, crowded, only_crowded))
    if not found:
        none = np.zeros(0, np.int64)
        return Strips(none, none, none, none.view(np.uint64), none.view(np.uint64))
    return Strips(*(np.concatenate([getattr(s, c) for s in found]) for c in ("begin", "windows", "lead", "anchor", "key")))


def _strips_between(data, begins, first, last, window, crowded, only_crowded) -> Strips:
    piece, count, size = data[first : last + window - 1], last - first, anchor_bytes(window)
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(BYTE_WEIGHTS[piece] * POWERS[: len(piece)], out=sums[1:])

    def hashes(begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((sums[end] - sums[begin]) * INVERSES[begin])

    grams = hashes(slice(0, len(piece) - size + 1), slice(size, None))
    places = np.uint64((1 << BLOCK_BITS + 1) - 1)
    least = _least_of_each((grams & ~places) | np.arange(len(grams), dtype=np.uint64), window - size + 1)
    anchor_at = (least & places).astype(np.int64)

    # A window is inside a text if no text begins after its first byte.
    inner = begins[(begins > first) & (begins < last + window - 1)] - first
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.maximum(inner - window + 1, 0), 1)
    np.add.at(change, np.minimum(inner, count), -1)
    inside = np.cumsum(change[:count]) == 0
    fresh = inside.copy()
    fresh[1:] &= (anchor_at[1:] != anchor_at[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(fresh)
    stops = np.append(np.flatnonzero(fresh | ~inside), count)
    windows = stops[np.searchsorted(stops, begin, "right")] - begin
    anchor = grams[anchor_at[begin]]
    strips = Strips(begin + first, windows, anchor_at[begin] - begin, anchor, hashes(begin, begin + windows + window - 1))
    if crowded is None:
        return strips
    alone = crowded.passes(anchor)
    single = ragged_take(np.arange(count), begin[alone], windows[alone])
    one = np.ones(len(single), np.int64)
    cut = Strips(single + first, one, 0 * one, hashes(single, single + window), np.repeat(anchor[alone], windows[alone]))
    rest = strips.where(~alone & (not only_crowded))
    return Strips(*(np.concatenate([getattr(s, c) for s in (rest, cut)]) for c in ("begin", "windows", "lead", "anchor", "key")))


def _least_of_each(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values."""
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (span - reach)], values[span - reach :])


def repeated_windows(data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each strip occur again in the collection, by column; an anchor lies in column ``window - anchor_bytes``.

    ``order`` holds the strips sorted by what follows the current column, and ``prefix`` how
    much of that each has in common with the one before it.
    """
    reach, count = window - anchor_bytes(window), len(lead)
    again = np.zeros((count, reach + 1), bool)
    order, prefix = np.arange(count), np.zeros(count + 1, np.int32)
    # Where column 0 would lie in the data, and the columns that the strip covers.
    zero, begin = offsets[:-1] - (reach - lead), reach - lead
    end = begin + np.diff(offsets)
    for column in range(int(end.max(initial=0)) - 1, -1, -1):
        here = (begin <= column) & (column < end)
        transform = np.zeros(count, np.uint16)
        transform[here] = data[zero[here] + column].astype(np.uint16) + 1
        moved = np.argsort(transform, kind="stable")
        follows = transform[moved]
        same = np.flatnonzero((follows[1:] == follows[:-1]) & (follows[1:] > 0))
        updated = np.zeros(count + 1, np.int32)
        if len(same):
            between = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
            updated[same + 1] = np.minimum.reduceat(prefix, between)[::2] + 1
        order, zero, begin, end, prefix = order[moved], zero[moved], begin[moved], end[moved], updated
        if column <= reach:
            long = prefix >= window
            again[order[long[:-1] | long[1:]], column] = True
    return again


def remove_repeated_strings(documents: DataFrame, window: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every row of ``documents`` (doc_id, text).

    A byte of a text's UTF-8 form is removed if a string of ``window`` bytes around it also
    begins anywhere else, in another row or in its own; strings don't reach over texts.
    ``n_spans`` counts the gaps. Cuts may fall within a character, so ``kept`` is binary. A
    null text is empty. Null and repeated ids are kept apart by their texts; repeated rows
    are copies of each other. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    met, crowded = _shared_anchors(documents.select("text"), window)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            known, batch = _settled(batch)
            yield _spans(known, np.arange(len(known)), 0, known.column("windows").to_numpy(), window)
            anchor = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if len(cuts) and sum(map(len, held)) + len(batch) >= COLLECTION_STRIPS:
                yield matched([*held, batch.slice(0, cuts[-1])])
                held, batch = [], batch.slice(cuts[-1])
            held.append(batch)
        if held:
            yield matched(held)

    def matched(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        strips = pa.concat_batches(held)
        lead = strips.column("lead").to_numpy()
        edges = np.diff(repeated_windows(*text_bytes(strips.column("passage")), lead, window).view(np.int8), prepend=0, append=0, axis=1)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return _spans(strips, row, begin - (window - anchor_bytes(window) - lead)[row], end - begin, window)

    strips = documents.mapInArrow(_candidate_strips(met, crowded, window), STRIPS)
    spans = (
        strips.repartition("anchor").sortWithinPartitions("anchor", "key")
        .mapInArrow(match, "doc_id long, text_key long, begin long, end long")
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )
    joined = documents.join(
        spans.toDF("span_id", "span_key", "spans"), F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")), "left"
    )
    return joined.select("doc_id", "text", "spans").mapInArrow(_keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _shared_anchors(texts: DataFrame, window: int) -> tuple[KeyFilter, KeyFilter | None]:
    """Anchors that occur more than once, and those with too many different strips, if there are any."""

    def occurrences(crowded: KeyFilter | None) -> DataFrame:
        def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    found = find_strips(*text_bytes(part.column("text")), window, crowded, only_crowded=True)
                    sampled = found.key % np.uint64(CROWDED_SAMPLE) == 0
                    bit = np.where(sampled, np.uint64(1) << (found.key >> np.uint64(58)), np.uint64(0))
                    yield pa.RecordBatch.from_arrays([pa.array(signed(found.anchor)), pa.array(signed(bit))], ["anchor", "bit"])

        found = texts.mapInArrow(anchors, "anchor long, bit long").groupBy("anchor")
        return found.agg(F.count(F.lit(1)).alias("n"), F.bit_or("bit").alias("bits")).where("n > 1")

    spark = texts.sparkSession
    folder = f"{run_folder(spark, 'repeated-strings')}/anchors"
    occurrences(None).select("anchor", (F.bit_count("bits") >= CROWDED_BITS).alias("crowded")).write.parquet(folder)
    shared = spark.read.parquet(folder)
    many = shared.where("crowded").select("anchor")
    if many.isEmpty():
        return key_filter(shared.select("anchor")), None
    crowded = key_filter(many)
    return key_filter(shared.where("not crowded").select("anchor").union(occurrences(crowded).select("anchor"))), crowded


def _candidate_strips(met: KeyFilter, crowded: KeyFilter | None, window: int):
    """Strips whose anchor may occur again, each different one once per slice of rows.

    Where a slice holds a strip several times, all of its windows are known to occur again:
    they come as rows without a passage, neighbouring ones in one, and the strip as a row
    without a place.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, begins = text_bytes(part.column("text"))
                found = find_strips(data, begins, window, crowded)
                found = found.where(met.passes(found.anchor))
                order = np.lexsort((found.key, found.anchor))
                found = found.where(order)
                equal = (found.anchor[1:] == found.anchor[:-1]) & (found.key[1:] == found.key[:-1])
                again = np.append(equal, False) | np.append([False], equal) if len(order) else np.zeros(0, bool)
                first = ~np.append([False], equal) if len(order) else again
                begin, windows = _joined(found.begin[again], found.windows[again])
                yield _rows(part, begins, begin, windows, None, None, None)
                strips = found.where(first)
                ends = strips.begin + strips.windows + window - 1
                offsets = np.concatenate([[0], np.cumsum(ends - strips.begin)]).astype(np.int64)
                passage = pa.Array.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ragged_take(data, strips.begin, ends - strips.begin))]
                )
                yield _rows(part, begins, strips.begin, strips.windows, strips, passage, again[first])

    return find


def _joined(begin: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows with those that continue each other put together."""
    order = np.argsort(begin)
    begin, windows = begin[order], windows[order]
    fresh = np.flatnonzero(np.append([True], begin[1:] != begin[:-1] + windows[:-1])) if len(begin) else order
    return begin[fresh], np.add.reduceat(windows, fresh) if len(begin) else windows


def _rows(part, begins, begin, windows, strips, passage, placeless) -> pa.RecordBatch:
    text = np.searchsorted(begins, begin, "right") - 1
    place = begin - begins[text]
    text_key = part.column("text_key").take(pa.array(text))
    if strips is None:
        # Nothing is left to match, so these are dealt out evenly.
        key = mix(text_key.to_numpy().view(np.uint64) + place.astype(np.uint64))
        anchor, lead, passage = key, np.zeros(len(begin), np.int64), pa.nulls(len(begin), pa.binary())
    else:
        anchor, key, lead, passage = strips.anchor, strips.key, strips.lead, passage.cast(pa.binary())
        place = np.where(placeless, -1, place)
    columns = [part.column("doc_id").take(pa.array(text)), text_key, *map(pa.array, (place, windows, signed(anchor), signed(key), lead)), passage]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "begin", "windows", "anchor", "key", "lead", "passage"])


def _settled(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Rows of sorted strips whose windows all occur again, and each different strip once, without a place if it is among those."""
    anchor, key = batch.column("anchor").to_numpy(), batch.column("key").to_numpy()
    equal = np.zeros(len(batch) + 1, bool)
    equal[1:-1] = (anchor[1:] == anchor[:-1]) & (key[1:] == key[:-1])
    bare = batch.column("passage").is_null().to_numpy(zero_copy_only=False)
    again = equal[1:] | equal[:-1] | bare
    begin = batch.column("begin").to_numpy()
    at = batch.schema.get_field_index("begin")
    rest = batch.set_column(at, "begin", pa.array(np.where(again, -1, begin))).filter(pa.array(~equal[:-1] & ~bare))
    return batch.filter(pa.array(again)), rest


def _spans(strips: pa.RecordBatch, row: np.ndarray, first: np.ndarray | int, windows: np.ndarray, window: int) -> pa.RecordBatch:
    """The bytes that runs of windows cover in their texts: each ``windows`` long, from the ``first`` one of the strip in ``row`` on."""
    place = strips.column("begin").to_numpy()[row]
    begin = place + first
    ids = [strips.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")]
    spans = pa.RecordBatch.from_arrays([*ids, pa.array(begin), pa.array(begin + windows + window - 1)], ["doc_id", "text_key", "begin", "end"])
    return spans.filter(pa.array(place >= 0))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its ``spans``."""
    for batch in batches:
        for part in slices(batch):
            data, begins = text_bytes(part.column("text"))
            spans = part.column("spans")
            text = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
            begin, end = (begins[text] + x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1]) > 0
            fresh = gone.copy()
            fresh[1:] &= ~gone[:-1]
            fresh[begins[:-1][begins[:-1] < len(data)]] = gone[begins[:-1][begins[:-1] < len(data)]]
            removed, gaps = (np.diff(np.concatenate([[0], np.cumsum(x)])[begins]) for x in (gone, fresh))
            left = np.concatenate([[0], np.cumsum(~gone)])[begins].astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, (np.diff(begins), removed, gaps)), kept.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )
