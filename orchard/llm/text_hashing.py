"""Vectorised hashing of the words of many texts at once.

A word's hash is the sum of a random weight per byte times a power of its place, taken as
a difference of running sums, so whole Arrow buffers are hashed without cutting them into
strings. Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000
SLICE_BYTES = 8_000_000

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xA24BAED4963EE407)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_WEIGHTS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
FOLDED_WEIGHTS = BYTE_WEIGHTS.copy()
FOLDED_WEIGHTS[65:91] = BYTE_WEIGHTS[97:123]

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
NOT_WORD = np.ones(256, bool)
NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


POWERS, INVERSES = _powers(_BASE, PIECE_BYTES), _powers(pow(_BASE, -1, 2**64), PIECE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one entry more); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or begins[-1] == begins[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of many texts: hashes, byte ranges in ``data`` and each text's first word (one entry more)."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    prefixes: dict[int, np.ndarray]

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def hash_words(
    texts: pa.Array,
    gap: np.ndarray = _WHITE,
    weights: np.ndarray = BYTE_WEIGHTS,
    prefixes: tuple[int, ...] = (),
    breaks: np.ndarray | None = None,
) -> Words:
    """Hash every maximal run of bytes outside ``gap``.

    ``prefixes`` asks for hashes of each word's first so many bytes too (0 where the word
    is not longer). ``breaks`` adds byte positions at which a run is cut. Long buffers are
    hashed in pieces that end between words, so memory stays bounded.
    """
    data, begins = text_bytes(texts)
    breaks = begins if breaks is None else np.union1d(begins, breaks)
    found = []
    at = 0
    while at < len(data):
        to = _piece_end(data, breaks, gap, at)
        found.append(_hash_piece(data[at:to], breaks[(breaks >= at) & (breaks < to)] - at, gap, weights, prefixes, at))
        at = to
    begin, end, hashes, *more = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), *(np.zeros(0, np.uint64) for _ in range(1 + len(prefixes)))
    )
    return Words(data, begin, end, hashes, np.searchsorted(begin, begins), dict(zip(prefixes, more, strict=True)))


def _piece_end(data: np.ndarray, breaks: np.ndarray, gap: np.ndarray, at: int) -> int:
    limit = at + PIECE_BYTES
    if limit >= len(data):
        return len(data)
    cut = breaks[np.searchsorted(breaks, limit, "right") - 1]
    if cut > at:
        return int(cut)
    spaces = np.flatnonzero(gap[data[at:limit]])
    if len(spaces):
        return at + int(spaces[-1]) + 1
    while limit < len(data) and not gap[data[limit]] and limit not in breaks:  # one word longer than a piece
        limit += 1
    return limit


def _hash_piece(data, breaks, gap, weights, prefixes, at):
    inside = ~gap[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[breaks] = True
    begin = np.flatnonzero(inside & fresh[:-1])
    fresh[1:-1] = ~inside[1:]
    fresh[breaks] = True
    fresh[-1] = True
    end = np.flatnonzero(inside & fresh[1:]) + 1
    powers, inverses = POWERS, INVERSES
    if len(data) > len(powers):
        powers, inverses = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[data] * powers[: len(data)], out=sums[1:])
    back = inverses[begin]
    out = [begin + at, end + at, mix((sums[end] - sums[begin]) * back)]
    for n in prefixes:
        cut = np.minimum(begin + n, end)
        out.append(np.where(end - begin > n, mix((sums[cut] - sums[begin]) * back + np.uint64(n)), np.uint64(0)))
    return out


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive word hashes, by first word; texts are not told apart."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, power = np.zeros(count, np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for i in range(size):
            total += hashes[i : i + count] * power
            power = power * _GRAM_BASE
    return mix(total)


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark's long holds."""
    return values.view(np.int64)
