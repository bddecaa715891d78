"""Document fingerprints that tell which paragraphs differ between versions.

A fingerprint is an invertible Bloom lookup table of a text's paragraph digests: each
digest is added to one cell in each of three tables. Peeling cells that hold a single
digest recovers the digests one after another. A text's tables are doubled until all its
digests come out, so the fingerprint grows with the number of paragraphs.

Two fingerprints are compared without the texts. The larger tables are folded to the size
of the smaller ones and subtracted, which leaves only the digests in which the texts
differ. If these are too many to peel at that size, both fingerprints are peeled whole.

A paragraph is a line or a sentence of one; a repeated paragraph counts each time.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from orchard.llm.text_hashing import hash_words, mix, slices, text_bytes

TABLES = 3
#: Cells per table of the smallest fingerprint, as a power of two.
FIRST_POWER = 3
#: Tables with more digests than this share of their cells can hardly be peeled and are not tried.
MOST_FILLED = 0.8

_LINE_END = np.zeros(256, bool)
_LINE_END[[10, 13]] = True
_CELL = np.dtype([("count", "i1"), ("key", "<u8"), ("check", "<u4")])
_HEAD = 8


@dataclass
class Digests:
    """Different paragraph digests of several texts: the text of each, its value, and 1 or -1 for the side it is on."""

    text: np.ndarray
    value: np.ndarray
    side: np.ndarray

    @classmethod
    def joined(cls, parts: list[Digests]) -> Digests:
        kinds = (("text", np.int64), ("value", np.uint64), ("side", np.int8))
        return cls(*(np.concatenate([np.zeros(0, kind), *(getattr(p, name) for p in parts)]).astype(kind) for name, kind in kinds))

    def where(self, chosen: np.ndarray) -> Digests:
        return Digests(self.text[chosen], self.value[chosen], self.side[chosen])

    def of(self, texts: np.ndarray, count: int) -> Digests:
        """The digests of some of ``count`` texts, numbered by their place among these."""
        place = np.full(count, -1)
        place[texts] = np.arange(len(texts))
        found = self.where(place[self.text] >= 0)
        return Digests(place[found.text], found.value, found.side)


def paragraph_digests(texts: pa.Array) -> Digests:
    data, _ = text_bytes(texts)
    sentence_ends = np.flatnonzero((data[:-1] == ord(".")) & (data[1:] == ord(" "))) + 1
    found = hash_words(texts, gap=_LINE_END, breaks=sentence_ends)
    order = np.lexsort((found.hashes, text := found.text_index()))
    text, value = text[order], found.hashes[order]
    begins = np.flatnonzero(_first(text, value))
    copy = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
    return _different(Digests(text, mix(value + copy.astype(np.uint64)), np.ones(len(text), np.int8)))


def _first(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which of the sorted digests are unlike the one before."""
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return first


def _different(digests: Digests) -> Digests:
    """Each digest once, sorted by text."""
    digests = digests.where(np.lexsort((digests.value, digests.text)))
    return digests.where(_first(digests.text, digests.value))


def _check(value: np.ndarray) -> np.ndarray:
    return (mix(value ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class Sketch:
    """Cells of several texts: for each text three tables of ``2 ** power`` cells. All sums wrap."""

    power: int
    count: np.ndarray
    key: np.ndarray
    check: np.ndarray

    @classmethod
    def build(cls, digests: Digests, texts: int, power: int) -> Sketch:
        cells = texts * TABLES << power
        sketch = cls(power, np.zeros(cells, np.int8), np.zeros(cells, np.uint64), np.zeros(cells, np.uint32))
        sketch.add(digests.text, digests.value, digests.side)
        return sketch

    @classmethod
    def read(cls, prints: list[bytes], power: int) -> Sketch:
        cells = np.frombuffer(b"".join(p[_HEAD:] for p in prints), _CELL)
        return cls(power, *(np.ascontiguousarray(cells[name]) for name in _CELL.names))

    def write(self) -> list[bytes]:
        """Each text's cells."""
        cells = np.empty(len(self.count), _CELL)
        for name in _CELL.names:
            cells[name] = getattr(self, name)
        return [row.tobytes() for row in cells.reshape(-1, TABLES << self.power)]

    def add(self, text: np.ndarray, value: np.ndarray, times: np.ndarray) -> None:
        """Add each digest to its text's cells ``times`` (1 or -1) times."""
        key, check = value * times.astype(np.uint64), _check(value) * times.astype(np.uint32)
        for table in range(TABLES):
            cell = mix(value + np.uint64(table)) & np.uint64((1 << self.power) - 1)
            at = ((text * TABLES + table) << self.power) + cell.astype(np.int64)
            np.add.at(self.count, at, times)
            np.add.at(self.key, at, key)
            np.add.at(self.check, at, check)

    def folded(self, power: int) -> Sketch:
        """The same digests in smaller tables."""
        sums = (x.reshape(-1, 1 << (self.power - power), 1 << power).sum(axis=1, dtype=x.dtype).ravel() for x in (self.count, self.key, self.check))
        return Sketch(power, *sums)

    def minus(self, other: Sketch) -> Sketch:
        return Sketch(self.power, self.count - other.count, self.key - other.key, self.check - other.check)

    def peel(self) -> tuple[Digests, np.ndarray]:
        """Take out all digests that can be recovered; also tells which texts came out whole."""
        found = []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            times = self.count[at]
            value = self.key[at] * times.astype(np.uint64)
            pure = self.check[at] * times.astype(np.uint32) == _check(value)
            if not pure.any():
                break
            found.append(_different(Digests(at[pure] // (TABLES << self.power), value[pure], times[pure])))
            self.add(found[-1].text, found[-1].value, -found[-1].side)
        left = (self.count != 0) | (self.key != 0) | (self.check != 0)
        return Digests.joined(found), ~left.reshape(-1, TABLES << self.power).any(axis=1)


def fingerprints(texts: pa.Array) -> list[str]:
    """Each text's fingerprint: its number of paragraphs and the smallest cells that give all of them back, in base 64."""
    digests = paragraph_digests(texts)
    sizes = np.bincount(digests.text, minlength=len(texts))
    prints, power = [""] * len(texts), FIRST_POWER
    left = np.arange(len(texts))
    while len(left):
        tried = left[sizes[left] <= MOST_FILLED * (TABLES << power)]
        if len(tried):
            sketch = Sketch.build(digests.of(tried, len(texts)), len(tried), power)
            cells = sketch.write()
            _, whole = sketch.peel()
            for i in np.flatnonzero(whole):
                prints[tried[i]] = b64encode(int(sizes[tried[i]]).to_bytes(_HEAD, "little") + cells[i]).decode()
            left = np.setdiff1d(left, tried[whole], assume_unique=True)
        power += 1
    return prints


def _power(print_: bytes) -> int:
    return ((len(print_) - _HEAD) // (_CELL.itemsize * TABLES)).bit_length() - 1


def differing(ones: list[str], twos: list[str]) -> tuple[np.ndarray, Digests]:
    """Compare fingerprints pair by pair.

    Returns each pair's likeness (shared paragraphs over all paragraphs; 1 if neither text
    has any) and the digests that only the first (side 1) or only the second (side -1) holds.
    """
    pairs = [(b64decode(a), b64decode(b)) for a, b in zip(ones, twos, strict=True)]
    powers = np.array([(_power(a), _power(b)) for a, b in pairs], np.int64).reshape(-1, 2)
    found = []
    for one, two in np.unique(powers, axis=0):
        group = np.flatnonzero((powers == (one, two)).all(axis=1))
        a, b = Sketch.read([pairs[i][0] for i in group], int(one)), Sketch.read([pairs[i][1] for i in group], int(two))
        least = int(min(one, two))
        apart, whole = a.folded(least).minus(b.folded(least)).peel()
        found.append(_renumbered(apart.where(whole[apart.text]), group))
        if not whole.all():
            (first, _), (second, _) = a.peel(), b.peel()
            second.side = -second.side
            found.append(_renumbered(_unshared(Digests.joined([d.where(~whole[d.text]) for d in (first, second)])), group))
    apart = Digests.joined(found)
    both = np.array([int.from_bytes(a[:_HEAD], "little") + int.from_bytes(b[:_HEAD], "little") for a, b in pairs], np.int64)
    count = np.bincount(apart.text, minlength=len(pairs))
    return np.where(both > 0, (both - count) / np.maximum(both + count, 1), 1.0), apart


def _renumbered(digests: Digests, texts: np.ndarray) -> Digests:
    return Digests(texts[digests.text], digests.value, digests.side)


def _unshared(digests: Digests) -> Digests:
    """Without the digests that come twice, once from each side."""
    digests = digests.where(np.lexsort((digests.value, digests.text)))
    first = _first(digests.text, digests.value)
    return digests.where(first & np.append(first[1:], True))


def _lists(digests: Digests, side: int, texts: int) -> list[np.ndarray]:
    """Each text's digests of one side, as Spark's longs in ascending order."""
    digests = digests.where(digests.side == side)
    value = digests.value.view(np.int64)
    ends = np.cumsum(np.bincount(digests.text, minlength=texts))
    return np.split(value[np.lexsort((value, digests.text))], ends[:-1])


def fingerprint_versions(documents: DataFrame, versions: list[str]) -> DataFrame:
    """Fingerprint ``text`` and other versions of it, and compare the fingerprints.

    Each name in ``versions`` is a text column. They and ``text`` give way to
    ``fingerprint`` and, for each version, ``<version>_fingerprint`` and ``near_<version>``
    (0 to 1). A null text is an empty one. Every row stands for itself, whether repeated or
    without an id; other columns are kept, unless named like a result.
    """
    new = ["fingerprint", *(n for v in versions for n in (f"{v}_fingerprint", f"near_{v}"))]
    kept = [c for c in documents.columns if c not in ("text", *versions, *new)]
    documents = documents.select(*(f"`{c}`" for c in kept), "text", *versions)
    schema = documents.drop("text", *versions).schema
    for name in new:
        schema = schema.add(name, "double" if name.startswith("near_") else "string")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=4_000_000):
                own = fingerprints(part.column("text"))
                columns = [pa.array(own, pa.string())]
                for version in versions:
                    other = fingerprints(part.column(version))
                    columns += [pa.array(other, pa.string()), pa.array(differing(own, other)[0])]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], [*kept, *new])

    return documents.mapInArrow(compare, schema)


def compare_fingerprints(pairs: DataFrame, one: str, two: str) -> DataFrame:
    """Compare stored fingerprints, named by two columns, without their texts.

    Adds ``near`` (0 to 1) and the digests of paragraphs that only one text holds:
    ``only_one`` and ``only_two``, ascending. All three are null where a fingerprint is.
    Columns named like a result are replaced.
    """
    new = ["near", "only_one", "only_two"]
    kept = [c for c in pairs.columns if c not in new]
    pairs = pairs.select(*(f"`{c}`" for c in kept))
    digests = ArrayType(LongType())
    results = [StructField("near", DoubleType()), StructField("only_one", digests), StructField("only_two", digests)]
    schema = StructType([*pairs.schema, *results])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, one):
                sides = list(zip(part.column(one).to_pylist(), part.column(two).to_pylist(), strict=True))
                known = [i for i, pair in enumerate(sides) if None not in pair]
                near, apart = differing([sides[i][0] for i in known], [sides[i][1] for i in known])
                results = [[None] * len(sides) for _ in new]
                for i, *found in zip(known, near, *(_lists(apart, side, len(known)) for side in (1, -1)), strict=False):
                    for result, value in zip(results, found, strict=True):
                        result[i] = value
                columns = [pa.array(r, t) for r, t in zip(results, (pa.float64(), *[pa.list_(pa.int64())] * 2), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*kept, *new])

    return pairs.mapInArrow(compare, schema)
