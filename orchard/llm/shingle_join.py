"""Documents that share nearly all their word n-grams, found exactly.

Two sets with a Jaccard similarity above the threshold differ in few elements, a number
bounded by their sizes. If the range of hashes is cut into a few more parts than that, the
two sets agree in one whole part. Documents are therefore looked up by the contents of
their parts. Those that agree in one form a family, and within a family a blocked sparse
product of the document by n-gram incidence counts every overlap; pairs below the bound
that their sizes set are discarded. Equal sets stand for one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.shared_keys import connected_components, key_filter
from orchard.llm.text_hashing import FOLDED_WEIGHTS, gram_hashes, hash_words, mix, signed, slices
from orchard.session import run_folder

#: Bytes of text whose shingles and part keys are held at once.
SLICE_BYTES = 2_000_000
#: N-grams and sets in one block of a family; a pair of blocks is compared at once.
BLOCK_GRAMS, BLOCK_SETS = 1_000_000, 1_000
PRODUCT_COLUMNS = 2048


@dataclass(frozen=True)
class SetJoin:
    """Sets of ``words``-word shingles, linked at ``percent`` of Jaccard similarity or more."""

    words: int
    percent: int

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of each text as (text, hash), sorted; a shorter text is one shingle."""
        found = hash_words(texts, weights=FOLDED_WEIGHTS)
        text, counts = found.text_index(), np.diff(found.firsts)
        grams = gram_hashes(found.hashes, self.words)
        whole = text[: len(grams)] == text[self.words - 1 :]
        hashes, index = grams[whole], text[: len(grams)][whole]
        for short in np.flatnonzero((counts > 0) & (counts < self.words)):
            own = found.hashes[found.firsts[short] : found.firsts[short + 1]]
            hashes, index = np.append(hashes, gram_hashes(own, len(own)) + np.uint64(len(own))), np.append(index, short)
        order = np.lexsort((hashes, index))
        hashes, index = hashes[order], index[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (index[1:] != index[:-1])
        return index[fresh], hashes[fresh]

    def most_differing(self, total: np.ndarray) -> np.ndarray:
        """Elements in which two linked sets of ``total`` elements together differ at most."""
        return total * (100 - self.percent) // (100 + self.percent)

    def size_classes(self, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first size of each class and of one more, the parts in which a class is compared, and the spare parts.

        Linked sets lie in one class or in neighbouring ones. Spare parts are those beyond
        what ensures one that agrees: with as many, at least one more part agrees than a
        set has parts without elements, and those needn't be looked up.
        """
        begins = [1]
        while begins[-1] <= largest or len(begins) < 3:
            begins.append(100 * begins[-1] // self.percent + 1)
        begins += [100 * begins[-1] // self.percent + 1]
        begins += [100 * begins[-1] // self.percent + 1]
        parts, spares = [], []
        for i, end in enumerate(begins[1:]):
            needed = self.most_differing(2 * (end - 1)) + 1
            spare, bare = 2, 1e9
            while bare + 4 * bare**0.5 > spare and spare < needed:
                spare += 1
                bare = (needed + spare) * np.exp(-begins[max(i - 1, 0)] / (needed + spare))
            parts.append(needed + spare)
            spares.append(spare)
        return np.array(begins, np.int64), np.array(parts, np.int64), np.array(spares, np.int64)

    def part_keys(self, text: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the parts of each set, as (text, key, least); linked sets have keys in common.

        A set is cut up once for its own class and once for the next. ``least`` is how many
        keys of one cut any linked set must share with it.
        """
        sizes = np.bincount(text, minlength=texts)
        begins, parts, spares = self.size_classes(int(sizes.max(initial=0)))
        own = np.searchsorted(begins, sizes, "right") - 1
        values, out = mix(hashes + np.uint64(1)), []
        for up in (0, 1):
            kind = np.maximum(own + up, 0)
            count = parts[kind]
            part = ((hashes >> np.uint64(32)) * count[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            fresh = np.ones(len(text), bool)
            fresh[1:] = (text[1:] != text[:-1]) | (part[1:] != part[:-1])
            begin = np.flatnonzero(fresh)
            sums = np.add.reduceat(values, begin) if len(begin) else values
            filled = np.bincount(text[begin], minlength=texts)
            partner = np.minimum(100 * sizes // self.percent, begins[kind + 1] - 1)
            least = np.maximum(filled - self.most_differing(sizes + partner), 1)
            out.append((text[begin], _part_key(sums, part[begin], kind[text[begin]]), least[text[begin]]))
            for i in np.flatnonzero((sizes > 0) & (count - filled > spares[kind])):
                bare = np.setdiff1d(np.arange(count[i]), part[begin][text[begin] == i])
                out.append((np.full(len(bare), i), _part_key(np.zeros(len(bare), np.uint64), bare, np.full(len(bare), kind[i])), np.full(len(bare), least[i])))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set the first set it is connected to by links, from the product of incidences."""
        sizes = np.array([len(s) for s in sets], np.int64)
        row = np.repeat(np.arange(len(sets)), sizes)
        _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        many = shared[column] > 1
        row, column = row[many], np.unique(column[many], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, PRODUCT_COLUMNS):
            a, b = np.searchsorted(column, (first, first + PRODUCT_COLUMNS))
            block = np.zeros((len(sets), PRODUCT_COLUMNS), np.float32)
            block[row[a:b], column[a:b] - first] = 1
            overlap += block @ block.T
        bound = self.percent * (sizes[:, None] + sizes) / (100 + self.percent)
        links = overlap >= bound - 1e-6
        np.fill_diagonal(links, True)
        roots = np.arange(len(sets))
        while True:
            new = np.array([roots[line].min() for line in links])
            if (new == roots).all():
                return roots
            roots = new


def _part_key(sums: np.ndarray, part: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return mix(sums + mix((part.astype(np.uint64) << np.uint64(12)) + kind.astype(np.uint64) + np.uint64(1)))


def _lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    """Values of each text as a list of longs."""
    order = np.argsort(text, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(values[order])))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles and component_id of every row of ``documents`` (doc_id, text).

    A-Z count as a-z; words are runs of anything but ASCII white space. Two documents are
    linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; a text of fewer words is one shingle. ``component_id`` is
    the smallest doc_id that a document reaches by links. A document without words is
    linked with nothing, and so is one with a null id, whose component is null. A repeated
    row is a copy. Other columns are ignored.
    """
    join = SetJoin(words, percent)
    spark = documents.sparkSession
    folder = run_folder(spark, "shingle-join")
    documents = documents.select("doc_id", "text")

    def part_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                text, hashes = join.shingles(part.column("text"))
                sums = _set_keys(text, hashes, len(part))
                at, keys, _ = join.part_keys(text, hashes, len(part))
                yield pa.RecordBatch.from_arrays([pa.array(signed(sums[at])), pa.array(signed(keys))], ["set", "part"])

    known = documents.where("doc_id is not null")
    # Nearly all parts differ, so merging them before they are dealt out would only take memory.
    parts = known.mapInArrow(part_keys, "set long, part long").repartition("part")
    shared = parts.groupBy("part").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b")
    met = key_filter(shared.select("part"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                text, hashes = join.shingles(part.column("text"))
                at, keys, least = join.part_keys(text, hashes, len(part))
                passed = met.passes(keys)
                # A set that meets others in fewer parts than any linked one must share is linked with none.
                passed[passed] = np.bincount(at[passed], minlength=len(part))[at[passed]] >= least[passed]
                sizes = np.bincount(text, minlength=len(part))
                columns = [pa.array(sizes), pa.array(signed(_set_keys(text, hashes, len(part))), mask=sizes == 0)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns, _lists(at[passed], keys[passed], len(part))],
                    ["doc_id", "n_shingles", "set", "parts"],
                )

    documents.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        sets_of, "doc_id long, n_shingles long, set long, parts array<long>"
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Sets that agree in a part, each tied to the smallest of them, make up families.
    met_parts = sets.where("set is not null and doc_id is not null").select("set", F.explode("parts").alias("part")).distinct()
    hubs = met_parts.groupBy("part").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub < last")
    ties = met_parts.join(hubs.select("part", "hub"), "part").where("set > hub").select("set", "hub")
    tied = connected_components(ties, f"{folder}/families")
    families = tied.select(F.col("node").alias("set"), F.col("root").alias("family")).union(tied.select("root", "root").distinct())
    first = sets.where("set is not null and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    first.join(families, "set", "left").write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    members = first.where("family is not null").select(F.col("first_id").alias("doc_id"), "family", "n")
    wanted = key_filter(members.select(F.xxhash64("doc_id")))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(wanted.passes(batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64))))
            for part in slices(chosen, limit=SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(*join.shingles(part.column("text")), len(part))], ["doc_id", "grams"]
                )

    grams = known.withColumns({"doc_id": F.col("doc_id").cast("long"), "key": F.xxhash64(F.col("doc_id").cast("long"))}).mapInArrow(
        contents, "doc_id long, grams array<long>"
    )
    blocks = members.groupBy("family").agg(F.greatest(F.ceil(F.sum("n") / BLOCK_GRAMS), F.ceil(F.count("n") / BLOCK_SETS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Every pair of blocks meets in one group; a single block is a group by itself.
    other = F.when(F.col("blocks") > 1, F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))).otherwise(F.array(F.lit(0)))
    dealt = (
        members.join(blocks, "family").withColumn("own", own).withColumn("other", F.explode(other)).join(grams, "doc_id")
        .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "grams")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        grams = group.column("grams").combine_chunks()
        offsets, flat = grams.offsets.to_numpy(), grams.values.to_numpy()
        roots = join.linked([flat[offsets[i] : offsets[i + 1]] for i in order])
        found = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[order][found], "b": ids[order][roots[found]]})

    links = dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")
    components = connected_components(links, f"{folder}/components")
    classes = first.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set", F.coalesce("root", "first_id").alias("class")
    )
    return sets.join(classes, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id")
    )


def _set_keys(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A hash of each text's whole set."""
    sums = np.zeros(texts, np.uint64)
    np.add.at(sums, text, mix(hashes + np.uint64(2)))
    return mix(sums)
