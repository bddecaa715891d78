"""Choice of the documents that read most like a target text collection.

Word n-grams are counted in hashed buckets, over the documents and over the target. A
bucket's gain tells how much more frequent it is in the target; a document's weight is the
mean gain of its n-grams. Noise drawn from the document's id is added before the highest
scores are taken, so documents are sampled without replacement, in proportion to their
importance, rather than picked by a threshold.

The n-grams of a batch are interned in an open-addressed table first: each distinct one is
assigned to its bucket once, and every occurrence then reads its gain through its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orchard.llm.text_hashing import NOT_WORD, slices
from orchard.session import run_folder

SLICE_BYTES = 2_000_000
#: Lower-cases A-Z and turns every byte outside words into a space.
WORDS = bytes(0x20 if NOT_WORD[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class GramTable:
    """The distinct n-grams of a batch by slot, and the slot of every occurrence.

    ``bucket`` and ``count`` are -1 and 0 in empty slots.
    """

    bucket: np.ndarray
    count: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, grams: list[bytes], buckets: int) -> GramTable:
        """Intern the n-grams: probe from the slot that a key names until the slot's n-gram has the same bytes.

        Equal n-grams probe in step, so none ever takes two slots. At most half of the table fills up.
        """
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        texts = np.empty(len(grams), object)
        texts[:] = grams
        size = 1 << (2 * len(grams)).bit_length()
        owner = np.full(size, -1, np.int64)
        slots = (keys & np.uint64(size - 1)).astype(np.int64)
        seeking = np.arange(len(grams))
        while len(seeking):
            at = slots[seeking]
            free = owner[at] < 0
            owner[at[free]] = seeking[free]
            holder = owner[at]
            found = keys[holder] == keys[seeking]
            found[found] = texts[holder[found]] == texts[seeking[found]]
            seeking = seeking[~found]
            slots[seeking] = (slots[seeking] + 1) & (size - 1)
        bucket = np.full(size, -1, np.int64)
        taken = np.flatnonzero(owner >= 0)
        bucket[taken] = [zlib.crc32(gram) % buckets for gram in texts[owner[taken]]]
        return cls(bucket, np.bincount(slots, minlength=size), slots)


def _grams(texts: pa.Array, size: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """N-grams of 1 to ``size`` words of all texts in a row, and how many n-grams and words each text has."""
    grams: list[bytes] = []
    n_grams, n_words = [], []
    for text in texts.to_pylist():
        words = text.encode().translate(WORDS).split() if text else []
        before = len(grams)
        grams += words
        for n in range(2, size + 1):
            grams += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        n_grams.append(len(grams) - before)
        n_words.append(len(words))
    return grams, np.array(n_grams, np.int64), np.array(n_words, np.int64)


def bucket_counts(texts: DataFrame, size: int, buckets: int) -> np.ndarray:
    """How many n-grams of the only column of ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                table = GramTable.of(_grams(part.column("text"), size)[0], buckets)
                taken = table.bucket >= 0
                np.add.at(total, table.bucket[taken], table.count[taken])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.toDF("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to source share, in thousandths, rounded down; one is added to every count."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample_to_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    size: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``documents`` (doc_id, text).

    ``target`` has a column text. N-grams have 1 to ``size`` words; A-Z count as a-z. Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred are drawn: those
    have a rank, from 1 for the highest score, ties to the smaller doc_id; others have none.
    A null or empty text has no n-grams and weight 0. A document with a null id has no score
    and isn't drawn. Repeated rows count and rank as often as they come. Other columns are
    ignored; with an empty target every word counts against a document.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(documents.select("text"), size, buckets), bucket_counts(target.select("text"), size, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                grams, n_grams, n_words = _grams(part.column("text"), size)
                table = GramTable.of(grams, buckets)
                sums = np.concatenate([[0], np.cumsum(gains[table.bucket[table.slots]])])
                ends = np.cumsum(n_grams)
                weight = (sums[ends] - sums[ends - n_grams]) // np.maximum(n_grams, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_grams), pa.array(n_words), pa.array(weight)], ["doc_id", "n_features", "n_words", "weight"]
                )

    folder = f"{run_folder(spark, 'resampling')}/scores"
    weighed = documents.mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    weighed.withColumn("score", F.col("weight") + _noise(seed)).write.parquet(folder)
    scored = spark.read.parquet(folder)

    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole thousandths in a range that logarithms bound, so all different ones fit in a small table.
    counts = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    places = counts.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("before"))
    drawn = scored.where(able).count() * percent // 100
    placed = scored.join(F.broadcast(places.where(F.col("before") < drawn)), "score", "left").withColumn("before", F.when(able, F.col("before")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    high = placed.where("before is not null").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return high.select(columns).union(placed.where("before is null").withColumn("rank", F.lit(None).cast("long")).select(columns))
