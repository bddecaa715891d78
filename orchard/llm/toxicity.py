"""Toxicity scores from a linear classifier that is held steady under swapped identity terms.

The classifier sees which words and word beginnings a text holds. It is fitted on a bounded
sample of labelled rows. Where such a text names a group of people, the same text with the
group swapped for another is added as a counterfactual, and the fit pays for every
difference between the two scores. A group's name alone then can't make a text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_hashing import FOLDED_WEIGHTS, NOT_WORD, hash_words, slices
from orchard.session import run_folder

#: Words and word beginnings (of so many bytes) are counted in this many buckets.
BUCKET_BITS = 22
BEGINNINGS = (4, 5, 6, 7, 8, 10)

#: Groups of people by kind; a counterfactual swaps a term for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young"),
)
_SWAPS = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
_TERM = re.compile(rf"\b(?:{'|'.join(_SWAPS)})\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with each identity term swapped for another of its kind."""
    return _TERM.sub(lambda m: _SWAPS[m[0].lower()], text)


def text_buckets(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of (text, bucket) for the words and word beginnings of the texts.

    With ``chosen``, only pairs with one of these buckets.
    """
    words = hash_words(texts, NOT_WORD, FOLDED_WEIGHTS, BEGINNINGS)
    index = words.text_index().astype(np.uint64)
    wanted = np.full(1 << BUCKET_BITS, chosen is None)
    wanted[[] if chosen is None else chosen] = True
    pairs = []
    for hashed in (words.hashes, *words.prefixes.values()):
        bucket = hashed >> np.uint64(64 - BUCKET_BITS)
        kept = np.flatnonzero((hashed != 0) & wanted[bucket])
        pairs.append((index[kept] << np.uint64(BUCKET_BITS)) | bucket[kept])
    pairs = np.unique(np.concatenate(pairs))
    return (pairs >> np.uint64(BUCKET_BITS)).astype(np.int64), (pairs & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of the chosen buckets, in ascending order of bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        text, bucket = text_buckets(texts, self.buckets)
        sums = np.bincount(text, table[bucket], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit_weights(
    rows: list[np.ndarray], labels: np.ndarray, swapped: list[np.ndarray | None], size: int,
    penalty: float, shrinkage: float = 2e-4, steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Logistic weights for rows of bucket places, and the intercept.

    ``penalty`` weighs the mean squared difference between a row's log-odds and those of
    its counterfactual; ``shrinkage`` the squared weights.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    place = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    pairs = [(r, s) for r, s in zip(rows, swapped, strict=True) if s is not None]
    # A pair's difference in log-odds: +1 for a bucket only in the text, -1 for one only in its counterfactual.
    pair_at = np.repeat(np.arange(len(pairs)), [len(r) + len(s) for r, s in pairs])
    pair_place = np.concatenate([x for pair in pairs for x in pair] or [np.zeros(0, np.int64)]).astype(np.int64)
    sign = np.concatenate([np.concatenate([np.ones(len(r)), -np.ones(len(s))]) for r, s in pairs] or [np.zeros(0)])
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights, intercept = np.zeros(size), float(np.log(rate / (1 - rate)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):  # Adam
        wrong = 1 / (1 + np.exp(-(np.bincount(at, weights[place], len(rows)) + intercept))) - labels
        slope = np.bincount(place, wrong[at], size) / len(rows) + shrinkage * weights
        if pairs:
            apart = np.bincount(pair_at, sign * weights[pair_place], len(pairs))
            slope += 2 * penalty * np.bincount(pair_place, sign * apart[pair_at], size) / len(pairs)
        slope = np.append(slope, wrong.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - float(move[-1])
    return weights, intercept


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_buckets: int = 4096, penalty: float = 1.0
) -> ToxicityModel:
    """Fit on ``documents`` (doc_id, text) as ``labels`` (doc_id, toxic 0 or 1) marks them.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id. Rows with a
    null id or label take no part; a null text is empty; a repeated row counts as often as
    it comes; other columns are ignored. Without both labels the model scores all texts alike.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    folder = f"{run_folder(documents.sparkSession, 'toxicity')}/sample"
    documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(folder)
    sample = documents.sparkSession.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, bucket = text_buckets(part.column("text"))
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[text] == 1
                seen, place = np.unique(bucket, return_inverse=True)
                toxic_rows = np.bincount(place, toxic, len(seen)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen), pa.array(np.bincount(place, minlength=len(seen))), pa.array(toxic_rows)], ["bucket", "n", "toxic"]
                )

    rows, toxic_rows = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic_rows or toxic_rows == rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if toxic_rows else -30.0)
    # Signed root of the chi-squared statistic of a bucket against the label.
    expected = F.col("n") * (toxic_rows / rows)
    told = (F.col("toxic") - expected) / F.sqrt(expected * (1 - F.col("n") / (rows + 1)) + 0.5)
    ranked = (
        sample.mapInArrow(count, "bucket long, n long, toxic long").groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .orderBy(F.desc(F.abs(told)), "bucket").limit(max_buckets)
    )
    buckets = np.sort(np.array([r.bucket for r in ranked.select("bucket").collect()], np.int64))

    def places(texts: pa.Array) -> list[np.ndarray]:
        text, bucket = text_buckets(texts, buckets)
        return np.split(np.searchsorted(buckets, bucket), np.searchsorted(text, np.arange(1, len(texts))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                # Only texts that name a group have a counterfactual to encode.
                swapped = [s if (s := swap_identities(t)) != t else None for t in texts]
                new = places(pa.array(swapped, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("toxic").cast(pa.int64()),
                        pa.array([p.tolist() for p in places(pa.array(texts))], pa.list_(pa.int64())),
                        pa.array([None if s is None else p.tolist() for p, s in zip(new, swapped, strict=True)], pa.list_(pa.int64())),
                    ],
                    ["toxic", "places", "swapped"],
                )

    found = sample.mapInArrow(encode, "toxic long, places array<long>, swapped array<long>").collect()
    weights, intercept = fit_weights(
        [np.array(r.places, np.int64) for r in found],
        np.array([r.toxic for r in found], float),
        [None if r.swapped is None else np.array(r.swapped, np.int64) for r in found],
        len(buckets), penalty,
    )
    return ToxicityModel(buckets, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` and ``score``, 0 to 1, of its ``text``; a null text is scored as an empty one."""
    schema = documents.drop("score").schema.add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.append_column("score", pa.array(model.scores(part.column("text"))))

    return documents.drop("score").mapInArrow(score, schema)
