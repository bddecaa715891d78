"""Resampling towards a target against a plain reading of the same sums."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from orchard.llm import target_resampling


def features_of(text, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, size + 1) for i in range(len(words) - n + 1)]


def expected(documents, target, size, buckets, percent=10, least=20):
    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets

    source = Counter(bucket(g) for _, t in documents for g in features_of(t, size)[1])
    wanted = Counter(bucket(g) for t in target for g in features_of(t, size)[1])
    s_all, t_all = source.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text in documents:
        words, grams = features_of(text, size)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in map(bucket, grams)]
        weight = sum(gains) // len(gains) if gains else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(grams), weight, score, None, len(words)])
    able = sorted((r for r in rows if r[5] >= least and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], start=1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.fixture(scope="module")
def documents():
    """Made-up texts about two subjects, with odd ones, repeated rows and repeated texts."""
    subjects = ["Sun moon STAR planet orbit".split(), "bread butter salt été 42 flour".split()]
    texts = [" ".join(subjects[i % 2][(i * k) % 5] for k in range(10 + i % 40)) + "." for i in range(400)]
    odd = [None, "", " !? ", "\x1c\x7f", "Σας " * 30, "word" * 5000, "x " * 5000]
    return [*enumerate([*odd, *texts]), (None, texts[0]), (None, None), (9, texts[2]), (9, texts[2])]


@pytest.mark.parametrize(("size", "buckets", "percent"), [(1, 10_000, 10), (2, 50, 35), (1, 1, 100)])
def test_ranks_are_those_of_a_plain_reading(spark, documents, size, buckets, percent):
    target = ["The sun, the moon and a planet", None, "star Star"]
    table = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_resampling.resample_to_target(table, wanted, percent, size, buckets)
    assert Counter(map(tuple, found.collect())) == expected(documents, target, size, buckets, percent)


def test_empty_tables(spark, documents):
    table = spark.createDataFrame(documents, "doc_id long, text string")
    nothing = table.limit(0)
    assert target_resampling.resample_to_target(nothing, table).count() == 0
    found = target_resampling.resample_to_target(table, nothing)
    assert Counter(map(tuple, found.collect())) == expected(documents, [], 1, 10_000)


def test_ngrams_with_equal_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(target_resampling, "xxh64_intdigest", lambda gram: len(gram) % 2)
    grams = [b"a", b"b", b"a", b"cc", b"dd", b"b", b"a", b"cc"]
    table = target_resampling.GramTable.of(grams, 10_000)
    assert table.bucket[table.slots].tolist() == [zlib.crc32(g) % 10_000 for g in grams]
    assert table.count[table.slots].tolist() == [grams.count(g) for g in grams]
