"""Removal of repeated byte strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from orchard.llm import repeated_strings


def expected(documents, window):
    texts = [(text or "").encode() for _, text in documents]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    rows = Counter()
    for (doc_id, _), text in zip(documents, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        gaps = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows[(doc_id, len(text), sum(gone), gaps, kept)] += 1
    return rows


def check(spark, documents, window):
    table = spark.createDataFrame([(i, t, b"x") for i, t in documents], "doc_id long, text string, kept binary").repartition(3)
    found = repeated_strings.remove_repeated_strings(table, window).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected(documents, window)


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: copies, near copies, passages in new surroundings, repeats within a text, odd rows."""
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))

    passage, base = prose(40), prose(120)
    texts = [f"{prose(rng.randint(0, 9))} {passage} {prose(rng.randint(0, 9))}" for _ in range(40)]
    texts += [base, base, base.replace("a", "b", 3), base[50:], base[:-70], passage + passage, passage[:60] + "\0" + passage[60:]]
    texts += [None, "", " ", "x" * 500, "ab" * 300, "abc" * 200 + "!", "long " * 2000, prose(3000), "\0" * 150]
    return [*enumerate(texts), (None, base), (None, passage), (3, texts[3]), (3, base[:90]), (None, None)]


@pytest.mark.parametrize("window", [2, 13, 60, 101])
def test_removed_bytes_are_those_of_brute_force(spark, documents, window):
    check(spark, documents, window)


def test_small_blocks_and_collections_change_nothing(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK_BITS", 8)
    monkeypatch.setattr(repeated_strings, "COLLECTION_STRIPS", 5)
    check(spark, documents, 60)


def test_windows_of_crowded_anchors_are_filed_one_by_one(spark, documents, monkeypatch):
    monkeypatch.setattr(repeated_strings, "CROWDED_SAMPLE", 1)
    monkeypatch.setattr(repeated_strings, "CROWDED_BITS", 5)
    table = spark.createDataFrame(documents, "doc_id long, text string")
    assert repeated_strings._shared_anchors(table.select("text"), 60)[1] is not None
    check(spark, documents, 60)


def test_an_empty_table_stays_empty(spark):
    check(spark, [], 60)
