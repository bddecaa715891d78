"""Fingerprints against the paragraphs of their texts."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from orchard.llm import fingerprints

LINES = "\n".join(f"line {i}" for i in range(100))
#: Made-up versions of texts: equal, edited, emptied, repeated lines, sentences, very unlike sizes.
PAIRS = [
    (LINES, LINES), (LINES, LINES.replace("line 7", "other")), (LINES, ""), ("", ""), (None, "a"), ("a\na\na", "a"),
    ("One. Two. Three.", "One. Three. Two."), ("\r\n\n", ""), (LINES, "\n".join(f"new {i}" for i in range(30000))),
    ("\n".join(map(str, range(20000))), "\n".join(map(str, range(1, 20001)))), ("x" * 100_000, "x" * 99_999),
]


def _paragraphs(text: str | None) -> Counter:
    return Counter(p for line in re.split("[\r\n]", text or "") for p in re.split(r"(?<=\.)(?= )", line) if p)


def _expected(one: str | None, two: str | None) -> tuple[float, int, int]:
    a, b = _paragraphs(one), _paragraphs(two)
    union = (a | b).total()
    return (a & b).total() / union if union else 1.0, (a - b).total(), (b - a).total()


def test_stored_fingerprints_tell_likeness_and_differing_paragraphs(spark):
    rows = [(i, *pair, "own") for i, pair in enumerate([*PAIRS, PAIRS[1]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, new string, near string")
    stored = fingerprints.fingerprint_versions(table.repartition(3), ["new"])
    assert stored.columns == ["doc_id", "near", "fingerprint", "new_fingerprint", "near_new"]
    compared = fingerprints.compare_fingerprints(stored, "fingerprint", "new_fingerprint").orderBy("doc_id").collect()
    want = [_expected(one, two) for _, one, two, _ in rows]
    assert [(r.near, len(r.only_one), len(r.only_two)) for r in compared] == want
    assert [r.near_new for r in compared] == [near for near, _, _ in want]


def test_equal_texts_have_equal_fingerprints_in_any_company():
    texts = [x for pair in PAIRS for x in pair]
    together = fingerprints.fingerprints(pa.array(texts))
    assert together == [fingerprints.fingerprints(pa.array([x], pa.string()))[0] for x in texts]
    assert len(set(together)) == len({frozenset(_paragraphs(x).items()) for x in texts})


def test_missing_fingerprints_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a", "b"), (None, None, None)], "doc_id long, text string, new string")
    stored = fingerprints.fingerprint_versions(table, ["new"])
    assert [r.near_new for r in stored.collect()] == [0.0, 1.0]
    assert fingerprints.fingerprint_versions(table.limit(0), ["new"]).count() == 0
    lost = stored.selectExpr("fingerprint", "cast(null as string) as other")
    assert {tuple(r)[2:] for r in fingerprints.compare_fingerprints(lost, "fingerprint", "other").collect()} == {(None, None, None)}
