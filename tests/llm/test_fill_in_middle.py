"""Fill-in-the-middle texts against a plain reading, and back to the text they came from."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from orchard.llm import fill_in_middle


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, form, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or doc_id is None or re.search("<[PSM]>", text) or form % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rearranged(spark, rows):
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    made = fill_in_middle.fill_in_middle(table)
    return made.withColumn("restored", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()


def test_texts_are_cut_as_in_a_plain_reading_and_restored(spark):
    """Made-up texts, among them halves of markers next to each other's cuts."""
    odd = [None, "", " ", "\n\r\n", "a", "<", "<S", "<P", "<<S S>M>", "x <S> y", "é́ ß\U0001f600 z\x00", "long " * 20000]
    rows = list(enumerate([*odd, *odd, *(f"<S{'<M' * (i % 5)} word{i} <P, é{i}! " * (i % 7) for i in range(200))]))
    found = rearranged(spark, [*rows, (None, "no id"), (40, "again"), (40, "again")])
    texts = dict(rows)
    for r in found[: len(rows)]:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert found[len(rows)].form == "plain" and found[-1] == found[-2]


def test_long_texts_are_matched_in_stretches(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STRETCH", 7)
    for text in ("abc, def ghijklmnopqrstuvwxyz", "a" * 50, ", " * 20, "1234567abcdefg 8", ""):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert fill_in_middle.unit_ends(text) == [len("".join(units[: i + 1])) for i in range(len(units))]


def test_an_empty_table_stays_empty(spark):
    assert rearranged(spark, []) == []
