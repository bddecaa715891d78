"""Null ids, repeated rows, clashing column names and empty tables, with the results that the operators state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orchard.llm import chat_format, main_text, packing, repeated_passages, repeated_strings, shingle_join, source_mixing

DOCUMENTS = "doc_id long, source string, text string, words string, kept string, component_id string"


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_empty_tables_give_no_rows(empty, tokenizer_path):
    assert packing.pack_documents(empty, tokenizer_path, end_id=1, length=16).count() == 0
    assert repeated_passages.remove_repeated_passages(empty, 3).count() == 0
    assert repeated_strings.remove_repeated_strings(empty, 20).count() == 0
    assert shingle_join.near_duplicates(empty).count() == 0
    assert source_mixing.mix_sources(empty, max_repeats=2).count() == 0
    pages = empty.selectExpr("doc_id as page_id", "source as url", "text as html")
    assert main_text.extract_main_text(pages).count() == 0
    events = empty.selectExpr("doc_id as conv_id", "doc_id as message_id", "doc_id as seq", "source as kind", "source as role", "text")
    assert chat_format.read_back(chat_format.render(chat_format.fold_events(events))).count() == 0


def test_passages_shared_with_a_document_without_an_id_stay(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (1, "a b c d e"), (2, "x b c d y"), (3, None)]
    table = spark.createDataFrame([(i, "s", t, "w", "k", "c") for i, t in rows], DOCUMENTS)
    found = repeated_passages.remove_repeated_passages(table, 3).select("doc_id", "n_words", "n_removed", "kept").collect()
    want = [(None, 4, 0, "a b c d")] * 2 + [(1, 5, 0, "a b c d e"), (2, 5, 3, "x y"), (3, 0, 0, "")]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_pages_without_id_and_repeated_pages_are_all_returned(spark):
    page = "<html><body><article><p>One line.</p><p>Another, longer one.</p></article></body></html>"
    rows = [(None, None, page), (1, "u", page), (1, "u", page), (2, "u", None), (3, "u", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    text = "One line.\nAnother, longer one."
    want = [(None, None, text, len(text)), (1, "u", text, len(text)), (1, "u", text, len(text)), (2, "u", "", 0), (3, "u", "", 0)]
    assert sorted(map(tuple, main_text.extract_main_text(table).collect()), key=str) == sorted(want, key=str)


def test_mixing_replaces_columns_named_like_its_own(spark):
    table = spark.createDataFrame([(i, "s", "a b c", "w", "k", "c") for i in range(20)], DOCUMENTS)
    mixed = source_mixing.mix_sources(table, max_repeats=1)
    assert sorted(mixed.columns) == sorted([*table.columns, "repeat", "position"])
    assert mixed.where("words = 3 and kept = 'k' and component_id = 'c'").count() == 20


def test_events_with_ties_and_without_ids(spark):
    # Made-up log: two deltas under one number, a repeated delta, a role that comes late, and events without ids.
    rows = [
        (1, 1, 0, "message", None, "a"), (1, 1, 1, "delta", None, "c"), (1, 1, 1, "delta", None, "b"), (1, 1, 2, "delta", "user", "d"),
        (1, 1, 2, "delta", "user", "d"), (None, None, None, "delta", "assistant", "x"), (None, None, 4, "delta", None, "y"),
        (2, 1, 0, "delta", None, "lost"), (2, 1, 1, "edit", None, None), (2, 1, 2, "delta", None, "new"),
    ]
    events = spark.createDataFrame(rows, "conv_id long, message_id long, seq long, kind string, role string, text string")
    found = {r.conv_id: [tuple(m) for m in r.messages] for r in chat_format.fold_events(events.repartition(3)).collect()}
    assert found == {1: [("user", "abcdd")], None: [("assistant", "xy")], 2: [(None, "new")]}


def test_a_long_stream_of_deltas_folds_into_one_text(spark):
    events = spark.range(50_000).select(
        F.lit(1).alias("conv_id"), F.lit(1).alias("message_id"), F.col("id").alias("seq"), F.lit("delta").alias("kind"),
        F.lit("assistant").alias("role"), F.concat("id", F.lit(" ")).alias("text"),
    )
    (row,) = chat_format.fold_events(events).collect()
    assert row.messages[0].text == "".join(f"{i} " for i in range(50_000))
