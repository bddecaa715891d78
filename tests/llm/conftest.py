"""Inputs and settings shared by the corpus operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents: null, empty, blank, repeated and long texts, and a column named like a result."""
    rows = [
        (3, "Some Words, don't repeat <|endoftext|> them 12 345", "x"),
        (1, None, "x"),
        (2, "", None),
        (7, " \t\n ", "x"),
        (9, "ein zwei drei vier\x1cfünf é ́a Σας", "x"),
        (5, "word " * 5000, "x"),
        (6, "word " * 5000, "x"),
        (8, "a" * 3000, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")
