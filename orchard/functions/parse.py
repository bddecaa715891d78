"""Strict parsing of text fields that hold numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def is_strict_int(text: Column) -> Column:
    """True when the text is an optional minus sign and digits that fit in 32 bits."""
    return text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull()


def strict_int(text: Column) -> Column:
    """The 32-bit integer a field spells, or null for anything else.

    Spaces, a plus sign, decimals, exponents, words and out-of-range numbers give null;
    Spark's own cast would accept some of them.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def decimal_number(text: Column) -> Column:
    """The number that decimal text spells, blanks around it allowed, or null for anything else.

    Spark's own cast would also accept type suffixes and hexadecimal digits.
    """
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
