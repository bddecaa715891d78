"""Naming of indicator columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def indicator_name(feature: Column, label: Column) -> Column:
    """``<feature>_<label>`` lower-cased, with each ASCII space turned into ``_``.

    Every other character (slash, hyphen, no-break space, non-ASCII) is kept, so labels
    that differ only in case give the same name; callers detect such collisions.
    """
    return F.lower(F.replace(F.concat(feature, F.lit("_"), label), F.lit(" "), F.lit("_")))


def indicator_name_text(feature: str, label: str) -> str:
    """The same rule for names known up front, such as declared labels."""
    return f"{feature}_{label}".replace(" ", "_").lower()
