"""Fill-in-the-middle training texts: a document cut in three and put together in another order.

A model that reads the prefix and the suffix first learns to write the middle. Cuts fall
between units, a run of plain letters or any other character, so no word is cut in two. One
match over the whole text keeps the end of every unit, which gives their number and both
places to cut at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.text_hashing import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile(r"([^A-Za-z]|[A-Za-z]+)*")
NOT_LETTER = regex.compile(r"[^A-Za-z]")
#: The matcher's memory has a limit. Texts beyond this many characters are matched in
#: stretches, each of which ends between units.
STRETCH = 1_000_000


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit integer drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every row of ``documents`` (doc_id, text).

    ``n`` is the number of units. About ``percent`` of the texts are rearranged, and of those
    ``suffix_first_percent`` begin with the suffix (form ``spm``), the others with the prefix
    (``psm``). The rest keep their text (``plain``, null lengths), and so do empty texts and
    those that hold a marker. What is drawn depends on ``seed`` and doc_id only, so repeated
    rows come out alike. A null text is empty; a document with a null id stays plain. Other
    columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1_000_000):
                texts = [text or "" for text in part.column("text").to_pylist()]
                draws = zip(*(part.column(c).to_pylist() for c in ("cut", "other_cut", "form_draw", "order_draw")), strict=True)
                rows = [_rearranged(text, *drawn, percent, suffix_first_percent) for text, drawn in zip(texts, draws, strict=True)]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    drawn = [_draw(seed, i).alias(name) for i, name in enumerate(("cut", "other_cut", "form_draw", "order_draw"))]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *drawn).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def unit_ends(text: str) -> list[int]:
    """Where each unit of a text ends."""
    ends: list[int] = []
    at = 0
    while at < len(text):
        between = NOT_LETTER.search(text, at + STRETCH)
        to = between.end() if between else len(text)
        ends += UNITS.fullmatch(text, at, to).ends(1)
        at = to
    return ends


def _rearranged(text: str, cut: int | None, other_cut: int, form: int, order: int, percent: int, suffix_first_percent: int):
    ends = unit_ends(text)
    n = len(ends)
    if not text or cut is None or form % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, last = sorted((cut % (n + 1), other_cut % (n + 1)))
    begin, end = (ends[units - 1] if units else 0 for units in (first, last))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < suffix_first_percent:
        return n, "spm", begin, end - begin, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", begin, end - begin, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of; a part of a rearranged text never holds a marker."""
    second_mark = F.when(form == "spm", PREFIX).otherwise(SUFFIX)
    parts = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    first, rest = F.split_part(parts, second_mark, F.lit(1)), F.split_part(parts, second_mark, F.lit(2))
    second, middle = F.split_part(rest, F.lit(MIDDLE), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "plain", output).when(form == "spm", F.concat(second, middle, first)).otherwise(F.concat(first, middle, second))
    )
