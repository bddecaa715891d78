"""Parsing of landed CSV files kept as one row per physical line.

Landing files are dirty: headers in several spellings, short and long rows, quoted
fields with commas and backslash-escaped quotes, trailing carriage returns, comment
lines and bad integers. Keeping each file as ``(source_file, feed, line_no, line)``
rows lets the parse, the validation and the quarantine run as narrow, JVM-side
expressions over any number of files, with each decision traceable to its line.

Parsing rules:

* a trailing carriage return is not data;
* line 1 of each file is a header whatever its names; lines then empty are skipped;
* fields split on commas; a field starting with a double quote ends at the next
  unescaped double quote, where a backslash escapes a quote, and the quotes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orchard.functions.parse import is_strict_int, strict_int
from orchard.schema import RAW_FIELDS

# Inside quotes: an escaped quote, a backslash not before a quote, or any other
# character. A backslash before a quote is always an escape, so the pattern cannot read it
# back as a plain backslash to end the field early. The loop never gives characters back,
# so a long field needs no deep recursion.
_QUOTED_BODY = r'(?:\\"|\\(?!")|[^"\\]++)*+'
# One field: a quoted run (with any text after the closing quote) or plain text up to
# the next comma. The look-behind makes every match start a line or follow a comma. A
# quote that is never closed leaves the field as plain text.
_FIELD = rf'(?:^|(?<=,))(?:"{_QUOTED_BODY}"[^,]*|[^,]*)'
_QUOTED = rf'(?s)\A"({_QUOTED_BODY})"(.*)\z'

# 1-based positions of the integer fields in a customer line.
INTEGER_POSITIONS = tuple(i + 1 for i, (_, t) in enumerate(RAW_FIELDS) if t.typeName() == "integer")
FIELD_COUNT = len(RAW_FIELDS)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _QUOTED, 1)
    rest = F.regexp_extract(field, _QUOTED, 2)
    return F.when(
        field.rlike(_QUOTED), F.concat(F.replace(inner, F.lit('\\"'), F.lit('"')), rest)
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings, quotes removed."""
    return F.transform(F.regexp_extract_all(line, F.lit(_FIELD), 0), _unquote)


def data_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The data lines of one feed: header and empty lines dropped, carriage return removed,
    fields split. Adds ``text`` (the cleaned line) and ``fields``."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where((F.col("feed") == feed) & (F.col("line_no") > 1))
        .withColumn("text", text)
        .where(F.col("text") != "")
        .withColumn("fields", split_fields(F.col("text")))
    )


def _field(i: int) -> Column:
    return F.nullif(F.try_element_at(F.col("fields"), F.lit(i)), F.lit(""))


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Typed raw customer rows bound by position; bad integers become null, the row stays.

    Missing fields are null and extra fields are ignored.
    """
    parsed = data_lines(lines, "customers")
    cols = [F.col("source_file"), F.col("line_no")]
    for i, (name, dtype) in enumerate(RAW_FIELDS, start=1):
        value = strict_int(_field(i)) if dtype.typeName() == "integer" else _field(i)
        cols.append(value.alias(name))
    return parsed.select(*cols)


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """One customer id per request line: its first field, kept exactly; empty is null."""
    return data_lines(lines, "requests").select("source_file", "line_no", _field(1).alias("customer_id"))


def integer_positions(group=None) -> tuple[int, ...]:
    """1-based positions of the fields declared ``Integral``: the raw fields that feed a
    measure of the feature group (the raw schema's integers without a group)."""
    if group is None:
        return INTEGER_POSITIONS
    integral = {name for name, ftype, role in group.columns if ftype == "Integral" and role == "measure"}
    return tuple(i + 1 for i, (name, _) in enumerate(RAW_FIELDS) if name in integral)


def rejection_reason(fields: Column, positions: tuple[int, ...] = INTEGER_POSITIONS) -> Column:
    """The first validation rule a customer line breaks, or null when it conforms."""
    bad_int = F.lit(False)
    for i in positions:
        f = F.try_element_at(fields, F.lit(i))
        bad_int = bad_int | ((f != "") & ~is_strict_int(f))
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(F.try_element_at(fields, F.lit(1)) == "", F.lit("missing_id"))
        .when(bad_int, F.lit("bad_integer"))
    )


def validate_customer_lines(lines: DataFrame, group=None) -> DataFrame:
    """Customer data lines with their ``reason`` (null for lines that conform), checked
    against the types the feature group declares."""
    positions = integer_positions(group)
    return data_lines(lines, "customers").withColumn("reason", rejection_reason(F.col("fields"), positions))


def conformed_rows(validated: DataFrame, group=None) -> DataFrame:
    """Lines that conform, typed as the feature group's store types (integers as bigint)."""
    positions = set(integer_positions(group))
    cols = [F.col("source_file"), F.col("line_no")]
    for i, (name, _) in enumerate(RAW_FIELDS, start=1):
        value = strict_int(_field(i)).cast("long") if i in positions else _field(i)
        cols.append(value.alias(name))
    return validated.where(F.col("reason").isNull()).select(*cols)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Lines that fail validation, with the original text and the first rule broken."""
    return validated.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", F.col("text").alias("line"), "reason"
    )


def validation_summary(validated: DataFrame) -> DataFrame:
    """``(source_file, outcome, lines)``: data lines per file that were ``accepted`` or
    rejected for each reason, in one aggregation."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return validated.groupBy("source_file", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
