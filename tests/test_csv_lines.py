"""Parsing and validation of landed CSV lines, checked against a plain-Python parser."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.sources import csv_lines
from orchard.sources.tables import read_table

INT_FIELDS = {2, 4, 5, 8, 10}


def py_fields(line: str) -> list[str]:
    """A character-by-character reading of the same rules."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            closed = False
            while j < n:
                if line[j] == "\\" and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    closed = True
                    j += 1
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if closed:
                k = line.find(",", j)
                k = n if k < 0 else k
                fields.append("".join(buf) + line[j:k])
                i = k
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def py_int(text):
    if text is None:
        return None
    body = text[1:] if text.startswith("-") else text
    if not body or not body.isascii() or not body.isdigit():
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def py_reason(fields):
    if len(fields) != 12:
        return "field_count"
    if fields[0] == "":
        return "missing_id"
    if any(fields[i - 1] != "" and py_int(fields[i - 1]) is None for i in INT_FIELDS):
        return "bad_integer"
    return None


def _data_lines(rows, feed):
    for r in rows:
        if r.feed != feed or r.line_no <= 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text:
            yield r, text


def test_hand_written_lines(spark):
    # made-up lines for the test: quotes, escapes, short and long rows, bad integers
    lines = [
        ("f", "customers", 1, "Customer_ID,Whatever"),
        ("f", "customers", 2, 'C1,1.5,"North, \\"rural\\"",oops, 3,R,M,,E,7,"9",1\r'),
        ("f", "customers", 3, "C2,40"),
        ("f", "customers", 4, "C3,1,g,2,3,r,m,4,e,5,6,1,extra"),
        ("f", "customers", 5, ""),
        ("f", "requests", 1, "customer_id"),
        ("f", "requests", 2, '"CUST_1, \\"x\\""'),
    ]
    df = spark.createDataFrame(lines, "source_file string, feed string, line_no long, line string")
    rows = {r.line_no: r for r in csv_lines.parse_customer_lines(df).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert (rows[2].age, rows[2].gender, rows[2].annual_income, rows[2].spending_score) == (None, 'North, "rural"', None, None)
    assert rows[2].online_shopping_frequency == "9" and rows[2].target == "1" and rows[2].num_of_children is None
    assert (rows[3].customer_id, rows[3].age, rows[3].target) == ("C2", 40, None)
    assert (rows[4].credit_score, rows[4].target) == (5, "1")
    assert [r.customer_id for r in csv_lines.parse_request_lines(df).collect()] == ['CUST_1, "x"']
    reasons = {r.line_no: r.reason for r in csv_lines.rejected_rows(csv_lines.validate_customer_lines(df)).collect()}
    assert reasons == {2: "bad_integer", 3: "field_count", 4: "field_count"}


def test_parse_matches_python_reading(spark, sf):
    lines = read_table(spark, sf, "landing_lines")
    rows = lines.collect()
    want = {}
    for r, text in _data_lines(rows, "customers"):
        f = py_fields(text)
        get = (lambda i: (f[i - 1] if i <= len(f) and f[i - 1] != "" else None))
        want[(r.source_file, r.line_no)] = tuple(
            py_int(get(i)) if i in INT_FIELDS else get(i) for i in range(1, 13)
        )
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in csv_lines.parse_customer_lines(lines).collect()}
    assert got == want


def test_validation_partitions_every_data_line(spark, sf):
    lines = read_table(spark, sf, "landing_lines")
    validated = csv_lines.validate_customer_lines(lines)
    conformed = csv_lines.conformed_rows(validated)
    rejected = csv_lines.rejected_rows(validated)
    want = {(r.source_file, r.line_no): py_reason(py_fields(t)) for r, t in _data_lines(lines.collect(), "customers")}
    assert {(r.source_file, r.line_no): r.reason for r in rejected.collect()} == {k: v for k, v in want.items() if v}
    assert {(r.source_file, r.line_no) for r in conformed.collect()} == {k for k, v in want.items() if v is None}
    assert dict(conformed.dtypes)["age"] == "bigint"


def test_requests_match_python_reading(spark, sf):
    lines = read_table(spark, sf, "landing_lines")
    want = {}
    for r, text in _data_lines(lines.collect(), "requests"):
        first = py_fields(text)[0]
        want[(r.source_file, r.line_no)] = first or None
    got = {(r.source_file, r.line_no): r.customer_id for r in csv_lines.parse_request_lines(lines).collect()}
    assert got == want
    assert lines.where(F.col("feed") == "requests").count() > len(want)


def test_field_splitting_matches_python_on_generated_lines(spark):
    from hypothesis import given, settings, strategies as st

    alphabet = st.sampled_from(list('ab,"\\ x'))
    lines = st.lists(st.text(alphabet, min_size=1, max_size=14), min_size=50, max_size=200)

    @settings(max_examples=8, deadline=None)
    @given(lines)
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "text string")
        got = [list(r.f) for r in df.select(csv_lines.split_fields(F.col("text")).alias("f")).collect()]
        assert got == [py_fields(t) for t in texts]

    check()


def test_validation_summary_counts_each_line_once(spark, sf):
    lines = read_table(spark, sf, "landing_lines")
    want = {}
    for r, t in _data_lines(lines.collect(), "customers"):
        k = (r.source_file, py_reason(py_fields(t)) or "accepted")
        want[k] = want.get(k, 0) + 1
    got = {(r.source_file, r.outcome): r.lines for r in csv_lines.validation_summary(csv_lines.validate_customer_lines(lines)).collect()}
    assert got == want


def test_long_fields_and_line_breaks_in_numbers(spark):
    long = "x" * 200_000
    line = f'"{long}",12\r,Male,1,2,North,Single,0,Employed,3,4,1'  # made up: one very long quoted id
    lines = spark.createDataFrame([("f", "customers", 2, line)], "source_file string, feed string, line_no long, line string")
    row = csv_lines.parse_customer_lines(lines).first()
    assert row.customer_id == long and row.age is None
    assert csv_lines.validate_customer_lines(lines).first().reason == "bad_integer"
