"""CSV file readers, and the three command-line jobs run end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from orchard.sources.csv_files import landed_from_csv, scan_csv_requests, scan_csv_typed


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_typed_csv_binds_by_position_and_nulls_bad_integers(spark, scratch_dir):
    # made-up rows for the test: renamed header, bad integers, a short and a long row
    path = _write(
        f"{scratch_dir}/in/a.csv",
        "id,a,g,i,s,r,m,n,e,c,f,t\n"
        "C1,1.5,Male,oops, 3,North,Single,2,Employed,700,5,1\n"
        "C2,40,Female\n"
        "C3,30,Male,100,5,East,Married,1,Student,650,7,0,extra\n",
    )
    rows = {r.customer_id: r for r in scan_csv_typed(spark, path).collect()}
    assert set(rows) == {"C1", "C2", "C3"}
    assert (rows["C1"].age, rows["C1"].annual_income, rows["C1"].spending_score, rows["C1"].num_of_children) == (None, None, None, 2)
    assert (rows["C2"].age, rows["C2"].gender, rows["C2"].target) == (40, "Female", None)
    assert (rows["C3"].credit_score, rows["C3"].target) == (650, "0")


def test_request_csv_keeps_quoted_commas_and_escaped_quotes(spark, scratch_dir):
    # made-up ids for the test
    path = _write(f"{scratch_dir}/req/r.csv", 'customer_id\nCUST_1\n"CUST_2, \\"b\\""\n')
    assert [r.customer_id for r in scan_csv_requests(spark, path).collect()] == ["CUST_1", 'CUST_2, "b"']


def test_landed_csv_batch_carries_its_batch_and_arrival(spark, scratch_dir):
    # made-up rows for the test
    path = _write(f"{scratch_dir}/b/x.csv", "h1,h2\nC9,41,Male,50000,10,North,Single,0,Employed,700,5,1\n")
    df = landed_from_csv(spark, path, 12, "2024-05-01T10:00:00.000Z")
    row = df.first()
    assert df.columns[-3:] == ["batch_id", "landed_at", "source_file"]
    assert (row.customer_id, row.batch_id, row.source_file.endswith("x.csv")) == ("C9", 12, True)
    assert df.select(F.unix_millis("landed_at")).first()[0] == 1714557600000
