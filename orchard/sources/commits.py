"""Small records that two jobs can never both write: each is a file that must not exist yet.

A record is written beside its place and then moved there in one step, which the file
system refuses if the place is taken. Readers see a whole record or none.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def commit_record(spark: SparkSession, folder: str, name: str, record: dict) -> bool:
    """Write ``record`` as ``<folder>/<name>.json``; False if that name is taken."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    place = hadoop.Path(f"{folder}/{name}.json")
    draft = hadoop.Path(f"{folder}/_{uuid.uuid4().hex}")
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    context = hadoop.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    none = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(place), none)
    except Py4JJavaError:
        files.delete(draft, False)
        if files.exists(place):
            return False
        raise
    return True


def read_records(spark: SparkSession, folder: str) -> list[dict]:
    """All records of a folder, by name; none where nothing was written yet. Meant for few records."""
    try:
        rows = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").select("value", "_metadata.file_name").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return [json.loads(r.value) for r in sorted(rows, key=lambda r: r.file_name)]


def newest_record(spark: SparkSession, folder: str) -> dict | None:
    """The record with the greatest name; None where nothing was written yet. Reads no other record."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    names = [file.getPath().getName() for file in files.listStatus(place)]
    newest = max((name for name in names if name.endswith(".json") and name[0] not in "._"), default=None)
    return newest and json.loads(spark.read.text(f"{folder}/{newest}", wholetext=True).first()[0])
