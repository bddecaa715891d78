"""Exact top-k search by inner product over integer vectors.

Every vector component is a term, and a term's postings are the rows where it isn't zero.
A block of queries is scored against a block of rows term at a time: each query's non-zero
weights scatter weighted postings into a dense array of scores. Each pair of blocks keeps
its best rows by partition selection, and a ranking per query merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries or rows, and numbers in either; long vectors make smaller blocks.
QUERY_BLOCK, ROW_BLOCK = 256, 8192
MOST_NUMBERS = 1 << 20


def integer_vectors(vectors: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null where the vector or a component is null or not finite."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.when(F.forall(vectors, finite), F.transform(vectors, lambda x: F.floor(x.cast("double") * scale)))


def term_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries and rows, one term after another."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(min(queries.shape[1], rows.shape[1])):
        postings = np.flatnonzero(rows[:, term])
        weights = rows[postings, term]
        for query in np.flatnonzero(queries[:, term]):
            scores[query, postings] += queries[query, term] * weights
    return scores


def best_rows(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among ids other than ``own``, ties to the smaller id."""
    allowed = np.flatnonzero(ids != own)
    if len(allowed) > k:
        least = np.partition(scores[allowed], len(allowed) - k)[len(allowed) - k]
        allowed = allowed[scores[allowed] >= least]
    return allowed[np.lexsort((ids[allowed], -scores[allowed]))][:k]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of possibly unlike lengths as one matrix, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(vectors: DataFrame, size: int) -> int:
    """How many blocks hold all vectors."""
    rows, numbers = vectors.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    return max(1, -(-rows // size), -(-numbers // MOST_NUMBERS))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs hold ``vec_id`` and ``vector`` (integers). Rows whose id or vector is null
    take no part, nor does a row under the query's own id; missing components count as 0.
    Ties go to the smaller id; a repeated row counts as often as it comes, and of queries with
    one id the smallest vector is asked. Other columns are ignored. The queries travel to
    every block of rows; the rows themselves are shuffled only to form blocks.
    """
    known = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries, rows = queries.where(known), rows.where(known)
    asked, blocks = _blocks(queries, QUERY_BLOCK), _blocks(rows, ROW_BLOCK)
    tasks = min(blocks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    row_blocks = (
        rows.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks).cast("long")))
        .repartition(tasks, "block").groupBy("block")
        .agg(F.collect_list(F.struct("vec_id", "vector", "copies")).alias("rows"))
    )
    query_blocks = (
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(asked))).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .select("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
        .repartition(tasks, "block")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                asked, known = batch.column("queries")[i].values, batch.column("rows")[i].values
                ids, copies = known.field("vec_id").to_numpy(), known.field("copies").to_numpy()
                scores = term_scores(_matrix(asked.field("vector")), _matrix(known.field("vector")))
                for query, line in zip(asked.field("vec_id").to_numpy(), scores, strict=True):
                    best = best_rows(line, ids, query, k)
                    best = np.repeat(best, np.minimum(copies[best], k))[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query)), pa.array(ids[best]), pa.array(line[best])],
                        ["query_id", "vec_id", "score"],
                    )

    pairs = query_blocks.join(row_blocks.hint("merge"), "block").select("queries", "rows")  # Spark can't tell how large the queries' copies are
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
