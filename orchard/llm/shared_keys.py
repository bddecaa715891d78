"""A bounded filter for keys that several documents share, and components of linked ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import run_folder

#: Bits of a filter: 16 to 128 MB, as the number of keys needs. Beyond some hundred million
#: keys it lets more and more others pass, which costs work but changes no result.
FILTER_BITS, MOST_FILTER_BITS = 1 << 27, 1 << 30
BITS_PER_KEY = 16
_BUCKET = 1 << 15


@dataclass
class KeyFilter:
    """Tells which 64-bit hashes may be among a set's; none of the set is ever missed."""

    bits: Broadcast

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(self.bits.value) - 1)
        return (self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def filter_bits(keys: int) -> int:
    """Bits of a filter for so many different keys, a power of two."""
    return min(max(FILTER_BITS, 1 << (BITS_PER_KEY * keys - 1).bit_length()), MOST_FILTER_BITS)


def key_filter(keys: DataFrame) -> KeyFilter:
    """A filter for the hashes in ``keys``' only column, of which equal ones are welcome.

    The keys are written once, so that counting them does not repeat the search for them.
    """
    folder = run_folder(keys.sparkSession, "shared-keys")
    keys.write.parquet(folder)
    keys = keys.sparkSession.read.schema(keys.schema).parquet(folder)
    size = filter_bits(keys.agg(F.approx_count_distinct(keys.columns[0])).first()[0])
    place = F.col(keys.columns[0]).bitwiseAND(size - 1) + 1
    buckets = (
        keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bits = np.zeros(size // 8, np.uint8)
    for row in buckets.toLocalIterator():
        at = (row.bucket - 1) * (_BUCKET // 8)
        bits[at : at + _BUCKET // 8] = np.frombuffer(bytes(row.bits), np.uint8)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(bits))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Each linked id with the smallest id it is connected to: node, root.

    ``links`` has two columns of ids. Every node is tied to the smallest of its neighbours,
    by turns for its larger and its smaller ones, until nothing changes; each turn is
    written below ``folder``, so no turn repeats earlier ones.
    """
    spark = links.sparkSession
    a, b = links.columns
    step = 0

    def keep(df: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal step
        step += 1
        df.where("node > root").distinct().write.parquet(f"{folder}/{step}")
        kept = spark.read.parquet(f"{folder}/{step}")
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    edges, mark = keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")))
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        edges, _ = keep(both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root"))
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        tied = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges, new_mark = keep(tied.union(least))
        if new_mark == mark:
            return edges
        mark = new_mark
