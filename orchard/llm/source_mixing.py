"""Mixing of sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike)
and 1 (as they come), and the results are scaled to weights. The exponent is found by
bisection: the one nearest 1 that reaches a target entropy, or the one nearest 0 that keeps
every source within a repetition limit. The weights become a training order: a source's
documents are dealt into blocks by hash, and its budget of tokens is spent on whole
permutations of the blocks and on the first blocks of one more. Everything runs as
DataFrame expressions; the driver sees a few sums over all sources per step.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import run_folder

#: Blocks per source; a source's budget is met to within one of them.
BLOCKS = 1024
#: Points tried in one pass over the sources: a pass halves the interval four times.
TRIED = 16
PASSES = 6


def word_count(text: Column) -> Column:
    """Words of a text, as a measure of its tokens; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def bisect(totals: DataFrame, measures: Callable[[float], list[Column]], holds: Callable[..., bool]) -> float:
    """The largest x in [0, 1] where ``holds`` is true of the measures' values; 0 if it never is.

    ``holds`` must be true up to some x and false beyond.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / TRIED for i in range(1, TRIED + 1)]
        columns = [column for x in tried for column in measures(x)]
        values = totals.agg(*(column.alias(f"m{i}") for i, column in enumerate(columns))).first()
        each = len(columns) // TRIED
        held = 0
        while held < TRIED and holds(*values[held * each : (held + 1) * each]):
            held += 1
        if held == TRIED:
            return high
        low, high = (tried[held - 1] if held else low), tried[held]
    return low


def exponent_for_entropy(totals: DataFrame, nats: float) -> float:
    """The exponent nearest 1 whose weights have at least ``nats`` of entropy; 0 if none has."""
    log = F.log(F.col("tokens").cast("double"))
    return bisect(
        totals,
        lambda x: [F.sum(F.exp(log * x)), F.sum(F.exp(log * x) * log * x)],
        lambda scale, logs: not scale or math.log(scale) - logs / scale >= nats,
    )


def exponent_for_repeats(totals: DataFrame, limit: float) -> float:
    """The exponent nearest 0 that repeats no source over ``limit`` times when each is used once at least."""
    log = F.log(F.col("tokens").cast("double"))
    return 1 - bisect(
        totals,
        lambda x: [(F.max(log) - F.min(log)) * x],
        lambda span: span is None or span <= math.log(limit) + 1e-9,
    )


def mix_sources(
    documents: DataFrame,
    max_repeats: float | None = None,
    min_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with the columns repeat, position and words, each row as often as its source's weight asks.

    Give ``max_repeats`` or ``min_entropy`` (nats) to set the weights. ``budget`` is the
    number of words to spend; by default it is the smallest that uses every document once.
    ``position`` lies in [0, 1): sorted by it, any stretch of the rows has the target mix.
    ``repeat`` counts a row's uses from 0. Documents need source, doc_id and text. A null
    source is a source of its own, repeated rows count each, and texts without words come
    once in the default budget, as the first of their block. Columns named like the three
    new ones are replaced.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give max_repeats or min_entropy")
    documents = documents.withColumns(
        {"words": word_count(F.col("text")), "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS))}
    )
    spark = documents.sparkSession
    folder = f"{run_folder(spark, 'source-mixing')}/blocks"
    documents.groupBy("source", "_block").agg(F.sum("words").alias("block_words")).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    totals = blocks.groupBy("source").agg(F.sum("block_words").alias("tokens")).where("tokens > 0")
    if max_repeats is not None:
        exponent = exponent_for_repeats(totals, max_repeats)
    else:
        exponent = exponent_for_entropy(totals, min_entropy)

    log = F.log(F.col("tokens").cast("double"))
    scale, largest = totals.agg(F.sum(F.exp(log * exponent)), F.max(log)).first()
    factor = 1.0 if scale is None else math.exp(largest * (1 - exponent)) if budget is None else budget / scale
    # Times that a source is used: its part of the budget over its own words.
    source = Window.partitionBy("source")
    words = F.sum("block_words").over(source)
    uses = F.when(words > 0, F.exp(F.log(words.cast("double")) * (exponent - 1)) * factor).otherwise(1.0)
    # Rounding must not add or take a block where the uses are a whole number.
    uses = F.round(uses, 9)
    # The last permutation is the one numbered floor(uses): only its first blocks are used.
    last = blocks.withColumn("_uses", uses).withColumn("_place", _place(F.col("_block"), F.floor("_uses"), seed))
    before = F.coalesce(
        F.sum("block_words").over(source.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    extra = before + F.col("block_words") / 2 < (F.col("_uses") - F.floor("_uses")) * words
    plan = last.select(
        F.col("source").alias("_source"), F.col("_block").alias("_dealt"), "_uses",
        (F.floor("_uses") + extra.cast("int")).cast("int").alias("_times"),
    )
    planned = documents.join(
        plan, documents["source"].eqNullSafe(plan["_source"]) & (documents["_block"] == plan["_dealt"])
    ).where("_times > 0")
    within = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    at = F.col("repeat") + (_place(F.col("_block"), F.col("repeat"), seed) + within) / BLOCKS
    return (
        planned.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .withColumn("position", F.least(at / F.greatest("_uses", F.lit(1e-9)), F.lit(1 - 2**-53)))
        .drop("_block", "_source", "_dealt", "_uses", "_times")
    )


def _place(block: Column, permutation: Column, seed: int) -> Column:
    """A block's place in one of the permutations: an odd multiple and a shift, modulo a power of two."""
    turn = F.pmod(F.xxhash64(F.lit(seed), permutation.cast("long")), F.lit(BLOCKS * BLOCKS // 2))
    return F.pmod(block * (2 * F.pmod(turn, F.lit(BLOCKS // 2)) + 1) + F.floor(turn / (BLOCKS // 2)), F.lit(BLOCKS))
