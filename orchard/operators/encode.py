"""Categorical encoding: vocabularies, indices, one-hot vectors and indicator columns.

A vocabulary orders each categorical column's labels by row count descending, ties by
label ascending in code-point order, which is the order MLlib's ``StringIndexer`` uses.
It is fitted in one aggregation over all columns at once (an explode to
``(feature, label)`` pairs with map-side partial counts), so the cost is one scan and a
shuffle of at most one row per distinct label per task. Labels are ranked in range
partitions, so no task holds all labels of a column.

Rows are encoded by joins to the vocabulary, so a column may have any number of labels;
Spark broadcasts a small vocabulary and shuffles a large one. Only the wide form, which
makes a table column of every label, collects them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from orchard.functions.names import indicator_name, indicator_name_text
from orchard.operators.ranks import numbered
from orchard.schema import CATEGORICALS, FeatureGroup

DEFAULT_MAX_LABELS = 10_000


def category_pairs(df: DataFrame, columns: Sequence[str], null_label: str | None = "N/A", keep: Iterable[str] = ()) -> DataFrame:
    """One ``(feature, label)`` row per input row and categorical column.

    Nulls read as ``null_label``; with ``null_label=None`` they stay null.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                (F.coalesce(F.col(c), F.lit(null_label)) if null_label is not None else F.col(c)).alias("label"),
            )
            for c in columns
        ]
    )
    return df.select(*keep, F.inline(pairs))


def fit_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORICALS, null_label: str | None = "N/A") -> DataFrame:
    """``(feature, label, n, idx)``: each label's row count and 0-based rank in its column.

    With ``null_label=None`` nulls are not labels and are left out.
    """
    pairs = category_pairs(df, columns, null_label)
    if null_label is None:
        pairs = pairs.where(F.col("label").isNotNull())
    counts = pairs.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n"))
    return numbered(counts, [F.desc("n"), F.asc("label")], "idx", "feature").withColumn("idx", F.col("idx").cast("int"))


def first_batch(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """The rows of the batch with the smallest id."""
    smallest = df.agg(F.min(batch_col).alias("_first"))
    return df.join(F.broadcast(smallest), F.col(batch_col) == F.col("_first"), "left_semi")


def collect_vocabulary(vocab: DataFrame, columns: Sequence[str], max_labels: int = DEFAULT_MAX_LABELS) -> dict[str, list[str]]:
    """The fitted labels of each column in index order, for tables with a column per label.

    At most ``max_labels`` labels per column are fetched (index order is known from the
    fit, so the check needs no separate pass); a column with more is refused.
    """
    rows = vocab.where(F.col("idx") <= max_labels).select("feature", "label", "idx").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r.feature, r.idx)):
        out.setdefault(r.feature, []).append(r.label)
    too_big = sorted(f for f, labels in out.items() if len(labels) > max_labels)
    if too_big:
        raise ValueError(f"vocabulary of {too_big} exceeds {max_labels} labels")
    return out


def label_counts(vocab: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of labels of each column."""
    found = vocab.where(F.col("feature").isin(*columns)).groupBy("feature").agg(F.max("idx") + 1).collect()
    return dict.fromkeys(columns, 0) | dict(map(tuple, found))


def one_hot_column(index: Column, k: int) -> Column:
    """A list of ``k`` doubles with 1.0 at ``index``; index ``k`` (null or unseen) gives all zeros.

    The dropped last slot of MLlib's ``OneHotEncoder`` is the one that stands for null and
    unseen values.
    """
    if k == 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i.cast("double") == index, 1.0).otherwise(0.0)
    )


def _indexed(df: DataFrame, vocab: DataFrame, sizes: dict[str, int], keep: Sequence[str]) -> DataFrame:
    out = df.select(*dict.fromkeys([*keep, *sizes]))
    for c, k in sizes.items():
        labels = vocab.where(F.col("feature") == c).select(F.col("label").alias("_label"), F.col("idx").alias("_idx"))
        out = (
            out.join(labels, F.col(c) == F.col("_label"), "left")
            .withColumn(f"{c}_idx", F.coalesce("_idx", F.lit(k)).cast("double")).drop("_label", "_idx")
        )
    return out


def index_categories(df: DataFrame, vocab: DataFrame, columns: Sequence[str] = CATEGORICALS, keep: Sequence[str] = ()) -> DataFrame:
    """``<column>_idx``: the label's index in ``vocab`` (see ``fit_vocabulary``) as a double.

    Null and unseen values give the number of labels.
    """
    return _indexed(df, vocab, label_counts(vocab, columns), keep).select(*keep, *[f"{c}_idx" for c in columns])


def one_hot_vectors(df: DataFrame, vocab: DataFrame, columns: Sequence[str] = CATEGORICALS, keep: Sequence[str] = ()) -> DataFrame:
    """``<column>_vec`` for each column, as arrays of doubles with one slot per label of ``vocab``."""
    sizes = label_counts(vocab, columns)
    return _indexed(df, vocab, sizes, keep).select(
        *keep, *[one_hot_column(F.col(f"{c}_idx"), k).alias(f"{c}_vec") for c, k in sizes.items()]
    )


def kept_labels(vocab: DataFrame) -> DataFrame:
    """Labels that get an indicator column: all but the last (rarest) of each column.

    ``column_name`` follows ``indicator_name``; ``collides`` marks kept labels of one column
    whose names coincide, such as ``Male`` and ``male``.
    """
    last = vocab.groupBy("feature").agg(F.max("idx").alias("_last"))  # a row per column
    kept = vocab.join(F.broadcast(last), "feature").where(F.col("idx") < F.col("_last"))
    named = kept.withColumn("column_name", indicator_name(F.col("feature"), F.col("label")))
    same = Window.partitionBy("feature", "column_name")
    return named.select(
        "feature", "label", "idx", "column_name", (F.count(F.lit(1)).over(same) > 1).alias("collides")
    )


def indicator_columns_long(
    df: DataFrame, kept: DataFrame, columns: Sequence[str] = CATEGORICALS, keep: Sequence[str] = (), null_label: str = "N/A"
) -> DataFrame:
    """One ``(feature, label, column_name, value)`` row per input row and kept label.

    ``value`` is 1 when the row's category (null read as ``null_label``) equals the label
    exactly. Baseline and unseen categories give all zeros. ``kept`` is a table of kept
    labels (see ``kept_labels``), to which each row's categories are joined by column.
    """
    labels = kept.select("feature", "label", "column_name")
    pairs = category_pairs(df, columns, null_label, keep=keep).withColumnRenamed("label", "_value")
    joined = pairs.join(labels, "feature")
    return joined.select(
        *keep, "feature", "label", "column_name", (F.col("_value") == F.col("label")).cast("int").alias("value")
    )


def indicator_columns(df: DataFrame, kept: dict[str, list[str]], drop_source: bool = True) -> DataFrame:
    """Replace each categorical with one 0/1 integer column per kept label (wide form).

    Raises when two kept labels of a column would share a column name.
    """
    cols = [c for c in df.columns if not (drop_source and c in kept)]
    seen: dict[str, tuple[str, str]] = {}
    new = []
    for feature, labels in kept.items():
        for label in labels:
            name = indicator_name_text(feature, label)
            if name in seen:
                raise ValueError(f"indicator name collision: {seen[name]} and {(feature, label)} both give {name!r}")
            seen[name] = (feature, label)
            new.append(equals_label(F.col(feature), label).alias(name))
    return df.select(*cols, *new)


def equals_label(value: Column, label: str | None) -> Column:
    """1 when the value equals the label exactly, else 0. Null never matches, and a
    missing (null) label matches nothing."""
    if label is None:
        return F.lit(0)
    return F.coalesce((value == F.lit(label)).cast("int"), F.lit(0))


def declared_indicators(df: DataFrame, group: FeatureGroup) -> list[Column]:
    """The group's indicator columns: 1 when the source value equals the declared label
    exactly, else 0 (null, unseen, baseline and case or spacing variants)."""
    return [equals_label(F.col(ind.source_column), ind.label).alias(ind.name) for ind in group.indicators]


def vocabulary_drift(df: DataFrame, declared: DataFrame, columns: Sequence[str] = CATEGORICALS, null_label: str = "N/A") -> DataFrame:
    """Compare observed categories with declared indicator labels.

    ``declared`` holds ``(source_column, label)``. ``status`` is ``declared_seen``,
    ``declared_unseen`` or ``undeclared``; ``rows`` counts rows with the exact value.
    """
    observed = (
        category_pairs(df, columns, null_label)
        .groupBy("feature", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    decl = declared.select(F.col("source_column").alias("feature"), "label", F.lit(True).alias("_declared")).distinct()
    joined = observed.join(decl, ["feature", "label"], "full_outer")
    status = (
        F.when(F.col("_declared").isNull(), F.lit("undeclared"))
        .when(F.col("rows").isNull(), F.lit("declared_unseen"))
        .otherwise(F.lit("declared_seen"))
    )
    return joined.select("feature", "label", status.alias("status"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
