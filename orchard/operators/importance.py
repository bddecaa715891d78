"""How much a model's accuracy owes to each attribute, measured on rows it wasn't trained on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from orchard.operators import forest
from orchard.operators.ranks import numbered


def shuffled_accuracy(model: forest.ForestModel, test: DataFrame, attributes: Mapping[str, Sequence[str]], key: str) -> dict[str | None, float]:
    """Accuracy on the test rows (under None), and with each attribute's features shuffled together.

    The rows are put in an order that a hash of the key decides, and every row passes the
    attribute's features on to another row, a fixed number of places further. So each value is used as
    often as before, repeated runs agree, and one join and one scoring pass serve all attributes.
    Keys are expected once each; without test rows the result is empty.
    """
    features = dict(model.signature)
    rows = numbered(test.select(key, model.label, *features), [F.md5(F.concat(F.lit("shuffle:"), key)), F.col(key)], "_at")
    n = max(rows.count(), 1)
    passed_on = [
        F.struct(
            F.lit(name).cast("string").alias("_attribute"),
            F.pmod(F.col("_at") + places, F.lit(n)).alias("_to"),
            F.array(*[F.col(f).cast("double") for f in names]).cast("array<double>").alias("_values"),
        )
        for places, (name, names) in enumerate([(None, ()), *attributes.items()])
    ]
    received = {
        f: F.when(F.col("_attribute") == name, F.get("_values", F.lit(i)).cast(features[f])).otherwise(F.col(f))
        for name, names in attributes.items() for i, f in enumerate(names)
    }
    shuffled = rows.join(rows.select(F.inline(F.array(*passed_on))), F.col("_at") == F.col("_to")).withColumns(received)
    right = (F.col(forest.PREDICTED_LABEL) == F.col(model.label)).cast("long")
    counts = forest.predict(model, shuffled).groupBy("_attribute").agg(F.sum(right).alias("n")).collect()  # a row per attribute
    return {row["_attribute"]: row["n"] / n for row in counts}
