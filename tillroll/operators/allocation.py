"""Spread header amounts over detail rows in proportion to a weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def allocate_pro_rata(lines: DataFrame, amounts: DataFrame, key: str, weight: str, amount: str) -> DataFrame:
    """Add `allocated`: each key's summed `amount` times weight / sum of weights of its lines.

    Only keys present in `amounts` are allocated, so the lines are joined to
    the (usually far smaller) set of keys carrying an amount before anything
    is summed. Per-key weight totals are an aggregate joined back rather
    than a window, which lets adaptive execution split a hot key's join
    partition. A key whose weights sum to 0 or NULL allocates nothing, and a
    line with a NULL weight gets NULL.
    """
    per_key = amounts.groupBy(key).agg(F.sum(amount).alias("_amount"))
    hit = lines.join(per_key, key, "inner")
    weights = hit.groupBy(key).agg(F.sum(weight).alias("_weight_sum"))
    share = F.try_divide(F.col(weight).cast("double"), F.col("_weight_sum").cast("double"))
    return (
        hit.join(weights, key, "inner")
        .withColumn("allocated", F.when(F.col("_weight_sum") != 0, F.col("_amount").cast("double") * share))
        .drop("_amount", "_weight_sum")
    )
