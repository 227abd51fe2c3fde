"""Most frequent value per group, with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_value(counts: DataFrame, by: Sequence[str], values: Sequence[str], count: str = "n") -> DataFrame:
    """Per group of `by`, the `values` row with the largest `count`.

    Ties go to the smallest values in order, NULL lowest. `counts` is
    expected to be pre-aggregated (one row per group and value), so this
    is a partial aggregation of small rows, not a window over raw rows.
    """
    best = F.min(F.struct((-F.col(count)).alias("neg"), *values)).alias("_best")
    out = counts.groupBy(*by).agg(best)
    return out.select(*by, *[F.col(f"_best.{v}").alias(v) for v in values], (-F.col("_best.neg")).alias(count))


def top_n_share(counts: DataFrame, by: Sequence[str], value: str, n: int, count: str = "n") -> DataFrame:
    """Per group, the summed `count` of its `n` most frequent values (ties to the smallest value).

    The rank is a window over one group's distinct values, which have already
    been counted, so a group holds one row per distinct value, not per raw row.
    """
    from pyspark.sql import Window as W

    w = W.partitionBy(*by).orderBy(F.col(count).desc(), F.col(value).asc_nulls_first())
    ranked = counts.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).groupBy(*by).agg(F.sum(count).alias(f"top{n}_{count}"))
