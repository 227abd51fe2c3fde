"""Exact quantiles of many groups in bounded memory.

`percentile` keeps every distinct value of a group in one task. Here the values of a group are counted by their leading
digits, the digit in which the wanted rank falls is chosen, and only values that begin with it are looked at again, until
all digits are known. Each round shuffles counts, at most one for each digit, group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.operators.joins import join_null_safe
from tillroll.session import checkpointed

_DIGIT = 16
_SIGN = -(1 << 63)


def grouped_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: Sequence[float]) -> DataFrame:
    """Per group of `by`, the interpolated quantiles of a whole-number column, as an array of doubles named `quantiles`.

    The quantile q of n values lies at position q * (n - 1) of their order. NULL values don't count, and a group without
    others is left out. NULL keys form a group.
    """
    by = list(by)
    flipped = F.col(value).cast("long").bitwiseXOR(F.lit(_SIGN))  # so that the digits of negative values sort first
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, flipped.alias("_bits")).agg(F.count("*").alias("_n"))
    counts = checkpointed(counts)

    sizes = counts.groupBy(*by).agg(F.sum("_n").alias("_size"))
    spot = F.struct(F.col("_q"), (F.col("_q") * (F.col("_size") - 1)).alias("_at"))
    wanted = (
        sizes.withColumn("_q", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])))
        .withColumn("_spot", spot)
        .withColumn("_upper", F.explode(F.array(F.lit(0), F.lit(1))))
        .select(
            *by,
            "_q",
            "_upper",
            (F.col("_spot._at") - F.floor("_spot._at")).alias("_share"),
            F.least(F.floor("_spot._at") + F.col("_upper"), F.col("_size") - 1).alias("_rank"),
            F.lit(0).cast("long").alias("_prefix"),
        )
    )
    target = [*by, "_q", "_upper"]
    for shift in range(64 - _DIGIT, -1, -_DIGIT):
        known = F.shiftrightunsigned("_bits", shift + _DIGIT) if shift + _DIGIT < 64 else F.lit(0).cast("long")
        digits = counts.groupBy(*by, known.alias("_prefix"), F.shiftrightunsigned("_bits", shift).alias("_next")).agg(F.sum("_n").alias("_n"))
        # One window holds the digits of one target, 65,536 at most.
        upto = W.partitionBy(*target).orderBy("_next").rowsBetween(W.unboundedPreceding, W.currentRow)
        met = join_null_safe(wanted, digits, [*by, "_prefix"], "inner").withColumn("_upto", F.sum("_n").over(upto))
        wanted = met.where((F.col("_upto") > F.col("_rank")) & (F.col("_upto") - F.col("_n") <= F.col("_rank"))).select(
            *target, "_share", (F.col("_rank") - (F.col("_upto") - F.col("_n"))).alias("_rank"), F.col("_next").alias("_prefix")
        )
    found = F.col("_prefix").bitwiseXOR(F.lit(_SIGN)).cast("double")
    weight = F.when(F.col("_upper") == 1, F.col("_share")).otherwise(1 - F.col("_share"))
    per_quantile = wanted.groupBy(*by, "_q").agg(F.sum(found * weight).alias("_value"))
    ordered = F.transform(
        F.array(*[F.lit(float(q)) for q in quantiles]), lambda q: F.element_at(F.map_from_entries(F.collect_list(F.struct("_q", "_value"))), q)
    )
    return per_quantile.groupBy(*by).agg(ordered.alias("quantiles"))
