"""Sequence operators that stay balanced when one key holds a large share of rows.

A plain `Window.partitionBy(key)` sends every row of a key to one task, so a
customer holding a third of all orders would stall the job. These operators
split each key's timeline into time buckets (days by default): the fine work
runs per (key, bucket), and only a per-bucket summary, at most one row per
key and active day, is windowed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def _day(c: str) -> Column:
    return F.to_date(F.col(c))


def next_in_sequence(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: str,
) -> DataFrame:
    """Append `next_<c>` for each `carry` column: its value on the key's next row.

    Rows are ordered by `order` within `key`; `bucket` names a column that is
    non-decreasing along that order (such as the date of the first order
    column). The last row of each key gets NULLs. Rows with a NULL key or
    bucket get NULLs too.
    """
    key, order, carry = list(key), list(order), list(carry)
    within = W.partitionBy(*key, bucket).orderBy(*order)
    nexts = {c: F.lead(F.struct(F.lit(True).alias("found"), F.col(c).alias("v"))).over(within) for c in carry}
    rows = df.select("*", *[nexts[c].alias(f"_in_{c}") for c in carry])
    extra = [c for c in carry if c not in order]
    firsts = df.groupBy(*key, bucket).agg(F.min(F.struct(*order, *extra)).alias("_first"))
    by_key = W.partitionBy(*key).orderBy(bucket)
    following = firsts.select(*key, bucket, F.lead("_first").over(by_key).alias("_next_bucket"))
    joined = rows.join(following, [*key, bucket], "left")
    out = joined.select(
        *[rows[c] for c in df.columns],
        *[
            F.when(F.col(f"_in_{c}.found"), F.col(f"_in_{c}.v")).otherwise(F.col(f"_next_bucket.{c}")).alias(f"next_{c}")
            for c in carry
        ],
    )
    return out


def asof_rollup(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_ts: str,
    right_ts: str,
    value: Column | None,
    how: str,
    name: str,
) -> DataFrame:
    """For each left row, aggregate the right rows of its key with right_ts <= left_ts.

    `how` is 'max' (greatest `value`, e.g. a struct of time and id to find the
    latest earlier touch) or 'count' (number of such right rows). Right rows
    from earlier days are first rolled up per (key, day) and carried forward
    along the key's days; right rows of the same day are matched by a window
    over that one (key, day). No pair of left and right rows is ever formed.
    Left rows with a NULL key or time get NULL ('max') or 0 ('count').
    """
    key = list(key)
    if how not in ("max", "count"):
        raise ValueError("how must be 'max' or 'count'")
    r = right.where(F.col(right_ts).isNotNull())
    for k in key:
        r = r.where(F.col(k).isNotNull())
    v = value if how == "max" else F.lit(1)
    r = r.select(*key, F.col(right_ts).alias("_t"), v.alias("_v"), _day(right_ts).alias("_d"))

    agg_day = F.max("_v") if how == "max" else F.count(F.lit(1))
    r_days = r.groupBy(*key, "_d").agg(agg_day.alias("_a")).withColumn("_kind", F.lit(1))
    l_days = left.where(F.col(left_ts).isNotNull()).select(*key, _day(left_ts).alias("_d")).distinct()
    l_days = l_days.select(*key, "_d", F.lit(None).cast(r_days.schema["_a"].dataType).alias("_a"), F.lit(0).alias("_kind"))
    days = l_days.unionByName(r_days)
    upto = W.partitionBy(*key).orderBy("_d", "_kind").rowsBetween(W.unboundedPreceding, W.currentRow)
    carried = F.max("_a").over(upto) if how == "max" else F.sum("_a").over(upto)
    prev = days.select(*key, "_d", "_kind", carried.alias("_prev")).where(F.col("_kind") == 0).drop("_kind")

    lcols = left.columns
    missing = F.col(left_ts).isNull()
    for k in key:
        missing = missing | F.col(k).isNull()
    placeable = left.where(~missing)
    l_rows = placeable.select(
        *key,
        F.col(left_ts).alias("_t"),
        F.lit(None).cast(r.schema["_v"].dataType).alias("_v"),
        _day(left_ts).alias("_d"),
        F.lit(1).alias("_kind"),
        F.struct(*lcols).alias("_row"),
    )
    r_rows = r.withColumn("_kind", F.lit(0)).withColumn("_row", F.lit(None).cast(l_rows.schema["_row"].dataType))
    same = l_rows.unionByName(r_rows)
    same_day = W.partitionBy(*key, "_d").orderBy("_t", "_kind").rowsBetween(W.unboundedPreceding, W.currentRow)
    same_agg = F.max("_v").over(same_day) if how == "max" else F.count("_v").over(same_day)
    matched = same.select(*key, "_d", "_kind", "_row", same_agg.alias("_same")).where(F.col("_kind") == 1)
    with_prev = matched.join(prev, [*key, "_d"], "left")
    if how == "max":
        combined = F.greatest(F.col("_same"), F.col("_prev"))
    else:
        combined = F.coalesce(F.col("_same"), F.lit(0)) + F.coalesce(F.col("_prev"), F.lit(0))
    found = with_prev.select(*[F.col(f"_row.{c}").alias(c) for c in lcols], combined.alias(name))

    # Left rows the windows cannot place (NULL key or time) pass through unmatched.
    empty = F.lit(None).cast(found.schema[name].dataType) if how == "max" else F.lit(0).cast(found.schema[name].dataType)
    unplaced = left.where(missing).select(*lcols, empty.alias(name))
    return found.unionByName(unplaced)
