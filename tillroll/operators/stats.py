"""Grouped statistics: durations, shares of a total and period-over-period change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio


def duration_stats(
    df: DataFrame,
    by: Sequence[str],
    days: str,
    threshold: float | None = None,
    count_name: str = "delivered_orders",
    prefix: str = "delivery_days",
    late_name: str = "late_deliveries",
    rate_name: str = "late_rate",
) -> DataFrame:
    """Count, mean, interpolated median and p90 of `days`, and the breach rate.

    Rows with a NULL duration stay in the count and the rate's denominator
    but not in the statistics. `F.percentile` is exact and interpolates at
    position p*(n-1); its state per group is one entry per distinct value,
    which stays small for whole-day durations.
    """
    aggs = [
        F.count(F.lit(1)).alias(count_name),
        F.avg(days).alias(f"avg_{prefix}"),
        F.percentile(days, 0.5).alias(f"median_{prefix}"),
        F.percentile(days, 0.9).alias(f"p90_{prefix}"),
    ]
    if threshold is not None:
        aggs.append(F.count_if(F.col(days) > F.lit(threshold)).alias(late_name))
    out = df.groupBy(*by).agg(*aggs)
    if threshold is not None:
        out = out.withColumn(rate_name, ratio(late_name, count_name))
    return out


def one_row_total(df: DataFrame, value: str, name: str = "_total") -> DataFrame:
    """A one-row DataFrame holding the sum of `value`; safe to broadcast."""
    return df.agg(F.sum(value).alias(name))


def share_of_total(df: DataFrame, value: str, within: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Append value / (sum of value over rows with the same `within` keys).

    The totals are a separate aggregate joined back, not a window over the
    whole table, so no single task receives every row. With no `within`
    keys the total is one row and is broadcast.
    """
    within = list(within)
    if not within:
        total = one_row_total(df, value)
        return df.crossJoin(F.broadcast(total)).withColumn(name, ratio(value, "_total")).drop("_total")
    totals = df.groupBy(*within).agg(F.sum(value).alias("_total"))
    cond = [df[c].eqNullSafe(totals[c]) for c in within]
    joined = df.join(totals, cond, "left")
    return joined.select(*[df[c] for c in df.columns], ratio(df[value], totals["_total"]).alias(name))


def change_vs_earlier_row(value: str, order: str, offset: int) -> Column:
    """value / value `offset` rows earlier - 1, ordered by `order`; NULL when undefined.

    Uses a window without partitioning, so it is meant for small, already
    aggregated series such as one row per day.
    """
    earlier = F.lag(value, offset).over(W.orderBy(order))
    return ratio(value, earlier) - F.lit(1.0)
