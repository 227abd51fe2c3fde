"""Lasting changes in the level of a category's daily revenue."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.products import daily_category_sales
from tillroll.sources.tables import shop_tables

MIN_RUN = 14
PENALTY = 3.0


def best_runs(values: np.ndarray, penalty: float, least: int = MIN_RUN) -> list[int]:
    """First places of the runs that make squared distances to their means, plus a penalty for each run, smallest.

    Of equally good divisions the one with fewest runs counts, then that with the earliest cuts.
    """
    n = len(values)
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values * values)]
    slack = 1e-9 * (squares[-1] + penalty)
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(0.0, 0, ())] + [None] * n
    for end in range(least, n + 1):
        for start in [0, *range(least, end - least + 1)]:
            if best[start] is None:
                continue
            cost, runs, cuts = best[start]
            total = sums[end] - sums[start]
            cost += max(squares[end] - squares[start] - total * total / (end - start), 0) + penalty
            found, known = (cost, runs + 1, (*cuts, start)), best[end]
            if known is None or cost < known[0] - slack or (cost <= known[0] + slack and found[1:] < known[1:]):
                best[end] = found
    return list(best[n][2]) if best[n] else [0]


def _changes(rows: pd.DataFrame) -> pd.DataFrame:
    """The changes of one category. A group has one row for each day at most."""
    dates = pd.date_range(rows["first"].iloc[0], rows["last"].iloc[0])
    value = rows.set_index(pd.to_datetime(rows["order_date"]))["revenue"].astype(float).fillna(0).reindex(dates, fill_value=0.0)
    names = ["category", "change_date", "mean_before", "mean_after", "relative_change"]
    if len(dates) < 2 * MIN_RUN:
        return pd.DataFrame(columns=names)
    adjusted = (value - value.groupby(dates.weekday).transform("mean")).to_numpy()
    noise = (np.diff(adjusted) ** 2).mean() / 2
    starts = best_runs(adjusted, PENALTY * noise * np.log(len(dates)))
    means = [part.mean() for part in np.split(value.to_numpy(), starts[1:])]
    category = rows["category"].iloc[0]
    return pd.DataFrame(
        [(category, dates[at].date(), a, b, b / a - 1 if a else None) for at, a, b in zip(starts[1:], means, means[1:])], columns=names
    )


def revenue_change_points(source, root: str | None = None) -> DataFrame:
    """Dates on which a category's daily revenue moved to a new level for two weeks or more, apart from its weekly rhythm."""
    daily = daily_category_sales(shop_tables(source, root)).select("category", "order_date", "revenue")
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    return (
        daily.crossJoin(F.broadcast(span))
        .groupBy("category")
        .applyInPandas(_changes, "category string, change_date date, mean_before double, mean_after double, relative_change double")
    )
