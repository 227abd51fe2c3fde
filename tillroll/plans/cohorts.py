"""Monthly signup-cohort retention, overall and by acquisition channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_live, month_gap, ratio
from tillroll.sources.tables import shop_tables

MONTHS = (1, 2, 3)


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(F.col(c)), "month")


def cohort_retention(
    members: DataFrame,
    activity: DataFrame,
    latest_month: DataFrame,
    by: Sequence[str],
    months: Sequence[int] = MONTHS,
) -> DataFrame:
    """Retention matrix of cohorts.

    `members` has customer_id, cohort_month and the `by` columns; `activity`
    has customer_id and activity_month. A member is retained in month N when
    some activity falls exactly N calendar months after their cohort month.
    Rates are NULL when cohort month + N is after `latest_month` (one row,
    one column `latest_month`); counts are never censored.
    """
    by = list(by)
    gaps = (
        activity.join(members.select("customer_id", "cohort_month"), "customer_id", "inner")
        .select("customer_id", month_gap("activity_month", "cohort_month").alias("gap"))
        .where(F.col("gap").isin(*months))
    )
    flags = gaps.groupBy("customer_id").agg(*[F.bool_or(F.col("gap") == m).alias(f"m{m}") for m in months])
    per_member = members.join(flags, "customer_id", "left")
    counts = per_member.groupBy(*by, "cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.count_if(F.col(f"m{m}")).alias(f"m{m}_retained") for m in months],
    )
    out = counts.crossJoin(F.broadcast(latest_month))
    rates = [
        F.when(F.add_months("cohort_month", m) <= F.col("latest_month"), ratio(f"m{m}_retained", "cohort_size")).alias(
            f"m{m}_retention_rate"
        )
        for m in months
    ]
    return out.select(*by, "cohort_month", "cohort_size", *[f"m{m}_retained" for m in months], *rates)


def _inputs(t):
    customers = t.shop_customers.where(F.col("created_at").isNotNull()).select(
        "customer_id", _month("created_at").alias("cohort_month")
    )
    live = t.current_orders.where(is_live("status"))
    activity = live.where(F.col("customer_id").isNotNull()).select("customer_id", _month("created_at").alias("activity_month"))
    activity = activity.distinct()  # before the join, so that a customer with many orders is a few rows
    latest = live.agg(F.max(_month("created_at")).alias("latest_month"))
    return customers, activity, latest


def monthly_cohort_retention(source, root: str | None = None) -> DataFrame:
    """Share of each signup-month cohort with a live order exactly 1, 2 and 3 months later."""
    t = shop_tables(source, root)
    customers, activity, latest = _inputs(t)
    return cohort_retention(customers, activity, latest, []).orderBy("cohort_month")


def cohort_retention_by_channel(source, root: str | None = None) -> DataFrame:
    """Cohort retention split by each customer's acquisition channel ('direct' without one)."""
    t = shop_tables(source, root)
    customers, activity, latest = _inputs(t)
    members = customers.join(t.acquisition_channels, "customer_id", "left").select(
        "customer_id", "cohort_month", F.coalesce("acquisition_channel", F.lit("direct")).alias("acquisition_channel")
    )
    return cohort_retention(members, activity, latest, ["acquisition_channel"])
