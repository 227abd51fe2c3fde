"""Daily sales reports: the trailing daily summary and views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators.stats import change_vs_earlier_row
from tillroll.sources.tables import shop_tables


def trailing_cutoff(df: DataFrame, ts: str, days: int) -> F.Column:
    """Latest `ts` of `df` minus `days` days, time of day kept, as a scalar subquery.

    Spark runs the subquery once and folds it into each filter that uses it;
    nothing is collected to the driver.
    """
    return df.select((F.max(ts) - F.make_dt_interval(F.lit(days))).alias("cutoff")).scalar()


def daily_business_summary(source, root: str | None = None, days: int = 90) -> DataFrame:
    """Revenue, orders, AOV, paid and cancelled rates and refunds per day, newest first.

    Orders and refunds count from the latest order time minus `days`.
    Revenue includes every status. Refunds on days without orders vanish.
    The change columns compare with the previous output row and the row 7
    rows earlier, so a missing day shifts the comparison.
    """
    t = shop_tables(source, root)
    orders = t.latest_orders(days)
    cutoff = trailing_cutoff(orders, "created_at", days)
    daily = (
        orders.where(F.col("created_at") >= cutoff)
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(
            F.sum("total").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("payment_status") == "paid").alias("paid_orders"),
            F.count_if(F.lower("status") == "cancelled").alias("cancelled_orders"),
        )
    )
    refunds = (
        t.refunds.where(F.col("created_at") >= cutoff)
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(F.sum("amount").alias("refunds_sum"))
    )
    joined = daily.join(refunds, "order_date", "left")
    return joined.select(
        "order_date",
        "revenue",
        "orders",
        ratio("revenue", "orders").alias("aov"),
        ratio("paid_orders", "orders").alias("paid_order_rate"),
        ratio("cancelled_orders", "orders").alias("cancelled_order_rate"),
        F.coalesce("refunds_sum", F.lit(0)).cast("decimal(28,2)").alias("refunds_amount"),
        change_vs_earlier_row("revenue", "order_date", 1).alias("revenue_vs_yesterday_pct"),
        change_vs_earlier_row("revenue", "order_date", 7).alias("revenue_vs_last_weekday_pct"),
    ).orderBy(F.col("order_date").desc())


def period_totals(source, root: str | None = None) -> DataFrame:
    """Headline totals of the daily summary: days, orders, revenue, mean paid rate, refunds."""
    daily = daily_business_summary(source, root)
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.avg("paid_order_rate").alias("avg_paid_order_rate"),
        F.sum("refunds_amount").cast("decimal(38,2)").alias("refunds_amount"),
    )


def rate_spikes(
    source, root: str | None = None, factor: float = 3.0, rate: str = "cancelled_order_rate"
) -> DataFrame:
    """Days whose `rate` is at least `factor` times its median over the summary and above 0."""
    daily = daily_business_summary(source, root).select("order_date", "orders", F.col(rate).alias("rate"))
    typical = daily.agg(F.percentile("rate", 0.5).alias("typical_rate"))
    return (
        daily.crossJoin(F.broadcast(typical))
        .where((F.col("rate") >= F.lit(factor) * F.col("typical_rate")) & (F.col("rate") > 0))
        .select(
            "order_date",
            "rate",
            "typical_rate",
            ratio("rate", "typical_rate").alias("ratio"),
            "orders",
        )
        .orderBy("order_date")
    )
