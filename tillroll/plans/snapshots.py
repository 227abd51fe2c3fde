"""What was known of every customer at each month's start: training rows that hold nothing from their own future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_live
from tillroll.plans.orders import order_version_history
from tillroll.sources.tables import shop_tables

LABEL_DAYS = 30


def _month_after(moment: Column | str) -> Column:
    """The first midnight of a month that lies after a moment."""
    return F.add_months(F.trunc(moment, "month"), 1)


def customer_month_snapshots(source, root: str | None = None) -> DataFrame:
    """One row per month's start and customer signed up by then, with orders and sessions known at that time.

    Each order version, session and sign-up counts in a run of snapshots, from the first after it to the last before it was
    revised. Equal runs of a customer are summed before they are spread over their snapshots, so the rows made follow the
    customers and months, not the orders. ordered_next_30_days comes from the whole feed; it is NULL where those days
    aren't over yet.
    """
    t = shop_tables(source, root)
    owned = F.col("customer_id").isNotNull()
    live = owned & is_live("status") & F.col("created_at").isNotNull()
    signed_up = t.shop_customers.select("customer_id", _month_after("created_at").alias("since"), F.lit(1).alias("signups"))
    known = order_version_history(t).where(live)
    known = known.select(
        "customer_id",
        _month_after(F.greatest("created_at", "valid_from")).alias("since"),
        F.trunc("valid_to", "month").alias("until"),
        F.lit(1).alias("orders"),
        F.col("total").alias("revenue"),
        F.to_date("created_at").alias("last_order_date"),
    )
    visits = t.web_sessions.where(owned & F.col("started_at").isNotNull())
    visits = visits.select("customer_id", _month_after("started_at").alias("since"), F.lit(1).alias("sessions"))
    # An order answers for the snapshots of the days before it.
    label_start = F.col("created_at") - F.make_dt_interval(F.lit(LABEL_DAYS))
    following = t.current_orders.where(live).select(
        "customer_id", _month_after(label_start).alias("since"), F.trunc("created_at", "month").alias("until"), F.lit(1).alias("next_orders")
    )
    facts = known
    for more in (signed_up, visits, following):
        facts = facts.unionByName(more, allowMissingColumns=True)

    counts = ("signups", "orders", "sessions", "next_orders", "revenue")
    totals = [*(F.sum(c).alias(c) for c in counts), F.max("last_order_date").alias("last_order_date")]
    runs = facts.groupBy("customer_id", "since", "until").agg(*totals)
    calendar = t.current_orders.agg(
        _month_after(F.min("created_at")).alias("first"), F.trunc(F.max("created_at"), "month").alias("last"), F.max("created_at").alias("latest")
    )
    # least and greatest pass over NULL: a run without an end lasts to the last snapshot.
    start, end = F.greatest("since", "first"), F.least("until", "last")
    months = F.when(start <= end, F.sequence(start, end, F.make_ym_interval(F.lit(0), F.lit(1))))
    spread = runs.crossJoin(F.broadcast(calendar)).withColumn("snapshot_date", F.explode(months))
    label_end = F.date_add("snapshot_date", LABEL_DAYS).cast("timestamp_ntz")
    return (
        spread.groupBy("snapshot_date", "customer_id", "latest")
        .agg(*totals)
        .where("signups > 0")
        .select(
            "snapshot_date",
            "customer_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            "last_order_date",
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
            F.when(label_end <= F.col("latest"), F.coalesce("next_orders", F.lit(0)) > 0).alias(f"ordered_next_{LABEL_DAYS}_days"),
        )
    )
