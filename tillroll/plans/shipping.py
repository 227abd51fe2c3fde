"""Delivery reports: SLA statistics, regional breakdown, overdue parcels, fulfilment times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import days_between, hours_between
from tillroll.operators.stats import duration_stats
from tillroll.sources.tables import shop_tables


def delivered_days(t) -> DataFrame:
    """Shipments with a delivery time, and their calendar days from shipping (NULL without shipped_at)."""
    return t.shipments.where(F.col("delivered_at").isNotNull()).withColumn(
        "days", days_between("delivered_at", "shipped_at")
    )


def delivery_sla(source, root: str | None = None, sla_days: int = 5) -> DataFrame:
    """Delivered count, mean, median and p90 days and late rate per carrier and method."""
    t = shop_tables(source, root)
    return duration_stats(delivered_days(t), ["carrier", "shipping_method"], "days", sla_days).orderBy(
        F.col("late_rate").desc_nulls_first(), "carrier", "shipping_method"
    )


def delivery_sla_by_region(source, root: str | None = None, sla_days: int = 5) -> DataFrame:
    """The SLA statistics per carrier, shipping method and destination region."""
    t = shop_tables(source, root)
    return duration_stats(delivered_days(t), ["carrier", "shipping_method", "ship_region"], "days", sla_days)


def approx_delivery_percentiles(source, root: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 delivery days per carrier and method.

    `percentile_approx` keeps a bounded sketch per group whatever the data
    size; with `accuracy` A the rank error is at most n / A, so the default
    stays far inside a 1% rank window. Each result is an observed value.
    """
    t = shop_tables(source, root)
    days = delivered_days(t).where(F.col("days").isNotNull())
    return days.groupBy("carrier", "shipping_method").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("approx_median_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("int").alias("approx_p90_days"),
    )


def overdue_open_shipments(source, root: str | None = None, sla_days: int = 5) -> DataFrame:
    """Shipped, undelivered parcels open longer than `sla_days` at the latest shipping time."""
    t = shop_tables(source, root)
    ships = t.shipments
    as_of = ships.select(F.max("shipped_at")).scalar()
    open_days = days_between(as_of, F.col("shipped_at"))
    return ships.where(
        F.col("shipped_at").isNotNull() & F.col("delivered_at").isNull() & (open_days > sla_days)
    ).select(
        "shipment_id",
        "order_id",
        "carrier",
        "shipping_method",
        "ship_region",
        "shipped_at",
        open_days.cast("int").alias("days_open"),
    )


def order_fulfilment_times(source, root: str | None = None) -> DataFrame:
    """Per current order with parcels: hours to first dispatch and to final delivery.

    Final delivery is the latest delivered_at only when every parcel has one.
    Shipments are reduced per order before the join.
    """
    t = shop_tables(source, root)
    per_order = t.shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.when(F.count("delivered_at") == F.count(F.lit(1)), F.max("delivered_at")).alias("last_delivered_at"),
    )
    orders = t.current_orders.select("order_id", "created_at")
    return per_order.join(orders, "order_id", "inner").select(
        "order_id",
        "parcels",
        "first_shipped_at",
        "last_delivered_at",
        hours_between("first_shipped_at", "created_at").alias("hours_to_ship"),
        hours_between("last_delivered_at", "created_at").alias("hours_to_deliver"),
    )
