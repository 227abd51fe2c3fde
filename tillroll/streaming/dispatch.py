"""Alerts for paid orders of which nothing was dispatched in time, kept current from the feeds of orders and shipments."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import is_live
from tillroll.session import job_dir
from tillroll.sources.parts import PartTable
from tillroll.sources.schemas import MONEY, TS
from tillroll.streaming import jobs
from tillroll.streaming.queries import table_files

DAYS = 3
DISPATCHES = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("shipped_at", TS)])
ALERTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("total", MONEY),
        T.StructField("created_at", TS),
        T.StructField("due_at", TS),
    ]
)


def first_dispatches(shipments: DataFrame) -> DataFrame:
    """When the first parcel of each order left."""
    return shipments.where(F.col("shipped_at").isNotNull()).groupBy("order_id").agg(F.min("shipped_at").alias("shipped_at"))


def unshipped_orders(current: DataFrame, dispatches: DataFrame, days: int = DAYS) -> DataFrame:
    """Live, paid orders whose time to be dispatched ran out before the newest order, and that had no parcel by then."""
    latest = current.agg(F.max("created_at").alias("latest"))
    due = current.where(is_live("status") & (F.col("payment_status") == "paid")).withColumn(
        "due_at", F.col("created_at") + F.make_dt_interval(F.lit(days))
    )
    overdue = due.crossJoin(F.broadcast(latest)).where("due_at <= latest").join(dispatches, "order_id", "left")
    return overdue.where(F.col("shipped_at").isNull() | (F.col("shipped_at") > F.col("due_at"))).select(*ALERTS.fieldNames())


def run_dispatch_alerts(
    spark: SparkSession, orders_path: str, shipments_path: str, out: str, days: int = DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Read what is new in both feeds, bring the stored alerts up to date and return them.

    A join of the two streams within a time window would miss orders revised later and parcels reported late. Here both
    feeds are merged into stored tables, whose state doesn't depend on the order of arrival, and the alerts follow from
    these. Only due dates whose alerts changed are written, so an order never has two.
    """
    current = jobs.run_order_merge(spark, orders_path, out, files_per_batch)
    store = PartTable(spark, os.path.join(out, "first_dispatches"), DISPATCHES)
    parcels = jobs.read_feed(spark, shipments_path, "shipments", files_per_batch)
    jobs.run_batches(
        parcels, lambda batch, _: store.merge(first_dispatches(batch), "order_id", first_dispatches), os.path.join(out, "_checkpoint_shipments")
    )
    alerts = PartTable(spark, os.path.join(out, "alerts"), ALERTS)
    alerts.replace_changed(unshipped_orders(current, store.read(), days), F.to_date("due_at"))
    return alerts.read()


def unshipped_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders of which nothing was dispatched within three days."""
    out = job_dir(spark, "stream-dispatch", root)
    return run_dispatch_alerts(spark, table_files(root, "shop_orders"), table_files(root, "shipments"), out)
