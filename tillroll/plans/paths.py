"""The sequences of marketing channels that lead customers to their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import micros_between
from tillroll.operators.sequence import asof_rollup
from tillroll.plans.attribution import DIRECT, conversions, customer_touches
from tillroll.sources.tables import shop_tables

_MICROS_PER_DAY = 86_400_000_000


def _backwards(moment: str) -> Column:
    """A time that runs backwards, so that the latest earlier row of a search is the next later one."""
    origin = F.lit("2000-01-01").cast("timestamp_ntz")
    return origin - (F.col(moment) - origin)


def conversion_paths(source, root: str | None = None) -> DataFrame:
    """Orders, revenue and mean days from first touch to order, per sequence of channels.

    A touch serves the customer's next live order only. Repeats of a channel in a row count as one step. Orders that no
    touch led to, and those without a customer, have the path 'direct'.
    """
    t = shop_tables(source, root)
    orders = conversions(t)
    ends = orders.withColumn("back", _backwards("created_at"))
    touches = customer_touches(t).withColumn("back", _backwards("touched_at"))
    next_order = F.struct("back", (-F.col("order_id")).alias("minus_id"))
    served = asof_rollup(touches, ends, ["customer_id"], "back", "back", next_order, "max", "next_order")
    steps = served.where(F.col("next_order").isNotNull()).select(
        (-F.col("next_order.minus_id")).alias("order_id"), "touched_at", "touch_id", F.coalesce("channel", F.lit(DIRECT)).alias("channel")
    )
    # Repeats go before the lists are built, so that a list is no longer than its path.
    before = F.lag("channel").over(W.partitionBy("order_id").orderBy("touched_at", "touch_id"))
    steps = steps.withColumn("before", before).where("before is null or before != channel")
    lists = steps.groupBy("order_id").agg(
        F.min("touched_at").alias("first_touch"), F.array_sort(F.collect_list(F.struct("touched_at", "touch_id", "channel"))).alias("steps")
    )
    paths = lists.select("order_id", "first_touch", F.array_join("steps.channel", " > ").alias("path"))
    return (
        orders.join(paths, "order_id", "left")
        .groupBy(F.coalesce("path", F.lit(DIRECT)).alias("path"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("total").cast("decimal(28,2)").alias("revenue"),
            (F.avg(micros_between("created_at", "first_touch")) / _MICROS_PER_DAY).alias("avg_days"),
        )
    )
