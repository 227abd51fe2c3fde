"""Repeat purchasing: gaps between a customer's consecutive live orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import is_live, ratio
from tillroll.operators.sequence import next_in_sequence
from tillroll.sources.tables import shop_tables


def live_orders(t) -> DataFrame:
    """Current orders whose status is not 'cancelled' in any case (NULL status excluded)."""
    return t.current_orders.where(is_live("status"))


def repeat_purchase_intervals(source, root: str | None = None) -> DataFrame:
    """Each live order with the date of the customer's next live order and the days between.

    Orders are sequenced by created_at, ties by order_id, and compared as
    dates, so same-day repeats give 0. The sequence is split by day so one
    very active customer does not land in a single task.
    """
    t = shop_tables(source, root)
    orders = (
        live_orders(t)
        .where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
        .select("customer_id", "order_id", "created_at", F.to_date("created_at").alias("order_date"))
    )
    seq = next_in_sequence(orders, ["customer_id"], ["created_at", "order_id"], ["order_date"], "order_date")
    return seq.select(
        "customer_id",
        "order_id",
        "order_date",
        F.col("next_order_date"),
        F.datediff("next_order_date", "order_date").cast("int").alias("days_to_next_order"),
    )


def repeat_purchase_summary(source, root: str | None = None, min_gap_days: int = 1) -> DataFrame:
    """Mean, median and p90 of gaps of at least `min_gap_days`, and the customers having one.

    Always one row; with no kept gap it is NULL, NULL, NULL, 0.
    """
    gaps = repeat_purchase_intervals(source, root).where(F.col("days_to_next_order") >= min_gap_days)
    return gaps.agg(
        F.avg("days_to_next_order").alias("avg_days_to_next_order"),
        F.percentile("days_to_next_order", 0.5).alias("median_days_to_next_order"),
        F.percentile("days_to_next_order", 0.9).alias("p90_days_to_next_order"),
        F.count_distinct("customer_id").alias("customers_with_repeat_order"),
    )


def same_day_repeat_share(source, root: str | None = None) -> DataFrame:
    """Share of consecutive live-order pairs placed on the same day."""
    gaps = repeat_purchase_intervals(source, root).where(F.col("days_to_next_order").isNotNull())
    pairs = F.count(F.lit(1))
    same = F.count_if(F.col("days_to_next_order") == 0)
    return gaps.agg(pairs.alias("order_pairs"), same.alias("same_day_pairs"), ratio(same, pairs).alias("same_day_share"))


def repeat_gap_distribution(source, root: str | None = None) -> DataFrame:
    """Cumulative distribution of gaps of one day or more, one row per distinct gap.

    The distinct gap values are few (bounded by the number of days in the
    data), so the running sum runs over that small aggregate.
    """
    gaps = repeat_purchase_intervals(source, root).where(F.col("days_to_next_order") >= 1)
    per_value = gaps.groupBy("days_to_next_order").agg(F.count(F.lit(1)).alias("gaps"))
    upto = W.orderBy("days_to_next_order").rowsBetween(W.unboundedPreceding, W.currentRow)
    everything = W.partitionBy()
    return per_value.select(
        "days_to_next_order",
        "gaps",
        F.sum("gaps").over(upto).cast("bigint").alias("cumulative_gaps"),
        ratio(F.sum("gaps").over(upto), F.sum("gaps").over(everything)).alias("cumulative_share"),
    )
