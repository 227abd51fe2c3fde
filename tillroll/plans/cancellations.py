"""What drives a day's cancellations: the same orders counted by country, payment method, channel and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators.joins import join_null_safe
from tillroll.plans.marketing import DIRECT
from tillroll.sources.tables import shop_tables

UNKNOWN_COUNTRY = "unknown"


def order_attributes(t) -> DataFrame:
    """Current orders with the country of their customer, the channel of their session and their first payment method."""
    customers = t.customers_clean.select("customer_id", "country")
    first = F.min_by("method_name", F.struct(F.col("attempted_at").isNull(), "attempted_at", "transaction_id"))
    methods = t.payment_attempts.groupBy("order_id").agg(first.alias("payment_method"))
    channels = t.session_channels.select("session_id", "channel")
    orders = t.current_orders.join(customers, "customer_id", "left").join(channels, "session_id", "left")
    return orders.join(methods, "order_id", "left").withColumns(
        {"country": F.coalesce("country", F.lit(UNKNOWN_COUNTRY)), "channel": F.coalesce("channel", F.lit(DIRECT))}
    )


def cancellation_drivers(source, root: str | None = None) -> DataFrame:
    """Cancelled share of each day's orders per value of four dimensions, against the value's usual share.

    Country, payment method and channel are counted in one pass with grouping sets. An order can have several categories and
    counts once under each, so these are counted from its distinct pairs. `ratio` tells how far a day is from usual.
    """
    t = shop_tables(source, root)
    orders = order_attributes(t).where(F.col("created_at").isNotNull()).select(
        "order_id",
        F.to_date("created_at").alias("order_date"),
        F.coalesce(F.lower("status") == "cancelled", F.lit(False)).alias("cancelled"),
        "country",
        "payment_method",
        "channel",
    )
    counts = [F.count("*").alias("orders"), F.count_if("cancelled").alias("cancelled_orders")]
    dimensions = ["country", "payment_method", "channel"]
    # grouping() is 0 for the dimension that a row is about; a NULL value of its own is then told from the other two.
    named = [F.when(F.col(f"_{d}") == 0, F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))) for d in dimensions]
    single = (
        orders.groupingSets([["order_date", d] for d in dimensions], "order_date", *dimensions)
        .agg(*counts, *(F.grouping(d).alias(f"_{d}") for d in dimensions))
        .select("order_date", F.coalesce(*named).alias("of"), "orders", "cancelled_orders")
        .select("order_date", "of.dimension", "of.value", "orders", "cancelled_orders")
    )
    variants = t.catalog_variants.select("variant_id", "category_name")
    categories = t.clean_lines.select("order_id", "variant_id").join(variants, "variant_id", "left").select("order_id", "category_name").distinct()
    several = (
        orders.join(categories, "order_id", "left")
        .groupBy("order_date", F.lit("category").alias("dimension"), F.col("category_name").alias("value"))
        .agg(*counts)
    )
    daily = single.unionByName(several)
    usual = daily.groupBy("dimension", "value").agg(ratio(F.sum("cancelled_orders"), F.sum("orders")).alias("typical_rate"))
    rate = ratio("cancelled_orders", "orders")
    return join_null_safe(daily, usual, ["dimension", "value"]).select(
        "order_date",
        "dimension",
        "value",
        "orders",
        "cancelled_orders",
        rate.alias("cancelled_rate"),
        "typical_rate",
        ratio(rate, "typical_rate").alias("ratio"),
    )
