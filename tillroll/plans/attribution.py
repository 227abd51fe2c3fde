"""Marketing attribution of live orders: first touch, last touch, blended, campaigns, Markov removal effects.

An order's candidate touches are all touches of its customer (through the
customer of each touch's session) at or before the order time, with no
lookback limit. The plans find the winning or counted candidates with
per-customer aggregates and the day-bucketed as-of operator, never by
pairing every order with every earlier touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import is_live, ratio
from tillroll.operators.sequence import asof_rollup
from tillroll.sources.tables import shop_tables

DIRECT = "direct"
MODELS = ("first_touch", "last_touch")


def conversions(t) -> DataFrame:
    """Live current orders with their customer, time and revenue."""
    return t.current_orders.where(is_live("status")).select("order_id", "customer_id", "created_at", "total")


def customer_touches(t) -> DataFrame:
    """Touches with the customer of their session; touches without customer or time are dropped."""
    sessions = t.web_sessions.where(F.col("customer_id").isNotNull()).select("session_id", "customer_id")
    return (
        t.marketing_touches.where(F.col("touched_at").isNotNull())
        .select("touch_id", "session_id", "channel", "touched_at")
        .join(sessions, "session_id", "inner")
    )


def touch_winners(t) -> DataFrame:
    """Each conversion with its first-touch and last-touch winners (structs of time, id, channel).

    First touch: the customer's earliest touch (ties smallest id) counts when
    it is at or before the order. Last touch: the latest touch at or before
    the order (ties largest id), found by the as-of operator.
    """
    orders = conversions(t)
    touches = customer_touches(t)
    first = touches.groupBy("customer_id").agg(F.min(F.struct("touched_at", "touch_id", "channel")).alias("first_any"))
    with_last = asof_rollup(
        orders,
        touches,
        ["customer_id"],
        "created_at",
        "touched_at",
        F.struct("touched_at", "touch_id", "channel"),
        "max",
        "last_touch",
    )
    joined = with_last.join(first, "customer_id", "left")
    first_ok = F.col("first_any").isNotNull() & (F.col("first_any.touched_at") <= F.col("created_at"))
    return joined.select(
        "order_id",
        "customer_id",
        "created_at",
        "total",
        F.when(first_ok, F.col("first_any")).alias("first_touch"),
        "last_touch",
    )


def _channel(winner: str) -> F.Column:
    return F.coalesce(F.col(f"{winner}.channel"), F.lit(DIRECT))


def attribution_comparison(source, root: str | None = None) -> DataFrame:
    """Revenue, orders and revenue share per channel under first- and last-touch attribution."""
    t = shop_tables(source, root)
    winners = touch_winners(t)
    credited = winners.select(
        F.explode(
            F.array(
                F.struct(F.lit("first_touch").alias("attribution_model"), _channel("first_touch").alias("channel")),
                F.struct(F.lit("last_touch").alias("attribution_model"), _channel("last_touch").alias("channel")),
            )
        ).alias("m"),
        "total",
    ).select("m.attribution_model", "m.channel", "total")
    per = credited.groupBy("attribution_model", "channel").agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    # `per` has one row per model and channel, so a window over it is small.
    model_revenue = F.sum("revenue").over(W.partitionBy("attribution_model"))
    return (
        per.withColumn("_model_revenue", model_revenue)
        .select(
            "attribution_model",
            "channel",
            F.col("revenue").cast("decimal(28,2)").alias("revenue"),
            "orders",
            ratio("revenue", "_model_revenue").alias("share_of_revenue"),
        )
        .orderBy("attribution_model", F.col("revenue").desc_nulls_first(), "channel")
    )


def attribution_shift(source, root: str | None = None) -> DataFrame:
    """Change of each channel's revenue share from first-touch to last-touch."""
    comparison = attribution_comparison(source, root)
    pivoted = comparison.groupBy("channel").pivot("attribution_model", list(MODELS)).agg(F.first("share_of_revenue"))
    first = F.coalesce(F.col("first_touch"), F.lit(0.0))
    last = F.coalesce(F.col("last_touch"), F.lit(0.0))
    return pivoted.select(
        "channel",
        first.alias("first_touch_share"),
        last.alias("last_touch_share"),
        (last - first).alias("share_change"),
        F.try_divide(last - first, first).alias("relative_change"),
    )


def channel_acquisition_cost(source, root: str | None = None) -> DataFrame:
    """Campaign budget, new customers and blended revenue per channel, and what a customer costs and a rupee brings.

    Every customer with a live order is new once, by the channel of their first web session. Channels compare as stored.
    """
    t = shop_tables(source, root)
    customers = t.current_orders.where(is_live("status") & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    channel = F.coalesce("acquisition_channel", F.lit(DIRECT)).alias("channel")
    parts = [
        customers.join(t.acquisition_channels, "customer_id", "left").groupBy(channel).agg(F.count("*").alias("new_customers")),
        t.marketing_campaigns.groupBy("channel").agg(F.sum("budget").alias("budget")),
        blended_attribution(t).select("channel", "revenue"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = rows.groupBy("channel").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("budget", "new_customers", "revenue")))
    return totals.select(
        "channel",
        F.col("budget").cast("decimal(28,2)").alias("budget"),
        "new_customers",
        ratio("budget", "new_customers").alias("cost_per_customer"),
        F.col("revenue").cast("double").alias("revenue"),
        ratio("revenue", "budget").alias("return_on_budget"),
    )


def blended_attribution(source, root: str | None = None) -> DataFrame:
    """Revenue per channel when each live order is split equally over all its candidate touches.

    For every (order, channel the customer has touched) the as-of operator
    counts candidate touches of that channel; the order's revenue is split in
    proportion. NULL channels credit 'direct', as do orders without any
    candidate. The fan-out is bounded by the number of channels.
    """
    t = shop_tables(source, root)
    orders = conversions(t)
    touches = customer_touches(t).withColumn("ch", F.coalesce("channel", F.lit(DIRECT)))
    customer_channels = touches.select("customer_id", "ch").distinct()
    per_channel = asof_rollup(
        orders.join(customer_channels, "customer_id", "inner"),
        touches.select("customer_id", "ch", "touched_at"),
        ["customer_id", "ch"],
        "created_at",
        "touched_at",
        None,
        "count",
        "n_ch",
    ).where(F.col("n_ch") > 0)
    per_order = per_channel.groupBy("order_id").agg(F.sum("n_ch").alias("n_all"))
    shared = per_channel.join(per_order, "order_id", "inner").select(
        "order_id",
        F.col("ch").alias("channel"),
        (F.col("total").cast("double") * F.col("n_ch") / F.col("n_all")).alias("credit"),
    )
    unattributed = orders.join(per_order, "order_id", "left_anti").select(
        "order_id", F.lit(DIRECT).alias("channel"), F.col("total").cast("double").alias("credit")
    )
    credits = shared.unionByName(unattributed)
    per = credits.groupBy("channel").agg(F.sum("credit").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    live_total = orders.agg(F.sum("total").cast("double").alias("_all"))
    return per.crossJoin(F.broadcast(live_total)).select(
        "channel", "revenue", "orders", ratio("revenue", "_all").alias("share_of_revenue")
    )


def campaign_attributed_revenue(source, root: str | None = None) -> DataFrame:
    """Last-touch orders, revenue and revenue per budget per resolved campaign (NULL: none)."""
    from tillroll.plans.marketing import touch_campaigns

    t = shop_tables(source, root)
    winners = touch_winners(t).select("order_id", "total", F.col("last_touch.touch_id").alias("touch_id"))
    resolved = touch_campaigns(t).select("touch_id", "campaign_id")
    per = (
        winners.join(resolved, "touch_id", "left")
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(28,2)").alias("revenue"))
    )
    campaigns = t.marketing_campaigns.select(F.col("campaign_id").alias("cid"), "campaign_name", "budget")
    return per.join(campaigns, per.campaign_id == campaigns.cid, "left").select(
        "campaign_id", "campaign_name", "orders", "revenue", "budget", ratio("revenue", "budget").alias("revenue_per_budget")
    )
