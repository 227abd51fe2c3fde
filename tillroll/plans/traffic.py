"""Web traffic: funnels by channel, session facts, cart abandonment, variant interest, event arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio, seconds_between
from tillroll.operators.funnel import funnel_counts, stage_flags
from tillroll.sources.tables import shop_tables

FUNNEL_SINCE = dt.datetime(2026, 4, 19)


def _channel_of(t, sessions: DataFrame) -> DataFrame:
    channels = t.session_channels.select("session_id", F.col("channel").alias("_ch"))
    return sessions.join(channels, "session_id", "left").withColumn(
        "channel", F.coalesce("_ch", F.lit("direct"))
    ).drop("_ch")


def _counted_flags(t, since: dt.datetime) -> DataFrame:
    """Stages reached and first event since `since`, per session with its channel.

    Copies of an event are equal and change neither, so they stay in, and the scan itself skips older events.
    """
    events = t.session_events.where((F.col("occurred_at") >= F.lit(since)) & F.col("session_id").isNotNull())
    return _channel_of(t, stage_flags(events, "session_id", "event_type"))


def _with_rates(df: DataFrame) -> DataFrame:
    return df.select(
        *df.columns,
        ratio("add_to_cart_sessions", "product_view_sessions").alias("view_to_cart_rate"),
        ratio("begin_checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_rate"),
        ratio("purchase_sessions", "begin_checkout_sessions").alias("checkout_to_purchase_rate"),
        ratio("purchase_sessions", "sessions").alias("session_to_purchase_rate"),
    )


def funnel_by_channel(source, root: str | None = None, since: dt.datetime = FUNNEL_SINCE) -> DataFrame:
    """Sessions reaching each stage since `since`, and step rates, per first-touch channel.

    Stages are independent presence tests, so a step rate may exceed 1.
    Events are reduced to one row of flags per session before the channel
    join, instead of four distinct counts over raw events.
    """
    t = shop_tables(source, root)
    return _with_rates(funnel_counts(_counted_flags(t, since), ["channel"]))


def funnel_by_channel_daily(source, root: str | None = None, since: dt.datetime = FUNNEL_SINCE) -> DataFrame:
    """The channel funnel per day of each session's first counted event."""
    t = shop_tables(source, root)
    flags = _counted_flags(t, since).withColumn("activity_date", F.to_date("first_event_at"))
    counts = funnel_counts(flags, ["activity_date", "channel"])
    return counts.withColumn("session_to_purchase_rate", ratio("purchase_sessions", "sessions"))


def session_facts(source, root: str | None = None) -> DataFrame:
    """One row per web session: event count and span, stages reached and first-touch channel."""
    t = shop_tables(source, root)
    flags = stage_flags(t.events.where(F.col("session_id").isNotNull()), "session_id", "event_type")
    sessions = t.web_sessions.select("session_id", "customer_id", "started_at", "device")
    joined = _channel_of(t, sessions.join(flags, "session_id", "left"))
    return joined.select(
        "session_id",
        "customer_id",
        "started_at",
        "device",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "first_event_at",
        "last_event_at",
        F.coalesce("product_view", F.lit(False)).alias("reached_view"),
        F.coalesce("add_to_cart", F.lit(False)).alias("reached_cart"),
        F.coalesce("begin_checkout", F.lit(False)).alias("reached_checkout"),
        F.coalesce("purchase", F.lit(False)).alias("purchased"),
        "channel",
    )


def cart_abandonment_daily(source, root: str | None = None) -> DataFrame:
    """Per day of a session's first event: sessions that carted, and those that never purchased."""
    t = shop_tables(source, root)
    flags = stage_flags(t.events.where(F.col("session_id").isNotNull()), "session_id", "event_type")
    carted = flags.where(F.col("add_to_cart"))
    per_day = carted.groupBy(F.to_date("first_event_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if(~F.col("purchase")).alias("abandoned_sessions")
    )
    return per_day.withColumn("abandonment_rate", ratio("abandoned_sessions", "cart_sessions"))


def variant_view_to_cart(source, root: str | None = None) -> DataFrame:
    """Sessions viewing and sessions carting each variant, and the ratio."""
    t = shop_tables(source, root)
    events = t.events.where(
        F.col("variant_id").isNotNull()
        & F.col("session_id").isNotNull()
        & F.col("event_type").isin("product_view", "add_to_cart")
    )
    per_pair = events.groupBy("variant_id", "session_id").agg(
        F.bool_or(F.col("event_type") == "product_view").alias("viewed"),
        F.bool_or(F.col("event_type") == "add_to_cart").alias("carted"),
    )
    per_variant = per_pair.groupBy("variant_id").agg(
        F.count_if("viewed").alias("view_sessions"), F.count_if("carted").alias("cart_sessions")
    )
    products = t.catalog_variants.select("variant_id", "product_id")
    return per_variant.join(products, "variant_id", "left").select(
        "variant_id", "product_id", "view_sessions", "cart_sessions", ratio("cart_sessions", "view_sessions").alias("view_to_cart_rate")
    )


def event_arrival_lateness(source, root: str | None = None, late_after_seconds: float = 600.0) -> DataFrame:
    """Per event date: raw rows, rows arriving late, the largest delay and repeated rows."""
    t = shop_tables(source, root)
    raw = t.session_events.where(F.col("occurred_at").isNotNull() & F.col("received_at").isNotNull())
    delay = seconds_between("received_at", "occurred_at")
    return raw.groupBy(F.to_date("occurred_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(late_after_seconds)).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("repeated_rows"),
    )


def approx_daily_visitors(source, root: str | None = None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions, customers and viewed variants per event date.

    HyperLogLog++ sketches merge across partitions, so each day's state has a
    fixed size whatever the traffic. Repeated rows do not change the counts.
    Customers are looked up once per session and day, not once per event.
    """
    t = shop_tables(source, root)
    events = t.session_events.withColumn("event_date", F.to_date("occurred_at")).where(F.col("event_date").isNotNull())
    viewed = F.when(F.col("event_type") == "product_view", F.col("variant_id"))
    variants = events.groupBy("event_date").agg(F.approx_count_distinct(viewed, rsd).alias("viewed_variants"))
    visits = events.select("event_date", "session_id").distinct()
    visitors = (
        visits.join(t.web_sessions.select("session_id", "customer_id"), "session_id", "left")
        .groupBy("event_date")
        .agg(F.approx_count_distinct("session_id", rsd).alias("sessions"), F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )
    return visitors.join(variants, "event_date").select("event_date", "sessions", "customers", "viewed_variants")


def approx_top_viewed_variants(source, root: str | None = None, k: int = 20) -> DataFrame:
    """The `k` most viewed variants with their view counts, ranked (ties to the smallest id).

    Counting is one pass with map-side combining, and the top k is taken
    per partition before merging, so the cost grows with the data but the
    state with the number of variants. The counts are exact, which is within
    any error allowance.
    """
    t = shop_tables(source, root)
    views = t.session_events.where((F.col("event_type") == "product_view") & F.col("variant_id").isNotNull())
    counts = views.groupBy("variant_id").agg(F.count(F.lit(1)).alias("approx_views"))
    top = counts.orderBy(F.col("approx_views").desc(), F.col("variant_id").asc()).limit(k)
    from pyspark.sql import Window as W

    return top.withColumn(
        "rank", F.row_number().over(W.orderBy(F.col("approx_views").desc(), F.col("variant_id").asc())).cast("int")
    )
