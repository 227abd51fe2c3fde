"""Marketing views: session channels, acquisition channels, campaigns, refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import shop_tables

DIRECT = "direct"


def session_channels(source, root: str | None = None) -> DataFrame:
    """Each session's first marketing touch: smallest touched_at (NULL last), then touch_id.

    The channel is kept as stored and may be NULL; reports map that to 'direct'.
    """
    t = shop_tables(source, root)
    touches = t.marketing_touches.where(F.col("session_id").isNotNull())
    first = touches.groupBy("session_id").agg(
        F.min(F.struct(F.col("touched_at").isNull().alias("no_time"), "touched_at", "touch_id", "channel")).alias("f")
    )
    return first.select("session_id", "f.channel", "f.touch_id", "f.touched_at")


def acquisition_channels(source, root: str | None = None) -> DataFrame:
    """Channel of each customer's earliest web session, 'direct' if it has none.

    The earliest session has the smallest started_at (NULL last), then the
    smallest session_id. Only customers with a session appear; callers
    default the rest to 'direct'.
    """
    t = shop_tables(source, root)
    first_session = (
        t.web_sessions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(F.col("started_at").isNull().alias("no_time"), "started_at", "session_id")).alias("s"))
        .select("customer_id", F.col("s.session_id").alias("session_id"))
    )
    return first_session.join(t.session_channels.select("session_id", "channel"), "session_id", "left").select(
        "customer_id", F.coalesce("channel", F.lit(DIRECT)).alias("acquisition_channel")
    )


def order_refunds(source, root: str | None = None) -> DataFrame:
    """Refunds as order-level amounts, one row per refund, unfiltered."""
    t = shop_tables(source, root)
    return t.refunds.select("refund_id", "order_id", F.col("amount").alias("refund_amount"))


def normalized_slug(c) -> F.Column:
    """Campaign slug as compared: trailing '%20' runs and white space removed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"(%20|\s)+$", ""), r"^\s+", ""))


def touch_campaigns(source, root: str | None = None) -> DataFrame:
    """Resolve each touch's campaign by id, else by its legacy slug.

    An id resolves only when it exists among the campaigns. A slug that
    names several campaigns resolves to the smallest campaign_id.
    """
    t = shop_tables(source, root)
    campaigns = t.marketing_campaigns.select("campaign_id", "campaign_name", "legacy_slug")
    by_id = campaigns.select(F.col("campaign_id").alias("id_match"), F.col("campaign_name").alias("id_name"))
    by_slug = (
        campaigns.where(F.col("legacy_slug").isNotNull())
        .groupBy(normalized_slug("legacy_slug").alias("slug"))
        .agg(F.min(F.struct("campaign_id", "campaign_name")).alias("c"))
        .select("slug", F.col("c.campaign_id").alias("slug_match"), F.col("c.campaign_name").alias("slug_name"))
    )
    touches = t.marketing_touches.select("touch_id", "campaign_id", normalized_slug("utm_campaign").alias("slug"))
    joined = touches.join(by_id, touches.campaign_id == by_id.id_match, "left").join(by_slug, "slug", "left")
    resolved_by = F.when(F.col("id_match").isNotNull(), F.lit("id")).when(F.col("slug_match").isNotNull(), F.lit("slug"))
    return joined.select(
        "touch_id",
        F.coalesce("id_match", "slug_match").alias("campaign_id"),
        F.when(F.col("id_match").isNotNull(), F.col("id_name")).otherwise(F.col("slug_name")).alias("campaign_name"),
        resolved_by.alias("resolved_by"),
    )
