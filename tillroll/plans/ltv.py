"""Customer value: lifetime value tiers, RFM scores, profiles and revenue by attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import default_tier_labels, is_live, ratio, tier_label
from tillroll.operators.ranks import global_row_number, ntile_from_rank
from tillroll.sources.tables import shop_tables

LTV_BOUNDS = (1000, 5000, 20000)

# Age bands by inclusive lower bound, in years.
AGE_BOUNDS = (18, 25, 35, 45, 55, 65)
AGE_LABELS = ("under_18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+")


def _live(t) -> DataFrame:
    return t.current_orders.where(is_live("status"))


def customer_ltv(source, root: str | None = None, bounds: Sequence[float] = LTV_BOUNDS) -> DataFrame:
    """Lifetime orders and revenue per customer with live orders, tier and the tier's revenue share.

    Bucket totals are aggregated to one row per tier (a bound known in
    advance) and broadcast back, instead of a window over all customers.
    """
    t = shop_tables(source, root)
    labels = default_tier_labels(bounds)
    per_customer = (
        _live(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.to_date(F.min("created_at")).alias("first_order_date"),
            F.to_date(F.max("created_at")).alias("last_order_date"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total").alias("total_revenue"),
        )
        .withColumn("ltv_bucket", tier_label("total_revenue", bounds, labels))
    )
    buckets = per_customer.groupBy("ltv_bucket").agg(F.sum("total_revenue").alias("bucket_revenue"))
    grand = buckets.agg(F.sum("bucket_revenue").alias("all_revenue"))
    shares = buckets.crossJoin(grand).select(
        "ltv_bucket", ratio("bucket_revenue", "all_revenue").alias("ltv_bucket_share_of_revenue")
    )
    return per_customer.join(F.broadcast(shares), "ltv_bucket", "left").select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("aov"),
        "ltv_bucket",
        "ltv_bucket_share_of_revenue",
    )


def ltv_bucket_summary(source, root: str | None = None) -> DataFrame:
    """Customers, customer share, revenue and revenue share per value tier."""
    ltv = customer_ltv(source, root)
    per_bucket = ltv.groupBy("ltv_bucket").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").cast("decimal(38,2)").alias("revenue")
    )
    totals = per_bucket.agg(F.sum("customers").alias("all_customers"), F.sum("revenue").alias("all_revenue"))
    return per_bucket.crossJoin(F.broadcast(totals)).select(
        "ltv_bucket",
        "customers",
        ratio("customers", "all_customers").alias("customer_share"),
        "revenue",
        ratio("revenue", "all_revenue").alias("revenue_share"),
    )


def rfm_scores(source, root: str | None = None, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) per customer with live orders.

    Each score is an exact n-tile over all customers, ties in the measure
    broken by customer_id. Ranks come from range partitioning, not from a
    single-partition window.
    """
    ltv = customer_ltv(source, root).select("customer_id", "last_order_date", "total_orders", "total_revenue")
    as_of = ltv.agg(F.max("last_order_date").alias("as_of"))
    base = ltv.crossJoin(F.broadcast(as_of)).withColumn(
        "recency_days", F.datediff("as_of", "last_order_date").cast("int")
    )
    total = base.agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_row_number(base, [F.col("recency_days").desc_nulls_last(), F.col("customer_id").asc()], "_r")
    ranked = global_row_number(ranked, [F.col("total_orders").asc(), F.col("customer_id").asc()], "_f")
    ranked = global_row_number(ranked, [F.col("total_revenue").asc_nulls_first(), F.col("customer_id").asc()], "_m")
    scored = ranked.crossJoin(F.broadcast(total)).select(
        "customer_id",
        "recency_days",
        ntile_from_rank(F.col("_r"), F.col("_n"), buckets).alias("r_score"),
        ntile_from_rank(F.col("_f"), F.col("_n"), buckets).alias("f_score"),
        ntile_from_rank(F.col("_m"), F.col("_n"), buckets).alias("m_score"),
    )
    return scored.withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def customer_profile(source, root: str | None = None) -> DataFrame:
    """One row per customer: cleaned attributes, lifetime value, session count and acquisition channel."""
    t = shop_tables(source, root)
    ltv = customer_ltv(t).select("customer_id", "total_orders", "total_revenue", "last_order_date", "ltv_bucket")
    sessions = (
        t.web_sessions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"))
    )
    out = (
        t.customers_clean.join(ltv, "customer_id", "left")
        .join(sessions, "customer_id", "left")
        .join(t.acquisition_channels, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        "first_name",
        "email",
        "country",
        "age",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue",
        "last_order_date",
        "ltv_bucket",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("acquisition_channel", F.lit("direct")).alias("acquisition_channel"),
    )


def top_tier_customer_origins(source, root: str | None = None, tier: str = "20000+") -> DataFrame:
    """Acquisition channel and first-purchase category of customers in the top value tier.

    The first category is that of the most valuable clean line (ties to the
    smallest line number) of the customer's first live order.
    """
    t = shop_tables(source, root)
    top = customer_ltv(t).where(F.col("ltv_bucket") == tier).select("customer_id", "total_revenue")
    first_order = (
        _live(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("created_at", "order_id")).alias("o"))
        .select("customer_id", F.col("o.order_id").alias("order_id"))
        .join(top.select("customer_id"), "customer_id", "inner")
    )
    lines = (
        t.clean_lines.join(t.catalog_variants.select("variant_id", "category_name"), "variant_id", "inner")
        .select("order_id", "line_no", "category_name", (F.col("qty") * F.col("unit_price")).alias("value"))
        .join(first_order.select("order_id"), "order_id", "left_semi")
    )
    best = lines.groupBy("order_id").agg(
        F.max(F.struct(F.col("value"), (-F.col("line_no")).alias("neg_line"), F.col("category_name"))).alias("b")
    ).select("order_id", F.col("b.category_name").alias("first_category"))
    people = (
        top.join(first_order, "customer_id", "left")
        .join(best, "order_id", "left")
        .join(t.acquisition_channels, "customer_id", "left")
        .select(
            F.coalesce("acquisition_channel", F.lit("direct")).alias("acquisition_channel"),
            "first_category",
            "total_revenue",
        )
    )
    groups = people.groupBy("acquisition_channel", "first_category").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").cast("decimal(38,2)").alias("revenue")
    )
    total = groups.agg(F.sum("customers").alias("_all"))
    return groups.crossJoin(F.broadcast(total)).select(
        "acquisition_channel", "first_category", "customers", "revenue", ratio("customers", "_all").alias("customer_share")
    )


def _orders_with_customers(t) -> DataFrame:
    """Orders and revenue per customer of live orders, with the cleaned attributes."""
    live = _live(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    customers = t.customers_clean.select(F.col("customer_id").alias("known_id"), "country", "age")
    return live.join(customers, live.customer_id == customers.known_id, "left")


def revenue_by_country(source, root: str | None = None) -> DataFrame:
    """Customers, live orders, revenue and revenue share per cleaned country ('unknown' without a customer)."""
    t = shop_tables(source, root)
    rows = _orders_with_customers(t).withColumn(
        "country", F.when(F.col("known_id").isNull(), F.lit("unknown")).otherwise(F.col("country"))
    )
    per = rows.groupBy("country").agg(
        F.count("customer_id").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    total = per.agg(F.sum("revenue").alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "country", "customers", "orders", F.col("revenue").cast("decimal(28,2)").alias("revenue"), ratio("revenue", "_all").alias("revenue_share")
    )


def revenue_by_age_band(source, root: str | None = None) -> DataFrame:
    """Customers, live orders, revenue and AOV per age band at the cleaning date ('unknown' without an age)."""
    t = shop_tables(source, root)
    rows = _orders_with_customers(t)
    band = F.when(F.col("known_id").isNull() | F.col("age").isNull(), F.lit("unknown")).otherwise(
        tier_label("age", AGE_BOUNDS, AGE_LABELS)
    )
    per = rows.groupBy(band.alias("age_band")).agg(
        F.count("customer_id").alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return per.select(
        "age_band", "customers", "orders", F.col("revenue").cast("decimal(28,2)").alias("revenue"), ratio("revenue", "orders").alias("aov")
    )
