"""When customers come back after their first order, and which first purchases bring them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import is_live, ratio
from tillroll.plans.cohorts import cohort_retention
from tillroll.sources.tables import shop_tables


def _live_orders(t) -> DataFrame:
    return t.current_orders.where(is_live("status") & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())


def repeat_purchase_survival(source, root: str | None = None) -> DataFrame:
    """Share of each first-order cohort that hasn't come back, by days since the first order (a Kaplan-Meier curve).

    Customers who haven't returned count as long as they have been watched and then leave the sum; so a young cohort isn't
    taken for a disloyal one. More orders on the first day are no return.
    """
    t = shop_tables(source, root)
    days = _live_orders(t).select("customer_id", F.to_date("created_at").alias("day")).distinct()
    firsts = days.groupBy("customer_id").agg(F.min("day").alias("first"))
    returns = days.join(firsts, "customer_id").where("day > first").groupBy("customer_id").agg(F.min("day").alias("second"))
    latest = firsts.join(returns, "customer_id", "left").crossJoin(F.broadcast(days.agg(F.max("day").alias("latest"))))
    per_day = latest.groupBy(
        F.trunc("first", "month").alias("cohort_month"), F.datediff(F.coalesce("second", "latest"), "first").alias("days")
    ).agg(F.count("second").alias("returned"), F.count_if(F.col("second").isNull()).alias("censored"))
    # One row for each day of a cohort.
    later = W.partitionBy("cohort_month").orderBy(F.desc("days"))
    upto = W.partitionBy("cohort_month").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum(F.col("returned") + F.col("censored")).over(later))
    share = F.product(1 - ratio("returned", "at_risk")).over(upto)
    return at_risk.select("cohort_month", "days", "at_risk", "returned", "censored", share.alias("share_not_returned"))


def retention_by_first_category(source, root: str | None = None) -> DataFrame:
    """Monthly retention of customers by the category of the most valuable line of their first order."""
    t = shop_tables(source, root)
    orders = _live_orders(t).select("customer_id", "order_id", "created_at")
    first = orders.groupBy("customer_id").agg(F.min(F.struct("created_at", "order_id")).alias("o")).select("customer_id", "o.*")
    lines = t.clean_lines.join(t.catalog_variants.select("variant_id", "category_name"), "variant_id")
    value = F.struct((F.col("qty") * F.col("unit_price")).alias("value"), (-F.col("line_no")).alias("line"), "category_name")
    categories = lines.join(first.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(F.max(value).alias("top"))
    members = first.join(categories, "order_id", "left").select(
        "customer_id", F.trunc("created_at", "month").alias("cohort_month"), F.col("top.category_name").alias("first_category")
    )
    activity = orders.select("customer_id", F.trunc("created_at", "month").alias("activity_month")).distinct()
    latest = activity.agg(F.max("activity_month").alias("latest_month"))
    return cohort_retention(members, activity, latest, ["first_category"])
