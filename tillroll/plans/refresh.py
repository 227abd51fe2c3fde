"""Table jobs: load the raw tables, write cleaned tables and rebuild every report.

These run eagerly (they write), then return a small DataFrame describing
what they wrote. Output folders are arguments; each table is replaced by
publishing a new version, so a failed run leaves the previous one readable.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans import orders
from tillroll.session import checkpointed, job_dir
from tillroll.sources.parts import PartTable
from tillroll.sources.published import publish, read_current, read_published
from tillroll.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from tillroll.sources.tables import ShopTables, check_parts, read_table


def load_raw_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load every raw table with its declared schema into typed tables.

    A file whose columns or types differ fails the whole job before anything
    is written. Rows whose first column is NULL go to a quarantine table.
    Returns rows read, rejected and written per table.
    """
    frames = {name: read_table(spark, root, name, strict=True) for name in RAW_TABLES}
    for name, df in frames.items():
        check_parts(df, name)
    counts = []
    for name, df in frames.items():
        key = RAW_SCHEMAS[name].fieldNames()[0]
        publish(df.where(F.col(key).isNotNull()), os.path.join(out, name))
        publish(df.where(F.col(key).isNull()), os.path.join(out, "_quarantine", name))
        counts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col(key).isNull()).alias("rows_rejected")).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_rejected",
                (F.col("rows_read") - F.col("rows_rejected")).alias("rows_written"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def raw_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables into the job's folder, in place of those of an earlier run."""
    return load_raw_tables(spark, root, job_dir(spark, "raw", root))


def _stored(spark: SparkSession, root: str, name: str, build: Callable[[ShopTables], DataFrame]) -> DataFrame:
    """Publish a cleaned table in place of its last version, and read it back."""
    path = os.path.join(job_dir(spark, "clean", root), name)
    publish(build(ShopTables(spark, root)), path)
    return read_current(spark, path)


def store_customers(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned customers, written as the table `customers_clean`."""
    return _stored(spark, root, "customers_clean", lambda t: t.customers_clean)


def store_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean order lines, written as the table `order_lines_clean`."""
    return _stored(spark, root, "order_lines_clean", lambda t: t.clean_lines)


HISTORY = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("version_no", T.IntegerType()),
        *(RAW_SCHEMAS["shop_orders"][c] for c in ("status", "payment_status", "total", "customer_id", "session_id", "created_at")),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def current_orders_store(spark: SparkSession, path: str) -> PartTable:
    return PartTable(spark, path, RAW_SCHEMAS["shop_orders"])


def merge_current_orders(feed: DataFrame, path: str) -> DataFrame:
    """Merge a feed of order versions into the stored current orders, and return these.

    Only the buckets of orders in the feed are rewritten. A stored version gives way to newer ones alone, and orders that
    the feed doesn't mention stay; so feeds can come in any order, in any split and repeatedly.
    """
    table = current_orders_store(feed.sparkSession, path)
    table.merge(orders.current_versions(feed), "order_id", orders.current_versions)
    return table.read()


def merge_order_history(feed: DataFrame, path: str) -> DataFrame:
    """Add the new versions of a feed to the stored history, closing the interval of those that they follow."""
    table = PartTable(feed.sparkSession, path, HISTORY)
    new = feed.where(F.col("updated_at").isNotNull()).select(*orders.ORDER_COLUMNS).distinct()
    table.merge(orders.history_from_versions(new), "order_id", lambda rows: orders.history_from_versions(orders.versions_of(rows).distinct()))
    return table.read()


def store_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every order that any run has seen, kept in the table `order_current_state`."""
    return merge_current_orders(read_table(spark, root, "shop_orders"), os.path.join(job_dir(spark, "orders", root), "order_current_state"))


def store_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every order version that any run has seen with its interval, kept in the table `order_version_history`."""
    return merge_order_history(read_table(spark, root, "shop_orders"), os.path.join(job_dir(spark, "orders", root), "order_version_history"))


def store_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Order-feed rows that break a rule, written as the table `order_feed_quarantine`, and their number per rule beside it."""
    found = _stored(spark, root, "order_feed_quarantine", orders.order_feed_quarantine)
    counts = found.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
    publish(counts, os.path.join(job_dir(spark, "clean", root), "order_feed_quarantine_counts"))
    return found


def customers_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the cleaned customers twice, as a night with a rerun does, and read the table back."""
    store_customers(spark, root)
    return store_customers(spark, root)


def nightly_report_builders():
    """The reports rebuilt each night, by name, with default parameters."""
    from tillroll.plans import attribution, cohorts, ltv, payments, products, repeat, sales, shipping, traffic

    return {
        "daily_business_summary": sales.daily_business_summary,
        "monthly_cohort_retention": cohorts.monthly_cohort_retention,
        "funnel_by_channel": traffic.funnel_by_channel,
        "product_net_revenue": products.product_net_revenue,
        "category_health": products.category_health,
        "payment_failures": payments.payment_failures,
        "delivery_sla": shipping.delivery_sla,
        "customer_ltv": ltv.customer_ltv,
        "repeat_purchase_intervals": repeat.repeat_purchase_intervals,
        "repeat_purchase_summary": repeat.repeat_purchase_summary,
        "attribution_comparison": attribution.attribution_comparison,
        "period_totals": sales.period_totals,
        "rate_spikes": sales.rate_spikes,
        "ltv_bucket_summary": ltv.ltv_bucket_summary,
        "same_day_repeat_share": repeat.same_day_repeat_share,
        "attribution_shift": attribution.attribution_shift,
    }


def orders_by_date(spark: SparkSession, out: str) -> PartTable:
    """The current orders that the nightly job keeps beside its reports, in parts by date of creation."""
    return PartTable(spark, os.path.join(out, "_orders_by_date"), RAW_SCHEMAS["shop_orders"])


def refresh_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rebuild every report as its own published table and list rows per report.

    One table bundle is shared, so the shared inputs are each computed once
    and stored before the reports read them. Current orders are kept by date,
    from one night to the next: only changed dates are written, and the daily
    reports read no older ones than they show.
    """
    t = ShopTables(spark, root)
    by_date = orders_by_date(spark, out)
    by_date.replace_changed(t.current_orders, F.to_date("created_at"))
    t.orders_by_date, t.current_orders = by_date, by_date.read()
    t.clean_lines = checkpointed(t.clean_lines)
    counts = []
    for name, build in nightly_report_builders().items():
        path = os.path.join(out, name)
        version = publish(build(t), path)
        counts.append(read_published(spark, path, version).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def nightly_reports_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all reports into the job's folder, each in place of its last version."""
    return refresh_reports(spark, root, job_dir(spark, "reports", root))


def headline_findings(spark: SparkSession, root: str) -> DataFrame:
    """Six findings on retention, revenue concentration, payments and deliveries, from the published reports.

    The four reports are published first; the findings then read each by its name, as any later job would.
    """
    out, t = job_dir(spark, "reports", root), ShopTables(spark, root)
    builders = nightly_report_builders()
    for name in ("monthly_cohort_retention", "ltv_bucket_summary", "payment_failures", "delivery_sla"):
        publish(builders[name](t), os.path.join(out, name))

    def finding(name: str, report: str, subject: Column, value: str, order: list[Column]) -> DataFrame:
        rows = read_current(spark, os.path.join(out, report)).where(F.col(value).isNotNull() & subject.isNotNull())
        best = rows.orderBy(*order).limit(1).select(subject.alias("subject"), F.col(value).alias("value"))
        return spark.createDataFrame([(name,)], "finding string").join(best, how="left")

    month, rate = F.date_format("cohort_month", "yyyy-MM"), "m1_retention_rate"
    tier = F.when(F.col("ltv_bucket") == "20000+", F.col("ltv_bucket"))
    return reduce(
        DataFrame.unionByName,
        [
            finding("best_m1_retention", "monthly_cohort_retention", month, rate, [F.desc(rate), F.asc("cohort_month")]),
            finding("latest_m1_retention", "monthly_cohort_retention", month, rate, [F.desc("cohort_month")]),
            *(
                finding(f"top_tier_{share}", "ltv_bucket_summary", tier, share, [tier.asc()])
                for share in ("customer_share", "revenue_share")
            ),
            finding("worst_payment_method", "payment_failures", F.col("payment_method"), "failure_rate", [F.desc("failure_rate"), F.asc("payment_method")]),
            finding("worst_carrier", "delivery_sla", F.col("carrier"), "late_rate", [F.desc("late_rate"), F.asc("carrier")]),
        ],
    )
