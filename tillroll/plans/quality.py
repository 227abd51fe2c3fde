"""Audits of the raw tables: value profiles, inventory, orphans, rules and reconciliations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.sources.schemas import RAW_TABLES
from tillroll.sources.tables import shop_tables

# Enum-like raw columns whose spellings are profiled, as (table, column).
PROFILED_COLUMNS = (
    ("shop_orders", "status"),
    ("shop_orders", "payment_status"),
    ("shop_customers", "country"),
    ("marketing_touches", "channel"),
    ("payment_attempts", "method_name"),
    ("payment_attempts", "status"),
    ("session_events", "event_type"),
    ("return_lines", "reason"),
)

# Soft foreign keys, as (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("web_sessions", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "session_id", "web_sessions", "session_id"),
    ("session_events", "session_id", "web_sessions", "session_id"),
    ("marketing_touches", "session_id", "web_sessions", "session_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("refunds", "order_id", "shop_orders", "order_id"),
    ("return_lines", "order_id", "shop_orders", "order_id"),
    ("payment_attempts", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("order_lines", "variant_id", "catalog_variants", "variant_id"),
    ("return_lines", "variant_id", "catalog_variants", "variant_id"),
    ("session_events", "variant_id", "catalog_variants", "variant_id"),
    ("marketing_touches", "campaign_id", "marketing_campaigns", "campaign_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def value_profile(source, root: str | None = None) -> DataFrame:
    """Frequency and share of every raw value of the enum-like columns, NULL included."""
    t = shop_tables(source, root)
    frames = []
    for table in sorted({tbl for tbl, _ in PROFILED_COLUMNS}):
        cols = [c for tbl, c in PROFILED_COLUMNS if tbl == table]
        df = t.raw(table)
        # One pass per table: unpivot its profiled columns, then count.
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
        ).select("kv.column_name", "kv.value")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        total = df.agg(F.count(F.lit(1)).alias("_table_rows"))
        frames.append(
            counts.crossJoin(F.broadcast(total)).select(
                F.lit(table).alias("table_name"), "column_name", "value", "rows", ratio("rows", "_table_rows").alias("share")
            )
        )
    return _union(frames)


def table_inventory(source, root: str | None = None) -> DataFrame:
    """Row count per raw table, repeats included, flagging empty tables."""
    t = shop_tables(source, root)
    frames = [t.raw(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in RAW_TABLES]
    return _union(frames).withColumn("is_empty", F.col("rows") == 0)


def orphan_check(source, root: str | None = None) -> DataFrame:
    """Per soft foreign key: child rows, NULL references, orphan rows and distinct orphan values.

    Child references are first counted per distinct value, then anti-joined
    to the parent's distinct keys, so each relationship costs one
    aggregation per side and one join of distinct keys.
    """
    t = shop_tables(source, root)
    frames = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        refs = t.raw(child).groupBy(F.col(ccol).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        parents = t.raw(parent).select(F.col(pcol).alias("ref")).where(F.col("ref").isNotNull()).distinct()
        orphans = refs.where(F.col("ref").isNotNull()).join(parents, "ref", "left_anti")
        stats = refs.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        )
        orphan_stats = orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys")
        )
        frames.append(
            stats.crossJoin(orphan_stats).select(
                F.lit(f"{child}.{ccol}").alias("relationship"), "child_rows", "null_keys", "orphan_rows", "orphan_keys"
            )
        )
    return _union(frames)


def reconcile_order_totals(source, root: str | None = None, tolerance: float = 0.005) -> DataFrame:
    """Each order's header total against the sum of its clean line totals, with an outcome."""
    t = shop_tables(source, root)
    lines = t.clean_lines.groupBy("order_id").agg(
        F.sum("line_total").alias("lines_total"), F.count(F.lit(1)).alias("line_count")
    )
    heads = t.current_orders.select("order_id", F.col("total").alias("order_total"), F.lit(True).alias("_has_order"))
    j = heads.join(lines, "order_id", "full")
    diff = F.col("order_total") - F.col("lines_total")
    outcome = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("order_total").isNull() | F.col("lines_total").isNull(), "null_total")
        .when(F.abs(diff) <= F.lit(tolerance) * F.abs(F.col("lines_total")), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "order_id",
        "order_total",
        F.col("lines_total").cast("decimal(28,2)").alias("lines_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        diff.cast("decimal(29,2)").alias("difference"),
        outcome.alias("outcome"),
    )


def _rule(name: str, df: DataFrame, operands: list[str], holds: F.Column) -> DataFrame:
    checked = F.lit(True)
    for c in operands:
        checked = checked & F.col(c).isNotNull()
    return df.agg(
        F.count_if(checked).alias("rows_checked"), F.count_if(checked & ~holds).alias("violations")
    ).select(F.lit(name).alias("rule"), "rows_checked", "violations")


def data_rule_violations(source, root: str | None = None) -> DataFrame:
    """Violations of range and ordering rules across the raw tables, repeats included."""
    t = shop_tables(source, root)
    current = t.current_orders.select("order_id", F.col("total").alias("order_total"), F.col("created_at").alias("order_created_at"))
    refunds = t.refunds.join(current, "order_id", "inner")
    returns = t.return_lines.join(current, "order_id", "inner")
    attempts = t.payment_attempts.join(current, "order_id", "inner")
    frames = [
        _rule("line_qty_positive", t.order_lines, ["qty"], F.col("qty") > 0),
        _rule("line_price_non_negative", t.order_lines, ["unit_price"], F.col("unit_price") >= 0),
        _rule("order_total_non_negative", t.shop_orders, ["total"], F.col("total") >= 0),
        _rule("order_updated_after_created", t.shop_orders, ["updated_at", "created_at"], F.col("updated_at") >= F.col("created_at")),
        _rule("delivery_after_shipping", t.shipments, ["delivered_at", "shipped_at"], F.col("delivered_at") >= F.col("shipped_at")),
        _rule("refund_positive", t.refunds, ["amount"], F.col("amount") > 0),
        _rule("refund_within_order_total", refunds, ["amount", "order_total"], F.col("amount") <= F.col("order_total")),
        _rule("return_after_order", returns, ["requested_at", "order_created_at"], F.col("requested_at") >= F.col("order_created_at")),
        _rule("attempt_after_order", attempts, ["attempted_at", "order_created_at"], F.col("attempted_at") >= F.col("order_created_at")),
    ]
    return _union(frames).withColumn("violation_rate", ratio("violations", "rows_checked"))


def report_reconciliation(source, root: str | None = None, tolerance: float = 0.005) -> DataFrame:
    """Report totals against source totals, each passing within a relative tolerance."""
    from tillroll.functions.columns import is_live
    from tillroll.plans.attribution import attribution_comparison
    from tillroll.plans.ltv import customer_ltv
    from tillroll.plans.products import category_health, product_net_revenue

    t = shop_tables(source, root)
    live = t.current_orders.where(is_live("status"))
    paid = t.current_orders.where(F.col("payment_status") == "paid").select("order_id")

    def pair(name: str, report: DataFrame, source_df: DataFrame) -> DataFrame:
        return report.crossJoin(source_df).select(F.lit(name).alias("check_name"), "report_total", "source_total")

    def total(df: DataFrame, col) -> DataFrame:
        return df.agg(F.sum(col).cast("double").alias("report_total"))

    def src(df: DataFrame, col) -> DataFrame:
        return df.agg(F.sum(col).cast("double").alias("source_total"))

    comparison = attribution_comparison(t)
    frames = [
        pair("product_gross_vs_lines", total(product_net_revenue(t), "gross_revenue"), src(t.clean_lines, F.col("qty") * F.col("unit_price"))),
        pair("ltv_vs_live_orders", total(customer_ltv(t), "total_revenue"), src(live.where(F.col("customer_id").isNotNull()), "total")),
        pair("first_touch_vs_live", total(comparison.where(F.col("attribution_model") == "first_touch"), "revenue"), src(live, "total")),
        pair("last_touch_vs_live", total(comparison.where(F.col("attribution_model") == "last_touch"), "revenue"), src(live, "total")),
        pair("category_vs_paid_line_totals", total(category_health(t), "revenue"), src(t.clean_lines.join(paid, "order_id", "left_semi"), "line_total")),
    ]
    rel = F.try_divide(F.col("report_total") - F.col("source_total"), F.abs(F.col("source_total")))
    out = _union(frames).withColumn("relative_diff", F.when(F.col("source_total") != 0, rel))
    return out.withColumn("passed", F.coalesce(F.abs(F.col("relative_diff")) <= F.lit(tolerance), F.lit(False)))
