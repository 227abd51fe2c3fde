"""Product and category reports: net revenue after refunds, category health, returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import fold_text, ratio
from tillroll.operators.allocation import allocate_pro_rata
from tillroll.operators.ranking import top_n_share, top_value
from tillroll.sources.tables import shop_tables


def _line_value() -> F.Column:
    return (F.col("qty") * F.col("unit_price")).alias("value")


def paid_sales(t) -> DataFrame:
    """Clean lines of current orders paid exactly 'paid', with their variant's category.

    Lines whose variant is not in the catalogue drop out; a NULL category
    name is kept as its own group.
    """
    paid = t.current_orders.where(F.col("payment_status") == "paid").select("order_id", "created_at")
    variants = t.catalog_variants.select("variant_id", "category_name")
    return (
        t.clean_lines.select("order_id", "variant_id", "qty", "unit_price", "line_total")
        .join(paid, "order_id", "inner")
        .join(variants, "variant_id", "inner")
    )


def product_net_revenue(source, root: str | None = None) -> DataFrame:
    """Gross revenue, orders, units, returns and allocated refunds per product.

    A line counts when its variant is catalogued with a category id. Each
    order's refunds are spread over all its clean lines by line value,
    whether or not the line counts, and credited to the line's product.
    """
    t = shop_tables(source, root)
    variants = t.catalog_variants
    names = variants.groupBy("product_id").agg(
        F.min(F.struct("variant_id", "product_name", "category_name")).alias("v")
    ).select("product_id", "v.product_name", "v.category_name")
    lines = t.clean_lines.select("order_id", "variant_id", "qty", "unit_price", _line_value())

    counted = lines.join(
        variants.where(F.col("category_id").isNotNull()).select("variant_id", "product_id"), "variant_id", "inner"
    )
    revenue = counted.groupBy("product_id").agg(
        F.sum("value").cast("decimal(38,2)").alias("gross_revenue"),
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("qty").cast("bigint").alias("units_sold"),
    )
    returns = (
        t.return_lines.select("variant_id")
        .join(variants.select("variant_id", "product_id"), "variant_id", "inner")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("returns_count"))
    )
    refunds = (
        allocate_pro_rata(lines, t.refunds.select("order_id", "amount"), "order_id", "value", "amount")
        .join(variants.select("variant_id", "product_id"), "variant_id", "inner")
        .groupBy("product_id")
        .agg(F.sum("allocated").alias("refunds_sum"))
    )
    out = revenue.join(names, "product_id", "left").join(returns, "product_id", "left").join(refunds, "product_id", "left")
    refunds_amount = F.coalesce("refunds_sum", F.lit(0.0))
    returns_count = F.coalesce("returns_count", F.lit(0)).cast("bigint")
    return out.select(
        "product_id",
        "product_name",
        "category_name",
        "gross_revenue",
        "orders_count",
        "units_sold",
        returns_count.alias("returns_count"),
        ratio(returns_count, "orders_count").alias("return_rate"),
        refunds_amount.alias("refunds_amount"),
        (F.col("gross_revenue").cast("double") - refunds_amount).alias("net_revenue"),
    ).orderBy(F.col("net_revenue").desc_nulls_first(), "product_id")


def category_health(source, root: str | None = None) -> DataFrame:
    """Paid orders, units, revenue and return rate (in percent) per category name.

    Namesake categories merge; the NULL name is its own group and is never
    matched by returns. Returns are not filtered by payment.
    """
    t = shop_tables(source, root)
    sales = paid_sales(t).groupBy(F.col("category_name").alias("category")).agg(
        F.count_distinct("order_id").alias("orders_with_category"),
        F.sum("qty").cast("bigint").alias("units_sold"),
        F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
    )
    returns = (
        t.return_lines.select("variant_id")
        .join(t.catalog_variants.select("variant_id", "category_name"), "variant_id", "inner")
        .where(F.col("category_name").isNotNull())
        .groupBy(F.col("category_name").alias("category"))
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    out = sales.join(returns, "category", "left")
    n_returns = F.coalesce("returns", F.lit(0)).cast("bigint")
    return out.select(
        "category",
        "orders_with_category",
        "units_sold",
        "revenue",
        n_returns.alias("returns"),
        (F.lit(100.0) * ratio(n_returns, "orders_with_category")).alias("return_rate_pct"),
    ).orderBy(F.col("revenue").desc_nulls_first(), "category")


def daily_category_sales(source, root: str | None = None) -> DataFrame:
    """Paid units, revenue and orders per day and category, against the same day a week earlier.

    The week-ago value is found by an equi-join on (category, date - 7), which
    partitions by both keys instead of running one window per category.
    """
    t = shop_tables(source, root)
    daily = (
        paid_sales(t)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("order_date"), F.col("category_name").alias("category"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("qty").cast("bigint").alias("units_sold"),
            F.sum(F.col("qty") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
        )
    )
    week_ago = daily.select(
        F.date_add("order_date", 7).alias("wk_date"), F.col("category").alias("wk_category"), F.col("revenue").alias("wk_revenue")
    )
    joined = daily.join(
        week_ago,
        (daily.order_date == week_ago.wk_date) & daily.category.eqNullSafe(week_ago.wk_category),
        "left",
    )
    return joined.select(
        "order_date",
        "category",
        "orders",
        "units_sold",
        "revenue",
        (ratio("revenue", "wk_revenue") - F.lit(1.0)).alias("revenue_vs_week_ago_pct"),
    )


def product_refund_drivers(source, root: str | None = None) -> DataFrame:
    """Refund per unit sold and the commonest return reason of each product."""
    t = shop_tables(source, root)
    products = product_net_revenue(t).select("product_id", "units_sold", "refunds_amount")
    reasons = (
        t.return_lines.where(F.col("reason").isNotNull())
        .select("variant_id", fold_text("reason").alias("reason"))
        .join(t.catalog_variants.select("variant_id", "product_id"), "variant_id", "inner")
        .groupBy("product_id", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = top_value(reasons, ["product_id"], ["reason"], "n")
    out = products.join(top, "product_id", "left")
    return out.select(
        "product_id",
        "units_sold",
        "refunds_amount",
        F.try_divide(F.col("refunds_amount"), F.col("units_sold").cast("double")).alias("refund_per_unit"),
        F.col("reason").alias("top_return_reason"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("top_reason_returns"),
    )


def return_sku_concentration(source, root: str | None = None) -> DataFrame:
    """Per category name: returns, returned variants, the top variant's share and the top five's share."""
    t = shop_tables(source, root)
    per_variant = (
        t.return_lines.select("variant_id")
        .join(t.catalog_variants.select("variant_id", "category_name"), "variant_id", "inner")
        .where(F.col("category_name").isNotNull())
        .groupBy("category_name", "variant_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_variant.groupBy("category_name").agg(
        F.sum("n").cast("bigint").alias("returns"), F.count(F.lit(1)).alias("returned_variants")
    )
    top = top_value(per_variant, ["category_name"], ["variant_id"], "n")
    top5 = top_n_share(per_variant, ["category_name"], "variant_id", 5, "n")
    out = totals.join(top, "category_name").join(top5, "category_name")
    return out.select(
        "category_name",
        "returns",
        "returned_variants",
        F.col("variant_id").alias("top_variant_id"),
        ratio("n", "returns").alias("top_variant_share"),
        ratio("top5_n", "returns").alias("top5_share"),
    )


def products_bought_together(source, root: str | None = None) -> DataFrame:
    """Pairs of products with a common order, and how much more often they meet than by chance (lift)."""
    t = shop_tables(source, root)
    variants = t.catalog_variants.select("variant_id", "product_id")
    bought = t.clean_lines.join(variants, "variant_id").select("order_id", "product_id").distinct()
    per_product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = bought.agg(F.count_distinct("order_id").alias("n"))
    pairs = (
        bought.withColumnRenamed("product_id", "product_a")
        .join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    rated = (
        pairs.join(per_product.toDF("product_a", "orders_a"), "product_a")
        .join(per_product.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(all_orders))
    )
    return rated.select(
        "product_a",
        "product_b",
        "orders_together",
        ratio("orders_together", "orders_a").alias("share_of_a"),
        ratio("orders_together", "orders_b").alias("share_of_b"),
        (F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
