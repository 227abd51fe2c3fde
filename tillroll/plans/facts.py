"""The wide sales table: one row per order line with what reports by product, customer, channel or day need."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import fold_text
from tillroll.operators.allocation import allocate_pro_rata
from tillroll.plans.cancellations import UNKNOWN_COUNTRY
from tillroll.plans.marketing import DIRECT
from tillroll.session import job_dir
from tillroll.sources.parts import PartTable
from tillroll.sources.schemas import MONEY
from tillroll.sources.tables import ShopTables, shop_tables

_COLUMNS = {
    "order_id": T.LongType(),
    "line_no": T.IntegerType(),
    "order_date": T.DateType(),
    "customer_id": T.LongType(),
    "country": T.StringType(),
    "channel": T.StringType(),
    "order_status": T.StringType(),
    "payment_status": T.StringType(),
    "variant_id": T.LongType(),
    "product_id": T.LongType(),
    "category_name": T.StringType(),
    "qty": T.IntegerType(),
    "unit_price": MONEY,
    "value": T.DecimalType(29, 2),
    "line_total": MONEY,
    "refund_amount": T.DoubleType(),
}
FACTS = T.StructType([T.StructField(name, kind) for name, kind in _COLUMNS.items()])


def sales_lines(source, root: str | None = None) -> DataFrame:
    """Clean order lines with their order, customer, channel and product, and their share of the order's refunds.

    Every line stays, also one whose order or variant is unknown. Refunds are split over the lines of an order by value.
    """
    t = shop_tables(source, root)
    lines = t.clean_lines.select(
        "order_id", "line_no", "variant_id", "qty", "unit_price", "line_total", (F.col("qty") * F.col("unit_price")).alias("value")
    )
    # Refunds are few, so only the lines of refunded orders are put in proportion, and joined back by all their columns.
    shares = allocate_pro_rata(lines, t.refunds.select("order_id", "amount"), "order_id", "value", "amount")
    refunded = t.refunds.select("order_id").distinct()
    others = lines.join(refunded, "order_id", "left_anti").withColumn("allocated", F.lit(0.0))
    orders = t.current_orders.select(
        "order_id", "customer_id", "session_id", "payment_status", F.to_date("created_at").alias("order_date"), fold_text("status").alias("order_status")
    )
    return (
        shares.unionByName(others)
        .join(orders, "order_id", "left")
        .join(t.catalog_variants.select("variant_id", "product_id", "category_name"), "variant_id", "left")
        .join(t.customers_clean.select("customer_id", "country"), "customer_id", "left")
        .join(t.session_channels.select("session_id", "channel"), "session_id", "left")
        .withColumns(
            {
                "country": F.coalesce("country", F.lit(UNKNOWN_COUNTRY)),
                "channel": F.coalesce("channel", F.lit(DIRECT)),
                "refund_amount": F.coalesce("allocated", F.lit(0.0)),
            }
        )
        .select(*[F.col(f.name).cast(f.dataType) for f in FACTS.fields])
    )


def facts_table(spark: SparkSession, path: str) -> PartTable:
    return PartTable(spark, path, FACTS)


def sales_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales lines in parts by order date, and read the table back. A rerun writes only dates that changed."""
    table = facts_table(spark, os.path.join(job_dir(spark, "facts", root), "sales_lines"))
    table.replace_changed(sales_lines(ShopTables(spark, root)), F.col("order_date"))
    return table.read()
