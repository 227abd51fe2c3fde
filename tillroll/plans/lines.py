"""Clean order lines: exact repeats removed, reused line numbers flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.sources.tables import shop_tables

LINE_COLUMNS = ("order_id", "line_no", "variant_id", "qty", "unit_price", "line_total")


def order_lines_clean(source, root: str | None = None) -> DataFrame:
    """One row per distinct order line, with the copies it stands for.

    `groupBy` on all six columns treats NULLs as equal and combines copies on
    the map side. key_conflict marks a (order_id, line_no) used by more than
    one distinct row.
    """
    t = shop_tables(source, root)
    distinct_rows = t.order_lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = W.partitionBy("order_id", "line_no")
    return distinct_rows.withColumn("key_conflict", F.count(F.lit(1)).over(per_key) > 1)
