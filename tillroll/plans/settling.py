"""Revenue as it was known at earlier moments, from the versions of the order feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.orders import order_version_history
from tillroll.sources.tables import shop_tables

AFTER_DAYS = (1, 7, 30)


def known_at(moment: Column) -> Column:
    """Whether a row of a version history was its order's newest one before a moment.

    Each version is known from its own time to that of the next, so one look at its interval tells in which of any number
    of past states it counts; no state is rebuilt.
    """
    return (F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment))


def revenue_settling(source, root: str | None = None, after_days: Sequence[int] = AFTER_DAYS) -> DataFrame:
    """Orders and revenue of each day now, and as they stood at midnight some days after it.

    An order counts on the creation date of the version known then. Days whose moment lies after the newest version of the
    feed have NULL: that state isn't complete yet.
    """
    t = shop_tables(source, root)
    date = F.to_date("created_at").alias("order_date")

    def moment(n: int) -> Column:
        return F.date_add("order_date", n).cast("timestamp_ntz")

    def totals(counts: Column, suffix: str) -> list[Column]:
        revenue = F.coalesce(F.sum(F.when(counts, F.col("total"))), F.lit(0)).cast("decimal(28,2)")
        return [F.count_if(counts).alias(f"orders{suffix}"), revenue.alias(f"revenue{suffix}")]

    now = t.current_orders.where(F.col("created_at").isNotNull()).select(date, "total")
    now = now.groupBy("order_date").agg(*totals(F.lit(True), ""))
    versions = order_version_history(t).select(date, "total", "valid_from", "valid_to")
    earlier = versions.groupBy("order_date").agg(*(c for n in after_days for c in totals(known_at(moment(n)), f"_after_{n}")))
    latest = t.shop_orders.agg(F.max("updated_at").alias("latest"))
    out = now.join(earlier, "order_date", "left").crossJoin(F.broadcast(latest))
    return out.select(
        "order_date",
        "orders",
        "revenue",
        *(
            F.when(moment(n) <= F.col("latest"), F.coalesce(f"{what}_after_{n}", F.lit(0).cast(kind))).alias(f"{what}_after_{n}")
            for n in after_days
            for what, kind in (("orders", "bigint"), ("revenue", "decimal(28,2)"))
        ),
    )
