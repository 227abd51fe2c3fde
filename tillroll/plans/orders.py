"""The order feed: current state, version history, validation and statuses.

`shop_orders` carries one row per order *version*; an order's newest version
by `updated_at` is its current state. Everything else that speaks of
"current orders" reads `order_current_state`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import fold_text, micros_between
from tillroll.operators.joins import join_null_safe
from tillroll.operators.latest import latest_by
from tillroll.operators.quantiles import grouped_quantiles
from tillroll.sources.tables import ShopTables, shop_tables

# Version precedence after updated_at: the greater value wins, NULL lowest.
VERSION_ORDER = ("updated_at", "payment_status", "status", "total", "created_at", "customer_id", "session_id")

# Statuses an order may legally carry once trimmed and lower-cased.
KNOWN_STATUSES = ("placed", "paid", "packed", "shipped", "delivered", "cancelled")

ORDER_COLUMNS = ("order_id", "customer_id", "session_id", "status", "payment_status", "total", "created_at", "updated_at")


def current_versions(feed: DataFrame) -> DataFrame:
    """Merge order versions into one current row per order_id.

    Max-by is commutative, associative and idempotent, so applying the feed
    in any order, in any batches, or twice gives the same table, and an older
    version can never replace a newer one.
    """
    return latest_by(feed.select(*ORDER_COLUMNS), ["order_id"], VERSION_ORDER)


def order_current_state(source, root: str | None = None) -> DataFrame:
    """One current row per order: the version with the greatest updated_at."""
    t = shop_tables(source, root)
    return current_versions(t.shop_orders)


def order_version_history(source, root: str | None = None) -> DataFrame:
    """Every distinct order version with its validity interval (type-2 history).

    Exact copies count once and versions without updated_at are left out.
    valid_to is the next version's valid_from; only the last is current.
    """
    t = shop_tables(source, root)
    versions = t.shop_orders.where(F.col("updated_at").isNotNull()).select(*ORDER_COLUMNS).distinct()
    return history_from_versions(versions)


def history_from_versions(versions: DataFrame) -> DataFrame:
    """Number distinct versions per order and close each one's interval."""
    w = W.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER])
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "status",
        "payment_status",
        "total",
        "customer_id",
        "session_id",
        "created_at",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def versions_of(history: DataFrame) -> DataFrame:
    """The order versions that a version history was made of."""
    return history.withColumnRenamed("valid_from", "updated_at").select(*ORDER_COLUMNS)


def quarantine_rule() -> F.Column:
    """Name of the first validation rule a feed row breaks, or NULL."""
    folded = fold_text("status")
    return (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("created_at").isNull(), "missing_created_at")
        .when(F.col("updated_at").isNull(), "missing_updated_at")
        .when(F.col("updated_at") < F.col("created_at"), "updated_before_created")
        .when(F.col("status").isNull() | ~folded.isin(*KNOWN_STATUSES), "unknown_status")
        .when(F.col("total") < 0, "negative_total")
    )


def order_feed_quarantine(source, root: str | None = None) -> DataFrame:
    """Feed rows failing validation, each with the first rule it breaks.

    Every raw row is checked, so a repeated bad row is listed as often as it
    occurs. A NULL total is allowed.
    """
    t = shop_tables(source, root)
    return t.shop_orders.select(*ORDER_COLUMNS, quarantine_rule().alias("rule")).where(F.col("rule").isNotNull())


def order_status_folding(source, root: str | None = None) -> DataFrame:
    """Each raw status spelling, its folded status and current orders per spelling."""
    t = shop_tables(source, root)
    return (
        t.current_orders.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("raw_status", fold_text("raw_status").alias("status"), "orders")
    )


def order_status_transitions(source, root: str | None = None) -> DataFrame:
    """Moves between folded statuses across consecutive versions of each order."""
    t = shop_tables(source, root)
    hist = order_version_history(t)
    w = W.partitionBy("order_id").orderBy("version_no")
    moves = hist.select(
        "order_id",
        fold_text("status").alias("from_status"),
        F.lead(fold_text("status")).over(w).alias("to_status"),
        micros_between("valid_to", "valid_from").alias("micros"),
        "is_current",
    ).where(~F.col("is_current"))
    by = ["from_status", "to_status"]
    counts = moves.groupBy(*by).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))
    medians = grouped_quantiles(moves, by, "micros", [0.5])
    return join_null_safe(counts, medians, by).select(
        *by, "transitions", "orders", (F.col("quantiles")[0] / F.lit(3.6e9)).alias("median_hours")
    )
