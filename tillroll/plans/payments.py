"""Payment reports: failure rates, top errors, failures by hour, retry recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import days_between, ratio
from tillroll.operators.joins import join_null_safe
from tillroll.operators.ranking import top_value
from tillroll.sources.tables import shop_tables


def _failed() -> F.Column:
    return F.lower("status") == "failed"


def payment_failures(source, root: str | None = None) -> DataFrame:
    """Attempts, failures, failure rate and the commonest (code, message) pair per method.

    The attempts are aggregated once by method, failure flag, code and
    message; both the method totals and the top error come from that small
    aggregate. Error ties go to the smallest code, then message, NULL lowest.
    """
    t = shop_tables(source, root)
    base = t.payment_attempts.groupBy(
        F.col("method_name").alias("payment_method"),
        F.coalesce(_failed(), F.lit(False)).alias("failed"),
        "error_code",
        "error_message",
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = base.groupBy("payment_method").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("n"))), F.lit(0)).cast("bigint").alias("failures"),
    )
    top = top_value(base.where("failed"), ["payment_method"], ["error_code", "error_message"], "n")
    out = join_null_safe(totals, top, ["payment_method"])
    return out.select(
        "payment_method",
        "attempts",
        "failures",
        ratio("failures", "attempts").alias("failure_rate"),
        F.col("error_code").alias("top_error_code"),
        F.col("error_message").alias("top_error_message"),
        ratio("n", "failures").alias("top_error_share_of_failures"),
    ).orderBy(F.col("failure_rate").desc_nulls_first(), F.col("payment_method").asc_nulls_first())


def payment_errors_by_hour(source, root: str | None = None) -> DataFrame:
    """Failures per method, hour of day and error code, with the method's share and hourly attempts."""
    t = shop_tables(source, root)
    base = (
        t.payment_attempts.where(F.col("attempted_at").isNotNull())
        .groupBy(
            F.col("method_name").alias("payment_method"),
            F.hour("attempted_at").alias("hour_of_day"),
            F.coalesce(_failed(), F.lit(False)).alias("failed"),
            "error_code",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    failures = base.where("failed").groupBy("payment_method", "hour_of_day", "error_code").agg(
        F.sum("n").cast("bigint").alias("failures")
    )
    per_method = failures.groupBy("payment_method").agg(F.sum("failures").alias("method_failures"))
    per_hour = base.groupBy("payment_method", "hour_of_day").agg(F.sum("n").cast("bigint").alias("attempts_in_hour"))
    out = join_null_safe(join_null_safe(failures, per_method, ["payment_method"]), per_hour, ["payment_method", "hour_of_day"])
    return out.select(
        "payment_method",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "error_code",
        "failures",
        ratio("failures", "method_failures").alias("share_of_method_failures"),
        "attempts_in_hour",
    )


def payment_retry_recovery(source, root: str | None = None) -> DataFrame:
    """How often an order whose first attempt failed is later paid, per first method.

    Each order is reduced in one aggregation: its first attempt (by time,
    then transaction id), its attempt count and its first successful attempt.
    """
    t = shop_tables(source, root)
    attempts = t.payment_attempts.where(F.col("order_id").isNotNull() & F.col("attempted_at").isNotNull())
    succeeded = F.lower("status") == "succeeded"
    per_order = attempts.groupBy("order_id").agg(
        F.min(F.struct("attempted_at", "transaction_id", "status", "method_name")).alias("first"),
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(succeeded, F.struct("attempted_at", "transaction_id", "method_name"))).alias("win"),
    )
    counted = per_order.where(F.lower("first.status") == "failed")
    recovered = F.col("win").isNotNull()
    return counted.groupBy(F.col("first.method_name").alias("first_method")).agg(
        F.count(F.lit(1)).alias("failed_first"),
        F.count_if(recovered).alias("recovered"),
        ratio(F.count_if(recovered), F.count(F.lit(1))).alias("recovery_rate"),
        F.avg("attempts").alias("avg_attempts"),
        F.count_if(recovered & ~F.col("win.method_name").eqNullSafe(F.col("first.method_name"))).alias("switched_method"),
    )


def refund_lag_stats(source, root: str | None = None) -> DataFrame:
    """Refunds, refunded amount and whole days from order to refund, per refund reason as stored.

    Refunds without a known order, or where either has no time, are left out.
    """
    t = shop_tables(source, root)
    ordered = t.current_orders.select("order_id", F.col("created_at").alias("ordered_at"))
    lags = t.refunds.join(ordered, "order_id").withColumn("lag", days_between("created_at", "ordered_at"))
    return lags.where(F.col("lag").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.avg("lag").alias("avg_lag_days"),
        F.percentile("lag", 0.5).alias("median_lag_days"),
        F.percentile("lag", 0.9).alias("p90_lag_days"),
    )


def payment_reconciliation(source, root: str | None = None, tolerance: float = 0.005) -> DataFrame:
    """What each order says was paid beside what its payment attempts collected, with an outcome.

    Orders without attempts and attempts without an order are kept. The outcome names the first difference that applies;
    `match` allows for `tolerance` of the order's total.
    """
    t = shop_tables(source, root)
    success = F.lower("status") == "succeeded"
    paid = t.payment_attempts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(success).alias("successes"),
        F.sum(F.when(success, F.col("amount"))).cast("decimal(28,2)").alias("collected"),
    )
    orders = t.current_orders.select("order_id", "payment_status", F.col("total").alias("order_total"), F.lit(True).alias("known"))
    both = orders.join(paid, "order_id", "full").select(
        "order_id",
        "payment_status",
        "order_total",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("successes", F.lit(0)).alias("successes"),
        F.coalesce("collected", F.lit(0)).cast("decimal(28,2)").alias("collected"),
        "known",
    )
    difference = F.col("difference")
    outcome = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.col("attempts") == 0, "no_attempts")
        .when((F.col("successes") == 0) & F.col("payment_status").eqNullSafe("paid"), "paid_without_success")
        .when(F.col("successes") == 0, "unpaid")
        .when(~F.col("payment_status").eqNullSafe("paid"), "success_not_paid")
        .when(F.col("order_total").isNull(), "null_total")
        .when(F.abs(difference).cast("double") <= tolerance * F.abs("order_total").cast("double"), "match")
        .when(difference > 0, "overcharged")
        .otherwise("undercharged")
    )
    return (
        both.withColumn("difference", (F.col("collected") - F.col("order_total")).cast("decimal(29,2)"))
        .withColumn("outcome", outcome)
        .drop("known")
    )
