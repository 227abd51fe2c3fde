"""Reports and jobs on a few made-up rows whose results can be worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shops import at, order, shop, touch
from tillroll.operators.ranks import global_row_number
from tillroll.plans import attribution, cohorts, models, payments, products, refresh
from tillroll.sources.published import publish, read_current
from tillroll.sources.tables import SchemaMismatch, check_parts, read_table


def test_cohort_retention(spark):
    t = shop(
        spark,
        shop_customers=[{"customer_id": i, "created_at": at(1, 31)} for i in (1, 2, 3, 4)],
        shop_orders=[order(1, 1, at(2, 1)), order(2, 1, at(2, 9)), order(3, 2, at(2, 3), status="Cancelled"), order(4, 3, at(3, 1)), order(5, 9, at(3, 2))],
    )
    (row,) = cohorts.monthly_cohort_retention(t).collect()
    assert tuple(row) == (dt.date(2026, 1, 1), 4, 1, 1, 0, 0.25, 0.25, None)


def test_first_and_last_touch(spark):
    t = shop(
        spark,
        shop_orders=[order(1, 1, at(1, 10)), order(2, 2, at(1, 10), 50)],
        web_sessions=[{"session_id": s, "customer_id": 1} for s in ("a", "b", "c")],
        marketing_touches=[touch(1, "a", "organic", at(1, 1)), touch(2, "b", "email", at(1, 10)), touch(3, "c", "paid", at(1, 11))],
    )
    got = {(r.attribution_model, r.channel): (float(r.revenue), r.orders) for r in attribution.attribution_comparison(t).collect()}
    direct = {(m, "direct"): (50.0, 1) for m in ("first_touch", "last_touch")}
    assert got == direct | {("first_touch", "organic"): (100.0, 1), ("last_touch", "email"): (100.0, 1)}


def test_refunds_follow_the_value_of_the_lines(spark):
    line = {"order_id": 1, "qty": 1, "line_total": Decimal(1)}
    t = shop(
        spark,
        order_lines=[line | {"line_no": 1, "variant_id": 11, "unit_price": Decimal(30)}, line | {"line_no": 2, "variant_id": 21, "unit_price": Decimal(10)}],
        catalog_variants=[{"variant_id": v, "product_id": v // 10, "category_id": 1, "product_name": f"p{v}"} for v in (11, 21)],
        return_lines=[{"return_item_id": 1, "order_id": 1, "variant_id": 21, "qty": 1}],
        refunds=[{"refund_id": 1, "order_id": 1, "amount": Decimal(20)}],
    )
    got = {r.product_id: (float(r.gross_revenue), r.returns_count, r.refunds_amount, r.net_revenue) for r in products.product_net_revenue(t).collect()}
    assert got == {1: (30.0, 0, 15.0, 15.0), 2: (10.0, 1, 5.0, 5.0)}
    (pair,) = products.products_bought_together(t).collect()
    assert tuple(pair) == (1, 2, 1, 1.0, 1.0, 1.0)


def test_markov_path_ends_at_the_order(spark):
    # Customer 1: email, order, then paid. Customer 2: paid only. One path of three converts, by email.
    t = shop(
        spark,
        shop_orders=[order(1, 1, at(1, 5))],
        web_sessions=[{"session_id": "a", "customer_id": 1}, {"session_id": "b", "customer_id": 2}],
        marketing_touches=[touch(1, "a", "email", at(1, 1)), touch(2, "a", "paid", at(1, 9)), touch(3, "b", "paid", at(1, 1))],
    )
    got = {r.channel: r for r in models.markov_channel_attribution(t).collect()}
    assert math.isclose(got["email"].conversion_probability, 1 / 3)
    assert (got["email"].removal_effect, got["paid"].removal_effect) == (1.0, 0.0)


def test_refund_lags_and_payment_outcomes(spark):
    refund = {"order_id": 1, "amount": Decimal(5), "reason": "late"}
    attempt = {"order_id": 1, "method_name": "card"}
    t = shop(
        spark,
        shop_orders=[order(1, 1, at(1, 1), payment_status="paid"), order(2, 1, at(1, 1))],
        refunds=[refund | {"refund_id": i, "created_at": at(1, 1 + i)} for i in (1, 2, 5)] + [refund | {"refund_id": 9, "order_id": 8, "created_at": at(1, 2)}],
        payment_attempts=[attempt | {"transaction_id": 1, "status": "Succeeded", "amount": Decimal(90)}, attempt | {"transaction_id": 2, "status": "failed", "amount": Decimal(9)}, attempt | {"transaction_id": 3, "order_id": 7}],
    )
    (row,) = payments.refund_lag_stats(t).collect()
    assert (row.reason, row.refunds, float(row.amount), row.median_lag_days) == ("late", 3, 15.0, 2.0)
    assert math.isclose(row.p90_lag_days, 4.4)
    got = {r.order_id: (r.outcome, r.attempts, float(r.collected)) for r in payments.payment_reconciliation(t).collect()}
    assert got == {1: ("undercharged", 2, 90.0), 2: ("no_attempts", 0, 0.0), 7: ("no_order", 1, 0.0)}


def test_ranks_stay_exact_beyond_the_range_sample(spark):
    n = 200_000
    rows = spark.range(n).select(F.col("id"), (F.xxhash64("id") % 1000).alias("v"), F.repeat(F.lit("x"), 50).alias("payload"))
    ranked = global_row_number(rows, [F.col("v"), F.col("id")], "r", partitions=16)
    plain = ranked.withColumn("w", F.row_number().over(W.orderBy("v", "id")))
    assert plain.agg(F.count_if(F.col("r") == F.col("w"))).first()[0] == n


def test_drifted_files_fail_every_load(spark, tmp_path):
    path = str(tmp_path / "refunds.parquet")
    good = shop(spark, refunds=[{"refund_id": 1}]).refunds
    good.write.parquet(path)
    assert read_table(spark, str(tmp_path), "refunds").count() == 1
    good.withColumnRenamed("reason", "why").write.mode("append").parquet(path)  # one drifted part among good ones
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "refunds")
    good.drop("reason").write.mode("overwrite").parquet(path)
    good.write.mode("append").parquet(path)  # a part that only lacks a column hides behind the others
    with pytest.raises(SchemaMismatch):
        check_parts(read_table(spark, str(tmp_path), "refunds"), "refunds")
    good.withColumn("reason", F.lit(1)).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "refunds")


def test_readers_need_only_a_table_name(spark, tmp_path):
    path = str(tmp_path / "report")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    for rows in (5, 3):
        publish(spark.range(rows), path)
    assert read_current(spark, path).count() == 3
