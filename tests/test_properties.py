"""Reports without a SQL statement: laws, error bounds, brute force and held-out accuracy."""

import math
import os

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillroll import ShopTables
from tillroll.plans import attribution, cohorts, ltv, models, quality, refresh, sales, shipping, traffic


@pytest.fixture(scope="module")
def t(spark):
    return ShopTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_cohort_by_channel_sums_to_overall(t):
    by = cohorts.cohort_retention_by_channel(t).groupBy("cohort_month").agg(
        *[F.sum(c).alias(c) for c in ("cohort_size", "m1_retained", "m2_retained", "m3_retained")]
    )
    overall = cohorts.monthly_cohort_retention(t).select("cohort_month", "cohort_size", "m1_retained", "m2_retained", "m3_retained")
    assert_same_rows(by.collect(), overall.collect())


def test_daily_funnel_sums_to_funnel(t):
    cols = ["sessions", "product_view_sessions", "add_to_cart_sessions", "begin_checkout_sessions", "purchase_sessions"]
    daily = traffic.funnel_by_channel_daily(t).groupBy("channel").agg(*[F.sum(c).alias(c) for c in cols])
    assert_same_rows(daily.collect(), traffic.funnel_by_channel(t).select("channel", *cols).collect())


def test_period_totals_and_spikes(t):
    daily = sales.daily_business_summary(t)
    tot = sales.period_totals(t).first()
    assert tot.days == daily.count() and tot.orders == daily.agg(F.sum("orders")).first()[0]
    spikes = sales.rate_spikes(t).collect()
    rates = sorted(r.cancelled_order_rate for r in daily.collect() if r.cancelled_order_rate is not None)
    n = len(rates)
    pos = 0.5 * (n - 1)
    median = rates[int(math.floor(pos))] + (rates[int(math.ceil(pos))] - rates[int(math.floor(pos))]) * (pos - math.floor(pos))
    want = {r.order_date for r in daily.collect() if r.cancelled_order_rate is not None and r.cancelled_order_rate > 0 and r.cancelled_order_rate >= 3 * median}
    assert {r.order_date for r in spikes} == want


def test_rfm_matches_ntile_windows(t):
    got = ltv.rfm_scores(t)
    base = ltv.customer_ltv(t)
    as_of = base.agg(F.max("last_order_date")).first()[0]
    b = base.withColumn("recency_days", F.datediff(F.lit(as_of), "last_order_date"))
    want = b.select(
        "customer_id",
        "recency_days",
        F.ntile(5).over(W.orderBy(F.col("recency_days").desc(), "customer_id")).alias("r"),
        F.ntile(5).over(W.orderBy("total_orders", "customer_id")).alias("f"),
        F.ntile(5).over(W.orderBy(F.col("total_revenue").asc_nulls_first(), "customer_id")).alias("m"),
    ).withColumn("rfm", F.col("r") * 100 + F.col("f") * 10 + F.col("m"))
    assert_same_rows(got.collect(), want.collect())


def test_attribution_shift_and_campaigns_conserve_revenue(t):
    comp = attribution.attribution_comparison(t)
    shift = {r.channel: r for r in attribution.attribution_shift(t).collect()}
    for r in comp.collect():
        side = shift[r.channel].first_touch_share if r.attribution_model == "first_touch" else shift[r.channel].last_touch_share
        assert abs(side - r.share_of_revenue) < 1e-12
    last_total = comp.where("attribution_model = 'last_touch'").agg(F.sum("revenue")).first()[0]
    camp_total = attribution.campaign_attributed_revenue(t).agg(F.sum("revenue")).first()[0]
    assert last_total == camp_total
    blended = attribution.blended_attribution(t).agg(F.sum("revenue")).first()[0]
    assert abs(blended - float(last_total)) < 1e-6 * abs(float(last_total))


def test_reconciliation_passes(t):
    rows = {r.check_name: r for r in quality.report_reconciliation(t).collect()}
    assert rows["first_touch_vs_live"].passed and rows["last_touch_vs_live"].passed and rows["ltv_vs_live_orders"].passed
    assert rows["product_gross_vs_lines"].report_total <= rows["product_gross_vs_lines"].source_total + 1e-6


def test_inventory_and_profile_counts(t):
    inv = {r.table_name: r.rows for r in quality.table_inventory(t).collect()}
    assert inv["shop_orders"] == t.shop_orders.count()
    prof = quality.value_profile(t).where("table_name = 'shop_orders' and column_name = 'status'")
    assert prof.agg(F.sum("rows")).first()[0] == inv["shop_orders"]
    assert abs(prof.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_rule_violations_brute_force(t):
    rows = {r.rule: r for r in quality.data_rule_violations(t).collect()}
    ol = t.order_lines
    assert rows["line_qty_positive"].rows_checked == ol.where("qty is not null").count()
    assert rows["line_qty_positive"].violations == ol.where("qty <= 0").count()
    sh = t.shipments
    assert rows["delivery_after_shipping"].violations == sh.where("delivered_at < shipped_at").count()


def test_approximate_reports_within_bounds(t):
    exact_days = shipping.delivered_days(t).where("days is not null")
    approx = shipping.approx_delivery_percentiles(t).collect()
    for r in approx:
        vals = sorted(x.days for x in exact_days.where(
            (F.col("carrier") == r.carrier) & (F.col("shipping_method") == r.shipping_method)).collect())
        n = len(vals)
        for p, got in ((0.5, r.approx_median_days), (0.9, r.approx_p90_days)):
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            allowed = {vals[k - 1] for k in range(max(lo, 1), min(hi, n) + 1)}
            assert got in allowed
    ev = t.session_events
    exact = ev.join(t.web_sessions.select("session_id", "customer_id"), "session_id", "left").groupBy(
        F.to_date("occurred_at").alias("event_date")
    ).agg(F.count_distinct("session_id").alias("s"), F.count_distinct("customer_id").alias("c"))
    got = {r.event_date: r for r in traffic.approx_daily_visitors(t).collect()}
    for r in exact.collect():
        g = got[r.event_date]
        for est, true in ((g.sessions, r.s), (g.customers, r.c)):
            assert abs(est - true) <= (5 if true < 100 else 0.05 * true)
    top = traffic.approx_top_viewed_variants(t).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_late_delivery_risk_acceptance(t):
    scores = models.late_delivery_risk(t)
    assert scores.where("late_probability is null or late_probability < 0 or late_probability > 1").count() == 0
    train = shipping.delivered_days(t).where("shipped_at is not null").withColumn("late", (F.col("days") > 5).cast("double"))
    rates = train.groupBy("carrier", "shipping_method").agg(F.avg("late").alias("rate"), F.count(F.lit(1)).alias("n"))
    scored = scores.join(t.shipments.select("shipment_id", "carrier", "shipping_method"), "shipment_id")
    means = scored.groupBy("carrier", "shipping_method").agg(F.avg("late_probability").alias("m"))
    for r in rates.join(means, ["carrier", "shipping_method"]).where("n >= 200").collect():
        assert abs(r.m - r.rate) <= 0.05


def test_late_delivery_risk_ranks_parcels_it_has_not_seen_arrive(spark, t):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    hidden = F.pmod(F.xxhash64("shipment_id"), F.lit(3)) == 0
    known = t.shipments.withColumn("delivered_at", F.when(~hidden, F.col("delivered_at")))
    scores = models.late_delivery_risk(ShopTables.from_frames(spark, {"shipments": known}))
    late = shipping.delivered_days(t).where("shipped_at is not null").select("shipment_id", (F.col("days") > 5).cast("double").alias("late"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late").evaluate(scores.join(late, "shipment_id"))
    assert auc >= 0.6


def test_propensity_beats_chance_on_held_out_customers(t):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled, _ = models.propensity_training_set(t)
    train, test = labelled.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_propensity(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6
    probs = models.repeat_purchase_propensity(t)
    assert probs.where("repeat_probability < 0 or repeat_probability > 1").count() == 0


def test_propensity_scores_a_customer_whose_totals_sum_below_zero(spark, t):
    # A made-up correction turns one customer's orders negative.
    someone = t.current_orders.where("status <> 'cancelled' and total > 1").agg(F.min("customer_id")).first()[0]
    total = F.when(F.col("customer_id") == someone, -F.col("total")).otherwise(F.col("total"))
    orders = t.shop_orders.withColumn("total", total.cast(t.shop_orders.schema["total"].dataType))
    others = {name: t.raw(name) for name in ("shop_customers", "web_sessions")}
    shop = ShopTables.from_frames(spark, {"shop_orders": orders, **others})
    scores = models.repeat_purchase_propensity(shop)
    assert scores.count() == t.shop_customers.count()
    assert scores.where("repeat_probability is null or isnan(repeat_probability)").count() == 0


def test_propensity_snapshots_read_stored_activity(t):
    labelled, current = models.propensity_training_set(t)
    for snapshot in (labelled, current):  # fitting reads these rows many times, so they must not merge the order feed again
        assert not snapshot.inputFiles()


def test_segments_and_markov_are_well_formed(t):
    seg = models.customer_segments(t)
    assert seg.count() == t.shop_customers.count()
    assert seg.select("segment").distinct().count() <= 4
    mk = models.markov_channel_attribution(t).collect()
    shares = [r.attribution_share for r in mk if r.attribution_share is not None]
    assert abs(sum(shares) - 1.0) < 1e-9 and all(0 <= s <= 1 for s in shares)


def test_customers_clean_rules(spark):
    import datetime as dt

    # Made-up customer rows covering each cleaning rule.
    rows = [
        (1, dt.datetime(2026, 1, 1), "  Ann&amp;lt;\t", " A@X.COM ", "  india", dt.date(1900, 1, 1)),
        (2, dt.datetime(2026, 1, 1), "Bo   B", None, "n/A", dt.date(2099, 12, 31)),
        (3, dt.datetime(2026, 1, 1), " \t ", "c@y.com", None, dt.date(2000, 7, 2)),
        (4, dt.datetime(2026, 1, 1), None, None, "", None),
    ]
    from tillroll.plans.customers import customers_clean
    from tillroll.sources.schemas import RAW_SCHEMAS

    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_customers"])
    got = {r.customer_id: r for r in customers_clean(ShopTables.from_frames(spark, {"shop_customers": df})).collect()}
    assert got[1].first_name == "Ann&lt;" and got[1].email == "a@x.com" and got[1].country == "india" and got[1].dob is None
    assert got[2].first_name == "Bo B" and got[2].country == "N/A" and got[2].dob is None and got[2].age is None
    assert got[3].first_name is None and got[3].country == "N/A" and got[3].age == 25
    assert got[4].country == "N/A"


def test_table_jobs_publish_and_count(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = {r.table_name: r for r in refresh.load_raw_tables(spark, root, str(tmp_path / "raw")).collect()}
    assert counts["shop_orders"].rows_written == counts["shop_orders"].rows_read - counts["shop_orders"].rows_rejected
    reports = {r.report: r.rows for r in refresh.refresh_reports(spark, root, str(tmp_path / "reports")).collect()}
    assert reports["daily_business_summary"] == sales.daily_business_summary(spark, root).count()
    again = {r.report: r.rows for r in refresh.refresh_reports(spark, root, str(tmp_path / "reports")).collect()}
    assert again == reports
