"""Reports on products, parcels, customers and order histories, and the data rules, on made-up rows worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

from compare import assert_same_rows
from shops import at, order, shop, touch
from tillroll import ShopTables
from tillroll.plans import ltv, marketing, orders, products, quality, refresh, sales, shipping, traffic
from tillroll.sources.schemas import RAW_TABLES

TEA, TOYS = (11, 12), (21, 22, 23, 24, 25, 26)


def catalog() -> list[dict]:
    """Product 1 is tea and product 2 a toy; the category of product 3 has no name."""
    names = {v: "Tea" for v in TEA} | {v: "Toys" for v in TOYS} | {31: None}
    return [{"variant_id": v, "product_id": v // 10, "category_id": v // 10, "product_name": f"p{v // 10}", "category_name": c} for v, c in names.items()]


def line(order_id, line_no, variant_id, price, qty=1) -> dict:
    return {"order_id": order_id, "line_no": line_no, "variant_id": variant_id, "qty": qty, "unit_price": Decimal(price), "line_total": Decimal(price) * qty}


def test_refund_drivers_and_concentration_of_returns(spark):
    reasons = [(11, " Late"), (11, "late "), (11, "broken"), (12, None), (12, None), (12, None), (21, "b"), (22, "A"), (31, None), (99, "b")]
    reasons += [(v, None) for v in TOYS[2:]]
    t = shop(
        spark,
        catalog_variants=catalog(),
        order_lines=[line(1, 1, 11, 30, 2), line(1, 2, 21, 40), line(2, 1, 31, 5, 0)],
        refunds=[{"refund_id": 1, "order_id": 1, "amount": Decimal(50)}],
        return_lines=[{"return_item_id": i, "order_id": 1, "variant_id": v, "reason": r} for i, (v, r) in enumerate(reasons)],
    )
    rows = products.product_refund_drivers(t).collect()
    assert_same_rows(rows, [(1, 2, 30.0, 15.0, "late", 2), (2, 1, 20.0, 20.0, "a", 1), (3, 0, 0.0, None, None, 0)])
    rows = products.return_sku_concentration(t).collect()
    assert_same_rows(rows, [("Tea", 6, 2, 11, 0.5, 1.0), ("Toys", 6, 6, 21, 1 / 6, 5 / 6)])


def test_parcels_are_overdue_after_more_than_the_agreed_days(spark):
    # The newest parcel left on 12 January.
    days = {1: (at(1, 1), None), 2: (at(1, 7), None), 3: (at(1, 6), None), 4: (at(1, 1), at(1, 2)), 5: (None, None), 6: (at(1, 12), at(1, 13))}
    t = shop(spark, shipments=[{"shipment_id": i, "order_id": i, "shipped_at": s, "delivered_at": d} for i, (s, d) in days.items()])
    assert {r.shipment_id: r.days_open for r in shipping.overdue_open_shipments(t).collect()} == {1: 11, 3: 6}


def test_customer_profiles_and_origins_of_the_best(spark):
    # Names and addresses are made up for the test.
    ann = {"customer_id": 1, "created_at": at(1, 1), "first_name": " Ann  &amp; Co", "email": " A@X.org ", "country": "n/a", "dob": dt.date(2000, 7, 1)}
    t = shop(
        spark,
        shop_customers=[ann, {"customer_id": 2, "created_at": at(1, 1)}],
        shop_orders=[order(1, 1, at(1, 5), 25000), order(2, 1, at(1, 1), 9, status="CANCELLED"), order(3, 3, at(1, 2), 20000), order(4, 4, at(1, 2), 19999)],
        order_lines=[line(1, 1, 11, 10), line(1, 2, 12, 20), line(1, 3, 21, 10, 2), line(1, 4, 99, 99), line(2, 1, 21, 500)],
        catalog_variants=catalog(),
        web_sessions=[{"session_id": s, "customer_id": 1, "started_at": at(1, d)} for s, d in (("a", 2), ("b", 1))],
        marketing_touches=[touch(1, "a", "paid", at(1, 2)), touch(2, "b", "email", at(1, 1))],
    )
    day = dt.date(2026, 1, 5)
    wanted = [
        (1, "Ann & Co", "a@x.org", "N/A", 26, 1, Decimal(25000), day, "20000+", 2, "email"),
        (2, None, None, "N/A", None, 0, None, None, None, 0, "direct"),
    ]
    assert_same_rows(ltv.customer_profile(t).collect(), wanted)
    rows = ltv.top_tier_customer_origins(t).collect()
    assert_same_rows(rows, [("email", "Tea", 1, Decimal(25000), 0.5), ("direct", None, 1, Decimal(20000), 0.5)])


def test_age_bands_begin_on_the_birthday(spark):
    born = {1: dt.date(2008, 7, 2), 2: dt.date(2008, 7, 1), 3: dt.date(1961, 7, 1), 4: None}
    buyers = [(1, 10), (2, 20), (3, 30), (4, 40), (77, 50), (None, 100)]
    t = shop(
        spark,
        shop_customers=[{"customer_id": c, "created_at": at(1, 1), "dob": d} for c, d in born.items()],
        shop_orders=[order(i, c, at(1, 1), n) for i, (c, n) in enumerate(buyers)] + [order(8, 3, at(1, 2)) | {"total": None}, order(9, 2, at(1, 2), status="cancelled")],
    )
    rows = ltv.revenue_by_age_band(t).collect()
    assert_same_rows(rows, [("under_18", 1, 1, 10, 10.0), ("18-24", 1, 1, 20, 20.0), ("65+", 1, 2, 30, 15.0), ("unknown", 2, 3, 190, 190 / 3)])


def test_moves_between_statuses(spark):
    steps = {1: [("placed", 1), (" Paid", 2), ("paid", 4), ("shipped", 5)], 2: [("placed", 1), ("PAID", 3)], 3: [(None, 1), ("placed", 2)]}
    versions = [order(o, 1, at(1, 1)) | {"status": s, "updated_at": at(1, d)} for o, own in steps.items() for s, d in own]
    rows = orders.order_status_transitions(shop(spark, shop_orders=versions + versions[:3])).collect()
    wanted = [("placed", "paid", 2, 2, 36.0), ("paid", "paid", 1, 1, 48.0), ("paid", "shipped", 1, 1, 24.0), (None, "placed", 1, 1, 24.0)]
    assert_same_rows(rows, wanted)


def test_refunds_stay_as_they_are(spark):
    t = shop(spark, refunds=[{"refund_id": i, "order_id": o, "amount": a} for i, o, a in ((1, 5, Decimal(3)), (2, None, Decimal(-1)))])
    assert_same_rows(marketing.order_refunds(t).collect(), [(1, 5, Decimal(3)), (2, None, Decimal(-1))])


def test_every_data_rule_finds_its_violations(spark):
    # Order 1 was corrected from 999 to 10; each rule has rows at its bound, beyond it and without a value.
    t = shop(
        spark,
        order_lines=[line(1, 1, 1, 0), line(1, 2, 1, -1, 0), {"order_id": 1, "line_no": 3}],
        shop_orders=[
            order(1, 1, at(1, 2), 999),
            order(1, 1, at(1, 2), 10) | {"updated_at": at(1, 3)},
            order(2, 1, at(1, 2), -1) | {"updated_at": at(1, 1)},
            order(3, 1, at(1, 2)) | {"total": None, "created_at": None},
        ],
        shipments=[{"shipment_id": i, "order_id": 1, "shipped_at": at(1, 2), "delivered_at": d} for i, d in enumerate((at(1, 2), at(1, 1), None))],
        refunds=[{"refund_id": i, "order_id": o, "amount": Decimal(a)} for i, (o, a) in enumerate(((1, 10), (1, 11), (9, 0), (3, 5)))],
        return_lines=[{"return_item_id": i, "order_id": o, "requested_at": at(1, d)} for i, (o, d) in enumerate(((1, 2), (1, 1), (9, 1), (3, 1)))],
        payment_attempts=[{"transaction_id": i, "order_id": o, "attempted_at": at(1, d)} for i, (o, d) in enumerate(((1, 2), (1, 1), (9, 1), (3, 1)))],
    )
    wanted = {
        "line_qty_positive": (2, 1),
        "line_price_non_negative": (2, 1),
        "order_total_non_negative": (3, 1),
        "order_updated_after_created": (3, 1),
        "delivery_after_shipping": (2, 1),
        "refund_positive": (4, 1),
        "refund_within_order_total": (2, 1),
        "return_after_order": (2, 1),
        "attempt_after_order": (2, 1),
    }
    found = quality.data_rule_violations(t).collect()
    assert {r.rule: (r.rows_checked, r.violations) for r in found} == wanted
    assert all(math.isclose(r.violation_rate, r.violations / r.rows_checked) for r in found)
    nothing = quality.data_rule_violations(shop(spark, **{name: [] for name in RAW_TABLES})).collect()
    assert {tuple(r)[1:] for r in nothing} == {(0, 0, None)} and len(nothing) == 9


def test_findings_are_those_of_the_reports(spark, odd):
    t = ShopTables(spark, odd)
    found = {r[0]: (r.subject, r.value) for r in refresh.headline_findings(spark, odd).collect()}
    builders = refresh.nightly_report_builders()
    months = [r for r in builders["monthly_cohort_retention"](t).collect() if r.m1_retention_rate is not None]
    best, latest = min(months, key=lambda r: (-r.m1_retention_rate, r.cohort_month)), max(months, key=lambda r: r.cohort_month)
    assert found["best_m1_retention"] == (f"{best.cohort_month:%Y-%m}", best.m1_retention_rate)
    assert found["latest_m1_retention"] == (f"{latest.cohort_month:%Y-%m}", latest.m1_retention_rate)
    top = [r for r in builders["ltv_bucket_summary"](t).collect() if r.ltv_bucket == "20000+"]
    assert found["top_tier_customer_share"] == ((top[0].ltv_bucket, top[0].customer_share) if top else (None, None))
    method = min(builders["payment_failures"](t).collect(), key=lambda r: (-(r.failure_rate or 0), r.payment_method))
    assert found["worst_payment_method"] == (method.payment_method, method.failure_rate)
    carrier = min(builders["delivery_sla"](t).collect(), key=lambda r: (-(r.late_rate or 0), r.carrier))
    assert found["worst_carrier"] == (carrier.carrier, carrier.late_rate)


def test_a_rerun_replaces_the_customers_table(spark, odd):
    assert_same_rows(refresh.customers_clean_table(spark, odd).collect(), ShopTables(spark, odd).customers_clean.collect())


def test_nightly_reports_read_only_the_dates_they_show(spark, odd, tmp_path):
    refresh.refresh_reports(spark, odd, str(tmp_path))
    t = ShopTables(spark, odd)
    plain = sales.daily_business_summary(t, days=10).collect()
    stored = refresh.orders_by_date(spark, str(tmp_path))
    before, t.orders_by_date = stored.parts(), stored
    read = {r.created_at.date() for r in t.latest_orders(10).collect()}
    assert max(read) - min(read) <= dt.timedelta(days=10) and len(read) < len(before)
    assert_same_rows(sales.daily_business_summary(t, days=10).collect(), plain)
    refresh.refresh_reports(spark, odd, str(tmp_path))
    assert stored.parts() == before


def test_funnels_skip_older_events_in_the_scan(spark, odd):
    t = ShopTables(spark, odd)
    for report in (traffic.funnel_by_channel, traffic.funnel_by_channel_daily):
        plan = report(t)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(occurred_at" in plan
