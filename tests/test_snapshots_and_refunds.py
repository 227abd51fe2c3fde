"""Small shops, worked by hand: monthly snapshots, channel paths and refunds. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from shops import at, order, shop, touch
from tillroll.plans.paths import conversion_paths
from tillroll.plans.snapshots import customer_month_snapshots


def test_snapshots_hold_nothing_from_later(spark):
    t = shop(
        spark,
        shop_customers=[{"customer_id": 1, "created_at": at(1, 5)}, {"customer_id": 2, "created_at": at(2, 10)}],
        shop_orders=[
            order(1, 1, at(1, 10), total=50),
            order(1, 1, at(1, 10), total=50, status="cancelled", updated_at=at(2, 20)),
            order(2, 1, at(3, 1), total=70),
            order(3, 9, at(4, 15)),
        ],
        web_sessions=[{"session_id": "a", "customer_id": 1, "started_at": at(2, 2)}],
    )
    rows = {(r[0].month, r[1]): tuple(r)[2:] for r in customer_month_snapshots(t).collect()}
    first = dt.date(2026, 1, 10)
    assert rows == {
        (2, 1): (1, Decimal(50), first, 0, True),  # not cancelled yet; 1 March is within 30 days
        (3, 1): (0, Decimal(0), None, 1, True),
        (3, 2): (0, Decimal(0), None, 0, False),
        (4, 1): (1, Decimal(70), dt.date(2026, 3, 1), 1, None),
        (4, 2): (0, Decimal(0), None, 0, None),
    }


def test_each_touch_serves_the_next_order_only(spark):
    t = shop(
        spark,
        shop_orders=[order(1, 1, at(2, 5)), order(2, 1, at(2, 9), total=30), order(3, None, at(2, 9), total=5)],
        web_sessions=[{"session_id": "a", "customer_id": 1}],
        marketing_touches=[
            touch(1, "a", "paid", at(2, 1)),
            touch(2, "a", "paid", at(2, 2)),
            touch(3, "a", None, at(2, 3)),
            touch(4, "a", "paid", at(2, 5)),
            touch(5, "a", "email", at(2, 20)),
        ],
    )
    rows = {tuple(r) for r in conversion_paths(t).collect()}
    assert rows == {("paid > direct > paid", 1, Decimal(100), 4.0), ("direct", 2, Decimal(35), None)}


def refund(refund_id, order_id, amount) -> dict:
    return {"refund_id": refund_id, "order_id": order_id, "amount": Decimal(amount)}
