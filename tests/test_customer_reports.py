"""Reports on customers and categories against plain recomputations from the same inputs."""

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shops import at, order, shop
from tillroll import ShopTables
from tillroll.plans import attribution, linkage, ltv, returning, shifts
from tillroll.streaming import visitors


@pytest.fixture(scope="module")
def tables(spark, odd):
    return ShopTables(spark, odd)


def live_days(tables) -> dict[int, set[dt.date]]:
    days = defaultdict(set)
    for r in tables.current_orders.where("lower(status) != 'cancelled' and customer_id is not null").collect():
        days[r.customer_id].add(r.created_at.date())
    return days


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_links_between_customers_are_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    rows = [{"customer_id": i, "created_at": at(1, 1), "first_name": "Ann", "email": f"ann{i}@post.example", "country": "India", "dob": dt.date(1990, 1, 1)} for i in range(3)]
    shop(spark, shop_customers=rows).shop_customers.write.parquet(str(tmp_path / "shop_customers.parquet"))
    components = linkage.components
    monkeypatch.setattr(linkage, "components", lambda edges: edges.explain() or components(edges))
    assert {r.group_id for r in linkage.duplicate_customers(spark, str(tmp_path)).collect()} == {0}
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_duplicate_customers_are_those_of_all_pairs(spark):
    # Names and addresses are made up for the test.
    born = dt.date(1990, 5, 5)
    people = [
        ("Ann", "ann@x.org", "India", born),
        ("Bea", "anne@x.org", "India", born),  # one letter more
        ("Cai", "anme@x.org", "France", born),  # one other letter; and one more than the first
        ("Dot", "ann@x.org", None, None),  # equal, without a birth date
        ("Eli", "a@x.org", "India", born),
        ("Fay", "b@x.org", "India", dt.date(1991, 1, 1)),  # one letter apart, but another birth date
        ("eli", None, " INDIA", born),  # name, country and birth date
        ("Gus", "", "India", born),
        ("Gus", "", "N/A", born),
        ("Gus", None, "n/a", born),
        ("Hal", "hxal@x.org", "Peru", born),
        ("Ida", "hayl@x.org", "Peru", born),  # both lose a letter to make the same rest, which nobody has
        ("Jo", "é@x.org", "Peru", born),
        ("Kim", "éé@x.org", "Chad", born),
    ]
    rows = [{"customer_id": 100 - i, "created_at": at(1, 1), "first_name": n, "email": e, "country": c, "dob": b} for i, (n, e, c, b) in enumerate(people)]
    clean = shop(spark, shop_customers=rows)
    found = {r.customer_id: (r.group_id, r.group_size) for r in linkage.duplicate_customers(clean).collect()}
    known = clean.customers_clean.collect()
    group = {r.customer_id: r.customer_id for r in known}
    for a, b in itertools.combinations(known, 2):
        mail = bool(a.email and b.email) and (a.email == b.email or (one_edit(a.email, b.email) and a.dob is not None and a.dob == b.dob))
        same = a.dob is not None and a.dob == b.dob and a.country.lower() == b.country.lower() != "n/a" and a.first_name.lower() == b.first_name.lower()
        if mail or same:
            old, new = max(group[a.customer_id], group[b.customer_id]), min(group[a.customer_id], group[b.customer_id])
            group = {i: new if g == old else g for i, g in group.items()}
    sizes = Counter(group.values())
    assert found == {i: (g, sizes[g]) for i, g in group.items() if sizes[g] > 1}
    assert sizes[97] == 4 and 90 not in found


def test_survival_treats_customers_under_watch_fairly(spark):
    # Two of three return, after 2 and 9 days; the third is watched for 5 days only.
    days = {1: (1, 3), 2: (1, 10), 3: (5, 5)}
    orders = [order(10 * c + k, c, at(1, d)) for c, own in days.items() for k, d in enumerate(own)]
    rows = returning.repeat_purchase_survival(shop(spark, shop_orders=orders)).sort("days").collect()
    assert [tuple(r)[1:5] for r in rows] == [(2, 3, 1, 0), (5, 2, 0, 1), (9, 1, 1, 0)]
    np.testing.assert_allclose([r.share_not_returned for r in rows], [2 / 3, 2 / 3, 0], atol=1e-12)


def test_survival_and_first_categories_cover_every_customer(tables):
    days = live_days(tables)
    latest = max(d for own in days.values() for d in own)
    ends = Counter()
    for own in days.values():
        first, *later = sorted(own)
        ends[first.replace(day=1), ((later[0] if later else latest) - first).days, bool(later)] += 1
    found = returning.repeat_purchase_survival(tables).collect()
    assert {(r.cohort_month, r.days): (r.returned, r.censored) for r in found} == {(m, d): (ends[m, d, True], ends[m, d, False]) for m, d, _ in ends}
    cohorts = returning.retention_by_first_category(tables).collect()
    assert sum(r.cohort_size for r in cohorts) == len(days) == ltv.customer_ltv(tables).count()
    month = Counter(min(own).replace(day=1) for own in days.values())
    assert all(sum(r.cohort_size for r in cohorts if r.cohort_month == m) == n for m, n in month.items())


def test_the_dearest_known_line_names_the_first_category(spark):
    line = {"order_id": 1, "qty": 1, "line_total": Decimal(1)}
    t = shop(
        spark,
        shop_orders=[order(1, 1, at(1, 31)), order(2, 1, at(2, 1)), order(3, 2, at(1, 1)), order(4, 2, at(3, 1))],
        order_lines=[line | {"line_no": i, "variant_id": v, "unit_price": Decimal(p)} for i, v, p in ((1, 5, 10), (2, 6, 20), (3, 7, 20), (4, 9, 99))],
        catalog_variants=[{"variant_id": v, "product_id": v, "category_name": c} for v, c in ((5, "Toys"), (6, "Books"), (7, "Tea"))],
    )
    rows = {r.first_category: tuple(r)[2:] for r in returning.retention_by_first_category(t).collect()}
    assert rows == {"Books": (1, 1, 0, 0, 1.0, 0.0, None), None: (1, 0, 1, 0, 0.0, 1.0, None)}


def test_acquisition_costs_add_up(tables):
    rows = attribution.channel_acquisition_cost(tables).collect()
    assert sum(r.new_customers for r in rows) == len(live_days(tables))
    assert sum(r.budget for r in rows) == tables.marketing_campaigns.agg({"budget": "sum"}).first()[0]
    for r in rows:
        assert r.cost_per_customer == (pytest.approx(float(r.budget) / r.new_customers) if r.new_customers else None)
        assert r.return_on_budget == (pytest.approx(r.revenue / float(r.budget)) if r.budget else None)


def test_rolling_visitors_are_close_to_exact_counts(spark, odd, tables, tmp_path):
    events = pq.read_table(os.path.join(odd, "session_events.parquet"))
    os.makedirs(tmp_path / "feed")
    for part in range(3):
        pq.write_table(events.take(np.arange(part, events.num_rows, 3)), tmp_path / "feed" / f"{part}.parquet")
    for _ in range(2):
        sketches = visitors.run_visitor_sketches(spark, str(tmp_path / "feed"), tables.web_sessions, str(tmp_path / "out"), files_per_batch=1)
    customers = {r.session_id: r.customer_id for r in tables.web_sessions.collect()}
    seen = defaultdict(set)
    for session, when in zip(events["session_id"].to_pylist(), events["occurred_at"].to_pylist(), strict=True):
        seen[when.date()].add(customers.get(session) or session)
    found = visitors.rolling_visitors(sketches).collect()
    assert {r.event_date for r in found} == set(seen)
    for r in found:
        for n, got in ((7, r.visitors_7), (28, r.visitors_28)):
            span = [r.event_date - dt.timedelta(days=i) for i in range(n)]
            exact = len(set().union(*(seen.get(d, set()) for d in span)))
            assert (got is None) == (span[-1] < min(seen))
            assert got is None or abs(got - exact) <= max(5, 0.05 * exact)


def revenue(values) -> pd.DataFrame:
    dates = pd.date_range("2026-01-01", periods=len(values))
    return pd.DataFrame({"category": "Tea", "order_date": dates.date, "revenue": values, "first": dates[0], "last": dates[-1]})


def test_planted_shifts_are_found_and_steady_series_have_none():
    rng = np.random.default_rng(8)
    weekly = np.tile([0, 0, 0, 0, 20, 60, 50], 20)
    steady = 100 + weekly + rng.normal(0, 5, 140)
    assert len(shifts._changes(revenue(steady))) == 0
    assert len(shifts._changes(revenue(np.full(140, 0.1)))) == 0
    assert len(shifts._changes(revenue(steady[:27] * (np.arange(27) > 13)))) == 0
    moved = steady + 40 * (np.arange(140) >= 50) - 70 * (np.arange(140) >= 98)
    found = shifts._changes(revenue(moved))
    assert found["change_date"].tolist() == [dt.date(2026, 2, 20), dt.date(2026, 4, 9)]
    assert found["relative_change"].between([0.2, -0.6], [0.5, -0.3]).all()
    assert shifts.best_runs(np.r_[np.zeros(14), np.ones(13)], 0.01) == [0]  # no room for a second run


def test_change_points_of_all_categories_follow_from_their_days(tables):
    assert {r.category for r in shifts.revenue_change_points(tables).collect()} <= {r.category_name for r in tables.catalog_variants.collect()}
