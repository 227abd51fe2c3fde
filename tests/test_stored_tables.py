"""Tables that jobs keep in parts: merged order feeds, and facts of which only changed dates are written."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from shops import at, order, shop
from tillroll import ShopTables
from tillroll.operators.quantiles import grouped_quantiles
from tillroll.plans import facts, orders, refresh
from tillroll.sources.parts import PartTable
from tillroll.streaming import jobs


def feed(spark, *rows):
    return shop(spark, shop_orders=list(rows)).shop_orders


def test_smaller_and_older_feeds_take_nothing_away(spark, tmp_path):
    path, history = str(tmp_path / "current"), str(tmp_path / "history")
    first = order(1, 1, at(1, 1), status="placed")
    paid = first | {"status": "paid", "updated_at": at(1, 3)}
    for rows in ([first, order(2, 1, at(1, 2))], [paid], [first, first], []):
        current = refresh.merge_current_orders(feed(spark, *rows), path)
        versions = refresh.merge_order_history(feed(spark, *rows), history)
    assert sorted((r.order_id, r.status) for r in current.collect()) == [(1, "paid"), (2, "shipped")]
    assert sorted((r.order_id, r.version_no, r.valid_to, r.is_current) for r in versions.collect()) == [
        (1, 1, at(1, 3), False),
        (1, 2, None, True),
        (2, 1, None, True),
    ]


def test_a_merge_rewrites_only_buckets_of_its_keys(spark, tmp_path):
    table = PartTable(spark, str(tmp_path), feed(spark).schema)
    table.merge(feed(spark, *(order(i, 1, at(1, 1)) for i in range(200))), "order_id", orders.current_versions, buckets=16)
    before = table.parts()
    touched = table.merge(feed(spark, order(7, 2, at(1, 2))), "order_id", orders.current_versions, buckets=16)
    after = table.parts()
    assert len(before) == 16 and len(touched) == 1
    assert {p for p in after if after[p] != before[p]} == set(touched)
    assert table.read().count() == 200 and table.read(touched).where("order_id = 7").first().customer_id == 2


def test_streamed_merge_equals_the_batch_however_the_feed_is_split(spark, odd, tmp_path):
    rows = pq.read_table(os.path.join(odd, "shop_orders.parquet"))
    rng = np.random.default_rng(4)
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(source)
    shuffled = rows.take(rng.permutation(rows.num_rows))
    step = -(-rows.num_rows // 3)
    for run in ((0, 1), (2, 0)):  # a stop in between, and a part that arrives twice
        for part in run:
            pq.write_table(shuffled.slice(part * step, step), os.path.join(source, f"{rng.integers(1 << 40)}.parquet"))
        stored = jobs.run_order_merge(spark, source, out, files_per_batch=1)
    assert_same_rows(stored.collect(), ShopTables(spark, odd).current_orders.collect())


def test_only_changed_dates_are_written(spark, tmp_path):
    schema = spark.createDataFrame([], "day date, n int").schema
    table = PartTable(spark, str(tmp_path), schema)

    def days(*rows):
        return spark.createDataFrame([(dt.date(2026, 1, d) if d else None, n) for d, n in rows], schema)

    assert table.replace_changed(days((1, 1), (1, 2), (2, 3), (None, 4)), F.col("day")) == (["2026-01-01", "2026-01-02", "none"], [])
    assert table.replace_changed(days((1, 2), (1, 1), (3, 5), (None, 4)), F.col("day")) == (["2026-01-03"], ["2026-01-02"])
    assert sorted(r.n for r in table.read().collect()) == [1, 2, 4, 5]
    assert table.read(["2026-01-03"]).first().n == 5
    assert table.replace_changed(days(), F.col("day")) == ([], ["2026-01-01", "2026-01-03", "none"])
    assert table.read().count() == 0


def test_a_rerun_of_the_facts_adds_nothing(spark, odd):
    first = facts.sales_line_facts(spark, odd).count()
    assert facts.sales_line_facts(spark, odd).count() == first == ShopTables(spark, odd).clean_lines.count()


def test_quantiles_equal_those_of_a_full_sort(spark):
    rng = np.random.default_rng(6)
    groups = {"a": rng.integers(-9, 9, 300), "b": rng.integers(-(2**62), 2**62, 77), None: rng.integers(0, 10**6, 2), "d": np.array([5])}
    rows = [(g, int(v)) for g, values in groups.items() for v in values] + [("a", None), ("e", None)]
    wanted = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = grouped_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", wanted).collect()
    assert {r.g for r in found} == set(groups)
    for r in found:
        np.testing.assert_allclose(r.quantiles, np.quantile(groups[r.g].astype(float), wanted), rtol=1e-12)
