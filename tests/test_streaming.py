"""Streaming jobs fed in several files and restarted part-way agree with the batch plans."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same_rows
from conftest import duck
from tillroll import ShopTables
from tillroll.streaming import dispatch, jobs, log


def _split(src: str, dest: str, order_col: str, parts: int) -> list[str]:
    """Write the table sorted by `order_col` as `parts` files, returning their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-stream-")


def test_event_ingest_restart_matches_batch(spark, odd, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split(os.path.join(odd, "session_events.parquet"), staged, "received_at", 4)
    out = os.path.join(scratch, "out")
    for f in files[:2]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    jobs.run_event_ingest(spark, feed, out, files_per_batch=1)
    for f in files[2:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    streamed = jobs.run_event_ingest(spark, feed, out, files_per_batch=1)
    batch = ShopTables(spark, odd).events
    assert_same_rows(streamed.collect(), batch.select(*streamed.columns).collect())


def test_order_feed_daily_totals_match_batch(spark, odd, scratch):
    feed = os.path.join(scratch, "orders")
    os.makedirs(feed)
    _split(os.path.join(odd, "shop_orders.parquet"), feed, "updated_at", 5)
    out = os.path.join(scratch, "out")
    jobs.run_order_feed(spark, feed, out, files_per_batch=1)
    jobs.run_order_feed(spark, feed, out, files_per_batch=1)  # a rerun adds nothing
    t = ShopTables(spark, odd)
    cur = t.current_orders.where(F.col("created_at").isNotNull())
    live = F.lower("status") != "cancelled"
    want = cur.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("total"), F.lit(0)), F.count_if(live),
        F.coalesce(F.sum(F.when(live, F.col("total"))), F.lit(0)), F.count_if(F.col("payment_status") == "failed"),
    )
    assert_same_rows(jobs.daily_revenue_table(spark, out).collect(), want.collect())
    assert_same_rows(jobs.current_orders_table(spark, out).collect(), t.current_orders.collect())
    from tillroll.plans.orders import order_version_history

    assert_same_rows(jobs.order_history_table(spark, out).collect(), order_version_history(t).collect())


def test_merged_batches_keep_every_row_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(log, "MERGED", 2)
    schema = "day date, n long"

    def summed(rows):
        return rows.groupBy("day").agg(F.sum("n").alias("n"))

    day = dt.date(2024, 5, 1)
    batches = [[(day, 1)], [], [(None, 5), (day, 2)], [(day, 3)], [(day, 4)], [(day + dt.timedelta(1), 6)]]
    kept = log.BatchLog(spark, os.path.join(scratch, "log"), T.StructType.fromDDL(schema), partition_by=["day"], fold=summed)
    for number, rows in enumerate(batches):
        kept.write(spark.createDataFrame([(day, 1000)], schema), number)  # an attempt that is replayed
        kept.write(spark.createDataFrame(rows, schema), number)
        assert [tuple(r) for r in kept.read_batch(number).sort("n").collect()] == sorted(rows, key=lambda r: r[1])
        before = kept.read(before_batch=number)
        assert before.agg(F.sum("n")).first()[0] == (sum(n for some in batches[:number] for _, n in some) or None)
    assert_same_rows(summed(kept.read()).collect(), [(day, 10), (None, 5), (day + dt.timedelta(1), 6)])
    assert [f.rsplit("=", 1)[1].rsplit("-", 1)[0] for f in kept.folders()] == ["0-3", "4-4", "5-5"]


def test_hourly_funnel_matches_batch(spark, odd, scratch):
    feed = os.path.join(scratch, "events")
    os.makedirs(feed)
    _split(os.path.join(odd, "session_events.parquet"), feed, "received_at", 3)
    got = jobs.run_hourly_funnel(spark, feed, os.path.join(scratch, "out"), files_per_batch=1)
    ev = ShopTables(spark, odd).events.where(F.col("session_id").isNotNull())
    hour = F.date_trunc("hour", F.col("occurred_at").cast("timestamp")).cast("timestamp_ntz")
    want = ev.groupBy(hour.alias("hour_start")).agg(
        F.count_distinct("session_id"),
        *[F.count_distinct(F.when(F.col("event_type") == s, F.col("session_id"))) for s in jobs.STAGES],
    )
    assert_same_rows(got.collect(), want.collect())


def test_payment_alerts_match_batch(spark, odd, scratch):
    feed = os.path.join(scratch, "attempts")
    os.makedirs(feed)
    _split(os.path.join(odd, "payment_attempts.parquet"), feed, "attempted_at", 3)
    got = jobs.run_payment_alerts(spark, feed, os.path.join(scratch, "out"), files_per_batch=1)
    raw = ShopTables(spark, odd).payment_attempts
    want = jobs.alert_rows(jobs.window_counts(raw), min_attempts=1, threshold=0.0)
    loose = jobs.alert_rows(jobs.count_log(spark, os.path.join(scratch, "out")).read(), min_attempts=1, threshold=0.0)
    assert_same_rows(loose.collect(), want.collect())
    assert got.count() == want.where((F.col("attempts") >= 10) & (F.col("failure_rate") >= 0.5)).count()


def test_dispatch_alerts_follow_late_revisions_and_parcels(spark, odd, scratch):
    orders, parcels, out = (os.path.join(scratch, name) for name in ("orders", "parcels", "out"))
    staged = os.path.join(scratch, "staged")
    for folder in (orders, parcels, staged, os.path.join(staged, "o"), os.path.join(staged, "s")):
        os.makedirs(folder)
    # The newest versions and parcels come first, the older ones after a stop.
    versions = _split(os.path.join(odd, "shop_orders.parquet"), os.path.join(staged, "o"), "updated_at", 3)[::-1]
    shipped = _split(os.path.join(odd, "shipments.parquet"), os.path.join(staged, "s"), "shipped_at", 2)[::-1]
    for some, others in ((versions[:1], shipped[:1]), (versions[1:], shipped[1:])):
        for feed, files in ((orders, some), (parcels, others)):
            for f in files:
                os.link(f, os.path.join(feed, os.path.basename(f)))
        alerts = dispatch.run_dispatch_alerts(spark, orders, parcels, out, files_per_batch=1)
    con = duck(odd)
    want = con.execute("""
        with cur as (select * from shop_orders qualify row_number() over (partition by order_id
            order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last, total desc nulls last,
            created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) = 1)
        select order_id, customer_id, total, created_at, created_at + interval 3 day from cur o
        where lower(status) <> 'cancelled' and payment_status = 'paid'
            and created_at + interval 3 day <= (select max(created_at) from cur)
            and not exists (select 1 from shipments s where s.order_id = o.order_id and s.shipped_at <= o.created_at + interval 3 day)
    """).fetchall()
    assert want
    assert_same_rows(alerts.collect(), want)
