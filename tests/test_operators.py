"""Operators against brute-force formulations on small rows built here, odd cases included."""

import datetime as dt
import random

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillroll.functions.columns import age_in_years, default_tier_labels, seconds_between, tier_label
from tillroll.operators.allocation import allocate_pro_rata
from tillroll.operators.latest import latest_by
from tillroll.operators.ranks import global_row_number, ntile_from_rank
from tillroll.operators.sequence import asof_rollup, next_in_sequence

T0 = dt.datetime(2026, 1, 1)


def _events(n, keys, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice(keys)
        ts = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 6), minutes=rnd.choice([0, 0, 30]))
        rows.append((i, k, ts, rnd.choice(["a", "b", None])))
    return rows


def test_asof_rollup_matches_pairwise(spark):
    # Customer 1 is hot; NULL customers and times occur; ties in time are common.
    lefts = _events(300, [1, 1, 1, 2, 3, None], 1) + [(1000, 1, None, None)]
    rights = _events(400, [1, 1, 2, 4, None], 2) + [(2000, 2, None, "z")]
    left = spark.createDataFrame(lefts, "lid long, k long, t timestamp_ntz, x string")
    right = spark.createDataFrame(rights, "rid long, k long, t timestamp_ntz, ch string")
    got = asof_rollup(
        left, right.withColumnRenamed("t", "rt"), ["k"], "t", "rt", F.struct("rt", "rid", "ch"), "max", "best"
    ).select("lid", "best.rid")
    cnt = asof_rollup(left, right.withColumnRenamed("t", "rt"), ["k"], "t", "rt", None, "count", "n").select("lid", "n")
    expect_best, expect_n = [], []
    for lid, k, t, _ in lefts:
        cands = [r for r in rights if k is not None and t is not None and r[1] == k and r[2] is not None and r[2] <= t]
        best = max(cands, key=lambda r: (r[2], r[0]))[0] if cands else None
        expect_best.append((lid, best))
        expect_n.append((lid, len(cands)))
    assert_same_rows(got.collect(), expect_best)
    assert_same_rows(cnt.collect(), expect_n)


def test_next_in_sequence_matches_window(spark):
    rows = _events(500, [1, 1, 1, 1, 2, 3], 3)
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, x string").withColumn("d", F.to_date("t"))
    got = next_in_sequence(df, ["k"], ["t", "id"], ["id"], "d").select("id", "next_id")
    w = W.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lead("id").over(w).alias("next_id"))
    assert_same_rows(got.collect(), want.collect())


def test_global_row_number_and_ntile(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3, None])) for i in range(997)]
    df = spark.createDataFrame(rows, "id long, v long")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = global_row_number(df, order, "r", partitions=7)
    want = df.select("id", F.row_number().over(W.orderBy(*order)).alias("r"))
    assert_same_rows(got.select("id", "r").collect(), want.collect())
    tiles = got.select("id", ntile_from_rank(F.col("r"), F.lit(997), 5).alias("t"))
    want_tiles = df.select("id", F.ntile(5).over(W.orderBy(*order)).alias("t"))
    assert_same_rows(tiles.collect(), want_tiles.collect())


def test_latest_by_is_order_independent(spark):
    rows = [(1, 5, "b", None), (1, 5, "b", "x"), (1, 3, "z", "q"), (2, None, "a", "a"), (2, None, "b", None)]
    df = spark.createDataFrame(rows, "k long, v long, s string, r string")
    got = latest_by(df, ["k"], ["v", "s"])
    assert_same_rows(got.collect(), [(1, 5, "b", "x"), (2, None, "b", None)])
    again = latest_by(df.unionByName(df).repartition(3), ["k"], ["v", "s"])
    assert_same_rows(again.collect(), got.collect())


def test_allocation_conserves_amounts(spark):
    lines = spark.createDataFrame(
        [(1, "A", 60.0), (1, "B", 40.0), (2, "C", 0.0), (3, "D", None), (3, "E", 10.0)], "o long, p string, w double"
    )
    amounts = spark.createDataFrame([(1, 10.0), (1, 15.0), (2, 5.0), (3, 4.0), (9, 7.0)], "o long, a double")
    got = {r.p: r.allocated for r in allocate_pro_rata(lines, amounts, "o", "w", "a").collect()}
    assert abs(got["A"] - 15.0) < 1e-9 and abs(got["B"] - 10.0) < 1e-9
    assert got["C"] is None and got["D"] is None and abs(got["E"] - 4.0) < 1e-9


def test_tiers_and_ages(spark):
    labels = default_tier_labels((1000, 5000, 20000))
    assert labels == ["0-999", "1000-4999", "5000-19999", "20000+"]
    df = spark.createDataFrame([(999.99,), (1000.0,), (5000.0,), (20000.0,), (None,), (-5.0,)], "v double")
    got = [r[0] for r in df.select(tier_label("v", (1000, 5000, 20000), labels)).collect()]
    assert got == ["0-999", "1000-4999", "5000-19999", "20000+", "0-999", "0-999"]
    d = spark.createDataFrame([(dt.date(2000, 7, 1),), (dt.date(2000, 7, 2),), (dt.date(2004, 2, 29),)], "d date")
    ages = [r[0] for r in d.select(age_in_years("d", F.lit(dt.date(2026, 7, 1)))).collect()]
    assert ages == [26, 25, 22]


def test_durations_ignore_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    night = [(dt.datetime(2026, 3, 8, 0, 30), dt.datetime(2026, 3, 8, 4, 30, 0, 250_000)), (None, dt.datetime(2026, 3, 8))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(night, "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(seconds_between("b", "a")).collect()] == [4 * 3600 + 0.25, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
