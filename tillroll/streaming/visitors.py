"""Distinct visitors over rolling spans, from one small sketch for each day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import job_dir
from tillroll.sources.parts import PartTable
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs
from tillroll.streaming.queries import table_files

# 2**14 counters a day: an error of about 0.8 %, in 16 KB or less.
PRECISION = 14
SPANS = (7, 28)
SKETCHES = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("visitors", T.BinaryType())])


def sketch_table(spark: SparkSession, out: str) -> PartTable:
    return PartTable(spark, os.path.join(out, "daily_visitors"), SKETCHES)


def daily_sketches(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """A sketch of each day's visitors: customers, or sessions where the customer isn't known."""
    seen = events.where(F.col("occurred_at").isNotNull()).select(F.to_date("occurred_at").alias("event_date"), "session_id").distinct()
    known = sessions.where(F.col("customer_id").isNotNull()).select("session_id", "customer_id")
    customer = F.concat(F.lit("customer "), F.col("customer_id").cast("string"))
    visitor = F.coalesce(customer, F.concat(F.lit("session "), "session_id"))
    return seen.join(known, "session_id", "left").groupBy("event_date").agg(F.hll_sketch_agg(visitor, PRECISION).alias("visitors"))


def rolling_visitors(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """visitors_<n> for every day: its visitors and those of the n - 1 days before, each once. NULL for spans that begin
    before the first day."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ahead")
    reached = sketches.select("event_date", "visitors", ahead).select(F.date_add("event_date", "ahead").alias("event_date"), "visitors", "ahead")
    merged = reached.groupBy("event_date").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("visitors")))).alias(f"_{n}") for n in spans)
    )
    first = sketches.agg(F.min("event_date").alias("first"))
    days = merged.join(sketches.select("event_date"), "event_date", "left_semi").crossJoin(F.broadcast(first))
    return days.select("event_date", *(F.when(F.date_sub("event_date", n - 1) >= F.col("first"), F.col(f"_{n}")).alias(f"visitors_{n}") for n in spans))


def run_visitor_sketches(spark: SparkSession, feed_path: str, sessions: DataFrame, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Add new events to the stored sketches of their days, and return the sketches.

    Every event is read once; those that arrive late join the sketch of the day on which they happened. Adding a visitor
    twice changes nothing, so neither repeated rows nor a replayed batch do.
    """
    table = sketch_table(spark, out)

    def union(rows: DataFrame) -> DataFrame:
        return rows.groupBy("event_date").agg(F.hll_union_agg("visitors").alias("visitors"))

    def add(batch: DataFrame, batch_id: int) -> None:
        table.merge(daily_sketches(batch, sessions), "event_date", union)

    jobs.run_batches(jobs.read_feed(spark, feed_path, "session_events", files_per_batch), add, os.path.join(out, "_checkpoint_visitors"))
    return table.read()


def rolling_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors over the last 7 and 28 days, for every day with events."""
    sessions = read_table(spark, root, "web_sessions")
    return rolling_visitors(run_visitor_sketches(spark, table_files(root, "session_events"), sessions, job_dir(spark, "stream-visitors", root)))
