"""The streaming jobs run over a folder of raw tables.

Output and progress go under the session's checkpoint directory (shared
storage on a cluster), in one folder per job and source, so the next call
goes on where the last one stopped. Each returns the job's result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import job_dir
from tillroll.streaming import jobs


def table_files(root: str, table: str) -> str:
    """A glob naming the Parquet file or folder of one raw table.

    The file stream source lists a directory, so a table stored as a single
    file is named through a glob whose base is the tables' folder.
    """
    return os.path.join(root, f"{table}.parque[t]")


def session_events_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the session events into a table by event date, each event_id once."""
    return jobs.run_event_ingest(spark, table_files(root, "session_events"), job_dir(spark, "stream-events", root))


def live_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order feed, upserting versions and keeping daily totals current."""
    out = job_dir(spark, "stream-orders", root)
    jobs.run_order_feed(spark, table_files(root, "shop_orders"), out)
    return jobs.daily_revenue_table(spark, out)


def live_funnel_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stream the session events into an hourly funnel of distinct sessions per stage."""
    return jobs.run_hourly_funnel(spark, table_files(root, "session_events"), job_dir(spark, "stream-funnel", root))


def payment_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream payment attempts and flag fifteen-minute windows with unusual failure rates."""
    return jobs.run_payment_alerts(spark, table_files(root, "payment_attempts"), job_dir(spark, "stream-alerts", root))
