"""Streaming jobs over the raw feeds.

Each job reads its feed as a stream of Parquet files with the declared
schema, processes micro-batches with `foreachBatch` into `BatchLog` tables,
and keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. `run_*` helpers run the stream until the available
files are consumed (`availableNow`) and return the job's result table.
"""

from __future__ import annotations

import contextlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import is_live
from tillroll.operators.latest import latest_by
from tillroll.plans.events import EVENT_COLUMNS, FIRST_ARRIVAL_ORDER
from tillroll.plans.orders import ORDER_COLUMNS, VERSION_ORDER
from tillroll.sources.parts import PartTable
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.tables import check_schema
from tillroll.streaming.log import BatchLog

EVENT_SCHEMA = T.StructType(RAW_SCHEMAS["session_events"].fields + [T.StructField("event_date", T.DateType())])
STAGES = ("product_view", "add_to_cart", "begin_checkout", "purchase")


def read_feed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of raw table `table` found at `path` (a folder or file glob)."""
    with contextlib.suppress(AnalysisException):  # a feed may start before its first file
        check_schema(spark, path, table)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Session events: each event_id once, late rows kept, table by event date.


def event_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, os.path.join(out, "events"), EVENT_SCHEMA, partition_by=["event_date"])


def ingest_events_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Keep each new event_id's first arrival; ids stored by earlier batches are dropped."""
    log = event_log(spark, out)
    first = latest_by(batch.select(*EVENT_COLUMNS), ["event_id"], FIRST_ARRIVAL_ORDER, keep_greatest=False)
    # First the stored ids that this batch has, too: a small batch is broadcast for that, so the log isn't shuffled.
    seen = log.read(before_batch=batch_id).select("event_id").join(first.select("event_id"), "event_id", "left_semi")
    fresh = first.join(seen, "event_id", "left_anti").withColumn("event_date", F.to_date("occurred_at"))
    log.write(fresh, batch_id)


def run_event_ingest(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    stream = read_feed(spark, feed_path, "session_events", files_per_batch)
    run_batches(stream, lambda df, bid: ingest_events_batch(spark, out, df, bid), os.path.join(out, "_checkpoint_events"))
    return event_log(spark, out).read().select(*EVENT_SCHEMA.fieldNames())


# Order feed: current state by upsert, and daily totals kept current by deltas.

ORDER_SCHEMA = T.StructType([f for f in RAW_SCHEMAS["shop_orders"].fields])
DAILY_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("live_orders", T.LongType()),
        T.StructField("live_revenue", T.DecimalType(28, 2)),
        T.StructField("failed_payment_orders", T.LongType()),
    ]
)


def version_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, os.path.join(out, "order_versions"), ORDER_SCHEMA)


def delta_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, os.path.join(out, "daily_deltas"), DAILY_DELTA_SCHEMA, fold=_summed_deltas)


def _summed_deltas(deltas: DataFrame) -> DataFrame:
    totals = [f for f in DAILY_DELTA_SCHEMA.fields if f.name != "order_date"]
    return deltas.groupBy("order_date").agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals])


def _contributions(orders: DataFrame, sign: int) -> DataFrame:
    live = is_live("status")
    s = F.lit(sign)
    return orders.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("order_date")).agg(
        (s * F.count(F.lit(1))).alias("orders"),
        (s * F.coalesce(F.sum("total"), F.lit(0))).alias("revenue"),
        (s * F.count_if(live)).alias("live_orders"),
        (s * F.coalesce(F.sum(F.when(live, F.col("total"))), F.lit(0))).alias("live_revenue"),
        (s * F.count_if(F.col("payment_status") == "failed")).alias("failed_payment_orders"),
    )


def upsert_orders_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of order versions and record the change it makes to daily totals.

    The previous state of the batch's orders comes from committed earlier
    batches only, so a replayed batch computes the same delta.
    """
    versions, deltas = version_log(spark, out), delta_log(spark, out)
    incoming = latest_by(batch.select(*ORDER_COLUMNS), ["order_id"], VERSION_ORDER)
    keys = incoming.select("order_id")
    history = versions.read(before_batch=batch_id).select(*ORDER_COLUMNS).join(keys, "order_id", "left_semi")
    before = latest_by(history, ["order_id"], VERSION_ORDER)
    after = latest_by(before.unionByName(incoming), ["order_id"], VERSION_ORDER)
    delta = _contributions(before, -1).unionByName(_contributions(after, 1))
    # Every distinct version is kept, so the log also serves as the order history.
    versions.write(batch.select(*ORDER_COLUMNS).distinct(), batch_id)
    deltas.write(delta, batch_id)


def current_orders_table(spark: SparkSession, out: str) -> DataFrame:
    """The stored current orders: the newest committed version of each order."""
    return latest_by(version_log(spark, out).read().select(*ORDER_COLUMNS), ["order_id"], VERSION_ORDER)


def order_history_table(spark: SparkSession, out: str) -> DataFrame:
    """Type-2 history of every stored version: a newer version closes the previous one's interval."""
    from tillroll.plans.orders import history_from_versions

    stored = version_log(spark, out).read().select(*ORDER_COLUMNS).where(F.col("updated_at").isNotNull()).distinct()
    return history_from_versions(stored)


def daily_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    """Daily totals as the sum of all committed deltas; dates left without orders vanish."""
    return _summed_deltas(delta_log(spark, out).read()).where(F.col("orders") > 0)


def run_order_feed(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None) -> None:
    stream = read_feed(spark, feed_path, "shop_orders", files_per_batch)
    run_batches(stream, lambda df, bid: upsert_orders_batch(spark, out, df, bid), os.path.join(out, "_checkpoint_orders"))


def run_order_merge(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the order feed into a stored table of current orders, and return the table.

    Every batch rewrites only the buckets of its orders. Merging is idempotent, so a batch that is replayed after a stop
    changes nothing.
    """
    from tillroll.plans.refresh import current_orders_store, merge_current_orders

    path = os.path.join(out, "current_orders")
    stream = read_feed(spark, feed_path, "shop_orders", files_per_batch)
    run_batches(stream, lambda df, bid: merge_current_orders(df, path), os.path.join(out, "_checkpoint_merge"))
    return current_orders_store(spark, path).read()


# Hourly funnel: distinct sessions per stage and hour, updated by late events.

PRESENCE_SCHEMA = T.StructType(
    [T.StructField("hour_start", T.TimestampNTZType()), T.StructField("session_id", T.StringType())]
    + [T.StructField(s, T.BooleanType()) for s in STAGES]
)


def presence_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, os.path.join(out, "hour_presence"), PRESENCE_SCHEMA, sort_by=["hour_start"], fold=_reached_stages)


def _reached_stages(presence: DataFrame) -> DataFrame:
    return presence.groupBy("hour_start", "session_id").agg(*[F.bool_or(s).alias(s) for s in STAGES])


def funnel_hours_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Deduplicate the batch's events, then record newly reached (hour, session, stage) flags."""
    ingest_events_batch(spark, out, batch, batch_id)
    fresh = event_log(spark, out).read_batch(batch_id).where(F.col("session_id").isNotNull())
    hour = F.date_trunc("hour", F.col("occurred_at").cast("timestamp")).cast("timestamp_ntz")
    now = _reached_stages(fresh.select(hour.alias("hour_start"), "session_id", *[(F.col("event_type") == s).alias(s) for s in STAGES]))
    # Most of a batch is recent, and the log's files are sorted by hour, so the scan skips what lies outside these.
    low, high = fresh.agg(F.min(hour), F.max(hour)).first()
    earlier = presence_log(spark, out).read(before_batch=batch_id).where(F.col("hour_start").between(low, high))
    earlier = earlier.join(now.select("hour_start", "session_id"), ["hour_start", "session_id"], "left_semi")
    seen = _reached_stages(earlier).withColumnsRenamed({s: f"_was_{s}" for s in STAGES})
    joined = now.join(seen, ["hour_start", "session_id"], "left")
    # Only what this batch adds: a new session-hour, or a stage it newly reaches.
    new_rows = joined.select(
        "hour_start",
        "session_id",
        *[(F.col(s) & ~F.coalesce(F.col(f"_was_{s}"), F.lit(False))).alias(s) for s in STAGES],
        F.col(f"_was_{STAGES[0]}").isNull().alias("_new_session"),
    )
    presence_log(spark, out).write(new_rows.where(F.col("_new_session") | F.greatest(*[F.col(s) for s in STAGES])), batch_id)


def hourly_funnel_table(spark: SparkSession, out: str) -> DataFrame:
    p = presence_log(spark, out).read()
    return p.groupBy("hour_start").agg(
        F.count_distinct("session_id").alias("sessions"),
        *[F.count_distinct(F.when(F.col(s), F.col("session_id"))).alias(f"{s}_sessions") for s in STAGES],
    )


def run_hourly_funnel(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    stream = read_feed(spark, feed_path, "session_events", files_per_batch)
    run_batches(stream, lambda df, bid: funnel_hours_batch(spark, out, df, bid), os.path.join(out, "_checkpoint_funnel"))
    return hourly_funnel_table(spark, out)


# Payment failure alerts: fifteen-minute windows per method.

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("failure_rate", T.DoubleType()),
        T.StructField("top_error_code", T.StringType()),
    ]
)


def window_counts(attempts: DataFrame, minutes: int = 15) -> DataFrame:
    """Per (window, method, error code, failed): counts. Additive, so batches merge by summing."""
    ts = F.col("attempted_at").cast("timestamp")
    failed = F.coalesce(F.lower("status") == "failed", F.lit(False))
    return attempts.where(F.col("attempted_at").isNotNull()).groupBy(
        F.window(ts, f"{minutes} minutes").start.cast("timestamp_ntz").alias("window_start"),
        F.col("method_name").alias("payment_method"),
        failed.alias("failed"),
        F.when(failed, F.col("error_code")).alias("error_code"),
    ).agg(F.count(F.lit(1)).alias("n"))


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def count_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, os.path.join(out, "payment_window_counts"), COUNT_SCHEMA, fold=_summed_counts)


def _summed_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "payment_method", "failed", "error_code").agg(F.sum("n").alias("n"))


def alert_rows(counts: DataFrame, min_attempts: int = 10, threshold: float = 0.5) -> DataFrame:
    """Windows where a method's attempts reach `min_attempts` and its failure rate `threshold`."""
    from tillroll.operators.ranking import top_value

    keys = ["window_start", "payment_method"]
    merged = _summed_counts(counts)
    per = merged.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("n"))), F.lit(0)).cast("bigint").alias("failures"),
    )
    top = top_value(
        merged.where(F.col("failed") & F.col("error_code").isNotNull()).groupBy(*keys, "error_code").agg(F.sum("n").alias("n")),
        keys,
        ["error_code"],
        "n",
    )
    top = top.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("error_code").alias("top_error_code"))
    cond = [per[k].eqNullSafe(top[f"_t_{k}"]) for k in keys]
    rate = F.try_divide(F.col("failures").cast("double"), F.col("attempts").cast("double"))
    return (
        per.join(top, cond, "left")
        .select(*keys, "attempts", "failures", rate.alias("failure_rate"), "top_error_code")
        .where((F.col("attempts") >= min_attempts) & (F.col("failure_rate") >= threshold))
    )


def alerts_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    count_log(spark, out).write(window_counts(batch), batch_id)


def run_payment_alerts(spark: SparkSession, feed_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Count new attempts, write the alerts that follow to the alerts table, by date, and return the table."""
    stream = read_feed(spark, feed_path, "payment_attempts", files_per_batch)
    run_batches(stream, lambda df, bid: alerts_batch(spark, out, df, bid), os.path.join(out, "_checkpoint_alerts"))
    alerts = PartTable(spark, os.path.join(out, "payment_alerts"), ALERT_SCHEMA)
    alerts.replace_changed(alert_rows(count_log(spark, out).read()), F.to_date("window_start"))
    return alerts.read()
