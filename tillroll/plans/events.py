"""Session events, each event_id once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_by

# Among rows repeating one event_id, the smallest of these wins (NULL lowest).
FIRST_ARRIVAL_ORDER = ("received_at", "occurred_at", "event_type", "session_id", "variant_id")

EVENT_COLUMNS = ("event_id", "session_id", "event_type", "variant_id", "occurred_at", "received_at")


def deduplicated_events(raw_events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest arrival, with event_date added.

    Event types and session ids are kept as stored.
    """
    first = latest_by(raw_events.select(*EVENT_COLUMNS), ["event_id"], FIRST_ARRIVAL_ORDER, keep_greatest=False)
    return first.withColumn("event_date", F.to_date("occurred_at"))


def session_events_batch(source, root: str | None = None) -> DataFrame:
    """Batch form of the event ingest: the deduplicated events table."""
    from tillroll.sources.tables import shop_tables

    return shop_tables(source, root).events
