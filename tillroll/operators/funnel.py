"""Per-entity stage flags and funnel counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Funnel stages of a web session, as event types, in their usual order.
FUNNEL_STAGES = ("product_view", "add_to_cart", "begin_checkout", "purchase")


def stage_flags(events: DataFrame, key: str, stage: str, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """One row per `key` with a boolean per stage: does it have an event of exactly that type.

    Flags are reduced with `bool_or` in a partial aggregation, so a key with
    millions of events (a monitoring session) collapses on the map side.
    Also returns the key's event count and first and last event time when
    the input has `occurred_at`.
    """
    aggs = [F.bool_or(F.col(stage) == s).alias(s) for s in stages]
    aggs.append(F.count(F.lit(1)).alias("events"))
    if "occurred_at" in events.columns:
        aggs += [F.min("occurred_at").alias("first_event_at"), F.max("occurred_at").alias("last_event_at")]
    return events.groupBy(key).agg(*aggs)


def funnel_counts(flags: DataFrame, by: Sequence[str], stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Entities and entities per stage for each group of `by`."""
    return flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(s)).alias(f"{s}_sessions") for s in stages]
    )
