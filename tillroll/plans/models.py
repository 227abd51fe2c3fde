"""Learned reports: late-delivery risk, customer segments, repeat-purchase propensity, Markov attribution.

Training data is built with DataFrame aggregations; fitting uses Spark ML's
distributed estimators, and the only per-group Python is a solve over a
channel-by-channel transition matrix whose size is bounded by the number
of channels.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import days_between, is_live
from tillroll.operators.joins import join_null_safe
from tillroll.operators.sequence import next_in_sequence
from tillroll.session import checkpointed
from tillroll.sources.tables import shop_tables

# Late-delivery risk -----------------------------------------------------------------------------


def late_delivery_risk(source, root: str | None = None, sla_days: int = 5, prior_weight: float = 50.0) -> DataFrame:
    """Probability that each open shipment arrives late, learned from delivered shipments.

    The score is the late rate of the shipment's (carrier, method, region)
    among delivered shipments, shrunk towards its (carrier, method) rate with
    `prior_weight` pseudo-rows, which in turn falls back to the overall rate.
    Each (carrier, method) group's open shipments are then shifted so their
    mean equals the group's observed late rate. Every step is a grouped
    aggregate over delivered shipments, so training grows linearly.
    """
    t = shop_tables(source, root)
    ships = t.shipments.where(F.col("shipped_at").isNotNull())
    train = ships.where(F.col("delivered_at").isNotNull()).withColumn(
        "late", (days_between("delivered_at", "shipped_at") > sla_days).cast("double")
    )
    scored = ships.where(F.col("delivered_at").isNull())
    group = ["carrier", "shipping_method"]
    cell = [*group, "ship_region"]
    overall = train.agg(F.avg("late").alias("p_all"))
    by_group = train.groupBy(*group).agg(F.avg("late").alias("p_group"), F.count(F.lit(1)).alias("n_group"))
    by_cell = train.groupBy(*cell).agg(F.sum("late").alias("late_cell"), F.count(F.lit(1)).alias("n_cell"))

    def score(df: DataFrame) -> DataFrame:
        j = join_null_safe(join_null_safe(df, by_group, group), by_cell, cell).crossJoin(F.broadcast(overall))
        prior = F.coalesce("p_group", "p_all", F.lit(0.0))
        smoothed = (F.coalesce("late_cell", F.lit(0.0)) + F.lit(prior_weight) * prior) / (
            F.coalesce("n_cell", F.lit(0)) + F.lit(prior_weight)
        )
        return j.withColumn("raw_score", smoothed).withColumn("prior", prior)

    s = score(scored)
    shift = s.groupBy(*group).agg((F.first("prior") - F.avg("raw_score")).alias("shift"))
    out = join_null_safe(s, shift, group)
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("raw_score") + F.coalesce("shift", F.lit(0.0))))
    return out.select("shipment_id", p.alias("late_probability"))


# Customer segments ------------------------------------------------------------------------------

SEGMENT_FEATURES = ("orders", "revenue", "sessions", "returns", "recency_days", "aov")


def customer_features(t, as_of: F.Column | None = None) -> DataFrame:
    """Per customer: live orders, revenue, sessions, returned items, days since last order, AOV."""
    live = t.current_orders.where(is_live("status") & F.col("customer_id").isNotNull())
    orders = live.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("revenue"),
        F.max("created_at").alias("last_order_at"),
    )
    latest = live.agg(F.max("created_at").alias("as_of"))
    sessions = t.web_sessions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    owners = t.current_orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull())
    returns = t.return_lines.join(owners, "order_id", "inner").groupBy("customer_id").agg(F.count(F.lit(1)).alias("returns"))
    base = t.shop_customers.select("customer_id")
    j = base.join(orders, "customer_id", "left").join(sessions, "customer_id", "left").join(returns, "customer_id", "left")
    j = j.crossJoin(F.broadcast(latest))
    return j.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("sessions", F.lit(0)).cast("double").alias("sessions"),
        F.coalesce("returns", F.lit(0)).cast("double").alias("returns"),
        F.coalesce(days_between("as_of", "last_order_at"), F.lit(9999)).cast("double").alias("recency_days"),
        F.coalesce(F.try_divide(F.col("revenue"), F.col("orders")), F.lit(0.0)).alias("aov"),
    )


def customer_segments(source, root: str | None = None, k: int = 4, seed: int = 7) -> DataFrame:
    """Behavioural segments of customers from k-means over standardised, log-scaled activity features.

    Each segment is labelled by its centre's dominant trait so the result
    reads without the model: customers get segment, segment_label and the
    features used.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    t = shop_tables(source, root)
    feats = customer_features(t)
    logged = feats.select("customer_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"l_{c}") for c in SEGMENT_FEATURES], *SEGMENT_FEATURES)
    vec = VectorAssembler(inputCols=[f"l_{c}" for c in SEGMENT_FEATURES], outputCol="raw").transform(logged)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    assigned = model.transform(scaled)
    profile = assigned.groupBy("segment").agg(
        F.avg("orders").alias("_o"), F.avg("revenue").alias("_r"), F.avg("recency_days").alias("_rec")
    )
    label = (
        F.when(F.col("_o") < 0.5, F.lit("never_ordered"))
        .when(F.col("_r") >= F.lit(2.0) * F.col("_avg_r"), F.lit("high_value"))
        .when(F.col("_rec") > F.lit(60.0), F.lit("lapsing"))
        .otherwise(F.lit("regular"))
    )
    overall = assigned.agg(F.avg("revenue").alias("_avg_r"))
    labels = profile.crossJoin(overall).select("segment", label.alias("segment_label"))
    return assigned.join(F.broadcast(labels), "segment", "left").select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "segment_label", *SEGMENT_FEATURES
    )


# Repeat-purchase propensity ---------------------------------------------------------------------

HORIZON_DAYS = 30


PROPENSITY_FEATURES = ("f_orders", "f_revenue", "f_sessions", "f_recency", "f_tenure", "f_span")


def customer_activity(t, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each customer's activity at two moments: one horizon before the latest order (`then_`) and right after it (`now_`).

    Both moments come from one pass over orders and sessions. `ordered_since` tells whether a live order lies between them.
    """
    live = t.current_orders.where(is_live("status") & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    latest = live.agg(F.max("created_at").alias("as_of"))
    moments = F.broadcast(
        latest.select(
            (F.col("as_of") - F.make_dt_interval(F.lit(horizon_days))).alias("then_at"),
            (F.col("as_of") + F.make_dt_interval(secs=F.lit(1))).alias("now_at"),
        )
    )

    def until(moment: str, at: str, value: F.Column) -> F.Column:
        return F.when(F.col(at) < F.col(f"{moment}_at"), value)

    orders = live.crossJoin(moments).groupBy("customer_id").agg(
        *[
            total.alias(f"{m}_{name}")
            for m in ("then", "now")
            for name, total in (
                ("orders", F.count(until(m, "created_at", F.lit(1)))),
                ("revenue", F.sum(until(m, "created_at", F.col("total"))).cast("double")),
                ("last_order", F.max(until(m, "created_at", F.col("created_at")))),
                ("first_order", F.min(until(m, "created_at", F.col("created_at")))),
            )
        ],
        F.max(F.col("created_at") >= F.col("then_at")).alias("ordered_since"),
    )
    sessions = t.web_sessions.where(F.col("customer_id").isNotNull()).crossJoin(moments).groupBy("customer_id").agg(
        *[F.count(until(m, "started_at", F.lit(1))).alias(f"{m}_sessions") for m in ("then", "now")]
    )
    customers = t.shop_customers.where(F.col("created_at").isNotNull()).select("customer_id", "created_at")
    return customers.join(orders, "customer_id", "left").join(sessions, "customer_id", "left").crossJoin(moments)


def _snapshot_features(activity: DataFrame, moment: str, *more: F.Column) -> DataFrame:
    """Features of each customer who had signed up before `moment`, from activity strictly before it."""
    at, last, first = (F.col(f"{moment}_{c}") for c in ("at", "last_order", "first_order"))
    revenue = F.coalesce(f"{moment}_revenue", F.lit(0.0))
    return activity.where(F.col("created_at") < at).select(
        "customer_id",
        F.log1p(F.coalesce(f"{moment}_orders", F.lit(0))).alias("f_orders"),
        (F.signum(revenue) * F.log1p(F.abs(revenue))).alias("f_revenue"),  # corrections can leave a negative sum
        F.log1p(F.coalesce(f"{moment}_sessions", F.lit(0))).alias("f_sessions"),
        F.coalesce(days_between(at, last), F.lit(365)).cast("double").alias("f_recency"),
        days_between(at, "created_at").cast("double").alias("f_tenure"),
        F.coalesce(days_between(last, first), F.lit(0)).cast("double").alias("f_span"),
        *more,
    )


def propensity_training_set(t, horizon_days: int = HORIZON_DAYS) -> tuple[DataFrame, DataFrame]:
    """(labelled snapshot one horizon before the latest order, scoring snapshot at the latest order).

    Fitting passes over its rows many times, so the customers' activity is stored once and both snapshots read it.
    """
    activity = checkpointed(customer_activity(t, horizon_days))
    label = F.coalesce("ordered_since", F.lit(False)).cast("double").alias("label")
    return _snapshot_features(activity, "then", label), _snapshot_features(activity, "now")


def fit_propensity(labelled: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(labelled)


def repeat_purchase_propensity(source, root: str | None = None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability per customer of another live order within `horizon_days`.

    A logistic regression is trained on a snapshot taken one horizon before
    the latest order (features from earlier activity, label: a live order
    within the horizon) and applied to features at the latest order.
    """
    from pyspark.ml.functions import vector_to_array

    t = shop_tables(source, root)
    labelled, current = propensity_training_set(t, horizon_days)
    model = fit_propensity(labelled)
    scored = model.transform(current)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("repeat_probability"))


# Markov channel attribution ---------------------------------------------------------------------

START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"


def channel_paths(t) -> DataFrame:
    """Transitions of touch paths: start, channels in time order, then conversion or null.

    A customer's path converts at their last live order and ends there; touches after it form a new path without a
    conversion. Consecutive touches are paired with the day-bucketed sequence operator, so a customer with many touches
    is not one task.
    """
    from tillroll.plans.attribution import customer_touches

    live = t.current_orders.where(is_live("status") & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at")
    )
    touches = customer_touches(t).join(live, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("touched_at") <= F.col("last_order_at"), F.lit(False)).alias("converted"),
        "touched_at",
        "touch_id",
        F.coalesce("channel", F.lit("direct")).alias("channel"),
        F.to_date("touched_at").alias("day"),
    )
    path = ["customer_id", "converted"]
    seq = next_in_sequence(touches, path, ["touched_at", "touch_id"], ["channel"], "day")
    first = touches.groupBy(*path).agg(F.min(F.struct("touched_at", "touch_id", "channel")).alias("f"))
    starts = first.select(F.lit(START).alias("from_state"), F.col("f.channel").alias("to_state"))
    steps = seq.where(F.col("next_channel").isNotNull()).select(F.col("channel").alias("from_state"), F.col("next_channel").alias("to_state"))
    ends = seq.where(F.col("next_channel").isNull()).select(
        F.col("channel").alias("from_state"), F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE)).alias("to_state")
    )
    return starts.unionByName(steps).unionByName(ends)


def _removal_effects(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve the absorbing chain with every channel present, then with each channel removed."""
    channels = sorted(set(pdf["from_state"]) - {START})
    states = [START, *channels]
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    q = np.zeros((n, n))
    r = np.zeros(n)
    totals = pdf.groupby("from_state")["n"].sum()
    for row in pdf.itertuples():
        i = idx[row.from_state]
        p = row.n / totals[row.from_state]
        if row.to_state == CONVERSION:
            r[i] += p
        elif row.to_state in idx:
            q[i, idx[row.to_state]] += p

    def conversion_probability(removed: str | None) -> float:
        qq, rr = q.copy(), r.copy()
        if removed is not None:
            k = idx[removed]
            qq[:, k] = 0.0  # moving into the removed channel ends the path without converting
            qq[k, :] = 0.0
            rr[k] = 0.0
        x = np.linalg.solve(np.eye(n) - qq, rr)
        return float(x[idx[START]])

    base = conversion_probability(None)
    effects = [(c, 1.0 - conversion_probability(c) / base if base > 0 else 0.0) for c in channels]
    total = sum(max(e, 0.0) for _, e in effects)
    conversions = float(pdf.loc[pdf["to_state"] == CONVERSION, "n"].sum())
    rows = []
    for c, e in effects:
        share = max(e, 0.0) / total if total > 0 else None
        rows.append((c, e, share, None if share is None else share * conversions, base))
    return pd.DataFrame(rows, columns=["channel", "removal_effect", "attribution_share", "attributed_conversions", "conversion_probability"])


MARKOV_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("removal_effect", T.DoubleType()),
        T.StructField("attribution_share", T.DoubleType()),
        T.StructField("attributed_conversions", T.DoubleType()),
        T.StructField("conversion_probability", T.DoubleType()),
    ]
)


def markov_channel_attribution(source, root: str | None = None) -> DataFrame:
    """Channel credit from removal effects in a first-order Markov chain of customer touch paths.

    Transitions are counted by Spark; the counted matrix (states squared
    rows at most) is solved in one pandas group, with each channel removed in
    turn. A channel's share is its removal effect over the sum of effects.
    """
    t = shop_tables(source, root)
    counts = channel_paths(t).groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("_all", F.lit(1)).groupBy("_all").applyInPandas(
        lambda pdf: _removal_effects(pdf.drop(columns=["_all"])), MARKOV_SCHEMA
    )
