"""Behaviour models fitted with Spark ML: shopper clusters, purchase propensity, forecasts.

Features are aggregated by Spark (partial aggregates keyed by shopper or
session, so a hot key is reduced before the shuffle) and the models are
Spark ML estimators, which fit on the distributed feature table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.model import PAGES, FunnelSpec
from clickflow.operators.orders import user_rollup
from clickflow.operators.segments import is_purchase

SEED = 42


def shopper_features(events: DataFrame) -> DataFrame:
    """Per shopper: sessions, events, purchasing sessions, revenue (each order once), devices, sources."""
    reach = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("device").cast("int").alias("devices"), F.count_distinct("traffic_source").cast("int").alias("sources"))
    )
    return user_rollup(events).join(reach, "user_id").select(
        "user_id",
        "sessions",
        "events",
        "purchase_sessions",
        F.col("revenue").cast("double").alias("revenue"),
        "devices",
        "sources",
    )


CLUSTER_INPUTS = ["_log_sessions", "_log_events_per_session", "_purchase_rate", "_log_revenue", "devices", "sources"]


def user_clusters(events: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Shoppers grouped into ``k`` behaviour clusters by k-means on scaled features.

    Counts and revenue enter as logarithms, so one crawler does not flatten the differences between shoppers.
    """
    feats = shopper_features(events).select(
        "*",
        F.log1p("sessions").alias("_log_sessions"),
        F.log1p(F.col("events") / F.greatest(F.col("sessions"), F.lit(1))).alias("_log_events_per_session"),
        (F.col("purchase_sessions") / F.greatest(F.col("sessions"), F.lit(1))).cast("double").alias("_purchase_rate"),
        F.log1p("revenue").alias("_log_revenue"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_INPUTS, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="_cluster"),
        ]
    )
    model = pipeline.fit(feats)
    out = model.transform(feats)
    return out.select(
        "user_id",
        F.col("_cluster").cast("int").alias("cluster"),
        "sessions",
        "events",
        "purchase_sessions",
        "revenue",
        "devices",
        "sources",
        vector_to_array("_scaled").alias("features"),
    )


def session_early_features(events: DataFrame, spec: FunnelSpec, early_minutes: int = 2) -> DataFrame:
    """Per session still without a purchase after its first minutes: what it did in them, and its outcome.

    Events are first reduced to one row per (session, minute) with counts and
    flags -- a partial aggregate, so a huge session shrinks to one row per
    minute it was active.  The early window is the session's first
    ``early_minutes`` minutes, whatever the outcome.  Sessions that purchase
    within it are left out: there is nothing left to predict.  The window over a
    session's minute rows is bounded by how long it ran, not by how many
    events it has.
    """
    minute = F.date_trunc("minute", F.col("event_time")).alias("_minute")
    stage_flags = [
        F.max(F.when(s.matches(), 1.0).otherwise(0.0)).alias(f"stage_{s.index}") for s in spec.stages[:-1]
    ]
    page_flags = [F.max(F.when(F.col("page") == p, 1.0).otherwise(0.0)).alias(f"_page_{i}") for i, p in enumerate(PAGES)]
    per_minute = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", minute)
        .agg(
            F.min("event_time").alias("_first"),
            F.count(F.lit(1)).alias("_events"),
            F.sum(F.when(F.col("action") == "add_to_cart", 1.0).otherwise(0.0)).alias("_adds"),
            F.min(F.when(is_purchase(), F.col("event_time"))).alias("_purchase"),
            *stage_flags,
            *page_flags,
        )
    )
    whole = Window.partitionBy("session_id")
    early_end = F.timestamp_add("MINUTE", F.lit(early_minutes), F.min("_minute").over(whole))
    marked = per_minute.select("*", (F.col("_minute") < early_end).alias("_early"), early_end.alias("_early_end"))
    early = F.col("_early")
    feats = marked.groupBy("session_id").agg(
        F.coalesce(F.min("_purchase") < F.min("_early_end"), F.lit(False)).alias("_bought_early"),
        F.min("_first").alias("first_event_time"),
        F.min("_purchase").isNotNull().alias("converted"),
        F.log1p(F.sum(F.when(early, F.col("_events")).otherwise(0))).alias("early_events"),
        sum(F.max(F.when(early, F.col(f"_page_{i}")).otherwise(0.0)) for i in range(len(PAGES))).alias("early_pages"),
        F.sum(F.when(early, F.col("_adds")).otherwise(0.0)).alias("early_adds"),
        *[F.max(F.when(early, F.col(f"stage_{s.index}")).otherwise(0.0)).alias(f"stage_{s.index}") for s in spec.stages[:-1]],
    )
    return feats.where(~F.col("_bought_early")).select(
        "session_id",
        "first_event_time",
        "converted",
        "early_events",
        "early_pages",
        "early_adds",
        *[f"stage_{s.index}" for s in spec.stages[:-1]],
    )


def purchase_propensity(
    events: DataFrame, spec: FunnelSpec, early_minutes: int = 2, holdout_days: int = 7
) -> DataFrame:
    """Purchase probability, from its early events, of each session that did not purchase during them.

    A logistic regression is trained on sessions that started before the
    last ``holdout_days`` of the event store's arrival range (their outcome
    is known) and scores every session; ``in_training`` tells which.
    """
    feats = session_early_features(events, spec, early_minutes)
    inputs = ["early_events", "early_pages", "early_adds", *[f"stage_{s.index}" for s in spec.stages[:-1]]]
    last_arrival = events.agg(F.max("ingested_at")).first()[0]
    if last_arrival is None:
        return feats.select("session_id", "first_event_time", F.lit(None).cast("double").alias("probability"),
                            "converted", F.lit(False).alias("in_training"))
    cutoff = last_arrival - timedelta(days=holdout_days)
    labelled = feats.withColumn("in_training", F.col("first_event_time") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    labelled = labelled.withColumn("_label", F.col("converted").cast("double"))
    assembler = VectorAssembler(inputCols=inputs, outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol="_label", probabilityCol="_prob", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[assembler, lr]).fit(labelled.where(F.col("in_training")))
    scored = model.transform(labelled)
    return scored.select(
        "session_id",
        "first_event_time",
        vector_to_array("_prob")[1].alias("probability"),
        "converted",
        "in_training",
    )


def daily_purchasing_sessions(events: DataFrame) -> DataFrame:
    """Estimated purchasing sessions per event date, with the share of them that has arrived.

    Events reach the store late, so its newest dates are incomplete, and so are
    those before it began to receive.  How late purchases arrive tells what share
    of each date's the store can hold; the count is divided by that share.
    Every date of which a part can have arrived is kept, however small that part and even if it brought no
    purchase; its share tells how much to rely on it.  A date longer before the first arrival than any purchase is known to take, or after
    the last one, comes from a broken clock and has no such part.  The last day of arrivals is still under way, so its arrivals are not counted.
    """
    arrived = F.to_date("ingested_at")
    days = events.agg(F.min(arrived).alias("first"), F.max(arrived).alias("last"))
    first, last = days.select("first").scalar(), days.select("last").scalar()
    purchases = (
        events.where(is_purchase() & F.col("session_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"), "session_id")
        .agg(F.min(arrived).alias("_arrived"))
        .where(F.col("_arrived") < last)
        .groupBy("event_date", F.datediff("_arrived", "event_date").alias("_delay"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    timely = purchases.where((F.col("event_date") >= first) & (F.col("_delay") >= 0))
    # Recent dates cannot show long delays yet, so each delay is set against the purchases of dates old enough to show it.
    none = F.lit(0).cast("long")
    steps = timely.select(F.col("_delay"), "_n", F.col("_n").alias("_change")).unionAll(
        timely.select(F.datediff(last, "event_date"), none, -F.col("_n"))
    )
    steps = steps.groupBy("_delay").agg(F.sum("_n").alias("_late"), F.sum("_change").alias("_change"))
    by_delay = Window.orderBy("_delay")
    steps = steps.withColumn("_part", F.col("_late") / (F.sum("_change").over(by_delay) + 1)).where("_late > 0")
    sooner = F.coalesce(F.product(1 - F.col("_part")).over(by_delay.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    delays = steps.select("_delay", (F.col("_part") * sooner).alias("_n"))
    longest = delays.agg(F.max("_delay").alias("_longest")).select("_longest").scalar()
    delays = delays.agg(F.collect_list(F.struct("_delay", "_n")).alias("_delays")).select("_delays").scalar()
    total = lambda rows: F.aggregate(rows, F.lit(0.0), lambda n, d: n + d["_n"])
    possible = F.filter(
        "_delays",
        lambda d: (d["_delay"] >= F.datediff("_first", "event_date")) & (d["_delay"] < F.datediff("_last", "event_date")),
    )
    dates = days.select(F.explode(F.sequence(F.date_sub("first", longest), F.date_sub("last", 1))).alias("event_date"))
    daily = dates.join(purchases.groupBy("event_date").agg(F.sum("_n").alias("_n")), "event_date", "left")
    daily = daily.select("event_date", F.coalesce("_n", F.lit(0)).alias("_n"), delays.alias("_delays"), first.alias("_first"), last.alias("_last"))
    shares = daily.select("event_date", "_n", F.try_divide(total(possible), total(F.col("_delays"))).alias("arrived_share"))
    return shares.where("arrived_share > 0").select("event_date", (F.col("_n") / F.col("arrived_share")).alias("purchase_sessions"), "arrived_share")


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    dow = F.dayofweek("event_date")
    return df.select(
        "*",
        F.datediff("event_date", origin).cast("double").alias("_t"),
        *[(dow == d).cast("double").alias(f"_dow{d}") for d in range(2, 8)],
    )


def conversion_forecast(events: DataFrame, horizon: int = 7) -> DataFrame:
    """Purchasing sessions per day for the ``horizon`` days after the last arrival.

    A linear trend plus day-of-week effects, fitted by least squares on the
    daily history, where incomplete days weigh less; forecasts are floored at zero.
    """
    history = daily_purchasing_sessions(events)
    spark = events.sparkSession
    first = history.agg(F.min("event_date")).first()[0]
    if first is None:
        return spark.createDataFrame([], "forecast_date date, purchase_sessions double, day_ahead int")
    last = events.agg(F.to_date(F.max("ingested_at"))).first()[0]
    origin = F.lit(first)
    train = _calendar_features(history, origin)
    inputs = ["_t", *[f"_dow{d}" for d in range(2, 8)]]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_x"),
            LinearRegression(featuresCol="_x", labelCol="purchase_sessions", predictionCol="_y", weightCol="arrived_share"),
        ]
    ).fit(train)
    future = spark.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("event_date"), F.col("id").cast("int").alias("day_ahead")
    )
    pred = model.transform(_calendar_features(future, origin))
    return pred.select(
        F.col("event_date").alias("forecast_date"),
        F.greatest(F.col("_y"), F.lit(0.0)).alias("purchase_sessions"),
        "day_ahead",
    )
