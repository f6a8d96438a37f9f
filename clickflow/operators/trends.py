"""Conversion over time: by hour of day, daily alerts, weekly cohorts, estimates.

Windows here run over per-day or per-cohort aggregates, never over events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import safe_rate, seconds_between
from clickflow.model import FunnelSpec
from clickflow.operators.orders import orders_with_refunds
from clickflow.operators.segments import is_purchase

# log2 of the register count of the HLL sketches: 2^16 registers give a
# relative standard error near 0.4%, so estimates stay well inside 2%.
SKETCH_LG_K = 16
# Accuracy of the quantile sketch: its rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def hourly_conversion(events: DataFrame) -> DataFrame:
    """Sessions active and sessions purchasing per hour of day, pooled over dates."""
    per = events.groupBy(F.hour("event_time").alias("hour_of_day"), "session_id").agg(
        F.bool_or(is_purchase()).alias("_p")
    )
    has = F.col("session_id").isNotNull()
    return (
        per.groupBy("hour_of_day")
        .agg(
            F.count_if(has).cast("long").alias("sessions"),
            F.count_if(has & F.col("_p")).cast("long").alias("purchase_sessions"),
        )
        .withColumn("conversion_rate", safe_rate("purchase_sessions", "sessions"))
        .withColumn("hour_of_day", F.col("hour_of_day").cast("int"))
    )


def daily_conversion(events: DataFrame) -> DataFrame:
    """Per event date: sessions, purchasing sessions and their ratio."""
    per = events.groupBy(F.to_date("event_time").alias("event_date"), "session_id").agg(
        F.bool_or(is_purchase()).alias("_p")
    )
    has = F.col("session_id").isNotNull()
    return (
        per.groupBy("event_date")
        .agg(F.count_if(has).alias("sessions"), F.count_if(has & F.col("_p")).alias("purchase_sessions"))
        .withColumn("rate", safe_rate("purchase_sessions", "sessions"))
    )


def daily_conversion_alert(
    events: DataFrame, window_days: int = 7, drop: float = 0.25, min_days: int = 3
) -> DataFrame:
    """Days whose conversion rate is well below the mean of the preceding days."""
    daily = daily_conversion(events).withColumn("_day", F.datediff("event_date", F.lit("1970-01-01")))
    w = Window.orderBy("_day").rangeBetween(-window_days, -1)
    scored = daily.select(
        "event_date",
        "rate",
        F.avg("rate").over(w).alias("baseline"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_baseline"),
    )
    return scored.where(
        (F.col("days_in_baseline") >= min_days) & (F.col("rate") < F.col("baseline") * F.lit(1 - drop))
    )


def _monday(ts) -> F.Column:
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Share of each first-week cohort of shoppers active in each later week."""
    active = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", _monday("event_time").alias("week"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    weeks = active.join(cohorts, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counted = weeks.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).cast("long").alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return counted.join(sizes, "cohort_week").withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def cohort_lifetime_value(events: DataFrame, refunds: DataFrame) -> DataFrame:
    """What each weekly shopper cohort has brought in per shopper, net of refunds, by weeks since its first visit.

    Has the rows of ``weekly_cohort_retention``.  A refund corrects the week of its order, whenever it was
    paid, and shoppers who never bought count in the value per shopper.
    """
    shoppers = events.where(F.col("user_id").isNotNull())
    cohorts = shoppers.groupBy("user_id").agg(_monday(F.min("event_time")).alias("cohort_week"))
    offset = (F.datediff(_monday("event_time"), "cohort_week") / 7).cast("int")
    paid_back = F.coalesce(F.sum("cents"), F.lit(0)).cast("decimal(20,0)") / 100
    earned = (
        orders_with_refunds(events, refunds)
        .join(cohorts, "user_id")
        .groupBy("cohort_week", offset.alias("week_offset"))
        .agg(F.count("*").alias("orders"), (F.sum("order_total") - paid_back).cast("decimal(18,2)").alias("net"))
    )
    weeks = weekly_cohort_retention(events).join(earned, ["cohort_week", "week_offset"], "left")
    so_far = Window.partitionBy("cohort_week").orderBy("week_offset")
    net = F.coalesce("net", F.lit(0)).cast("decimal(18,2)")
    return weeks.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        net.alias("net_revenue"),
        F.sum(net).over(so_far).cast("decimal(18,2)").alias("cumulative_revenue"),
    ).withColumn("value_per_shopper", F.col("cumulative_revenue").cast("double") / F.col("cohort_size"))


def _estimate(c, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_stage_sessions(events: DataFrame, spec: FunnelSpec, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct sessions in all and per stage, from mergeable sketches.

    No shuffle of sessions: each task builds HLL sketches (compact while
    small, fixed-size once large) and only the sketches are merged, so the
    cost is one scan however many sessions there are.
    """
    sid = F.col("session_id")
    aggs = [_estimate(sid, lg_k).alias("_s0")] + [
        _estimate(F.when(s.matches(), sid), lg_k).alias(f"_s{s.index}") for s in spec.stages
    ]
    rows = F.inline(
        F.array(
            F.struct(F.lit(0).alias("stage_index"), F.col("_s0").cast("double").alias("sessions_estimate")),
            *[
                F.struct(F.lit(s.index).alias("stage_index"), F.col(f"_s{s.index}").cast("double").alias("sessions_estimate"))
                for s in spec.stages
            ],
        )
    )
    return events.agg(*aggs).select(rows).withColumn("stage_index", F.col("stage_index").cast("int"))


def approx_daily_users(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct shoppers per event date."""
    return events.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.coalesce(_estimate(F.col("user_id"), lg_k), F.lit(0)).cast("double").alias("users_estimate")
    )


def approx_session_duration_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of session duration (last minus first event, in seconds)."""
    durations = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(seconds_between(F.min("event_time"), F.max("event_time")).alias("d"))
    )
    qs = F.percentile_approx("d", list(quantiles), accuracy)
    return durations.agg(qs.alias("_q")).select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("_q").alias("duration_seconds"))
        )
    )


def funnel_by_cohort_week(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The funnel per shopper cohort: the week (Monday) of each shopper's first event.

    Sessions are reduced to (shopper, session) rows with stage flags before
    the cohort is attached, so the join moves one row per session, not per
    event.  A session seen under two shoppers counts in each one's cohort.
    """
    from clickflow.operators.funnel import count_flags, session_flags, stage_rows, with_rates

    users = events.where(F.col("user_id").isNotNull())
    flags, names = session_flags(users, spec, by=["user_id"], extra=[F.min("event_time").alias("_first")])
    cohorts = flags.groupBy("user_id").agg(_monday(F.min("_first")).alias("cohort_week"))
    per_cohort = (
        flags.join(cohorts, "user_id")
        .groupBy("cohort_week", "session_id")
        .agg(F.sum("_rows").alias("_rows"), *[F.bool_or(n).alias(n) for n in names.values()])
    )
    totals = count_flags(per_cohort, names, by=["cohort_week"])
    counts = totals.select("cohort_week", "rows", "all_sessions", stage_rows(spec, names))
    return with_rates(counts, by=["cohort_week"]).select(
        "cohort_week", "stage_index", "stage", "sessions", "all_sessions", "conversion_rate", "drop_rate_from_previous"
    )
