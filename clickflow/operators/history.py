"""Reports as of every past day, from one pass over the sessions.

A session counts in a stage from the day on which its first matching event arrived.  So the
exact distinct count as of a day is the running sum of first arrivals up to it: no day is
counted again for the days after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import safe_rate
from clickflow.model import FunnelSpec
from clickflow.operators.funnel import FUNNEL_COLUMNS, with_rates
from clickflow.operators.segments import is_purchase

DAY = "report_date"


def arrival_days(events: DataFrame) -> DataFrame:
    """The dates on which any row arrived."""
    return events.select(F.to_date("ingested_at").alias(DAY)).where(F.col(DAY).isNotNull()).distinct()


def first_arrivals(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per session, device and traffic source: the days of the first event, stage events and purchase.

    Columns ``seen``, ``purchased`` and one ``stage_<index>`` for each stage, NULL where there is none.
    Both histories are made from this frame, which is far smaller than the events.
    """
    day = F.to_date("ingested_at")
    stages = [F.min(F.when(s.matches(), day)).alias(f"stage_{s.index}") for s in spec.stages]
    return (
        events.where(F.col("ingested_at").isNotNull())
        .groupBy("session_id", "device", "traffic_source")
        .agg(F.min(day).alias("seen"), F.min(F.when(is_purchase(), day)).alias("purchased"), *stages)
    )


def _running(count: Column | str, *by: str) -> Column:
    """The sum up to each row's day; the window holds a row a day."""
    return F.sum(count).over(Window.partitionBy(*by).orderBy(DAY)).cast("long")


def funnel_history(arrivals: DataFrame, days: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The funnel as of each of ``days``, with all_sessions."""
    columns = {0: "seen"} | {s.index: f"stage_{s.index}" for s in spec.stages}
    sessions = (
        arrivals.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(*[F.min(c).alias(c) for c in columns.values()])
    )
    firsts = sessions.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("stage_index"), F.col(c).alias(DAY)) for i, c in columns.items()]))
    )
    new = firsts.where(F.col(DAY).isNotNull()).groupBy("stage_index", DAY).agg(F.count("*").alias("new"))
    labels = {0: None} | {s.index: s.label for s in spec.stages}
    every = days.select(
        DAY, F.inline(F.array(*[F.struct(F.lit(i).alias("stage_index"), F.lit(s).alias("stage")) for i, s in labels.items()]))
    )
    counts = every.join(new, ["stage_index", DAY], "left").select(
        DAY, "stage_index", "stage", _running(F.coalesce("new", F.lit(0)), "stage_index").alias("sessions")
    )
    whole = F.max(F.when(F.col("stage_index") == 0, F.col("sessions"))).over(Window.partitionBy(DAY))
    counts = counts.withColumn("all_sessions", whole).where(F.col("stage_index") > 0)
    return with_rates(counts, [DAY]).select(DAY, *FUNNEL_COLUMNS[:3], "all_sessions", *FUNNEL_COLUMNS[3:])


def segment_history(arrivals: DataFrame, days: DataFrame) -> DataFrame:
    """Conversion per device and traffic source as of each of ``days``, from a segment's first event on."""
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment_value")) for d in ("device", "traffic_source")]
    segment = ["dimension", "segment_value"]
    sessions = (
        arrivals.select("session_id", "seen", "purchased", F.inline(F.array(*values)))
        .groupBy(*segment, "session_id")
        .agg(F.min("seen").alias("seen"), F.min("purchased").alias("purchased"))
    )
    counts = F.col("session_id").isNotNull().cast("long")
    none = F.lit(0).cast("long")
    steps = F.array(
        F.struct(F.col("seen").alias(DAY), counts.alias("sessions"), none.alias("conversions")),
        F.struct(F.col("purchased").alias(DAY), none.alias("sessions"), counts.alias("conversions")),
    )
    new = sessions.select(*segment, F.inline(steps)).where(F.col(DAY).isNotNull())
    new = new.groupBy(*segment, DAY).agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))
    # Every segment gets a row on each later day, whether or not anything new arrived for it.
    all_days = days.agg(F.collect_set(DAY)).scalar()
    starts = new.groupBy(*segment).agg(F.min(DAY).alias("start"))
    later = starts.select("*", F.explode(all_days).alias(DAY)).where(F.col(DAY) >= F.col("start"))
    later = later.select(*segment, DAY, none.alias("sessions"), none.alias("conversions"))
    daily = new.unionByName(later).groupBy(*segment, DAY).agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))
    running = daily.select(DAY, *segment, *[_running(c, *segment).alias(c) for c in ("sessions", "conversions")])
    return running.withColumn("conversion_rate", safe_rate("conversions", "sessions"))
