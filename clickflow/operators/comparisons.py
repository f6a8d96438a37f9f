"""Comparing conversion between weeks and between the variants of an experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import safe_rate
from clickflow.operators.orders import shopper_totals
from clickflow.operators.segments import is_purchase

COUNTS = ["sessions_before", "sessions", "conversions_before", "conversions"]


def conversion_change_drivers(events: DataFrame) -> DataFrame:
    """Each week's change in conversion, split by traffic source into a mix and a rate effect.

    A session counts once, in the week and source of its first row.  ``mix_effect`` is what a source's larger or
    smaller share of the sessions changed, ``rate_effect`` what its own conversion changed; over all
    sources both add up to the change of the week's conversion rate.  Weeks follow only a week with sessions.
    """
    source = F.col("traffic_source")
    first = F.min(F.struct("event_time", "event_id", source.isNull().alias("unknown"), source))
    sessions = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(first.alias("first"), F.bool_or(is_purchase()).alias("converted"))
    )
    weekly = sessions.groupBy(
        F.trunc(F.to_date("first.event_time"), "week").alias("week"), F.col("first.traffic_source").alias("traffic_source")
    ).agg(F.count("*").alias("n"), F.count_if(F.coalesce("converted", F.lit(False))).alias("c"))
    # Every count serves its own week and, as the count before, the next one.
    none = F.lit(0).cast("long")
    own = F.struct("week", none.alias("sessions_before"), F.col("n").alias("sessions"), none.alias("conversions_before"), F.col("c").alias("conversions"))
    after = F.struct(
        F.date_add("week", 7).alias("week"), F.col("n").alias("sessions_before"), none.alias("sessions"), F.col("c").alias("conversions_before"), none.alias("conversions")
    )
    paired = weekly.select("traffic_source", F.inline(F.array(own, after)))
    paired = paired.groupBy("week", "traffic_source").agg(*[F.sum(c).alias(c) for c in COUNTS])

    whole = {c: F.sum(c).over(Window.partitionBy("week")) for c in COUNTS}
    compared = paired.select("*", *[total.alias(f"all_{c}") for c, total in whole.items()])
    compared = compared.where((F.col("all_sessions_before") > 0) & (F.col("all_sessions") > 0))
    week_before = F.col("all_conversions_before") / F.col("all_sessions_before")
    before = F.when(F.col("sessions_before") > 0, F.col("conversions_before") / F.col("sessions_before")).otherwise(week_before)
    share, share_before = F.col("sessions") / F.col("all_sessions"), F.col("sessions_before") / F.col("all_sessions_before")
    return compared.select(
        "week",
        "traffic_source",
        *COUNTS,
        ((share - share_before) * (before - week_before)).alias("mix_effect"),
        F.when(F.col("sessions") > 0, share * (safe_rate("conversions", "sessions") - before)).otherwise(0.0).alias("rate_effect"),
    )


CONTROL, TREATMENT = "control", "treatment"
METRICS = ["converted", "revenue", "sessions"]
#: A difference of more than so many standard errors is significant (95 per cent, two-sided).
SIGNIFICANT_Z = 1.96


def experiment_readout(events: DataFrame, assignment: DataFrame) -> DataFrame:
    """Conversion, revenue and sessions per shopper in both variants, with the uncertainty of each difference.

    ``assignment`` has a row (user_id, variant) for each shopper, variant being control or treatment.  Shoppers
    without one, and assigned shoppers without events, are left out.
    """
    totals = shopper_totals(events).select("user_id", *[F.col(m).cast("double").alias(m) for m in METRICS])
    shoppers = totals.join(assignment.select("user_id", "variant").distinct(), "user_id")
    measures = []
    for variant in (CONTROL, TREATMENT):
        there = F.col("variant") == variant
        measures.append(F.count_if(there).alias(f"{variant}_users"))
        for m in METRICS:
            measures += [F.avg(F.when(there, F.col(m))).alias(f"{variant}_{m}_mean"), F.var_samp(F.when(there, F.col(m))).alias(f"{variant}_{m}_var")]
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            *[F.col(f"{v}_users") for v in (CONTROL, TREATMENT)],
            *[F.col(f"{v}_{m}_mean").alias(f"{v}_mean") for v in (CONTROL, TREATMENT)],
            F.sqrt(F.col(f"control_{m}_var") / F.col("control_users") + F.col(f"treatment_{m}_var") / F.col("treatment_users")).alias("std_error"),
        )
        for m in METRICS
    ]
    read = shoppers.agg(*measures).select(F.inline(F.array(*rows)))
    difference = F.col("treatment_mean") - F.col("control_mean")
    read = read.withColumn("difference", difference).withColumn(
        "z", F.when(F.col("std_error") != 0, F.col("difference") / F.col("std_error"))
    )
    columns = ["metric", "control_users", "treatment_users", "control_mean", "treatment_mean", "difference", "std_error", "z"]
    return read.select(*columns, (F.abs("z") > SIGNIFICANT_Z).alias("significant"))
