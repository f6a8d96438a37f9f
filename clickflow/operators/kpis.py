"""Headline KPIs, their export text, per-period changes and report layouts.

There are two overall conversion rates: the funnel's divides a stage by all
sessions, the KPI divides purchasing sessions by first-stage sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import dollars, grouped_count, percent, safe_rate
from clickflow.model import ASSUMED_ORDER_VALUE, FunnelSpec
from clickflow.operators.funnel import count_columns, count_flags, session_flags

_EDGE = ["first_stage_sessions", "conversions"]


def _edge_counts(events: DataFrame, spec: FunnelSpec, by=()) -> DataFrame:
    edge = FunnelSpec(spec.name, (spec.first, spec.last))
    flags, names = session_flags(events, edge, by)
    totals = count_flags(flags, names, by)
    col_of = count_columns(names)
    return totals.select(
        *by,
        "rows",
        F.col(col_of[(spec.first.page, spec.first.action)]).cast("long").alias("first_stage_sessions"),
        F.col(col_of[(spec.last.page, spec.last.action)]).cast("long").alias("conversions"),
    )


def _revenue(conversions, order_value: Decimal):
    return (conversions * F.lit(order_value)).cast("decimal(18,2)")


def kpi_summary(
    events: DataFrame, spec: FunnelSpec, order_value: Decimal = ASSUMED_ORDER_VALUE
) -> DataFrame:
    """First-stage sessions, conversions, their ratio and estimated revenue; no row when empty."""
    counts = _edge_counts(events, spec).where(F.col("rows") > 0)
    return counts.select(
        *_EDGE,
        safe_rate("conversions", "first_stage_sessions").alias("conversion_rate"),
        _revenue(F.col("conversions"), order_value).alias("estimated_revenue"),
    )


def kpi_text(kpis: DataFrame) -> DataFrame:
    """KPIs as export text: grouped counts, a one-decimal percent, a dollar amount."""
    return kpis.select(
        grouped_count("first_stage_sessions").alias("sessions_text"),
        grouped_count("conversions").alias("conversions_text"),
        percent("conversion_rate").alias("rate_text"),
        dollars("estimated_revenue").alias("revenue_text"),
    )


def _relative(now, before):
    return F.when(before != 0, (now.cast("double") - before.cast("double")) / before.cast("double"))


def kpi_period_change(
    events: DataFrame,
    spec: FunnelSpec,
    origin: date = date(2026, 10, 1),
    days: int = 7,
    order_value: Decimal = ASSUMED_ORDER_VALUE,
) -> DataFrame:
    """KPIs per fixed-length period with the change against the period before.

    A session spanning two periods counts in both.  Changes are NULL when
    the period just before has no rows; relative ones also when their base is 0.
    """
    period = F.floor(F.datediff(F.to_date("event_time"), F.lit(origin)) / F.lit(days)).cast("int")
    counts = _edge_counts(events.withColumn("period_index", period), spec, by=["period_index"])
    k = counts.select(
        "period_index",
        F.date_add(F.lit(origin), F.col("period_index") * F.lit(days)).alias("period_start"),
        *_EDGE,
        safe_rate("conversions", "first_stage_sessions").alias("conversion_rate"),
        _revenue(F.col("conversions"), order_value).alias("estimated_revenue"),
    )
    w = Window.orderBy("period_index")
    adjacent = F.lag("period_index").over(w) == F.col("period_index") - 1

    def before(c):
        return F.when(adjacent, F.lag(c).over(w))

    return k.select(
        *k.columns,
        _relative(F.col("first_stage_sessions"), before("first_stage_sessions")).alias("sessions_change"),
        _relative(F.col("conversions"), before("conversions")).alias("conversions_change"),
        _relative(F.col("estimated_revenue"), before("estimated_revenue")).alias("revenue_change"),
        (F.col("conversion_rate") - before("conversion_rate")).alias("rate_change"),
    )


def funnel_layout(funnel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The funnel in its published layout, after the columns ``by``; the first drop cell reads N/A.

    ``Drop_Rate_to_Next`` holds the drop from the previous stage, as the
    published reports always have.
    """
    return funnel.select(
        *by,
        F.col("stage").alias("Stage"),
        F.col("sessions").alias("Sessions"),
        percent("conversion_rate").alias("Conversion_Rate_from_Start"),
        F.coalesce(percent("drop_rate_from_previous"), F.lit("N/A")).alias("Drop_Rate_to_Next"),
    )


def bottleneck_layout(transitions: DataFrame, display: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Stage transitions in the published bottleneck layout; for display, without the numeric rate."""
    layout = transitions.select(
        *by,
        F.col("transition").alias("Transition"),
        F.col("sessions_lost").alias("Sessions_Lost"),
        percent("drop_rate").alias("Drop_Rate"),
        F.col("drop_rate").alias("Drop_Rate_Numeric"),
        F.col("severity").alias("Severity"),
    )
    return layout.drop("Drop_Rate_Numeric") if display else layout
