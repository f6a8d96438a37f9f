"""Conversion by device and traffic source.

Segments belong to events, not sessions: a session counts in every segment
value it touches, but converts only in the segment of its purchase event.
Each report is two hash aggregates -- (segment, session) then segment -- so
the partial aggregate absorbs a hot session before the shuffle.  Device and
traffic-source reports come from one scan: each event is fanned out to one
(dimension, value) row per dimension before the first aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import device_label, percent, safe_rate, source_label
from clickflow.model import PURCHASE_ACTION, PURCHASE_PAGE

DIMENSIONS = ("device", "traffic_source")


def is_purchase(page: str = "page", action: str = "action") -> Column:
    """A converting purchase: the purchase action on the payment page, exactly."""
    return (F.col(page) == F.lit(PURCHASE_PAGE)) & (F.col(action) == F.lit(PURCHASE_ACTION))


def conversion(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group of ``by`` (values as stored, NULL a value of its own):
    sessions touching it, sessions purchasing in it, and their ratio."""
    by = list(by)
    per_session = events.groupBy(*by, "session_id").agg(F.bool_or(is_purchase()).alias("_converted"))
    has_session = F.col("session_id").isNotNull()
    return (
        per_session.groupBy(*by)
        .agg(
            F.count_if(has_session).cast("long").alias("sessions"),
            F.count_if(has_session & F.col("_converted")).cast("long").alias("conversions"),
        )
        .withColumn("conversion_rate", safe_rate("conversions", "sessions"))
    )


def by_dimension(events: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """One (dimension, segment_value) row per event and dimension."""
    fan = F.inline(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment_value"))
                for d in dimensions
            ]
        )
    )
    return events.select("session_id", "page", "action", fan)


def dimension_conversion(events: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Conversion per (dimension, segment_value) for several dimensions in one pass."""
    return conversion(by_dimension(events, dimensions), ["dimension", "segment_value"])


def segment_values(events: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct values of each dimension with their event counts, from one scan."""
    fan = F.inline(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment_value"))
                for d in dimensions
            ]
        )
    )
    return (
        events.select(fan)
        .groupBy("dimension", "segment_value")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def extremes(segments: DataFrame, column: str) -> DataFrame:
    """Best and worst non-NULL segment by conversion rate; ties to the smaller text."""
    known = segments.where(F.col(column).isNotNull())
    rate = F.col("conversion_rate")
    best = F.min_by(F.struct(F.col(column), rate), F.struct(-rate, F.col(column)))
    worst = F.min_by(F.struct(F.col(column), rate), F.struct(rate, F.col(column)))
    picked = known.agg(best.alias("best"), worst.alias("worst"))
    rows = F.inline(
        F.array(
            F.struct(F.lit("best").alias("finding"), F.col("best")[column].alias(column),
                     F.col("best")["conversion_rate"].alias("conversion_rate")),
            F.struct(F.lit("worst").alias("finding"), F.col("worst")[column].alias(column),
                     F.col("worst")["conversion_rate"].alias("conversion_rate")),
        )
    )
    return picked.select(rows).where(F.col(column).isNotNull())


def rank_segments(segments: DataFrame, column: str) -> DataFrame:
    """rank 1 for the best conversion rate, ties to the smaller text; NULL left out.

    The window is unpartitioned, which is fine only because it runs over
    the aggregated segments (a handful of rows), never over events.
    """
    w = Window.orderBy(F.desc("conversion_rate"), F.asc(column))
    known = segments.where(F.col(column).isNotNull())
    return known.select(F.row_number().over(w).cast("int").alias("rank"), *known.columns)


def segment_layout(dim_conversion: DataFrame, display: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Published device and traffic-source layout with labels and percent text; for display, without the numeric rate."""
    label = F.when(F.col("dimension") == "device", device_label("segment_value")).otherwise(
        source_label("segment_value")
    )
    layout = dim_conversion.select(
        *by,
        F.col("dimension").alias("report"),
        "segment_value",
        label.alias("label"),
        "sessions",
        "conversions",
        percent("conversion_rate").alias("conversion_rate_text"),
        "conversion_rate",
    )
    return layout.drop("conversion_rate") if display else layout
