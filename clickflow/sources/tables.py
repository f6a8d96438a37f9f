"""Reading the stored tables of a clickstream warehouse folder.

Every table is one Parquet dataset named after the table under a root
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query consumes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import EVENT_COLUMNS

CLICK_EVENTS = "click_events"
INBOUND_LINES = "inbound_lines"
FUNNEL_STEPS = "funnel_steps"
PUBLISHED_FUNNEL = "published_funnel"
PUBLISHED_BOTTLENECKS = "published_bottlenecks"
PUBLISHED_SEGMENTS = "published_segments"
REFUNDS = "refunds"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def click_events(spark: SparkSession, root: str) -> DataFrame:
    """The event store, in its canonical column order."""
    return read_table(spark, root, CLICK_EVENTS).select(*EVENT_COLUMNS)


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FUNNEL_STEPS)


def inbound_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INBOUND_LINES)


def published_funnel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PUBLISHED_FUNNEL)


def published_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PUBLISHED_BOTTLENECKS)


def published_segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PUBLISHED_SEGMENTS)


def refunds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REFUNDS)
