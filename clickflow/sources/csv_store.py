"""The event store's CSV form, and the report files, written and read back.

CSV fields holding commas, quotes or line breaks are quoted with doubled
quotes on write and read (``escape='"'``; Spark's default backslash escape
would corrupt JSON text).  NULL is written as an empty field and read back
as NULL.  Timestamps are rendered without any time zone: the date and time
come from the zoneless value's text form and the six fraction digits from
its microseconds.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickflow.model import CSV_FIELDS, EVENT_SCHEMA
from clickflow.operators.sequences import epoch_micros
from clickflow.sources import storage

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT = "events_csv"


def format_timestamp(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' then a dot and exactly six fraction digits."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.lpad(F.pmod(epoch_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.when(ts.isNotNull(), F.concat(F.substring(ts.cast("string"), 1, 19), F.lit("."), fraction))


def to_csv_layout(events: DataFrame) -> DataFrame:
    """Events as the producer's nine text fields, in the producer's order."""
    return events.select(
        "event_id",
        "session_id",
        F.col("user_id").cast("string").alias("user_id"),
        format_timestamp("event_time").alias("timestamp"),
        "page",
        "action",
        "device",
        "traffic_source",
        "metadata",
    )


def write_events_csv(events: DataFrame, root: str) -> str | None:
    """Replace the CSV form of the event store with ``events`` (a new committed version)."""
    return storage.write_version(to_csv_layout(events), root, EXPORT, fmt="csv", **CSV_OPTIONS)


TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in CSV_FIELDS])


def read_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """The latest CSV form of the event store, every field as text."""
    return storage.read_latest(
        spark, root, EXPORT, fmt="csv", schema=TEXT_SCHEMA, enforceSchema="false", **CSV_OPTIONS
    )


TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_log = logging.getLogger(__name__)


def typed_events(text: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The producer's text fields as typed events.

    ``user_id`` becomes BIGINT and ``timestamp`` becomes ``event_time`` by
    the producer's format; text that is not a valid time is an error (ANSI
    mode), not a silent NULL.  ``metadata`` stays JSON text.
    """
    return text.select(
        "event_id",
        "session_id",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.to_timestamp_ntz(F.col("timestamp"), F.lit(TIMESTAMP_FORMAT)).alias("event_time"),
        "page",
        "action",
        "device",
        "traffic_source",
        "metadata",
        (ingested_at if ingested_at is not None else F.lit(None)).cast("timestamp_ntz").alias("ingested_at"),
    )


def read_events(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """A headed event CSV (file or folder) as typed events.

    The header must name the nine producer fields in the producer's order
    (``enforceSchema=false`` makes a reordered file an error rather than a
    silent swap).  With ``missing_ok``, an absent path is an empty table and a
    warning.
    """
    try:
        text = (
            spark.read.options(**CSV_OPTIONS)
            .option("enforceSchema", "false")
            .schema(TEXT_SCHEMA)
            .csv(path)
        )
    except AnalysisException as e:
        if missing_ok and "PATH_NOT_FOUND" in str(e):
            _log.warning("no event file at %s; reading it as empty", path)
            return spark.createDataFrame([], EVENT_SCHEMA)
        raise
    return typed_events(text)


def append_events_csv(events: DataFrame, path: str) -> None:
    """Append a batch to a CSV event folder, creating it if absent; repeats are kept.

    Each append adds new part files, so a reader of the folder sees every batch.
    """
    to_csv_layout(events).write.mode("append").options(**CSV_OPTIONS).csv(path)
