"""Parsing landed CSV batch files into typed events, with a quarantine.

A landed file is a header line naming the nine producer fields, in any
order, followed by one event per line.  Lines are handled as rows of a
DataFrame ``(file_name, line_no, line, landed_at)`` -- the shape of a lines
table, or of files read with ``read_landed_files`` -- so parsing is one
distributed pass: each data line is split by Spark's CSV parser with an
explicit nine-column string schema, then bound to names through its file's
header, which is joined in by file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from clickflow.functions.metadata import is_json_object
from clickflow.model import CSV_FIELDS

LINE_COLUMNS = ["file_name", "line_no", "line", "landed_at"]
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
INTEGER_PATTERN = r"^[+-]?\d+$"
_RAW = [f"f{i}" for i in range(len(CSV_FIELDS))]
_CSV_SCHEMA = ", ".join(f"{c} STRING" for c in _RAW) + ", _end STRING, _malformed STRING"
_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "quote": '"', "escape": '"'}

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "event_id",
    "session_id",
    "user_id",
    "event_time",
    "page",
    "action",
    "device",
    "traffic_source",
    "metadata",
    "ingested_at",
]


def read_landed_files(spark: SparkSession, folder: str, landed_at: Column | None = None) -> DataFrame:
    """Landed CSV files as numbered lines carrying their header.

    Each file is read whole (a landed batch is a bounded file) and split
    into lines, so line numbers are exact.  ``landed_at`` defaults to the
    file's modification time.
    """
    files = spark.read.format("text").option("wholetext", "true").load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        (landed_at if landed_at is not None else F.col("_metadata.file_modification_time")).alias("landed_at"),
        "value",
    )
    return file_lines(files)


def _split(line: Column) -> Column:
    """The line's fields, with a field ``end`` added; a quote left open swallows that field."""
    return F.from_csv(F.concat(line, F.lit(",end")), _CSV_SCHEMA, _CSV_OPTIONS)


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def is_filled(line: Column | str) -> Column:
    """False for blank lines, which hold no event."""
    return F.trim(_strip_cr(F.col(line) if isinstance(line, str) else line)) != ""


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files ``(file_name, landed_at, value)`` as numbered lines with their header.

    The result carries ``_header``, the text of the file's first line, so
    lines can be parsed without joining back to the header.
    """
    split = files.select(
        "file_name",
        F.col("landed_at").cast(TimestampNTZType()).alias("landed_at"),
        F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("_lines"),
    )
    return split.select(
        "file_name", "landed_at", F.col("_lines")[0].alias("_header"), F.posexplode("_lines").alias("_pos", "line")
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "landed_at", "_header")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields bound by header name and a ``problem``.

    ``problem`` is NULL for a good line; otherwise one of ``fields``
    (not exactly nine fields, an open quote included), ``timestamp``,
    ``user_id`` or ``metadata``.  Blank lines and header lines give no row.
    The header of each file is its line 1, joined in by file name.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header"))
    return parse_with_header(lines.where(F.col("line_no") > 1).join(headers, "file_name", "left"))


def parse_with_header(lines: DataFrame) -> DataFrame:
    """As ``parse_lines``, for lines that already carry their file's ``_header`` text.

    The header and the line are each split once, inside a generator: the
    optimizer pushes filters and collapses projections through plain
    projections, which would copy the CSV parse into every expression that
    reads a field; it does neither through a generator.
    """
    clean = lines.where(F.col("line_no") > 1).select(
        *LINE_COLUMNS, _strip_cr(F.col("line")).alias("_text"), "_header"
    )
    data = clean.where(is_filled("_text"))
    split = F.struct(
        F.when(F.col("_header").isNotNull(), _split(_strip_cr(F.col("_header")))).alias("_h"),
        _split(F.col("_text")).alias("_r"),
    )
    joined = data.select(*LINE_COLUMNS, F.inline(F.array(split)))

    def field(name: str) -> Column:
        expr = None
        for raw in _RAW:
            cond = F.col("_h")[raw] == F.lit(name)
            expr = F.when(cond, F.col("_r")[raw]) if expr is None else expr.when(cond, F.col("_r")[raw])
        return expr

    named = joined.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        "_h",
        (F.col("_r")["_malformed"].isNull() & F.col("_r")["_end"].eqNullSafe("end")).alias("_whole"),
        *[field(n).alias(f"_{n}") for n in CSV_FIELDS],
    )
    ts_ok = F.col("_timestamp").rlike(TIMESTAMP_PATTERN) & F.col("_timestamp").try_cast(TimestampNTZType()).isNotNull()
    user_id = F.when(F.col("_user_id").rlike(INTEGER_PATTERN), F.col("_user_id").try_cast("bigint"))
    user_ok = F.col("_user_id").isNull() | user_id.isNotNull()
    meta_ok = F.col("_metadata").isNull() | is_json_object("_metadata")
    problem = (
        F.when(~F.col("_whole") | F.col("_h").isNull(), F.lit("fields"))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("timestamp"))
        .when(~F.coalesce(user_ok, F.lit(False)), F.lit("user_id"))
        .when(~F.coalesce(meta_ok, F.lit(False)), F.lit("metadata"))
    )
    return named.select(
        "file_name",
        "line_no",
        "line",
        problem.alias("problem"),
        F.col("_event_id").alias("event_id"),
        F.col("_session_id").alias("session_id"),
        user_id.alias("user_id"),
        F.col("_timestamp").try_cast(TimestampNTZType()).alias("event_time"),
        F.col("_page").alias("page"),
        F.col("_action").alias("action"),
        F.col("_device").alias("device"),
        F.col("_traffic_source").alias("traffic_source"),
        F.col("_metadata").alias("metadata"),
        F.col("landed_at").alias("ingested_at"),
    )


def good_events(parsed: DataFrame) -> DataFrame:
    """Typed events of the good lines, with their source file and line."""
    return parsed.where(F.col("problem").isNull()).select(*PARSED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines: file, line number, text and what was wrong."""
    return parsed.where(F.col("problem").isNotNull()).select("file_name", "line_no", "line", "problem")


def landing_profile(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, good events, bad lines and how late its events landed.

    ``delay_seconds`` is landed_at minus the newest good event_time of the
    file, a measure of how long producers hold events before shipping them.
    """
    parsed = parse_lines(lines)
    good = F.col("problem").isNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        F.count_if(good).cast("long").alias("good_events"),
        F.count_if(~good).cast("long").alias("bad_lines"),
        F.max(F.when(good, F.col("event_time"))).alias("newest_event_time"),
        F.max("ingested_at").alias("landed_at"),
    )
    return per_file.select(
        "file_name",
        "landed_at",
        "data_lines",
        "good_events",
        "bad_lines",
        F.when(F.col("data_lines") > 0, F.col("bad_lines") / F.col("data_lines")).otherwise(F.lit(0.0)).alias("bad_share"),
        "newest_event_time",
        (F.timestamp_diff("MICROSECOND", F.col("newest_event_time"), F.col("landed_at")) / F.lit(1_000_000.0)).alias(
            "delay_seconds"
        ),
    )
