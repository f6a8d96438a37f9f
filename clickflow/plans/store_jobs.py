"""Jobs that write: landed-file ingest, CSV export, store merge and the report run.

Library functions take their input frames and output folders as arguments;
the ``*_report`` wrappers read the stored tables under ``root`` and write
into a fresh folder under the session's checkpoint folder, returning what
they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from clickflow.model import EVENT_SCHEMA, PURCHASE_ACTION, PURCHASE_PAGE, FunnelSpec, Stage, funnel_spec
from clickflow.operators import funnel as fn
from clickflow.functions.text import safe_rate
from clickflow.operators import kpis, segments
from clickflow.sources import csv_store, landed, storage, tables

# --- landed files -> event store -------------------------------------------


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def ingest_landed(lines: DataFrame, store: str, quarantine_path: str) -> None:
    """Append the good events of landed files to ``store``; bad lines to the quarantine.

    A file already in the store (or already quarantined) is skipped, so a
    rerun appends nothing twice; each output is checked against itself, so
    a stop between the two appends is also safe.  The store is created on
    the first run.
    """
    spark = lines.sparkSession
    parsed = landed.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = landed.good_events(parsed)
        bad = landed.quarantine(parsed)
        held = _read_or_none(spark, store)
        if held is not None:
            good = good.join(held.select("file_name").distinct(), "file_name", "left_anti")
        seen_bad = _read_or_none(spark, quarantine_path)
        if seen_bad is not None:
            bad = bad.join(seen_bad.select("file_name").distinct(), "file_name", "left_anti")
        good.write.mode("append").parquet(store)
        bad.write.mode("append").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def landed_file_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed file of the lines table into a new event store; return the store."""
    out = storage.work_dir(spark, "landed")
    store, bad = os.path.join(out, "store"), os.path.join(out, "quarantine")
    ingest_landed(tables.inbound_lines(spark, root), store, bad)
    return spark.read.parquet(store)


def landing_delay_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, good events, bad lines and delay from newest event to landing."""
    return landed.landing_profile(tables.inbound_lines(spark, root))


# --- CSV export -------------------------------------------------------------


def event_store_export_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the event store's CSV form and read it back as text."""
    out = storage.work_dir(spark, "export")
    csv_store.write_events_csv(tables.click_events(spark, root), out)
    return csv_store.read_events_csv(spark, out)


def format_timestamps_report(spark: SparkSession, root: str) -> DataFrame:
    """Every event's time as export text: date, time, a dot and six fraction digits, zone-free."""
    events = tables.click_events(spark, root)
    return events.select("event_id", csv_store.format_timestamp("event_time").alias("timestamp"))


def read_events_csv_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the event store as a headed CSV folder and read it back as typed events."""
    out = os.path.join(storage.work_dir(spark, "csv-read"), "events")
    csv_store.append_events_csv(tables.click_events(spark, root), out)
    return csv_store.read_events(spark, out)


def append_events_csv_report(spark: SparkSession, root: str) -> DataFrame:
    """Append the event store to a new CSV folder in two arrival batches; read it all back."""
    events = tables.click_events(spark, root)
    out = os.path.join(storage.work_dir(spark, "csv-append"), "events")
    first_arrival = events.agg(F.min("ingested_at")).scalar()
    cut = F.timestamp_add("DAY", F.lit(15), first_arrival)
    csv_store.append_events_csv(events.where(F.col("ingested_at") < cut), out)
    csv_store.append_events_csv(events.where(~(F.col("ingested_at") < cut) | F.col("ingested_at").isNull()), out)
    return csv_store.read_events(spark, out)


# --- merge of landed events into the store ----------------------------------


MERGE_COLUMNS = [
    "event_id",
    "file_name",
    "line_no",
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


def merge_candidates(landed_events: DataFrame, held_ids: DataFrame) -> DataFrame:
    """Landed events whose event_id the store does not hold, one copy per id.

    The copy kept is the earliest landed, then the smallest file name, then
    the smallest line number.  ``held_ids`` is a frame of the store's
    event_id values.  The store's ids are first narrowed to those among the
    landed ids with a semi-join whose build side is the landed batch -- Spark
    broadcasts it when its measured size is small, so the store's ids are
    streamed, not shuffled -- and only that narrowed set meets the anti-join.
    """
    keep = [c for c in MERGE_COLUMNS if c != "event_id"]
    first = (
        landed_events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min_by(F.struct(*keep), F.struct("ingested_at", "file_name", "line_no")).alias("_k")
        )
        .select("event_id", *[F.col("_k")[c].alias(c) for c in keep])
    )
    held = held_ids.select("event_id").join(first.select("event_id"), "event_id", "left_semi")
    return first.join(held, "event_id", "left_anti")


def append_new(events: DataFrame, store: str) -> None:
    """Append the events whose event_id ``store`` does not hold yet; the store is created on the first run."""
    held = _read_or_none(events.sparkSession, store)
    if held is not None:
        events = events.join(held.select("event_id"), "event_id", "left_anti").select(*events.columns)
    events.write.mode("append").parquet(store)


def merge_into_store(landed_events: DataFrame, store_parts: list[str], delta: str, run: str | None = None) -> DataFrame:
    """Upsert landed events into a store made of ``store_parts`` plus ``delta``.

    Only events whose id no part holds are appended to ``delta``; stored
    rows never change.  Running it again inserts nothing.  Returns the rows
    appended by this run, those of an earlier attempt with the same ``run`` id included.
    """
    spark = landed_events.sparkSession
    parts = [spark.read.parquet(p).select("event_id") for p in store_parts]
    held_delta = _read_or_none(spark, delta)
    if held_delta is not None:
        parts.append(held_delta.select("event_id"))
    held = parts[0]
    for p in parts[1:]:
        held = held.unionByName(p)
    run = run or storage.new_version()
    inserted = merge_candidates(landed_events, held).withColumn("merge_run", F.lit(run))
    inserted.write.mode("append").parquet(delta)
    return spark.read.parquet(delta).where(F.col("merge_run") == run).select(*MERGE_COLUMNS)


def event_store_merge_report(spark: SparkSession, root: str) -> DataFrame:
    """Merge the good landed events into the event store; return the inserted rows."""
    out = storage.work_dir(spark, "merge")
    parsed = landed.good_events(landed.parse_lines(tables.inbound_lines(spark, root)))
    return merge_into_store(parsed, [tables.table_path(root, tables.CLICK_EVENTS)], os.path.join(out, "delta"))


# --- report run ---------------------------------------------------------------

SUMMARY_SCHEMA = StructType(
    [
        StructField("events", LongType()),
        StructField("sessions", LongType()),
        StructField("purchase_sessions", LongType()),
        StructField("conversion_rate", DoubleType()),
        StructField("top_transition", StringType()),
    ]
)
REPORT_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def session_rollup(events: DataFrame, spec: FunnelSpec) -> tuple[DataFrame, dict[tuple[str, str], str]]:
    """One row per (session, device, traffic source) with rows and stage flags.

    Every report re-aggregates this rollup, which is far smaller than the
    events; segment counts are never added up from it (a session counts in
    every segment it touches).
    """
    stages = list(spec.stages)
    if (PURCHASE_PAGE, PURCHASE_ACTION) not in {(s.page, s.action) for s in stages}:
        stages.append(Stage(0, "", PURCHASE_PAGE, PURCHASE_ACTION))
    pairs = list(dict.fromkeys((s.page, s.action) for s in stages))
    names = {p: f"_reached_{i}" for i, p in enumerate(pairs)}
    rolled = events.groupBy("session_id", "device", "traffic_source").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.bool_or(Stage(0, "", p, a).matches()).alias(n) for (p, a), n in names.items()],
    )
    return rolled, names


def run_reports(events: DataFrame, spec: FunnelSpec, root: str, run_id: str | None = None) -> DataFrame:
    """Write the funnel, bottleneck, device and traffic-source reports; return the run summary.

    Empty input writes nothing and returns no row, leaving earlier reports
    in place.  Reports are published as new committed versions, so readers
    switch to them only once each is completely written.
    """
    spark = events.sparkSession
    if events.limit(1).count() == 0:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    run_id = run_id or storage.new_version()
    rolled, names = session_rollup(events, spec)
    rolled = rolled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_session = rolled.groupBy("session_id").agg(
            F.sum("_rows").alias("_rows"), *[F.bool_or(n).alias(n) for n in names.values()]
        )
        totals = fn.count_flags(per_session, names)
        counts = totals.select("rows", "all_sessions", fn.stage_rows(spec, names))
        funnel = fn.with_rates(counts).select(*fn.FUNNEL_COLUMNS)
        trans = fn.transitions(funnel)
        purchase_flag = names[(PURCHASE_PAGE, PURCHASE_ACTION)]
        dims = rolled.select(
            "session_id",
            F.col(purchase_flag).alias("_p"),
            F.inline(
                F.array(
                    F.struct(F.lit("device").alias("dimension"), F.col("device").alias("segment_value")),
                    F.struct(F.lit("traffic_source").alias("dimension"), F.col("traffic_source").alias("segment_value")),
                )
            ),
        )
        has = F.col("session_id").isNotNull()
        seg = (
            dims.groupBy("dimension", "segment_value", "session_id")
            .agg(F.bool_or("_p").alias("_p"))
            .groupBy("dimension", "segment_value")
            .agg(
                F.count_if(has).cast("long").alias("sessions"),
                F.count_if(has & F.col("_p")).cast("long").alias("conversions"),
            )
            .withColumn("conversion_rate", safe_rate("conversions", "sessions"))
        )
        layout = segments.segment_layout(seg)
        storage.write_version(kpis.funnel_layout(funnel).coalesce(1), root, "funnel", run_id, fmt="csv", **REPORT_CSV)
        storage.write_version(kpis.bottleneck_layout(trans).coalesce(1), root, "bottlenecks", run_id, fmt="csv", **REPORT_CSV)
        for dim in ("device", "traffic_source"):
            storage.write_version(
                layout.where(F.col("report") == dim).coalesce(1), root, dim, run_id, fmt="csv", **REPORT_CSV
            )
        top = fn.rank_bottlenecks(trans).where(F.col("rank") == 1).select(F.col("transition").alias("top_transition"))
        summary = totals.select(
            F.col("rows").cast("long").alias("events"),
            F.col("all_sessions").cast("long").alias("sessions"),
            F.col(fn.count_columns(names)[(PURCHASE_PAGE, PURCHASE_ACTION)]).cast("long").alias("purchase_sessions"),
        ).withColumn("conversion_rate", safe_rate("purchase_sessions", "sessions"))
        summary = summary.select("*", top.select("top_transition").scalar().alias("top_transition"))
        storage.write_version(summary.coalesce(1), root, "summary", run_id)
    finally:
        rolled.unpersist()
    return storage.read_latest(spark, root, "summary")


def report_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch report job over the event store into a fresh report folder."""
    spec = funnel_spec(tables.funnel_steps(spark, root))
    return run_reports(stored_events(spark, root), spec, storage.work_dir(spark, "reports"))


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """The event store; no events when it does not exist yet."""
    try:
        return tables.click_events(spark, root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_events(spark)


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published report (funnel, bottlenecks, device, traffic_source); raises when absent."""
    return storage.read_latest(spark, root, name, fmt="csv", inferSchema="true", **REPORT_CSV)


def empty_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EVENT_SCHEMA)


# --- SQL statements of the same results -----------------------------------

EVENT_STORE_EXPORT_SQL = """
SELECT event_id, session_id, CAST(user_id AS VARCHAR) AS user_id,
  strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS timestamp, page, action, device, traffic_source, metadata
FROM click_events
"""

REPORT_RUN_SQL = """
WITH st AS (SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN click_events e ON e.page = st.page AND e.action = st.action GROUP BY 1, 2),
p AS (
  SELECT stage_index, stage || ' → ' || lead(stage) OVER (ORDER BY stage_index) AS transition,
    CASE WHEN sessions = 0 THEN 0.0
         ELSE (sessions - lead(sessions) OVER (ORDER BY stage_index)) / sessions END AS rate,
    lead(sessions) OVER (ORDER BY stage_index) AS nxt
  FROM c),
top AS (SELECT transition FROM p WHERE nxt IS NOT NULL ORDER BY rate DESC, stage_index LIMIT 1),
s AS (
  SELECT count(*) AS events, count(DISTINCT session_id) AS sessions,
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END) AS ps
  FROM click_events)
SELECT events::BIGINT AS events, sessions::BIGINT AS sessions, ps::BIGINT AS purchase_sessions,
  CASE WHEN sessions > 0 THEN ps / sessions ELSE 0.0 END AS conversion_rate,
  (SELECT transition FROM top) AS top_transition
FROM s WHERE events > 0
"""

READ_EVENTS_CSV_SQL = """
SELECT event_id, session_id, user_id, event_time, page, action, device, traffic_source, metadata,
  CAST(NULL AS TIMESTAMP) AS ingested_at
FROM click_events
"""

APPEND_EVENTS_CSV_SQL = READ_EVENTS_CSV_SQL

FORMAT_TIMESTAMPS_SQL = """
SELECT event_id, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS timestamp FROM click_events
"""
