"""Structured Streaming jobs that keep exact all-time counts and stores current.

Exact distinct-session counts on a stream are kept as Spark state: each
event is turned into *counter rows* ``(key..., session_id)``, and the state
remembers in which batch each of them was first seen.  New ones are added to
the stored counts.  Counter rows are aggregated before the shuffle, so a
session with very many events sends one row per task.  Nothing is dropped for
lateness -- there is no watermark -- so the state holds one entry per (counter,
session) for good; use the RocksDB state store provider for large streams.  A
checkpoint makes every query resume after a stop without losing or double
counting a batch.

Results leave each micro-batch through ``foreachBatch`` as a new committed
version (``clickflow.sources.storage``) keyed by the batch id, so a replayed
batch is skipped rather than written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from clickflow.functions.text import safe_rate
from clickflow.model import EVENT_COLUMNS, EVENT_SCHEMA, FunnelSpec
from clickflow.operators import funnel as fn
from clickflow.operators import kpis, segments
from clickflow.operators.orders import decoded
from clickflow.operators.segments import is_purchase
from clickflow.plans.store_jobs import REPORT_CSV, run_reports
from clickflow.sources import landed, storage

DEFAULT_TRIGGER = "60 seconds"
ALL_SESSIONS = 0
SEEN = -1


def read_event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Event files (Parquet, the store's schema) arriving in a folder, as a stream."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**trigger) if trigger else w.trigger(processingTime=DEFAULT_TRIGGER)
    return w.start()


# --- counters ---------------------------------------------------------------


def stage_counters(events: DataFrame, spec: FunnelSpec, by: list[Column] | None = None) -> DataFrame:
    """Counter rows ``(by..., stage_index, session_id)``.

    Stage 0 holds every non-NULL session; stage k a session with an event
    matching stage k; a ``SEEN`` row with a NULL session marks that the
    group exists at all.
    """
    by = by or []
    entries = [F.struct(F.lit(SEEN).alias("stage_index"), F.lit(None).cast("string").alias("session_id"))]
    entries.append(F.struct(F.lit(ALL_SESSIONS).alias("stage_index"), F.col("session_id").alias("session_id")))
    for s in spec.stages:
        entries.append(
            F.struct(F.lit(s.index).alias("stage_index"), F.when(s.matches(), F.col("session_id")).alias("session_id"))
        )
    exploded = events.select(*by, F.inline(F.array(*entries)))
    return exploded.where(F.col("session_id").isNotNull() | (F.col("stage_index") == SEEN))


def segment_counters(events: DataFrame) -> DataFrame:
    """Counter rows ``(dimension, segment_value, measure, session_id)``."""
    fanned = segments.by_dimension(events)
    sid = F.col("session_id")
    rows = fanned.select(
        "dimension",
        "segment_value",
        F.inline(
            F.array(
                F.struct(F.lit("seen").alias("measure"), F.lit(None).cast("string").alias("session_id")),
                F.struct(F.lit("sessions").alias("measure"), sid.alias("session_id")),
                F.struct(F.lit("conversions").alias("measure"), F.when(is_purchase(), sid).alias("session_id")),
            )
        ),
    )
    return rows.where(F.col("session_id").isNotNull() | (F.col("measure") == "seen"))


def memberships(counters: DataFrame) -> DataFrame:
    """Distinct counter rows touched by each trigger; ``_new`` is true in the first trigger that sees one."""
    seen = counters.withColumn("_batch_time", F.current_timestamp()).groupBy(*counters.columns)
    touched = seen.agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
    return touched.select(*counters.columns, (F.col("_first") == F.col("_last")).alias("_new"))


# --- published snapshots ------------------------------------------------------


def add_new_sessions(batch: DataFrame, root: str, name: str, version: str) -> None:
    """Add a batch's new memberships to the stored counts per key; a replayed batch adds nothing."""
    spark = batch.sparkSession
    if storage.committed(spark, root, name, version):
        return
    keys = [c for c in batch.columns if c not in ("session_id", "_new")]
    counts = batch.where("_new").groupBy(*keys).agg(F.count("session_id").alias("sessions"))
    try:
        stored = storage.read_latest(spark, root, name)
        counts = stored.unionByName(counts).groupBy(*keys).agg(F.sum("sessions").alias("sessions"))
    except FileNotFoundError:
        pass
    storage.write_version(counts, root, name, version)


def publish_counts(members: DataFrame, root: str, name: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After each trigger, write the count table with the trigger's new sessions as a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_new_sessions(batch, root, name, _version(batch_id))

    return _start(members.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def live_stage_counts(stream: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Exact all-time sessions in total (stage 0) and per stage."""
    return memberships(stage_counters(stream, spec))


def live_segment_counts(stream: DataFrame) -> DataFrame:
    """Exact all-time sessions and conversions per device and traffic-source value."""
    return memberships(segment_counters(stream))


def live_daily_counts(stream: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Exact sessions per event date and stage; late events update past dates."""
    return memberships(stage_counters(stream, spec, [F.to_date("event_time").alias("event_date")]))


def stage_count_table(spark: SparkSession, counts: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Nine rows from stored stage counts: stage 0 (all sessions) and each stage, zero-filled."""
    stages = spark.createDataFrame(
        [(i,) for i in [ALL_SESSIONS, *[s.index for s in spec.stages]]], "stage_index int"
    )
    got = counts.where(F.col("stage_index") != SEEN).select("stage_index", "sessions")
    return stages.join(got, "stage_index", "left").select(
        "stage_index", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions")
    )


def segment_count_table(counts: DataFrame) -> DataFrame:
    """One row per (dimension, segment_value) with sessions and conversions."""
    return counts.groupBy("dimension", "segment_value").agg(
        F.coalesce(F.sum(F.when(F.col("measure") == "sessions", F.col("sessions"))), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.sum(F.when(F.col("measure") == "conversions", F.col("sessions"))), F.lit(0))
        .cast("long")
        .alias("conversions"),
    )


def daily_count_table(spark: SparkSession, counts: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per event date with any row and per stage: sessions and all_sessions, zero-filled."""
    dates = counts.where(F.col("stage_index") == SEEN).select("event_date").distinct()
    alls = counts.where(F.col("stage_index") == ALL_SESSIONS).select(
        "event_date", F.col("sessions").alias("all_sessions")
    )
    got = counts.where(F.col("stage_index") > 0).select("event_date", "stage_index", "sessions")
    grid = dates.select("event_date", F.explode(F.array(*[F.lit(s.index) for s in spec.stages])).alias("stage_index"))
    return (
        grid.join(got, ["event_date", "stage_index"], "left")
        .join(alls, "event_date", "left")
        .select(
            "event_date",
            "stage_index",
            F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
            F.coalesce(F.col("all_sessions"), F.lit(0)).cast("long").alias("all_sessions"),
        )
    )


# --- first arrivals -------------------------------------------------------------


def first_arrivals(stream: DataFrame, key: str, keep: list[str], tie: list[str]) -> DataFrame:
    """Per key, the first-arriving copy (earliest ingested_at, then ``tie``).

    Streaming aggregation in update mode: each trigger emits the keys it
    touched; ``_new`` is true for keys first seen in that trigger (their
    first and last batch time agree), which lets a sink append each key once.
    """
    order = F.struct(F.col("ingested_at"), *[F.col(c) for c in tie])
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*[F.col(c) for c in keep]), order).alias("_k"),
            F.min("_batch_time").alias("_first"),
            F.max("_batch_time").alias("_last"),
        )
        .select(key, *[F.col("_k")[c].alias(c) for c in keep], (F.col("_first") == F.col("_last")).alias("_new"))
    )


def append_new(
    arrivals: DataFrame, root: str, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append keys first seen in each trigger to an append-only log, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(batch.where(F.col("_new")).drop("_new"), root, name, _version(batch_id))

    return _start(arrivals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


CLEAN_SCHEMA = StructType([EVENT_SCHEMA[c] for c in ["event_id", "ingested_at"]] + [
    EVENT_SCHEMA[c] for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")
])


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Each event_id once, as its first-arriving copy."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]
    return first_arrivals(stream, "event_id", ["ingested_at", *rest], rest)


ORDER_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_date", DateType()),
        StructField("order_total", DecimalType(18, 2)),
    ]
)


def order_stream(stream: DataFrame) -> DataFrame:
    """Converting orders with a numeric total, each event_id once (first arrival)."""
    orders = decoded(stream.where(is_purchase())).withColumn("order_total", F.col("m")["order_total"])
    orders = orders.where(F.col("order_total").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    return first_arrivals(orders, "event_id", ["event_date", "order_total"], ["order_total"])


def order_revenue_table(orders: DataFrame) -> DataFrame:
    return orders.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("order_total").cast("decimal(18,2)").alias("revenue"),
    )


# --- live reports ---------------------------------------------------------------


def live_report_counters(stream: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Stage and segment counters of one query, as ``(kind, k1, k2, session_id)``."""
    st = stage_counters(stream, spec).select(
        F.lit("stage").alias("kind"), F.col("stage_index").cast("string").alias("k1"),
        F.lit(None).cast("string").alias("k2"), "session_id",
    )
    sg = segment_counters(stream).select(
        F.col("dimension").alias("kind"), F.col("segment_value").alias("k1"), F.col("measure").alias("k2"), "session_id"
    )
    return memberships(st.unionByName(sg))


def reports_from_counts(spark: SparkSession, counts: DataFrame, spec: FunnelSpec) -> dict[str, DataFrame]:
    """Funnel, bottleneck and segment reports (numeric and published layouts) from live counts."""
    stage_rows = counts.where(F.col("kind") == "stage").select(
        F.col("k1").cast("int").alias("stage_index"), "sessions"
    )
    table = stage_count_table(spark, stage_rows, spec)
    labels = spark.createDataFrame([(s.index, s.label) for s in spec.stages], "stage_index int, stage string")
    total = table.where(F.col("stage_index") == ALL_SESSIONS).select("sessions").scalar()
    stage_counts = (
        table.where(F.col("stage_index") > 0).join(labels, "stage_index").withColumn("all_sessions", total)
    )
    funnel = fn.with_rates(stage_counts).select(*fn.FUNNEL_COLUMNS)
    trans = fn.transitions(funnel)
    seg_rows = counts.where(F.col("kind") != "stage").select(
        F.col("kind").alias("dimension"), F.col("k1").alias("segment_value"), F.col("k2").alias("measure"), "sessions"
    )
    seg = segment_count_table(seg_rows).withColumn(
        "conversion_rate", safe_rate("conversions", "sessions")
    )
    layout = segments.segment_layout(seg)
    return {
        "funnel_numbers": funnel,
        "funnel": kpis.funnel_layout(funnel),
        "bottlenecks": kpis.bottleneck_layout(trans),
        "device": layout.where(F.col("report") == "device"),
        "traffic_source": layout.where(F.col("report") == "traffic_source"),
    }


def publish_live_reports(
    stream: DataFrame, spec: FunnelSpec, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Republish all four reports after each trigger from exact all-time counts.

    The reports are CSV like those of the batch job, so one reader serves both.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, _version(batch_id)
        add_new_sessions(batch, root, "live_counts", version)
        reports = reports_from_counts(spark, storage.read_latest(spark, root, "live_counts"), spec)
        storage.write_version(reports.pop("funnel_numbers").coalesce(1), root, "funnel_numbers", version)
        for name, report in reports.items():
            storage.write_version(report.coalesce(1), root, name, version, fmt="csv", **REPORT_CSV)

    members = live_report_counters(stream, spec)
    return _start(members.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


# --- landed files as a stream ------------------------------------------------------


def landed_file_stream(
    spark: SparkSession,
    folder: str,
    file_name: Callable[[Column], Column] | None = None,
    landed_at: Callable[[Column], Column] | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed CSV files as a stream of numbered lines with their file's header.

    Each new file is read whole (``wholetext``), so its header and lines
    arrive together and no join is needed.  ``file_name`` and ``landed_at``
    map the file path to the name and landing time to record; by default
    the path itself and the file's modification time.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(folder)
    path = F.col("_metadata.file_path")
    name = file_name(path) if file_name else path
    when = landed_at(path) if landed_at else F.col("_metadata.file_modification_time")
    return landed.file_lines(raw.select(name.alias("file_name"), when.alias("landed_at"), F.col("value")))


def ingest_landed_stream(
    lines: DataFrame, store: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append good events to ``store`` and bad lines to the quarantine, exactly once.

    Two file-sink queries share the source; each file sink commits its
    files per batch in its own log, so a restart resumes without loss or
    duplicate appends.
    """
    parsed = landed.parse_with_header(lines)
    good = landed.good_events(parsed)
    bad = landed.quarantine(parsed)
    q1 = _start(good.writeStream.format("parquet").option("path", store).outputMode("append"), checkpoint + "/good", trigger)
    q2 = _start(
        bad.writeStream.format("parquet").option("path", quarantine_path).outputMode("append"), checkpoint + "/bad", trigger
    )
    return q1, q2


# --- scheduled batch reports ------------------------------------------------------


def schedule_reports(
    spark: SparkSession,
    store: str,
    spec: FunnelSpec,
    root: str,
    checkpoint: str,
    seconds: int = 60,
) -> StreamingQuery:
    """Rerun the batch report job over the whole event store as new event files land.

    A processing-time trigger checks every ``seconds``; a trigger that saw
    new files recomputes the four reports from all stored events (the batch
    job, with its shared session rollup) and publishes them under the
    trigger's batch id, so a replayed trigger is skipped.
    """
    def rerun(batch: DataFrame, batch_id: int) -> None:
        run_reports(spark.read.schema(EVENT_SCHEMA).parquet(store), spec, root, run_id=_version(batch_id))

    arrivals = read_event_stream(spark, store).select("event_id")
    return _start(arrivals.writeStream.foreachBatch(rerun), checkpoint, {"processingTime": f"{seconds} seconds"})
