"""Data quality of the event store: repair, profiles, repeats, crawlers, dedup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.metadata import is_json_object
from clickflow.functions.repair import is_impossible, repaired_action
from clickflow.functions.text import seconds_between
from clickflow.model import DEVICES, EVENT_COLUMNS, TRAFFIC_SOURCES, FunnelSpec
from clickflow.operators.funnel import FUNNEL_COLUMNS, stage_rows, session_flags, with_rates

MICROS_PER_HOUR = 3_600_000_000


def action_repair(events: DataFrame) -> DataFrame:
    """Every event with impossible actions rewritten, the stored action and a flag."""
    fixed = repaired_action("page", "action")
    return events.select(
        "event_id",
        "session_id",
        "user_id",
        "event_time",
        "page",
        fixed.alias("action"),
        F.col("action").alias("original_action"),
        F.coalesce(fixed != F.col("action"), F.lit(False)).alias("repaired"),
        "device",
        "traffic_source",
        "metadata",
        "ingested_at",
    )


def repaired_funnel(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The funnel on repaired actions next to the counts before repair, in one pass."""
    # Both flag sets come from one aggregate: the repaired flags are computed
    # from the rewritten column, the original ones from the stored column.
    fixed = repaired_action("page", "action")
    pairs = list(dict.fromkeys((s.page, s.action) for s in spec.stages))
    aggs = []
    for i, (p, a) in enumerate(pairs):
        aggs.append(F.bool_or((F.col("page") == p) & (fixed == a)).alias(f"_reached_{i}"))
        aggs.append(F.bool_or((F.col("page") == p) & (F.col("action") == a)).alias(f"_orig_{i}"))
    rolled = events.groupBy("session_id").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    has = F.col("session_id").isNotNull()
    totals = rolled.agg(
        F.sum("_rows").alias("rows"),
        F.count_if(has).alias("all_sessions"),
        *[F.count_if(has & F.col(f"_reached_{i}")).alias(f"_sessions_{i}") for i in range(len(pairs))],
        *[F.count_if(has & F.col(f"_orig_{i}")).alias(f"_orig_sessions_{i}") for i in range(len(pairs))],
    )
    col_of = {pair: i for i, pair in enumerate(pairs)}
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(s.index).cast("int").alias("stage_index"),
                    F.lit(s.label).alias("stage"),
                    F.col(f"_sessions_{col_of[(s.page, s.action)]}").cast("long").alias("sessions"),
                    F.col(f"_orig_sessions_{col_of[(s.page, s.action)]}").cast("long").alias("original_sessions"),
                )
                for s in spec.stages
            ]
        )
    )
    counts = totals.where(F.col("rows") > 0).select("all_sessions", rows)
    return with_rates(counts).select(
        "stage_index", "stage", "sessions", "original_sessions", "conversion_rate", "drop_rate_from_previous"
    )


def session_spans(events: DataFrame) -> DataFrame:
    """Per non-NULL session: rows, first and last event time, distinct users.

    Two partially aggregated group-bys, so a session holding a large share of
    all rows is reduced on the map side before any shuffle.
    """
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
        .groupBy("session_id")
        .agg(
            F.sum("_rows").cast("long").alias("events"),
            F.min("_first").alias("first_event_time"),
            F.max("_last").alias("last_event_time"),
            F.count("user_id").cast("long").alias("users"),
        )
    )


def _is_crawler(events_col: Column, first: Column, last: Column, max_events: int, max_hours: float) -> Column:
    span_micros = F.timestamp_diff("MICROSECOND", first, last)
    return (events_col > F.lit(max_events)) | (span_micros > F.lit(int(max_hours * MICROS_PER_HOUR)))


def crawler_sessions(events: DataFrame, max_events: int = 1000, max_hours: float = 24) -> DataFrame:
    """Sessions too large or too long to be human visits."""
    spans = session_spans(events)
    total_rows = events.agg(F.count(F.lit(1)).cast("double")).scalar()
    return spans.where(
        _is_crawler(F.col("events"), F.col("first_event_time"), F.col("last_event_time"), max_events, max_hours)
    ).select(
        "session_id",
        "events",
        (seconds_between("first_event_time", "last_event_time") / F.lit(3600.0)).alias("span_hours"),
        "users",
        (F.col("events") / total_rows).alias("share_of_rows"),
    )


def human_funnel(events: DataFrame, spec: FunnelSpec, max_events: int = 1000, max_hours: float = 24) -> DataFrame:
    """The funnel without crawler sessions, from the same per-session pass.

    The crawler test needs only per-session rows and time span, which the
    funnel's session aggregate computes alongside the stage flags; no join
    back to the events is needed to remove them.
    """
    flags, names = session_flags(
        events, spec, extra=[F.min("event_time").alias("_first"), F.max("event_time").alias("_last")]
    )
    crawler = F.col("session_id").isNotNull() & _is_crawler(
        F.col("_rows"), F.col("_first"), F.col("_last"), max_events, max_hours
    )
    totals = flags.groupBy().agg(
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("session_id").isNotNull() & ~crawler).alias("all_sessions"),
        F.count_if(crawler).cast("long").alias("removed_sessions"),
        *[
            F.count_if(F.col("session_id").isNotNull() & ~crawler & F.col(n)).alias(f"_sessions_{i}")
            for i, n in enumerate(names.values())
        ],
    )
    counts = totals.where(F.col("rows") > 0).select("all_sessions", "removed_sessions", stage_rows(spec, names))
    return with_rates(counts).select(*FUNNEL_COLUMNS, "removed_sessions")


def row_fingerprint(columns: list[str]) -> Column:
    """A 128-bit fingerprint of a row's values: two seeded 64-bit hashes.

    Each value is hashed together with its NULL marker, so NULLs in
    different columns never look alike.  Equal rows always share a
    fingerprint; different rows collide with a chance near 2^-128, which
    lets rows be grouped without shuffling their full text.
    """
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("row"), *parts).alias("h2"))


def event_quality_profile(events: DataFrame) -> DataFrame:
    """One row of data-quality counts over the event store.

    Repeats are counted by event_id and a fingerprint of the other nine
    columns, so the single shuffle (hash-partitioned by event_id, which both
    groupings then reuse) carries 16 bytes per row instead of its full text
    (metadata can be large).
    """
    known_device = F.col("device").isin(DEVICES)
    known_source = F.col("traffic_source").isin(TRAFFIC_SOURCES)
    late_micros = F.lit(24 * MICROS_PER_HOUR)
    indicators = {
        "null_session": F.col("session_id").isNull(),
        "null_user": F.col("user_id").isNull(),
        "null_device": F.col("device").isNull(),
        "null_source": F.col("traffic_source").isNull(),
        "null_metadata": F.col("metadata").isNull(),
        "unknown_device": F.col("device").isNotNull() & ~known_device,
        "unknown_source": F.col("traffic_source").isNotNull() & ~known_source,
        "impossible_action": is_impossible("page", "action"),
        "invalid_metadata": F.col("metadata").isNotNull() & ~is_json_object("metadata"),
        "clock_ahead": F.col("event_time") > F.col("ingested_at"),
        "late": F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingested_at")) > late_micros,
    }
    rest = [c for c in EVENT_COLUMNS if c != "event_id"]
    flagged = events.select(
        "event_id",
        row_fingerprint(rest).alias("_fp"),
        *[F.coalesce(c, F.lit(False)).cast("long").alias(k) for k, c in indicators.items()],
    ).repartition("event_id")
    per_row = flagged.groupBy("event_id", "_fp").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(k).alias(k) for k in indicators]
    )
    per_event = per_row.groupBy("event_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("d"),
        *[F.sum(k).alias(k) for k in indicators],
    )
    return per_event.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in list(indicators)[:9]],
        F.coalesce(F.sum(F.col("n") - F.col("d")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_event_ids"),
        *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in ["clock_ahead", "late"]],
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Rows, sessions and worst lateness per arrival date and lateness band."""
    lateness = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingested_at"))
    band = (
        F.when(lateness < 0, F.lit("ahead"))
        .when(lateness < F.lit(MICROS_PER_HOUR), F.lit("0-1h"))
        .when(lateness < F.lit(24 * MICROS_PER_HOUR), F.lit("1h-1d"))
        .when(lateness < F.lit(7 * 24 * MICROS_PER_HOUR), F.lit("1d-7d"))
        .otherwise(F.lit("7d+"))
    )
    rows = events.select(
        F.to_date("ingested_at").alias("arrival_date"), band.alias("band"), "session_id", lateness.alias("_late")
    )
    return (
        rows.groupBy("arrival_date", "band", "session_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("_late").alias("_late"))
        .groupBy("arrival_date", "band")
        .agg(
            F.sum("_rows").cast("long").alias("row_count"),
            F.count("session_id").cast("long").alias("sessions"),
            (F.max("_late") / F.lit(1_000_000.0)).alias("max_lateness_seconds"),
        )
    )


DEDUP_ORDER = ["session_id", "user_id", "event_time", "page", "action", "device", "traffic_source", "metadata"]


def event_dedup(events: DataFrame) -> DataFrame:
    """Each event_id once: the copy with the earliest ingested_at.

    Ties go to the copy that is smallest on the remaining columns in order,
    NULL after any value.  The minimum of one struct both chooses the copy and
    carries its values, so each value crosses the one shuffle once.
    """
    order = ["ingested_at", *DEDUP_ORDER]
    marked = [x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    picked = events.groupBy("event_id").agg(F.min(F.struct(*marked)).alias("_k"))
    return picked.select("event_id", *[F.col("_k")[c].alias(c) for c in EVENT_COLUMNS if c != "event_id"])


def unified(value: Column | str) -> Column:
    """A device or source without leading and trailing spaces, lower-cased; NULL when nothing is left."""
    text = F.lower(F.trim(value))
    return F.when(text != "", text)


def clean_events(events: DataFrame) -> DataFrame:
    """One readable row per event_id, with one spelling per device and source and no impossible actions.

    Rows whose metadata is not one JSON object are left out first, so an event with a
    readable copy stays.  Cleaning clean events changes nothing.
    """
    readable = event_dedup(events.where(F.coalesce(is_json_object("metadata"), F.lit(True))))
    return readable.select(
        "event_id",
        "session_id",
        "user_id",
        "event_time",
        F.to_date("event_time").alias("event_date"),
        "page",
        repaired_action("page", "action").alias("action"),
        unified("device").alias("device"),
        unified("traffic_source").alias("traffic_source"),
        "metadata",
        "ingested_at",
    )
