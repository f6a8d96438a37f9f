"""Per-session and per-shopper behaviour: profiles, devices, visits, paths, order.

Producer session ids are the unit; sessions are never re-derived from time
gaps except by ``gap_sessions``, which infers visits independently of them.
Work that depends on the order of events uses ``consecutive_pairs``, which
splits a huge session across tasks by time bucket.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickflow.functions.text import safe_rate, seconds_between
from clickflow.model import FunnelSpec, Stage
from clickflow.operators.funnel import FUNNEL_COLUMNS, funnel, with_rates
from clickflow.operators.sequences import DEFAULT_BUCKET_MINUTES, consecutive_pairs, running_position, time_bucket
from clickflow.operators.segments import is_purchase

CONFIRMATION = "order_confirmation"


def session_profile(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """One row per session: shopper, size, span, stages reached, conversion, devices, sources.

    Distinct counts are planned by Spark as one expand-and-aggregate whose
    partial aggregate runs before the shuffle, so a huge session is reduced
    per task.  The shopper (the most frequent user_id) comes from a second
    two-level aggregate joined on session_id.
    """
    rows = events.where(F.col("session_id").isNotNull())
    pairs = list(dict.fromkeys((s.page, s.action) for s in spec.stages))
    reached = [F.bool_or(Stage(0, "", p, a).matches()).cast("int") for p, a in pairs]
    stages_reached = reached[0]
    for r in reached[1:]:
        stages_reached = stages_reached + r
    main = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("event_id").cast("long").alias("distinct_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        stages_reached.cast("int").alias("stages_reached"),
        F.coalesce(F.bool_or(is_purchase()), F.lit(False)).alias("converted"),
        F.count_distinct("device").cast("int").alias("devices"),
        F.count_distinct("traffic_source").cast("int").alias("sources"),
    )
    shopper = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("session_id")
        .agg(F.min_by("user_id", F.struct(-F.col("_n"), F.col("user_id"))).alias("user_id"))
    )
    return main.join(shopper, "session_id", "left").select(
        "session_id",
        "user_id",
        "events",
        "distinct_events",
        "first_event_time",
        "last_event_time",
        seconds_between("first_event_time", "last_event_time").alias("duration_seconds"),
        "stages_reached",
        "converted",
        "devices",
        "sources",
    )


def cross_device_sessions(events: DataFrame) -> DataFrame:
    """Sessions seen on two or more devices, with the devices they purchased on."""
    per_device = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "device")
        .agg(F.bool_or(is_purchase()).alias("_p"))
    )
    per_session = per_device.groupBy("session_id").agg(
        F.array_sort(F.collect_list("device")).alias("devices"),
        F.array_sort(F.collect_list(F.when(F.col("_p"), F.col("device")))).alias("purchase_devices"),
        F.bool_or(F.col("_p")).alias("converted"),
    )
    return per_session.where(F.size("devices") >= 2).select(
        "session_id", "devices", "purchase_devices", F.coalesce(F.col("converted"), F.lit(False)).alias("converted")
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Time from each converting session's first event to its first purchase."""
    per = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.min(F.when(is_purchase(), F.col("event_time"))).alias("first_purchase_time"),
        )
    )
    return per.where(F.col("first_purchase_time").isNotNull()).select(
        "session_id",
        "first_event_time",
        "first_purchase_time",
        seconds_between("first_event_time", "first_purchase_time").alias("seconds"),
    )


def gap_visits(
    events: DataFrame, gap: timedelta = timedelta(minutes=30), bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Every row of a known shopper with ``visit_index``: its visit by inactivity gaps.

    A row starts a visit when it is the shopper's first or comes more than
    ``gap`` after the previous row; equal times never split.  Visit numbers
    are a running count of starts: per (user, bucket) the starts are
    counted, a window over those bucket counts gives the starts before each
    bucket, and a running count inside the bucket adds the rest.  No window
    ever holds more than one bucket of one shopper's rows.
    """
    gap_micros = int(gap.total_seconds() * 1_000_000)
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "event_time", "session_id", "page", "action", is_purchase().alias("_purchase")
    )
    paired = consecutive_pairs(
        rows, "user_id", ["event_time"], ["event_time"], bucket_minutes, keep=["session_id", "page", "action", "_purchase"]
    )
    starts = paired.withColumn(
        "_start",
        F.col("prev_event_time").isNull()
        | (F.timestamp_diff("MICROSECOND", F.col("prev_event_time"), F.col("event_time")) > F.lit(gap_micros)),
    ).withColumn("_bucket", time_bucket("event_time", bucket_minutes))
    per_bucket = starts.groupBy("user_id", "_bucket").agg(F.count_if("_start").alias("_n"))
    w_b = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("user_id", "_bucket", F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_before"))
    # A range frame gives rows with equal times the same running count, so
    # however ties were ordered they land in the same visit.
    w_in = Window.partitionBy("user_id", "_bucket").orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = starts.select(
        "user_id",
        "_bucket",
        "event_time",
        "session_id",
        "page",
        "action",
        "_purchase",
        F.count_if("_start").over(w_in).alias("_in"),
    ).join(offsets, ["user_id", "_bucket"])
    return numbered.select(
        "user_id",
        (F.col("_before") + F.col("_in")).cast("int").alias("visit_index"),
        "event_time",
        "session_id",
        "page",
        "action",
        "_purchase",
    )


def gap_sessions(
    events: DataFrame, gap: timedelta = timedelta(minutes=30), bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Visits per shopper inferred from inactivity gaps longer than ``gap``."""
    return gap_visits(events, gap, bucket_minutes).groupBy("user_id", "visit_index").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("session_id").cast("long").alias("session_ids"),
        F.count_if("_purchase").cast("long").alias("purchases"),
    )


def gap_visit_funnel(events: DataFrame, spec: FunnelSpec, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """The funnel counted over inferred visits (shopper, visit) instead of producer sessions.

    Rows without a shopper cannot be placed in a visit and are left out.
    """
    visits = gap_visits(events, gap).select(
        F.concat_ws("#", F.col("user_id").cast("string"), F.col("visit_index").cast("string")).alias("session_id"),
        "page",
        "action",
    )
    return funnel(visits, spec)


def source_attribution(events: DataFrame) -> DataFrame:
    """Conversions credited to the first and to the last traffic source of each converting session.

    First touch is the source of the session's earliest event with a source;
    last touch the source of its latest event with a source at or before its
    first converting purchase (ties by event_id).  One row per source value.
    Each time bucket of a session is reduced to one row before they meet.
    """
    touch = F.when(F.col("traffic_source").isNotNull(), F.struct("event_time", "event_id", "traffic_source"))
    in_bucket = Window.partitionBy("session_id", "_bucket")
    rows = (
        events.where(F.col("session_id").isNotNull())
        .withColumn("_bucket", time_bucket("event_time"))
        .select(
            "session_id",
            "_bucket",
            "event_time",
            touch.alias("_touch"),
            F.min(F.when(is_purchase(), F.col("event_time"))).over(in_bucket).alias("_bought"),
        )
    )
    in_time = F.col("event_time") <= F.coalesce("_bought", "event_time")
    buckets = rows.groupBy("session_id", "_bucket").agg(
        F.min("_bought").alias("_bought"), F.min("_touch").alias("_first"), F.max(F.when(in_time, F.col("_touch"))).alias("_last")
    )
    purchase = F.min("_bought").over(Window.partitionBy("session_id"))
    converting = (
        buckets.withColumn("_purchase", purchase)
        .where(F.col("_purchase").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("_first")["traffic_source"].alias("first_source"),
            F.max(F.when(F.col("_last")["event_time"] <= F.col("_purchase"), F.col("_last")))["traffic_source"].alias("last_source"),
        )
    )
    credits = converting.select(
        F.inline(
            F.array(
                F.struct(F.col("first_source").alias("traffic_source"), F.lit("first").alias("_touch")),
                F.struct(F.col("last_source").alias("traffic_source"), F.lit("last").alias("_touch")),
            )
        )
    ).where(F.col("traffic_source").isNotNull())
    out = credits.groupBy("traffic_source").agg(
        F.count_if(F.col("_touch") == "first").cast("long").alias("first_touch_conversions"),
        F.count_if(F.col("_touch") == "last").cast("long").alias("last_touch_conversions"),
    )
    total = converting.agg(F.count(F.lit(1)).cast("double")).scalar()
    return out.select(
        "*",
        (F.col("first_touch_conversions") / total).alias("first_touch_share"),
        (F.col("last_touch_conversions") / total).alias("last_touch_share"),
    )


# Copies arriving together are ordered by their remaining columns; once
# user_id, event_time and page tie, the later columns cannot change the
# (event_time, page) kept, so only this prefix is compared and shuffled.
ORDER_PREFIX = ["user_id", "event_time", "page"]


def _ordered_page_rows(events: DataFrame, tie: list[str] = ORDER_PREFIX) -> DataFrame:
    """Per non-NULL session, one row per event_id: its first-arriving copy's time and page.

    Copies arriving together are told apart by ``tie`` (NULL after values).
    """
    rows = events.where(F.col("session_id").isNotNull())
    order = F.struct(F.col("ingested_at"), *[x for c in tie for x in (F.col(c).isNull(), F.col(c))])
    return (
        rows.groupBy("session_id", "event_id")
        .agg(F.min_by(F.struct("event_time", "page"), order).alias("_k"))
        .select("session_id", "event_id", F.col("_k")["event_time"].alias("event_time"), F.col("_k")["page"].alias("page"))
    )


def page_moves(events: DataFrame, with_end: bool = False, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Page-to-page moves (session_id, from_page, to_page) in event order.

    With ``with_end``, each session's last row is a move too: ``leaves`` is true there, and to_page NULL.
    """
    paired = consecutive_pairs(
        _ordered_page_rows(events),
        "session_id",
        ["event_time", "event_id"],
        ["page", "event_id"],
        bucket_minutes,
        with_last=True,
    )
    inner = paired.where(F.col("prev_event_id").isNotNull()).select(
        "session_id", F.col("prev_page").alias("from_page"), F.col("page").alias("to_page")
    )
    if not with_end:
        return inner
    ends = paired.where(F.col("is_last")).select(
        "session_id", F.col("page").alias("from_page"), F.lit(None).cast("string").alias("to_page"), F.lit(True).alias("leaves")
    )
    return inner.withColumn("leaves", F.lit(False)).unionByName(ends)


def next_page_transitions(events: DataFrame) -> DataFrame:
    """Counts of page-to-page moves and each move's share of moves leaving its page."""
    moves = page_moves(events)
    counted = (
        moves.groupBy("from_page", "to_page", "session_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("from_page", "to_page")
        .agg(F.sum("_n").cast("long").alias("transitions"), F.count(F.lit(1)).cast("long").alias("sessions"))
    )
    w = Window.partitionBy("from_page")
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


_ABSORPTION_SCHEMA = StructType([StructField("page", StringType()), StructField("probability", DoubleType())])


def _absorb(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least non-negative solution of p = P p with p(confirmation) = 1, and 0 after leaving."""
    pages = sorted(set(pdf["from_page"]) | set(pdf["to_page"][~pdf["leaves"]]))
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    counts = np.zeros((n, n + 1))
    for f, t, leaves, c in zip(pdf["from_page"], pdf["to_page"], pdf["leaves"], pdf["moves"]):
        counts[idx[f], n if leaves else idx[t]] += c
    totals = counts.sum(axis=1, keepdims=True)
    prob = np.divide(counts, totals, out=np.zeros_like(counts), where=totals > 0)[:, :n]
    target = idx.get(CONFIRMATION)
    p = np.zeros(n)
    if target is not None:
        # States that can reach the target; every other state has probability 0.
        reach = {target}
        changed = True
        while changed:
            changed = False
            for i in range(n):
                if i not in reach and any(prob[i, j] > 0 for j in reach):
                    reach.add(i)
                    changed = True
        live = [i for i in sorted(reach) if i != target]
        p[target] = 1.0
        if live:
            q = prob[np.ix_(live, live)]
            b = prob[live, target]
            p[live] = np.linalg.solve(np.eye(len(live)) - q, b)
    return pd.DataFrame({"page": pages, "probability": p})


def page_absorption_probability(events: DataFrame) -> DataFrame:
    """Probability of reaching order confirmation from each page before leaving.

    The moves are extracted and counted by Spark; the resulting page-to-page
    count matrix -- one row per (page, next page), bounded by the number of
    distinct pages squared, not by the events -- is solved as one small
    linear system in a single grouped pandas task.
    """
    moves = page_moves(events, with_end=True)
    counts = moves.groupBy("from_page", "to_page", "leaves").agg(F.count(F.lit(1)).cast("double").alias("moves"))
    return counts.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda pdf: _absorb(pdf), _ABSORPTION_SCHEMA
    )


def stage_steps(events: DataFrame, spec: FunnelSpec, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per session and time bucket, ``steps``: its distinct (event_time, place) in order.

    ``place`` counts the stages of ``spec`` from 1.  Buckets without a matching event have no steps.
    """
    places = F.array(*[F.when(s.matches(), F.lit(i)) for i, s in enumerate(spec.stages, 1)])
    rows = events.where(F.col("session_id").isNotNull()).select(
        "session_id",
        "event_time",
        time_bucket("event_time", bucket_minutes).alias("_bucket"),
        F.explode_outer(F.filter(places, lambda p: p.isNotNull())).alias("place"),
    )
    step = F.when(F.col("event_time").isNotNull() & F.col("place").isNotNull(), F.struct("event_time", "place"))
    return rows.groupBy("session_id", "_bucket").agg(F.array_sort(F.collect_set(step)).alias("steps"))


def ordered_funnel(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """A strict funnel: stage k counts only after stage k-1 was reached, in time.

    A session reaches stage 1 at its earliest stage-1 event and stage k at
    its earliest stage-k event at or after it reached stage k-1.  Each time
    bucket of a session is reduced to where it leads from every possible
    stage; a session's buckets are then chained in order, so no task holds all
    events of a huge session.
    """

    def advance(reached: Column, step: Column) -> Column:
        return F.transform(reached, lambda at: F.when(step["place"] == at + 1, at + 1).otherwise(at))

    stay = F.array(*[F.lit(i) for i in range(len(spec.stages) + 1)])
    leads = stage_steps(events, spec).select("session_id", "_bucket", F.aggregate("steps", stay, advance).alias("leads"))
    chains = leads.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("_bucket", "leads"))).alias("chain"))
    reached = chains.select(F.aggregate("chain", F.lit(0), lambda at, bucket: F.get(bucket["leads"], at)).alias("reached"))
    totals = reached.agg(
        F.count(F.lit(1)).alias("all_sessions"),
        *[F.count_if(F.col("reached") >= i).alias(f"_n{i}") for i in range(1, len(spec.stages) + 1)],
    )
    rows = [
        F.struct(F.lit(s.index).alias("stage_index"), F.lit(s.label).alias("stage"), F.col(f"_n{i}").alias("sessions"))
        for i, s in enumerate(spec.stages, 1)
    ]
    return with_rates(totals.select("all_sessions", F.inline(F.array(*rows)))).select(*FUNNEL_COLUMNS)


PATH_SEPARATOR = " > "
#: Pages of a path that are written and compared as one text.
PIECE_PAGES = 1000


def top_session_paths(
    events: DataFrame, k: int = 20, bucket_minutes: int = DEFAULT_BUCKET_MINUTES, piece_pages: int = PIECE_PAGES
) -> DataFrame:
    """The ``k`` most common collapsed page paths, compared exactly, with their converting sessions.

    Consecutive equal pages are collapsed by comparing each event with its
    predecessor, and each remaining page gets its position in the session
    (both split by time bucket, so a huge session spreads over many tasks).
    A path is then written in pieces of ``piece_pages`` pages.  Nearly all paths are
    one piece and are counted as text.  Of a longer path, each piece is named after the
    first session and place that hold the same text, and the names are compared instead.
    Long paths are spelled out only if they can be among the top ``k``.
    """
    rows = _ordered_page_rows(events, tie=["page"])
    paired = consecutive_pairs(rows, "session_id", ["event_time", "event_id"], ["page", "event_id"], bucket_minutes)
    heads = paired.where(F.col("prev_event_id").isNull() | ~F.col("prev_page").eqNullSafe(F.col("page"))).select(
        "session_id", "event_time", "event_id", "page"
    )
    placed = running_position(heads, "session_id", ["event_time", "event_id"], bucket_minutes)
    pieces = (
        placed.groupBy("session_id", F.floor((F.col("position") - 1) / piece_pages).alias("piece"))
        .agg(_joined("position", "page").alias("text"))
        .withColumn("last_piece", F.max("piece").over(Window.partitionBy("session_id")))
    )
    converted = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.bool_or(is_purchase()).alias("_c"))
    )
    counts = [
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if("_c").cast("long").alias("converting_sessions"),
    ]
    ranked = [F.desc("sessions"), F.asc("path")]
    short = pieces.where(F.col("last_piece") == 0).join(converted, "session_id")
    short = short.groupBy(F.col("text").alias("path")).agg(*counts).orderBy(*ranked).limit(k)
    enough = short.agg(F.when(F.count("*") == k, F.min("sessions")).otherwise(0)).scalar()

    long = pieces.where(F.col("last_piece") > 0)
    same_text = Window.partitionBy("text")
    named = long.withColumn("name", F.min(F.struct("session_id", "piece")).over(same_text)).groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "name"))).alias("names"),
        F.concat(F.min_by("text", "piece"), F.lit(PATH_SEPARATOR)).alias("start"),
    )
    groups = (
        named.join(converted, "session_id")
        .groupBy("names")
        .agg(*counts, F.min("start").alias("start"), F.min("session_id").alias("session_id"))
    )
    # paths tied in sessions are ordered by their text, so those that start later than k others are out
    earliest = F.rank().over(Window.orderBy(F.desc("sessions"), "start"))
    chosen = groups.where(F.col("sessions") >= enough).drop("names").withColumn("_place", earliest).where(F.col("_place") <= k)
    spelled = (
        long.join(chosen, "session_id")
        .groupBy("session_id", "sessions", "converting_sessions")
        .agg(_joined("piece", "text").alias("path"))
        .drop("session_id")
    )
    top = short.unionByName(spelled).orderBy(*ranked).limit(k)
    place = F.row_number().over(Window.orderBy(*ranked)).cast("int")
    return top.select(place.alias("rank"), "path", "sessions", "converting_sessions")


def _joined(place: str, text: str) -> Column:
    """The texts of a group in the order of ``place``, as one path."""
    ordered = F.array_sort(F.collect_list(F.struct(place, text)))
    return F.array_join(F.transform(ordered, lambda x: x[text]), PATH_SEPARATOR)


def stage_dwell_times(events: DataFrame, spec: FunnelSpec, accuracy: int = 10_000) -> DataFrame:
    """Per adjacent stage pair: sessions that went on to the next stage, and how long it took.

    The time runs from a session's first event of a stage to its first event
    of the next stage at or after that; earlier visits to the next stage do not
    count.  The median and 90th percentile come from Spark's quantile sketch
    (rank error 1/``accuracy``).  Each time bucket of a session is reduced to a
    few times before they meet.
    """
    pairs = list(zip(spec.stages, spec.stages[1:]))

    def earliest(place: int, since: Column | None = None) -> Column:
        fits = lambda s: (s["place"] == place) if since is None else (s["place"] == place) & (s["event_time"] >= since)
        return F.array_min(F.transform(F.filter("steps", fits), lambda s: s["event_time"]))

    places = range(1, len(spec.stages) + 1)
    buckets = stage_steps(events, spec).select("session_id", "steps", *[earliest(p).alias(f"_t{p}") for p in places])
    whole = Window.partitionBy("session_id")
    buckets = buckets.select(
        *buckets.columns,
        *[F.min(f"_t{p}").over(whole).alias(f"_from{p}") for p in places[:-1]],
        *[earliest(p + 1, F.col(f"_t{p}")).alias(f"_after{p}") for p in places[:-1]],
    )
    later = lambda p: F.when(F.col(f"_t{p + 1}") >= F.col(f"_from{p}"), F.col(f"_t{p + 1}"))
    reached = buckets.groupBy("session_id").agg(
        *[F.min(f"_from{p}").alias(f"_from{p}") for p in places[:-1]],
        *[F.min(F.least(later(p), F.col(f"_after{p}"))).alias(f"_next{p}") for p in places[:-1]],
    )
    took = {a.index: seconds_between(f"_from{p}", f"_next{p}") for p, (a, _) in enumerate(pairs, 1)}
    stats = reached.agg(
        *[F.count(t).alias(f"_n{i}") for i, t in took.items()],
        *[F.percentile_approx(t, [0.5, 0.9], accuracy).alias(f"_q{i}") for i, t in took.items()],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(a.index).cast("int").alias("stage_index"),
                    F.lit(f"{a.label} → {b.label}").alias("transition"),
                    F.col(f"_n{a.index}").cast("long").alias("sessions"),
                    F.col(f"_q{a.index}")[0].alias("median_seconds"),
                    F.col(f"_q{a.index}")[1].alias("p90_seconds"),
                )
                for a, b in pairs
            ]
        )
    )
    return stats.select(rows)
