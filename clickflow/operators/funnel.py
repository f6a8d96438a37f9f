"""Funnel counts, conversion, drop rates, transitions and bottleneck ranks.

Shape of every funnel plan (the rule that keeps it cheap at scale):

1. one hash aggregate keyed by ``session_id`` (plus any segment keys) that
   reduces the events of a session to one boolean per stage.  The partial
   (map-side) aggregate collapses a huge session to one row per task before
   the shuffle, so a single session holding a large share of the rows never
   lands whole in one reducer;
2. a second aggregate that counts the flags (``count_if``) -- no
   ``count(DISTINCT ...)`` per stage, which would plan an ``Expand`` that
   multiplies the input;
3. an ``inline`` that turns the one wide row per group into one row per
   stage, and windows over those few rows for the drop from the previous
   stage.

Stages are counted independently: a session needs neither earlier stages
nor any time order, so a later stage can exceed an earlier one and drop
rates can be negative.  NULL session ids never count as sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import safe_rate, severity, transition_label
from clickflow.model import FunnelSpec, Stage


def _pairs(specs: Sequence[FunnelSpec]) -> list[tuple[str, str]]:
    seen: dict[tuple[str, str], None] = {}
    for spec in specs:
        for s in spec.stages:
            seen.setdefault((s.page, s.action), None)
    return list(seen)


def _flag(i: int) -> str:
    return f"_reached_{i}"


def _count(i: int) -> str:
    return f"_sessions_{i}"


def session_flags(
    events: DataFrame,
    specs: FunnelSpec | Sequence[FunnelSpec],
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> tuple[DataFrame, dict[tuple[str, str], str]]:
    """One row per (``by``..., session_id) with a reached-flag per stage pair.

    Stages sharing a page and action share one flag.  ``extra`` aggregates
    are added to the same pass.  Returns the frame and the flag column of
    each (page, action) pair.
    """
    specs = [specs] if isinstance(specs, FunnelSpec) else list(specs)
    pairs = _pairs(specs)
    names = {p: _flag(i) for i, p in enumerate(pairs)}
    aggs = [
        F.bool_or(Stage(0, "", p, a).matches()).alias(names[(p, a)]) for (p, a) in pairs
    ]
    rolled = events.groupBy(*by, "session_id").agg(
        F.count(F.lit(1)).alias("_rows"), *aggs, *extra
    )
    return rolled, names


def count_columns(names: dict[tuple[str, str], str]) -> dict[tuple[str, str], str]:
    """The column ``count_flags`` gives each (page, action) pair's session count."""
    return {pair: _count(i) for i, pair in enumerate(names)}


def count_flags(
    flags: DataFrame,
    names: dict[tuple[str, str], str],
    by: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Per group: rows, all sessions and the sessions of each stage flag.

    ``keep`` optionally restricts which sessions count (the rows still do).
    """
    counted = F.col("session_id").isNotNull()
    if keep is not None:
        counted = counted & keep
    aggs = [F.count_if(counted & F.col(n)).alias(_count(i)) for i, n in enumerate(names.values())]
    return flags.groupBy(*by).agg(
        F.sum("_rows").alias("rows"),
        F.count_if(counted).alias("all_sessions"),
        *aggs,
    )


def stage_rows(spec: FunnelSpec, names: dict[tuple[str, str], str]) -> Column:
    """A generator turning one row of per-pair counts into one row per stage."""
    col_of = count_columns(names)
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(s.index).cast("int").alias("stage_index"),
                    F.lit(s.label).alias("stage"),
                    F.col(col_of[(s.page, s.action)]).cast("long").alias("sessions"),
                )
                for s in spec.stages
            ]
        )
    )


def stage_counts(
    events: DataFrame,
    spec: FunnelSpec,
    by: Sequence[str] = (),
) -> DataFrame:
    """Long form: (``by``..., rows, all_sessions, stage_index, stage, sessions)."""
    flags, names = session_flags(events, spec, by)
    totals = count_flags(flags, names, by)
    return totals.select(*by, "rows", "all_sessions", stage_rows(spec, names))


def with_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds conversion_rate (over all sessions) and drop_rate_from_previous.

    The drop is (previous - current) / previous, 0 when the previous count
    is 0, NULL for the first stage.  The window runs over the handful of
    stage rows per group, after all aggregation.
    """
    w = Window.partitionBy(*by).orderBy("stage_index")
    prev = F.lag("sessions").over(w)
    return counts.withColumn("conversion_rate", safe_rate("sessions", "all_sessions")).withColumn(
        "drop_rate_from_previous",
        F.when(prev.isNotNull(), safe_rate(prev - F.col("sessions"), prev)),
    )


FUNNEL_COLUMNS = ["stage_index", "stage", "sessions", "conversion_rate", "drop_rate_from_previous"]


def funnel(events: DataFrame, spec: FunnelSpec, where: Column | None = None) -> DataFrame:
    """Sessions reaching each stage, conversion from start and drop from previous.

    ``where`` restricts the events first (a time range or segment filter);
    it shrinks the session denominator too.  Empty input gives no rows, but
    a filter that keeps nothing of a non-empty input gives every stage at 0.
    """
    if where is None:
        counts = stage_counts(events, spec).where(F.col("rows") > 0)
    else:
        counts = stage_counts(events.where(where), spec).where(events.exists())
    return with_rates(counts).select(*FUNNEL_COLUMNS)


def funnel_change(events: DataFrame, spec: FunnelSpec, is_new: Column) -> DataFrame:
    """The funnel over all events beside its counts without the new ones, from one pass over the sessions."""
    pairs = _pairs([spec])
    known = [F.bool_or(Stage(0, "", p, a).matches() & ~is_new).alias(f"_known_{i}") for i, (p, a) in enumerate(pairs)]
    flags, names = session_flags(events, spec, extra=known)
    has = F.col("session_id").isNotNull()
    totals = flags.agg(
        F.sum("_rows").alias("rows"),
        F.count_if(has).alias("all_sessions"),
        *[F.count_if(has & F.col(n)).alias(f"_sessions_{i}") for i, n in enumerate(names.values())],
        *[F.count_if(has & F.col(f"_known_{i}")).alias(f"_before_{i}") for i in range(len(pairs))],
    )
    stages = [
        F.struct(
            F.lit(s.index).cast("int").alias("stage_index"),
            F.lit(s.label).alias("stage"),
            F.col(f"_before_{pairs.index((s.page, s.action))}").alias("sessions_before"),
            F.col(f"_sessions_{pairs.index((s.page, s.action))}").alias("sessions"),
        )
        for s in spec.stages
    ]
    counts = totals.where(F.col("rows") > 0).select("all_sessions", F.inline(F.array(*stages)))
    return with_rates(counts).drop("all_sessions")


def funnel_by_segment(events: DataFrame, spec: FunnelSpec, column: str) -> DataFrame:
    """The funnel separately for each non-NULL value of ``column``.

    A session counts under every value it touches.
    """
    counts = stage_counts(events.where(F.col(column).isNotNull()), spec, by=[column])
    return with_rates(counts, by=[column]).select(
        column,
        "stage_index",
        "sessions",
        "all_sessions",
        "conversion_rate",
        "drop_rate_from_previous",
    )


def funnels(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Every funnel of a ``funnel_steps`` table, with any number of stages.

    Sessions are counted once per page and action, however many stages use
    the pair; the stages then look up their counts.
    """
    steps = steps.select("funnel_name", F.col("stage_index").cast("int"), "stage_label", "page", "action").distinct()
    wanted = events.join(steps.select("page", "action"), ["page", "action"], "left_semi").where("session_id is not null")
    visits = wanted.select("page", "action", "session_id").distinct()
    reached = visits.groupBy("page", "action").agg(F.count("*").alias("_reached"))
    counts = steps.join(reached, ["page", "action"], "left").select(
        "*",
        F.coalesce("_reached", F.lit(0).cast("long")).alias("sessions"),
        events.select(F.count_distinct("session_id")).scalar().alias("all_sessions"),
    )
    return with_rates(counts, by=["funnel_name"]).select(
        "funnel_name",
        "stage_index",
        "stage_label",
        "sessions",
        "conversion_rate",
        "drop_rate_from_previous",
    )


def transitions(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adjacent stage pairs of a stage-count frame (stage_index, stage, sessions).

    One row per stage that has a next stage: sessions_lost (possibly
    negative), drop_rate (0 for a zero base), the arrow label and severity.
    """
    w = Window.partitionBy(*by).orderBy("stage_index")
    nxt = F.lead("sessions").over(w)
    nxt_label = F.lead("stage").over(w)
    return (
        counts.select(
            *by,
            "stage_index",
            transition_label("stage", nxt_label).alias("transition"),
            (F.col("sessions") - nxt).alias("sessions_lost"),
            F.col("sessions").alias("_base"),
        )
        .where(F.col("transition").isNotNull())
        .withColumn("drop_rate", safe_rate("sessions_lost", "_base"))
        .withColumn("severity", severity("drop_rate"))
        .drop("_base")
    )


def rank_bottlenecks(trans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """rank 1 for the highest drop rate, ties to the smaller stage_index."""
    w = Window.partitionBy(*by).orderBy(F.desc("drop_rate"), F.asc("stage_index"))
    return trans.select(F.row_number().over(w).cast("int").alias("rank"), *trans.columns)


def top_bottlenecks(trans: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` worst transitions; the limit is the feature (a top-k report)."""
    return rank_bottlenecks(trans).where(F.col("rank") <= k)


def session_count(events: DataFrame) -> DataFrame:
    """Distinct non-NULL session ids, exactly."""
    return events.agg(F.count_distinct("session_id").cast("long").alias("sessions"))


def run_summary(events: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Events, sessions, last-stage sessions and their ratio; one row, zeros when empty."""
    flags, names = session_flags(events, FunnelSpec("last", (spec.last,)))
    totals = count_flags(flags, names)
    purchases = F.col(_count(0))
    return totals.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("events"),
        F.col("all_sessions").cast("long").alias("sessions"),
        purchases.cast("long").alias("purchase_sessions"),
        safe_rate(purchases, "all_sessions").alias("conversion_rate"),
    )
