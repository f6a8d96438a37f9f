"""Funnel report jobs over a warehouse folder of stored tables.

Each job takes ``(spark, root)``: it reads the tables it needs from
``root`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the same tables (one view per table), as an
independent check written without the engine's query shapes.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from clickflow.model import DEFAULT_FUNNEL, funnel_spec
from clickflow.operators import funnel as fn
from clickflow.sources import tables

DEFAULT_RANGE_START = datetime(2026, 10, 8)
DEFAULT_RANGE_END = datetime(2026, 10, 14, 23, 59, 59, 999999)


def _ntz(value: datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast(TimestampNTZType())


def in_time_range(start: datetime | date, end: datetime | date, column: str = "event_time") -> Column:
    """start <= column <= end on zoneless times; a date as end covers that whole day."""
    if not isinstance(start, datetime):
        start = datetime.combine(start, time())
    c = F.col(column)
    lower = c >= _ntz(start)
    if isinstance(end, datetime):
        return lower & (c <= _ntz(end))
    return lower & (c < _ntz(datetime.combine(end + timedelta(days=1), time())))


def in_segments(column: str, values: list[str] | None) -> Column:
    """Rows whose value equals one of ``values`` exactly; None keeps all, [] none."""
    if values is None:
        return F.lit(True)
    if not values:
        return F.lit(False)
    return F.col(column).isin(list(values))


def _inputs(spark: SparkSession, root: str, name: str = DEFAULT_FUNNEL):
    return tables.click_events(spark, root), funnel_spec(tables.funnel_steps(spark, root), name)


def funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per purchase-journey stage with conversion and drop rates."""
    events, spec = _inputs(spark, root)
    return fn.funnel(events, spec)


def time_range_funnel_report(
    spark: SparkSession,
    root: str,
    start: datetime | date = DEFAULT_RANGE_START,
    end: datetime | date = DEFAULT_RANGE_END,
) -> DataFrame:
    """The funnel over events inside an inclusive time range."""
    events, spec = _inputs(spark, root)
    return fn.funnel(events, spec, where=in_time_range(start, end))


def segment_filtered_funnel_report(
    spark: SparkSession,
    root: str,
    column: str = "device",
    values: list[str] | None = ("mobile", "tablet"),
) -> DataFrame:
    """The funnel over events of chosen devices or traffic sources."""
    if column not in ("device", "traffic_source"):
        raise ValueError("column must be device or traffic_source")
    events, spec = _inputs(spark, root)
    return fn.funnel(events, spec, where=in_segments(column, None if values is None else list(values)))


def funnel_by_definition_report(spark: SparkSession, root: str) -> DataFrame:
    """The funnel of every definition in funnel_steps."""
    return fn.funnels(tables.click_events(spark, root), tables.funnel_steps(spark, root))


def stage_event_filter_report(
    spark: SparkSession, root: str, funnel_name: str = DEFAULT_FUNNEL, stage_index: int = 4
) -> DataFrame:
    """Events matching one stage on page and action, all columns unchanged."""
    events, spec = _inputs(spark, root, funnel_name)
    stage = next((s for s in spec.stages if s.index == stage_index), None)
    if stage is None:
        raise ValueError(f"funnel {funnel_name!r} has no stage {stage_index}")
    return events.where(stage.matches())


def session_count_report(spark: SparkSession, root: str) -> DataFrame:
    return fn.session_count(tables.click_events(spark, root))


def run_summary_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return fn.run_summary(events, spec)


def stage_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return fn.transitions(fn.funnel(events, spec)).select(
        "stage_index", "transition", "sessions_lost", "drop_rate", "severity"
    )


def rank_bottlenecks_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return fn.rank_bottlenecks(fn.transitions(fn.funnel(events, spec))).select(
        "rank", "stage_index", "transition", "sessions_lost", "drop_rate", "severity"
    )


def top_bottlenecks_report(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    events, spec = _inputs(spark, root)
    return fn.top_bottlenecks(fn.transitions(fn.funnel(events, spec)), k).select(
        "rank", "stage_index", "transition", "sessions_lost", "drop_rate", "severity"
    )


def device_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return fn.funnel_by_segment(events, spec, "device")


def source_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return fn.funnel_by_segment(events, spec, "traffic_source")


def daily_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    dated = events.withColumn("event_date", F.to_date("event_time"))
    counts = fn.stage_counts(dated, spec, by=["event_date"])
    return fn.with_rates(counts, by=["event_date"]).select(
        "event_date", "stage_index", "sessions", "all_sessions", "conversion_rate", "drop_rate_from_previous"
    )


# --- SQL statements of the same results -----------------------------------

_STAGES = "SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'"

FUNNEL_SQL = f"""
WITH st AS ({_STAGES}),
tot AS (SELECT count(*) AS n, count(DISTINCT session_id) AS s FROM click_events),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN click_events e ON e.page = st.page AND e.action = st.action
  GROUP BY 1, 2)
SELECT c.stage_index, c.stage, c.sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN c.sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN lag(c.sessions) OVER (ORDER BY c.stage_index) IS NULL THEN NULL
       WHEN lag(c.sessions) OVER (ORDER BY c.stage_index) = 0 THEN 0.0
       ELSE (lag(c.sessions) OVER (ORDER BY c.stage_index) - c.sessions)
            / lag(c.sessions) OVER (ORDER BY c.stage_index) END AS drop_rate_from_previous
FROM c, tot WHERE tot.n > 0
"""

TIME_RANGE_FUNNEL_SQL = f"""
WITH st AS ({_STAGES}),
ev AS (SELECT * FROM click_events
       WHERE event_time >= TIMESTAMP '2026-10-08 00:00:00'
         AND event_time <= TIMESTAMP '2026-10-14 23:59:59.999999'),
tot AS (SELECT (SELECT count(*) FROM click_events) AS n, count(DISTINCT session_id) AS s FROM ev),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN ev e ON e.page = st.page AND e.action = st.action
  GROUP BY 1, 2)
SELECT c.stage_index, c.stage, c.sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN c.sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN lag(c.sessions) OVER (ORDER BY c.stage_index) IS NULL THEN NULL
       WHEN lag(c.sessions) OVER (ORDER BY c.stage_index) = 0 THEN 0.0
       ELSE (lag(c.sessions) OVER (ORDER BY c.stage_index) - c.sessions)
            / lag(c.sessions) OVER (ORDER BY c.stage_index) END AS drop_rate_from_previous
FROM c, tot WHERE tot.n > 0
"""

SEGMENT_FILTERED_FUNNEL_SQL = f"""
WITH st AS ({_STAGES}),
ev AS (SELECT * FROM click_events WHERE device IN ('mobile', 'tablet')),
tot AS (SELECT (SELECT count(*) FROM click_events) AS n, count(DISTINCT session_id) AS s FROM ev),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN ev e ON e.page = st.page AND e.action = st.action
  GROUP BY 1, 2)
SELECT c.stage_index, c.stage, c.sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN c.sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN lag(c.sessions) OVER (ORDER BY c.stage_index) IS NULL THEN NULL
       WHEN lag(c.sessions) OVER (ORDER BY c.stage_index) = 0 THEN 0.0
       ELSE (lag(c.sessions) OVER (ORDER BY c.stage_index) - c.sessions)
            / lag(c.sessions) OVER (ORDER BY c.stage_index) END AS drop_rate_from_previous
FROM c, tot WHERE tot.n > 0
"""

FUNNEL_BY_DEFINITION_SQL = """
WITH st AS (SELECT DISTINCT funnel_name, stage_index, stage_label, page, action FROM funnel_steps),
tot AS (SELECT count(DISTINCT session_id) AS s FROM click_events),
c AS (
  SELECT st.funnel_name, st.stage_index, st.stage_label, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN click_events e ON e.page = st.page AND e.action = st.action
  GROUP BY 1, 2, 3),
l AS (SELECT *, lag(sessions) OVER (PARTITION BY funnel_name ORDER BY stage_index) AS prev FROM c)
SELECT funnel_name, stage_index, stage_label, sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - sessions) / prev END
    AS drop_rate_from_previous
FROM l, tot
"""

STAGE_EVENT_FILTER_SQL = """
SELECT e.* FROM click_events e
JOIN (SELECT DISTINCT page, action FROM funnel_steps
      WHERE funnel_name = 'purchase_journey' AND stage_index = 4) st
  ON e.page = st.page AND e.action = st.action
"""

SESSION_COUNT_SQL = "SELECT count(DISTINCT session_id)::BIGINT AS sessions FROM click_events"

RUN_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS events,
  count(DISTINCT session_id)::BIGINT AS sessions,
  count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)::BIGINT
    AS purchase_sessions,
  CASE WHEN count(DISTINCT session_id) > 0 THEN
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)
      / count(DISTINCT session_id) ELSE 0.0 END AS conversion_rate
FROM click_events
"""

_TRANSITIONS = f"""
WITH st AS ({_STAGES}),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN click_events e ON e.page = st.page AND e.action = st.action
  GROUP BY 1, 2),
p AS (
  SELECT stage_index, stage || ' → ' || lead(stage) OVER (ORDER BY stage_index) AS transition,
    sessions, sessions - lead(sessions) OVER (ORDER BY stage_index) AS lost
  FROM c WHERE (SELECT count(*) FROM click_events) > 0),
t AS (
  SELECT stage_index, transition, lost::BIGINT AS sessions_lost,
    CASE WHEN sessions = 0 THEN 0.0 ELSE lost / sessions END AS drop_rate
  FROM p WHERE transition IS NOT NULL)
"""

STAGE_TRANSITIONS_SQL = _TRANSITIONS + """
SELECT stage_index, transition, sessions_lost, drop_rate,
  CASE WHEN drop_rate > 0.30 THEN 'High' WHEN drop_rate > 0.15 THEN 'Medium' ELSE 'Low' END AS severity
FROM t
"""

RANK_BOTTLENECKS_SQL = _TRANSITIONS + """
SELECT row_number() OVER (ORDER BY drop_rate DESC, stage_index)::INT AS rank,
  stage_index, transition, sessions_lost, drop_rate,
  CASE WHEN drop_rate > 0.30 THEN 'High' WHEN drop_rate > 0.15 THEN 'Medium' ELSE 'Low' END AS severity
FROM t
"""

TOP_BOTTLENECKS_SQL = "SELECT * FROM (" + RANK_BOTTLENECKS_SQL + ") WHERE rank <= 3"

_SEGMENT_FUNNEL = """
WITH st AS (SELECT stage_index, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
seg AS (SELECT DISTINCT {col} FROM click_events WHERE {col} IS NOT NULL),
tot AS (SELECT {col}, count(DISTINCT session_id) AS s FROM click_events
        WHERE {col} IS NOT NULL GROUP BY 1),
c AS (
  SELECT seg.{col}, st.stage_index, count(DISTINCT e.session_id) AS sessions
  FROM seg CROSS JOIN st
  LEFT JOIN click_events e ON e.{col} = seg.{col} AND e.page = st.page AND e.action = st.action
  GROUP BY 1, 2),
l AS (SELECT *, lag(sessions) OVER (PARTITION BY {col} ORDER BY stage_index) AS prev FROM c)
SELECT l.{col}, l.stage_index, l.sessions::BIGINT AS sessions, tot.s::BIGINT AS all_sessions,
  CASE WHEN tot.s > 0 THEN l.sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - l.sessions) / prev END
    AS drop_rate_from_previous
FROM l JOIN tot ON tot.{col} = l.{col}
"""

DEVICE_FUNNEL_SQL = _SEGMENT_FUNNEL.format(col="device")
SOURCE_FUNNEL_SQL = _SEGMENT_FUNNEL.format(col="traffic_source")

DAILY_FUNNEL_SQL = """
WITH st AS (SELECT stage_index, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
ev AS (SELECT *, CAST(event_time AS DATE) AS event_date FROM click_events),
d AS (SELECT event_date, count(DISTINCT session_id) AS s FROM ev GROUP BY 1),
c AS (
  SELECT d.event_date, st.stage_index, count(DISTINCT e.session_id) AS sessions
  FROM d CROSS JOIN st
  LEFT JOIN ev e ON e.event_date = d.event_date AND e.page = st.page AND e.action = st.action
  GROUP BY 1, 2),
l AS (SELECT *, lag(sessions) OVER (PARTITION BY event_date ORDER BY stage_index) AS prev FROM c)
SELECT l.event_date, l.stage_index, l.sessions::BIGINT AS sessions, d.s::BIGINT AS all_sessions,
  CASE WHEN d.s > 0 THEN l.sessions / d.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - l.sessions) / prev END
    AS drop_rate_from_previous
FROM l JOIN d ON d.event_date = l.event_date
"""
