"""Session, visit, path and trend jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import funnel_spec
from clickflow.operators import sessions as ss
from clickflow.operators import trends as tr
from clickflow.sources import tables


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.click_events(spark, root)


def _spec(spark: SparkSession, root: str):
    return funnel_spec(tables.funnel_steps(spark, root))


def session_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.session_profile(_events(spark, root), _spec(spark, root))


def cross_device_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.cross_device_sessions(_events(spark, root))


def time_to_purchase_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.time_to_purchase(_events(spark, root))


def gap_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.gap_sessions(_events(spark, root))


def gap_visit_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.gap_visit_funnel(_events(spark, root), _spec(spark, root))


def source_attribution_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.source_attribution(_events(spark, root))


def next_page_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.next_page_transitions(_events(spark, root))


def page_absorption_probability_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.page_absorption_probability(_events(spark, root))


def top_session_paths_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return ss.top_session_paths(_events(spark, root), k)


def stage_dwell_times_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.stage_dwell_times(_events(spark, root), _spec(spark, root))


def ordered_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return ss.ordered_funnel(_events(spark, root), _spec(spark, root))


def hourly_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.hourly_conversion(_events(spark, root))


def daily_conversion_alert_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.daily_conversion_alert(_events(spark, root))


def weekly_cohort_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.weekly_cohort_retention(_events(spark, root))


def funnel_by_cohort_week_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.funnel_by_cohort_week(_events(spark, root), _spec(spark, root))


def approx_stage_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_stage_sessions(_events(spark, root), _spec(spark, root))


def approx_daily_users_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_daily_users(_events(spark, root))


def approx_session_duration_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_session_duration_quantiles(_events(spark, root))


# --- SQL statements of the same results -----------------------------------

SESSION_PROFILE_SQL = """
WITH st AS (SELECT DISTINCT page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
ev AS (SELECT * FROM click_events WHERE session_id IS NOT NULL),
r AS (
  SELECT e.session_id, count(DISTINCT st.page || '|' || st.action) AS reached
  FROM ev e JOIN st ON e.page = st.page AND e.action = st.action GROUP BY 1),
u AS (
  SELECT session_id, user_id FROM (
    SELECT session_id, user_id, row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, user_id) AS rn
    FROM ev WHERE user_id IS NOT NULL GROUP BY 1, 2)
  WHERE rn = 1),
m AS (
  SELECT session_id, count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    bool_or(page = 'payment_page' AND action = 'purchase') AS converted,
    count(DISTINCT device) AS devices, count(DISTINCT traffic_source) AS sources
  FROM ev GROUP BY 1)
SELECT m.session_id, u.user_id, events::BIGINT AS events, distinct_events::BIGINT AS distinct_events,
  first_event_time, last_event_time,
  datediff('microsecond', first_event_time, last_event_time) / 1000000.0 AS duration_seconds,
  CAST(coalesce(r.reached, 0) AS INT) AS stages_reached, converted,
  CAST(devices AS INT) AS devices, CAST(sources AS INT) AS sources
FROM m LEFT JOIN u USING (session_id) LEFT JOIN r USING (session_id)
"""

CROSS_DEVICE_SESSIONS_SQL = """
WITH s AS (
  SELECT session_id,
    list_sort(list(DISTINCT device) FILTER (WHERE device IS NOT NULL)) AS devices,
    coalesce(list_sort(list(DISTINCT device) FILTER (WHERE device IS NOT NULL AND page = 'payment_page'
      AND action = 'purchase')), []) AS purchase_devices,
    bool_or(page = 'payment_page' AND action = 'purchase') AS converted
  FROM click_events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT session_id, devices, purchase_devices, converted FROM s WHERE len(devices) >= 2
"""

TIME_TO_PURCHASE_SQL = """
WITH s AS (
  SELECT session_id, min(event_time) AS f,
    min(event_time) FILTER (WHERE page = 'payment_page' AND action = 'purchase') AS p
  FROM click_events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT session_id, f AS first_event_time, p AS first_purchase_time,
  datediff('microsecond', f, p) / 1000000.0 AS seconds
FROM s WHERE p IS NOT NULL
"""

GAP_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, event_time, session_id, page = 'payment_page' AND action = 'purchase' AS pur,
    lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
  FROM click_events WHERE user_id IS NOT NULL),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR datediff('microsecond', prev, event_time) > 1800000000 THEN 1 ELSE 0 END
    AS st FROM r),
v AS (
  SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_index FROM s)
SELECT user_id, CAST(visit_index AS INT) AS visit_index, min(event_time) AS start_time,
  max(event_time) AS end_time, count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS session_ids,
  count(*) FILTER (WHERE pur)::BIGINT AS purchases
FROM v GROUP BY 1, 2
"""

_MOVES = """
k AS (
  SELECT session_id, event_id, event_time, page FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, event_id ORDER BY ingested_at,
      user_id NULLS LAST, event_time NULLS LAST, page NULLS LAST, action NULLS LAST, device NULLS LAST,
      traffic_source NULLS LAST, metadata NULLS LAST) AS rn
    FROM click_events WHERE session_id IS NOT NULL)
  WHERE rn = 1),
mv AS (
  SELECT session_id, lag(page) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS from_page,
    page AS to_page,
    lag(event_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS prev_id
  FROM k)
"""

NEXT_PAGE_TRANSITIONS_SQL = f"""
WITH {_MOVES},
c AS (
  SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
  FROM mv WHERE prev_id IS NOT NULL GROUP BY 1, 2)
SELECT from_page, to_page, transitions::BIGINT AS transitions, sessions::BIGINT AS sessions,
  transitions / sum(transitions) OVER (PARTITION BY from_page) AS share
FROM c
"""

ORDERED_FUNNEL_SQL = """
WITH RECURSIVE st AS (
  SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
se AS (
  SELECT DISTINCT st.stage_index, e.session_id, e.event_time
  FROM click_events e JOIN st ON e.page = st.page AND e.action = st.action WHERE e.session_id IS NOT NULL),
reach(stage_index, session_id, t) AS (
  SELECT 1, session_id, min(event_time) FROM se WHERE stage_index = 1 GROUP BY 2
  UNION ALL
  SELECT r.stage_index + 1, r.session_id,
    (SELECT min(se.event_time) FROM se WHERE se.stage_index = r.stage_index + 1
       AND se.session_id = r.session_id AND se.event_time >= r.t)
  FROM reach r WHERE r.stage_index < 8 AND r.t IS NOT NULL),
c AS (
  SELECT st.stage_index, st.stage_label AS stage,
    (SELECT count(*) FROM reach WHERE reach.stage_index = st.stage_index AND reach.t IS NOT NULL) AS sessions
  FROM st),
tot AS (SELECT count(DISTINCT session_id) AS s FROM click_events),
l AS (SELECT c.*, lag(sessions) OVER (ORDER BY stage_index) AS prev FROM c)
SELECT CAST(stage_index AS INT) AS stage_index, stage, sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - sessions) / prev END
    AS drop_rate_from_previous
FROM l, tot
"""

HOURLY_CONVERSION_SQL = """
SELECT CAST(hour(event_time) AS INT) AS hour_of_day, count(DISTINCT session_id)::BIGINT AS sessions,
  count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)::BIGINT
    AS purchase_sessions,
  CASE WHEN count(DISTINCT session_id) > 0 THEN
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)
      / count(DISTINCT session_id) ELSE 0.0 END AS conversion_rate
FROM click_events GROUP BY 1
"""

DAILY_CONVERSION_ALERT_SQL = """
WITH d AS (
  SELECT CAST(event_time AS DATE) AS event_date,
    CASE WHEN count(DISTINCT session_id) > 0 THEN
      count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)
        / count(DISTINCT session_id) ELSE 0.0 END AS rate
  FROM click_events GROUP BY 1),
b AS (
  SELECT d.event_date, d.rate, avg(p.rate) AS baseline, count(p.rate) AS n
  FROM d LEFT JOIN d p ON p.event_date >= d.event_date - 7 AND p.event_date <= d.event_date - 1
  GROUP BY 1, 2)
SELECT event_date, rate, baseline, CAST(n AS INT) AS days_in_baseline
FROM b WHERE n >= 3 AND rate < baseline * 0.75
"""

WEEKLY_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id,
    CAST(CAST(event_time AS DATE) - CAST((isodow(CAST(event_time AS DATE)) - 1) AS INT) AS DATE) AS week
  FROM click_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
w AS (
  SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) / 7 AS INT) AS week_offset,
    count(*) AS active_users
  FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT w.cohort_week, w.week_offset, active_users::BIGINT AS active_users, cohort_size::BIGINT AS cohort_size,
  active_users / cohort_size AS retention
FROM w JOIN z USING (cohort_week)
"""

TOP_SESSION_PATHS_SQL = """
WITH k AS (
  SELECT session_id, event_id, event_time, page FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, event_id ORDER BY ingested_at, page NULLS LAST) AS rn
    FROM click_events WHERE session_id IS NOT NULL)
  WHERE rn = 1),
o AS (
  SELECT *, lag(page) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS prev,
    lag(event_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS prev_id
  FROM k),
p AS (
  SELECT session_id, string_agg(page, ' > ' ORDER BY event_time, event_id) AS path
  FROM o WHERE prev_id IS NULL OR prev IS DISTINCT FROM page GROUP BY 1),
c AS (
  SELECT session_id, bool_or(page = 'payment_page' AND action = 'purchase') AS conv
  FROM click_events WHERE session_id IS NOT NULL GROUP BY 1),
g AS (
  SELECT path, count(*) AS sessions, count(*) FILTER (WHERE conv) AS converting_sessions
  FROM p JOIN c USING (session_id) GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INT) AS rank, path,
    sessions::BIGINT AS sessions, converting_sessions::BIGINT AS converting_sessions
  FROM g)
WHERE rank <= 20
"""

FUNNEL_BY_COHORT_WEEK_SQL = """
WITH st AS (SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
ev AS (SELECT * FROM click_events WHERE user_id IS NOT NULL),
u AS (
  SELECT user_id,
    CAST(CAST(min(event_time) AS DATE) - CAST((isodow(CAST(min(event_time) AS DATE)) - 1) AS INT) AS DATE)
      AS cohort_week
  FROM ev GROUP BY 1),
e AS (SELECT ev.*, u.cohort_week FROM ev JOIN u USING (user_id)),
tot AS (SELECT cohort_week, count(DISTINCT session_id) AS s FROM e GROUP BY 1),
c AS (
  SELECT tot.cohort_week, st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM tot CROSS JOIN st
  LEFT JOIN e ON e.cohort_week = tot.cohort_week AND e.page = st.page AND e.action = st.action
  GROUP BY 1, 2, 3),
l AS (SELECT c.*, lag(sessions) OVER (PARTITION BY cohort_week ORDER BY stage_index) AS prev FROM c)
SELECT l.cohort_week, l.stage_index, l.stage, l.sessions::BIGINT AS sessions, tot.s::BIGINT AS all_sessions,
  CASE WHEN tot.s > 0 THEN l.sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - l.sessions) / prev END
    AS drop_rate_from_previous
FROM l JOIN tot USING (cohort_week)
"""

GAP_VISIT_FUNNEL_SQL = """
WITH r AS (
  SELECT user_id, event_time, page, action,
    lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
  FROM click_events WHERE user_id IS NOT NULL),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR datediff('microsecond', prev, event_time) > 1800000000 THEN 1 ELSE 0 END
    AS st FROM r),
v AS (
  SELECT user_id || '#' || sum(st) OVER (PARTITION BY user_id ORDER BY event_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit, page, action FROM s),
st AS (SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
tot AS (SELECT count(*) AS n, count(DISTINCT visit) AS s FROM v),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT v.visit) AS sessions
  FROM st LEFT JOIN v ON v.page = st.page AND v.action = st.action GROUP BY 1, 2),
l AS (SELECT c.*, lag(sessions) OVER (ORDER BY stage_index) AS prev FROM c)
SELECT stage_index, stage, sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - sessions) / prev END
    AS drop_rate_from_previous
FROM l, tot WHERE tot.n > 0
"""

SOURCE_ATTRIBUTION_SQL = """
WITH ev AS (SELECT * FROM click_events WHERE session_id IS NOT NULL),
p AS (
  SELECT session_id, min(event_time) FILTER (WHERE page = 'payment_page' AND action = 'purchase') AS pt
  FROM ev GROUP BY 1),
cs AS (SELECT * FROM p WHERE pt IS NOT NULL),
f AS (
  SELECT session_id, arg_min(traffic_source, (event_time, event_id)) AS src
  FROM ev WHERE traffic_source IS NOT NULL GROUP BY 1),
l AS (
  SELECT ev.session_id, arg_max(ev.traffic_source, (ev.event_time, ev.event_id)) AS src
  FROM ev JOIN cs USING (session_id)
  WHERE ev.traffic_source IS NOT NULL AND ev.event_time <= cs.pt GROUP BY 1),
credits AS (
  SELECT f.src, 'first' AS touch FROM cs JOIN f USING (session_id)
  UNION ALL
  SELECT l.src, 'last' FROM cs JOIN l USING (session_id)),
n AS (SELECT count(*) AS c FROM cs)
SELECT src AS traffic_source,
  count(*) FILTER (WHERE touch = 'first')::BIGINT AS first_touch_conversions,
  count(*) FILTER (WHERE touch = 'last')::BIGINT AS last_touch_conversions,
  count(*) FILTER (WHERE touch = 'first') / (SELECT c FROM n) AS first_touch_share,
  count(*) FILTER (WHERE touch = 'last') / (SELECT c FROM n) AS last_touch_share
FROM credits WHERE src IS NOT NULL GROUP BY 1
"""
