"""Jobs over stored report runs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import funnel_spec
from clickflow.operators import published as pb
from clickflow.sources import storage, tables


def published_report_read_report(spark: SparkSession, root: str) -> DataFrame:
    spec = funnel_spec(tables.funnel_steps(spark, root))
    return pb.read_funnel_reports(tables.published_funnel(spark, root), spec)


def bottlenecks_by_severity_report(spark: SparkSession, root: str, level: str = "High") -> DataFrame:
    return pb.with_severity(tables.published_bottlenecks(spark, root), level).select(
        "run_id", "transition", "published_at", "sessions_lost", "drop_rate", "drop_rate_numeric", "severity"
    )


def _three(spark: SparkSession, root: str):
    return (
        tables.published_funnel(spark, root),
        tables.published_bottlenecks(spark, root),
        tables.published_segments(spark, root),
    )


def dashboard_insights_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.dashboard_insights(*_three(spark, root))


def write_dashboard_tables(shown: DataFrame, out: str) -> None:
    """Write the device and traffic-source tables as the dashboard page reads them."""
    for panel in ("device", "traffic_source"):
        storage.write_version(pb.segment_display(shown, panel).coalesce(1), out, panel, fmt="csv", header="true")


def dashboard_tables_report(spark: SparkSession, root: str) -> DataFrame:
    """The four tables of the dashboard page in display form, from the latest complete report run."""
    shown = pb.dashboard_tables(*_three(spark, root), funnel_spec(tables.funnel_steps(spark, root)))
    write_dashboard_tables(shown, storage.work_dir(spark, "dashboard"))
    return shown


def latest_complete_reports_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.latest_complete_reports(*_three(spark, root))


def published_report_reconcile_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.reconcile(tables.published_funnel(spark, root), tables.published_bottlenecks(spark, root))


def published_bottleneck_ranking_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.rank_published_bottlenecks(tables.published_bottlenecks(spark, root))


def published_source_ranking_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.rank_published_sources(tables.published_segments(spark, root))


def published_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.published_kpis(tables.published_funnel(spark, root))


def report_history_trend_report(spark: SparkSession, root: str) -> DataFrame:
    return pb.report_history_trend(tables.published_funnel(spark, root))


# --- SQL statements of the same results -----------------------------------

PUBLISHED_REPORT_READ_SQL = """
WITH f AS (SELECT DISTINCT * FROM published_funnel),
st AS (SELECT DISTINCT stage_index, stage_label FROM funnel_steps WHERE funnel_name = 'purchase_journey')
SELECT f.run_id, f.stage, f.published_at, CAST(st.stage_index AS INT) AS stage_index, f.sessions,
  TRY_CAST(trim(regexp_replace(trim(f.conversion_rate_from_start), '%$', '')) AS DOUBLE) / 100 AS conversion_rate,
  TRY_CAST(trim(regexp_replace(trim(f.drop_rate_to_next), '%$', '')) AS DOUBLE) / 100 AS drop_rate
FROM f LEFT JOIN st ON st.stage_label = f.stage
"""

BOTTLENECKS_BY_SEVERITY_SQL = """
SELECT DISTINCT run_id, transition, published_at, sessions_lost, drop_rate, drop_rate_numeric, severity
FROM published_bottlenecks WHERE severity = 'High'
"""

_RUNS = """
f AS (SELECT run_id, count(DISTINCT stage) AS stages, max(published_at) AS published_at
      FROM published_funnel GROUP BY 1),
b AS (SELECT run_id, count(DISTINCT transition) AS transitions FROM published_bottlenecks GROUP BY 1),
s AS (SELECT run_id, bool_or(report = 'device') AS dev, bool_or(report = 'traffic_source') AS src
      FROM published_segments GROUP BY 1),
runs AS (
  SELECT f.run_id, f.published_at,
    (f.stages = 8 AND coalesce(b.transitions = 7, false) AND coalesce(s.dev, false) AND coalesce(s.src, false))
      AS complete
  FROM f LEFT JOIN b USING (run_id) LEFT JOIN s USING (run_id))
"""

LATEST_COMPLETE_REPORTS_SQL = f"""
WITH {_RUNS},
pick AS (
  SELECT CAST(published_at AS DATE) AS d, run_id, published_at,
    row_number() OVER (PARTITION BY CAST(published_at AS DATE) ORDER BY published_at DESC, run_id DESC) AS rn
  FROM runs WHERE complete),
days AS (
  SELECT CAST(published_at AS DATE) AS d, count(*) FILTER (WHERE complete) AS c,
    count(*) FILTER (WHERE NOT complete) AS i
  FROM runs GROUP BY 1)
SELECT days.d AS publish_date, pick.run_id, pick.published_at, c::BIGINT AS complete_runs,
  i::BIGINT AS incomplete_runs
FROM days LEFT JOIN pick ON pick.d = days.d AND pick.rn = 1
"""

DASHBOARD_INSIGHTS_SQL = f"""
WITH {_RUNS},
chosen AS (SELECT run_id FROM runs WHERE complete ORDER BY published_at DESC, run_id DESC LIMIT 1),
bt AS (SELECT DISTINCT transition, drop_rate_numeric FROM published_bottlenecks
       WHERE run_id = (SELECT run_id FROM chosen)),
sg AS (SELECT DISTINCT report, segment, conversion_rate_numeric FROM published_segments
       WHERE run_id = (SELECT run_id FROM chosen)),
x AS (
  (SELECT 'top_bottleneck' AS finding, transition AS subject, drop_rate_numeric AS rate FROM bt
   ORDER BY drop_rate_numeric DESC, transition LIMIT 1)
  UNION ALL
  (SELECT 'best_device', segment, conversion_rate_numeric FROM sg WHERE report = 'device'
   ORDER BY conversion_rate_numeric DESC, segment LIMIT 1)
  UNION ALL
  (SELECT 'worst_device', segment, conversion_rate_numeric FROM sg WHERE report = 'device'
   ORDER BY conversion_rate_numeric ASC, segment LIMIT 1)
  UNION ALL
  (SELECT 'best_source', segment, conversion_rate_numeric FROM sg WHERE report = 'traffic_source'
   ORDER BY conversion_rate_numeric DESC, segment LIMIT 1)
  UNION ALL
  (SELECT 'worst_source', segment, conversion_rate_numeric FROM sg WHERE report = 'traffic_source'
   ORDER BY conversion_rate_numeric ASC, segment LIMIT 1))
SELECT finding, subject, rate, (SELECT run_id FROM chosen) AS run_id FROM x
"""

PUBLISHED_REPORT_RECONCILE_SQL = """
WITH f AS (SELECT DISTINCT run_id, stage, sessions FROM published_funnel),
b AS (SELECT DISTINCT run_id, transition, sessions_lost FROM published_bottlenecks),
runs AS (SELECT run_id, count(DISTINCT stage) AS stages FROM f GROUP BY 1),
chk AS (
  SELECT b.run_id, b.transition, b.sessions_lost, fa.sessions - fb.sessions AS expected_lost
  FROM b JOIN runs USING (run_id)
  LEFT JOIN f fa ON fa.run_id = b.run_id AND fa.stage = split_part(b.transition, ' → ', 1)
  LEFT JOIN f fb ON fb.run_id = b.run_id
    AND fb.stage = substr(b.transition, length(split_part(b.transition, ' → ', 1)) + 4))
SELECT run_id, 'incomplete_funnel' AS problem, NULL::VARCHAR AS transition, NULL::BIGINT AS sessions_lost,
  NULL::BIGINT AS expected_lost
FROM runs WHERE stages < 8
UNION ALL
SELECT run_id, 'missing_bottlenecks', NULL, NULL, NULL FROM runs
WHERE run_id NOT IN (SELECT run_id FROM b)
UNION ALL
SELECT run_id, 'lost_mismatch', transition, sessions_lost, expected_lost::BIGINT FROM chk
WHERE expected_lost IS NULL OR expected_lost <> sessions_lost
"""

PUBLISHED_BOTTLENECK_RANKING_SQL = """
WITH d AS (SELECT DISTINCT * FROM published_bottlenecks)
SELECT run_id, transition,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY drop_rate_numeric DESC, transition) AS INT) AS rank,
  row_number() OVER (PARTITION BY run_id ORDER BY drop_rate_numeric DESC, transition) <= 3 AS top3,
  drop_rate_numeric, severity
FROM d
"""

PUBLISHED_SOURCE_RANKING_SQL = """
WITH d AS (SELECT DISTINCT * FROM published_segments WHERE report = 'traffic_source'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY conversion_rate_numeric DESC, segment) AS rk,
    count(*) OVER (PARTITION BY run_id) AS n
  FROM d)
SELECT run_id, segment, CAST(rk AS INT) AS rank, rk = 1 AS best, rk = n AS worst, sessions, conversions,
  conversion_rate_numeric
FROM r
"""

PUBLISHED_KPIS_SQL = """
WITH d AS (SELECT DISTINCT * FROM published_funnel),
r AS (
  SELECT run_id, max(published_at) AS published_at,
    max(sessions) FILTER (WHERE stage = 'Homepage Visit') AS f,
    max(sessions) FILTER (WHERE stage = 'Purchase') AS c
  FROM d GROUP BY 1)
SELECT run_id, published_at, f::BIGINT AS first_stage_sessions, c::BIGINT AS conversions,
  CASE WHEN f > 0 THEN c / f ELSE 0.0 END AS conversion_rate,
  CAST(c * 85.50 AS DECIMAL(18,2)) AS estimated_revenue
FROM r WHERE f IS NOT NULL AND c IS NOT NULL
"""

REPORT_HISTORY_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM published_funnel WHERE stage = 'Purchase'),
p AS (SELECT *, TRY_CAST(split_part(replace(conversion_rate_from_start, ' ', ''), '%', 1) AS DOUBLE) / 100 AS r
      FROM d)
SELECT CAST(published_at AS DATE) AS publish_date, count(DISTINCT run_id)::BIGINT AS runs,
  sum(sessions)::BIGINT AS purchase_sessions, avg(r) AS mean_rate, min(r) AS min_rate, max(r) AS max_rate
FROM p GROUP BY 1
"""

DASHBOARD_TABLES_SQL = f"""
WITH {_RUNS},
chosen AS (SELECT run_id FROM runs WHERE complete ORDER BY published_at DESC, run_id DESC LIMIT 1),
st AS (SELECT stage_label, min(stage_index) AS place FROM funnel_steps WHERE funnel_name = 'purchase_journey' GROUP BY 1),
x AS (
  SELECT DISTINCT 'funnel' AS panel, stage AS label, coalesce(st.place, 1000000)::DOUBLE AS place, sessions,
    NULL::BIGINT AS conversions, conversion_rate_from_start AS rate, NULL AS severity
  FROM published_funnel LEFT JOIN st ON stage = stage_label WHERE run_id = (SELECT run_id FROM chosen)
  UNION ALL
  SELECT DISTINCT 'bottleneck', transition, -drop_rate_numeric, sessions_lost, NULL, drop_rate, severity
  FROM published_bottlenecks WHERE run_id = (SELECT run_id FROM chosen)
  UNION ALL
  SELECT DISTINCT report, segment, CASE WHEN report = 'device' THEN 0 ELSE -conversion_rate_numeric END,
    sessions, conversions, conversion_rate, NULL
  FROM published_segments WHERE run_id = (SELECT run_id FROM chosen))
SELECT panel, CAST(row_number() OVER (PARTITION BY panel ORDER BY place, label) AS INT) AS position, label, sessions,
  conversions, rate, severity
FROM x
"""
