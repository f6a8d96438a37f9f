"""KPI and report-layout jobs, with SQL statements of the same results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import ASSUMED_ORDER_VALUE, funnel_spec
from clickflow.operators import funnel as fn
from clickflow.operators import kpis
from clickflow.sources import tables


def _inputs(spark: SparkSession, root: str):
    return tables.click_events(spark, root), funnel_spec(tables.funnel_steps(spark, root))


def kpi_summary_report(
    spark: SparkSession, root: str, order_value: Decimal = ASSUMED_ORDER_VALUE
) -> DataFrame:
    events, spec = _inputs(spark, root)
    return kpis.kpi_summary(events, spec, order_value)


def kpi_export_report(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_text(kpi_summary_report(spark, root))


def kpi_period_change_report(
    spark: SparkSession, root: str, origin: date = date(2026, 10, 1), days: int = 7
) -> DataFrame:
    events, spec = _inputs(spark, root)
    return kpis.kpi_period_change(events, spec, origin, days)


def funnel_layout_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return kpis.funnel_layout(fn.funnel(events, spec))


def bottleneck_layout_report(spark: SparkSession, root: str) -> DataFrame:
    events, spec = _inputs(spark, root)
    return kpis.bottleneck_layout(fn.transitions(fn.funnel(events, spec)))


# --- SQL statements of the same results -----------------------------------

_EDGE = """
SELECT count(*) AS n,
  count(DISTINCT CASE WHEN page = 'homepage' AND action = 'page_view' THEN session_id END) AS f,
  count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END) AS c
FROM click_events
"""

KPI_SUMMARY_SQL = f"""
WITH k AS ({_EDGE})
SELECT f::BIGINT AS first_stage_sessions, c::BIGINT AS conversions,
  CASE WHEN f > 0 THEN c / f ELSE 0.0 END AS conversion_rate,
  CAST(c * 85.50 AS DECIMAL(18,2)) AS estimated_revenue
FROM k WHERE n > 0
"""

KPI_EXPORT_SQL = f"""
WITH k AS ({_EDGE})
SELECT format('{{:,}}', f) AS sessions_text, format('{{:,}}', c) AS conversions_text,
  printf('%.1f%%', CASE WHEN f > 0 THEN c / f ELSE 0.0 END * 100) AS rate_text,
  '$' || format('{{:,.2f}}', CAST(c * 85.50 AS DECIMAL(18,2))) AS revenue_text
FROM k WHERE n > 0
"""

KPI_PERIOD_CHANGE_SQL = """
WITH ev AS (
  SELECT *, CAST(floor(datediff('day', DATE '2026-10-01', CAST(event_time AS DATE)) / 7) AS INT) AS p
  FROM click_events),
k AS (
  SELECT p,
    count(DISTINCT CASE WHEN page = 'homepage' AND action = 'page_view' THEN session_id END) AS f,
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END) AS c
  FROM ev GROUP BY p),
r AS (
  SELECT p, f, c, CASE WHEN f > 0 THEN c / f ELSE 0.0 END AS rate,
    CAST(c * 85.50 AS DECIMAL(18,2)) AS rev FROM k),
j AS (SELECT r.*, b.f AS bf, b.c AS bc, b.rate AS brate, b.rev AS brev, b.p AS bp
      FROM r LEFT JOIN r b ON b.p = r.p - 1)
SELECT p AS period_index, CAST(DATE '2026-10-01' + p * 7 AS DATE) AS period_start,
  f::BIGINT AS first_stage_sessions, c::BIGINT AS conversions, rate AS conversion_rate,
  rev AS estimated_revenue,
  CASE WHEN bp IS NOT NULL AND bf <> 0 THEN (f - bf) / bf END AS sessions_change,
  CASE WHEN bp IS NOT NULL AND bc <> 0 THEN (c - bc) / bc END AS conversions_change,
  CASE WHEN bp IS NOT NULL AND brev <> 0 THEN (CAST(rev AS DOUBLE) - CAST(brev AS DOUBLE)) / CAST(brev AS DOUBLE) END
    AS revenue_change,
  CASE WHEN bp IS NOT NULL THEN rate - brate END AS rate_change
FROM j
"""

_FUNNEL_VALUES = """
WITH st AS (SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
tot AS (SELECT count(*) AS n, count(DISTINCT session_id) AS s FROM click_events),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN click_events e ON e.page = st.page AND e.action = st.action
  GROUP BY 1, 2),
v AS (
  SELECT c.*, CASE WHEN tot.s > 0 THEN c.sessions / tot.s ELSE 0.0 END AS conv,
    lag(c.sessions) OVER (ORDER BY c.stage_index) AS prev,
    lead(c.sessions) OVER (ORDER BY c.stage_index) AS nxt,
    lead(c.stage) OVER (ORDER BY c.stage_index) AS nxt_stage
  FROM c, tot WHERE tot.n > 0)
"""

FUNNEL_LAYOUT_SQL = _FUNNEL_VALUES + """
SELECT stage AS Stage, sessions::BIGINT AS Sessions,
  printf('%.1f%%', conv * 100) AS Conversion_Rate_from_Start,
  CASE WHEN prev IS NULL THEN 'N/A'
       ELSE printf('%.1f%%', (CASE WHEN prev = 0 THEN 0.0 ELSE (prev - sessions) / prev END) * 100) END
    AS Drop_Rate_to_Next
FROM v
"""

BOTTLENECK_LAYOUT_SQL = _FUNNEL_VALUES + """,
t AS (SELECT stage || ' → ' || nxt_stage AS tr, sessions - nxt AS lost,
        CASE WHEN sessions = 0 THEN 0.0 ELSE (sessions - nxt) / sessions END AS rate
      FROM v WHERE nxt IS NOT NULL)
SELECT tr AS Transition, lost::BIGINT AS Sessions_Lost, printf('%.1f%%', rate * 100) AS Drop_Rate,
  rate AS Drop_Rate_Numeric,
  CASE WHEN rate > 0.30 THEN 'High' WHEN rate > 0.15 THEN 'Medium' ELSE 'Low' END AS Severity
FROM t
"""
