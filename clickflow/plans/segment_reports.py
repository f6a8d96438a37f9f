"""Device and traffic-source report jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import comparisons
from clickflow.operators import segments as sg
from clickflow.sources import tables


def device_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.conversion(tables.click_events(spark, root), ["device"])


def traffic_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.conversion(tables.click_events(spark, root), ["traffic_source"])


def device_source_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.conversion(tables.click_events(spark, root), ["device", "traffic_source"])


def conversion_change_drivers_report(spark: SparkSession, root: str) -> DataFrame:
    """Each week's change in conversion by traffic source: its mix and its rate effect."""
    return comparisons.conversion_change_drivers(tables.click_events(spark, root))


def segment_values_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.segment_values(tables.click_events(spark, root))


def best_worst_device_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.extremes(device_conversion_report(spark, root), "device")


def best_worst_source_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.extremes(traffic_conversion_report(spark, root), "traffic_source")


def rank_sources_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.rank_segments(traffic_conversion_report(spark, root), "traffic_source").select(
        "rank", "traffic_source", "sessions", "conversions", "conversion_rate"
    )


def segment_layout_report(spark: SparkSession, root: str) -> DataFrame:
    return sg.segment_layout(sg.dimension_conversion(tables.click_events(spark, root)))


# --- SQL statements of the same results -----------------------------------

_CONVERSION = """
SELECT {cols},
  count(DISTINCT session_id)::BIGINT AS sessions,
  count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)::BIGINT
    AS conversions,
  CASE WHEN count(DISTINCT session_id) > 0 THEN
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END)
      / count(DISTINCT session_id) ELSE 0.0 END AS conversion_rate
FROM click_events GROUP BY {cols}
"""

DEVICE_CONVERSION_SQL = _CONVERSION.format(cols="device")
TRAFFIC_CONVERSION_SQL = _CONVERSION.format(cols="traffic_source")
DEVICE_SOURCE_CONVERSION_SQL = _CONVERSION.format(cols="device, traffic_source")

SEGMENT_VALUES_SQL = """
SELECT 'device' AS dimension, device AS segment_value, count(*)::BIGINT AS events
FROM click_events GROUP BY device
UNION ALL
SELECT 'traffic_source', traffic_source, count(*)::BIGINT FROM click_events GROUP BY traffic_source
"""

_EXTREMES = """
WITH s AS (""" + _CONVERSION.format(cols="{col}") + """),
k AS (SELECT * FROM s WHERE {col} IS NOT NULL)
SELECT 'best' AS finding, {col}, conversion_rate FROM
  (SELECT * FROM k ORDER BY conversion_rate DESC, {col} LIMIT 1)
UNION ALL
SELECT 'worst', {col}, conversion_rate FROM
  (SELECT * FROM k ORDER BY conversion_rate ASC, {col} LIMIT 1)
"""

BEST_WORST_DEVICE_SQL = _EXTREMES.replace("{col}", "device")
BEST_WORST_SOURCE_SQL = _EXTREMES.replace("{col}", "traffic_source")

RANK_SOURCES_SQL = (
    "WITH s AS ("
    + TRAFFIC_CONVERSION_SQL
    + """)
SELECT row_number() OVER (ORDER BY conversion_rate DESC, traffic_source)::INT AS rank,
  traffic_source, sessions, conversions, conversion_rate
FROM s WHERE traffic_source IS NOT NULL
"""
)

SEGMENT_LAYOUT_SQL = """
WITH d AS (""" + DEVICE_CONVERSION_SQL + """),
t AS (""" + TRAFFIC_CONVERSION_SQL + """)
SELECT 'device' AS report, device AS segment_value,
  upper(substr(device, 1, 1)) || lower(substr(device, 2)) AS label,
  sessions, conversions, printf('%.1f%%', conversion_rate * 100) AS conversion_rate_text, conversion_rate
FROM d
UNION ALL
SELECT 'traffic_source', traffic_source,
  CASE WHEN traffic_source IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(replace(traffic_source, '_', ' '), '(\\pL+|\\PL+)'),
    lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') END,
  sessions, conversions, printf('%.1f%%', conversion_rate * 100), conversion_rate
FROM t
"""

CONVERSION_CHANGE_DRIVERS_SQL = """
WITH ranked AS (
  SELECT session_id, event_time, traffic_source,
    row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id, traffic_source NULLS LAST) AS n,
    bool_or(page = 'payment_page' AND action = 'purchase') OVER (PARTITION BY session_id) AS converted
  FROM click_events WHERE session_id IS NOT NULL),
w AS (
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS week, coalesce(traffic_source, '<none>') AS source,
    count(*) AS n, count(*) FILTER (WHERE converted) AS c
  FROM ranked WHERE n = 1 GROUP BY ALL),
t AS (SELECT week, sum(n) AS n, sum(c) / sum(n) AS r FROM w GROUP BY 1),
k AS (SELECT now.week, now.n, now.r, old.week AS week0, old.n AS n0, old.r AS r0 FROM t now JOIN t old ON old.week + 7 = now.week),
p AS (
  SELECT k.*, s.source, coalesce(a.n, 0) AS sn, coalesce(a.c, 0) AS sc, coalesce(b.n, 0) AS sn0, coalesce(b.c, 0) AS sc0
  FROM k JOIN (SELECT DISTINCT source FROM w) s ON true
  LEFT JOIN w a ON a.week = k.week AND a.source = s.source
  LEFT JOIN w b ON b.week = k.week0 AND b.source = s.source
  WHERE a.n IS NOT NULL OR b.n IS NOT NULL),
q AS (SELECT *, CASE WHEN sn0 = 0 THEN r0 ELSE sc0 / sn0 END AS before FROM p)
SELECT week, nullif(source, '<none>') AS traffic_source, sn0::BIGINT AS sessions_before, sn::BIGINT AS sessions,
  sc0::BIGINT AS conversions_before, sc::BIGINT AS conversions,
  (sn / n - sn0 / n0) * (before - r0) AS mix_effect,
  CASE WHEN sn = 0 THEN 0.0 ELSE sn / n * (sc / sn - before) END AS rate_effect
FROM q
"""
