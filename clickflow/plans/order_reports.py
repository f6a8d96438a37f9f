"""Order, cart, revenue and data-quality jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import funnel_spec
from clickflow.operators import orders as od
from clickflow.operators import quality as qa
from clickflow.operators import trends as tr
from clickflow.sources import storage, tables


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.click_events(spark, root)


def metadata_decode_report(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payloads of every event; invalid texts are also written to a quarantine."""
    events = _events(spark, root)
    storage.write_version(od.invalid_metadata(events), storage.work_dir(spark, "metadata"), "quarantine")
    return od.metadata_decode(events)


def order_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return od.order_totals(_events(spark, root))


def order_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return od.order_lines(_events(spark, root))


def cart_items_report(spark: SparkSession, root: str) -> DataFrame:
    return od.cart_items(_events(spark, root))


def category_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return od.category_revenue(_events(spark, root))


def top_products_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return od.top_products(_events(spark, root), k)


def co_purchased_products_report(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    return od.co_purchased_products(_events(spark, root), min_orders)


def order_id_reuse_report(spark: SparkSession, root: str) -> DataFrame:
    return od.order_id_reuse(_events(spark, root))


def repeat_purchase_interval_report(spark: SparkSession, root: str) -> DataFrame:
    return od.repeat_purchase_intervals(_events(spark, root))


def revenue_actual_report(spark: SparkSession, root: str) -> DataFrame:
    return od.revenue_actual(_events(spark, root))


def daily_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return od.daily_revenue(_events(spark, root))


def net_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order date net of refunds; refunds that belong to no order are also listed."""
    events, refunds = _events(spark, root), tables.refunds(spark, root)
    storage.write_version(od.refunds_without_order(events, refunds), storage.work_dir(spark, "refunds"), "without-order")
    return od.net_revenue(events, refunds)


def cohort_lifetime_value_report(spark: SparkSession, root: str) -> DataFrame:
    """What each weekly shopper cohort has brought in per shopper, net of refunds."""
    return tr.cohort_lifetime_value(_events(spark, root), tables.refunds(spark, root))


def user_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    return od.user_rollup(_events(spark, root))


def cart_abandonment_report(spark: SparkSession, root: str) -> DataFrame:
    return od.cart_abandonment(_events(spark, root))


def action_repair_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.action_repair(_events(spark, root))


def repaired_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.repaired_funnel(_events(spark, root), funnel_spec(tables.funnel_steps(spark, root)))


def crawler_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.crawler_sessions(_events(spark, root))


def human_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.human_funnel(_events(spark, root), funnel_spec(tables.funnel_steps(spark, root)))


def event_quality_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.event_quality_profile(_events(spark, root))


def late_arrival_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.late_arrival_profile(_events(spark, root))


# --- SQL statements of the same results -----------------------------------

_ITEM = '"product_id":"BIGINT","product_name":"VARCHAR","product_category":"VARCHAR","product_price":"DECIMAL(12,2)"'
_PAYLOAD = (
    "{" + _ITEM + ',"order_id":"BIGINT","order_total":"DECIMAL(18,2)","products":[{' + _ITEM + ',"quantity":"INTEGER"}]}'
)

_DECODED = f"""
dm AS (
  SELECT *,
    CASE WHEN metadata IS NULL THEN NULL
         WHEN json_valid(metadata) AND json_type(try_cast(metadata AS JSON)) = 'OBJECT' THEN 'valid'
         ELSE 'invalid' END AS state,
    CASE WHEN json_valid(metadata) AND json_type(try_cast(metadata AS JSON)) = 'OBJECT'
         THEN from_json(metadata, '{_PAYLOAD}') END AS m
  FROM click_events)
"""

METADATA_DECODE_SQL = f"""
WITH {_DECODED}
SELECT event_id, action, state, m.product_id, m.product_name, m.product_category, m.product_price,
  m.order_id, m.order_total, CAST(len(m.products) AS INT) AS line_count
FROM dm
"""

_ORDERS = f"""
WITH {_DECODED},
o AS (SELECT * FROM dm WHERE action = 'purchase' AND m.products IS NOT NULL)
"""

ORDER_TOTALS_SQL = _ORDERS + """
SELECT event_id, m.order_id, CAST(len(m.products) AS INT) AS line_count, m.order_total AS stored_total,
  CASE WHEN len(m.products) = 0 THEN CAST(0 AS DECIMAL(18,2))
       WHEN list_bool_or(list_transform(m.products, lambda p: p.product_price IS NULL OR p.quantity IS NULL)) THEN NULL
       ELSE CAST(list_sum(list_transform(m.products, lambda p: p.product_price * p.quantity)) AS DECIMAL(18,2)) END
    AS computed_total,
  m.order_total = (CASE WHEN len(m.products) = 0 THEN CAST(0 AS DECIMAL(18,2))
       WHEN list_bool_or(list_transform(m.products, lambda p: p.product_price IS NULL OR p.quantity IS NULL)) THEN NULL
       ELSE CAST(list_sum(list_transform(m.products, lambda p: p.product_price * p.quantity)) AS DECIMAL(18,2)) END)
    AS matches
FROM o
"""

ORDER_LINES_SQL = _ORDERS + """,
l AS (SELECT event_id, session_id, m.order_id AS order_id,
        unnest(m.products) AS p, generate_subscripts(m.products, 1) AS line_no FROM o)
SELECT event_id, CAST(line_no AS INT) AS line_no, session_id, order_id, p.product_id, p.product_name,
  p.product_category, p.product_price, p.quantity,
  CAST(p.product_price * p.quantity AS DECIMAL(18,2)) AS line_amount
FROM l
"""

CART_ITEMS_SQL = f"""
WITH {_DECODED}
SELECT event_id, session_id, event_time, page, action, m.product_id, m.product_name, m.product_category,
  m.product_price
FROM dm WHERE action IN ('add_to_cart', 'remove_from_cart')
"""

_CONVERTING = f"""
WITH {_DECODED},
o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, metadata) AS rn
    FROM dm WHERE page = 'payment_page' AND action = 'purchase' AND m.products IS NOT NULL)
  WHERE rn = 1),
l AS (SELECT event_id, unnest(m.products) AS p FROM o),
li AS (SELECT event_id, p.product_id, p.product_name, p.product_category, p.quantity,
         CAST(p.product_price * p.quantity AS DECIMAL(18,2)) AS amount FROM l)
"""

CATEGORY_REVENUE_SQL = _CONVERTING + """
SELECT product_category, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT event_id)::BIGINT AS orders
FROM li GROUP BY product_category
"""

TOP_PRODUCTS_SQL = _CONVERTING + """,
t AS (
  SELECT product_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue,
    sum(quantity)::BIGINT AS units, count(DISTINCT event_id)::BIGINT AS orders
  FROM li WHERE product_id IS NOT NULL GROUP BY product_id),
n AS (
  SELECT product_id, product_name FROM (
    SELECT product_id, product_name,
      row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) AS rn
    FROM li WHERE product_id IS NOT NULL GROUP BY product_id, product_name)
  WHERE rn = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.product_id) AS INT) AS rank,
    t.product_id, n.product_name, t.revenue, t.units, t.orders
  FROM t LEFT JOIN n USING (product_id))
WHERE rank <= 10
"""

CO_PURCHASED_PRODUCTS_SQL = _CONVERTING + """,
op AS (SELECT DISTINCT event_id, product_id FROM li WHERE product_id IS NOT NULL),
pr AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM op a JOIN op b ON a.event_id = b.event_id AND a.product_id < b.product_id
  GROUP BY 1, 2)
SELECT product_a, product_b, orders::BIGINT AS orders, orders / (SELECT count(*) FROM o) AS support
FROM pr WHERE orders >= 3
"""

ORDER_ID_REUSE_SQL = f"""
WITH {_DECODED}
SELECT m.order_id AS order_id, count(DISTINCT event_id)::BIGINT AS events,
  count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT m.order_total)::BIGINT AS totals
FROM dm WHERE action = 'purchase' AND m.order_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT event_id) >= 2
"""

_REVENUE_ORDERS = f"""
WITH {_DECODED},
r AS (
  SELECT * FROM (
    SELECT *, m.order_total AS order_total,
      row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, m.order_total, event_time, user_id NULLS LAST) AS rn
    FROM dm WHERE page = 'payment_page' AND action = 'purchase' AND m.order_total IS NOT NULL)
  WHERE rn = 1)
"""

REVENUE_ACTUAL_SQL = _REVENUE_ORDERS + """
SELECT count(*)::BIGINT AS orders, CAST(coalesce(sum(order_total), 0) AS DECIMAL(18,2)) AS revenue,
  CASE WHEN count(*) > 0 THEN CAST(coalesce(sum(order_total), 0) AS DOUBLE) / count(*) ELSE 0.0 END
    AS mean_order_value
FROM r
"""

DAILY_REVENUE_SQL = _REVENUE_ORDERS + """,
s AS (
  SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT session_id) AS sessions,
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END) AS ps
  FROM click_events GROUP BY 1),
d AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS orders, sum(order_total) AS revenue
      FROM r GROUP BY 1)
SELECT s.event_date, s.sessions::BIGINT AS sessions, s.ps::BIGINT AS purchase_sessions,
  coalesce(d.orders, 0)::BIGINT AS orders, CAST(coalesce(d.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM s LEFT JOIN d USING (event_date)
"""

NET_REVENUE_SQL = _REVENUE_ORDERS + """,
b AS (SELECT event_id, coalesce(sum(amount_cents), 0) AS cents FROM (SELECT DISTINCT * FROM refunds) GROUP BY 1),
d AS (
  SELECT CAST(event_time AS DATE) AS order_date, count(*) AS orders, count(cents) AS refunded_orders,
    sum(order_total) AS gross, coalesce(sum(cents), 0)::DECIMAL(18,2) / 100 AS refunded
  FROM r LEFT JOIN b USING (event_id) GROUP BY 1)
SELECT order_date, orders::BIGINT AS orders, refunded_orders::BIGINT AS refunded_orders,
  CAST(gross AS DECIMAL(18,2)) AS gross_revenue, CAST(refunded AS DECIMAL(18,2)) AS refunded,
  CAST(CAST(gross AS DECIMAL(18,2)) - CAST(refunded AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS net_revenue
FROM d
"""

COHORT_LIFETIME_VALUE_SQL = _REVENUE_ORDERS + """,
b AS (SELECT event_id, sum(amount_cents) AS cents FROM (SELECT DISTINCT * FROM refunds) GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM click_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
w AS (SELECT DISTINCT cohort_week, week FROM a JOIN c USING (user_id)),
v AS (
  SELECT cohort_week, CAST(date_trunc('week', event_time) AS DATE) AS week, count(*) AS orders,
    sum(order_total) - coalesce(sum(cents), 0)::DECIMAL(18,2) / 100 AS net
  FROM r JOIN c USING (user_id) LEFT JOIN b USING (event_id) GROUP BY 1, 2),
n AS (
  SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INT) AS week_offset, cohort_size,
    coalesce(orders, 0)::BIGINT AS orders, CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net_revenue
  FROM w JOIN z USING (cohort_week) LEFT JOIN v USING (cohort_week, week))
SELECT * EXCLUDE s, CAST(s AS DECIMAL(18,2)) AS cumulative_revenue, s::DOUBLE / cohort_size AS value_per_shopper
FROM (SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_week ORDER BY week_offset) AS s FROM n)
"""

USER_ROLLUP_SQL = f"""
WITH {_DECODED},
r AS (
  SELECT user_id, m.order_total AS order_total FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, event_id ORDER BY ingested_at, m.order_total) AS rn
    FROM dm WHERE user_id IS NOT NULL AND page = 'payment_page' AND action = 'purchase'
      AND m.order_total IS NOT NULL)
  WHERE rn = 1),
rv AS (SELECT user_id, sum(order_total) AS revenue FROM r GROUP BY 1),
a AS (
  SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
    count(DISTINCT CASE WHEN page = 'payment_page' AND action = 'purchase' THEN session_id END) AS ps,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
  FROM click_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT a.user_id, events::BIGINT AS events, sessions::BIGINT AS sessions, ps::BIGINT AS purchase_sessions,
  CAST(coalesce(rv.revenue, 0) AS DECIMAL(18,2)) AS revenue, first_event_time, last_event_time
FROM a LEFT JOIN rv USING (user_id)
"""

CART_ABANDONMENT_SQL = f"""
WITH {_DECODED},
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, metadata NULLS LAST, event_time, page, action) AS rn
    FROM dm WHERE session_id IS NOT NULL)
  WHERE rn = 1),
s AS (
  SELECT session_id,
    count(*) FILTER (WHERE action = 'add_to_cart') AS adds,
    count(*) FILTER (WHERE action = 'remove_from_cart') AS removes,
    coalesce(sum(m.product_price) FILTER (WHERE action = 'add_to_cart'), 0)
      - coalesce(sum(m.product_price) FILTER (WHERE action = 'remove_from_cart'), 0) AS cart_value,
    bool_or(page = 'payment_page' AND action = 'purchase') AS purchased,
    max(event_time) AS last_event_time
  FROM k GROUP BY 1)
SELECT session_id, adds::BIGINT AS adds, removes::BIGINT AS removes,
  CAST(cart_value AS DECIMAL(18,2)) AS cart_value, last_event_time
FROM s WHERE adds > 0 AND NOT purchased
"""

_REPAIRED = """
CASE
  WHEN page IN ('homepage', 'category_page')
       AND action IN ('add_to_cart', 'remove_from_cart', 'begin_checkout', 'purchase') THEN 'click'
  WHEN page = 'product_page' AND action IN ('begin_checkout', 'purchase') THEN 'add_to_cart'
  WHEN page IN ('checkout_page', 'payment_page') AND action = 'add_to_cart' THEN 'click'
  WHEN page = 'order_confirmation' AND action <> 'page_view' THEN 'page_view'
  ELSE action END
"""

ACTION_REPAIR_SQL = f"""
SELECT event_id, session_id, user_id, event_time, page, {_REPAIRED} AS action, action AS original_action,
  coalesce(({_REPAIRED}) <> action, false) AS repaired, device, traffic_source, metadata, ingested_at
FROM click_events
"""

REPAIRED_FUNNEL_SQL = f"""
WITH st AS (SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
rp AS (SELECT session_id, page, action AS original_action, {_REPAIRED} AS action FROM click_events),
tot AS (SELECT count(*) AS n, count(DISTINCT session_id) AS s FROM click_events),
c AS (
  SELECT st.stage_index, st.stage_label AS stage,
    (SELECT count(DISTINCT session_id) FROM rp WHERE rp.page = st.page AND rp.action = st.action) AS sessions,
    (SELECT count(DISTINCT session_id) FROM rp WHERE rp.page = st.page AND rp.original_action = st.action)
      AS original_sessions
  FROM st),
l AS (SELECT c.*, lag(sessions) OVER (ORDER BY stage_index) AS prev FROM c)
SELECT stage_index, stage, sessions::BIGINT AS sessions, original_sessions::BIGINT AS original_sessions,
  CASE WHEN tot.s > 0 THEN sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - sessions) / prev END
    AS drop_rate_from_previous
FROM l, tot WHERE tot.n > 0
"""

_CRAWLERS = """
cs AS (
  SELECT session_id, count(*) AS events, min(event_time) AS f, max(event_time) AS l,
    count(DISTINCT user_id) AS users
  FROM click_events WHERE session_id IS NOT NULL GROUP BY 1
  HAVING count(*) > 1000 OR datediff('microsecond', min(event_time), max(event_time)) > 86400000000)
"""

CRAWLER_SESSIONS_SQL = f"""
WITH {_CRAWLERS}
SELECT session_id, events::BIGINT AS events, datediff('microsecond', f, l) / 3600000000.0 AS span_hours,
  users::BIGINT AS users, events / (SELECT count(*) FROM click_events) AS share_of_rows
FROM cs
"""

HUMAN_FUNNEL_SQL = f"""
WITH {_CRAWLERS},
st AS (SELECT stage_index, stage_label, page, action FROM funnel_steps WHERE funnel_name = 'purchase_journey'),
ev AS (SELECT * FROM click_events WHERE session_id IS NULL OR session_id NOT IN (SELECT session_id FROM cs)),
tot AS (SELECT (SELECT count(*) FROM click_events) AS n, count(DISTINCT session_id) AS s FROM ev),
c AS (
  SELECT st.stage_index, st.stage_label AS stage, count(DISTINCT e.session_id) AS sessions
  FROM st LEFT JOIN ev e ON e.page = st.page AND e.action = st.action GROUP BY 1, 2),
l AS (SELECT c.*, lag(sessions) OVER (ORDER BY stage_index) AS prev FROM c)
SELECT stage_index, stage, sessions::BIGINT AS sessions,
  CASE WHEN tot.s > 0 THEN sessions / tot.s ELSE 0.0 END AS conversion_rate,
  CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - sessions) / prev END
    AS drop_rate_from_previous,
  (SELECT count(*) FROM cs)::BIGINT AS removed_sessions
FROM l, tot WHERE tot.n > 0
"""

EVENT_QUALITY_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS row_count,
  count(*) FILTER (WHERE session_id IS NULL)::BIGINT AS null_session,
  count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user,
  count(*) FILTER (WHERE device IS NULL)::BIGINT AS null_device,
  count(*) FILTER (WHERE traffic_source IS NULL)::BIGINT AS null_source,
  count(*) FILTER (WHERE metadata IS NULL)::BIGINT AS null_metadata,
  count(*) FILTER (WHERE device IS NOT NULL AND device NOT IN ('desktop', 'mobile', 'tablet'))::BIGINT
    AS unknown_device,
  count(*) FILTER (WHERE traffic_source IS NOT NULL AND traffic_source NOT IN
    ('organic_search', 'paid_search', 'social_media', 'direct', 'email', 'referral'))::BIGINT AS unknown_source,
  count(*) FILTER (WHERE coalesce(({_REPAIRED}) <> action, false))::BIGINT AS impossible_action,
  count(*) FILTER (WHERE metadata IS NOT NULL AND NOT (json_valid(metadata)
    AND coalesce(json_type(try_cast(metadata AS JSON)) = 'OBJECT', false)))::BIGINT AS invalid_metadata,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_events)))::BIGINT AS repeated_rows,
  (count(*) - count(DISTINCT event_id))::BIGINT AS repeated_event_ids,
  count(*) FILTER (WHERE event_time > ingested_at)::BIGINT AS clock_ahead,
  count(*) FILTER (WHERE datediff('microsecond', event_time, ingested_at) > 86400000000)::BIGINT AS late
FROM click_events
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH b AS (
  SELECT CAST(ingested_at AS DATE) AS arrival_date, session_id,
    datediff('microsecond', event_time, ingested_at) AS late,
    CASE WHEN datediff('microsecond', event_time, ingested_at) < 0 THEN 'ahead'
         WHEN datediff('microsecond', event_time, ingested_at) < 3600000000 THEN '0-1h'
         WHEN datediff('microsecond', event_time, ingested_at) < 86400000000 THEN '1h-1d'
         WHEN datediff('microsecond', event_time, ingested_at) < 604800000000 THEN '1d-7d'
         ELSE '7d+' END AS band
  FROM click_events)
SELECT arrival_date, band, count(*)::BIGINT AS row_count, count(DISTINCT session_id)::BIGINT AS sessions,
  max(late) / 1000000.0 AS max_lateness_seconds
FROM b GROUP BY 1, 2
"""


def event_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated store (a new committed version) and read it back."""
    out = storage.work_dir(spark, "dedup")
    storage.write_version(qa.event_dedup(_events(spark, root)), out, "events")
    return storage.read_latest(spark, out, "events")


EVENT_DEDUP_SQL = """
SELECT event_id, session_id, user_id, event_time, page, action, device, traffic_source, metadata, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, session_id NULLS LAST,
    user_id NULLS LAST, event_time NULLS LAST, page NULLS LAST, action NULLS LAST, device NULLS LAST,
    traffic_source NULLS LAST, metadata NULLS LAST) AS rn
  FROM click_events)
WHERE rn = 1
"""

REPEAT_PURCHASE_INTERVAL_SQL = """
WITH k AS (
  SELECT user_id, event_id, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, event_id ORDER BY ingested_at, event_time) AS rn
    FROM click_events WHERE page = 'payment_page' AND action = 'purchase' AND user_id IS NOT NULL)
  WHERE rn = 1),
g AS (
  SELECT *, datediff('microsecond', lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id),
    event_time) / 86400000000.0 AS gap
  FROM k)
SELECT user_id, count(*)::BIGINT AS purchases, min(event_time) AS first_purchase_time,
  max(event_time) AS last_purchase_time, min(gap) AS min_gap_days, max(gap) AS max_gap_days,
  datediff('microsecond', min(event_time), max(event_time)) / 86400000000.0 / (count(*) - 1) AS mean_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""
