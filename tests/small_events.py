"""A small hand-written clickstream covering the funnel's corner cases.

The rows are made up for the tests: six sessions, out-of-order stages, a
repeated stage, a session that purchases on another device and source, an
off-funnel purchase, a stale cart payload and an impossible action.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickflow.model import EVENT_SCHEMA, PURCHASE_JOURNEY

ORDER_9 = (
    '{"order_id": 100001, "order_total": 70.07, "products": [{"product_id": 1001, "product_name": "lamp Pro", '
    '"product_category": "home_decor", "product_price": 19.99, "quantity": 3}, {"product_id": 1002, '
    '"product_name": "atlas Lite", "product_category": "books", "product_price": 10.1, "quantity": 1}]}'
)
ORDER_17 = (
    '{"order_id": 100001, "order_total": 50.0, "products": [{"product_id": 1003, "product_name": "kite Max", '
    '"product_category": "toys", "product_price": 25.0, "quantity": 1}]}'
)
CART_4 = '{"product_id": 1001, "product_name": "lamp Pro", "product_category": "home_decor", "product_price": 19.99}'
CART_16 = '{"product_id": 1003, "product_name": "kite Max", "product_category": "toys", "product_price": 25.0}'

# (event_id, session, user, time, page, action, device, source, metadata)
ROWS = [
    ("e01", "s1", 1, "2024-01-01 10:00:00", "homepage", "page_view", "desktop", "direct", "{}"),
    ("e02", "s1", 1, "2024-01-01 10:00:10", "category_page", "page_view", "desktop", "direct", "{}"),
    ("e03", "s1", 1, "2024-01-01 10:00:20", "product_page", "page_view", "desktop", "direct", "{}"),
    ("e04", "s1", 1, "2024-01-01 10:00:30", "product_page", "add_to_cart", "desktop", "direct", CART_4),
    ("e05", "s1", 1, "2024-01-01 10:00:40", "cart_page", "page_view", "desktop", "direct", "{}"),
    ("e06", "s1", 1, "2024-01-01 10:00:50", "cart_page", "begin_checkout", "desktop", "direct", "{}"),
    ("e07", "s1", 1, "2024-01-01 10:01:00", "checkout_page", "page_view", "desktop", "direct", "{}"),
    ("e08", "s1", 1, "2024-01-01 10:01:10", "payment_page", "page_view", "desktop", "direct", "{}"),
    ("e09", "s1", 1, "2024-01-01 10:01:20", "payment_page", "purchase", "mobile", "email", ORDER_9),
    ("e10", "s1", 1, "2024-01-01 10:01:30", "order_confirmation", "page_view", "desktop", "direct", "{}"),
    ("e11", "s2", 2, "2024-01-01 11:00:00", "homepage", "page_view", "mobile", "organic_search", "{}"),
    ("e12", "s2", 2, "2024-01-01 11:00:10", "homepage", "page_view", "mobile", "organic_search", "{}"),
    ("e13", "s2", 2, "2024-01-01 11:00:20", "category_page", "page_view", "mobile", "organic_search", None),
    ("e14", "s3", 1, "2024-01-01 23:59:59.999999", "product_page", "page_view", "tablet", "paid_search", "{}"),
    ("e15", "s3", 1, "2024-01-02 00:00:00", "homepage", "page_view", "tablet", "paid_search", "{}"),
    ("e16", "s4", 3, "2024-01-02 09:00:00", "cart_page", "page_view", "desktop", "social_media", CART_16),
    ("e17", "s5", 4, "2024-01-02 12:00:00", "checkout_page", "purchase", "mobile", "referral", ORDER_17),
    ("e18", "s6", 5, "2024-01-02 13:00:00", "homepage", "begin_checkout", "desktop", "direct", "{}"),
]


def _ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt)


def small_events(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    rows = [(*r[:3], _ts(r[3]), *r[4:], _ts(r[3])) for r in ROWS + (extra or [])]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


SPEC = PURCHASE_JOURNEY
