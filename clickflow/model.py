"""Data model: event schema, funnel definitions and the defaults the reports use.

A funnel is an ordered list of stages; an event reaches a stage when its
``page`` and ``action`` both equal the stage's, exactly.  Funnel definitions
live in a small table (``funnel_steps``).  A report on one funnel reads that
funnel's stages into a ``FunnelSpec`` on the driver and turns them into plain
Catalyst predicates instead of joining the event table.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The event store's columns, as the stored table holds them.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("session_id", StringType()),
        StructField("user_id", LongType()),
        StructField("event_time", TimestampNTZType()),
        StructField("page", StringType()),
        StructField("action", StringType()),
        StructField("device", StringType()),
        StructField("traffic_source", StringType()),
        StructField("metadata", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Field order of the producer's CSV files (the stored ``event_time`` is
# called ``timestamp`` there, and ``ingested_at`` is not written).
CSV_FIELDS = [
    "event_id",
    "session_id",
    "user_id",
    "timestamp",
    "page",
    "action",
    "device",
    "traffic_source",
    "metadata",
]

# Known values of the categorical event columns.
PAGES = [
    "homepage",
    "category_page",
    "product_page",
    "cart_page",
    "checkout_page",
    "payment_page",
    "order_confirmation",
]
ACTIONS = ["page_view", "click", "add_to_cart", "remove_from_cart", "begin_checkout", "purchase"]
DEVICES = ["desktop", "mobile", "tablet"]
TRAFFIC_SOURCES = ["organic_search", "paid_search", "social_media", "direct", "email", "referral"]

_ITEM_FIELDS = [
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("product_category", StringType()),
    StructField("product_price", DecimalType(12, 2)),
]

# One struct covers the three metadata shapes: {}, a cart item and an order.
METADATA_SCHEMA = StructType(
    _ITEM_FIELDS
    + [
        StructField("order_id", LongType()),
        StructField("order_total", DecimalType(18, 2)),
        StructField(
            "products",
            ArrayType(StructType(_ITEM_FIELDS + [StructField("quantity", IntegerType())])),
        ),
    ]
)

DEFAULT_FUNNEL = "purchase_journey"
# Assumed value of one order when revenue is estimated from conversions.
ASSUMED_ORDER_VALUE = Decimal("85.50")
# Severity thresholds of a drop rate: strictly above HIGH is High,
# strictly above MEDIUM is Medium, anything else is Low.
SEVERITY_HIGH = 0.30
SEVERITY_MEDIUM = 0.15
# The page and action of a converting purchase.
PURCHASE_PAGE = "payment_page"
PURCHASE_ACTION = "purchase"


@dataclass(frozen=True)
class Stage:
    index: int
    label: str
    page: str
    action: str

    def matches(self, page: Column | None = None, action: Column | None = None) -> Column:
        """True when an event's page and action both equal this stage's."""
        page = F.col("page") if page is None else page
        action = F.col("action") if action is None else action
        return (page == F.lit(self.page)) & (action == F.lit(self.action))


@dataclass(frozen=True)
class FunnelSpec:
    name: str
    stages: tuple[Stage, ...]

    @property
    def first(self) -> Stage:
        return self.stages[0]

    @property
    def last(self) -> Stage:
        return self.stages[-1]


# The eight-stage purchase journey, in order: (label, page, action).
PURCHASE_JOURNEY = FunnelSpec(
    DEFAULT_FUNNEL,
    tuple(
        Stage(i, label, page, action)
        for i, (label, page, action) in enumerate(
            [
                ("Homepage Visit", "homepage", "page_view"),
                ("Category Page Visit", "category_page", "page_view"),
                ("Product Page Visit", "product_page", "page_view"),
                ("Add to Cart", "product_page", "add_to_cart"),
                ("Cart View", "cart_page", "page_view"),
                ("Checkout", "checkout_page", "page_view"),
                ("Payment", "payment_page", "page_view"),
                ("Purchase", "payment_page", "purchase"),
            ],
            start=1,
        )
    ),
)


def funnel_spec(steps: DataFrame, name: str = DEFAULT_FUNNEL) -> FunnelSpec:
    """The definition of one funnel from a ``funnel_steps`` table."""
    rows = steps.where(F.col("funnel_name") == F.lit(name)).select("stage_index", "stage_label", "page", "action")
    stages = sorted((Stage(*r) for r in rows.distinct().collect()), key=lambda s: s.index)
    if not stages:
        raise ValueError(f"funnel {name!r} is not defined")
    if len({s.index for s in stages}) != len(stages):
        raise ValueError(f"funnel {name!r} defines a stage index twice")
    return FunnelSpec(name, tuple(stages))
