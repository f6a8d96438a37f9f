"""Orders, order lines, cart items and revenue from event payloads.

Selection is always by ``page``/``action``, never by which payload fields
are present: the producer can attach a stale payload to another action.
Orders are keyed by ``event_id`` -- producer order ids are random and
collide -- and a re-delivered event counts once, as its first-arriving
copy.  Order lines come from the order's own ``products`` array, so line
and pair work is per row and never needs a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.metadata import computed_total, line_amount, metadata_state, with_payload
from clickflow.operators.segments import is_purchase


def _first_copy(rows: DataFrame, key: list[str], tie: list[Column], keep: list[str]) -> DataFrame:
    """One row per ``key``: the copy with the earliest ingested_at, then ``tie``.

    ``min_by`` is an ordinary aggregate, so the choice is made with a
    partial (map-side) aggregate before the shuffle.
    """
    order = F.struct(F.col("ingested_at"), *tie)
    picked = rows.groupBy(*key).agg(F.min_by(F.struct(*[F.col(c) for c in keep]), order).alias("_kept"))
    return picked.select(*key, *[F.col("_kept")[c].alias(c) for c in keep])


def decoded(events: DataFrame) -> DataFrame:
    """Events with ``state`` and the decoded payload struct ``m``."""
    return with_payload(events)


def metadata_decode(events: DataFrame) -> DataFrame:
    """Every event with its payload decoded into typed fields, or NULLs."""
    d = decoded(events)
    m = F.col("m")
    return d.select(
        "event_id",
        "action",
        "state",
        m["product_id"].alias("product_id"),
        m["product_name"].alias("product_name"),
        m["product_category"].alias("product_category"),
        m["product_price"].alias("product_price"),
        m["order_id"].alias("order_id"),
        m["order_total"].alias("order_total"),
        F.when(m["products"].isNotNull(), F.size(m["products"])).cast("int").alias("line_count"),
    )


def invalid_metadata(events: DataFrame) -> DataFrame:
    """Quarantine: events whose metadata is not one JSON object, with the text."""
    return events.where(metadata_state("metadata") == F.lit("invalid")).select("event_id", "metadata")


def purchase_orders(events: DataFrame) -> DataFrame:
    """Purchase events (any page) whose payload is an object with a products array."""
    d = decoded(events)
    return d.where((F.col("action") == F.lit("purchase")) & F.col("m")["products"].isNotNull())


def order_totals(events: DataFrame) -> DataFrame:
    """Stored versus recomputed order totals, per purchase row."""
    m = F.col("m")
    stored = m["order_total"]
    computed = computed_total(m["products"])
    return purchase_orders(events).select(
        "event_id",
        m["order_id"].alias("order_id"),
        F.size(m["products"]).cast("int").alias("line_count"),
        stored.alias("stored_total"),
        computed.alias("computed_total"),
        (stored == computed).alias("matches"),
    )


def order_lines(events: DataFrame) -> DataFrame:
    """One row per ordered product of every purchase row, with its 1-based position."""
    m = F.col("m")
    exploded = purchase_orders(events).select(
        "event_id", "session_id", m["order_id"].alias("order_id"), F.posexplode(m["products"]).alias("pos", "p")
    )
    p = F.col("p")
    return exploded.select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "session_id",
        "order_id",
        p["product_id"].alias("product_id"),
        p["product_name"].alias("product_name"),
        p["product_category"].alias("product_category"),
        p["product_price"].alias("product_price"),
        p["quantity"].alias("quantity"),
        line_amount(p["product_price"], p["quantity"]).alias("line_amount"),
    )


def cart_items(events: DataFrame) -> DataFrame:
    """The product of each add-to-cart or remove-from-cart event."""
    d = decoded(events.where(F.col("action").isin("add_to_cart", "remove_from_cart")))
    m = F.col("m")
    return d.select(
        "event_id",
        "session_id",
        "event_time",
        "page",
        "action",
        m["product_id"].alias("product_id"),
        m["product_name"].alias("product_name"),
        m["product_category"].alias("product_category"),
        m["product_price"].alias("product_price"),
    )


def converting_orders(events: DataFrame) -> DataFrame:
    """Converting purchases with a products array, one copy per event_id.

    The kept copy is the earliest ingested_at, then the smallest metadata text, then the smallest user_id.
    """
    rows = decoded(events.where(is_purchase())).where(F.col("m")["products"].isNotNull())
    return _first_copy(
        rows,
        ["event_id"],
        [F.col("metadata"), F.col("user_id").isNull(), F.col("user_id")],
        ["session_id", "user_id", "event_time", "m"],
    )


def converting_lines(events: DataFrame) -> DataFrame:
    orders = converting_orders(events)
    p = F.col("p")
    return orders.select("event_id", F.explode(F.col("m")["products"]).alias("p")).select(
        "event_id",
        p["product_id"].alias("product_id"),
        p["product_name"].alias("product_name"),
        p["product_category"].alias("product_category"),
        p["quantity"].alias("quantity"),
        line_amount(p["product_price"], p["quantity"]).alias("amount"),
    )


def _zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")


def category_revenue(events: DataFrame) -> DataFrame:
    """Lines, units, revenue and orders per product category of converting orders."""
    per_order = (
        converting_lines(events)
        .groupBy("product_category", "event_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("revenue"),
        )
    )
    return per_order.groupBy("product_category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        _zero_money(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest converting revenue.

    The top-k is an ordered limit, which Spark runs as a per-partition
    top-k followed by a merge of k rows per partition, not a global sort.
    """
    lines = converting_lines(events).where(F.col("product_id").isNotNull())
    totals = (
        lines.groupBy("product_id", "event_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
        .groupBy("product_id")
        .agg(
            _zero_money(F.sum("revenue")).alias("revenue"),
            F.sum("units").cast("long").alias("units"),
            F.count(F.lit(1)).cast("long").alias("orders"),
        )
    )
    names = (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("product_id")
        .agg(F.min_by("product_name", F.struct(-F.col("n"), F.col("product_name"))).alias("product_name"))
    )
    top = totals.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        top.join(names, "product_id", "left")
        .select(
            F.row_number().over(w).cast("int").alias("rank"),
            "product_id",
            "product_name",
            "revenue",
            "units",
            "orders",
        )
    )


def co_purchased_products(events: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` converting orders.

    Pairs are formed inside each order's own products array (a per-row
    expression), then counted with a partially aggregated group-by.
    """
    orders = converting_orders(events)
    ids = F.array_sort(
        F.array_distinct(
            F.filter(F.transform(F.col("m")["products"], lambda p: p["product_id"]), lambda x: x.isNotNull())
        )
    )
    pairs = F.flatten(
        F.transform(
            ids,
            lambda a: F.transform(
                F.filter(ids, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
            ),
        )
    )
    counted = (
        orders.select(F.inline(pairs))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    all_orders = orders.agg(F.count(F.lit(1)).cast("double")).scalar()
    return counted.withColumn("support", F.col("orders") / all_orders)


def order_id_reuse(events: DataFrame) -> DataFrame:
    """Order ids carried by two or more distinct purchase events."""
    d = decoded(events.where(F.col("action") == F.lit("purchase")))
    m = F.col("m")
    rows = d.where(m["order_id"].isNotNull()).select(
        m["order_id"].alias("order_id"), "event_id", "session_id", m["order_total"].alias("order_total")
    )
    return (
        rows.groupBy("order_id")
        .agg(
            F.count_distinct("event_id").cast("long").alias("events"),
            F.count_distinct("session_id").cast("long").alias("sessions"),
            F.count_distinct("order_total").cast("long").alias("totals"),
        )
        .where(F.col("events") >= 2)
    )


def order_revenue_rows(events: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Converting purchases with a numeric order_total, one copy per ``key``.

    The kept copy is the earliest ingested_at, then the smallest order_total, the earliest event_time and
    the smallest user_id.
    """
    key = key or ["event_id"]
    d = decoded(events.where(is_purchase()))
    rows = d.where(F.col("m")["order_total"].isNotNull()).withColumn("order_total", F.col("m")["order_total"])
    keep = [c for c in ["user_id", "session_id", "event_time", "order_total"] if c not in key]
    tie = [F.col("order_total"), F.col("event_time"), F.col("user_id").isNull(), F.col("user_id")]
    return _first_copy(rows, key, tie, keep)


def revenue_actual(events: DataFrame) -> DataFrame:
    """Order count, revenue and mean order value of real converting orders."""
    orders = order_revenue_rows(events)
    return orders.agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        _zero_money(F.sum("order_total")).alias("revenue"),
    ).select(
        "orders",
        "revenue",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders"))
        .otherwise(F.lit(0.0))
        .alias("mean_order_value"),
    )


def daily_revenue(events: DataFrame) -> DataFrame:
    """Per event date: sessions, purchasing sessions, converting orders and revenue."""
    dated = events.withColumn("event_date", F.to_date("event_time"))
    sessions = (
        dated.groupBy("event_date", "session_id")
        .agg(F.bool_or(is_purchase()).alias("_p"))
        .groupBy("event_date")
        .agg(
            F.count("session_id").cast("long").alias("sessions"),
            F.count_if(F.col("session_id").isNotNull() & F.col("_p")).cast("long").alias("purchase_sessions"),
        )
    )
    orders = (
        order_revenue_rows(events)
        .withColumn("event_date", F.to_date("event_time"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).cast("long").alias("orders"), F.sum("order_total").alias("revenue"))
    )
    return sessions.join(orders, "event_date", "left").select(
        "event_date",
        "sessions",
        "purchase_sessions",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        _zero_money(F.col("revenue")).alias("revenue"),
    )


def refunds_without_order(events: DataFrame, refunds: DataFrame) -> DataFrame:
    """The refund_id of every refund whose event_id is no converting order's."""
    orders = order_revenue_rows(events).select("event_id")
    return refunds.distinct().join(orders, "event_id", "left_anti").select("refund_id")


def orders_with_refunds(events: DataFrame, refunds: DataFrame) -> DataFrame:
    """The rows of ``order_revenue_rows`` with ``cents``, all that was paid back for the order; NULL without a refund.

    Refunds are summed per order before the join, so several refunds never multiply an order.
    """
    paid_back = refunds.distinct().groupBy("event_id").agg(F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents"))
    return order_revenue_rows(events).join(paid_back, "event_id", "left")


def net_revenue(events: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order date: orders, refunded orders, and revenue before and after refunds, whenever they were paid."""
    daily = orders_with_refunds(events, refunds).groupBy(F.to_date("event_time").alias("order_date")).agg(
        F.count("*").alias("orders"),
        F.count("cents").alias("refunded_orders"),
        _zero_money(F.sum("order_total")).alias("gross_revenue"),
        _zero_money(F.sum("cents").cast("decimal(20,0)") / 100).alias("refunded"),
    )
    return daily.withColumn("net_revenue", (F.col("gross_revenue") - F.col("refunded")).cast("decimal(18,2)"))


def user_rollup(events: DataFrame) -> DataFrame:
    """Per shopper: events, sessions, purchasing sessions, revenue, first and last activity."""
    return shopper_totals(events).drop("converted")


def shopper_totals(events: DataFrame) -> DataFrame:
    """The columns of ``user_rollup`` and ``converted``, true for a purchase in a session without id, too."""
    users = events.where(F.col("user_id").isNotNull())
    activity = (
        users.groupBy("user_id", "session_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.bool_or(is_purchase()).alias("_p"),
            F.min("event_time").alias("_first"),
            F.max("event_time").alias("_last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("_rows").cast("long").alias("events"),
            F.count("session_id").cast("long").alias("sessions"),
            F.count_if(F.col("session_id").isNotNull() & F.col("_p")).cast("long").alias("purchase_sessions"),
            F.min("_first").alias("first_event_time"),
            F.max("_last").alias("last_event_time"),
            F.bool_or(F.coalesce("_p", F.lit(False))).cast("int").alias("converted"),
        )
    )
    revenue = (
        order_revenue_rows(users, key=["user_id", "event_id"])
        .groupBy("user_id")
        .agg(F.sum("order_total").alias("revenue"))
    )
    return activity.join(revenue, "user_id", "left").select(
        "user_id",
        "events",
        "sessions",
        "purchase_sessions",
        _zero_money(F.col("revenue")).alias("revenue"),
        "first_event_time",
        "last_event_time",
        "converted",
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Sessions that added to cart but never purchased, with the value left behind."""
    rows = events.where(F.col("session_id").isNotNull())
    kept = _first_copy(
        rows,
        ["event_id"],
        [F.col("metadata").isNull(), F.col("metadata"), F.col("event_time"), F.col("page"), F.col("action")],
        ["session_id", "event_time", "page", "action", "metadata"],
    )
    price = F.col("m")["product_price"]
    add = F.col("action") == F.lit("add_to_cart")
    remove = F.col("action") == F.lit("remove_from_cart")
    per = decoded(kept).groupBy("session_id").agg(
        F.count_if(add).cast("long").alias("adds"),
        F.count_if(remove).cast("long").alias("removes"),
        F.sum(F.when(add, price)).alias("_added"),
        F.sum(F.when(remove, price)).alias("_removed"),
        F.bool_or(is_purchase()).alias("_purchased"),
        F.max("event_time").alias("last_event_time"),
    )
    return per.where((F.col("adds") > 0) & ~F.col("_purchased")).select(
        "session_id",
        "adds",
        "removes",
        (_zero_money(F.col("_added")) - _zero_money(F.col("_removed"))).cast("decimal(18,2)").alias("cart_value"),
        "last_event_time",
    )


def repeat_purchase_intervals(events: DataFrame) -> DataFrame:
    """Per shopper with two or more converting purchases: the days between consecutive ones.

    Purchases are converting purchase events of known shoppers, one copy per
    event_id (earliest ingested_at, then the earliest event_time), ordered by
    event_time then event_id.  Gaps come from ``consecutive_pairs``, which
    splits a shopper's history by time bucket.
    """
    from clickflow.operators.sequences import consecutive_pairs

    rows = events.where(is_purchase() & F.col("user_id").isNotNull())
    kept = _first_copy(rows, ["user_id", "event_id"], [F.col("event_time")], ["event_time"])
    paired = consecutive_pairs(kept, "user_id", ["event_time", "event_id"], ["event_time", "event_id"], 24 * 60)
    gap_days = F.timestamp_diff("MICROSECOND", F.col("prev_event_time"), F.col("event_time")) / F.lit(86_400_000_000.0)
    per_user = paired.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.min("event_time").alias("first_purchase_time"),
        F.max("event_time").alias("last_purchase_time"),
        F.min(F.when(F.col("prev_event_id").isNotNull(), gap_days)).alias("min_gap_days"),
        F.max(F.when(F.col("prev_event_id").isNotNull(), gap_days)).alias("max_gap_days"),
    )
    return per_user.where(F.col("purchases") >= 2).withColumn(
        "mean_gap_days",
        F.timestamp_diff("MICROSECOND", F.col("first_purchase_time"), F.col("last_purchase_time"))
        / F.lit(86_400_000_000.0)
        / (F.col("purchases") - 1),
    )
