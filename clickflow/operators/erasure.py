"""Which rows a shopper's erasure request covers, and what remains without them.

A row belongs to a request if it carries the shopper's id, or if it carries no id at all and its
session is one of the shopper's.  ``requests`` and ``sessions`` are the two tables that say so:
the requested ``user_id`` values, and the (session_id, user_id) pairs seen on their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNNAMED = "user_id IS NULL AND session_id IS NOT NULL"


def requested_sessions(traces: DataFrame, requests: DataFrame) -> DataFrame:
    """The sessions in which requested shoppers were seen, each with its shoppers."""
    seen = traces.where(F.col("session_id").isNotNull()).select("session_id", "user_id").distinct()
    return seen.join(requests, "user_id", "left_semi").select("session_id", "user_id")


def without_requested(rows: DataFrame, requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """``rows`` less those that some request covers; repeated rows and all columns stay as they are.

    Rows with neither id pass by the joins, so they never meet in one task.
    """
    named = rows.where(F.col("user_id").isNotNull()).join(requests, "user_id", "left_anti")
    unnamed = rows.where(UNNAMED).join(sessions.select("session_id").distinct(), "session_id", "left_anti")
    neither = rows.where("user_id IS NULL AND session_id IS NULL")
    return named.select(*rows.columns).unionByName(unnamed.select(*rows.columns)).unionByName(neither)


def refund_owners(traces: DataFrame, refunds: DataFrame, requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """The (event_id, user_id) pairs of refunded events that a request covers."""
    refunded = traces.join(refunds.select("event_id").distinct(), "event_id", "left_semi")
    own = refunded.join(requests, "user_id", "left_semi").select("event_id", "user_id")
    unnamed = refunded.where(UNNAMED).select("event_id", "session_id").distinct().join(sessions, "session_id")
    return own.unionByName(unnamed.select("event_id", "user_id")).distinct()


def erased_per_request(
    traces: DataFrame, refunds: DataFrame, requests: DataFrame, sessions: DataFrame, owners: DataFrame
) -> DataFrame:
    """Per requested shopper: stored events, landed lines and refunds that go; what fits several requests counts for each.

    ``traces`` are the rows of both tables, with ``is_landed``.  They are counted per shopper, or per session where
    the shopper is missing, before they meet the requests.
    """
    counts = [F.count_if(~F.col("is_landed")).alias("stored_events"), F.count_if("is_landed").alias("landed_lines")]
    own = traces.groupBy("user_id").agg(*counts).join(requests, "user_id", "left_semi")
    unnamed = traces.where(UNNAMED).groupBy("session_id").agg(*counts).join(sessions, "session_id").drop("session_id")
    rows = own.unionByName(unnamed).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("stored_events", "landed_lines")])
    paid = refunds.select("refund_id", "event_id").distinct().join(owners, "event_id")
    paid = paid.groupBy("user_id").agg(F.count_distinct("refund_id").alias("refunds"))
    return requests.join(rows, "user_id", "left").join(paid, "user_id", "left").fillna(0, ["stored_events", "landed_lines", "refunds"])
