"""Ordered work inside a session or a shopper's history, without hot partitions.

A window partitioned by ``session_id`` alone would put every row of one
session into one task; a crawler session holding a tenth of the store would
then be sorted by a single task.  Instead rows are windowed by
``(key, time bucket)``: neighbours inside a bucket come from ``lag`` over
that small partition, and the neighbour across a bucket boundary comes from
a second window over one summary row per ``(key, bucket)`` (its first and
last row).  Both windows hold at most one bucket of one key, or one key's
bucket summaries, so the work splits however large a single key grows.
The result is exact: every consecutive pair of the full order is produced
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Width of the time buckets that split one key's rows across tasks.
DEFAULT_BUCKET_MINUTES = 10


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    origin = F.lit("1970-01-01 00:00:00").cast(TimestampNTZType())
    return F.timestamp_diff("MICROSECOND", origin, ts)


def time_bucket(ts: Column | str, minutes: int = DEFAULT_BUCKET_MINUTES) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(minutes * 60_000_000)).cast("long")


def consecutive_pairs(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    minutes: int = DEFAULT_BUCKET_MINUTES,
    with_last: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each row paired with its predecessor in ``order`` within ``key``.

    ``order`` must be a total order inside a key whose first column is the
    event time.  Returns ``key``, the ``carry`` columns of the row and of its
    predecessor (``prev_<c>``, NULL for the key's first row) and the ``keep``
    columns of the row.  With ``with_last``, also returns ``is_last`` (the
    key's final row).
    """
    b = rows.withColumn("_bucket", time_bucket(order[0], minutes))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    ordering = F.struct(*[F.col(c) for c in order])
    carried = F.struct(*[F.col(c) for c in carry])
    summary = b.groupBy(key, "_bucket").agg(
        F.min_by(carried, ordering).alias("_first"), F.max_by(carried, ordering).alias("_last")
    )
    w_b = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(
        key,
        "_bucket",
        F.lag("_last").over(w_b).alias("_prev_last"),
        F.lead("_bucket").over(w_b).isNull().alias("_last_bucket"),
        F.col("_last").alias("_bucket_last"),
    )
    own = [c for c in [*carry, *keep] if c not in order]
    own = list(dict.fromkeys(own))
    in_bucket = b.select(
        key,
        "_bucket",
        *order,
        *own,
        F.lag(carried).over(w_in).alias("_prev_in"),
        F.lead(F.lit(1)).over(w_in).isNull().alias("_last_in"),
    )
    joined = in_bucket.join(summary, [key, "_bucket"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    cols = [key, *order, *own]
    out = joined.select(
        *cols,
        *[prev[c].alias(f"prev_{c}") for c in carry],
        (F.col("_last_in") & F.col("_last_bucket")).alias("is_last"),
    )
    return out if with_last else out.drop("is_last")


def running_position(
    rows: DataFrame, key: str, order: Sequence[str], minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Adds ``position``: each row's 1-based place in ``order`` within ``key``.

    Rows are counted per (key, bucket); a window over those counts gives the
    rows before each bucket, and ``row_number`` inside the bucket adds the
    rest, so no window holds more than one bucket of one key.
    """
    b = rows.withColumn("_bucket", time_bucket(order[0], minutes))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_before"))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    numbered = b.withColumn("_in", F.row_number().over(w_in)).join(offsets, [key, "_bucket"])
    return numbered.withColumn("position", (F.col("_before") + F.col("_in")).cast("long")).drop(
        "_bucket", "_in", "_before"
    )
