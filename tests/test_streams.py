"""Streams equal the batch result after every file, across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickflow.operators import funnel as fn
from clickflow.operators import segments
from clickflow.sources import storage
from clickflow.streaming import live
from tests.small_events import SPEC, small_events

ONCE = {"availableNow": True}
FILES = [["e11", "e12", "e13", "e14", "e15", "e16", "e17", "e18"], ["e01", "e02", "e03", "e04", "e05"],
         ["e06", "e07", "e08", "e09", "e10"]]


def _batch_stage_counts(events):
    counts = {r.stage_index: r.sessions for r in fn.funnel(events, SPEC).collect()}
    counts[0] = fn.session_count(events).first().sessions
    return counts


def test_stage_and_segment_counts_follow_each_file(spark):
    events = small_events(spark)
    work = tempfile.mkdtemp(prefix="clickflow-stream-")
    landing = os.path.join(work, "landing")
    seen = []
    for i, ids in enumerate(FILES):
        events.where(F.col("event_id").isin(ids)).write.mode("append").parquet(landing)
        seen += ids
        stream = live.read_event_stream(spark, landing)
        for q in (
            live.publish_counts(live.live_stage_counts(stream, SPEC), work, "stages", work + "/ck1", ONCE),
            live.publish_counts(live.live_segment_counts(stream), work, "segments", work + "/ck2", ONCE),
        ):
            q.awaitTermination()
        so_far = events.where(F.col("event_id").isin(seen))
        got = {r.stage_index: r.sessions for r in live.stage_count_table(
            spark, storage.read_latest(spark, work, "stages"), SPEC).collect()}
        assert got == _batch_stage_counts(so_far), i
        seg = {(r.dimension, r.segment_value): (r.sessions, r.conversions)
               for r in live.segment_count_table(storage.read_latest(spark, work, "segments")).collect()}
        want = {(r.dimension, r.segment_value): (r.sessions, r.conversions)
                for r in segments.dimension_conversion(so_far).collect()}
        assert seg == want, i


def test_replayed_batch_is_not_written_twice(spark):
    work = tempfile.mkdtemp(prefix="clickflow-replay-")
    df = spark.createDataFrame([(1,)], "x int")
    assert storage.write_version(df, work, "t", "000000000001") is not None
    assert storage.write_version(df, work, "t", "000000000001") is None
    assert storage.read_all(spark, work, "t", "x int").count() == 1


def test_daily_upsert_dedup_and_orders_follow_each_file(spark):
    from clickflow.operators import orders, quality

    events = small_events(spark)
    # A made-up late copy of e09, re-delivered a day later with another device.
    late = events.where(F.col("event_id") == "e09").withColumn("device", F.lit("tablet")).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")
    )
    work = tempfile.mkdtemp(prefix="clickflow-stream2-")
    landing = os.path.join(work, "landing")
    batches = [events.where(F.col("event_id").isin(ids)) for ids in FILES] + [late]
    seen = None
    for i, part in enumerate(batches):
        part.write.mode("append").parquet(landing)
        seen = part if seen is None else seen.unionByName(part)
        stream = live.read_event_stream(spark, landing)
        for q in (
            live.publish_counts(live.live_daily_counts(stream, SPEC), work, "daily", work + "/ck1", ONCE),
            live.append_new(live.dedup_stream(stream), work, "clean", work + "/ck2", ONCE),
            live.append_new(live.order_stream(stream), work, "orders", work + "/ck3", ONCE),
        ):
            q.awaitTermination()
        daily = {(r.event_date, r.stage_index): (r.sessions, r.all_sessions)
                 for r in live.daily_count_table(spark, storage.read_latest(spark, work, "daily"), SPEC).collect()}
        dated = seen.withColumn("event_date", F.to_date("event_time"))
        want = {}
        for r in fn.with_rates(fn.stage_counts(dated, SPEC, by=["event_date"]), by=["event_date"]).collect():
            want[(r.event_date, r.stage_index)] = (r.sessions, r.all_sessions)
        assert daily == want, i
        clean = {r.event_id: r.device for r in storage.read_all(spark, work, "clean", live.CLEAN_SCHEMA).collect()}
        assert clean.keys() == {r.event_id for r in quality.event_dedup(seen).collect()}
        if "e09" in clean:
            assert clean["e09"] == "mobile"
        got = [(r.orders, r.revenue) for r in live.order_revenue_table(
            storage.read_all(spark, work, "orders", live.ORDER_SCHEMA)).collect()]
        expected = orders.revenue_actual(seen).first()
        assert sum(o for o, _ in got) == expected.orders


def test_live_reports_read_like_batch_reports(spark):
    from clickflow.plans.store_jobs import read_report, run_reports

    events = small_events(spark)
    work = tempfile.mkdtemp(prefix="clickflow-live-")
    for ids in FILES:
        events.where(F.col("event_id").isin(ids)).write.mode("append").parquet(work + "/landing")
        stream = live.read_event_stream(spark, work + "/landing")
        live.publish_live_reports(stream, SPEC, work + "/live", work + "/ck", ONCE).awaitTermination()
    run_reports(events, SPEC, work + "/batch")
    for name in ("funnel", "bottlenecks", "device", "traffic_source"):
        of_stream, of_batch = (sorted(map(str, read_report(spark, f"{work}/{kind}", name).collect())) for kind in ("live", "batch"))
        assert of_stream == of_batch and of_batch


def test_counter_rows_are_reduced_before_they_are_shuffled(spark):
    members = live.memberships(live.stage_counters(small_events(spark), SPEC))
    plan = members._jdf.queryExecution().sparkPlan().toString()
    assert "partial_min" in plan
