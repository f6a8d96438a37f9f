"""Time-bucketed ordering against a plain in-memory sort, with tiny buckets and ties."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickflow.model import EVENT_SCHEMA
from clickflow.operators.sequences import consecutive_pairs, running_position
from clickflow.operators.sessions import gap_sessions, top_session_paths
from clickflow.sources import tables


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up events: three keys over five hours, many sharing a timestamp.
    rng = random.Random(7)
    start = datetime(2026, 10, 1, 9, 0, 0)
    data = []
    for key in ["a", "b", "c"]:
        for i in range(400):
            t = start + timedelta(seconds=rng.choice([rng.randint(0, 18000), 3600, 7200]))
            data.append((key, t, f"{key}{i:04d}", rng.choice(["p1", "p2", "p3"])))
    return spark.createDataFrame(data, "k string, t timestamp_ntz, id string, page string")


def test_pairs_match_a_sorted_shift(spark, rows):
    got = consecutive_pairs(rows, "k", ["t", "id"], ["page", "id"], minutes=1, with_last=True).toPandas()
    pdf = rows.toPandas().sort_values(["k", "t", "id"])
    pdf["prev_page"] = pdf.groupby("k")["page"].shift(1)
    pdf["prev_id"] = pdf.groupby("k")["id"].shift(1)
    pdf["is_last"] = pdf.groupby("k")["id"].shift(-1).isna()
    merged = got.merge(pdf, on=["k", "id"], suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["prev_id"].fillna("") == merged["prev_id_want"].fillna("")).all()
    assert (merged["prev_page"].fillna("") == merged["prev_page_want"].fillna("")).all()
    assert (merged["is_last"] == merged["is_last_want"]).all()


def test_positions_match_a_sorted_rank(spark, rows):
    got = running_position(rows, "k", ["t", "id"], minutes=1).select("id", "position").toPandas()
    pdf = rows.toPandas().sort_values(["k", "t", "id"])
    pdf["want"] = pdf.groupby("k").cumcount() + 1
    merged = got.merge(pdf, on="id")
    assert (merged["position"] == merged["want"]).all()


def test_gap_visits_match_a_sorted_scan(spark, rows):
    events = rows.select(
        F.col("id").alias("event_id"),
        F.col("k").alias("session_id"),
        F.when(F.col("k") == "a", 1).when(F.col("k") == "b", 2).otherwise(3).cast("long").alias("user_id"),
        F.col("t").alias("event_time"),
        "page",
        F.lit("page_view").alias("action"),
    )
    got = gap_sessions(events, timedelta(minutes=30), bucket_minutes=1).toPandas()
    pdf = events.toPandas().sort_values(["user_id", "event_time"])
    gap = pdf.groupby("user_id")["event_time"].diff()
    pdf["visit"] = (gap.isna() | (gap > pd.Timedelta(minutes=30))).groupby(pdf["user_id"]).cumsum()
    want = pdf.groupby(["user_id", "visit"]).agg(events=("event_id", "count")).reset_index()
    assert sorted(zip(got["user_id"], got["visit_index"], got["events"])) == sorted(
        zip(want["user_id"], want["visit"], want["events"])
    )


def test_a_page_may_be_named_like_an_exit(spark):
    from clickflow.operators.sessions import page_absorption_probability

    pages = ["homepage", "end", "order_confirmation"]
    times = [datetime(2024, 1, 1, hour) for hour in range(3)]
    rows = [(p, "s", 1, t, p, "page_view", None, None, None, t) for p, t in zip(pages, times)]
    found = page_absorption_probability(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert {r.page: r.probability for r in found} == {p: 1.0 for p in pages}


@pytest.mark.parametrize("k", [3, 20, 10_000])
def test_paths_compared_piece_by_piece_equal_paths_compared_whole(spark, data_dir, k):
    events = tables.click_events(spark, os.path.join(data_dir, "odd"))
    whole = [tuple(r) for r in top_session_paths(events, k).collect()]
    assert sorted(tuple(r) for r in top_session_paths(events, k, piece_pages=2).collect()) == sorted(whole)
    assert len(whole) == k or k == 10_000
