"""Sketch estimates within their bounds; ordered-work results against brute force."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from clickflow.model import EVENT_SCHEMA, PURCHASE_JOURNEY
from clickflow.operators import funnel as fn
from clickflow.operators import sessions, trends
from clickflow.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_stage_estimates_within_two_percent(spark, root):
    events = tables.click_events(spark, root)
    est = {r.stage_index: r.sessions_estimate for r in trends.approx_stage_sessions(events, PURCHASE_JOURNEY).collect()}
    exact = {r.stage_index: r.sessions for r in fn.funnel(events, PURCHASE_JOURNEY).collect()}
    exact[0] = fn.session_count(events).first().sessions
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.02 * v, (k, est[k], v)


def test_daily_user_estimates_within_two_percent(spark, root):
    events = tables.click_events(spark, root)
    est = {r.event_date: r.users_estimate for r in trends.approx_daily_users(events).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM '{root}/click_events.parquet' GROUP BY 1"
        ).fetchall()
    )
    assert est.keys() == exact.keys()
    for d, v in exact.items():
        assert abs(est[d] - v) <= 0.02 * v


def test_duration_quantiles_within_rank_error(spark, root):
    events = tables.click_events(spark, root)
    got = {r.quantile: r.duration_seconds for r in trends.approx_session_duration_quantiles(events).collect()}
    d = np.array(
        [r[0] for r in duckdb.sql(
            f"SELECT datediff('microsecond', min(event_time), max(event_time)) / 1e6 FROM "
            f"'{root}/click_events.parquet' WHERE session_id IS NOT NULL GROUP BY session_id"
        ).fetchall()]
    )
    for q, v in got.items():
        assert (d < v).mean() <= q + 0.01 and (d <= v).mean() >= q - 0.01


def _brute_absorption(root: str) -> dict[str, float]:
    moves = duckdb.sql(f"""
        WITH k AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id, event_id ORDER BY ingested_at,
            user_id NULLS LAST, event_time NULLS LAST, page NULLS LAST, action NULLS LAST, device NULLS LAST,
            traffic_source NULLS LAST, metadata NULLS LAST) rn
            FROM '{root}/click_events.parquet' WHERE session_id IS NOT NULL) WHERE rn = 1)
        SELECT page, coalesce(lead(page) OVER (PARTITION BY session_id ORDER BY event_time, event_id), 'end') FROM k
    """).fetchall()
    pages = sorted({m[0] for m in moves})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    counts = np.zeros((n, n + 1))
    for a, b in moves:
        counts[idx[a], n if b == "end" else idx[b]] += 1
    prob = counts / counts.sum(axis=1, keepdims=True)
    p = np.zeros(n)
    target = idx["order_confirmation"]
    for _ in range(20000):
        nxt = prob[:, :n] @ p
        nxt[target] = 1.0
        if np.max(np.abs(nxt - p)) < 1e-15:
            break
        p = nxt
    return dict(zip(pages, p))


def test_absorption_matches_value_iteration(spark, root):
    got = {r.page: r.probability for r in sessions.page_absorption_probability(tables.click_events(spark, root)).collect()}
    want = _brute_absorption(root)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * max(abs(v), 1e-12) + 1e-12, (k, got[k], v)


def test_ordered_funnel_never_rises_and_stays_under_funnel(spark, root):
    events = tables.click_events(spark, root)
    strict = [r.sessions for r in sessions.ordered_funnel(events, PURCHASE_JOURNEY).orderBy("stage_index").collect()]
    loose = [r.sessions for r in fn.funnel(events, PURCHASE_JOURNEY).orderBy("stage_index").collect()]
    assert all(a >= b for a, b in zip(strict, strict[1:]))
    assert all(a <= b for a, b in zip(strict, loose))


def test_repeated_and_shuffled_rows_change_nothing(spark, root):
    events = tables.click_events(spark, root)
    noisy = events.unionByName(events.sample(fraction=0.3, seed=7)).repartition(13)
    a = sorted(tuple(r) for r in fn.funnel(events, PURCHASE_JOURNEY).collect())
    b = sorted(tuple(r) for r in fn.funnel(noisy, PURCHASE_JOURNEY).collect())
    assert a == b


def test_stage_dwell_times_within_rank_error(spark, root):
    events = tables.click_events(spark, root)
    got = {r.stage_index: r for r in sessions.stage_dwell_times(events, PURCHASE_JOURNEY).collect()}
    assert sorted(got) == list(range(1, 8))
    took = duckdb.sql(f"""
        WITH e AS (SELECT session_id, event_time, page FROM '{root}/click_events.parquet'
                   WHERE session_id IS NOT NULL AND action = 'page_view'),
        a AS (SELECT session_id, min(event_time) AS since FROM e WHERE page = 'homepage' GROUP BY 1)
        SELECT since, min(event_time) FROM a JOIN e USING (session_id)
        WHERE page = 'category_page' AND event_time >= since GROUP BY session_id, since""").fetchall()
    d = np.array([(b - a).total_seconds() for a, b in took])
    row = got[1]
    assert row.sessions == len(d)
    for q, v in ((0.5, row.median_seconds), (0.9, row.p90_seconds)):
        assert (d < v).mean() <= q + 0.01 and (d <= v).mean() >= q - 0.01


def test_order_of_stages_across_time_buckets(spark):
    # Made-up sessions: "back" sees the category page before the homepage and again an hour later;
    # "early" only before it; "tie" at the same moment; "quick" within one bucket, twice.
    seen = [
        ("back", "category_page", 0), ("back", "homepage", 5), ("back", "category_page", 65), ("back", "product_page", 66),
        ("early", "category_page", 0), ("early", "homepage", 30), ("early", "product_page", 40),
        ("tie", "homepage", 7), ("tie", "category_page", 7),
        ("quick", "homepage", 1), ("quick", "category_page", 3), ("quick", "category_page", 4), ("quick", "product_page", 2),
    ]
    rows = [
        (f"e{i}", s, 1, datetime(2024, 1, 1, 10) + timedelta(minutes=m), page, "page_view", "mobile", "direct", None, None)
        for i, (s, page, m) in enumerate(seen)
    ]
    events = spark.createDataFrame(rows + rows[:5], EVENT_SCHEMA)
    strict = [r.sessions for r in sessions.ordered_funnel(events, PURCHASE_JOURNEY).orderBy("stage_index").collect()]
    assert strict == [4, 3, 1, 0, 0, 0, 0, 0]
    dwell = {r.stage_index: (r.sessions, r.median_seconds, r.p90_seconds) for r in sessions.stage_dwell_times(events, PURCHASE_JOURNEY).collect()}
    assert dwell[1] == (3, 120.0, 3600.0)
    assert dwell[2][0] == 2 and dwell[3] == (0, None, None)
