"""Model jobs checked by their own properties and by held-out accuracy."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.model import EVENT_SCHEMA, PURCHASE_JOURNEY
from clickflow.operators import models
from clickflow.operators.orders import user_rollup
from clickflow.sources import tables


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.click_events(spark, os.path.join(data_dir, "sf0.01"))


def test_every_shopper_sits_in_its_nearest_cluster(events):
    rows = models.user_clusters(events, k=4).collect()
    x = np.array([r.features for r in rows])
    labels = np.array([r.cluster for r in rows])
    assert set(labels) <= {0, 1, 2, 3}
    centers = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() > 0.95
    assert len(rows) == events.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()


def test_propensity_ranks_held_out_sessions(events):
    scored = models.purchase_propensity(events, PURCHASE_JOURNEY)
    held = scored.where(~F.col("in_training")).select("probability", "converted").collect()
    pos = [r.probability for r in held if r.converted]
    neg = [r.probability for r in held if not r.converted]
    assert pos and neg
    auc = np.mean([[1.0 if p > n else 0.5 if p == n else 0.0 for n in neg] for p in pos])
    assert auc > 0.6


def test_forecast_covers_the_next_week(events):
    rows = models.conversion_forecast(events, 7).orderBy("day_ahead").collect()
    assert [r.day_ahead for r in rows] == list(range(1, 8))
    assert all(r.purchase_sessions >= 0 for r in rows)
    days = [r.forecast_date for r in rows]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_forecast_history_makes_up_for_late_arrivals(spark):
    start = datetime(2024, 1, 1, 12)
    rows = []
    # Made-up purchases: ten sessions a day, of which one in five arrives two days later; the store begins on the fifth day.
    for day in range(30):
        for i in range(10):
            at = start + timedelta(days=day)
            arrived = at + timedelta(days=2 if i % 5 == 0 else 0)
            if start + timedelta(days=4) <= arrived <= start + timedelta(days=29):
                rows.append((f"e{day}-{i}", f"s{day}-{i}", i, at, "payment_page", "purchase", "mobile", "direct", None, arrived))
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    history = {r.event_date.isoformat(): r for r in models.daily_purchasing_sessions(events).collect()}
    assert min(history) == "2024-01-03" and max(history) == "2024-01-29"
    assert all(abs(r.purchase_sessions - 10) < 0.5 for r in history.values())
    ahead = models.conversion_forecast(events).orderBy("day_ahead").collect()
    assert ahead[0].forecast_date.isoformat() == "2024-01-31"
    assert all(abs(r.purchase_sessions - 10) < 0.5 for r in ahead)


def test_forecast_history_keeps_dates_without_purchases(spark):
    start, rows = datetime(2024, 1, 1, 12), []
    # Made-up purchases: every second day has four, one of them arriving three days late; one clock stands at 1970.
    for day in range(0, 20, 2):
        for i in range(4):
            at = start + timedelta(days=day)
            arrived = at + timedelta(days=3 if i == 0 else 0)
            if arrived >= start + timedelta(days=5):
                rows.append((f"e{day}-{i}", f"s{day}-{i}", i, at, "payment_page", "purchase", "mobile", "direct", None, arrived))
    rows.append(("old", "old", 1, datetime(1970, 1, 1), "payment_page", "purchase", "mobile", "direct", None, start + timedelta(days=9)))
    history = models.daily_purchasing_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("event_date").collect()
    days = [(r.event_date - start.date()).days for r in history]
    assert days == list(range(days[0], 21)) and days[0] < 5
    assert all((r.purchase_sessions == 0) == (day % 2 == 1 or day == 20) for day, r in zip(days, history) if day > 4)


def test_clusters_count_the_revenue_of_each_order_once(events):
    of_clusters = models.shopper_features(events).agg(F.sum("revenue")).first()[0]
    assert abs(of_clusters - float(user_rollup(events).agg(F.sum("revenue")).first()[0])) < 0.01


def test_early_features_do_not_depend_on_the_outcome(spark):
    # Made-up sessions: the same start, then a late purchase, none, and one within the early window.
    view = lambda s, i, minute, page="homepage", action="page_view": (
        f"{s}{i}", s, 1, datetime(2024, 1, 1, 10, minute), page, action, "mobile", "direct", None, datetime(2024, 1, 1, 11))
    rows = [view(s, i, i) for s in ("late", "none", "soon") for i in range(5)]
    rows += [view("late", 9, 12, "payment_page", "purchase"), view("soon", 9, 3, "payment_page", "purchase")]
    found = models.session_early_features(spark.createDataFrame(rows, EVENT_SCHEMA), PURCHASE_JOURNEY, 10)
    found = {r.session_id: r.asDict() for r in found.collect()}
    assert found.keys() == {"late", "none"}
    assert found["late"].pop("converted") and not found["none"].pop("converted")
    assert {**found["late"], "session_id": ""} == {**found["none"], "session_id": ""}
