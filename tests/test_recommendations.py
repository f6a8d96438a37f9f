"""Product recommendations for invented shoppers of two tastes, and their laws on a stored table folder."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from clickflow.model import EVENT_SCHEMA
from clickflow.operators import recommendations as rec
from clickflow.sources import tables


def _order(n, user, day, products):
    metadata = json.dumps({"products": [{"product_id": p} for p in products]})
    at = datetime(2024, 1, 1) + timedelta(days=day)
    return (f"o{n}", f"s{n}", user, at, "payment_page", "purchase", "mobile", "direct", metadata, at)


def _orders(spark, rows):
    return rec.shopper_orders(spark.createDataFrame(rows, EVENT_SCHEMA))


def test_relatives_are_bought_together_or_next(spark):
    rows = [_order(1, 1, 1, [1, 2, 2, None]), _order(2, 1, 2, [3]), _order(3, 1, 3, [4]), _order(4, None, 3, [1, 9]), _order(5, 2, 3, [])]
    found = {(r["product"], r.relative): r.weight for r in rec.related_products(_orders(spark, rows)).collect()}
    assert found == dict.fromkeys([(1, 2), (2, 1), (1, 3), (2, 3), (3, 4)], 1.0)


def test_taste_beats_best_sellers(spark):
    draw = np.random.default_rng(5)
    rows = []
    for user in range(80):
        shelf = np.arange(30) + 100 * (user % 2)  # each shopper buys from one of two shelves
        rows += [_order(4 * user + i, user, i, [int(p) for p in draw.choice(shelf, 3, replace=False)]) for i in range(4)]
    measured = rec.next_order_hits(_orders(spark, rows), k=10).first()
    assert measured.shoppers == 80 and measured.hit_rate > measured.best_seller_hit_rate
    shown = rec.recommend(_orders(spark, rows), k=10).collect()
    assert np.mean([(r.product_id >= 100) == (r.user_id % 2 == 1) for r in shown]) > 0.95


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_buyer_gets_all_places_and_nothing_owned(spark, data_dir, folder):
    events = tables.click_events(spark, os.path.join(data_dir, folder))
    orders = rec.shopper_orders(events)
    owned = defaultdict(set)
    for r in orders.collect():
        owned[r.user_id] |= set(r["items"])
    shown = defaultdict(list)
    for r in rec.recommend(orders).orderBy("user_id", "rank").collect():
        shown[r.user_id].append((r.rank, r.product_id))
    sold = set().union(*owned.values())
    for user, products in owned.items():
        places = min(10, len(sold - products))
        assert [rank for rank, _ in shown[user]] == list(range(1, places + 1))
        assert len({p for _, p in shown[user]} - products) == places
    assert set(shown) <= set(owned)
    again = rec.recommend(rec.shopper_orders(events.unionAll(events))).collect()
    assert {(r.user_id, r.rank, r.product_id) for r in again} == {(u, *place) for u, places in shown.items() for place in places}


def test_no_orders_give_no_recommendations(spark):
    orders = _orders(spark, [_order(1, None, 1, [1])])
    assert rec.recommend(orders).collect() == []
    assert tuple(rec.next_order_hits(orders).first()) == (0, None, None)
