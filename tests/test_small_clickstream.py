"""Hand-checked results on the small clickstream."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickflow.model import funnel_spec
from clickflow.operators import funnel as fn
from clickflow.operators import kpis, orders, quality, segments
from clickflow.plans.funnel_reports import in_time_range
from tests.small_events import SPEC, small_events


@pytest.fixture(scope="module")
def events(spark):
    return small_events(spark)


def _by_stage(df, col="sessions"):
    return [r[col] for r in df.orderBy("stage_index").collect()]


def test_stage_counts_are_independent(events):
    f = fn.funnel(events, SPEC)
    assert _by_stage(f) == [3, 2, 2, 1, 2, 1, 1, 1]
    assert [round(r, 3) for r in _by_stage(f, "conversion_rate")] == [0.5, 0.333, 0.333, 0.167, 0.333, 0.167, 0.167, 0.167]


def test_drop_from_previous_and_layout(events):
    layout = kpis.funnel_layout(fn.funnel(events, SPEC)).collect()
    assert [r.Drop_Rate_to_Next for r in layout] == ["N/A", "33.3%", "0.0%", "50.0%", "-100.0%", "50.0%", "0.0%", "0.0%"]


def test_layouts_for_display_leave_out_numeric_rates(events):
    transitions, conversion = fn.transitions(fn.funnel(events, SPEC)), segments.dimension_conversion(events)
    shown = kpis.bottleneck_layout(transitions, display=True)
    assert shown.columns == ["Transition", "Sessions_Lost", "Drop_Rate", "Severity"] and shown.count() == 7
    full = segments.segment_layout(conversion)
    assert segments.segment_layout(conversion, display=True).columns == [c for c in full.columns if c != "conversion_rate"]


def test_bottleneck_order(events):
    ranked = fn.rank_bottlenecks(fn.transitions(fn.funnel(events, SPEC))).orderBy("rank").collect()
    assert [r.stage_index for r in ranked] == [3, 5, 1, 2, 6, 7, 4]
    assert ranked[0].transition == "Product Page Visit → Add to Cart"


def test_kpis_use_first_stage(events):
    k = kpis.kpi_summary(events, SPEC).first()
    assert (k.first_stage_sessions, k.conversions) == (3, 1)
    assert k.estimated_revenue == Decimal("85.50")
    assert kpis.kpi_text(kpis.kpi_summary(events, SPEC)).first().rate_text == "33.3%"


def test_segments_belong_to_events(events):
    dev = {r.device: (r.sessions, r.conversions) for r in segments.conversion(events, ["device"]).collect()}
    assert dev == {"desktop": (3, 0), "mobile": (3, 1), "tablet": (1, 0)}
    src = {r.traffic_source: (r.sessions, r.conversions) for r in segments.conversion(events, ["traffic_source"]).collect()}
    assert src["direct"] == (2, 0) and src["email"] == (1, 1)
    best = {r.finding: r.device for r in segments.extremes(segments.conversion(events, ["device"]), "device").collect()}
    assert best == {"best": "mobile", "worst": "desktop"}


def test_time_range_is_inclusive_and_shrinks_denominator(events):
    f = fn.funnel(events, SPEC, where=in_time_range(datetime(2024, 1, 1), datetime(2024, 1, 2)))
    assert _by_stage(f) == [3, 2, 2, 1, 1, 1, 1, 1]
    whole_day = fn.funnel(events, SPEC, where=in_time_range(date(2024, 1, 1), date(2024, 1, 1)))
    assert _by_stage(whole_day)[0] == 2


def test_range_with_no_rows_gives_zeros_but_empty_input_gives_nothing(spark, events):
    f = fn.funnel(events, SPEC, where=in_time_range(datetime(2030, 1, 1), datetime(2030, 2, 1)))
    assert _by_stage(f) == [0] * 8
    assert fn.funnel(events.limit(0), SPEC).count() == 0
    assert kpis.kpi_summary(events.limit(0), SPEC).count() == 0


def test_null_session_counts_as_event_only(spark):
    extra = [("e19", None, 9, "2024-01-03 10:00:00", "homepage", "page_view", "desktop", "direct", "{}")]
    ev = small_events(spark, extra)
    s = fn.run_summary(ev, SPEC).first()
    assert (s.events, s.sessions, s.purchase_sessions) == (19, 6, 1)
    assert _by_stage(fn.funnel(ev, SPEC)) == [3, 2, 2, 1, 2, 1, 1, 1]


def test_null_device_is_its_own_segment(spark):
    extra = [("e20", "s7", 9, "2024-01-03 10:00:00", "homepage", "click", None, "direct", "{}")]
    dev = {r.device: (r.sessions, r.conversions) for r in segments.conversion(small_events(spark, extra), ["device"]).collect()}
    assert dev[None] == (1, 0)


def test_orders_and_carts(events):
    assert [(r.orders, r.revenue) for r in orders.revenue_actual(events).collect()] == [(1, Decimal("70.07"))]
    totals = {r.event_id: (r.stored_total, r.computed_total, r.matches) for r in orders.order_totals(events).collect()}
    assert totals["e09"] == (Decimal("70.07"), Decimal("70.07"), True)
    assert totals["e17"] == (Decimal("50.00"), Decimal("25.00"), False)
    assert orders.order_lines(events).count() == 3
    assert [r.event_id for r in orders.cart_items(events).collect()] == ["e04"]


def test_action_repair(events):
    fixed = quality.action_repair(events).where(F.col("repaired")).collect()
    assert [(r.event_id, r.action, r.original_action) for r in fixed] == [("e18", "click", "begin_checkout")]


def test_funnel_definitions_may_have_any_number_of_stages(spark):
    events = spark.createDataFrame(
        [("s", "p1", "a"), (None, "p2", "a"), ("t", "p9", "a"), ("t", "p9", "a")], "session_id string, page string, action string"
    )
    steps = spark.createDataFrame(
        [("long", i, f"stage {i}", f"p{i}", "a") for i in range(257)],
        "funnel_name string, stage_index int, stage_label string, page string, action string",
    )
    found = {r.stage_index: (r.sessions, r.conversion_rate) for r in fn.funnels(events, steps).collect()}
    assert found == {i: (1, 0.5) if i in (1, 9) else (0, 0.0) for i in range(257)}
    assert len(funnel_spec(steps, "long").stages) == 257
