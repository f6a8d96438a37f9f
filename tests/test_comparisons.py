"""Weeks, variants, refunds and dashboard tables on small invented rows, against values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from clickflow.model import EVENT_SCHEMA, PURCHASE_JOURNEY
from clickflow.operators.comparisons import conversion_change_drivers, experiment_readout
from clickflow.operators.orders import net_revenue, refunds_without_order, revenue_actual
from clickflow.operators.published import dashboard_insights, dashboard_tables, segment_display
from clickflow.operators.trends import cohort_lifetime_value


def _visit(n, session, day, source, buys=False, user=1, total=None):
    page, action = ("payment_page", "purchase") if buys else ("homepage", "page_view")
    metadata = f'{{"order_total": {total}}}' if total is not None else None
    at = datetime(2024, 1, day)
    return (f"e{n}", session, user, at, page, action, "mobile", source, metadata, at)


def test_effects_add_up_to_the_change(spark):
    # Week of 1 January: a 1 of 2 converts, b 0 of 2.  Week of 8 January: a 1 of 1, c 0 of 1; b is gone.
    # 29 January follows a week without sessions.
    rows = [
        _visit(1, "s1", 1, "a"), _visit(2, "s1", 9, "b", True), _visit(3, "s2", 2, "a"), _visit(4, "s3", 7, "b"), _visit(5, "s4", 7, "b"),
        _visit(6, "s5", 8, "a", True), _visit(7, "s6", 14, None), _visit(8, None, 8, "a"), _visit(9, "s7", 29, "a"),
    ]
    rows += rows[:3]
    found = {r.traffic_source: r for r in conversion_change_drivers(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert {r.week for r in found.values()} == {date(2024, 1, 8)}
    counts = {s: (r.sessions_before, r.sessions, r.conversions_before, r.conversions) for s, r in found.items()}
    assert counts == {"a": (2, 1, 1, 1), "b": (2, 0, 0, 0), None: (0, 1, 0, 0)}
    assert {s: r.mix_effect for s, r in found.items()} == pytest.approx({"a": 0.0, "b": 0.125, None: 0.0})
    assert {s: r.rate_effect for s, r in found.items()} == pytest.approx({"a": 0.25, "b": 0.0, None: -0.125})
    assert sum(r.mix_effect + r.rate_effect for r in found.values()) == pytest.approx(1 / 2 - 1 / 4)


def test_readout_of_an_experiment(spark):
    rows = [
        _visit(1, "s1", 1, "a", True, 1, 10), _visit(2, "s2", 1, "a", False, 1), _visit(3, "s3", 1, "a", False, 2),
        _visit(4, None, 1, "a", True, 3, 5.5), _visit(5, "s5", 1, "a", True, 4, 7), _visit(6, "s6", 1, "a", False, 5),
    ]
    assignment = [(1, "control"), (2, "control"), (2, "control"), (3, "treatment"), (4, "treatment"), (9, "control")]
    assigned = spark.createDataFrame(assignment, "user_id long, variant string")
    found = {r.metric: r for r in experiment_readout(spark.createDataFrame(rows + rows, EVENT_SCHEMA), assigned).collect()}
    assert all((r.control_users, r.treatment_users) == (2, 2) for r in found.values())
    assert (found["converted"].control_mean, found["converted"].treatment_mean) == (0.5, 1.0)
    assert found["converted"].std_error == pytest.approx(0.5) and found["converted"].z == pytest.approx(1.0)
    assert found["revenue"].difference == pytest.approx(1.25)
    assert found["revenue"].std_error == pytest.approx((50 / 2 + 1.125 / 2) ** 0.5)
    assert found["sessions"].difference == pytest.approx(-1.0) and found["sessions"].significant is False
    alone = experiment_readout(spark.createDataFrame(rows, EVENT_SCHEMA), assigned.where("user_id = 1")).first()
    assert (alone.control_users, alone.treatment_users, alone.treatment_mean, alone.std_error, alone.significant) == (1, 0, None, None, None)


def test_refunds_never_multiply_an_order(spark):
    rows = [_visit(1, "s1", 1, "a", True, 1, 10), _visit(2, "s2", 1, "a", True, 1, 5.25), _visit(3, "s3", 2, "a", True, 1, 1), _visit(4, "s4", 3, "a")]
    events = spark.createDataFrame(rows + rows[:1], EVENT_SCHEMA)
    later = datetime(2024, 3, 1)
    paid = [(1, "e1", later, 300), (1, "e1", later, 300), (2, "e1", later, 900), (3, "e3", later, None), (4, "e4", later, 5), (5, None, later, 5)]
    refunds = spark.createDataFrame(paid, "refund_id long, event_id string, refunded_at timestamp_ntz, amount_cents long")
    found = {r.order_date.day: [str(x) for x in r[1:]] for r in net_revenue(events, refunds).collect()}
    assert found == {1: ["2", "1", "15.25", "12.00", "3.25"], 2: ["1", "1", "1.00", "0.00", "1.00"]}
    assert str(revenue_actual(events).first().revenue) == "16.25"
    assert sorted(r.refund_id for r in refunds_without_order(events, refunds).collect()) == [4, 5]


def test_cohort_value_counts_everyone_and_corrects_the_week_of_the_order(spark):
    rows = [
        _visit(0, "s1", 1, "a", True, 1, 10),  # 1 January 2024 is a Monday
        _visit(1, "s2", 8, "a", True, 1, 4),
        _visit(2, "s3", 2, "a", user=2),
        _visit(3, "s4", 16, "a", user=2),
        _visit(4, "s5", 9, "a", True, 3, 7),
        _visit(5, "s6", 9, "a", True, None, 100),
    ]
    events = spark.createDataFrame(rows * 2, EVENT_SCHEMA)
    paid = [(1, "e0", datetime(2024, 1, 20), 1250), (2, "e1", datetime(2024, 1, 20), None)]
    refunds = spark.createDataFrame(paid * 2, "refund_id long, event_id string, refunded_at timestamp_ntz, amount_cents long")
    found = {(r.cohort_week.day, r.week_offset): [*map(str, r[2:6]), r.value_per_shopper] for r in cohort_lifetime_value(events, refunds).collect()}
    assert found == {
        (1, 0): ["2", "1", "-2.50", "-2.50", -1.25],
        (1, 1): ["2", "1", "4.00", "1.50", 0.75],
        (1, 2): ["2", "0", "0.00", "1.50", 0.75],
        (8, 0): ["1", "1", "7.00", "7.00", 7.0],
    }


def test_dashboard_shows_the_latest_complete_run(spark):
    labels = [s.label for s in PURCHASE_JOURNEY.stages]
    funnel, bottlenecks, segments = [], [], []
    for run, day in ((1, 1), (2, 2), (3, 3)):
        at = datetime(2024, 1, day)
        funnel += [(run, at, s, 10 * run, "50.0%") for s in reversed(labels if run < 3 else labels[:4])]  # run 3 stopped part way
        bottlenecks += [(run, at, f"{a} → {b}", i, f"{i}.0%", i / 100, "Low") for i, (a, b) in enumerate(zip(labels, labels[1:]))]
        segments += [(run, at, "device", x, 5, 1, "20.0%", 0.2) for x in ("Mobile", "Desktop")]
        segments += [(run, at, "traffic_source", x, 5, c, f"{20 * c}.0%", c / 5) for x, c in (("Email", 1), ("Direct", 3), ("Direct ", 3))]
    run = "run_id long, published_at timestamp_ntz, "
    tables = [
        spark.createDataFrame(funnel * 2, run + "stage string, sessions long, conversion_rate_from_start string"),
        spark.createDataFrame(bottlenecks, run + "transition string, sessions_lost long, drop_rate string, drop_rate_numeric double, severity string"),
        spark.createDataFrame(segments, run + "report string, segment string, sessions long, conversions long, conversion_rate string, conversion_rate_numeric double"),
    ]
    shown = dashboard_tables(*tables, PURCHASE_JOURNEY)
    order = {}
    for r in sorted(shown.collect(), key=lambda r: r.position):
        order.setdefault(r.panel, []).append(r.label)
    assert order["funnel"] == labels and len(order["bottleneck"]) == 7 and order["bottleneck"][0].startswith("Payment")
    assert order["device"] == ["Desktop", "Mobile"] and order["traffic_source"] == ["Direct", "Direct ", "Email"]
    assert {r.sessions for r in shown.where("panel = 'funnel'").collect()} == {20}
    assert segment_display(shown, "device").columns == ["Device", "Total_Sessions", "Conversions", "Conversion_Rate"]
    assert [tuple(r) for r in segment_display(shown, "traffic_source").collect()][0] == ("Direct", 5, 3, "60.0%")
    assert {(r.finding, r.subject) for r in dashboard_insights(*tables).collect()} == {
        ("top_bottleneck", "Payment → Purchase"), ("best_device", "Desktop"), ("worst_device", "Desktop"),
        ("best_source", "Direct"), ("worst_source", "Email"),
    }
    nothing = [t.where("run_id = 3") for t in tables]
    assert dashboard_tables(*nothing, PURCHASE_JOURNEY).count() == 0 and dashboard_insights(*nothing).count() == 0
