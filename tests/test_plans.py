"""The physical plans keep the shapes that make the jobs scale."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from clickflow.model import PURCHASE_JOURNEY
from clickflow.operators import funnel as fn
from clickflow.operators import segments
from clickflow.plans.funnel_reports import in_time_range
from clickflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.click_events(spark, os.path.join(data_dir, "sf0.001"))


def test_funnel_has_no_python_and_no_expand(events):
    plan = _plan(fn.funnel(events, PURCHASE_JOURNEY))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan
    assert "HashAggregate(keys=[session_id#" in plan and "partial_max" in plan


def test_funnel_reads_only_the_columns_it_needs(events):
    plan = _plan(fn.funnel(events, PURCHASE_JOURNEY))
    assert "ReadSchema: struct<session_id:string,page:string,action:string>" in plan


def test_time_range_is_pushed_into_the_scan(events):
    df = fn.funnel(events, PURCHASE_JOURNEY, where=in_time_range(datetime(2026, 10, 8), datetime(2026, 10, 9)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_segment_reports_share_one_scan(events):
    plan = _plan(segments.dimension_conversion(events))
    assert plan.count("FileScan parquet") == 1


def test_landed_lines_are_split_once(spark, data_dir):
    from clickflow.sources import landed

    lines = tables.inbound_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(landed.good_events(landed.parse_lines(lines)))
    assert plan.count("from_csv(") == 2


def test_stage_estimates_never_shuffle_sessions(events):
    from clickflow.operators.trends import approx_stage_sessions

    plan = _plan(approx_stage_sessions(events, PURCHASE_JOURNEY))
    assert "hashpartitioning(session_id" not in plan


def test_page_moves_never_window_a_whole_session(events):
    from clickflow.operators.sessions import page_moves

    plan = _plan(page_moves(events))
    lag_windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert lag_windows
    assert all("_bucket" in w for w in lag_windows)
