"""Column functions: percent text, labels, severity, percent parsing, timestamps, repair rules."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from clickflow.functions import decode_metadata, device_label, parse_percent, percent, repaired_action, source_label
from clickflow.functions.metadata import with_payload
from clickflow.model import ACTIONS, PAGES
from clickflow.operators import funnel as fn
from clickflow.sources.csv_store import format_timestamp


def test_percent_rounds_the_binary_value_half_to_even(spark):
    df = spark.createDataFrame([(1 / 16,), (3 / 16,), (23 / 80,), (-1 / 10000,), (-20.0,)], "r double")
    assert [r[0] for r in df.select(percent("r")).collect()] == ["6.2%", "18.8%", "28.7%", "-0.0%", "-2000.0%"]


def test_labels(spark):
    df = spark.createDataFrame([("smart TV", "paid_search"), ("mobile", "e-mail"), ("x", "web2app_ads")], "d string, s string")
    rows = df.select(device_label("d"), source_label("s")).collect()
    assert [r[0] for r in rows] == ["Smart tv", "Mobile", "X"]
    assert [r[1] for r in rows] == ["Paid Search", "E-Mail", "Web2App Ads"]


def _stage_frame(spark, sessions):
    rows = [(i + 1, f"S{i + 1}", n) for i, n in enumerate(sessions)]
    return spark.createDataFrame(rows, "stage_index int, stage string, sessions long")


def test_demo_bottlenecks(spark):
    t = fn.transitions(_stage_frame(spark, [10000, 6230, 4950, 2320, 1910, 1429, 1260, 869]))
    rows = t.select("sessions_lost", percent("drop_rate").alias("p"), "severity").orderBy("stage_index").collect()
    assert [r.sessions_lost for r in rows] == [3770, 1280, 2630, 410, 481, 169, 391]
    assert [r.p for r in rows] == ["37.7%", "20.5%", "53.1%", "17.7%", "25.2%", "11.8%", "31.0%"]
    assert [r.severity for r in rows] == ["High", "Medium", "High", "Medium", "Medium", "Low", "High"]


def test_severity_thresholds_and_zero_bases(spark):
    t = fn.transitions(_stage_frame(spark, [1000, 700, 595, 416, 353, 0, 0, 5]))
    rows = t.orderBy("stage_index").collect()
    assert [r.sessions_lost for r in rows] == [300, 105, 179, 63, 353, 0, -5]
    assert [r.severity for r in rows] == ["Medium", "Low", "High", "Medium", "High", "Low", "Low"]
    assert rows[-1].drop_rate == 0.0


def test_parse_percent(spark):
    df = spark.createDataFrame([("37.7%",), (" 12.5 % ",), ("N/A",), ("junk",), ("40",)], "t string")
    assert [r[0] for r in df.select(parse_percent("t")).collect()] == [0.377, 0.125, None, None, 0.4]


def test_timestamp_text_ignores_time_zones(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30, 0, 5),)], "t timestamp_ntz")
        assert df.select(format_timestamp("t")).first()[0] == "2024-03-10 02:30:00.000005"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_repair_rewrites_17_of_42_pairs_and_is_idempotent(spark):
    pairs = spark.createDataFrame(list(product(PAGES, ACTIONS)), "page string, action string")
    once = pairs.select("page", "action", repaired_action().alias("fixed"))
    assert once.where(F.col("fixed") != F.col("action")).count() == 17
    twice = once.select("page", F.col("fixed").alias("action")).select(
        (repaired_action() != F.col("action")).alias("changed")
    )
    assert twice.where("changed").count() == 0


def test_only_one_whole_json_object_is_valid(spark):
    from clickflow.functions.metadata import is_json_object

    texts = {"{}": True, '{"a": 1}': True, ' {"a": {"b": []}} ': True, "{}]": False, '{"a":1}] junk': False, "{},{}": False, "[]": False, "": False, '{"a"': False, "{}}": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_only_plain_numbers_are_percents(spark):
    from clickflow.functions.text import parse_percent

    texts = {"40%": 0.4, " 37.5 %": 0.375, "40d%": None, "NaN": None, "Infinity%": None, "N/A": None, "-5": -0.05}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_percent("t").alias("rate")).collect()
    assert {r.t: r.rate for r in rows} == texts


def test_an_absent_event_store_has_no_events(spark, tmp_path):
    from clickflow.plans.store_jobs import stored_events

    assert stored_events(spark, str(tmp_path)).count() == 0


def test_only_numbers_are_order_totals(spark):
    texts = ['{"order_total":70.07}', '{"order_total":"70.07"}', '{"order_total":1e300}', '{"order_total":12}', "{},{}"]
    decoded = with_payload(spark.createDataFrame([(t,) for t in texts], "metadata string"))
    assert [str(r.m.order_total) if r.m else r.state for r in decoded.collect()] == ["70.07", "None", "None", "12.00", "invalid"]
    assert [r[0] and str(r[0].order_total) for r in decoded.select(decode_metadata()).collect()] == ["70.07", "None", "None", "12.00", None]
