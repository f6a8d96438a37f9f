"""Landed-file parsing against Python's csv module, store appends and round trips."""

from __future__ import annotations

import csv
import json
import os
import re
import tempfile
from collections import defaultdict
from datetime import datetime

import duckdb
import pytest

from clickflow.sources import csv_store, landed, tables
from clickflow.plans import store_jobs

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$")


def _is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def brute_force_parse(folder: str) -> list[tuple]:
    """Good events of every landed file, parsed line by line with the csv module."""
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line, landed_at FROM '{folder}/inbound_lines.parquet'"
    ).fetchall()
    files = defaultdict(list)
    for f, n, line, t in rows:
        files[f].append((n, line, t))
    good = []
    for f, lines in files.items():
        lines.sort()
        header = None
        for n, line, t in lines:
            line = line[:-1] if line.endswith("\r") else line
            if n == 1:
                header = next(csv.reader([line]))
                continue
            if not line.strip():
                continue
            try:
                rec = list(csv.reader([line], strict=True))
            except csv.Error:
                continue
            if len(rec) != 1 or len(rec[0]) != 9:
                continue
            d = dict(zip(header, [v if v != "" else None for v in rec[0]]))
            ts = d.get("timestamp")
            if ts is None or not TS.match(ts):
                continue
            try:
                when = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                continue
            user = d.get("user_id")
            if user is not None and not re.match(r"^[+-]?\d+$", user):
                continue
            meta = d.get("metadata")
            if meta is not None and not _is_object(meta):
                continue
            good.append(
                (f, n, d.get("event_id"), d.get("session_id"), int(user) if user else None, when, d.get("page"),
                 d.get("action"), d.get("device"), d.get("traffic_source"), meta, t)
            )
    return good


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_parse_matches_csv_module(spark, folder):
    parsed = landed.good_events(landed.parse_lines(tables.inbound_lines(spark, folder)))
    got = sorted(tuple(r) for r in parsed.collect())
    assert got == sorted(brute_force_parse(folder))


def test_every_line_is_good_or_quarantined(spark, folder):
    lines = tables.inbound_lines(spark, folder)
    parsed = landed.parse_lines(lines)
    data_lines = lines.where("line_no > 1 AND trim(regexp_replace(line, '\\r$', '')) <> ''").count()
    assert parsed.count() == data_lines


def test_ingest_rerun_appends_nothing(spark, folder):
    out = tempfile.mkdtemp(prefix="clickflow-ingest-")
    store, bad = os.path.join(out, "store"), os.path.join(out, "bad")
    lines = tables.inbound_lines(spark, folder)
    store_jobs.ingest_landed(lines, store, bad)
    first = (spark.read.parquet(store).count(), spark.read.parquet(bad).count())
    store_jobs.ingest_landed(lines, store, bad)
    assert (spark.read.parquet(store).count(), spark.read.parquet(bad).count()) == first
    assert first[0] == len(brute_force_parse(folder))


def test_merge_rerun_inserts_nothing(spark, folder):
    out = tempfile.mkdtemp(prefix="clickflow-merge-")
    delta = os.path.join(out, "delta")
    good = landed.good_events(landed.parse_lines(tables.inbound_lines(spark, folder)))
    base = [tables.table_path(folder, tables.CLICK_EVENTS)]
    inserted = store_jobs.merge_into_store(good, base, delta).count()
    again = store_jobs.merge_into_store(good, base, delta).count()
    held = {r[0] for r in duckdb.sql(f"SELECT DISTINCT event_id FROM '{base[0]}'").fetchall()}
    expected = {r[2] for r in brute_force_parse(folder) if r[2] is not None and r[2] not in held}
    assert inserted == len(expected)
    assert again == 0


def test_export_round_trips_through_the_landed_parser(spark, folder):
    out = tempfile.mkdtemp(prefix="clickflow-export-")
    events = tables.click_events(spark, folder)
    csv_store.write_events_csv(events, out)
    assert csv_store.read_events_csv(spark, out).count() == events.count()
    back = csv_store.read_events_csv(spark, out)
    cols = ["event_id", "session_id", "page", "action", "device", "traffic_source", "metadata"]
    got = sorted(tuple(r) for r in back.select(*cols).collect())
    want = sorted(tuple(r) for r in events.select(*cols).collect())
    assert got == want


def test_missing_source_reads_as_empty_only_when_asked(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="clickflow-missing-"), "none")
    assert csv_store.read_events(spark, missing, missing_ok=True).count() == 0
    with pytest.raises(Exception):
        csv_store.read_events(spark, missing).count()


def test_bad_timestamp_text_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="clickflow-junk-")
    # A made-up event whose time is junk.
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(",".join(["event_id", "session_id", "user_id", "timestamp", "page", "action", "device",
                          "traffic_source", "metadata"]) + "\n")
        f.write("e1,s1,1,junk,homepage,page_view,mobile,direct,{}\n")
    with pytest.raises(Exception):
        csv_store.read_events(spark, folder).collect()


def test_encode_metadata_leaves_out_absent_fields(spark):
    from clickflow.functions import decode_metadata, encode_metadata

    df = spark.createDataFrame([("{}",), ('{"product_id": 7, "junk": 1}',)], "metadata string")
    out = [r[0] for r in df.select(encode_metadata(decode_metadata("metadata"))).collect()]
    assert out == ["{}", '{"product_id":7}']


def test_report_run_publishes_and_empty_input_writes_nothing(spark, folder):
    from clickflow.model import PURCHASE_JOURNEY

    out = tempfile.mkdtemp(prefix="clickflow-reports-")
    events = tables.click_events(spark, folder)
    summary = store_jobs.run_reports(events, PURCHASE_JOURNEY, out).first()
    assert summary.events == events.count()
    funnel = store_jobs.read_report(spark, out, "funnel").collect()
    assert len(funnel) == 8 and funnel[0].Drop_Rate_to_Next == "N/A"
    assert store_jobs.run_reports(events.limit(0), PURCHASE_JOURNEY, out).count() == 0
    assert store_jobs.read_report(spark, out, "bottlenecks").count() == 7
    with pytest.raises(FileNotFoundError):
        store_jobs.read_report(spark, tempfile.mkdtemp(prefix="clickflow-none-"), "funnel")


def test_scheduled_reports_publish_after_a_trigger(spark, folder):
    from clickflow.model import PURCHASE_JOURNEY
    from clickflow.streaming.live import schedule_reports

    work = tempfile.mkdtemp(prefix="clickflow-schedule-")
    store = os.path.join(work, "store")
    tables.click_events(spark, folder).write.parquet(store)
    q = schedule_reports(spark, store, PURCHASE_JOURNEY, os.path.join(work, "out"), os.path.join(work, "ck"), 1)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert store_jobs.read_report(spark, os.path.join(work, "out"), "funnel").count() == 8


def test_landing_profile_agrees_with_the_csv_module(spark, folder):
    prof = {r.file_name: r for r in landed.landing_profile(tables.inbound_lines(spark, folder)).collect()}
    good = defaultdict(list)
    for row in brute_force_parse(folder):
        good[row[0]].append(row)
    for name, rows in good.items():
        p = prof[name]
        assert p.good_events == len(rows)
        assert p.newest_event_time == max(r[5] for r in rows)
        assert p.good_events + p.bad_lines == p.data_lines


def test_command_line_runs_the_report_job_once(spark, folder):
    from clickflow import run_reports

    out = tempfile.mkdtemp(prefix="clickflow-cli-")
    run_reports.main([folder, out])
    assert store_jobs.read_report(spark, out, "funnel").count() == 8
    assert store_jobs.read_report(spark, out, "device").count() >= 1


def test_a_quote_left_open_in_the_last_field_is_a_bad_line(spark):
    # Made-up lines whose last field is the device.
    header = "event_id,session_id,user_id,timestamp,page,action,traffic_source,metadata,device"
    start = "e,s,1,2024-01-01 10:00:00.000000,homepage,page_view,direct,{},"
    ends = ['"mobi', '"mobile"', "mobile", "", "mobile,x", '"a ""b"""']
    rows = [("f", i, text, datetime(2024, 1, 1)) for i, text in enumerate([header] + [start + e for e in ends], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp_ntz")
    found = [(r.problem, r.device) for r in landed.parse_lines(lines).orderBy("line_no").collect()]
    assert [p for p, _ in found] == ["fields", None, None, None, "fields", None]
    assert [d for p, d in found if p is None] == ["mobile", "mobile", None, 'a "b"']
