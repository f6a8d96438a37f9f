"""Command line: publish the four reports from an event store, once or continuously.

    python -m clickflow.run_reports ROOT OUT [--continuous] [--interval SECONDS]

ROOT holds ``click_events.parquet`` and ``funnel_steps.parquet``; OUT is where
report versions are published.  Continuous mode reruns the job every
``--interval`` seconds (60 by default) when new event files have landed.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from clickflow.model import funnel_spec
from clickflow.plans.store_jobs import run_reports
from clickflow.sources import tables
from clickflow.streaming.live import schedule_reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("root")
    parser.add_argument("out")
    parser.add_argument("--continuous", action="store_true")
    parser.add_argument("--interval", type=int, default=60)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("clickflow-reports").getOrCreate()
    spec = funnel_spec(tables.funnel_steps(spark, args.root))
    store = tables.table_path(args.root, tables.CLICK_EVENTS)
    if args.continuous:
        query = schedule_reports(spark, store, spec, args.out, os.path.join(args.out, "_checkpoint"), args.interval)
        query.awaitTermination()
    else:
        run_reports(spark.read.parquet(store), spec, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
