"""Reading back published report runs: parsing, ranking, checking and choosing.

Report writes are not atomic, so a stored run can be partial, written twice,
or carry bottlenecks computed from another run's funnel.  Every operator
first collapses repeated rows (``distinct``), then works per run; windows
are partitioned by ``run_id`` and so only ever hold one run's few rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import ARROW, parse_percent, safe_rate
from clickflow.model import ASSUMED_ORDER_VALUE, PURCHASE_JOURNEY, FunnelSpec


def stage_position(stage: Column, spec: FunnelSpec) -> Column:
    """The index of a stage label in ``spec``, NULL for unknown labels."""
    expr = None
    for s in spec.stages:
        cond = stage == F.lit(s.label)
        expr = F.when(cond, F.lit(s.index)) if expr is None else expr.when(cond, F.lit(s.index))
    return expr.cast("int")


def read_funnel_reports(funnel: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Stored funnel reports with stage positions and numeric rates."""
    return funnel.distinct().select(
        "run_id",
        "stage",
        "published_at",
        stage_position(F.col("stage"), spec).alias("stage_index"),
        "sessions",
        parse_percent("conversion_rate_from_start").alias("conversion_rate"),
        parse_percent("drop_rate_to_next").alias("drop_rate"),
    )


def with_severity(bottlenecks: DataFrame, level: str = "High") -> DataFrame:
    """Distinct stored transitions of one severity level (exact match)."""
    return bottlenecks.distinct().where(F.col("severity") == F.lit(level))


def run_completeness(funnel: DataFrame, bottlenecks: DataFrame, segments: DataFrame) -> DataFrame:
    """Per run with funnel rows: its published_at and whether all four reports are whole."""
    f = funnel.groupBy("run_id").agg(
        F.count_distinct("stage").alias("_stages"), F.max("published_at").alias("published_at")
    )
    b = bottlenecks.groupBy("run_id").agg(F.count_distinct("transition").alias("_transitions"))
    s = segments.groupBy("run_id").agg(
        F.bool_or(F.col("report") == "device").alias("_device"),
        F.bool_or(F.col("report") == "traffic_source").alias("_source"),
    )
    complete = (
        (F.col("_stages") == 8)
        & F.coalesce(F.col("_transitions") == 7, F.lit(False))
        & F.coalesce(F.col("_device"), F.lit(False))
        & F.coalesce(F.col("_source"), F.lit(False))
    )
    return (
        f.join(b, "run_id", "left")
        .join(s, "run_id", "left")
        .select("run_id", "published_at", complete.alias("complete"))
    )


def latest_complete_reports(funnel: DataFrame, bottlenecks: DataFrame, segments: DataFrame) -> DataFrame:
    """Per publish date: the last complete run, and counts of complete and incomplete runs."""
    runs = run_completeness(funnel, bottlenecks, segments)
    pick = F.max_by(
        F.struct("run_id", "published_at"),
        F.when(F.col("complete"), F.struct("published_at", "run_id")),
    )
    return (
        runs.groupBy(F.to_date("published_at").alias("publish_date"))
        .agg(
            pick.alias("_p"),
            F.count_if(F.col("complete")).cast("long").alias("complete_runs"),
            F.count_if(~F.col("complete")).cast("long").alias("incomplete_runs"),
        )
        .select(
            "publish_date",
            F.col("_p")["run_id"].alias("run_id"),
            F.col("_p")["published_at"].alias("published_at"),
            "complete_runs",
            "incomplete_runs",
        )
    )


def latest_complete_run(funnel: DataFrame, bottlenecks: DataFrame, segments: DataFrame) -> int | None:
    """The run_id of the complete run published last; None when there is none."""
    runs = run_completeness(funnel, bottlenecks, segments).where("complete")
    return runs.agg(F.max_by("run_id", F.struct("published_at", "run_id"))).first()[0]


def dashboard_insights(funnel: DataFrame, bottlenecks: DataFrame, segments: DataFrame) -> DataFrame:
    """Five findings of the latest complete run: top bottleneck, best/worst device and source.

    The run is chosen first, so that its id reaches the scans as a filter.
    """
    chosen = F.lit(latest_complete_run(funnel, bottlenecks, segments)).cast("long")
    subject, rate = F.col("subject"), F.col("rate")
    rated = (
        bottlenecks.where(F.col("run_id") == chosen)
        .select(F.lit("bottleneck").alias("report"), F.col("transition").alias("subject"), F.col("drop_rate_numeric").alias("rate"))
        .unionByName(
            segments.where(F.col("run_id") == chosen).select(
                "report", F.col("segment").alias("subject"), F.col("conversion_rate_numeric").alias("rate")
            )
        )
    )
    highest = F.min_by(F.struct(subject, rate), F.struct(-rate, subject))
    lowest = F.min_by(F.struct(subject, rate), F.struct(rate, subject))
    findings = {
        "top_bottleneck": ("bottleneck", highest),
        "best_device": ("device", highest),
        "worst_device": ("device", lowest),
        "best_source": ("traffic_source", highest),
        "worst_source": ("traffic_source", lowest),
    }
    ends = rated.groupBy("report").agg(highest.alias("highest"), lowest.alias("lowest"))
    rows = [
        F.struct(F.lit(name).alias("finding"), F.lit(report).alias("of"), F.col("highest" if end is highest else "lowest").alias("found"))
        for name, (report, end) in findings.items()
    ]
    found = ends.select("report", F.inline(F.array(*rows))).where((F.col("report") == F.col("of")) & F.col("found.subject").isNotNull())
    return found.select("finding", "found.subject", "found.rate", chosen.alias("run_id"))


def dashboard_tables(funnel: DataFrame, bottlenecks: DataFrame, segments: DataFrame, spec: FunnelSpec) -> DataFrame:
    """The four tables of the latest complete run as the dashboard shows them, one ``panel`` each, with positions.

    The funnel keeps its stage order, unknown labels last; bottlenecks and sources go from the highest
    rate down, devices by label.  Ties go to the smaller label.
    """
    chosen = F.lit(latest_complete_run(funnel, bottlenecks, segments)).cast("long")
    none = F.lit(None)

    def panel(rows: DataFrame, name, label: str, order, sessions: str, conversions, rate: str, severity) -> DataFrame:
        return rows.where(F.col("run_id") == chosen).distinct().select(
            name.alias("panel"),
            F.col(label).alias("label"),
            order.cast("double").alias("place"),
            F.col(sessions).alias("sessions"),
            conversions.cast("long").alias("conversions"),
            F.col(rate).alias("rate"),
            severity.cast("string").alias("severity"),
        )

    by_rate = F.when(F.col("report") == "traffic_source", -F.col("conversion_rate_numeric")).otherwise(0.0)
    stage = F.coalesce(stage_position(F.col("stage"), spec), F.lit(2**31))
    rows = (
        panel(funnel, F.lit("funnel"), "stage", stage, "sessions", none, "conversion_rate_from_start", none)
        .unionByName(panel(bottlenecks, F.lit("bottleneck"), "transition", -F.col("drop_rate_numeric"), "sessions_lost", none, "drop_rate", F.col("severity")))
        .unionByName(panel(segments, F.col("report"), "segment", by_rate, "sessions", F.col("conversions"), "conversion_rate", none))
    )
    position = F.row_number().over(Window.partitionBy("panel").orderBy("place", "label"))
    return rows.select("panel", position.alias("position"), "label", "sessions", "conversions", "rate", "severity")


def segment_display(shown: DataFrame, panel: str) -> DataFrame:
    """The device or traffic-source panel of ``dashboard_tables`` under the dashboard's own column names."""
    names = {
        "device": ["Device", "Total_Sessions", "Conversions", "Conversion_Rate"],
        "traffic_source": ["Traffic_Source", "Sessions", "Conversions", "Conversion_Rate"],
    }
    rows = shown.where(F.col("panel") == panel).orderBy("position")
    return rows.select("label", "sessions", "conversions", "rate").toDF(*names[panel])


def reconcile(funnel: DataFrame, bottlenecks: DataFrame) -> DataFrame:
    """Runs whose stored reports disagree with each other."""
    f = funnel.select("run_id", "stage", "sessions").distinct()
    b = bottlenecks.select("run_id", "transition", "sessions_lost").distinct()
    runs = f.groupBy("run_id").agg(F.count_distinct("stage").alias("_stages"))
    b_runs = b.select("run_id").distinct()
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    incomplete = runs.where(F.col("_stages") < 8).select(
        "run_id", F.lit("incomplete_funnel").alias("problem"), null_s.alias("transition"),
        null_l.alias("sessions_lost"), null_l.alias("expected_lost"),
    )
    missing = runs.join(b_runs, "run_id", "left_anti").select(
        "run_id", F.lit("missing_bottlenecks").alias("problem"), null_s.alias("transition"),
        null_l.alias("sessions_lost"), null_l.alias("expected_lost"),
    )
    parts = F.split(F.col("transition"), F.lit(ARROW), 2)
    labelled = b.join(runs.select("run_id"), "run_id", "left_semi").select(
        "run_id", "transition", "sessions_lost", parts[0].alias("_a"), parts[1].alias("_b")
    )
    fa = f.select("run_id", F.col("stage").alias("_a"), F.col("sessions").alias("_sa"))
    fb = f.select("run_id", F.col("stage").alias("_b"), F.col("sessions").alias("_sb"))
    checked = (
        labelled.join(fa, ["run_id", "_a"], "left")
        .join(fb, ["run_id", "_b"], "left")
        .withColumn("expected_lost", (F.col("_sa") - F.col("_sb")).cast("long"))
    )
    mismatch = checked.where(
        F.col("expected_lost").isNull() | (F.col("expected_lost") != F.col("sessions_lost"))
    ).select("run_id", F.lit("lost_mismatch").alias("problem"), "transition", "sessions_lost", "expected_lost")
    return incomplete.unionByName(missing).unionByName(mismatch)


def rank_published_bottlenecks(bottlenecks: DataFrame) -> DataFrame:
    """Each run's transitions ranked by exact drop rate, with the top three flagged."""
    w = Window.partitionBy("run_id").orderBy(F.desc("drop_rate_numeric"), F.asc("transition"))
    d = bottlenecks.distinct()
    return d.select(
        "run_id",
        "transition",
        F.row_number().over(w).cast("int").alias("rank"),
        "drop_rate_numeric",
        "severity",
    ).select("run_id", "transition", "rank", (F.col("rank") <= 3).alias("top3"), "drop_rate_numeric", "severity")


def rank_published_sources(segments: DataFrame) -> DataFrame:
    """Each run's traffic sources ranked by exact conversion rate, best and worst flagged."""
    d = segments.where(F.col("report") == "traffic_source").distinct()
    w = Window.partitionBy("run_id").orderBy(F.desc("conversion_rate_numeric"), F.asc("segment"))
    ranked = d.select(
        "run_id",
        "segment",
        F.row_number().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("run_id")).alias("_n"),
        "sessions",
        "conversions",
        "conversion_rate_numeric",
    )
    return ranked.select(
        "run_id",
        "segment",
        "rank",
        (F.col("rank") == 1).alias("best"),
        (F.col("rank") == F.col("_n")).alias("worst"),
        "sessions",
        "conversions",
        "conversion_rate_numeric",
    )


def published_kpis(
    funnel: DataFrame, spec: FunnelSpec = PURCHASE_JOURNEY, order_value: Decimal = ASSUMED_ORDER_VALUE
) -> DataFrame:
    """Headline KPIs per stored run, from its first- and last-stage rows."""
    d = funnel.distinct()
    per_run = d.groupBy("run_id").agg(
        F.max("published_at").alias("published_at"),
        F.max(F.when(F.col("stage") == F.lit(spec.first.label), F.col("sessions"))).alias("first_stage_sessions"),
        F.max(F.when(F.col("stage") == F.lit(spec.last.label), F.col("sessions"))).alias("conversions"),
    )
    return per_run.where(
        F.col("first_stage_sessions").isNotNull() & F.col("conversions").isNotNull()
    ).select(
        "run_id",
        "published_at",
        F.col("first_stage_sessions").cast("long").alias("first_stage_sessions"),
        F.col("conversions").cast("long").alias("conversions"),
        safe_rate("conversions", "first_stage_sessions").alias("conversion_rate"),
        (F.col("conversions") * F.lit(order_value)).cast("decimal(18,2)").alias("estimated_revenue"),
    )


def report_history_trend(funnel: DataFrame, stage_label: str = PURCHASE_JOURNEY.last.label) -> DataFrame:
    """Daily trend of the stored purchase conversion across report runs."""
    rate = parse_percent("conversion_rate_from_start")
    rows = funnel.where(F.col("stage") == F.lit(stage_label)).distinct()
    return rows.groupBy(F.to_date("published_at").alias("publish_date")).agg(
        F.count_distinct("run_id").cast("long").alias("runs"),
        F.sum("sessions").cast("long").alias("purchase_sessions"),
        F.avg(rate).alias("mean_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )
