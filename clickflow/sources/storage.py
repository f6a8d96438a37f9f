"""Versioned outputs: write new data beside the old, then commit a pointer.

Outputs that are "replaced" (a CSV export, the four reports, a streaming
snapshot) are never deleted in place.  Each write goes to a fresh folder,
and only after Spark's own job commit succeeded is a row appended to a small
commit table of that output (``<root>/<name>/_commits``); outputs of other
names never share a commit table, so they can be written concurrently.  Readers take the latest committed
folder.  A failed or replayed write therefore never exposes partial data,
nothing written earlier is removed, and writing the same ``version`` twice
(a replayed micro-batch) is skipped.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
DATA = "data"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without that setting gets a private temporary
    folder, which then becomes its checkpoint folder too.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="clickflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the cluster's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/clickflow/{name}-{new_version()}"


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _commits(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(root, name, COMMITS))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def committed(spark: SparkSession, root: str, name: str, version: str) -> bool:
    c = _commits(spark, root, name)
    if c is None:
        return False
    return c.where((F.col("name") == name) & (F.col("version") == version)).limit(1).count() > 0


def commit(spark: SparkSession, root: str, name: str, version: str, path: str, attempt: str = "") -> None:
    row = spark.createDataFrame(
        [(name, version, attempt, path, datetime.now(timezone.utc).replace(tzinfo=None))],
        "name string, version string, attempt string, path string, committed_at timestamp_ntz",
    )
    row.coalesce(1).write.mode("append").parquet(os.path.join(root, name, COMMITS))


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the latest committed version of ``name``, or None."""
    c = _commits(spark, root, name)
    if c is None:
        return None
    row = c.where(F.col("name") == name).orderBy(F.desc("version")).select("path").limit(1).collect()
    return row[0].path if row else None


def write_version(
    df: DataFrame,
    root: str,
    name: str,
    version: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> str | None:
    """Write ``df`` as a new version of ``name`` and commit it.

    Returns the folder written, or None when ``version`` was already
    committed (a replay), in which case nothing is written.
    """
    spark = df.sparkSession
    if version is None:
        version = new_version()
    elif committed(spark, root, name, version):
        return None
    attempt = "a" + uuid.uuid4().hex
    path = os.path.join(root, name, DATA, f"version=v{version}", f"attempt={attempt}")
    df.write.format(fmt).options(**options).partitionBy(*partition_by).save(path)
    commit(spark, root, name, version, path, attempt)
    return path


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """The latest committed version of ``name``; raises when there is none."""
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed {name!r} under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_latest_per(spark: SparkSession, root: str, name: str, schema, key: str) -> DataFrame:
    """For each value of ``key``, its rows from the latest committed version that holds the value.

    So a version that covers only some values (a rerun of single dates) replaces just those.
    """
    rows = read_all(spark, root, name, schema, versioned=True)
    latest = rows.groupBy(key).agg(F.max("version").alias("version"))
    return rows.join(latest, [key, "version"]).select(*spark.createDataFrame([], schema).columns)


def read_all(spark: SparkSession, root: str, name: str, schema, versioned: bool = False) -> DataFrame:
    """Every committed version of ``name`` together (an append-only log), on request with its ``version``.

    The data folder is read as one partitioned table and kept to the
    committed (version, attempt) pairs by a semi-join with the commit table,
    so neither the number of versions nor an abandoned attempt reaches the
    driver or the result.
    """
    empty = spark.createDataFrame([], schema)
    c = _commits(spark, root, name)
    if c is None:
        return empty.withColumn("version", F.lit("")) if versioned else empty
    data = spark.read.schema(empty.schema).parquet(os.path.join(root, name, DATA))
    done = c.select(F.concat(F.lit("v"), F.col("version")).alias("version"), "attempt")
    return data.join(done, ["version", "attempt"], "left_semi").select(*empty.columns, *["version"] * versioned)
