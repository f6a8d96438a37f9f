"""Tables of a corpus folder and the shared folder for intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.storage import work_dir
from clickflow.sources.tables import read_table

#: White space as the corpus jobs understand it: blank and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: later steps survive the loss of an executor without
    computing ``df`` again, and its size is known to the planner.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The column as text, with a missing text read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def fresh_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, with underscores added until no column of ``taken`` has that name."""
    lower = {c.lower() for c in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted
