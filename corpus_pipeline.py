"""A corpus pipeline: from raw documents to token ids.

``STAGES`` lists the stages in order.  Each takes (spark, docs, root) and returns a
DataFrame; the result is written as Parquet and read back as the next stage's documents.  All but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import exact_dedup, mixing, near_dedup, pieces, toxicity
from clickflow.llm.tables import documents, saved
from clickflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels does not find toxic."""
    labels = read_table(spark, root, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target share."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each remaining document's piece ids."""
    return docs.select("doc_id", pieces.encoded(F.coalesce("text", F.lit("")), pieces.default_model_file()).alias("ids"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"pipeline-{name}")
    return docs
