"""Exact duplicates by radix partitioning over the texts themselves.

Texts are compared after white-space runs became one blank.  They are first parted
by length, then by successive stretches of characters, most significant first.  A
group that a stretch leaves with one text is done: that text is unique.  A group whose
texts have ended is a group of equal texts.  Only the rest goes on to the next,
longer stretch, so most texts leave after a few characters, and no digest decides.

A group is known by its smallest id.  Each step counts groups before the shuffle, so a
group that holds a large share of the corpus stays small there, and joins the group
back to its members, where Spark splits large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import SPACE, documents, fresh_name, saved, text_of

FIRST_STRETCH = 32
GROWTH = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank."""
    return F.regexp_replace(text, f"{SPACE}+", " ")


def equal_texts(docs: DataFrame) -> DataFrame:
    """Members of groups of two or more equal texts: doc_id, keep_id (smallest id) and group_size.

    A missing text counts as an empty one.  Rows without an id take no part; rows that repeat an id
    count as members of their own.
    """
    texts = docs.where("doc_id is not null").select("doc_id", normalised(text_of()).alias("text"))
    texts = texts.select("doc_id", F.length("text").alias("rest"), F.col("text").substr(1, FIRST_STRETCH).alias("part"), "text")
    shared = texts.groupBy("rest", "part").agg(F.min("doc_id").alias("group"), F.count("*").alias("size")).where("size > 1")
    left = texts.join(shared, ["rest", "part"]).select("doc_id", "group", "size", "text")
    left = saved(left, "radix-start")
    longest = left.agg(F.max(F.length("text"))).first()[0] or 0
    done, start, stretch = [], FIRST_STRETCH, FIRST_STRETCH
    while True:
        ended = F.length("text") <= start
        done.append(left.where(ended).select("doc_id", F.col("group").alias("keep_id"), F.col("size").alias("group_size")))
        if longest <= start:
            break
        stretch *= GROWTH
        parted = left.where(~ended).select("doc_id", "group", F.col("text").substr(start + 1, stretch).alias("part"), "text")
        shared = parted.groupBy("group", "part").agg(F.min("doc_id").alias("next"), F.count("*").alias("size")).where("size > 1")
        start += stretch
        left = parted.join(shared, ["group", "part"]).select("doc_id", F.col("next").alias("group"), "size", "text")
        if longest > start:
            left = saved(left, "radix-step")
        else:
            left = saved(left.withColumn("text", F.lit("")), "radix-end")
    found = done[0]
    for more in done[1:]:
        found = found.unionAll(more)
    return found


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies: of equal texts the smallest id stays, columns unchanged.

    Rows without an id stay.
    """
    copy = fresh_name("copy_id", docs.columns)
    later = equal_texts(docs).where("doc_id > keep_id").select(F.col("doc_id").alias(copy)).distinct()
    return docs.join(later, docs["doc_id"] == later[copy], "left_anti")


def exact_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies, and its text's digest."""
    docs = documents(spark, root)
    digests = docs.select("doc_id", F.sha2(normalised(text_of()).cast("binary"), 256).alias("text_sha256"))
    groups = equal_texts(docs).groupBy("doc_id").agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
