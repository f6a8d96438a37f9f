"""Connected components of a link table, by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: rows (node, component) from rows (a, b).

    In each round every node moves to its smallest neighbour, and the links are drawn anew
    between where their ends went.  A component at least halves, so a few rounds suffice
    whatever its shape; its smallest node never moves and is what remains.
    """
    left = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not left.isEmpty():
        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "moves")
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = labels.join(moves, labels["component"] == moves["a"], "left")
            labels = saved(moved.select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = left.join(moves.withColumnRenamed("to", "from"), "a").select("from", "b")
        ends = ends.join(moves.select(F.col("a").alias("b"), "to"), "b")
        left = saved(ends.select(F.col("from").alias("a"), F.col("to").alias("b")).where("a <> b").distinct(), "links")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
