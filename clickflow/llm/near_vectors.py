"""Near duplicates among labelled embeddings, found through flat neighbour graphs.

Equal vectors of a label are searched once.  The distinct ones are dealt into shards around sampled
centres, each into its nearest shard and, as an overlap, into the second nearest; shards that are too
large are dealt again.  Every shard gets a robustly pruned graph, and the neighbour lists that a vector has in
several shards are united.  Then each vector visits the shards that can hold vectors in range, and
a search from the shard's medoid is widened until no further vector is in range.

A task compares a few of its searches with all vectors of the shard and searches more widely where
they miss links.  Links are counted and joined inside the tasks; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.flat_graph import BEAM, DEGREE, QUERY_BLOCK, FlatGraph
from clickflow.llm.neighbours import usable
from clickflow.llm.tables import saved
from clickflow.sources.tables import read_table

LEAST_COSINE = 0.93
#: Searching one graph costs far less than visiting several, so shards are as large as a task's memory allows.
SHARD_ROWS = 8192
MOST_CENTRES = 32
ASKING_ROWS = 8192
#: How far a vector looks beyond its nearest centre, as a share of the distance at which no vector in range
#: can be missed.  Vectors in range that lie apart in a random direction of 64 dimensions are missed once in 1,000 times.
REACH = 0.4
AUDITED, LEAST_RECALL = 64, 0.99
#: A vector is stored in its home shard, where its links are counted, and in one that overlaps; it only asks in others.
HOME, OVERLAP, ASKS = 0, 1, 2


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _dealing(least: float) -> Callable[..., Column]:
    farthest = np.sqrt(2 - 2 * least)

    @F.pandas_udf("array<struct<child:int,role:int>>")
    def deal(nodes: pd.Series, roles: pd.Series, vectors: pd.Series, centres: pd.Series, shards: pd.Series) -> pd.Series:
        result = pd.Series([None] * len(nodes), dtype=object)
        for rows in shards.reset_index(drop=True).groupby(shards.to_numpy()).indices.values():
            middle = _unit(pd.Series(list(centres.iloc[rows[0]])))
            score = np.round(_unit(vectors.iloc[rows]) @ middle.T, 9)
            count = np.arange(len(middle))
            turn = (count + nodes.iloc[rows].to_numpy()[:, None]) % len(middle)  # deals ties out evenly
            order = np.lexsort((turn, -score), axis=1)
            nearest = order[:, 0]
            apart = np.sqrt(np.maximum(2 - 2 * middle @ middle.T, 0))[nearest]
            near = score >= score[np.arange(len(rows)), nearest][:, None] - REACH * farthest * apart - 1e-6
            for row, role, first, second, visits in zip(rows, roles.iloc[rows], nearest, order[:, 1], near):
                places = {int(c): ASKS for c in np.flatnonzero(visits)}
                if role == HOME:
                    places |= {int(first): HOME, int(second): OVERLAP}
                elif role == OVERLAP:
                    places[int(first)] = OVERLAP
                result[row] = list(places.items())
        return result

    return deal


def _in_shards(points: DataFrame, least: float, shard_rows: int) -> DataFrame:
    """Rows (shard, node, role, copies, embedding) in shards that store at most about ``shard_rows``."""
    placed = points.select(
        F.concat_ws(":", "label", F.size("embedding")).alias("shard"), "node", F.lit(HOME).alias("role"), "copies", "embedding"
    )
    while True:
        stored = F.count_if(F.col("role") != ASKS)
        large = saved(placed.groupBy("shard").agg(stored.alias("rows")).where(F.col("rows") > shard_rows), "large-shards")
        if large.isEmpty():
            return placed
        wanted = F.least(F.lit(MOST_CENTRES), F.greatest(F.lit(2), F.ceil(4 * F.col("rows") / shard_rows)))
        turn = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("node", "shard"), "node"))
        drawn = placed.where(F.col("role") != ASKS).select("shard", "embedding", turn.alias("turn")).where(F.col("turn") <= MOST_CENTRES)
        centres = drawn.join(large, "shard").where(F.col("turn") <= wanted)
        centres = saved(centres.groupBy("shard").agg(F.collect_list("embedding").alias("centres")), "centres")
        dealt = placed.join(centres, "shard").withColumn(
            "place", F.explode(_dealing(least)("node", "role", "embedding", "centres", "shard"))
        )
        dealt = dealt.select(
            F.concat_ws("/", "shard", "place.child").alias("shard"), "node", F.col("place.role").alias("role"), "copies", "embedding"
        )
        placed = saved(placed.join(centres, "shard", "left_anti").unionByName(dealt), "shards")


def _neighbour_lists(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("node")
    nodes = group.node.to_numpy()
    lists = FlatGraph(_unit(group.embedding)).neighbours
    return pd.DataFrame({"node": nodes, "near": list(nodes[lists])})


def _local(lists: pd.Series, nodes: np.ndarray) -> np.ndarray:
    """Lists of nodes as places in ``nodes``; those of other shards are replaced by the point itself."""
    width = max(map(len, lists))
    own = np.arange(len(nodes))
    places = np.repeat(own[:, None], width, axis=1)
    flat, counts = np.concatenate(lists.to_numpy()), lists.map(len).to_numpy()
    found = np.minimum(np.searchsorted(nodes, flat), len(nodes) - 1)
    inside = np.arange(width) < counts[:, None]
    places[inside] = np.where(nodes[found] == flat, found, np.repeat(own, counts))
    return places.astype(np.int32)


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (for each place the first one it reaches) after linking the places ``a`` with ``b``."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label = label[label]


def _searching(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(group: pd.DataFrame) -> pd.DataFrame:
        stored = group[group.near.notna()].sort_values("node")
        asking = group[group.asks].sort_values("node")
        if not len(stored) or not len(asking):
            return pd.DataFrame({"node": [], "links": [], "reaches": []})
        nodes, copies = stored.node.to_numpy(), np.where(stored.role == HOME, stored.copies, 0)
        graph = FlatGraph(_unit(stored.embedding), _local(stored.near, nodes))
        queries, ids = _unit(asking.embedding), asking.node.to_numpy()
        own = np.minimum(np.searchsorted(nodes, ids), len(nodes) - 1)
        own = np.where(nodes[own] == ids, own, -1)
        width = _audited_width(graph, queries, own, least)

        every = np.union1d(nodes, ids)
        place, asked = np.searchsorted(every, nodes), np.searchsorted(every, ids)
        label, links = np.arange(len(every)), np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), QUERY_BLOCK):
            some = slice(at, at + QUERY_BLOCK)
            inside = _inside(graph, queries[some], own[some], least, width)
            links[some] = inside @ copies
            row, point = np.nonzero(inside)
            label = _joined(label, asked[some][row], place[point])
        return pd.DataFrame({"node": ids, "links": links, "reaches": every[label[asked]]})

    return search


def _inside(graph: FlatGraph, queries: np.ndarray, own: np.ndarray, least: float, width: int) -> np.ndarray:
    """Marks the points in range of each query, itself excepted; a width of all points compares them all."""
    if width >= len(graph.points):
        inside = queries @ graph.points.T >= least
    else:
        inside = graph.within(queries, own, least, width)
    inside[own >= 0, own[own >= 0]] = False
    return inside


def _audited_width(graph: FlatGraph, queries: np.ndarray, own: np.ndarray, least: float) -> int:
    """The narrowest search that finds nearly all links of some queries, which are compared with all points."""
    some = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    real = _inside(graph, queries[some], own[some], least, len(graph.points))
    width = BEAM
    while width < len(graph.points):
        if (_inside(graph, queries[some], own[some], least, width) & real).sum() >= LEAST_RECALL * real.sum():
            break
        width *= 2
        if width * DEGREE >= len(graph.points):  # so wide a search meets most points, at a higher price than comparing all
            return len(graph.points)
    return width


def linked_vectors(vectors: DataFrame, least: float = LEAST_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each row's vec_id with n_links, the other rows linked with it, and component_id, the smallest id it reaches.

    Rows (vec_id, embedding, label) are linked when their labels are equal and their cosine is ``least`` or
    more.  A missing label or id, and a vector that is null, zero or holds null or non-finite entries, is linked with
    nothing.  Rows that repeat an id count as vectors of their own.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    able = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    points = able.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    # An id that repeats with another vector still needs a node for each of them.
    twice = F.row_number().over(Window.partitionBy("node").orderBy("label", "embedding"))
    points = saved(points.withColumn("id", F.col("node")).withColumn("turn", twice), "distinct-vectors")
    points = points.withColumn("node", F.when(F.col("turn") == 1, F.col("id")).otherwise(F.xxhash64("id", "label", "embedding")))
    placed = _in_shards(points, least, shard_rows)

    stored = placed.where(F.col("role") != ASKS)
    lists = stored.groupBy("shard").applyInPandas(_neighbour_lists, "node long, near array<long>")
    united = saved(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "neighbour-lists")

    blocks = saved(placed.groupBy("shard").agg(F.ceil(F.count("*") / ASKING_ROWS).cast("int").alias("blocks")), "shard-blocks")
    row = ["shard", "node", "role", "copies", "embedding"]
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    targets = stored.join(united, "node").join(blocks, "shard").select(*row, "near", F.lit(False).alias("asks"), every_block)
    own_block = F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    asking = placed.join(blocks, "shard").select(*row, F.lit(None).cast("array<long>").alias("near"), F.lit(True).alias("asks"), own_block)
    found = targets.unionByName(asking).groupBy("shard", "block")
    found = saved(found.applyInPandas(_searching(least), "node long, links long, reaches long"), "found-links")

    joined = components(found.select(F.col("node").alias("a"), F.col("reaches").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    names = joined.join(points.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("first_id"))
    groups = joined.join(names, "component").select("node", "first_id")
    result = points.join(counted, "node", "left").join(groups, "node", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("first_id", "id").alias("component_id"),
    )
    return vectors.join(saved(result, "vector-links"), ["label", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )


def near_vectors_report(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near duplicates of the same label: how many, their group, and whether it is the one to keep."""
    linked = linked_vectors(read_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
