"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a string of 32 bits, one for the side of a random hyperplane it
lies on, and keeps the vectors sorted by it; so vectors sharing a prefix stand together.
A query descends in all trees to its longest shared prefix, then shortens the prefix in all
trees at once until they hold enough candidates.  These are ranked by their exact cosine.

The vectors are dealt into shards with a forest each, the queries into blocks; every block visits
every shard, and the best of all shards are merged.  Equal vectors of a shard stand in its forest
once, so a vector repeated a million times neither crowds out others nor slows its shard.
``WANTED`` is high because embeddings without much structure have no good short cuts: on random
vectors of 64 dimensions, the hardest case, a query then meets about two fifths of a shard and
finds 0.94 of its true neighbours.  Vectors that stand in groups need far fewer trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.sources.tables import read_table

TREES, BITS = 128, 32
#: Candidates gathered per query over all trees, repeats included, as a share of the shard's vectors.
WANTED = 0.5
#: Queries that descend together; their ranges in all trees are held at once.
DESCENDING = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096


class PrefixForest:
    """Sorted arrays of hash strings of the rows of ``vectors``, one per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        draw = np.random.default_rng(7)
        self._planes = [draw.normal(size=(vectors.shape[1], BITS)) for _ in range(trees)]
        strings = [self._strings(vectors, p) for p in self._planes]
        self._order = [np.argsort(s, kind="stable") for s in strings]
        self._sorted = [s[o] for s, o in zip(strings, self._order)]

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1])

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the distinct rows under the longest prefix that gives ``wanted`` in all trees together."""
        for start in range(0, len(queries), DESCENDING):
            yield from self._descend(queries[start : start + DESCENDING], wanted)

    def _descend(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        dropped = np.arange(BITS + 1, dtype=np.uint64)
        low, high = [], []
        for planes, strings in zip(self._planes, self._sorted):
            first = (self._strings(queries, planes)[:, None] >> dropped) << dropped
            low.append(np.searchsorted(strings, first))
            high.append(np.searchsorted(strings, first + (np.uint64(1) << dropped)))
        enough = sum(h - l for l, h in zip(low, high)) >= wanted
        level = np.where(enough.any(axis=1), enough.argmax(axis=1), BITS)
        met = np.zeros(len(self._order[0]), dtype=bool)
        for q, at in enumerate(level):
            met[:] = False
            for order, l, h in zip(self._order, low, high):
                met[order[l[q, at] : h[q, at]]] = True
            yield np.flatnonzero(met)


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def best(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        asked, stored = group[group.asks], group[~group.asks]
        found = []
        if len(asked) and len(stored):
            vectors, ids = np.stack(stored.embedding.to_numpy()).astype(float), stored.vec_id.to_numpy()
            distinct, which = np.unique(vectors, axis=0, return_inverse=True)
            members = np.argsort(which.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(which.ravel()))
            starts = np.append(0, ends[:-1])
            norms = np.sqrt((distinct**2).sum(axis=1))
            queries = np.stack(asked.embedding.to_numpy()).astype(float)
            # k + 1 rows a tree always hold k distinct vectors besides the query's own
            wanted = max((k + 1) * TREES, int(WANTED * len(distinct)))
            for query, query_id, near in zip(queries, asked.vec_id, PrefixForest(distinct).candidates(queries, wanted)):
                rough = distinct[near] @ query / norms[near]
                if len(near) > k + 1:
                    cut = np.partition(rough, -k - 1)[-k - 1]
                    near = near[rough >= cut - 1e-9 * abs(cut)]
                score = (distinct[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query**2).sum()))
                rows = [(i, s) for n, s in zip(near, score) for i in ids[members[starts[n] : min(ends[n], starts[n] + k + 1)]]]
                rows = sorted(((i, s) for i, s in rows if i != query_id), key=lambda r: (-r[1], r[0]))[:k]
                found += [(query_id, i, s) for i, s in rows]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns query_id, rank, vec_id and score, the cosine in double precision; ties go to the
    smaller id.  A query is no neighbour of its own.  Rows without an id or a direction take no
    part, and vectors are compared with those of their own length only.
    """
    vectors = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asking // BLOCK_QUERIES) or 1
    own_shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    own_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = vectors.select("vec_id", "embedding", F.lit(False).alias("asks"), own_shard.alias("shard"), every(blocks).alias("block"))
    asked = vectors.where("asks").select("vec_id", "embedding", "asks", every(shards).alias("shard"), own_block.alias("block"))
    found = (
        stored.unionAll(asked)
        .groupBy("shard", "block", F.size("embedding").alias("length"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
