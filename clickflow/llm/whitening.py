"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of 1/64, so that sums are exact and every run gives the same mean.  Blocks
of centred rows are reduced to triangular factors by QR, and the factors of all tasks are merged in
groups until one is left; its square is the covariance, which is never formed.  The last factor is as
small as the vectors are long, and its singular vectors are found on the driver (see ``bidiagonal``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bidiagonal import principal_axes
from clickflow.llm.tables import saved
from clickflow.sources.tables import read_table

STEPS = 64
#: Grid positions beyond this count as this one, so that sums stay exact.
FARTHEST = float(1 << 40)
BLOCK_ROWS = 4096
MERGED_AT_ONCE = 16
MATRIX = "part long, matrix binary"


@dataclass(frozen=True)
class Whitening:
    """What is subtracted from grid vectors (``sums`` over ``rows``) and the directions they are projected on."""

    rows: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    trace: float

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors, one row each."""
        sums = np.array(self.sums, np.int64)
        return self.centred(grid, sums, self.rows) @ (self.axes / np.sqrt(self.values))

    @staticmethod
    def centred(grid: np.ndarray, sums: np.ndarray, rows: int) -> np.ndarray:
        """Grid vectors less their mean; whole parts are subtracted as whole numbers."""
        return (grid - sums // rows) - (sums % rows) / rows


def on_grid(vectors: DataFrame) -> DataFrame:
    """The vectors (vec_id, embedding) as ``grid``, arrays of whole numbers of 1/64.

    Left out are vectors that are null, empty or hold null or non-finite entries, and those whose
    length is not the commonest one (of several, the longest).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    step = lambda c: F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), c.cast("double") * STEPS)))
    return usable.where(F.size("embedding") == (common.length if common else 0)).select(
        "vec_id", F.transform("embedding", step).alias("grid")
    )


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            yield np.stack(batch.grid.iloc[at : at + BLOCK_ROWS].to_numpy())


def _merged(
    grid: DataFrame,
    width: int,
    of_block: Callable[[np.ndarray], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    name: str,
) -> np.ndarray:
    """One ``width`` x ``width`` matrix merged from those of all blocks: in tasks, then in groups of tasks."""

    def pack(part: int, matrix: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "matrix": [matrix.tobytes()]})

    def unpack(matrix: bytes) -> np.ndarray:
        return np.frombuffer(matrix).reshape(width, width)

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for block in _blocks(batches):
            total = of_block(block) if total is None else merge(total, of_block(block))
        if total is not None:
            yield pack(TaskContext.get().partitionId(), total)

    def of_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        matrices = [unpack(m) for m in group.sort_values("part").matrix]
        total = matrices[0]
        for matrix in matrices[1:]:
            total = merge(total, matrix)
        return pack(int(key[0]), total)

    parts = saved(grid.select("grid").mapInPandas(of_task, MATRIX), name)
    while parts.count() > 1:
        parts = saved(parts.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(of_group, MATRIX), name)
    return unpack(parts.first().matrix)


def fit(grid: DataFrame, components: int = 32) -> Whitening | None:
    """Whitening of all rows of ``grid`` onto their first principal components; None without rows.

    Components without variance are left out, so equal or few vectors give fewer than asked for.
    """
    first = grid.first()
    if first is None:
        return None
    width = len(first.grid)
    rows, *sums = grid.agg(F.count("*"), *[F.sum(F.col("grid")[i]) for i in range(width)]).first()
    fixed = np.array(sums, np.int64)

    def factor(block: np.ndarray) -> np.ndarray:
        return square(Whitening.centred(block, fixed, rows))

    def square(tall: np.ndarray) -> np.ndarray:
        upper = np.linalg.qr(tall, mode="r")
        return np.vstack([upper, np.zeros((width - len(upper), width))])

    r = _merged(grid, width, factor, lambda a, b: square(np.vstack([a, b])), "whitening-factor") / np.sqrt(rows)
    values, axes = principal_axes(r, components)
    return Whitening(rows, sums, values, axes, float((r**2).sum()))


def identity_error(grid: DataFrame, model: Whitening) -> float:
    """Largest entry, by size, of the covariance of the whitened rows less the identity matrix."""
    count = len(model.values)

    def moments(block: np.ndarray) -> np.ndarray:
        rows = np.column_stack([model.project(block), np.ones(len(block))])
        return rows.T @ rows

    total = _merged(grid, count + 1, moments, np.add, "whitening-moments") / model.rows
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(count)).max(initial=0.0))


def whitened(grid: Column, model: Whitening) -> Column:
    """The whitened components of each grid vector."""

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.project(np.stack(vectors.to_numpy())))) if len(vectors) else pd.Series([], dtype=object)

    return project(grid)


def squared_deviation(grid: Column, model: Whitening) -> Column:
    """Exact sum over all entries of (rows * entry - sum)^2, as decimal(38, 0)."""
    sums = F.array(*[F.lit(s).cast("decimal(19,0)") for s in model.sums])
    apart = F.zip_with(grid, sums, lambda x, s: (x.cast("decimal(19,0)") * F.lit(model.rows) - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """One row for each usable vector and component, with the fit's variance shares and its error.

    ``deviation`` is null where the exact number does not fit a long.
    """
    grid = on_grid(read_table(spark, root, "embeddings"))
    model = fit(grid)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    # The inner row is made by a generator of its own, or the deviation would be computed for every component.
    once = F.struct(
        squared_deviation(F.col("grid"), model).try_cast("long").alias("deviation"),
        whitened(F.col("grid"), model).alias("components"),
    )
    rows = grid.select("vec_id", F.inline(F.array(once))).select(
        "vec_id", "deviation", F.posexplode("components").alias("at", "whitened")
    )
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(identity_error(grid, model)).alias("identity_error"),
    )
