"""Toxicity scores from a linear classifier over character n-grams.

The classifier sees which n-grams a text holds (lower-cased, 4 to 6 characters
long, word borders included).  Each n-gram's feature is scaled by its naive Bayes
log-count ratio, the log of how much more often toxic texts hold it than clean ones,
and logistic regression weighs the scaled features.  Only the n-grams whose ratio
is most certain become features, so long texts do not add up noise.

Training reads a bounded sample of the labelled rows (``max_rows``, spread evenly by a
hash of the id).  Scoring works on whole texts, one pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import documents, fresh_name, saved, text_of
from clickflow.sources.tables import read_table

BUCKET_BITS = 20
SHORTEST, LONGEST = 4, 6
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TOXIC_FROM = 0.3
#: Rows whose features are unpacked at a time while a model is fitted.
FIT_ROWS = 2048


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen n-gram buckets, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all n-grams of a text, repeats included."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, hashes = [], chars * MULTIPLIER
    for n in range(2, LONGEST + 1):
        if len(chars) < n:
            break
        hashes = (hashes[:-1] ^ chars[n - 1 :]) * MULTIPLIER
        if n >= SHORTEST:
            found.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that training leaves aside to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _positions(buckets: np.ndarray) -> np.ndarray:
    """For every hash bucket its position among ``buckets``, or -1."""
    at = np.full(1 << BUCKET_BITS, -1, np.int32)
    at[buckets] = np.arange(len(buckets))
    return at


def _present(text: str, at: np.ndarray) -> np.ndarray:
    """Positions of the chosen buckets that a text holds, each once."""
    found = at[ngram_buckets(text)]
    return np.unique(found[found >= 0])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, features: int = 2048) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic 0 or 1) joined with the texts of ``docs``.

    At most ``max_rows`` labelled ids are used.  Labels that are null or name no
    document are ignored; of several labels of an id the highest counts.  Without both
    classes, the model gives every text the share of toxic labels.
    """
    spark = docs.sparkSession
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(sample), "doc_id")
    texts = saved(texts.select("text", "is_toxic").repartition(8), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, rows = np.zeros((2, 1 << BUCKET_BITS), np.int32), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.text, batch.is_toxic):
                holding[int(toxic), np.unique(ngram_buckets(text))] += 1
                rows[int(toxic)] += 1
        yield pd.DataFrame({"holding": [holding.tobytes()], "clean": [rows[0]], "toxic": [rows[1]]})

    holding, clean, toxic = np.ones((2, 1 << BUCKET_BITS)), 0, 0
    for row in texts.mapInPandas(count, "holding binary, clean long, toxic long").toLocalIterator():
        holding += np.frombuffer(row.holding, np.int32).reshape(2, -1)
        clean, toxic = clean + row.clean, toxic + row.toxic
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), prior if clean or toxic else 0.0)

    ratio = np.log(holding[1] / (toxic + 2)) - np.log(holding[0] / (clean + 2))
    certainty = np.abs(ratio) / np.sqrt(1 / holding[0] + 1 / holding[1])
    chosen = np.sort(np.argsort(-certainty, kind="stable")[:features])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = _positions(chosen)
        for batch in batches:
            held = np.zeros((len(batch), features), bool)
            for i, text in enumerate(batch.text):
                held[i, _present(text, at)] = True
            yield pd.DataFrame({"held": [x.tobytes() for x in np.packbits(held, axis=1)], "is_toxic": batch.is_toxic})

    rows = texts.mapInPandas(encode, "held binary, is_toxic boolean").toPandas()
    held = np.frombuffer(b"".join(rows.held), np.uint8).reshape(len(rows), -1)
    weights, intercept = _logistic_regression(held, ratio[chosen], rows.is_toxic.to_numpy(np.float32), prior)
    return ToxicityModel(chosen, weights * ratio[chosen], intercept)


def _logistic_regression(
    held: np.ndarray, scale: np.ndarray, y: np.ndarray, intercept: float, penalty: float = 1e-3, steps: int = 150, rate: float = 0.02
) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression by Adam over all rows, whose features are the bits of ``held`` times ``scale``.

    The bits are unpacked in blocks of rows, and the scale is applied to the weights, so all features never stand in memory.
    """
    w = np.append(np.zeros(len(scale)), intercept)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        scaled, summed, total = (w[:-1] * scale).astype(np.float32), np.zeros(len(scale)), 0.0
        for at in range(0, len(y), FIT_ROWS):
            x = np.unpackbits(held[at : at + FIT_ROWS], axis=1, count=len(scale)).astype(np.float32)
            error = (_sigmoid(x @ scaled + w[-1]) - y[at : at + FIT_ROWS]) / len(y)
            summed += error.astype(np.float32) @ x
            total += error.sum()
        gradient = np.append(summed * scale + penalty * w[:-1], total)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.  A missing text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at = _positions(model.buckets)
        for texts in batches:
            yield pd.Series(_sigmoid(np.array([model.weights[_present(t, at)].sum() + model.intercept for t in texts])))

    return docs.withColumn(name, score(text_of()))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, with the ids that training did not see marked."""
    docs, labels = documents(spark, root), read_table(spark, root, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that the model does not find toxic, with their columns unchanged."""
    score = fresh_name("score", docs.columns)
    return with_toxicity(docs, model, score).where(F.col(score) < toxic_from).drop(score)
