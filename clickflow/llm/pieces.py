"""SentencePiece encoding and decoding of whole texts.

Word pieces of this kind hold the white-space marker only at their start, so a marked
word is segmented alike wherever it stands.  Each task keeps a table of distinct marked
words (see ``distinct_words``), segments each once, and joins the ids back by position.  A
model whose pieces do cross the marker encodes every text whole.  The table stays inside the
task: a table for the whole corpus would have to move every word through a shuffle twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.distinct_words import DistinctWords, text_slices
from clickflow.llm.tables import documents, text_of

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"


@lru_cache(maxsize=2)
def _processor(model_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


@lru_cache(maxsize=2)
def _words(model_file: str) -> DistinctWords:
    processor = _processor(model_file)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    crossing = any(MARKER in p.lstrip(MARKER) for p in pieces)
    opens_word = np.array([p.startswith(MARKER) for p in pieces])

    def encode(texts: list[str]) -> list[list[int]]:
        return processor.encode(texts, num_threads=1)

    return DistinctWords(encode, opens_word, first_is_bare=False, special="^" if crossing else MARKER)


def encoded(text: Column, model_file: str) -> Column:
    """The piece ids of each text, without begin and end ids, as the library gives them; null for null."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _words(model_file)
        for texts in batches:
            parts = [words.encode(part) for part in text_slices(texts)]
            counts = np.concatenate([np.zeros(1, np.int64), *[c for _, c in parts]])
            ids = np.concatenate([np.zeros(0, np.int32), *[i for i, _ in parts]])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), pa.array(ids))

    return F.when(text.isNotNull(), encode(F.coalesce(text, F.lit(""))))


def decoded(ids: Column, model_file: str) -> Column:
    """The text that the library's decoder makes of each list of ids; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _processor(model_file)
        for lists in batches:
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
            yield pa.array([processor.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())

    return F.when(ids.isNotNull(), decode(F.coalesce(ids, F.array().cast("array<int>"))))


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row its doc_id, the number of piece ids, and digests of the ids and of the text decoded from them.

    A missing text counts as an empty one.
    """
    with_ids = docs.select("doc_id", encoded(text_of(), model_file).alias("ids"))
    return with_ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), model_file).cast("binary"), 256).alias("decoded_sha256"),
    )


def default_model_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_digest_report(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_digests(documents(spark, root), default_model_file())
