"""Token ids of a corpus in packed binary blocks.

A token file set is a Parquet folder of bundles.  A bundle holds the ids of consecutive
documents (ascending id; each document's ids are followed by the end id) as blocks of
``BLOCK`` ids in the patched frame-of-reference form, little-endian:

    minimum uint32, count uint16, exceptions uint16, width uint8,
    (id - minimum) in ``width`` bits each, padded to a whole byte,
    positions of the exceptions uint16 each, their ids uint32 each

The width is chosen so that ``COVERED`` of a block's ids fit; the others are exceptions.
``block_at`` holds the byte where each block starts, so one block can be read alone.
``start_in_shard`` counts the ids before the bundle in its shard (one writing task); the
folder's readers add the shards before it.  Parquet carries the bytes because Spark then
commits whole files only, to any store, and a lost task is simply written again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.distinct_words import DistinctWords, text_slices
from clickflow.llm.tables import documents, text_of
from clickflow.sources.storage import work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 4096
COVERED = 0.99
HEADER = np.dtype([("minimum", "<u4"), ("count", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
BUNDLE = "shard int, start_in_shard long, doc_ids array<bigint>, lengths array<bigint>, block_at array<bigint>, blocks binary"
#: Shards up to this number are sent to every reading task; beyond it, Spark joins by shard.
BROADCAST_SHARDS = 50_000


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK`` ids."""
    low = int(ids.min())
    above = (ids - low).astype(np.uint32)
    ordered = np.sort(above)
    width = int(ordered[int(np.ceil(COVERED * len(ids))) - 1]).bit_length()
    outside = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = (above[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    header = np.array([(low, len(ids), len(outside), width)], HEADER)
    packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
    return b"".join([header.tobytes(), packed.tobytes(), outside.astype("<u2").tobytes(), ids[outside].astype("<u4").tobytes()])


def unpack_block(blocks: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, count, exceptions, width = np.frombuffer(blocks, HEADER, 1, at)[0].tolist()
    at += HEADER.itemsize
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(blocks, np.uint8, size, at), count=count * width, bitorder="little")
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :width] = bits.reshape(count, width)
    ids = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel() + np.uint32(low)
    positions = np.frombuffer(blocks, "<u2", exceptions, at + size)
    ids[positions] = np.frombuffer(blocks, "<u4", exceptions, at + size + 2 * exceptions)
    return ids


@lru_cache(maxsize=2)
def _words(tokenizer_file: str) -> DistinctWords:
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        opens_word[i] = token.startswith("Ġ")  # how byte-level vocabularies write a blank
    special = "|".join("".join(f"\\x{{{ord(c):x}}}" for c in t.content) for t in tokenizer.get_added_tokens_decoder().values())

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return DistinctWords(encode, opens_word, first_is_bare=True, special=special)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them in ascending id order.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the tokenizers library.  A missing text is
    written as an empty one.  Rows without an id come last; rows with equal ids are ordered by text.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, done = _words(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                ids, counts = words.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
                starts = np.cumsum([0] + [len(b) for b in blocks[:-1]])
                columns = {
                    "shard": [shard],
                    "start_in_shard": [done],
                    "doc_ids": [batch.column("doc_id").slice(at, len(texts)).to_pylist()],
                    "lengths": [counts + 1],
                    "block_at": [starts],
                    "blocks": [b"".join(blocks)],
                }
                yield pa.RecordBatch.from_pydict(columns, schema=schema)
                done, at = done + len(ids), at + len(texts)

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("shard", pa.int32()), ("start_in_shard", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("block_at", longs), ("blocks", pa.binary())]
    )
    order = F.col("doc_id").asc_nulls_last()
    texts = docs.select("doc_id", text_of().alias("text"))
    ordered = texts.repartitionByRange(order).sortWithinPartitions(order, "text")
    ordered.mapInArrow(bundles, BUNDLE).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """One row per document of a token file set: doc_id, start (ids of all documents before it), ids.

    With ``digest``, n_tokens and digest (of the document's ids) stand in place of the ids, which
    then never leave the Python process that unpacks them.
    """
    bundles = spark.read.schema(BUNDLE).parquet(path)
    sizes = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = bundles.groupBy("shard").agg(F.max(F.col("start_in_shard") + sizes).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    if shards.count() <= BROADCAST_SHARDS:
        shards = F.broadcast(shards)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, block_at, blocks = (batch.column(i)[row].as_py() for i in range(5))
                ids = np.concatenate([unpack_block(blocks, at) for at in block_at])
                ends = np.append(0, np.cumsum(lengths))
                columns = {"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + ends[:-1], pa.int64())}
                if digest:
                    columns["n_tokens"] = pa.array(lengths, pa.int64())
                    columns["digest"] = pa.array([digest(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
                else:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    placed = bundles.join(shards, "shard").select(
        (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "doc_ids", "lengths", "block_at", "blocks"
    )
    return placed.mapInArrow(unpack, "doc_id long, start long, " + ("n_tokens long, digest long" if digest else "ids array<int>"))


def token_file_report(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as a token file set and read back each one's place, length and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = work_dir(spark, "token-files")
    write_token_files(documents(spark, root), path, tokenizer_file)

    def checksum(ids: np.ndarray) -> int:
        return zlib.crc32(ids.astype("<u4"))

    return read_token_files(spark, path, checksum).withColumnRenamed("digest", "ids_crc32")
