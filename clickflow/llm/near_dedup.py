"""Near duplicates by HyperMinHash signatures, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words.  Its signature has one register
for each of 128 hash functions: the smallest hash of the set, kept as the count of its leading
zeros and ten bits of what follows.  Bands of four registers bring candidates together: two sets
with a similarity of 0.75 share a band with a probability of 0.999995.  The share of equal registers,
corrected for registers that agree by chance, estimates the similarity; candidates that
come near enough are confirmed by comparing their texts' full sets.

Equal sets are one class from the start.  In a bucket of a band, all members are first compared
with one centre; members already connected need no further comparison, so large groups
of copies never become pairs.  After a few rounds with other centres, what is
still unconnected in a bucket is compared with each of the bucket's other components.
Small bitmaps of the sets prove most of these pairs to be too different before they are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.tables import documents, fresh_name, saved, text_of

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
CENTRE_ROUNDS = 3
#: Candidates are confirmed when their estimate is no further below the wanted similarity (five deviations).
MARGIN = 0.2
#: How many last bits of each register are compared while pairs are made, and how many of the 128 registers may
#: differ in them: 31 do on average at a similarity of 0.75, and the limit is nearly five deviations above.
LAST_BITS, MOST_DIFFERENT = 5, 54
#: Length of a set's bitmap.  A shingle flips one bit, so two bitmaps differ in no more bits than their sets in shingles.
BITMAP_BITS = 1024

_draw = np.random.default_rng(5)
FACTORS = _draw.integers(1 << 62, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _draw.integers(1 << 62, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs; of the whole text if it has fewer words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    length = min(len(words), SHINGLE_WORDS)
    runs = len(words) - length + 1
    total = np.full(runs, length, np.uint64)
    for place in range(length):
        total += _mixed(hashed[place : place + runs] * PLACES[place])
    return np.unique(_mixed(total))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and first bits of the smallest hash under each hash function."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[at : at + 1024, None] * FACTORS).min(axis=0), out=least)
    fraction, bits = np.frexp(least.astype(np.float64))
    return ((64 - np.minimum(bits, 64)) << MANTISSA_BITS | ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)).astype("<u2")


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each place, as 64-bit words."""
    odd = np.bincount((hashes % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: size of its set, a 128-bit fingerprint of the set, registers, band keys, the registers' last bits, and a bitmap."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at : at + 500] for b in batches for at in range(0, len(b), 500)):
            sets = [shingles(t) for t in batch.text]
            held = [registers(s) for s in sets]
            keys = [_mixed(r.view("<u8") + np.arange(BANDS, dtype=np.uint64)).view(np.int64) if len(s) else [] for r, s in zip(held, sets)]
            yield pd.DataFrame(
                {
                    "doc_id": batch.doc_id.to_numpy(),
                    "size": [len(s) for s in sets],
                    "print": [_mixed(s).sum().tobytes() + np.bitwise_xor.reduce(s * PLACES[0], initial=np.uint64(0)).tobytes() for s in sets],
                    "registers": [r.tobytes() for r in held],
                    "keys": keys,
                    "bits": [np.packbits(r >> np.arange(LAST_BITS)[:, None] & 1, axis=1).view(np.int64).ravel() for r in held],
                    "bitmap": [bitmap(s) for s in sets],
                }
            )

    schema = "doc_id long, size long, print binary, registers binary, keys array<bigint>, bits array<bigint>, bitmap array<bigint>"
    return docs.select("doc_id", text_of().alias("text")).mapInPandas(sign, schema)


def estimated_similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """Jaccard similarity from two signatures, without the registers that agree by chance."""
    if not len(a):
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer(b"".join(x), "<u2").reshape(len(x), -1) for x in (a, b))
    equal = (left == right).mean(axis=1)
    chance = 0.72 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2
    return (equal - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, signed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` % in common."""
    side = lambda c: signed.select(F.col("doc_id").alias(c), F.col("size").alias(f"size_{c}"), F.col("registers").alias(f"registers_{c}"))
    estimate = F.pandas_udf(estimated_similarity, "double")
    near = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        .where(estimate("registers_a", "registers_b", "size_a", "size_b") >= percent / 100 - MARGIN)
        .select("a", "b")
    )
    near = saved(near, "near-pairs")
    text = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, of_last = None, None
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(batch.a, batch.text_a, batch.text_b):
                if a != last:
                    last, of_last = a, shingles(text_a)
                other = shingles(text_b)
                common = len(np.intersect1d(of_last, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(of_last) + len(other) - common))
            yield batch.loc[linked, ["a", "b"]]

    both = near.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
    return saved(both.mapInPandas(compare, "a long, b long"), "confirmed-links")


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document (doc_id, text): n_shingles, and component_id, the smallest id it reaches through links.

    Documents are linked when their sets have ``percent`` % of their union in common, 75 or more.
    Those without words are linked with nothing.  Rows without an id are left out; rows
    that repeat an id appear once each.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    signed = saved(signatures(docs), "signatures")
    classes = saved(signed.where("size > 0").groupBy("print", "size").agg(F.min("doc_id").alias("class")), "equal-sets")
    firsts = signed.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
    firsts = firsts.where("size > 0").dropDuplicates(["doc_id"])
    in_bands = firsts.select(F.col("doc_id").alias("member"), F.explode("keys").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = saved(in_bands.join(shared, "bucket"), "shared-buckets")
    hubs = buckets.groupBy("member").agg(F.sum("members").alias("hub"))
    buckets = saved(buckets.drop("members").join(hubs, "member"), "ranked-buckets")
    # Written first, so that Spark knows how few they are before it joins them with the texts.
    candidates = saved(buckets.select(F.col("member").alias("doc_id")).distinct(), "candidate-ids")
    signed_candidates = saved(firsts.select("doc_id", "size", "registers", "bits", "bitmap").join(candidates, "doc_id", "left_semi"), "candidates")
    texts = docs.join(candidates, "doc_id", "left_semi").select("doc_id", text_of().alias("text"))
    texts = saved(texts, "candidate-texts")

    links, found = None, None
    for turn in range(CENTRE_ROUNDS + 1):
        open_buckets = _open_buckets(buckets, found)
        pairs = _with_centre(open_buckets, turn) if turn < CENTRE_ROUNDS else _across(open_buckets, signed_candidates, percent)
        new = _confirmed(pairs, signed_candidates, texts, percent)
        links = new if links is None else links.unionAll(new)
        if turn == 0 or not new.isEmpty():
            found = components(links)
    of_set = classes.join(found, classes["class"] == found["node"], "left").select(
        "print", "size", F.coalesce("component", "class").alias("component_id")
    )
    return signed.select("doc_id", "size", "print").join(of_set, ["print", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _open_buckets(buckets: DataFrame, found: DataFrame | None) -> DataFrame:
    """Buckets whose members are not all connected yet: bucket, member, component."""
    if found is None:
        return buckets.withColumn("component", F.col("member"))
    now = buckets.join(found, buckets["member"] == found["node"], "left").select(
        "bucket", "member", "hub", F.coalesce("component", "member").alias("component")
    )
    mixed = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return saved(now.join(mixed.select("bucket"), "bucket"), "open-buckets")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _with_centre(buckets: DataFrame, turn: int) -> DataFrame:
    """Each member paired with one centre of its bucket, if they are not connected; the centre changes by turn.

    The first centre is the member that shares buckets with most others.  Copies changed in different
    places may each be near their original but not near one another, and the original is such a member.
    """
    order = -F.col("hub") if turn == 0 else F.xxhash64("member", F.lit(turn))
    centres = buckets.groupBy("bucket").agg(F.min(F.struct(order.alias("place"), "member", "component")).alias("centre"))
    apart = buckets.join(centres, "bucket").where(F.col("component") != F.col("centre.component"))
    return apart.select(*_ordered(F.col("centre.member"), F.col("member"))).distinct()


def _different_bits(words: list[str]) -> list[Column]:
    return [F.col(w).bitwiseXOR(F.col(f"other_{w}")) for w in words]


def _across(buckets: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs of bucket members in different components, found from outside the bucket's largest component.

    Pairs are never made when their bitmaps prove, or their registers' last bits show, that they are not linked.
    """
    sizes = buckets.groupBy("bucket", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("members", "component")).alias("largest"))
    bits = [f"bits_{i}" for i in range(2 * LAST_BITS)]
    maps = [f"bitmap_{i}" for i in range(BITMAP_BITS // 64)]
    words = [F.col(c)[i].alias(w) for c, names in (("bits", bits), ("bitmap", maps)) for i, w in enumerate(names)]
    buckets = buckets.drop("hub").join(signed.select(F.col("doc_id").alias("member"), "size", *words), "member")
    outside = buckets.join(largest, "bucket").where("component <> largest").drop("largest")
    outside = outside.select("bucket", *[F.col(c).alias(f"other_{c}") for c in outside.columns if c != "bucket"])
    apart = F.col("component") != F.col("other_component")
    only_in_one = sum(F.bit_count(x) for x in _different_bits(maps))
    possible = only_in_one * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)
    unlike = _different_bits(bits)
    different = sum(F.bit_count(reduce(Column.bitwiseOR, unlike[half::2])) for half in (0, 1))
    pairs = outside.join(buckets, "bucket").where(apart & possible & (different <= MOST_DIFFERENT))
    return pairs.select(*_ordered(F.col("member"), F.col("other_member"))).distinct()


def without_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; columns unchanged.

    Rows without an id stay.
    """
    copy = fresh_name("copy_id", docs.columns)
    later = near_copies(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias(copy)).distinct()
    return docs.join(later, docs["doc_id"] == later[copy], "left_anti")


def near_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one that stays."""
    return near_copies(documents(spark, root)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
