"""Fill-in-the-middle training texts: the middle of a text moves to its end.

A text is cut at two places that a hash of its id draws among its units (code points or words).
Its UTF-8 bytes are divided into fixed blocks; a Fenwick tree holds how many units and code points
start in each.  Binary lifting descends the tree to the block of a cut, and only that block is
searched for the boundary.  Markers say where each part went, so the text can be rebuilt exactly.

Texts that are empty or hold a marker stay as they are, and so does a share of the others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import documents, fresh_name, text_of

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the texts that are rearranged, and of these the per cent that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
RESULT = "n long, prefix_chars long, middle_chars long, output string"


def character_starts(raw: np.ndarray) -> np.ndarray:
    """True for the first byte of each code point."""
    return (raw & 0xC0) != 0x80


def word_starts(raw: np.ndarray) -> np.ndarray:
    """True for the first byte of each word; white space before the first word belongs to that word."""
    space = (raw == 0x20) | ((raw >= 9) & (raw <= 13))
    starts = ~space & np.append(True, space[:-1])[: len(raw)]
    if len(raw):
        starts[: np.argmax(starts) + 1] = False
        starts[0] = True
    return starts


class BlockTree:
    """Fenwick tree of the units and code points that start in each block of a text's bytes."""

    def __init__(self, raw: np.ndarray, unit_starts: Callable[[np.ndarray], np.ndarray], block: int = BLOCK_BYTES):
        self._units, self._chars = unit_starts(raw), character_starts(raw)
        self._block, self._size = block, len(raw)
        edges = np.arange(0, len(raw), block)
        counts = np.zeros((len(edges) + 1, 2), np.int64)
        if len(edges):
            counts[1:, 0] = np.add.reduceat(self._units, edges, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self._chars, edges, dtype=np.int64)
        before = np.cumsum(counts, axis=0)
        node = np.arange(len(counts))
        self._tree = (before - before[node - (node & -node)]).tolist()
        self.units, self.chars = before[-1].tolist()

    def cut(self, unit: int) -> tuple[int, int]:
        """The byte where the ``unit``-th unit starts (from 0; the text's end if there is none), and the code points before it."""
        if unit >= self.units:
            return self._size, self.chars
        block, left, chars = 0, unit, 0
        step = 1 << (len(self._tree) - 1).bit_length()
        while step:
            beyond = block + step
            if beyond < len(self._tree) and self._tree[beyond][0] <= left:
                block, left, chars = beyond, left - self._tree[beyond][0], chars + self._tree[beyond][1]
            step >>= 1
        start = block * self._block
        at = int(np.flatnonzero(self._units[start : start + self._block])[left])
        return start + at, chars + int(np.count_nonzero(self._chars[start : start + at]))


def _rearrange(unit_starts: Callable[[np.ndarray], np.ndarray]) -> Callable[..., Column]:
    @F.arrow_udf(RESULT)
    def rearrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for texts, forms, first_draws, second_draws in batches:
            rows = []
            draws = zip(forms.to_pylist(), first_draws.to_pylist(), second_draws.to_pylist())
            for text, (form, first, second) in zip(texts, draws):
                raw = text.as_buffer()
                tree = BlockTree(np.frombuffer(raw, np.uint8), unit_starts)
                if form == "plain":
                    rows.append((tree.units, None, None, memoryview(raw)))
                    continue
                low, high = sorted((first % (tree.units + 1), second % (tree.units + 1)))
                (a, chars_a), (b, chars_b) = tree.cut(low), tree.cut(high)
                head, middle, tail = memoryview(raw)[:a], memoryview(raw)[a:b], memoryview(raw)[b:]
                parts = [s, tail, p, head, m, middle] if form == "spm" else [p, head, s, tail, m, middle]
                rows.append((tree.units, chars_a, chars_b - chars_a, b"".join(parts)))
            n, prefix, middle, output = zip(*rows) if rows else ((), (), (), ())
            columns = [pa.array(x, pa.int64()) for x in (n, prefix, middle)]
            columns.append(pa.array([bytes(x) for x in output], pa.binary()).cast(pa.string()))
            yield pa.StructArray.from_arrays(columns, ["n", "prefix_chars", "middle_chars", "output"])

    return rearrange


def with_middle_last(
    docs: DataFrame,
    seed: str = "1",
    units: Callable[[np.ndarray], np.ndarray] = character_starts,
    name: str = "fim",
) -> DataFrame:
    """Add a struct column ``name``: n (units of the text), form, prefix_chars, middle_chars and output.

    ``form`` is plain (output is the text, the two counts are null), psm (prefix, suffix, middle) or
    spm (suffix, prefix, middle).  A missing text counts as an empty one and a missing doc_id as an
    empty id.  Rows with equal ids are cut at equal places if their texts are equal.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = text_of()
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= REARRANGED), F.lit("plain"))
        .when(draws[3] % 100 < SUFFIX_FIRST, F.lit("spm"))
        .otherwise(F.lit("psm"))
    )
    made = fresh_name("made", docs.columns)
    result = docs.withColumn(made, _rearrange(units)(text, form, draws[0], draws[1]))
    fields = {x: F.col(made)[x] for x in ("n", "prefix_chars", "middle_chars", "output")}
    whole = F.struct(fields["n"].alias("n"), form.alias("form"), *[fields[x].alias(x) for x in list(fields)[1:]])
    return result.withColumn(name, whole).drop(made)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(re.escape(x) for x in (PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut, with digests of the rearranged text and of the text rebuilt from it."""
    fim = F.col("fim")
    return with_middle_last(documents(spark, root).select("doc_id", "text")).select(
        "doc_id",
        fim["n"].alias("n"),
        fim["form"].alias("form"),
        fim["prefix_chars"].alias("prefix_chars"),
        fim["middle_chars"].alias("middle_chars"),
        F.sha2(fim["output"].cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(fim["output"], fim["form"]).cast("binary"), 256).alias("restored_sha256"),
    )
