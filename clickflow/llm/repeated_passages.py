"""Removing passages that an earlier document already holds, by longest previous factors.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id.  With all suffixes in order, the longest match of a suffix in an earlier document is that with the
previous or the next suffix, in this order, of an earlier document: no other one shares more bytes with it.  So
each suffix is compared with these two places only, as far as ``LENGTH`` bytes.

An order of all suffixes of a corpus would move every byte many times.  Here only
strings that can match meet: each is known by its mark, the smallest hash among
its stretches of ``STRETCH`` bytes.  Equal strings have equal marks, and neighbouring ones mostly share one, so
a document has one mark for about sixteen bytes.  First the marks alone are compared.  Then the text
around marks found in several documents is brought together by mark and put in order.
Marks, texts and results travel in packed arrays, dealt by mark into buckets and by document into parts of
bounded size.

A passage can stand in a large part of all documents.  So each slice of texts is first compared in itself, and
sends a mark or a piece of text once, however many of its documents hold it.  Marks that are common in a
sample can have as many different surroundings; their strings are dealt one by one, each by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.distinct_words import text_slices
from clickflow.llm.tables import documents

LENGTH, STRETCH = 50, 20
#: Text whose marks meet in one bucket, on average.
BUCKET_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
#: A mark is common from so many documents on, as far as a sample of ``BUCKET_BYTES`` can tell.
COMMON_DOCS, LEAST_SAMPLED = 1 << 14, 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: By number of bytes: what moves a hash past so many more.
POWERS = {n: np.uint64(pow(int(FACTOR), n, 1 << 64)) for n in (1, 2, 4, 8)}
KEY_BYTES = 6
NO_IDS = np.zeros(0, np.int64)


def _marks(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one mark in texts that lie in a row: mark, text number, first window, number of windows."""
    if len(buffer) < LENGTH:
        return np.zeros(0, np.uint64), NO_IDS, NO_IDS, NO_IDS
    hashes, by_width, width = buffer.astype(np.uint64) + np.uint64(1), {}, 1
    while width < 16:
        hashes = hashes[:-width] * POWERS[width] + hashes[width:]
        width *= 2
        by_width[width] = hashes
    hashes = by_width[16][: len(buffer) - STRETCH + 1] * POWERS[STRETCH - 16] + by_width[STRETCH - 16][16:]
    least = (hashes ^ (hashes >> np.uint64(29))) * FACTOR
    width, wanted = 1, LENGTH - STRETCH + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    inside = np.zeros(len(least) + 1, np.int32)
    long = ends - starts >= LENGTH
    inside[starts[long]] += 1
    inside[ends[long] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[starts[long]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(starts, first, side="right") - 1
    # an empty text starts where the next one does; the last of those that start here holds the window
    until = np.minimum(np.append(first[1:], len(least)), ends[text] - LENGTH + 1)
    mark = least[first]
    return (mark ^ (mark >> np.uint64(32))) * FACTOR, text, first, until - first


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts in a row, and where each starts and ends."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds[:-1] - bounds[0], bounds[1:] - bounds[0]


def _packed(values: np.ndarray, size: int = 8) -> bytes:
    """The low ``size`` bytes of each number, byte by byte, so that equal high bytes stand together."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _unpacked(data: bytes, size: int = 8) -> np.ndarray:
    whole = np.zeros((len(data) // size, 8), np.uint8)
    whole[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return whole.view("<i8").ravel()


def _keys(marks: np.ndarray) -> np.ndarray:
    return (marks >> np.uint64(64 - 8 * KEY_BYTES)).astype(np.int64)


def _by_bucket(marks: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket numbers with the positions of the marks that belong there."""
    bucket = (marks % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    heads = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for head, rows in zip(heads, np.split(order, heads[1:])):
        yield int(bucket[order[head]]), rows


def _compared(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and ids in order, the rows with the smallest id of each key, and all rows whose key has several ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else NO_IDS
    sizes = np.diff(np.append(heads, len(keys)))
    return keys, ids, heads, np.flatnonzero(np.repeat(ids[heads] != ids[heads + sizes - 1], sizes))


def _common_marks(texts: DataFrame, parts: int) -> np.ndarray:
    """Keys of marks that very many documents hold, told from one in ``parts`` documents; their number is bounded by its size."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(pc.fill_null(batch.column("text"), ""), SLICE_BYTES):
                ids = batch.column("doc_id").slice(at, len(part)).to_numpy()
                at += len(part)
                marks, text, _, _ = _marks(*_joined(part))
                pairs = np.unique(np.stack([_keys(marks), ids[text]]), axis=1)
                keys, docs = np.unique(pairs[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], names=["key", "docs"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    docs = sample.mapInArrow(mark, "key long, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))
    common = docs.where(F.col("docs") >= max(LEAST_SAMPLED, COMMON_DOCS // parts)).select("key").toPandas()
    return np.sort(common["key"].to_numpy(np.int64))


def _part_count(wanted: int) -> int:
    """The next prime, so that ids with a regular step still spread over all parts."""
    while any(wanted % n == 0 for n in range(2, int(wanted**0.5) + 1)):
        wanted += 1
    return wanted


def _by_part(ids: np.ndarray, parts: int, *columns: np.ndarray) -> pd.DataFrame:
    """Rows of ids and numbers packed by part, in the order of the ids."""
    order = np.lexsort((ids, ids % parts))
    ids, columns = ids[order], [c[order] for c in columns]
    part = ids % parts
    heads = np.flatnonzero(np.diff(part, prepend=-1))
    packed = [[x.tobytes() for x in np.split(c, heads[1:])] if len(heads) else [] for c in (ids, *columns)]
    return pd.DataFrame({"part": part[heads], "ids": packed[0]} | {f"column_{i}": c for i, c in enumerate(packed[1:])})


def _column(packed: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([NO_IDS, *(np.frombuffer(x, np.int64) for x in packed.column(name).to_pylist())])


def _repeated_marks(texts: DataFrame, buckets: int, parts: int) -> DataFrame:
    """The keys of marks that several documents have, with the ids of these documents, packed by part."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(pc.fill_null(batch.column("text"), ""), SLICE_BYTES):
                ids = batch.column("doc_id").slice(at, len(part)).to_numpy()
                at += len(part)
                marks, text, _, _ = _marks(*_joined(part))
                marks, owners, first, shared = _compared(marks, ids[text])
                pack = lambda r: (_packed(_keys(marks[r]), KEY_BYTES), _packed(owners[r]))
                rows = [(b, False, *pack(first[r])) for b, r in _by_bucket(marks[first], buckets)] if len(marks) else []
                if len(shared):
                    rows.append((int(marks[shared[0]] % np.uint64(buckets)), True, *pack(shared)))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["bucket", "shared", "keys", "ids"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpacked(k, KEY_BYTES) for k in group["keys"]]
        ids = [_unpacked(i) for i in group["ids"]]
        known = np.repeat(group["shared"].to_numpy(bool), [len(k) for k in keys])
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        open_keys, open_ids, _, shared = _compared(keys[~known], ids[~known])
        return _by_part(np.append(ids[known], open_ids[shared]), parts, np.append(keys[known], open_keys[shared]))

    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    marked = texts.mapInArrow(mark, "bucket int, shared boolean, keys binary, ids binary")
    return marked.groupBy("bucket").applyInPandas(compare, "part long, ids binary, column_0 binary")


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest place before it with a smaller value, or -1."""
    found, places = np.arange(len(values)) - 1, np.arange(len(values))
    while len(places := places[(found[places] >= 0) & (values[found[places]] >= values[places])]):
        found[places] = found[found[places]]  # all between there and here are no smaller either
    return found


def earlier_suffixes(segments: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each segment the offsets whose longest previous factor has ``LENGTH`` bytes or more.

    Suffixes are ordered by their first ``LENGTH`` bytes.  A previous factor starts in a segment with a smaller
    id; the previous and the next such suffix in the order share the longest.
    """
    counts = np.array([len(s) - LENGTH + 1 for s in segments])
    owner = np.repeat(np.arange(len(segments)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum([0] + [len(s) for s in segments[:-1]])[owner] + offset
    raw = np.frombuffer(b"".join(segments), np.uint8)
    words = -(-LENGTH // 8)
    suffixes = np.zeros((len(begins), words * 8), np.uint8)
    suffixes[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)[begins]
    suffixes = suffixes.view(np.uint64).byteswap(inplace=True)  # numbers in the order of their bytes
    order = np.lexsort(suffixes.T[::-1])
    holder = ids[owner[order]]
    before = _previous_smaller(holder)
    after = len(order) - 1 - _previous_smaller(holder[::-1])[::-1]
    as_before, as_after = before >= 0, after < len(order)
    after[~as_after] = 0
    for word in suffixes.T:
        ordered = word[order]
        as_before &= ordered == ordered[before]
        as_after &= ordered == ordered[after]
    known = np.sort(order[as_before | as_after])
    return np.split(offset[known], np.searchsorted(owner[known], np.arange(1, len(segments))))


def _one_by_one(raw: np.ndarray, rows: tuple[np.ndarray, ...], common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of ``_marks``, where those with a common mark are replaced by their single windows, marked by their own hash."""
    marks, text, first, count = rows
    split = np.isin(_keys(marks), common)
    if not split.any():
        return rows
    times = count[split]
    begins = np.repeat(first[split] - np.cumsum(times) + times, times) + np.arange(times.sum())
    powers = np.array([pow(int(FACTOR), n, 1 << 64) for n in range(LENGTH)], np.uint64)
    hashes = np.zeros(len(begins), np.uint64)
    for n, power in enumerate(powers):
        hashes += (raw[begins + n].astype(np.uint64) + np.uint64(1)) * power
    hashes = (hashes ^ (hashes >> np.uint64(32))) * FACTOR
    single = hashes, np.repeat(text[split], times), begins, np.ones(len(begins), np.int64)
    return tuple(np.append(a[~split], b) for a, b in zip(rows, single))


def _seen_before(segments: list[bytes], ids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which segments equal one with a smaller id; ``order`` sorts them by id."""
    holder: dict[bytes, int] = {}
    seen = np.zeros(len(segments), bool)
    for row, doc in zip(order.tolist(), ids[order].tolist()):
        seen[row] = holder.setdefault(segments[row], doc) < doc
    return seen


def _segments(texts: DataFrame, repeated: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """Text around the ``repeated`` marks, packed by bucket; both sides meet by part.

    Of equal pieces in a slice only those of the smallest id are sent.  The others are known to be repeats, and
    travel as places without keys and text.
    """

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        owners_of, keys_of = _column(repeated, "ids"), _column(repeated, "column_0")
        order = np.argsort(owners_of, kind="stable")
        owners_of, keys_of, rows = owners_of[order], keys_of[order], []
        for batch in texts.to_batches() if len(order) else ():
            at = 0
            for part in text_slices(pc.fill_null(batch.column("text"), ""), SLICE_BYTES):
                ids = batch.column("doc_id").slice(at, len(part)).to_numpy()
                wanted = [keys_of[a:b] for a, b in zip(np.searchsorted(owners_of, ids), np.searchsorted(owners_of, ids, side="right"))]
                at += len(part)
                raw, starts, ends = _joined(part)
                marks, text, first, count = _marks(raw, starts, ends)
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                keys = _keys(marks)
                shared = np.concatenate([np.isin(keys[a:b], w) for a, b, w in zip(bounds, bounds[1:], wanted)])
                marks, text, first, count = _one_by_one(raw, (marks[shared], text[shared], first[shared], count[shared]), common)
                data, owners, places = raw.tobytes(), ids[text], first - starts[text]
                pieces = [data[a : a + n + LENGTH - 1] for a, n in zip(first.tolist(), count.tolist())]
                seen = _seen_before(pieces, owners, np.argsort(owners, kind="stable"))
                fresh, known = np.flatnonzero(~seen), np.flatnonzero(seen)
                for bucket, r in _by_bucket(marks[fresh], buckets) if len(fresh) else ():
                    r = fresh[r]
                    rows.append((bucket, _packed(_keys(marks[r]), KEY_BYTES), _packed(owners[r]), _packed(places[r]), _packed(count[r]), b"".join([pieces[i] for i in r.tolist()])))
                if len(known):
                    rows.append((int(marks[known[0]] % np.uint64(buckets)), b"", _packed(owners[known]), _packed(places[known]), _packed(count[known]), b""))
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    names = ["bucket", "keys", "ids", "starts", "counts", "pieces"]
    types = [pa.int32()] + [pa.binary()] * 5
    schema = "bucket int, keys binary, ids binary, starts binary, counts binary, pieces binary"
    return texts.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(cut, schema)


def _in_parts(docs: DataFrame, parts: int) -> DataFrame:
    return docs.select(F.pmod("doc_id", F.lit(parts)).cast("long").alias("part"), "doc_id", "text").where("doc_id is not null")


def repeated_spans(docs: DataFrame, buckets: int, parts: int) -> DataFrame:
    """Byte ranges of texts that an earlier document holds, overlapping, packed by part: ids, starts and ends (exclusive).

    ``docs`` has doc_id and text.  Rows without an id are left out.  Rows that repeat an id count as
    one document and share their ranges, so ids should be distinct.
    """
    texts = _in_parts(docs, parts)
    repeated = _repeated_marks(texts, buckets, parts)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known = group["keys"].map(len) == 0
        places = [np.concatenate([NO_IDS, *(_unpacked(x) for x in group.loc[known, c])]) for c in ("ids", "starts", "counts")]
        done = places[0], places[1], places[1] + places[2] + LENGTH - 1
        group = group[~known]
        if group.empty:
            return _by_part(done[0], parts, *done[1:])
        keys = np.concatenate([_unpacked(k, KEY_BYTES) for k in group["keys"]])
        ids, starts, counts = (np.concatenate([_unpacked(x) for x in group[c]]) for c in ("ids", "starts", "counts"))
        data, ends = b"".join(group["pieces"]), np.cumsum(counts + LENGTH - 1)
        segments = [data[end - n - LENGTH + 1 : end] for end, n in zip(ends.tolist(), counts.tolist())]
        seen = _seen_before(segments, ids, np.argsort(ids, kind="stable"))
        found_ids, found_starts = ids[seen].tolist(), starts[seen].tolist()
        found_ends = (starts + counts + LENGTH - 1)[seen].tolist()
        open_rows = np.flatnonzero(~seen)
        alone = keys[open_rows]
        _, which, times = np.unique(alone, return_inverse=True, return_counts=True)
        several = np.flatnonzero(times[which] > 1)
        if len(several):
            rows = open_rows[several]
            for row, offsets in zip(rows, earlier_suffixes([segments[i] for i in rows], ids[rows])):
                for run in np.split(offsets, np.flatnonzero(np.diff(offsets) > 1) + 1) if len(offsets) else ():
                    found_ids.append(int(ids[row]))
                    found_starts.append(int(starts[row] + run[0]))
                    found_ends.append(int(starts[row] + run[-1]) + LENGTH)
        found = [np.append(a, np.array(b, np.int64)) for a, b in zip(done, (found_ids, found_starts, found_ends))]
        return _by_part(found[0], parts, *found[1:])

    segments = _segments(texts, repeated, buckets, _common_marks(texts, buckets))
    return segments.groupBy("bucket").applyInPandas(compare, "part long, ids binary, column_0 binary, column_1 binary")


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in order, with those that overlap or touch made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, the byte ranges removed, and the bytes that stay.

    A missing text counts as an empty one.  Rows without an id keep their whole text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    parts = _part_count(buckets)

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        ids, starts, ends = (_column(spans, c) for c in ("ids", "column_0", "column_1"))
        order = np.argsort(ids, kind="stable")
        ids, starts, ends = ids[order], starts[order], ends[order]
        tables = []
        for batch in texts.select(["doc_id", "text"]).to_batches():
            owners = batch.column("doc_id").to_numpy(zero_copy_only=False)
            ranges = zip(np.searchsorted(ids, owners), np.searchsorted(ids, owners, side="right"))
            rows = []
            for doc_id, text, (a, b) in zip(owners.tolist(), batch.column("text"), ranges):
                raw = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
                cuts = list(zip(*(x.tolist() for x in merged(starts[a:b], ends[a:b])))) if a < b else []
                places = [0, *(x for cut in cuts for x in cut), len(raw)]
                kept = b"".join([raw[x:y] for x, y in zip(places[::2], places[1::2])])
                rows.append({"doc_id": doc_id, "n_bytes": len(raw), "removed": [{"start": x, "end": y} for x, y in cuts], "kept": kept})
            tables.append(pa.Table.from_pylist(rows, schema=schema))
        return pa.concat_tables(tables) if tables else schema.empty_table()

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])
    types = "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"
    # the texts are dealt just as repeated_spans deals them, so that Spark moves them once
    spans = repeated_spans(docs, buckets, parts)
    found = _in_parts(docs, parts).groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(remove, types)
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return found.unionAll(docs.where("doc_id is null").select(F.col("doc_id").cast("long"), F.octet_length(whole).cast("long"), none, whole))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many bytes an earlier document already holds, and a digest of the rest."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return without_repeats(documents(spark, root)).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
