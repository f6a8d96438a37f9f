"""Exact, near and passage duplicates against plain comparisons of all texts."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import repeated_passages
from clickflow.llm.components import components
from clickflow.llm.exact_dedup import equal_texts, without_copies
from clickflow.llm.near_dedup import bitmap, near_copies, without_near_copies
from clickflow.llm.repeated_passages import LENGTH, without_repeats
from tests.llm.rows import SCHEMA, invented_documents, texts_of


def test_equal_texts_are_those_equal_after_joining_white_space(spark):
    docs = invented_documents(spark)
    groups: dict[str, list[int]] = {}
    for i, text in sorted(texts_of(docs).items()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    expected = {(i, g[0], len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert {tuple(r) for r in equal_texts(docs).collect()} == expected
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g[0] for g in groups.values()}


def _shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_are_the_components_of_similar_sets(spark):
    docs = invented_documents(spark)
    sets = {i: _shingles(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {tuple(r) for r in near_copies(docs).collect()} == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_bitmaps_never_differ_in_more_bits_than_their_sets_in_members():
    draw = np.random.default_rng(3)
    for size in (0, 1, 40, 5000):
        a, b = (np.unique(draw.integers(0, 2 * size + 1, size, dtype=np.uint64)) for _ in range(2))
        different = sum(int(x).bit_count() for x in (bitmap(a) ^ bitmap(b)).view(np.uint64))
        assert different <= len(np.setxor1d(a, b))


def test_passages_of_earlier_documents_are_removed(spark):
    docs = invented_documents(spark, 60)
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in sorted(texts_of(docs).items()):
        raw, removed = text.encode(), set()
        for at in range(len(raw) - LENGTH + 1):
            if seen.setdefault(raw[at : at + LENGTH], i) < i:
                removed.update(range(at, at + LENGTH))
        expected[i] = bytes(b for at, b in enumerate(raw) if at not in removed)
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()} == expected


def test_common_marks_are_compared_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_DOCS", 20)
    phrase = "subscribe to our letter now"  # shorter than a window, in ever other surroundings
    texts = [f"{i * 7919 % 1000:030d} {phrase} {i * 104729 % 1000:030d}" for i in range(300)]
    texts += [f"x{t[5:85]}" for t in texts[::3]] + texts[::7]
    docs = spark.createDataFrame([(i, t, "en", "a", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    assert len(repeated_passages._common_marks(docs, 1)) > 0
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        removed = set()
        for at in range(len(text) - LENGTH + 1):
            if seen.setdefault(text[at : at + LENGTH], i) < i:
                removed.update(range(at, at + LENGTH))
        expected[i] = "".join(c for at, c in enumerate(text) if at not in removed)
    assert {r.doc_id: r.kept.decode() for r in without_repeats(docs).collect()} == expected


def test_copies_send_their_text_once(spark):
    text = "a passage that stands in every document, word for word, and is longer than one window " * 3
    docs = spark.createDataFrame([(i, text) for i in range(4000)], "doc_id long, text string").coalesce(1)
    texts = repeated_passages._in_parts(docs, 1)
    repeated = repeated_passages._repeated_marks(texts, 1, 1)
    assert repeated.count() == 1
    segments = repeated_passages._segments(texts, repeated, 1, np.zeros(0, np.int64))
    assert 0 < segments.agg(F.sum(F.octet_length("pieces"))).first()[0] < 100 * len(text)
    assert without_repeats(docs).where("octet_length(kept) > 0").select("doc_id").collect() == [(0,)]


def test_nearest_smaller_places():
    draw = np.random.default_rng(2)
    for values in (draw.integers(0, 9, 200), np.arange(50), np.arange(50)[::-1], np.zeros(70, int), np.zeros(0, int)):
        plain = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
        assert repeated_passages._previous_smaller(values).tolist() == plain


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(100, 101 + i) for i in range(20)]
    found = components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 121)}}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_copies(docs).count() == 0
    assert without_near_copies(docs).count() == 0
    assert without_repeats(docs).count() == 0
