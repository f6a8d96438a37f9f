"""Rearranged texts against plain string cuts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm.fill_middle import BlockTree, character_starts, fill_middle_report, restored, with_middle_last, word_starts
from tests.llm.rows import SCHEMA, invented_documents, texts_of


def _expected(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_where_their_ids_say(spark):
    docs = invented_documents(spark)
    odd = [(900, "holds a <S> marker", "en", "a", "x", 1), (901, "<<S<P", "en", "a", "x", 1), (902, "P>S>M><", "en", "a", "x", 1)]
    docs = docs.unionAll(spark.createDataFrame(odd, SCHEMA))
    made = with_middle_last(docs)
    assert made.columns == [*docs.columns, "fim"]
    rows = made.select("doc_id", "fim", restored(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    texts = texts_of(docs)
    assert {r.doc_id: tuple(r.fim) for r in rows} == {i: _expected(i, t) for i, t in texts.items()}
    assert {r.doc_id: r.back for r in rows} == texts
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}


def test_report_holds_the_digests(spark, tmp_path):
    docs = invented_documents(spark, 40)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = set()
    for i, text in texts_of(docs).items():
        n, form, prefix, middle, output = _expected(i, text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text)]
        expected.add((i, n, form, prefix, middle, *digests))
    assert {tuple(r) for r in fill_middle_report(spark, str(tmp_path)).collect()} == expected


def test_tree_finds_every_boundary():
    text = "  Über two\tnaïve 😀😀 words \n" * 7
    raw = np.frombuffer(text.encode(), np.uint8)
    words = [m.start() for m in re.finditer(r"\S+", text)]
    words[0] = 0
    for starts, expected in ((character_starts, list(range(len(text)))), (word_starts, words)):
        tree = BlockTree(raw, starts, block=16)
        assert tree.units == len(expected)
        assert [tree.cut(k) for k in range(len(expected) + 1)] == [(len(text[:at].encode()), at) for at in [*expected, len(text)]]
    assert BlockTree(raw[:0], word_starts).cut(0) == (0, 0)
    assert BlockTree(raw[:2], word_starts).units == 1


def test_missing_values_and_no_rows(spark):
    made = with_middle_last(spark.createDataFrame([(None, None), (None, "ab")], "doc_id long, text string"))
    assert sorted(r.fim.n for r in made.collect()) == [0, 2]
    assert with_middle_last(spark.createDataFrame([], SCHEMA)).count() == 0
