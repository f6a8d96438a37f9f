"""Toxicity, source mixing, personal data, URL filter and nearest neighbours on small invented tables."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import mixing, neighbours, personal_data, toxicity, url_filter
from tests.llm.rows import SCHEMA, invented_documents


def test_toxic_words_raise_the_score_of_unseen_texts(spark):
    draw, words = random.Random(2), "lake road tree wind sand rock bird leaf".split()
    # "grumblefoot" is a made-up insult
    texts = [" ".join(draw.choices(words, k=40) + ["grumblefoot"] * (i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", "a", "x", 1) for i, t in enumerate([*texts, None, ""])], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.found for r in toxicity.with_toxicity(docs, model, "found").collect()}
    assert all((scores[i] >= toxicity.TOXIC_FROM) == (i % 4 == 0) for i in range(300, 400))
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id between 300 and 399").count() == 75
    untrained = toxicity.train(docs, labels.where("toxic = 9"))
    assert toxicity.with_toxicity(docs, untrained, "found").where("found = 0.5").count() == docs.count()


def test_sources_come_near_their_targets(spark):
    rows = [(i, ["a", "b", "c", None][i % 4 if i % 10 else 0], 20 + i % 7) for i in range(4000)] + [(4000, "empty", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.with_source(sizes, mixing.mixing_plan(sizes)).withColumn("taken", F.col("size") * mixing.copies_of(F.col("doc_id")))
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target and r.target <= 3 * r["size"]


def test_full_sources_leave_their_share_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10)], "source string, size long")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 60, "b": 30, "c": 30}


def test_mixed_documents_keep_their_columns(spark):
    docs = invented_documents(spark)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pattern_matches_are_those_of_the_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw, parts = random.Random(3), ["a", "b.c", "@", "1", "25", ".", "..", "-", " ", "+1", "x@y.z", "_", "é", "😀", "1.2.3.4", "300"]
    texts = ["".join(draw.choices(parts, k=12)) for _ in range(2000)] + [None, "", "1 " * 50_000 + "a@b" + ".c" * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        for kind, pattern in plain.items():
            spans = [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text or "")]
            if kind == "ip":
                spans = [s for s in spans if all(int(p) <= 255 for p in s[2].split("."))]
            if kind == "phone":
                spans = [s for s in spans if 8 <= len(re.sub("[^0-9]", "", s[2])) <= 15]
            assert [(m.start, m.end, m.value) for m in found[i][kind]] == spans


def test_contexts_of_known_numbers_find_others(spark):
    # invented numbers: after "call me", most are phone numbers by pattern, one is written without a plus
    texts = [f"please call me +1 555 0{i:03d} 77 today" for i in range(30)] + ["please call me 555-0199-88 today", "in room 123456789 today"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    extra = {r.doc_id: r.extra for r in personal_data.personal_data(docs).where("extra is not null").collect()}
    assert {i: [tuple(e) for e in found] for i, found in extra.items()} == {30: [("phone", 15, 26)]}


def test_contexts_find_identifiers_of_several_words_or_without_digits(spark):
    # all numbers and addresses are made up for the test
    hidden = [
        ("phone", "please call me ", "020 7946 0958"), ("phone", "please call me ", "(017) 555-7713"),
        ("card", "charge my card ", "4111 1111 1111 1112"),
        ("email", "write to ", "jane.doe@intranet"), ("email", "write to ", "jane.doe at example.org"), ("email", "write to ", "jane dot doe [at] example dot org"),
    ]
    texts = [f"{before}{value} today" for _, before, value in hidden] + ["please call me 020 7946 0958 10.0.0.1"]
    texts += [f"please call me +1 555 0{i:03d} 77 today" for i in range(40)] + [f"write to someone{i}@example.org today" for i in range(40)]
    texts += [f"charge my card 4111 1111 1111 {n} today" for n in ("1111", "1129", "1137", "1145", "1152", "1160", "1178", "1186", "1194", "1202")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    extra = {r.doc_id: [tuple(e) for e in r.extra] for r in personal_data.personal_data(docs).where("extra is not null").collect()}
    wanted = {i: [(kind, len(before), len(before + value))] for i, (kind, before, value) in enumerate(hidden)}
    assert extra == wanted | {len(hidden): [("phone", 15, 28)]}


def test_found_values_make_further_contexts(spark):
    # invented numbers: no number after "ring" has a plus, but most are known from "call me"
    texts = [f"please call me +1 555 0{i:03d} 77 today" for i in range(200)]
    texts += [f"please call me 020 7946 09{i} today" for i in range(10, 18)] + [f"so ring 020 7946 09{i} today" for i in range(10, 18)]
    texts += ["so ring 020 7946 0999 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    extra = {r.doc_id: [tuple(e) for e in r.extra] for r in personal_data.personal_data(docs).where("extra is not null").collect()}
    assert extra == {i: [("phone", 15, 28)] for i in range(200, 208)} | {i: [("phone", 8, 21)] for i in range(208, 217)}


def test_url_rules_and_model(spark):
    urls = ["http://a.org/x", "HTTP://WWW.Example.ORG/es/1?q#f", "https://example.org/en/12", "http://b.com/de/", "http://xorg/", "http://a.org", "no url", "", None]
    urls += [f"http://s{i}.org/good/{i}" for i in range(200)] + [f"http://s{i}.com/de/bad/{i}" for i in range(200)]
    urls += ["http://new.net/good/7", "http://new.net/de/bad/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judged(pages).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(9)] == [
        ("a.org", "/x", "org/"), ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("b.com", "/de/", "com/de/"), ("xorg", "/", None), ("a.org", "", None), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert [found[i].verdict for i in (0, 1, 2, 3, 8, 409, 410)] == ["allow", "block", "block", "block", "block", "allow", "block"]


def test_url_model_tells_digits_and_signs_apart(spark):
    # made-up urls: accepted and rejected ones differ in one digit and one sign only
    urls = [f"http://s{i}.org/de/v2?q" for i in range(200)] + [f"http://s{i}.com/de/v7_q" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://new.net/de/v2?q", "http://new.net/de/v7_q"])), "page_id long, url string")
    found = url_filter.judged(pages).where("page_id >= 400").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["allow", "block"] and found[0].score > found[1].score


def test_nearest_vectors_and_unusable_ones(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[100:200] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] + [1.0] * 15), (None, [1.0] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    exact = vectors.astype(float)
    norms = np.sqrt((exact**2).sum(axis=1))
    for query in range(0, 600, 50):
        cosine = (exact * exact[query]).sum(axis=1) / (norms * norms[query])
        cosine[query] = -2
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == np.lexsort((np.arange(600), -cosine))[:5].tolist()
    assert {r.query_id for r in found} == set(range(0, 600, 50))


def test_prefix_forest_finds_most_neighbours_without_meeting_most_vectors():
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(4000, 64))  # no structure: the hardest case
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit[:100] @ unit.T
    cosine[np.arange(100), np.arange(100)] = -2
    nearest = np.argsort(-cosine, axis=1)[:, :5]
    met = list(neighbours.PrefixForest(vectors).candidates(vectors[:100], int(neighbours.WANTED * len(vectors))))
    assert np.mean([np.isin(near, rows).mean() for near, rows in zip(nearest, met)]) >= 0.9
    assert np.mean([len(rows) for rows in met]) <= 0.5 * len(vectors)


def test_a_table_smaller_than_the_wanted_neighbours_is_returned_whole(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank")
    assert [r.vec_id for r in found.collect()] == [3, 1, 2]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).collect() == []
