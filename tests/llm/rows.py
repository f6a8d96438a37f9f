"""Invented texts for the corpus tests: odd white space, copies, near copies, empty and missing texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, copy_id string, score int"


def invented_documents(spark, count: int = 120):
    """Rows of SCHEMA; copy_id and score only clash with names that the operators use inside."""
    draw = random.Random(4)
    words = ["and", "the", "Über", "naïve", "x1", "of,", "river.", "stone", "😀", "light", "moves", "a"]
    texts = []
    for i in range(count):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(1, 120)))
        if i % 6 == 1:
            text = texts[-1].replace(" ", " \t")  # equal but for white space
        elif i % 6 == 2:
            text = texts[-2] + " end"  # a near copy
        elif i % 6 == 3:
            text = texts[draw.randrange(i)][:200] + text
        texts.append(text)
    texts += [None, "", " ", "\n", "one", "one", "  two  blanks ", "long " * 30_000]
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
