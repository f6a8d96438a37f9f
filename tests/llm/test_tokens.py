"""Token ids against the tokenizer libraries, and the token files' round trip."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import pieces, token_files
from tests.llm.rows import SCHEMA, invented_documents, texts_of


def test_pieces_and_their_text_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model_file = pieces.default_model_file()
    library = SentencePieceProcessor(model_file=model_file)
    docs = invented_documents(spark)
    ids = docs.select("doc_id", pieces.encoded(F.coalesce("text", F.lit("")), model_file).alias("ids"))
    rows = ids.select("doc_id", "ids", pieces.decoded(F.col("ids"), model_file).alias("text")).collect()
    texts = texts_of(docs)
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in rows} == {i: library.decode(library.encode(t)) for i, t in texts.items()}


def test_token_files_return_the_ids_in_document_order(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library, docs, start = Tokenizer.from_file(file), invented_documents(spark), 0
    token_files.write_token_files(docs, str(tmp_path / "tokens"), file)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    for i, text in sorted(texts_of(docs).items()):
        ids = library.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        assert (rows[i].start, rows[i].ids) == (start, ids)
        start += len(ids)


def test_token_files_are_summed_up_where_they_are_unpacked(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(invented_documents(spark), str(tmp_path / "tokens"), file)
    summed = token_files.read_token_files(spark, str(tmp_path / "tokens"), lambda ids: int(ids.sum()))
    whole = token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()
    assert sorted(map(tuple, summed.collect())) == sorted((r.doc_id, r.start, len(r.ids), sum(r.ids)) for r in whole)


def test_token_file_report_needs_one_python_process_a_task(spark, data_dir):
    plan = token_files.token_file_report(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_blocks_round_trip_with_exceptions():
    draw = np.random.default_rng(1)
    for ids in (np.array([7]), np.full(4096, 9), draw.integers(0, 50_000, 4096), np.append(draw.integers(0, 9, 4000), 1 << 31)):
        packed = token_files.pack_block(ids)
        assert token_files.unpack_block(b"xx" + packed, 2).tolist() == ids.tolist()


def test_empty_table_of_token_files(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), file)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
