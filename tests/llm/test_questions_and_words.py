"""Benchmark questions beside clean documents full of numbers, and token ids of words made to collide."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from curatio.llm import decontamination, language, token_files
from curatio.llm.encoding import WordEncoder
from curatio.llm.jobs import tokenizer_path


def test_tables_of_numbers_are_no_questions(spark):
    # Made-up questions and documents.
    series = "What is the next number: 3, 5, 7, 9, 11, 13, 15, 17?"
    benchmark = spark.createDataFrame([(1, series), (2, "11 12 13 14 15 16 17 18 19 20")], "item_id long, text string")
    rows = [
        (1, "Rainfall by month in mm: 31, 25, 27, 19, 41, 53, 75, 87, 12, 40, 61, 33."), (2, "Floods came in 1910, 1924, 1955, 1982, 1999, 2001, 2016, 2018 and 2024."),
        (3, f"3, 5, 7, 9 and so on. {series} Easy."), (4, series.replace("17", "18")), (5, "Take 11 12 13 14 15 16 17 18 19 20 now"), (None, series),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_questions(docs, benchmark).collect()}
    assert found == {(3, 1): False, (4, 1): True, (5, 2): False}
    assert {r.doc_id for r in decontamination.without_questions(docs, benchmark).collect()} == {1, 2, None}


def test_ids_equal_the_tokenizer_for_colliding_words(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    plain = Tokenizer.from_file(path)
    # Two words that every polynomial hash modulo 2^64 takes for the same.
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits), "One two, THREE four.", None, "x " + "".join("AB"[b] for b in bits)]
    texts += [f"word{k} again the river {k % 7}" for k in range(60)]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert want[0] != want[1]
    for memory in (400_000, 20):
        encoder = WordEncoder(path, memory)
        assert [np.frombuffer(encoder.encode([t])[0], "<u4").tolist() for t in texts] == want
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, path, f"{scratch_dir}/ids", 1)
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()}
    assert found == {k: (len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes())) for k, ids in enumerate(want)}


def test_languages_of_held_out_texts(spark):
    """Two invented languages; columns around the text stay as they are."""
    rng = np.random.default_rng(4)
    parts = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["schr", "unf", "ech", "eit"]}
    rows = [(k, lang, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)), k % 3) for k, lang in enumerate(["xa", "xb"] * 60)]
    docs = spark.createDataFrame([*rows, (500, "xa", None, 1), (501, None, "12 !", 1)], "doc_id long, lang string, text string, part int")
    model = language.learn(docs.where("doc_id < 60"))
    found = language.identify(docs, model).where("doc_id >= 60")
    assert found.columns == [*docs.columns, "lang_pred", "score"]
    assert found.where((F.col("doc_id") < 500) & (F.col("lang") != F.col("lang_pred"))).count() == 0
    assert {r.lang_pred for r in found.where("doc_id >= 500").collect()} == {"und"}


def test_languages_are_learnt_from_every_labelled_text(spark):
    """Made-up words, each in one text only: all count in the model, and all scores in the least one."""
    rng = np.random.default_rng(5)
    texts = ["kamo " + " ".join("".join(rng.choice(list("abcdefghijklm"), 3)) for _ in range(4)) for _ in range(2600)]
    docs = spark.createDataFrame([(k, t, "xa") for k, t in enumerate(texts)] + [(9000, "schrunf echeit", "xb")], "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 1300 or doc_id = 9000"))
    codes = np.unique(np.concatenate([c[2] for _, c in language.ngram_codes(texts[:1300])]))
    assert (model.places[2][codes[~language.spaced(codes, 3)]] > 0).all()
    names, scores = model.predict(texts[1300:])
    right = scores[np.array(names) == "xa"]
    found = language.least_score(docs.where("doc_id >= 1300 and doc_id < 9000"), model)
    assert found == pytest.approx(language.LEAST_MARGIN * np.quantile(right, language.BELOW_LEAST, method="lower"), rel=1e-6)
