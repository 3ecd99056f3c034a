"""Language identification: held-out accuracy, the way back from words to letters, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldgrade.llm.languages import Spelling, identify_languages, judge, train_languages
from fieldgrade.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def model(spark):
    texts = {"en": "the weather is with the thing that they think", "de": "das wetter ist schön und nicht schlecht",
             "ru": "это хорошая погода и это хорошо"}
    rows = [(10 * k + n, text, lang, "") for k, (lang, text) in enumerate(texts.items()) for n in range(3)]
    return train_languages(spark.createDataFrame([*rows, (99, "rien", None, ""), (None, "rien", "fr", "")], SCHEMA))


def test_known_words_come_first_then_shorter_pieces(model):
    assert model.languages == ["de", "en", "ru"]
    texts = pa.array(["WETTER!", "schönes Nichts", "thinking thoughts", "погоды", "жэжж", "", "12 345 ...", "龍"])
    best, score = judge(model, texts)
    assert [[*model.languages, "und"][k] for k in best[:7]] == ["de", "de", "en", "ru", "ru", "und", "und"]
    assert (score[5:7] == 0).all() and score[7] == pytest.approx(1 / 3)


def test_words_and_pieces_are_counted_as_written():
    spelling = Spelling(pa.array(["Ab ab", "cd1ab", ""]))
    assert len(spelling.keys) == 2 and np.bincount(spelling.row, minlength=3).tolist() == [2, 2, 0]
    sizes = [len(spelling.grams(np.arange(2), size)[0]) for size in range(1, 6)]
    assert sizes == [4, 6, 4, 2, 0]


def test_odd_rows(spark, model):
    rows = [(1, None, "en", "x"), (2, "", None, "x"), (3, "the thing " * 50_000, "de", "x"), (3, "the thing " * 50_000, "de", "x"), (None, "the", "en", "x")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert {k: r.lang_pred for k, r in got.items()} == {1: "und", 2: "und", 3: "en"}
    nothing = train_languages(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(rows, SCHEMA), nothing).collect()} == {"und"}
    assert identify_languages(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_held_out_accuracy(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = identify_languages(docs.where(held_out), train_languages(docs.where(~held_out)))
    judged = scores.where("lang_pred <> 'und'").join(docs.where("lang is not null"), "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
