"""The lattice language model against sums over all segmentations, and its results on odd rows."""

from __future__ import annotations

import math
import zlib
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldgrade.llm import jobs
from fieldgrade.llm.lattice import Lattice
from fieldgrade.llm.lattice_lm import score_texts
from fieldgrade.llm.packing import default_vocabulary

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def test_forward_recursion_sums_all_segmentations():
    pieces = {bytes([b]): b for b in range(256)} | {p: 256 + k for k, p in enumerate([b" a", b"ab", b"ba", b"abab", b" ab", b"\xc3\xa9"])}
    p = np.random.default_rng(1).dirichlet(np.ones(len(pieces)))

    @cache
    def total(text):
        return sum(p[r] * total(text[len(q):]) for q, r in pieces.items() if text.startswith(q)) if text else 1.0

    words = [b"a", b"abab", "babaé".encode(), b"", b"ababababab", b"x" * 300]
    got = Lattice(pieces, np.log(p)).score(words)
    assert np.allclose(got[:-1], [math.log(total(b" " + w)) for w in words[:-1]])
    assert np.isclose(got[-1], np.log(p[32]) + 300 * np.log(p[ord("x")]))


def test_counts_and_base_scores(spark):
    texts = ["the cat the hat", "The\tdog", None, "", "a new wörd " * 500, "the end"]
    docs = spark.createDataFrame([(k, t, k != 5, 1) for k, t in enumerate(texts)] + [(0, texts[0], True, 1), (None, "x", True, 1)],
                                 "doc_id long, text string, train boolean, word long")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    train = [w for k, t in enumerate(tokens) if k != 5 for w in t]
    # Two frequent words at most on every task, so that the others take the way of rare ones.
    for r in score_texts(docs, default_vocabulary(VOCABULARY), head_words=2).collect():
        mine = tokens[r.doc_id]
        base = sum(math.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in mine)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in train for w in mine), len(train))
        assert r.base_score == pytest.approx(base) and -60 * len(mine) < r.score < 0
    assert score_texts(docs.limit(0), default_vocabulary(VOCABULARY)).count() == 0


def test_held_out_prose_is_likelier_than_shuffled_letters(spark, mid_dir):
    row = jobs.document_likelihood(spark, mid_dir).where("held_out").agg(F.count("*"), F.sum("score"), F.sum("n_tokens"), F.min("doc_id")).first()
    assert row[0] > 100 and -7 < row[1] / row[2] < -2 and zlib.crc32(str(row[3]).encode()) % 7 == 2
