"""Search results against scores of all documents."""

from __future__ import annotations

import math
import random

import pytest

from fieldgrade.llm import search

SCHEMA = "doc_id long, text string, word long, score double"


def test_best_hits_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "TASK_DOCS", 150)
    monkeypatch.setattr(search, "SHARD_WORDS", 300)
    monkeypatch.setattr(search, "SHARD_STEP_BYTES", 500)
    monkeypatch.setattr(search, "QUERY_BLOCK", 9)
    draw = random.Random(8)
    word = lambda: "w" + str(int(draw.paretovariate(0.7)))
    rows = [(k, " ".join(word() for _ in range(draw.randrange(1, 60))), 1, 0.0) for k in range(700)]
    rows += [(701, None, None, None), (702, "", 1, 0.0), (703, rows[0][1], 1, 0.0), (704, "w1 " * 50_000, 1, 0.0), (None, "w1", 1, 0.0), (702, "", 1, 0.0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {}
    for r in search.search_all(docs, docs.where("doc_id % 25 = 0 or doc_id > 700"), k=5).collect():
        got.setdefault(r.query_id, []).append((r.place, r.doc_id, r.score))
    texts = {r[0]: (r[1] or "").split() for r in rows if r[0] is not None}
    mean = sum(map(len, texts.values())) / len(texts)
    df = {}
    for t in texts.values():
        for w in set(t):
            df[w] = df.get(w, 0) + 1
    for q in [k for k in texts if k % 25 == 0 or k > 700]:
        scores = {d: math.fsum(math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * t.count(w) * 2.2 / (t.count(w) + 1.2 * (0.25 + 0.75 * len(t) / mean))
                               for w in set(texts[q]) if w in t) for d, t in texts.items()}
        best = sorted((-round(s, 9), d) for d, s in scores.items() if s)[:5]
        mine = sorted(got.get(q, []))
        assert [(p, d) for p, d, _ in mine] == [(k + 1, d) for k, (_, d) in enumerate(best)]
        assert [s for *_, s in mine] == pytest.approx([-s for s, _ in best])
    assert search.search_all(docs.limit(0), docs).count() == 0 and search.search_all(docs, docs.limit(0)).count() == 0


def test_equal_scores_are_ordered_by_id_whatever_else_the_texts_hold(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_WORDS", 4_000)
    monkeypatch.setattr(search, "SHARD_STEP_BYTES", 5_000)
    monkeypatch.setattr(search, "SCORES", 300)
    draw = random.Random(3)
    asked = [f"asked{k}" for k in range(60)]
    # All have 20 words of the query and 100 of their own in a random order, so their scores are equal.
    rows = [(k, " ".join(draw.sample(asked[:20] + [f"own{k}x{n}" for n in range(100)], 120))) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    queries = spark.createDataFrame([(k, " ".join(asked)) for k in range(7)], "doc_id long, text string")
    found = search.search_all(docs.repartition(3), queries).collect()
    assert {(r.query_id, r.place, r.doc_id) for r in found} == {(q, n + 1, n) for q in range(7) for n in range(10)}
    assert len({r.score for r in found}) == 1
