"""Quality, decontamination, personal data and packing on small made-up rows, and all stages in a row."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldgrade.llm import jobs
from fieldgrade.llm.decontamination import find_benchmark_passages
from fieldgrade.llm.packing import balance, default_vocabulary, pack_documents
from fieldgrade.llm.pii import find_personal_data, fixed_spans
from fieldgrade.llm.quality import score_quality

SCHEMA = "doc_id long, text string, item_id string, weight double"


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 7))) for _ in range(n))


def test_quality_ranks_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = jobs.document_quality(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    bad = [r.score for r in rows if r.quality == 0]
    assert right > 0.93 and np.mean(np.array(bad) < 0.7) > 0.8


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "", 0.0), (2, "", "", 0.0), (2, "", "", 0.0), (3, "x " * 40_000, "", None), (None, "a", "", 0.0)], SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert sorted((r.doc_id, r.score) for r in rows) == [(1, 0.5), (2, 0.5), (3, 0.5)]
    assert score_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_benchmark_passages_exact_edited_and_clean(spark):
    draw = random.Random(5)
    items = [prose(draw, 40) for _ in range(6)]
    edited = items[1].split()
    edited[20] = "changed"
    far = items[2].split()
    far[10] = far[20] = far[30] = "changed"
    rows = [(1, prose(draw, 50) + " " + items[0].upper() + "\n" + prose(draw, 9), None, 0.0),
            (2, prose(draw, 3) + " " + " ".join(edited) + " " + items[0], "z", 0.0),
            (3, prose(draw, 30) + " " + " ".join(far), None, None), (4, None, None, None), (5, " ", None, None), (6, "Two words", None, None),
            (7, prose(draw, 20_000), None, None)]
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)] + [(8, "two WORDS", 1), (9, None, 1), (0, items[0], 1)], "item_id int, text string, doc_id int")
    found = find_benchmark_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(1, 0, 50), (2, 1, 3), (2, 0, 43), (6, 8, 0)}
    assert {round(r.similarity, 3) for r in found} == {1.0, round(31 / 41, 3)}
    assert find_benchmark_passages(spark.createDataFrame([], SCHEMA), benchmark).count() == 0


def test_benchmark_passages_with_replaced_endings(spark):
    draw = random.Random(6)
    items = [prose(draw, 38) for _ in range(60)]
    rows = [(k, " ".join([prose(draw, 20), *t.split()[:34], prose(draw, 30)]), None, None) for k, t in enumerate(items)]
    found = find_benchmark_passages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start_word, round(r.similarity, 3)) for r in found} == {(k, k, 20, round(30 / 38, 3)) for k in range(60)}


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def passes(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(int(c) if k % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for k, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]
    return [(kind, *m.span()) for kind, p in BASE.items() for m in re.finditer(p, text) if passes(kind, m[0])]


def test_fixed_spans_match_plain_patterns():
    draw = random.Random(2)  # random strings, no real data
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789.@+- ()a%é_", k=draw.randrange(40)))
        assert fixed_spans(text) == plain_spans(text), text


def test_secrets_are_added_and_plain_numbers_are_not(spark):
    draw = random.Random(3)  # made-up tokens
    secret = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = [(k, f'words token = "{secret()}" and more', "", 0.0) for k in range(30)]
    rows += [(k, f"on 2024-05-{k} chapter10extra of v1.2.3-4 at 10:20", "", 0.0) for k in range(30, 60)]
    rows += [(60, None, "", 0.0), (61, "", "", 0.0), (62, "me@mail.example.com " * 3000, "", 0.0), (61, "", "", 0.0)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 63 and all(found[k] == [("secret", 15, 55)] for k in range(30)) and not any(found[k] for k in range(30, 62))
    assert len(found[62]) == 3000


def test_announced_secrets_of_any_shape_are_found(spark):
    draw = random.Random(7)  # made-up tokens, passwords and account numbers
    rows = [f'words token = "{"".join(draw.choices("0123456789abcdef", k=40))}" and more' for _ in range(30)]
    rows += [f"the {w} of it, on 2024-05-{k} chapter10extra" for k in range(10, 20) for w in ("key points", "secret garden", "account manager")]
    values = ["Tr!xgQz-pLw", "kQzRtWxYbNmLpAsD12", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"]
    rows += [f"{w} {v} and more" for w, v in zip(("my password:", "api_key =", "iban", "IBAN:"), values, strict=True)]
    docs = spark.createDataFrame([(k, t, "", 0.0) for k, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [found[k] for k in range(60, 64)] == [[v] for v in values]
    assert all(len(found[k]) == 1 for k in range(30)) and not any(found[k] for k in range(30, 60))


def test_packing_returns_every_token_once(spark):
    from tokenizers import Tokenizer
    draw = random.Random(4)
    texts = [prose(draw, draw.choice([1, 40, 300, 2500])) for _ in range(150)] + [None, "", "<|endoftext|>  \n é", "x" * 30_000]
    docs = spark.createDataFrame([(k, t, "", 0.0) for k, t in enumerate(texts)], SCHEMA).coalesce(2)
    rows = pack_documents(docs, default_vocabulary()).collect()
    tokenizer, ids, sequences = Tokenizer.from_file(default_vocabulary()), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(piece) == r.length and len(ids.setdefault(r.doc_id, [])) == r.start
        ids[r.doc_id] += piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 1024
    assert sum(n for p in sequences.values() for _, n in p) > 0.9 * 1024 * len(sequences)
    assert pack_documents(docs.limit(0), default_vocabulary()).count() == 0


@pytest.mark.parametrize("sizes, windows", [([8, 7, 6, 5, 4], 4), ([10], 1), ([6, 6, 6], 3), ([3] * 6, 2)])
def test_windows_rise_with_capacity(sizes, windows):
    window = balance(np.array(sizes), 10)
    loads = np.bincount(window, weights=sizes)
    assert loads.max() <= 10 and len(loads) == windows


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]
    assert docs.where(F.col("text").rlike(BASE["email"])).count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_with_nulls_repeats_and_no_rows(spark, small_dir):
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    row = (1, "Some words that anyone might write here.", None, None, None)
    for rows in ([], [row, row, (2, None, None, None, None), (3, "", "en", "s", 0), (4, "word " * 30_000, None, None, None)]):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir)
        docs.count()
