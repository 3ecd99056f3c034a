"""The TF-IDF naive Bayes model against an independent NumPy version of its formulas."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldgrade.operators import model as nb
from fieldgrade.plans.analysis import classify_and_grade, enrich
from fieldgrade.sources.catalogs import collect_policies, collect_rules, load_detectors, load_label_catalog, load_risk_rules
from fieldgrade.sources.tables import read_table
from tests.helpers import fields

# Made-up fields; the identity, phone and IP values are invented for the test.
TRAIN = [
    {"table_name": "user_auth", "column_name": "id_card_no", "column_comment": "身份证号",
     "sample_value": "110105199001011234", "label_id": "id_number"},
    {"table_name": "kyc_check", "column_name": "cert_no", "column_comment": "证件号码",
     "sample_value": "310104198512125678", "label_id": "id_number"},
    {"table_name": "member", "column_name": "mobile", "column_comment": "手机号",
     "sample_values": "13800001111|13900002222", "label_id": "mobile_phone"},
    {"table_name": "user_contact", "column_name": "tel", "column_comment": "联系电话",
     "sample_value": "15000003333", "label_id": "mobile_phone"},
    {"table_name": "access_log", "column_name": "login_ip", "column_comment": "登录IP",
     "sample_value": "10.1.2.3", "label_id": "ip_address"},
    {"table_name": "api_audit", "column_name": "client_ip", "sample_value": "192.168.0.9", "label_id": "ip_address"},
]
TEST = [
    {"table_name": "person_cert", "column_name": "certificate_code", "column_comment": "证件",
     "sample_value": "110105********1234"},
    {"table_name": "empty", "column_name": "x"},
]


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    detectors = load_detectors(read_table(spark, small_dir, "detectors"))
    train_df = enrich(fields(spark, TRAIN), detectors)
    path = str(tmp_path_factory.mktemp("model"))
    model = nb.train(spark, train_df.select("record_id", "label", "feature_text"), path)
    test_df = enrich(fields(spark, TEST).withColumn("record_id", F.col("record_id") + 100), detectors)
    return train_df, test_df, model, path


def _terms(text: str) -> list[str]:
    uni = re.findall(r"(?u)\b\w\w+\b", text.lower())
    return uni + [f"{a} {b}" for a, b in zip(uni, uni[1:])]


def numpy_posteriors(train_rows, test_texts):
    labels = sorted({lab for _, lab in train_rows})
    docs = [Counter(_terms(t)) for t, _ in train_rows]
    vocab = sorted({t for d in docs for t in d})
    index = {t: i for i, t in enumerate(vocab)}
    n = len(docs)
    df = np.zeros(len(vocab))
    for d in docs:
        for t in d:
            df[index[t]] += 1
    idf = np.log((1 + n) / (1 + df)) + 1

    def vec(counter):
        x = np.zeros(len(vocab))
        for t, c in counter.items():
            if t in index:
                x[index[t]] = (1 + math.log(c)) * idf[index[t]]
        norm = np.linalg.norm(x)
        return x / norm if norm else x

    X = np.array([vec(d) for d in docs])
    y = np.array([labels.index(lab) for _, lab in train_rows])
    fc = np.array([X[y == c].sum(axis=0) for c in range(len(labels))])
    theta = np.log((fc + 0.05) / (fc.sum(axis=1, keepdims=True) + 0.05 * len(vocab)))
    prior = np.log(np.bincount(y) / n)
    out = []
    for t in test_texts:
        s = prior + theta @ vec(Counter(_terms(t)))
        e = np.exp(s - s.max())
        out.append(dict(zip(labels, np.round(e / e.sum(), 6))))
    return out


def test_posteriors_match_numpy(trained):
    train_df, test_df, model, _ = trained
    rows = [(r["feature_text"], r["label"]) for r in train_df.collect()]
    tests = sorted(test_df.select("record_id", "feature_text").collect())
    want = numpy_posteriors(rows, [r["feature_text"] for r in tests])
    got = nb.predict_proba(test_df, model).collect()
    for (rec, _), w in zip(tests, want):
        g = {r["label"]: r["probability"] for r in got if r["record_id"] == rec}
        assert g.keys() == w.keys()
        for k in w:
            assert abs(g[k] - w[k]) < 2e-6, (rec, k, g[k], w[k])
        assert abs(sum(g.values()) - 1) < 1e-5


def test_certificate_column_predicts_identity(trained):
    _, test_df, model, _ = trained
    top = nb.predict_top_k(test_df, model).where(F.col("record_id") == 101).first()
    assert top["label"] == "id_number"
    probs = [c["probability"] for c in top["candidates"]]
    assert probs == sorted(probs, reverse=True) and len(probs) == 3


def test_record_without_terms_gets_priors(trained, spark):
    _, _, model, _ = trained
    blank = spark.createDataFrame([(7, "")], "record_id bigint, feature_text string")
    got = {r["label"]: r["probability"] for r in nb.predict_proba(blank, model).collect()}
    priors = {r["label"]: round(math.exp(r["log_prior"]), 6) for r in model.classes.collect()}
    assert got == pytest.approx(priors, abs=1e-6)


def test_reloaded_model_predicts_the_same(trained, spark):
    _, test_df, model, path = trained
    again = nb.Model.load(spark, path)
    a = sorted(nb.predict_proba(test_df, model).collect())
    b = sorted(nb.predict_proba(test_df, again).collect())
    assert a == b
    params = {r["key"]: r["value"] for r in again.params.collect()}
    assert params["tokenizer"] == nb.TOKENIZER and params["alpha"] == "0.05"


def test_blank_label_is_rejected(spark, tmp_path):
    rows = spark.createDataFrame([(1, "", "table_x")], "record_id bigint, label string, feature_text string")
    with pytest.raises(ValueError):
        nb.train(spark, rows, str(tmp_path / "m"))


def test_vocabulary_law(trained):
    _, _, model, _ = trained
    idf = model.vocab.agg(F.min("idf"), F.max("df")).first()
    assert idf[0] >= 1.0


def test_model_does_not_depend_on_partitioning(trained, spark, tmp_path):
    train_df, test_df, model, _ = trained
    rows = train_df.select("record_id", "label", "feature_text")
    other = nb.train(spark, rows.repartition(5, "label"), str(tmp_path / "m2"))
    assert sorted(model.weights.collect()) == sorted(other.weights.collect())
    assert sorted(model.classes.collect()) == sorted(other.classes.collect())
    twice = test_df.unionByName(test_df.withColumn("record_id", F.col("record_id") + 1000)).repartition(3)
    p = {(r["record_id"] % 1000, r["label"]): [] for r in nb.predict_proba(twice, model).collect()}
    for r in nb.predict_proba(twice, model).collect():
        p[(r["record_id"] % 1000, r["label"])].append(r["probability"])
    assert all(len(set(v)) == 1 for v in p.values())


@pytest.mark.parametrize("classes", [32, 33, 330])
def test_many_classes_match_numpy(spark, tmp_path, classes):
    """Classes in one block, just beyond it, and in many; invented words."""
    words = [f"w{k}" for k in range(40)]
    rows = [(f"l{k % classes:03d}", " ".join(words[(k * j) % 40] for j in range(1, 4 + k % 5))) for k in range(classes + 50)]
    training = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "record_id long, label string, feature_text string")
    model = nb.train(spark, training, str(tmp_path / "m"))
    texts = ["w1 w2 w3", "w7", "", "w39 w38 w0 w0 w12"]
    tests = spark.createDataFrame(list(enumerate(texts)), "record_id long, feature_text string")
    want = numpy_posteriors([(text, label) for label, text in rows], texts)
    got = {(r.record_id, r.label): r.probability for r in nb.predict_proba(tests, model).collect()}
    assert got.keys() == {(k, label) for k in range(4) for label in want[0]}
    assert all(abs(p - want[k][label]) < 2e-6 for (k, label), p in got.items())
    for r in nb.predict_top_k(tests, model).collect():
        best = sorted((-got[r.record_id, label], label) for label in want[0])[:3]
        assert [c.label for c in r.candidates] == [label for _, label in best]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_scored_where_they_are(trained, spark):
    """Sums of all classes are wide, so a task must not hold those of records that other tasks have as well."""
    _, _, model, _ = trained
    records = spark.createDataFrame([(1, "column_phone")], "record_id long, feature_text string")
    assert "hashpartitioning" not in plan_of(nb.posteriors(records, model))


def test_large_models_score_alike(trained, monkeypatch):
    _, test_df, model, _ = trained
    small = sorted(nb.predict_proba(test_df, model).collect())
    monkeypatch.setattr(nb, "MAX_BROADCAST_CELLS", 0)
    assert sorted(nb.predict_proba(test_df, model).collect()) == small


def test_weighing_tasks_follow_the_records(trained, monkeypatch):
    train_df, _, model, _ = trained
    monkeypatch.setattr(nb, "TASK_RECORDS", 1)
    plan = plan_of(nb.tfidf(nb.term_counts(train_df, "record_id"), model.vocab, "record_id", 0, 977))
    assert ", 977), REPARTITION_BY_NUM" in plan


def test_terms_are_counted_where_their_records_are(spark, monkeypatch):
    monkeypatch.setattr(nb, "TASK_RECORDS", 1)
    rows = [(k, f"name{k % 3} name{k % 3} code") for k in range(70)] + [(70, None), (0, "code")]
    counts = nb.term_counts(spark.createDataFrame(rows, "record_id long, feature_text string"), "record_id")
    # One shuffle, and as many tasks as there are groups of records.
    assert plan_of(counts).count("hashpartitioning") == 1 and ", 72), REPARTITION_BY_NUM" in plan_of(counts)
    got = {(r.record_id, r.term): r.tf for r in counts.collect()}
    want = {(k, t): n for k in range(70) for t, n in ((f"name{k % 3}", 2), (f"name{k % 3} name{k % 3}", 1), (f"name{k % 3} code", 1), ("code", 1 + (k == 0)))}
    assert got == want


def test_terms_are_weighed_in_one_pass(trained):
    train_df, _, model, _ = trained
    counts = nb.term_counts(train_df, "record_id").localCheckpoint()
    weighed = nb.tfidf(counts, model.vocab, "record_id", 0, 50_000)
    # Terms are shuffled and held once, not again for the norms, and by a few thousand records at most.
    assert plan_of(weighed).count("REPARTITION_BY_NUM") == plan_of(weighed).count(", 20), REPARTITION_BY_NUM") == 1
    squares = weighed.groupBy("record_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert len(squares) == train_df.count() and all(r.s == pytest.approx(1) for r in squares)


def test_grades_compute_class_scores_once(trained, spark, small_dir):
    _, test_df, model, _ = trained
    detectors = load_detectors(read_table(spark, small_dir, "detectors"))
    policy_df = load_label_catalog(read_table(spark, small_dir, "label_policies"))
    rules = collect_rules(load_risk_rules(read_table(spark, small_dir, "risk_rules")))
    graded = classify_and_grade(test_df.localCheckpoint(), model, collect_policies(policy_df), policy_df, rules, detectors)
    assert plan_of(graded).count("EXP(") == 1


def test_batches_do_not_change_sums(trained, monkeypatch):
    _, _, model, _ = trained
    known = [r["term"] for r in model.vocab.orderBy("term").limit(6).collect()]
    texts = pa.array([known[:2], [], known[1:5] * 2, ["unheard"], known[:1], known, None], pa.list_(pa.string()))
    table = nb.TermTable(model, model.classes.count())
    whole = table.sums(texts).to_pylist()
    assert [s is None for s in whole] == [False, True, False, True, False, False, True]
    monkeypatch.setattr(nb, "BATCH_RECORDS", 2)
    assert table.sums(texts).to_pylist() == whole
