"""Seeded splits, metrics and generated training rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldgrade.operators import evaluation as ev
from fieldgrade.operators.generate import generate_training_fields
from fieldgrade.sources.tables import read_table


def _labelled(spark, counts):
    rows, i = [], 0
    for label, n in counts.items():
        for _ in range(n):
            i += 1
            rows.append((i, label))
    return spark.createDataFrame(rows, "record_id bigint, label string")


def test_stratified_split_raises_test_count_to_label_count(spark):
    df = _labelled(spark, {f"l{i:02d}": 2 for i in range(11)})
    parts, facts = ev.split(df)
    assert facts["test_count"] == 11 and facts["stratified"]
    per = {r["label"]: r["c"] for r in parts.where("is_test").groupBy("label").agg(F.count("*").alias("c")).collect()}
    assert per == {f"l{i:02d}": 1 for i in range(11)}


def test_rare_label_falls_back_to_plain_split(spark):
    df = _labelled(spark, {"a": 4, "b": 5, "c": 1})
    parts, facts = ev.split(df)
    assert not facts["stratified"] and facts["test_count"] == 4
    assert parts.where("is_test").count() == 4 and parts.count() == 10


def test_split_is_seeded_and_quotas_are_exact(spark):
    df = _labelled(spark, {"a": 37, "b": 101, "c": 2, "d": 60})
    p1, facts = ev.split(df)
    p2, _ = ev.split(df)
    assert sorted(p1.collect()) == sorted(p2.collect())
    quotas = shares({"a": 37, "b": 101, "c": 2, "d": 60}, facts["test_count"])
    got = {r["label"]: r["c"] for r in p1.where("is_test").groupBy("label").agg(F.count("*").alias("c")).collect()}
    assert got == {k: v for k, v in quotas.items() if v}
    assert sum(quotas.values()) == facts["test_count"] == 80
    p3, _ = ev.split(df, seed=7)
    assert sorted(p3.collect()) != sorted(p1.collect())


def shares(counts: dict[str, int], total: int) -> dict[str, int]:
    """Largest-remainder shares of ``total``, one label after another."""
    n = sum(counts.values())
    quota = {k: total * c // n for k, c in counts.items()}
    for k in sorted(counts, key=lambda k: (-(total * counts[k] % n), k))[:total - sum(quota.values())]:
        quota[k] += 1
    return quota


def test_quotas_of_many_labels_with_equal_remainders(spark):
    counts = {f"l{k:04d}": 2 + k % 7 * (k % 3) for k in range(3000)}
    table = spark.createDataFrame(list(counts.items()), "_g string, _c long")
    n = sum(counts.values())
    for total in (n * 2 // 5, 3000, 3001, n - 3000):
        assert dict(ev.largest_remainder(table, n, total).collect()) == shares(counts, total)


def test_catalog_split_needs_two_rows_per_label(spark):
    with pytest.raises(ValueError):
        ev.split(_labelled(spark, {"a": 3, "b": 1}), stratify=True)


def test_metrics_from_confusion(spark):
    preds = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")],
                                  "expected_label string, predicted_label string")
    conf = ev.confusion_matrix(ev.pair_counts(preds), spark.createDataFrame([("a",), ("b",), ("c",)], "label string"))
    assert conf.count() == 9 and conf.agg(F.sum("pair_count")).first()[0] == 4
    rep = {r["label"]: r for r in ev.classification_report(conf).collect()}
    assert rep["a"]["precision"] == 1.0 and rep["a"]["recall"] == 0.5
    assert rep["c"]["f1_score"] == 0.0 and rep["macro avg"]["support"] == 4
    facts = {"sample_count": 10, "train_count": 6, "test_count": 4, "label_count": 3, "test_size": 0.4,
             "random_state": 42}
    s = ev.summary(conf, facts).first()
    assert s["accuracy"] == 0.5
    pairs = ev.confusing_pairs(conf).collect()
    assert [(p["expected_label"], p["predicted_label"]) for p in pairs] == [("a", "b"), ("c", "b")]


def test_generation_is_seeded_balanced_and_drawn_from_pools(spark, small_dir):
    templates = read_table(spark, small_dir, "field_templates")
    a = generate_training_fields(templates, 3, 2, seed=42)
    b = generate_training_fields(templates, 3, 2, seed=42)
    assert sorted(a.collect()) == sorted(b.collect())
    n_templates = templates.count()
    assert a.count() == 3 * n_templates
    counts = {r["label"]: r["c"] for r in a.groupBy("label").agg(F.count("*").alias("c")).collect()}
    assert set(counts.values()) == {3} and len(counts) == n_templates
    assert a.where(F.exists("samples", lambda s: s == "")).count() == 0
    assert a.where(F.size("samples") != 2).count() == 0
    pools = templates.select(F.col("template_label").alias("label"), "column_names")
    joined = a.select("label", "column_name").join(pools, "label")
    assert joined.where(~F.array_contains("column_names", F.col("column_name"))).count() == 0
    c = generate_training_fields(templates, 3, 2, seed=43)
    assert sorted(c.collect()) != sorted(a.collect())
    with pytest.raises(ValueError):
        generate_training_fields(templates, 0, 2)
