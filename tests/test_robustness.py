"""Dirty JSON, late rows, changed catalogs and rare labels; and jobs that train, checked for quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fieldgrade.operators.advice import normalize_advice
from fieldgrade.operators.evaluation import classification_report, split
from fieldgrade.plans import jobs
from fieldgrade.plans.inventory import merge_scans
from fieldgrade.session import work_path
from fieldgrade.sources.files import read_fields_csv, read_fields_json
from fieldgrade.sources.harvest import cell_text
from fieldgrade.sources.inventory import normalize_fields
from tests.helpers import fields


def test_only_whole_json_arrays_are_json(spark):
    texts = {'["a"]|["b"]': ['["a"]', '["b"]'], "['a', 'b']": ["['a', 'b']"], '["a","b|c"]': ["a", "b|c"], '["a"],["b"]': ['["a"],["b"]'],
             "[1, 2.5]": ["1", "2.5"], "[]": [], '["a"': ['["a"'], '["a"]]': ['["a"]]']}
    rows = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": t} for t in texts])
    assert [r.samples for r in rows.orderBy("record_id").collect()] == list(texts.values())


def test_only_whole_json_objects_are_advice(spark):
    usable = {'{"level":"L3"} or maybe {"level":"L4"}': False, '{"level":"L3"}, {"level":"L4"}': False, 'Sure: {"level":"L3"} ok': True,
              '{"level":"L3"': False, "[1]": False, "": False}
    replies = spark.createDataFrame([(k, k, t) for k, t in enumerate(usable)], "reply_id long, record_id long, reply_text string")
    assert [r.parse_ok for r in normalize_advice(replies).orderBy("reply_id").collect()] == list(usable.values())


def test_json_inventory_keeps_its_samples(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"record_id": "1", "table_name": "t", "column_name": "c", "samples": ["x", "", "y|z"]}]')
    assert normalize_fields(read_fields_json(spark, str(tmp_path))).first().samples == ["x", "y|z"]


def test_csv_header_rules(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿table_name,column_name\nt,007\n", encoding="utf-8")
    assert read_fields_csv(spark, str(tmp_path)).first().column_name == "007"
    (tmp_path / "b.csv").write_text("column_name,table_name\nc,t\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_fields_csv(spark, str(tmp_path)).collect()
    (tmp_path / "one").mkdir()
    (tmp_path / "one/c.csv").write_text("table_name\nt\n")
    with pytest.raises(ValueError, match="column_name"):
        read_fields_csv(spark, str(tmp_path / "one"))


def test_numbers_are_written_without_exponent(spark):
    values = [1e30, 1e-14, 0.1, -2.5e-7, 12345678.9, 1.0, 123456789012345680.0, -1e7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(cell_text(F.col("x"), df.schema["x"].dataType)).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
    assert texts[:4] == ["1" + "0" * 30 + ".0", "0.00000000000001", "0.1", "-0.00000025"]


def test_late_rows_of_known_scans_are_merged(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/field_records.parquet")
    halves = [raw.where(F.col("record_id") % 2 == k) for k in (0, 1)]
    typed = lambda df: normalize_fields(df, keep=("database_name", "scan_id", "scanned_at"))
    whole = sorted(merge_scans(spark, typed(raw), work_path(spark, "whole")).collect(), key=repr)
    for order in (halves, halves[::-1], [halves[0], halves[0], halves[1]]):
        root = work_path(spark, "halves")
        for half in order:
            merged = merge_scans(spark, typed(half), root)
        assert sorted(merged.collect(), key=repr) == whole


def test_strict_split_fails_on_small_parts(spark):
    rows = [(k, f"label{k % 11}") for k in range(22)]
    labelled = spark.createDataFrame(rows, "record_id long, label string")
    with pytest.raises(ValueError, match="each part"):
        split(labelled, stratify=True)
    parts, facts = split(labelled)
    assert facts["test_count"] == parts.where("is_test").count() == 11


def test_changed_detectors_change_the_result(spark, small_dir, tmp_path):
    before = jobs.pattern_match_ratios(spark, small_dir).select("detector_name").distinct().count()
    spark.read.parquet(f"{small_dir}/cell_values.parquet").write.parquet(str(tmp_path / "cell_values.parquet"))
    spark.read.parquet(f"{small_dir}/detectors.parquet").limit(1).write.parquet(str(tmp_path / "detectors.parquet"))
    assert before > 1 and jobs.pattern_match_ratios(spark, str(tmp_path)).select("detector_name").distinct().count() == 1


def test_report_scores_by_hand(spark):
    counts = [("a", "a", 3), ("a", "b", 1), ("b", "a", 2), ("b", "b", 4)]
    rows = {r.label: r for r in classification_report(spark.createDataFrame(counts, "expected_label string, predicted_label string, pair_count long")).collect()}
    assert (rows["a"].precision, rows["a"].recall, rows["a"].support) == (0.6, 0.75, 4)
    assert math.isclose(rows["a"].f1_score, 2 / 3) and math.isclose(rows["b"].f1_score, 8 / 11)
    assert math.isclose(rows["macro avg"].f1_score, (2 / 3 + 8 / 11) / 2) and math.isclose(rows["weighted avg"].f1_score, (4 * 2 / 3 + 6 * 8 / 11) / 10)


def test_holdout_sheet_and_accuracy(spark, mid_dir):
    sheet = jobs.holdout_predictions(spark, mid_dir).cache()
    right = sheet.where("is_correct").count() / sheet.count()
    assert right >= 0.70
    of = {r.label_id: r.category for r in jobs.load_label_catalog(spark, mid_dir).collect()}
    rows = sheet.collect()
    assert any(r.expected_label not in of for r in rows)
    for r in rows:
        assert (r.expected_category, r.predicted_category) == tuple(of.get(x, of["unknown"]) for x in (r.expected_label, r.predicted_label))
    assert all(sheet.where(F.col(c) != "").count() for c in ("top_candidates", "evidence_features", "predicted_category", "expected_category"))
    pairs = {(r.expected_label, r.predicted_label): r["count"] for r in sheet.groupBy("expected_label", "predicted_label").count().collect()}
    matrix = {(r.expected_label, r.predicted_label): r.pair_count for r in jobs.confusion_matrix(spark, mid_dir).where("pair_count > 0").collect()}
    assert pairs == matrix
    wrong = sorted((-n, *p) for p, n in pairs.items() if p[0] != p[1])
    assert [(-r.pair_count, r.expected_label, r.predicted_label) for r in jobs.confusing_pairs(spark, mid_dir).orderBy("pair_rank").collect()] == wrong


def test_generated_training_reaches_its_target(spark, small_dir):
    rounds = jobs.train_until_target(spark, small_dir).orderBy("round_index").collect()
    assert len(rounds) <= 3 and rounds[-1].validation_accuracy >= 0.70 and sum(r.is_best for r in rounds) == 1
    assert {r.train_rows for r in jobs.train_generated_once(spark, small_dir).collect()} == {60}
    accuracy = {r.label: r for r in jobs.per_label_accuracy(spark, small_dir).collect()}
    overall = accuracy.pop("__overall__")
    assert overall.total == sum(r.total for r in accuracy.values()) and overall.accuracy >= 0.70


def test_advice_never_lowers_a_level(spark, small_dir):
    alone = {r.record_id: r for r in jobs.analyze_fields(spark, small_dir).collect()}
    for r in jobs.analyze_fields_with_advice(spark, small_dir).collect():
        assert r.level >= alone[r.record_id].level and r.reason.startswith(alone[r.record_id].reason)
