"""End-to-end analysis laws on the smallest data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldgrade.plans import analysis, jobs


def test_report_rows_levels_and_no_raw_samples(spark, small_dir):
    report = jobs.analyze_fields(spark, small_dir, retrain=True)
    rows = report.collect()
    valid = jobs.normalize_fields(spark, small_dir)
    assert len(rows) == valid.count() == len({r["record_id"] for r in rows})
    assert all(r["sample_value"] == "" for r in rows)
    samples = {s for r in valid.select(F.explode("samples").alias("s")).collect() for s in [r["s"]] if len(s) >= 8}
    text_cols = [c for c in report.columns if c not in ("sample_value", "record_id")]
    for r in rows:
        blob = " ".join(str(r[c]) for c in text_cols)
        leaked = [s for s in samples if s in blob and s not in " ".join(
            str(r[c]) for c in ("table_name", "table_comment", "column_name", "column_comment", "data_type",
                                "business_context", "evidence_features", "reason"))]
        assert not leaked, (r["record_id"], leaked[:3])
    rank = {"L1": 1, "L2": 2, "L3": 3, "L4": 4}
    scan = {r["record_id"]: r["rule_level"] for r in jobs.aggregate_findings(spark, small_dir).collect()}
    for r in rows:
        if scan[r["record_id"]] is not None:
            assert rank.get(r["level"], 0) >= rank.get(scan[r["record_id"]], 0)
        assert r["grading_source"] == "rule"
        assert not r["requires_review"] or r["grading_confidence"] <= 0.5
    s = analysis.summarize_report(report).first()
    assert s["total_fields"] == len(rows)
    assert s["l1_fields"] + s["l2_fields"] + s["l3_fields"] + s["l4_fields"] <= s["total_fields"]
    assert s["sensitive_fields"] == s["l3_fields"] + s["l4_fields"]
