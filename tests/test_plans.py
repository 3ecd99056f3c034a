"""Physical plan checks: work stays in the JVM, catalogs are not joined row by row, scans are pruned."""

from __future__ import annotations

import pytest

from fieldgrade.plans import jobs, reviews
from fieldgrade.sources import inventory
from fieldgrade.sources.inventory import normalize_fields


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("name", "lookups"), [
    ("warehouse_sensitivity_scan", 1), ("match_risk_rules", 1), ("aggregate_findings", 1), ("grade_labelled_fields", 1), ("catalog_boosts", 1),
    ("profile_columns", 0), ("pattern_match_ratios", 0), ("normalize_advice", 0), ("build_features", 0)])
def test_python_only_looks_up_keywords_and_no_nested_loop_join(spark, small_dir, name, lookups):
    """Keywords of a catalog are looked up once, in Arrow batches; everything else stays in the JVM."""
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert plan.count("ArrowEvalPython") == lookups
    for bad in ("BatchEvalPython", "MapInArrow", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (name, bad)


def test_cell_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.profile_columns(spark, small_dir))
    cell_scans = [line for line in plan.split("\n") if "cell_values" in line and "FileScan" in line]
    assert cell_scans and all("harvested_at" not in line for line in cell_scans)


def test_first_cells_limit_before_shuffle(spark, small_dir):
    plan = _plan(jobs.harvest_fields(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_policy_lookup_is_broadcast(spark, small_dir):
    plan = _plan(jobs.apply_label_policy(spark, small_dir))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["profile_columns", "approx_profile_columns", "normalize_fields"])
def test_repeats_are_removed_by_hash(spark, small_dir, name):
    assert "SortAggregate" not in _plan(getattr(jobs, name)(spark, small_dir))


def _operators(node) -> list[str]:
    """The names of a physical operator and all below it, subqueries left out."""
    children = node.children()
    return [node.nodeName(), *(name for k in range(children.size()) for name in _operators(children.apply(k)))]


def test_only_ids_and_repeated_rows_are_shuffled(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/field_records.parquet").repartition(8).write.parquet(str(tmp_path / "parts"))
    fields = normalize_fields(spark.read.parquet(str(tmp_path / "parts")))
    union = fields._jdf.queryExecution().sparkPlan()
    assert union.nodeName() == "Union"
    once, repeated = (_operators(union.children().apply(k)) for k in (0, 1))
    assert "Exchange" not in once and "Filter" in once and "Exchange" in repeated
    assert fields.count() == fields.distinct().count() == fields.select("record_id").distinct().count()


def test_repeats_are_found_whatever_the_filter_says(spark, monkeypatch):
    """With a filter of 64 bits almost every row seems repeated."""
    monkeypatch.setattr(inventory, "FILTER_BITS", 64)
    rows = [(k, f"row {k}") for k in range(500)] + [(k, f"row {k}") for k in range(0, 500, 3)] + [(None, "x"), (None, "x")]
    kept = inventory.distinct_observations(spark.createDataFrame(rows, "record_id long, text string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, set(rows)))


def test_alias_review_searches_texts_once(spark, small_dir):
    """The condition on detector hits reads stored hits instead of searching every text again."""
    assert "RLIKE" not in reviews.pattern_alias_impact(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
