"""Reviews of the estate against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fieldgrade.operators.model import Model
from fieldgrade.plans import jobs, reviews

RANK = {None: -1, "L1": 1, "L2": 2, "L3": 3, "L4": 4}


def key(row):
    return row["database_name"], row["table_name"], row["column_name"]


@pytest.fixture(scope="module")
def levels(spark, mid_dir):
    return {r["record_id"]: r for r in reviews.rule_levels(spark, mid_dir).collect()}


def test_label_conflicts_are_fields_with_two_labels(spark, mid_dir):
    fields = [r for r in jobs.normalize_fields(spark, mid_dir).collect() if r["label"]]
    of = defaultdict(Counter)
    for r in fields:
        of[key(r)][r["label"]] += 1
    want = {(k, label): n for k, labels in of.items() if len(labels) > 1 for label, n in labels.items()}
    assert want and {(key(r), r["label"]): r["record_count"] for r in reviews.steward_label_conflicts(spark, mid_dir).collect()} == want


def test_changes_follow_scan_order(spark, mid_dir, levels):
    of = defaultdict(list)
    for r in sorted(levels.values(), key=lambda r: (r["scanned_at"], r["record_id"])):
        of[key(r)].append(r)
    want = {}
    for seen in of.values():
        for a, b in zip(seen, seen[1:]):
            if RANK.get(a["rule_level"], 0) != RANK.get(b["rule_level"], 0):
                new = [x for x in dict.fromkeys(b["matched_rules"]) if x not in a["matched_rules"]]
                want[b["record_id"]] = (a["record_id"], a["rule_level"], b["rule_level"], new)
    got = {r["record_id"]: (r["previous_record_id"], r["previous_level"], r["level"], r["new_rules"])
           for r in reviews.sensitivity_changes(spark, mid_dir).collect()}
    assert want and got == want


def test_value_counts_cover_every_cell_once(spark, small_dir):
    cells = {(r["column_uid"], r["row_no"]): r["cell_value"] for r in pq.read_table(os.path.join(small_dir, "cell_values.parquet")).to_pylist()}
    want = Counter((uid, value) for (uid, _), value in cells.items() if value)
    assert {(r["column_uid"], r["cell_value"]): r["cell_count"] for r in reviews.column_value_counts(spark, small_dir).collect()} == want


def test_scorecard_counts_each_reply_once(spark, mid_dir, levels):
    model = {r["reply_id"]: r["model_name"] for r in pq.read_table(os.path.join(mid_dir, "advisor_replies.parquet")).to_pylist()}
    want = defaultdict(Counter)
    for r in jobs.normalize_advice(spark, mid_dir).collect():
        if r["record_id"] in levels:
            rule = levels[r["record_id"]]["rule_level"]
            gap = RANK.get(r["level"], 0) - RANK.get(rule, 0)
            outcome = ("unusable" if not r["parse_ok"] else "no_rule" if rule is None
                       else "below_rule" if gap < 0 else "above_rule" if gap else "same_as_rule")
            want[model[r["reply_id"]]][outcome] += 1
    got = {r["model_name"]: r for r in reviews.advisor_scorecard(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for name, counts in want.items():
        assert {k: got[name][k] for k in counts} == counts and got[name]["replies"] == sum(counts.values())


def test_hidden_columns_rank_above_their_scan(spark, mid_dir):
    rows = reviews.hidden_sensitive_columns(spark, mid_dir).collect()
    ratios = {(r["column_uid"], r["detector_name"]): r["match_count"] for r in jobs.pattern_match_ratios(spark, mid_dir).collect()}
    scan = {r["column_uid"]: r["level"] for r in jobs.warehouse_sensitivity_scan(spark, mid_dir).collect()}
    implied = reviews.implied_levels(spark, mid_dir)
    want = {k for k in ratios if k[1] in implied and RANK[implied[k[1]]] > RANK.get(scan[k[0]], 0)}
    assert want and {(r["column_uid"], r["detector_name"]) for r in rows} == want
    assert all(r["match_count"] == ratios[r["column_uid"], r["detector_name"]] for r in rows)


def test_aliases_only_add_rules(spark, mid_dir, levels):
    rows = reviews.pattern_alias_impact(spark, mid_dir).collect()
    want = {k for k, r in levels.items() if {"secret_token", "id_number"} & set(r["patterns"])}
    assert want and {r["record_id"] for r in rows} == want
    assert all(r["raised"] == (levels[r["record_id"]]["rule_level"] != "L4") for r in rows)
    assert any(r["added_rules"] for r in rows)
    assert reviews.pattern_alias_impact(spark, mid_dir, {}).count() == 0


def test_lint_finds_keywords_inside_words(spark, mid_dir):
    rows = reviews.rule_catalog_lint(spark, mid_dir).collect()
    assert {r["item"] for r in rows if r["issue"] == "unknown_detector"} == set(reviews.PATTERN_ALIASES)
    inside = [r for r in rows if r["issue"] == "keyword_inside_word"]
    assert inside
    for r in inside:
        at = r["example"].index(r["item"])
        around = r["example"][max(0, at - 1):at] + r["example"][at + len(r["item"]):][:1]
        assert any(c.isascii() and c.isalnum() for c in around)
    assert len({(r["ordinal"], r["issue"], r["item"]) for r in rows}) == len(rows)


def test_each_prompt_is_asked_once_and_an_unusable_reply_needs_review(spark, small_dir, tmp_path):
    log = str(tmp_path)

    def advisor(prompt):  # made-up replies: every field is L4, or nonsense where the prompt's length is odd
        with open(os.path.join(log, hashlib.sha256(prompt.encode()).hexdigest()), "a") as f:
            f.write("x")
        return '{"level": "L4", "confidence": 0.9}' if len(prompt) % 2 else "no idea"

    advised = reviews.analyze_with_advisor(spark, small_dir, advisor)
    rows, again = advised.collect(), advised.count()
    assert {os.path.getsize(os.path.join(log, f)) for f in os.listdir(log)} == {1}
    assert len(rows) == again == jobs.normalize_fields(spark, small_dir).count() >= len(os.listdir(log))
    for r in rows:
        assert (r["level"], r["grading_source"]) == ("L4", "rule+llm") if r["parse_ok"] else r["requires_review"] and r["grading_source"] == "rule"


def test_an_unfinished_model_is_not_used(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "2" / "vocab"))
    assert Model.newest(spark, str(tmp_path)) is None
    spark.range(1).write.parquet(str(tmp_path / "1" / "params"))
    assert Model.newest(spark, str(tmp_path)) == str(tmp_path / "1")
