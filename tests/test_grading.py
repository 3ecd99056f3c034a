"""Risk rules, catalog boosts, grading and the advice merge on invented fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldgrade.operators.advice import merge_grades, normalize_advice
from fieldgrade.operators.classify import catalog_boosts
from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.rules import add_rule_matches, explode_matches, findings_columns
from fieldgrade.sources.catalogs import (collect_policies, collect_rules, load_detectors, load_label_catalog,
                                         load_risk_rules)
from fieldgrade.sources.tables import read_table
from tests.helpers import fields


@pytest.fixture(scope="module")
def catalogs(spark, small_dir):
    detectors = load_detectors(read_table(spark, small_dir, "detectors"))
    rules_df = load_risk_rules(read_table(spark, small_dir, "risk_rules"))
    policy_df = load_label_catalog(read_table(spark, small_dir, "label_policies"))
    return detectors, collect_rules(rules_df), policy_df, collect_policies(policy_df)


def test_id_card_first_match_is_national_id_rule(spark, catalogs):
    detectors, rules, _, _ = catalogs
    m = explode_matches(add_rule_matches(detect_patterns(fields(spark, [
        {"table_name": "customer_profile", "column_name": "id_card_no"}]), detectors), rules))
    first = m.orderBy("match_rank").first()
    assert first["minimum_level"] == "L4" and "keyword:id_card" in first["matched_by"]


def test_substring_keywords_are_literal(spark, catalogs):
    detectors, rules, _, _ = catalogs
    f = detect_patterns(fields(spark, [{"table_name": "lineitem", "column_name": "l_shipdate"}]), detectors)
    plain = {r["rule_id"] for r in explode_matches(add_rule_matches(f, rules)).collect()}
    whole = {r["rule_id"] for r in explode_matches(add_rule_matches(f, rules, whole_token=True)).collect()}
    assert "SYS-01" in plain and "SYS-01" not in whole and whole <= plain


def test_phone_boost_adds_keywords_and_detector(spark, catalogs):
    # made-up phone number for the test
    detectors, _, _, policies = catalogs
    f = detect_patterns(fields(spark, [{"table_name": "member", "column_name": "phone", "column_comment": "手机号",
                                        "sample_value": "13800001111"}]), detectors)
    b = {r["label_id"]: r["boost"] for r in catalog_boosts(f, policies, detectors).collect()}
    # phone (token, 1.0) + 手机 (1.0) + 手机号 (1.3) + the phone detector boost
    det = dict(next(d.boosts for d in detectors if d.name == "mobile_phone"))["mobile_phone"]
    assert b["mobile_phone"] == pytest.approx(1.0 + 1.0 + 1.3 + det)


ADVICE_ROWS = [  # made-up model replies for the test
    (1, 10, '```json\n{"level": "l3", "confidence": 1.4, "requires_review": "False", "controls": "mask"}\n```'),
    (2, 10, 'Here: {"level": "L2", "confidence": 0.9, "requires_review": 0, "controls": ["a", "b"], "reason": "r"}'),
    (3, 11, '{"level": "L4", "confidence": 0.3'),
    (4, 12, None),
    (5, 13, '{"level": " L3", "requires_review": true}'),
]


def _advice(spark):
    import datetime as dt
    rows = [(rid, rec, dt.datetime(2026, 1, 1, 0, rid), txt) for rid, rec, txt in ADVICE_ROWS]
    df = spark.createDataFrame(rows, "reply_id bigint, record_id bigint, replied_at timestamp, reply_text string")
    return normalize_advice(df)


def test_normalize_advice(spark):
    a = {r["reply_id"]: r for r in _advice(spark).collect()}
    assert (a[1]["parse_ok"], a[1]["level"], a[1]["confidence"], a[1]["requires_review"], a[1]["controls"]) == \
        (True, "L3", 1.0, False, ["mask"])
    assert (a[2]["level"], a[2]["confidence"], a[2]["controls"], a[2]["reason"]) == ("L2", 0.9, ["a", "b"], "r")
    assert not a[3]["parse_ok"] and a[3]["error"] and a[3]["level"] is None
    assert not a[4]["parse_ok"]
    assert a[5]["level"] == "L2" and a[5]["requires_review"] and a[5]["confidence"] == 0.0


def test_advice_never_lowers_the_rule_level(spark):
    rule = spark.createDataFrame(
        [(10, "L4", 0.5, False, ["encrypt"], "rule"), (11, "L3", 0.8, False, [], "rule"),
         (13, "L1", 0.2, False, [], "rule"), (14, "L2", 1.0, False, [], "rule")],
        "record_id bigint, level string, confidence double, requires_review boolean, controls array<string>, "
        "source string")
    m = {r["record_id"]: r for r in merge_grades(rule, _advice(spark)).collect()}
    assert (m[10]["level"], m[10]["confidence"], m[10]["requires_review"], m[10]["source"]) == \
        ("L4", 0.9, True, "rule+llm")
    assert m[10]["controls"] == ["encrypt", "a", "b"]
    assert (m[11]["level"], m[11]["requires_review"], m[11]["source"]) == ("L3", True, "rule")
    assert (m[13]["level"], m[13]["source"]) == ("L2", "rule+llm")
    assert (m[14]["level"], m[14]["requires_review"], m[14]["source"]) == ("L2", False, "rule")


def _stub_advisor(prompt):
    """Made-up advisor: low, high and malformed replies chosen from the prompt text."""
    if "secret" in prompt:
        return '{"level": "L1", "confidence": 0.99, "requires_review": false}'
    if "phone" in prompt:
        return 'sure: {"level": "L4", "confidence": 0.7, "controls": "mask"}'
    return "{not json"


def test_advisor_payload_is_sample_free_and_floor_holds(spark, catalogs, small_dir, tmp_path):
    from fieldgrade.operators.advice import advise_fields, build_advisor_requests
    from fieldgrade.operators.model import train
    from fieldgrade.plans.analysis import classify_and_grade, enrich
    detectors, rules, policy_df, policies = catalogs
    rows = [  # made-up fields and sample values for the test
        {"table_name": "app", "column_name": "client_secret", "sample_value": "sk-zz99yy88xx77", "label_id": "auth_token"},
        {"table_name": "member", "column_name": "phone", "sample_value": "13912345678", "label_id": "mobile_phone"},
        {"table_name": "member", "column_name": "phone", "sample_value": "13912345678", "label_id": "mobile_phone"},
        {"table_name": "shop", "column_name": "remark", "sample_value": "hello there", "label_id": "unknown"},
    ]
    enriched = enrich(fields(spark, rows), detectors)
    model = train(spark, enriched.select("record_id", "label", "feature_text"), str(tmp_path / "m"))
    graded = classify_and_grade(enriched, model, policies, policy_df, rules, detectors)
    requests = build_advisor_requests(graded)
    payloads = " ".join(r["prompt"] for r in requests.collect())
    for sample in ("sk-zz99yy88xx77", "13912345678", "hello there"):
        assert sample not in payloads
    replies = advise_fields(requests, _stub_advisor, str(tmp_path / "replies"))
    assert replies.count() == 4
    import datetime as dt
    advice = normalize_advice(replies.select(F.monotonically_increasing_id().alias("reply_id"), "record_id",
                                             F.lit(dt.datetime(2026, 1, 1)).alias("replied_at"), "reply_text"))
    rule = graded.select("record_id", "level", F.col("grading_confidence").alias("confidence"), "requires_review",
                         F.col("grade_controls").alias("controls"), F.col("grading_source").alias("source"))
    merged = {r["record_id"]: r for r in merge_grades(rule, advice).collect()}
    before = {r["record_id"]: r for r in rule.collect()}
    rank = {"L1": 1, "L2": 2, "L3": 3, "L4": 4}
    for rec, m in merged.items():
        assert rank.get(m["level"], 0) >= rank.get(before[rec]["level"], 0)
    assert merged[1]["requires_review"] and merged[1]["level"] == before[1]["level"]   # low advice
    assert merged[2]["level"] == "L4" and merged[2]["source"] == "rule+llm"            # high advice
    assert merged[4]["requires_review"] and merged[4]["source"] == "rule"              # malformed reply


def test_unusable_replies_are_found_without_parsing_over_and_over(spark):
    replies = spark.createDataFrame([(1, 7, "not JSON"), (2, 7, '{"level": "L3"}'), (3, 8, "[1]")], "reply_id long, record_id long, reply_text string")
    unusable = normalize_advice(replies.repartition(2)).where("not parse_ok").select("reply_id", "error")
    plan = unusable._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") <= 3 and plan.count("reply_text") <= 15
    assert sorted(map(tuple, unusable.collect())) == [(1, "reply is not valid JSON"), (3, "reply is not a JSON object")]
