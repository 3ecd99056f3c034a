"""Detectors, profiles, tokens, feature text and evidence on invented fields."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from fieldgrade.functions.text import search_pattern
from fieldgrade.operators import features as feat
from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.profiling import profile_samples
from fieldgrade.plans.analysis import enrich
from fieldgrade.sources.catalogs import load_detectors
from fieldgrade.sources.tables import read_table
from tests.helpers import fields, one


@pytest.fixture(scope="module")
def detectors(spark, small_dir):
    return load_detectors(read_table(spark, small_dir, "detectors"))


def test_masked_phone_fires(spark, detectors):
    f = detect_patterns(fields(spark, [{"table_name": "member", "column_name": "contact",
                                        "sample_values": "138****1234"}]), detectors)
    assert "mobile_phone" in one(f, "patterns")


def test_borders_are_looked_at_and_found_in_the_same_texts(spark):
    patterns = ["(^|[^0-9])1[0-9]?([^0-9]|$)", "(^|[^0-9A-Za-z_])[a-c]*([^0-9A-Za-z_]|$)", "(^|[^0-9])a|b([^0-9]|$)",
                r"(^|[^a])(b)\2", "(^|[^0-9])*1", r"1\([^0-9]|$)"]
    quick = [search_pattern(p) for p in patterns]
    assert quick[:3] == ["(?<![0-9])1[0-9]?(?![0-9])", "(?<![0-9A-Za-z_])[a-c]*(?![0-9A-Za-z_])", "(?<![0-9])a|b(?![0-9])"] and quick[3:] == patterns[3:]
    texts = ["".join(t) for n in range(5) for t in product("1ab \n", repeat=n)] + ["😀1😀", "1年", "年a", "11\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for slow, fast in zip(patterns[:3], quick[:3], strict=True):
        assert rows.where(F.col("text").rlike(slow) != F.col("text").rlike(fast)).count() == 0


def test_amount_never_fires_on_joined_text(spark, detectors):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_value": "12.50"}])
    assert one(detect_patterns(f, detectors), "patterns") == []
    assert one(profile_samples(f, detectors), "regex_match_ratios") == {"amount": 1.0}


def test_eighteen_digits_fire_three_detectors(spark, detectors):
    # made-up identity number for the test
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_value": "110105199001011234"}])
    hits = one(detect_patterns(f, detectors), "patterns")
    assert {"id_number", "bank_card", "social_credit_code"} <= set(hits)


def test_profile_of_three_samples(spark, detectors):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": "13700002222|15900003333|abc"}])
    p = profile_samples(f, detectors).first()
    assert (p["sample_count"], p["avg_length"], p["length_bucket"]) == (3, 8.33, "len_medium")
    assert (p["numeric_ratio"], p["unique_ratio"], p["high_unique_ratio"]) == (0.6667, 1.0, True)
    assert p["regex_match_ratios"]["mobile_phone"] == 0.6667
    assert p["regex_match_ratios"]["amount"] == 0.6667


def test_no_samples_profile_and_tokens(spark, detectors):
    f = enrich(fields(spark, [{"table_name": "t", "column_name": "c"}]), detectors)
    r = f.first()
    assert r["profile"]["sample_count"] == 0 and r["profile"]["length_bucket"] == "len_empty"
    assert "sample_count_0 len_empty" in r["feature_text"]


def test_identifier_parts(spark):
    f = fields(spark, [{"table_name": "user_home_address", "column_name": "homeAddr2Line"},
                       {"table_name": "t", "column_name": "HTTPServer"}])
    toks = {r["record_id"]: r["tokens"] for r in feat.tokenize_metadata(f).collect()}
    assert toks[1][:4] == ["table_user_home_address", "table_user", "table_home", "table_address"]
    assert ["column_homeaddr2line", "column_home", "column_addr2", "column_line"] == toks[1][4:8]
    assert "column_httpserver" in toks[2] and "column_http" not in toks[2]


@pytest.mark.parametrize("dtype,expected", [("DECIMAL(10,2)", ["raw_type_decimal", "type_decimal"]),
                                             ("datetime", ["raw_type_datetime", "type_date"]),
                                             ("", [])])
def test_type_tokens(spark, dtype, expected):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "data_type": dtype}])
    toks = one(feat.tokenize_metadata(f), "tokens")
    assert [t for t in toks if "type" in t] == expected


def test_secret_column_features_hold_no_sample(spark, detectors):
    # made-up credential value for the test
    f = enrich(fields(spark, [{"table_name": "app_config", "column_name": "client_secret",
                               "sample_value": "sk-test-0000aaaabbbb"}]), detectors)
    r = f.first()
    assert "column_client_secret" in r["feature_text"] and "regex_secret_token" in r["feature_text"]
    assert "sk-test-0000aaaabbbb" not in r["feature_text"]


def test_id_sample_not_in_features_but_in_evidence(spark, detectors):
    # made-up identity number for the test
    f = enrich(fields(spark, [{"table_name": "cert", "column_name": "cert_code",
                               "sample_value": "110105199001011234"}]), detectors)
    r = f.first()
    assert "regex_id_number" in r["feature_text"] and "110105199001011234" not in r["feature_text"]
    assert "身份证号格式" in r["evidence"]
    assert r["evidence"] == sorted(r["evidence"])


def test_weighted_regex_tokens_repeat(spark, detectors):
    f = enrich(fields(spark, [{"table_name": "t", "column_name": "c", "sample_value": "a@b.com"}]), detectors)
    text = f.first()["feature_text"]
    weight = {d.name: d.weight for d in detectors}["email"]
    assert text.split().count("regex_email") == weight
    assert text.split().count("sample_regex_email") == 3


def test_approximate_profile_is_close_and_exact_for_small_columns(spark, mid_dir):
    from fieldgrade.plans import jobs
    exact = {r["column_uid"]: r for r in jobs.profile_columns(spark, mid_dir).collect()}
    approx = jobs.approx_profile_columns(spark, mid_dir).collect()
    assert len(approx) == len(exact)
    for a in approx:
        e = exact[a["column_uid"]]
        assert a["value_count"] == e["value_count"] and a["max_length"] == e["max_length"]
        distinct = round(e["unique_ratio"] * e["value_count"])
        assert a["approx_distinct"] <= a["value_count"]
        if e["value_count"] < 100:
            assert a["approx_distinct"] == distinct
        else:
            assert abs(a["approx_distinct"] - distinct) <= 0.15 * max(distinct, 1)
