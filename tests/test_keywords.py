"""The keyword index against plain searches, and catalogs a hundred times as large."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from fieldgrade.operators.classify import catalog_boosts
from fieldgrade.operators.keywords import KeywordIndex
from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.rules import add_rule_matches
from fieldgrade.plans import jobs


def test_finds_what_a_plain_search_finds():
    draw = random.Random(3)
    word = lambda n: "".join(draw.choice("ab1_证 ") for _ in range(n))
    entries = [(word(draw.randrange(1, 5)), k, k % 2 == 0) for k in range(120)]
    index = KeywordIndex(entries)
    for _ in range(500):
        text = word(draw.randrange(0, 30))
        want = {k for keyword, k, whole in entries
                if (re.search(f"(^|[^A-Za-z0-9]){re.escape(keyword)}([^A-Za-z0-9]|$)", text) if whole else keyword in text)}
        assert index.find(text) == want
    assert KeywordIndex([]).find("anything") == set()


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return detect_patterns(jobs.normalize_fields(spark, small_dir), jobs._detectors(spark, small_dir)).cache()


def test_a_hundred_times_as_many_rules_find_the_same(spark, small_dir, records):
    rules = jobs._rules(spark, small_dir)
    # Invented keywords that no record holds.
    more = [replace(r, rule_id=f"{r.rule_id}-{k}", keywords=tuple(f"{w}{k}zq" for w in r.keywords), regex_features=()) for k in range(1, 100) for r in rules]
    few, many = ({r.record_id: r.matches for r in add_rule_matches(records, catalog).select("record_id", "matches").collect()} for catalog in (rules, more + rules))
    assert few == many and any(few.values())


def test_a_hundred_times_as_many_policies_boost_the_same(spark, small_dir, records):
    policies, detectors = jobs._policies(spark, small_dir), jobs._detectors(spark, small_dir)
    more = [replace(p, label_id=f"{p.label_id}-{k}", keywords=tuple(f"{w}{k}zq" for w in p.keywords)) for k in range(1, 100) for p in policies]
    few, many = (sorted(catalog_boosts(records, catalog, detectors).collect()) for catalog in (policies, policies + more))
    assert few == many and few
