"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from fieldgrade.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, block long, n_shingles string"


def expected(rows):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return {(i, len(s), name[i]) for i, s in sets.items()}


def corpus(seed=1):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows, passage = [], [word() for _ in range(60)]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([4, 5, 30, 80, 200]))]
        for _ in range(draw.choice([1, 2, 12])):
            text = list(base)
            for _ in range(draw.randrange(0, 3)):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows) * 3 + 7, draw.choice([" ", "\n", "  "]).join(text), 1, "x"))
    for _ in range(20):
        rows.append((len(rows) * 3 + 7, " ".join([word() for _ in range(70)] + passage), 1, "x"))
    draw.shuffle(rows)
    return rows + [(1, None, None, None), (2, "", None, None), (3, " \t\n", None, None), (4, "One", 2, None), (5, "oNE", 3, None),
                   (6, "word " * 3000, None, None), (2000, "word " * 9, None, None)]


@pytest.mark.parametrize("slice_shingles", [4_000_000, 600])
def test_components_match_all_pairs(spark, slice_shingles):
    rows = corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), slice_shingles=slice_shingles)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    rows = [(1, text, 1, ""), (1, text, 1, ""), (9, text, 1, ""), (None, text, 1, "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 4, 1), (9, 4, 1)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
