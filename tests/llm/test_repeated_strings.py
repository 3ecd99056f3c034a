"""Repeated byte strings against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

from fieldgrade.llm.repeated_strings import remove_repeats

SCHEMA = "doc_id long, text string, places int, starts string"


def expected(rows, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = set()
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((i, len(t), runs, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return out


def test_removed_bytes_match_all_strings(spark):
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdé ", k=n))
    shared = [letters(n) for n in (19, 20, 21, 90, 400)]
    rows = [(k, "".join([letters(draw.randrange(60)), *draw.sample(shared, 2), letters(draw.randrange(60))]), 1, "") for k in range(30)]
    rows += [(100, "ab" * 300, 1, ""), (101, "x" * 21, 1, ""), (102, None, None, None), (103, "", 1, ""), (104, shared[4], 1, ""), (105, shared[4], 1, ""),
             (106, letters(60_000), 1, ""), (107, letters(20), 1, ""), (None, shared[3], 1, ""), (102, None, None, None)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), 20).collect()
    assert {(r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in got} == expected(rows, 20) and len(got) == len(rows) - 2
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
