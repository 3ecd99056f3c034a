"""Repair of conversations, against all edits tried one by one. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from fieldgrade.llm.conversations import cheapest_edits, conversation_digests, plan_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def tried_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, by trying all of them from the end."""

    @cache
    def best(at: int, done: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(roles) and re.fullmatch("(s?(ua)+)?", done) else []
        # No part of a cheapest repair inserts more than two turns in one place.
        if inserted < 3:
            ways += [add(2, "I", best(at, shorter(done + r), inserted + 1)) for r in "ua"]
        if at < len(roles):
            ways.append(add(3, "D", best(at + 1, done, 0)))
            if faults[at] not in "bd":
                cut = faults[at] == "t"
                ways.append(add(cut, "K", best(at + 1, shorter(done + roles[at]), 0)))
                ways += [add(2 + cut, "R", best(at + 1, shorter(done + r), 0)) for r in "ua"]
        return min(ways, default=(10**9, ""))

    def shorter(done: str) -> str:
        """An equivalent beginning; one that nothing can mend becomes x."""
        if not re.fullmatch("s?(ua)*u?", done):
            return "x"
        return re.sub("^(s?ua)(ua)+", r"\1", done)

    def add(cost: int, letter: str, rest: tuple[int, str]) -> tuple[int, str]:
        return cost + rest[0], letter + rest[1]

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(5)
    for n in range(400):
        size = draw.randrange(1, 9) if n < 380 else draw.randrange(60, 100)
        roles = [draw.choice(["s", "u", "a", "u", "a", " ", "x"]) for _ in range(size)]
        faults = [draw.choice("bdt---") for _ in range(size)]
        assert cheapest_edits(roles, faults) == tried_edits(roles, faults), (roles, faults)


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_edits(["u", "a", "a"] * 20_000, ["-", "t", "-"] * 20_000)
    assert cost == 20_000 * 3 and len(audit) >= 60_000


CASES = {
    1: ([(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Yes.")], "KKK", 0),
    2: ([(0, "user", "Hello?"), (1, "assistant", "Yes."), (1, "assistant", "Yes.")], "KKD", 3),
    3: ([(None, "user", "Hello?"), (4, "user", None), (7, None, "Well")], "KDR", 6),
    4: ([(0, "user", " \n")], "D", 3),
    5: ([(0, "user", "a" * 100_000 + ".")], "KI", 2),
}


@pytest.fixture(scope="module")
def damaged(spark):
    rows = [(conv, turn, role, text, "clash") for conv, (turns, _, _) in CASES.items() for turn, role, text in turns]
    return spark.createDataFrame([*rows, (None, 1, "user", "No conversation.", "")], SCHEMA).repartition(3)


def test_plans_name_faults_and_edits(damaged):
    plans = {r.conv_id: r for r in plan_repairs(damaged).collect()}
    assert {k: (r.audit, r.cost) for k, r in plans.items()} == {k: (audit, cost) for k, (_, audit, cost) in CASES.items()}
    assert plans[3].asDict() | {"audit": ""} == dict(conv_id=3, gaps=2, blank=1, duplicate=0, truncated=1, illegal=2, cost=6, audit="")
    assert (plans[2].duplicate, plans[2].illegal, plans[2].gaps) == (1, 1, 0)


def test_repaired_turns_and_their_digest(damaged):
    repaired = repair_conversations(damaged, plan_repairs(damaged))
    turns: dict[int, list] = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[3] == ["user:Hello?", "assistant:Well"]
    assert turns[5] == ["user:" + "a" * 100_000 + ".", "assistant:"]
    assert 4 not in turns
    digests = dict(conversation_digests(repaired).collect())
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in turns.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(empty).count() == repair_conversations(empty, plan_repairs(empty)).count() == 0
