"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given to the wrong role.

A sound conversation is a system turn or none, then user and assistant in turn, ending with the
assistant. Edits lead to one: keep a turn (K, free), give it the role that is due (R, 2), delete it
(D, 3) or insert an empty turn of the role that is due (I, 2). Blank and repeated turns have to be
deleted; a turn that breaks off costs 1 more if it stays. Turns and the role reached so far span a
lattice, whose shortest path is found by the auction algorithm.

Turns are taken by ``turn`` (nulls first), then by role and text; a null role or text counts as one
space. Rows without ``conv_id`` are left out, since no result could refer to them. Other columns are
not read. A task sees one conversation after another: it holds a few dozen bytes of each turn to
plan the edits, and no more than one batch of texts to apply them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
ENDINGS = ".!?"
#: Turns whose lattice is settled at once; longer conversations go block by block, so that work grows with their length.
BLOCK = 32

#: What a conversation can have reached: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What follows each of them when the role that is due is added.
DUE = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Inserted turns that end a conversation from each of them.
CLOSING = (0, 2, 1, 0)
LEGAL = {"su", "ua", "au"}

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps``: turn numbers missing between the least and the greatest; ``blank``, ``duplicate``,
    ``truncated``: turns by their first fault; ``illegal``: neighbours whose roles cannot follow each
    other; ``cost`` and ``audit``: the cheapest edits, the least in ASCII order among equally cheap ones.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("last")
    return _by_conversation(_ordered(turns).select(*KEY, last), *KEY).mapInArrow(_plan, PLAN)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) of all conversations after the edits that ``plans`` holds for them.

    Rows of a conversation stand together and in order. One that loses all its turns has none.
    """
    edits = plans.select("conv_id", "audit")
    rows = _ordered(turns).unionByName(edits, allowMissingColumns=True)
    rows = _by_conversation(rows, "conv_id", F.col("audit").isNull(), *KEY[1:])
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(_repair, "conv_id long, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the ``role:text`` lines of each conversation that ``repair_conversations`` returned."""
    return repaired.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, sha256 string")


#: The order of turns. Texts follow each other by their first characters, and by checksum where those are equal.
KEY = ["conv_id", "turn", "role", "head", "sign"]


def _ordered(turns: DataFrame) -> DataFrame:
    whole = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return whole.withColumns({"head": F.left("text", F.lit(32)), "sign": F.md5("text")})


def _by_conversation(rows: DataFrame, *order) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterable[tuple], *names: str) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=list(names))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plans() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            numbers, seen, faults, roles = [], set(), [], []
            for _, number, role, _, sign, last in turns:
                if number is not None and (not numbers or numbers[-1] != number):
                    numbers.append(number)
                text = role, bytes.fromhex(sign)
                faults.append("b" if not last else "d" if text in seen else "t" if last not in ENDINGS else "-")
                roles.append(role[:1])
                seen.add(text)
            gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
            illegal = sum(a + b not in LEGAL for a, b in pairwise(roles))
            cost, audit = cheapest_edits(roles, faults)
            yield conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit

    return _batches(plans(), *(c.split()[0] for c in PLAN.split(", ")))


def cheapest_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and letters of the edits for turns with these role initials and faults (b, d, t or -)."""
    turns = [(r if r in ("s", "u", "a") else " ") + ("x" if f in "bd" else f) for r, f in zip(roles, faults)]
    ahead, blocks = tuple(2 * n for n in CLOSING), []
    for at in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        least = min(ahead)
        block = settle("".join(turns[at:at + BLOCK]), tuple(c - least for c in ahead))
        ahead = tuple(cost + least for cost, _, _ in block)
        blocks.append(block)
    state, audit = START, []
    for block in reversed(blocks):
        _, letters, state = block[state]
        audit.append(letters)
    return ahead[START], "".join(audit) + "I" * CLOSING[state]


@lru_cache(1 << 14)
def settle(turns: str, ahead: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """Cost, letters and end of the best way through some turns, from each of the four states before them.

    ``turns`` has two characters a turn, role initial and fault; ``ahead`` is what each state after them
    still costs. Every origin bids in turn: its path grows along arcs that are tight at the nodes'
    prices; where none is, the last node's price rises to its cheapest arc and the path steps back.
    Prices never exceed true costs, and an origin's is exact when its path arrives. All cheapest ways
    then consist of tight arcs, of which the least letters are followed.
    """
    goal = 2 * len(turns) + 4
    arcs = [_arcs(turns, node, ahead, goal) for node in range(goal)]
    price = [0] * (goal + 1)
    for origin in range(4):
        path = [origin]
        while path[-1] != goal:
            node = path[-1]
            cost, best = min((cost + price[to], to) for _, cost, to in arcs[node])
            if price[node] == cost:
                path.append(best)
            else:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
    return tuple((price[origin], *_trace(arcs, price, origin, goal)) for origin in range(4))


def _arcs(turns: str, node: int, ahead: tuple[int, ...], goal: int) -> list[tuple[str, int, int]]:
    """Letter, cost and end of each arc from a node, in order of letters; nodes are four states for each turn."""
    at, state = divmod(node, 4)
    if node >= goal - 4:
        return [("", ahead[state], goal)]
    role, fault = turns[2 * at:2 * at + 2]
    arcs = [("D", 3, node + 4), ("I", 2, 4 * at + DUE[state])]
    if fault != "x":
        if (state, role) in KEPT:
            arcs.append(("K", int(fault == "t"), 4 * at + 4 + KEPT[state, role]))
        arcs.append(("R", 2 + (fault == "t"), 4 * at + 4 + DUE[state]))
    return arcs


def _trace(arcs: list[list[tuple[str, int, int]]], price: list[int], origin: int, goal: int) -> tuple[str, int]:
    """The least letters along tight arcs from ``origin`` to ``goal``, and the last state on the way.

    Prices off the cheapest ways may be too low, so a tight arc can lead into a dead end; it is then left for good.
    """
    way, letters, dead = [origin], [], set()
    while True:
        node = way[-1]
        step = next(((letter, to) for letter, cost, to in arcs[node] if price[node] == cost + price[to] and to not in dead), None)
        if step is None:
            dead.add(way.pop())
            letters.pop()
        elif step[1] == goal:
            return "".join(letters), node % 4
        else:
            letters.append(step[0])
            way.append(step[1])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            audit = next(rows)[3]
            for place, (role, text) in enumerate(apply_edits(audit, ((role, text) for _, role, text, _ in rows))):
                yield conv_id, place, role, text

    return _batches(turns(), "conv_id", "place", "role", "text")


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits ``audit``."""
    last = ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        yield role, text
        last = role[:1]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for k, (_, role, text) in enumerate(turns):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(digests(), "conv_id", "sha256")
