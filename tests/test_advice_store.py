"""Replies survive failed, late and broken-off calls. All prompts and replies here are made up for the tests."""

from __future__ import annotations

import os
import time

import pytest

from fieldgrade.operators.advice import advise_fields, ask_advisor, call_advisor, stored_replies
from fieldgrade.plans import jobs


class Asked:
    """An advisor that notes each call in a folder, so that calls made in other processes count."""

    def __init__(self, folder, behave=lambda prompt: f"reply to {prompt}"):
        os.makedirs(folder)
        self.folder, self.behave = str(folder), behave

    def __call__(self, prompt):
        with open(os.path.join(self.folder, prompt), "a") as log:
            log.write("x")
        return self.behave(prompt)

    def calls(self) -> dict[str, int]:
        return {name: os.path.getsize(os.path.join(self.folder, name)) for name in os.listdir(self.folder)}


def hang_on(name):
    return lambda prompt: time.sleep(60) if prompt == name else f"reply to {prompt}"


def requests(spark, n):
    """Two records for each of ``n`` prompts."""
    return spark.createDataFrame([(k, f"p{k % n}") for k in range(2 * n)], "record_id long, prompt string")


def test_one_late_call_among_400_loses_no_other_reply(spark, tmp_path):
    store, first = str(tmp_path / "store"), Asked(tmp_path / "first", hang_on("p7"))
    rows = advise_fields(requests(spark, 400), first, store, seconds=2).collect()
    assert len(rows) == 800 and set(first.calls().values()) == {1} and len(first.calls()) == 400
    late = [r for r in rows if r.error]
    assert {r.prompt for r in late} == {"p7"} and all(r.reply_text is None and "2 seconds" in r.error for r in late)
    second = Asked(tmp_path / "second")
    rows = advise_fields(requests(spark, 400), second, store).collect()
    assert second.calls() == {"p7": 1}
    assert all(r.reply_text == f"reply to {r.prompt}" and r.error is None and r.calls == (2 if r.prompt == "p7" else 1) for r in rows)


def test_a_job_that_stops_keeps_the_replies_of_finished_tasks(spark, tmp_path):
    store = str(tmp_path / "store")

    def crash(prompt):
        """Takes its whole process down, after the other tasks had time to end."""
        if prompt == "p3":
            time.sleep(8)
            os._exit(1)
        return "fine"

    with pytest.raises(Exception):
        ask_advisor(requests(spark, 40), Asked(tmp_path / "first", crash), store, task_prompts=5)
    kept = stored_replies(spark, store).count()
    assert 20 <= kept < 40
    second = Asked(tmp_path / "second")
    ask_advisor(requests(spark, 40), second, store)
    assert len(second.calls()) == 40 - kept and stored_replies(spark, store).where("error is null").count() == 40


def test_no_reply_is_an_answer_and_an_exception_is_not(spark, tmp_path):
    store = str(tmp_path / "store")

    def behave(prompt):
        if prompt == "p1":
            raise ConnectionError("out of reach")
        return None if prompt == "p2" else "fine"

    rows = {r.prompt: r for r in advise_fields(requests(spark, 4), Asked(tmp_path / "first", behave), store).collect()}
    assert rows["p1"].error == "ConnectionError: out of reach" and rows["p2"].error is None and rows["p2"].reply_text is None
    second = Asked(tmp_path / "second")
    ask_advisor(requests(spark, 4), second, store)
    assert second.calls() == {"p1": 1}


def test_slow_calls_run_side_by_side():
    start = time.monotonic()
    answers = list(call_advisor(lambda prompt: time.sleep(0.2) or prompt, [str(k) for k in range(32)], open_calls=16))
    assert sorted(answers) == sorted((k, str(k), None) for k in range(32)) and time.monotonic() - start < 2


def test_requests_are_distinct_and_serve_every_record(spark, mid_dir):
    rows = jobs.advisor_requests(spark, mid_dir).collect()
    assert len({r.prompt for r in rows}) == len({r.request_id for r in rows}) == len(rows)
    assert sum(r.records for r in rows) == jobs.normalize_fields(spark, mid_dir).count() > len(rows)
