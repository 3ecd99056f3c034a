"""Archives are read back through the index as they were written."""

from __future__ import annotations

import base64
import hashlib

from fieldgrade.llm.warc import CaptureIndex, archive_and_read, reversed_host_key, write_archives, write_index
from fieldgrade.session import work_path

SCHEMA = "page_id long, url string, html string, refers_to string, file int"


def pages():
    html = ["<p>é</p>", None, "", "\r\n\r\nWARC/1.1", "x" * 200_000, "<p>é</p>", "same", "same", "same"]
    urls = ["http://www.example.com/a?b=c", None, "http://b.example.com:80/", "not a url", "http://[bad", "http://a.example.com/\nx"]
    return [(k + 5, urls[k % 6], html[k % 9], "x", 1) for k in range(120)]


def test_round_trip_with_revisits(spark):
    rows = pages()
    got = archive_and_read(spark.createDataFrame([*rows, rows[0], (None, "u", "h", "", 0)], SCHEMA)).collect()
    first = {}
    for page, _, html, *_ in rows:
        first.setdefault(html or "", page)
    want = {(page, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
             "response" if first[html or ""] == page else "revisit", None if first[html or ""] == page else first[html or ""]) for page, _, html, *_ in rows}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert archive_and_read(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_payloads_stay_responses_and_missing_keys_are_not_found(spark):
    folder, rows = work_path(spark, "warc-test"), pages()
    captures = write_archives(spark.createDataFrame(rows, SCHEMA), folder, least_bytes=5)
    index = CaptureIndex(folder, write_index(captures, folder, block_lines=7))
    for r in captures.collect():
        assert index.find(r.key, r.page_id) == (r.file, r.offset, r.length)
    assert index.find("zzz", 1) is None and index.find("", 0) is None


def test_keys_sort_by_domain():
    assert reversed_host_key("http://User@WWW.Example.com:8080/P?q=1") == "com,example,www:8080)/P?q=1"
    assert reversed_host_key("http://example.com") == "com,example)/"
