"""Inventory documents and reports, written and read back."""

from __future__ import annotations

import json

import pytest

from fieldgrade.sources.files import BOM, RecordScanner, read_fields_csv, read_fields_json, write_report_csv, write_report_json

# Made-up records with brackets, quotes and backslashes where a careless reader would cut.
RECORDS = [
    {"record_id": "1", "table_name": "a}b{", "column_name": 'say "}" \\', "samples": ["[x]", "}{"], "nullable": True},
    {"record_id": "2", "table_name": "客户\n", "column_name": "c", "extra": {"deep": [{"table_name": "no"}, "}"]}},
    {"record_id": "3", "table_name": "", "column_name": "records", "nullable": False},
]


@pytest.mark.parametrize("braces", [1, 3, 100])
def test_records_are_found_in_pieces_that_end_at_braces(braces):
    document = {"}records": [{"a": 1}], "note": "data", "data": [None, [{"b": 1}], *RECORDS], "records": [], "more": {"records": [{}]}}
    parts = json.dumps(document, ensure_ascii=False).split("}")
    scanner, found = RecordScanner(), []
    for k in range(0, len(parts), braces):
        found += scanner.feed("}".join(parts[k:k + braces]) + "}")
    assert [(shape, record and json.loads(record)) for shape, record in found] == [("data", None), *(("data", r) for r in RECORDS), ("records", None)]


def test_json_documents_in_all_shapes(spark, tmp_path):
    other = [{"record_id": "9", "table_name": "t", "column_name": "c"}]
    documents = {"array": RECORDS, "records": {"data": other, "records": RECORDS}, "data": {"records": None, "data": RECORDS},
                 "none": {"rows": other}, "nothing": {"data": other, "records": []}, "empty": []}
    for name, document in documents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "fields.json").write_text(BOM + json.dumps(document, ensure_ascii=False, indent=1), encoding="utf-8")
    (tmp_path / "blank.json").write_text("")
    rows = read_fields_json(spark, str(tmp_path)).collect()
    want = {(r["record_id"], r["table_name"], r["column_name"], tuple(r.get("samples", [])), r.get("nullable")) for r in RECORDS}
    for shape in ("array", "records", "data"):
        got = [(str(r.record_id), r.table_name, r.column_name, tuple(r.samples), r.nullable) for r in rows if r.source_shape == shape]
        assert len(got) == 3 and set(got) == want
    assert len(rows) == 9


def test_a_document_may_span_many_tasks(spark, tmp_path):
    records = [{"record_id": str(k), "table_name": "t}" * (k % 50), "column_name": f"c{k}"} for k in range(20_000)]
    (tmp_path / "fields.json").write_text(json.dumps({"records": records}))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_fields_json(spark, str(tmp_path)).select("record_id", "table_name", "column_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == [(k, "t}" * (k % 50), f"c{k}") for k in range(20_000)]


def test_reports_are_read_back(spark, tmp_path):
    rows = [('plain', 'a,b "c"\nnext', 1.5, ["x"]), (' led by a space', "\\", None, []), ("客户", None, 0.0, None)]
    report = spark.createDataFrame(rows, "table_name string, column_name string, score double, reasons array<string>")
    write_report_csv(report.drop("reasons"), str(tmp_path / "csv"))
    back = read_fields_csv(spark, str(tmp_path / "csv"), ["table_name", "column_name", "score"])
    assert {tuple(r) for r in back.collect()} == {(t, c or "", "" if s is None else str(s)) for t, c, s, _ in rows}
    write_report_json(report, str(tmp_path / "json"))
    lines = [json.loads(line) for part in (tmp_path / "json").glob("part-*") for line in part.read_text(encoding="utf-8").splitlines()]
    assert sorted(map(json.dumps, lines)) == sorted(json.dumps(dict(zip(report.columns, r, strict=True))) for r in rows)
