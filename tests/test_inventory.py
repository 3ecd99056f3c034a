"""Inventory normalisation: sample lists, flags, labels and quarantine."""

from __future__ import annotations

from fieldgrade.sources.inventory import normalize_fields, quarantine_invalid_fields
from tests.helpers import fields, one, raw_rows


def test_first_separator_present_wins(spark):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": "a;b；c"}])
    assert one(f, "samples") == ["a", "b；c"]


def test_blank_list_falls_back_to_single_sample_unsplit(spark):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": "  ", "sample_value": "a;b"}])
    assert one(f, "samples") == ["a;b"]


def test_json_list_items_are_kept_untrimmed(spark):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": ' [" x", "", 12] '}])
    assert one(f, "samples") == [" x", "12"]


def test_empty_json_list_falls_back_to_untrimmed_single(spark):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": "[]", "sample_value": " v "}])
    assert one(f, "samples") == [" v "]


def test_double_pipe_before_single_pipe(spark):
    f = fields(spark, [{"table_name": "t", "column_name": "c", "sample_values": "a || b|c ||  "}])
    assert one(f, "samples") == ["a", "b|c"]


def test_three_state_flags_and_label(spark):
    f = fields(spark, [
        {"table_name": "t", "column_name": "c", "nullable": " YES ", "is_primary_key": "否", "is_unique": "unknown",
         "label_id": " email "},
        {"table_name": "t", "column_name": "d", "nullable": "", "is_primary_key": "1", "label_id": "  "},
    ])
    r1, r2 = sorted(f.collect(), key=lambda r: r["record_id"])
    assert (r1["nullable"], r1["is_primary_key"], r1["is_unique"], r1["label"]) == (True, False, None, "email")
    assert (r2["nullable"], r2["is_primary_key"], r2["label"]) == (None, True, None)


def test_quarantine_partitions_distinct_records(spark):
    raw = raw_rows(spark, [
        {"table_name": "t", "column_name": "c"},
        {"table_name": " ", "column_name": "c"},
        {"table_name": "t", "column_name": None},
        {"table_name": None, "column_name": None},
    ])
    raw = raw.unionByName(raw)  # redelivered copies count once
    valid = {r["record_id"] for r in normalize_fields(raw).collect()}
    bad = {r["record_id"]: r["reason"] for r in quarantine_invalid_fields(raw).collect()}
    assert valid == {1}
    assert bad == {2: "missing_table_name", 3: "missing_column_name", 4: "missing_table_name"}


def test_names_are_kept_exactly(spark):
    f = fields(spark, [{"table_name": "Orders ", "column_name": "Phone No", "table_comment": None}])
    r = f.first()
    assert (r["table_name"], r["column_name"], r["table_comment"]) == ("Orders ", "Phone No", "")


def test_current_inventory_merge_is_order_free_and_idempotent(spark, mid_dir, tmp_path):
    from pyspark.sql import functions as F

    from fieldgrade.plans.inventory import merge_scans
    from fieldgrade.sources.inventory import current_field_inventory
    from fieldgrade.sources.tables import read_table
    obs = normalize_fields(read_table(spark, mid_dir, "field_records"),
                           keep=("database_name", "scan_id", "scanned_at"))
    whole = sorted(current_field_inventory(obs).collect())
    root = str(tmp_path / "inv")
    late = obs.where(F.col("scan_id") % 2 == 0)
    early = obs.where(F.col("scan_id") % 2 == 1)
    merge_scans(spark, late, root)
    merge_scans(spark, early, root)
    again = merge_scans(spark, obs, root)       # every scan already merged: no change
    assert sorted(again.collect()) == whole
