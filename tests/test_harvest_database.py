"""Fields of a catalog database, with the catalog's comments."""

from __future__ import annotations

import pytest

from fieldgrade.plans import jobs
from fieldgrade.plans.warehouse import database_sensitivity
from fieldgrade.sources.harvest import harvest_database


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Two commented tables, one of them empty; another database and a temporary view. All rows are invented."""
    root = tmp_path_factory.mktemp("databases")
    for name in ("clinic", "other"):
        spark.sql(f"CREATE DATABASE {name} LOCATION '{root}/{name}'")
    spark.sql("CREATE TABLE clinic.visits (id BIGINT COMMENT 'number of the visit', `a b` STRING, at TIMESTAMP) USING parquet COMMENT 'visits of patients'")
    spark.sql("INSERT INTO clinic.visits VALUES (2, 'x', TIMESTAMP '2026-01-02 03:04:05'), (1, '', NULL), (3, 'w', NULL)")
    spark.sql("CREATE TABLE clinic.staff (phone STRING COMMENT '手机号') USING parquet")
    spark.sql("CREATE TABLE other.hidden (x INT) USING parquet")
    spark.range(1).createOrReplaceTempView("passing_view")
    return "clinic"


def test_tables_columns_and_comments_come_from_the_catalog(spark, database):
    rows = {(r.table_name, r.column_name): r for r in harvest_database(spark, database).collect()}
    assert {k: (r.table_comment, r.column_comment, r.data_type, r.samples) for k, r in rows.items()} == {
        ("visits", "id"): ("visits of patients", "number of the visit", "bigint", ["1", "2", "3"]),
        ("visits", "a b"): ("visits of patients", "", "varchar", ["w", "x"]),
        ("visits", "at"): ("visits of patients", "", "timestamp", ["2026-01-02 03:04:05"]),
        ("staff", "phone"): ("", "手机号", "varchar", [])}


def test_comments_count_for_the_level(spark, small_dir, database):
    levels = {(r.table_name, r.column_name): r for r in database_sensitivity(spark, database, jobs._detectors(spark, small_dir), jobs._rules(spark, small_dir)).collect()}
    assert len(levels) == 4 and levels["staff", "phone"].level in ("L3", "L4") and levels["staff", "phone"].matched_rules


def test_a_database_without_tables_is_an_error(spark, tmp_path):
    spark.sql(f"CREATE DATABASE nothing LOCATION '{tmp_path}/nothing'")
    with pytest.raises(ValueError, match="no columns"):
        harvest_database(spark, "nothing")
