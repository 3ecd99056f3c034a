"""Small invented inputs for operator tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldgrade.sources.inventory import normalize_fields

RAW_SCHEMA = ("record_id bigint, scan_id bigint, database_name string, table_name string, table_comment string, "
              "column_name string, column_comment string, data_type string, sample_value string, "
              "sample_values string, business_context string, nullable string, is_primary_key string, "
              "is_unique string, label_id string, scanned_at timestamp")

COLUMNS = RAW_SCHEMA.replace(" bigint", "").replace(" string", "").replace(" timestamp", "").split(", ")


def raw_rows(spark, rows: list[dict]):
    """Raw inventory rows from dicts; missing keys are null."""
    import datetime as dt
    data = []
    for i, r in enumerate(rows, start=1):
        d = {c: None for c in COLUMNS}
        d.update({"record_id": i, "scan_id": 1, "database_name": "db",
                  "scanned_at": dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)})
        d.update(r)
        data.append(tuple(d[c] for c in COLUMNS))
    return spark.createDataFrame(data, RAW_SCHEMA)


def fields(spark, rows: list[dict]):
    return normalize_fields(raw_rows(spark, rows))


def one(df, col: str, key: str = "record_id", value=1):
    return df.where(F.col(key) == value).first()[col]
