"""The current field inventory, maintained by merging scan batches.

The table lives in versioned folders ``<root>/v=<n>/{current,ledger}``. A merge
reads the latest committed version, drops observations already in its
ledger, merges the rest by field key and writes the next version; the
ledger is written last and its ``_SUCCESS`` marker commits the version. A
merge interrupted before that marker leaves the previous version current, and
merging the same observations again is a no-op, so a restart neither loses nor
double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgrade.sources.inventory import current_field_inventory


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/ledger/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> tuple[DataFrame | None, DataFrame | None, int]:
    versions = committed_versions(spark, root)
    if not versions:
        return None, None, 0
    v = versions[-1]
    return (spark.read.parquet(f"{root}/v={v}/current"), spark.read.parquet(f"{root}/v={v}/ledger"), v)


def merge_scans(spark: SparkSession, observations: DataFrame, root: str) -> DataFrame:
    """Merge normalised observations (with ``scan_id``) into the inventory at ``root``; return it.

    The ledger holds record ids, so rows of a known scan that arrive late are merged too.
    """
    current, ledger, v = read_current(spark, root)
    obs = observations.select("scan_id", "database_name", "table_name", "column_name", "record_id", "scanned_at")
    if ledger is not None:
        obs = obs.join(ledger, "record_id", "left_anti")
    merged_ids = obs.select("record_id").distinct()
    merged = current_field_inventory(obs, current)
    nxt = v + 1
    merged.write.mode("overwrite").parquet(f"{root}/v={nxt}/current")
    (merged_ids if ledger is None else ledger.unionByName(merged_ids)).write.mode("overwrite").parquet(f"{root}/v={nxt}/ledger")
    return spark.read.parquet(f"{root}/v={nxt}/current")
