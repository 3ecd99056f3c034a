"""Idempotent per-batch outputs and the latest-row view over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen cells, distinct values) off the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, root: str, table: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All batch outputs of ``table`` (optionally only batches before ``before``), or None."""
    path = f"{root}/{table}"
    if not exists(spark, path):
        return None
    reader = spark.read
    df = reader.parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the greatest ``batch_id`` per key (one partial aggregation)."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_row"))
    return agg.select(*keys, "_row.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def committed_batches(spark: SparkSession, root: str, table: str) -> list[int]:
    """Batch ids whose output folder of ``table`` was committed (has ``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{root}/{table}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_state(spark: SparkSession, root: str, table: str, keys: list[str], before: int,
                  snapshot_table: str) -> DataFrame | None:
    """Latest row per key from batches before ``before``: the newest snapshot plus later changes.

    Snapshots bound how much of the change log a batch has to read.
    """
    snaps = [b for b in committed_batches(spark, root, snapshot_table) if b < before]
    changes = read_batches(spark, root, table, before=before)
    base = None
    if snaps:
        base = spark.read.parquet(f"{root}/{snapshot_table}/batch_id={snaps[-1]}").withColumn(
            "batch_id", F.lit(snaps[-1]))
        if changes is not None:
            changes = changes.where(F.col("batch_id") > snaps[-1])
    parts = [d for d in (base, changes) if d is not None]
    if not parts:
        return None
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest(both, keys)
