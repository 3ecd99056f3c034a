"""Harvested cells arriving over time: running column profiles and rule re-grading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldgrade.operators.profiling import DIGITS_ONLY, HAS_HAN, _avg, _ratio, length_bucket
from fieldgrade.plans.warehouse import warehouse_sensitivity
from fieldgrade.sources.catalogs import Detector, Rule
from fieldgrade.sources.harvest import DEFAULT_SAMPLES, harvest_fields
from fieldgrade.streaming.changelog import (current_state, latest, read_batches, run_to_end, use_rocksdb_state,
                                            write_batch)


def _cells(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def stream_profile_columns(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Exact column profiles maintained as cells arrive, late cells included.

    Two stateful streams share the landing folder: one drops repeated cells and
    keeps additive per-column sums (counts, lengths, digit and Han counts); the
    other keeps a 128-bit hash of each column's distinct values and counts them. Both emit only
    updated columns; the profile is computed from the latest sums.
    """
    use_rocksdb_state(spark)
    value = F.col("cell_value")
    nonempty = value.isNotNull() & (value != "")
    sums = (_cells(spark, landing, schema, files_per_batch).dropDuplicates(["column_uid", "row_no"])
            .groupBy("column_uid").agg(
                F.count_if(nonempty).alias("value_count"),
                F.min(F.when(nonempty, F.length(value))).alias("min_length"),
                F.max(F.when(nonempty, F.length(value))).alias("max_length"),
                F.sum(F.when(nonempty, F.length(value)).otherwise(0)).alias("total_length"),
                F.count_if(nonempty & value.rlike(DIGITS_ONLY)).alias("numeric_cells"),
                F.count_if(nonempty & value.rlike(HAS_HAN)).alias("chinese_cells")))
    distinct = (_cells(spark, landing, schema, files_per_batch).where(nonempty)
                .select("column_uid", F.unhex(F.md5("cell_value")).alias("mark"))
                .dropDuplicates(["column_uid", "mark"]).groupBy("column_uid")
                .agg(F.count("*").alias("distinct_values")))
    q1 = (sums.writeStream.outputMode("update")
          .foreachBatch(lambda b, i: write_batch(b, root, "sums", i))
          .option("checkpointLocation", f"{root}/_checkpoint/sums").trigger(availableNow=True).start())
    q2 = (distinct.writeStream.outputMode("update")
          .foreachBatch(lambda b, i: write_batch(b, root, "distinct", i))
          .option("checkpointLocation", f"{root}/_checkpoint/distinct").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)
    s = latest(read_batches(spark, root, "sums"), ["column_uid"])
    d = read_batches(spark, root, "distinct")
    d = latest(d, ["column_uid"]) if d is not None else None
    j = s.join(d, "column_uid", "left") if d is not None else s.withColumn("distinct_values", F.lit(0))
    n = F.col("value_count").cast("long")
    avg = _avg(F.col("total_length"), n)
    unique = _ratio(F.coalesce(F.col("distinct_values"), F.lit(0)), n)
    return j.select(
        "column_uid", n.alias("value_count"),
        F.coalesce(F.col("min_length"), F.lit(0)).cast("int").alias("min_length"),
        F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
        avg.alias("avg_length"), ((n > 0) & (F.col("min_length") == F.col("max_length"))).alias("fixed_length"),
        length_bucket(avg).alias("length_bucket"), _ratio(F.col("numeric_cells"), n).alias("numeric_ratio"),
        _ratio(F.col("chinese_cells"), n).alias("chinese_ratio"), unique.alias("unique_ratio"),
        ((unique >= 0.8) & (n >= 3)).alias("high_unique_ratio"))


SAMPLE_SCHEMA = "column_uid bigint, samples array<struct<row_no:bigint,cell_value:string>>"


def stream_warehouse_sensitivity(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                                 catalog: DataFrame, detectors: list[Detector], rules: list[Rule],
                                 k: int = DEFAULT_SAMPLES, files_per_batch: int = 1,
                                 snapshot_every: int = 10) -> DataFrame:
    """Re-grade warehouse columns by rules while their cells are being harvested.

    Per batch: the batch's k smallest non-empty cells per column (a partial
    group limit, so a hot column sends at most k rows per task) are merged with
    the columns' current samples from earlier batches; only columns whose
    samples changed are re-graded and written. Columns never seen keep their
    metadata-only grade. Every ``snapshot_every`` batches the current samples are
    written as a snapshot, so a batch reads one snapshot plus the changes since.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        value = F.col("cell_value")
        cand = batch.where(value.isNotNull() & (value != "")).select("column_uid", "row_no", "cell_value")
        old = current_state(spark, root, "samples", ["column_uid"], batch_id, "samples_snapshot")
        if old is not None:
            cand = cand.unionByName(old.select("column_uid", F.inline("samples")))
        w = Window.partitionBy("column_uid").orderBy("row_no")
        top = cand.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= k)
        new = top.groupBy("column_uid").agg(
            F.sort_array(F.array_distinct(F.collect_list(F.struct("row_no", "cell_value")))).alias("samples"))
        if old is not None:
            new = new.join(old.withColumnRenamed("samples", "_old"), "column_uid", "left").where(
                F.col("_old").isNull() | (F.col("samples") != F.col("_old"))).drop("_old")
        new = new.persist()
        write_batch(new, root, "samples", batch_id)
        cells = new.select("column_uid", F.inline("samples"))
        changed = catalog.join(new.select("column_uid"), "column_uid")
        graded = warehouse_sensitivity(harvest_fields(changed, cells, k), detectors, rules)
        write_batch(graded, root, "graded", batch_id)
        new.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            snap = current_state(spark, root, "samples", ["column_uid"], batch_id + 1, "samples_snapshot")
            if snap is not None:
                write_batch(snap, root, "samples_snapshot", batch_id)

    q = (_cells(spark, landing, schema, files_per_batch).writeStream.foreachBatch(each)
         .option("checkpointLocation", f"{root}/_checkpoint/warehouse").trigger(availableNow=True).start())
    run_to_end(q)
    graded = read_batches(spark, root, "graded")
    base = warehouse_sensitivity(harvest_fields(catalog, catalog.limit(0).select(
        "column_uid", F.lit(0).cast("bigint").alias("row_no"), F.lit("").alias("cell_value")), k), detectors, rules)
    if graded is None:
        return base
    current = latest(graded, ["column_uid"])
    return current.unionByName(base.join(current.select("column_uid"), "column_uid", "left_anti"))
