"""Inventory observations arriving as export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.rules import add_rule_matches, findings_columns
from fieldgrade.sources.catalogs import Detector, Rule
from fieldgrade.sources.inventory import FIELD_KEY, normalize_fields, quarantine_invalid_fields
from fieldgrade.streaming.changelog import latest, read_batches, run_to_end, use_rocksdb_state, write_batch


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def stream_normalize_fields(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                            files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Normalise observations as they arrive; returns (normalised, quarantined) tables.

    Redeliveries are dropped across batches by streaming de-duplication on
    ``record_id`` (no watermark, so nothing is dropped for lateness). Valid rows
    and quarantined rows are written per batch.
    """
    use_rocksdb_state(spark)
    stream = _source(spark, landing, schema, files_per_batch).dropDuplicates(["record_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(normalize_fields(batch, dedupe=False), root, "normalized", batch_id)
        write_batch(quarantine_invalid_fields(batch, dedupe=False), root, "quarantine", batch_id)
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/_checkpoint/normalize")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return (read_batches(spark, root, "normalized").drop("batch_id"),
            read_batches(spark, root, "quarantine").drop("batch_id"))


def stream_current_rule_levels(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                               detectors: list[Detector], rules: list[Rule], files_per_batch: int = 1) -> DataFrame:
    """Latest observation per field key and its rule level, upserted as scans stream in.

    A streaming aggregation keeps, per key, the observation with the greatest
    ``(scanned_at, record_id)``; a late, older observation never replaces it.
    Each batch grades only the keys it updated.
    """
    use_rocksdb_state(spark)
    stream = _source(spark, landing, schema, files_per_batch)
    valid = normalize_fields(stream, dedupe=False, keep=("database_name", "scanned_at")).select(
        *FIELD_KEY, "record_id", "scanned_at", F.struct(
            "table_comment", "column_comment", "data_type", "sample_value", "samples", "business_context",
            "nullable", "is_primary_key", "is_unique").alias("obs"))
    current = valid.groupBy(*FIELD_KEY).agg(
        F.max_by(F.struct("record_id", "scanned_at", "obs"), F.struct("scanned_at", "record_id")).alias("latest"))

    def each(batch: DataFrame, batch_id: int) -> None:
        fields = batch.select(*FIELD_KEY, "latest.record_id", "latest.scanned_at", "latest.obs.*")
        scanned = add_rule_matches(detect_patterns(fields, detectors), rules)
        graded = scanned.select(*FIELD_KEY, "record_id", "scanned_at", *findings_columns(F.col("matches")))
        write_batch(graded.select(*FIELD_KEY, "record_id", "scanned_at", "rule_level", "matched_rules",
                                  "review_required"), root, "current", batch_id)

    q = (current.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", f"{root}/_checkpoint/current").trigger(availableNow=True).start())
    run_to_end(q)
    return latest(read_batches(spark, root, "current"), FIELD_KEY)
