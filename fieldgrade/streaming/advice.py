"""Advisor replies arriving over time: each record's latest usable grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldgrade.operators.advice import latest_advice, normalize_advice
from fieldgrade.streaming.changelog import latest, read_batches, run_to_end, use_rocksdb_state, write_batch


def stream_latest_advice(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Per record: reply counts and the latest usable grade, kept as replies stream in.

    Unusable replies are written with their error by a second, stateless stream.
    """
    use_rocksdb_state(spark)

    def source() -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    agg = latest_advice(normalize_advice(source()))
    q1 = (agg.writeStream.outputMode("update").foreachBatch(lambda b, i: write_batch(b, root, "latest", i))
          .option("checkpointLocation", f"{root}/_checkpoint/latest").trigger(availableNow=True).start())
    errors = normalize_advice(source()).where(~F.col("parse_ok")).select("reply_id", "record_id", "error")
    q2 = (errors.writeStream.foreachBatch(lambda b, i: write_batch(b, root, "unusable", i))
          .option("checkpointLocation", f"{root}/_checkpoint/unusable").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)
    cur = latest(read_batches(spark, root, "latest"), ["record_id"])
    a = F.col("advice")
    return cur.select("record_id", F.col("replies").cast("long").alias("replies"),
                      F.col("unusable").cast("long").alias("unusable"), a["reply_id"].alias("reply_id"),
                      a["level"].alias("level"), a["confidence"].alias("confidence"),
                      a["requires_review"].alias("requires_review"),
                      F.coalesce(a["controls"], F.array().cast("array<string>")).alias("controls"))
