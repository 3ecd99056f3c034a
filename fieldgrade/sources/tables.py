"""Reading the estate's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_few_parts(df: DataFrame) -> bool:
    """Whether ``df`` comes in far fewer parts than there are cores, as a small table in one file does."""
    return 2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
