"""Rule-based sensitivity scans of warehouse columns (no model needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.functions.levels import level_rank
from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.rules import add_rule_matches, findings_columns
from fieldgrade.sources.catalogs import Detector, Rule
from fieldgrade.sources.harvest import harvest_database


def rule_scan(fields: DataFrame, detectors: list[Detector], rules: list[Rule],
              whole_token: bool = False) -> DataFrame:
    """Detector hits, rule matches and their fold for every field; keeps the field columns."""
    matched = add_rule_matches(detect_patterns(fields, detectors), rules, whole_token)
    return matched.select("*", *findings_columns(F.col("matches")))


def warehouse_sensitivity(fields: DataFrame, detectors: list[Detector], rules: list[Rule]) -> DataFrame:
    """One row per harvested column: level floor, firing rules, review demand and detector hits."""
    scanned = rule_scan(fields, detectors, rules)
    return scanned.select(F.col("field_id").alias("column_uid"), "database_name", "table_name",
                          "column_name", F.col("rule_level").alias("level"), "matched_rules",
                          "review_required", "patterns")


def database_sensitivity(spark: SparkSession, database: str, detectors: list[Detector], rules: list[Rule]) -> DataFrame:
    """Grade every column of a catalog database by rules, from its names, types, comments and three smallest cell texts."""
    return rule_scan(harvest_database(spark, database), detectors, rules).select(
        "table_name", "table_comment", "column_name", "column_comment", "data_type", F.col("rule_level").alias("level"), "matched_rules", "review_required")


def sensitivity_by_table(scan: DataFrame) -> DataFrame:
    """Per (database, table): column counts by level, unmatched and review columns, highest level."""
    lvl = F.col("level")
    rank = level_rank(lvl)
    agg = scan.groupBy("database_name", "table_name").agg(
        F.count("*").alias("column_count"),
        *[F.count_if(lvl == f"L{i}").alias(f"l{i}_columns") for i in range(1, 5)],
        F.count_if(lvl.isNull()).alias("unmatched_columns"),
        F.count_if(F.col("review_required")).alias("review_columns"),
        F.max(F.when(lvl.isNotNull(), F.struct(rank.alias("r"), lvl.alias("level")))).alias("_top"))
    return agg.select("database_name", "table_name", "column_count", "l1_columns", "l2_columns",
                      "l3_columns", "l4_columns", "unmatched_columns", "review_columns",
                      F.col("_top.level").alias("max_level"))
