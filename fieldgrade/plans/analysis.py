"""The field analysis pipeline: features, classification, grading and the flat report.

Functions take DataFrames and catalogs, so the same chain serves the
inventory (keyed by ``record_id``), harvested warehouse columns (keyed by
``field_id``) and generated training rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.functions.levels import level_name
from fieldgrade.operators import features as feat
from fieldgrade.operators.classify import classify_fields
from fieldgrade.operators.grading import GRADE_REVIEW_THRESHOLD, apply_label_policy, grade_columns
from fieldgrade.operators.model import Model, train
from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.profiling import add_sample_profile
from fieldgrade.operators.rules import add_rule_matches, findings_columns
from fieldgrade.sources.catalogs import Detector, Policy, Rule

LIST_SEPARATOR = " | "


def enrich(fields: DataFrame, detectors: list[Detector]) -> DataFrame:
    """Add ``patterns``, ``profile``, ``feature_text`` and ``evidence`` to field records."""
    f = add_sample_profile(detect_patterns(fields, detectors), detectors)
    return f.withColumn("feature_text", feat.feature_text(detectors)).withColumn("evidence", feat.evidence(detectors))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder, keeping its partitioning.

    The rows are cached while the checkpoint is written so the plan runs once;
    later stages read the checkpoint files, which survive a lost executor.
    """
    from pyspark import StorageLevel
    from fieldgrade.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def train_on_labelled(spark: SparkSession, enriched: DataFrame, path: str, key: str = "record_id") -> Model:
    """Train on the rows carrying a label (blank labels are null after normalisation)."""
    training = enriched.where(F.col("label").isNotNull()).select(key, "label", "feature_text")
    return train(spark, training, path, key)


def load_or_train(spark: SparkSession, enriched: DataFrame, path: str, retrain: bool = False,
                  key: str = "record_id") -> Model:
    """The newest model below ``path``; trained and stored first only when there is none or when asked.

    Every model gets a folder of its own, so a training that breaks off leaves the earlier model in use.
    """
    stored = None if retrain else Model.newest(spark, path)
    if stored:
        return Model.load(spark, stored)
    return train_on_labelled(spark, enriched, f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", key)


def classify_and_grade(enriched: DataFrame, model: Model, policies: list[Policy], policy_df: DataFrame,
                       rules: list[Rule], detectors: list[Detector], key: str = "record_id",
                       carry: tuple[str, ...] = (),
                       review_threshold: float | None = GRADE_REVIEW_THRESHOLD) -> DataFrame:
    """Classification (boosted) and rule grading for every record, as one wide row."""
    keep = tuple(dict.fromkeys((*carry, "table_name", "table_comment", "column_name", "column_comment",
                                "data_type", "sample_value", "samples", "business_context", "nullable",
                                "is_primary_key", "is_unique", "profile", "evidence")))
    cls = classify_fields(enriched, model, policies, detectors, key, keep)
    matched = add_rule_matches(cls, rules)
    found = matched.select("*", *findings_columns(F.col("matches")))
    pol = apply_label_policy(found.withColumnRenamed("label", "label_id"), policy_df, label="label_id")
    return pol.select("*", *grade_columns(F.col("label_id"), F.col("confidence"), review_threshold),
                      F.lit("rule").alias("grading_source"))


def _joined(col: str) -> Column:
    return F.array_join(F.col(col), LIST_SEPARATOR)


def candidate_text() -> Column:
    return F.array_join(F.transform("candidates", lambda c: F.concat(
        c["label"], F.lit(":"), F.format_string("%.4f", c["probability"]))), LIST_SEPARATOR)


def prediction_sheet(predictions: DataFrame, key: str = "record_id", include_samples: bool = False) -> DataFrame:
    """Holdout predictions as a flat sheet, lists joined as in the report."""
    sample = F.col("sample_value") if include_samples else F.lit("")
    return predictions.select(
        key, "table_name", "table_comment", "column_name", "column_comment", "data_type", sample.alias("sample_value"), "business_context",
        "nullable", "is_primary_key", "is_unique", "expected_label", "expected_category", "predicted_label", "predicted_category", "confidence",
        "is_correct", candidate_text().alias("top_candidates"), _joined("patterns").alias("matched_patterns"), "need_review",
        _joined("evidence").alias("evidence_features"))


def flat_report(graded: DataFrame, key: str = "record_id", include_samples: bool = False) -> DataFrame:
    """The 27-column flat report (plus the key): lists joined by `` | ``, candidates as ``label:0.1234``."""
    cands = candidate_text()
    sample = F.col("sample_value") if include_samples else F.lit("")
    return graded.select(
        key, "table_name", "table_comment", "column_name", "column_comment", "data_type",
        sample.alias("sample_value"), "business_context", "label_id",
        F.coalesce(F.col("category"), F.col("label_id")).alias("category"),
        F.col("confidence").alias("classification_confidence"), cands.alias("top_candidates"),
        _joined("patterns").alias("matched_patterns"), "need_review",
        _joined("evidence").alias("evidence_features"), F.to_json("profile").alias("sample_profile"),
        "rule_category_level1", "rule_category_level2", "level", level_name(F.col("level")).alias("level_name"),
        "grading_confidence", "requires_review", _joined("risk_tags").alias("risk_tags"),
        _joined("matched_rules").alias("matched_rules"), _joined("legal_basis").alias("legal_basis"),
        _joined("grade_controls").alias("controls"), "reason", F.col("grading_source"))


def nested_report(graded: DataFrame, key: str = "record_id", include_samples: bool = False) -> DataFrame:
    """Nested results: field, classification and grading structs per record."""
    samples = F.col("samples") if include_samples else F.array().cast("array<string>")
    sample = F.col("sample_value") if include_samples else F.lit("")
    return graded.select(
        key,
        F.struct("table_name", "table_comment", "column_name", "column_comment", "data_type",
                 sample.alias("sample_value"), samples.alias("sample_values"), "business_context",
                 "nullable", "is_primary_key", "is_unique").alias("field"),
        F.struct("label_id", "category", "confidence", F.col("candidates").alias("top_candidates"),
                 "need_review", F.col("evidence").alias("evidence_features"),
                 F.col("patterns").alias("matched_patterns"), F.col("profile").alias("sample_profile")
                 ).alias("classification"),
        F.struct("level", level_name(F.col("level")).alias("level_name"), "reason",
                 F.col("grading_confidence").alias("confidence"), F.col("grade_controls").alias("controls"),
                 "requires_review", F.col("grading_source").alias("source"), "risk_tags", "matched_rules",
                 "legal_basis", "rule_category_level1", "rule_category_level2").alias("grading"))


def summarize_report(report: DataFrame) -> DataFrame:
    """Counts of analysed fields: all, L3 or L4, needing review, and per level (zero-filled)."""
    lvl = F.col("level")
    return report.agg(
        F.count("*").alias("total_fields"),
        F.count_if(lvl.isin("L3", "L4")).alias("sensitive_fields"),
        F.count_if(F.col("requires_review")).alias("review_fields"),
        *[F.count_if(lvl == f"L{i}").alias(f"l{i}_fields") for i in range(1, 5)])
