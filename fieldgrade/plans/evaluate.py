"""Holdout evaluation of the field classifier on labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.operators import evaluation as ev
from fieldgrade.operators.classify import category_of, classify_fields
from fieldgrade.operators.grading import UNKNOWN
from fieldgrade.operators.model import predict_top_k
from fieldgrade.plans.analysis import checkpointed, train_on_labelled
from fieldgrade.sources.catalogs import Detector, Policy


def holdout(spark: SparkSession, enriched: DataFrame, path: str, policies: list[Policy] | None,
            detectors: list[Detector], key: str = "record_id", stratify: bool | None = None,
            test_share: float = ev.TEST_SHARE, seed: int = ev.SEED) -> tuple[DataFrame, dict]:
    """Split, train on the train part, predict the test part (boosted when ``policies`` is given).

    Returns the holdout predictions and the split facts; the model is stored at ``path/model``.
    """
    labelled = enriched.where(F.col("label").isNotNull())
    parts, facts = ev.split(labelled.select(key, "label"), key, "label", test_share, seed, stratify)
    parts = checkpointed(parts)
    tagged = labelled.join(parts.select(key, "is_test"), key)
    model = train_on_labelled(spark, tagged.where(~F.col("is_test")), f"{path}/model", key)
    test = tagged.where(F.col("is_test")).withColumnRenamed("label", "expected_label")
    fields = ("table_name", "table_comment", "column_name", "column_comment", "data_type", "business_context",
              "nullable", "is_primary_key", "is_unique")
    if policies is not None:
        pred = classify_fields(test, model, policies, detectors, key, carry=("expected_label", "evidence", *fields))
    else:
        pred = predict_top_k(test, model, key, carry=("expected_label", "patterns", "evidence", *fields))
        pred = pred.withColumn("category", F.col("label"))
    return pred, facts


def evaluation_tables(pred: DataFrame, facts: dict, policies: list[Policy] | None) -> dict[str, DataFrame]:
    """The evaluation sheets. A label without a policy has the category of the unknown policy, if there is one."""
    cats = policies or []
    unknown = next((F.lit(p.category) for p in cats if p.label_id == UNKNOWN), None)
    predictions = pred.select("*", category_of(F.col("expected_label"), cats, unknown).alias("expected_category"),
                              F.col("label").alias("predicted_label"),
                              category_of(F.col("label"), cats, unknown).alias("predicted_category"),
                              (F.col("expected_label") == F.col("label")).alias("is_correct"))
    # A small table that every sheet derives from; stored so that none counts the predictions again.
    pairs = checkpointed(ev.pair_counts(predictions))
    confusion = ev.confusion_matrix(pairs, facts["labels"])
    return {"predictions": predictions, "confusion": confusion,
            "report": ev.classification_report(confusion), "summary": ev.summary(confusion, facts),
            "confusing_pairs": ev.confusing_pairs(confusion)}
