"""Training on generated rows: one-shot training, validation on generated sets, and
the loop that grows the training set until a validation target is met."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.functions.numbers import round_half_even

from fieldgrade.operators.evaluation import per_label_accuracy
from fieldgrade.operators.generate import as_field_records, generate_training_fields
from fieldgrade.operators.model import Model, predict_top_k, train
from fieldgrade.plans.analysis import enrich
from fieldgrade.sources.catalogs import Detector

KEY = "gen_id"
VALIDATION_SEEDS = (2024, 2025, 2026)
VALIDATION_ROWS = 8
TEST_SEED = 9001
TEST_ROWS = 12


def generated_features(templates: DataFrame, detectors: list[Detector], rows: int, samples: int,
                       seeds: tuple[int, ...]) -> DataFrame:
    """Enriched generated rows for one or more seeds, pooled with repeats kept."""
    parts = None
    for s in seeds:
        g = as_field_records(generate_training_fields(templates, rows, samples, s))
        parts = g if parts is None else parts.unionByName(g)
    return enrich(parts, detectors)


def train_generated(spark: SparkSession, templates: DataFrame, detectors: list[Detector], path: str,
                    rows: int = 60, samples: int = 3, seed: int = 42) -> Model:
    training = generated_features(templates, detectors, rows, samples, (seed,))
    return train(spark, training.select(KEY, "label", "feature_text"), path, KEY)


def validation_predictions(model: Model, templates: DataFrame, detectors: list[Detector],
                           seeds: tuple[int, ...] = VALIDATION_SEEDS, rows: int = VALIDATION_ROWS,
                           samples: int = 3) -> DataFrame:
    """Unboosted predictions for pooled generated validation rows: ``expected_label, predicted_label``."""
    val = generated_features(templates, detectors, rows, samples, seeds)
    pred = predict_top_k(val.withColumnRenamed("label", "expected_label"), model, KEY, carry=("expected_label",))
    return pred.select(KEY, "expected_label", F.col("label").alias("predicted_label"))


def validation_summary(preds: DataFrame, seeds: tuple[int, ...]) -> DataFrame:
    agg = preds.agg(F.count("*").alias("validation_rows"),
                    F.count_if(F.col("expected_label") == F.col("predicted_label")).alias("correct"))
    return agg.select("validation_rows", F.array(*[F.lit(s) for s in seeds]).alias("seeds"), "correct",
                      F.when(F.col("validation_rows") > 0, round_half_even(F.col("correct") / F.col("validation_rows"), 4))
                      .otherwise(F.lit(0.0)).alias("accuracy"))


def accuracy_of(preds: DataFrame) -> float:
    row = preds.agg(F.count("*").alias("n"),
                    F.count_if(F.col("expected_label") == F.col("predicted_label")).alias("c")).first()
    return round(row["c"] / row["n"], 4) if row["n"] else 0.0


@dataclass
class Round:
    round_index: int
    records_per_category: int
    train_records: int
    validation_rows: int
    validation_accuracy: float
    is_best: bool


def train_until_target(spark: SparkSession, templates: DataFrame, detectors: list[Detector], root: str,
                       target: float = 0.92, max_rounds: int = 8, start_rows: int = 10, step_rows: int = 10,
                       eval_interval: int = 1, samples: int = 3, seed: int = 42) -> tuple[list[Round], dict]:
    """Grow the generated training set until validation accuracy reaches ``target``.

    Round r regenerates ``start_rows + step_rows·(r−1)`` rows per template with
    seed ``seed + r`` (rounds do not accumulate). Only a strictly better round
    becomes best; the loop stops at the first round reaching the target. The
    driver reads one accuracy per round; all work runs on Spark.
    """
    if max_rounds <= 0 or start_rows <= 0 or step_rows < 0 or samples <= 0 or eval_interval <= 0:
        raise ValueError("rounds, row counts and samples must be positive")
    n_templates = templates.count()
    history: list[Round] = []
    best_round, best_acc, best_path = None, -1.0, None
    for r in range(1, max_rounds + 1):
        rows = start_rows + step_rows * (r - 1)
        path = f"{root}/round={r}"
        model = train_generated(spark, templates, detectors, path, rows, samples, seed + r)
        if r % eval_interval and r != max_rounds:
            continue
        acc = accuracy_of(validation_predictions(model, templates, detectors))
        better = acc > best_acc
        if better:
            best_round, best_acc, best_path = r, acc, path
        history.append(Round(r, rows, n_templates * rows, n_templates * VALIDATION_ROWS * len(VALIDATION_SEEDS),
                             acc, better))
        if acc >= target:
            break
    if best_path is None:
        raise ValueError("no validation round ran")
    best = Model.load(spark, best_path)
    test_acc = accuracy_of(validation_predictions(best, templates, detectors, (TEST_SEED,), TEST_ROWS))
    summary = {"reached_target": best_acc >= target, "best_round": best_round,
               "best_validation_accuracy": best_acc, "final_test_accuracy": test_acc, "model_path": best_path}
    return history, summary


def per_label_validation(model: Model, templates: DataFrame, detectors: list[Detector]) -> DataFrame:
    return per_label_accuracy(validation_predictions(model, templates, detectors))
