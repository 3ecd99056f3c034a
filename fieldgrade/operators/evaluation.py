"""Holdout evaluation: seeded stratified split, confusion matrix, per-label report and summary.

The split assigns each label an exact test quota and takes the rows with the
smallest seeded hash. Instead of ranking every row of a label in one task
(a label can hold a third of all rows), rows are first counted per
(label, hash bucket); only the single boundary bucket of each label is
ranked exactly. The metrics derive from the small (expected, predicted,
count) table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldgrade.functions.numbers import round_half_even

TEST_SHARE = 0.4
SEED = 42
HASH_BUCKET_BITS = 16
HASH_BITS = 60


def test_count_for(n: int, test_share: float | int, labels: int | None) -> int:
    """Test rows: ``ceil(n·share)`` (or an absolute count) clamped to [1, n−1]; stratified also to [L, n−L]."""
    if n < 2:
        raise ValueError("a holdout split needs at least 2 labelled rows")
    t = int(test_share) if isinstance(test_share, int) else math.ceil(n * test_share - 1e-12)
    t = min(max(t, 1), n - 1)
    if labels is not None:
        t = min(max(t, labels), n - labels)
    return t


def _seeded(key: str, seed: int):
    """A portable seeded hash in [0, 2^60): the first 15 hex digits of md5("<seed>:<key>")."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def split(labelled: DataFrame, key: str = "record_id", label: str = "label", test_share: float | int = TEST_SHARE,
          seed: int = SEED, stratify: bool | None = None) -> tuple[DataFrame, dict]:
    """Seeded train/test split; returns ``key, label, is_test`` and the split facts.

    ``stratify=None`` stratifies when every label has at least 2 rows and falls
    back to a plain seeded split otherwise; ``True`` requires stratification, and a
    part that would be smaller than the number of labels is then an error.
    """
    counts = labelled.groupBy(F.col(label).alias("_g")).agg(F.count("*").alias("_c"))
    n, n_labels, least = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)), F.count("*"), F.min("_c")).first()
    can_stratify = n_labels > 0 and least >= 2
    if stratify is True and not can_stratify:
        raise ValueError("every label needs at least 2 rows for a stratified split")
    strat = can_stratify if stratify is None else stratify
    t = test_count_for(n, test_share, n_labels if strat and stratify is None else None)
    if strat and (t < n_labels or n - t < n_labels):
        raise ValueError("each part needs at least one row per label")
    everything = labelled.sparkSession.createDataFrame([("__all__", t)], "_g string, _quota long")
    h = _seeded(key, seed)
    rows = labelled.select(key, label, (F.col(label) if strat else F.lit("__all__")).alias("_g"), h.alias("_h"),
                           F.shiftright(h, HASH_BITS - HASH_BUCKET_BITS).alias("_b"))
    parts = first_of_each(rows, largest_remainder(counts, n, t) if strat else everything, "_h", key)
    facts = {"sample_count": n, "test_count": t, "train_count": n - t, "label_count": n_labels,
             "stratified": strat, "test_size": float(test_share), "random_state": seed, "labels": counts.select(F.col("_g").alias("label"))}
    return parts.select(key, label, F.col("_first").alias("is_test")), facts


def first_of_each(rows: DataFrame, quotas: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_first``: whether a row is among the first ``_quota`` of its group ``_g``.

    ``_b`` is a bucket that rises with ``order``. Rows are counted by bucket, and only the bucket in
    which a group's quota ends is ranked, so no task ranks a whole group.
    """
    so_far = F.sum("_n").over(Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = rows.groupBy("_g", "_b").agg(F.count("*").alias("_n")).withColumn("_cum", so_far).join(quotas, "_g")
    last = filled.where((F.col("_quota") > 0) & (F.col("_cum") >= F.col("_quota"))).groupBy("_g").agg(
        F.min_by(F.struct(F.col("_b").alias("_last"), (F.col("_quota") - F.col("_cum") + F.col("_n")).alias("_need")), "_b").alias("_x"))
    tagged = rows.join(last.select("_g", "_x.*"), "_g", "left")
    ranked = F.row_number().over(Window.partitionBy("_g").orderBy(*order)) <= F.col("_need")
    return (tagged.where(~F.col("_b").eqNullSafe(F.col("_last"))).withColumn("_first", F.coalesce(F.col("_b") < F.col("_last"), F.lit(False)))
            .unionByName(tagged.where(F.col("_b") == F.col("_last")).withColumn("_first", ranked)))


def largest_remainder(counts: DataFrame, n: int, total: int) -> DataFrame:
    """``_g, _quota``: shares of ``total`` in proportion to each label's count ``_c`` out of ``n``.

    Shares are rounded down, and what is left goes to the labels with the largest remainders, ties to
    the smaller label.
    """
    product = F.col("_c").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
    shares = counts.select("_g", (product % n).cast("long").alias("_r"), F.col("_c")).withColumn(
        "_whole", ((product - F.col("_r")) / n).cast("long"))
    rest = total - shares.agg(F.sum("_whole")).first()[0]
    late = (F.lit(n) - F.col("_r")).alias("_late")
    ranked = shares.select(F.lit("").alias("_g"), F.col("_g").alias("_label"), "_whole", late,
                           F.floor((F.lit(n) - F.col("_r")) / n * (1 << HASH_BUCKET_BITS)).alias("_b"))
    one = counts.sparkSession.createDataFrame([("", rest)], "_g string, _quota long")
    return first_of_each(ranked, one, "_late", "_label").select(F.col("_label").alias("_g"), (F.col("_whole") + F.col("_first").cast("long")).alias("_quota"))


def pair_counts(predictions: DataFrame) -> DataFrame:
    """``expected_label, predicted_label, pair_count`` over the test rows (non-zero pairs)."""
    return predictions.groupBy("expected_label", "predicted_label").agg(F.count("*").alias("pair_count"))


def confusion_matrix(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """All L² (expected, predicted) pairs of ``labels`` (label) with counts, zero-filled."""
    every = labels.agg(F.collect_list("label")).scalar()
    grid = labels.select(F.col("label").alias("expected_label"), F.explode(every).alias("predicted_label"))
    return grid.join(pairs, ["expected_label", "predicted_label"], "left").select(
        "expected_label", "predicted_label", F.coalesce("pair_count", F.lit(0)).cast("long").alias("pair_count"))


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")


def per_label_scores(confusion: DataFrame) -> DataFrame:
    """``label, tp, predicted, support, precision, recall, f1_score`` for every label of the matrix."""
    diag = confusion.where(F.col("expected_label") == F.col("predicted_label")).select(
        F.col("expected_label").alias("label"), F.col("pair_count").alias("tp"))
    pred = confusion.groupBy(F.col("predicted_label").alias("label")).agg(F.sum("pair_count").alias("predicted"))
    exp = confusion.groupBy(F.col("expected_label").alias("label")).agg(F.sum("pair_count").alias("support"))
    s = diag.join(pred, "label", "full").join(exp, "label", "full").fillna(0, ["tp", "predicted", "support"])
    p = _div(F.col("tp"), F.col("predicted"))
    r = _div(F.col("tp"), F.col("support"))
    return s.select("label", "tp", "predicted", "support", p.alias("precision"), r.alias("recall"),
                    _div(2 * p * r, p + r).alias("f1_score"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, then macro and weighted average rows."""
    s = per_label_scores(confusion)
    rows = s.select("label", "precision", "recall", "f1_score", F.col("support").cast("long").alias("support"))
    total = F.sum("support")
    macro = rows.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                     F.avg("recall").alias("recall"), F.avg("f1_score").alias("f1_score"),
                     total.cast("long").alias("support"))
    weighted = rows.agg(F.lit("weighted avg").alias("label"),
                        _div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                        _div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                        _div(F.sum(F.col("f1_score") * F.col("support")), total).alias("f1_score"),
                        total.cast("long").alias("support"))
    return rows.unionByName(macro.fillna(0.0)).unionByName(weighted)


def summary(confusion: DataFrame, facts: dict) -> DataFrame:
    """Set sizes, accuracy, macro F1 over labels expected or predicted in the test part, weighted F1."""
    s = per_label_scores(confusion).where((F.col("support") > 0) | (F.col("predicted") > 0))
    agg = s.agg(F.sum("tp").alias("correct"), F.sum("support").alias("tests"),
                F.avg("f1_score").alias("macro_f1"),
                _div(F.sum(F.col("f1_score") * F.col("support")), F.sum("support")).alias("weighted_f1"))
    return agg.select(
        F.lit(facts["sample_count"]).cast("long").alias("sample_count"),
        F.lit(facts["train_count"]).cast("long").alias("train_count"),
        F.lit(facts["test_count"]).cast("long").alias("test_count"),
        F.lit(facts["label_count"]).cast("long").alias("label_count"),
        F.lit(facts["test_size"]).cast("double").alias("test_size"),
        F.lit(facts["random_state"]).cast("int").alias("random_state"),
        _div(F.col("correct"), F.lit(facts["test_count"])).alias("accuracy"),
        F.coalesce(F.col("macro_f1"), F.lit(0.0)).alias("macro_f1"),
        F.coalesce(F.col("weighted_f1"), F.lit(0.0)).alias("weighted_f1"))


def confusing_pairs(confusion: DataFrame) -> DataFrame:
    """Off-diagonal pairs with a count, most frequent first, ranked from 1."""
    off = confusion.where((F.col("expected_label") != F.col("predicted_label")) & (F.col("pair_count") > 0))
    w = Window.orderBy(F.desc("pair_count"), "expected_label", "predicted_label")
    return off.select(F.row_number().over(w).cast("int").alias("pair_rank"), "expected_label", "predicted_label",
                      "pair_count")


def label_counts(labelled: DataFrame, label: str = "label") -> DataFrame:
    return labelled.groupBy(label).agg(F.count("*").alias("record_count"))


OVERALL = "__overall__"


def per_label_accuracy(predictions: DataFrame) -> DataFrame:
    """Correct, total and accuracy (4 places) per expected label and overall."""
    correct = F.col("expected_label") == F.col("predicted_label")
    r = predictions.rollup("expected_label").agg(F.count_if(correct).alias("correct"),
                                                 F.count("*").alias("total"), F.grouping("expected_label").alias("g"))
    return r.select(F.when(F.col("g") == 1, F.lit(OVERALL)).otherwise(F.col("expected_label")).alias("label"),
                    F.col("correct").cast("long").alias("correct"), F.col("total").cast("long").alias("total"),
                    F.when(F.col("total") > 0, round_half_even(F.col("correct") / F.col("total"), 4))
                    .otherwise(F.lit(0.0)).alias("accuracy"))
