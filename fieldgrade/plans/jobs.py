"""Jobs over a data folder holding the estate's tables as ``<name>.parquet``.

Each job takes a session and the folder and returns a DataFrame. Jobs that
also write outputs (models, reports, evaluation sheets, quarantine tables)
write them below the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.operators import features as feat
from fieldgrade.operators import model as nb
from fieldgrade.operators import profiling, rules as rule_ops
from fieldgrade.operators.classify import catalog_boosts as boosts_op
from fieldgrade.operators.classify import classify_fields as classify_op
from fieldgrade.operators.grading import apply_label_policy as policy_op
from fieldgrade.operators.grading import grade_columns
from fieldgrade.plans import analysis
from fieldgrade.plans import warehouse as wh
from fieldgrade.session import work_path
from fieldgrade.sources import catalogs, harvest, inventory
from fieldgrade.sources.files import write_report_csv, write_report_json
from fieldgrade.sources.tables import read_table


# ------------------------------------------------------------------ inputs


def _detectors(spark: SparkSession, data_dir: str):
    return catalogs.load_detectors(read_table(spark, data_dir, "detectors"))


def _rules(spark: SparkSession, data_dir: str):
    return catalogs.collect_rules(load_risk_rules(spark, data_dir))


def _policy_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_label_catalog(spark, data_dir)


def _policies(spark: SparkSession, data_dir: str):
    return catalogs.collect_policies(_policy_df(spark, data_dir))


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed field records, one per distinct valid inventory observation."""
    return inventory.normalize_fields(read_table(spark, data_dir, "field_records"))


def quarantine_invalid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations without a table or column name, with the reason; also written as a table."""
    q = inventory.quarantine_invalid_fields(read_table(spark, data_dir, "field_records"))
    path = work_path(spark, "quarantine")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_label_catalog(read_table(spark, data_dir, "label_policies"))


def load_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_risk_rules(read_table(spark, data_dir, "risk_rules"))


def _enriched(spark: SparkSession, data_dir: str, labelled: bool = False) -> DataFrame:
    """Features of all records, or of the labelled ones, which are all that training reads."""
    fields = _labelled(spark, data_dir) if labelled else normalize_fields(spark, data_dir)
    return analysis.enrich(fields, _detectors(spark, data_dir))


# ------------------------------------------------------------------ features


def profile_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_samples(normalize_fields(spark, data_dir), _detectors(spark, data_dir))


def detect_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.operators.patterns import detect_patterns as detect
    return detect(normalize_fields(spark, data_dir), _detectors(spark, data_dir)).select("record_id", "patterns")


def tokenize_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tokenize_metadata(normalize_fields(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("record_id", "feature_text")


def explain_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("record_id", "evidence")


# ------------------------------------------------------------------ rules and grading


def _matched(spark: SparkSession, data_dir: str, whole_token: bool = False) -> DataFrame:
    from fieldgrade.operators.patterns import detect_patterns as detect
    fields = detect(normalize_fields(spark, data_dir), _detectors(spark, data_dir))
    return rule_ops.add_rule_matches(fields, _rules(spark, data_dir), whole_token)


def match_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled rule each record triggers, with the triggers, ranked by priority."""
    return rule_ops.explode_matches(_matched(spark, data_dir))


def match_risk_rules_whole_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`match_risk_rules`, but ASCII keywords must stand as whole tokens."""
    return rule_ops.explode_matches(_matched(spark, data_dir, whole_token=True))


def aggregate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_ops.aggregate_findings(_matched(spark, data_dir))


def apply_label_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = inventory.labelled_fields(normalize_fields(spark, data_dir))
    out = policy_op(fields, _policy_df(spark, data_dir))
    return out.select("record_id", "label", "policy_label", F.col("policy_category").alias("category"),
                      "base_level", F.col("policy_controls").alias("controls"))


def _graded_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _matched(spark, data_dir).where(F.col("label").isNotNull())
    found = m.select("*", *rule_ops.findings_columns(F.col("matches")))
    pol = policy_op(found, _policy_df(spark, data_dir))
    return pol.select("*", *grade_columns(F.col("label"), F.lit(1.0), None))


def grade_labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade steward-labelled fields, taking the label as a classification with confidence 1.0."""
    g = _graded_labelled(spark, data_dir)
    return g.select("record_id", "label", "level", "requires_review",
                    F.col("grading_confidence").alias("confidence"), F.col("grade_controls").alias("controls"),
                    "risk_tags", "matched_rules", "legal_basis", "rule_category_level1", "rule_category_level2",
                    F.lit("rule").alias("source"))


def catalog_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.operators.patterns import detect_patterns as detect
    fields = detect(normalize_fields(spark, data_dir), _detectors(spark, data_dir))
    return boosts_op(fields, _policies(spark, data_dir), _detectors(spark, data_dir))


# ------------------------------------------------------------------ model


MODEL_FORMAT = "v3"


def stored_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the inventory model of ``data_dir`` is stored, below the checkpoint folder."""
    import hashlib
    from fieldgrade.session import checkpoint_root
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/fieldgrade/models/{MODEL_FORMAT}/inventory-{digest}"


def _trained(spark: SparkSession, data_dir: str, reuse: bool = False, labelled: bool = False) -> tuple[DataFrame, nb.Model]:
    """Enriched inventory (or its labelled part) and its model: freshly trained, or the stored one when ``reuse``."""
    enriched = analysis.checkpointed(_enriched(spark, data_dir, labelled))
    if reuse:
        model = analysis.load_or_train(spark, enriched, stored_model_path(spark, data_dir))
    else:
        model = analysis.train_on_labelled(spark, enriched, work_path(spark, "model"))
    return enriched, model


def train_field_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the steward-labelled inventory and store the model tables; returns the classes."""
    _, model = _trained(spark, data_dir, labelled=True)
    return model.classes.select("label", "train_rows", "log_prior")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _trained(spark, data_dir, labelled=True)
    return model.vocab


def class_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _trained(spark, data_dir, labelled=True)
    return model.weights.join(model.classes.select("label", "unseen_log_prob"), "label").select(
        "label", "term", "term_sum", "log_prob", "unseen_log_prob")


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, model = _trained(spark, data_dir)
    records = enriched.count()
    tf = nb.term_counts(enriched, "record_id", records=records)
    return nb.tfidf(tf, model.vocab, "record_id", int(model.param("vocab_size")), records)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, model = _trained(spark, data_dir)
    return nb.predict_proba(enriched, model)


def predict_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unboosted predictions with top candidates, evidence and review flag; written as JSON lines.

    Uses the stored model, training and storing it first only when it is absent.
    """
    enriched, model = _trained(spark, data_dir, reuse=True)
    out = nb.predict_top_k(enriched, model, carry=("patterns", "evidence")).select(
        "record_id", "label", "confidence", "candidates", "need_review", "patterns", "evidence")
    path = work_path(spark, "predictions")
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(out.schema).json(path)


def classify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, model = _trained(spark, data_dir)
    return classify_op(enriched, model, _policies(spark, data_dir), _detectors(spark, data_dir))


def _analyzed(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    enriched = analysis.checkpointed(_enriched(spark, data_dir))
    model = analysis.load_or_train(spark, enriched, stored_model_path(spark, data_dir), retrain=retrain)
    return analysis.classify_and_grade(enriched, model, _policies(spark, data_dir), _policy_df(spark, data_dir),
                                       _rules(spark, data_dir), _detectors(spark, data_dir))


def analyze_fields(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    """Classify and grade every valid record; writes the flat report (CSV) and nested results (JSON).

    Uses the stored model; trains and stores it only when it is absent or ``retrain`` is set.
    Invalid input rows are written to a quarantine table beside the reports.
    """
    graded = analysis.checkpointed(_analyzed(spark, data_dir, retrain))
    flat = analysis.flat_report(graded)
    out = work_path(spark, "analysis")
    inventory.quarantine_invalid_fields(read_table(spark, data_dir, "field_records")).write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    write_report_csv(flat, f"{out}/report_csv")
    write_report_json(analysis.nested_report(graded), f"{out}/results_json")
    return flat


def summarize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.summarize_report(_analyzed(spark, data_dir))


# ------------------------------------------------------------------ warehouse


def harvested_fields(spark: SparkSession, data_dir: str, k: int = harvest.DEFAULT_SAMPLES) -> DataFrame:
    return harvest.harvest_fields(read_table(spark, data_dir, "column_catalog"),
                                  read_table(spark, data_dir, "cell_values"), k)


def harvest_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvested_fields(spark, data_dir)


def warehouse_sensitivity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which warehouse columns are sensitive and why, from metadata and three samples, by rules alone."""
    return wh.warehouse_sensitivity(harvested_fields(spark, data_dir), _detectors(spark, data_dir),
                                    _rules(spark, data_dir))


def sensitivity_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.sensitivity_by_table(warehouse_sensitivity_scan(spark, data_dir))


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_values(read_table(spark, data_dir, "cell_values"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(read_table(spark, data_dir, "column_catalog"),
                                     read_table(spark, data_dir, "cell_values"))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_profile_columns(read_table(spark, data_dir, "column_catalog"),
                                            read_table(spark, data_dir, "cell_values"))


def pattern_match_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.pattern_match_ratios(_values(spark, data_dir), _detectors(spark, data_dir))


def strong_format_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    ratios = profiling.pattern_match_ratios(_values(spark, data_dir), _detectors(spark, data_dir))
    return profiling.strong_format_columns(ratios, read_table(spark, data_dir, "column_catalog"))


def classify_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and grade warehouse columns with the model trained on the labelled inventory."""
    _, model = _trained(spark, data_dir, labelled=True)
    detectors = _detectors(spark, data_dir)
    fields = harvested_fields(spark, data_dir).withColumn("label", F.lit(None).cast("string"))
    enriched = analysis.enrich(fields, detectors)
    graded = analysis.classify_and_grade(enriched, model, _policies(spark, data_dir), _policy_df(spark, data_dir),
                                         _rules(spark, data_dir), detectors, key="field_id",
                                         carry=("database_name",))
    return graded.select("field_id", "database_name", "table_name", "column_name", "label_id", "category",
                         "confidence", "need_review", "level", "requires_review", "matched_rules").withColumnRenamed(
        "label_id", "label")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each enabled rule fires on inventory records and on warehouse columns."""
    rec = rule_ops.explode_matches(_matched(spark, data_dir))
    rec_counts = rec.groupBy("rule_ordinal").agg(
        F.count("*").alias("records_matched"),
        F.count_if(~F.exists("matched_by", lambda x: x.startswith("regex:"))).alias("keyword_only"))
    scanned = wh.rule_scan(harvested_fields(spark, data_dir), _detectors(spark, data_dir), _rules(spark, data_dir))
    col_counts = scanned.select(F.explode_outer("matches.rule_ordinal").alias("rule_ordinal")).where(
        F.col("rule_ordinal").isNotNull()).groupBy(
        "rule_ordinal").agg(F.count("*").alias("columns_matched"))
    rules = load_risk_rules(spark, data_dir).select(F.col("ordinal"), "rule_id")
    out = (rules.join(F.broadcast(rec_counts), rules.ordinal == rec_counts.rule_ordinal, "left").drop("rule_ordinal")
           .join(F.broadcast(col_counts), rules.ordinal == col_counts.rule_ordinal, "left").drop("rule_ordinal"))
    return out.select("ordinal", "rule_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("records_matched", "keyword_only", "columns_matched")])


# The shared benchmark tables whose columns the schema scan grades.
SHARED_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
                 "documents", "embeddings", "pages", "benchmark", "labels", "conversations"]


def shared_tables_sensitivity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every column of the shared tables by rules, from schema and three smallest cell texts."""
    tables = {t: read_table(spark, data_dir, t) for t in SHARED_TABLES}
    fields = harvest.harvest_table_fields(tables)
    scanned = wh.rule_scan(fields, _detectors(spark, data_dir), _rules(spark, data_dir))
    return scanned.select("table_name", "column_name", "data_type", F.col("rule_level").alias("level"),
                          "matched_rules", "review_required")


def current_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation of every field key, merged scan batch by scan batch."""
    from fieldgrade.plans.inventory import merge_scans
    fields = inventory.normalize_fields(read_table(spark, data_dir, "field_records"),
                                        keep=("database_name", "scan_id", "scanned_at"))
    return merge_scans(spark, fields, work_path(spark, "inventory"))


# ------------------------------------------------------------------ advice


def normalize_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed advisor grades from raw replies; unusable replies carry ``parse_ok`` false and an error."""
    from fieldgrade.operators.advice import normalize_advice as normalize
    return normalize(read_table(spark, data_dir, "advisor_replies")).drop("replied_at")


def _advice(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.operators.advice import normalize_advice as normalize
    return normalize(read_table(spark, data_dir, "advisor_replies"))


def merge_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule grades of labelled fields merged with each record's latest usable advice.

    Unusable replies are written beside the merged grades.
    """
    from fieldgrade.operators.advice import merge_grades as merge
    rule = grade_labelled_fields(spark, data_dir)
    advice = _advice(spark, data_dir)
    out = work_path(spark, "advice")
    advice.where(~F.col("parse_ok")).select("reply_id", "record_id", "error").write.mode("overwrite").parquet(
        f"{out}/unusable_replies")
    merged = merge(rule, advice)
    return merged.select("record_id", "level", "confidence", "requires_review", "controls", "risk_tags",
                         "matched_rules", "legal_basis", "rule_category_level1", "rule_category_level2", "source")


def advisor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample-free grading request per distinct prompt, for a model that is asked offline.

    Requests are written as JSON lines, and beside them which request serves each record, so that
    replies can be joined back.
    """
    return _write_requests(analysis.checkpointed(_classified_requests(spark, data_dir)), work_path(spark, "advisor-requests"))


def _classified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, model = _trained(spark, data_dir)
    carry = ("table_name", "table_comment", "column_name", "column_comment", "data_type", "evidence", "profile")
    return classify_op(enriched, model, _policies(spark, data_dir), _detectors(spark, data_dir), carry=carry).withColumnRenamed("label", "label_id")


def _write_requests(classified: DataFrame, out: str) -> DataFrame:
    from fieldgrade.operators.advice import distinct_requests
    requests, served = distinct_requests(classified)
    requests.write.option("ignoreNullFields", "false").json(f"{out}/requests")
    served.write.parquet(f"{out}/records_served")
    return classified.sparkSession.read.schema(requests.schema).json(f"{out}/requests")


def analyze_fields_with_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse every field, then merge recorded advice into each rule grade (the rule level is a floor).

    Sample-free advisor requests, one per distinct prompt, and unusable replies are written beside the reports.
    """
    from fieldgrade.operators.advice import latest_advice, merge_columns
    graded = analysis.checkpointed(_analyzed(spark, data_dir))
    out = work_path(spark, "analysis-advice")
    _write_requests(graded, f"{out}/advisor")
    advice = _advice(spark, data_dir)
    advice.where(~F.col("parse_ok")).select("reply_id", "record_id", "error").write.mode("overwrite").parquet(
        f"{out}/unusable_replies")
    rule = (graded.withColumnRenamed("confidence", "classification_confidence").drop("controls")
            .withColumnRenamed("grading_confidence", "confidence").withColumnRenamed("grade_controls", "controls")
            .withColumnRenamed("grading_source", "source"))
    j = rule.join(latest_advice(advice), "record_id", "left")
    merged = j.select([c for c in j.columns if c not in ("level", "confidence", "requires_review", "controls",
                                                         "source")] + merge_columns())
    opinion = F.format_string("模型意见（%s）：%s", "advice.level", "advice.reason")
    reason = (F.when(F.col("advice").isNotNull(), F.concat_ws(
        "", "reason", opinion, F.when(F.col("advice_lowered"), F.lit("它低于规则要求，未采用。"))))
        .when(F.col("replies") > 0, F.concat("reason", F.lit("模型回复无法解析，级别只依规则而定，请人工核对。")))
        .otherwise(F.col("reason")))
    final = (merged.withColumn("reason", reason).withColumnRenamed("confidence", "grading_confidence")
             .withColumnRenamed("controls", "grade_controls").withColumnRenamed("source", "grading_source")
             .withColumnRenamed("classification_confidence", "confidence"))
    flat = analysis.flat_report(final)
    write_report_csv(flat, f"{out}/report_csv")
    write_report_json(analysis.nested_report(final), f"{out}/results_json")
    return flat


# ------------------------------------------------------------------ evaluation


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.labelled_fields(normalize_fields(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.operators.evaluation import label_counts as counts
    return counts(_labelled(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded train/test split of the labelled records, stratified by label when every label has 2+ rows."""
    from fieldgrade.operators.evaluation import split
    parts, _ = split(_labelled(spark, data_dir).select("record_id", "label"))
    return parts


def _holdout_tables(spark: SparkSession, data_dir: str, boosted: bool) -> tuple[dict, str]:
    from fieldgrade.plans.evaluate import evaluation_tables, holdout
    enriched = analysis.checkpointed(_enriched(spark, data_dir, labelled=True))
    out = work_path(spark, "evaluation")
    policies = _policies(spark, data_dir) if boosted else None
    pred, facts = holdout(spark, enriched, out, policies, _detectors(spark, data_dir),
                          stratify=True if boosted else None)
    tables = evaluation_tables(analysis.checkpointed(pred), facts, policies)
    return tables, out


def _write_evaluation(spark: SparkSession, tables: dict, out: str, labelled: DataFrame) -> None:
    """Write the evaluation sheets: summary, predictions, confusion, report, label counts, confusing pairs."""
    from fieldgrade.operators.evaluation import label_counts as counts
    t = dict(tables)
    t["predictions"] = analysis.prediction_sheet(t["predictions"])
    t["label_counts"] = counts(labelled)
    t["confusing_pairs_top10"] = t["confusing_pairs"].where(F.col("pair_rank") <= 10)
    for name, df in t.items():
        df.write.mode("overwrite").parquet(f"{out}/sheets/{name}")


def evaluate_holdout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout evaluation with catalog boosts; writes the evaluation sheets and returns the summary."""
    tables, out = _holdout_tables(spark, data_dir, boosted=True)
    _write_evaluation(spark, tables, out, _labelled(spark, data_dir))
    return tables["summary"]


def evaluate_holdout_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout evaluation without boosts (fallback split for rare labels); writes the sheets."""
    tables, out = _holdout_tables(spark, data_dir, boosted=False)
    _write_evaluation(spark, tables, out, _labelled(spark, data_dir))
    return tables["summary"]


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test field of the catalog-boosted evaluation with its expected and predicted label, and why.

    The sheet is written beside the other evaluation sheets.
    """
    tables, out = _holdout_tables(spark, data_dir, boosted=True)
    _write_evaluation(spark, tables, out, _labelled(spark, data_dir))
    return spark.read.parquet(f"{out}/sheets/predictions")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, _ = _holdout_tables(spark, data_dir, boosted=True)
    return tables["confusion"]


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, _ = _holdout_tables(spark, data_dir, boosted=True)
    return tables["report"]


def confusing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, _ = _holdout_tables(spark, data_dir, boosted=True)
    return tables["confusing_pairs"]


# ------------------------------------------------------------------ generated training data


GENERATED_COLUMNS = ["template_label", "row_index", "table_name", "table_comment", "column_name", "column_comment",
                     "data_type", "business_context", "samples", "nullable", "is_primary_key", "is_unique", "label"]


def generate_training_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.operators.generate import generate_training_fields as generate
    return generate(read_table(spark, data_dir, "field_templates")).select(*GENERATED_COLUMNS)


def train_generated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 60 rows per template, store them as JSON lines, train and store the model."""
    from fieldgrade.operators.generate import generate_training_fields as generate
    from fieldgrade.plans.training import train_generated
    templates = read_table(spark, data_dir, "field_templates")
    out = work_path(spark, "generated")
    generate(templates, 60, 3, 42).select(*GENERATED_COLUMNS).write.mode("overwrite").json(f"{out}/training_rows")
    model = train_generated(spark, templates, _detectors(spark, data_dir), f"{out}/model")
    return model.classes.select("label", "train_rows", "log_prior")


def _generated_model(spark: SparkSession, data_dir: str):
    from fieldgrade.plans.training import train_generated
    templates = read_table(spark, data_dir, "field_templates")
    detectors = _detectors(spark, data_dir)
    return templates, detectors, train_generated(spark, templates, detectors, work_path(spark, "generated-model"))


def validate_on_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.plans.training import VALIDATION_SEEDS, validation_predictions, validation_summary
    templates, detectors, model = _generated_model(spark, data_dir)
    return validation_summary(validation_predictions(model, templates, detectors), VALIDATION_SEEDS)


def per_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldgrade.plans.training import per_label_validation
    templates, detectors, model = _generated_model(spark, data_dir)
    return per_label_validation(model, templates, detectors)


def train_until_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of generated training until validation accuracy reaches 0.92; history and best model stored."""
    import json
    from dataclasses import asdict
    from fieldgrade.plans.training import train_until_target as loop
    out = work_path(spark, "train-until-target")
    history, summary = loop(spark, read_table(spark, data_dir, "field_templates"), _detectors(spark, data_dir), out)
    rows = [asdict(r) for r in history]
    df = spark.createDataFrame(rows, "round_index int, records_per_category int, train_records bigint, "
                                     "validation_rows bigint, validation_accuracy double, is_best boolean")
    spark.createDataFrame([(json.dumps({**summary, "rounds": rows}, ensure_ascii=False),)], "history string") \
        .write.mode("overwrite").text(f"{out}/history")
    return df
