"""Reviews of the estate and its catalogs: where labels, levels, samples and advice disagree."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgrade.functions.levels import level_rank
from fieldgrade.operators import advice as adv
from fieldgrade.operators import profiling
from fieldgrade.operators.grading import base_level
from fieldgrade.operators.patterns import detect_patterns
from fieldgrade.operators.rules import add_rule_matches, findings_columns
from fieldgrade.plans import analysis, jobs
from fieldgrade.plans.warehouse import rule_scan
from fieldgrade.session import work_path
from fieldgrade.sources.inventory import FIELD_KEY
from fieldgrade.sources.tables import read_table


def rank_or_lowest(level: Column) -> Column:
    """The rank of a level, with no level at all below any code."""
    return F.when(level.isNull(), -1).otherwise(level_rank(level))


def rule_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid inventory record with the level and the rules that the rule catalog gives it."""
    return rule_scan(jobs.normalize_fields(spark, data_dir), jobs._detectors(spark, data_dir), jobs._rules(spark, data_dir))


def steward_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose observations carry different steward labels, a row per field and label.

    Each spelling trains a class of its own; ``has_policy`` tells which of them the label catalog knows.
    """
    known = [r["label_id"] for r in jobs.load_label_catalog(spark, data_dir).select("label_id").collect()]
    labels = (jobs._labelled(spark, data_dir).groupBy(*FIELD_KEY, "label")
              .agg(F.count("*").alias("record_count"), F.max("scanned_at").alias("last_scanned_at")))
    several = F.count("*").over(Window.partitionBy(*FIELD_KEY)) > 1
    return (labels.withColumn("several", several).where("several").drop("several")
            .withColumn("has_policy", F.col("label").isin(known)))


def sensitivity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation whose rule-based level differs from that of the field's observation before it.

    Observations follow one another by scan time, so late arrivals take their true place. Only ids,
    levels and rule names are sorted.
    """
    seen = rule_levels(spark, data_dir).select("record_id", *FIELD_KEY, "scanned_at", F.col("rule_level").alias("level"), "matched_rules")
    before = F.lag(F.struct("record_id", "level", "matched_rules")).over(Window.partitionBy(*FIELD_KEY).orderBy("scanned_at", "record_id"))
    now, then = rank_or_lowest(F.col("level")), rank_or_lowest(F.col("before.level"))
    return (seen.withColumn("before", before).where(F.col("before").isNotNull() & (now != then))
            .select("record_id", *FIELD_KEY, "scanned_at", F.col("before.record_id").alias("previous_record_id"),
                    F.col("before.level").alias("previous_level"), "level",
                    F.when(now > then, "raised").otherwise("lowered").alias("change"),
                    F.array_except("matched_rules", "before.matched_rules").alias("new_rules"),
                    F.array_except("before.matched_rules", "matched_rules").alias("lost_rules")))


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells of each catalogued column hold each of its values, compared exactly."""
    values = profiling.column_values(read_table(spark, data_dir, "cell_values"))
    return (values.join(read_table(spark, data_dir, "column_catalog").select("column_uid"), "column_uid", "left_semi")
            .select("column_uid", F.col("value").alias("cell_value"), F.col("cells").alias("cell_count")))


def implied_levels(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The highest policy level among the labels that each detector speaks for."""
    level = base_level(F.col("default_level"), F.col("is_sensitive_personal_info"), F.col("is_personal_info"), F.col("important_data_hint"))
    policies = jobs.load_label_catalog(spark, data_dir).select("label_id", level.alias("level"), level_rank(level).alias("rank"))
    of = {r["label_id"]: (r["rank"], r["level"]) for r in policies.collect()}
    known = {d.name: [of[label] for label, _ in d.boosts if label in of] for d in jobs._detectors(spark, data_dir)}
    return {name: max(levels, key=lambda x: x[0])[1] for name, levels in known.items() if levels}


def hidden_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with cells in a format more sensitive than the scan of names and a few samples found.

    All cells count, so one card number among millions of remarks is reported.
    """
    implied = implied_levels(spark, data_dir)
    detectors = [d for d in jobs._detectors(spark, data_dir) if d.name in implied]
    level = F.coalesce(*(F.when(F.col("detector_name") == name, F.lit(lvl)) for name, lvl in implied.items()), F.lit(None).cast("string"))
    ratios = profiling.pattern_match_ratios(jobs._values(spark, data_dir), detectors).withColumn("implied_level", level)
    scan = jobs.warehouse_sensitivity_scan(spark, data_dir).select("column_uid", "database_name", "table_name", "column_name", F.col("level").alias("scan_level"))
    return (ratios.join(scan, "column_uid").where(rank_or_lowest(F.col("implied_level")) > rank_or_lowest(F.col("scan_level")))
            .select("column_uid", "database_name", "table_name", "column_name", "detector_name", "scan_level", "implied_level",
                    "match_count", "value_count", "match_ratio"))


def advisor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each advisor model's replies compare with the rule levels of the same records."""
    replies = adv.normalize_advice(read_table(spark, data_dir, "advisor_replies"), carry=("model_name",))
    judged = (replies.select("record_id", "model_name", "parse_ok", "level", "requires_review", "confidence")
              .join(rule_levels(spark, data_dir).select("record_id", "rule_level"), "record_id"))
    usable, rule = F.col("parse_ok"), F.col("rule_level")
    gap = level_rank(F.col("level")) - level_rank(rule)
    return judged.groupBy("model_name").agg(
        F.count("*").alias("replies"), F.count_if(~usable).alias("unusable"),
        *(F.count_if(usable & rule.isNotNull() & outcome).alias(name)
          for name, outcome in (("below_rule", gap < 0), ("same_as_rule", gap == 0), ("above_rule", gap > 0))),
        F.count_if(usable & rule.isNull()).alias("no_rule"),
        F.count_if(usable & F.col("requires_review")).alias("review_requested"),
        F.avg(F.when(usable, F.col("confidence"))).alias("mean_confidence"))


#: Detector names that rules may use for a detector of another name, and that detector.
PATTERN_ALIASES = {"looks_like_secret": "secret_token", "looks_like_id_number": "id_number"}


def pattern_alias_impact(spark: SparkSession, data_dir: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Records that would be graded higher if rules could name detectors by ``aliases`` (alias to detector).

    A record that an alias applies to would be L4 whatever its rules say.
    """
    names = PATTERN_ALIASES if aliases is None else aliases
    rules = jobs._rules(spark, data_dir)
    hits = F.array_compact(F.array(*(F.when(F.array_contains("patterns", detector), F.lit(alias)) for alias, detector in names.items()),
                                   F.lit(None).cast("string")))
    # Stored first: Spark would move the condition to the raw rows and search their texts again for every detector it names.
    detected = analysis.checkpointed(detect_patterns(jobs.normalize_fields(spark, data_dir), jobs._detectors(spark, data_dir)))
    named = add_rule_matches(detected.withColumn("aliases", hits).where(F.size("aliases") > 0), rules)
    plain = named.select("*", *findings_columns(F.col("matches")))
    aliased = add_rule_matches(plain.withColumn("patterns", F.concat("patterns", "aliases")), rules, out="aliased_matches")
    before = F.transform("matches", lambda m: m.rule_ordinal)
    added = F.filter("aliased_matches", lambda m: ~F.array_contains(before, m.rule_ordinal))
    return aliased.select("record_id", "aliases", "rule_level", (~F.col("rule_level").eqNullSafe("L4")).alias("raised"),
                          F.transform(added, lambda m: m.rule_id).alias("added_rules"))


def rule_catalog_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that name detectors nobody emits, and ASCII keywords that identifiers hold only inside longer words.

    The keywords are tested on every distinct identifier in one projection; what is counted is small.
    """
    rules, known = jobs._rules(spark, data_dir), {d.name.lower() for d in jobs._detectors(spark, data_dir)}
    unknown = sorted({(r.ordinal, r.rule_id, x.lower()) for r in rules for x in r.regex_features if x.lower() not in known})
    keywords = sorted({(r.ordinal, r.rule_id, k.lower()) for r in rules for k in r.keywords if k.isascii()})
    fields, catalog = jobs.normalize_fields(spark, data_dir), read_table(spark, data_dir, "column_catalog")
    names = [t.select(F.lower(F.trim(c)).alias("name")) for t in (fields, catalog) for c in ("table_name", "column_name")]
    names = names[0].union(names[1]).union(names[2]).union(names[3]).distinct()
    name = F.col("name")
    inside = (F.when(name.contains(k) & ~name.rlike(f"(?<![a-z0-9]){re.escape(k)}(?![a-z0-9])"), F.lit(k)) for k in sorted({k for *_, k in keywords}))
    found = (names.select("name", F.explode(F.array_compact(F.array(*inside, F.lit(None).cast("string")))).alias("item"))
             .groupBy("item").agg(F.count("*").alias("identifiers"), F.min("name").alias("example")))
    schema = "ordinal int, rule_id string, item string"
    waiting = spark.createDataFrame(unknown, schema).select("ordinal", "rule_id", F.lit("unknown_detector").alias("issue"), "item",
                                                            F.lit(0).cast("long").alias("identifiers"), F.lit(None).cast("string").alias("example"))
    return waiting.union(spark.createDataFrame(keywords, schema).join(found, "item")
                         .select("ordinal", "rule_id", F.lit("keyword_inside_word"), "item", "identifiers", "example"))


def analyze_with_advisor(spark: SparkSession, data_dir: str, advisor: adv.Advisor, store: str | None = None, **limits) -> DataFrame:
    """Analyse every field, ask ``advisor`` about each, and merge its usable replies into the rule grades.

    Prompts hold no samples and each distinct one is asked once. Replies are kept in the table at
    ``store`` (by default a new one below the checkpoint folder); with the same table a later run asks
    only what is new or has failed. An unusable reply or a failed call leaves the rule grade, which then
    needs review, and is returned with its error.
    """
    return advised_grades(analysis.checkpointed(jobs._analyzed(spark, data_dir)), advisor, store or work_path(spark, "advisor-replies"), **limits)


def advised_grades(graded: DataFrame, advisor: adv.Advisor, store: str, **limits) -> DataFrame:
    """Rule grades merged with the replies of ``advisor``, as in :func:`analyze_with_advisor`; ``calls`` tells how often a prompt was asked."""
    replies = adv.advise_fields(adv.build_advisor_requests(graded), advisor, store, **limits).withColumnRenamed("error", "call_error")
    read = adv.normalize_advice(replies.withColumn("reply_id", F.col("record_id")), carry=("reply_text", "call_error", "calls"))
    grade = F.when(F.col("parse_ok"), F.struct("level", "confidence", "requires_review", "controls", "reason"))
    read = read.select("record_id", "reply_text", "parse_ok", F.coalesce("call_error", "error").alias("error"), "calls",
                       grade.alias("advice"), F.lit(1).alias("replies"))
    rule = graded.select("record_id", "level", F.col("grading_confidence").alias("confidence"), "requires_review",
                         F.col("grade_controls").alias("controls"))
    merged = rule.join(read, "record_id").select("record_id", "reply_text", "parse_ok", "error", "calls", F.col("advice.level").alias("advisor_level"),
                                                 F.col("advice.confidence").alias("advisor_confidence"), *adv.merge_columns())
    return (merged.drop("advice_lowered").withColumnRenamed("confidence", "grading_confidence")
            .withColumnRenamed("source", "grading_source"))
