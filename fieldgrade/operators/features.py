"""Metadata tokens, the weighted feature text and readable evidence.

Everything here is a row-level projection built from Spark's string, regex and
higher-order array functions, so it runs in generated code with no shuffle.
The feature text never contains raw sample values, only tokens derived from
names, comments, types, flags, the sample profile and detector hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.functions.text import comment_words, name_parts, shortest_decimal, strip, text_or_empty
from fieldgrade.sources.catalogs import Detector

# Type aliases: the first key contained in the base type decides the alias.
TYPE_ALIASES = [
    ("char", "type_string"), ("varchar", "type_string"), ("nvarchar", "type_string"),
    ("text", "type_text"), ("json", "type_json"),
    ("int", "type_integer"), ("integer", "type_integer"), ("bigint", "type_integer"),
    ("decimal", "type_decimal"), ("number", "type_decimal"), ("numeric", "type_decimal"),
    ("float", "type_decimal"), ("double", "type_decimal"),
    ("date", "type_date"), ("datetime", "type_date"), ("timestamp", "type_datetime"),
    ("bool", "type_boolean"), ("boolean", "type_boolean"),
    ("binary", "type_binary"), ("blob", "type_binary"),
]

# Readable evidence notes (Chinese, as shown to data stewards).
EVIDENCE_TABLE_SUFFIX = "表"
EVIDENCE_PRIMARY_KEY = "主键字段"
EVIDENCE_UNIQUE = "唯一字段"
EVIDENCE_FIXED_LENGTH = "样本固定长度"
EVIDENCE_HIGH_UNIQUE = "样本高唯一率"
EVIDENCE_AVG_LENGTH = "平均长度约"

STRONG_SAMPLE_RATIO = 0.6
STRONG_SAMPLE_REPEAT = 3


def _prefixed(prefix: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.concat(F.lit(prefix), t))


def identifier_tokens(col: str, prefix: str) -> Column:
    """``prefix_`` + the whole lower-cased name, then ``prefix_`` + each part."""
    whole = F.lower(text_or_empty(col))
    head = F.when(whole != "", F.array(F.concat(F.lit(prefix + "_"), whole))).otherwise(F.array().cast("array<string>"))
    return F.concat(head, _prefixed(prefix + "_", name_parts(col)))


def type_tokens(col: str = "data_type") -> Column:
    raw = F.lower(strip(text_or_empty(col)))
    base = strip(F.regexp_replace(raw, r"\(.*\)", ""))
    alias = None
    for key, name in TYPE_ALIASES:
        alias = F.when(base.contains(key), F.lit(name)) if alias is None else alias.when(base.contains(key), F.lit(name))
    toks = F.array_compact(F.array(F.concat(F.lit("raw_type_"), base), alias))
    return F.when(raw != "", toks).otherwise(F.array().cast("array<string>"))


def flag_tokens() -> Column:
    def one(col: str, name: str) -> Column:
        return F.when(F.col(col).isNotNull(),
                      F.concat(F.lit(name + "_"), F.lower(F.col(col).cast("string"))))
    return F.array_compact(F.array(one("nullable", "nullable"), one("is_primary_key", "primary_key"),
                                   one("is_unique", "unique")))


def metadata_tokens() -> Column:
    """Identifier, comment, type and flag tokens in feature order."""
    return F.concat(
        identifier_tokens("table_name", "table"), identifier_tokens("column_name", "column"),
        _prefixed("table_comment_", comment_words("table_comment")),
        _prefixed("column_comment_", comment_words("column_comment")),
        _prefixed("business_context_", comment_words("business_context")),
        type_tokens(), flag_tokens())


def tokenize_metadata(fields: DataFrame, key: str = "record_id") -> DataFrame:
    return fields.select(key, metadata_tokens().alias("tokens"))


def profile_tokens(profile: Column, detectors: list[Detector]) -> Column:
    """Tokens derived from the sample profile (never the samples themselves)."""
    fixed = [
        F.concat(F.lit("sample_count_"), profile["sample_count"].cast("string")),
        profile["length_bucket"],
        F.when(profile["fixed_length"], F.lit("sample_fixed_length")),
        F.when(profile["numeric_ratio"] >= 0.8, F.lit("sample_mostly_numeric")),
        F.when(profile["chinese_ratio"] >= 0.5, F.lit("sample_contains_chinese")),
        F.when(profile["high_unique_ratio"], F.lit("sample_high_unique_ratio")),
    ]
    parts = [F.array_compact(F.array(*fixed))]
    ratios = profile["regex_match_ratios"]
    for d in detectors:
        r = F.try_element_at(ratios, F.lit(d.name))
        tok = F.lit("sample_regex_" + d.name)
        parts.append(F.when(r >= STRONG_SAMPLE_RATIO, F.array_repeat(tok, STRONG_SAMPLE_REPEAT))
                     .when(r > 0, F.array(tok)).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def detector_tokens(patterns: Column, detectors: list[Detector]) -> Column:
    """``regex_<name>`` repeated by the detector's weight, for each hit, in detector order."""
    parts = [F.when(F.array_contains(patterns, d.name), F.array_repeat(F.lit("regex_" + d.name), d.weight))
             .otherwise(F.array().cast("array<string>")) for d in detectors if d.weight > 0]
    return F.concat(*parts) if parts else F.array().cast("array<string>")


def feature_text(detectors: list[Detector], tokens: Column | None = None, profile: str = "profile",
                 patterns: str = "patterns") -> Column:
    allt = F.concat(metadata_tokens() if tokens is None else tokens,
                    profile_tokens(F.col(profile), detectors), detector_tokens(F.col(patterns), detectors))
    return F.array_join(F.filter(allt, lambda t: t != ""), " ")


def evidence(detectors: list[Detector], profile: str = "profile", patterns: str = "patterns") -> Column:
    """Sorted (code-point order), distinct readable evidence for a record."""
    p = F.col(profile)
    hits = [F.when(F.array_contains(F.col(patterns), d.name), F.lit(d.evidence)) for d in detectors]
    notes = hits + [
        F.when(F.col("table_name") != "", F.concat(F.col("table_name"), F.lit(EVIDENCE_TABLE_SUFFIX))),
        F.when(F.col("column_comment") != "", F.col("column_comment")),
        F.when(F.col("is_primary_key"), F.lit(EVIDENCE_PRIMARY_KEY)),
        F.when(F.col("is_unique"), F.lit(EVIDENCE_UNIQUE)),
        F.when(p["fixed_length"], F.lit(EVIDENCE_FIXED_LENGTH)),
        F.when(p["high_unique_ratio"], F.lit(EVIDENCE_HIGH_UNIQUE)),
        F.when(p["avg_length"] != 0, F.concat(F.lit(EVIDENCE_AVG_LENGTH), shortest_decimal(p["avg_length"]))),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*notes))))
