"""Label policies, risk rules and format detectors.

Catalogs are configuration that people keep. They do not grow with the data, so they are read whole and
sent to every task with the code that uses them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.functions.text import catalog_flag, pipe_list, strip, text_or_empty

def _trimmed(col: str):
    return strip(text_or_empty(col))


def load_label_catalog(raw: DataFrame) -> DataFrame:
    """One typed policy per trimmed label id; of repeated ids the later line wins."""
    typed = raw.select(
        _trimmed("label_id").alias("label_id"),
        _trimmed("category").alias("category"),
        _trimmed("description").alias("description"),
        _trimmed("default_level").alias("default_level"),
        catalog_flag("is_personal_info").alias("is_personal_info"),
        catalog_flag("is_sensitive_personal_info").alias("is_sensitive_personal_info"),
        catalog_flag("important_data_hint").alias("important_data_hint"),
        pipe_list("controls").alias("controls"),
        pipe_list("keywords").alias("keywords"),
        F.col("line_no").cast("int").alias("ordinal"))
    latest = typed.groupBy("label_id").agg(F.max_by(F.struct(*[c for c in typed.columns]), "ordinal").alias("p"))
    return latest.select("p.*")


def load_risk_rules(raw: DataFrame) -> DataFrame:
    """Typed, enabled risk rules with their file order as ``ordinal``.

    A missing column takes its default (priority 0, enabled, floor L2, no
    review); a blank ``enabled`` cell disables the rule.
    """
    cols = set(raw.columns)

    def text(c: str, default: str = ""):
        return _trimmed(c) if c in cols else F.lit(default)

    enabled = catalog_flag("enabled") if "enabled" in cols else F.lit(True)
    priority = (F.coalesce(F.nullif(_trimmed("priority"), F.lit("")).try_cast("int"), F.lit(0))
                if "priority" in cols else F.lit(0))
    review = catalog_flag("review_required") if "review_required" in cols else F.lit(False)

    def lst(c: str):
        return pipe_list(c) if c in cols else F.array().cast("array<string>")

    return raw.where(enabled).select(
        F.col("line_no").cast("int").alias("ordinal"),
        text("rule_id").alias("rule_id"),
        text("rule_name").alias("rule_name"),
        priority.cast("int").alias("priority"),
        lst("keywords").alias("keywords"),
        lst("regex_features").alias("regex_features"),
        text("output_category_level1").alias("output_category_level1"),
        text("output_category_level2").alias("output_category_level2"),
        text("minimum_level", "L2").alias("minimum_level"),
        lst("risk_tags").alias("risk_tags"),
        lst("legal_basis").alias("legal_basis"),
        text("explanation").alias("explanation"),
        lst("controls").alias("controls"),
        review.alias("review_required"))


@dataclass(frozen=True)
class Detector:
    """A value-format detector: a regular expression searched in text."""

    name: str
    pattern: str
    evidence: str
    weight: int
    boosts: tuple[tuple[str, float], ...]
    line_no: int


def load_detectors(raw: DataFrame) -> list[Detector]:
    """The detectors in output (``line_no``) order, as driver-side configuration."""
    rows = raw.select("detector_name", "pattern", "evidence", "weight", "boosts", "line_no").collect()
    out = []
    for r in sorted(rows, key=lambda r: (r["line_no"], r["detector_name"])):
        boosts = tuple((b["label_id"], float(b["weight"])) for b in (r["boosts"] or []))
        out.append(Detector(r["detector_name"], r["pattern"], r["evidence"] or "",
                            int(r["weight"] or 0), boosts, int(r["line_no"])))
    return out


@dataclass(frozen=True)
class Rule:
    ordinal: int
    rule_id: str
    priority: int
    keywords: tuple[str, ...]
    regex_features: tuple[str, ...]
    category_level1: str
    category_level2: str
    minimum_level: str
    risk_tags: tuple[str, ...]
    legal_basis: tuple[str, ...]
    explanation: str
    controls: tuple[str, ...]
    review_required: bool


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Typed rules (from :func:`load_risk_rules`) in match order: priority descending, then ordinal."""
    rows = rules.collect()
    out = [Rule(r["ordinal"], r["rule_id"], r["priority"], tuple(r["keywords"]), tuple(r["regex_features"]),
                r["output_category_level1"], r["output_category_level2"], r["minimum_level"],
                tuple(r["risk_tags"]), tuple(r["legal_basis"]), r["explanation"], tuple(r["controls"]),
                bool(r["review_required"])) for r in rows]
    return sorted(out, key=lambda r: (-r.priority, r.ordinal))


@dataclass(frozen=True)
class Policy:
    label_id: str
    category: str
    default_level: str
    is_personal_info: bool
    is_sensitive_personal_info: bool
    important_data_hint: bool
    controls: tuple[str, ...]
    keywords: tuple[str, ...]


def collect_policies(policies: DataFrame) -> list[Policy]:
    """Typed policies (from :func:`load_label_catalog`) ordered by label id."""
    rows = policies.collect()
    return sorted((Policy(r["label_id"], r["category"], r["default_level"], r["is_personal_info"],
                          r["is_sensitive_personal_info"], r["important_data_hint"],
                          tuple(r["controls"]), tuple(r["keywords"])) for r in rows),
                  key=lambda p: p.label_id)
