"""Format detectors compiled to literal ``rlike`` predicates.

Detector patterns are configuration (a small table). Compiling each into a
literal predicate lets Spark compile the regular expression once per task and
keeps the evaluation inside generated code, with no join against the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.functions.sql import sql_str
from fieldgrade.functions.text import metadata_text, search_pattern
from fieldgrade.sources.catalogs import Detector

EMPTY_STRINGS = "array<string>"


def pattern_hits_sql(text: str, detectors: list[Detector]) -> str:
    """SQL for the names of the detectors whose pattern is found in column ``text``."""
    if not detectors:
        return f"cast(array() as {EMPTY_STRINGS})"
    cases = [f"CASE WHEN {text} RLIKE {sql_str(search_pattern(d.pattern))} THEN {sql_str(d.name)} END" for d in detectors]
    return f"array_compact(array({', '.join(cases)}))"


def searched_text(samples: str = "samples") -> Column:
    """Metadata text followed by every sample, joined by single spaces."""
    return F.concat_ws(" ", metadata_text(), F.coalesce(F.col(samples), F.array().cast(EMPTY_STRINGS)))


def detect_patterns(fields: DataFrame, detectors: list[Detector], out: str = "patterns") -> DataFrame:
    """Add the detectors that fire on each field's metadata and samples together.

    One matching sample is enough. An anchored pattern (``^…$``) cannot match
    the joined text once it holds a space.
    """
    staged = fields.select("*", searched_text().alias("_search"))
    return staged.withColumn(out, F.expr(pattern_hits_sql("_search", detectors))).drop("_search")
