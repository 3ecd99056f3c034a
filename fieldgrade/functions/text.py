"""Text expressions shared by the inventory, feature and rule operators."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words accepted for three-state field flags (after trimming and lower-casing).
FIELD_TRUE_WORDS = ["true", "1", "yes", "y", "是"]
FIELD_FALSE_WORDS = ["false", "0", "no", "n", "否"]
# Words accepted as true in catalog files; anything else is false.
CATALOG_TRUE_WORDS = ["true", "1", "yes", "y"]

# Han characters recognised by identifiers, comments and the Chinese ratio.
HAN = "\u4e00-\u9fff"

METADATA_COLUMNS = ["table_name", "table_comment", "column_name", "column_comment",
                    "data_type", "business_context"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_or_empty(col: str | Column) -> Column:
    """The value as given, null becoming the empty string."""
    return F.coalesce(_c(col).cast("string"), F.lit(""))


# Leading or trailing white space as Python's str.strip() sees it.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def strip(col: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, wide spaces)."""
    return F.regexp_replace(_c(col).cast("string"), _EDGE_SPACE, "")


# A border of plain ASCII characters: "the start or none of these" and "none of these or the end".
_BEFORE = re.compile(r"^\(\^\|\[\^([0-9A-Za-z_-]+)\]\)(?![*+?{])")
_AFTER = re.compile(r"(?<!\\)\(\[\^([0-9A-Za-z_-]+)\]\|\$\)$")


def search_pattern(pattern: str) -> str:
    """A pattern that is found in the same texts, but faster if ``pattern`` asks for borders.

    ``(^|[^0-9])`` at its start and ``([^0-9]|$)`` at its end become a look behind and a look ahead for the
    characters themselves, which Java tests in a table; negated classes cost it several calls at every place
    of a text. What is matched differs, so this only serves to tell whether there is a match. Patterns that refer to groups
    or quote text stay as they are.
    """
    if re.search(r"\\[1-9kQ]", pattern):
        return pattern
    return _AFTER.sub(r"(?![\1])", _BEFORE.sub(r"(?<![\1])", pattern))


def trimmed_or_empty(col: str | Column) -> Column:
    return strip(text_or_empty(col))


def field_flag(col: str | Column) -> Column:
    """Three-state flag: true/1/yes/y/是 → true, false/0/no/n/否 → false, else null."""
    t = F.lower(strip(col))
    return (F.when(t.isin(FIELD_TRUE_WORDS), F.lit(True))
            .when(t.isin(FIELD_FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def catalog_flag(col: str | Column) -> Column:
    """Catalog flag: true only for true/1/yes/y (trimmed, any case)."""
    return F.coalesce(F.lower(strip(col)).isin(CATALOG_TRUE_WORDS), F.lit(False))


def pipe_list(col: str | Column) -> Column:
    """Split a pipe-separated cell, trim items, drop blanks; order and case kept."""
    items = F.transform(F.split(text_or_empty(col), r"\|"), lambda x: strip(x))
    return F.filter(items, lambda x: x != "")


def name_parts(col: str | Column) -> Column:
    """Lower-cased parts of an identifier.

    A break goes where a lower-case letter or digit meets a capital and at every
    run of characters other than ASCII letters, digits and Han characters, so
    ``homeAddr2Line`` gives home, addr2, line and ``HTTPServer`` stays one part.
    """
    spaced = F.regexp_replace(text_or_empty(col), "([a-z0-9])([A-Z])", "$1 $2")
    parts = F.split(spaced, f"[^0-9A-Za-z{HAN}]+")
    return F.filter(F.transform(parts, lambda x: F.lower(x)), lambda x: x != "")


def comment_words(col: str | Column) -> Column:
    """Lower-cased runs of Han characters or of ASCII word characters."""
    return F.regexp_extract_all(F.lower(text_or_empty(col)),
                                F.lit(f"[{HAN}]+|[A-Za-z0-9_]+"), 0)


def metadata_text(prefix: str = "") -> Column:
    """Table name, table comment, column name, column comment, type and context joined by spaces."""
    return F.concat_ws(" ", *[text_or_empty(prefix + c) for c in METADATA_COLUMNS])


def rule_haystack(samples: str | Column = "samples") -> Column:
    """Lower-cased metadata text, the single sample and all samples, joined by spaces."""
    return F.lower(F.concat_ws(" ", metadata_text(), text_or_empty("sample_value"),
                               F.array_join(F.coalesce(_c(samples), F.array().cast("array<string>")), " ")))


def shortest_decimal(col: str | Column) -> Column:
    """A double written in shortest round-trip form with at least one decimal (8.33, 11.0)."""
    return _c(col).cast("double").cast("string")

