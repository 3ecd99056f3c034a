"""Reusable column expressions built only from Spark's built-in functions."""

from fieldgrade.functions.levels import highest_level, level_name, level_rank
from fieldgrade.functions.text import (
    catalog_flag,
    strip,
    comment_words,
    field_flag,
    metadata_text,
    name_parts,
    pipe_list,
    rule_haystack,
    text_or_empty,
    trimmed_or_empty,
)

__all__ = [
    "catalog_flag", "comment_words", "field_flag", "highest_level", "level_name", "level_rank",
    "metadata_text", "name_parts", "pipe_list", "rule_haystack", "strip", "text_or_empty", "trimmed_or_empty",
]
