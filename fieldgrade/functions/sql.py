"""Writing catalog values into Spark SQL expression text.

Catalog-compiled expressions (detectors, rules, keyword boosts) are built as
one SQL string and parsed once by ``F.expr``, instead of hundreds of separate
column calls.
"""

from __future__ import annotations


def sql_str(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r") + "'"


def sql_str_array(values) -> str:
    values = list(values)
    if not values:
        return "cast(array() as array<string>)"
    return "array(" + ", ".join(sql_str(v) for v in values) + ")"
