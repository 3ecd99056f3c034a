"""Security levels are ordinal codes L1 < L2 < L3 < L4; any other code ranks 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ["L1", "L2", "L3", "L4"]

# Display names of the four levels.
LEVEL_NAMES = {
    "L1": "公开或低敏数据",
    "L2": "内部一般数据",
    "L3": "敏感数据",
    "L4": "高敏感或重要数据",
}


def level_rank(col: Column) -> Column:
    expr = F.when(col == "L1", 1).when(col == "L2", 2).when(col == "L3", 3).when(col == "L4", 4)
    return expr.otherwise(0)


def highest_level(*cols: Column) -> Column:
    """The highest of several level codes; the first of equals is kept and nulls are skipped."""
    result = cols[0]
    for nxt in cols[1:]:
        result = (F.when(result.isNull(), nxt)
                  .when(nxt.isNull(), result)
                  .when(level_rank(nxt) > level_rank(result), nxt)
                  .otherwise(result))
    return result


def highest_level_in(levels: Column) -> Column:
    """The highest level in an array, first of equals kept; null for an empty array."""
    return F.aggregate(levels, F.lit(None).cast("string"),
                       lambda acc, x: highest_level(acc, x))


def level_name(col: Column) -> Column:
    expr = None
    for code, name in LEVEL_NAMES.items():
        expr = (F.when(col == code, F.lit(name)) if expr is None
                else expr.when(col == code, F.lit(name)))
    return expr.otherwise(col)
