"""Value profiles: of a record's few samples, and of whole warehouse columns.

Whole-column profiles are built in three skew-safe steps:

1. repeated cells (same ``column_uid`` and ``row_no``) are dropped — a shuffle
   on the cell key, which spreads even a column holding a third of all rows;
2. cells are counted per distinct ``(column_uid, value)`` with map-side partial
   aggregation, so a hot value leaves each task as one row, and value-level
   work (lengths, digit and Han tests, detector patterns) runs once per
   distinct value instead of once per cell;
3. the value table is folded per column, again with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.functions.numbers import round_half_even

from fieldgrade.functions.text import HAN, search_pattern
from fieldgrade.sources.catalogs import Detector

DIGITS_ONLY = r"^\p{Nd}+\z"
HAS_HAN = f"[{HAN}]"

PROFILE_MAP_TYPE = "map<string,double>"


def length_bucket(avg: Column) -> Column:
    return (F.when(avg == 0, "len_empty").when(avg <= 4, "len_short").when(avg <= 12, "len_medium")
            .when(avg <= 32, "len_long").otherwise("len_very_long"))


def _ratio(part: Column, total: Column) -> Column:
    return F.when(total > 0, round_half_even(part / total, 4)).otherwise(F.lit(0.0))


def _avg(total_len: Column, count: Column) -> Column:
    return F.when(count > 0, round_half_even(total_len / count, 2)).otherwise(F.lit(0.0))


# ---------------------------------------------------------------- samples


def _matches(pattern: str):
    return lambda v: v.rlike(pattern)


def sample_profile_columns(detectors: list[Detector], samples: str = "samples") -> list[Column]:
    """Profile columns computed on each row's sample array (no shuffle)."""
    values = F.filter(F.coalesce(F.col(samples), F.array().cast("array<string>")),
                      lambda x: x.isNotNull() & (x != ""))
    n = F.size(values)
    lengths = F.transform(values, lambda x: F.length(x))
    total = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
    avg = _avg(total, n)
    unique = _ratio(F.size(F.array_distinct(values)), n)
    entries = [F.struct(F.lit(d.name).alias("k"), F.size(F.filter(values, _matches(search_pattern(d.pattern)))).alias("c"))
               for d in detectors]
    ratios = (F.map_from_entries(F.transform(F.filter(F.array(*entries), lambda e: e["c"] > 0),
                                             lambda e: F.struct(e["k"], round_half_even(e["c"] / n, 4))))
              if entries else F.create_map().cast(PROFILE_MAP_TYPE))
    return [
        n.cast("int").alias("sample_count"),
        F.coalesce(F.array_min(lengths), F.lit(0)).cast("int").alias("min_length"),
        F.coalesce(F.array_max(lengths), F.lit(0)).cast("int").alias("max_length"),
        avg.alias("avg_length"),
        ((n > 0) & (F.size(F.array_distinct(lengths)) == 1)).alias("fixed_length"),
        length_bucket(avg).alias("length_bucket"),
        _ratio(F.size(F.filter(values, lambda v: v.rlike(DIGITS_ONLY))), n).alias("numeric_ratio"),
        _ratio(F.size(F.filter(values, lambda v: v.rlike(HAS_HAN))), n).alias("chinese_ratio"),
        unique.alias("unique_ratio"),
        ((unique >= 0.8) & (n >= 3)).alias("high_unique_ratio"),
        ratios.cast(PROFILE_MAP_TYPE).alias("regex_match_ratios"),
    ]


def profile_samples(fields: DataFrame, detectors: list[Detector], key: str = "record_id") -> DataFrame:
    """One profile row per record from its samples, with per-detector match ratios."""
    return fields.select(key, *sample_profile_columns(detectors))


def add_sample_profile(fields: DataFrame, detectors: list[Detector]) -> DataFrame:
    """Attach the sample profile as a ``profile`` struct column."""
    return fields.withColumn("profile", F.struct(*sample_profile_columns(detectors)))


# ---------------------------------------------------------------- whole columns


def distinct_cells(cells: DataFrame, *values: Column) -> DataFrame:
    """``column_uid, row_no`` and ``values`` (the cell text by default) without redeliveries.

    Copies of a cell are equal in all columns, so whole rows are compared, by hash and without a sort.
    """
    rows = cells.select("column_uid", "row_no", *(values or ("cell_value",)))
    return rows.repartition("column_uid", "row_no").distinct()


def column_values(cells: DataFrame) -> DataFrame:
    """Distinct non-empty values per column with their cell counts: ``column_uid, value, cells``."""
    cells = distinct_cells(cells)
    nonempty = cells.where(F.col("cell_value").isNotNull() & (F.col("cell_value") != ""))
    return nonempty.groupBy("column_uid", F.col("cell_value").alias("value")).agg(F.count("*").alias("cells"))


def _column_stats(values: DataFrame) -> DataFrame:
    v = F.col("value")
    n = F.col("cells")
    length = F.length(v)
    return values.groupBy("column_uid").agg(
        F.sum(n).alias("value_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.sum(length * n).alias("total_length"),
        F.sum(F.when(v.rlike(DIGITS_ONLY), n).otherwise(0)).alias("numeric_cells"),
        F.sum(F.when(v.rlike(HAS_HAN), n).otherwise(0)).alias("chinese_cells"),
        F.count("*").alias("distinct_values"))


def profile_columns(catalog: DataFrame, cells: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """One exact profile per catalog column over all its distinct, non-empty cells."""
    stats = _column_stats(values if values is not None else column_values(cells))
    j = catalog.select("column_uid").join(stats, "column_uid", "left")
    n = F.coalesce(F.col("value_count"), F.lit(0)).cast("long")
    avg = _avg(F.col("total_length"), n)
    unique = _ratio(F.col("distinct_values"), n)
    return j.select(
        "column_uid", n.alias("value_count"),
        F.coalesce(F.col("min_length"), F.lit(0)).cast("int").alias("min_length"),
        F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
        avg.alias("avg_length"),
        ((n > 0) & (F.col("min_length") == F.col("max_length"))).alias("fixed_length"),
        length_bucket(avg).alias("length_bucket"),
        _ratio(F.col("numeric_cells"), n).alias("numeric_ratio"),
        _ratio(F.col("chinese_cells"), n).alias("chinese_ratio"),
        unique.alias("unique_ratio"),
        ((unique >= 0.8) & (n >= 3)).alias("high_unique_ratio"))


def approx_profile_columns(catalog: DataFrame, cells: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Column profiles with an HLL distinct-count estimate instead of an exact distinct count.

    Only a length and a hash of each text are shuffled. Sketches merge in partial aggregation;
    small columns stay in the sketch's exact list mode. Estimates above the
    value count are clamped to it.
    """
    nonempty = distinct_cells(cells.where(F.col("cell_value") != ""), F.length("cell_value").alias("length"),
                              F.xxhash64("cell_value").alias("value_hash"))
    length = F.col("length")
    stats = nonempty.groupBy("column_uid").agg(
        F.count("*").alias("value_count"), F.max(length).alias("max_length"),
        F.sum(length).alias("total_length"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value_hash", lg_config_k)).alias("estimate"))
    j = catalog.select("column_uid").join(stats, "column_uid", "left")
    n = F.coalesce(F.col("value_count"), F.lit(0)).cast("long")
    approx = F.least(F.coalesce(F.col("estimate"), F.lit(0)).cast("long"), n)
    return j.select("column_uid", n.alias("value_count"), approx.alias("approx_distinct"),
                    _ratio(approx, n).alias("unique_ratio"),
                    F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
                    _avg(F.col("total_length"), n).alias("avg_length"))


def pattern_match_ratios(values: DataFrame, detectors: list[Detector]) -> DataFrame:
    """Per (column, detector) with at least one match: matching cells over all cells.

    Patterns run once per distinct value (see :func:`column_values`).
    """
    totals = values.groupBy("column_uid").agg(F.sum("cells").alias("value_count"))
    v = F.col("value")
    hits = F.array_compact(F.array(*[F.when(v.rlike(search_pattern(d.pattern)), F.lit(d.name)) for d in detectors])) \
        if detectors else F.array().cast("array<string>")
    matched = (values.select("column_uid", "cells", F.explode_outer(hits).alias("detector_name"))
               .where(F.col("detector_name").isNotNull())
               .groupBy("column_uid", "detector_name").agg(F.sum("cells").alias("match_count")))
    return matched.join(totals, "column_uid").select(
        "column_uid", "detector_name", "match_count", "value_count",
        round_half_even(F.col("match_count") / F.col("value_count"), 4).alias("match_ratio"))


STRONG_RATIO = 0.6


def strong_format_columns(ratios: DataFrame, catalog: DataFrame, threshold: float = STRONG_RATIO) -> DataFrame:
    """Columns whose cells mostly match one detector (rounded ratio at least ``threshold``)."""
    strong = ratios.where(F.col("match_ratio") >= threshold)
    return strong.join(catalog.select("column_uid", "database_name", "table_name", "column_name"),
                       "column_uid").select("column_uid", "database_name", "table_name", "column_name",
                                            "detector_name", "match_ratio", "value_count")
