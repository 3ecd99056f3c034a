"""Field inventories: typed records, quarantine of invalid rows, and the current inventory.

An inventory row describes one column of some database: its names, comments,
type and a few sample values. Exports are dirty: rows are redelivered, names
are missing, flags are free text and sample lists come in several shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldgrade.functions.text import field_flag, strip, text_or_empty
from fieldgrade.sources.tables import in_few_parts

TEXT_COLUMNS = ["table_name", "table_comment", "column_name", "column_comment", "data_type",
                "sample_value", "business_context"]
FLAG_COLUMNS = ["nullable", "is_primary_key", "is_unique"]
REQUIRED_COLUMNS = ["table_name", "column_name"]

# The separators a sample list may use, tried in this order; the first present wins.
SAMPLE_SEPARATORS = ["||", "|", ";", "；"]


def _ensure_columns(raw: DataFrame, names: list[str], dtype: str = "string") -> DataFrame:
    missing = [n for n in names if n not in raw.columns]
    for n in missing:
        raw = raw.withColumn(n, F.lit(None).cast(dtype))
    return raw


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def with_samples(df: DataFrame, sample_values: str = "sample_values", sample_value: str = "sample_value",
                 out: str = "samples") -> DataFrame:
    """Resolve a raw sample list into an array of sample strings (column ``out``).

    A trimmed text starting with ``[`` that parses as a JSON array gives its
    items as text (empty ones dropped, untrimmed). Otherwise it is split on the
    first separator present (items trimmed, blanks dropped), or is one item.
    A blank list falls back to the trimmed single sample; a list that is still
    empty falls back to the untrimmed single sample when that is non-empty.

    The steps are separate projections so each intermediate is computed once.
    """
    staged = df.withColumn("_sv", strip(text_or_empty(sample_values))).withColumn(
        "_single", text_or_empty(sample_value))
    sv = F.col("_sv")
    staged = staged.withColumn("_json", F.when(sv.startswith("["), json_array(sv)))
    split_items = None
    for sep in SAMPLE_SEPARATORS:
        part = F.split(sv, _regex_literal(sep))
        split_items = (F.when(sv.contains(sep), part) if split_items is None
                       else split_items.when(sv.contains(sep), part))
    trimmed_single = strip(F.col("_single"))
    items = (F.when(sv == "", F.when(trimmed_single != "", F.array(trimmed_single))
                    .otherwise(F.array().cast("array<string>")))
             .when(F.col("_json").isNotNull(), F.filter("_json", lambda x: x.isNotNull() & (x != "")))
             .otherwise(F.filter(F.transform(split_items.otherwise(F.array(sv)), lambda x: strip(x)),
                                 lambda x: x != "")))
    staged = staged.withColumn("_items", items)
    resolved = F.when((F.size("_items") == 0) & (F.col("_single") != ""), F.array("_single")).otherwise(F.col("_items"))
    return staged.withColumn(out, resolved).drop("_sv", "_single", "_json", "_items")


def json_array(text: Column) -> Column:
    """The items of a text that is one JSON array and nothing else, as text; otherwise null.

    Spark's parser stops after the first value. An item that is put behind the text shows whether it
    was read to its end.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',["end"]]')), T.ArrayType(T.ArrayType(T.StringType())), {"allowSingleQuotes": "false"})
    return F.when((F.size(pair) == 2) & (F.get(F.get(pair, F.lit(1)), F.lit(0)) == "end"), F.get(pair, F.lit(0)))


def _is_blank(col: Column) -> Column:
    return col.isNull() | (strip(col) == "")


def invalid_reason(table_name: Column, column_name: Column) -> Column:
    """Why an observation cannot be a field record, or null when it can."""
    return (F.when(_is_blank(table_name), F.lit("missing_table_name"))
            .when(_is_blank(column_name), F.lit("missing_column_name")))


#: Bits of the filter that tells repeated ids, half a megabyte.
FILTER_BITS = 1 << 22


def distinct_observations(raw: DataFrame, key: str = "record_id", few_parts: bool = False) -> DataFrame:
    """Rows without redeliveries, which are exact copies with the same key.

    A table in ``few_parts`` has to be dealt to all cores anyway; its rows are compared on the way.
    Otherwise only keys are shuffled to find the repeated ones. These set bits in a filter of fixed size, and only
    rows whose key meets a set bit are then shuffled and compared as a whole. With very many repeats most
    bits are set and more rows move; the result stays the same.
    """
    if few_parts:
        return raw.repartition(key).distinct()
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    repeated = raw.groupBy(key).count().where("count > 1").select(F.shiftright(place, 6).alias("id"), (place % 64).cast("int").alias("bit"))
    words = repeated.groupBy("id").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("word"))
    dense = raw.sparkSession.range(FILTER_BITS // 64).join(words, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    bits = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "word"))), lambda w: w["word"])).scalar()
    word = F.element_at(bits, (F.shiftright(place, 6) + 1).cast("int"))
    maybe_repeated = F.call_function("getbit", word, (place % 64).cast("int")) == 1
    return raw.where(~maybe_repeated).union(raw.where(maybe_repeated).repartition(key).distinct())


def typed_fields(raw: DataFrame, key: str = "record_id", keep: list[str] | None = None) -> DataFrame:
    """Type raw inventory rows without de-duplicating or validating them.

    A list that is typed already (``samples``, as JSON inventories have it) goes before the raw text.
    """
    raw = _ensure_columns(raw, TEXT_COLUMNS + FLAG_COLUMNS + ["sample_values", "label_id"])
    keep = [c for c in (keep or []) if c in raw.columns and c != key]
    typed = dict(raw.dtypes).get("samples") == "array<string>"
    raw = with_samples(raw.withColumn("_label", strip(F.col("label_id").cast("string"))), out="_samples")
    resolved = F.when(F.size("samples") > 0, F.filter("samples", lambda x: x.isNotNull() & (x != ""))).otherwise(F.col("_samples")) if typed else F.col("_samples")
    raw = raw.withColumn("samples", resolved)
    cols = [F.col(key)] + [F.col(c) for c in keep]
    cols += [text_or_empty(c).alias(c) for c in TEXT_COLUMNS]
    cols.append(F.col("samples"))
    cols += [field_flag(c).alias(c) for c in FLAG_COLUMNS]
    cols.append(F.when(F.col("_label") != "", F.col("_label")).alias("label"))
    return raw.select(*cols)


def normalize_fields(raw: DataFrame, key: str = "record_id",
                     keep: tuple[str, ...] = ("database_name", "scanned_at"), dedupe: bool = True) -> DataFrame:
    """Typed field records, one per distinct valid observation.

    Text keeps its exact value with null as empty; names are neither trimmed nor
    case-folded. Flags are three-state and the label is trimmed, empty as null.
    Rows without a table or column name are left to :func:`quarantine_invalid_fields`.
    """
    raw = _ensure_columns(raw, REQUIRED_COLUMNS)
    valid = raw.where(invalid_reason(F.col("table_name"), F.col("column_name")).isNull())
    out = typed_fields(valid, key, list(keep))
    order = [key] + [c for c in keep if c in raw.columns] + ["table_name", "table_comment",
             "column_name", "column_comment", "data_type", "sample_value", "samples",
             "business_context", "nullable", "is_primary_key", "is_unique", "label"]
    if "database_name" in out.columns:
        order = [key, "database_name"] + [c for c in order if c not in (key, "database_name")]
    out = out.select(*order)
    return distinct_observations(out, key, in_few_parts(raw)) if dedupe else out


def quarantine_invalid_fields(raw: DataFrame, key: str = "record_id",
                              keep: tuple[str, ...] = ("scan_id", "database_name"), dedupe: bool = True) -> DataFrame:
    """Distinct observations lacking a table name or a column name, with the reason."""
    raw = _ensure_columns(raw, REQUIRED_COLUMNS)
    reason = invalid_reason(F.col("table_name"), F.col("column_name"))
    kept = [c for c in keep if c in raw.columns]
    out = (raw.select(key, *kept, "table_name", "column_name", reason.alias("reason"))
           .where(F.col("reason").isNotNull()))
    return distinct_observations(out, key, in_few_parts(raw)) if dedupe else out


def labelled_fields(fields: DataFrame) -> DataFrame:
    """Records carrying a steward label; blank labels were already turned into null."""
    return fields.where(F.col("label").isNotNull())


FIELD_KEY = ["database_name", "table_name", "column_name"]


def current_field_inventory(batches: list[DataFrame] | DataFrame,
                            current: DataFrame | None = None) -> DataFrame:
    """Merge scan observations into the current inventory, one row per field key.

    Each batch holds normalised records (``record_id``, the field key and
    ``scanned_at``). The merge is associative and idempotent per record id: the
    latest observation (greatest ``scanned_at``, then ``record_id``) wins,
    ``observations`` counts distinct record ids and ``first_scanned_at`` is the
    earliest scan, so batch order and arrival time do not matter.
    """
    if isinstance(batches, DataFrame):
        batches = [batches]
    obs = None
    for b in batches:
        part = b.select(*FIELD_KEY, "record_id", "scanned_at")
        obs = part if obs is None else obs.unionByName(part)
    obs = obs.dropDuplicates(["record_id"])
    merged = obs.groupBy(*FIELD_KEY).agg(
        F.max_by(F.struct("record_id", "scanned_at"), F.struct("scanned_at", "record_id")).alias("latest"),
        F.count("*").alias("observations"),
        F.min("scanned_at").alias("first_scanned_at"))
    merged = merged.select(*FIELD_KEY, F.col("latest.record_id").alias("record_id"),
                           F.col("latest.scanned_at").alias("scanned_at"),
                           "observations", "first_scanned_at")
    if current is None:
        return merged
    both = current.unionByName(merged)
    return both.groupBy(*FIELD_KEY).agg(
        F.max_by(F.struct("record_id", "scanned_at"), F.struct("scanned_at", "record_id")).alias("latest"),
        F.sum("observations").alias("observations"),
        F.min("first_scanned_at").alias("first_scanned_at")).select(
        *FIELD_KEY, F.col("latest.record_id").alias("record_id"),
        F.col("latest.scanned_at").alias("scanned_at"), "observations", "first_scanned_at")
