"""Field records harvested from real tables instead of a hand-written inventory.

Three harvesters build the same record shape:

* :func:`harvest_fields` from an information-schema catalog and a long table
  of harvested cells (``column_uid, row_no, cell_value``);
* :func:`harvest_table_fields` from the schema and cells of DataFrames;
* :func:`harvest_database` from the tables, columns and comments that Spark's catalog lists for a database.

Samples are bounded (k per column). The k smallest per column are found with a
ranking window that Spark plans as a partial group limit before the shuffle,
so a column holding a large share of all cells sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldgrade.functions.text import text_or_empty

DEFAULT_SAMPLES = 3


def reported_type(data_type: Column) -> Column:
    """The engine type as the feature extractor expects it: ``string`` reads as ``varchar``."""
    return F.when(data_type == "string", F.lit("varchar")).otherwise(data_type)


def plain_decimal(text: Column) -> Column:
    """A number's text with its exponent written out: 1.5E-7 as 0.00000015, 1.0E10 as 10000000000.0."""
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, r"(\d)\.", 1), F.regexp_extract(text, r"\.(\d+)", 1)), "(?<=.)0+$", "")
    power = F.regexp_extract(text, r"E(-?\d+)", 1).cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).when(power >= 0, large).otherwise(small)


def first_cells(cells: DataFrame, k: int = DEFAULT_SAMPLES) -> DataFrame:
    """Per column, the k non-empty cells with the smallest ``row_no`` (copies counted once).

    Returns ``column_uid, samples`` with the values in ``row_no`` order, untrimmed.
    """
    if k <= 0:
        raise ValueError("the sample bound k must be positive")
    nonempty = cells.where(F.col("cell_value").isNotNull() & (F.col("cell_value") != ""))
    w = Window.partitionBy("column_uid").orderBy("row_no")
    top = (nonempty.select("column_uid", "row_no", "cell_value")
           .withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= k))
    return top.groupBy("column_uid").agg(
        F.transform(F.sort_array(F.array_distinct(F.collect_list(F.struct("row_no", "cell_value")))),
                    lambda s: s["cell_value"]).alias("samples"))


def harvest_fields(catalog: DataFrame, cells: DataFrame, k: int = DEFAULT_SAMPLES) -> DataFrame:
    """One field record per catalog column, including columns without cells."""
    samples = first_cells(cells, k)
    joined = catalog.join(samples, "column_uid", "left")
    s = F.coalesce(F.col("samples"), F.array().cast("array<string>"))
    return joined.select(
        F.col("column_uid").alias("field_id"), "database_name", "table_name",
        text_or_empty("table_comment").alias("table_comment"), "column_name",
        text_or_empty("column_comment").alias("column_comment"),
        reported_type(F.col("data_type")).alias("data_type"),
        F.coalesce(F.try_element_at(s, F.lit(1)), F.lit("")).alias("sample_value"),
        s.alias("samples"), F.lit("").alias("business_context"),
        F.col("is_nullable").alias("nullable"), F.col("is_primary_key").alias("is_primary_key"),
        F.lit(None).cast("boolean").alias("is_unique"))


def cell_text(col: Column, dtype: T.DataType) -> Column | None:
    """A cell as text: integers plain, floating values without exponent, timestamps as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when non-zero. Arrays, maps and
    structs give no text (None)."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_decimal(col.cast("string"))
    return col.cast("string")


def harvest_database(spark: SparkSession, database: str, k: int = DEFAULT_SAMPLES) -> DataFrame:
    """One field per column of every table and view of a catalog database, with the comments that the catalog holds.

    Tables without rows are included. Temporary views, which belong to no database, are not. A database
    without any column is an error.
    """
    quoted = lambda name: f"`{name.replace('`', '``')}`"
    tables, comments = {}, {}
    for table in spark.catalog.listTables(quoted(database)):
        if not table.isTemporary:
            name = f"{quoted(database)}.{quoted(table.name)}"
            tables[table.name] = spark.table(name)
            comments |= {(table.name, column.name): column.description for column in spark.catalog.listColumns(name)}
            comments[table.name, None] = table.description
    if not any(df.columns for df in tables.values()):
        raise ValueError(f"database {database} has no columns to harvest")
    return harvest_table_fields(tables, k, comments)


def harvest_table_fields(tables: dict[str, DataFrame], k: int = DEFAULT_SAMPLES,
                         comments: dict[tuple[str, str | None], str | None] | None = None) -> DataFrame:
    """One field per column of each DataFrame, with the k smallest non-empty cell
    texts (code-point order, repeats kept) as samples.

    ``comments`` are those of columns, by table and column, and of tables, by table and None.

    All tables are unpivoted into one long ``(table, column, text)`` table so a
    single job ranks the cells of every column.
    """
    meta_rows, longs, comments = [], [], comments or {}
    for tname, df in tables.items():
        texts = []
        for pos, f in enumerate(df.schema.fields):
            # Spark's name for the SQL type timestamp without a time zone.
            dtype = f.dataType.simpleString().lower().replace("timestamp_ntz", "timestamp")
            meta_rows.append((tname, comments.get((tname, None)) or "", f.name, comments.get((tname, f.name)) or "", pos + 1, dtype))
            t = cell_text(F.col(f"`{f.name}`"), f.dataType)
            if t is not None:
                texts.append(F.struct(F.lit(f.name).alias("column_name"), t.alias("cell_text")))
        if texts:
            longs.append(df.select(F.lit(tname).alias("table_name"),
                                   F.explode(F.array(*texts)).alias("c")).select("table_name", "c.*"))
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(meta_rows, "table_name string, table_comment string, column_name string, column_comment string, "
                                            "ordinal_position int, engine_type string")
    samples = None
    if longs:
        cells = longs[0]
        for other in longs[1:]:
            cells = cells.unionByName(other)
        cells = cells.where(F.col("cell_text").isNotNull() & (F.col("cell_text") != ""))
        w = Window.partitionBy("table_name", "column_name").orderBy("cell_text")
        top = cells.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
        samples = top.groupBy("table_name", "column_name").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("_rank", "cell_text"))),
                        lambda s: s["cell_text"]).alias("samples"))
    joined = meta if samples is None else meta.join(samples, ["table_name", "column_name"], "left")
    if samples is None:
        joined = joined.withColumn("samples", F.lit(None).cast("array<string>"))
    s = F.coalesce(F.col("samples"), F.array().cast("array<string>"))
    return joined.select(
        F.concat_ws(".", "table_name", "column_name").alias("field_id"), "table_name",
        "table_comment", "column_name", "column_comment", reported_type(F.col("engine_type")).alias("data_type"),
        F.coalesce(F.try_element_at(s, F.lit(1)), F.lit("")).alias("sample_value"), s.alias("samples"),
        F.lit("").alias("business_context"), F.lit(None).cast("boolean").alias("nullable"),
        F.lit(None).cast("boolean").alias("is_primary_key"), F.lit(None).cast("boolean").alias("is_unique"))
