"""Field inventories from CSV and JSON exports, and report sinks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

CSV_COLUMNS = ["record_id", "table_name", "table_comment", "column_name", "column_comment", "data_type",
               "sample_value", "sample_values", "business_context", "nullable", "is_primary_key", "is_unique",
               "label_id"]
REQUIRED = ["table_name", "column_name"]


def read_fields_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read inventory CSV files with a header, every value as text and null as empty.

    Quoted fields may hold commas, doubled quotes and line breaks; a byte-order
    mark before the header is ignored. A missing required column is an error
    naming it; other missing columns read as empty. All files of a folder must
    have the same header; one with other columns or another order is an error.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
           .option("escape", '"').option("inferSchema", False).option("enforceSchema", False).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    renamed = raw.toDF(*[c.lstrip(BOM).strip() for c in raw.columns])
    for col in REQUIRED:
        if col not in renamed.columns:
            raise ValueError(f"inventory file lacks the required column {col!r}")
    wanted = columns or CSV_COLUMNS
    return renamed.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in renamed.columns
                            else F.lit("").alias(c) for c in wanted])


JSON_RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("table_comment", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("column_comment", T.StringType()), T.StructField("data_type", T.StringType()),
    T.StructField("sample_value", T.StringType()), T.StructField("samples", T.ArrayType(T.StringType())),
    T.StructField("sample_values", T.StringType()), T.StructField("business_context", T.StringType()),
    T.StructField("nullable", T.BooleanType()), T.StructField("is_primary_key", T.BooleanType()),
    T.StructField("is_unique", T.BooleanType()), T.StructField("label_id", T.StringType()),
])


#: A string, closed or cut off at the end of the text, or a bracket.
_JSON_MARK = re.compile(r'"(?:[^"\\]++|\\.)*+("?)|[\[\]{}]', re.DOTALL)


class RecordScanner:
    """Finds the records of one JSON document whose text is fed piece by piece.

    Only the record that is being read is held. Every piece ends with a closing brace, be it in a string or not.
    """

    def __init__(self) -> None:
        self.depth = 0
        self.in_string = False
        #: The last string beside the top-level keys: the name of the value that follows.
        self.key = ""
        #: "array", "records" or "data" while inside such an array, and the depth of its items.
        self.shape, self.item_depth = "", 0
        self.record: list[str] | None = None

    def feed(self, piece: str) -> Iterator[tuple[str, str | None]]:
        """(shape, record text) of every record that ends in ``piece``; (shape, None) where an array begins."""
        text = '"' + piece if self.in_string else piece
        start = 1 if self.in_string else 0
        for mark in _JSON_MARK.finditer(text):
            sign = mark[0]
            if sign[0] == '"':
                if self.depth == 1:
                    self.key = "" if self.in_string or not mark[1] else sign[1:-1]
                self.in_string = not mark[1]
            elif sign in "[{":
                if sign == "[" and (self.depth == 0 or self.depth == 1 and not self.shape and self.key in ("records", "data")):
                    self.shape, self.item_depth = self.key if self.depth else "array", self.depth + 1
                    yield self.shape, None
                elif sign == "{" and self.shape and self.depth == self.item_depth:
                    self.record, start = [], mark.start()
                self.depth += 1
            else:
                self.depth -= 1
                if self.record is not None and self.depth == self.item_depth:
                    yield self.shape, "".join([*self.record, text[start:mark.end()]])
                    self.record = None
                elif self.depth < self.item_depth:
                    self.shape, self.item_depth = "", 0
        if self.record is not None:
            self.record.append(text[start:])


def _json_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of documents whose pieces, cut at closing braces, arrive in order."""
    document, scanner = None, RecordScanner()
    for batch in batches:
        found = []
        for path, piece in zip(batch.column("path").to_pylist(), batch.column("piece").to_pylist(), strict=True):
            if path != document:
                document, scanner = path, RecordScanner()
            found += [(path, *record) for record in scanner.feed(piece + "}")]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in range(3)],
                                         names=["path", "source_shape", "record"])


def read_fields_json(spark: SparkSession, path: str, record: T.StructType = JSON_RECORD) -> DataFrame:
    """Read JSON inventory documents: a bare array of records, or an object holding it
    under ``records`` (preferred) or else ``data``. A byte-order mark is allowed.

    Documents may be larger than memory: their text is cut at closing braces, brought
    into order by file, and read record after record. Files are read in parallel, from
    sub-folders too. Missing text keys read as empty, missing flags as null, extra keys
    are ignored, and so are array items that are no objects. Of a document that breaks
    off, the records up to there are read.
    """
    pieces = (spark.read.option("lineSep", "}").option("recursiveFileLookup", True).text(path)
              .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("at"), F.col("value").alias("piece")))
    found = (pieces.repartition("path").sortWithinPartitions("path", "block", "at").select("path", "piece")
             .mapInArrow(_json_records, "path string, source_shape string, record string"))
    preferred = found.where("source_shape = 'records' and record is null").select(F.col("path").alias("_path")).distinct()
    rows = (found.where("record is not null")
            .join(preferred, (F.col("path") == F.col("_path")) & (F.col("source_shape") == "data"), "left_anti")
            .select("source_shape", F.from_json("record", record).alias("r")))
    text_cols = ["table_name", "table_comment", "column_name", "column_comment", "data_type", "sample_value",
                 "business_context"]
    return rows.select(
        "source_shape", F.col("r.record_id").cast("bigint").alias("record_id"),
        *[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c) for c in text_cols],
        F.coalesce(F.col("r.samples"), F.array().cast("array<string>")).alias("samples"),
        F.col("r.sample_values").alias("sample_values"),
        *[F.col(f"r.{c}").alias(c) for c in ("nullable", "is_primary_key", "is_unique")],
        F.col("r.label_id").alias("label_id"))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Flat report as CSV with a header; quotes doubled, values with commas or line breaks quoted."""
    (report.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_report_json(results: DataFrame, path: str) -> None:
    """Nested results as JSON lines, keeping null fields."""
    results.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
