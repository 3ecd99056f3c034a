"""From raw documents to packed training windows.

Stages run in the order of STAGES. Each takes the session, the documents that its predecessor left and
the folder of tables, and returns documents with the same columns; the last returns packed pieces.
Rows without a doc_id go, and of rows that repeat one a single row stays, when near copies are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import documents, rows_of, stored
from fieldgrade.llm.decontamination import find_benchmark_passages
from fieldgrade.llm.near_duplicates import near_duplicates
from fieldgrade.llm.packing import default_vocabulary, pack_documents
from fieldgrade.llm.pii import redact
from fieldgrade.llm.quality import keep_good
from fieldgrade.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = stored(near_duplicates(docs).where("doc_id = component_id").select("doc_id"), "first-copies")
    rows = documents(docs, *(c for c in docs.columns if c != "doc_id"))
    return rows_of(rows, first).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    leaks = stored(find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return rows_of(docs, leaks, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring the number of characters up to date."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training windows."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data redaction", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
