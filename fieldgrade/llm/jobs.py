"""Corpus jobs over a folder of Parquet tables; each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.llm.decontamination import find_benchmark_passages
from fieldgrade.llm.languages import identify_languages, train_languages
from fieldgrade.llm.lattice_lm import score_texts
from fieldgrade.llm.near_duplicates import near_duplicates
from fieldgrade.llm.packing import default_vocabulary, pack_documents
from fieldgrade.llm.pii import KINDS, find_personal_data
from fieldgrade.llm.quality import THRESHOLD, score_quality
from fieldgrade.llm.repeated_strings import remove_repeats
from fieldgrade.llm.search import search_all
from fieldgrade.llm.shared_passages import shared_passages
from fieldgrade.llm.vector_codes import compress_vectors
from fieldgrade.llm.warc import archive_and_read
from fieldgrade.sources.tables import read_table


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of all documents but one fold in seven."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = score_texts(read_table(spark, data_dir, "documents").withColumn("train", ~held_out), default_vocabulary("byte_bpe_multi_50k.tiktoken"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, with a digest of the spans that fixed patterns find."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    fixed = F.filter("spans", lambda s: s.kind.isin(*KINDS))
    return found.select("doc_id", *(count_kind(k) for k in KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents quote, wholly or nearly."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of three folds in four."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its archive gives it back, and which pages only refer to an equal one."""
    return archive_and_read(read_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once in the corpus."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 hits among all documents for every fiftieth document's whole text."""
    docs = read_table(spark, data_dir, "documents")
    return search_all(docs, docs.where("doc_id % 50 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words and more that documents share, exactly or nearly."""
    return shared_passages(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of all that share its label."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("shared")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes.label.eqNullSafe(by_label.shared)).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the language marks of three folds in four."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
