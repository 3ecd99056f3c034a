"""Removing byte strings that occur more than once in a corpus.

A sampled suffix search in two steps, each a shuffle of packed hashes. First, every string of the
wanted length is represented by the place within it whose half-length string has the least hash. Equal
strings choose the same place, so only strings whose representative is repeated can be repeated. Then
these strings alone, a small part of the text, are compared by 64-bit hashes of their full length.
Of documents with equal texts one takes part; each of them goes as a whole if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm import repeats
from fieldgrade.llm.corpus import documents, prefix_hash, rows_of, sliding_least, span_hash, stored, text_steps, texts_bytes, window_minima

LENGTH = 200
#: Bytes that are hashed at once; every byte takes some hundred bytes of memory meanwhile.
STEP_BYTES = 1 << 19


def half_hashes(texts: pa.Array, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix sums of all bytes, each text's offset in them, and the hash of the ``half`` bytes from every place."""
    data, offsets, _ = texts_bytes(texts)
    sums, at = prefix_hash(data), np.arange(max(0, len(data) - half + 1))
    return sums, offsets, span_hash(sums, at, at + half)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) for every document; ``kept`` is its text without repeated strings, as bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in another
    document or the same, overlaps included; strings are judged on the text as given and end with it.
    ``n_spans`` counts the runs that went. A null text is empty. Repeated and missing ids are treated as
    ``corpus.documents`` says, so copies of a row are no repeats; other columns are ignored.
    """
    half = length // 2
    width = length - half + 1
    docs = documents(docs, "text")

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[repeats.Hashes]:
        for ids, texts in text_steps(batches, STEP_BYTES):
            _, offsets, hashes = half_hashes(texts, half)
            found = [window_minima(hashes[a:max(a, b - half + 1)], width) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            counts = np.array([len(f) for f in found])
            places = np.concatenate(found)
            yield ids, counts, hashes[places + np.repeat(offsets[:-1], counts)], places

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[repeats.Hashes]:
        for batch in batches:
            at, plain = 0, pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text")], names=["doc_id", "text"])
            for ids, texts in text_steps(iter([plain]), STEP_BYTES):
                chosen = batch.column("places").slice(at, len(ids)).to_pylist()
                at += len(ids)
                sums, offsets, hashes = half_hashes(texts, half)
                starts = [open_strings(hashes[a:max(a, b - half + 1)], np.array(p), width) for a, b, p in zip(offsets[:-1], offsets[1:], chosen, strict=True)]
                counts = np.array([len(s) for s in starts])
                places = np.concatenate(starts)
                begin = places + np.repeat(offsets[:-1], counts)
                yield ids, counts, span_hash(sums, begin, begin + length), places

    marks = stored(docs.select("doc_id", F.sha2("text", 256).alias("mark")).where(F.octet_length("text") >= length), "marks")
    same = marks.groupBy("mark").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(marks.join(same, "mark").select("doc_id", (F.col("doc_id") == F.col("first_id")).alias("first")), "copies")
    every, docs = docs, rows_of(docs, stored(copies.where("not first").select("doc_id"), "later-copies"), "left_anti")
    size = repeats.text_bytes(docs)
    marked = stored(repeats.repeated(docs, representatives, repeats.bucket_count(docs, 2 * size // width)), "representatives")
    again = repeats.repeated(rows_of(docs, marked, "inner").select("doc_id", "text", "places"), strings, repeats.bucket_count(docs, size // 8), exact=True)
    spans = stored(again.mapInArrow(lambda batches: join_spans(batches, length), "doc_id long, starts array<int>, ends array<int>"), "repeated-spans")
    rows = rows_of(rows_of(every, copies, "left"), spans, "left")
    limits = [F.when(F.col("first").isNotNull(), F.array(end.cast("int"))).otherwise(F.col(name)).alias(name)
              for name, end in (("starts", F.lit(0)), ("ends", F.octet_length("text")))]
    return rows.select("doc_id", "text", *limits).mapInArrow(cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def open_strings(hashes: np.ndarray, chosen: np.ndarray, width: int) -> np.ndarray:
    """Starts of the strings that a chosen place represents."""
    least = sliding_least(hashes, width)
    near = np.zeros(len(least) + 1, np.int64)
    np.add.at(near, np.clip(chosen - width + 1, 0, len(least)), 1)
    np.add.at(near, np.clip(chosen + 1, 0, len(least)), -1)
    starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    return starts[np.isin(least[starts], hashes[chosen])]


def join_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs of bytes that repeated strings cover, from the strings' starts."""
    for batch in batches:
        starts, ends = [], []
        for places in batch.column("places"):
            at = places.values.to_numpy()
            breaks = np.flatnonzero(np.diff(at) > length)
            starts.append(at[np.append(0, breaks + 1)])
            ends.append(at[np.append(breaks, len(at) - 1)] + length)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))], names=["doc_id", "starts", "ends"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = (text or "").encode()
            kept = b"".join([data[a:b] for a, b in zip([0, *(ends or [])], [*(starts or []), len(data)], strict=True)])
            rows.append((doc_id, len(data), len(starts or []), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, [pa.int64()] * 3 + [pa.binary()], strict=True)],
                                         names=["doc_id", "n_bytes", "n_spans", "kept"])
