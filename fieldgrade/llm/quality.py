"""Document quality by positive-unlabelled learning.

Trusted good documents and unlabelled web text train a logistic model that minimises the non-negative
unbiased risk: what unlabelled text costs as bad, less what the good share in it would cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import Words, documents, text_steps, texts_bytes

#: Documents of either kind, good and unlabelled, that training reads at most; chosen by a hash of the id.
SAMPLE = 20_000
THRESHOLD = 0.7

#: Classes of bytes: every ASCII sign and punctuation mark by itself, letters and digits by kind, the rest.
_CLASS = np.zeros(256, np.int64)
_CLASS[0x80:] = 1
_CLASS[ord("a"):ord("z") + 1] = 2
_CLASS[ord("A"):ord("Z") + 1] = 3
_CLASS[ord("0"):ord("9") + 1] = 4
_SIGNS = [b for b in [0x09, 0x0A, 0x0D, *range(0x20, 0x7F)] if not chr(b).isalnum()]
_CLASS[_SIGNS] = 5 + np.arange(len(_SIGNS))
CLASSES = 5 + len(_SIGNS)


def describe(texts: pa.Array) -> np.ndarray:
    """One row of features per text: shares of byte classes, repetition of words, and lengths."""
    data, _, lengths = texts_bytes(texts)
    n = len(texts)
    shares = np.bincount(np.repeat(np.arange(n) * CLASSES, lengths) + _CLASS[data], minlength=n * CLASSES).reshape(n, CLASSES)
    shares = np.sqrt(shares / np.maximum(lengths, 1)[:, None])
    words = Words(texts)
    hashes, count = words.hashes(), np.maximum(words.per_row, 1)
    repeated = [np.bincount(words.row[k:][(hashes[k:] == hashes[:-k]) & (words.row[k:] == words.row[:-k])], minlength=n) / count for k in (1, 2, 3)]
    wordy = [np.log1p(words.per_row) / 10, np.log1p(lengths / count) / 3, words.per_row == 0]
    return np.column_stack([shares, *np.sqrt(repeated), *wordy]).astype(np.float32)


def minimise_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03) -> np.ndarray:
    """Weights and intercept with the least non-negative risk, by Adam on all rows."""
    good, unlabelled = (np.column_stack([x, np.ones(len(x))]) for x in (good, unlabelled))
    w, mean, square = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (good, unlabelled))
        as_bad = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        slope_bad = unlabelled.T @ u / len(u) - prior * (good.T @ p / len(p))
        # Below zero the risk is overfitted: the step then goes back.
        slope = prior * (good.T @ (p - 1) / len(p)) + slope_bad if as_bad >= 0 else -slope_bad
        slope = slope + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature means, scales and weights of the model.

    ``labels`` (doc_id, quality) are the labels it may learn from: 1 marks trusted good documents. The
    share of good documents is estimated from all labels. Without any good document every score is 0.5.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = labels.agg(F.count("*"), F.sum(F.expr("int(quality = 1)"))).first()
    prior = ((known[1] or 0) + 1) / (known[0] + 2)
    chosen = [rows.select("doc_id", F.lit(kind).alias("kind")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for kind, rows in ((1, labels.where("quality = 1")), (0, docs.select("doc_id")))]
    drawn = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("kind", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kinds, texts in text_steps(batches):
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array([r.tobytes() for r in describe(texts)], pa.binary())], names=["kind", "x"])

    rows = drawn.mapInArrow(read, "kind int, x binary").toPandas()
    width = CLASSES + 6
    x = np.frombuffer(b"".join(rows.x), np.float32).reshape(-1, width).astype(float)
    if not len(x) or not (rows.kind == 1).any() or not (rows.kind == 0).any():
        return np.zeros(width), np.ones(width), np.zeros(width + 1)
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-3)
    x = np.clip((x - mean) / scale, -8, 8)
    good = rows.kind.to_numpy() == 1
    return mean, scale, minimise_risk(x[good], x[~good], prior)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score) for every document; the score is the probability that it is a good one.

    A null text counts as empty; an empty text is scored like any other. Only the text is an input of
    a score. Repeated and missing ids are treated as ``corpus.documents`` says.
    """
    docs = documents(docs, "text")
    model = train(docs, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_steps(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(apply_model(model, texts))], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double")


def apply_model(model: tuple[np.ndarray, np.ndarray, np.ndarray], texts: pa.Array) -> np.ndarray:
    mean, scale, weights = model
    x = np.clip((describe(texts) - mean) / scale, -8, 8) @ weights[:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    model = train(documents(docs, "text"), labels, sample)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = 0, pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], names=["row", "text"])
            for rows, part in text_steps(iter([texts])):
                yield batch.slice(at, len(rows)).filter(pa.array(apply_model(model, part) >= threshold))
                at += len(rows)

    return docs.mapInArrow(keep, docs.schema)
