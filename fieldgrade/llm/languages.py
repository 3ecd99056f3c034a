"""Language identification that looks at words first and at shorter and shorter pieces of unseen ones.

A word that the labelled texts contain adds its frequency in each language, as a logarithm. An unseen
word is judged by its character n-grams, the longest of which any is known: five characters, then four,
down to single ones. Words are runs of letters in lower case; n-grams of two and more see a blank on
either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import documents, mixed, powers, rows_of, span_hash, text_steps

#: Labelled documents of each language that training reads at most; chosen by a hash of the id.
SAMPLE = 1_000
LONGEST = 5
UNKNOWN = "und"
_BLANK = 0x20


@dataclass
class LanguageModel:
    """``keys``: hashes of words and n-grams, ascending; ``weights``: their log-probability in each language."""

    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


class Spelling:
    """The words of an Arrow string column, each distinct word once.

    ``word``: a number for each word that occurs, ``row`` its text; ``start``, ``end``: where the
    distinct words stand; ``keys``: their hashes.
    """

    def __init__(self, texts: pa.Array):
        lowered = [text.lower() for text in texts.to_pylist()]
        codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = _letters()[codes]
        edges = np.diff(inside.astype(np.int8))
        start, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        limits = np.cumsum([1, *(len(text) + 1 for text in lowered)])
        self.row = np.searchsorted(limits, start, "right") - 1
        values = mixed(np.where(inside, codes, _BLANK).astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(len(values) + 1)[0][:len(values)], dtype=np.uint64)))
        self.keys, first, self.word = np.unique(span_hash(self.sums, start, end), return_index=True, return_inverse=True)
        self.start, self.end = start[first], end[first]

    def grams(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each n-gram of ``size`` characters in the distinct words ``words``: its place in ``words`` and its hash."""
        blank = int(size > 1)
        count = np.maximum(self.end[words] - self.start[words] + 2 * blank + 1 - size, 0)
        owner = np.repeat(np.arange(len(words)), count)
        start = self.start[words][owner] - blank + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
        # Sizes are kept apart, and from whole words.
        return owner, mixed(span_hash(self.sums, start, start + size) + np.uint64(size))


def train_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language or an id are left out.

    Words and n-grams that occur once among the drawn documents are not learned.
    """
    rows = documents(docs.where("lang is not null"), "text", "lang")
    marked, lot = rows.select("doc_id", "lang"), F.xxhash64("doc_id")
    # Of a language with many documents only about twice the sample is ranked.
    share = marked.groupBy("lang").agg((F.lit(2.0 * sample) / F.count("*")).alias("share"))
    few = marked.join(share, "lang").where(F.pmod(lot, F.lit(1 << 30)) <= F.col("share") * (1 << 30))
    drawn = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(lot, "doc_id"))).where(F.col("rank") <= sample)
    languages = sorted(r.lang for r in drawn.select("lang").distinct().collect())
    number = F.array_position(F.lit(languages), F.col("lang")).cast("long") - 1 if languages else F.lit(0).cast("long")
    texts = rows_of(rows, drawn.select("doc_id")).select(number.alias("language"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, part in text_steps(batches):
            spelling = Spelling(part)
            spoken = np.bincount(spelling.word * len(languages) + language[spelling.row], minlength=len(spelling.keys) * len(languages))
            spoken = spoken.reshape(-1, len(languages))
            for size in range(LONGEST + 1):
                owner, keys = spelling.grams(np.arange(len(spelling.keys)), size) if size else (np.arange(len(spelling.keys)), spelling.keys)
                distinct, place = np.unique(keys, return_inverse=True)
                for k in np.flatnonzero(spoken.any(0)):
                    total = np.bincount(place, spoken[owner, k], len(distinct)).astype(np.int64)
                    used = total > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(used.sum(), v, np.int32)) for v in (size, k)]
                        + [pa.array(distinct[used].view(np.int64)), pa.array(total[used])], names=["size", "language", "key", "n"])

    counts = texts.mapInArrow(count, "size int, language int, key long, n long").groupBy("size", "key", "language").agg(F.sum("n").alias("n"))
    known = counts.groupBy("size", "key").agg(F.sum("n").alias("total"), F.collect_list(F.struct("language", "n")).alias("spoken")).where("total > 1")
    return _model(languages, known.select("size", "key", F.inline("spoken")).toArrow())


def _model(languages: list[str], counts: pa.Table) -> LanguageModel:
    size, key, language, n = (counts[c].to_numpy() for c in ("size", "key", "language", "n"))
    keys, place = np.unique(key.view(np.uint64), return_inverse=True)
    table, sizes = np.zeros((len(keys), len(languages))), np.zeros(len(keys), np.int64)
    table[place, language] = n
    sizes[place] = size
    for k in range(LONGEST + 1):
        rows = sizes == k
        table[rows] = np.log((table[rows] + 0.5) / (table[rows].sum(0) + 0.5 * rows.sum() + 1))
    return LanguageModel(languages, keys, table.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document; the score is the language's share of the likelihood.

    A text that is null or has no letter is ``und`` with a score of 0, and so is every text if the model
    knows no language. Of equally likely languages the first in order is given. Of rows that repeat an
    id one is judged; rows without an id are left out.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_steps(batches):
            best, score = judge(model, texts)
            names = pa.array([*model.languages, UNKNOWN]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([pa.array(ids), names, pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return documents(docs, "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def judge(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language (that of ``und`` follows the last) and its share of the likelihood."""
    unknown = len(model.languages)
    if not unknown:
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    spelling = Spelling(texts)
    weights = np.zeros((len(spelling.keys), unknown))
    open_words = np.arange(len(spelling.keys))
    place, found = _look_up(model, spelling.keys)
    weights[found] = model.weights[place[found]]
    open_words = open_words[~found]
    for size in range(LONGEST, 0, -1):
        owner, keys = spelling.grams(open_words, size)
        place, found = _look_up(model, keys)
        owner, place = owner[found], place[found]
        count = np.bincount(owner, minlength=len(open_words))
        for k in range(unknown):
            weights[open_words, k] = np.bincount(owner, model.weights[place, k], len(open_words)) / np.maximum(count, 1)
        open_words = open_words[count == 0]
    total = np.column_stack([np.bincount(spelling.row, weights[spelling.word, k], len(texts)) for k in range(unknown)])
    share = np.exp(total - total.max(1, keepdims=True))
    share /= share.sum(1, keepdims=True)
    worded = np.bincount(spelling.row, minlength=len(texts)) > 0
    return np.where(worded, share.argmax(1), unknown), np.where(worded, share.max(1), 0.0)


def _look_up(model: LanguageModel, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(model.keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
    return place, model.keys[place] == keys
