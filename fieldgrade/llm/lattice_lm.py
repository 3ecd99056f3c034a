"""Likelihood of texts under a subword lattice.

The pieces of an existing byte-level vocabulary span a lattice over each word. A forward recursion in
log space sums the probability of all ways to cut the word, each weighted by its pieces' unigram
scores. A word that the corpus holds is one more arc, which spans it whole. The corpus gives all
scores: discounting takes a share from every word's count for words spelled out of pieces, and piece
scores count each distinct word once, as new words do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import Words, documents, stored, text_steps
from fieldgrade.llm.lattice import Lattice, read_vocabulary

#: The most frequent words, which every task holds; pairs of documents and rarer words meet in a shuffle.
HEAD_WORDS = 200_000
#: Hash that stands for the end of a text.
END = 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, spelling, n, n_train): how often each word and the end of text occur, in all and in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([batch.column("train"), batch.column("text")], names=["train", "text"])
            for train, texts in text_steps(iter([rows])):
                words = Words(texts)
                hashes, first, of = np.unique(words.hashes(), return_index=True, return_inverse=True)
                n = np.bincount(of, minlength=len(hashes))
                n_train = np.bincount(of[train[words.row].astype(bool)], minlength=len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(hashes.view(np.int64), END)), pa.array([*(words.text(k) for k in first), b""], pa.binary()),
                     pa.array(np.append(n, len(texts))), pa.array(np.append(n_train, int(train.sum())))], names=["word", "spelling", "n", "n_train"])

    return (docs.mapInArrow(count, "word long, spelling binary, n long, n_train long")
            .groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"), F.sum("n_train").alias("n_train")))


def piece_scores(words: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Natural log of each piece's share of the pieces that spell the distinct training words, by rank.

    Every piece counts once more than it occurs, so that all segmentations stay possible.
    """
    size = max(vocabulary.values()) + 1

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encoding = tiktoken.Encoding("pieces", pat_str=r" [^ ]*", mergeable_ranks=vocabulary, special_tokens={})
        total = np.zeros(size, np.int64)
        for batch in batches:
            text = "".join([" " + w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()])
            total += np.bincount(encoding.encode_ordinary(text), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    found = (words.where("n_train > 0 and length(spelling) > 0").select("spelling")
             .mapInArrow(spell, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
    counts = np.ones(size)
    counts[found.piece.to_numpy(int)] += found.n.to_numpy(float)
    return np.log(counts / counts.sum())


def discounts(words: DataFrame) -> np.ndarray:
    """What counts of 1, 2 and more give up for unseen words, from how many words occur once to four times."""
    seen = {r.n_train: r["count"] for r in words.where("n_train between 1 and 4").groupBy("n_train").count().collect()}
    one, two, three, four = (seen.get(k, 0) for k in range(1, 5))
    if not (one and two and three and four):
        return np.full(3, 0.75)
    share = one / (one + 2 * two)
    return np.clip([1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three], 0.05, [0.95, 1.9, 2.9])


def score_texts(docs: DataFrame, vocabulary_file: str, head_words: int = HEAD_WORDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document of (doc_id, text, train).

    Tokens are lower-cased words and one end per text. ``n_known`` counts those that training texts
    (``train`` true) hold, ``train_tokens`` all tokens of these texts. ``base_score`` is the log10
    probability by counts with one added, ``score`` that of the lattice model. A null or empty text is
    its end alone; a null ``train`` counts as false. Without training texts all mass is on spelled
    words. Repeated and missing ids are treated as ``corpus.documents`` says.
    """
    docs = documents(docs.withColumn("train", F.coalesce("train", F.lit(False))), "text", "train")
    words = stored(word_counts(docs), "words")
    total, distinct = words.where("n_train > 0").agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count("*")).first()
    vocabulary = read_vocabulary(vocabulary_file)
    lattice = Lattice(vocabulary, piece_scores(words, vocabulary))
    given = discounts(words)
    steps = words.where("n_train > 0").groupBy(F.least("n_train", F.lit(3)).alias("step")).count().collect()
    # One token more than there are, so that unseen words have a probability whatever was trained on.
    left = (sum(given[r.step - 1] * r["count"] for r in steps) + 1) / (total + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_train = batch.column("n_train").to_numpy()
            spelled = lattice.score(batch.column("spelling").to_pylist())
            whole = (n_train - np.append(0, given)[np.minimum(n_train, 3)]) / (total + 1)
            base = np.log10((n_train + 1) / (total + distinct + 1))
            model = np.logaddexp(np.log(np.maximum(whole, 1e-300)), np.log(left) + spelled) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array((n_train > 0).astype(np.int64)), pa.array(base), pa.array(model)],
                                             names=["word", "n", "known", "base", "model"])

    weighed = stored(words.mapInArrow(weigh, "word long, n long, known long, base double, model double"), "word-scores")
    head = weighed.orderBy(F.desc("n"), "word").limit(head_words).toPandas().sort_values("word")
    head_hash, head_values = head.word.to_numpy(), np.vstack([head[["known", "base", "model"]].to_numpy(float), np.zeros(3)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's frequent words, and its rare words one by one."""
        for ids, texts in text_steps(batches):
            words = Words(texts)
            row, hashes = np.append(words.row, np.arange(len(ids))), np.append(words.hashes().view(np.int64), np.full(len(ids), END))
            at = np.minimum(np.searchsorted(head_hash, hashes), len(head_hash) - 1)
            found = head_hash[at] == hashes
            sums = [np.bincount(row[found], weights=head_values[at[found], k], minlength=len(ids)) for k in range(3)]
            lists = np.argsort(row[~found], kind="stable")
            ends = np.cumsum(np.bincount(row[~found], minlength=len(ids)))
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes[~found][lists]))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(words.per_row + 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), rare],
                                             names=["doc_id", "n_tokens", "known", "base", "model", "rare"])

    sums = stored(docs.select("doc_id", "text").mapInArrow(look_up, "doc_id long, n_tokens long, known long, base double, model double, rare array<long>"), "sums")
    rare = (sums.select("doc_id", F.explode("rare").alias("word")).join(weighed.drop("n"), "word")
            .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), "known", "base", "model"))
    return (sums.drop("rare").union(rare).groupBy("doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                 F.sum("base").alias("base_score"), F.sum("model").alias("score")))
