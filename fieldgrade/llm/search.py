"""Exact BM25 search with an inverted index per shard and block-max pruning.

Documents of a shard are ordered so that similar vocabularies stand together, and cut into blocks. Queries
are ordered alike and answered many at a time. Rare words are looked up in the inverted index. Frequent words,
which most pairs of texts share, are a matrix of words and documents, and one product scores them for all
queries. For these the index also keeps the largest score a word can give in each block, and blocks that
cannot reach the k-th best hit of any query are left out. The few documents near it are scored
again exactly. All shards use the same corpus-wide statistics, so their best hits merge exactly. A task holds one
shard at a time, cut by its number of words, and each shard starts from the hits of those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import Words, documents, stored, text_steps

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
#: Share of a shard's documents from which on a word counts as frequent. A shard's matrix takes at most 4 / FREQUENT bytes for each of its words.
FREQUENT = 0.04
#: Pairs of a query and a document that are scored at once.
SCORES = 1 << 20
#: More than single precision can err by in a score, as a share of it.
SLACK = 1e-4
#: Different words of all its documents after which a shard is searched; each takes about 100 bytes meanwhile.
SHARD_WORDS = 1_500_000
SHARD_STEP_BYTES = 1 << 20
#: Documents that one task searches, shard after shard.
TASK_DOCS = 20_000
#: Queries that every task holds at once.
QUERY_BLOCK = 8_000


def word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and count of every distinct word of each text, and the texts' lengths in words."""
    words = Words(texts)
    hashes = words.hashes() >> np.uint64(14)
    pairs, counts = np.unique((words.row.astype(np.uint64) << np.uint64(50)) | hashes, return_counts=True)
    return (pairs >> np.uint64(50)).astype(np.int64), (pairs & np.uint64((1 << 50) - 1)).astype(np.int64), counts, words.per_row


class Queries:
    """Word sets with weights. Queries whose most common words agree are neighbours, as documents are."""

    def __init__(self, table: pa.Table):
        ids, words, weights = (c.combine_chunks() for c in table.columns)
        sizes, word, weight = np.diff(words.offsets.to_numpy()), words.flatten().to_numpy(), weights.flatten().to_numpy()
        first = np.cumsum(sizes) - sizes
        common = np.lexsort((weight, np.repeat(np.arange(len(ids)), sizes)))[first]
        order = np.lexsort((word[common], weight[common]))
        at = spread(first[order], (first + sizes)[order])
        self.ids, self.weight = ids.to_numpy()[order], weight[at]
        self.start = np.append(0, np.cumsum(sizes[order]))
        self.vocabulary, self.word = np.unique(word[at], return_inverse=True)
        self.word = self.word.astype(np.int32)


class Hits:
    """The ``k`` best documents of every query so far, best first; places not yet taken have a score of 0."""

    def __init__(self, queries: int, k: int):
        self.ids, self.scores = np.zeros((queries, k), np.int64), np.zeros((queries, k))

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[query], ids), np.append(self.scores[query], scores)
        best = np.lexsort((ids, -scores))[:self.ids.shape[1]]
        self.ids[query], self.scores[query] = ids[best], scores[best]


class Shard:
    """Documents ``ids`` of ``length`` words; ``doc``, ``word`` and ``count`` name the words of each, ascending."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, word: np.ndarray, count: np.ndarray, length: np.ndarray, mean_length: float):
        # Documents whose most frequent words agree are neighbours, which keeps block bounds tight.
        first = np.searchsorted(doc, np.arange(len(ids) + 1))
        used = np.flatnonzero(np.diff(first))
        most = np.zeros(len(ids), np.int64)
        if len(used):
            most[used] = np.maximum.reduceat(count, first[used])
        top = np.flatnonzero(count == most[doc])[::-1]
        lead = np.zeros(len(ids), np.int64)
        lead[doc[top]] = word[top]
        order = np.lexsort((length, lead))
        self.ids, length = ids[order], length[order]
        at = spread(first[order], first[order + 1])
        sizes = np.diff(first)[order]
        doc, word, count = np.repeat(np.arange(len(ids), dtype=np.int32), sizes), word[at], count[at]
        gain = count * (K1 + 1) / (count + np.repeat(K1 * (1 - B + B * length / mean_length), sizes))
        order = np.argsort(word, kind="stable")
        new = np.diff(word[order], prepend=-1) != 0
        self.words, self.start = word[order][new], np.append(np.flatnonzero(new), len(word))
        self.doc, self.gain = doc[order], gain[order]
        # By document and word, for exact scores.
        self.doc_start, self.doc_gain, self.doc_word = np.append(0, np.cumsum(sizes)), gain, np.empty(len(word), np.int32)
        self.doc_word[order] = np.cumsum(new) - 1
        # Frequent words as a matrix of words and documents, with the most that each can give in a block.
        self.width = -(-len(ids) // BLOCK_DOCS) * BLOCK_DOCS
        frequent = np.flatnonzero(np.diff(self.start) >= max(1, FREQUENT * len(ids)))
        self.column = np.full(len(self.words), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        at = spread(self.start[frequent], self.start[frequent + 1])
        self.matrix = np.zeros((len(frequent), self.width), np.float32)
        self.matrix[np.repeat(np.arange(len(frequent)), np.diff(self.start)[frequent]), self.doc[at]] = self.gain[at]
        self.most = self.matrix.reshape(len(frequent), -1, BLOCK_DOCS).max(axis=2)

    def search(self, queries: Queries, hits: Hits) -> None:
        """Add the documents of this shard that are among the best of a query; of equal scores the smallest ids."""
        if not len(self.words):
            return
        place = np.minimum(np.searchsorted(self.words, queries.vocabulary), len(self.words) - 1)
        place = np.where(self.words[place] == queries.vocabulary, place, -1).astype(np.int32)
        step = max(1, SCORES // self.width)
        weights = np.zeros(len(self.words))
        for a in range(0, len(queries.ids), step):
            b = min(a + step, len(queries.ids))
            self.search_some(queries, a, b, place[queries.word[queries.start[a]:queries.start[b]]], hits, weights)

    def search_some(self, queries: Queries, a: int, b: int, word: np.ndarray, hits: Hits, weights: np.ndarray) -> None:
        """Search queries ``a`` to ``b``, whose words are ``word``, or -1 where the shard has none. ``weights`` holds zeros before and after."""
        weight, limits = queries.weight[queries.start[a]:queries.start[b]], queries.start[a:b + 1] - queries.start[a]
        query = np.repeat(np.arange(b - a), np.diff(limits))
        column = np.where(word < 0, -1, self.column[word])
        rare = np.flatnonzero((word >= 0) & (column < 0))
        start, end = self.start[word[rare]], self.start[word[rare] + 1]
        at = spread(start, end)
        scores = np.bincount(np.repeat(query[rare] * self.width, end - start) + self.doc[at],
                             weights=np.repeat(weight[rare], end - start) * self.gain[at], minlength=(b - a) * self.width)
        scores = scores.astype(np.float32).reshape(b - a, -1, BLOCK_DOCS)
        asked = np.zeros((b - a, len(self.matrix)), np.float32)
        asked[query[column >= 0], column[column >= 0]] = weight[column >= 0]
        # The slack covers rounding; exact scores decide.
        least = (hits.scores[a:b, -1] * (1 - SLACK)).astype(np.float32)
        bound = scores.max(axis=2) + asked @ self.most
        blocks = np.flatnonzero(((bound > 0) & (bound >= least[:, None])).any(axis=0))
        if not len(blocks):
            return
        docs = spread(blocks * BLOCK_DOCS, (blocks + 1) * BLOCK_DOCS)
        every = len(docs) == self.width
        scores = (scores if every else scores[:, blocks]).reshape(b - a, -1)
        scores += asked @ (self.matrix if every else self.matrix[:, docs])
        k = hits.ids.shape[1]
        near = (scores > 0) & (scores >= least[:, None])
        many = np.flatnonzero(np.count_nonzero(near, axis=1) > 2 * k)
        if len(many):
            kth = np.partition(scores[many], -k, axis=1)[:, -k] * np.float32(1 - SLACK)
            near[many] &= scores[many] >= kth[:, None]
        found_query, found = np.nonzero(near)
        cuts = np.searchsorted(found_query, np.arange(b - a + 1))
        for q in np.flatnonzero(np.diff(cuts)):
            some, mine = docs[found[cuts[q]:cuts[q + 1]]], slice(limits[q], limits[q + 1])
            known = word[mine] >= 0
            weights[word[mine][known]] = weight[mine][known]
            exact = np.zeros(len(some))
            for n, (i, j) in enumerate(zip(self.doc_start[some], self.doc_start[some + 1], strict=True)):
                shared = weights[self.doc_word[i:j]]
                # Only shared words are summed, so that documents that share the same ones alike have equal scores.
                at = shared.nonzero()[0]
                exact[n] = (shared[at] * self.doc_gain[i:j][at]).sum()
            weights[word[mine][known]] = 0
            hits.add(a + q, self.ids[some], exact)


def spread(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, end), one range after another."""
    size = end - start
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def search_all(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, place, doc_id, score): the k best documents for every text of ``queries`` (doc_id, text).

    A query is the set of its text's lower-cased words. Only documents that share one are hits, so a
    null, empty or blank query has none, and a query that is a document itself finds it too. Equal
    scores are ordered by doc_id. Repeated and missing ids are treated as ``corpus.documents`` says.
    """
    docs, queries = documents(docs, "text"), documents(queries, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_steps(batches):
            _, word, _, length = word_counts(texts)
            words, n = np.unique(word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, [-1, -2])), pa.array(np.append(n, [len(texts), length.sum()]))], names=["word", "n"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_steps(batches):
            row, word, _, _ = word_counts(texts)
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(word)], names=["query_id", "word"])

    counts = stored(docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "document-frequencies")
    total = {r.word: r.n for r in counts.where("word < 0").collect()}
    if not total.get(-2):
        return docs.sparkSession.createDataFrame([], _HITS)
    n_docs, mean_length = total[-1], total[-2] / total[-1]
    weight = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = stored(queries.mapInArrow(ask, "query_id long, word long").join(counts, "word").withColumn("weight", weight)
                   .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("words")), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    shards = docs.coalesce(-(-n_docs // TASK_DOCS))
    hits = None
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).select("query_id", "words.word", "words.weight").toArrow()
        found = stored(shards.mapInArrow(search_shard(some, mean_length, k), "query_id long, doc_id long, score double"), "hits")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.sparkSession.createDataFrame([], _HITS)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("place", place).where(F.col("place") <= k).select("query_id", "place", "doc_id", "score")


_HITS = "query_id long, place int, doc_id long, score double"


def search_shard(queries: pa.Table, mean_length: float, k: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        parts, docs, size = [], 0, 0
        for ids, texts in text_steps(batches, SHARD_STEP_BYTES):
            row, word, count, length = word_counts(texts)
            if parts and size + len(word) > SHARD_WORDS:
                yield Shard(*(np.concatenate(p) for p in zip(*parts, strict=True)), mean_length)
                parts, docs, size = [], 0, 0
            parts.append((ids, (row + docs).astype(np.int32), word, count.astype(np.int32), length))
            docs, size = docs + len(ids), size + len(word)
        if parts:
            yield Shard(*(np.concatenate(p) for p in zip(*parts, strict=True)), mean_length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Queries(queries)
        hits = Hits(len(asked.ids), k)
        for shard in shards(batches):
            shard.search(asked, hits)
        query, place = np.nonzero(hits.scores)
        yield pa.RecordBatch.from_arrays([pa.array(asked.ids[query]), pa.array(hits.ids[query, place]), pa.array(hits.scores[query, place])],
                                         names=["query_id", "doc_id", "score"])
    return search
