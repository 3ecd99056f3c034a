"""Benchmark passages in documents, found with DataFrame functions alone.

1. A document and an item are compared if the item's five-word shingles that stand anywhere in the
   document weigh enough. No passage can share more than that, so none is lost here.
2. Such documents are looked at through windows as long as a benchmark item. A window is opened wherever
   a shingle of an item stands, at the place where the item would have to begin.
3. Windows and items are compared exactly: weighted Jaccard similarity of five-word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import SHINGLE_WORDS, documents, stored

PERCENT = 75


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text; a null text has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: Column) -> Column:
    """A hash for every run of five words; fewer words are one run as a whole."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return (F.when(F.size(words) >= SHINGLE_WORDS, runs)
            .when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words.cast("array<string>"), " "))))
            .otherwise(F.array().cast("array<bigint>")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): passages of ``benchmark`` (item_id, text) in documents.

    A passage is reported where the shingles it shares with the item weigh at least ``percent`` % of
    all shingles of both. A shingle that k items have weighs 1/k, any other 1. Of a document's windows
    on the same item the most similar one is returned, the first one if they tie. Items with fewer than
    five words only match texts that consist of them. Null, empty and blank texts match nothing; items
    are read as ``corpus.documents`` reads documents; other columns are ignored.
    """
    docs = documents(docs, "text")
    items = stored(documents(benchmark, "text", key="item_id").select("item_id", word_hashes(F.col("text")).alias("item_words"))
                   .where(F.size("item_words") > 0)
                   .select("item_id", F.size("item_words").alias("n_words"), shingle_hashes(F.col("item_words")).alias("item_shingles")), "benchmark-items")
    places = stored(items.select("item_id", "n_words", F.posexplode("item_shingles").alias("ahead", "shingle"))
                    .select("shingle", "n_words", "ahead").distinct(), "benchmark-shingles")
    shared = items.select("item_id", F.explode(F.array_distinct("item_shingles")).alias("shingle"))
    weights = stored(shared.join(shared.groupBy("shingle").agg((1 / F.count("*")).alias("weight")), "shingle"), "benchmark-weights")
    weighed = weights.groupBy("item_id").agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted"), F.sum("weight").alias("whole"))
    hits = stored(docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
                  .select("doc_id", F.size("words").alias("length"), F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle"))
                  .join(places.select("shingle").distinct(), "shingle", "left_semi"), "benchmark-hits")
    pairs = stored(hits.select("doc_id", "shingle").distinct().join(weights, "shingle")
                   .groupBy("doc_id", "item_id").agg(F.sum("weight").alias("held")).join(weighed, "item_id")
                   .where(F.col("held") * 100 >= F.col("whole") * (percent - 1e-6)).select("doc_id", "item_id"), "benchmark-pairs")
    windows = stored(hits.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi").join(places, "shingle")
                     .select("doc_id", F.greatest(F.lit(0), F.least(F.col("at") - F.col("ahead"), F.col("length") - F.col("n_words"))).alias("start_word"),
                             F.least("length", "n_words").alias("window_words")).distinct()
                     .groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "window_words")).alias("windows")), "windows")
    seen = stored(docs.join(windows, "doc_id").select("doc_id", "windows", word_hashes(F.col("text")).alias("words"))
                  .select("doc_id", F.explode(F.transform("windows", lambda w: F.struct(
                      w.start_word.alias("start_word"), F.slice("words", w.start_word + 1, w.window_words).alias("words")))).alias("w"))
                  .select("doc_id", "w.start_word", F.size("w.words").alias("window_words"),
                          F.array_distinct(shingle_hashes(F.col("w.words"))).alias("shingles")), "window-shingles")
    add = lambda pairs: F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p.weight)
    both = add(F.filter("weighted", lambda p: F.array_contains("shingles", p.shingle)))
    others = F.size("shingles") - F.size(F.array_intersect("shingles", F.transform("weighted", lambda p: p.shingle)))
    best = F.max(F.struct(F.col("similarity"), (-F.col("start_word")).alias("back"), F.col("window_words"))).alias("best")
    return (seen.join(pairs, "doc_id").join(weighed, "item_id").withColumn("similarity", both / (add(F.col("weighted")) + others))
            .where(F.col("similarity") * 100 >= percent - 1e-9)
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), F.col("best.window_words").alias("n_words"), "best.similarity"))
