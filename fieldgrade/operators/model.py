"""TF-IDF multinomial naive Bayes over feature texts, as plain Spark aggregates.

Model (exact formulas):

* terms: lower-cased maximal runs of two or more word characters, plus each
  adjacent pair joined by one space;
* ``idf(t) = ln((1 + n) / (1 + df(t))) + 1``; ``x(t) = (1 + ln tf(t)) · idf(t)``,
  L2-normalised per record over in-vocabulary terms;
* ``S(c,t)`` sums ``x(t)`` over class ``c``; ``θ(c,t) = ln((S(c,t)+α)/(S(c)+α|V|))``
  with α = 0.05; the prior is ``ln(n(c)/n)``, unsmoothed;
* the posterior is the softmax of ``prior(c) + Σ x(t)·θ(c,t)``.

The model is four tables — ``vocab``, ``classes``, ``weights``, ``params`` —
written as Parquet. Scoring never builds the dense classes × vocabulary
matrix for a large model: ``Σ x·θ(c,·) = unseen(c)·Σx + Σ x·(θ(c,t) − unseen(c))``, and the
second sum runs over the sparse (class, term) pairs. A small model is sent to the records, which are
scored in Arrow batches without a shuffle. The pairs of a large one are packed per term
into blocks of neighbouring classes, only those that know the term; a record's terms are joined to
that table (a shuffle join with adaptive skew handling) and folded with partial aggregations by record and block, whose
width does not grow with the number of classes. Classes are a table throughout. Training sums are
exact decimals and scoring sums fixed-point longs, so a model and its scores
do not depend on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgrade.functions.numbers import bound, exact_sum, fixed_sum, fixed_sums, round_half_even


TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
TOKENIZER = "regex-word-runs-2plus+bigrams;metadata-han-runs"
ALPHA = 0.05
REVIEW_THRESHOLD = 0.6
TOP_K = 3
# Largest per-term scoring table (rows × classes) that is sent to every task (~32 MB of doubles).
MAX_BROADCAST_CELLS = 4_000_000
# Classes that are scored together; more sums in one aggregation would be too wide for generated code.
CLASS_BLOCK = 32
# Records whose terms one task weighs together, at up to 70 KB each.
TASK_RECORDS = 2_500


def terms(text: Column) -> Column:
    """Unigrams (runs of 2+ word characters, lower-cased) followed by adjacent bigrams."""
    uni = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    m = F.greatest(F.size(uni) - 1, F.lit(0))
    bi = F.zip_with(F.slice(uni, 1, m), F.slice(uni, 2, m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(uni, bi)


def by_record(df: DataFrame, key: str, records: int) -> DataFrame:
    """Deal rows by ``key`` to tasks of about TASK_RECORDS records, so that what a task holds does not grow with their number."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-records // TASK_RECORDS)), key)


def term_counts(features: DataFrame, key: str, extra: tuple[str, ...] = (), records: int | None = None) -> DataFrame:
    """``key, *extra, term, tf`` — term frequencies per record.

    Texts are shuffled and not their terms; the tasks follow the number of ``records``, counted if not given.
    """
    exploded = by_record(features.select(key, *extra, "feature_text"), key, features.count() if records is None else records).select(
        key, *extra, F.explode_outer(terms(F.col("feature_text"))).alias("term")).where(F.col("term").isNotNull())
    return exploded.groupBy(key, *extra, "term").agg(F.count("*").cast("int").alias("tf"))


def _maybe_broadcast(df: DataFrame, rows: int, width: int = 1) -> DataFrame:
    return F.broadcast(df) if rows * max(width, 1) <= MAX_BROADCAST_CELLS else df


@dataclass
class Model:
    vocab: DataFrame     # term, df, idf
    classes: DataFrame   # class_index, label, train_rows, log_prior, class_total, unseen_log_prob
    weights: DataFrame   # label, term, term_sum, log_prob
    params: DataFrame    # key, value

    def save(self, path: str) -> str:
        for name in ("vocab", "classes", "weights", "params"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Model":
        return Model(*[spark.read.parquet(f"{path}/{n}") for n in ("vocab", "classes", "weights", "params")])

    @staticmethod
    def newest(spark: SparkSession, root: str) -> str | None:
        """The newest finished model below ``root``; a model is finished once its last table is."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/params/_SUCCESS")
        found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return max((f"{root}/{f.getPath().getParent().getParent().getName()}" for f in found or []), default=None)

    def param(self, key: str) -> str:
        return {r["key"]: r["value"] for r in self.params.collect()}[key]

    def class_list(self) -> Column:
        """All classes in the order of their index, as one array that Spark reads from the table."""
        order = F.sort_array(F.collect_list(F.struct("class_index", "label", "log_prior", "unseen_log_prob")))
        return self.classes.agg(order).scalar()


def fit_vocabulary(tf: DataFrame, key: str, n_rows: int) -> DataFrame:
    """``term, df, idf`` over the training term counts."""
    return tf.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", "df", (F.log((1.0 + n_rows) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def tfidf(tf: DataFrame, vocab: DataFrame, key: str, vocab_rows: int, records: int,
          extra: tuple[str, ...] = ()) -> DataFrame:
    """``key, *extra, term, tf, weight``: sublinear, L2-normalised TF-IDF over in-vocabulary terms.

    The number of tasks follows the number of ``records``, so that what one holds does not grow.
    """
    j = tf.join(_maybe_broadcast(vocab.select("term", "idf"), vocab_rows), "term").where(F.col(key).isNotNull())
    raw = (1.0 + F.log(F.col("tf"))) * F.col("idf")
    j = by_record(j.withColumn("_raw", raw), key, records)
    norm = F.sqrt(exact_sum(F.col("_raw") * F.col("_raw"), Window.partitionBy(key)))
    return j.select(key, *extra, "term", "tf", (F.col("_raw") / norm).alias("weight"))


def train(spark: SparkSession, training: DataFrame, path: str, key: str = "record_id") -> Model:
    """Fit the model on ``key, label, feature_text`` rows and write its tables under ``path``.

    Blank labels must have been removed; a null or empty label raises.
    """
    check = training.agg(F.count("*").alias("n"),
                         F.count_if(F.col("label").isNull() | (F.col("label") == "")).alias("blank")).first()
    if check["blank"]:
        raise ValueError("training rows need a non-blank label")
    n_rows = int(check["n"])
    if n_rows == 0:
        raise ValueError("no training rows")
    # Read twice: for the vocabulary and for the weights.
    term_counts(training, key, ("label",), n_rows).write.mode("overwrite").parquet(f"{path}/_terms")
    tf = spark.read.parquet(f"{path}/_terms")
    fit_vocabulary(tf, key, n_rows).write.mode("overwrite").parquet(f"{path}/vocab")
    vocab = spark.read.parquet(f"{path}/vocab")
    v_size = vocab.count()
    x = tfidf(tf, vocab, key, v_size, n_rows, ("label",))
    class_counts = training.groupBy("label").agg(F.count("*").alias("train_rows"))
    sums = x.groupBy("label", "term").agg(exact_sum(F.col("weight")).alias("term_sum"))
    sums.write.mode("overwrite").parquet(f"{path}/_sums")
    sums = spark.read.parquet(f"{path}/_sums")
    totals = sums.groupBy("label").agg(exact_sum(F.col("term_sum")).alias("class_total"))
    classes = (class_counts.join(totals, "label", "left")
               .withColumn("class_total", F.coalesce("class_total", F.lit(0.0)))
               .select((F.row_number().over(_by_label()) - 1).cast("int").alias("class_index"),
                       "label", "train_rows",
                       F.log(F.col("train_rows") / F.lit(float(n_rows))).alias("log_prior"),
                       "class_total",
                       F.log(F.lit(ALPHA) / (F.col("class_total") + ALPHA * v_size)).alias("unseen_log_prob")))
    classes.write.mode("overwrite").parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    weights = sums.join(F.broadcast(classes.select("label", "class_total")), "label").select(
        "label", "term", "term_sum",
        F.log((F.col("term_sum") + ALPHA) / (F.col("class_total") + ALPHA * v_size)).alias("log_prob"))
    weights.write.mode("overwrite").parquet(f"{path}/weights")
    params = spark.createDataFrame([
        ("alpha", str(ALPHA)), ("tokenizer", TOKENIZER), ("token_pattern", TOKEN_PATTERN),
        ("ngram_range", "1,2"), ("sublinear_tf", "true"), ("norm", "l2"),
        ("vocab_size", str(v_size)), ("train_rows", str(n_rows)),
        ("review_threshold", str(REVIEW_THRESHOLD)), ("top_k", str(TOP_K))], "key string, value string")
    params.coalesce(1).write.mode("overwrite").parquet(f"{path}/params")
    return Model.load(spark, path)


def _by_label():
    return Window.orderBy("label")


def scoring_table(model: Model, slots: int = CLASS_BLOCK) -> DataFrame:
    """``term, idf, blocks``: per term, θ(c,t) − unseen(c) for the classes of every block that knows the term (0 when absent)."""
    w = model.weights.join(model.classes.select("label", "class_index", "unseen_log_prob"), "label")
    packed = w.groupBy("term").agg(F.map_from_entries(F.collect_list(
        F.struct("class_index", (F.col("log_prob") - F.col("unseen_log_prob")).alias("d")))).alias("m"))
    known = F.array_distinct(F.transform(F.map_keys("m"), lambda c: F.floor(c / CLASS_BLOCK).cast("int")))
    deltas = lambda b: F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: F.coalesce(F.try_element_at("m", b * CLASS_BLOCK + i), F.lit(0.0)))
    blocks = F.transform(known, lambda b: F.struct(b.alias("block"), deltas(b).alias("deltas")))
    return packed.join(model.vocab.select("term", "idf"), "term").select("term", "idf", blocks.alias("blocks"))


def class_sums(weighted: DataFrame, key: str, classes: int) -> DataFrame:
    """``key, ss, sr, sums``: per record the sums of its squared and plain raw weights, and of weight × delta for every class.

    ``weighted`` holds ``key, raw, blocks`` for each term of a record; if there is one block only, its ``deltas`` instead.
    """
    raw, slots = F.col("raw"), min(classes, CLASS_BLOCK)
    norms = [fixed_sum(raw * raw).alias("ss"), fixed_sum(raw).alias("sr")]
    folded = lambda deltas: [fixed_sum(raw * deltas[i]).alias(f"d{i}") for i in range(slots)]
    sums = F.array(*(F.col(f"d{i}") for i in range(slots)))
    if classes <= CLASS_BLOCK:
        return weighted.groupBy(key).agg(*norms, *folded(F.col("deltas"))).select(key, "ss", "sr", sums.alias("sums"))
    # Every term counts once for the norms, in a block of its own.
    none = F.struct(F.lit(-1).alias("block"), F.array_repeat(F.lit(0.0), slots).alias("deltas"))
    rows = weighted.select(key, "raw", F.explode(F.concat(F.array(none), "blocks")).alias("b"))
    blocks = rows.groupBy(key, F.col("b.block").alias("block")).agg(*norms, *folded(F.col("b.deltas"))).select(key, "block", "ss", "sr", sums.alias("sums"))
    own = F.col("block") == -1
    found = blocks.groupBy(key).agg(F.max(F.when(own, F.col("ss"))).alias("ss"), F.max(F.when(own, F.col("sr"))).alias("sr"),
                                    F.map_from_entries(F.collect_list(F.struct("block", "sums"))).alias("by_block"))
    every = F.transform(F.sequence(F.lit(0), F.lit((classes - 1) // CLASS_BLOCK)),
                        lambda b: F.coalesce(F.try_element_at("by_block", b), F.array_repeat(F.lit(0.0), slots)))
    return found.select(key, "ss", "sr", F.slice(F.flatten(every), 1, classes).alias("sums"))


class TermTable:
    """idf and θ(c,t) − unseen(c) of every term, held in memory to score whole batches of records where they are."""

    def __init__(self, model: Model, classes: int):
        vocab = model.vocab.select("term", "idf").toArrow().combine_chunks()
        known = model.weights.join(model.classes.select("label", "class_index", "unseen_log_prob"), "label").select(
            "term", "class_index", (F.col("log_prob") - F.col("unseen_log_prob")).alias("delta")).toArrow().combine_chunks()
        self._terms, self._idf = vocab["term"].combine_chunks(), vocab["idf"].to_numpy()
        self._deltas = np.zeros((classes, len(vocab)))
        self._deltas[known["class_index"].to_numpy(), pc.index_in(known["term"], value_set=self._terms).to_numpy()] = known["delta"].to_numpy()

    def sums(self, texts: pa.Array) -> pa.Array:
        """For each list of terms what :func:`class_sums` gives; null if no term is known."""
        parts = [self._sums(texts.slice(k, BATCH_RECORDS)) for k in range(0, len(texts), BATCH_RECORDS)]
        return pa.concat_arrays(parts) if parts else pa.array([], SUMS_TYPE)

    def _sums(self, texts: pa.Array) -> pa.Array:
        size = max(len(self._terms), 1)
        term = pc.index_in(texts.flatten(), value_set=self._terms)
        record = pc.list_parent_indices(texts).to_numpy()
        found = term.is_valid().to_numpy(zero_copy_only=False)
        pairs, tf = np.unique(record[found].astype(np.int64) * size + term.drop_null().to_numpy(), return_counts=True)
        record, term = np.divmod(pairs, size)
        starts = np.flatnonzero(np.diff(record, prepend=-1))
        raw = (1.0 + np.log(tf)) * self._idf[term]
        columns = [fixed_sums(x, starts) for x in (raw * raw, raw)]
        sums = np.empty((len(starts), len(self._deltas)))
        for c, deltas in enumerate(self._deltas):
            sums[:, c] = fixed_sums(raw * deltas[term], starts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1, dtype=np.int32) * len(self._deltas)), pa.array(sums.ravel()))
        place = np.full(len(texts), -1)
        place[record[starts]] = np.arange(len(starts))
        rows = pa.StructArray.from_arrays([*map(pa.array, columns), lists], fields=list(SUMS_TYPE))
        return rows.take(pa.array(place, mask=place < 0))


#: Records that are scored together, which bounds the memory of a batch.
BATCH_RECORDS = 2_000
SUMS_TYPE = pa.struct([("ss", pa.float64()), ("sr", pa.float64()), ("sums", pa.list_(pa.float64()))])


def record_sums(features: DataFrame, model: Model, key: str, carry: tuple[str, ...], classes: int) -> DataFrame:
    """``key, *carry, ss, sr, sums`` as :func:`class_sums` has them, null for records without a known term.

    A model of up to MAX_BROADCAST_CELLS goes to the records, which are not shuffled. A larger one meets their terms in a join.
    """
    vocab_size = int(model.param("vocab_size"))
    if vocab_size * (classes + 2) <= MAX_BROADCAST_CELLS:
        table = TermTable(model, classes)

        def sums(texts: pa.Array) -> pa.Array:
            return table.sums(texts)

        found = F.arrow_udf(sums, "struct<ss:double,sr:double,sums:array<double>>")(terms(F.col("feature_text")))
        return features.select(key, *carry, found.alias("_found")).select(key, *carry, "_found.*")
    table = scoring_table(model, min(classes, CLASS_BLOCK))
    if classes <= CLASS_BLOCK:
        table = table.select("term", "idf", F.col("blocks")[0]["deltas"].alias("deltas"))
    raw = (1.0 + F.log(F.col("tf"))) * F.col("idf")
    weighted = term_counts(features, key).join(table, "term").select(key, raw.alias("raw"), table.columns[-1])
    return features.select(key, *carry).join(class_sums(weighted, key, classes), key, "left")


def class_scores(features: DataFrame, model: Model, key: str = "record_id",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """``key, *carry, labels, scores``: the classes and the joint log-likelihood of each.

    Records without any vocabulary term keep the class priors.
    """
    classes = model.classes.count()
    base = record_sums(features, model, key, carry, classes)
    score = lambda c, d: c["log_prior"] + F.coalesce((c["unseen_log_prob"] * F.col("sr") + d) / F.sqrt("ss"), F.lit(0.0))
    scored = base.withColumn("_classes", model.class_list()).withColumn(
        "scores", F.zip_with("_classes", F.coalesce("sums", F.array().cast("array<double>")), score))
    return scored.select(key, *carry, F.col("_classes.label").alias("labels"), "scores")


def softmax6(scores: Column) -> Column:
    """Softmax with the maximum subtracted before ``exp``, rounded to 6 places."""
    exp = bound(F.array_max(scores), lambda m: F.transform(scores, lambda s: F.exp(s - m)))
    total = lambda e: F.aggregate(e, F.lit(0.0), lambda a, v: a + v)
    return bound(exp, lambda e: bound(total(e), lambda z: F.transform(e, lambda v: round_half_even(v / z, 6))))


def posteriors(features: DataFrame, model: Model, key: str = "record_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """``key, *carry, labels, probs``: the classes and the probability of each (6 places)."""
    return class_scores(features, model, key, carry).select(key, *carry, "labels", softmax6(F.col("scores")).alias("probs"))


def predict_proba(features: DataFrame, model: Model, key: str = "record_id") -> DataFrame:
    """One row per (record, class): ``key, label, probability``."""
    pairs = F.zip_with("labels", "probs", lambda label, p: F.struct(label.alias("label"), p.alias("probability")))
    return posteriors(features, model, key).select(key, F.explode(pairs).alias("e")).select(key, "e.label", "e.probability")


def ranked(labels: Column, values: Column) -> Column:
    """Array of (label, value) sorted by value descending, ties to the smaller label."""
    z = F.zip_with(labels, values, lambda lab, v: F.struct((-v).alias("neg"), lab.alias("label"), v.alias("value")))
    return F.sort_array(z)


CANDIDATE_TYPE = "array<struct<label:string,probability:double>>"


def top_candidates(sorted_entries: Column, k: int = TOP_K) -> Column:
    return F.transform(F.slice(sorted_entries, 1, k), lambda e: F.struct(
        e["label"].alias("label"), round_half_even(e["value"], 4).alias("probability"))).cast(CANDIDATE_TYPE)


def predict_top_k(features: DataFrame, model: Model, key: str = "record_id", k: int = TOP_K,
                  review_threshold: float = REVIEW_THRESHOLD, carry: tuple[str, ...] = ()) -> DataFrame:
    """Best label, its confidence (4 places), the top-k candidates and the review flag."""
    r = posteriors(features, model, key, carry).select(key, *carry, ranked(F.col("labels"), F.col("probs")).alias("_r"))
    top = F.col("_r")[0]
    return r.select(key, *carry, top["label"].alias("label"), round_half_even(top["value"], 4).alias("confidence"),
                    top_candidates(F.col("_r"), k).alias("candidates"),
                    (top["value"] < review_threshold).alias("need_review"))
