"""Language-model advice: sample-free requests, batch inference, reply parsing and the merge.

Advice can raise a rule grade but never lower it. Replies are free text that
should hold a JSON object; unusable replies are recorded, never fatal.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from queue import Empty, SimpleQueue
from threading import Thread
from time import monotonic

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.functions.levels import LEVEL_NAMES, highest_level, level_rank
from fieldgrade.functions.numbers import bound
from fieldgrade.functions.text import strip

# Instructions sent with each payload (the payload never holds raw samples).
PROMPT_TEMPLATE = (
    "You grade the security level of one database field.\n"
    f"Levels: {'; '.join(f'{code} {name}' for code, name in LEVEL_NAMES.items())}.\n"
    "Use only the metadata, classification, evidence and profile below; raw values are withheld.\n"
    "If you are unsure, ask for a review. Reply with one JSON object and nothing else: "
    '{"level": "L1-L4", "confidence": 0-1, "requires_review": true|false, "controls": ["..."], "reason": "..."}\n'
    "Field: ")

#: A function from a prompt to the model's reply; null if it gives none.
Advisor = Callable[[str], str | None]
CALL_SECONDS = 120.0
#: Calls that a task has open at a time, and prompts that it commits together.
OPEN_CALLS = 8
TASK_PROMPTS = 200
REPLY_SCHEMA = "prompt_hash string, reply_text string, error string"


def advisor_payload() -> Column:
    """A sample-free JSON payload describing a classified field."""
    return F.to_json(F.struct(
        "table_name", "table_comment", "column_name", "column_comment", "data_type", "category",
        "label_id", "confidence", F.col("evidence").alias("evidence_features"),
        F.col("patterns").alias("matched_patterns"), F.col("profile").alias("sample_profile"),
        "need_review"))


def build_advisor_requests(classified: DataFrame, key: str = "record_id") -> DataFrame:
    """``key, payload, prompt`` per classified field."""
    payload = advisor_payload()
    return classified.select(key, payload.alias("payload")).withColumn(
        "prompt", F.concat(F.lit(PROMPT_TEMPLATE), F.col("payload")))


def distinct_requests(classified: DataFrame, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """One request per distinct prompt for batch inference, and which request serves each record.

    A request is named by the smallest key it serves and counts its ``records``. Only keys, hashes and
    one row per prompt and task are shuffled.
    """
    shown = ["table_name", "table_comment", "column_name", "column_comment", "data_type", "label_id", "category", "confidence", "need_review"]
    asked = classified.select(key, *shown, F.concat(F.lit(PROMPT_TEMPLATE), advisor_payload()).alias("prompt"))
    asked = asked.withColumn("prompt_hash", F.sha2("prompt", 256))
    requests = asked.groupBy("prompt_hash").agg(
        F.min(key).alias("request_id"), *(F.any_value(c).alias(c) for c in [*shown, "prompt"]), F.count("*").alias("records"))
    served = asked.select(key, "prompt_hash").join(requests.select("prompt_hash", "request_id"), "prompt_hash").select(key, "request_id")
    return requests.select("request_id", *shown, "records", "prompt").withColumnRenamed("label_id", "label"), served


def call_advisor(advisor: Advisor, prompts: list[str], seconds: float = CALL_SECONDS,
                 open_calls: int = OPEN_CALLS) -> Iterator[tuple[int, str | None, str | None]]:
    """Number, reply and error of each prompt, as the calls end.

    A call that raises an exception or takes more than ``seconds`` gives an error and disturbs no
    other. One that is given up cannot be stopped: its thread ends with the call or with the process.
    """
    waiting, ends, answers = deque(enumerate(prompts)), {}, SimpleQueue()

    def call(k: int, prompt: str) -> None:
        try:
            answers.put((k, advisor(prompt), None))
        except Exception as failure:
            answers.put((k, None, f"{type(failure).__name__}: {failure}"))

    while waiting or ends:
        while waiting and len(ends) < open_calls:
            k, prompt = waiting.popleft()
            ends[k] = monotonic() + seconds
            Thread(target=call, args=(k, prompt), daemon=True).start()
        first = min(ends, key=ends.get)
        try:
            k, reply, error = answers.get(timeout=max(0.0, ends[first] - monotonic()))
        except Empty:
            k, reply, error = first, None, f"no reply within {seconds:g} seconds"
        if ends.pop(k, None) is not None:
            yield k, reply, error


def ask_advisor(requests: DataFrame, advisor: Advisor, store: str, seconds: float = CALL_SECONDS,
                open_calls: int = OPEN_CALLS, task_prompts: int = TASK_PROMPTS) -> None:
    """Ask for every distinct prompt in ``requests`` that the table at ``store`` has no reply to yet.

    A null reply is an answer too; failed calls are recorded with their error and asked again next time.
    Tasks are small and their replies stay once a task has ended, so a job that stops loses at most the
    prompts then being asked.
    """
    spark = requests.sparkSession
    # Makes the table if it is new.
    spark.createDataFrame([], REPLY_SCHEMA).write.mode("append").parquet(store)
    answered = stored_replies(spark, store).where("error is null").select("prompt_hash")
    prompts = requests.select(F.sha2("prompt", 256).alias("prompt_hash"), "prompt").dropDuplicates(["prompt_hash"])
    missing = prompts.join(answered, "prompt_hash", "left_anti")
    count = missing.count()
    if not count:
        return

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, texts = (column.to_pylist() for column in batch.columns)
            rows = [(hashes[k], reply, error) for k, reply, error in call_advisor(advisor, texts, seconds, open_calls)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=["prompt_hash", "reply_text", "error"])

    # Dealt by another hash than the join's, whose partitions Spark may merge into few large tasks.
    replies = missing.repartition(-(-count // task_prompts), F.xxhash64("prompt_hash")).mapInArrow(ask, REPLY_SCHEMA)
    # Each task moves its file into the table when it ends, instead of all together when the job does.
    replies.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(store)


def stored_replies(spark: SparkSession, store: str) -> DataFrame:
    """``prompt_hash, reply_text, error, calls`` for every prompt asked so far; ``error`` is null once it was answered."""
    answered = F.col("error").isNull()
    replies = spark.read.schema(REPLY_SCHEMA).parquet(store).groupBy("prompt_hash").agg(
        F.max_by(F.struct("reply_text", "error"), F.struct(answered, "reply_text", "error")).alias("last"), F.count("*").cast("int").alias("calls"))
    return replies.select("prompt_hash", "last.*", "calls")


def advise_fields(requests: DataFrame, advisor: Advisor, store: str, key: str = "record_id", **limits) -> DataFrame:
    """``key, prompt, reply_text, error, calls``: every record with the reply to its prompt, each distinct prompt asked once.

    Replies are kept in the table at ``store``, so later uses ask only what is new or has failed.
    ``limits`` go to :func:`ask_advisor`.
    """
    ask_advisor(requests, advisor, store, **limits)
    replies = stored_replies(requests.sparkSession, store)
    return requests.withColumn("prompt_hash", F.sha2("prompt", 256)).join(replies, "prompt_hash").select(key, "prompt", "reply_text", "error", "calls")


def _cut_object(text: Column) -> Column:
    first = F.instr(text, "{")
    last = F.length(text) - F.instr(F.reverse(text), "}") + 1
    ok = (first > 0) & (F.instr(F.reverse(text), "}") > 0) & (last > first)
    return F.when(ok, F.substring(text, first, last - first + 1)).otherwise(text)


def normalize_advice(replies: DataFrame, carry: tuple[str, ...] = ("replied_at",)) -> DataFrame:
    """Typed advisor grades, one per reply, with ``parse_ok`` and ``error`` for unusable ones.

    Columns named in ``carry`` are kept as they are where ``replies`` has them.
    """
    carry = [c for c in carry if c in replies.columns]
    text = strip(F.coalesce(F.col("reply_text"), F.lit("")))
    staged = replies.select("reply_id", "record_id", *carry, text.alias("_t"))
    # The parser stops after the first value; the item behind it shows that the reply was read to its end.
    pair = F.try_parse_json(F.concat(F.lit("["), bound(F.col("_t"), _cut_object), F.lit(",1]")))
    item = lambda p, k, kind: F.try_variant_get(p, f"$[{k}]", kind)
    # Bound, so that a filter on the results, which repeats their expressions, does not parse a reply many times over.
    staged = staged.withColumn("_v", bound(pair, lambda p: F.when((item(p, 1, "int") == 1) & item(p, 2, "variant").isNull(), item(p, 0, "variant"))))
    staged = staged.withColumn("_kind", F.expr("schema_of_variant(_v)"))
    is_obj = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    err = (F.when(F.col("_t") == "", F.lit("empty reply"))
           .when(F.col("_v").isNull(), F.lit("reply is not valid JSON"))
           .when(~is_obj, F.lit("reply is not a JSON object")))
    lvl = F.upper(F.expr("try_variant_get(_v, '$.level', 'string')"))
    level = F.when(lvl.isin("L1", "L2", "L3", "L4"), lvl).otherwise(F.lit("L2"))
    conf = F.coalesce(F.expr("try_variant_get(_v, '$.confidence', 'double')"), F.lit(0.0))
    conf = F.least(F.greatest(conf, F.lit(0.0)), F.lit(1.0))
    raw_review = F.expr("to_json(try_variant_get(_v, '$.requires_review', 'variant'))")
    review_str = F.lower(strip(F.expr("try_variant_get(_v, '$.requires_review', 'string')")))
    review = (F.when(raw_review == "true", True)
              .when(raw_review.startswith('"'), review_str == "true")
              .when(raw_review.rlike(r"^-?[0-9]"), raw_review.cast("double") == 1.0)
              .otherwise(False))
    kind_controls = F.expr("schema_of_variant(try_variant_get(_v, '$.controls', 'variant'))")
    controls = (F.when(kind_controls.startswith("ARRAY"),
                       F.expr("try_variant_get(_v, '$.controls', 'array<string>')"))
                .when(kind_controls == "STRING", F.array(F.expr("try_variant_get(_v, '$.controls', 'string')"))))
    controls = F.coalesce(controls, F.array().cast("array<string>"))
    reason = F.coalesce(F.expr("try_variant_get(_v, '$.reason', 'string')"), F.lit(""))
    ok = err.isNull()
    out = staged.select(
        "reply_id", "record_id", *carry,
        ok.alias("parse_ok"), err.alias("error"),
        F.when(ok, level).alias("level"), F.when(ok, conf).alias("confidence"),
        F.when(ok, review).alias("requires_review"),
        F.when(ok, controls).otherwise(F.array().cast("array<string>")).alias("controls"),
        F.when(ok, reason).otherwise(F.lit("")).alias("reason"), F.lit("llm").alias("source"))
    return out


def latest_advice(advice: DataFrame) -> DataFrame:
    """Per record: reply counts and the latest usable grade (``replied_at``, then ``reply_id``).

    One partial aggregation keyed by record, so a record with many retries
    never gathers its replies in one place.
    """
    usable = F.col("parse_ok")
    order = F.when(usable, F.struct("replied_at", "reply_id"))
    grade = F.when(usable, F.struct("reply_id", "level", "confidence", "requires_review", "controls", "reason"))
    agg = advice.groupBy("record_id").agg(
        F.count("*").alias("replies"), F.count_if(~usable).alias("unusable"),
        F.max_by(grade, order).alias("advice"))
    return agg


def merge_columns(advice: str = "advice") -> list[Column]:
    """Merged grade columns from rule-grade columns and the ``advice`` struct (may be null)."""
    a = F.col(advice)
    has = a.isNotNull()
    level = F.when(has, highest_level(F.col("level"), a["level"])).otherwise(F.col("level"))
    conf = F.when(has, F.greatest(F.col("confidence"), a["confidence"])).otherwise(F.col("confidence"))
    controls = F.when(has, F.array_distinct(F.filter(F.concat(F.col("controls"), a["controls"]),
                                                     lambda x: x.isNotNull() & (x != ""))))\
        .otherwise(F.col("controls"))
    lowered = has & (level_rank(a["level"]) < level_rank(F.col("level")))
    all_unusable = ~has & (F.coalesce(F.col("replies"), F.lit(0)) > 0)
    review = (F.col("requires_review") | F.coalesce(has & a["requires_review"], F.lit(False)) | lowered
              | all_unusable)
    return [level.alias("level"), conf.alias("confidence"), review.alias("requires_review"),
            controls.alias("controls"), F.when(has, F.lit("rule+llm")).otherwise(F.lit("rule")).alias("source"),
            lowered.alias("advice_lowered")]


def merge_grades(rule_grades: DataFrame, advice: DataFrame, key: str = "record_id") -> DataFrame:
    """Merge each rule grade with its latest usable advice; the rule level is a floor."""
    latest = latest_advice(advice)
    j = rule_grades.join(latest, key, "left")
    keep = [c for c in rule_grades.columns if c not in ("level", "confidence", "requires_review", "controls", "source")]
    return j.select(*keep, *merge_columns(), "replies", "unusable", F.col("advice.reason").alias("advice_reason"))
