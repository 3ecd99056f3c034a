"""Labelled training rows generated from field templates.

Each template (one broad label) holds pools of table names, comments, column
names, types and business contexts, and a value shape. Rows are produced by a
distributed ``range`` joined by template index to the broadcast template
table, so any number of rows is spread over all tasks. Every draw is a seeded
hash of (seed, label, row, attribute), so the same seed gives the same rows
and another seed other rows in the same proportions. All values are invented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgrade.functions.sql import sql_str_array

POOLS = [("table_name", "table_names"), ("table_comment", "table_comments"), ("column_name", "column_names"),
         ("column_comment", "column_comments"), ("data_type", "data_types"),
         ("business_context", "business_contexts")]

# Invented value pools for the sample generators.
SURNAMES = ["王", "李", "张", "刘", "陈", "杨", "赵", "黄", "周", "吴", "徐", "孙", "胡", "朱", "高", "林", "何", "郭"]
GIVEN_NAMES = ["伟", "芳", "娜", "敏", "静", "磊", "洋", "艳", "勇", "军", "杰", "娟", "涛", "明", "超", "霞",
               "平", "刚", "桂", "英", "华", "玉", "兰", "晨"]
REGION_CODES = ["110105", "310104", "440305", "330106", "510107", "420111", "320102", "370202"]
HOSTS = ["portal.example", "api.internal.test", "files.example", "docs.example.org"]
PATHS = ["order", "notice", "report", "user", "audit", "api/v1/items", "static/img"]
STATUS_CODES = ["ACTIVE", "INACTIVE", "VIP", "GOLD", "SILVER", "NORMAL", "A1", "B2", "C3", "200", "404", "500"]
TEXT_SNIPPETS = ["高血压二级", "2型糖尿病", "过敏性鼻炎", "轻度贫血", "血型A型", "术后复查正常",
                 "备注信息待补充", "扩展字段内容", "临时导入数据", "客户反馈已处理", "无", "其他说明"]
CARD_PREFIXES = ["62", "45", "52", "60"]
PHONE_SECOND_DIGITS = ["3", "5", "7", "8", "9"]


def _pick(pool: list[str], h: str) -> str:
    return f"element_at({sql_str_array(pool)}, cast(pmod({h}, {len(pool)}) as int) + 1)"


def _digits(h: str, n: int) -> str:
    return f"lpad(cast(pmod({h}, {10 ** n}) as string), {n}, '0')"


def sample_sql(h: str) -> str:
    """SQL giving one invented sample of the row's ``value_shape`` from hash ``h``."""
    h2, h3, h4 = f"shiftright({h}, 7)", f"shiftright({h}, 19)", f"shiftright({h}, 37)"
    person = f"concat({_pick(SURNAMES, h)}, {_pick(GIVEN_NAMES, h2)}, CASE WHEN pmod({h3}, 2) = 0 THEN {_pick(GIVEN_NAMES, h4)} ELSE '' END)"
    birth = f"date_format(date_add(DATE'1960-01-01', cast(pmod({h2}, 16000) as int)), 'yyyyMMdd')"
    idno = (f"concat({_pick(REGION_CODES, h)}, {birth}, {_digits(h3, 3)}, "
            f"{_pick([str(i) for i in range(10)] + ['X'], h4)})")
    phone_plain = f"concat('1', {_pick(PHONE_SECOND_DIGITS, h)}, {_digits(h2, 9)})"
    phone = (f"CASE WHEN pmod({h4}, 5) = 0 THEN concat(substr({phone_plain}, 1, 3), '****', substr({phone_plain}, 8, 4)) "
             f"ELSE {phone_plain} END")
    card_plain = f"concat({_pick(CARD_PREFIXES, h)}, {_digits(h2, 14)})"
    card = (f"CASE WHEN pmod({h4}, 4) = 0 THEN concat(substr({card_plain}, 1, 4), '********', substr({card_plain}, 13, 4)) "
            f"ELSE {card_plain} END")
    ip = (f"concat_ws('.', cast(pmod({h}, 223) + 1 as string), cast(pmod({h2}, 256) as string), "
          f"cast(pmod({h3}, 256) as string), cast(pmod({h4}, 254) + 1 as string))")
    url = f"concat('https://', {_pick(HOSTS, h)}, '/', {_pick(PATHS, h2)}, '/', {_digits(h3, 5)})"
    date = f"date_format(date_add(DATE'2020-01-01', cast(pmod({h}, 2200) as int)), 'yyyy-MM-dd')"
    amount = f"format_string('%.2f', cast(pmod({h}, 10000000) / 100.0 as double))"
    return (f"CASE value_shape WHEN 'person' THEN {person} WHEN 'idno' THEN {idno} WHEN 'phone' THEN {phone} "
            f"WHEN 'card' THEN {card} WHEN 'ip' THEN {ip} WHEN 'url' THEN {url} WHEN 'date' THEN {date} "
            f"WHEN 'amount' THEN {amount} WHEN 'status' THEN {_pick(STATUS_CODES, h)} "
            f"ELSE {_pick(TEXT_SNIPPETS, h)} END")


def generate_training_fields(templates: DataFrame, rows_per_template: int = 40, samples_per_row: int = 3,
                             seed: int = 42) -> DataFrame:
    """``rows_per_template`` labelled rows per template, each with ``samples_per_row`` samples."""
    if rows_per_template <= 0 or samples_per_row <= 0:
        raise ValueError("rows per template and samples per row must be positive")
    spark: SparkSession = templates.sparkSession
    n_templates = len(templates.select("template_label").collect())
    indexed = templates.withColumn("_t", (F.row_number().over(Window.orderBy("template_label")) - 1).cast("long"))
    n = rows_per_template
    rows = spark.range(0, n_templates * n).select((F.col("id") / n).cast("long").alias("_t"),
                                                  (F.col("id") % n + 1).cast("int").alias("row_index"),
                                                  F.col("id").alias("gen_id"))
    j = rows.join(F.broadcast(indexed), "_t")

    def h(attr: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("template_label"), F.col("row_index"), F.lit(attr))

    drawn = [F.coalesce(F.try_element_at(F.col(pool), (F.pmod(h(name), F.greatest(F.size(pool), F.lit(1))) + 1)
                                         .cast("int")), F.lit("")).alias(name) for name, pool in POOLS]
    j = j.withColumn("_hs", F.transform(F.sequence(F.lit(1), F.lit(samples_per_row)),
                                        lambda i: F.xxhash64(F.lit(seed), F.col("template_label"),
                                                             F.col("row_index"), F.lit("sample"), i)))
    samples = F.expr(f"transform(_hs, hh -> {sample_sql('hh')})")
    return j.select(
        "template_label", "row_index", *drawn, samples.alias("samples"),
        F.coalesce(F.col("nullable"), F.pmod(h("nullable"), F.lit(2)) == 0).alias("nullable"),
        F.lit(False).alias("is_primary_key"),
        F.coalesce(F.col("is_unique"), F.pmod(h("is_unique"), F.lit(3)) == 0).alias("is_unique"),
        F.col("template_label").alias("label"), (F.lit(seed).cast("long") * 1_000_000_000 + F.col("gen_id")).alias("gen_id"))


def as_field_records(generated: DataFrame, key: str = "gen_id") -> DataFrame:
    """Generated rows in the field record shape the feature pipeline reads."""
    return generated.select(key, "table_name", "table_comment", "column_name", "column_comment", "data_type",
                            F.coalesce(F.try_element_at("samples", F.lit(1)), F.lit("")).alias("sample_value"),
                            "samples", "business_context", "nullable", "is_primary_key", "is_unique", "label")
