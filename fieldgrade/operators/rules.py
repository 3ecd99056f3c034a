"""Risk rule matching and the fold of matches into findings.

The keywords of all rules form one index that each record's text is looked up in, so matching needs
neither a join nor a shuffle. The fold of a record's matches runs with higher-order functions on the
same row.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.functions.levels import highest_level_in
from fieldgrade.functions.text import rule_haystack
from fieldgrade.operators.keywords import KeywordIndex
from fieldgrade.sources.catalogs import Rule

MATCH_TYPE = ("array<struct<rule_ordinal:int,rule_id:string,priority:int,minimum_level:string,"
              "matched_by:array<string>,risk_tags:array<string>,legal_basis:array<string>,"
              "controls:array<string>,review_required:boolean,category_level1:string,"
              "category_level2:string,explanation:string>>")


class RuleIndex:
    """The rules that a text and its detector hits trigger.

    A rule fires when a keyword, lower-cased, is a substring of the text (or a whole token of it, for
    ASCII keywords when ``whole_token``), or when a detector name it lists is among the hits or is a
    substring of the text. ``rules`` are in match order.
    """

    def __init__(self, rules: tuple[Rule, ...], whole_token: bool):
        self._triggers, entries, self._by_detector = [], [], defaultdict(set)
        for place, rule in enumerate(rules):
            names = [("keyword:", k.lower(), k.lower()) for k in rule.keywords] + [("regex:", x, x.lower()) for x in rule.regex_features]
            for kind, shown, sought in names:
                item = place, len(self._triggers)
                self._triggers.append(kind + shown)
                entries.append((sought, item, whole_token and kind == "keyword:" and sought.isascii()))
                if kind == "regex:":
                    self._by_detector[sought].add(item)
        self._keywords = KeywordIndex(entries)
        lists, text = pa.list_(pa.string()), pa.string()
        self._before = {"rule_ordinal": pa.array([r.ordinal for r in rules], pa.int32()), "rule_id": pa.array([r.rule_id for r in rules], text),
                        "priority": pa.array([r.priority for r in rules], pa.int32()), "minimum_level": pa.array([r.minimum_level for r in rules], text)}
        self._after = {c: pa.array([list(getattr(r, c)) for r in rules], lists) for c in ("risk_tags", "legal_basis", "controls")}
        self._after["review_required"] = pa.array([r.review_required for r in rules], pa.bool_())
        self._after |= {c: pa.array([getattr(r, c) for r in rules], text) for c in ("category_level1", "category_level2", "explanation")}

    def match(self, texts: pa.Array, hits: pa.Array) -> pa.Array:
        """For each text the rules it triggers, in order and with what triggered them."""
        places, ends, triggers, trigger_ends = [], [0], [], [0]
        for text, names in zip(texts.to_pylist(), hits.to_pylist()):
            fired = self._keywords.find(text or "")
            for name in names or ():
                fired |= self._by_detector.get(name, set())
            for place, items in groupby(sorted(fired), lambda item: item[0]):
                places.append(place)
                triggers += [self._triggers[k] for _, k in items]
                trigger_ends.append(len(triggers))
            ends.append(len(places))
        rows = pa.array(places, pa.int64())
        matched_by = pa.ListArray.from_arrays(pa.array(trigger_ends, pa.int32()), pa.array(triggers, pa.string()))
        columns = {c: v.take(rows) for c, v in self._before.items()} | {"matched_by": matched_by} | {c: v.take(rows) for c, v in self._after.items()}
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


@lru_cache(8)
def _rule_index(rules: tuple[Rule, ...], whole_token: bool) -> RuleIndex:
    """The index, made once in each worker process."""
    return RuleIndex(rules, whole_token)


def rule_matches(rules: list[Rule], text: Column, hits: Column, whole_token: bool = False) -> Column:
    """The array of rules that a lower-cased text and lower-cased detector hits trigger, in the order of ``rules``."""
    if not rules:
        return F.array().cast(MATCH_TYPE)
    catalog = tuple(rules)

    def match(texts: pa.Array, names: pa.Array) -> pa.Array:
        return _rule_index(catalog, whole_token).match(texts, names)

    return F.arrow_udf(match, MATCH_TYPE)(text, hits)


def add_rule_matches(fields: DataFrame, rules: list[Rule], whole_token: bool = False,
                     out: str = "matches") -> DataFrame:
    """Add the ``matches`` array; ``fields`` needs the record columns and ``patterns``."""
    return fields.withColumn(out, rule_matches(rules, rule_haystack(), F.transform("patterns", lambda x: F.lower(x)), whole_token))


def explode_matches(fields: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per (record, firing rule) with its rank, as the long match table."""
    return fields.select(key, F.posexplode_outer("matches").alias("pos", "m")).where(F.col("m").isNotNull()).select(
        key, (F.col("pos") + 1).cast("int").alias("match_rank"), F.col("m.rule_ordinal").alias("rule_ordinal"),
        F.col("m.rule_id").alias("rule_id"), F.col("m.priority").alias("priority"),
        F.col("m.minimum_level").alias("minimum_level"), F.col("m.matched_by").alias("matched_by"))


def _union(arrays: Column) -> Column:
    """Union of nested lists in first-seen order, empty items dropped."""
    return F.array_distinct(F.filter(F.flatten(arrays), lambda x: x != ""))


def findings_columns(matches: Column) -> list[Column]:
    """Fold a record's matches into level floor, rule list, tags, basis, controls, review and categories."""
    leading = F.try_element_at(F.filter(matches, lambda m: m["category_level1"] != ""), F.lit(1))
    return [
        F.size(matches).cast("int").alias("match_count"),
        highest_level_in(F.transform(matches, lambda m: m["minimum_level"])).alias("rule_level"),
        F.transform(matches, lambda m: m["rule_id"]).alias("matched_rules"),
        _union(F.transform(matches, lambda m: m["risk_tags"])).alias("risk_tags"),
        _union(F.transform(matches, lambda m: m["legal_basis"])).alias("legal_basis"),
        _union(F.transform(matches, lambda m: m["controls"])).alias("controls"),
        F.exists(matches, lambda m: m["review_required"]).alias("review_required"),
        F.coalesce(leading["category_level1"], F.lit("")).alias("rule_category_level1"),
        F.coalesce(leading["category_level2"], F.lit("")).alias("rule_category_level2"),
    ]


def aggregate_findings(fields: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record, including records without matches."""
    return fields.select(key, *findings_columns(F.col("matches")))
