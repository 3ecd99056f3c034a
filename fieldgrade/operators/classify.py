"""Catalog keyword and detector boosts, and the boosted, re-ranked classification."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.functions.numbers import bound, round_half_even
from fieldgrade.functions.text import metadata_text, name_parts
from fieldgrade.operators.keywords import KeywordIndex
from fieldgrade.operators.model import CANDIDATE_TYPE, REVIEW_THRESHOLD, TOP_K, Model, posteriors, top_candidates
from fieldgrade.sources.catalogs import Detector, Policy

BOOST_TYPE = "array<struct<label_id:string,boost:double>>"


def keyword_weight(keyword: str) -> tuple[str, float]:
    """How a catalog keyword matches and what it scores.

    ``token``: an ASCII keyword without ``_`` must equal a name part (1.0);
    ``text``: an ASCII keyword with ``_`` is a substring of the metadata (1.3);
    a keyword with non-ASCII characters is a substring scoring 1.0 up to two
    characters, 1.3 at three and 1.6 from four.
    """
    if keyword.isascii():
        return ("text", 1.3) if "_" in keyword else ("token", 1.0)
    n = len(keyword)
    return "text", (1.0 if n <= 2 else 1.3 if n == 3 else 1.6)


class BoostIndex:
    """What the keywords and detectors of a catalog add to each label."""

    def __init__(self, keywords: tuple[tuple[str, str], ...], detectors: tuple[tuple[str, str, float], ...]):
        """``keywords``: pairs of label and keyword; ``detectors``: name, label and weight."""
        self._terms, entries, self._by_token, self._by_detector = [], [], defaultdict(set), defaultdict(set)
        for label, keyword in keywords:
            how, weight = keyword_weight(keyword)
            if how == "token":
                self._by_token[keyword].add(len(self._terms))
            else:
                entries.append((keyword, len(self._terms), False))
            self._terms.append((label, weight))
        for name, label, weight in detectors:
            self._by_detector[name].add(len(self._terms))
            self._terms.append((label, weight))
        self._keywords = KeywordIndex(entries)

    def boosts(self, texts: pa.Array, tokens: pa.Array, patterns: pa.Array) -> pa.Array:
        out = []
        for text, words, names in zip(*(column.to_pylist() for column in (texts, tokens, patterns))):
            found = self._keywords.find(text or "")
            found = found.union(*(self._by_token.get(w, ()) for w in words or ()), *(self._by_detector.get(n, ()) for n in names or ()))
            total: dict[str, float] = {}
            # Always added in catalog order, so that sums are the same bits everywhere.
            for label, weight in (self._terms[k] for k in sorted(found)):
                total[label] = total.get(label, 0.0) + weight
            out.append([{"label_id": label, "boost": boost} for label, boost in total.items()])
        return pa.array(out, pa.list_(pa.struct([("label_id", pa.string()), ("boost", pa.float64())])))


@lru_cache(8)
def _boost_index(keywords: tuple[tuple[str, str], ...], detectors: tuple[tuple[str, str, float], ...]) -> BoostIndex:
    """The index, made once in each worker process."""
    return BoostIndex(keywords, detectors)


def boosts_column(policies: list[Policy], detectors: list[Detector]) -> Column:
    """Per record, the (label, boost) pairs with a positive boost; needs ``patterns``."""
    keywords = tuple((p.label_id, k) for p in policies for k in (raw.strip().lower() for raw in p.keywords) if k)
    weights = tuple((d.name, label, float(weight)) for d in detectors for label, weight in d.boosts)
    if not keywords and not weights:
        return F.array().cast(BOOST_TYPE)

    def add(texts: pa.Array, tokens: pa.Array, patterns: pa.Array) -> pa.Array:
        return _boost_index(keywords, weights).boosts(texts, tokens, patterns)

    found = F.arrow_udf(add, BOOST_TYPE)(F.lower(metadata_text()), F.concat(name_parts("table_name"), name_parts("column_name")), F.col("patterns"))
    rounded = F.transform(found, lambda e: F.struct(e["label_id"].alias("label_id"), F.bround(e["boost"], 10).alias("boost")))
    return F.filter(rounded, lambda e: e["boost"] > 0)


def catalog_boosts(fields: DataFrame, policies: list[Policy], detectors: list[Detector],
                   key: str = "record_id") -> DataFrame:
    """One row per (record, label) with a positive boost."""
    b = fields.select(key, F.explode_outer(boosts_column(policies, detectors)).alias("b")).where(
        F.col("b").isNotNull())
    return b.select(key, "b.label_id", "b.boost")


def category_of(label: Column, policies: list[Policy], default: Column | None = None) -> Column:
    """The catalog category of a label, else ``default``, by default the label itself."""
    categories = F.from_json(F.lit(json.dumps({p.label_id: p.category for p in policies})), "map<string,string>")
    return F.coalesce(F.try_element_at(categories, label), label if default is None else default)


def classify_fields(features: DataFrame, model: Model, policies: list[Policy], detectors: list[Detector],
                    key: str = "record_id", carry: tuple[str, ...] = (), k: int = TOP_K,
                    review_threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Boost the model posteriors, renormalise over the model's classes and re-rank.

    ``features`` holds the record columns, ``patterns`` and ``feature_text``.
    Returns ``key, *carry, label, category, confidence, candidates, need_review, patterns``.
    """
    with_boosts = features.withColumn("_boosts", F.map_from_entries(boosts_column(policies, detectors)))
    carry_all = tuple(dict.fromkeys((*carry, "patterns", "_boosts")))
    p = posteriors(with_boosts, model, key, carry_all)
    boosted = F.zip_with("labels", F.col("probs"), lambda l, pr: pr + F.coalesce(
        F.try_element_at(F.col("_boosts"), l), F.lit(0.0)))
    total = lambda s: F.aggregate(s, F.lit(0.0), lambda a, v: a + v)
    score = bound(boosted, lambda s: bound(total(s), lambda z: F.when(z > 0, F.transform(s, lambda v: v / z)).otherwise(s)))
    entries = F.sort_array(F.zip_with("labels", score, lambda l, v: F.struct(
        (-round_half_even(v, 10)).alias("neg"), l.alias("label"), v.alias("value"))))
    # Exploding the one ranking keeps Spark from computing the scores again for every column made of it.
    p = p.select(key, *carry_all, F.explode_outer(F.array(entries)).alias("_r"))
    top = F.col("_r")[0]
    return p.select(key, *carry, top["label"].alias("label"), category_of(top["label"], policies).alias("category"),
                    round_half_even(top["value"], 4).alias("confidence"),
                    top_candidates(F.col("_r"), k).cast(CANDIDATE_TYPE).alias("candidates"),
                    (top["value"] < review_threshold).alias("need_review"), "patterns")
