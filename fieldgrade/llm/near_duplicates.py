"""Near-duplicate documents: all links of at least 75 % Jaccard similarity between sets of five-word shingles.

1. Equal sets are one set from here on.
2. A set can only have a partner if enough of its shingles occur in other documents. One packed
   shuffle counts those; in ordinary corpora nine documents in ten end here.
3. Two linked sets share one of their rarest shingles (the longer the set, the more of these count).
   Documents that are connected through such shingles form a block; no link leaves a block.
4. Each block is joined with itself by a signature tree. A block that is too large for one task is
   cut into slices. All slices are first compared with the same few pivots, which connects the bulk of
   a group of copies; then only the documents outside the block's largest component meet every slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldgrade.llm import repeats
from fieldgrade.llm.components import connected_components
from fieldgrade.llm.corpus import documents, mixed, rows_of, shingle_sets, stored, text_steps
from fieldgrade.llm.signature_tree import link_sets

#: Shingles that one task joins at once.
SLICE_SHINGLES = 4_000_000
PIVOTS = 32


def near_duplicates(docs: DataFrame, percent: int = 75, slice_shingles: int = SLICE_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when the intersection of their shingle sets is at least ``percent`` % of the
    union; ``component_id`` is the smallest doc_id that links reach. A text with one to four words is
    one shingle; a null, empty or blank text has none and links with nothing. Repeated and missing
    ids are treated as ``corpus.documents`` says; columns besides doc_id and text are ignored.
    """
    docs = documents(docs, "text")
    sets = stored(docs.mapInArrow(describe_sets, "doc_id long, n_shingles long, mark_a long, mark_b long"), "sets")
    mark = ["n_shingles", "mark_a", "mark_b"]
    same = stored(sets.where("n_shingles > 0").groupBy(*mark).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = (repeats.repeated(docs, shingle_steps, repeats.bucket_count(docs, total))
              .select("doc_id", F.size("places").alias("shared")))
    able = stored(shared.join(same.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id")
                  .where(100 * F.col("shared") >= percent * F.col("n_shingles")).select("doc_id"), "able")
    whole = stored(rows_of(docs, able).mapInArrow(list_sets, "doc_id long, shingles array<long>"), "shingles")
    linked = join_blocks(whole, blocks_of(whole, percent), percent, slice_shingles)
    found = same.join(linked.select(F.col("doc_id").alias("first_id"), "component_id"), "first_id", "left")
    return (sets.join(found, mark, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id")))


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit mark of each document's shingle set; equal sets have equal marks."""
    for ids, texts in text_steps(batches):
        counts, hashes = shingle_sets(texts)
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(salt)), dtype=np.uint64))) for salt in (0, 0x5DEECE66D)]
        ends = np.cumsum(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), *(pa.array((s[ends] - s[ends - counts]).view(np.int64)) for s in sums)],
                                         names=["doc_id", "n_shingles", "mark_a", "mark_b"])


def shingle_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[repeats.Hashes]:
    for ids, texts in text_steps(batches):
        counts, hashes = shingle_sets(texts)
        yield ids, counts, mixed(hashes), np.zeros(len(hashes), np.int64)


def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_steps(batches):
        counts, hashes = shingle_sets(texts)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(ids), lists], names=["doc_id", "shingles"])


def blocks_of(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, block): documents with a possible partner; any two that link are in the same block.

    Of a set of n, the n - ceil(n * percent / 100) + 1 rarest shingles must hold one that a partner
    has among its own. Shingles of one document alone are the rarest and lead nowhere.
    """
    postings = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    owners = postings.groupBy("shingle").agg(F.count("*").alias("owners"), F.min("doc_id").alias("pivot")).where("owners > 1")
    rarest = (postings.join(owners, "shingle").groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("owners", "shingle", "pivot"))).alias("common")))
    ahead = F.col("n") - F.size("common")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    edges = (rarest.select("doc_id", F.array_distinct(F.slice("common", F.lit(1), F.greatest(prefix - ahead, F.lit(0)).cast("int")).pivot).alias("pivots"))
             .select(F.col("doc_id").alias("a"), F.explode("pivots").alias("b")).where("a != b"))
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))


def join_blocks(sets: DataFrame, blocks: DataFrame, percent: int, slice_shingles: int) -> DataFrame:
    """(doc_id, component_id) of the documents in blocks, by the links within each block."""
    rows = sets.join(blocks, "doc_id").withColumn("component_id", F.col("doc_id"))
    slices = stored(rows.groupBy("block").agg(F.ceil(F.sum(F.size("shingles")) / slice_shingles).cast("int").alias("slices")), "blocks")
    rows = rows.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    linked = link_groups(rows.where("slices = 1").withColumn("part", F.lit(0)), percent)
    if slices.where("slices > 1").isEmpty():
        return linked
    large = stored(rows.where("slices > 1"), "large-blocks")
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.col("doc_id") + 1), "doc_id"))
    pivots = large.withColumn("place", place).where(F.col("place") <= PIVOTS).drop("place")
    first = link_groups(meet(large, pivots.withColumn("part", F.lit(0))), percent)
    labels = connected_components(first.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")))
    named = stored(large.drop("component_id").join(labels.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id"), "large-blocks")
    sizes = named.groupBy("block", "component_id").count()
    largest = sizes.groupBy("block").agg(F.max(F.struct("count", "component_id")).component_id.alias("largest"))
    outside = named.join(largest, "block").where("component_id != largest").drop("largest")
    parts = outside.groupBy("block").agg(F.ceil(F.sum(F.size("shingles")) / slice_shingles).cast("int").alias("parts"))
    outside = outside.join(parts, "block").withColumn("part", F.pmod(F.xxhash64(F.col("doc_id") + 2), "parts").cast("int")).drop("parts")
    second = link_groups(meet(named, stored(outside, "outside")), percent)
    ends = connected_components(second.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b"))
                                .union(named.select("doc_id", "component_id")))
    return linked.union(ends.select("node", "component"))


def meet(members: DataFrame, guests: DataFrame) -> DataFrame:
    """Every slice of a block together with each part of the block's guests."""
    parts = guests.select("block", "part").distinct()
    seats = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices").cast("long") - 1))
    return (members.join(parts, "block").select("block", "slice", "part", "doc_id", "component_id", "shingles")
            .union(guests.select("block", seats.alias("slice"), "part", "doc_id", "component_id", "shingles")))


def link_groups(rows: DataFrame, percent: int) -> DataFrame:
    """(doc_id, component_id) after a signature-tree join of each (block, slice, part)."""

    def join_group(table: pa.Table) -> pa.Table:
        ids, labels = (table[c].to_numpy() for c in ("doc_id", "component_id"))
        ids, first = np.unique(ids, return_index=True)
        lists = table["shingles"].combine_chunks()
        starts = lists.offsets.to_numpy().astype(np.int64)
        values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
        labels = link_sets(labels[first], np.diff(starts)[first], starts[:-1][first], values, percent)
        return pa.table({"doc_id": ids, "component_id": labels})

    return (rows.select("block", "slice", "part", "doc_id", "component_id", "shingles")
            .groupBy("block", "slice", "part").applyInArrow(join_group, "doc_id long, component_id long"))
