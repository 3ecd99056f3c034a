"""Which hashes occur more than once in a whole corpus, found with one small shuffle.

Every task packs its hashes into one binary row per bucket, four bytes a hash. A hash that a task
meets twice is settled there and sent once, so a hash that a third of all documents share arrives
once per step and not once per document. The number of buckets follows the number of hashes, which
keeps buckets equally small and the chance of a false repeat equally low at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import among, mixed

#: Hashes that one bucket is meant to hold.
BUCKET_HASHES = 1_000_000

_PACKED = "bucket int, once binary, ids binary, counts binary, places binary, more binary"
Hashes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def pack(values: np.ndarray) -> bytes:
    """Integers as first value and differences, in as few bytes each as the largest difference needs."""
    values = np.asarray(values, np.int64)
    steps = np.diff(values)
    for kind in (np.int8, np.int16, np.int32):
        if not len(steps) or np.iinfo(kind).min <= steps.min() and steps.max() <= np.iinfo(kind).max:
            return bytes([np.dtype(kind).itemsize]) + values[:1].tobytes() + steps.astype(kind).tobytes()
    return b"\x08" + values.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    head = np.frombuffer(packed, np.int64, offset=1, count=(len(packed) > 1))
    if packed[0] == 8:
        return np.frombuffer(packed, np.int64, offset=1)
    steps = np.frombuffer(packed, f"i{packed[0]}", offset=9) if len(head) else np.zeros(0, np.int64)
    return np.cumsum(np.concatenate((head, steps.astype(np.int64)))) if len(head) else head


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its highest bits."""
    return ((hashes >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)


def low_bytes(hashes: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_low_bytes(packed: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(packed) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return wide.view("<u8").ravel()


def bucket_count(df: DataFrame, hashes: int) -> int:
    """Buckets for about ``hashes`` hashes, and enough of them to keep every task of a shuffle busy."""
    return max(1, -(-hashes // BUCKET_HASHES), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def repeated(docs: DataFrame, hash_steps: Callable[[Iterator[pa.RecordBatch]], Iterator[Hashes]], buckets: int, exact: bool = False) -> DataFrame:
    """(doc_id, places): for every document with repeated hashes, the places of them all, ascending.

    ``hash_steps`` yields ids, the number of hashes of each id, the hashes, and a place for each.
    Hashes are compared by about 32 bits within a bucket, so a few in ten thousand that occur only
    once are named too, and none that is repeated is missed. With ``exact`` all but the highest
    bits are compared, and those choose the bucket.
    """
    width = 7 if exact else 4
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for ids, counts, hashes, places in hash_steps(batches):
            owner = np.repeat(np.arange(len(ids)), counts)
            ordered = np.sort(hashes)
            twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            known = among(hashes, twice)
            rows = []
            bucket = bucket_of(hashes, buckets)
            single = np.flatnonzero(~known)
            single = single[np.argsort(bucket[single], kind="stable")]
            cuts = np.searchsorted(bucket[single], np.arange(buckets + 1))
            extra = bucket_of(twice, buckets)
            twice = twice[np.argsort(extra, kind="stable")]
            extra_cuts = np.searchsorted(np.sort(extra), np.arange(buckets + 1))

            def row(bucket: int, at: np.ndarray, once: bytes, more: bytes):
                starts = np.flatnonzero(np.diff(owner[at], prepend=-1))
                return bucket, once, pack(ids[owner[at[starts]]]), pack(np.diff(starts, append=len(at))), pack(places[at]), more

            for b in range(buckets):
                at, more = single[cuts[b]:cuts[b + 1]], twice[extra_cuts[b]:extra_cuts[b + 1]]
                if len(at) or len(more):
                    rows.append(row(b, at, low_bytes(hashes[at], width), low_bytes(more, width)))
            at = np.flatnonzero(known)
            for part in np.array_split(at, max(1, len(at) // 50_000)) if len(at) else []:
                turn += 1
                rows.append(row(int(mix_turn(int(ids[0]), turn) % buckets), part, b"", b""))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 5, strict=True)],
                                                 names=["bucket", "once", "ids", "counts", "places", "more"])

    def settle(table: pa.Table) -> pa.Table:
        # One packed column after another is read, and none is held longer than needed.
        column = lambda name: table[name].to_pylist()
        sizes = [len(x) // width for x in column("once")]
        once = from_low_bytes(b"".join(column("once")), width)
        every = np.concatenate((once, from_low_bytes(b"".join(column("more")), width)))
        every.sort()
        again = among(once, np.unique(every[1:][every[1:] == every[:-1]]))
        del once, every
        at, kept = 0, []
        for n, packed_ids, counts, packed_places in zip(sizes, column("ids"), column("counts"), column("places"), strict=True):
            places = unpack(packed_places)
            if len(places):
                keep = again[at:at + n] if n else np.ones(len(places), bool)
                at += n
                kept.append((np.repeat(unpack(packed_ids), unpack(counts))[keep], places[keep]))
        ids, places = (np.concatenate([k[j] for k in kept] or [np.zeros(0, np.int64)]) for j in (0, 1))
        part = mixed(ids.view(np.uint64)) % np.uint64(parts)
        order = np.lexsort((ids, part))
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        some = np.flatnonzero(np.diff(cuts))
        packed = [[pack(x[order[cuts[k]:cuts[k + 1]]]) for k in some] for x in (ids, places)]
        return pa.table({"part": pa.array(some, pa.int32()), "ids": pa.array(packed[0], pa.binary()), "places": pa.array(packed[1], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        ids, places = (np.concatenate([unpack(x) for x in table[c].to_pylist()]) for c in ("ids", "places"))
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        return pa.table({"doc_id": ids[starts], "places": pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)).astype(np.int32)), pa.array(places.astype(np.int32)))})

    return (docs.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(settle, "part int, ids binary, places binary")
            .groupBy("part").applyInArrow(gather, "doc_id long, places array<int>"))


def mix_turn(first_id: int, turn: int) -> int:
    """A number that spreads the steps of all tasks over the buckets."""
    return ((first_id + 1) * 0x9E3779B1 + turn * 0x85EBCA6B) & 0x7FFFFFFF


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total size of a text column in bytes."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
