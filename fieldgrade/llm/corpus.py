"""Reading document tables and cutting Arrow batches of text into words, shingles and hashes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A to Z are lower-cased first. Hashes are 64 bits wide and depend only on the word's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgrade.session import work_path

#: Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 2 << 20
#: Texts of one step at most, so that a text's number in its step fits beside a 50-bit hash.
STEP_ROWS = 1 << 14
SHINGLE_WORDS = 5
#: Ids and list items that are sent to every executor at most, about 40 MB.
BROADCAST_VALUES = 5_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_ROOT = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def documents(df: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """``key`` as a long and the named columns, one row per key.

    Rows without a key are left out, since no result could refer to them. Of rows that repeat a
    key, the one with the smallest column values stays. Other columns are not read.
    """
    rows = df.select(F.col(key).cast("long").alias(key), *columns).where(F.col(key).isNotNull())
    repeated = df.select(F.col(key).cast("long").alias(key)).groupBy(key).count().where(f"count > 1 and {key} is not null")
    if repeated.isEmpty():
        return rows
    first = F.min(F.struct(*columns)).alias("first") if columns else F.count("*").alias("first")
    return rows.groupBy(key).agg(first).select(key, *(F.col(f"first.{c}").alias(c) for c in columns))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back, so that nothing is computed twice."""
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_of(docs: DataFrame, table: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` joined with a stored table by doc_id; up to BROADCAST_VALUES values go to the texts, more meet them in a shuffle."""
    lists = [F.greatest(F.size(c), F.lit(0)) for c, kind in table.dtypes if kind.startswith("array")]
    values = table.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0
    return docs.join(F.broadcast(table) if values <= BROADCAST_VALUES else table, "doc_id", how)


def text_steps(batches: Iterator[pa.RecordBatch], limit: int = STEP_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts (null: empty) of (id, text) batches, in steps of about ``limit`` bytes."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        texts = batch.column(1).fill_null("")
        ends = np.cumsum(texts_bytes(texts)[2])
        at = 0
        while at < len(ids):
            base = ends[at - 1] if at else 0
            to = min(max(at + 1, int(np.searchsorted(ends, base + limit, "right"))), at + STEP_ROWS)
            yield ids[at:to], texts.slice(at, to - at)
            at = to


def texts_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of an Arrow string column, each text's offset in them (and the end), and lengths."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0], np.diff(offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    if len(_POWERS[0]) < n:
        size = 1 << max(n - 1, 1).bit_length()
        for k, root in enumerate((_ROOT, pow(_ROOT, -1, 1 << 64))):
            steps = np.full(size, root, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:], dtype=np.uint64)
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal bytes get equal hashes wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


class Words:
    """The words of an Arrow string column.

    ``data``: all texts' lower-cased bytes; ``row``, ``start``, ``end``: each word's text and span
    in ``data``; ``per_row``: words in each text; ``first``: each text's first word.
    """

    def __init__(self, texts: pa.Array):
        raw, offsets, _ = texts_bytes(texts)
        self.data, self.offsets = _LOWER[raw], offsets
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], inside))[:len(inside)] & ~edge[:-1]
        after = np.concatenate((inside, [False]))[1:] & ~edge[1:]
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.per_row = np.bincount(self.row, minlength=len(texts)).astype(np.int64)
        self.first = np.cumsum(self.per_row) - self.per_row

    def hashes(self) -> np.ndarray:
        return span_hash(prefix_hash(self.data), self.start, self.end)

    def text(self, k: int) -> bytes:
        return self.data[self.start[k]:self.end[k]].tobytes()


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of every run of ``size`` words; a shorter text is one run as a whole."""
    h, n = words.hashes(), len(words.start)
    factor = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(size)]
    whole = np.flatnonzero(words.row[:n - size + 1] == words.row[size - 1:]) if n >= size else np.zeros(0, np.int64)
    total = np.zeros(len(whole), np.uint64)
    for k in range(size):
        total += h[whole + k] * factor[k]
    firsts, totals = [whole], [total]
    for length in range(1, size):
        at = words.first[words.per_row == length]
        part = np.full(len(at), length, np.uint64)
        for k in range(length):
            part += h[at + k] * factor[k]
        firsts.append(at)
        totals.append(part)
    first = np.concatenate(firsts)
    order = np.argsort(first, kind="stable")
    first = first[order]
    return words.row[first], first, mixed(np.concatenate(totals)[order])


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of distinct shingles, and all texts' shingles one after another.

    Shingles are 50-bit hashes in ascending order within a text. A text without words has none.
    """
    row, _, hashes = shingles(Words(texts), size)
    keys = np.sort((row.astype(np.uint64) << np.uint64(50)) | (hashes >> np.uint64(14)))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    return np.bincount((keys >> np.uint64(50)).astype(np.int64), minlength=len(texts)), keys & np.uint64((1 << 50) - 1)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def window_minima(values: np.ndarray, width: int, first: np.ndarray | None = None) -> np.ndarray:
    """Places that hold the least value of some ``width`` neighbours, all of one text if ``first`` gives the texts' limits."""
    least = sliding_least(values, width)
    if first is not None and len(least):
        text = np.searchsorted(first, np.arange(len(least)), "right") - 1
        least[np.arange(len(least)) + width > first[text + 1]] = 0
    if not len(least):
        return np.zeros(0, np.int64)
    # A place is one if the greatest of the minima around it is its own value.
    around = np.concatenate((np.zeros(width - 1, values.dtype), least, np.zeros(width - 1, values.dtype)))
    return np.flatnonzero(~sliding_least(~around, width) == values)
