"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Components become integers, ``floor(1024 * x)``, so that codebooks, codes and errors are the same for
any partitioning. Codebooks are refined round by round as in Lloyd's method: every part goes to its
nearest entry (ties to the lower index), and entries move to the mean of their parts, rounded down.

Most entries need not be compared again in every round. Each part keeps, for every group of entries, a
lower bound of the distance to all but its own entry, with a stamp of the round that measured it. All
codebooks so far are kept, so the bound shrinks by how far entries really lie from where they were at
that stamp, and not by the sum of their steps. Only a group whose bound does not exceed the best distance
found so far is measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Groups of entries that share a bound.
GROUPS = 8
SCALE = 1024
#: Components up to this size keep all sums of squares exact in double precision.
LARGEST = 4096
_FAR = np.iinfo(np.int32).max

STATE = "vec_id long, label int, parts array<int>, codes array<int>, bounds array<int>, stamps array<int>, error long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` (vec_id, embedding, label), and the codebooks by part, entry and component.

    Returns rows of vec_id, label, codes (one number a part) and error, the squared distance to what the
    codes stand for. Vectors that are null or hold a null or non-finite component are left out, as are rows
    without an id. Repeated rows are all kept. The codebooks start from the vectors with the smallest ids;
    fewer vectors than ``entries`` make smaller codebooks. Vectors must have one length, a multiple of
    ``parts``, and components up to ``LARGEST`` in size; anything else is an error.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    first = rows.orderBy("vec_id", "embedding").select("embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    start = whole_numbers(first, parts, len(first[0]) if len(first) else parts)
    history = [start.transpose(1, 0, 2)]
    width = start.shape[1] * start.shape[2]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column(2), parts, width)
            yield _state(batch, values, *nearest(values, None, history))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, codes, bounds, stamps = (_matrix(batch.column(k)) for k in range(2, 6))
            values = values.reshape(len(values), parts, -1)
            kept = codes, bounds.reshape(len(values), parts, -1), stamps.reshape(len(values), parts, -1)
            yield _state(batch, values, *nearest(values, kept, history))

    state = stored(rows.mapInArrow(begin, STATE), "vector-codes")
    for _ in range(rounds if len(first) else 0):
        history.append(moved_entries(state, history[-1]))
        state = stored(state.mapInArrow(go_on, STATE), "vector-codes")
    return state.select("vec_id", "label", "codes", "error"), history[-1]


def whole_numbers(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Scaled components by vector, part and place."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if width % parts or (lengths != width).any():
        raise ValueError(f"all vectors must have the same length, a multiple of {parts}")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if (np.abs(values) > LARGEST * SCALE).any():
        raise ValueError(f"components must not exceed {LARGEST} in size")
    return values.astype(np.int64).reshape(len(vectors), parts, width // parts)


def nearest(values: np.ndarray, kept: tuple[np.ndarray, ...] | None, history: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Codes, bounds, stamps and squared distances of some vectors under the last codebooks in ``history``.

    ``kept`` are the codes, bounds and stamps of an earlier round; without them everything is measured.
    """
    n, parts, _ = values.shape
    entries, now = history[-1].shape[1], len(history) - 1
    groups = np.array_split(np.arange(entries), min(GROUPS, entries))
    if kept is None:
        kept = np.zeros((n, parts), int), np.full((n, parts, len(groups)), -1), np.zeros((n, parts, len(groups)), int)
    codes, bounds, stamps = (a.astype(np.int64) for a in kept)
    errors = np.zeros((n, parts), np.int64)
    for p in range(parts):
        x, book = values[:, p].astype(float), history[-1][p].astype(float)
        length = (x**2).sum(1)
        old, code = codes[:, p].copy(), codes[:, p].copy()
        own = ((x - book[old])**2).sum(1)
        best = own.copy()
        measured = []
        for g, group in enumerate(groups):
            steps = [np.ceil(np.sqrt(((book[group] - then[p][group])**2).sum(1).max())) for then in history]
            bounds[:, p, g] -= np.array(steps, np.int64)[stamps[:, p, g]]
            again = np.flatnonzero((bounds[:, p, g] <= 0) | (bounds[:, p, g].astype(float)**2 <= best))
            distance = np.full((len(again), len(group) + 1), float(_FAR)**2)
            distance[:, :-1] = length[again, None] + (book[group]**2).sum(1) - 2 * (x[again] @ book[group].T)
            least = distance.argmin(1)
            two = np.partition(distance, 1, axis=1)[:, :2]
            least += group[0]
            better = (two[:, 0] < best[again]) | ((two[:, 0] == best[again]) & (least < code[again]))
            best[again[better]], code[again[better]] = two[better, 0], least[better]
            measured.append((again, least, two))
        for g, (again, least, two) in enumerate(measured):
            # Bounds leave out the part's own entry. One that has just lost the part counts again.
            lost = (code != old) & (old >= groups[g][0]) & (old <= groups[g][-1])
            bounds[lost, p, g] = np.minimum(bounds[lost, p, g], np.sqrt(own[lost]).astype(np.int64))
            bounds[again, p, g] = np.sqrt(np.where(least == code[again], two[:, 1], two[:, 0])).astype(np.int64)
            stamps[:, p, g] = np.where(lost, now, stamps[:, p, g])
            stamps[again, p, g] = now
        codes[:, p], errors[:, p] = code, best
    return codes, bounds, stamps, errors.sum(1)


def moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            place = (_matrix(batch.column(1)) + np.arange(parts) * entries).ravel()
            order = np.argsort(place, kind="stable")
            used, first = np.unique(place[order], return_index=True)
            total[used] += np.add.reduceat(_matrix(batch.column(0)).reshape(-1, size)[order], first, dtype=np.int64)
            count += np.bincount(place, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), *(pa.array(c) for c in total[used].T)],
                                         names=["place", "n", *(f"s{k}" for k in range(size))])

    sums = [f"s{k}" for k in range(size)]
    added = state.select("parts", "codes").mapInArrow(add, ", ".join(f"{c} long" for c in ["place", "n", *sums]))
    table = added.groupBy("place").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).toArrow()
    moved = books.reshape(-1, size).copy()
    moved[table["place"].to_numpy()] = np.column_stack([table[c].to_numpy() for c in sums]) // table["n"].to_numpy()[:, None]
    return moved.reshape(books.shape)


def _matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _state(batch: pa.RecordBatch, values: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, error: np.ndarray) -> pa.RecordBatch:
    lists = []
    for matrix in (values, codes, bounds, stamps):
        flat = matrix.reshape(len(values), int(np.prod(matrix.shape[1:]))).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel()))
    return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists, pa.array(error)],
                                      names=["vec_id", "label", "parts", "codes", "bounds", "stamps", "error"])
