"""Vector codes, against measuring every entry in every round."""

from __future__ import annotations

import numpy as np
import pytest

from fieldgrade.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string"


def measured_in_full(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[k] for k in ids], np.float32).astype(float) * 1024).astype(int).reshape(len(ids), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]
    for step in range(rounds + 1):
        distance = [((x[:, p, None] - books[p])**2).sum(2) for p in range(parts)]
        codes = np.array([d.argmin(1) for d in distance]).T
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    own = x[codes[:, p] == e, p]
                    books[p][e] = own.sum(0) // len(own)
    error = sum(d.min(1) for d in distance)
    return {k: (codes[n].tolist(), int(error[n])) for n, k in enumerate(ids)}, np.array(books)


@pytest.mark.parametrize(("n", "entries"), [(900, 40), (3, 40), (60, 5), (1, 1)])
def test_codes_equal_full_measuring(spark, n, entries):
    draw = np.random.default_rng(n)
    # Few distinct values make ties common; a fifth are equal vectors.
    vectors = {int(k): (draw.integers(-3, 4, 16) / 8 if k % 5 else np.ones(16)).astype(np.float32) + k % 3 for k in draw.permutation(5 * n)[:n]}
    rows = [(k, v.tolist(), None, "", "") for k, v in vectors.items()]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries)
    want, want_books = measured_in_full(vectors, 4, entries, 4)
    assert {r.vec_id: (list(r.codes), r.error) for r in codes.collect()} == want
    assert (books == want_books).all()


def test_odd_rows(spark):
    fine = [0.5, -0.25, 0.0, 1.0]
    rows = [(1, fine, 7, "", ""), (1, fine, 7, "", ""), (2, None, 7, "", ""), (3, [0.5, None, 0.0, 1.0], 7, "", ""), (4, [float("nan"), *fine[1:]], 7, "", ""),
            (5, [float("-inf"), *fine[1:]], 7, "", ""), (None, fine, 7, "", ""), (6, fine, None, "", "")]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id, r.label or 0, r.error) for r in codes.collect()) == [(1, 7, 0), (1, 7, 0), (6, 0, 0)]
    assert books.shape == (4, 3, 1)
    with pytest.raises(Exception, match="same length"):
        compress_vectors(spark.createDataFrame([*rows, (8, fine * 2, 1, "", "")], SCHEMA))


def test_no_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
