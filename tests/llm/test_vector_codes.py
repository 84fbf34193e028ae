"""Vector codes against the same rounds done row by row."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm.vector_codes import compress_vectors


def plainly(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    nearest = lambda p: ((cut[:, None, p] - books[p]) ** 2).sum(-1)
    for _ in range(rounds):
        for p in range(parts):
            entry = nearest(p).argmin(1)
            for e in set(entry.tolist()):
                books[p, e] = cut[entry == e, p].sum(0) // (entry == e).sum()
    away = np.stack([nearest(p) for p in range(parts)], 1)
    return away.argmin(2).tolist(), away.min(2).sum(1).tolist(), books


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_and_codebooks(spark, rounds):
    random = np.random.default_rng(2)
    vectors = random.integers(-90, 90, (400, 8))
    vectors[40:170] = vectors[3]  # a third of all rows are copies
    rows = [(k, v.tolist(), k % 3 or None, -1) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None, 1, 0), (901, [1, None, 2, 3, 4, 5, 6, 7], 1, 0)], "vec_id long, v array<long>, label int, entry int")
    got, books = compress_vectors(table, 2, 16, rounds, carry=("label",))
    codes, errors, want = plainly(vectors, 2, 16, rounds)
    assert np.array_equal(books, want)
    assert sorted(map(tuple, got.collect())) == [(k, k % 3 or None, c, e) for k, (c, e) in enumerate(zip(codes, errors))]


def test_repeated_rows_short_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [5, 5, 5, 5]), (1, [5, 5, 5, 5]), (2, [7]), (3, [])], "vec_id long, v array<long>")
    got, books = compress_vectors(table, 2, 3, 2)
    assert books.shape == (2, 3, 2)
    assert sorted(map(tuple, got.collect())) == [(1, [0, 0], 0), (1, [0, 0], 0), (2, [2, 2], 16), (3, [2, 2], 9)]
    got, books = compress_vectors(table.limit(0))
    assert got.count() == 0 and books.size == 0
