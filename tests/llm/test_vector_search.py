"""Nearest vectors against a plain scan, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.vector_search import nearest_vectors

LIMIT = 2 ** 63 - 2


def plain_search(rows, k):
    vectors = [(key, [math.floor(256 * x) for x in vector]) for key, vector, *_ in rows
               if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for own, (key, vector) in enumerate(vectors):
        if key % 50 == 0:
            scores = [(-max(-LIMIT, min(LIMIT, sum(a * b for a, b in zip(vector, other)))), other_key)
                      for at, (other_key, other) in enumerate(vectors) if at != own]
            out += [(key, rank, found, -score) for rank, (score, found) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile_rows", [1 << 17, 9])
def test_nearest_rows_equal_a_plain_scan(spark, tile_rows):
    """Ties, repeated ids and rows, vectors of unequal length, huge values, nulls and values that are not finite."""
    chosen = np.random.default_rng(1)
    rows = [(i // 2 * 25, [float(x) for x in chosen.normal(size=chosen.integers(0, 5))]) for i in range(60)]
    rows += [(key, [0.5, 0.25]) for key in (1, 2, 50, 50, 50, 50, 50, 50, 50, 3, 4)]
    rows += [(0, [1e30, 2.0]), (50, [-1e30]), (7, [1e9, 3e9]), (100, [1e9, 3e9]), (None, [1.0]), (6, None), (5, [float("nan")]), (6, [None, 1.0]), (8, [float("inf")])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, shard int").repartition(3)
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, 5, tile_rows)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 5)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest_vectors(table.limit(1), F.col("vec_id") == 0).collect() == []
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []
