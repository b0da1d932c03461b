"""Bit-sliced search against plain inner products."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import bit_slices


def test_sums_of_bitmaps_equal_inner_products():
    rng = np.random.default_rng(2)
    for n, dims, high in ((1, 1, 1), (70, 3, 4), (300, 16, 300)):
        vectors = rng.integers(-high, high, (n, dims))
        query = rng.integers(-high, high, dims)
        rows, scores = bit_slices.Slices.build(vectors).top(query, n, np.zeros(0, int))
        assert sorted(rows.tolist()) == list(range(n)) and np.array_equal(scores, vectors[rows] @ query)
        rows, scores = bit_slices.Slices.build(vectors).top(query, 4, np.array([0]))
        want = sorted(range(1, n), key=lambda i: (-(vectors[i] @ query), i))[:4]
        assert sorted(rows.tolist()) == sorted(want)


def test_nearest_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(bit_slices, "BLOCK_ROWS", 40)
    monkeypatch.setattr(bit_slices, "GROUP_QUERIES", 3)
    rng = random.Random(7)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 1.7]) for _ in range(4)], 1) for i in range(150)]
    rows += [(i, [0.5] * 4, 1) for i in range(150, 190)]
    odd = [(200, None, 1), (201, [1.0, None, 1.0, 1.0], 1), (202, [math.nan] * 4, 1), (203, [math.inf] * 4, 1), (204, [], 1), (205, [9.0], 1), (None, [1.0] * 4, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = [tuple(r) for r in bit_slices.nearest(frame, F.col("vec_id") % 10 == 0, 5).collect()]
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    want = []
    for q in range(0, 190, 10):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:5])]
    assert sorted(got) == want


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert bit_slices.nearest(spark.createDataFrame([], schema), F.col("vec_id") % 50 == 0, 5).count() == 0
    two = spark.createDataFrame([(0, [1.0]), (1, [1.0])], schema)
    assert [tuple(r) for r in bit_slices.nearest(two, F.col("vec_id") % 50 == 0, 5).collect()] == [(0, 1, 1, 65536)]


def test_queries_are_dealt_to_blocks_without_passing_the_driver(spark, capsys):
    frame = spark.range(200).selectExpr("id AS vec_id", "array(float(id), 1f) AS embedding")
    found = bit_slices.nearest(frame, F.col("vec_id") % 50 == 0, 5)
    assert found.count() == 20
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
