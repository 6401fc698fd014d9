import random

import numpy as np
from pyspark.sql import functions as F

from leadflow.llm.vector_search import best_products, top_products


def _expected(rows, asks, k):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    return {
        (q, rank, i, s)
        for q, v in rows.items() if asks(q)
        for rank, (s, i) in enumerate([(-s, i) for s, i in sorted((-dot(v, w), i) for i, w in rows.items() if i != q)[:k]], 1)
    }


def test_equals_brute_force(spark):
    rng = random.Random(15)
    rows = {i: [rng.randrange(-3, 4) for _ in range(rng.choice((4, 4, 4, 2, 0)))] for i in range(-20, 600)}
    table = [(i, v, "x") for i, v in rows.items()] + [(5, [9] * 9, "y"), (None, [1], "z"), (1000, None, "z"), (1001, [1, None], "z")]
    rows[5] = min(rows[5], [9] * 9)
    df = spark.createDataFrame(table, "vec_id long, embedding array<long>, score string")
    got = {tuple(r) for r in top_products(df, F.col("vec_id") % 50 == 0, rows_per_tile=100).collect()}
    assert got == _expected(rows, lambda i: i % 50 == 0, 5)


def test_blocks_are_left_early():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-50, 50, (20, 16)), 256, axis=0) + rng.integers(0, 2, (5120, 16))
    ids = np.arange(len(vectors))
    got = best_products(ids[::640], vectors[::640], ids, vectors, 5)
    for q, own in zip(ids[::640], got):
        products = vectors @ vectors[q]
        assert own == sorted((-int(s), int(i)) for i, s in zip(ids, products) if i != q)[:5]


def test_few_rows_and_large_numbers(spark):
    df = spark.createDataFrame([(0, [2**31, 1]), (1, [2**31, 3]), (2, [2**31, 2])], "vec_id long, embedding array<long>")
    got = [tuple(r) for r in top_products(df, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2**62 + 3), (0, 2, 2, 2**62 + 2)]
    assert top_products(df.limit(0), F.lit(True)).collect() == []
    assert top_products(df.limit(1), F.lit(True)).collect() == []
