"""Sparse products against the small reference matrices and NumPy."""

from __future__ import annotations

import random

import numpy as np
from conftest import rows, rows_per_task

from sparsegraph.operators.matrix import chain_product, inner_index_load, matrix_multiply, order_cells

# A small worked example: M (4x3) and N (3x3), zero-based; None marks an absent cell.
M = [[5, -3, -1], [3, -2, 4], [1, None, 6], [-4, 2, 7]]
N = [[5, -3, -1], [3, 8, -2], [9, 4, None]]
PRODUCT = [[7, -43, 1], [45, -9, 1], [59, 21, -1], [49, 56, 0]]


def cells(spark, grid):
    data = [(i, j, float(v)) for i, row in enumerate(grid) for j, v in enumerate(row) if v is not None]
    return spark.createDataFrame(data, "i bigint, j bigint, v double")


def test_small_product_keeps_the_zero_cell(spark):
    got = rows(order_cells(matrix_multiply(cells(spark, M), cells(spark, N))))
    want = [(i, j, float(v)) for i, row in enumerate(PRODUCT) for j, v in enumerate(row)]
    assert got == want


def test_duplicates_add_and_unmatched_cells_vanish(spark):
    # Repeated coordinates of M, and an M cell whose inner index N lacks.
    m = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0), (1, 5, 9.0)], "i bigint, j bigint, v double")
    n = spark.createDataFrame([(0, 0, 4.0)], "i bigint, j bigint, v double")
    assert rows(matrix_multiply(m, n)) == [(0, 0, 12.0)]


def test_product_and_chain_match_numpy(spark):
    rng = random.Random(3)
    def rand(r, c, fill):
        return [[rng.randint(-5, 5) if rng.random() < fill else None for _ in range(c)] for _ in range(r)]
    a, b, c = rand(12, 9, 0.4), rand(9, 7, 0.4), rand(7, 5, 0.5)
    dense = lambda g: np.array([[0 if v is None else v for v in row] for row in g], dtype=float)
    got = {(i, j): v for i, j, v in rows(chain_product(cells(spark, a), cells(spark, b), cells(spark, c)))}
    want = dense(a) @ dense(b) @ dense(c)
    for (i, j), v in got.items():
        assert v == want[i, j]
    for i in range(want.shape[0]):
        for j in range(want.shape[1]):
            if want[i, j] != 0:
                assert (i, j) in got


def test_inner_index_load_counts_partial_products(spark):
    m, n = cells(spark, M), cells(spark, N)
    load = rows(inner_index_load(m, n))
    from sparsegraph.operators.matrix import partial_products
    assert sum(r[3] for r in load) == partial_products(m, n).count()


def test_joins_of_heavy_keys_equal_plain_joins(spark):
    from sparsegraph.operators.skew import grid_join, hot_keys, lookup_join

    rng = random.Random(9)
    # Key 0 holds most rows of both sides, as a hot inner index would.
    left = spark.createDataFrame(
        [(0 if rng.random() < 0.6 else rng.randrange(1, 40), i) for i in range(3000)] + [(None, 1)], "k bigint, a bigint"
    )
    right = spark.createDataFrame(
        [(0 if rng.random() < 0.5 else rng.randrange(1, 40), j) for j in range(400)] + [(None, 2)], "k bigint, b bigint"
    )
    assert rows(hot_keys(left, "k", min_rows=1000)) == [(0,)]
    assert len(rows(hot_keys(left, "k", min_rows=1, most=3))) == 3
    want = sorted(rows(left.join(right, "k").select("k", "a", "b")))
    for most in (1, 5, 1000):
        assert sorted(rows(grid_join(left, right, "k", side=20, most=most).select("k", "a", "b"))) == want
    one_each = right.groupBy("k").agg({"b": "max"}).withColumnRenamed("max(b)", "b")
    want = sorted(rows(left.join(one_each, "k").select("k", "a", "b")))
    for min_rows in (1, 1000, 10_000):
        assert sorted(rows(lookup_join(left, one_each, "k", min_rows=min_rows).select("k", "a", "b"))) == want


def test_an_index_heavy_on_both_sides_is_cut_into_tiles(spark, large_tables):
    from sparsegraph.operators.skew import grid_join, heavy_grids

    # 90,000 cells of each matrix share index 7; 90,000 of one and one of the other share index 8.
    left = spark.range(180_000).selectExpr("7 + id % 2 AS k", "id AS a")
    right = spark.range(90_001).selectExpr("if(id < 90000, 7, 8) AS k", "id AS b")
    assert rows(heavy_grids(left, right, "k")) == [(7, 9, 9)]

    left, right = (side.where(f"k = 7 and {c} < 1800") for side, c in ((left, "a"), (right, "b")))
    per_task = rows_per_task(grid_join(left, right, "k", side=100))
    assert sum(per_task) == 900 * 1800 and max(per_task) < 0.4 * sum(per_task)
    assert len(rows_per_task(left.join(right, "k"))) == 1


def test_a_task_makes_no_more_pairs_when_there_are_more_keys(spark, large_tables):
    from sparsegraph.operators.skew import grid_join

    # 300 keys make 10,000 pairs each.
    left, right = (spark.range(30_000).selectExpr("id % 300 AS k", f"id AS {c}") for c in "ab")
    per_task = rows_per_task(grid_join(left, right, "k", side=100))
    assert sum(per_task) == 3_000_000 and max(per_task) < 120_000


def test_tiled_product_equals_plain_product(spark):
    from sparsegraph.operators.matrix import partial_products, sum_cells

    m = spark.createDataFrame([(i, 0, float(i)) for i in range(200)] + [(1, 2, 3.0)], "i bigint, j bigint, v double")
    n = spark.createDataFrame([(0, j, 1.0) for j in range(30)] + [(2, 5, 2.0)], "i bigint, j bigint, v double")
    tiled = sum_cells(partial_products(m, n, side=7))
    plain = sum_cells(partial_products(m, n))
    assert sorted(rows(tiled)) == sorted(rows(plain))
    assert len(rows(plain)) == 200 * 30


def test_large_products_are_summed_in_more_tasks(spark, large_tables, monkeypatch):
    from sparsegraph.operators import skew
    m = spark.range(100).selectExpr("id AS i", "id % 2 AS j", "1.0D AS v")
    n = spark.range(80).selectExpr("id % 2 AS i", "id div 2 AS j", "2.0D AS v")
    plain = sorted(rows(matrix_multiply(m, n)))
    monkeypatch.setattr(skew, "GROUPS_A_TASK", 50)
    spread = matrix_multiply(m, n)
    assert sorted(rows(spread)) == plain and len(plain) == 4000
    assert max(rows_per_task(spread)) <= 150
