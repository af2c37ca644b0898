"""Sparse matrices as coordinate tables ``(i, j, v)``.

A product is one equi-join on the shared inner index followed by a sum per output
cell. Spark sums partially right after the join, inside the same stage, so the
partial products of one output cell are combined per task before they are
shuffled. An inner index that many cells share, on either side or both, makes one heavy join
key; its products are cut into tiles of bounded size (``operators.skew``), which many tasks
work on whatever the adaptive skew thresholds say. A product with very many cells is summed in as
many tasks as its cells need, so that no task holds more of them as matrices grow.

Shapes are never stored or checked; a cell exists when some product reaches it, and
sums of zero are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsegraph.operators.skew import GROUPS_A_TASK, count_pairs, grid_join, spread_groups
from sparsegraph.session import drop_scratch, store_state


def matrix_cells(cells: DataFrame, name: str) -> DataFrame:
    """``(i, j, v)``: the cells of matrix ``name`` in a typed cell table; null values dropped."""
    return cells.where((F.col("matrix") == name) & F.col("v").isNotNull()).select("i", "j", "v")


def partial_products(m: DataFrame, n: DataFrame, side: int = 1000, products: float | None = None) -> DataFrame:
    """``(i, j, v)``: one row per pair of an M cell (i, k) and an N cell (k, j), v = product.

    An inner index that makes more than ``side * side`` products is worked on in tiles of
    about ``side`` cells of each matrix. ``products`` may give the number of all products, if it is known.
    """
    left = m.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("mv"))
    right = n.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("nv"))
    return grid_join(left, right, "k", side, pairs=products).select("i", "j", (F.col("mv") * F.col("nv")).alias("v"))


def count_products(m: DataFrame, n: DataFrame) -> float:
    """How many partial products M x N has."""
    return count_pairs(m.select(F.col("j").alias("k")), n.select(F.col("i").alias("k")), "k")


def most_cells(m: DataFrame, n: DataFrame, products: float) -> float:
    """About how many cells M x N has at most: one for each of its ``products``, and for each row of M and column of N."""
    if products <= GROUPS_A_TASK:
        return products
    rows, columns = (side.agg(F.approx_count_distinct(c)).first()[0] for side, c in ((m, "i"), (n, "j")))
    return min(products, float(rows) * columns)


def sum_cells(cells: DataFrame, most: float = 0) -> DataFrame:
    """``(i, j, v)``: values summed per coordinate; ``most`` says how many coordinates there may be."""
    return spread_groups(cells, most, "i", "j").groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_multiply(m: DataFrame, n: DataFrame) -> DataFrame:
    """The sparse product M x N as ``(i, j, v)``; repeated coordinates add up."""
    products = count_products(m, n)
    return sum_cells(partial_products(m, n, products=products), most_cells(m, n, products))


def chain_product(*matrices: DataFrame) -> DataFrame:
    """The sparse product of several matrices, multiplied left to right.

    Every intermediate cell that some product reaches is kept (zero sums included),
    so the output cells do not depend on the grouping. An intermediate product is stored, as the
    next one reads it more than once, and deleted when the one after it is stored.
    """
    if len(matrices) < 2:
        raise ValueError("need at least two matrices")
    stored, result = None, matrix_multiply(matrices[0], matrices[1])
    for nxt in matrices[2:]:
        previous, stored = stored, store_state(result)
        if previous is not None:
            drop_scratch(previous)
        result = matrix_multiply(stored, nxt)
    return result


def row_block_load(m: DataFrame, n: DataFrame, block_size: int = 1000) -> DataFrame:
    """``(block, products, cells)``: partial products and output cells of M x N per block of output rows.

    Products are counted from the cells on each side. Output cells need the join, of distinct coordinates only.
    """
    block = F.expr(f"i div {block_size} - if(i % {block_size} < 0, 1, 0)")
    per_k = n.groupBy(F.col("i").alias("k")).agg(F.count("*").alias("n"))
    rows = m.groupBy(block.alias("block"), F.col("j").alias("k")).agg(F.count("*").alias("m"))
    products = rows.join(per_k, "k").groupBy("block").agg(F.sum(F.col("m") * F.col("n")).alias("products"))
    m, n = (side.select("i", "j").distinct().withColumn("v", F.lit(1)) for side in (m, n))
    cells = matrix_multiply(m, n).groupBy(block.alias("block")).agg(F.count("*").alias("cells"))
    return products.join(cells, "block")


def column_similarity(m: DataFrame) -> DataFrame:
    """``(a, b, shared, similarity)``: cosine similarity of every two columns with cells in the same row.

    Repeated coordinates add up; columns of length 0 are left out.
    """
    cells = m.groupBy("i", "j").agg(F.sum("v").alias("v"))
    lengths = cells.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length")).where("length > 0")
    unit = store_state(cells.join(lengths, "j").select("i", "j", (F.col("v") / F.col("length")).alias("v")))
    left, right = (unit.select("i", F.col("j").alias(k), F.col("v").alias(f"v_{k}")) for k in "ab")
    n = count_pairs(left, right, "i")
    pairs = spread_groups(grid_join(left, right, "i", pairs=n).where("a < b"), n / 2, "a", "b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.sum(F.col("v_a") * F.col("v_b")).alias("similarity"))


def order_cells(matrix: DataFrame, descending: bool = False) -> DataFrame:
    """Row-major order: by ``i`` then ``j``, ascending unless ``descending``."""
    return matrix.orderBy(["i", "j"], ascending=not descending)


def canonical_cells(cells: DataFrame) -> DataFrame:
    """``(matrix, i, j, v)``: one value per coordinate of each matrix, the sum of its
    non-null values; coordinates with only null values have no row."""
    return (
        cells.where(F.col("v").isNotNull())
        .groupBy("matrix", "i", "j")
        .agg(F.sum("v").alias("v"))
    )


def inner_index_load(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(k, m_cells, n_cells, products)``: per shared inner index, the cells on each side
    and the partial products they make. Both sides are counted before the join, so the
    join sees one row per index."""
    mk = m.groupBy(F.col("j").alias("k")).agg(F.count("*").alias("m_cells"))
    nk = n.groupBy(F.col("i").alias("k")).agg(F.count("*").alias("n_cells"))
    return mk.join(nk, "k").select("k", "m_cells", "n_cells", (F.col("m_cells") * F.col("n_cells")).alias("products"))
