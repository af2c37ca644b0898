"""Sparse-matrix reports over the typed ``cells`` table and jobs over coordinate text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.functions import formatting
from sparsegraph.operators.matrix import (
    canonical_cells,
    chain_product,
    column_similarity,
    inner_index_load,
    matrix_cells,
    matrix_multiply,
    most_cells,
    partial_products,
    row_block_load,
    sum_cells,
)
from sparsegraph.session import checkpoint_dir, claim_stage, is_complete
from sparsegraph.sources.sinks import write_text
from sparsegraph.sources.tables import read_table
from sparsegraph.sources.text import Checked, cell_lines, read_text_lines
from sparsegraph.sources.text_sql import ACCEPTED_CELLS_SQL

# Reports over the typed cell table.


def cell_matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse product of typed matrices 'm' and 'n'."""
    cells = read_table(spark, data_dir, "cells")
    return matrix_multiply(matrix_cells(cells, "m"), matrix_cells(cells, "n"))


def canonical_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed matrix with repeated coordinates summed."""
    return canonical_cells(read_table(spark, data_dir, "cells"))


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse triple product of typed matrices 'm', 'n' and 'p' as ``(i, l, v)``."""
    cells = read_table(spark, data_dir, "cells")
    product = chain_product(*(matrix_cells(cells, name) for name in ("m", "n", "p")))
    return product.select("i", F.col("j").alias("l"), "v")


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse product of typed matrix 'm' with the column vector 'x'."""
    cells = read_table(spark, data_dir, "cells")
    return matrix_multiply(matrix_cells(cells, "m"), matrix_cells(cells, "x"))


def product_inner_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared inner index of 'm' times 'n', the partial products it makes."""
    cells = read_table(spark, data_dir, "cells")
    return inner_index_load(matrix_cells(cells, "m"), matrix_cells(cells, "n"))


def product_row_blocks(spark: SparkSession, data_dir: str, block_size: int = 1000) -> DataFrame:
    """Partial products and output cells of 'm' times 'n' per block of output rows."""
    cells = read_table(spark, data_dir, "cells")
    return row_block_load(matrix_cells(cells, "m"), matrix_cells(cells, "n"), block_size)


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every two columns of typed matrix 'm' that share a row; only finite values count."""
    cells = matrix_cells(read_table(spark, data_dir, "cells"), "m")
    return column_similarity(cells.where(~F.isnan("v") & (F.abs("v") < float("inf"))))


# Jobs over coordinate text.


def _split_matrices(checked: Checked) -> tuple[DataFrame, DataFrame]:
    rows = checked.rows
    return (
        rows.where(F.col("matrix") == "m").select("i", "j", "v"),
        rows.where(F.col("matrix") == "n").select("i", "j", "v"),
    )


def matrix_multiply_of_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product of the M and N files among coordinate lines, and the rejected-file report."""
    checked = cell_lines(lines)
    m, n = _split_matrices(checked)
    return matrix_multiply(m, n), checked.rejected


def matrix_multiply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product M x N of the ``cell_lines`` table, files with a bad line rejected."""
    return matrix_multiply_of_lines(read_table(spark, data_dir, "cell_lines"))[0]


def staged_product(m: DataFrame, n: DataFrame, stage: str) -> DataFrame:
    """Two-stage product: partial products are written to ``stage``, then summed per cell.

    The stage counts as complete only once Spark has committed it whole (its
    ``_SUCCESS`` marker); a rerun with a complete stage skips stage one, so a run
    stopped in stage two resumes from the stored products. A stage made from other matrices
    is refused.
    """
    spark = m.sparkSession
    claim_stage(stage, m, n)
    if not is_complete(spark, stage):
        partial_products(m, n).write.mode("overwrite").parquet(stage)
    stored = spark.read.parquet(stage)
    return sum_cells(stored, most_cells(m, n, stored.count()))


def matrix_multiply_staged_report(spark: SparkSession, data_dir: str, stage: str | None = None) -> DataFrame:
    """Two-stage product of the ``cell_lines`` table, staged in ``stage`` or in a new
    folder under the session's checkpoint folder."""
    checked = cell_lines(read_table(spark, data_dir, "cell_lines"))
    m, n = _split_matrices(checked)
    if stage is None:
        stage = f"{checkpoint_dir(spark).rstrip('/')}/product-stage-{uuid.uuid4().hex}"
    return staged_product(m, n, stage)


def matrix_import_of_lines(lines: DataFrame) -> Checked:
    """Typed cells ``(matrix, path, line_no, i, j, v)`` of accepted files, and the report."""
    return cell_lines(lines)


def matrix_import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of the ``cell_lines`` table; repeated coordinates stay separate rows."""
    return matrix_import_of_lines(read_table(spark, data_dir, "cell_lines")).rows


def _read_matrix(spark: SparkSession, path: str) -> Checked:
    checked = cell_lines(read_text_lines(spark, path).withColumn("path", F.col("path")))
    return checked


def run_matrix_multiply(spark: SparkSession, m_path: str, n_path: str, output_path: str) -> DataFrame:
    """Read M and N coordinate text, write ``i,j,v`` lines in ascending (i, j) and the
    rejected files of both inputs to ``output_path`` + ``_rejected``."""
    m_checked, n_checked = _read_matrix(spark, m_path), _read_matrix(spark, n_path)
    result = matrix_multiply(m_checked.rows.select("i", "j", "v"), n_checked.rows.select("i", "j", "v"))
    write_text(result, output_path, formatting.CELL_COMMA, order=["i", "j"])
    m_checked.rejected.unionByName(n_checked.rejected).write.mode("overwrite").json(
        output_path.rstrip("/") + "_rejected"
    )
    return result


def run_matrix_multiply_staged(spark: SparkSession, m_path: str, n_path: str, stage: str,
                               output_path: str) -> DataFrame:
    """Two-stage product of M and N coordinate text: partial products in ``stage``,
    ``i,j<TAB>v`` lines in descending (i, j) in ``output_path``. Rerunning after a stop
    skips a complete stage one."""
    m = _read_matrix(spark, m_path).rows.select("i", "j", "v")
    n = _read_matrix(spark, n_path).rows.select("i", "j", "v")
    result = staged_product(m, n, stage)
    write_text(result, output_path, formatting.CELL_KEY_TAB, order=["i", "j"], ascending=False)
    return result


def run_matrix_import(spark: SparkSession, input_path: str, table_path: str, report_path: str) -> DataFrame:
    """Load coordinate text under ``input_path`` into a typed cell table at ``table_path``
    (replaced on rerun) and write the rejected files to ``report_path``."""
    checked = matrix_import_of_lines(read_text_lines(spark, input_path))
    checked.rows.write.mode("overwrite").parquet(table_path)
    checked.rejected.write.mode("overwrite").json(report_path)
    return spark.read.parquet(table_path)


# Reference SQL (DuckDB), used by tests to check the reports.

PRODUCT_ROW_BLOCKS_SQL = """
SELECT CAST(floor(m.i / 1000.0) AS BIGINT) AS block, count(*) AS products, count(DISTINCT (m.i, n.j)) AS cells
FROM cells m JOIN cells n ON m.j = n.i
WHERE m.matrix = 'm' AND n.matrix = 'n' AND m.v IS NOT NULL AND n.v IS NOT NULL
GROUP BY 1
"""

SIMILAR_COLUMNS_SQL = """
WITH c AS (SELECT i, j, sum(v) AS v FROM cells WHERE matrix = 'm' AND isfinite(v) GROUP BY i, j),
lengths AS (SELECT j, sqrt(sum(v * v)) AS length FROM c GROUP BY j HAVING sum(v * v) > 0)
SELECT x.j AS a, y.j AS b, count(*) AS shared, sum(x.v / p.length * (y.v / q.length)) AS similarity
FROM c x JOIN c y ON x.i = y.i AND x.j < y.j JOIN lengths p ON p.j = x.j JOIN lengths q ON q.j = y.j
GROUP BY 1, 2
"""

_TYPED = "(SELECT matrix, i, j, v FROM cells WHERE v IS NOT NULL)"

CELL_MATRIX_MULTIPLY_SQL = f"""
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM {_TYPED} m JOIN {_TYPED} n ON m.j = n.i
WHERE m.matrix = 'm' AND n.matrix = 'n'
GROUP BY m.i, n.j
"""

CANONICAL_CELLS_SQL = """
SELECT matrix, i, j, sum(v) AS v FROM cells WHERE v IS NOT NULL GROUP BY matrix, i, j
"""

MATRIX_CHAIN_PRODUCT_SQL = f"""
WITH mn AS ({CELL_MATRIX_MULTIPLY_SQL})
SELECT mn.i, p.j AS l, sum(mn.v * p.v) AS v
FROM mn JOIN {_TYPED} p ON p.i = mn.j WHERE p.matrix = 'p'
GROUP BY mn.i, p.j
"""

MATRIX_VECTOR_PRODUCT_SQL = f"""
SELECT m.i, x.j, sum(m.v * x.v) AS v
FROM {_TYPED} m JOIN {_TYPED} x ON m.j = x.i
WHERE m.matrix = 'm' AND x.matrix = 'x'
GROUP BY m.i, x.j
"""

INNER_INDEX_LOAD_SQL = f"""
WITH mk AS (SELECT j AS k, count(*) AS m_cells FROM {_TYPED} c WHERE matrix = 'm' GROUP BY j),
nk AS (SELECT i AS k, count(*) AS n_cells FROM {_TYPED} c WHERE matrix = 'n' GROUP BY i)
SELECT k, m_cells, n_cells, m_cells * n_cells AS products FROM mk JOIN nk USING (k)
"""

MATRIX_MULTIPLY_OF_LINES_SQL = f"""
WITH {ACCEPTED_CELLS_SQL}
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM cell_rows m JOIN cell_rows n ON m.j = n.i
WHERE m.matrix = 'm' AND n.matrix = 'n'
GROUP BY m.i, n.j
"""

MATRIX_IMPORT_OF_LINES_SQL = f"""
WITH {ACCEPTED_CELLS_SQL}
SELECT matrix, path, line_no, i, j, v FROM cell_rows
"""
