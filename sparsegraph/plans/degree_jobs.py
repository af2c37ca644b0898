"""Degree jobs over edge-list text.

Each job has two faces: a function of a lines DataFrame that returns the result
(used by reports and tests), and an entry point that reads text files from an input
folder and writes text results, the way a batch job is launched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparsegraph.functions import formatting
from sparsegraph.operators.degree import (
    degree_distribution,
    degree_distribution_sql,
    degree_report,
)
from sparsegraph.operators.ranking import page_rank
from sparsegraph.session import path_exists
from sparsegraph.sources.sinks import write_text
from sparsegraph.sources.tables import read_table
from sparsegraph.sources.text import edge_lines, lenient_edge_lines, read_text_lines
from sparsegraph.sources.text_sql import ACCEPTED_EDGE_LINES_SQL, LENIENT_EDGE_LINES_SQL


def degree_distribution_of_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Out-degree distribution of strictly read edge lines, and the rejected-file report."""
    checked = edge_lines(lines)
    return degree_distribution(checked.rows), checked.rejected


def degree_report_of_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Null-aware report ``(num_nodes, degree)`` of leniently read edge lines, highest degree first."""
    return degree_report(lenient_edge_lines(lines, sep))


def degree_distribution_sql_of_lines(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Register leniently read edge lines as view ``table`` and run the SQL distribution over it."""
    lenient_edge_lines(lines).select("src", "dst").createOrReplaceTempView(table)
    return degree_distribution_sql(spark, table)


# Reports over a table of lines (path, line_no, line) stored as Parquet.

def degree_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree distribution of the ``link_lines`` table, files with a bad line rejected."""
    return degree_distribution_of_lines(read_table(spark, data_dir, "link_lines"))[0]


def degree_null_aware_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-aware out-degree report of the ``link_lines`` table."""
    return degree_report_of_lines(read_table(spark, data_dir, "link_lines"))


def degree_distribution_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL degree distribution over the ``link_lines`` table, registered as ``edge_list``."""
    return degree_distribution_sql_of_lines(spark, read_table(spark, data_dir, "link_lines"), "edge_list")


def page_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every vertex of the ``link_lines`` table, files with a bad line rejected."""
    return page_rank(edge_lines(read_table(spark, data_dir, "link_lines")).rows.select("src", "dst"))


# Batch entry points over text folders.

def run_degree_distribution(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read edge-list text under ``input_path``; write ``degree<TAB>num_nodes`` lines in
    ascending degree to ``output_path`` and the rejected files, with their first bad line
    number, to ``output_path/_rejected``. Fails without output when the input is missing."""
    if not path_exists(spark, input_path):
        raise FileNotFoundError(input_path)
    result, rejected = degree_distribution_of_lines(read_text_lines(spark, input_path))
    write_text(result, output_path, formatting.DEGREE_TAB, order=["degree"])
    rejected.write.mode("overwrite").json(output_path.rstrip("/") + "_rejected")
    return result


def run_degree_report(spark: SparkSession, input_path: str, output_path: str, sep: str = ",") -> DataFrame:
    """Read edge-list text split on ``sep``; write ``num_nodes,degree`` lines, highest degree first."""
    result = degree_report_of_lines(read_text_lines(spark, input_path), sep)
    write_text(result, output_path, formatting.DEGREE_COUNT_FIRST, order=["degree"], ascending=False)
    return result


def run_degree_distribution_sql(spark: SparkSession, input_path: str, output_path: str,
                                table: str = "edge_list") -> DataFrame:
    """Create view ``table`` over edge-list text and write ``degree num_nodes`` lines in ascending degree."""
    result = degree_distribution_sql_of_lines(spark, read_text_lines(spark, input_path), table)
    write_text(result, output_path, formatting.DEGREE_SPACE, order=["degree"])
    return result


def run_page_rank(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read edge-list text; write ``id<TAB>rank`` lines, highest rank first, and the rejected files
    to ``output_path`` + ``_rejected``. Fails rather than write ranks that are not exact enough."""
    checked = edge_lines(read_text_lines(spark, input_path))
    ranks = page_rank(checked.rows.select("src", "dst"))
    write_text(ranks, output_path, formatting.RANK_TAB, order=["rank", "id"], ascending=[False, True])
    checked.rejected.write.mode("overwrite").json(output_path.rstrip("/") + "_rejected")
    return ranks


# Reference SQL (DuckDB) over the lines table, used by tests to check the reports.

DEGREE_DISTRIBUTION_OF_LINES_SQL = f"""
WITH {ACCEPTED_EDGE_LINES_SQL}
SELECT degree, count(*) AS num_nodes
FROM (SELECT src, count(*) AS degree FROM edge_rows GROUP BY src) AS d
GROUP BY degree
"""

DEGREE_REPORT_OF_LINES_SQL = f"""
WITH {LENIENT_EDGE_LINES_SQL}
SELECT count(*) AS num_nodes, degree
FROM (SELECT src, count(dst) AS degree FROM lenient_edges GROUP BY src) AS d
GROUP BY degree
"""

DEGREE_DISTRIBUTION_SQL_OF_LINES_SQL = f"""
WITH {LENIENT_EDGE_LINES_SQL}
SELECT degree, count(*) AS num_nodes
FROM (SELECT src, count(*) AS degree FROM lenient_edges GROUP BY src) AS d
GROUP BY degree
"""
