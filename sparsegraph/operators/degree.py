"""Degree counts and their distributions.

Each operator is one ``groupBy``: Spark aggregates partially on the map side, so a
hot vertex adds one partial count per task to the shuffle, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def out_degree(edges: DataFrame, src: str = "src") -> DataFrame:
    """``(id, degree)``: the number of edge rows per source, duplicates and self-loops included.

    A vertex with no outgoing edge has no row. Rows with a null source, if any,
    form one group of their own.
    """
    return edges.groupBy(F.col(src).alias("id")).agg(F.count("*").alias("degree"))


def out_degree_non_null(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, degree)``: non-null destinations per source, so a degree of 0 can occur.

    All rows with a null source together are one more vertex, with a null id.
    """
    return edges.groupBy(F.col(src).alias("id")).agg(F.count(dst).alias("degree"))


def degree_histogram(degrees: DataFrame, degree: str = "degree") -> DataFrame:
    """``(degree, num_nodes)``: how many vertices have each degree."""
    return degrees.groupBy(F.col(degree).alias("degree")).agg(F.count("*").alias("num_nodes"))


def order_counts(df: DataFrame, key: str, descending: bool = False) -> DataFrame:
    """A count table ordered by ``key``, ascending unless ``descending``."""
    return df.orderBy(F.col(key).desc() if descending else F.col(key).asc())


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Out-degree distribution ``(degree, num_nodes)``: two aggregations, no join."""
    return degree_histogram(out_degree(edges))


def degree_report(edges: DataFrame) -> DataFrame:
    """Null-aware distribution ``(num_nodes, degree)`` from the highest degree down.

    Degrees count non-null destinations; a null source is one vertex of its own.
    """
    hist = degree_histogram(out_degree_non_null(edges))
    return order_counts(hist.select("num_nodes", "degree"), "degree", descending=True)


# The degree distribution as one statement over a table the caller names. The name
# is bound as a parameter through IDENTIFIER, never spliced into the text.
DEGREE_DISTRIBUTION_STATEMENT = """
SELECT degree, count(*) AS num_nodes
FROM (SELECT src, count(*) AS degree FROM IDENTIFIER(:edges) GROUP BY src) AS per_source
GROUP BY degree
"""


def degree_distribution_sql(spark: SparkSession, table: str) -> DataFrame:
    """The degree distribution of the table named ``table``, through Spark SQL."""
    return spark.sql(DEGREE_DISTRIBUTION_STATEMENT, args={"edges": table})
