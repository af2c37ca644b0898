"""Approximate reports over the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.operators.sketches import approx_distinct, approx_distinct_per_key, approx_quantiles
from sparsegraph.plans.link_reports import deliveries, out_degrees
from sparsegraph.sources.tables import read_table

DEGREE_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct targets of every source (rows with a null end ignored)."""
    links = read_table(spark, data_dir, "links").select("src", "dst")
    links = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return approx_distinct_per_key(links, "src", "dst", rsd=0.01).withColumnRenamed("src", "id")


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th, 99th and 99.9th percentile of source out-degrees."""
    degrees = out_degrees(read_table(spark, data_dir, "links"))
    q = approx_quantiles(degrees, "degree", DEGREE_QUANTILES)
    return q.select(F.col("q").cast("double").alias("q"), F.col("degree").cast("bigint").alias("degree"))


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct vertices among all link ends."""
    links = read_table(spark, data_dir, "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return approx_distinct(ends, "id", rsd=0.005).withColumnRenamed("estimate", "vertices")


def approx_heavy_sources(spark: SparkSession, data_dir: str, report_at: float = 0.0075) -> DataFrame:
    """Sources carrying at least about one percent of all deliveries, with their share.

    Per-source counts are exact (partial aggregation keeps the crawler's rows on the
    map side) and the total is a scalar subquery over those counts, so every share is
    exact. Reporting at 0.75 % keeps every source at 1 % or more and none below 0.5 %.
    """
    counts = deliveries(read_table(spark, data_dir, "links"), "src", present=("src",))
    per_source = counts.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"))
    total = per_source.select(F.sum("n")).scalar()
    share = F.col("n") / total
    return per_source.select("id", share.alias("share")).where(F.col("share") >= report_at)
