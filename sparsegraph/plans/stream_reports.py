"""The streaming jobs run over the ``links`` table as one finished stream.

Each report starts a stream over the table's file, processes everything available
once (``availableNow``), and returns the stored result. Checkpoints and outputs go
to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparsegraph.session import checkpoint_dir, is_folder
from sparsegraph.sources.tables import table_path
from sparsegraph.streaming import link_stream


def _work_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _links_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files."""
    table = table_path(data_dir, "links")
    if is_folder(spark, table):
        return link_stream.open_link_stream(spark, table)
    return link_stream.open_link_stream(spark, data_dir, name_glob="links.parquet")


def stream_dedup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of the link stream exactly once."""
    work = _work_dir(spark, "dedup-links")
    link_stream.dedup_links(_links_stream(spark, data_dir), work)
    return link_stream.read_dedup_links(spark, work)


def stream_out_degree_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex out-degree table kept current by upserts."""
    work = _work_dir(spark, "out-degree")
    link_stream.out_degree_upsert(_links_stream(spark, data_dir), work)
    return link_stream.read_out_degrees(spark, work)


def stream_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree distribution maintained after every micro-batch."""
    work = _work_dir(spark, "degree-distribution")
    link_stream.degree_distribution_stream(_links_stream(spark, data_dir), work)
    return link_stream.read_degree_distribution(spark, work)


def stream_hourly_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct sources per event-time hour."""
    work = _work_dir(spark, "hourly-counts")
    link_stream.hourly_link_counts(_links_stream(spark, data_dir), work)
    return link_stream.read_hourly_link_counts(spark, work)


def stream_component_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component label of every link end."""
    work = _work_dir(spark, "component-labels")
    link_stream.component_labels_stream(_links_stream(spark, data_dir), work)
    return link_stream.read_component_labels(spark, work)


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries and later copies per ingest hour, to choose how long a stream must wait."""
    work = _work_dir(spark, "late-deliveries")
    link_stream.late_delivery_profile(_links_stream(spark, data_dir), work)
    return link_stream.read_late_delivery_profile(spark, work)


# Reference SQL (DuckDB), used by tests to check the final results.

STREAM_LATE_DELIVERIES_SQL = """
SELECT date_trunc('hour', ingested_at) AS hour,
       count(DISTINCT CASE WHEN ingested_at > created_at + INTERVAL 1 HOUR THEN link_id END) AS late,
       count(*) - count(DISTINCT link_id) AS copies
FROM links GROUP BY 1
"""

STREAM_DEDUP_LINKS_SQL = "SELECT DISTINCT link_id, src, dst, created_at, ingested_at FROM links"

STREAM_OUT_DEGREE_UPSERT_SQL = """
SELECT src AS id, count(DISTINCT link_id) AS degree FROM links WHERE src IS NOT NULL GROUP BY src
"""

STREAM_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS num_nodes FROM ({STREAM_OUT_DEGREE_UPSERT_SQL}) d GROUP BY degree
"""

STREAM_HOURLY_LINK_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS hour, count(DISTINCT link_id) AS deliveries,
       count(DISTINCT src) AS sources
FROM links GROUP BY 1
"""
