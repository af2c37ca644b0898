"""Loading and exporting the link graph: edge-list import, edge-list and
adjacency-list export, and the daily merge of deliveries into a keyed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsegraph.plans.link_reports import deliveries
from sparsegraph.session import checkpoint_dir, cut_lineage, is_complete, list_folders
from sparsegraph.sources.sinks import write_lines
from sparsegraph.sources.tables import read_table
from sparsegraph.sources.text import Checked, edge_lines, read_text_lines
from sparsegraph.sources.text_sql import ACCEPTED_EDGE_LINES_SQL

# Edge-list import.


def edge_list_import_of_lines(lines: DataFrame) -> Checked:
    """Typed edges ``(path, line_no, src, dst)`` of accepted files, and the rejection report
    (path, line count, bad lines, first bad line number)."""
    return edge_lines(lines)


def edge_list_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges of the ``link_lines`` table, files with a bad line rejected."""
    return edge_list_import_of_lines(read_table(spark, data_dir, "link_lines")).rows


def run_edge_list_import(spark: SparkSession, input_path: str, table_path: str, report_path: str) -> DataFrame:
    """Load edge-list text into a typed table at ``table_path``, replacing it on a rerun,
    and write the rejected files with their line count and first bad line number."""
    checked = edge_list_import_of_lines(read_text_lines(spark, input_path))
    checked.rows.write.mode("overwrite").parquet(table_path)
    checked.rejected.write.mode("overwrite").json(report_path)
    return spark.read.parquet(table_path)


# Exports.


def edge_list_lines(links: DataFrame) -> DataFrame:
    """``(line)``: ``src,dst`` in plain decimal for each delivery with both ends."""
    d = deliveries(links, "src", "dst", present=("src", "dst"))
    return d.select(F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string")).alias("line"))


def edge_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph's deliveries as edge-list lines."""
    return edge_list_lines(read_table(spark, data_dir, "links"))


def run_edge_list_export(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the edge-list lines as text files, no header; an existing folder is replaced."""
    lines = edge_list_export(spark, data_dir)
    write_lines(lines, output_path)
    return lines


def adjacency_list_lines(links: DataFrame) -> DataFrame:
    """``(id, line)``: each source followed by its distinct targets in ascending order.

    Pairs are made distinct before grouping, so a repeated edge costs one shuffle row.
    The line format puts a vertex's whole neighbour list in one row.
    """
    pairs = links.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    grouped = pairs.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("targets"))
    return grouped.select(
        "id",
        F.concat_ws(",", F.col("id").cast("string"), F.array_join(F.transform("targets", lambda t: t.cast("string")), ","))
        .alias("line"),
    )


def adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph as adjacency-list lines."""
    return adjacency_list_lines(read_table(spark, data_dir, "links"))


def run_adjacency_export(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the adjacency-list lines as text files, no header."""
    lines = adjacency_export(spark, data_dir)
    write_lines(lines.select("line"), output_path)
    return lines


# Daily merge into a table keyed by link_id.

LINK_COLUMNS = ["link_id", "src", "dst", "created_at", "ingested_at"]


def merged_days(spark: SparkSession, table: str) -> list[str]:
    """The days whose merge into ``table`` completed."""
    days = [name.split("=", 1)[1] for name in list_folders(spark, table) if name.startswith("day=")]
    return sorted(d for d in days if is_complete(spark, f"{table.rstrip('/')}/day={d}"))


def merge_day(links: DataFrame, table: str, day: str, done: list[str] | None = None) -> bool:
    """Insert the deliveries ingested on ``day`` (UTC, ``YYYY-MM-DD``) whose ``link_id``
    the table lacks. A day merged before gains the deliveries that have come since, so
    rerunning it without any changes nothing. Returns whether the table changed.

    The table is a folder of per-day parts; a part is written whole (Spark commits
    it with ``_SUCCESS``) or not at all, so a stopped merge is redone on the next run.
    Rows sharing a ``link_id`` are copies, equal in every column and so in
    ``ingested_at``: all copies of a delivery fall on the same ingest day. Deduplicating
    the day's rows is therefore the whole merge, and parts of other days never need to
    be read.
    """
    spark = links.sparkSession
    part = f"{table.rstrip('/')}/day={day}"
    batch = links.where(F.to_date("ingested_at") == F.lit(day).cast("date")).select(*LINK_COLUMNS).dropDuplicates(["link_id"])
    if day not in (merged_days(spark, table) if done is None else done):
        batch.write.mode("overwrite").parquet(part)
        return True
    new = cut_lineage(batch.join(spark.read.parquet(part).select("link_id"), "link_id", "left_anti").select(*LINK_COLUMNS))
    if new.isEmpty():
        return False
    new.write.mode("append").parquet(part)
    return True


def merge_days(links: DataFrame, table: str, days: list[str]) -> DataFrame:
    """Merge the given days in order; of days merged before only new deliveries are added. The
    table is listed once. Returns the table."""
    done = merged_days(links.sparkSession, table)
    for day in days:
        merge_day(links, table, day, done)
    return read_merged(links.sparkSession, table)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    done = merged_days(spark, table)
    if not done:
        return spark.createDataFrame([], "link_id BIGINT, src BIGINT, dst BIGINT, "
                                         "created_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")
    return spark.read.parquet(*[f"{table.rstrip('/')}/day={d}" for d in done]).select(*LINK_COLUMNS)


def ingest_days(links: DataFrame) -> list[str]:
    """The UTC days of ``ingested_at`` present in ``links``, ascending (one row per day)."""
    days = links.select(F.date_format(F.to_date("ingested_at"), "yyyy-MM-dd").alias("d")).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


def daily_link_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every ingest day of ``links`` into a keyed table (a new folder under the
    checkpoint folder unless ``table`` is given) and return the table."""
    links = read_table(spark, data_dir, "links")
    if table is None:
        table = f"{checkpoint_dir(spark).rstrip('/')}/link-table-{uuid.uuid4().hex}"
    return merge_days(links, table, ingest_days(links))


# Reference SQL (DuckDB), used by tests to check the results.

EDGE_LIST_IMPORT_SQL = f"""
WITH {ACCEPTED_EDGE_LINES_SQL}
SELECT path, line_no, src, dst FROM edge_rows
"""

EDGE_LIST_EXPORT_SQL = """
SELECT CAST(src AS VARCHAR) || ',' || CAST(dst AS VARCHAR) AS line
FROM (SELECT DISTINCT link_id, src, dst FROM links) d WHERE src IS NOT NULL AND dst IS NOT NULL
"""

ADJACENCY_EXPORT_SQL = """
SELECT src AS id,
       CAST(src AS VARCHAR) || ',' || array_to_string(list_transform(list_sort(list(DISTINCT dst)), lambda x: CAST(x AS VARCHAR)), ',') AS line
FROM links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src
"""

DAILY_LINK_MERGE_SQL = "SELECT DISTINCT link_id, src, dst, created_at, ingested_at FROM links"
