"""Readers for edge-list, adjacency-list and coordinate-matrix text.

Every reader works on a *lines* DataFrame ``(path STRING, line_no BIGINT, line
STRING)``: one row per line of a text file, numbered from 1 within its file.
``read_text_lines`` builds it from files; a table already in that shape can be
used directly.

The strict readers validate every line and reject a file whole when any of its
lines is bad. They return the typed rows of accepted files together with a report
of rejected files. The rejection list has one row per bad file, so the anti-join
that drops their lines is broadcast by adaptive execution whenever the list turns
out small at run time, and stays a sort-merge join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.functions.parsing import (
    field,
    is_blank,
    split_fields,
    split_without_trailing_empties,
    strict_double,
    strict_long,
)

LINE_SCHEMA = "path STRING, line_no BIGINT, line STRING"


@dataclass(frozen=True)
class Checked:
    """Typed rows of accepted files and the report of rejected ones.

    ``rejected`` has one row per rejected file: ``path``, ``lines`` (its number of
    lines), ``bad_lines`` and ``first_bad_line`` (the least bad line number).
    """

    rows: DataFrame
    rejected: DataFrame


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Every line of the text files under ``path``, numbered within its file.

    Files are read in splits as usual; a line's number is its position within its
    split plus the number of lines in the earlier splits of the same file. Only the
    newline ends a line, so a carriage return before it stays part of the line.
    """
    raw = (
        spark.read.option("lineSep", line_sep).text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("path", "block").agg(F.min("pos").alias("first_pos"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return raw.join(blocks, ["path", "block"]).select(
        "path",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _check(lines: DataFrame, good: Column, typed: list[Column]) -> Checked:
    """Split non-blank lines into typed rows of accepted files and a rejection report."""
    parsed = lines.select(
        "path", "line_no", is_blank(F.col("line")).alias("blank"), good.alias("good"), *typed
    )
    bad = ~F.col("blank") & ~F.col("good")
    rejected = (
        parsed.groupBy("path")
        .agg(
            F.count("*").alias("lines"),
            F.sum(bad.cast("long")).alias("bad_lines"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .where(F.col("bad_lines") > 0)
    )
    rows = (
        parsed.where(~F.col("blank"))
        .join(rejected.select("path"), "path", "left_anti")
        .drop("blank", "good")
    )
    return Checked(rows, rejected)


def edge_lines(lines: DataFrame, sep: str = ",") -> Checked:
    """Strict edge-list reader: ``path, line_no, src, dst``.

    A line is good when its first two fields are integers; further fields are
    ignored. Blank lines are skipped.
    """
    fields = split_fields(F.col("line"), sep)
    src, dst = strict_long(field(fields, 1)), strict_long(field(fields, 2))
    return _check(lines, src.isNotNull() & dst.isNotNull(), [src.alias("src"), dst.alias("dst")])


def lenient_edge_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lenient edge-list reader: ``path, line_no, src, dst`` with null for a bad field.

    Blank lines are skipped and no file is rejected; a field that is missing or not
    an integer becomes null.
    """
    fields = split_fields(F.col("line"), sep)
    return lines.where(~is_blank(F.col("line"))).select(
        "path",
        "line_no",
        strict_long(field(fields, 1)).alias("src"),
        strict_long(field(fields, 2)).alias("dst"),
    )


def adjacency_lines(lines: DataFrame, sep: str = ",") -> Checked:
    """Strict adjacency-list reader: ``path, line_no, id, neighbors``.

    Trailing empty fields are dropped; then every field must be an integer. The
    first is the vertex id, the rest (possibly none) its neighbours, in line order.
    """
    fields = split_without_trailing_empties(F.col("line"), sep)
    values = F.transform(fields, strict_long)
    good = (F.size(fields) > 0) & F.forall(values, lambda v: v.isNotNull())
    return _check(
        lines,
        good,
        [F.get(values, 0).alias("id"), F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))).alias("neighbors")],
    )


def cell_lines(lines: DataFrame, sep: str = ",") -> Checked:
    """Strict coordinate-matrix reader: ``matrix, path, line_no, i, j, v``.

    Fields 1 and 2 must be integers and field 3 a decimal (NaN and infinities
    allowed); further fields are ignored. ``matrix`` is the name of the folder under
    ``matrix/`` that holds the file.
    """
    fields = split_fields(F.col("line"), sep)
    i, j = strict_long(field(fields, 1)), strict_long(field(fields, 2))
    v = strict_double(field(fields, 3))
    checked = _check(
        lines,
        i.isNotNull() & j.isNotNull() & v.isNotNull(),
        [i.alias("i"), j.alias("j"), v.alias("v")],
    )
    rows = checked.rows.select(matrix_name(F.col("path")).alias("matrix"), "path", "line_no", "i", "j", "v")
    return Checked(rows, checked.rejected)


def matrix_name(path: Column) -> Column:
    """The matrix a cell file belongs to: the folder name right under ``matrix/``."""
    return F.regexp_extract(path, r"(?:^|/)matrix/([^/]+)/", 1)


def pooled_adjacency(rows: DataFrame) -> DataFrame:
    """One row per declared id with every neighbour of all its lines, each once, ascending."""
    pairs = rows.select("id", F.explode_outer("neighbors").alias("neighbor")).distinct()
    return pairs.groupBy("id").agg(F.array_sort(F.collect_list("neighbor")).alias("neighbors"))


# Path-based readers: text files in, typed rows of accepted files out.


def read_edges(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``(src, dst)`` from edge-list text; a file with a bad line is rejected whole.

    Use ``edge_lines(read_text_lines(...))`` for the rejection report as well.
    """
    return edge_lines(read_text_lines(spark, path), sep).rows.select("src", "dst")


def read_edges_lenient(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``(src, dst)`` from edge-list text, a missing or bad field read as null."""
    return lenient_edge_lines(read_text_lines(spark, path), sep).select("src", "dst")


def read_adjacency(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``(id, neighbors)`` from adjacency-list text, repeated lines of an id pooled."""
    return pooled_adjacency(adjacency_lines(read_text_lines(spark, path), sep).rows)


def read_matrix(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``(i, j, v)`` from coordinate text; repeated coordinates stay separate rows."""
    return cell_lines(read_text_lines(spark, path), sep).rows.select("i", "j", "v")
