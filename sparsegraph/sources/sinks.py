"""Writers: result text files and stored intermediate stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparsegraph.functions.formatting import Layout, format_lines


def write_text(df: DataFrame, path: str, how: Layout, order: list | None = None,
               ascending: bool | list[bool] = True) -> None:
    """Write ``df`` as text part files, one rendered line per row, no header.

    With ``order`` the rows are range-partitioned and sorted first, so the part
    files, read in name order, hold the lines in that order. An existing folder is
    replaced, never mixed with new parts.
    """
    if order:
        df = df.orderBy(*order, ascending=ascending)
    format_lines(df, how).write.mode("overwrite").text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines, replacing ``path``."""
    lines.write.mode("overwrite").text(path)


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate table as snappy Parquet and read it back.

    The returned DataFrame starts from the stored files, so later stages do not
    recompute (or depend on the lineage of) the earlier ones.
    """
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)
