"""Rendering of result rows as text lines.

A layout is a separator plus the order of columns; a few results also wrap the
line in parentheses, as a tuple would print.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """How one result row becomes one line of text."""

    columns: tuple[str, ...]
    seps: tuple[str, ...]
    prefix: str = ""
    suffix: str = ""

    def render(self) -> Column:
        parts: list[Column] = [F.lit(self.prefix)] if self.prefix else []
        for pos, name in enumerate(self.columns):
            if pos:
                parts.append(F.lit(self.seps[pos - 1]))
            parts.append(F.coalesce(plain_text(F.col(name)), F.lit("")))
        if self.suffix:
            parts.append(F.lit(self.suffix))
        return F.concat(*parts)


def layout(columns: tuple[str, ...] | list[str], sep: str | tuple[str, ...] = ",",
           prefix: str = "", suffix: str = "") -> Layout:
    """A layout with one separator between every pair of columns, or one per gap."""
    cols = tuple(columns)
    seps = (sep,) * (len(cols) - 1) if isinstance(sep, str) else tuple(sep)
    if len(seps) != max(len(cols) - 1, 0):
        raise ValueError("need one separator per gap between columns")
    return Layout(cols, seps, prefix, suffix)


def plain_text(value: Column) -> Column:
    """A value as text: integers in plain decimal, doubles as Spark prints them."""
    return value.cast("string")


def format_lines(df: DataFrame, how: Layout) -> DataFrame:
    """One ``value`` column of rendered lines, in the row order of ``df``."""
    return df.select(how.render().alias("value"))


# The result layouts the jobs write.
DEGREE_TAB = layout(("degree", "num_nodes"), "\t")
DEGREE_SPACE = layout(("degree", "num_nodes"), " ")
DEGREE_COUNT_FIRST = layout(("num_nodes", "degree"), ",")
CELL_COMMA = layout(("i", "j", "v"), ",")
CELL_SPACE = layout(("i", "j", "v"), " ")
CELL_KEY_TAB = layout(("i", "j", "v"), (",", "\t"))
RANK_TAB = layout(("id", "rank"), "\t")
COMPONENT_TAB = layout(("label", "size"), "\t")
COMPONENT_SPACE = layout(("label", "size"), " ")
COMPONENT_TUPLE = layout(("label", "size"), ",", prefix="(", suffix=")")
