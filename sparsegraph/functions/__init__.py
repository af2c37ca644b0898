"""Column expressions: field parsing and line rendering."""

from sparsegraph.functions.formatting import Layout, format_lines, layout
from sparsegraph.functions.parsing import (
    is_blank,
    split_fields,
    split_without_trailing_empties,
    strict_double,
    strict_long,
)

__all__ = [
    "Layout",
    "format_lines",
    "is_blank",
    "layout",
    "split_fields",
    "split_without_trailing_empties",
    "strict_double",
    "strict_long",
]
