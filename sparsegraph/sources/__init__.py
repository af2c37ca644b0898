"""Sources and sinks: typed tables, text readers with per-file validation, writers."""

from sparsegraph.sources.sinks import save_stage, write_lines, write_text
from sparsegraph.sources.tables import read_table, table_path
from sparsegraph.sources.text import (
    Checked,
    adjacency_lines,
    cell_lines,
    edge_lines,
    lenient_edge_lines,
    pooled_adjacency,
    read_adjacency,
    read_edges,
    read_edges_lenient,
    read_matrix,
    read_text_lines,
)

__all__ = [
    "Checked",
    "adjacency_lines",
    "cell_lines",
    "edge_lines",
    "lenient_edge_lines",
    "pooled_adjacency",
    "read_adjacency",
    "read_edges",
    "read_edges_lenient",
    "read_matrix",
    "read_table",
    "read_text_lines",
    "save_stage",
    "table_path",
    "write_lines",
    "write_text",
]
