"""Graph building blocks over DataFrames.

A graph is a vertex table with an ``id`` column and an arc table with ``src`` and
``dst`` columns. Topology is kept in arc rows rather than neighbour arrays, so a
vertex with many neighbours is spread over many rows and many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacency_to_edges(adjacency: DataFrame, id_col: str = "id", neighbors: str = "neighbors") -> DataFrame:
    """``(src, dst)``: one arc per listed neighbour; an empty list gives no row."""
    return adjacency.select(F.col(id_col).alias("src"), F.explode(neighbors).alias("dst"))


def initial_labels(vertices: DataFrame) -> DataFrame:
    """``(id, label)`` with every vertex labelled by its own id."""
    return vertices.select("id", F.col("id").alias("label"))


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """``(id)``: the distinct non-null ends of the edges."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.where(F.col("id").isNotNull()).distinct()


def distinct_arcs(edges: DataFrame, drop_self_loops: bool = False) -> DataFrame:
    """``(src, dst)``: each arc with both ends present, once."""
    arcs = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if drop_self_loops:
        arcs = arcs.where(F.col("src") != F.col("dst"))
    return arcs.distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """``(u, v)`` with ``u < v``: each pair of distinct vertices joined in either direction, once."""
    arcs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return arcs.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def symmetric_arcs(edges: DataFrame) -> DataFrame:
    """``(src, dst)``: every non-loop arc in both directions, once."""
    pairs = undirected_pairs(edges)
    return pairs.select(F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        pairs.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def attach_labels(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, label, neighbors)``: labels joined to the topology; ids without a line drop out."""
    return adjacency.join(labels, "id", "inner").select("id", "label", "neighbors")


def triplets(vertices: DataFrame, edges: DataFrame, vertex_key: str = "id") -> DataFrame:
    """Each edge with the attributes of both ends: ``src``, ``edge`` and ``dst`` structs.

    Edges whose ends have no vertex row drop out. Both joins are equi-joins on one
    vertex id, so a hot vertex is one skewed key that adaptive execution splits.
    """
    attrs = [c for c in vertices.columns]
    src_side = vertices.select(F.struct(*attrs).alias("src"), F.col(vertex_key).alias("_src_key"))
    dst_side = vertices.select(F.struct(*attrs).alias("dst"), F.col(vertex_key).alias("_dst_key"))
    edge = edges.select(F.struct(*edges.columns).alias("edge"), F.col("src").alias("_s"), F.col("dst").alias("_d"))
    return (
        edge.join(src_side, F.col("_s") == F.col("_src_key"))
        .join(dst_side, F.col("_d") == F.col("_dst_key"))
        .select("src", "edge", "dst")
    )
