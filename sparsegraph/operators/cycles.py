"""Strongly connected components and triangles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsegraph.operators.graph import distinct_arcs, undirected_pairs, vertices_from_edges
from sparsegraph.operators.propagation import Graph, propagate_labels
from sparsegraph.session import store_state


def strong_components(edges: DataFrame, max_passes: int = 1000) -> DataFrame:
    """``(id, label)``: the least id of each vertex's strongly connected component.

    Each pass finds, for every vertex, the least id that reaches it and the least id that it
    reaches. Where both are the same, that id names the component. All members of a component
    agree in both, so arcs between vertices that differ are dropped before the next pass.
    """
    vertices = store_state(vertices_from_edges(edges.where("src is not null and dst is not null")))
    arcs = store_state(distinct_arcs(edges, drop_self_loops=True))
    settled = []
    for _ in range(max_passes):
        back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        above = propagate_labels(Graph(vertices, arcs), rounds=None, shortcut=True)
        below = propagate_labels(Graph(vertices, back), rounds=None, shortcut=True).withColumnRenamed("label", "reached")
        both = store_state(above.join(below, "id"))
        settled.append(both.where("label = reached").select("id", "label"))
        vertices = both.where("label <> reached").select("id")
        if vertices.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        ends = both.where("label <> reached").select("id", F.struct("label", "reached").alias("at"))
        arcs = store_state(
            arcs.join(ends.withColumnsRenamed({"id": "src", "at": "from"}), "src")
            .join(ends.withColumnsRenamed({"id": "dst", "at": "to"}), "dst")
            .where(F.col("from") == F.col("to")).select("src", "dst")
        )
    raise RuntimeError(f"components not settled after {max_passes} passes")


def lists_sent(above: DataFrame) -> DataFrame:
    """``(low, mid, rest)``: for each edge from ``low`` to one of the ends ``above`` it, the ends that follow in the list."""
    edges = above.select("low", F.posexplode("above").alias("at", "mid"), "above").where(F.col("at") + 1 < F.size("above"))
    return edges.select("low", "mid", F.slice("above", F.col("at") + 2, F.size("above")).alias("rest"))


def clustering(edges: DataFrame) -> DataFrame:
    """``(id, degree, triangles, coefficient)`` of the simple undirected graph of ``edges``.

    Every edge points to its end of higher degree, so even a hub has few edges of its own. A vertex sends to each end
    of those the ends above it, as one list, and the receiver looks for its own among them.
    """
    pairs = store_state(undirected_pairs(edges))
    degrees = store_state(pairs.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count("*").alias("degree")))
    u, v = (degrees.select(F.col("id").alias(k), F.struct("degree", "id").alias(f"at_{k}")) for k in "uv")
    ends = pairs.join(u, "u").join(v, "v").select(F.least("at_u", "at_v")["id"].alias("low"), F.greatest("at_u", "at_v").alias("high"))
    above = store_state(ends.groupBy("low").agg(F.sort_array(F.collect_list("high"))["id"].alias("above")))
    met = lists_sent(above).join(above.withColumnsRenamed({"low": "mid", "above": "own"}), "mid").select("low", "mid", F.array_intersect("rest", "own").alias("tops"))
    corner = lambda at, n: F.struct(F.col(at).alias("id") if isinstance(at, str) else at.alias("id"), n.cast("bigint").alias("n"))
    both = F.array(corner("low", F.size("tops")), corner("mid", F.size("tops")))
    corners = met.where(F.size("tops") > 0).select(F.inline(F.concat(both, F.transform("tops", lambda top: corner(top, F.lit(1))))))
    counts = corners.groupBy("id").agg(F.sum("n").alias("triangles"))
    found = degrees.join(counts, "id", "left").select("id", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return found.withColumn("coefficient", F.when(F.col("degree") > 1, F.col("triangles") / possible))
