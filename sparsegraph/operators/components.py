"""Connected components of undirected graphs, labelled by their least vertex id.

Minimum-label propagation needs as many rounds as a component is deep, which a long
chain makes large. This module alternates the large-star and small-star edge
rewrites of Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC
2014), which reach a star per component in a logarithmic number of rounds. Each
rewrite is a ``groupBy().min()`` and one equi-join, and keeps the connectivity of
the edge set while pointing every vertex towards its component's least id.

The loop stops when the edge set is a forest of stars whose centres are their
components' minima: then no rewrite changes it any more. That check is one more
aggregation. It also finds vertices with very many edges, as the centre of a giant
component: their edges are rewritten where they lie, without meeting in one task.
Reaching the round limit raises; partial labels are never returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsegraph.operators.skew import lookup_join
from sparsegraph.session import drop_scratch, last_saved_round, save_round


def _oriented(edges: DataFrame) -> DataFrame:
    """``(hi, lo)`` with ``hi > lo``: each undirected non-loop edge once."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()


def large_star(edges: DataFrame, hubs: list | None = None) -> DataFrame:
    """Attach every neighbour larger than a vertex to the least of its closed neighbourhood.

    ``hubs`` lists vertices with very many larger neighbours."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least_near = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m")
    )
    larger = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    return lookup_join(larger, least_near, "u", hubs or []).select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def small_star(edges: DataFrame, hubs: list | None = None) -> DataFrame:
    """Attach a vertex and its smaller neighbours to the least of them.

    ``hubs`` lists vertices with very many smaller neighbours."""
    least_below = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = lookup_join(edges, least_below, "hi", hubs or [])
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = least_below.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def survey(edges: DataFrame, min_rows: int = 100_000, most: int = 1000) -> tuple[bool, list, list]:
    """Whether ``edges`` are settled, and the vertices with at least ``min_rows`` larger and smaller neighbours.

    Settled means that every vertex is either a centre (only larger neighbours) or a leaf with exactly one
    neighbour, which is smaller and a centre. Each list has the ``most`` largest hubs at most.
    """
    roles = edges.select(F.col("hi").alias("x"), F.lit(0).alias("above"), F.lit(1).alias("below")).unionByName(
        edges.select(F.col("lo").alias("x"), F.lit(1).alias("above"), F.lit(0).alias("below"))
    )
    counts = roles.groupBy("x").agg(F.sum("above").alias("above"), F.sum("below").alias("below"))
    broken = counts.where("below > 1 or (below > 0 and above > 0)").limit(1).select(F.lit("broken").alias("what"), "x")
    hubs = [
        counts.where(F.col(way) >= min_rows).orderBy(F.desc(way)).limit(most).select(F.lit(way).alias("what"), "x")
        for way in ("above", "below")
    ]
    found = broken.unionByName(hubs[0]).unionByName(hubs[1]).collect()
    return not any(r["what"] == "broken" for r in found), *([r["x"] for r in found if r["what"] == way] for way in ("above", "below"))


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None, max_rounds: int = 200, stage: str | None = None,
    hub_rows: int = 100_000,
) -> DataFrame:
    """``(id, label)``: the least id of each vertex's connected component.

    ``edges`` has ``src`` and ``dst``; their direction is ignored and self-loops add
    nothing. ``vertices`` (an ``id`` column) adds vertices without edges, which are
    their own components; by default the vertices are the edge ends. With ``stage``,
    the edge state after round k is written to ``stage/round=k`` and a rerun resumes
    after the last complete round. Edges of vertices with ``hub_rows`` edges or more are not
    gathered by vertex.
    """
    rounds, current = (0, None) if stage is None else last_saved_round(edges.sparkSession, stage)
    if current is None:
        current = save_round(_oriented(edges), stage, 0)
    while True:
        settled, above, below = survey(current, hub_rows)
        if settled:
            break
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"components not settled after {max_rounds} rounds")
        previous, current = current, save_round(small_star(large_star(current, above), below), stage, rounds)
        drop_scratch(previous)
    labelled = current.select(F.col("hi").alias("id"), F.col("lo").alias("label"))
    if vertices is None:
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
        vertices = ends.where(F.col("id").isNotNull())
    ids = vertices.select("id").distinct()
    return (
        ids.join(labelled, "id", "left")
        .select("id", F.coalesce("label", "id").alias("label"))
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(label, size)``: the number of vertices per label."""
    return labels.groupBy("label").agg(F.count("*").alias("size"))


def membership(labels: DataFrame, hub_rows: int = 100_000) -> DataFrame:
    """``(id, label, size)``: labels with their component's size.

    Sizes are counted per label and joined back on the label. The members of components with
    ``hub_rows`` vertices or more stay in the tasks that hold them.
    """
    return lookup_join(labels, component_sizes(labels), "label", min_rows=hub_rows).select("id", "label", "size")
