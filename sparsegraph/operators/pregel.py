"""Pregel-style vertex programs (Malewicz et al., SIGMOD 2010) on DataFrames.

The program is given as ``Column`` builders instead of closures, so every superstep
stays inside Spark's generated code:

* ``send(src, edge, dst)`` returns the message for ``dst`` or null for none; its
  arguments are struct columns of the source vertex, the edge and the target vertex.
* ``merge`` names an aggregate (``"min"``, ``"max"``, ``"sum"``) or maps a message
  column to an aggregate column.
* ``update(attr, msg)`` returns a vertex's new attribute.

Before the first superstep the initial message is applied to every vertex. After it,
only edges next to a vertex that received a message in the previous superstep are
evaluated (or only those whose source did), only vertices that receive a message are
updated, and iteration stops when no message is sent or at ``max_supersteps``. Edges are
partitioned once, and each superstep stores only the vertices it updates, so a superstep costs
what its messages cost, however large the settled rest of the graph is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsegraph.operators.rounds import PlacedArcs, VertexStates

_MERGES = {"min": F.min, "max": F.max, "sum": F.sum}


def send_messages(triplets: DataFrame, send: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """``(id, msg)``: the messages the triplets send, one per edge that sends."""
    msg = send(F.col("src"), F.col("edge"), F.col("dst"))
    return triplets.select(F.col("dst.id").alias("id"), msg.alias("msg")).where(F.col("msg").isNotNull())


def merge_messages(messages: DataFrame, merge: str | Callable[[Column], Column] = "min") -> DataFrame:
    """``(id, msg)``: one merged message per vertex."""
    agg = _MERGES[merge] if isinstance(merge, str) else merge
    return messages.groupBy("id").agg(agg(F.col("msg")).alias("msg"))


def apply_messages(vertices: DataFrame, messages: DataFrame,
                   update: Callable[[Column, Column], Column]) -> DataFrame:
    """``(id, attr)``: the vertices that received a message, updated."""
    return vertices.join(messages.hint("shuffle_hash"), "id").select("id", update(F.col("attr"), F.col("msg")).alias("attr"))


def pregel(
    vertices: DataFrame,
    edges: DataFrame,
    initial: Column,
    send: Callable[[Column, Column, Column], Column],
    merge: str | Callable[[Column], Column],
    update: Callable[[Column, Column], Column],
    max_supersteps: int = 20,
    active: str = "either",
    to_end: bool = False,
) -> DataFrame:
    """``(id, attr)`` after running the vertex program.

    ``vertices`` has ``id`` and ``attr``; ``edges`` has ``src``, ``dst`` and any
    attributes, available to ``send`` through the ``edge`` struct. After the first
    superstep an edge is evaluated when its source (``active="out"``) or either end
    (``active="either"``) received a message in the previous superstep. The program ends
    when no message is sent or after ``max_supersteps``; with ``to_end`` the latter raises, so
    no half-finished state is taken for a result.
    """
    if active not in ("out", "either"):
        raise ValueError("active must be 'out' or 'either'")
    states = VertexStates.start(vertices.select("id", update(F.col("attr"), initial).alias("attr")))
    edge, vertex = F.struct(*edges.columns).alias("edge"), F.struct("id", "attr")
    placed = {end: PlacedArcs.place(edges.select("src", "dst", edge), end) for end in (("src",) if active == "out" else ("src", "dst"))}
    for _ in range(max_supersteps):
        known, latest = states.current(), states.done
        near = None
        for end, arcs in placed.items():
            other = "dst" if end == "src" else "src"
            met = arcs.meet(states.changed().select(F.col("id").alias(end), vertex.alias("own")))
            far = known.select(F.col("id").alias(other), vertex.alias("far"), "round")
            # An edge between two active vertices is met from its source.
            some = met.join(far, other).where(F.lit(end == "src") | (F.col("round") < latest))
            some = some.select(F.col("own").alias(end), "edge", F.col("far").alias(other))
            near = some if near is None else near.unionByName(some)
        states.add(apply_messages(known, merge_messages(send_messages(near, send), merge), update))
        if states.changed().isEmpty():
            break
    else:
        if to_end:
            raise RuntimeError(f"messages were still sent after {max_supersteps} supersteps")
    states.release()
    for arcs in placed.values():
        arcs.release()
    return states.at()


def min_label_program(vertices: DataFrame, arcs: DataFrame, max_supersteps: int = 5) -> DataFrame:
    """``(id, label)``: minimum-label propagation as a vertex program.

    Each vertex starts with its own id; an arc carries the source's label when it is
    smaller than the target's; a vertex keeps the least label it holds.
    """
    result = pregel(
        vertices.select("id", F.col("id").alias("attr")),
        arcs.select("src", "dst"),
        initial=F.lit(None).cast("bigint"),
        send=lambda s, e, d: F.when(s["attr"] < d["attr"], s["attr"]),
        merge="min",
        update=lambda attr, msg: F.least(attr, msg),
        max_supersteps=max_supersteps,
        active="out",
    )
    return result.select("id", F.col("attr").alias("label"))
