"""Minimum-label propagation and breadth-first search as rounds of joins.

Each round joins the vertices that changed in the previous round (the frontier) with the
arcs, reduces the messages per target with a partial ``min`` aggregation, and stores the
vertices that improve. Only changed vertices send, so late rounds move and write few rows; the
result is the same as sending from every vertex, because an unchanged label cannot
improve any target again.

Every round is stored (``operators.rounds``), so the plan never grows with the number of
rounds and a lost executor only costs the current round. Python reads one flag per round
to stop; no rows reach the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsegraph.operators.rounds import PlacedArcs, VertexStates
from sparsegraph.session import checkpoint_dir, path_exists

POLICIES = ("all", "declared", "endpoints")


@dataclass(frozen=True)
class Graph:
    """A vertex table ``(id)`` and an arc table ``(src, dst)`` whose ends are all vertices."""

    vertices: DataFrame
    arcs: DataFrame


def policy_graph(declared: DataFrame, arcs: DataFrame, policy: str = "all") -> Graph:
    """The graph one vertex policy makes of declared ids and listed arcs.

    * ``all``: every declared id and every arc end; all arcs.
    * ``declared``: declared ids only; arcs to undeclared ids are dropped.
    * ``endpoints``: the ends of some arc; declared ids without arcs are dropped.
    """
    arcs = arcs.select("src", "dst").distinct()
    ids = declared.select("id")
    if policy == "all":
        vertices = ids.unionByName(arcs.select(F.col("dst").alias("id"))).distinct()
        return Graph(vertices, arcs)
    if policy == "declared":
        kept = arcs.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        return Graph(ids.distinct(), kept)
    if policy == "endpoints":
        vertices = arcs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        return Graph(vertices, arcs)
    raise ValueError(f"unknown vertex policy {policy!r}; use one of {POLICIES}")


def label_candidates(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(id, msg)``: each vertex's own label and every label sent to it along an arc
    (a bag union; reducing it with ``min`` per id is one propagation round)."""
    sent = arcs.join(labels.select(F.col("id").alias("src"), "label"), "src").select(
        F.col("dst").alias("id"), F.col("label").alias("msg")
    )
    return labels.select("id", F.col("label").alias("msg")).unionByName(sent)


def propagate_step(states: VertexStates, arcs: PlacedArcs, shortcut: bool = False) -> DataFrame:
    """``(id, label)``: the vertices that improve in one synchronous round, with their new labels.

    Each vertex that changed in the last round sends its label along its arcs; a vertex
    takes the least label it receives if that is below its own.

    With ``shortcut``, a vertex also takes the label of the vertex that its own label names, if
    that is lower still (pointer jumping). That vertex reaches this one, and so does whatever reaches it, so every
    label stays valid, and the remaining distance along a chain is roughly halved. Only used when running
    to the fixed point, where the number of hops does not matter.
    """
    known = states.current()
    sent = arcs.meet(states.changed().select(F.col("id").alias("src"), "label")).select(F.col("dst").alias("id"), "label")
    if shortcut:
        lowered = states.changed().select(F.col("id").alias("named"), F.col("label").alias("further"))
        sent = sent.unionByName(known.join(lowered, F.col("label") == F.col("named")).select("id", F.col("further").alias("label")))
    least = sent.groupBy("id").agg(F.min("label").alias("sent")).hint("shuffle_hash")
    improved = known.join(least, "id").where("sent < label").select("id", F.col("sent").alias("label"))
    if not shortcut:
        return improved
    named = known.select(F.col("id").alias("label"), F.col("label").alias("further"))
    return named.join(improved.hint("shuffle_hash"), "label").select("id", F.least("label", "further").alias("label"))


def propagate_labels(
    graph: Graph,
    rounds: int | None = 5,
    stop_early: bool = False,
    stage: str | None = None,
    max_rounds: int = 100_000,
    on_round=None,
    shortcut: bool = False,
) -> DataFrame:
    """``(id, label)`` after ``rounds`` rounds of minimum-label propagation.

    A label is then the least id with a path of at most ``rounds`` arcs (as listed)
    to the vertex. ``rounds=None`` runs to the fixed point: the least id that reaches
    the vertex at all. ``stop_early`` ends as soon as a round changes no label, which
    never changes the result. With ``stage``, the changes of round k are written to
    ``stage/round=k`` and a rerun resumes after the last complete round. ``on_round``
    receives ``(k, state)`` after every round, round 0 included. When running to the
    fixed point, ``shortcut`` adds a pointer-jumping step to every round, which takes
    the rounds from the graph's depth down to about its logarithm on long chains and
    leaves the fixed point unchanged.
    """
    first = graph.vertices.select("id", F.col("id").alias("label"))
    states = VertexStates.start(first, stage, rounds)
    arcs = PlacedArcs.place(graph.arcs.select("src", "dst"))
    if on_round is not None:
        on_round(states.done, states.at())
    limit = rounds if rounds is not None else max_rounds
    settled = lambda: states.done > 0 and states.changed().isEmpty()
    while states.done < limit and not ((stop_early or rounds is None) and settled()):
        states.add(propagate_step(states, arcs, shortcut and rounds is None))
        if on_round is not None:
            on_round(states.done, states.at())
    states.release()
    arcs.release()
    if rounds is None and not settled():
        raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    return states.at()


def label_counts_by_round(graph: Graph, max_k: int = 10) -> DataFrame:
    """``(k, labels)``: distinct labels after k rounds, for k = 0..max_k.

    One propagation run; the state after each round contributes one
    aggregate row. Rounds after the fixed point repeat the last count.
    """
    counts: list[DataFrame] = []

    def record(k: int, state: DataFrame) -> None:
        counts.append(state.agg(F.lit(k).cast("bigint").alias("k"), F.countDistinct("label").alias("labels")))

    propagate_labels(graph, rounds=max_k, stop_early=True, on_round=record)
    last = counts[-1]
    for k in range(len(counts), max_k + 1):
        counts.append(last.select(F.lit(k).cast("bigint").alias("k"), "labels"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def hop_distances(arcs: DataFrame, sources: DataFrame, max_rounds: int = 100_000, both_ways: bool = False) -> DataFrame:
    """``(id, hops)``: fewest arcs from any source to every vertex reachable from one.

    ``sources`` has an ``id`` column; sources have hops 0. Breadth-first: each round follows the arcs of the
    vertices found in the previous one. A few rounds run as one job, and those not found before are stored. With
    ``both_ways``, which promises that every arc is listed in both directions, a round can only come back to the last
    two before it, so nothing else is read.
    """
    spark = arcs.sparkSession
    folder = f"{checkpoint_dir(spark)}/hops-{uuid.uuid4().hex}"
    store = lambda found: found.select(F.col("id").cast("bigint"), F.col("hops").cast("bigint")).write.partitionBy("hops").mode("append").parquet(folder)
    levels = lambda first, last: spark.read.schema("id bigint, hops bigint").option("basePath", folder).parquet(*[f"{folder}/hops={k}" for k in range(first, last + 1)])
    store(sources.select("id", F.lit(0).alias("hops")).distinct())
    # An arc from each vertex to itself keeps what is found, so a round reads that once.
    arc = lambda src, dst: F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
    arcs = PlacedArcs.place(arcs.select(F.inline(F.array(arc("src", "dst"), arc("src", "src"), arc("dst", "dst")))).distinct())
    hops, own = 0, F.col("src") == F.col("dst")
    while path_exists(spark, f"{folder}/hops={hops}"):
        if hops >= max_rounds:
            raise RuntimeError(f"search still growing after {max_rounds} rounds")
        more = arcs.rounds_together(max_rounds - hops)
        found = levels(max(0, hops - 1) if both_ways else hops, hops)
        for k in range(hops, hops + more):
            met = arcs.meet(found.withColumnRenamed("id", "src").hint("shuffle_hash")).where(own | (F.col("hops") == k))
            found = met.select(F.col("dst").alias("id"), F.when(own, F.col("hops")).otherwise(k + 1).alias("hops")).groupBy("id").agg(F.min("hops").alias("hops"))
        found = found.where(F.col("hops") > hops)
        store(found if both_ways else found.join(levels(0, hops).select("id"), "id", "left_anti"))
        hops += more
    arcs.release()
    return spark.read.schema("id bigint, hops bigint").parquet(folder)
