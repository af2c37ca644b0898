"""PageRank of directed graphs with repeated arcs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsegraph.operators.graph import vertices_from_edges
from sparsegraph.operators.rounds import PlacedArcs
from sparsegraph.session import drop_scratch, store_state


def pass_on(state: DataFrame, shares: PlacedArcs) -> DataFrame:
    """``state`` after one more round: its last column, what the last round added, is shared out among each vertex's targets.

    ``shares`` also has an arc without share from each vertex to itself, which keeps the columns that the vertex
    has; what it gets becomes one more. So a round reads ``state`` once, and only the sums per vertex are shuffled.
    """
    _, *kept = state.columns
    got = f"added{len(kept)}"
    met = shares.meet(state.withColumnRenamed("id", "src").hint("shuffle_hash"))
    own = [F.when(F.col("share").isNull(), F.col(c)).otherwise(0.0).alias(c) for c in kept]
    sent = F.coalesce(F.col(kept[-1]) * F.col("share"), F.lit(0.0)).alias(got)
    return met.select(F.col("dst").alias("id"), *own, sent).groupBy("id").agg(*[F.sum(c).alias(c) for c in (*kept, got)])


def page_rank(arcs: DataFrame, damping: float = 0.85, error: float = 5e-4, max_rounds: int = 1000) -> DataFrame:
    """``(id, rank)``: ranks that sum to 1, each within the relative ``error`` of the solution.

    Vertices without arcs of their own pass their rank to all vertices alike. That adds the same
    to every vertex, so it only scales the solution: ranks are summed up without it, from 1 per vertex, and
    divided by their total at the end. Each round passes on what the last one added. Once it adds at most
    ``error / (1 + error)`` to any vertex, no rank is further than ``error`` below its limit. A few rounds run at a
    time; those after the first that is exact enough don't count.
    """
    out = arcs.groupBy("src").agg(F.count("*").alias("n"))
    shares = arcs.groupBy("src", "dst").agg(F.count("*").alias("times")).join(out, "src")
    shares = shares.select("src", "dst", (damping * F.col("times") / F.col("n")).alias("share"))
    vertices = store_state(vertices_from_edges(arcs).select("id"))
    own = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("share"))
    shares = PlacedArcs.place(shares.unionByName(own))
    state, stored, rounds = vertices.select("id", F.lit(1.0).alias("rank"), F.lit(1.0).alias("added")), None, 0
    while rounds < max_rounds:
        more = shares.rounds_together(max_rounds - rounds)
        after = state
        for _ in range(more):
            after = pass_on(after, shares)
        previous, stored = stored, store_state(after)
        if previous is not None:
            drop_scratch(previous)
        rounds += more
        added = stored.columns[-more:]
        most = stored.agg(*[F.max(c) for c in added]).first()
        enough = next((k for k, m in enumerate(most, 1) if m is None or m <= error / (1 + error)), None)
        rank = sum((F.col(c) for c in added[:enough]), F.col("rank"))
        if enough:
            shares.release()
            drop_scratch(vertices)
            total = stored.agg(F.sum(rank)).first()[0]
            return stored.select("id", (rank / F.lit(total)).alias("rank"))
        state = stored.select("id", rank.alias("rank"), F.col(added[-1]).alias("added"))
    raise RuntimeError(f"ranks still changing after {max_rounds} rounds")
