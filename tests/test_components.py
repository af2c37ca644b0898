"""Label propagation, connected components and Pregel on small built graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import rows, rows_per_task
from sparsegraph.operators.components import component_sizes, connected_components, large_star, membership, small_star, survey
from sparsegraph.operators.pregel import min_label_program
from sparsegraph.operators.propagation import hop_distances, policy_graph, propagate_labels, propagate_step
from sparsegraph.plans.component_jobs import adjacency_input


def adjacency(spark, lines):
    data = [("f", n + 1, line) for n, line in enumerate(lines)]
    return adjacency_input(spark.createDataFrame(data, "path string, line_no bigint, line string"))


def sizes(labels):
    return sorted(rows(component_sizes(labels)))


def both_ways(edges):
    return [f"{v}," + ",".join(str(u) for u in sorted(n)) for v, n in sorted(edges.items())]


def undirected(pairs):
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    return adj


# A small worked example: ten vertices, nine undirected edges listed from both ends.
SMALL = undirected([(0, 8), (0, 9), (1, 3), (1, 4), (1, 6), (2, 3), (2, 4), (5, 6), (6, 7)])


def test_small_graph_five_rounds_and_converged(spark):
    inp = adjacency(spark, both_ways(SMALL))
    assert sizes(propagate_labels(inp.graph("all"), rounds=5)) == [(0, 3), (1, 7)]
    assert sizes(connected_components(inp.arcs, inp.graph("all").vertices)) == [(0, 3), (1, 7)]


def test_path_splits_after_five_rounds(spark):
    # A path 0-1-...-8 listed from both ends.
    inp = adjacency(spark, both_ways(undirected([(i, i + 1) for i in range(8)])))
    graph = inp.graph("all")
    assert sizes(propagate_labels(graph, rounds=5)) == [(0, 6), (1, 1), (2, 1), (3, 1)]
    assert sizes(propagate_labels(graph, rounds=0)) == [(i, 1) for i in range(9)]
    assert sizes(connected_components(inp.arcs, graph.vertices)) == [(0, 9)]


def test_vertex_policies(spark):
    # Lines 1,2 / 2,1,7 / 4: vertex 4 is isolated, 7 has no line of its own.
    inp = adjacency(spark, ["1,2", "2,1,7", "4"])
    assert sizes(propagate_labels(inp.graph("declared"))) == [(1, 2), (4, 1)]
    assert sizes(propagate_labels(inp.graph("endpoints"))) == [(1, 3)]
    assert sizes(propagate_labels(inp.graph("all"))) == [(1, 3), (4, 1)]


def test_one_way_arc_is_not_symmetrized_except_for_components(spark):
    # Lines 1 / 2,1: an arc listed from one end only.
    inp = adjacency(spark, ["1", "2,1"])
    assert sizes(propagate_labels(inp.graph("all"))) == [(1, 1), (2, 1)]
    assert sizes(connected_components(inp.arcs, inp.graph("all").vertices)) == [(1, 2)]


def test_repeated_vertex_lines_pool(spark):
    # Vertex 1 is split over two lines.
    inp = adjacency(spark, ["1,2", "1,3", "2,1", "3,1"])
    assert sizes(propagate_labels(inp.graph("all"))) == [(1, 3)]


def test_wide_ids(spark):
    # Ids beyond 32 bits and below zero.
    inp = adjacency(spark, ["-5,4294967296", "4294967296,-5"])
    assert sizes(propagate_labels(inp.graph("all"))) == [(-5, 2)]


def test_empty_input(spark):
    inp = adjacency(spark, [])
    labels = propagate_labels(inp.graph("all"))
    assert labels.columns == ["id", "label"] and rows(labels) == []
    assert rows(connected_components(inp.arcs, inp.graph("all").vertices)) == []


def union_find(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    for trial in range(3):
        n = 300
        pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(220)]
        vertices = list(range(n))
        edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
        verts = spark.createDataFrame([(v,) for v in vertices], "id bigint")
        got = dict(rows(connected_components(edges, verts)))
        assert got == union_find(vertices, pairs)


def test_long_path_converges(spark):
    n = 3000
    order = list(range(n))
    random.Random(5).shuffle(order)
    pairs = [(order[i], order[i + 1]) for i in range(n - 1)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = rows(component_sizes(connected_components(edges)))
    assert got == [(0, n)]


def brute_reach(arcs, vertices, k):
    label = {v: v for v in vertices}
    for _ in range(k):
        nxt = dict(label)
        for s, d in arcs:
            nxt[d] = min(nxt[d], label[s])
        label = nxt
    return label


def test_bounded_and_fixed_point_match_brute_force(spark):
    rng = random.Random(2)
    vertices = list(range(120))
    arcs = sorted({(rng.randrange(120), rng.randrange(120)) for _ in range(260)})
    graph = policy_graph(
        spark.createDataFrame([(v,) for v in vertices], "id bigint"),
        spark.createDataFrame(arcs, "src bigint, dst bigint"),
        "all",
    )
    assert dict(rows(propagate_labels(graph, rounds=3))) == brute_reach(arcs, vertices, 3)
    assert dict(rows(propagate_labels(graph, rounds=None))) == brute_reach(arcs, vertices, len(vertices))
    assert dict(rows(propagate_labels(graph, rounds=None, shortcut=True))) == brute_reach(arcs, vertices, len(vertices))
    assert dict(rows(propagate_labels(graph, rounds=5, stop_early=True))) == brute_reach(arcs, vertices, 5)


def test_pregel_min_label_equals_endpoint_propagation(spark):
    inp = adjacency(spark, both_ways(SMALL) + ["20,21", "21", "30"])
    graph = inp.graph("endpoints")
    assert sorted(rows(min_label_program(graph.vertices, graph.arcs, 5))) == sorted(
        rows(propagate_labels(graph, rounds=5))
    )


def test_hop_distances(spark):
    arcs = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4), (5, 6)], "src bigint, dst bigint")
    got = sorted(rows(hop_distances(arcs, spark.createDataFrame([(1,)], "id bigint"))))
    assert got == [(1, 0), (2, 1), (3, 1), (4, 2)]


def test_resume_from_saved_rounds(spark, scratch):
    inp = adjacency(spark, both_ways(undirected([(i, i + 1) for i in range(8)])))
    stage = f"{scratch}/labels"
    first = sorted(rows(propagate_labels(inp.graph("all"), rounds=3, stage=stage)))
    resumed = sorted(rows(propagate_labels(inp.graph("all"), rounds=5, stage=stage)))
    fresh = sorted(rows(propagate_labels(inp.graph("all"), rounds=5)))
    assert resumed == fresh and first != fresh
    assert sorted(rows(propagate_labels(inp.graph("all"), rounds=5, stage=stage))) == fresh


def test_component_report_of_adjacency_and_candidates(spark):
    from sparsegraph.operators.propagation import label_candidates
    from sparsegraph.plans.component_jobs import component_report_of_adjacency

    adj = spark.createDataFrame([(1, [2]), (2, [1, 7]), (4, [])], "id bigint, neighbors array<bigint>")
    assert rows(component_report_of_adjacency(adj, 5, "declared")) == [(1, 2), (4, 1)]
    assert rows(component_report_of_adjacency(adj, 5, "endpoints")) == [(1, 3)]
    assert rows(component_report_of_adjacency(adj, None)) == [(1, 3), (4, 1)]
    labels = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, label bigint")
    arcs = spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint")
    assert sorted(rows(label_candidates(labels, arcs))) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_rounds_with_hubs_equal_plain_rounds(spark):
    from sparsegraph.operators.rounds import PlacedArcs, VertexStates

    rng = random.Random(4)
    # Vertex 0 is a hub: the source of most arcs.
    arcs = sorted({(0, rng.randrange(1, 400)) for _ in range(900)} | {(rng.randrange(400), rng.randrange(400)) for _ in range(300)})
    arcs_df = spark.createDataFrame(arcs, "src bigint, dst bigint")
    states = VertexStates.start(spark.range(400).select("id", F.col("id").alias("label")))
    plain, hubs = PlacedArcs.place(arcs_df), PlacedArcs.place(arcs_df, hub_rows=200)
    assert (plain.hubs, hubs.hubs) == ([], [0])
    least = {v: min([a for a, b in arcs if b == v], default=v) for v in range(400)}
    want = sorted((v, label) for v, label in least.items() if label < v)
    assert sorted(rows(propagate_step(states, plain))) == sorted(rows(propagate_step(states, hubs))) == want
    hops = hop_distances(arcs_df, spark.createDataFrame([(3,)], "id bigint"))
    assert dict(rows(hops))[3] == 0


def test_a_giant_component_is_spread_over_tasks(spark, large_tables):
    # Four of five vertices hang on vertex 0; the others are pairs.
    star = spark.range(1, 8000).select(F.col("id").alias("hi"), F.lit(0).cast("bigint").alias("lo"))
    pairs = spark.range(10_000, 12_000, 2).select((F.col("id") + 1).alias("hi"), F.col("id").alias("lo"))
    edges = star.unionByName(pairs)
    settled, above, below = survey(edges, min_rows=1000)
    assert (settled, above, below) == (True, [0], [])

    labels = edges.select(F.col("hi").alias("id"), F.col("lo").alias("label"))
    spread = rows_per_task(membership(labels, hub_rows=1000))
    gathered = rows_per_task(membership(labels, hub_rows=10**9))
    assert max(spread) < 0.4 * sum(spread) and max(gathered) > 0.8 * sum(gathered)
    for step, hubs in ((large_star, above), (small_star, [10_001])):
        assert sorted(rows(step(edges, hubs))) == sorted(rows(step(edges)))


def test_components_with_hubs_match_union_find(spark):
    rng = random.Random(5)
    # Hubs of the largest and the smallest id, and random edges.
    pairs = [(999, i) for i in range(1, 300)] + [(0, i) for i in range(250, 500)] + [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(250)]
    parent = list(range(1000))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    want = sorted((x, root(x)) for x in {x for p in pairs for x in p})
    assert sorted(rows(connected_components(edges, hub_rows=20))) == want
