"""PageRank, strong components, triangles and diameter bounds against plain Python on small built graphs."""

from __future__ import annotations

import random

import pytest
from conftest import rows
from pyspark.sql import DataFrameWriter

from sparsegraph.operators.cycles import clustering, lists_sent, strong_components
from sparsegraph.operators.propagation import hop_distances
from sparsegraph.operators.ranking import page_rank
from sparsegraph.plans.component_jobs import component_diameter_bounds, run_adjacency_repair
from sparsegraph.plans.degree_jobs import run_page_rank


def graph(spark, arcs):
    return spark.createDataFrame(arcs, "src bigint, dst bigint")


def solved_ranks(arcs):
    ids = sorted({v for arc in arcs for v in arc})
    out = {v: sum(s == v for s, _ in arcs) for v in ids}
    rank = {v: 1 / len(ids) for v in ids}
    for _ in range(400):
        lost = sum(rank[v] for v in ids if not out[v])
        new = {v: (0.15 + 0.85 * lost) / len(ids) for v in ids}
        for s, d in arcs:
            new[d] += 0.85 * rank[s] / out[s]
        rank = new
    return rank


def reached(arcs, start):
    seen, queue = {start}, [start]
    while queue:
        v = queue.pop()
        for s, d in arcs:
            if s == v and d not in seen:
                seen.add(d)
                queue.append(d)
    return seen


def test_ranks_with_repeated_arcs_loops_and_dead_ends(spark, scratch):
    arcs = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 1), (3, 4), (5, 4), (-6, 1)]
    want = solved_ranks(arcs)
    got = dict(rows(page_rank(graph(spark, arcs))))
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in want)
    spark.createDataFrame([(f"{s},{d}",) for s, d in arcs], "value string").coalesce(1).write.text(f"{scratch}/in")
    run_page_rank(spark, f"{scratch}/in", f"{scratch}/out")
    lines = [r[0].split("\t") for r in spark.read.text(f"{scratch}/out").collect()]
    assert {int(i) for i, _ in lines} == set(want)


@pytest.fixture
def writes(monkeypatch):
    """The folders that Spark writes during a test."""
    found, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **options: (found.append(path), write(self, path, *args, **options))[1])
    return found


def test_ranks_are_not_stored_after_every_round(spark, writes):
    got = dict(rows(page_rank(graph(spark, [(1, 2), (2, 1)]))))
    assert got == pytest.approx({1: 0.5, 2: 0.5})
    assert len(writes) < 20  # of 47 rounds


def test_ranks_that_are_not_exact_enough_are_refused(spark):
    with pytest.raises(RuntimeError):
        page_rank(graph(spark, [(1, 2), (2, 1)]), max_rounds=2)


@pytest.mark.parametrize("both_ways", [False, True])
def test_distances_are_not_stored_after_every_round(spark, writes, both_ways):
    chain = [(i, i + 1) for i in range(30)] + [(3, 3), (2, 9), (9, 2)]
    arcs = chain + [(d, s) for s, d in chain] if both_ways else chain
    got = rows(hop_distances(graph(spark, arcs), spark.createDataFrame([(0,), (99,)], "id bigint"), both_ways=both_ways))
    want = {0: 0, 99: 0}
    while new := {d: want[s] + 1 for s, d in arcs if s in want and want.get(d, 1000) > want[s] + 1}:
        want |= new
    assert sorted(got) == sorted(want.items())
    assert len(writes) < 12  # of 24 rounds


def test_strong_components(spark):
    random.seed(4)
    arcs = [(random.randrange(40), random.randrange(40)) for _ in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 100), (200, 200)]
    ids = {v for arc in arcs for v in arc}
    reach = {v: reached(arcs, v) for v in ids}
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in ids}
    assert dict(rows(strong_components(graph(spark, [*arcs, (None, 3), (999, None)])))) == want


def test_clustering_of_a_square_with_one_diagonal(spark):
    arcs = [(1, 2), (2, 1), (2, 3), (3, 4), (4, 1), (1, 3), (3, 3), (4, 5), (None, 2)]
    got = sorted(rows(clustering(graph(spark, arcs))))
    assert got == [(1, 3, 2, 2 / 3), (2, 2, 1, 1.0), (3, 3, 2, 2 / 3), (4, 3, 1, 1 / 3), (5, 1, 0, None)]


def test_triangles_are_found_with_one_list_per_edge(spark):
    n = 30
    above = spark.createDataFrame([(i, list(range(i + 1, n))) for i in range(n - 1)], "low bigint, above array<bigint>")
    assert lists_sent(above).count() < n * (n - 1) / 2
    arcs = [(i, j) for i in range(n) for j in range(i)]
    assert {r[1:] for r in rows(clustering(graph(spark, arcs)))} == {(n - 1, (n - 1) * (n - 2) // 2, 1.0)}


def test_diameter_bounds(spark, scratch):
    # A path whose least id lies in the middle, a triangle, and a vertex on its own.
    lines = ["5,1", "1,9", "9,8", "20,21,22", "21,22", "30"]
    table = [("a", n, line) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(table, "path string, line_no bigint, line string").write.parquet(f"{scratch}/adjacency_lines.parquet")
    assert sorted(rows(component_diameter_bounds(spark, scratch))) == [(1, 4, 3, 3), (20, 3, 1, 2), (30, 1, 0, 0)]


def test_repaired_adjacency_text_stays_as_it_is(spark, scratch):
    spark.createDataFrame([("1,2,2",), ("3",), ("4,4,1",)], "value string").coalesce(1).write.text(f"{scratch}/in")
    want = [(1, [2, 4]), (2, [1]), (3, []), (4, [1, 4])]
    assert sorted(rows(run_adjacency_repair(spark, f"{scratch}/in", f"{scratch}/once"))) == want
    run_adjacency_repair(spark, f"{scratch}/once", f"{scratch}/twice")
    text = lambda name: sorted(r[0] for r in spark.read.text(f"{scratch}/{name}").collect())
    assert text("once") == text("twice") == ["1,2,4", "2,1", "3", "4,1,4"]
