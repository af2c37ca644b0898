"""Degree operators on a small worked example and edge cases."""

from __future__ import annotations

from conftest import rows

from sparsegraph.operators.degree import (
    degree_distribution,
    degree_distribution_sql,
    degree_report,
    out_degree,
)

# A small worked example: 31 edges on nodes 8..15, six self-loops.
SMALL_GRAPH = {
    8: [8, 9, 10, 11, 12, 13, 14], 9: [8, 9, 10, 11, 12], 10: [8, 12, 14], 11: [8, 11],
    12: [8, 10, 12, 15], 13: [8, 11, 12, 13, 15], 14: [8, 12, 13], 15: [14, 15],
}


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def small_edges(spark):
    return edges_df(spark, [(s, d) for s, ds in SMALL_GRAPH.items() for d in ds])


def test_small_graph_distribution(spark):
    got = sorted(rows(degree_distribution(small_edges(spark))))
    assert got == [(2, 2), (3, 2), (4, 1), (5, 2), (7, 1)]


def test_duplicates_and_self_loops_count(spark):
    # Edges 1,2 / 1,2 / 1,1 / 3,2: a repeat and a self-loop.
    e = edges_df(spark, [(1, 2), (1, 2), (1, 1), (3, 2)])
    assert sorted(rows(out_degree(e))) == [(1, 3), (3, 1)]
    assert sorted(rows(degree_distribution(e))) == [(1, 1), (3, 1)]


def test_null_aware_report_orders_by_degree_descending(spark):
    e = edges_df(spark, [(1, 2), (1, None), (2, None), (None, 3)])
    assert rows(degree_report(e)) == [(2, 1), (1, 0)]


def test_sql_distribution_takes_the_table_as_parameter(spark):
    small_edges(spark).createOrReplaceTempView("some_edges")
    assert sorted(rows(degree_distribution_sql(spark, "some_edges"))) == [(2, 2), (3, 2), (4, 1), (5, 2), (7, 1)]


def test_weighted_degree_sum_is_edge_count(spark):
    import random

    rng = random.Random(7)
    pairs = [(rng.randrange(50), rng.randrange(50)) for _ in range(2000)]
    got = rows(degree_distribution(edges_df(spark, pairs)))
    assert sum(d * n for d, n in got) == len(pairs)


def test_empty_input_keeps_schema(spark):
    e = edges_df(spark, [])
    out = degree_distribution(e)
    assert out.columns == ["degree", "num_nodes"] and rows(out) == []
