"""Jobs that go on from stored state: fewer rounds, late deliveries, programs cut short."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparsegraph.operators.pregel import pregel
from sparsegraph.operators.propagation import Graph, propagate_labels
from sparsegraph.plans import link_io_jobs
from sparsegraph.plans.component_jobs import run_component_report_converged
from sparsegraph.plans.matrix_jobs import staged_product


def _chain(spark, n):
    return spark.range(n), spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))


def test_a_stage_with_more_rounds_serves_fewer(spark, scratch):
    graph = Graph(*_chain(spark, 8))
    propagate_labels(graph, rounds=3, stage=f"{scratch}/labels")
    two = {r["id"]: r["label"] for r in propagate_labels(graph, rounds=2, stage=f"{scratch}/labels").collect()}
    assert two == {i: max(0, i - 2) for i in range(8)}


def test_a_merged_day_gains_late_deliveries(spark, scratch):
    rows = spark.range(6).selectExpr("id AS link_id", "id AS src", "id AS dst", "timestamp_ntz'2026-03-02 01:00:00' AS created_at", "timestamp_ntz'2026-03-02 02:00:00' AS ingested_at")
    table = f"{scratch}/links"
    assert link_io_jobs.merge_day(rows.where("link_id < 4"), table, "2026-03-02")
    assert link_io_jobs.merge_day(rows, table, "2026-03-02")
    assert not link_io_jobs.merge_day(rows, table, "2026-03-02")
    assert sorted(r["link_id"] for r in link_io_jobs.read_merged(spark, table).collect()) == list(range(6))


def test_a_program_that_must_end_raises_at_its_limit(spark):
    vertices, arcs = _chain(spark, 5)
    start = vertices.select("id", F.when(F.col("id") == 0, F.lit(0)).cast("bigint").alias("attr"))
    hops = lambda most: pregel(
        start, arcs, initial=F.lit(None).cast("bigint"), send=lambda s, e, d: F.when(s["attr"].isNotNull() & d["attr"].isNull(), s["attr"] + 1),
        merge="min", update=lambda attr, message: F.least(attr, message), max_supersteps=most, to_end=True,
    )
    with pytest.raises(RuntimeError):
        hops(2)
    assert {r["id"]: r["attr"] for r in hops(10).collect()} == {i: i for i in range(5)}


def test_a_stage_of_other_input_is_refused(spark, scratch):
    lines = lambda name, rows: spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    lines("one", ["1,2", "2,1", "5"])
    lines("two", ["1,2", "2,1", "5,6"])
    report = lambda name: run_component_report_converged(spark, f"{scratch}/{name}", f"{scratch}/stage", f"{scratch}/out")
    want = [(1, 2), (5, 1)]
    assert sorted(map(tuple, report("one").collect())) == sorted(map(tuple, report("one").collect())) == want
    with pytest.raises(ValueError, match="other input"):
        report("two")

    m = spark.createDataFrame([(0, 0, 2.0)], "i bigint, j bigint, v double")
    assert staged_product(m, m, f"{scratch}/product").first()["v"] == 4.0
    with pytest.raises(ValueError, match="other input"):
        staged_product(m, m.unionByName(m), f"{scratch}/product")


def test_rounds_write_only_what_changes(spark, scratch):
    vertices, arcs = _chain(spark, 40)
    settled = spark.range(1000, 21_000)
    graph = Graph(vertices.unionByName(settled), arcs)
    labels = propagate_labels(graph, rounds=None, stage=f"{scratch}/labels")
    assert {r["id"]: r["label"] for r in labels.where("id < 1000").collect()} == dict.fromkeys(range(40), 0)
    rounds = {r["round"]: r["count"] for r in spark.read.parquet(f"{scratch}/labels").groupBy("round").count().collect()}
    assert rounds[0] == 20_040 and all(rounds[k] == 40 - k for k in range(1, 40)) and len(rounds) == 40


def test_a_superstep_costs_what_it_changes(spark):
    # A chain of 30 hops beside a large graph that is settled from the start.
    vertices, arcs = _chain(spark, 31)
    rest = spark.range(1000, 31_000)
    start = vertices.unionByName(rest).select("id", F.when(F.col("id") == 0, F.lit(0)).cast("bigint").alias("attr"))
    links = arcs.unionByName(rest.select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    found = pregel(
        start, links, initial=F.lit(None).cast("bigint"), send=lambda s, e, d: F.when(s["attr"].isNotNull() & d["attr"].isNull(), s["attr"] + 1),
        merge="min", update=lambda attr, message: F.coalesce(F.least(attr, message), attr), max_supersteps=40, to_end=True,
    )
    assert {r["id"]: r["attr"] for r in found.where("attr is not null").collect()} == {i: i for i in range(31)}
    assert found.count() == 30_031
