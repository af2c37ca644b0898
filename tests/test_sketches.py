"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

from conftest import rows
from pyspark.sql import functions as F

from sparsegraph.plans import sketch_reports


def links(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "links.parquet"))


def test_distinct_neighbors(spark, mid_dir):
    got = dict(rows(sketch_reports.approx_distinct_neighbors(spark, mid_dir)))
    exact = dict(rows(
        links(spark, mid_dir).where("src is not null and dst is not null")
        .groupBy("src").agg(F.countDistinct("dst"))
    ))
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_degree_quantiles(spark, mid_dir):
    got = dict(rows(sketch_reports.approx_degree_quantiles(spark, mid_dir)))
    degrees = sorted(r[0] for r in rows(
        links(spark, mid_dir).dropDuplicates(["link_id"]).where("src is not null").groupBy("src").count().select("count")
    ))
    n = len(degrees)
    for q in sketch_reports.DEGREE_QUANTILES:
        target = math.ceil(q * n)
        allowed = {degrees[p - 1] for p in range(max(1, target - int(0.01 * n)), min(n, target + int(0.01 * n)) + 1)}
        assert got[q] in allowed


def test_vertex_count(spark, mid_dir):
    got = rows(sketch_reports.approx_vertex_count(spark, mid_dir))[0][0]
    l = links(spark, mid_dir)
    exact = l.select(F.explode(F.array("src", "dst")).alias("v")).where("v is not null").distinct().count()
    assert abs(got - exact) <= 0.02 * exact


def test_heavy_sources(spark, mid_dir):
    got = dict(rows(sketch_reports.approx_heavy_sources(spark, mid_dir)))
    d = links(spark, mid_dir).dropDuplicates(["link_id"]).where("src is not null")
    total = d.count()
    share = {k: v / total for k, v in rows(d.groupBy("src").count())}
    assert {k for k, s in share.items() if s >= 0.01} <= got.keys()
    assert all(share[k] >= 0.005 and abs(got[k] - share[k]) <= 0.001 for k in got)
