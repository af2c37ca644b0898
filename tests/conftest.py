"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB
comparison helper."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparsegraph-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sparsegraph-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def large_tables(spark):
    """Plans as for large tables: joins shuffle both sides, and shuffles keep all their partitions."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sparsegraph-case-")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        return (2, 0) if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    return (1, v)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_key(v) for v in r) for r in rows)


def assert_same_rows(got, want) -> None:
    a, b = normalized(got), normalized(want)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x != y:
                if isinstance(x[1], float) and isinstance(y[1], float):
                    assert math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-6), (ra, rb)
                else:
                    raise AssertionError(f"{ra} != {rb}")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_per_task(df) -> list[int]:
    """How many rows of ``df`` each task made, for tasks that made any."""
    return [r["count"] for r in df.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
