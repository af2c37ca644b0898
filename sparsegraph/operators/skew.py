"""Equi-joins that spread heavy keys over many tasks.

A key that holds a large share of the rows sends all of them, and all the pairs they
make, to one task. Two joins avoid that; both give exactly the rows of the plain join.

* ``lookup_join`` is for a right side with one row per key. The rows of the right side that
  heavy keys need are few, so they are broadcast and the left rows of those keys stay where
  they are. All other rows are shuffled as usual.
* ``grid_join`` is for keys with many rows on both sides. The pairs of a heavy key form a
  rectangle, which is cut into tiles of bounded size: each left row goes to one row of tiles,
  each right row to one column of tiles. There are as many tasks as the pairs need, so what a
  task makes, and an aggregation right after the join holds in memory, doesn't grow with the input.

Only the largest ``most`` heavy keys are treated so, which bounds what is broadcast. At most
``most`` keys can each hold more than one part in ``most`` of the rows or pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task holds about so many groups of an aggregation in memory.
GROUPS_A_TASK = 1_000_000


def hot_keys(left: DataFrame, key: str, min_rows: int = 100_000, most: int = 1000) -> DataFrame:
    """``(key)``: the at most ``most`` keys with the most rows, among those with at
    least ``min_rows``. Per-key counts are partial aggregates and the top keys come
    from a per-partition top-k, so the list is bounded whatever the data size."""
    counts = left.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_rows)
    return counts.orderBy(F.desc("_n")).limit(most).select(key)


def lookup_join(left: DataFrame, right: DataFrame, key: str, hot: list | None = None,
                min_rows: int = 100_000, most: int = 1000) -> DataFrame:
    """Inner join of ``left`` with the one row that ``right`` has for each ``key``.

    ``hot`` may list heavy keys found earlier, for a left side that is joined many times;
    otherwise they are found from ``left``.
    """
    if hot is None:
        hot = [r[0] for r in hot_keys(left, key, min_rows, most).collect()]
    if not hot:
        return left.join(right, key)
    is_hot = F.col(key).isin(list(hot))
    stay = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key)
    return stay.unionByName(left.where(~is_hot).join(right.where(~is_hot), key))


def _pairs_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``(key, _l, _r, _pairs)``: rows on each side and the pairs they make."""
    counts = left.groupBy(key).agg(F.count("*").alias("_l")).join(right.groupBy(key).agg(F.count("*").alias("_r")), key)
    return counts.withColumn("_pairs", F.col("_l").cast("double") * F.col("_r"))


def count_pairs(left: DataFrame, right: DataFrame, key: str) -> float:
    """How many rows the inner join of ``left`` and ``right`` on ``key`` has."""
    return _pairs_by_key(left, right, key).agg(F.sum("_pairs")).first()[0] or 0.0


def spread_groups(rows: DataFrame, most: float, *keys: str) -> DataFrame:
    """``rows`` ready to be grouped by ``keys``, which make about ``most`` groups at most.

    Where Spark's shuffle partitions would get more than ``GROUPS_A_TASK`` each, there are as many tasks as the groups
    need. Otherwise nothing changes, and Spark combines rows before it shuffles them.
    """
    tasks = math.ceil(most / GROUPS_A_TASK)
    return rows.repartition(tasks, *keys) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def heavy_grids(left: DataFrame, right: DataFrame, key: str, side: int = 10_000, most: int = 1000) -> DataFrame:
    """``(key, _down, _across)``: the keys that make more than ``side * side`` pairs, at most the
    ``most`` with the most pairs, and into how many tiles of that size their pairs are cut each way."""
    top = _pairs_by_key(left, right, key).where(F.col("_pairs") > float(side) ** 2).orderBy(F.desc("_pairs")).limit(most)
    return top.select(key, F.ceil(F.col("_l") / side).alias("_down"), F.ceil(F.col("_r") / side).alias("_across"))


def grid_join(left: DataFrame, right: DataFrame, key: str, side: int = 1000, most: int = 1000,
              pairs: float | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``, with the pairs of heavy keys cut into tiles.

    A tile has about ``side`` rows from each side, and a task about two tiles. Copying rows to all their
    tiles makes about ``2 / side`` rows for every pair of the join, so it never dominates. ``pairs`` may give their number, if it is known.
    """
    grids = F.broadcast(heavy_grids(left, right, key, side, most))
    pairs = count_pairs(left, right, key) if pairs is None else pairs
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / (2 * side**2)))

    def placed(rows: DataFrame, own: str, other: str, own_tile: str, other_tile: str) -> DataFrame:
        tile = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1))).alias(own_tile)
        tiles = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)
        return rows.join(grids, key, "left").select(*rows.columns, tile, F.explode(tiles).alias(other_tile))

    down, across = placed(left, "_down", "_across", "_x", "_y"), placed(right, "_across", "_down", "_y", "_x")
    if pairs > 2 * side**2:
        down, across = (rows.repartition(tasks, key, "_x", "_y") for rows in (down, across))
    return down.join(across, [key, "_x", "_y"]).drop("_x", "_y")
