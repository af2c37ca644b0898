"""Approximate statistics of the link graph from mergeable sketches.

Every aggregate here is computed partially per task and merged, so its memory is
bounded by the sketch size, not by the data: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """``(key, estimate)``: HyperLogLog++ estimate of distinct non-null ``value`` per key."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value)``: one row per requested quantile; the rank error is about
    ``n / accuracy``."""
    arr = F.percentile_approx(value, qs, accuracy)
    pairs = df.agg(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), arr.alias("v")).alias("p"))
    return pairs.select(F.explode("p").alias("p")).select(F.col("p.q").alias("q"), F.col("p.v").alias(value))


def approx_distinct(df: DataFrame, value: str, rsd: float = 0.005) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct non-null ``value``."""
    return df.agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))
