"""Exact nearest neighbours by inner product, with a pivot table to skip candidates.

Distances of every vector to a fixed set of pivots are computed once. By the triangle
inequality the largest difference between the pivot distances of a query and a
candidate bounds their own distance from below. Candidates are scored in the order of
that bound, and a search ends where no later one can reach the results found so far.

The largest inner product is turned into the smallest distance by one more coordinate
that gives all candidates the same length. Scores are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.session import cut_lineage
from sparsegraph.sources.tables import read_table

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def search_block(queries: pa.Table, candidates: pa.Table, k: int, longest: float, step: int = 256) -> pa.Table:
    """The ``k`` best candidates of one block for each of one block of queries."""
    found_q, found_v, found_s = [], [], []
    if queries.num_rows and candidates.num_rows:
        ids, x, far = candidates["vec_id"].to_numpy(), _matrix(candidates["x"], np.int64), _matrix(candidates["pivots"], np.float64)
        # Float products of whole numbers are exact, and faster, below 2 ** 53.
        top = max(np.abs(x).max(initial=0), 1)
        qx, q_far = _matrix(queries["x"], np.int64), _matrix(queries["q_pivots"], np.float64)
        exact = float(top) * max(float(np.abs(qx).max(initial=0)), 1.0) * x.shape[1] < 2**53
        x, qx = (x.astype(np.float64), qx.astype(np.float64)) if exact else (x, qx)
        for q, query_id in enumerate(queries["vec_id"].to_numpy()):
            bound = np.abs(far - q_far[q]).max(axis=1)
            # An inner product is at most half of what the distance leaves; a little more for rounding.
            norm = float(np.square(qx[q].astype(np.float64)).sum())
            most = (norm + longest - np.square(np.maximum(bound * (1 - 1e-9) - 1e-6, 0))) / 2 + 1
            order = np.argsort(-most, kind="stable")
            best_s, best_v = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for start in range(0, len(order), step):
                at = order[start : start + step]
                if len(best_s) == k and most[at[0]] < best_s[-1]:
                    break
                at = at[ids[at] != query_id]
                scores, vectors = np.r_[best_s, (x[at] @ qx[q]).astype(np.int64)], np.r_[best_v, ids[at]]
                best = np.lexsort((vectors, -scores))[:k]
                best_s, best_v = scores[best], vectors[best]
            found_q.append(np.full(len(best_s), query_id))
            found_v.append(best_v)
            found_s.append(best_s)
    joined = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (found_q, found_v, found_s)]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), joined)})


def nearest_by_product(
    vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 48, block: int = 5_000, query_block: int = 2_000
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of highest inner product per query.

    ``vectors`` has ``vec_id`` and ``x``, whole numbers. Queries are the rows where ``is_query``
    holds; a query's own id is no candidate; ties go to the smaller id. Vectors that are null
    take no part, and missing last components count as 0. An id that occurs twice counts
    twice. An empty table gives no rows.

    Queries meet candidates in blocks of bounded size, one task per pair of blocks; each
    gives ``k`` rows per query, from which the best are kept.
    """
    spark = vectors.sparkSession
    rows = vectors.where("x is not null").select("vec_id", "x", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    norm = F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    n, n_queries, width, longest = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1)), F.max(F.size("x")), F.max(norm)).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(max(width, 1)) - F.size("x")))
    rows = rows.withColumn("x", padded)
    at = np.array([r["x"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()], np.float64)
    at = np.c_[at, np.sqrt(np.maximum(longest - np.square(at).sum(axis=1), 0))]

    def measured(batches):
        """Distances to the pivots, as a candidate and (``q_pivots``) as a query, which has no length to fill."""
        for b in batches:
            x = _matrix(b.column("x"), np.float64) if b.num_rows else np.zeros((0, at.shape[1] - 1))
            own = np.square(x).sum(axis=1)
            near = own[:, None] + np.square(at).sum(axis=1) - 2 * x @ at[:, :-1].T
            fill = np.sqrt(np.maximum(longest - own, 0))
            both = near + np.square(fill)[:, None] - 2 * fill[:, None] * at[:, -1], near
            lists = [pa.array(list(np.sqrt(np.maximum(d, 0))), pa.list_(pa.float64())) for d in both]
            yield pa.RecordBatch.from_arrays([*b.columns, *lists], [*b.schema.names, "pivots", "q_pivots"])

    table = cut_lineage(rows.mapInArrow(measured, "vec_id bigint, x array<bigint>, is_query boolean, pivots array<double>, q_pivots array<double>"))
    blocks, query_blocks = -(-n // block), -(-n_queries // query_block)
    spread = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    candidates = table.select("vec_id", "x", "pivots", spread(blocks, 1).alias("block"), every(query_blocks).alias("query_block"))
    queries = table.where("is_query").select("vec_id", "x", "q_pivots", spread(query_blocks, 2).alias("query_block"), every(blocks).alias("block"))
    pair = ["block", "query_block"]
    found = queries.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInArrow(lambda q, c: search_block(q, c, k, longest), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one, on vectors scaled to whole
    numbers by 1024. Embeddings with null or non-finite components take no part."""
    scaled = F.transform("embedding", lambda v: F.floor(F.lit(1024.0) * v.cast("double")))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(finite, scaled).alias("x"))
    return nearest_by_product(vectors, F.col("vec_id") % 100 == 0)
