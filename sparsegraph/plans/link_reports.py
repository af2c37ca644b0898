"""Reports over the link graph: the ``links`` delivery table and the ``nodes`` table.

A delivery may be stored more than once; rows sharing a ``link_id`` are copies and
count once. Deduplication is one shuffle on ``link_id`` of only the columns a report
needs; every later aggregation is partial on the map side, so the crawler vertex
that sources a large share of all rows is combined per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.operators.components import component_sizes, connected_components
from sparsegraph.operators.cycles import clustering, strong_components
from sparsegraph.operators.degree import degree_histogram, order_counts
from sparsegraph.operators.graph import distinct_arcs, triplets, undirected_pairs, vertices_from_edges
from sparsegraph.operators.propagation import Graph, hop_distances, propagate_labels
from sparsegraph.operators.pregel import pregel
from sparsegraph.plans.reference_sql import bounded_label_ctes
from sparsegraph.sources.tables import read_table


def deliveries(links: DataFrame, *columns: str, present: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``link_id`` with the given columns.

    ``present`` names columns that must not be null. Copies of a delivery are equal
    in every column, so dropping such rows before deduplicating gives the same
    result, and the filter reaches the Parquet scan.
    """
    for name in present:
        links = links.where(F.col(name).isNotNull())
    return links.select("link_id", *columns).dropDuplicates(["link_id"])


def out_degrees(links: DataFrame) -> DataFrame:
    """``(id, degree)``: distinct deliveries per non-null source."""
    d = deliveries(links, "src", present=("src",))
    return d.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def link_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every source vertex of the link graph."""
    return out_degrees(read_table(spark, data_dir, "links"))


def link_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each out-degree, how many source vertices have it."""
    return degree_histogram(out_degrees(read_table(spark, data_dir, "links")))


def link_degree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-aware distribution ``(num_nodes, degree)``: non-null targets per source, the
    null source one vertex of its own, highest degree first."""
    d = deliveries(read_table(spark, data_dir, "links"), "src", "dst")
    per_source = d.groupBy(F.col("src").alias("id")).agg(F.count("dst").alias("degree"))
    return order_counts(degree_histogram(per_source).select("num_nodes", "degree"), "degree", descending=True)


def link_in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each in-degree, how many target vertices have it."""
    d = deliveries(read_table(spark, data_dir, "links"), "dst", present=("dst",))
    return degree_histogram(d.groupBy("dst").agg(F.count("*").alias("degree")))


def link_distinct_neighbor_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree distribution counting each distinct target once (0 when all are null)."""
    links = read_table(spark, data_dir, "links").where(F.col("src").isNotNull())
    per_source = links.groupBy("src").agg(F.countDistinct("dst").alias("degree"))
    return degree_histogram(per_source)


def link_undirected_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree distribution of the simple undirected graph: distinct neighbours either way."""
    pairs = undirected_pairs(read_table(spark, data_dir, "links").select("src", "dst"))
    ends = pairs.select(F.explode(F.array("u", "v")).alias("id"))
    return degree_histogram(ends.groupBy("id").agg(F.count("*").alias("degree")))


def top_out_degree_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` sources with the highest out-degree, ties to the smaller id, ranked 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k merged once, so only k
    rows per partition move; the ranking window then sees at most k rows.
    """
    top = out_degrees(read_table(spark, data_dir, "links")).orderBy(F.desc("degree"), F.asc("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("id"))).cast("bigint")
    return top.select(rank.alias("rank"), "id", "degree")


def degree_distribution_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree distribution split by the kind of the source vertex (null without a node row)."""
    degrees = out_degrees(read_table(spark, data_dir, "links"))
    nodes = read_table(spark, data_dir, "nodes").select(F.col("node_id").alias("id"), "kind")
    with_kind = degrees.join(nodes, "id", "left")
    return with_kind.groupBy("kind", "degree").agg(F.count("*").alias("num_nodes"))


def dangling_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ends without a node row, with their distinct deliveries as source and as target.

    Counts are aggregated per vertex first, so the join with the vertex table sees one
    row per vertex, not one per delivery.
    """
    d = deliveries(read_table(spark, data_dir, "links"), "src", "dst")
    ends = d.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("t")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("t")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("id").isNotNull())
    counts = ends.groupBy("id").agg(F.sum("s").cast("bigint").alias("as_src"), F.sum("t").cast("bigint").alias("as_dst"))
    nodes = read_table(spark, data_dir, "nodes").select(F.col("node_id").alias("id"))
    return counts.join(nodes, "id", "left_anti")


def isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared vertices that no delivery touches, with their kind."""
    ends = vertices_from_edges(read_table(spark, data_dir, "links").select("src", "dst"))
    nodes = read_table(spark, data_dir, "nodes").select("node_id", "kind")
    return nodes.join(ends.withColumnRenamed("id", "node_id"), "node_id", "left_anti")


def edge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per directed edge: distinct deliveries, first and last event time."""
    d = deliveries(read_table(spark, data_dir, "links"), "src", "dst", "created_at", present=("src", "dst"))
    return d.groupBy("src", "dst").agg(
        F.count("*").alias("deliveries"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs ``u < v`` linked in both directions."""
    arcs = distinct_arcs(read_table(spark, data_dir, "links"), drop_self_loops=True)
    forward = arcs.where(F.col("src") < F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    backward = arcs.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("u"), F.col("src").alias("v"))
    return forward.join(backward, ["u", "v"], "left_semi")


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery whose ends both have a node row, with both ends' kind and creation time."""
    d = deliveries(read_table(spark, data_dir, "links"), "src", "dst", present=("src", "dst"))
    nodes = read_table(spark, data_dir, "nodes").select(F.col("node_id").alias("id"), "kind", "created_at")
    t = triplets(nodes, d)
    return t.select(
        F.col("edge.link_id").alias("link_id"),
        F.col("edge.src").alias("src"),
        F.col("edge.dst").alias("dst"),
        F.col("src.kind").alias("src_kind"),
        F.col("src.created_at").alias("src_created_at"),
        F.col("dst.kind").alias("dst_kind"),
        F.col("dst.created_at").alias("dst_created_at"),
    )


def busiest_source(links: DataFrame) -> DataFrame:
    """``(id)``: the source with the most distinct deliveries, ties to the smaller id."""
    return out_degrees(links).orderBy(F.desc("degree"), F.asc("id")).limit(1).select("id")


def hop_distance_from_crawler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest hops from the busiest source to every vertex it reaches along links."""
    links = read_table(spark, data_dir, "links")
    return hop_distances(distinct_arcs(links), busiest_source(links))


def link_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the link graph as sizes per least-id label."""
    arcs = distinct_arcs(read_table(spark, data_dir, "links"))
    return component_sizes(connected_components(arcs))


def link_bounded_components(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Sizes per label after ``rounds`` rounds of minimum-label propagation along links,
    stopping early once a round changes nothing."""
    arcs = distinct_arcs(read_table(spark, data_dir, "links"))
    graph = Graph(vertices_from_edges(arcs), arcs)
    return component_sizes(propagate_labels(graph, rounds=rounds, stop_early=True))


def link_hops_program(spark: SparkSession, data_dir: str, max_supersteps: int = 100_000) -> DataFrame:
    """Hops from the busiest source as a Pregel vertex program over the link graph.

    Every vertex starts unreached (null); the source gets 0 from the initial message;
    an arc offers ``hops + 1`` when that beats the target; a vertex keeps the least.
    Output is ``(id, hops)`` for the vertices reached.
    """
    links = read_table(spark, data_dir, "links")
    arcs = distinct_arcs(links)
    start = busiest_source(links).withColumn("is_start", F.lit(True))
    vertices = vertices_from_edges(arcs).join(start, "id", "left").select(
        "id", F.when(F.col("is_start"), F.lit(0)).cast("bigint").alias("attr")
    )
    result = pregel(
        vertices,
        arcs,
        initial=F.lit(None).cast("bigint"),
        send=lambda s, e, d: F.when(
            s["attr"].isNotNull() & (d["attr"].isNull() | (s["attr"] + 1 < d["attr"])), s["attr"] + 1
        ),
        merge="min",
        update=lambda attr, msg: F.least(attr, msg),
        to_end=True,
        max_supersteps=max_supersteps,
        active="out",
    )
    return result.where(F.col("attr").isNotNull()).select("id", F.col("attr").alias("hops"))


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components of the link graph as sizes per least-id label."""
    return component_sizes(strong_components(read_table(spark, data_dir, "links").select("src", "dst")))


def link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every vertex of the link graph."""
    return clustering(read_table(spark, data_dir, "links").select("src", "dst"))


# Reference SQL (DuckDB) over the tables, used by tests to check the reports.

LINK_CLUSTERING_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM links WHERE src <> dst),
degrees AS (SELECT id, count(*) AS degree FROM (SELECT u AS id FROM e UNION ALL SELECT v FROM e) GROUP BY id),
t AS (SELECT a.u AS x, a.v AS y, b.v AS z FROM e a JOIN e b ON a.v = b.u JOIN e c ON c.u = a.u AND c.v = b.v),
counts AS (SELECT id, count(*) AS n FROM (SELECT unnest([x, y, z]) AS id FROM t) GROUP BY id)
SELECT id, degree, coalesce(n, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(n, 0) / (degree * (degree - 1) / 2) END AS coefficient
FROM degrees LEFT JOIN counts USING (id)
"""

_DELIVERIES = "(SELECT DISTINCT link_id, src, dst, created_at FROM links)"

LINK_OUT_DEGREE_SQL = f"""
SELECT src AS id, count(*) AS degree FROM {_DELIVERIES} d WHERE src IS NOT NULL GROUP BY src
"""

LINK_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS num_nodes FROM ({LINK_OUT_DEGREE_SQL}) o GROUP BY degree
"""

LINK_DEGREE_REPORT_SQL = f"""
SELECT count(*) AS num_nodes, degree
FROM (SELECT src, count(dst) AS degree FROM {_DELIVERIES} d GROUP BY src) o GROUP BY degree
"""

LINK_IN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS num_nodes
FROM (SELECT dst, count(*) AS degree FROM {_DELIVERIES} d WHERE dst IS NOT NULL GROUP BY dst) o
GROUP BY degree
"""

LINK_DISTINCT_NEIGHBOR_DEGREE_DISTRIBUTION_SQL = """
SELECT degree, count(*) AS num_nodes
FROM (SELECT src, count(DISTINCT dst) AS degree FROM links WHERE src IS NOT NULL GROUP BY src) o
GROUP BY degree
"""

LINK_UNDIRECTED_DEGREE_DISTRIBUTION_SQL = """
WITH pairs AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
), ends AS (SELECT u AS id FROM pairs UNION ALL SELECT v FROM pairs)
SELECT degree, count(*) AS num_nodes FROM (SELECT id, count(*) AS degree FROM ends GROUP BY id) d
GROUP BY degree
"""

TOP_OUT_DEGREE_VERTICES_SQL = f"""
SELECT row_number() OVER (ORDER BY degree DESC, id) AS rank, id, degree
FROM ({LINK_OUT_DEGREE_SQL}) o ORDER BY degree DESC, id LIMIT 100
"""

DEGREE_DISTRIBUTION_BY_KIND_SQL = f"""
SELECT n.kind, o.degree, count(*) AS num_nodes
FROM ({LINK_OUT_DEGREE_SQL}) o LEFT JOIN nodes n ON n.node_id = o.id
GROUP BY n.kind, o.degree
"""

DANGLING_ENDPOINTS_SQL = f"""
WITH d AS {_DELIVERIES},
ends AS (
  SELECT src AS id, 1 AS s, 0 AS t FROM d WHERE src IS NOT NULL
  UNION ALL SELECT dst, 0, 1 FROM d WHERE dst IS NOT NULL
)
SELECT id, sum(s)::BIGINT AS as_src, sum(t)::BIGINT AS as_dst FROM ends
WHERE id NOT IN (SELECT node_id FROM nodes)
GROUP BY id
"""

ISOLATED_NODES_SQL = """
SELECT node_id, kind FROM nodes n
WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.src = n.node_id)
  AND NOT EXISTS (SELECT 1 FROM links l WHERE l.dst = n.node_id)
"""

EDGE_SUMMARY_SQL = f"""
SELECT src, dst, count(*) AS deliveries, min(created_at) AS first_created, max(created_at) AS last_created
FROM {_DELIVERIES} d WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""

RECIPROCAL_PAIRS_SQL = """
SELECT DISTINCT a.src AS u, a.dst AS v FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

EDGE_TRIPLETS_SQL = f"""
SELECT d.link_id, d.src, d.dst, s.kind AS src_kind, s.created_at AS src_created_at,
       t.kind AS dst_kind, t.created_at AS dst_created_at
FROM {_DELIVERIES} d JOIN nodes s ON s.node_id = d.src JOIN nodes t ON t.node_id = d.dst
"""

HOP_DISTANCE_FROM_CRAWLER_SQL = f"""
WITH RECURSIVE arcs AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
start AS (
  SELECT src AS id FROM {_DELIVERIES} d WHERE src IS NOT NULL GROUP BY src
  ORDER BY count(*) DESC, src LIMIT 1
),
bfs(id, hops) AS (
  SELECT id, 0 FROM start
  UNION
  SELECT a.dst, b.hops + 1 FROM bfs b JOIN arcs a ON a.src = b.id WHERE b.hops < 40
)
SELECT id, min(hops) AS hops FROM bfs GROUP BY id
"""

LINK_BOUNDED_COMPONENTS_SQL = f"""
WITH arcs AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs),
{bounded_label_ctes(5, "vertices", "arcs")}
SELECT label, count(*) AS size FROM lab5 GROUP BY label
"""
