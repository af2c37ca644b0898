"""Component jobs and reports over adjacency-list text.

Input lines are read strictly (a file with one bad line is rejected whole); the
good lines give arcs from each id to each listed neighbour, pooled over all lines
of an id. Reports either propagate minimum labels for a fixed number of rounds,
under one of three vertex policies, or compute true components with the
large-star/small-star rounds of ``operators.components``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparsegraph.functions import formatting
from sparsegraph.operators.components import component_sizes, connected_components, membership
from sparsegraph.operators.graph import adjacency_to_edges, attach_labels, symmetric_arcs, undirected_pairs
from sparsegraph.operators.pregel import min_label_program
from sparsegraph.operators.propagation import (
    Graph,
    hop_distances,
    label_counts_by_round,
    policy_graph,
    propagate_labels,
)
from sparsegraph.operators.skew import lookup_join
from sparsegraph.plans.reference_sql import bounded_label_ctes
from sparsegraph.session import claim_stage, store_state
from sparsegraph.sources.sinks import write_lines, write_text
from sparsegraph.sources.tables import read_table
from sparsegraph.sources.text import adjacency_lines, pooled_adjacency, read_text_lines
from sparsegraph.sources.text_sql import ACCEPTED_ADJACENCY_SQL


@dataclass(frozen=True)
class AdjacencyInput:
    """Parsed adjacency text: good lines of accepted files, declared ids, arcs, rejections."""

    rows: DataFrame
    declared: DataFrame
    arcs: DataFrame
    rejected: DataFrame

    def graph(self, policy: str = "all") -> Graph:
        return policy_graph(self.declared, self.arcs, policy)


def adjacency_input(lines: DataFrame) -> AdjacencyInput:
    """Read adjacency lines strictly and derive declared ids and distinct arcs."""
    checked = adjacency_lines(lines)
    rows = checked.rows.select("id", "neighbors")
    declared = rows.select("id").distinct()
    arcs = adjacency_to_edges(rows).distinct()
    return AdjacencyInput(rows, declared, arcs, checked.rejected)


def _table_input(spark: SparkSession, data_dir: str) -> AdjacencyInput:
    return adjacency_input(read_table(spark, data_dir, "adjacency_lines"))


# Building blocks shared by reports and jobs.


def bounded_labels(inp: AdjacencyInput, policy: str = "all", rounds: int = 5, stop_early: bool = False,
                   stage: str | None = None) -> DataFrame:
    """``(id, label)`` after ``rounds`` rounds of propagation under a vertex policy."""
    return propagate_labels(inp.graph(policy), rounds=rounds, stop_early=stop_early, stage=stage)


def converged_labels(inp: AdjacencyInput, stage: str | None = None) -> DataFrame:
    """``(id, label)``: true components of all ids and neighbours, arcs read both ways."""
    graph = inp.graph("all")
    return connected_components(graph.arcs, graph.vertices, stage=stage)


def component_report_of_adjacency(adjacency: DataFrame, rounds: int | None = 5,
                                  vertices: str = "all") -> DataFrame:
    """``(label, size)`` of a typed adjacency table ``(id, neighbors)``, ordered by label.

    ``rounds`` rounds of propagation under the ``vertices`` policy, or, with
    ``rounds=None``, the true connected components of all ids and neighbours.
    """
    declared = adjacency.select("id").distinct()
    arcs = adjacency_to_edges(adjacency).distinct()
    graph = policy_graph(declared, arcs, vertices if rounds is not None else "all")
    if rounds is None:
        labels = connected_components(graph.arcs, graph.vertices)
    else:
        labels = propagate_labels(graph, rounds=rounds)
    return component_sizes(labels).orderBy("label")


# Reports over the adjacency_lines table.


def component_report(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Sizes per label after five rounds; every id and neighbour is a vertex."""
    return component_sizes(bounded_labels(_table_input(spark, data_dir), "all", rounds))


def component_report_declared(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Sizes per label after five rounds over ids that have a line of their own."""
    return component_sizes(bounded_labels(_table_input(spark, data_dir), "declared", rounds))


def component_report_endpoints(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Sizes per label after five rounds over ids that touch an arc, stopping early."""
    return component_sizes(bounded_labels(_table_input(spark, data_dir), "endpoints", rounds, stop_early=True))


def component_report_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes per least-id label of the true connected components."""
    return component_sizes(converged_labels(_table_input(spark, data_dir)))


def component_labels_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex label after five rounds of propagation, every id and neighbour a vertex."""
    return bounded_labels(_table_input(spark, data_dir), "all", 5)


def component_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex component label and component size."""
    return membership(converged_labels(_table_input(spark, data_dir)))


def labelled_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjacency lists of all declared ids with the label of their component, so that later jobs can
    work on components one by one without joining the graph with its labels again."""
    inp = _table_input(spark, data_dir)
    return attach_labels(pooled_adjacency(inp.rows), converged_labels(inp))


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many components have each size."""
    sizes = component_sizes(converged_labels(_table_input(spark, data_dir)))
    return sizes.groupBy("size").agg(F.count("*").alias("components"))


def largest_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest components, ties to the smaller label, ranked 1..k."""
    sizes = component_sizes(converged_labels(_table_input(spark, data_dir)))
    top = sizes.orderBy(F.desc("size"), F.asc("label")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("size"), F.asc("label"))).cast("bigint")
    return top.select(rank.alias("rank"), "label", "size")


def unsettled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose five-round label differs from their true component label."""
    inp = _table_input(spark, data_dir)
    bounded = bounded_labels(inp, "all", 5).withColumnRenamed("label", "bounded_label")
    true = converged_labels(inp)
    return bounded.join(true, "id").where(F.col("bounded_label") != F.col("label")).select(
        "id", "bounded_label", "label"
    )


def component_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: size and the greatest distance (arcs taken either way) from its
    least id to a member. One breadth-first search starts from every component's least
    id at once; components are disjoint, so each vertex is reached from its own."""
    inp = _table_input(spark, data_dir)
    labels = converged_labels(inp)
    roots = labels.where(F.col("id") == F.col("label")).select("id")
    hops = hop_distances(symmetric_arcs(inp.arcs), roots, both_ways=True)
    return labels.join(hops, "id").groupBy("label").agg(
        F.count("*").alias("size"), F.max("hops").alias("depth")
    )


def component_diameter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds on every component's undirected diameter, from two breadth-first searches.

    The first starts at each component's least id. The second starts at the vertex that is
    furthest from it, whose greatest distance is a lower bound."""
    inp = _table_input(spark, data_dir)
    labels = store_state(converged_labels(inp))
    arcs = store_state(symmetric_arcs(inp.arcs))
    first = labels.join(hop_distances(arcs, labels.where("id = label").select("id"), both_ways=True), "id")
    depths = store_state(first.groupBy("label").agg(
        F.count("*").alias("size"), F.max("hops").alias("depth"),
        F.max_by("id", F.struct("hops", -F.col("id").cast("decimal(20,0)"))).alias("furthest"),
    ))
    second = labels.join(hop_distances(arcs, depths.select(F.col("furthest").alias("id")), both_ways=True), "id")
    lower = second.groupBy("label").agg(F.max("hops").alias("lower"))
    return depths.join(lower, "label").select(
        "label", "size", "lower", F.least(2 * F.col("depth"), F.col("size") - 1).alias("upper")
    )


def directed_reach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagation to the fixed point along arcs as listed: the least id reaching each vertex."""
    return propagate_labels(_table_input(spark, data_dir).graph("all"), rounds=None, shortcut=True)


def component_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex count and distinct undirected edge count of every component."""
    inp = _table_input(spark, data_dir)
    labels = converged_labels(inp)
    pairs = undirected_pairs(inp.arcs)
    edges = lookup_join(pairs, labels.withColumnRenamed("id", "u"), "u").groupBy("label").agg(
        F.count("*").alias("edges")
    )
    return component_sizes(labels).join(edges, "label", "left").select(
        "label", F.col("size").alias("vertices"), F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )


def adjacency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids declared with no neighbours on any line, and neighbours never declared."""
    inp = _table_input(spark, data_dir)
    lonely = (
        inp.rows.groupBy("id").agg(F.max(F.size("neighbors")).alias("most"))
        .where(F.col("most") == 0)
        .select("id", F.lit("no_neighbours").alias("gap"))
    )
    undeclared = (
        inp.arcs.select(F.col("dst").alias("id")).distinct()
        .join(inp.declared, "id", "left_anti")
        .select("id", F.lit("undeclared").alias("gap"))
    )
    return lonely.unionByName(undeclared)


def one_way_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs listed from one end only, although the other end has a line of its own."""
    inp = _table_input(spark, data_dir)
    arcs = inp.arcs.where(F.col("src") != F.col("dst"))
    to_declared = arcs.join(inp.declared.withColumnRenamed("id", "dst"), "dst", "left_semi")
    reverse = inp.arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return to_declared.join(reverse, ["src", "dst"], "left_anti").select("src", "dst")


def pregel_min_label(spark: SparkSession, data_dir: str, max_supersteps: int = 5) -> DataFrame:
    """Minimum-label vertex program for at most five supersteps over arc endpoints."""
    graph = _table_input(spark, data_dir).graph("endpoints")
    return min_label_program(graph.vertices, graph.arcs, max_supersteps)


def vertex_policy_comparison(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Five-round labels under the three vertex policies side by side, null outside a policy."""
    inp = _table_input(spark, data_dir)
    per_policy = [
        bounded_labels(inp, policy, rounds).withColumnRenamed("label", f"label_{policy}")
        for policy in ("all", "declared", "endpoints")
    ]
    joined = per_policy[0].join(per_policy[1], "id", "full_outer").join(per_policy[2], "id", "full_outer")
    return joined.select("id", "label_all", "label_declared", "label_endpoints")


def label_count_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels after k rounds of propagation, k = 0..10."""
    return label_counts_by_round(_table_input(spark, data_dir).graph("all"), 10)


def adjacency_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed adjacency ``(id, neighbors)``: every declared id with its pooled, sorted neighbours."""
    return pooled_adjacency(_table_input(spark, data_dir).rows)


def mutual_adjacency(inp: AdjacencyInput) -> DataFrame:
    """``(id, neighbors)``: every vertex once, with all ids it has an arc to or from, ascending."""
    back = inp.arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    arcs = inp.arcs.unionByName(back).unionByName(inp.declared.select(F.col("id").alias("src"), F.lit(None).alias("dst")))
    return arcs.distinct().groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))


def adjacency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjacency lists with every edge listed from both ends and one row per vertex."""
    return mutual_adjacency(_table_input(spark, data_dir))


# Batch entry points over text folders.


def _read(spark: SparkSession, input_path: str) -> AdjacencyInput:
    return adjacency_input(read_text_lines(spark, input_path))


def _write_rejected(inp: AdjacencyInput, output_path: str) -> None:
    inp.rejected.write.mode("overwrite").json(output_path.rstrip("/") + "_rejected")


def run_component_report(spark: SparkSession, input_path: str, stage_path: str, output_path: str,
                         rounds: int = 5) -> DataFrame:
    """Five-round report, every id and neighbour a vertex. Labels are saved under
    ``stage_path`` after every round and a rerun resumes after the last saved round, or fails
    if the input is another one; writes ``label<TAB>size`` lines in ascending label and the rejected files."""
    inp = _read(spark, input_path)
    _write_rejected(inp, output_path)
    claim_stage(stage_path, inp.rows)
    sizes = component_sizes(bounded_labels(inp, "all", rounds, stage=stage_path))
    write_text(sizes, output_path, formatting.COMPONENT_TAB, order=["label"])
    return sizes


def run_component_report_declared(spark: SparkSession, input_path: str, output_path: str,
                                  rounds: int = 5) -> DataFrame:
    """Five-round report over declared ids; writes ``(label,size)`` lines in ascending label."""
    inp = _read(spark, input_path)
    _write_rejected(inp, output_path)
    sizes = component_sizes(bounded_labels(inp, "declared", rounds))
    write_text(sizes, output_path, formatting.COMPONENT_TUPLE, order=["label"])
    return sizes


def run_component_report_endpoints(spark: SparkSession, input_path: str, output_path: str,
                                   rounds: int = 5) -> DataFrame:
    """Five-round report over arc ends, stopping early; writes ``label size`` lines."""
    inp = _read(spark, input_path)
    _write_rejected(inp, output_path)
    sizes = component_sizes(bounded_labels(inp, "endpoints", rounds, stop_early=True))
    write_text(sizes, output_path, formatting.COMPONENT_SPACE, order=["label"])
    return sizes


def run_component_report_converged(spark: SparkSession, input_path: str, stage_path: str,
                                   output_path: str) -> DataFrame:
    """True components; the edge state is saved under ``stage_path`` after every round
    and a rerun resumes from it, or fails if the input is another one; fails rather than return partial labels; writes
    ``label<TAB>size`` lines in ascending label."""
    inp = _read(spark, input_path)
    _write_rejected(inp, output_path)
    claim_stage(stage_path, inp.rows)
    sizes = component_sizes(converged_labels(inp, stage=stage_path))
    write_text(sizes, output_path, formatting.COMPONENT_TAB, order=["label"])
    return sizes


def run_adjacency_import(spark: SparkSession, input_path: str, table_path: str, report_path: str) -> DataFrame:
    """Load adjacency text into a typed ``(id, neighbors)`` table at ``table_path``
    (replaced on rerun) and write the rejected files to ``report_path``."""
    inp = _read(spark, input_path)
    pooled_adjacency(inp.rows).write.mode("overwrite").parquet(table_path)
    inp.rejected.write.mode("overwrite").json(report_path)
    return spark.read.parquet(table_path)


def run_adjacency_repair(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Rewrite adjacency text so that every edge is listed from both ends and every vertex
    has one line ``id,n1,n2,...``; replaces what an earlier run wrote to ``output_path``."""
    inp = _read(spark, input_path)
    _write_rejected(inp, output_path)
    repaired = mutual_adjacency(inp)
    write_lines(repaired.select(F.concat_ws(",", F.col("id").cast("string"), F.col("neighbors").cast("array<string>"))), output_path)
    return repaired


# Reference SQL (DuckDB), used by tests to check the reports.

ADJACENCY_REPAIR_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL},
listed AS (SELECT id, unnest(nbrs) AS other FROM adj_rows),
ends AS (SELECT id, other FROM listed UNION SELECT other, id FROM listed UNION SELECT id, NULL FROM adj_rows)
SELECT id, coalesce(list_sort(list(other) FILTER (other IS NOT NULL)), []) AS neighbors FROM ends GROUP BY id
"""

_ALL = f"""
{ACCEPTED_ADJACENCY_SQL},
{bounded_label_ctes(5, "vertices", "arcs")}"""

COMPONENT_LABELS_BOUNDED_SQL = f"WITH {_ALL}\nSELECT id, label FROM lab5"

COMPONENT_REPORT_SQL = f"WITH {_ALL}\nSELECT label, count(*) AS size FROM lab5 GROUP BY label"

COMPONENT_REPORT_DECLARED_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL},
darcs AS (SELECT src, dst FROM arcs WHERE dst IN (SELECT id FROM declared)),
{bounded_label_ctes(5, "declared", "darcs")}
SELECT label, count(*) AS size FROM lab5 GROUP BY label
"""

COMPONENT_REPORT_ENDPOINTS_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL},
ends AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs),
{bounded_label_ctes(5, "ends", "arcs")}
SELECT label, count(*) AS size FROM lab5 GROUP BY label
"""

# Converged labels by enumerating, per vertex, every vertex it is joined to:
# quadratic in component size, which the test tables keep small.
_CONVERGED = f"""
WITH RECURSIVE {ACCEPTED_ADJACENCY_SQL},
sym AS (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs),
reach(id, origin) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT s.dst, r.origin FROM reach r JOIN sym s ON s.src = r.id
),
labels AS (SELECT id, min(origin) AS label FROM reach GROUP BY id),
sizes AS (SELECT label, count(*) AS size FROM labels GROUP BY label)"""

COMPONENT_REPORT_CONVERGED_SQL = f"{_CONVERGED}\nSELECT label, size FROM sizes"

COMPONENT_MEMBERSHIP_SQL = f"{_CONVERGED}\nSELECT id, label, size FROM labels JOIN sizes USING (label)"

LABELLED_ADJACENCY_SQL = f"""{_CONVERGED},
lists AS (SELECT id, list_sort(list_distinct(flatten(list(nbrs)))) AS neighbors FROM adj_rows GROUP BY id)
SELECT id, label, neighbors FROM lists JOIN labels USING (id)
"""

COMPONENT_SIZE_HISTOGRAM_SQL = f"{_CONVERGED}\nSELECT size, count(*) AS components FROM sizes GROUP BY size"

LARGEST_COMPONENTS_SQL = f"""{_CONVERGED}
SELECT row_number() OVER (ORDER BY size DESC, label) AS rank, label, size
FROM sizes ORDER BY size DESC, label LIMIT 10
"""

UNSETTLED_VERTICES_SQL = f"""{_CONVERGED},
{bounded_label_ctes(5, "vertices", "arcs")}
SELECT l.id, b.label AS bounded_label, l.label FROM labels l JOIN lab5 b USING (id) WHERE b.label <> l.label
"""

COMPONENT_EDGE_COUNTS_SQL = f"""{_CONVERGED},
pairs AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM arcs WHERE src <> dst),
edges AS (SELECT l.label, count(*) AS edges FROM pairs p JOIN labels l ON l.id = p.u GROUP BY l.label)
SELECT s.label, s.size AS vertices, coalesce(e.edges, 0) AS edges FROM sizes s LEFT JOIN edges e USING (label)
"""

COMPONENT_DEPTH_SQL = f"""{_CONVERGED},
bfs(id, hops) AS (
  SELECT label, 0 FROM sizes
  UNION
  SELECT s.dst, b.hops + 1 FROM bfs b JOIN sym s ON s.src = b.id WHERE s.src <> s.dst AND b.hops < 400
),
dist AS (SELECT id, min(hops) AS hops FROM bfs GROUP BY id)
SELECT l.label, count(*) AS size, max(d.hops) AS depth FROM labels l JOIN dist d USING (id) GROUP BY l.label
"""

DIRECTED_REACH_LABELS_SQL = f"""
WITH RECURSIVE {ACCEPTED_ADJACENCY_SQL},
reach(id, origin) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT a.dst, r.origin FROM reach r JOIN arcs a ON a.src = r.id
)
SELECT id, min(origin) AS label FROM reach GROUP BY id
"""

ADJACENCY_GAPS_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL}
SELECT id, 'no_neighbours' AS gap FROM adj_rows GROUP BY id HAVING max(len(nbrs)) = 0
UNION ALL
SELECT DISTINCT dst, 'undeclared' FROM arcs WHERE dst NOT IN (SELECT id FROM declared)
"""

ONE_WAY_ARCS_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL}
SELECT a.src, a.dst FROM arcs a
WHERE a.src <> a.dst AND a.dst IN (SELECT id FROM declared)
  AND NOT EXISTS (SELECT 1 FROM arcs b WHERE b.src = a.dst AND b.dst = a.src)
"""

PREGEL_MIN_LABEL_SQL = COMPONENT_REPORT_ENDPOINTS_SQL.replace(
    "SELECT label, count(*) AS size FROM lab5 GROUP BY label", "SELECT id, label FROM lab5"
)

VERTEX_POLICY_COMPARISON_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL},
darcs AS (SELECT src, dst FROM arcs WHERE dst IN (SELECT id FROM declared)),
ends AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs),
{bounded_label_ctes(5, "vertices", "arcs", "la")},
{bounded_label_ctes(5, "declared", "darcs", "ld")},
{bounded_label_ctes(5, "ends", "arcs", "le")}
SELECT v.id, a.label AS label_all, d.label AS label_declared, e.label AS label_endpoints
FROM vertices v LEFT JOIN la5 a USING (id) LEFT JOIN ld5 d USING (id) LEFT JOIN le5 e USING (id)
"""

LABEL_COUNT_BY_ROUND_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL},
{bounded_label_ctes(10, "vertices", "arcs")}
{" UNION ALL ".join(f"SELECT {k}::BIGINT AS k, count(DISTINCT label) AS labels FROM lab{k}" for k in range(11))}
"""

ADJACENCY_IMPORT_SQL = f"""
WITH {ACCEPTED_ADJACENCY_SQL}
SELECT id, list_sort(list_distinct(flatten(list(nbrs)))) AS neighbors FROM adj_rows GROUP BY id
"""
