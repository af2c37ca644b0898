"""Every report with reference SQL gives the same rows as DuckDB on the smallest tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, rows

from sparsegraph.plans import (
    component_jobs as c,
    degree_jobs as d,
    link_io_jobs as io,
    link_reports as lr,
    matrix_jobs as m,
    stream_reports as s,
)

CASES = [
    (d.degree_distribution_report, d.DEGREE_DISTRIBUTION_OF_LINES_SQL),
    (d.degree_null_aware_report, d.DEGREE_REPORT_OF_LINES_SQL),
    (d.degree_distribution_sql_report, d.DEGREE_DISTRIBUTION_SQL_OF_LINES_SQL),
    (lr.link_out_degree, lr.LINK_OUT_DEGREE_SQL),
    (lr.link_degree_distribution, lr.LINK_DEGREE_DISTRIBUTION_SQL),
    (lr.link_degree_report, lr.LINK_DEGREE_REPORT_SQL),
    (lr.link_in_degree_distribution, lr.LINK_IN_DEGREE_DISTRIBUTION_SQL),
    (lr.link_distinct_neighbor_degree_distribution, lr.LINK_DISTINCT_NEIGHBOR_DEGREE_DISTRIBUTION_SQL),
    (lr.link_undirected_degree_distribution, lr.LINK_UNDIRECTED_DEGREE_DISTRIBUTION_SQL),
    (lr.top_out_degree_vertices, lr.TOP_OUT_DEGREE_VERTICES_SQL),
    (lr.degree_distribution_by_kind, lr.DEGREE_DISTRIBUTION_BY_KIND_SQL),
    (lr.dangling_endpoints, lr.DANGLING_ENDPOINTS_SQL),
    (lr.isolated_nodes, lr.ISOLATED_NODES_SQL),
    (lr.edge_summary, lr.EDGE_SUMMARY_SQL),
    (lr.reciprocal_pairs, lr.RECIPROCAL_PAIRS_SQL),
    (lr.edge_triplets, lr.EDGE_TRIPLETS_SQL),
    (lr.hop_distance_from_crawler, lr.HOP_DISTANCE_FROM_CRAWLER_SQL),
    (lr.link_bounded_components, lr.LINK_BOUNDED_COMPONENTS_SQL),
    (lr.link_hops_program, lr.HOP_DISTANCE_FROM_CRAWLER_SQL),
    (m.cell_matrix_multiply, m.CELL_MATRIX_MULTIPLY_SQL),
    (m.canonical_cell_table, m.CANONICAL_CELLS_SQL),
    (m.matrix_chain_product, m.MATRIX_CHAIN_PRODUCT_SQL),
    (m.matrix_vector_product, m.MATRIX_VECTOR_PRODUCT_SQL),
    (m.product_inner_index_load, m.INNER_INDEX_LOAD_SQL),
    (m.matrix_multiply_report, m.MATRIX_MULTIPLY_OF_LINES_SQL),
    (m.matrix_multiply_staged_report, m.MATRIX_MULTIPLY_OF_LINES_SQL),
    (m.matrix_import_report, m.MATRIX_IMPORT_OF_LINES_SQL),
    (c.component_report, c.COMPONENT_REPORT_SQL),
    (c.component_report_declared, c.COMPONENT_REPORT_DECLARED_SQL),
    (c.component_report_endpoints, c.COMPONENT_REPORT_ENDPOINTS_SQL),
    (c.component_report_converged, c.COMPONENT_REPORT_CONVERGED_SQL),
    (c.component_labels_bounded, c.COMPONENT_LABELS_BOUNDED_SQL),
    (c.component_membership, c.COMPONENT_MEMBERSHIP_SQL),
    (c.labelled_adjacency, c.LABELLED_ADJACENCY_SQL),
    (c.component_size_histogram, c.COMPONENT_SIZE_HISTOGRAM_SQL),
    (c.largest_components, c.LARGEST_COMPONENTS_SQL),
    (c.unsettled_vertices, c.UNSETTLED_VERTICES_SQL),
    (c.component_depth, c.COMPONENT_DEPTH_SQL),
    (c.directed_reach_labels, c.DIRECTED_REACH_LABELS_SQL),
    (c.component_edge_counts, c.COMPONENT_EDGE_COUNTS_SQL),
    (c.adjacency_gaps, c.ADJACENCY_GAPS_SQL),
    (c.one_way_arcs, c.ONE_WAY_ARCS_SQL),
    (c.pregel_min_label, c.PREGEL_MIN_LABEL_SQL),
    (c.vertex_policy_comparison, c.VERTEX_POLICY_COMPARISON_SQL),
    (c.label_count_by_round, c.LABEL_COUNT_BY_ROUND_SQL),
    (c.adjacency_import, c.ADJACENCY_IMPORT_SQL),
    (c.adjacency_repair, c.ADJACENCY_REPAIR_SQL),
    (lr.link_clustering, lr.LINK_CLUSTERING_SQL),
    (m.product_row_blocks, m.PRODUCT_ROW_BLOCKS_SQL),
    (m.similar_columns, m.SIMILAR_COLUMNS_SQL),
    (s.stream_late_deliveries, s.STREAM_LATE_DELIVERIES_SQL),
    (s.stream_dedup_links, s.STREAM_DEDUP_LINKS_SQL),
    (s.stream_out_degree_upsert, s.STREAM_OUT_DEGREE_UPSERT_SQL),
    (s.stream_degree_distribution, s.STREAM_DEGREE_DISTRIBUTION_SQL),
    (s.stream_hourly_link_counts, s.STREAM_HOURLY_LINK_COUNTS_SQL),
    (io.edge_list_import, io.EDGE_LIST_IMPORT_SQL),
    (io.edge_list_export, io.EDGE_LIST_EXPORT_SQL),
    (io.adjacency_export, io.ADJACENCY_EXPORT_SQL),
    (io.daily_link_merge, io.DAILY_LINK_MERGE_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_reference_sql(spark, small_dir, report, sql):
    assert_same_rows(rows(report(spark, small_dir)), duck_rows(small_dir, sql))


def test_weak_components_match_batch_union_find(spark, small_dir):
    got = dict(rows(lr.link_weak_components(spark, small_dir)))
    labels = dict(rows(s.stream_component_labels(spark, small_dir)))
    sizes = {}
    for label in labels.values():
        sizes[label] = sizes.get(label, 0) + 1
    assert got == sizes
