"""Plan shape: work stays in the JVM, filters and column pruning reach the scan."""

from __future__ import annotations

from sparsegraph.plans import component_jobs, degree_jobs, link_reports, matrix_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_or_cartesian_product(spark, small_dir):
    for report in (
        degree_jobs.degree_distribution_report,
        link_reports.edge_triplets,
        link_reports.dangling_endpoints,
        matrix_jobs.cell_matrix_multiply,
        matrix_jobs.matrix_chain_product,
        component_jobs.adjacency_gaps,
    ):
        text = plan_text(report(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, (report.__name__, node)


def test_matrix_filter_and_projection_reach_the_scan(spark, small_dir):
    text = plan_text(matrix_jobs.cell_matrix_multiply(spark, small_dir))
    assert "PushedFilters: [IsNotNull(v), EqualTo(matrix,m)" in text or "EqualTo(matrix,m)" in text
    assert "ReadSchema: struct<matrix:string,i:bigint,j:bigint,v:double>" in text


def test_link_reports_read_only_needed_columns(spark, small_dir):
    text = plan_text(link_reports.link_out_degree(spark, small_dir))
    assert "ReadSchema: struct<link_id:bigint,src:bigint>" in text
    assert "PushedFilters: [IsNotNull(src)]" in text
