"""Batch jobs over real text folders: line numbering, rejection reports, layouts,
staging and resumption."""

from __future__ import annotations

import glob
import os

import pytest
from conftest import rows

from sparsegraph.plans import component_jobs, degree_jobs, link_io_jobs, matrix_jobs
from sparsegraph.sources.text import read_text_lines


def write_files(root, files):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)


def read_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_line_numbers_survive_file_splits(spark, scratch):
    text = "".join(f"{i},{i + 1}\n" for i in range(5000))
    write_files(scratch, {"in/a.txt": text})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, os.path.join(scratch, "in"))
        got = rows(lines.select("line_no", "line").orderBy("line_no"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [n for n, _ in got] == list(range(1, 5001))
    assert all(line == f"{n - 1},{n}" for n, line in got)


def test_carriage_return_stays_in_the_line(spark, scratch):
    write_files(scratch, {"in/a.txt": "1,2\r\n3,4\r\n"})
    got = rows(read_text_lines(spark, os.path.join(scratch, "in")).select("line").orderBy("line"))
    assert got == [("1,2\r",), ("3,4\r",)]


def test_degree_job_writes_tab_lines_and_reports_bad_files(spark, scratch):
    small = "".join(f"{s},{d}\n" for s, ds in {8: [8, 9, 10], 9: [8], 10: [8, 9]}.items() for d in ds)
    write_files(scratch, {"in/good.txt": small + "\n", "in/bad.txt": "1,2\n1,x\n3,4\n"})
    out = os.path.join(scratch, "out")
    degree_jobs.run_degree_distribution(spark, os.path.join(scratch, "in"), out)
    assert read_lines(out) == ["1\t1", "2\t1", "3\t1"]
    report = rows(spark.read.json(out + "_rejected").select("first_bad_line", "lines"))
    assert report == [(2, 3)]


def test_degree_job_fails_without_input(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        degree_jobs.run_degree_distribution(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "o"))
    assert not os.path.exists(os.path.join(scratch, "o"))


def test_degree_report_and_sql_layouts(spark, scratch):
    write_files(scratch, {"in/a.txt": "1,2\n1,3\n1,x\n2,\ny,3\n"})
    out = os.path.join(scratch, "report")
    degree_jobs.run_degree_report(spark, os.path.join(scratch, "in"), out)
    # src 1 has two non-null targets, src 2 none, and the null source (from "y,3") one.
    assert read_lines(out) == ["1,2", "1,1", "1,0"]
    out2 = os.path.join(scratch, "sql")
    degree_jobs.run_degree_distribution_sql(spark, os.path.join(scratch, "in"), out2, table="my_edges")
    assert read_lines(out2) == ["1 2", "3 1"]


def test_matrix_jobs_layouts_and_staging(spark, scratch):
    write_files(scratch, {
        "m/a.txt": "0,0,5\n0,1,-3\n1,0,3\n1,1,-2,extra\n",
        "n/a.txt": "0,0,5\n0,1,-3\n1,0,3\n1,1,8\n",
    })
    m, n = os.path.join(scratch, "m"), os.path.join(scratch, "n")
    out = os.path.join(scratch, "out")
    matrix_jobs.run_matrix_multiply(spark, m, n, out)
    assert read_lines(out) == ["0,0,16.0", "0,1,-39.0", "1,0,9.0", "1,1,-25.0"]
    stage, out2 = os.path.join(scratch, "stage"), os.path.join(scratch, "out2")
    matrix_jobs.run_matrix_multiply_staged(spark, m, n, stage, out2)
    assert read_lines(out2) == ["1,1\t-25.0", "1,0\t9.0", "0,1\t-39.0", "0,0\t16.0"]
    assert os.path.exists(os.path.join(stage, "_SUCCESS"))
    # A rerun with a complete stage reads the stored products and leaves them as they are.
    written = {f: os.stat(os.path.join(stage, f)).st_mtime_ns for f in os.listdir(stage)}
    again = matrix_jobs.run_matrix_multiply_staged(spark, m, n, stage, out2)
    assert sorted(rows(again)) == [(0, 0, 16.0), (0, 1, -39.0), (1, 0, 9.0), (1, 1, -25.0)]
    assert written == {f: os.stat(os.path.join(stage, f)).st_mtime_ns for f in os.listdir(stage)}
    # A stage of another input is refused.
    write_files(scratch, {"m/a.txt": "0,0,1\n"})
    with pytest.raises(ValueError, match="other input"):
        matrix_jobs.run_matrix_multiply_staged(spark, m, n, stage, out2)


def test_component_jobs_layouts(spark, scratch):
    write_files(scratch, {"in/a.txt": "1,2\n2,1,7\n4\n", "in/bad.txt": "9,x\n"})
    src = os.path.join(scratch, "in")
    out = os.path.join(scratch, "all")
    component_jobs.run_component_report(spark, src, os.path.join(scratch, "stage"), out)
    assert read_lines(out) == ["1\t3", "4\t1"]
    assert rows(spark.read.json(out + "_rejected").select("bad_lines")) == [(1,)]
    out = os.path.join(scratch, "declared")
    component_jobs.run_component_report_declared(spark, src, out)
    assert read_lines(out) == ["(1,2)", "(4,1)"]
    out = os.path.join(scratch, "endpoints")
    component_jobs.run_component_report_endpoints(spark, src, out)
    assert read_lines(out) == ["1 3"]
    out = os.path.join(scratch, "converged")
    component_jobs.run_component_report_converged(spark, src, os.path.join(scratch, "cstage"), out)
    assert read_lines(out) == ["1\t3", "4\t1"]


def test_import_jobs_replace_their_tables(spark, scratch):
    write_files(scratch, {"in/a.txt": "+1,002\n3,4,x\n", "in/b.txt": "1\n"})
    table, report = os.path.join(scratch, "t"), os.path.join(scratch, "r")
    for _ in range(2):
        got = link_io_jobs.run_edge_list_import(spark, os.path.join(scratch, "in"), table, report)
    assert sorted(rows(got.select("line_no", "src", "dst"))) == [(1, 1, 2), (2, 3, 4)]
    assert rows(spark.read.json(report).select("first_bad_line")) == [(1,)]
    write_files(scratch, {"adj/a.txt": "1,3,2\n1,2,,\n5\n"})
    adj = component_jobs.run_adjacency_import(spark, os.path.join(scratch, "adj"), os.path.join(scratch, "at"),
                                              os.path.join(scratch, "ar"))
    assert sorted(rows(adj)) == [(1, [2, 3]), (5, [])]


def test_edge_list_export_round_trip(spark, scratch, small_dir):
    out = os.path.join(scratch, "edges")
    link_io_jobs.run_edge_list_export(spark, small_dir, out)
    link_io_jobs.run_edge_list_export(spark, small_dir, out)
    lines = read_text_lines(spark, out)
    dist, rejected = degree_jobs.degree_distribution_of_lines(lines)
    assert rejected.count() == 0
    from sparsegraph.plans import link_reports
    links = spark.read.parquet(os.path.join(small_dir, "links.parquet"))
    exported = link_reports.deliveries(links, "src", "dst").where("src is not null and dst is not null")
    from sparsegraph.operators.degree import degree_distribution
    assert sorted(rows(dist)) == sorted(rows(degree_distribution(exported)))


def test_path_readers(spark, scratch):
    from sparsegraph.sources import read_adjacency, read_edges, read_edges_lenient, read_matrix

    write_files(scratch, {"e/a.txt": "1,2\n3,4,x\n", "e2/a.txt": "1,x\n", "a/a.txt": "1,3,2\n1,2\n",
                          "m/a.txt": "0,0,1.5\n0,0,2\n"})
    assert sorted(rows(read_edges(spark, os.path.join(scratch, "e")))) == [(1, 2), (3, 4)]
    assert rows(read_edges(spark, os.path.join(scratch, "e2"))) == []
    assert rows(read_edges_lenient(spark, os.path.join(scratch, "e2"))) == [(1, None)]
    assert rows(read_adjacency(spark, os.path.join(scratch, "a"))) == [(1, [2, 3])]
    assert sorted(rows(read_matrix(spark, os.path.join(scratch, "m")))) == [(0, 0, 1.5), (0, 0, 2.0)]


def test_daily_merge_is_idempotent_and_resumes(spark, scratch, small_dir):
    links = spark.read.parquet(os.path.join(small_dir, "links.parquet"))
    days = link_io_jobs.ingest_days(links)
    table = os.path.join(scratch, "merged")
    # A stopped run: only some days, one of them twice and out of order.
    link_io_jobs.merge_days(links, table, [days[3], days[1], days[3]])
    assert link_io_jobs.merged_days(spark, table) == sorted([days[1], days[3]])
    assert not link_io_jobs.merge_day(links, table, days[1])
    full = link_io_jobs.merge_days(links, table, list(reversed(days)) + days[:2])
    assert full.count() == links.select("link_id").distinct().count() == full.select("link_id").distinct().count()
