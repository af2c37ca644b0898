"""Strict and lenient field parsing, blank lines and per-file rejection."""

from __future__ import annotations

from conftest import rows
from pyspark.sql import functions as F

from sparsegraph.functions.parsing import (
    is_blank,
    split_without_trailing_empties,
    strict_double,
    strict_long,
)
from sparsegraph.sources.text import adjacency_lines, cell_lines, edge_lines, lenient_edge_lines


def test_strict_long_accepts_only_plain_integers(spark):
    cases = [
        ("+5", 5), ("0012", 12), ("-0", 0), ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None), (" 7", None), ("7\r", None), ("7 ", None),
        ("1e3", None), ("", None), ("+", None), ("７", None), ("1.0", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = dict(rows(df.select("s", strict_long(F.col("s")))))
    assert got == dict(cases)


def test_strict_double_follows_the_decimal_grammar(spark):
    cases = [
        ("5.0", 5.0), ("-2", -2.0), ("1.", 1.0), (".5", 0.5), ("-1.000000e+00", -1.0),
        ("8E3", 8000.0), (" 2.5\r", 2.5), ("Infinity", float("inf")), ("-Infinity", float("-inf")),
        ("x", None), ("1,5", None), ("", None), (".", None), ("1e", None), ("0x10", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = dict(rows(df.select("s", strict_double(F.col("s")))))
    assert got == dict(cases)
    nan = rows(spark.createDataFrame([("NaN",)], "s string").select(strict_double(F.col("s"))))[0][0]
    assert nan != nan


def test_blank_and_trailing_separators(spark):
    df = spark.createDataFrame([("",), ("  \t\r",), ("1,2,,",), (",,",), ("1,,2",)], "s string")
    got = rows(df.select(is_blank(F.col("s")), split_without_trailing_empties(F.col("s"))))
    assert got == [(True, []), (True, ["  \t\r"]), (False, ["1", "2"]), (False, []), (False, ["1", "", "2"])]


def _lines(spark, data):
    return spark.createDataFrame(data, "path string, line_no bigint, line string")


def test_edge_reader_rejects_whole_files(spark):
    lines = _lines(spark, [
        ("a", 1, "1,2"), ("a", 2, ""), ("a", 3, "+3,004,extra"),
        ("b", 1, "1,2"), ("b", 2, "1,x"), ("b", 3, "2,"),
    ])
    checked = edge_lines(lines)
    assert sorted(rows(checked.rows.select("path", "line_no", "src", "dst"))) == [("a", 1, 1, 2), ("a", 3, 3, 4)]
    assert rows(checked.rejected.select("path", "lines", "bad_lines", "first_bad_line")) == [("b", 3, 2, 2)]


def test_lenient_reader_keeps_bad_fields_as_null(spark):
    # Lines: 1,2 / 1,x / 2, / y,3
    lines = _lines(spark, [("a", 1, "1,2"), ("a", 2, "1,x"), ("a", 3, "2,"), ("a", 4, "y,3"), ("a", 5, " ")])
    got = sorted(rows(lenient_edge_lines(lines).select("src", "dst")), key=str)
    assert got == sorted([(1, 2), (1, None), (2, None), (None, 3)], key=str)


def test_adjacency_reader(spark):
    lines = _lines(spark, [
        ("ok", 1, "1,2,3,"), ("ok", 2, "4"), ("ok", 3, "5,5"),
        ("cr", 1, "7,8\r"), ("cr", 2, "8,7\r"),
        ("gap", 1, "9,,10"),
    ])
    checked = adjacency_lines(lines)
    got = sorted(rows(checked.rows.select("id", "neighbors")))
    assert got == [(1, [2, 3]), (4, []), (5, [5])]
    assert sorted(r[0] for r in rows(checked.rejected.select("path"))) == ["cr", "gap"]


def test_cell_reader_names_the_matrix_by_folder(spark):
    lines = _lines(spark, [
        ("x/matrix/m/p/f.txt", 1, "0,0,5.0\r"), ("x/matrix/m/p/f.txt", 2, "1,2,-1e2,x"),
        ("x/matrix/n/p/f.txt", 1, "0,1,NaN"), ("x/matrix/n/p/g.txt", 1, "0, 1,2"),
    ])
    checked = cell_lines(lines)
    got = sorted(rows(checked.rows.select("matrix", "line_no", "i", "j")))
    assert got == [("m", 1, 0, 0), ("m", 2, 1, 2), ("n", 1, 0, 1)]
    assert rows(checked.rejected.select("path")) == [("x/matrix/n/p/g.txt",)]
