"""Result layouts and stored stages round-trip through files."""

from __future__ import annotations

import glob
import os

from conftest import rows

from sparsegraph.functions import formatting
from sparsegraph.sources.sinks import save_stage, write_text


def _read(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def test_every_layout(spark, scratch):
    degrees = spark.createDataFrame([(3, 1), (1, 2)], "degree bigint, num_nodes bigint")
    cells = spark.createDataFrame([(1, 0, 2.5), (0, 1, -3.0)], "i bigint, j bigint, v double")
    sizes = spark.createDataFrame([(-5, 2), (7, 1)], "label bigint, size bigint")
    cases = [
        (degrees, formatting.DEGREE_TAB, ["degree"], True, ["1\t2", "3\t1"]),
        (degrees, formatting.DEGREE_SPACE, ["degree"], True, ["1 2", "3 1"]),
        (degrees, formatting.DEGREE_COUNT_FIRST, ["degree"], False, ["1,3", "2,1"]),
        (cells, formatting.CELL_COMMA, ["i", "j"], True, ["0,1,-3.0", "1,0,2.5"]),
        (cells, formatting.CELL_SPACE, ["i", "j"], True, ["0 1 -3.0", "1 0 2.5"]),
        (cells, formatting.CELL_KEY_TAB, ["i", "j"], False, ["1,0\t2.5", "0,1\t-3.0"]),
        (sizes, formatting.COMPONENT_TAB, ["label"], True, ["-5\t2", "7\t1"]),
        (sizes, formatting.COMPONENT_SPACE, ["label"], True, ["-5 2", "7 1"]),
        (sizes, formatting.COMPONENT_TUPLE, ["label"], True, ["(-5,2)", "(7,1)"]),
    ]
    for n, (df, how, order, ascending, want) in enumerate(cases):
        out = os.path.join(scratch, f"out{n}")
        write_text(df, out, how, order=order, ascending=ascending)
        write_text(df, out, how, order=order, ascending=ascending)
        assert _read(out) == want, how


def test_save_stage_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, [2, 3]), (4, [])], "id bigint, neighbors array<bigint>")
    stored = save_stage(df, os.path.join(scratch, "stage"))
    assert sorted(rows(stored)) == sorted(rows(df))
    assert os.path.exists(os.path.join(scratch, "stage", "_SUCCESS"))
    assert stored.schema == df.schema
