"""Repairs of lines, on made-up lines and against SQL."""

import os

import pytest

from conftest import lines_frame
from mercator.plans import repairs
from sql_compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(repairs.run_repaired_trade_lines(spark, data_dir), data_dir, repairs.REPAIRED_TRADE_LINES_SQL)


CASES = [
    ('A;2000;1;"x; y";Export;5;;kg;1;c', ("quoted", "A", "x; y", "Export", "c")),
    ('A;2000;1;"x;y";"z";Export;5;;kg;1;c', ("quoted", "A", "x;y", '"z"', "1")),
    ('A;2000;1;"a ""b""; c";Export;5;;kg;1;c', ("quoted", "A", 'a ""b"', ' c"', "1")),
    ('A;2000;1;"";Export;5;;kg;1;c', ("quoted", "A", "", "Export", "c")),
    ('A;2000;1;";";Export;5;;kg;1;c', ("quoted", "A", ";", "Export", "c")),
    ('A;2000;1;"never closed;Export;5;;kg;1;c;d', ("", "A", '"never closed', "Export", "c")),
    ("﻿ été;2000;1;x;Export;5;;kg;1;c\r", ("country", "Été", "x", "Export", "c")),
    ("twin;2000;1;x;Export;5;;kg;1;c", ("", "twin", "x", "Export", "c")),
    ("a ;2000;1;x;Export;5;;kg;1;", ("country,category", "A", "x", "Export", "listed")),
    ("A;2000;2;x;Export;5;;kg;1;", ("", "A", "x", "Export", "")),
    ("A;2000;1;x;Export;5;;kg;1", None),
    ('A;2000;1;"x;y";Export;5;;kg;1', None),
]


def test_each_repair(spark):
    areas = spark.createDataFrame([("A",), ("Été",), ("Twin",), ("TWIN",)], "area_name string")
    commodities = spark.createDataFrame([("1", "listed")], "comm_code string, category string")
    found = repairs.repair_lines(lines_frame(spark, [line for line, _ in CASES] * 2), areas, commodities).collect()
    by_line = {r.value: (r.repairs, r.country_or_area, r.commodity, r.flow, r.category) for r in found}
    assert by_line == {line: expected for line, expected in CASES if expected}
    assert len(found) == 2 * len(by_line)
