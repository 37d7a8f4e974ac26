"""Line splitting and number rules."""

from pyspark.sql import functions as F

from conftest import lines_frame
from mercator.functions.lines import is_invalid_number, is_number_text, parse_number, split_fields, strip_line_marks
from mercator.operators.parse import split_lines, typed_trade_lines, valid_trades


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a;b;;",), (";;;",), ("",), ("a;;b",), ("x\r",)], "v string")
    got = [r[0] for r in df.select(split_fields(F.col("v"))).collect()]
    assert got == [["a", "b"], [], [""], ["a", "", "b"], ["x\r"]]


def test_strip_line_marks_removes_one_mark_each(spark):
    df = spark.createDataFrame([("﻿a;b\r",), ("a\r\r",), ("﻿﻿a",)], "v string")
    got = [r[0] for r in df.select(strip_line_marks(F.col("v"))).collect()]
    assert got == ["a;b", "a\r", "﻿a"]


def test_number_rules(spark):
    texts = ["12d", " 1.5 ", "1e3", "1.234e+06", "NaN", "-Infinity", "+3F", ".5", "1.",
             "inf", "Infinity1", "n/a", "0x10", "", "1 2", "12\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_number_text(F.col("t")).alias("ok"), parse_number(F.col("t")).alias("n")).collect()
    ok = [r.ok for r in rows]
    assert ok == [True] * 9 + [False] * 7
    assert rows[0].n == 12.0 and rows[1].n == 1.5 and rows[3].n == 1234000.0


def test_typed_table_keeps_every_line(spark):
    values = ["country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category",
              "A;2001;1;c;Export;12d;;kg;n/a;cat", "", "short;line", "A;2001;1;c;Export;5;;kg;3;cat",
              "A;2001;1;c;Export;5;;kg;3;cat"]
    typed = typed_trade_lines(lines_frame(spark, values)).collect()
    assert len(typed) == len(values)
    second = typed[1]
    assert second.price == 12.0 and second.amount is None and second.amount_invalid
    assert typed[2].n_fields == 1 and typed[2].year is None
    assert typed[0].price_invalid and typed[0].amount_invalid


def test_typed_lines_check_each_number_once(spark):
    texts = ["12d", " 1.5 ", "1e999", "-NaN", "+Infinity", "-.5e-3F", "1.", "9" * 400, "", " ", "inf", "n/a", "0x10", "1 2", "1e", "+"]
    # Made-up lines: every text as trade value and as quantity, and lines that end before these fields or are missing.
    values = [f"A;2001;1;c;Export;{text};;kg;{text};cat" for text in texts] + ["A;2001", "", None]
    typed = typed_trade_lines(lines_frame(spark, values))
    flags = [F.col(flag) == is_invalid_number(F.col(field)) for flag, field in (("price_invalid", "trade_usd"), ("amount_invalid", "quantity"))]
    assert typed.where(flags[0] & flags[1]).count() == len(values)
    assert typed.where("price_invalid").count() == 7
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


def test_valid_lines_rules(spark):
    # Made-up lines: one valid, the rest each break one rule.
    values = [
        "﻿A;2001;1;c;Export;5;2;kg;3;cat\r",
        "A;2001;1;c;Export;-5;2;kg;3;cat",
        "A;2001;1;c;Export;inf;2;kg;3;cat",
        "A;01;1;c;Export;5;2;kg;3;cat",
        "A;2001;1;c; Export;5;2;kg;3;cat",
        "A;2001;1;c;Export;5;2;kg;3;all_commodities",
        "country_or_area;2001;1;c;Export;5;2;kg;3;cat",
    ]
    lines = lines_frame(spark, values)
    assert valid_trades(lines).count() == 1
    assert valid_trades(lines, include_totals=True).count() == 2
    assert split_lines(lines, clean=True).first().country_or_area == "A"
