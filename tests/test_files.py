"""Delivered text files in, report files out."""

import os
from pathlib import Path
from mercator.sources.tables import scan_delimited

HEADER = "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"


def _write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text.replace("\n", newline))


def test_scan_delimited_reads_every_file(spark, workdir):
    base = f"{workdir}/landing"
    # Made-up delivered files: one with CRLF endings and a byte-order mark,
    # one plain, one empty.
    _write(f"{base}/2001-01-01/tx_1.csv", "﻿" + HEADER + "\nA;2000;1;c;Export;5;;kg;1;cat\n", "\r\n")
    _write(f"{base}/2001-02-01/tx_2.csv", HEADER + '\nB;2000;1;"x;y";Import;7;;kg;1;cat\nshort;line;;\n')
    _write(f"{base}/2001-03-01/tx_3.csv", "")
    scanned = scan_delimited(spark, f"{base}/*/*.csv", base_path="landing")
    rows = sorted((r.file_name, r.n_fields, r.value) for r in scanned.collect())
    assert len(rows) == 5
    assert {r[0] for r in rows} == {"2001-01-01/tx_1.csv", "2001-02-01/tx_2.csv"}
    assert ("2001-02-01/tx_2.csv", 2, "short;line;;") in rows
    assert ("2001-02-01/tx_2.csv", 11, 'B;2000;1;"x;y";Import;7;;kg;1;cat') in rows
    assert ("2001-01-01/tx_1.csv", 10, "A;2000;1;c;Export;5;;kg;1;cat\r") in rows


def test_order_by_keys_compares_code_points(spark):
    from mercator.operators.aggregates import order_by_keys

    keys = [("b", "B"), ("a", "é"), ("a", "z"), ("a", "Z"), ("B", "x"), ("", "x"), ("a", "")]
    rows = spark.createDataFrame(keys * 3, "year string, country string").repartition(5)
    assert [tuple(r) for r in order_by_keys(rows, "year", "country").collect()] == sorted(keys * 3)
