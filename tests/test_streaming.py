"""Streaming jobs: restarts from the checkpoint count nothing twice."""

import datetime

from conftest import lines_frame
from mercator.plans import quality, reports
from mercator.streaming import deliveries as streams
from sql_compare import canonical

HEADER = "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"

# Made-up deliveries: three waves, with a repeated line, a header, a late
# year and bad numbers.
WAVES = [
    ("f/1.csv", [HEADER, "A;2000;1;c;Export;5;;kg;3;cat", "A;2000;1;c;Export;5;;kg;3;cat", "B;2001;1;c;Import;n/a;;kg;-4;cat"]),
    ("f/2.csv", [HEADER, "A;1995;2;c;Export;9;;kg;7;cat", "short;line", "A;2000;3;c;Import;1;;kg;inf;cat"]),
    ("f/3.csv", ["﻿" + HEADER, "B;2001;1;c;Import;2;;kg;2;cat\r", "A;2000;1;c;Export;5;;kg;100;"]),
]


def _replay(spark, workdir, start):
    source, table, checkpoint = f"{workdir}/source", f"{workdir}/table", f"{workdir}/checkpoint"
    for number, (name, values) in enumerate(WAVES):
        lines_frame(spark, values, name).write.parquet(f"{source}/wave-{number}")
        query = start(streams.read_line_stream(spark, f"{source}/*"), table, checkpoint)
        query.awaitTermination()
    return table


def _all_lines(spark):
    frames = [lines_frame(spark, values, name) for name, values in WAVES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_stream_counts_equal_batch(spark, workdir):
    table = _replay(spark, workdir, streams.start_transactions_by_year)
    streamed = streams.read_current(spark, table, ["year"])
    assert canonical(streamed.collect()) == canonical(reports.transactions_by_year(_all_lines(spark)).collect())


def test_stream_extremes_equal_batch(spark, workdir):
    table = _replay(spark, workdir, streams.start_amount_extremes)
    streamed = streams.read_current(spark, table, ["year", "country_or_area"])
    batch = reports.amount_extremes_by_year_country(_all_lines(spark))
    assert canonical(streamed.collect()) == canonical(batch.select(*streamed.columns).collect())


def test_stream_late_rows(spark, workdir):
    manifest = spark.createDataFrame(
        [("f/1.csv", datetime.datetime(2001, 6, 1)), ("f/2.csv", datetime.datetime(2002, 1, 1)),
         ("f/3.csv", datetime.datetime(2003, 1, 1))],
        "file_name string, delivered_at timestamp_ntz",
    )
    table = _replay(spark, workdir, lambda s, t, c: streams.start_late_rows_by_year(s, manifest, t, c))
    rows = {r.year: (r.on_time_lines, r.late_lines) for r in streams.read_current(spark, table, ["year"]).collect()}
    assert rows == {"2000": (2, 1), "1995": (0, 1), "2001": (1, 1)}


def test_quarantine_stream_writes_each_line_once(spark, workdir):
    def start(stream, table, checkpoint):
        return streams.start_quarantine(stream, f"{table}/quarantine", f"{table}/trades", checkpoint)

    table = _replay(spark, workdir, start)
    # A second start with nothing new must not add rows.
    start(streams.read_line_stream(spark, f"{workdir}/source/*"), table, f"{workdir}/checkpoint").awaitTermination()
    bad = streams.read_appended(spark, f"{table}/quarantine")
    good = streams.read_appended(spark, f"{table}/trades")
    lines = _all_lines(spark)
    assert canonical(bad.collect()) == canonical(quality.quarantine_bad_lines(lines).collect())
    assert bad.count() + good.count() == lines.count()


def test_stream_from_delivered_text_files(spark, workdir):
    source = f"{workdir}/landing"
    import os

    for number, (name, values) in enumerate(WAVES):
        folder = f"{source}/{number:04d}"
        os.makedirs(folder)
        with open(f"{folder}/{name.replace('/', '_')}", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(v.replace("\r", "") for v in values) + "\n")
    stream = streams.read_line_stream(spark, f"{source}/*", fmt="text")
    query = streams.start_transactions_by_year(stream, f"{workdir}/table", f"{workdir}/checkpoint")
    query.awaitTermination()
    streamed = streams.read_current(spark, f"{workdir}/table", ["year"])
    batch = reports.transactions_by_year(
        lines_frame(spark, [v.replace("\r", "") for _, values in WAVES for v in values])
    )
    assert canonical(streamed.collect()) == canonical(batch.collect())
