"""The standard reports on a small hand-made file with every tricky line."""

import pytest

from conftest import lines_frame
from mercator.plans import reports

# Made-up trade lines exercising headers, short lines, empty keys, quoted
# separators, odd numbers and case variants.
EDGE_LINES = [
    "country_or_area;year;c2;c3;flow;price;c6;c7;amount;category",
    "Brazil;2016;x;x;Export;100;x;x;10;01_live_animals",
    "Brazil;2016;x;x;Import;5;x;x;0;01_live_animals",
    "Brazil;2016;x;x;Re-Export;90000000000;x;x;300000000000;all_commodities",
    "Brazil;2015;x;x;Export;1;x;x;-4;10_cereals",
    "Brazil;2015;x;x;Export;2;x;x;;10_cereals",
    "Brazil;2015;x;x;Export;;x;x;n/a;10_cereals",
    "Brazil;;x;x;Export;7;x;x;3;10_cereals",
    "Brazil;2016;x;x;Export;999;x;x;2;",
    "Brazil;2016;x;x;Export;999",
    "brazil;2016;x;x;;8;x;x;NaN;50_silk",
    "Iraq;2010;x;x;Import;oops;x;x;120000000;50_silk",
    "Côte d'Ivoire;1995;x;x;Re-Import;9;x;x; 1.5 ;50_silk",
    "Czech Rep.;1995;x;x;Import;9;x;x;1e3;;extra",
    'China, Macao SAR;1995;x;"a;b";Import;9;x;x;4;50_silk',
    "Iraq;2010;x;x;Import;9;x;x;inf;50_silk",
    "country_or_area;year;c2;c3;flow;price;c6;c7;amount;category",
]


def _text(df):
    return [r["line"] for r in df.orderBy("line_no").collect()]


@pytest.fixture(scope="module")
def edge(spark):
    return lines_frame(spark, EDGE_LINES)


def test_country_count(edge):
    rows = reports.country_transaction_count(edge).collect()
    assert [(r.country_or_area, r.transactions) for r in rows] == [("Brazil", 7)]


def test_count_reports(edge):
    assert _text(reports.count_report_text(edge, "year")) == [
        "\t1", "1995\t3", "2010\t2", "2015\t3", "2016\t4"
    ]
    assert _text(reports.count_report_text(edge, "category")) == [
        "\t1", "01_live_animals\t2", "10_cereals\t4", "4\t1", "50_silk\t4", "all_commodities\t1"
    ]
    assert _text(reports.count_report_text(edge, "flow")) == [
        "\t1", "Export\t5", "Import\t4", "Re-Export\t1", "Re-Import\t1", 'b"\t1'
    ]


def test_mean_reports(edge):
    assert _text(reports.mean_price_report_text(edge)) == ["2015\t1.5", "2016\t30000000035"]
    means = reports.render_mean_report(reports.mean_export_price_by_year(edge))
    assert _text(means) == ["2015\t1.5", "2016\t100"]


def test_price_extremes_text(edge):
    assert _text(reports.price_extremes_report_text(edge)) == [
        "mais cara 2016\t90000000000", "mais barata 2016\t5"
    ]


def test_amount_extremes_text(edge):
    assert _text(reports.amount_extremes_report_text(edge)) == [
        "|Brazil\t3\t3.0",
        "1995|Czech Rep.\t1000\t1000.0",
        "1995|Côte d'Ivoire\t1.5\t1.5",
        "2010|Iraq\t120000000\t1.2E8",
        "2016|Brazil\t300000000000\t2.0",
    ]


def test_invalid_amount_count(edge):
    assert reports.invalid_amount_count(edge).first().invalid_rows == 3


def test_bad_price_in_slice_fails_the_mean(spark):
    rows = EDGE_LINES + ["Brazil;2016;x;x;Import;oops;x;x;1;50_silk"]
    bad = lines_frame(spark, rows)
    with pytest.raises(Exception, match="not a number"):
        reports.mean_price_by_year(bad).collect()
    assert _text(reports.render_mean_report(reports.mean_export_price_by_year(bad))) == [
        "2015\t1.5", "2016\t100"
    ]
    assert _text(reports.price_extremes_report_text(bad)) == [
        "mais cara 2016\t90000000000", "mais barata 2016\t5"
    ]


def test_header_only_gives_no_rows(spark):
    header = lines_frame(spark, EDGE_LINES[:1])
    for report in (
        reports.country_transaction_count,
        reports.transactions_by_year,
        reports.transactions_by_category,
        reports.transactions_by_flow,
        reports.mean_price_by_year,
        reports.mean_export_price_by_year,
        reports.price_extremes,
        reports.amount_extremes_by_year_country,
    ):
        assert report(header).count() == 0
    assert reports.invalid_amount_count(header).first().invalid_rows == 0


def test_negative_prices_give_true_extremes(spark):
    rows = EDGE_LINES[:1] + [
        "Brazil;2016;x;x;Import;-3;x;x;1;50_silk",
        "Brazil;2016;x;x;Import;-9;x;x;1;50_silk",
    ]
    out = {r.extreme: r.price for r in reports.price_extremes(lines_frame(spark, rows)).collect()}
    assert out == {"max": -3.0, "min": -9.0}


def test_all_reports_run_writes_each_report(spark, workdir):
    reports.all_reports_run(lines_frame(spark, EDGE_LINES), workdir).collect()
    assert spark.read.text(f"{workdir}/mean_price_by_year").count() == 2
    rows = EDGE_LINES + ["Brazil;2016;x;x;Import;oops;x;x;1;50_silk"]
    status = {
        r.report: (r.status, r.lines)
        for r in reports.all_reports_run(lines_frame(spark, rows), workdir).collect()
    }
    assert status["mean_price_by_year"] == ("failed", None)
    assert spark.read.text(f"{workdir}/mean_price_by_year").count() == 0
    assert status["mean_export_price_by_year"] == ("ok", 2)
    assert status["amount_extremes_by_year_country"] == ("ok", 5)
    text = [r.value for r in spark.read.text(f"{workdir}/transactions_by_year").collect()]
    assert text == ["\t1", "1995\t3", "2010\t2", "2015\t3", "2016\t5"]
