"""The command line lists every job and rejects unknown ones."""

import pytest

from mercator import __main__ as cli
from mercator.plans import reports


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert {"transactions_by_year", "all_reports_run", "trimmed_mean_price_by_year", "write_report"} <= listed
    assert cli.jobs()["transactions_by_year"] is reports.run_transactions_by_year


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--data", "/nowhere"])


def test_standard_reports_as_sorted_text(spark, tmp_path, monkeypatch):
    rows = ["Brazil;2016;1;x;Export;10;1;No;4;a", "Brazil;2016;1;x;Import;30;1;No;2;b", "Chile;2015;1;x;Export;5;1;No;7;a"]
    lines = spark.createDataFrame([("f", row) for row in rows], "file_name string, value string")
    lines.write.parquet(str(tmp_path / "trade_lines.parquet"))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    expected = {
        "country_transaction_count": ["Brazil\t2"],
        "transactions_by_year": ["2015\t1", "2016\t2"],
        "transactions_by_category": ["a\t2", "b\t1"],
        "transactions_by_flow": ["Export\t2", "Import\t1"],
        "mean_price_by_year": ["2016\t20"],
        "mean_export_price_by_year": ["2016\t10"],
        "price_extremes": ["mais cara 2016\t30", "mais barata 2016\t10"],
        "amount_extremes_by_year_country": ["2015|Chile\t7\t7.0", "2016|Brazil\t4\t2.0"],
    }
    found = {}
    for name in reports.REPORT_NAMES:
        out = str(tmp_path / name)
        assert cli.main([name, "--data", str(tmp_path), "--out", out, "--text", "--country", "Brazil", "--year", "2016"]) == 0
        found[name] = [row.value for row in spark.read.text(out).collect()]
    assert found == expected


def test_option_that_a_job_does_not_take_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["transactions_by_year", "--data", "/nowhere", "--country", "Brazil"])


def test_one_report_by_name(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([("f", f"Chile;{year};1;x;Export;5;1;No;7;a") for year in (2011, 2009, 2010)], "file_name string, value string")
    lines.write.parquet(str(tmp_path / "trade_lines.parquet"))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    out = str(tmp_path / "means")
    job = ["one_report", "--data", str(tmp_path), "--out", out, "--report"]
    assert cli.main([*job, "mean_price_by_year", "--country", "Chile", "--year", "unused"]) == 0
    assert [row.value for row in spark.read.text(out).collect()] == ["2009\t5", "2010\t5", "2011\t5"]
    with pytest.raises(SystemExit):
        cli.main([*job, "no_such_report"])
    with pytest.raises(ValueError):
        reports.run_one_report(spark, str(tmp_path), "no_such_report")
    assert spark.read.text(out).count() == 3
