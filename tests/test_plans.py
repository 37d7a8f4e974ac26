"""Physical plans: parsing stays in the JVM and aggregates combine early."""

import os

import pytest

from mercator.plans import breakdowns, quality, reports, statistics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        reports.run_transactions_by_year,
        reports.run_amount_extremes_by_year_country,
        breakdowns.run_country_year_summary,
        quality.run_duplicate_lines_report,
        statistics.run_approx_price_quantiles_by_year,
    ],
)
def test_partial_aggregation_and_no_python(spark, data_root, run):
    plan = _plan(run(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_" in plan or "HashAggregate" in plan


def test_scan_reads_only_the_line_column(spark, data_root):
    df = reports.run_transactions_by_flow(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_count" in plan


def test_split_runs_once_per_line(spark, data_root):
    df = breakdowns.run_mean_price_by_country_year(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.count("split(") == 1
