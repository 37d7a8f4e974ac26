"""Trimmed means within a stated error against exact trimming with slightly narrower and wider limits."""

import os

import numpy as np
import pytest

from mercator.operators.bounded_trimming import trimmed_means_within
from mercator.plans import statistics
from sql_compare import duckdb_rows
from mercator.operators.parse import VALID_LINES_SQL


def _exact(values, sigmas):
    while True:
        keep = np.abs(values - values.mean()) <= sigmas * values.std()
        if keep.all() or not keep.any():
            return len(values), values.mean()
        values = values[keep]


def _check(found, groups):
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        allowed = np.array([_exact(values, sigmas) for sigmas in (2.99, 3, 3.01)])
        start, *kept = found[key]
        assert start == len(values)
        slack = 1e-9 * np.abs(allowed).max(axis=0)
        assert (allowed.min(axis=0) - slack <= kept).all() and (kept <= allowed.max(axis=0) + slack).all(), (key, kept, allowed)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_years_lie_within_the_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    groups = {}
    for year, price in duckdb_rows(data_dir, f"WITH {VALID_LINES_SQL} SELECT year, list(price) FROM valid GROUP BY year")[1]:
        groups[year] = np.array(price)
    found = statistics.run_trimmed_mean_price_by_year_fast(spark, data_dir)
    assert found.columns == ["year", "start_lines", "kept_lines", "trimmed_mean"]
    _check({r[0]: r[1:] for r in found.collect()}, groups)


def test_narrow_and_odd_groups(spark):
    rng = np.random.default_rng(2)
    groups = {
        "far from zero": 1e9 + rng.normal(0, 1, 5000) ** 3,
        "both signs": rng.standard_cauchy(5000),
        "equal": np.full(40, 0.1),
        "one": np.array([7.0]),
        "zeros and one far value": np.array([0.0] * 50 + [1e12]),
        "two scales": np.concatenate([1e6 + rng.normal(0, 1e-3, 3000), rng.lognormal(20, 3, 200)]),
    }
    rows = [(key, float(v)) for key, values in groups.items() for v in values]
    found = trimmed_means_within(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    _check({r[0]: r[1:] for r in found.collect()}, groups)
    assert trimmed_means_within(spark.createDataFrame([], "g string, v double"), "g", "v").count() == 0
