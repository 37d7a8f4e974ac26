"""Export fitness, yearly changes and revision chains."""

import os

import numpy as np
import pytest

from conftest import lines_frame
from mercator.plans import export_structure, revision_chains
from mercator.sources.tables import read_trade_lines
from sql_compare import assert_same, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fitness_equals_the_matrix_iteration(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pairs = duckdb_rows(data_dir, export_structure.STRONG_CATEGORIES_SQL)[1]
    countries, categories = (sorted({row[i] for row in pairs}) for i in (0, 1))
    strong = np.zeros((len(countries), len(categories)))
    for country, category, is_strong in pairs:
        strong[countries.index(country), categories.index(category)] = is_strong
    fitness, complexity = np.ones(len(countries)), np.ones(len(categories))
    for _ in range(20):
        with np.errstate(divide="ignore"):
            inverse = np.where(strong.any(axis=1), 1 / fitness, 0)
            fitness, complexity = strong @ complexity, 1 / (inverse @ strong)
        fitness, complexity = fitness / fitness.mean(), complexity / complexity.mean()
    found = {r.country_or_area: r for r in export_structure.run_country_export_fitness(spark, data_dir).collect()}
    assert sorted(found) == countries
    assert [found[c].strong_categories for c in countries] == strong.sum(axis=1).tolist()
    np.testing.assert_allclose([found[c].fitness for c in countries], fitness, rtol=1e-9)


def test_fitness_of_no_lines(spark):
    pairs = export_structure.strong_categories(export_structure.export_lines(lines_frame(spark, [""])))
    assert export_structure.country_export_fitness(pairs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_of_a_change_match_sql_and_add_up(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    # Differences of large sums agree up to the rounding of the sums themselves.
    names, expected = duckdb_rows(data_dir, export_structure.EXPORT_CHANGE_DECOMPOSITION_SQL)
    expected = {row[:2]: row[2:] for row in expected}
    exports = export_structure.export_lines(read_trade_lines(spark, data_dir))
    scale = exports.agg({"price": "max"}).first()[0]
    found = {(r[0], r[1]): r[2:] for r in export_structure.export_change_decomposition(exports).select(*names).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        np.testing.assert_allclose(row, expected[key], rtol=1e-9, atol=scale * 1e-9)
        assert row[0] == row[1] - row[2] + row[3] + row[4]


def test_one_change_by_hand(spark):
    rows = ["A;2000;1;c;Export;10;5;kg;1;k", "A;2000;2;c;Export;7;1;kg;1;k", "A;2001;1;c;Export;30;10;kg;1;k", "A;2001;3;c;Export;4;1;kg;1;k",
            "A;2003;1;c;Export;4;1;kg;1;k", "B;2001;1;c;Export;4;1;kg;1;k", "A;2001;1;c;Import;4;1;kg;1;k"]
    found = export_structure.export_change_decomposition(export_structure.export_lines(lines_frame(spark, rows)))
    assert [tuple(r) for r in found.collect()] == [("A", "2001", 17.0, 4.0, 7.0, 10.0, 10.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_revision_chains_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(revision_chains.run_revision_chain_effect(spark, data_dir), data_dir, revision_chains.REVISION_CHAIN_EFFECT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(export_structure.run_export_survival_by_country(spark, data_dir), data_dir, export_structure.EXPORT_SURVIVAL_BY_COUNTRY_SQL)


def test_survival_by_hand(spark):
    spells = {"1": (2000, 2001), "2": (2001, 2002, 2004), "3": (2003,), "4": (2002, 2003, 2004)}
    rows = [f"A;{year};{code};c;Export;1;1;kg;1;k" for code, years in spells.items() for year in years]
    found = export_structure.export_survival_by_country(export_structure.export_lines(lines_frame(spark, rows * 2)))
    assert [tuple(r) for r in found.orderBy("years").collect()] == [("A", 1, 4, 1, 0.75), ("A", 2, 2, 1, 0.375), ("A", 3, 1, 0, 0.375)]
    assert export_structure.export_survival_by_country(export_structure.export_lines(lines_frame(spark, [""]))).count() == 0
