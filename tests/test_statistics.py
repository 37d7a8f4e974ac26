"""Exact quantiles, trimmed means and the approximate statistics."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import lines_frame
from mercator.operators.quantiles import exact_lower_median, exact_median, exact_ranks
from mercator.plans import statistics
from sql_compare import duckdb_rows
from mercator.operators.parse import VALID_LINES_SQL


@pytest.mark.parametrize("small_group_rows", [0, 100, 1 << 17])
def test_exact_median_against_brute_force(spark, small_group_rows):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        size = rng.choice([1, 2, 3, 50, 501])
        for _ in range(size):
            kind = rng.random()
            if kind < 0.2:
                v = float(rng.randint(-5, 5))
            elif kind < 0.3:
                v = rng.choice([5e-324, -5e-324, 0.0, -0.0, 1e308, -1e308])
            else:
                v = rng.lognormvariate(10, 4) * rng.choice([1, -1])
            rows.append((f"g{g}", v))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.m) for r in exact_median(df, ["g"], "v", "m", small_group_rows).collect()}
    low = {r.g: r.m for r in exact_lower_median(df, ["g"], "v", "m", small_group_rows).collect()}
    for g in {r[0] for r in rows}:
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g][0] == n
        assert got[g][1] == (values[(n - 1) // 2] + values[n // 2]) / 2
        assert low[g] == values[(n - 1) // 2]


@pytest.mark.parametrize("small_group_rows", [0, 1 << 17])
def test_exact_ranks_many_groups(spark, small_group_rows):
    rows = [(i % 37, float((i * 7919) % 1000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "g int, v double")
    ranks = {"first": lambda n: F.lit(1), "last": lambda n: n, "q": lambda n: F.ceil(n * 0.9)}
    got = {r.g: r for r in exact_ranks(df, ["g"], "v", ranks, small_group_rows).collect()}
    for g in range(37):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g]["first"] == values[0] and got[g]["last"] == values[-1]
        assert got[g]["q"] == values[int(np.ceil(n * 0.9)) - 1]


def _brute_trim(values, sigmas=3.0):
    kept = list(values)
    rounds = 0
    while True:
        arr = np.array(kept)
        m, s = arr.mean(), arr.std()
        nxt = [v for v in kept if abs(v - m) <= sigmas * s]
        if len(nxt) == len(kept):
            return len(values), len(kept), rounds, m
        kept = nxt
        rounds += 1


def test_trimmed_mean_against_brute_force(spark):
    # Made-up trade lines with heavy-tailed values in two years.
    rng = random.Random(3)
    lines = ["country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"]
    values = {"2001": [], "2002": []}
    for year in values:
        for _ in range(400):
            v = float(int(rng.paretovariate(1.2) * 100))
            values[year].append(v)
            lines.append(f"A;{year};1;c;Export;{int(v)};1;kg;1;cat")
    got = {r.year: r for r in statistics.trimmed_mean_price_by_year(lines_frame(spark, lines)).collect()}
    for year, vals in values.items():
        start, kept, rounds, mean = _brute_trim(vals)
        row = got[year]
        assert (row.start_lines, row.kept_lines, row.rounds) == (start, kept, rounds)
        assert row.trimmed_mean == pytest.approx(mean, rel=1e-9)


@pytest.fixture(scope="module")
def valid_prices(data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    names, rows = duckdb_rows(data_dir, f"WITH {VALID_LINES_SQL} SELECT year, country_or_area, comm_code, price FROM valid")
    return data_dir, rows


def test_approx_distinct_within_tolerance(spark, valid_prices):
    data_dir, rows = valid_prices
    exact = {}
    for _, country, code, _ in rows:
        exact.setdefault(country, set()).add(code)
    for r in statistics.run_approx_distinct_commodities_by_country(spark, data_dir).collect():
        true = len(exact[r.country_or_area])
        tolerance = 0.05 if true < 100 else 0.10
        assert abs(r.commodities_estimate - true) <= max(round(tolerance * true), 0)


def test_approx_quantiles_within_rank_tolerance(spark, valid_prices):
    data_dir, rows = valid_prices
    by_year = {}
    for year, _, _, price in rows:
        by_year.setdefault(year, []).append(price)
    for r in statistics.run_approx_price_quantiles_by_year(spark, data_dir).collect():
        values = sorted(by_year[r.year])
        n = len(values)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert got in values
            lo = np.searchsorted(values, got, side="left") + 1
            hi = np.searchsorted(values, got, side="right")
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1
        assert r.p25 <= r.p50 <= r.p75 <= r.p99


def test_approx_top_commodities_rules(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, counts = duckdb_rows(
        data_dir,
        "WITH s AS (SELECT string_split(rtrim(CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value)-1) "
        "ELSE value END, ';'), ';') AS f FROM trade_lines) SELECT f[3], count(*) FROM s "
        "WHERE len(f) >= 10 AND replace(f[1], chr(65279), '') <> 'country_or_area' GROUP BY 1",
    )
    total = sum(c for _, c in counts)
    true = dict(counts)
    got = {r.comm_code: r.lines_estimate for r in statistics.run_approx_top_commodities(spark, data_dir).collect()}
    assert len(got) <= 200
    for code, c in true.items():
        if c >= 0.01 * total:
            assert code in got
    for code, est in got.items():
        assert true[code] >= 0.005 * total
        assert abs(est - true[code]) <= 0.001 * total


def test_trimming_with_folding_matches_brute_force(spark, monkeypatch):
    from mercator.operators import trimming

    monkeypatch.setattr(trimming, "_MAX_CELLS", 8)
    monkeypatch.setattr(trimming, "_KEEP_ENDS", 2)
    monkeypatch.setattr(trimming, "_FETCH_ROWS", 64)
    rng = random.Random(5)
    # Made-up values: heavy-tailed, with repeats, in three groups.
    rows = [(f"g{g}", float(int(rng.paretovariate(1.1) * 50))) for g in range(3) for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in trimming.trimmed_means(df, "g", "v").collect()}
    for g in {r[0] for r in rows}:
        start, kept, rounds, mean = _brute_trim([v for k, v in rows if k == g])
        row = got[g]
        assert (row.start_lines, row.kept_lines, row.rounds) == (start, kept, rounds)
        assert row.trimmed_mean == pytest.approx(mean, rel=1e-9)


def test_fold_combines_cells_exactly():
    import struct

    from mercator.operators import trimming

    def key(v):
        bits = struct.unpack(">q", struct.pack(">d", v + 0.0))[0]
        return bits if bits >= 0 else bits ^ 0x7FFFFFFFFFFFFFFF

    rng = random.Random(9)
    # Made-up values spread over a few binades, with repeats.
    values = sorted(float(rng.choice([1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233]) * rng.random() + 1)
                    for _ in range(400))
    exact = {}
    for v in values:
        exact.setdefault(v, []).append(v)
    cells = {f: [] for f in trimming._CELL_FIELDS}
    for v, group in exact.items():
        for f, x in zip(trimming._CELL_FIELDS, (0, key(v), len(group), v * len(group), 0.0, v, v)):
            cells[f].append(x)
    cells = trimming._sorted_cells({f: np.array(a) for f, a in cells.items()})
    folded = trimming._fold(cells, np.array([], dtype=np.int64), keep_ends=0)
    assert len(folded["c"]) < len(cells["c"])
    folded = trimming._sorted_cells(folded)
    for i in range(len(folded["c"])):
        prefix = folded["prefix"][i]
        members = [v for v in values if key(v) >> 48 == prefix]
        if folded["shift"][i] == 48:
            assert folded["c"][i] == len(members)
            assert folded["s1"][i] == pytest.approx(sum(members))
            assert folded["m2"][i] == pytest.approx(float(np.var(members) * len(members)), rel=1e-9, abs=1e-9)
            assert (folded["mn"][i], folded["mx"][i]) == (min(members), max(members))


def test_trimming_fetches_few_cells_at_a_time(spark, monkeypatch):
    from mercator.operators import trimming

    monkeypatch.setattr(trimming, "_FETCH_ROWS", 64)
    fetched, collect = [], trimming._collect_cells

    def counted(cells):
        found = collect(cells)
        fetched.append(sum(len(group["c"]) for group in found.values()))
        return found

    monkeypatch.setattr(trimming, "_collect_cells", counted)
    # Made-up values, nearly all different, many of them within one cell of the first histogram.
    rng = random.Random(8)
    values = [rng.gauss(100, 1) for _ in range(20_000)]
    row = trimming.trimmed_means(spark.createDataFrame([("a", v) for v in values], "g string, v double"), "g", "v").first()
    start, kept, rounds, mean = _brute_trim(values)
    assert (row.start_lines, row.kept_lines, row.rounds) == (start, kept, rounds)
    assert row.trimmed_mean == pytest.approx(mean, rel=1e-9)
    assert len(fetched) > 1 and max(fetched) <= 2 * 256 + 64
