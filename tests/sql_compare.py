"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math

import duckdb

TABLES = (
    "trade_lines", "trade_files", "areas", "commodities", "revision_files", "revision_lines",
    "pages", "embeddings", "conversations",
)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return str(value)
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def canonical(rows):
    return sorted((tuple(_canon(v) for v in row) for row in rows), key=repr)


def assert_same(spark_df, data_dir, sql):
    names, expected = duckdb_rows(data_dir, sql)
    got = spark_df.select(*names).collect()
    left, right = canonical(got), canonical(expected)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    mismatched = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatched, mismatched[:5]


def steps_before_shuffle(frame, key):
    """The steps from a scan to the first shuffle by ``key`` in a physical plan, and how many shuffles it has."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.split(f"Exchange hashpartitioning({key}#", 1)[1].split("FileScan", 1)[0], plan.count("Exchange hashpartitioning(")
