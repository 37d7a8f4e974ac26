"""Keyed aggregates of the reports.

All of them are algebraic (count, sum, max, min), so Spark computes a
partial aggregate in every map task and shuffles one row per key and task.
A key holding a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "transactions") -> DataFrame:
    """Rows per key, duplicates included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, measure: str, *keys: str, name: str = "mean_price") -> DataFrame:
    """Plain mean of ``measure`` per key; NaN and Infinity carry into it."""
    return df.groupBy(*keys).agg(F.avg(measure).alias(name))


def extremes_by(
    df: DataFrame,
    measure: str,
    *keys: str,
    names: tuple[str, str] = ("max_value", "min_value"),
    long: bool = False,
) -> DataFrame:
    """Largest and smallest ``measure`` per key in one pass.

    With ``long`` the two values come back as two rows, ``extreme`` being
    'max' then 'min', next to ``keys``. A key with no rows gives no row.
    """
    wide = df.groupBy(*keys).agg(F.max(measure).alias(names[0]), F.min(measure).alias(names[1]))
    if not long:
        return wide
    return wide.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("max").alias("extreme"), F.col(names[0]).alias(measure)),
                F.struct(F.lit("min").alias("extreme"), F.col(names[1]).alias(measure)),
            )
        ),
    )


def count_invalid(df: DataFrame, flag: str, name: str = "invalid_rows") -> DataFrame:
    """One row: how many rows have ``flag`` true (0 on empty input)."""
    return df.agg(F.count_if(F.col(flag)).cast("bigint").alias(name))


def order_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending order by text keys, compared by code point."""
    return df.orderBy(*[F.col(k).asc() for k in keys])
