"""Row rules the reports apply to split trade lines.

Each rule is a plain DataFrame filter or projection, so Catalyst keeps it
inside whole-stage codegen next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_short_rows(df: DataFrame, min_fields: int = 10) -> DataFrame:
    """Keep lines with at least ``min_fields`` fields; longer lines stay."""
    return df.where(F.col("n_fields") >= min_fields)


def drop_header_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop every line whose ``column`` holds that column's own header name."""
    return df.where(~F.col(column).eqNullSafe(F.lit(column)))


def slice_by(df: DataFrame, **equals: str) -> DataFrame:
    """Keep lines whose named fields equal the given texts exactly."""
    for column, text in equals.items():
        df = df.where(F.col(column) == F.lit(text))
    return df


def require_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Drop lines where any of ``columns`` is empty ('' or missing)."""
    for column in columns:
        df = df.where(F.coalesce(F.col(column) != "", F.lit(False)))
    return df


def fail_on_invalid(df: DataFrame, field: str, number: str, message: str) -> DataFrame:
    """Replace ``number`` by itself, failing the job on a non-numeric ``field``.

    The check runs on rows that reached this point only, so bad text in
    rows an earlier filter removed is harmless.
    """
    bad = (F.col(field) != "") & F.col(number).isNull()
    return df.withColumn(
        number, F.when(bad, F.raise_error(F.concat(F.lit(message), F.col(field)))).otherwise(F.col(number))
    )


def drop_invalid(df: DataFrame, number: str) -> DataFrame:
    """Drop rows whose parsed ``number`` is NULL (absent or not a number)."""
    return df.where(F.col(number).isNotNull())


def keep_positive(df: DataFrame, number: str) -> DataFrame:
    """Keep rows whose ``number`` is above zero; NaN never passes."""
    return df.where((F.col(number) > 0) & ~F.isnan(F.col(number)))
