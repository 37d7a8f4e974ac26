"""Each step of the standard reports run alone over the delivered lines.

A data team inspects what one rule keeps or drops, or what one aggregate
gives, without running a whole report. Every job applies its step to the
full line table in the report reading (see :mod:`mercator.plans.reports`)
with the parameters of the scheduled reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.lines import FIELD_NAMES, is_number_text, parse_number
from mercator.operators import aggregates, filters
from mercator.operators.parse import REPORT_FIELDS_SQL, compute_once, number_sql, project_fields, split_lines
from mercator.plans.deliveries import INGEST_TRADE_LINES_SQL
from mercator.plans.reports import DEFAULT_FLOW, INVALID_PRICE_MESSAGE, REPORT_AREA, count_report_text
from mercator.session import scratch_path
from mercator.sinks.files import write_report
from mercator.sources.tables import read_trade_lines

_FIELD_COLUMNS = ("file_name", "n_fields", *FIELD_NAMES)


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(read_trade_lines(spark, data_dir)).select(*_FIELD_COLUMNS)


def _measured(fields: DataFrame, field: str, name: str) -> DataFrame:
    return compute_once(
        fields,
        **{name: parse_number(F.col(field)), f"{name}_is_number": is_number_text(F.col(field))},
    )


def run_project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trade table: every line with its fields and typed measures."""
    return project_fields(read_trade_lines(spark, data_dir))


def run_drop_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least ten fields."""
    return filters.drop_short_rows(_fields(spark, data_dir), 10)


def run_drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field lines whose year field is not the header name."""
    return filters.drop_header_rows(filters.drop_short_rows(_fields(spark, data_dir)), "year")


def run_slice_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field lines of the reported area's exports."""
    fields = filters.drop_short_rows(_fields(spark, data_dir))
    return filters.slice_by(fields, country_or_area=REPORT_AREA, flow=DEFAULT_FLOW)


def run_require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field lines with a year and a trade value."""
    return filters.require_fields(filters.drop_short_rows(_fields(spark, data_dir)), "year", "trade_usd")


def run_fail_on_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported area's export values, failing on a non-numeric one."""
    fields = filters.require_fields(
        filters.slice_by(
            filters.drop_short_rows(_fields(spark, data_dir)),
            country_or_area=REPORT_AREA,
            flow=DEFAULT_FLOW,
        ),
        "year",
        "trade_usd",
    )
    priced = _measured(fields.select("file_name", "year", "trade_usd"), "trade_usd", "price")
    return filters.fail_on_invalid(priced, "trade_usd", "price", INVALID_PRICE_MESSAGE).select(
        "file_name", "year", "trade_usd", "price"
    )


def _amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = filters.drop_header_rows(
        filters.drop_short_rows(_fields(spark, data_dir), 9), "country_or_area"
    )
    fields = filters.require_fields(fields, "quantity")
    return _measured(fields.select("file_name", "year", "country_or_area", "quantity"), "quantity", "amount")


def run_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-field lines with a numeric quantity."""
    return filters.drop_invalid(_amounts(spark, data_dir), "amount").drop("amount_is_number")


def run_keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-field lines with a positive quantity (NaN excluded)."""
    return filters.keep_positive(run_drop_invalid(spark, data_dir), "amount")


def run_count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-field lines per exact (country, flow) text."""
    fields = filters.drop_short_rows(_fields(spark, data_dir))
    return aggregates.count_by(fields, "country_or_area", "flow")


def run_mean_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric trade value per year and flow of ten-field lines."""
    fields = filters.require_fields(filters.drop_short_rows(_fields(spark, data_dir)), "trade_usd")
    priced = filters.drop_invalid(_measured(fields, "trade_usd", "price"), "price")
    return aggregates.mean_by(priced, "price", "year", "flow")


def run_extremes_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest positive quantity per year, as two rows each."""
    return aggregates.extremes_by(run_keep_positive(spark, data_dir), "amount", "year", long=True)


def run_count_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many kept nine-field lines have a non-numeric quantity."""
    flagged = _amounts(spark, data_dir).withColumn("invalid", ~F.col("amount_is_number"))
    return aggregates.count_invalid(flagged, "invalid")


def run_order_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per year and country, ordered by year then country."""
    fields = filters.drop_short_rows(_fields(spark, data_dir))
    counts = aggregates.count_by(fields, "year", "country_or_area")
    return aggregates.order_by_keys(counts, "year", "country_or_area")


def run_render_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-flow count report as numbered text lines."""
    return count_report_text(read_trade_lines(spark, data_dir), "flow")


def run_write_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the per-year count report as one text file and read it back."""
    out = path or scratch_path(spark, "report")
    write_report(count_report_text(read_trade_lines(spark, data_dir), "year"), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# Reference SQL (DuckDB, over a view ``trade_lines``).

_FIELDS = "file_name, CAST(n AS INTEGER) AS n_fields, " + ", ".join(
    f"f{i} AS {name}" for i, name in enumerate(FIELD_NAMES)
)

PROJECT_FIELDS_SQL = INGEST_TRADE_LINES_SQL
DROP_SHORT_ROWS_SQL = f"WITH {REPORT_FIELDS_SQL} SELECT {_FIELDS} FROM report_fields WHERE n >= 10"
DROP_HEADER_ROWS_SQL = f"{DROP_SHORT_ROWS_SQL} AND f1 <> 'year'"
SLICE_BY_SQL = f"{DROP_SHORT_ROWS_SQL} AND f0 = '{REPORT_AREA}' AND f4 = '{DEFAULT_FLOW}'"
REQUIRE_FIELDS_SQL = f"{DROP_SHORT_ROWS_SQL} AND f1 <> '' AND f5 <> ''"
FAIL_ON_INVALID_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT file_name, f1 AS year, f5 AS trade_usd, {number_sql('f5')} AS price "
    f"FROM report_fields WHERE n >= 10 AND f0 = '{REPORT_AREA}' AND f4 = '{DEFAULT_FLOW}' "
    "AND f1 <> '' AND f5 <> ''"
)
_AMOUNTS_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, a AS (SELECT file_name, f1 AS year, f0 AS country_or_area, f8 AS quantity, "
    f"{number_sql('f8')} AS amount FROM report_fields WHERE n >= 9 AND f0 <> 'country_or_area' AND f8 <> '')"
)
DROP_INVALID_SQL = f"{_AMOUNTS_SQL} SELECT * FROM a WHERE amount IS NOT NULL"
KEEP_POSITIVE_SQL = f"{_AMOUNTS_SQL} SELECT * FROM a WHERE amount > 0 AND NOT isnan(amount)"
COUNT_BY_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT f0 AS country_or_area, f4 AS flow, count(*) AS transactions "
    "FROM report_fields WHERE n >= 10 GROUP BY f0, f4"
)
MEAN_BY_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, p AS (SELECT f1, f4, {number_sql('f5')} AS price FROM report_fields "
    "WHERE n >= 10 AND f5 <> '') SELECT f1 AS year, f4 AS flow, avg(price) AS mean_price FROM p "
    "WHERE price IS NOT NULL GROUP BY f1, f4"
)
EXTREMES_BY_SQL = (
    f"{_AMOUNTS_SQL}, k AS (SELECT year, amount FROM a WHERE amount > 0 AND NOT isnan(amount)) "
    "SELECT year, 'max' AS extreme, max(amount) AS amount FROM k GROUP BY year "
    "UNION ALL SELECT year, 'min', min(amount) FROM k GROUP BY year"
)
COUNT_INVALID_SQL = f"{_AMOUNTS_SQL} SELECT count(*) FILTER (WHERE amount IS NULL) AS invalid_rows FROM a"
ORDER_BY_KEYS_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT f1 AS year, f0 AS country_or_area, count(*) AS transactions "
    "FROM report_fields WHERE n >= 10 GROUP BY f1, f0"
)
RENDER_REPORT_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, c AS (SELECT f4, count(*) AS k FROM report_fields WHERE n >= 10 "
    "AND f4 <> 'flow' GROUP BY f4) SELECT row_number() OVER (ORDER BY f4) AS line_no, "
    "f4 || chr(9) || CAST(k AS VARCHAR) AS line FROM c"
)
WRITE_REPORT_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, c AS (SELECT f1, count(*) AS k FROM report_fields WHERE n >= 10 "
    "AND f1 <> 'year' GROUP BY f1) SELECT f1 || chr(9) || CAST(k AS VARCHAR) AS line FROM c"
)
