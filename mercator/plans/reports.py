"""The eight standard trade reports and their text files.

Each report reads the raw delivered lines in the report reading (no
byte-order mark or carriage-return removal) and applies its own rules for
short, header and non-numeric lines; the rules differ per report and are
part of what each report means. Functions take a DataFrame of
lines (``file_name``, ``value``) and return a DataFrame; ``run_*``
functions read the lines from a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.formats import PLAIN_10, plain_decimal, render_report
from mercator.functions.lines import is_number_text, parse_number
from mercator.operators.aggregates import count_by, count_invalid, extremes_by, mean_by
from mercator.operators.filters import (
    drop_header_rows,
    drop_invalid,
    drop_short_rows,
    fail_on_invalid,
    keep_positive,
    require_fields,
    slice_by,
)
from mercator.operators.ordering import number_rows
from mercator.operators.parse import (
    NUMBER_SQL_PATTERN,
    REPORT_FIELDS_SQL,
    compute_once,
    number_sql,
    split_lines,
)
from mercator.sources.tables import read_trade_lines

# Default parameters of the standard reports.
DEFAULT_COUNTRY = "Brazil"
DEFAULT_FLOW = "Export"
DEFAULT_YEAR = "2016"

# The area the scheduled jobs report on: the largest reporter of the
# delivered data, which holds no lines for the default country.
REPORT_AREA = "Arvandia"

INVALID_PRICE_MESSAGE = "trade value is not a number: "


def country_transaction_count(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Lines of one country: ``country_or_area``, ``transactions``.

    Lines need ten fields and the exact country name; no match, no row.
    """
    fields = slice_by(drop_short_rows(split_lines(lines)), country_or_area=country)
    return count_by(fields, "country_or_area")


def transactions_by_label(lines: DataFrame, label: str) -> DataFrame:
    """Lines per exact ``label`` text (``year``, ``category`` or ``flow``).

    Lines need ten fields; header lines (the label equal to its own name)
    are dropped. Empty and odd texts are groups of their own.
    """
    fields = drop_header_rows(drop_short_rows(split_lines(lines)), label)
    return count_by(fields, label)


def transactions_by_year(lines: DataFrame) -> DataFrame:
    return transactions_by_label(lines, "year")


def transactions_by_category(lines: DataFrame) -> DataFrame:
    return transactions_by_label(lines, "category")


def transactions_by_flow(lines: DataFrame) -> DataFrame:
    return transactions_by_label(lines, "flow")


def _mean_price(lines: DataFrame, **slice_equals: str) -> DataFrame:
    fields = drop_short_rows(split_lines(lines))
    fields = require_fields(slice_by(fields, **slice_equals), "year", "trade_usd")
    priced = compute_once(fields.select("year", "trade_usd"), price=parse_number(F.col("trade_usd")))
    checked = fail_on_invalid(priced, "trade_usd", "price", INVALID_PRICE_MESSAGE)
    return mean_by(checked, "price", "year")


def mean_price_by_year(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's mean trade value per year: ``year``, ``mean_price``.

    The job fails when a kept line's trade value is not a number.
    """
    return _mean_price(lines, country_or_area=country)


def mean_export_price_by_year(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """:func:`mean_price_by_year` for one flow ('Re-Export' is not 'Export')."""
    return _mean_price(lines, country_or_area=country, flow=flow)


def price_extremes(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Highest and lowest trade value of one country-year as two rows.

    ``extreme`` is 'max' or 'min'. Non-numeric and NaN values are dropped;
    negative values and Infinity count as they are. No value, no rows.
    """
    fields = drop_short_rows(split_lines(lines))
    fields = require_fields(slice_by(fields, country_or_area=country, year=year), "trade_usd")
    fields = drop_header_rows(fields, "year")
    priced = compute_once(fields.select("year", "trade_usd"), price=parse_number(F.col("trade_usd")))
    priced = drop_invalid(priced, "price").where(~F.isnan("price"))
    return extremes_by(priced, "price", "year", long=True).select("extreme", "price")


def _amount_lines(lines: DataFrame) -> DataFrame:
    fields = drop_header_rows(drop_short_rows(split_lines(lines), 9), "country_or_area")
    fields = require_fields(fields, "quantity")
    return compute_once(
        fields.select("year", "country_or_area", "flow", "quantity"),
        amount=parse_number(F.col("quantity")),
        amount_is_number=is_number_text(F.col("quantity")),
    )


def amount_extremes_by_year_country(lines: DataFrame) -> DataFrame:
    """Largest and smallest positive quantity per year and country.

    Lines need nine fields (an empty category still counts), a quantity and
    no header name. Non-numeric, zero, negative and NaN quantities are
    dropped; Infinity is positive. Columns ``year``, ``country_or_area``,
    ``max_amount``, ``min_amount``.
    """
    amounts = keep_positive(drop_invalid(_amount_lines(lines), "amount"), "amount")
    return extremes_by(
        amounts, "amount", "year", "country_or_area", names=("max_amount", "min_amount")
    )


def invalid_amount_count(lines: DataFrame) -> DataFrame:
    """One row, ``invalid_rows``: kept lines whose quantity is not a number.

    Kept lines are those of :func:`amount_extremes_by_year_country` before
    the number check.
    """
    flagged = _amount_lines(lines).withColumn("invalid", ~F.col("amount_is_number"))
    return count_invalid(flagged, "invalid")


# Text files of the reports.


def count_report_text(lines: DataFrame, by: str = "year") -> DataFrame:
    """``line_no``, ``line``: label TAB count, by ascending label."""
    counts = transactions_by_label(lines, by)
    rendered = counts.select(
        F.col(by).alias("_key"),
        F.concat(F.col(by), F.lit("\t"), F.col("transactions").cast("string")).alias("line"),
    )
    return number_rows(rendered, "_key").select("line_no", "line")


def render_mean_report(means: DataFrame) -> DataFrame:
    rendered = means.select(
        "year", F.concat(F.col("year"), F.lit("\t"), plain_decimal(F.col("mean_price"))).alias("line")
    )
    return number_rows(rendered, "year").select("line_no", "line")


def mean_price_report_text(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """``line_no``, ``line``: year TAB mean as plain decimal text."""
    return render_mean_report(mean_price_by_year(lines, country))


def render_price_extremes(extremes: DataFrame, year: str) -> DataFrame:
    label = F.when(F.col("extreme") == "max", F.lit(f"mais cara {year}")).otherwise(
        F.lit(f"mais barata {year}")
    )
    rendered = extremes.select(
        F.when(F.col("extreme") == "max", 1).otherwise(2).cast("bigint").alias("line_no"),
        F.concat(label, F.lit("\t"), plain_decimal(F.col("price"), PLAIN_10)).alias("line"),
    )
    return rendered


def price_extremes_report_text(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Two lines, max first: 'mais cara YEAR' / 'mais barata YEAR' TAB value."""
    return render_price_extremes(price_extremes(lines, country, year), year)


def render_amount_extremes(extremes: DataFrame) -> DataFrame:
    rendered = render_report(
        extremes, ["year", "country_or_area"], [("max_amount", "plain"), ("min_amount", "java")]
    )
    return number_rows(rendered, "year", "country_or_area").select("line_no", "line")


def amount_extremes_report_text(lines: DataFrame) -> DataFrame:
    """``line_no``, ``line``: year|country TAB max (plain) TAB min (Java text)."""
    return render_amount_extremes(amount_extremes_by_year_country(lines))


# Jobs over a data folder.


def run_country_transaction_count(spark: SparkSession, data_dir: str, country: str = REPORT_AREA) -> DataFrame:
    return country_transaction_count(read_trade_lines(spark, data_dir), country)


def run_transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_by_year(read_trade_lines(spark, data_dir))


def run_transactions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_by_category(read_trade_lines(spark, data_dir))


def run_transactions_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_by_flow(read_trade_lines(spark, data_dir))


def run_mean_price_by_year(spark: SparkSession, data_dir: str, country: str = REPORT_AREA) -> DataFrame:
    return mean_price_by_year(read_trade_lines(spark, data_dir), country)


def run_mean_export_price_by_year(
    spark: SparkSession, data_dir: str, country: str = REPORT_AREA, flow: str = DEFAULT_FLOW
) -> DataFrame:
    return mean_export_price_by_year(read_trade_lines(spark, data_dir), country, flow)


def run_price_extremes(
    spark: SparkSession, data_dir: str, country: str = REPORT_AREA, year: str = DEFAULT_YEAR
) -> DataFrame:
    return price_extremes(read_trade_lines(spark, data_dir), country, year)


def run_amount_extremes_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_extremes_by_year_country(read_trade_lines(spark, data_dir))


def run_invalid_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_amount_count(read_trade_lines(spark, data_dir))


def run_count_report_text(spark: SparkSession, data_dir: str, by: str = "year") -> DataFrame:
    return count_report_text(read_trade_lines(spark, data_dir), by)


def run_mean_price_report_text(spark: SparkSession, data_dir: str, country: str = REPORT_AREA) -> DataFrame:
    return mean_price_report_text(read_trade_lines(spark, data_dir), country)


def run_price_extremes_report_text(
    spark: SparkSession, data_dir: str, country: str = REPORT_AREA, year: str = DEFAULT_YEAR
) -> DataFrame:
    return price_extremes_report_text(read_trade_lines(spark, data_dir), country, year)


def run_amount_extremes_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_extremes_report_text(read_trade_lines(spark, data_dir))


# All eight reports in one run.

REPORT_NAMES = (
    "country_transaction_count",
    "transactions_by_year",
    "transactions_by_category",
    "transactions_by_flow",
    "mean_price_by_year",
    "mean_export_price_by_year",
    "price_extremes",
    "amount_extremes_by_year_country",
)


def report_texts(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW, year: str = DEFAULT_YEAR
) -> dict:
    """For each standard report, a function that returns its text lines in order."""
    def country_text():
        counts = country_transaction_count(lines, country)
        return counts.select(
            F.lit(1).cast("bigint").alias("line_no"),
            F.concat("country_or_area", F.lit("\t"), F.col("transactions").cast("string")).alias("line"),
        )

    return {
        "country_transaction_count": country_text,
        "transactions_by_year": lambda: count_report_text(lines, "year"),
        "transactions_by_category": lambda: count_report_text(lines, "category"),
        "transactions_by_flow": lambda: count_report_text(lines, "flow"),
        "mean_price_by_year": lambda: render_mean_report(mean_price_by_year(lines, country)),
        "mean_export_price_by_year": lambda: render_mean_report(
            mean_export_price_by_year(lines, country, flow)
        ),
        "price_extremes": lambda: render_price_extremes(price_extremes(lines, country, year), year),
        "amount_extremes_by_year_country": lambda: amount_extremes_report_text(lines),
    }


def all_reports_run(
    lines: DataFrame,
    output_dir: str,
    country: str = DEFAULT_COUNTRY,
    flow: str = DEFAULT_FLOW,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Run the eight reports over one reading of the lines.

    The lines are split once and stored as Parquet below the shared
    checkpoint folder; every report then reads only the field columns it
    needs from that table. Each report is written as one text file to
    ``output_dir/<report>``, replacing the previous folder. A mean report
    whose slice holds an unparsable trade value fails alone, its folder
    replaced by one with no lines; the others still run. The invalid
    quantity count goes to ``output_dir/invalid_amount_count``. Returns
    ``report``, ``status`` ('ok' or 'failed') and ``lines`` written.
    """
    from mercator.session import scratch_path
    from mercator.sinks.files import write_report

    spark = lines.sparkSession
    split_path = scratch_path(spark, "report-fields")
    split_lines(lines.select("file_name", "value")).write.parquet(split_path)
    cached = spark.read.parquet(split_path)
    results = []
    for name, build in report_texts(cached, country, flow, year).items():
        path = f"{output_dir.rstrip('/')}/{name}"
        try:
            write_report(build(), path)
        except Exception as error:
            if "USER_RAISED_EXCEPTION" not in str(error) and INVALID_PRICE_MESSAGE not in str(error):
                raise
            # Replace the previous output by an empty report, so no
            # stale or half-written lines remain for a failed report.
            spark.createDataFrame([], "line string").coalesce(1).write.mode("overwrite").text(path)
            results.append((name, "failed", None))
            continue
        results.append((name, "ok", spark.read.text(path).count()))
    invalid = invalid_amount_count(cached).select(
        F.lit(1).cast("bigint").alias("line_no"), F.col("invalid_rows").cast("string").alias("line")
    )
    write_report(invalid, f"{output_dir.rstrip('/')}/invalid_amount_count")
    return spark.createDataFrame(results, "report string, status string, lines bigint")


def run_one_report(
    spark: SparkSession,
    data_dir: str,
    report: str = "mean_export_price_by_year",
    country: str = REPORT_AREA,
    flow: str = DEFAULT_FLOW,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """The text lines of any one standard report; parameters that it doesn't take change nothing."""
    texts = report_texts(read_trade_lines(spark, data_dir), country, flow, year)
    if report not in texts:
        raise ValueError(f"unknown report {report!r}; known are " + ", ".join(texts))
    return texts[report]()


def run_all_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = REPORT_AREA,
    flow: str = DEFAULT_FLOW,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    from mercator.session import scratch_path

    out = output_dir or scratch_path(spark, "reports")
    return all_reports_run(read_trade_lines(spark, data_dir), out, country, flow, year)


# Reference SQL (DuckDB, over a view ``trade_lines``) for the scheduled jobs.

COUNTRY_TRANSACTION_COUNT_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT f0 AS country_or_area, count(*) AS transactions "
    f"FROM report_fields WHERE n >= 10 AND f0 = '{REPORT_AREA}' GROUP BY f0"
)


def _label_count_sql(label: str, index: int) -> str:
    return (
        f"WITH {REPORT_FIELDS_SQL} SELECT f{index} AS {label}, count(*) AS transactions "
        f"FROM report_fields WHERE n >= 10 AND f{index} <> '{label}' GROUP BY f{index}"
    )


TRANSACTIONS_BY_YEAR_SQL = _label_count_sql("year", 1)
TRANSACTIONS_BY_CATEGORY_SQL = _label_count_sql("category", 9)
TRANSACTIONS_BY_FLOW_SQL = _label_count_sql("flow", 4)

MEAN_EXPORT_PRICE_BY_YEAR_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT f1 AS year, avg({number_sql('f5')}) AS mean_price "
    f"FROM report_fields WHERE n >= 10 AND f0 = '{REPORT_AREA}' AND f4 = '{DEFAULT_FLOW}' "
    "AND f1 <> '' AND f5 <> '' GROUP BY f1"
)

PRICE_EXTREMES_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, p AS (SELECT {number_sql('f5')} AS price FROM report_fields "
    f"WHERE n >= 10 AND f0 = '{REPORT_AREA}' AND f1 = '{DEFAULT_YEAR}' AND f5 <> ''), "
    "k AS (SELECT price FROM p WHERE price IS NOT NULL AND NOT isnan(price)) "
    "SELECT 'max' AS extreme, max(price) AS price FROM k HAVING count(*) > 0 "
    "UNION ALL SELECT 'min', min(price) FROM k HAVING count(*) > 0"
)

AMOUNT_EXTREMES_BY_YEAR_COUNTRY_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, a AS (SELECT f1 AS year, f0 AS country_or_area, "
    f"{number_sql('f8')} AS amount FROM report_fields "
    "WHERE n >= 9 AND f0 <> 'country_or_area' AND f8 <> '') "
    "SELECT year, country_or_area, max(amount) AS max_amount, min(amount) AS min_amount "
    "FROM a WHERE amount > 0 AND NOT isnan(amount) GROUP BY year, country_or_area"
)

INVALID_AMOUNT_COUNT_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT count(*) AS invalid_rows FROM report_fields "
    "WHERE n >= 9 AND f0 <> 'country_or_area' AND f8 <> '' "
    f"AND NOT regexp_full_match(f8, '{NUMBER_SQL_PATTERN}')"
)

COUNT_REPORT_TEXT_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, c AS (SELECT f1, count(*) AS k FROM report_fields WHERE n >= 10 "
    "AND f1 <> 'year' GROUP BY f1) SELECT row_number() OVER (ORDER BY f1) AS line_no, "
    "f1 || chr(9) || CAST(k AS VARCHAR) AS line FROM c"
)


ONE_REPORT_SQL = (
    f"WITH m AS ({MEAN_EXPORT_PRICE_BY_YEAR_SQL}) SELECT row_number() OVER (ORDER BY year) AS line_no, year || chr(9) || "
    r"regexp_replace(CAST(mean_price AS VARCHAR), '\.0$', '') AS line FROM m"
)


def _mean_status_sql(flow_filter: str) -> str:
    kept = (
        f"WITH {REPORT_FIELDS_SQL} SELECT f1, f5 FROM report_fields WHERE n >= 10 AND f0 = '{REPORT_AREA}' "
        f"{flow_filter} AND f1 <> '' AND f5 <> ''"
    )
    bad = f"(SELECT count(*) FROM ({kept}) k WHERE NOT regexp_full_match(f5, '{NUMBER_SQL_PATTERN}'))"
    groups = f"(SELECT count(DISTINCT f1) FROM ({kept}) k)"
    return (
        f"CASE WHEN {bad} > 0 THEN 'failed' ELSE 'ok' END, "
        f"CASE WHEN {bad} > 0 THEN NULL ELSE {groups} END"
    )


ALL_REPORTS_RUN_SQL = " UNION ALL ".join(
    [
        f"SELECT 'country_transaction_count' AS report, 'ok' AS status, "
        f"(SELECT count(*) FROM ({COUNTRY_TRANSACTION_COUNT_SQL}) q) AS lines",
        f"SELECT 'transactions_by_year', 'ok', (SELECT count(*) FROM ({TRANSACTIONS_BY_YEAR_SQL}) q)",
        f"SELECT 'transactions_by_category', 'ok', (SELECT count(*) FROM ({TRANSACTIONS_BY_CATEGORY_SQL}) q)",
        f"SELECT 'transactions_by_flow', 'ok', (SELECT count(*) FROM ({TRANSACTIONS_BY_FLOW_SQL}) q)",
        f"SELECT 'mean_price_by_year', {_mean_status_sql('')}",
        f"SELECT 'mean_export_price_by_year', {_mean_status_sql(f'AND f4 = {chr(39)}{DEFAULT_FLOW}{chr(39)}')}",
        f"SELECT 'price_extremes', 'ok', (SELECT count(*) FROM ({PRICE_EXTREMES_SQL}) q)",
        f"SELECT 'amount_extremes_by_year_country', 'ok', "
        f"(SELECT count(*) FROM ({AMOUNT_EXTREMES_BY_YEAR_COUNTRY_SQL}) q)",
    ]
)
