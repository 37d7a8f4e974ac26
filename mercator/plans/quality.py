"""Data-quality checks over delivered lines and the reference lists.

Validation sorts every line into passing or failing with the first rule it
breaks; the other checks profile files, the manifest, repeated lines and
labels that do not match the area and commodity lists. All of them are
keyed aggregates or joins against small reference lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.lines import TOTALS_CATEGORY, is_flow, is_year
from mercator.operators.joins import broadcast_reference
from mercator.operators.parse import (
    CLEAN_FIELDS_SQL,
    HEADER_FIELD,
    NUMBER_SQL_PATTERN,
    REPORT_FIELDS_SQL,
    VALID_LINES_SQL,
    number_sql,
    split_lines,
    valid_trades,
    with_measures,
)
from mercator.plans.breakdowns import counted_lines
from mercator.sources.tables import load_table, read_trade_files, read_trade_lines

# Quarantine reasons, in the order the rules are checked.
REASONS = ("blank", "header", "field_count", "country", "year", "flow", "price", "amount")


def _finite(number: Column) -> Column:
    return (
        number.isNotNull()
        & ~F.isnan(number)
        & (number != float("inf"))
        & (number != float("-inf"))
    )


def with_validation(lines: DataFrame) -> DataFrame:
    """Clean-split lines with ``reason``: the first rule broken, or NULL.

    Rules in order: blank line, header line, fewer than ten fields, empty
    country, year not four digits, flow not one of the four, trade value
    empty or not a finite number, quantity present but not a number.
    """
    measured = with_measures(split_lines(lines, clean=True))
    reason = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("country_or_area") == HEADER_FIELD, F.lit("header"))
        .when(F.col("n_fields") < 10, F.lit("field_count"))
        .when(F.col("country_or_area") == "", F.lit("country"))
        .when(~is_year(F.col("year")), F.lit("year"))
        .when(~is_flow(F.col("flow")), F.lit("flow"))
        .when(~_finite(F.col("price_number")), F.lit("price"))
        .when((F.col("quantity") != "") & F.col("quantity_number").isNull(), F.lit("amount"))
    )
    return measured.withColumn("reason", reason)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Failing lines, repeats included: ``file_name``, ``value``, ``reason``."""
    return with_validation(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "value", "reason"
    )


def passing_lines(lines: DataFrame) -> DataFrame:
    """Lines that break no validation rule, typed for the trade table."""
    return with_validation(lines).where(F.col("reason").isNull()).select(
        "file_name",
        "value",
        "country_or_area",
        "year",
        "comm_code",
        "commodity",
        "flow",
        "quantity_name",
        "category",
        F.col("price_number").alias("price"),
        F.col("weight_number").alias("weight"),
        F.col("quantity_number").alias("amount"),
    )


def split_valid_and_quarantine(lines: DataFrame, trade_path: str, quarantine_path: str) -> None:
    """Write passing lines to the trade table and failing ones to quarantine.

    Bad lines never stop the run; the two outputs together hold every line
    exactly once.
    """
    passing_lines(lines).write.mode("overwrite").partitionBy("year").parquet(trade_path)
    quarantine_bad_lines(lines).write.mode("overwrite").parquet(quarantine_path)


def line_field_profile(lines: DataFrame) -> DataFrame:
    """Lines per field count (report reading; an empty line has one field)."""
    return (
        split_lines(lines)
        .groupBy(F.col("n_fields").cast("int").alias("n_fields"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _declared_lines(files: DataFrame) -> DataFrame:
    return files.groupBy("file_name").agg(F.max("declared_lines").alias("declared_lines"))


def file_validation_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: lines, header, short and valid lines, declared count."""
    checked = with_validation(lines)
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("country_or_area") == HEADER_FIELD).cast("bigint").alias("header_lines"),
        F.count_if(F.col("n_fields") < 10).cast("bigint").alias("short_lines"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("valid_lines"),
    )
    return per_file.join(_declared_lines(files), "file_name", "left")


def manifest_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Disagreements between the manifest and the received lines.

    ``issue`` is 'no_lines', 'not_in_manifest', 'count_missing' or
    'count_mismatch'; files that agree give no row.
    """
    received = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("received_lines"))
    manifest = files.groupBy("file_name").agg(
        F.max("declared_lines").alias("declared_lines"),
        F.lit(True).alias("_listed"),
    )
    both = manifest.join(received, "file_name", "full_outer")
    issue = (
        F.when(F.col("received_lines").isNull(), F.lit("no_lines"))
        .when(F.col("_listed").isNull(), F.lit("not_in_manifest"))
        .when(F.col("declared_lines").isNull(), F.lit("count_missing"))
        .when(F.col("declared_lines") != F.col("received_lines"), F.lit("count_mismatch"))
    )
    return (
        both.select(
            "file_name",
            issue.alias("issue"),
            "declared_lines",
            F.when(F.col("_listed") & F.col("received_lines").isNull(), F.lit(0))
            .otherwise(F.col("received_lines"))
            .cast("bigint")
            .alias("received_lines"),
        )
        .where(F.col("issue").isNotNull())
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """(file, line) pairs occurring more than once, header lines aside.

    Equal lines are brought together before they are counted. Most lines are
    unique, so counting within each part of the input first would hold nearly
    all of its text in memory.
    """
    text = split_lines(lines, clean=True)
    data = text.where(~F.col("text").startswith(HEADER_FIELD + ";"))
    together = data.select("file_name", "value").repartition("file_name", "value")
    counts = together.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def _normalized(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def unknown_area_names(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Country names that are not canonical area names, with a suggestion.

    The suggestion is the one area name equal to the text after trimming
    white space and lower-casing both; NULL when none or several match.
    """
    names = counted_lines(lines, clean=True).groupBy("country_or_area").agg(
        F.count(F.lit(1)).alias("lines")
    )
    canonical = broadcast_reference(areas.select(F.col("area_name")).distinct())
    unknown = names.join(
        canonical, names["country_or_area"] == canonical["area_name"], "left_anti"
    )
    keyed = broadcast_reference(
        areas.select(_normalized(F.col("area_name")).alias("_key"), "area_name")
        .distinct()
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_matches"), F.min("area_name").alias("_name"))
    )
    suggested = unknown.withColumn("_key", _normalized(F.col("country_or_area"))).join(
        keyed, "_key", "left"
    )
    return suggested.select(
        "country_or_area",
        "lines",
        F.when(F.col("_matches") == 1, F.col("_name")).alias("suggestion"),
    )


def unknown_commodity_codes(lines: DataFrame, commodities: DataFrame) -> DataFrame:
    """Codes missing from the commodity list (other than 'TOTAL')."""
    codes = (
        counted_lines(lines, clean=True)
        .where(F.col("comm_code") != "TOTAL")
        .groupBy("comm_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("file_name").alias("first_file"))
    )
    listed = broadcast_reference(commodities.select("comm_code").distinct())
    return codes.join(listed, "comm_code", "left_anti")


def category_code_mismatch(lines: DataFrame, commodities: DataFrame) -> DataFrame:
    """Lines whose category differs from the listed category of their code."""
    listed = broadcast_reference(
        commodities.select("comm_code", F.col("category").alias("listed_category"))
    )
    joined = counted_lines(lines, clean=True).join(listed, "comm_code", "inner")
    return (
        joined.where(F.col("category") != F.col("listed_category"))
        .groupBy("comm_code", F.col("category").alias("line_category"), "listed_category")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quantity_unit_consistency(lines: DataFrame, unit: str = "Mass in kilograms") -> DataFrame:
    """Per year, whether kilogram quantities equal the stated weight."""
    kilos = with_measures(counted_lines(lines, clean=True).where(F.col("quantity_name") == unit))
    weight_ok = _finite(F.col("weight_number"))
    quantity_ok = _finite(F.col("quantity_number"))
    checked = weight_ok & quantity_ok
    invalid_weight = (F.col("weight_kg") != "") & ~weight_ok
    invalid_quantity = (F.col("quantity") != "") & ~quantity_ok
    return kilos.groupBy("year").agg(
        F.count_if(checked).cast("bigint").alias("checked_lines"),
        F.count_if(checked & (F.col("weight_number") != F.col("quantity_number")))
        .cast("bigint")
        .alias("mismatched_lines"),
        F.count_if((F.col("weight_kg") == "") | (F.col("quantity") == ""))
        .cast("bigint")
        .alias("missing_lines"),
        F.count_if(invalid_weight | invalid_quantity).cast("bigint").alias("invalid_lines"),
    )


def totals_reconciliation(lines: DataFrame) -> DataFrame:
    """All-commodities total lines against the sum of the detail lines."""
    is_total = F.col("category") == TOTALS_CATEGORY
    sums = (
        valid_trades(lines, include_totals=True)
        .groupBy("country_or_area", "year", "flow")
        .agg(
            F.sum(F.when(is_total, F.col("price"))).alias("reported_total"),
            F.sum(F.when(~is_total, F.col("price"))).alias("detail_total"),
        )
    )
    return sums.withColumn("difference", F.col("reported_total") - F.col("detail_total"))


def reporting_coverage_gaps(lines: DataFrame) -> DataFrame:
    """Years missing strictly inside each country's first-to-last span.

    Spans are bounded by the four-digit year format, so expanding one
    country's span produces at most a few thousand candidate years.
    """
    years = (
        counted_lines(lines, clean=True)
        .where(is_year(F.col("year")))
        .select("country_or_area", F.col("year").cast("int").alias("y"))
        .distinct()
    )
    spans = years.groupBy("country_or_area").agg(
        F.min("y").alias("first"), F.max("y").alias("last")
    )
    candidates = spans.where(F.col("last") - F.col("first") > 1).select(
        "country_or_area",
        "first",
        "last",
        F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1)).alias("y"),
    )
    missing = candidates.join(years, ["country_or_area", "y"], "left_anti")
    return missing.select(
        "country_or_area",
        _year_text("y").alias("missing_year"),
        _year_text("first").alias("first_year"),
        _year_text("last").alias("last_year"),
    )


def _year_text(column: str) -> Column:
    return F.lpad(F.col(column).cast("string"), 4, "0")


def run_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_bad_lines(read_trade_lines(spark, data_dir))


def run_line_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_field_profile(read_trade_lines(spark, data_dir))


def run_file_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_validation_summary(read_trade_lines(spark, data_dir), read_trade_files(spark, data_dir))


def run_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_reconciliation(read_trade_lines(spark, data_dir), read_trade_files(spark, data_dir))


def run_duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lines_report(read_trade_lines(spark, data_dir))


def run_unknown_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_area_names(read_trade_lines(spark, data_dir), load_table(spark, data_dir, "areas"))


def run_unknown_commodity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_commodity_codes(
        read_trade_lines(spark, data_dir), load_table(spark, data_dir, "commodities")
    )


def run_category_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_code_mismatch(
        read_trade_lines(spark, data_dir), load_table(spark, data_dir, "commodities")
    )


def run_quantity_unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantity_unit_consistency(read_trade_lines(spark, data_dir))


def run_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_reconciliation(read_trade_lines(spark, data_dir))


def run_reporting_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_coverage_gaps(read_trade_lines(spark, data_dir))



# Reference SQL (DuckDB, over views named as the tables).

LINE_FIELD_PROFILE_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT CAST(n AS INTEGER) AS n_fields, count(*) AS lines "
    "FROM report_fields GROUP BY n"
)

REASON_SQL = (
    "CASE WHEN text = '' THEN 'blank' WHEN f0 = 'country_or_area' THEN 'header' "
    "WHEN n < 10 THEN 'field_count' WHEN f0 = '' THEN 'country' "
    "WHEN NOT regexp_full_match(f1, '[0-9]{4}') THEN 'year' "
    "WHEN f4 NOT IN ('Export', 'Import', 'Re-Export', 'Re-Import') THEN 'flow' "
    f"WHEN NOT coalesce(isfinite({number_sql('f5')}), false) THEN 'price' "
    f"WHEN f8 <> '' AND NOT regexp_full_match(f8, '{NUMBER_SQL_PATTERN}') THEN 'amount' END"
)

QUARANTINE_BAD_LINES_SQL = (
    f"WITH {CLEAN_FIELDS_SQL}, r AS (SELECT file_name, value, {REASON_SQL} AS reason "
    "FROM clean_fields) SELECT * FROM r WHERE reason IS NOT NULL"
)

FILE_VALIDATION_SUMMARY_SQL = (
    f"WITH {CLEAN_FIELDS_SQL}, r AS (SELECT file_name, n, f0, {REASON_SQL} AS reason "
    "FROM clean_fields), d AS (SELECT file_name, max(declared_lines) AS declared_lines "
    "FROM trade_files GROUP BY file_name) SELECT r.file_name, count(*) AS lines, "
    "count(*) FILTER (WHERE f0 = 'country_or_area') AS header_lines, "
    "count(*) FILTER (WHERE n < 10) AS short_lines, "
    "count(*) FILTER (WHERE reason IS NULL) AS valid_lines, any_value(d.declared_lines) AS declared_lines "
    "FROM r LEFT JOIN d USING (file_name) GROUP BY r.file_name"
)

MANIFEST_RECONCILIATION_SQL = (
    "WITH received AS (SELECT file_name, count(*) AS received_lines FROM trade_lines GROUP BY file_name), "
    "manifest AS (SELECT file_name, max(declared_lines) AS declared_lines FROM trade_files "
    "GROUP BY file_name), b AS (SELECT coalesce(m.file_name, r.file_name) AS file_name, "
    "m.file_name IS NOT NULL AS listed, m.declared_lines, r.received_lines FROM manifest m "
    "FULL OUTER JOIN received r ON m.file_name = r.file_name), i AS (SELECT file_name, "
    "CASE WHEN received_lines IS NULL THEN 'no_lines' WHEN NOT listed THEN 'not_in_manifest' "
    "WHEN declared_lines IS NULL THEN 'count_missing' "
    "WHEN declared_lines <> received_lines THEN 'count_mismatch' END AS issue, declared_lines, "
    "CASE WHEN listed AND received_lines IS NULL THEN 0 ELSE received_lines END AS received_lines "
    "FROM b) SELECT * FROM i WHERE issue IS NOT NULL"
)

DUPLICATE_LINES_REPORT_SQL = (
    f"WITH {CLEAN_FIELDS_SQL} SELECT file_name, value, count(*) AS copies FROM clean_fields "
    "WHERE NOT starts_with(text, 'country_or_area;') GROUP BY file_name, value HAVING count(*) > 1"
)

UNKNOWN_COMMODITY_CODES_SQL = (
    f"WITH {CLEAN_FIELDS_SQL} SELECT f2 AS comm_code, count(*) AS lines, min(file_name) AS first_file "
    "FROM clean_fields WHERE n >= 10 AND f0 <> 'country_or_area' AND f2 <> 'TOTAL' "
    "AND f2 NOT IN (SELECT comm_code FROM commodities) GROUP BY f2"
)

CATEGORY_CODE_MISMATCH_SQL = (
    f"WITH {CLEAN_FIELDS_SQL} SELECT c.comm_code, f9 AS line_category, c.category AS listed_category, "
    "count(*) AS lines FROM clean_fields l JOIN commodities c ON l.f2 = c.comm_code "
    "WHERE n >= 10 AND f0 <> 'country_or_area' AND f9 <> c.category GROUP BY 1, 2, 3"
)

TOTALS_RECONCILIATION_SQL = (
    f"WITH {VALID_LINES_SQL}, s AS (SELECT country_or_area, year, flow, "
    "sum(price) FILTER (WHERE category = 'all_commodities') AS reported_total, "
    "sum(price) FILTER (WHERE category <> 'all_commodities') AS detail_total "
    "FROM valid_all GROUP BY 1, 2, 3) SELECT *, reported_total - detail_total AS difference FROM s"
)

REPORTING_COVERAGE_GAPS_SQL = (
    f"WITH {CLEAN_FIELDS_SQL}, y AS (SELECT DISTINCT f0 AS c, CAST(f1 AS INTEGER) AS y "
    "FROM clean_fields WHERE n >= 10 AND f0 <> 'country_or_area' "
    "AND regexp_full_match(f1, '[0-9]{4}')), s AS (SELECT c, min(y) AS lo, max(y) AS hi "
    "FROM y GROUP BY c), g AS (SELECT c, lo, hi, unnest(range(lo + 1, hi)) AS y FROM s) "
    "SELECT g.c AS country_or_area, lpad(CAST(g.y AS VARCHAR), 4, '0') AS missing_year, "
    "lpad(CAST(lo AS VARCHAR), 4, '0') AS first_year, lpad(CAST(hi AS VARCHAR), 4, '0') AS last_year "
    "FROM g ANTI JOIN y ON g.c = y.c AND g.y = y.y"
)

QUANTITY_UNIT_CONSISTENCY_SQL = (
    f"WITH {CLEAN_FIELDS_SQL}, k AS (SELECT f1, f6, f8, {number_sql('f6')} AS w, "
    f"{number_sql('f8')} AS q FROM clean_fields WHERE n >= 10 AND f0 <> 'country_or_area' "
    "AND f7 = 'Mass in kilograms') SELECT f1 AS year, "
    "count(*) FILTER (WHERE isfinite(w) AND isfinite(q)) AS checked_lines, "
    "count(*) FILTER (WHERE isfinite(w) AND isfinite(q) AND w <> q) AS mismatched_lines, "
    "count(*) FILTER (WHERE f6 = '' OR f8 = '') AS missing_lines, "
    "count(*) FILTER (WHERE (f6 <> '' AND NOT coalesce(isfinite(w), false)) "
    "OR (f8 <> '' AND NOT coalesce(isfinite(q), false))) AS invalid_lines FROM k GROUP BY f1"
)

UNKNOWN_AREA_NAMES_SQL = (
    f"WITH {CLEAN_FIELDS_SQL}, names AS (SELECT f0 AS country_or_area, count(*) AS lines "
    "FROM clean_fields WHERE n >= 10 AND f0 <> 'country_or_area' GROUP BY f0), "
    "keyed AS (SELECT lower(regexp_replace(area_name, '^\\s+|\\s+$', '', 'g')) AS k, "
    "count(DISTINCT area_name) AS matches, min(area_name) AS name FROM areas GROUP BY 1) "
    "SELECT country_or_area, lines, CASE WHEN matches = 1 THEN name END AS suggestion FROM names "
    "LEFT JOIN keyed ON keyed.k = lower(regexp_replace(country_or_area, '^\\s+|\\s+$', '', 'g')) "
    "WHERE country_or_area NOT IN (SELECT area_name FROM areas)"
)
