"""Breakdowns of trade lines by country, year, flow, category and region.

Counting breakdowns use the report reading of a line (ten fields, not a
header); value breakdowns use valid trade lines (see
:func:`mercator.operators.parse.valid_trades`). All are single keyed
aggregates with partial aggregation in the map tasks, so a hot country or
year adds no skew to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.lines import FLOWS, is_number_text, parse_number
from mercator.operators.filters import drop_header_rows, drop_short_rows
from mercator.operators.joins import broadcast_reference
from mercator.operators.parse import (
    HEADER_FIELD,
    REPORT_FIELDS_SQL,
    VALID_LINES_SQL,
    compute_once,
    number_sql,
    split_lines,
    valid_trades,
)
from mercator.sources.tables import load_table, read_trade_lines


def counted_lines(lines: DataFrame, *, clean: bool = False) -> DataFrame:
    """Lines with at least ten fields that are not header lines."""
    return drop_header_rows(drop_short_rows(split_lines(lines, clean=clean)), HEADER_FIELD)


def transactions_by_country_year(lines: DataFrame) -> DataFrame:
    """Lines per exact (country, year) text pair."""
    return (
        counted_lines(lines)
        .groupBy("country_or_area", "year")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def transactions_grouping_sets(lines: DataFrame) -> DataFrame:
    """Counts by year, by category, by flow and in total, in one pass.

    ``dimension`` is 'year', 'category', 'flow' or 'all'; ``label`` is the
    grouped text (NULL for the total row).
    """
    counted = counted_lines(lines).select("year", "category", "flow")
    grouped = counted.groupingSets(
        [["year"], ["category"], ["flow"], []], "year", "category", "flow"
    ).agg(F.count(F.lit(1)).alias("transactions"), F.grouping_id().alias("_gid"))
    # grouping_id bits are (year, category, flow), 1 meaning "not grouped".
    dimension = (
        F.when(F.col("_gid") == 3, F.lit("year"))
        .when(F.col("_gid") == 5, F.lit("category"))
        .when(F.col("_gid") == 6, F.lit("flow"))
        .otherwise(F.lit("all"))
    )
    label = (
        F.when(F.col("_gid") == 3, F.col("year"))
        .when(F.col("_gid") == 5, F.col("category"))
        .when(F.col("_gid") == 6, F.col("flow"))
    )
    return grouped.select(dimension.alias("dimension"), label.alias("label"), "transactions")


def mean_price_by_country_year(lines: DataFrame) -> DataFrame:
    return (
        valid_trades(lines)
        .groupBy("country_or_area", "year")
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("lines"))
    )


def mean_price_by_country_year_flow(lines: DataFrame) -> DataFrame:
    return (
        valid_trades(lines)
        .groupBy("country_or_area", "year", "flow")
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("lines"))
    )


def price_extremes_by_country_year(lines: DataFrame) -> DataFrame:
    """Highest and lowest numeric, non-NaN trade value per country and year.

    Uses the report reading; negatives and Infinity count as they are.
    """
    fields = drop_header_rows(counted_lines(lines), "year")
    priced = compute_once(
        fields.select("country_or_area", "year", "trade_usd"),
        price=parse_number(F.col("trade_usd")),
    ).where(F.col("price").isNotNull() & ~F.isnan("price"))
    return priced.groupBy("country_or_area", "year").agg(
        F.max("price").alias("max_price"), F.min("price").alias("min_price")
    )


def amount_extremes_by_year_country_flow(lines: DataFrame) -> DataFrame:
    """Largest and smallest positive quantity per year, country and flow."""
    fields = drop_header_rows(drop_short_rows(split_lines(lines), 9), HEADER_FIELD)
    amounts = compute_once(
        fields.select("year", "country_or_area", "flow", "quantity"),
        amount=F.when(is_number_text(F.col("quantity")), parse_number(F.col("quantity"))),
    ).where((F.col("amount") > 0) & ~F.isnan("amount"))
    return amounts.groupBy("year", "country_or_area", "flow").agg(
        F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount")
    )


def country_year_summary(lines: DataFrame) -> DataFrame:
    """Line count, value statistics and positive quantity extremes."""
    positive = F.when(F.col("quantity_value") > 0, F.col("quantity_value"))
    return (
        valid_trades(lines)
        .groupBy("country_or_area", "year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("total_value"),
            F.avg("price").alias("mean_value"),
            F.max("price").alias("max_value"),
            F.min("price").alias("min_value"),
            F.max(positive).alias("max_amount"),
            F.min(positive).alias("min_amount"),
        )
    )


def trade_value_by_country_year_flow(lines: DataFrame) -> DataFrame:
    return (
        valid_trades(lines)
        .groupBy("country_or_area", "year", "flow")
        .agg(F.sum("price").alias("total_value"), F.count(F.lit(1)).alias("lines"))
    )


def _flow_sum(flow: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("price"))), F.lit(0.0))


def trade_balance_by_country_year(lines: DataFrame) -> DataFrame:
    """Per-flow value sums and exports + re-exports - imports - re-imports."""
    sums = (
        valid_trades(lines)
        .groupBy("country_or_area", "year")
        .agg(
            _flow_sum("Export").alias("exports"),
            _flow_sum("Import").alias("imports"),
            _flow_sum("Re-Export").alias("re_exports"),
            _flow_sum("Re-Import").alias("re_imports"),
        )
    )
    return sums.withColumn(
        "balance",
        F.col("exports") + F.col("re_exports") - F.col("imports") - F.col("re_imports"),
    )


def re_export_share_by_country(lines: DataFrame) -> DataFrame:
    """Re-export share of each country's outbound value over all years."""
    sums = (
        valid_trades(lines)
        .where(F.col("flow").isin("Export", "Re-Export"))
        .groupBy("country_or_area")
        .agg(
            _flow_sum("Export").alias("export_value"),
            _flow_sum("Re-Export").alias("re_export_value"),
        )
    )
    outbound = F.col("export_value") + F.col("re_export_value")
    return sums.where(outbound > 0).withColumn(
        "re_export_share", F.col("re_export_value") / outbound
    )


def distinct_commodities_by_country_year(lines: DataFrame) -> DataFrame:
    """Distinct commodity codes per country, year and flow (exact)."""
    return (
        valid_trades(lines)
        .groupBy("country_or_area", "year", "flow")
        .agg(F.count_distinct("comm_code").alias("commodities"))
    )


def region_trade_by_year(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Trade value per region, year and flow via the area list.

    Names match areas exactly; unmatched names form region 'unmatched' and
    aggregate areas (groupings such as former unions) are left out.
    """
    area_list = broadcast_reference(
        areas.select(F.col("area_name").alias("country_or_area"), "region", "is_aggregate")
    )
    joined = valid_trades(lines).join(area_list, "country_or_area", "left")
    kept = joined.where(~F.coalesce(F.col("is_aggregate"), F.lit(False)))
    return (
        kept.withColumn("region", F.coalesce(F.col("region"), F.lit("unmatched")))
        .groupBy("region", "year", "flow")
        .agg(F.sum("price").alias("total_value"), F.count(F.lit(1)).alias("lines"))
    )


def flow_mix_by_country(lines: DataFrame) -> DataFrame:
    """Line counts per flow side by side, plus lines of any other flow text."""
    flow = F.col("flow")
    counts = [
        F.count_if(flow == name).cast("bigint").alias(name.lower().replace("-", "_"))
        for name in FLOWS
    ]
    other = F.count_if(~F.coalesce(flow.isin(*FLOWS), F.lit(False))).cast("bigint").alias("other")
    return counted_lines(lines).groupBy("country_or_area").agg(*counts, other)


def reporters_by_year(lines: DataFrame) -> DataFrame:
    """Distinct reporting country texts per year and flow (totals included)."""
    return (
        valid_trades(lines, include_totals=True)
        .groupBy("year", "flow")
        .agg(F.count_distinct("country_or_area").alias("reporters"))
    )


def conflicting_duplicate_records(lines: DataFrame) -> DataFrame:
    """Natural keys with more than one distinct value inside one file.

    The natural key is (country, year, commodity code, flow); totals are
    included. Identical repeats alone are no conflict.
    """
    keys = ["file_name", "country_or_area", "year", "comm_code", "flow"]
    grouped = (
        valid_trades(lines, include_totals=True)
        .groupBy(*keys)
        .agg(F.count_distinct("price").alias("versions"), F.count(F.lit(1)).alias("lines"))
    )
    return grouped.where(F.col("versions") > 1)


def price_extreme_lines(lines: DataFrame) -> DataFrame:
    """The valid lines (totals included) holding each country-year's extremes.

    Extremes are aggregated per (country, year) first; the lines are then
    joined to that one-row-per-group table. Adaptive execution broadcasts
    the small side or splits a skewed key, so a country holding a third of
    all lines is not sent to one task. A line equal to both extremes gives
    two rows; ties and repeats give every line.
    """
    valid = valid_trades(lines, include_totals=True).select(
        "country_or_area", "year", "file_name", "value", "price"
    )
    extremes = valid.groupBy("country_or_area", "year").agg(
        F.max("price").alias("_max"), F.min("price").alias("_min")
    )
    joined = valid.join(extremes, ["country_or_area", "year"]).where(
        (F.col("price") == F.col("_max")) | (F.col("price") == F.col("_min"))
    )
    labels = F.filter(
        F.array(
            F.when(F.col("price") == F.col("_max"), F.lit("max")),
            F.when(F.col("price") == F.col("_min"), F.lit("min")),
        ),
        lambda label: label.isNotNull(),
    )
    return joined.select(
        "country_or_area",
        "year",
        F.explode(labels).alias("extreme"),
        "file_name",
        F.col("value").alias("value_text"),
    )


def run_transactions_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_by_country_year(read_trade_lines(spark, data_dir))


def run_transactions_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_grouping_sets(read_trade_lines(spark, data_dir))


def run_mean_price_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_price_by_country_year(read_trade_lines(spark, data_dir))


def run_mean_price_by_country_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_price_by_country_year_flow(read_trade_lines(spark, data_dir))


def run_price_extremes_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_extremes_by_country_year(read_trade_lines(spark, data_dir))


def run_amount_extremes_by_year_country_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_extremes_by_year_country_flow(read_trade_lines(spark, data_dir))


def run_country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_year_summary(read_trade_lines(spark, data_dir))


def run_trade_value_by_country_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_value_by_country_year_flow(read_trade_lines(spark, data_dir))


def run_trade_balance_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_balance_by_country_year(read_trade_lines(spark, data_dir))


def run_re_export_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_export_share_by_country(read_trade_lines(spark, data_dir))


def run_distinct_commodities_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_commodities_by_country_year(read_trade_lines(spark, data_dir))


def run_region_trade_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_trade_by_year(read_trade_lines(spark, data_dir), load_table(spark, data_dir, "areas"))


def run_flow_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_mix_by_country(read_trade_lines(spark, data_dir))


def run_reporters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporters_by_year(read_trade_lines(spark, data_dir))


def run_price_extreme_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_extreme_lines(read_trade_lines(spark, data_dir))


def run_conflicting_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_duplicate_records(read_trade_lines(spark, data_dir))



# Reference SQL (DuckDB, over views named as the tables).

TRANSACTIONS_BY_COUNTRY_YEAR_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT f0 AS country_or_area, f1 AS year, count(*) AS transactions "
    "FROM report_fields WHERE n >= 10 AND f0 <> 'country_or_area' GROUP BY f0, f1"
)

TRANSACTIONS_GROUPING_SETS_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, c AS (SELECT * FROM report_fields WHERE n >= 10 AND f0 <> 'country_or_area') "
    "SELECT 'year' AS dimension, f1 AS label, count(*) AS transactions FROM c GROUP BY f1 "
    "UNION ALL SELECT 'category', f9, count(*) FROM c GROUP BY f9 "
    "UNION ALL SELECT 'flow', f4, count(*) FROM c GROUP BY f4 "
    "UNION ALL SELECT 'all', NULL, count(*) FROM c"
)

MEAN_PRICE_BY_COUNTRY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT country_or_area, year, avg(price) AS mean_price, "
    "count(*) AS lines FROM valid GROUP BY country_or_area, year"
)

MEAN_PRICE_BY_COUNTRY_YEAR_FLOW_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT country_or_area, year, flow, avg(price) AS mean_price, "
    "count(*) AS lines FROM valid GROUP BY country_or_area, year, flow"
)

PRICE_EXTREMES_BY_COUNTRY_YEAR_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, p AS (SELECT f0, f1, {number_sql('f5')} AS price FROM report_fields "
    "WHERE n >= 10 AND f0 <> 'country_or_area' AND f1 <> 'year') "
    "SELECT f0 AS country_or_area, f1 AS year, max(price) AS max_price, min(price) AS min_price "
    "FROM p WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY f0, f1"
)

AMOUNT_EXTREMES_BY_YEAR_COUNTRY_FLOW_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, a AS (SELECT f1, f0, f4, {number_sql('f8')} AS amount "
    "FROM report_fields WHERE n >= 9 AND f0 <> 'country_or_area') "
    "SELECT f1 AS year, f0 AS country_or_area, f4 AS flow, max(amount) AS max_amount, "
    "min(amount) AS min_amount FROM a WHERE amount > 0 AND NOT isnan(amount) GROUP BY f1, f0, f4"
)

COUNTRY_YEAR_SUMMARY_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT country_or_area, year, count(*) AS lines, "
    "sum(price) AS total_value, avg(price) AS mean_value, max(price) AS max_value, "
    "min(price) AS min_value, max(quantity_value) FILTER (WHERE quantity_value > 0) AS max_amount, "
    "min(quantity_value) FILTER (WHERE quantity_value > 0) AS min_amount "
    "FROM valid GROUP BY country_or_area, year"
)

TRADE_VALUE_BY_COUNTRY_YEAR_FLOW_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT country_or_area, year, flow, sum(price) AS total_value, "
    "count(*) AS lines FROM valid GROUP BY country_or_area, year, flow"
)

TRADE_BALANCE_BY_COUNTRY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL}, s AS (SELECT country_or_area, year, "
    "coalesce(sum(price) FILTER (WHERE flow = 'Export'), 0) AS exports, "
    "coalesce(sum(price) FILTER (WHERE flow = 'Import'), 0) AS imports, "
    "coalesce(sum(price) FILTER (WHERE flow = 'Re-Export'), 0) AS re_exports, "
    "coalesce(sum(price) FILTER (WHERE flow = 'Re-Import'), 0) AS re_imports "
    "FROM valid GROUP BY country_or_area, year) "
    "SELECT *, exports + re_exports - imports - re_imports AS balance FROM s"
)

RE_EXPORT_SHARE_BY_COUNTRY_SQL = (
    f"WITH {VALID_LINES_SQL}, s AS (SELECT country_or_area, "
    "coalesce(sum(price) FILTER (WHERE flow = 'Export'), 0) AS export_value, "
    "coalesce(sum(price) FILTER (WHERE flow = 'Re-Export'), 0) AS re_export_value "
    "FROM valid GROUP BY country_or_area) "
    "SELECT *, re_export_value / (export_value + re_export_value) AS re_export_share "
    "FROM s WHERE export_value + re_export_value > 0"
)

DISTINCT_COMMODITIES_BY_COUNTRY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT country_or_area, year, flow, "
    "count(DISTINCT comm_code) AS commodities FROM valid GROUP BY country_or_area, year, flow"
)

REGION_TRADE_BY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT coalesce(a.region, 'unmatched') AS region, v.year, v.flow, "
    "sum(v.price) AS total_value, count(*) AS lines FROM valid v "
    "LEFT JOIN areas a ON a.area_name = v.country_or_area "
    "WHERE NOT coalesce(a.is_aggregate, false) GROUP BY 1, 2, 3"
)

FLOW_MIX_BY_COUNTRY_SQL = (
    f"WITH {REPORT_FIELDS_SQL} SELECT f0 AS country_or_area, "
    "count(*) FILTER (WHERE f4 = 'Export') AS export, "
    "count(*) FILTER (WHERE f4 = 'Import') AS import, "
    "count(*) FILTER (WHERE f4 = 'Re-Export') AS re_export, "
    "count(*) FILTER (WHERE f4 = 'Re-Import') AS re_import, "
    "count(*) FILTER (WHERE f4 NOT IN ('Export', 'Import', 'Re-Export', 'Re-Import')) AS other "
    "FROM report_fields WHERE n >= 10 AND f0 <> 'country_or_area' GROUP BY f0"
)

REPORTERS_BY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT year, flow, count(DISTINCT country_or_area) AS reporters "
    "FROM valid_all GROUP BY year, flow"
)

CONFLICTING_DUPLICATE_RECORDS_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT file_name, country_or_area, year, comm_code, flow, "
    "count(DISTINCT price) AS versions, count(*) AS lines FROM valid_all "
    "GROUP BY file_name, country_or_area, year, comm_code, flow HAVING count(DISTINCT price) > 1"
)

PRICE_EXTREME_LINES_SQL = (
    f"WITH {VALID_LINES_SQL}, e AS (SELECT country_or_area, year, max(price) AS mx, min(price) AS mn "
    "FROM valid_all GROUP BY 1, 2) SELECT v.country_or_area, v.year, 'max' AS extreme, v.file_name, "
    "v.value AS value_text FROM valid_all v JOIN e USING (country_or_area, year) WHERE v.price = e.mx "
    "UNION ALL SELECT v.country_or_area, v.year, 'min', v.file_name, v.value FROM valid_all v "
    "JOIN e USING (country_or_area, year) WHERE v.price = e.mn"
)
