"""Rankings, running totals and shares over aggregated trade value.

Every window here runs over an aggregate, never over raw lines: values are
first summed per (country, year) or similar keys with partial aggregation,
and the window partitions hold one row per year or per category of one
country, bounded by the number of distinct labels rather than by lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.operators.parse import REPORT_FIELDS_SQL, VALID_LINES_SQL, valid_trades
from mercator.plans.breakdowns import counted_lines
from mercator.sources.tables import read_trade_lines


def top_exporters_by_year(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` countries by export value per year; ties share a rank."""
    exports = (
        valid_trades(lines)
        .where(F.col("flow") == "Export")
        .groupBy("year", "country_or_area")
        .agg(F.sum("price").alias("export_value"))
    )
    ranked = exports.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("year").orderBy(F.col("export_value").desc())).cast("int"),
    )
    return ranked.where(F.col("rank") <= top).select(
        "year", "rank", "country_or_area", "export_value"
    )


def top_commodities_by_country(lines: DataFrame, top: int = 5) -> DataFrame:
    """Each country's ``top`` commodity codes by value over all years and flows.

    Ties are broken by the smaller code text.
    """
    totals = (
        valid_trades(lines)
        .groupBy("country_or_area", "comm_code")
        .agg(F.sum("price").alias("total_value"))
    )
    order = Window.partitionBy("country_or_area").orderBy(
        F.col("total_value").desc(), F.col("comm_code").asc()
    )
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "country_or_area", "rank", "comm_code", "total_value"
    )


def _country_year_totals(lines: DataFrame, name: str) -> DataFrame:
    return (
        valid_trades(lines)
        .groupBy("country_or_area", "year")
        .agg(F.sum("price").alias(name))
    )


def trade_value_yoy_growth(lines: DataFrame) -> DataFrame:
    """Change of each country's total value against its previous year with data."""
    totals = _country_year_totals(lines, "total_value")
    previous = Window.partitionBy("country_or_area").orderBy(F.col("year").cast("int"))
    with_prev = totals.select(
        "country_or_area",
        "year",
        "total_value",
        F.lag("year").over(previous).alias("prev_year"),
        F.lag("total_value").over(previous).alias("prev_value"),
    )
    growth = F.when(
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
        F.col("total_value") / F.col("prev_value") - 1,
    )
    return with_prev.withColumn("growth", growth)


def cumulative_trade_value_by_country(lines: DataFrame) -> DataFrame:
    """Running total of each country's yearly value, years in numeric order."""
    totals = _country_year_totals(lines, "year_value")
    running = (
        Window.partitionBy("country_or_area")
        .orderBy(F.col("year").cast("int"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.withColumn("cumulative_value", F.sum("year_value").over(running))


def _export_by_category(lines: DataFrame) -> DataFrame:
    return (
        valid_trades(lines)
        .where(F.col("flow") == "Export")
        .groupBy("country_or_area", "year", "category")
        .agg(F.sum("price").alias("export_value"))
    )


def category_share_of_exports(lines: DataFrame) -> DataFrame:
    """Each category's share of a country-year's export value."""
    by_category = _export_by_category(lines)
    total = F.sum("export_value").over(Window.partitionBy("country_or_area", "year"))
    return by_category.withColumn(
        "share", F.when(total != 0, F.col("export_value") / total)
    )


def export_concentration_index(lines: DataFrame) -> DataFrame:
    """Sum of squared category shares of each country-year's exports.

    Computed as (sum of squared category values) / (total value)^2 from one
    aggregate over the per-category sums, so no share table is joined back.
    """
    by_category = _export_by_category(lines)
    summary = by_category.groupBy("country_or_area", "year").agg(
        F.sum("export_value").alias("_total"),
        F.sum(F.col("export_value") * F.col("export_value")).alias("_squares"),
        F.count_if(F.col("export_value") > 0).cast("bigint").alias("categories"),
    )
    return summary.where(F.col("_total") > 0).select(
        "country_or_area",
        "year",
        "categories",
        (F.col("_squares") / (F.col("_total") * F.col("_total"))).alias("concentration"),
    )


def category_rank_by_year(lines: DataFrame) -> DataFrame:
    """Categories ranked by line count within each year; ties share a rank."""
    counts = (
        counted_lines(lines)
        .where(F.col("category") != "")
        .groupBy("year", "category")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    order = Window.partitionBy("year").orderBy(F.col("lines").desc())
    return counts.withColumn("rank", F.rank().over(order).cast("int"))


def run_top_exporters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_exporters_by_year(read_trade_lines(spark, data_dir))


def run_top_commodities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_commodities_by_country(read_trade_lines(spark, data_dir))


def run_trade_value_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_value_yoy_growth(read_trade_lines(spark, data_dir))


def run_cumulative_trade_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_trade_value_by_country(read_trade_lines(spark, data_dir))


def run_category_share_of_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share_of_exports(read_trade_lines(spark, data_dir))


def run_export_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_concentration_index(read_trade_lines(spark, data_dir))


def run_category_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rank_by_year(read_trade_lines(spark, data_dir))


# Reference SQL (DuckDB, over a view ``trade_lines``).

TOP_EXPORTERS_BY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL}, e AS (SELECT year, country_or_area, sum(price) AS export_value "
    "FROM valid WHERE flow = 'Export' GROUP BY year, country_or_area), "
    "r AS (SELECT year, CAST(rank() OVER (PARTITION BY year ORDER BY export_value DESC) AS INTEGER) "
    "AS rank, country_or_area, export_value FROM e) SELECT * FROM r WHERE rank <= 10"
)

TOP_COMMODITIES_BY_COUNTRY_SQL = (
    f"WITH {VALID_LINES_SQL}, t AS (SELECT country_or_area, comm_code, sum(price) AS total_value "
    "FROM valid GROUP BY country_or_area, comm_code), r AS (SELECT country_or_area, "
    "CAST(row_number() OVER (PARTITION BY country_or_area ORDER BY total_value DESC, comm_code) "
    "AS INTEGER) AS rank, comm_code, total_value FROM t) SELECT * FROM r WHERE rank <= 5"
)

TRADE_VALUE_YOY_GROWTH_SQL = (
    f"WITH {VALID_LINES_SQL}, t AS (SELECT country_or_area, year, sum(price) AS total_value "
    "FROM valid GROUP BY country_or_area, year), p AS (SELECT *, "
    "lag(year) OVER (PARTITION BY country_or_area ORDER BY CAST(year AS INTEGER)) AS prev_year, "
    "lag(total_value) OVER (PARTITION BY country_or_area ORDER BY CAST(year AS INTEGER)) AS prev_value "
    "FROM t) SELECT *, CASE WHEN prev_value <> 0 THEN total_value / prev_value - 1 END AS growth FROM p"
)

CUMULATIVE_TRADE_VALUE_BY_COUNTRY_SQL = (
    f"WITH {VALID_LINES_SQL}, t AS (SELECT country_or_area, year, sum(price) AS year_value "
    "FROM valid GROUP BY country_or_area, year) SELECT *, sum(year_value) OVER "
    "(PARTITION BY country_or_area ORDER BY CAST(year AS INTEGER)) AS cumulative_value FROM t"
)

CATEGORY_SHARE_OF_EXPORTS_SQL = (
    f"WITH {VALID_LINES_SQL}, t AS (SELECT country_or_area, year, category, sum(price) AS export_value "
    "FROM valid WHERE flow = 'Export' GROUP BY 1, 2, 3) SELECT *, CASE WHEN sum(export_value) OVER w <> 0 "
    "THEN export_value / sum(export_value) OVER w END AS share FROM t "
    "WINDOW w AS (PARTITION BY country_or_area, year)"
)

EXPORT_CONCENTRATION_INDEX_SQL = (
    f"WITH {VALID_LINES_SQL}, t AS (SELECT country_or_area, year, category, sum(price) AS v "
    "FROM valid WHERE flow = 'Export' GROUP BY 1, 2, 3), s AS (SELECT *, sum(v) OVER "
    "(PARTITION BY country_or_area, year) AS total FROM t) SELECT country_or_area, year, "
    "count(*) FILTER (WHERE v > 0) AS categories, sum((v / total) * (v / total)) AS concentration "
    "FROM s WHERE total > 0 GROUP BY country_or_area, year"
)

CATEGORY_RANK_BY_YEAR_SQL = (
    f"WITH {REPORT_FIELDS_SQL}, c AS (SELECT f1 AS year, f9 AS category, count(*) AS lines "
    "FROM report_fields WHERE n >= 10 AND f0 <> 'country_or_area' AND f9 <> '' GROUP BY f1, f9) "
    "SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY lines DESC) AS INTEGER) AS rank FROM c"
)
