"""Reference-data enrichment and value-per-kilogram analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.operators.joins import broadcast_reference
from mercator.operators.parse import VALID_LINES_SQL, valid_trades
from mercator.operators.quantiles import exact_median
from mercator.sinks.files import write_partitioned
from mercator.sources.tables import load_table, read_trade_lines

# Lines whose value per kilogram is more than this factor above, or below
# one over this factor of, their group median are outliers.
OUTLIER_FACTOR = 10.0
# Groups need at least this many lines for a median worth comparing to.
OUTLIER_MIN_GROUP = 5


def enriched_trades(lines: DataFrame, areas: DataFrame, commodities: DataFrame) -> DataFrame:
    """Valid lines (totals included) with area and commodity reference data.

    Both lists are small, fixed reference tables with unique names and
    codes, broadcast after a size check; names and codes must match
    exactly, else the added columns are NULL.
    """
    return add_reference_data(valid_trades(lines, include_totals=True), areas, commodities)


def add_reference_data(trades: DataFrame, areas: DataFrame, commodities: DataFrame) -> DataFrame:
    """The columns of the enriched table for trades typed like :func:`valid_trades` types them."""
    area_list = broadcast_reference(
        areas.select(F.col("area_name").alias("country_or_area"), "area_code", "region")
    )
    commodity_list = broadcast_reference(
        commodities.select(
            "comm_code",
            F.col("commodity").alias("listed_commodity"),
            F.col("category").alias("listed_category"),
        )
    )
    joined = trades.join(area_list, "country_or_area", "left").join(commodity_list, "comm_code", "left")
    return joined.select(
        "file_name",
        "country_or_area",
        "area_code",
        "region",
        "year",
        "comm_code",
        "listed_commodity",
        "listed_category",
        "flow",
        F.col("price").alias("value"),
        "weight",
        F.col("quantity_value").alias("quantity"),
    )


def write_enriched_trades(enriched: DataFrame, path: str) -> None:
    """Store the enriched table as Parquet partitioned by year."""
    write_partitioned(enriched, path, ("year",))


def _weighed(lines: DataFrame) -> DataFrame:
    return valid_trades(lines).where(F.col("weight") > 0)


def unit_value_by_commodity_year(lines: DataFrame) -> DataFrame:
    """Value per kilogram per commodity code and year (lines with a weight)."""
    sums = _weighed(lines).groupBy("comm_code", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("total_value"),
        F.sum("weight").alias("total_weight"),
    )
    return sums.withColumn("unit_value", F.col("total_value") / F.col("total_weight"))


def unit_value_index_by_year(lines: DataFrame) -> DataFrame:
    """Chained unit-value index, 100 in the first year with data.

    A year's link is the geometric mean of u(c, y) / u(c, y - 1) over codes
    with a unit value in both years (1 when there are none); the index
    multiplies the links. The year table is bounded by four-digit labels,
    so the final running product runs over at most a few thousand rows.
    """
    units = (
        _weighed(lines)
        .groupBy("comm_code", F.col("year").cast("int").alias("y"))
        .agg((F.sum("price") / F.sum("weight")).alias("u"))
    )
    before = units.select("comm_code", (F.col("y") + 1).alias("y"), F.col("u").alias("u_prev"))
    links = (
        units.join(before, ["comm_code", "y"])
        .where("u > 0 and u_prev > 0")
        .groupBy("y")
        .agg(
            F.count(F.lit(1)).alias("codes"),
            F.avg(F.log(F.try_divide(F.col("u"), F.col("u_prev")))).alias("log_link"),
        )
    )
    span = units.agg(F.min("y").alias("first"), F.max("y").alias("last"))
    years = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("y")
    )
    chained = years.join(links, "y", "left").select(
        "y",
        F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"),
        F.coalesce("log_link", F.lit(0.0)).alias("log_link"),
    )
    running = Window.orderBy("y").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chained.select(
        F.lpad(F.col("y").cast("string"), 4, "0").alias("year"),
        "codes",
        (F.lit(100.0) * F.exp(F.sum("log_link").over(running))).alias("index"),
    )


def unit_value_outliers(lines: DataFrame) -> DataFrame:
    """Lines whose value per kilogram is far from their (code, year) median.

    Medians are exact (radix select per group), then joined back to the
    lines; only groups of at least five lines are judged.
    """
    weighed = _weighed(lines).select(
        "file_name", "value", "comm_code", "year", (F.col("price") / F.col("weight")).alias("unit_value")
    )
    medians = exact_median(weighed, ["comm_code", "year"], "unit_value", "median_unit_value")
    judged = medians.where(F.col("n") >= OUTLIER_MIN_GROUP).select(
        "comm_code", "year", "median_unit_value"
    )
    joined = weighed.join(judged, ["comm_code", "year"])
    far = (F.col("unit_value") > F.col("median_unit_value") * OUTLIER_FACTOR) | (
        F.col("unit_value") < F.col("median_unit_value") / OUTLIER_FACTOR
    )
    return joined.where(far).select(
        "file_name", "value", "comm_code", "year", "unit_value", "median_unit_value"
    )


def run_enriched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_trades(
        read_trade_lines(spark, data_dir),
        load_table(spark, data_dir, "areas"),
        load_table(spark, data_dir, "commodities"),
    )


def run_unit_value_by_commodity_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_value_by_commodity_year(read_trade_lines(spark, data_dir))


def run_unit_value_index_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_value_index_by_year(read_trade_lines(spark, data_dir))


def run_unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_value_outliers(read_trade_lines(spark, data_dir))


# Reference SQL (DuckDB, over views named as the tables).

ENRICHED_TRADES_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT v.file_name, v.country_or_area, a.area_code, a.region, v.year, "
    "v.comm_code, c.commodity AS listed_commodity, c.category AS listed_category, v.flow, "
    "v.price AS value, v.weight, v.quantity_value AS quantity FROM valid_all v "
    "LEFT JOIN areas a ON a.area_name = v.country_or_area LEFT JOIN commodities c ON c.comm_code = v.comm_code"
)

UNIT_VALUE_BY_COMMODITY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT comm_code, year, count(*) AS lines, sum(price) AS total_value, "
    "sum(weight) AS total_weight, sum(price) / sum(weight) AS unit_value FROM valid "
    "WHERE weight > 0 GROUP BY comm_code, year"
)

UNIT_VALUE_OUTLIERS_SQL = (
    f"WITH {VALID_LINES_SQL}, u AS (SELECT file_name, value, comm_code, year, price / weight AS unit_value "
    "FROM valid WHERE weight > 0), m AS (SELECT comm_code, year, quantile_cont(unit_value, 0.5) AS med "
    "FROM u GROUP BY 1, 2 HAVING count(*) >= 5) SELECT u.file_name, u.value, u.comm_code, u.year, "
    "u.unit_value, m.med AS median_unit_value FROM u JOIN m USING (comm_code, year) "
    "WHERE u.unit_value > m.med * 10 OR u.unit_value < m.med / 10"
)
