"""Distribution statistics of trade values: exact, trimmed and approximate.

Exact medians use the radix-select operator of
:mod:`mercator.operators.quantiles`; approximate figures use Spark's
mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), which aggregate partially in every task with bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.operators.bounded_trimming import trimmed_means_within
from mercator.operators.parse import VALID_LINES_SQL, split_lines, valid_trades
from mercator.operators.quantiles import exact_median
from mercator.operators.trimming import trimmed_means
from mercator.sources.tables import read_trade_lines

# A value is trimmed when it lies more than this many population standard
# deviations from the mean of the values still kept.
TRIM_SIGMAS = 3.0


def median_price_by_year(lines: DataFrame) -> DataFrame:
    """Exact median trade value per year: ``year``, ``lines``, ``median_price``."""
    medians = exact_median(valid_trades(lines).select("year", "price"), ["year"], "price", "median_price")
    return medians.select("year", F.col("n").alias("lines"), "median_price")


def trimmed_mean_price_by_year(lines: DataFrame, sigmas: float = TRIM_SIGMAS) -> DataFrame:
    """Mean value per year after repeatedly trimming values beyond ``sigmas``.

    Each round computes the mean and population standard deviation of the
    values kept and drops values further than ``sigmas`` deviations; a
    year stops when a round drops nothing. ``rounds`` counts the rounds
    that dropped something. Runs as histogram passes plus driver-side
    rounds; see :mod:`mercator.operators.trimming`.
    """
    values = valid_trades(lines).select("year", "price")
    return trimmed_means(values, "year", "price", sigmas)


def trimmed_mean_price_by_year_fast(lines: DataFrame, sigmas: float = TRIM_SIGMAS) -> DataFrame:
    """The trimmed mean with limits up to 0.005 standard deviations off, for years too large for exact rounds.

    A year's values are reduced to cells on the executors and trimmed there;
    see :mod:`mercator.operators.bounded_trimming`.
    """
    return trimmed_means_within(valid_trades(lines).select("year", "price"), "year", "price", sigmas)


def approx_distinct_commodities_by_country(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct commodity codes per country."""
    return (
        valid_trades(lines)
        .groupBy("country_or_area")
        .agg(F.approx_count_distinct("comm_code", relative_error).cast("bigint").alias("commodities_estimate"))
    )


def approx_price_quantiles_by_year(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantile-summary estimates of the 25th, 50th, 75th and 99th percentiles."""
    quantiles = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.99], accuracy)
    summary = valid_trades(lines).groupBy("year").agg(quantiles.alias("_q"))
    return summary.select(
        "year",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def approx_top_commodities(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Commodity codes holding at least ``min_share`` of the counted lines.

    Counts come from one keyed aggregate (partial in every task), so the
    reported counts are exact and a hot code costs nothing extra; the
    grand total is a one-row aggregate joined by broadcast.
    """
    counted = split_lines(lines, clean=True).where(
        (F.col("n_fields") >= 10) & (F.col("country_or_area") != "country_or_area")
    )
    per_code = counted.groupBy("comm_code").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = per_code.agg(F.sum("lines_estimate").alias("_total"), F.lit(1).alias("_one"))
    return (
        per_code.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("lines_estimate") >= F.col("_total") * F.lit(min_share))
        .select("comm_code", "lines_estimate")
    )


def run_median_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_price_by_year(read_trade_lines(spark, data_dir))


def run_trimmed_mean_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_mean_price_by_year(read_trade_lines(spark, data_dir))


def run_trimmed_mean_price_by_year_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_mean_price_by_year_fast(read_trade_lines(spark, data_dir))


def run_approx_distinct_commodities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_commodities_by_country(read_trade_lines(spark, data_dir))


def run_approx_price_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles_by_year(read_trade_lines(spark, data_dir))


def run_approx_top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_commodities(read_trade_lines(spark, data_dir))


# Reference SQL (DuckDB, over a view ``trade_lines``).

MEDIAN_PRICE_BY_YEAR_SQL = (
    f"WITH {VALID_LINES_SQL} SELECT year, count(*) AS lines, "
    "CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price FROM valid GROUP BY year"
)
