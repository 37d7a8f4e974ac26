"""Sampling, imputation, clustering, forecasting and anomaly scoring.

Models are fitted from per-group aggregates (sums, quantile sketches)
computed by Spark, so their cost grows with the number of groups rather
than with the number of lines; only the clustering uses Spark ML, whose
k-means runs distributed over one row per country and decade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.operators.parse import valid_trades
from mercator.session import checkpoint_root
from mercator.sources.tables import read_trade_lines

DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SEED = 20240601


def stratified_sample_by_country(
    lines: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep every valid line independently with probability ``fraction``.

    Every country has the same expected fraction. A line is drawn by a hash
    of its file, its text, its number among equal lines and ``seed``, so the
    sample does not depend on how the input is partitioned. Equal lines are
    brought together before they are counted, as most lines are unique.
    """
    keys = ["file_name", "value", "country_or_area"]
    copies = valid_trades(lines).select(*keys).repartition("file_name", "value").groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*keys, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    draw = F.pmod(F.xxhash64("file_name", "value", "_copy", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return numbered.where(draw < fraction).select(*keys)


# Weight imputation ---------------------------------------------------------

_MEDIAN_ACCURACY = 1_000
_KILOGRAMS = "Mass in kilograms"
# A group's median is used only when it rests on at least this many lines.
_MIN_GROUP_LINES = 3
# Fallback levels for the value-per-kilogram model, most specific first.
_LEVELS = (
    ("code_country", ("comm_code", "country_or_area")),
    ("code_year", ("comm_code", "year")),
    ("code", ("comm_code",)),
    ("category", ("category",)),
)


def _median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, _MEDIAN_ACCURACY)


def fit_unit_values(training: DataFrame) -> dict[str, DataFrame]:
    """Median value per kilogram and median weight at each fallback level.

    Training lines have a known positive weight. Every level is one keyed
    aggregate with a bounded quantile sketch per group.
    """
    rated = training.withColumn("_unit", F.col("price") / F.col("weight"))
    model = {}
    for name, keys in _LEVELS:
        model[name] = rated.groupBy(*keys).agg(
            _median("_unit").alias(f"{name}_unit"),
            _median("weight").alias(f"{name}_weight"),
            F.count(F.lit(1)).alias(f"{name}_lines"),
        )
    model["overall"] = rated.agg(
        _median("_unit").alias("overall_unit"),
        _median("weight").alias("overall_weight"),
        F.count(F.lit(1)).alias("overall_lines"),
    )
    return model


def _first_usable(kind: str) -> Column:
    choices = [
        F.when((F.col(f"{name}_lines") >= _MIN_GROUP_LINES) & (F.col(f"{name}_{kind}") > 0), F.col(f"{name}_{kind}"))
        for name, _ in _LEVELS
    ]
    choices.append(F.when(F.col(f"overall_{kind}") > 0, F.col(f"overall_{kind}")))
    return F.coalesce(*choices)


def predict_weights(targets: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Predicted weight of each target line.

    A quantity stated in kilograms is the weight. Otherwise the weight is
    value / median value per kilogram of the most specific group with
    enough lines: (code, country), (code, year), code, category, then all
    lines; a zero value takes that group's median weight instead.
    Predictions are always finite and positive.
    """
    joined = targets
    for name, keys in _LEVELS:
        joined = joined.join(model[name], list(keys), "left")
    overall = F.broadcast(model["overall"].withColumn("_one", F.lit(1)))
    joined = joined.withColumn("_one", F.lit(1)).join(overall, "_one", "left")
    unit = _first_usable("unit")
    typical = F.coalesce(_first_usable("weight"), F.lit(1.0))
    by_quantity = F.when(
        (F.col("quantity_name") == _KILOGRAMS) & (F.col("quantity_value") > 0), F.col("quantity_value")
    )
    by_value = F.when((F.col("price") > 0) & unit.isNotNull(), F.col("price") / unit)
    predicted = F.coalesce(by_quantity, F.when(by_value > 0, by_value), typical)
    return joined.withColumn("predicted_weight", predicted)


def weight_imputation(lines: DataFrame) -> DataFrame:
    """Fill the missing weight of every valid line that has none."""
    valid = valid_trades(lines)
    training = valid.where(F.col("weight") > 0)
    targets = valid.where(F.col("weight_kg") == "")
    return predict_weights(targets, fit_unit_values(training)).select(
        "file_name", "value", "predicted_weight"
    )


def imputation_holdout_error(lines: DataFrame, seed: int = DEFAULT_SEED) -> dict[str, float]:
    """Median |ln(predicted / actual)| on a held-out tenth of the training
    lines, for the model and for value over the category's median unit
    value."""
    training = valid_trades(lines).where(F.col("weight") > 0).withColumn(
        "_fold", F.rand(seed) < 0.1
    ).cache()
    try:
        model = fit_unit_values(training.where(~F.col("_fold")))
        held = predict_weights(training.where(F.col("_fold")), model)
        baseline = F.col("price") / F.col("category_unit")
        errors = held.agg(
            F.percentile_approx(F.abs(F.log(F.col("predicted_weight") / F.col("weight"))), 0.5, 10_000).alias("model"),
            F.percentile_approx(F.abs(F.log(baseline / F.col("weight"))), 0.5, 10_000).alias("baseline"),
        ).first()
        return {"model": errors["model"], "baseline": errors["baseline"]}
    finally:
        training.unpersist()


# Export profiles -------------------------------------------------------------


def export_profiles(lines: DataFrame) -> DataFrame:
    """Per country and decade: export value share of every category.

    Returns ``country_or_area``, ``decade`` and a ``profile`` map of
    category to share, built by aggregation only.
    """
    exports = valid_trades(lines).where(F.col("flow") == "Export")
    decade = (F.floor(F.col("year").cast("int") / 10) * 10).cast("int")
    sums = exports.groupBy("country_or_area", decade.alias("decade"), "category").agg(
        F.sum("price").alias("value")
    )
    totals = sums.groupBy("country_or_area", "decade").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "value"))).alias("_values"),
        F.sum("value").alias("export_value"),
    )
    return totals.where(F.col("export_value") > 0).select(
        "country_or_area",
        "decade",
        "export_value",
        F.transform_values("_values", lambda _, v: v / F.col("export_value")).alias("profile"),
    )


def export_profile_clusters(lines: DataFrame, clusters: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster countries with similar export category mixes, per decade.

    Each country-decade becomes a vector of category shares (one slot per
    category seen) and Spark ML k-means groups them; each decade is fitted
    on its own. Output: decade, country_or_area, cluster, export_value and
    top_category, the country's largest category in that decade.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    checkpoint_root(lines.sparkSession)
    profiles = export_profiles(lines).checkpoint(eager=True)
    categories = sorted(
        r[0] for r in profiles.select(F.explode(F.map_keys("profile"))).distinct().collect()
    )
    if not categories:
        return _empty_clusters(lines.sparkSession)
    vector = F.array(*[F.coalesce(F.col("profile")[c], F.lit(0.0)) for c in categories])
    featured = profiles.select(
        "country_or_area",
        "decade",
        "export_value",
        array_to_vector(vector).alias("features"),
        F.map_entries("profile").alias("_entries"),
    )
    parts = []
    for decade in sorted(r[0] for r in featured.select("decade").distinct().collect()):
        subset = featured.where(F.col("decade") == decade)
        k = max(1, min(clusters, subset.count()))
        if k == 1:
            parts.append(subset.withColumn("prediction", F.lit(0)))
        else:
            parts.append(KMeans(k=k, seed=seed, featuresCol="features").fit(subset).transform(subset))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    top = F.array_max(F.transform("_entries", lambda e: F.struct(e["value"], e["key"])))
    return result.select(
        F.concat(F.col("decade").cast("string"), F.lit("s")).alias("decade"),
        "country_or_area",
        F.col("prediction").cast("int").alias("cluster"),
        "export_value",
        top.getField("key").alias("top_category"),
    )


def _empty_clusters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "decade string, country_or_area string, cluster int, export_value double, top_category string"
    )


# Forecast --------------------------------------------------------------------


FORECAST_YEARS = 3


def trade_value_forecast(lines: DataFrame, years: int = FORECAST_YEARS) -> DataFrame:
    """Each country's total value in the year after the last data year.

    The forecast is the median of the country's last ``years`` yearly
    totals, a level that held-out years show to be steadier than
    extrapolating a trend through sparse, noisy years; the least-squares
    slope through all its years is reported beside it as
    ``trend_per_year`` (NULL with a single year). Everything is computed
    from one row per country and year.
    """
    totals = valid_trades(lines).groupBy("country_or_area", F.col("year").cast("int").alias("x")).agg(
        F.sum("price").alias("y")
    )
    latest = Window.partitionBy("country_or_area").orderBy(F.col("x").desc())
    recent = totals.withColumn("_age", F.row_number().over(latest)).where(F.col("_age") <= years)
    levels = recent.groupBy("country_or_area").agg(
        F.percentile(F.col("y"), 0.5).alias("forecast_value")
    )
    fits = totals.groupBy("country_or_area").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("x").alias("last_year"),
        F.max_by("y", "x").alias("last_value"),
    )
    n = F.col("years").cast("double")
    denominator = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator)
    last_data_year = totals.agg(F.max("x").alias("_last"), F.lit(1).alias("_one"))
    joined = fits.join(levels, "country_or_area").withColumn("_one", F.lit(1)).join(
        F.broadcast(last_data_year), "_one"
    )
    return joined.select(
        "country_or_area",
        F.lpad((F.col("_last") + 1).cast("string"), 4, "0").alias("forecast_year"),
        "forecast_value",
        F.col("years").cast("bigint").alias("years_used"),
        F.lpad(F.col("last_year").cast("string"), 4, "0").alias("last_year"),
        "last_value",
        slope.alias("trend_per_year"),
    )


# Anomaly scores --------------------------------------------------------------

ANOMALY_MIN_GROUP = 5
# Measures scored, by the column holding their log.
_MEASURES = {"price": "value", "weight": "weight", "quantity_value": "quantity", "unit": "unit"}
# The smallest spread (in log units) a group is taken to have, so groups
# of near-identical lines do not turn tiny differences into huge scores.
_MIN_SPREAD = 0.1


_MAD_SCALE = 1.4826
# Rank accuracy of the group medians behind the scores: about 1% of a
# group's rows, plenty for a robust centre and spread, with small sketches.
_SCORE_ACCURACY = 100


def _with_robust_stats(frame: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Add, for each measure, its group's count, median and scaled median
    absolute deviation of the log measure, from quantile sketches."""
    group = Window.partitionBy(*keys)
    medians = frame.select(
        "*",
        *[F.count(f"_l_{m}").over(group).alias(f"{prefix}n_{m}") for m in _MEASURES.values()],
        *[F.percentile_approx(f"_l_{m}", 0.5, _SCORE_ACCURACY).over(group).alias(f"{prefix}med_{m}") for m in _MEASURES.values()],
    )
    return medians.select(
        "*",
        *[
            (F.percentile_approx(F.abs(F.col(f"_l_{m}") - F.col(f"{prefix}med_{m}")), 0.5, _SCORE_ACCURACY).over(group) * _MAD_SCALE)
            .alias(f"{prefix}mad_{m}")
            for m in _MEASURES.values()
        ],
    )


def _signed_log(column: str) -> Column:
    """log(1 + x), mirrored for negative x."""
    return F.signum(column) * F.log1p(F.abs(column))


def line_anomaly_scores(lines: DataFrame) -> DataFrame:
    """Score each valid line by how unusual its value, weight and quantity
    are for its commodity and country.

    Measures are log(1 + value), log(1 + weight), log(1 + quantity), with
    negative numbers mirrored, and log(value per kilogram). For each measure present, z is the distance
    from the median of its (code, country) group in scaled median absolute
    deviations (at least 0.1), statistics that one extreme line cannot
    mask; groups with fewer than five values, or no spread, use the code's
    statistics over all countries. The score is the root mean square of
    the available z. Lines are shuffled once, by code, which brings together
    the groups of both kinds.
    """
    valid = valid_trades(lines).select(
        "file_name", "value", "country_or_area", "comm_code", "year",
        _signed_log("price").alias("_l_value"),
        _signed_log("weight").alias("_l_weight"),
        _signed_log("quantity_value").alias("_l_quantity"),
        F.when((F.col("price") > 0) & (F.col("weight") > 0), F.log(F.col("price") / F.col("weight"))).alias(
            "_l_unit"
        ),
    )
    local = _with_robust_stats(valid.repartition("comm_code"), ["comm_code", "country_or_area"], "")
    scored = _with_robust_stats(local, ["comm_code"], "w")
    squares, counts = [], []
    for name in _MEASURES.values():
        use_local = (F.col(f"n_{name}") >= ANOMALY_MIN_GROUP) & (F.col(f"mad_{name}") > 0)
        centre = F.when(use_local, F.col(f"med_{name}")).otherwise(F.col(f"wmed_{name}"))
        spread = F.greatest(
            F.when(use_local, F.col(f"mad_{name}")).otherwise(F.col(f"wmad_{name}")), F.lit(_MIN_SPREAD)
        )
        measure = F.col(f"_l_{name}")
        z = F.when(measure.isNotNull() & (spread > 0), (measure - centre) / spread).when(
            measure.isNotNull(), F.lit(0.0)
        )
        squares.append(F.coalesce(z * z, F.lit(0.0)))
        counts.append(F.when(z.isNotNull(), 1).otherwise(0))
    total = squares[0] + squares[1] + squares[2] + squares[3]
    present = counts[0] + counts[1] + counts[2] + counts[3]
    return scored.select(
        "file_name",
        "value",
        "country_or_area",
        "comm_code",
        "year",
        F.sqrt(total / present).alias("anomaly_score"),
    )


def run_stratified_sample_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample_by_country(read_trade_lines(spark, data_dir))


def run_weight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return weight_imputation(read_trade_lines(spark, data_dir))


def run_export_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_profile_clusters(read_trade_lines(spark, data_dir))


def run_trade_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_value_forecast(read_trade_lines(spark, data_dir))


def run_line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_anomaly_scores(read_trade_lines(spark, data_dir))
