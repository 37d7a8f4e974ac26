"""Sampling, imputation, clustering, forecast and anomaly scores."""

import math
import os

from pyspark.sql import functions as F

from mercator.operators.parse import valid_trades
from mercator.plans import modeling, quality
from sql_compare import steps_before_shuffle


def test_weight_imputation_beats_category_baseline(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    errors = modeling.imputation_holdout_error(lines)
    assert errors["model"] <= errors["baseline"]
    predicted = modeling.weight_imputation(lines)
    missing = valid_trades(lines).where(F.col("weight_kg") == "").count()
    assert predicted.count() == missing
    worst = predicted.agg(F.min("predicted_weight"), F.max("predicted_weight")).first()
    assert worst[0] > 0 and math.isfinite(worst[1])


def test_stratified_sample_fraction(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.1", "trade_lines.parquet"))
    valid = valid_trades(lines).groupBy("country_or_area").count()
    sample = modeling.stratified_sample_by_country(lines, 0.01, seed=11)
    kept = {r.country_or_area: r["count"] for r in sample.groupBy("country_or_area").count().collect()}
    for row in valid.where("count >= 20000").collect():
        assert abs(kept.get(row.country_or_area, 0) - 0.01 * row["count"]) <= 0.15 * 0.01 * row["count"]
    again = modeling.stratified_sample_by_country(lines, 0.01, seed=11)
    assert sample.exceptAll(again).count() == 0


def test_forecast_clusters_and_scores(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    countries = valid_trades(lines).select("country_or_area").distinct().count()
    forecast = modeling.trade_value_forecast(lines)
    assert forecast.count() == countries
    assert forecast.where("forecast_value < 0 OR forecast_value IS NULL").count() == 0
    clusters = modeling.export_profile_clusters(lines)
    assert clusters.where("cluster < 0 OR cluster >= 5").count() == 0
    assert clusters.select("decade", "country_or_area").distinct().count() == clusters.count()
    scores = modeling.line_anomaly_scores(lines)
    assert scores.count() == valid_trades(lines).count()
    assert scores.where("anomaly_score < 0 OR anomaly_score IS NULL").count() == 0


def test_forecast_beats_the_all_years_mean_on_a_held_out_year(spark, data_root):
    from mercator.operators.parse import split_lines

    lines = spark.read.parquet(os.path.join(data_root, "sf0.1", "trade_lines.parquet"))
    valid = valid_trades(lines)
    last = valid.agg(F.max(F.col("year").cast("int"))).first()[0]
    years = split_lines(lines, clean=True).select("file_name", "value", F.col("year"))
    earlier = years.where(F.col("year").try_cast("int") < last).select("file_name", "value")
    forecast = modeling.trade_value_forecast(earlier)
    assert {r.forecast_year for r in forecast.select("forecast_year").distinct().collect()} == {str(last)}
    actual = valid.where(F.col("year").cast("int") == last).groupBy("country_or_area").agg(
        F.sum("price").alias("actual")
    )
    means = valid.where(F.col("year").cast("int") < last).groupBy("country_or_area", "year").agg(
        F.sum("price").alias("v")
    ).groupBy("country_or_area").agg(F.avg("v").alias("mean"))
    scored = forecast.join(actual, "country_or_area").join(means, "country_or_area")
    errors = scored.agg(
        F.percentile(F.abs(F.log1p("forecast_value") - F.log1p("actual")), 0.5).alias("model"),
        F.percentile(F.abs(F.log1p("mean") - F.log1p("actual")), 0.5).alias("baseline"),
    ).first()
    assert errors["model"] <= errors["baseline"]


def test_anomaly_scores_rank_injected_outliers_high(spark, data_root):
    from conftest import lines_frame

    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    valid = valid_trades(lines).where(F.col("weight") > 0)
    common = (
        valid.groupBy("comm_code", "country_or_area").count().where("count >= 20").orderBy("comm_code").limit(5)
    )
    base = modeling.line_anomaly_scores(lines).join(
        common.select("comm_code", "country_or_area"), ["comm_code", "country_or_area"]
    )
    weighed = valid.select("value", "price", "weight").dropDuplicates(["value"])
    picked = {}
    for row in base.join(weighed, "value").orderBy("anomaly_score").collect():
        picked.setdefault((row.comm_code, row.country_or_area), row)
    # Made-up mispriced lines: real lines whose trade value is a thousand
    # times higher for the same weight.
    injected = []
    for row in picked.values():
        fields = row.value.rstrip("\r").split(";")
        fields[5] = str(int(row.price * 1000))
        injected.append(";".join(fields))
    extra = lines_frame(spark, injected, "landing/2099-01-01/injected.csv")
    scores = modeling.line_anomaly_scores(lines.unionByName(extra))
    median = scores.agg(F.percentile("anomaly_score", 0.5)).first()[0]
    by_line = {r.value: r.anomaly_score for r in scores.collect()}
    for row, text in zip(picked.values(), injected):
        assert by_line[text] > median
        assert by_line[text] > by_line[row.value]


def test_sample_does_not_depend_on_partitions(spark, data_root):
    from mercator.plans.modeling import stratified_sample_by_country
    from mercator.sources.tables import read_trade_lines

    lines = read_trade_lines(spark, f"{data_root}/sf0.001")
    samples = [sorted(map(tuple, stratified_sample_by_country(lines.repartition(n)).collect())) for n in (3, 17)]
    assert samples[0] and samples[0] == samples[1]


def test_scores_shuffle_lines_once(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    before, shuffles = steps_before_shuffle(modeling.line_anomaly_scores(lines), "comm_code")
    assert shuffles == 1 and "Aggregate" not in before


def test_sampled_lines_are_not_counted_before_the_shuffle(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    before, shuffles = steps_before_shuffle(modeling.stratified_sample_by_country(lines), "file_name")
    assert shuffles == 1 and "Aggregate" not in before


def test_repeated_lines_are_not_counted_before_the_shuffle(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    before, shuffles = steps_before_shuffle(quality.duplicate_lines_report(lines), "file_name")
    assert shuffles == 1 and "Aggregate" not in before
