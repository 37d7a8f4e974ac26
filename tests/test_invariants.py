"""Properties that hold for any input: totals agree, order does not matter."""

import os

from pyspark.sql import functions as F

from mercator.operators.parse import split_lines
from mercator.plans import breakdowns, reports
from sql_compare import canonical


def test_label_counts_share_one_total(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "trade_lines.parquet"))
    fields = split_lines(lines).where(F.col("n_fields") >= 10)
    for label in ("year", "category", "flow"):
        total = reports.transactions_by_label(lines, label).agg(F.sum("transactions")).first()[0]
        headers = fields.where(F.col(label) == label).count()
        assert total == fields.count() - headers
    sets = {(r.dimension, r.label): r.transactions for r in breakdowns.transactions_grouping_sets(lines).collect()}
    overall = sets[("all", None)]
    for dimension in ("year", "category", "flow"):
        assert sum(v for (d, _), v in sets.items() if d == dimension) == overall


def test_amount_extremes_are_ordered_and_positive(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "trade_lines.parquet"))
    bad = reports.amount_extremes_by_year_country(lines).where(
        ~((F.col("min_amount") > 0) & (F.col("min_amount") <= F.col("max_amount")))
    )
    assert bad.count() == 0


def test_row_order_and_partitioning_do_not_change_results(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "trade_lines.parquet"))
    shuffled = lines.repartition(7).orderBy(F.xxhash64("value", "file_name"))
    for job in (
        reports.transactions_by_year,
        reports.amount_extremes_by_year_country,
        breakdowns.country_year_summary,
        breakdowns.price_extreme_lines,
    ):
        assert canonical(job(lines).collect()) == canonical(job(shuffled).collect())
