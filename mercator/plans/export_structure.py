"""How countries' exports are made up: fitness, and what moves their value from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.functions.lines import TOTALS_CATEGORY, is_year
from mercator.operators.parse import CLEAN_FIELDS_SQL, finite, number_sql, split_lines, with_measures
from mercator.session import checkpoint_root, scratch_path
from mercator.sources.tables import read_trade_lines

FITNESS_ROUNDS = 20


def export_lines(lines: DataFrame) -> DataFrame:
    """Export lines of single commodities: ``price`` and ``weight`` as finite numbers or null; repeats count."""
    fields = split_lines(lines, clean=True).where(
        (F.col("n_fields") >= 10) & is_year(F.col("year")) & (F.col("flow") == "Export") & (F.col("category") != TOTALS_CATEGORY)
    )
    return with_measures(fields).select(
        "country_or_area", "year", "comm_code", "category",
        finite(F.col("price_number")).alias("price"), finite(F.col("weight_number")).alias("weight"),
    )


def strong_categories(exports: DataFrame) -> DataFrame:
    """``country_or_area`` and ``category`` of all pairs, with ``strong``.

    A country is strong in a category that makes up at least as large a share
    of its own exports as of all countries' exports together. The sums for
    countries and categories are taken from those of the pairs.
    """
    pairs = exports.where("price > 0").groupBy("country_or_area", "category").agg(F.sum("price").alias("value"))
    countries = pairs.groupBy("country_or_area").agg(F.sum("value").alias("of_country"))
    categories = pairs.groupBy("category").agg(F.sum("value").alias("of_category"))
    total = F.sum("of_category").over(Window.partitionBy())  # one row a category
    shares = categories.select("category", (F.col("of_category") / total).alias("share"))
    joined = pairs.join(countries, "country_or_area").join(shares, "category")
    return joined.select("country_or_area", "category", (F.col("value") / F.col("of_country") >= F.col("share")).alias("strong"))


def country_export_fitness(pairs: DataFrame, rounds: int = FITNESS_ROUNDS) -> DataFrame:
    """Fitness of each country from its strong categories, by the fitness and complexity iteration.

    ``pairs`` is a stored result of :func:`strong_categories`. A country is fit if
    it is strong in many complex categories; a category is complex if only fit
    countries are strong in it. Both scores start at 1 and are renewed together in
    every round from the round before, as one small table that is checkpointed, so
    the plan doesn't grow. The iteration knows no scale: multiplying all scores of
    a side by a number only multiplies the next ones. So they are divided by their
    mean once, at the end, not in every round.
    """
    checkpoint_root(pairs.sparkSession)
    strong = pairs.where("strong").select("country_or_area", "category").persist()
    countries = pairs.groupBy("country_or_area").agg(F.count_if("strong").alias("strong_categories"))
    try:
        both = strong.select(F.lit(True).alias("country"), F.col("country_or_area").alias("name")).union(strong.select(F.lit(False), "category"))
        scores = both.distinct().withColumn("score", F.lit(1.0)).checkpoint()
        for _ in range(rounds):
            fitness = scores.where("country").select(F.col("name").alias("country_or_area"), F.col("score").alias("fitness"))
            complexity = scores.where("NOT country").select(F.col("name").alias("category"), F.col("score").alias("complexity"))
            fitter = strong.join(complexity, "category").groupBy("country_or_area").agg(F.sum("complexity").alias("score"))
            rarer = strong.join(fitness, "country_or_area").groupBy("category").agg((1 / F.sum(1 / F.col("fitness"))).alias("score"))
            scores = fitter.select(F.lit(True).alias("country"), F.col("country_or_area").alias("name"), "score").union(
                rarer.select(F.lit(False), "category", "score")
            ).checkpoint()
    finally:
        strong.unpersist()
    fitness = scores.where("country").select(F.col("name").alias("country_or_area"), "score")
    scored = countries.join(fitness, "country_or_area", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    mean = F.avg("score").over(Window.partitionBy())  # one row a country
    return scored.select("country_or_area", "strong_categories", (F.col("score") / mean).alias("fitness"))


def export_change_decomposition(exports: DataFrame) -> DataFrame:
    """Each country's change in export value since the year before, split into what caused it.

    Commodities new this year enter with their value, those gone leave with
    last year's. For those in both years, more or less weight at last year's
    price per kilogram is the volume effect; the rest is the price effect.
    ``value_change`` is the sum of the parts. Years whose preceding calendar
    year has no lines give no row.
    """
    sums = exports.where("price >= 0 AND weight > 0").groupBy("country_or_area", "comm_code", F.col("year").cast("int").alias("y")).agg(
        F.sum("price").alias("v"), F.sum("weight").alias("w")
    )
    # A commodity's year takes part twice: as itself, and as the year before the next.
    turns = sums.select("country_or_area", "comm_code", F.explode(F.array(
        F.struct("y", "v", "w", F.lit(None).cast("double").alias("v0"), F.lit(None).cast("double").alias("w0")),
        F.struct((F.col("y") + 1).alias("y"), F.lit(None).cast("double").alias("v"), F.lit(None).cast("double").alias("w"), F.col("v").alias("v0"), F.col("w").alias("w0")),
    )).alias("t")).select("country_or_area", "comm_code", "t.*")
    pairs = turns.groupBy("country_or_area", "y", "comm_code").agg(*(F.max(name).alias(name) for name in ("v", "w", "v0", "w0")))
    both = F.col("v").isNotNull() & F.col("v0").isNotNull()
    before = F.col("v0") / F.col("w0")
    parts = {
        "entered_value": F.when(F.col("v0").isNull(), F.col("v")),
        "dropped_value": F.when(F.col("v").isNull(), F.col("v0")),
        "volume_effect": F.when(both, (F.col("w") - F.col("w0")) * before),
        "price_effect": F.when(both, F.col("v") - F.col("w") * before),
    }
    years = pairs.groupBy("country_or_area", "y").agg(
        F.count("v").alias("now"), F.count("v0").alias("then"),
        *(F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()),
    )
    change = F.col("entered_value") - F.col("dropped_value") + F.col("volume_effect") + F.col("price_effect")
    return years.where("now > 0 AND then > 0").select(
        "country_or_area", F.lpad(F.col("y").cast("string"), 4, "0").alias("year"), change.alias("value_change"), *parts
    )


def export_survival_by_country(exports: DataFrame) -> DataFrame:
    """How long newly begun exports of a commodity last: the share that survives each number of years.

    A spell is a longest run of calendar years with exports of a commodity.
    Spells since the first year of all may have begun earlier and are left out;
    those that reach the last year haven't ended, but count as at risk. Each
    year's survival is the one before times the share of spells at risk that
    did not end.
    """
    years = exports.where("price > 0").select("country_or_area", "comm_code", F.col("year").cast("int").alias("y")).distinct()
    first, last = years.agg(F.min("y"), F.max("y")).first()
    in_turn = Window.partitionBy("country_or_area", "comm_code").orderBy("y")
    runs = years.withColumn("run", F.col("y") - F.row_number().over(in_turn))
    spells = runs.groupBy("country_or_area", "comm_code", "run").agg(F.min("y").alias("begin"), F.max("y").alias("end"))
    lengths = spells.where(F.col("begin") != F.lit(first)).groupBy("country_or_area", (F.col("end") - F.col("begin") + 1).alias("years")).agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("end") != F.lit(last)).alias("ended")
    )
    every = lengths.groupBy("country_or_area").agg(F.explode(F.sequence(F.lit(1), F.max("years"))).alias("years"))
    filled = every.join(lengths, ["country_or_area", "years"], "left").na.fill(0, ["spells", "ended"])
    upwards = Window.partitionBy("country_or_area").orderBy("years")
    at_risk = F.sum("spells").over(Window.partitionBy("country_or_area").orderBy(F.desc("years")))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(upwards)
    return filled.withColumn("at_risk", at_risk).select("country_or_area", "years", "at_risk", "ended", lasting.alias("survival"))


def run_country_export_fitness(spark: SparkSession, data_dir: str, pairs_path: str | None = None) -> DataFrame:
    """Write which countries are strong in which categories, and score the countries."""
    path = pairs_path or scratch_path(spark, "strong-categories")
    strong_categories(export_lines(read_trade_lines(spark, data_dir))).write.mode("overwrite").parquet(path)
    return country_export_fitness(spark.read.schema("country_or_area string, category string, strong boolean").parquet(path))


def run_export_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_change_decomposition(export_lines(read_trade_lines(spark, data_dir)))


def run_export_survival_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_survival_by_country(export_lines(read_trade_lines(spark, data_dir)))


# Reference SQL (DuckDB, over views named as the tables).

_EXPORTS_SQL = (
    f"{CLEAN_FIELDS_SQL}, x AS (SELECT f0, f1, f2, f9, {number_sql('f5')} AS v, {number_sql('f6')} AS w FROM clean_fields "
    "WHERE n >= 10 AND regexp_full_match(f1, '[0-9]{4}') AND f4 = 'Export' AND f9 <> 'all_commodities')"
)

STRONG_CATEGORIES_SQL = f"""
WITH {_EXPORTS_SQL}, p AS (SELECT f0, f9, sum(v) AS v FROM x WHERE isfinite(v) AND v > 0 GROUP BY f0, f9)
SELECT f0 AS country_or_area, f9 AS category, v / sum(v) OVER (PARTITION BY f0) >= sum(v) OVER (PARTITION BY f9) / sum(v) OVER () AS strong FROM p
"""

EXPORT_CHANGE_DECOMPOSITION_SQL = f"""
WITH {_EXPORTS_SQL}, s AS (SELECT f0, CAST(f1 AS INTEGER) AS y, f2, sum(v) AS v, sum(w) AS w FROM x
  WHERE isfinite(v) AND v >= 0 AND isfinite(w) AND w > 0 GROUP BY ALL),
t AS (SELECT f0, y, sum(v) AS v FROM s GROUP BY f0, y),
j AS (SELECT coalesce(a.f0, b.f0) AS f0, coalesce(a.y, b.y + 1) AS y, a.v, a.w, b.v AS v0, b.w AS w0
  FROM s a FULL JOIN s b ON a.f0 = b.f0 AND a.f2 = b.f2 AND a.y = b.y + 1),
e AS (SELECT f0, y, coalesce(sum(v) FILTER (WHERE v0 IS NULL), 0) AS entered_value, coalesce(sum(v0) FILTER (WHERE v IS NULL), 0) AS dropped_value,
  coalesce(sum((w - w0) * (v0 / w0)), 0) AS volume_effect, coalesce(sum(w * (v / w - v0 / w0)), 0) AS price_effect FROM j GROUP BY f0, y)
SELECT f0 AS country_or_area, lpad(CAST(y AS VARCHAR), 4, '0') AS year, n.v - o.v AS value_change, entered_value, dropped_value, volume_effect, price_effect
FROM e JOIN t n USING (f0, y) JOIN t o ON o.f0 = e.f0 AND o.y = e.y - 1
"""

EXPORT_SURVIVAL_BY_COUNTRY_SQL = f"""
WITH {_EXPORTS_SQL}, y AS (SELECT DISTINCT f0, f2, CAST(f1 AS INTEGER) AS y FROM x WHERE isfinite(v) AND v > 0),
r AS (SELECT *, y - row_number() OVER (PARTITION BY f0, f2 ORDER BY y) AS r FROM y),
s AS (SELECT f0, max(y) - min(y) + 1 AS d, max(y) < (SELECT max(y) FROM y) AS ended FROM r GROUP BY f0, f2, r HAVING min(y) > (SELECT min(y) FROM y)),
d AS (SELECT f0, unnest(range(1, max(d) + 1)) AS years FROM s GROUP BY f0),
c AS (SELECT d.f0, d.years, count(*) AS at_risk, count(*) FILTER (WHERE s.ended AND s.d = d.years) AS ended
  FROM d JOIN s ON s.f0 = d.f0 AND s.d >= d.years GROUP BY ALL)
SELECT f0 AS country_or_area, CAST(years AS INTEGER) AS years, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY f0 ORDER BY years) AS survival FROM c
"""
