"""What the second revision of a delivery changes beyond the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.lines import finite_number
from mercator.operators.parse import compute_once, number_sql
from mercator.sources.tables import load_table


def _priced(lines: DataFrame, **columns) -> DataFrame:
    """Lines with ``price``: the trade value if it is a finite number, else 0."""
    fields = compute_once(lines, parts=F.split("value", ";", -1))
    priced = compute_once(fields, price=F.coalesce(finite_number(F.get("parts", F.lit(5))), F.lit(0.0)))
    return priced.withColumns(columns).drop("parts", "value")


def corrected_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each original line that a second revision corrects, with its price after every step of the chain.

    ``files`` are deliveries with their ``original`` and ``revision_no``,
    ``lines`` their numbered lines. One row per file and original line:
    ``price`` as delivered first, ``first_price`` after the first revision
    (null if it left the line alone) and ``second_price``. Of competing
    corrections of a line the one numbered highest counts. Corrections of
    lines that aren't in the original of their file are ignored.
    """
    corrections = _priced(lines.where("corrects_id IS NOT NULL").select("line_id", "file_name", "value", "corrects_id"))
    placed = corrections.join(files.select("file_name", "original", "revision_no"), "file_name")
    last = F.max(F.struct("line_id", "price")).alias("last")

    second = placed.where("revision_no = 2").groupBy("file_name", "original", "corrects_id").agg(last)
    second = second.withColumn("second_price", F.col("last.price")).drop("last")
    first = placed.where("revision_no = 1").groupBy("original", "corrects_id").agg(last)
    first = first.withColumn("first_price", F.col("last.price")).drop("last")

    # Originals are priced after the join, so only corrected lines are parsed.
    originals = lines.select(F.col("line_id").alias("corrects_id"), F.col("file_name").alias("original"), "value")
    found = second.join(originals, ["corrects_id", "original"]).join(first, ["corrects_id", "original"], "left")
    return _priced(found, country_or_area=F.get("parts", F.lit(0)))


def revision_chain_effect(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per second revision and country, how it moves the trade value that the first revision had left.

    ``corrected_before`` counts the corrected lines that the first revision had
    changed too, and ``restored_lines`` those whose first price comes back.
    """
    before = F.coalesce("first_price", "price")
    restored = (F.col("first_price") != F.col("price")) & (F.col("second_price") == F.col("price"))
    sums = corrected_lines(files, lines).groupBy("file_name", "original", "country_or_area").agg(
        F.count(F.lit(1)).alias("corrected_lines"),
        F.count("first_price").alias("corrected_before"),
        F.count_if(restored).alias("restored_lines"),
        F.sum(before).alias("value_before"),
        F.sum("second_price").alias("value_after"),
    )
    return sums.withColumn("value_change", F.col("value_after") - F.col("value_before"))


def run_revision_chain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_chain_effect(load_table(spark, data_dir, "revision_files"), load_table(spark, data_dir, "revision_lines"))


# Reference SQL (DuckDB, over views named as the tables).

REVISION_CHAIN_EFFECT_SQL = f"""
WITH p AS (SELECT line_id, file_name, corrects_id, f[1] AS country, CASE WHEN isfinite({number_sql('f[6]')}) THEN {number_sql('f[6]')} ELSE 0 END AS price
  FROM (SELECT *, string_split(value, ';') AS f FROM revision_lines)),
c AS (SELECT r.file_name, r.original, r.revision_no, o.line_id AS o_id, o.country, o.price AS o_price, p.line_id, p.price
  FROM p JOIN revision_files r USING (file_name) JOIN p o ON o.line_id = p.corrects_id AND o.file_name = r.original),
a AS (SELECT * FROM c WHERE revision_no = 1 QUALIFY row_number() OVER (PARTITION BY original, o_id ORDER BY line_id DESC) = 1),
b AS (SELECT * FROM c WHERE revision_no = 2 QUALIFY row_number() OVER (PARTITION BY file_name, o_id ORDER BY line_id DESC) = 1)
SELECT b.file_name, b.original, b.country AS country_or_area, count(*) AS corrected_lines, count(a.price) AS corrected_before,
  count(*) FILTER (WHERE a.price <> b.o_price AND b.price = b.o_price) AS restored_lines,
  sum(coalesce(a.price, b.o_price)) AS value_before, sum(b.price) AS value_after, sum(b.price) - sum(coalesce(a.price, b.o_price)) AS value_change
FROM b LEFT JOIN a USING (original, o_id) GROUP BY ALL
"""
