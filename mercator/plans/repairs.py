"""Lines that dirty text would misfile, with the repairs that recover them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.functions.lines import FIELD_NAMES, strip_line_marks
from mercator.operators.joins import broadcast_reference
from mercator.operators.parse import compute_once
from mercator.session import scratch_path
from mercator.sources.tables import load_table, read_trade_lines

_COMMODITY = FIELD_NAMES.index("commodity")


def join_quoted(fields: Column, at: int) -> Column:
    """Put a quoted field back together that a separator inside its quotes has split.

    The field at ``at`` must start with '"'. It ends with the first field that
    ends in a further '"'; the parts are joined again by ';' and lose the outer
    quotes. The result is null where there is no such field.
    """
    first = F.get(fields, F.lit(at))
    # A lone quote opens the text, but cannot close it too.
    closes = F.transform(fields, lambda part, i: (i >= at) & part.endswith('"') & ((i > at) | (F.length(part) > 1)))
    last = F.array_position(closes, True)  # from 1; 0 without one
    text = F.array_join(F.slice(fields, at + 1, F.greatest(last - at, F.lit(0))), ";")
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    joined = F.concat(F.slice(fields, 1, at), F.array(inner), F.slice(fields, last + 1, F.size(fields)))
    return F.when(first.startswith('"') & (last > 0), joined)


def _plain_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def repair_lines(lines: DataFrame, areas: DataFrame, commodities: DataFrame) -> DataFrame:
    """Every line of at least ten fields as repaired, with ``repairs``: the names of the repairs made, or ''.

    'quoted': a commodity text in quotes keeps the separators inside them, so
    later fields move back into place. 'country': a name that is no listed area,
    but equals exactly one in other case or with other outer white space, becomes
    that one. 'category': an empty category is taken from the listed commodity.
    """
    names = areas.select("area_name").dropna().distinct()
    known = broadcast_reference(names.select(F.col("area_name").alias("f0"), F.lit(True).alias("known")))
    spellings = names.groupBy(_plain_name(F.col("area_name")).alias("plain")).agg(F.min("area_name").alias("area"), F.count(F.lit(1)).alias("n"))
    spellings = broadcast_reference(spellings.where("n = 1").drop("n"))
    listed = broadcast_reference(commodities.select(F.col("comm_code").alias("f2"), F.col("category").alias("listed")))

    parts = compute_once(lines.select("file_name", "value"), parts=F.split(strip_line_marks(F.col("value")), ";", -1))
    joined = compute_once(parts, joined=join_quoted(F.col("parts"), _COMMODITY))
    fields = F.coalesce("joined", "parts")
    found = compute_once(
        joined.where(F.size(fields) >= len(FIELD_NAMES)), quoted=F.col("joined").isNotNull(),
        **{f"f{i}": F.get(fields, F.lit(i)) for i in range(len(FIELD_NAMES))},
    ).drop("parts", "joined")
    found = found.withColumn("plain", _plain_name(F.col("f0")))
    found = found.join(known, "f0", "left").join(spellings, "plain", "left").join(listed, "f2", "left")
    renamed = F.col("known").isNull() & F.col("area").isNotNull()
    filed = (F.col("f9") == "") & F.col("listed").isNotNull()
    repaired = {"f0": F.when(renamed, F.col("area")).otherwise(F.col("f0")), "f9": F.when(filed, F.col("listed")).otherwise(F.col("f9"))}
    made = [F.when(condition, F.lit(name)) for name, condition in (("quoted", F.col("quoted")), ("country", renamed), ("category", filed))]
    return found.select(
        "file_name", "value", F.concat_ws(",", *made).alias("repairs"),
        *(repaired.get(f"f{i}", F.col(f"f{i}")).alias(name) for i, name in enumerate(FIELD_NAMES)),
    )


def repaired_trade_lines(repaired: DataFrame) -> DataFrame:
    """The lines among those of :func:`repair_lines` that needed a repair."""
    return repaired.where("repairs <> ''").select(
        "file_name", "value", "repairs", "country_or_area", "year", "commodity", "flow", "trade_usd", "category"
    )


def run_repaired_trade_lines(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the table of all lines with the repairs applied, and return the repaired ones."""
    path = table_path or scratch_path(spark, "repaired-lines")
    lines = read_trade_lines(spark, data_dir)
    repaired = repair_lines(lines, load_table(spark, data_dir, "areas"), load_table(spark, data_dir, "commodities"))
    repaired.write.mode("overwrite").parquet(path)
    return repaired_trade_lines(spark.read.schema(repaired.schema).parquet(path))


# Reference SQL (DuckDB, over views named as the tables).

REPAIRED_TRADE_LINES_SQL = r"""
WITH t AS (SELECT file_name, value, string_split(regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', ''), ';') AS p FROM trade_lines),
q AS (SELECT *, CASE WHEN starts_with(p[4], '"') THEN list_min(list_filter(range(4, len(p) + 1),
  lambda i: ends_with(p[i], '"') AND (i > 4 OR length(p[4]) > 1))) END AS e FROM t),
f AS (SELECT file_name, value, e IS NOT NULL AS quoted, CASE WHEN e IS NULL THEN p ELSE
  list_concat(p[1:3], [array_to_string(p[4:e], ';')[2:-2]], p[e + 1:]) END AS f FROM q),
n AS (SELECT lower(regexp_replace(area_name, '^\s+|\s+$', '', 'g')) AS plain, min(area_name) AS area FROM (SELECT DISTINCT area_name FROM areas)
  GROUP BY plain HAVING count(*) = 1),
r AS (SELECT f.*, CASE WHEN f[1] NOT IN (SELECT area_name FROM areas) THEN n.area END AS area,
  CASE WHEN f[10] = '' THEN c.category END AS listed
  FROM f LEFT JOIN n ON n.plain = lower(regexp_replace(f[1], '^\s+|\s+$', '', 'g')) LEFT JOIN commodities c ON c.comm_code = f[3] WHERE len(f) >= 10)
SELECT file_name, value, concat_ws(',', CASE WHEN quoted THEN 'quoted' END, CASE WHEN area IS NOT NULL THEN 'country' END,
  CASE WHEN listed IS NOT NULL THEN 'category' END) AS repairs, coalesce(area, f[1]) AS country_or_area, f[2] AS year, f[4] AS commodity,
  f[5] AS flow, f[6] AS trade_usd, coalesce(listed, f[10]) AS category
FROM r WHERE quoted OR area IS NOT NULL OR listed IS NOT NULL
"""
