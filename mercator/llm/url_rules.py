"""Allow and block rules for web addresses, by host and path.

A rule such as ``example.com/en/`` covers its host, every subdomain and all
paths that start like its own. Each address is expanded into the host endings
and leading folders that a rule could name. These meet the rules by the first
32 bits of a digest, which keeps the join key small; the full digest and the
rest of the path then confirm each hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.operators.joins import broadcast_reference

#: Hexadecimal digits of a digest that rules and addresses are joined on.
KEY_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules for the page table: top-level sites are allowed, some language folders are not.
PAGE_RULES_SQL = (
    "SELECT * FROM VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), "
    "('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _folder(path: Column) -> Column:
    """The path up to its last ``/``, that one included."""
    return F.regexp_extract(path, r"(?s)\A(.*/)?", 0)


def _rule_shapes(host: Column, folder: Column) -> Column:
    return F.struct((_count(host, ".") + 1).alias("labels"), _count(folder, "/").alias("folders"))


def _expand(host: Column, path: Column, shapes: list) -> Column:
    """Digests of the host endings with leading folders that have the given shapes (labels, folders)."""
    labels, folders = _count(host, ".") + 1, _count(path, "/")

    def digest(ending: int, leading: int) -> Column:
        folder = F.concat(F.substring_index(path, "/", leading), F.lit("/")) if leading else F.lit("")
        return F.when((labels >= ending) & (folders >= leading), F.sha2(F.concat(F.substring_index(host, ".", -ending), folder), 256))

    return F.array_compact(F.array(*(digest(*shape) for shape in shapes)).cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` (empty, or starting with ``/``) and
    ``verdict``. The longest fitting rule wins, then the longer host; of equal
    rules with different verdicts ``block`` wins. Without a fitting rule
    ``rule`` is null and the verdict ``default``. A null address, or one
    without ``://``, has an empty host and path. Repeated rows stay, an empty
    table gives no rows, other columns are left out, and rules with a null
    part are ignored.

    An address is expanded only to the shapes that rules have, so the work
    follows the depth of the rules, not the length of an address; the list of
    shapes is all that reaches the driver. Rules are broadcast while they are
    few enough. Pages are shuffled once, by their own id and address, so pages
    of one very common host spread over all tasks.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    folder = _folder(F.col("rule_path"))
    shapes = [tuple(row) for row in rules.select(_rule_shapes(F.col("rule_host"), folder).alias("s")).distinct().select("s.*").collect()]
    digest = F.sha2(F.concat("rule_host", folder), 256)
    keyed = rules.select(F.left(digest, F.lit(KEY_DIGITS)).alias("key"), digest.alias("rule_digest"), "*").distinct()

    asked = pages.groupBy("page_id", F.col("url").cast("string").alias("url")).agg(F.count("*").alias("copies"))
    asked = asked.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    spread = asked.select("*", F.explode_outer(_expand(F.col("host"), F.col("path"), sorted(shapes))).alias("digest"))
    met = spread.withColumn("key", F.left("digest", F.lit(KEY_DIGITS))).join(broadcast_reference(keyed), "key", "left")

    confirmed = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    hit = F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("host"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))
    judged = met.groupBy("page_id", "url").agg(
        F.max(F.when(confirmed, hit)).alias("best"), F.max("copies").alias("copies"), F.max("host").alias("host"), F.max("path").alias("path")
    )
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address under the rules for pages."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.sql(PAGE_RULES_SQL))


# The same verdicts in DuckDB SQL, over a view named ``pages``.
PAGE_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (SELECT page_id, row_number() OVER () AS n,
  coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
  coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path FROM pages),
fits AS (SELECT p.n, r.host || r.path AS rule, r.verdict,
  row_number() OVER (PARTITION BY p.n ORDER BY length(r.host || r.path) DESC, length(r.host) DESC, r.verdict DESC) AS k
  FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fits ON parts.n = fits.n AND k = 1
"""
