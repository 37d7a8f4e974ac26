"""One load of all deliveries that accounts for every line.

Copies of a delivery are skipped, lines that break a validation rule go to a
quarantine, all others to the enriched trade table. A ledger says what became
of each delivery and which load stored it. It is replaced as a whole after the
tables are written, and only what it lists as loaded counts, so a load that
stops half way leaves the earlier state, and running it again never doubles a
line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.operators.parse import CLEAN_FIELDS_SQL, finite
from mercator.plans.deliveries import base_name, publish_records, read_current_records
from mercator.plans.quality import REASON_SQL, with_validation
from mercator.plans.unit_values import add_reference_data
from mercator.session import scratch_path
from mercator.sinks.files import write_partitioned
from mercator.sources.tables import load_table, read_stored, read_trade_files, read_trade_lines

_TRADES = (
    "file_name string, country_or_area string, area_code string, region string, year string, comm_code string, "
    "listed_commodity string, listed_category string, flow string, value double, weight double, quantity double"
)
_QUARANTINE = "file_name string, value string, reason string"
_COUNTS = ("loaded_lines", "quarantined_lines")


def delivery_outcomes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``delivery_id``, ``file_name``, ``received_lines`` and ``outcome`` of every delivery.

    Deliveries are copies of each other if their names agree after the last
    '/' and both or neither are revisions. The first to arrive counts, the
    others are a 'copy'. It is 'loaded', or 'empty' without lines. Files with
    lines but no delivery are 'unlisted'.
    """
    received = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("received_lines"))
    alike = Window.partitionBy("base", "revision").orderBy("delivered_at", "file_name", "delivery_id")
    named = files.select(
        "delivery_id", "file_name", "delivered_at", base_name(F.col("file_name")).alias("base"), (F.col("kind") == "revision").alias("revision")
    )
    listed = named.withColumn("place", F.row_number().over(alike)).select("delivery_id", "file_name", "place")
    outcome = (
        F.when(F.col("delivery_id").isNull(), "unlisted").when(F.col("place") > 1, "copy")
        .when(F.col("received_lines").isNull(), "empty").otherwise("loaded")
    )
    return listed.join(received, "file_name", "full_outer").select(
        "delivery_id", "file_name", outcome.alias("outcome"), F.coalesce("received_lines", F.lit(0)).alias("received_lines")
    )


def _sort_lines(lines: DataFrame, areas: DataFrame, commodities: DataFrame, root: str) -> str:
    """Store lines as trades or in quarantine, and return the name of this load.

    They are parsed once, into a table that both are then written from. It
    keeps the text of bad lines only, as trades need just their fields. Each
    load has partitions of its own, so their number follows the years and not
    the deliveries.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    bad_line = F.when(F.col("reason").isNotNull(), F.col("value"))
    checked = with_validation(lines).select(
        "file_name", bad_line.alias("line"), "reason", "country_or_area", "year", "comm_code", "flow",
        F.col("price_number").alias("price"), finite(F.col("weight_number")).alias("weight"),
        finite(F.col("quantity_number")).alias("quantity_value"),
    )
    path = scratch_path(spark, "checked-lines")
    checked.write.parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    trades = add_reference_data(checked.where("reason IS NULL"), areas, commodities)
    # Written into the folder of this load, trades need not carry its name through the shuffle.
    write_partitioned(trades, f"{root}/trades/load={load}", ("year",))
    bad = checked.where("reason IS NOT NULL").select("file_name", F.col("line").alias("value"), "reason")
    write_partitioned(bad.withColumn("load", F.lit(load)), f"{root}/quarantine", ("load",))
    return load


def _loaded(spark: SparkSession, root: str) -> DataFrame | None:
    """``file_name`` of the loaded deliveries, the ``load`` that stored each, and how many lines it stored."""
    ledger = read_current_records(spark, f"{root}/ledger")
    return None if ledger is None else ledger.where("outcome = 'loaded'").select("file_name", "load", *_COUNTS).distinct()


def _count_stored(spark: SparkSession, root: str, load: str | None) -> DataFrame:
    """What :func:`_loaded` returns, counted in the tables for the deliveries of one ``load``."""
    trades, bad = (
        read_stored(spark, f"{root}/{table}", f"{schema}, load string").where(F.col("load") == F.lit(load))
        .select("file_name", "load", F.lit(table == "quarantine").alias("bad"))
        for table, schema in (("trades", _TRADES), ("quarantine", _QUARANTINE))
    )
    counts = (F.count_if(~F.col("bad")), F.count_if("bad"))
    return trades.union(bad).groupBy("file_name", "load").agg(*(count.alias(name) for count, name in zip(counts, _COUNTS)))


def _stored(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    stored, loaded = read_stored(spark, f"{root}/{table}", f"{schema}, load string"), _loaded(spark, root)
    found = stored.limit(0) if loaded is None else stored.join(loaded, ["file_name", "load"], "left_semi")
    return found.drop("load")


def read_loaded_trades(spark: SparkSession, root: str) -> DataFrame:
    """The enriched trades of all loaded deliveries."""
    return _stored(spark, root, "trades", _TRADES)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The bad lines of all loaded deliveries, with the first rule each breaks."""
    return _stored(spark, root, "quarantine", _QUARANTINE)


def load_deliveries(lines: DataFrame, files: DataFrame, areas: DataFrame, commodities: DataFrame, root: str) -> DataFrame:
    """Load what ``root`` does not hold yet, and return the ledger: each delivery, its outcome and its lines.

    ``received_lines`` of a loaded delivery are its ``loaded_lines`` plus its
    ``quarantined_lines``, counted in the stored tables by the load that wrote
    them; copies and unlisted files have none. What a delivery holds is taken
    not to change once it was loaded.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "outcomes")
    delivery_outcomes(lines, files).write.parquet(path)
    outcomes = spark.read.parquet(path)
    pending = outcomes.where("outcome = 'loaded'").select("file_name").distinct()
    if (loaded := _loaded(spark, root)) is not None:
        pending = pending.join(loaded, "file_name", "left_anti")
    load = None if pending.isEmpty() else _sort_lines(lines.join(pending, "file_name", "left_semi"), areas, commodities, root)

    stored = _count_stored(spark, root, load)
    found = outcomes.join(stored if loaded is None else stored.union(loaded), "file_name", "left").withColumn("load", F.coalesce("load", F.lit(load)))
    of_loaded = [
        F.when(F.col("outcome") == "loaded", F.coalesce(name, F.lit(0))).otherwise(0).cast("bigint").alias(name) for name in _COUNTS
    ]
    publish_records(found.select("delivery_id", "file_name", "outcome", "received_lines", *of_loaded, "load"), f"{root}/ledger")
    return read_current_records(spark, f"{root}/ledger").drop("load")


def run_trade_load_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return load_deliveries(
        read_trade_lines(spark, data_dir), read_trade_files(spark, data_dir), load_table(spark, data_dir, "areas"),
        load_table(spark, data_dir, "commodities"), root or scratch_path(spark, "trade-load"),
    )


# Reference SQL (DuckDB, over views named as the tables).

TRADE_LOAD_RUN_SQL = f"""
WITH {CLEAN_FIELDS_SQL},
l AS (SELECT file_name, count(*) AS received, count({REASON_SQL}) AS bad FROM clean_fields GROUP BY file_name),
f AS (SELECT *, row_number() OVER (PARTITION BY regexp_extract(file_name, '([^/]*)$', 1), kind = 'revision'
  ORDER BY delivered_at, file_name, delivery_id) AS place FROM trade_files),
o AS (SELECT delivery_id, coalesce(f.file_name, l.file_name) AS file_name, CASE WHEN delivery_id IS NULL THEN 'unlisted'
  WHEN place > 1 THEN 'copy' WHEN received IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
  coalesce(received, 0) AS received_lines, bad FROM f FULL JOIN l ON l.file_name = f.file_name)
SELECT delivery_id, file_name, outcome, received_lines, CASE outcome WHEN 'loaded' THEN received_lines - bad ELSE 0 END AS loaded_lines,
  CASE outcome WHEN 'loaded' THEN bad ELSE 0 END AS quarantined_lines FROM o
"""
