"""Structured Streaming jobs over delivered lines as they arrive.

The batch report functions are plain DataFrame plans, so they run on a
streaming DataFrame of lines unchanged; Spark keeps their running
aggregates in the state store under the query's checkpoint.

Results go to a changelog table: after every micro-batch the groups that
changed are written to the partition ``batch_id=<id>`` with dynamic
partition overwrite. A batch replayed after a crash or restart rewrites
its own partition instead of adding rows, so the sink is exactly-once, and
the current result is the latest change of each group
(:func:`read_current`). Append-only outputs (quarantine, trade table) use
the same per-batch partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercator.functions.lines import is_year
from mercator.operators.parse import split_lines
from mercator.plans.quality import passing_lines, quarantine_bad_lines
from mercator.plans.reports import (
    DEFAULT_COUNTRY,
    amount_extremes_by_year_country,
    country_transaction_count,
    transactions_by_year,
)

LINE_SCHEMA = "file_name string, value string"


def read_line_stream(
    spark: SparkSession, source: str, *, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered lines as a stream of (``file_name``, ``value``).

    ``fmt`` 'parquet' reads line tables (exact bytes kept); 'text' reads
    delivered text files themselves, taking the file name from the file's
    path. Files are picked up in arrival order.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.format("text").option("lineSep", "\n").load(source).select(
            F.col("_metadata.file_path").alias("file_name"), "value"
        )
    return reader.schema(LINE_SCHEMA).format(fmt).load(source)


def _write_changes(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    return write


def start_changelog(
    result: DataFrame, table_path: str, checkpoint: str, *, output_mode: str = "update", available_now: bool = True
) -> StreamingQuery:
    """Start ``result`` writing each micro-batch's rows to ``batch_id`` partitions."""
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(table_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest changed row of every key in a changelog table."""
    changes = spark.read.parquet(table_path)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of an append-only per-batch table."""
    return spark.read.parquet(table_path).drop("batch_id")


# The streaming jobs. Each returns the started query; results land in
# ``table_path`` and state in ``checkpoint``.


def start_transactions_by_year(lines: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Running per-year line counts (keys: ``year``)."""
    return start_changelog(transactions_by_year(lines), table_path, checkpoint)


def start_country_transaction_count(
    lines: DataFrame, table_path: str, checkpoint: str, country: str = DEFAULT_COUNTRY
) -> StreamingQuery:
    """Running line count of one country (keys: ``country_or_area``)."""
    return start_changelog(country_transaction_count(lines, country), table_path, checkpoint)


def start_amount_extremes(lines: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Running positive quantity extremes (keys: ``year``, ``country_or_area``).

    No watermark: late files for old years update their groups and nothing
    is dropped, so state holds one row per (year, country).
    """
    return start_changelog(amount_extremes_by_year_country(lines), table_path, checkpoint)


def late_rows_by_year(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per data year: lines delivered on time and late, and the last delivery.

    A line is late when delivered on or after 1 January of its year + 2.
    Works on a stream of lines joined with the static manifest.
    """
    fields = split_lines(lines, clean=True).where((F.col("n_fields") >= 10) & is_year(F.col("year")))
    dated = fields.join(files.select("file_name", "delivered_at"), "file_name")
    late_from = F.make_timestamp_ntz(
        F.col("year").cast("int") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    late = dated.select("year", "delivered_at", (F.col("delivered_at") >= late_from).alias("late"))
    return late.groupBy("year").agg(
        F.count_if(~F.col("late")).cast("bigint").alias("on_time_lines"),
        F.count_if(F.col("late")).cast("bigint").alias("late_lines"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def start_late_rows_by_year(
    lines: DataFrame, files: DataFrame, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Running late-line counts per data year (keys: ``year``)."""
    return start_changelog(late_rows_by_year(lines, files), table_path, checkpoint)


def start_quarantine(
    lines: DataFrame, quarantine_path: str, trade_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving lines: failures to quarantine, the rest to the trade table.

    Each micro-batch writes both outputs to its own ``batch_id`` partition,
    so a replayed batch replaces what it wrote before.
    """
    write_quarantine = _write_changes(quarantine_path)
    write_trades = _write_changes(trade_path)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_quarantine(quarantine_bad_lines(batch), batch_id)
            write_trades(passing_lines(batch), batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
