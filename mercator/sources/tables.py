"""Readers for the trade tables.

Delivered lines are kept as one row per physical line with the file they
came from, either as a Parquet table (``file_name``, ``value``) or straight
from delivered text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines: ``file_name`` and the raw line ``value``."""
    return load_table(spark, data_dir, "trade_lines").select("file_name", "value")


def read_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest, one row per delivered file."""
    return load_table(spark, data_dir, "trade_files")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store Spark reads the path from."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that this library stored; empty as long as nothing was."""
    if not path_exists(spark, path):
        # Spark knows that a limit of no rows is empty, and then leaves out joins with it instead of shuffling for them.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def read_delivered_text(spark: SparkSession, paths, base_path: str | None = None) -> DataFrame:
    """Read delivered text files as lines, keeping each line's source file.

    ``paths`` may be a directory, a glob or a list of them. The text reader
    attaches no meaning to quotes, so a quoted ';' stays a separator. Lines
    end at a line feed only; a carriage return before it stays, while a
    byte-order mark at the start of a file is always removed. When
    ``base_path`` is given, ``file_name`` is the path relative to it.
    """
    if isinstance(paths, str):
        paths = [paths]
    lines = spark.read.format("text").option("lineSep", "\n").load(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"), "value"
    )
    if base_path:
        marker = "/" + base_path.strip("/") + "/"
        lines = lines.withColumn(
            "file_name",
            F.when(
                F.instr("file_name", marker) > 0,
                F.substring_index("file_name", marker, -1),
            ).otherwise(F.col("file_name")),
        )
    return lines


def scan_delimited(spark: SparkSession, paths, sep: str = ";", base_path: str | None = None) -> DataFrame:
    """Delivered text files as field arrays: ``file_name``, ``value``,
    ``fields`` (split at every ``sep``, trailing empty fields dropped) and
    ``n_fields``."""
    from mercator.functions.lines import split_fields

    lines = read_delivered_text(spark, paths, base_path)
    return lines.select(
        "file_name", "value", split_fields(F.col("value"), sep).alias("fields")
    ).withColumn("n_fields", F.size("fields"))
