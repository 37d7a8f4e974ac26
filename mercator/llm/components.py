"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.session import scratch_path


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in ``links`` (``a``, ``b``).

    Stars grow until nothing changes: each round first hangs the larger
    neighbours of a node on its smallest one, then does the same for its
    smaller neighbours, so chains get shorter by about half. Every round is
    written to the shared scratch folder, which keeps plans short and lets a
    lost executor's work be read again. Nodes without a link have no row.
    """
    spark, kind = links.sparkSession, links.schema["a"].dataType.simpleString()

    def store(stars: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "stars")
        stars.where("node != centre").distinct().write.parquet(path)
        stored = spark.read.schema(f"node {kind}, centre {kind}").parquet(path)
        return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("node", "centre").cast("decimal(38,0)"))).first())

    stars, state = store(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("centre")))
    while True:
        both = stars.union(stars.select("centre", "node")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("centre"))
        stars, _ = store(both.join(smallest, "node").where("near > node").select(F.col("near").alias("node"), "centre"))
        smallest = stars.groupBy("node").agg(F.min("centre").alias("least"))
        near = stars.join(smallest, "node").select(F.col("centre").alias("node"), F.col("least").alias("centre"))
        stars, new_state = store(near.union(smallest))
        if new_state == state:
            return stars.select("node", F.col("centre").alias("component")).union(stars.select("centre", "centre").distinct())
        state = new_state
