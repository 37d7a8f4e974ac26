"""Iteratively trimmed means within a stated error, for groups too large to trim exactly.

A group's values are summed up in cells that are narrow next to their distance
from a centre: at first zero, later the mean. Cells know how many values they
hold, their mean, spread and ends, so a round over the cells is exact unless a
limit cuts through one. Such a cell is kept or dropped as a whole, by its mean.
That moves the limit by less than the cell is wide, which is allowed as long as
it is less than ``tolerance`` standard deviations. Where a cell is too wide,
the values still kept are counted again in cells around their mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.session import checkpoint_root

#: Cells between a distance from the centre and its double.
CELLS_PER_DOUBLING = 2048

_STATE = "group_key string, start_lines long, kept_lines long, trimmed_mean double, low double, high double, open boolean"


def trim_cells(cells: pd.DataFrame, sigmas: float, tolerance: float) -> tuple[pd.DataFrame, bool]:
    """Run rounds until one drops nothing, or until a cell is too wide; the kept cells, and whether that happened."""
    while True:
        n, mean = cells["n"].to_numpy(), cells["mean"].to_numpy()
        centre = np.average(mean, weights=n)
        spread = np.sqrt(np.average(cells["variance"] + (mean - centre) ** 2, weights=n))
        low, high = centre - sigmas * spread, centre + sigmas * spread
        least, most = cells["least"].to_numpy(), cells["most"].to_numpy()
        cut = ((least < low) & (most >= low)) | ((least <= high) & (most > high))
        if (cut & (most - least > tolerance * spread)).any():
            return cells, True
        # Equal values stand on the limit at most by rounding; they stay.
        keep = (mean >= low) & (mean <= high) if spread > 0 else np.ones(len(n), bool)
        if keep.all() or not keep.any():
            return cells, False
        cells = cells[keep]


def _trim_group(sigmas: float, tolerance: float):
    def trim(cells: pd.DataFrame) -> pd.DataFrame:
        kept, too_wide = trim_cells(cells, sigmas, tolerance)
        n = kept["n"].sum()
        return pd.DataFrame({
            "group_key": cells["group_key"].iloc[:1].to_numpy(), "start_lines": cells["n"].sum(), "kept_lines": n,
            "trimmed_mean": np.average(kept["mean"], weights=kept["n"]), "low": kept["least"].min(), "high": kept["most"].max(),
            "open": too_wide,
        })

    return trim


def trimmed_means_within(
    values: DataFrame, group_col: str, value_col: str, sigmas: float = 3.0, tolerance: float = 0.005
) -> DataFrame:
    """Per group (a text): ``start_lines``, ``kept_lines`` and ``trimmed_mean`` of finite values.

    Limits lie within ``tolerance`` standard deviations of the ``sigmas`` asked
    for. Cells are made by partial aggregation, and a group has some ten
    thousand of them however many values it holds, so each group is trimmed in
    one task. Nearly all groups end after the first pass over the values.
    """
    checkpoint_root(values.sparkSession)
    named = values.select(F.col(group_col).alias("group_key"), F.col(value_col).cast("double").alias("v"))
    waiting, finished, first = named.withColumn("centre", F.lit(0.0)), None, None
    while True:
        away = F.col("v") - F.col("centre")
        cell = F.when(away != 0, F.floor(F.log2(F.abs(away)) * CELLS_PER_DOUBLING))
        cells = waiting.groupBy("group_key", F.signum(away).alias("side"), cell.alias("cell")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("variance"),
            F.min("v").alias("least"), F.max("v").alias("most"),
        )
        state = cells.groupBy("group_key").applyInPandas(_trim_group(sigmas, tolerance), _STATE).checkpoint()
        if first is None:
            first = state.select("group_key", "start_lines")
        done = state.where("NOT open").select("group_key", "kept_lines", "trimmed_mean")
        finished = done if finished is None else finished.union(done)
        still_open = state.where("open").select("group_key", F.col("trimmed_mean").alias("centre"), "low", "high")
        if still_open.isEmpty():
            return first.join(finished, "group_key").withColumnRenamed("group_key", group_col)
        waiting = named.join(still_open, "group_key").where(F.col("v").between(F.col("low"), F.col("high"))).select("group_key", "v", "centre")
