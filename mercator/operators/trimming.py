"""Iteratively trimmed means per group, exact, in a few passes.

Trimming repeatedly drops values further than ``sigmas`` population
standard deviations from the mean of the values kept, until a round drops
nothing. The kept values always form a contiguous run of the sorted
values, so every round is decided by the two ends of that run.

Spark builds one histogram over the order-preserving 64-bit key of every
value (see :func:`mercator.operators.quantiles.order_key`): per group and
cell of the top 16 key bits, the count, sum, sum of squared deviations,
minimum and maximum. The rounds then run on the driver over those cells
with numpy: a cell whose minimum and maximum are both kept, or both
dropped on the same side, is decided whole. Only a cell that a boundary
cuts through needs a closer look; it is refined into its exact values, or
into 256 finer cells when it holds too many rows, by a Spark job that fetches
those cells and their neighbours for every waiting group at once. A round
therefore costs no pass over the data unless a boundary lands in an
unrefined cell. The driver holds one histogram plus the refined cells,
at most a fixed number of rows per job, and folds refined cells far from
both ends back into their first-level cells when a group grows large.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercator.operators.quantiles import order_key

_FIRST_SHIFT = 48
_REFINE_BITS = 8
# Rows that one refinement may fetch to the driver as exact values, over all groups.
_FETCH_ROWS = 1 << 17
# A group holding more cells than this folds refined cells away from its
# two ends back into their first-level cells.
_MAX_CELLS = 1 << 21
# Cells at each end of a group that are never folded back.
_KEEP_ENDS = 1 << 12

_CELL_FIELDS = ("shift", "prefix", "c", "s1", "m2", "mn", "mx")


def _cell_stats(keyed: DataFrame, group_key, shift: int) -> DataFrame:
    return keyed.groupBy(*group_key, F.shiftright("_k", shift).alias("prefix")).agg(
        F.count(F.lit(1)).cast("double").alias("c"),
        F.sum("_v").alias("s1"),
        (F.var_pop("_v") * F.count(F.lit(1))).alias("m2"),
        F.min("_v").alias("mn"),
        F.max("_v").alias("mx"),
    ).withColumn("shift", F.lit(shift))


def _exact_values(keyed: DataFrame) -> DataFrame:
    """Cells of one value each; the value and its count say all about them."""
    return keyed.groupBy("_g", F.col("_k").alias("prefix")).agg(
        F.count(F.lit(1)).cast("double").alias("c"), F.min("_v").alias("mn")
    )


def _collect_cells(df: DataFrame) -> dict:
    """Cell rows grouped by group key, as numpy arrays (fetched via Arrow)."""
    table = df.toArrow()
    if table.num_rows == 0:
        return {}
    keys = table.column("_g").to_pylist()
    columns = {f: table.column(f).to_numpy(zero_copy_only=False) for f in table.column_names if f != "_g"}
    if "shift" not in columns:
        value, none = columns["mn"], np.zeros(table.num_rows)
        columns |= {"shift": none, "s1": value * columns["c"], "m2": none, "mx": value}
    order = sorted(range(len(keys)), key=lambda i: (str(keys[i]), keys[i] is None))
    out: dict = {}
    start = 0
    ordered_keys = [keys[i] for i in order]
    index = np.array(order, dtype=np.int64)
    for i in range(1, len(order) + 1):
        if i == len(order) or ordered_keys[i] != ordered_keys[start]:
            take = index[start:i]
            out[ordered_keys[start]] = {f: columns[f][take] for f in _CELL_FIELDS}
            start = i
    return out


def _sorted_cells(cells: dict) -> dict:
    order = np.argsort(cells["mn"], kind="stable")
    out = {f: np.asarray(a)[order] for f, a in cells.items()}
    for f in ("shift", "prefix"):
        out[f] = out[f].astype(np.int64)
    for f in ("c", "s1", "m2", "mn", "mx"):
        out[f] = out[f].astype(np.float64)
    return out


class _Group:
    """Kept cells of one group, sorted by value, as parallel numpy arrays."""

    def __init__(self, cells: dict):
        self.cells = _sorted_cells(cells)
        self.start = int(self.cells["c"].sum())
        self.rounds = 0
        self.done = False
        self.mean = math.nan
        self.kept = self.start

    def stats(self):
        c, s1, m2 = self.cells["c"], self.cells["s1"], self.cells["m2"]
        n = c.sum()
        mean = s1.sum() / n
        spread = m2.sum() + (c * (s1 / c - mean) ** 2).sum()
        return n, mean, math.sqrt(max(spread, 0.0) / n)

    def step(self, sigmas: float):
        """One round; returns the indexes of cells that need refining."""
        n, mean, sd = self.stats()
        mn, mx = self.cells["mn"], self.cells["mx"]
        low_ok = np.abs(mn - mean) <= sigmas * sd
        high_ok = np.abs(mx - mean) <= sigmas * sd
        straddle = ~low_ok & ~high_ok & (mn < mean) & (mx > mean)
        unsure = (low_ok != high_ok) | straddle
        if unsure.any():
            return np.nonzero(unsure)[0]
        keep = low_ok & high_ok
        if keep.all() or not keep.any():
            self.done, self.mean, self.kept = True, mean, int(n)
            return None
        self.cells = {f: a[keep] for f, a in self.cells.items()}
        self.rounds += 1
        return None

    def ends(self, wanted: np.ndarray, budget: float):
        """Cells to refine: those wanted, then their neighbours outward
        from each, where the next boundaries are likely to fall."""
        count = len(self.cells["c"])
        chosen = [int(i) for i in wanted]
        taken = set(chosen)
        used = float(self.cells["c"][chosen].sum())
        for step in range(1, count):
            grew = False
            for centre in wanted:
                for i in (int(centre) + step, int(centre) - step):
                    if not 0 <= i < count or i in taken or self.cells["shift"][i] == 0:
                        continue
                    rows = self.cells["c"][i]
                    if used + rows > budget:
                        return chosen
                    chosen.append(i)
                    taken.add(i)
                    used += rows
                    grew = True
            if not grew and all(
                int(centre) + step >= count and int(centre) - step < 0 for centre in wanted
            ):
                break
        return chosen

    def replace(self, index: list[int], new_cells: dict | None):
        """Swap the refined cells at ``index`` for the cells they split into.

        When the group holds too many cells, the cells already present are
        folded first; the new cells, and any prefix they or the removed
        cells share, are never folded, so each refinement resolves the
        cells it was fetched for.
        """
        keep = np.ones(len(self.cells["c"]), dtype=bool)
        keep[index] = False
        old = {f: a[keep] for f, a in self.cells.items()}
        new = {f: np.asarray(new_cells[f]) for f in _CELL_FIELDS} if new_cells else None
        if len(old["c"]) + (len(new["c"]) if new else 0) > _MAX_CELLS:
            protected = [_top_prefix(self.cells)[~keep]]
            if new:
                protected.append(_top_prefix(new))
            old = _fold(_sorted_cells(old), np.unique(np.concatenate(protected)))
        merged = old if not new else {f: np.concatenate([old[f], new[f]]) for f in _CELL_FIELDS}
        self.cells = _sorted_cells(merged)


def _top_prefix(cells: dict) -> np.ndarray:
    """Each cell's first-level prefix (its top 16 key bits)."""
    return np.asarray(cells["prefix"], dtype=np.int64) >> (_FIRST_SHIFT - np.asarray(cells["shift"], dtype=np.int64))


def _fold(cells: dict, protected: np.ndarray, keep_ends: int | None = None) -> dict:
    """Fold refined cells away from both ends back into first-level cells.

    Cells sharing a first-level prefix are contiguous in value order. A run
    is folded only when it lies more than ``keep_ends`` cells from either
    end and its prefix is not ``protected``, so a folded cell holds every
    value of its prefix and can be refined again later. Counts, sums,
    squared deviations and extremes combine exactly.
    """
    keep_ends = _KEEP_ENDS if keep_ends is None else keep_ends
    count = len(cells["c"])
    if count == 0:
        return cells
    top = _top_prefix(cells)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], count]
    interior = (
        (starts >= keep_ends)
        & (ends <= count - keep_ends)
        & (ends - starts > 1)
        & ~np.isin(top[starts], protected)
    )
    if not interior.any():
        return cells
    c = np.add.reduceat(cells["c"], starts)
    s1 = np.add.reduceat(cells["s1"], starts)
    run = np.repeat(np.arange(len(starts)), ends - starts)
    own = cells["s1"] / cells["c"]
    m2 = np.add.reduceat(cells["m2"] + cells["c"] * (own - (s1 / c)[run]) ** 2, starts)
    folded = {
        "shift": np.full(len(starts), _FIRST_SHIFT, dtype=np.int64),
        "prefix": top[starts],
        "c": c,
        "s1": s1,
        "m2": m2,
        "mn": np.minimum.reduceat(cells["mn"], starts),
        "mx": np.maximum.reduceat(cells["mx"], starts),
    }
    kept = ~interior[run]
    return {f: np.concatenate([cells[f][kept], folded[f][interior]]) for f in _CELL_FIELDS}


def trimmed_means(values: DataFrame, group_col: str, value_col: str, sigmas: float = 3.0) -> DataFrame:
    """Per group: start_lines, kept_lines, rounds (that dropped values) and
    trimmed_mean. Values must be finite."""
    spark = values.sparkSession
    keyed = values.select(
        F.col(group_col).alias("_g"), F.col(value_col).alias("_v"), order_key(F.col(value_col)).alias("_k")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = {
            g: _Group(cells)
            for g, cells in _collect_cells(_cell_stats(keyed, ["_g"], _FIRST_SHIFT)).items()
        }
        while True:
            waiting = {}
            for g, group in groups.items():
                while not group.done:
                    unsure = group.step(sigmas)
                    if unsure is not None:
                        waiting[g] = unsure
                        break
            if not waiting:
                break
            _refine(spark, keyed, groups, waiting)
    finally:
        keyed.unpersist()
    schema = T.StructType(
        [
            T.StructField(group_col, values.schema[group_col].dataType),
            T.StructField("start_lines", T.LongType()),
            T.StructField("kept_lines", T.LongType()),
            T.StructField("rounds", T.IntegerType()),
            T.StructField("trimmed_mean", T.DoubleType()),
        ]
    )
    rows = [(g, gr.start, gr.kept, gr.rounds, float(gr.mean)) for g, gr in groups.items()]
    return spark.createDataFrame(rows, schema)


def _refine(spark, keyed: DataFrame, groups: dict, waiting: dict) -> None:
    """Split the chosen cells of every waiting group in one job per shift."""
    budget = _FETCH_ROWS / len(waiting)
    requests = {}
    for g, unsure in waiting.items():
        group = groups[g]
        for i in group.ends(unsure, budget):
            shift = int(group.cells["shift"][i])
            rows = group.cells["c"][i]
            target = 0 if rows <= budget else max(shift - _REFINE_BITS, 0)
            requests.setdefault((shift, target), []).append((g, int(group.cells["prefix"][i]), i))
    found: dict = {}
    for (shift, target), cells in requests.items():
        wanted = spark.createDataFrame(
            [(g, prefix) for g, prefix, _ in cells], T.StructType(
                [T.StructField("_g", keyed.schema["_g"].dataType), T.StructField("_p", T.LongType())]
            )
        )
        inside = keyed.withColumn("_p", F.shiftright("_k", shift)).join(F.broadcast(wanted), ["_g", "_p"])
        for g, new_cells in _collect_cells(_cell_stats(inside, ["_g"], target) if target else _exact_values(inside)).items():
            if g in found:
                found[g] = {f: np.concatenate([found[g][f], new_cells[f]]) for f in _CELL_FIELDS}
            else:
                found[g] = new_cells
    for g in waiting:
        index = [i for cells in requests.values() for gg, _, i in cells if gg == g]
        groups[g].replace(index, found.get(g))
