"""Exact order statistics per group without gathering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which breaks when one year or commodity holds billions
of lines. Here each value is mapped to a 64-bit key whose signed order is
the order of the doubles, and the wanted rank is located by radix select:
a histogram over the top 20 key bits, then the next 22 bits inside the
chosen bucket, then the last 22. Every pass is a keyed count with partial
aggregation, and the per-group state of a pass is one row per bucket, at
most a few million, however large the group. The keyed values are cached
for the three passes (recomputed from their source if an executor is
lost), and each pass's chosen buckets, one row per group and rank, are
checkpointed to the shared checkpoint folder so no pass re-runs another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from mercator.session import checkpoint_root

# Bit positions where the three histogram passes cut the 64-bit key.
_PASS_SHIFTS = (44, 22, 0)
_FLIP_LOW_BITS = 0x7FFFFFFFFFFFFFFF
# When every chosen first-pass bucket holds at most this many rows, the
# exact values inside it are ranked directly and the middle pass is skipped.
_DIRECT_BUCKET_ROWS = 1 << 21


def order_key(number: Column) -> Column:
    """A long whose signed order equals the order of the finite double.

    The IEEE 754 bits of a non-negative double already sort as a signed
    long; for negatives the 63 low bits are flipped. ``x + 0.0`` turns
    -0.0 into 0.0 so that both zeros share a key.
    """
    bits = F.call_function(
        "java_method",
        F.lit("java.lang.Double"),
        F.lit("doubleToLongBits"),
        (number + F.lit(0.0)).cast("double"),
    ).cast("long")
    return F.when(bits >= 0, bits).otherwise(bits.bitwiseXOR(F.lit(_FLIP_LOW_BITS)))


# Groups with at most this many rows are ranked from their sorted values
# in one aggregate; larger groups go through the radix passes. A larger
# group holds more rows than this, so at most (all rows / this) of them
# exist.
SMALL_GROUP_ROWS = 1 << 17


def exact_ranks(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: dict[str, Callable[[Column], Column]],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Values at given 1-based ranks of each group's ascending order.

    ``ranks`` maps an output column name to a function of the group's row
    count giving the rank wanted (repeats count). Values must be finite.
    Returns the group columns, ``n`` (row count) and one column per rank.
    Groups of at most ``small_group_rows`` rows are ranked from their
    sorted values; the others by radix select.
    """
    group_cols = list(group_cols)
    checkpoint_root(values.sparkSession)
    source = values.select(*group_cols, F.col(value_col).alias("_v")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        sizes = source.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
        large = _stable(sizes.where(F.col("n") > small_group_rows).select(*group_cols))
        small = _stable(_sorted_ranks(_match(source, large, group_cols, "left_anti"), group_cols, ranks))
        if large.limit(1).count() == 0:
            return small
        keyed = _match(source, large, group_cols, "left_semi").withColumn(
            "_k", order_key(F.col("_v"))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return small.unionByName(_select_ranks(keyed, group_cols, ranks))
        finally:
            keyed.unpersist()
    finally:
        source.unpersist()


def _match(rows: DataFrame, groups: DataFrame, group_cols: list[str], how: str) -> DataFrame:
    """Semi or anti join on the group columns, NULL keys matching NULL."""
    left, right = rows.alias("_l"), groups.alias("_r")
    condition = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in group_cols]
    return left.join(right, condition, how)


def _sorted_ranks(rows: DataFrame, group_cols: list[str], ranks: dict) -> DataFrame:
    """Ranks of small groups, read from each group's sorted values."""
    gathered = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("_v")).alias("_sorted")
    )
    return gathered.select(
        *group_cols,
        "n",
        *[F.element_at("_sorted", fn(F.col("n")).cast("int")).alias(name) for name, fn in ranks.items()],
    )


def _select_ranks(keyed: DataFrame, group_cols: list[str], ranks: dict) -> DataFrame:
    first_shift = _PASS_SHIFTS[0]
    first = keyed.groupBy(*group_cols, F.shiftright("_k", first_shift).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_mv")
    )
    totals = first.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    targets = totals.select(
        *group_cols,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("_name"), fn(F.col("n")).cast("long").alias("_r"))
                    for name, fn in ranks.items()
                ]
            )
        ).alias("_t"),
    ).select(*group_cols, "n", "_t._name", "_t._r")

    chosen = _stable(_choose(first.join(targets, group_cols), group_cols))
    previous_shift = first_shift
    shifts = list(_PASS_SHIFTS[1:])
    largest = chosen.agg(F.max("_c")).first()[0]
    if largest is not None and largest <= _DIRECT_BUCKET_ROWS:
        shifts = [0]
    for shift in shifts:
        wanted = chosen.select(
            *[F.col(c).alias(f"_w{i}") for i, c in enumerate(group_cols)],
            "n", "_name", "_r", F.col("_b").alias("_prefix"),
        ).alias("w")
        rows = keyed.alias("k")
        condition = [F.col(f"k.{c}").eqNullSafe(F.col(f"w._w{i}")) for i, c in enumerate(group_cols)]
        condition.append(F.shiftright(F.col("k._k"), previous_shift) == F.col("w._prefix"))
        inside = rows.join(wanted, condition).select(
            *[F.col(f"k.{c}").alias(c) for c in group_cols], "n", "_name", "_r", "_k", "_v"
        )
        hist = inside.groupBy(
            *group_cols, "n", "_name", "_r", F.shiftright("_k", shift).alias("_b")
        ).agg(F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_mv"))
        chosen = _stable(_choose(hist, group_cols))
        previous_shift = shift

    return chosen.groupBy(*group_cols, "n").pivot("_name", list(ranks)).agg(F.first("_mv"))


def _stable(df: DataFrame) -> DataFrame:
    """Checkpoint a small table, computing it once: cached while the
    checkpoint is written, then read back from the checkpoint folder."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def _choose(hist: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pick, per group and rank, the bucket holding the rank.

    ``_r`` becomes the rank inside the chosen bucket for the next pass.
    """
    order = (
        Window.partitionBy(*group_cols, "_name")
        .orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = hist.withColumn("_cum", F.sum("_c").over(order))
    before = F.col("_cum") - F.col("_c")
    picked = running.where((before < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
    return picked.select(
        *group_cols, "n", "_name", (F.col("_r") - before).alias("_r"), "_b", "_c", "_mv"
    )


def exact_median(
    values: DataFrame, group_cols: Sequence[str], value_col: str, name: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle ones."""
    ranks = {
        "_lo": lambda n: F.floor((n + 1) / 2),
        "_hi": lambda n: F.floor(n / 2) + 1,
    }
    found = exact_ranks(values, group_cols, value_col, ranks, small_group_rows)
    return found.select(*group_cols, "n", ((F.col("_lo") + F.col("_hi")) / 2).alias(name))


def exact_lower_median(
    values: DataFrame, group_cols: Sequence[str], value_col: str, name: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Exact lower median per group: of two middle values, the smaller."""
    found = exact_ranks(
        values, group_cols, value_col, {"_lo": lambda n: F.floor((n + 1) / 2)}, small_group_rows
    )
    return found.select(*group_cols, "n", F.col("_lo").alias(name))
