"""Hard negatives for training embeddings: rows of another label that score nearly as high as an anchor's positives.

Scores are integer inner products and must be exact, since windows and ties
are cut at single units. Matrix products are fast in float32, which is exact
only up to 2^24. So the vectors are taken modulo several small primes, one
product is made for each prime, and the signed scores are put together from
the remainders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.llm.nearest import SCALE
from mercator.session import scratch_path

#: Small primes; remainders lie between -125 and 125. The product of all is over 2^62.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
#: Products of 1,024 such remainders add up to less than 2^24, so float32 holds them exactly.
_DIMS_AT_ONCE = 1024
_ANCHORS_AT_ONCE = 256

#: Positives of an anchor, negatives of each positive, and between which percentages of its score they lie.
POSITIVES, NEGATIVES, LOWEST, HIGHEST = 5, 10, 30, 90

#: Numbers in a block at most, so that blocks of long vectors hold fewer of them.
_BLOCK_VALUES = 1 << 20
_BLOCK = "dims int, block long, kind string, ids binary, labels binary, windows binary, vectors binary"
#: A window of an anchor: its positive (rank, id, score) and the lowest and highest score.
_WINDOW = ("positive", "positive_id", "positive_score", "low", "high")
_FOUND = "anchor_id long, positive long, positive_id long, positive_score long, vec_id long, score long"
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Values modulo a prime, as the float32 numbers nearest to zero."""
    half = prime // 2
    return ((values + half) % prime - half).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact as long as they fit 62 bits."""
    dims = left.shape[1]
    bound = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * dims
    score, modulus = np.zeros((len(left), len(right)), dtype=np.int64), 1
    for prime in PRIMES:
        if modulus > 2 * bound:
            break
        a, b = _remainders(left, prime), _remainders(right, prime)
        rest = np.zeros(score.shape, dtype=np.int64)
        for first in range(0, dims, _DIMS_AT_ONCE):
            part = slice(first, first + _DIMS_AT_ONCE)
            rest += (a[:, part] @ b[:, part].T).astype(np.int64)
        # The next digit in the mixed base of the primes so far; kept near zero, the sum keeps its sign.
        digit = (rest - score) % prime * pow(modulus, -1, prime) % prime
        score += np.where(digit > prime // 2, digit - prime, digit) * modulus
        modulus *= prime
    if modulus <= 2 * bound:
        raise OverflowError(f"scores up to {bound} do not fit 62 bits")
    return score


def _first_in_window(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first k allowed scores of each row: higher ones first, ties to the smaller id."""
    masked = np.where(allowed, scores, _LEAST)
    if masked.shape[1] > k:
        kth = np.partition(masked, masked.shape[1] - k, axis=1)[:, -k]
        row, column = np.nonzero(allowed & (masked >= kth[:, None]))
    else:
        row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the same vector length together, as blocks of bounded size."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths).tolist():
            chosen, size = np.flatnonzero(lengths == dims), max(1, _BLOCK_VALUES // max(dims, 1))
            for first in range(0, len(chosen), size):
                rows = batch.take(pa.array(chosen[first : first + size]))
                ids, labels = (rows[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("vec_id", "label"))
                windows, vectors = (rows[name].flatten().to_numpy(zero_copy_only=False) for name in ("windows", "vector"))
                kind = np.result_type(np.min_scalar_type(vectors.min(initial=-1)), np.min_scalar_type(-1 - vectors.max(initial=0)))
                binary = [pa.array([x.tobytes()]) for x in (ids, labels, windows.astype(np.int64), vectors.astype(kind))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dims], pa.int32()), pa.array([number]), pa.array([kind.str]), *binary],
                    ["dims", "block", "kind", "ids", "labels", "windows", "vectors"],
                )
                number += 1


def _unpack(row: dict, side: str = "") -> tuple[np.ndarray, ...]:
    ids, labels, windows = (np.frombuffer(row[side + name], np.int64) for name in ("ids", "labels", "windows"))
    vectors = np.frombuffer(row[side + "vectors"], row[side + "kind"]).astype(np.int64).reshape(len(ids), row["dims"])
    return ids, labels, windows.reshape(len(ids), -1, len(_WINDOW)), vectors


def _search(k: int, same_label: bool):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                ids, labels, _, vectors = _unpack(row)
                anchors = _unpack(row, "anchor_")
                for first in range(0, len(anchors[0]), _ANCHORS_AT_ONCE):
                    anchor_ids, anchor_labels, windows, asked = (x[first : first + _ANCHORS_AT_ONCE] for x in anchors)
                    scores = exact_products(asked, vectors)
                    usable = (labels == anchor_labels[:, None]) == same_label
                    usable &= ids != anchor_ids[:, None]
                    for window in range(windows.shape[1]):
                        low, high = windows[:, window, 3:4], windows[:, window, 4:5]
                        anchor, found = _first_in_window(scores, ids, usable & (scores >= low) & (scores <= high), k)
                        columns = [anchor_ids[anchor], *windows[anchor, window, :3].T, ids[found], scores[anchor, found]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.ascontiguousarray(x)) for x in columns],
                            ["anchor_id", "positive", "positive_id", "positive_score", "vec_id", "score"],
                        )

    return search


def _first_rows(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first k rows in each window of every anchor, with ``rank``.

    Every block of anchors meets every block of rows by an equality join on
    slots, and each such pair returns at most k rows a window.
    """
    slots = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    asked = anchors.select("vec_id", "label", "vector", "windows").coalesce(max(1, slots // 8)).mapInArrow(_pack, _BLOCK)
    asked = asked.select(
        "dims", *(F.col(name).alias(f"anchor_{name}") for name in ("kind", "ids", "labels", "windows", "vectors")),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    )
    placed = blocks.withColumn("slot", F.pmod(F.hash("block"), F.lit(slots))).drop("block")
    # Each block of anchors is repeated for every slot, which estimates of its size miss, so it must not be broadcast.
    found = placed.join(asked.hint("merge"), ["dims", "slot"]).mapInArrow(_search(k, same_label), _FOUND)
    best = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    lowest: int = LOWEST, highest: int = HIGHEST,
) -> DataFrame:
    """For each row of ``anchors`` its best ``positives``, and for each of these the best ``negatives`` in its window.

    Both tables hold ``vec_id``, ``label`` and an integer ``vector``. Positives
    are other rows of the anchor's label. Negatives have another label and score
    between ``lowest`` and ``highest`` percent of the positive's score. Higher
    scores come first, ties by smaller id. Only vectors of the same length are
    compared. Rows without a label take no part. A repeated id counts as
    several rows, none of which is a positive of its own id; as an anchor it is
    asked once, with its smallest label and vector. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "labelled-vectors")
    no_windows = F.array().cast("array<bigint>")
    vectors.where("label IS NOT NULL").select("vec_id", "label", "vector", no_windows.alias("windows")).mapInArrow(
        _pack, _BLOCK
    ).write.parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)

    asked = anchors.where("label IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*")
    everything = F.array(*(F.lit(int(x)).cast("bigint") for x in (0, 0, 0, _LEAST, _MOST)))
    near = _first_rows(blocks, asked.withColumn("windows", everything), positives, True)

    # Without a score of 0 or more there is no room between the two percentages.
    score = F.col("score").cast("decimal(38,0)")
    low, high = F.ceil(score * lowest / 100).cast("bigint"), F.floor(score * highest / 100).cast("bigint")
    window = F.struct(F.col("rank").cast("bigint").alias("rank"), F.array(F.col("rank").cast("bigint"), "vec_id", "score", low, high).alias("w"))
    windows = near.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("found"))
    # Every anchor of a block has the same number of windows; those it lacks let nothing through.
    closed = F.array(*(F.lit(x).cast("bigint") for x in (0, 0, 0, 1, 0)))
    filled = F.concat(F.col("found.w"), F.array_repeat(closed, F.lit(positives) - F.size("found")))
    windows = windows.select(F.col("anchor_id").alias("vec_id"), F.flatten(filled).alias("windows"))
    return _first_rows(blocks, asked.join(windows, "vec_id"), negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector scaled to integers, of the rows that have all of them whole.

    Rows with a null id, label or vector, or a vector with a null or non-finite part, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    whole = embeddings.dropna(subset=["vec_id", "label", "embedding"]).where(finite)
    return whole.select("vec_id", "label", vector.alias("vector"))
