"""Exact top-k search by inner product with the threshold algorithm.

Vectors are packed into blocks, and each block holds its rows in order of
every dimension. A search reads these lists from both ends at once. Rows met
in any list are scored in full; what no list has shown yet cannot score more
than the values at the current depth allow. Once that bound is below a
query's kth best score, the rest of the block is never scored for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.session import scratch_path

#: Vectors become integers: floor(SCALE * x).
SCALE = 256
_FIRST_DEPTH = 32
_QUERIES_AT_ONCE = 256
_EXACT = 2.0**53

_BLOCK = "dims int, block long, ids binary, kind string, vectors binary, order binary"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the scaled integer vector; null vectors, or with a null or non-finite part, are left out."""

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vector = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    complete = F.coalesce(F.forall("embedding", lambda x: F.coalesce(usable(x), F.lit(False))), F.lit(False))
    return embeddings.where(complete & F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one block for every vector length in it, rows in order of id."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch["vec_id"].to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths).tolist():
            chosen = np.flatnonzero(lengths == dims)
            chosen = chosen[np.argsort(ids[chosen], kind="stable")]
            values = batch["vector"].take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False)
            vectors = values.astype(np.int64).reshape(len(chosen), dims)
            kind = np.result_type(np.min_scalar_type(vectors.min(initial=-1)), np.min_scalar_type(-1 - vectors.max(initial=0)))
            order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
            yield pa.RecordBatch.from_pylist(
                [{"dims": dims, "block": number, "ids": ids[chosen].tobytes(), "kind": kind.str,
                  "vectors": vectors.astype(kind).tobytes(), "order": order.tobytes()}],
                schema=pa.schema([("dims", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("kind", pa.string()),
                                  ("vectors", pa.binary()), ("order", pa.binary())]),
            )
            number += 1


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, best first, ties to the smaller id; missing ones have score -inf."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        row, column = np.nonzero(scores >= least)
    else:
        row, column = np.nonzero(np.ones(scores.shape, dtype=bool))
    ids = np.broadcast_to(ids, scores.shape)[row, column]
    order = np.lexsort((ids, -scores[row, column], row))
    row, column, ids = row[order], column[order], ids[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column, ids, place = (x[place < k] for x in (row, column, ids, place))
    found, found_ids = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), dtype=np.int64)
    found[row, place], found_ids[row, place] = scores[row, column], ids
    return found, found_ids


def threshold_search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best rows of a block for each query, its own id excepted.

    ``order`` holds, for each dimension, the rows from smallest to largest value.
    """
    rows, dims = vectors.shape
    top, top_ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), dtype=np.int64)
    active, seen, depth = np.arange(len(queries)), np.zeros(rows, dtype=bool), _FIRST_DEPTH
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    while len(active):
        before = seen.copy()
        if 2 * depth >= rows or not dims:
            seen[:] = True
        else:
            seen[order[:, :depth]] = True
            seen[order[:, -depth:]] = True
        new = np.flatnonzero(seen & ~before)
        scores = queries[active] @ vectors[new].T
        scores[query_ids[active, None] == ids[new]] = -np.inf
        both = np.concatenate((top[active], scores), axis=1)
        both_ids = np.concatenate((top_ids[active], np.broadcast_to(ids[new], scores.shape)), axis=1)
        top[active], top_ids[active] = _best(both, both_ids, k)
        if seen.all():
            break
        dimension = np.arange(dims)
        highest, lowest = vectors[order[:, -depth], dimension], vectors[order[:, depth - 1], dimension]
        bound = up[active] @ highest + down[active] @ lowest
        active = active[top[active, -1] <= bound]
        depth *= 4
    return top, top_ids


def _search(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch[name][pair].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), row["dims"]).astype(np.float64)
                queries = np.frombuffer(row["queries"], row["query_kind"]).reshape(len(query_ids), row["dims"]).astype(np.float64)
                if np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * row["dims"] >= _EXACT:
                    vectors, queries = vectors.astype(np.longdouble), queries.astype(np.longdouble)
                order = np.frombuffer(row["order"], np.int32).reshape(row["dims"], len(ids))
                for first in range(0, len(queries), _QUERIES_AT_ONCE):
                    part = slice(first, first + _QUERIES_AT_ONCE)
                    top, top_ids = threshold_search(queries[part], query_ids[part], vectors, ids, order, k)
                    found = np.isfinite(top)
                    asked = np.broadcast_to(query_ids[part, None], top.shape)[found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked), pa.array(top_ids[found]), pa.array(top[found].astype(np.int64))],
                        ["query_id", "vec_id", "score"],
                    )

    return search


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``, both as ``vec_id`` and integer ``vector``.

    Only vectors of the same length are compared, and never rows with the
    query's id. A repeated query is answered once, from one of its rows; a
    repeated vector can be found as often as it occurs. Ties go to the smaller id. Blocks of queries meet blocks of
    vectors by an equality join on slots, so neither side has to fit in one
    place; every block pair returns at most k rows a query.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector-blocks")
    vectors.mapInArrow(_pack, _BLOCK).write.parquet(path)
    blocks = spark.read.schema(_BLOCK).parquet(path)
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    asked = queries.dropDuplicates(["vec_id"]).coalesce(max(1, slots // 8)).mapInArrow(_pack, _BLOCK)
    asked = asked.select(
        "dims", F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    )
    placed = blocks.withColumn("slot", F.pmod(F.hash("block"), F.lit(slots))).drop("block")
    # Each block of queries is repeated for every slot, which estimates of its size miss, so it must not be broadcast.
    found = placed.join(asked.hint("merge"), ["dims", "slot"]).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
