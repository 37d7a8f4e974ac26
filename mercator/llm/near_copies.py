"""Near copies: documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Sorted from rare to frequent, two such sets must have an n-gram in
common among the first few, so only these prefixes are joined. Of documents
that meet there, most are told apart by their sizes at once, and others by a
sketch that bounds how much they can overlap.
What remains falls into small candidate groups, in which each pair is
verified once on the full sets.

Documents with equal sets are joined as one, and documents that links
connect already are not compared again, so a large group of near copies
costs little more than its size. Large groups are compared in blocks by many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.components import connect
from mercator.llm.text_arrays import LOWER, find_words, hash_ranges, hash_shingles, text_rows
from mercator.session import scratch_path

#: Hash buckets in which n-grams are counted to order them; the order affects speed only.
COUNT_BUCKETS = 1 << 18
_COUNT_SHIFT = np.uint64(46)
#: Documents and n-grams that one side of a comparison holds, about.
BLOCK_DOCUMENTS, BLOCK_GRAMS = 512, 1 << 20
#: N-grams that a piece of a set holds at most, about.
PIECE_GRAMS = 512
#: Parts of the hash range whose counts, modulo 256, make up a sketch.
_PARTS = 64
_PART_SHIFT = np.uint64(58)
#: A piece's id holds its size, up to the largest that fits, above this many bits of a hash.
_ID_BITS, _ID_SIZE = 48, (1 << 15) - 1


def _row_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted set of n-gram hashes for every row of a batch."""
    for rows in text_rows(batch["text"]):
        words = find_words(rows)
        hashes, of_row = hash_shingles(hash_ranges(LOWER[rows.data], words.starts, words.ends), words.row, rows.rows, width)
        if len(of_row) and (np.diff(of_row) < 0).any():
            order = np.argsort(of_row, kind="stable")
            hashes, of_row = hashes[order], of_row[order]
        bounds = np.searchsorted(of_row, np.arange(rows.rows + 1))
        for row in range(rows.rows):
            yield rows.first_row + row, np.unique(hashes[bounds[row] : bounds[row + 1]])


def count_grams(documents: DataFrame, width: int) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
        for batch in batches:
            for rows in text_rows(batch["text"]):
                words = find_words(rows)
                hashes = hash_ranges(LOWER[rows.data], words.starts, words.ends)
                grams, _ = hash_shingles(hashes, words.row, rows.rows, width)
                counts += np.bincount((grams >> _COUNT_SHIFT).astype(np.int64), minlength=COUNT_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    totals = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toPandas()
    counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    counts[totals.iloc[:, 0].to_numpy(dtype=np.int64)] = totals.iloc[:, 1].to_numpy(dtype=np.int64)
    return np.minimum(counts, 2**31 - 1).astype(np.int32)


def _digest(grams: np.ndarray) -> bytes | None:
    """Equal for equal sets; None for an empty one."""
    return xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None


def _count_parts(grams: np.ndarray) -> np.ndarray:
    """How many n-grams of a set fall in each part of the hash range."""
    return np.bincount((grams >> _PART_SHIFT).astype(np.int64), minlength=_PARTS)


def _pieces(grams: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Level, number and n-grams of the pieces into which a set is cut by hash.

    Two sets that are ``percent`` alike are as alike in one piece at least,
    and pieces are small enough for a sketch to tell others apart. The level
    says how finely a set of this size is cut; sets whose partners may be cut
    more finely are cut both ways.
    """

    def level(size: int) -> int:
        bits = ((size - 1) // PIECE_GRAMS).bit_length()
        return bits + bits % 2

    if not len(grams):
        return
    for bits in range(level(len(grams)), level(100 * len(grams) // percent) + 1, 2):
        piece = (grams & np.uint64((1 << bits) - 1)).astype(np.int64)
        order = np.argsort(piece, kind="stable")
        ends = np.cumsum(np.bincount(piece, minlength=1 << bits))
        for number, part in enumerate(np.split(grams[order], ends[:-1])):
            if len(part):
                yield bits, (1 << bits) + number, part


def _piece_id(digest: bytes, number: int, size: int) -> int:
    """Equal for the same piece of equal sets; ids are in the order of the pieces' sizes."""
    return min(size, _ID_SIZE) << _ID_BITS | xxhash.xxh3_64_intdigest(digest, seed=number) >> (64 - _ID_BITS)


def gram_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and digest of its n-gram set, and id, size and sketch of the set's pieces."""
    columns = documents.select("doc_id", "text").where("doc_id is not null")
    piece_type = pa.list_(pa.struct([("piece", pa.int64()), ("size", pa.int64()), ("sketch", pa.binary())]))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, pieces = [], [], []
            for _, grams in _row_sets(batch, width):
                sizes.append(len(grams))
                digests.append(digest := _digest(grams))
                pieces.append([
                    {
                        "piece": _piece_id(digest, number, len(part)),
                        "size": len(part),
                        "sketch": _count_parts(part).astype(np.uint8).tobytes(),
                    }
                    for _, number, part in _pieces(grams, percent)
                ])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(pieces, piece_type)],
                ["doc_id", "n_shingles", "digest", "pieces"],
            )

    id_type = columns.schema["doc_id"].dataType.simpleString()
    piece_sql = "array<struct<piece:bigint,size:bigint,sketch:binary>>"
    return columns.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, digest binary, pieces {piece_sql}")


def rare_grams(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per piece of an n-gram set: its id, and its rarest n-grams, of which any partner has one.

    A task names a set once, however many of its documents have it.
    """
    counts = count_grams(documents, width)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            pieces, prefixes = [], []
            for _, grams in _row_sets(batch, width):
                digest = _digest(grams)
                if digest in known:
                    continue
                known.add(digest)
                for level, number, part in _pieces(grams, percent):
                    keep = len(part) - -(-percent * len(part) // 100) + 1
                    order = np.lexsort((part, counts[(part >> _COUNT_SHIFT).astype(np.int64)]))[:keep]
                    pieces.append(_piece_id(digest, number, len(part)))
                    prefixes.append((part[order] ^ np.uint64(level)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pieces, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))], ["piece", "prefix"]
            )

    return documents.where("doc_id is not null").select("text").mapInArrow(choose, "piece long, prefix array<long>")


def with_partners(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``gram`` and ``piece``, those whose n-gram another piece of a similar size has too.

    Equal rows count as one. Pieces with an n-gram stand in the order of their
    sizes, so only neighbours are compared. The last row of a batch waits for
    the next one, so a long run of equal n-grams passes through in bounded memory.
    """
    waiting, paired = None, False
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
        gram, piece = rows["gram"].to_numpy(), rows["piece"].to_numpy()
        new = np.insert((gram[1:] != gram[:-1]) | (piece[1:] != piece[:-1]), 0, True)
        rows, gram, size = rows.filter(pa.array(new)), gram[new], piece[new] >> _ID_BITS
        similar = (gram[1:] == gram[:-1]) & (100 * size[:-1] >= percent * size[1:])
        kept = np.append(similar, False) | np.insert(similar, 0, paired)
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(kept[:-1])).to_batches()
        waiting, paired = rows.slice(len(rows) - 1), bool(kept[-1])
    if paired:
        yield from waiting.to_batches()


def _needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Overlap that sets of these sizes need to link."""
    return -(-percent * (a + b) // (100 + percent))


class _Groups:
    """Joins indexes into groups; the label of an index is the smallest of its group once settled."""

    def __init__(self, count: int):
        self.label = np.arange(count)

    def find(self, i: int) -> int:
        while self.label[i] != i:
            i = int(self.label[i])
        return i

    def join(self, i: int, j: int) -> bool:
        low, high = sorted((self.find(i), self.find(j)))
        self.label[high] = low
        return low != high

    def settle(self) -> None:
        while (self.label[self.label] != self.label).any():
            self.label = self.label[self.label]


def candidate_links(
    group: np.ndarray, side: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Pairs of rows that connect all rows of a group whose sets may be similar enough.

    Rows of a group stand together and share an n-gram. Where a group has two
    sides, only pairs across them count. All groups are worked on at once: first each row with the next, then with
    the one after it, and so on.
    """
    joined, links, step = _Groups(len(group)), [], 1
    sides = np.maximum.reduceat(side, starts := np.flatnonzero(np.diff(group, prepend=group[0] - 1))) if len(group) else side
    two_sided = np.repeat(sides, np.diff(np.append(starts, len(group)))) > 0 if len(group) else side > 0
    first = np.arange(len(group) - 1)
    while len(first := first[(first + step < len(group))]):
        first = first[group[first] == group[first + step]]
        i, j = first, first + step
        chosen = (joined.label[i] != joined.label[j]) & (~two_sided[i] | (side[i] != side[j]))
        i, j = i[chosen], j[chosen]
        needed = _needed(size[i], size[j], percent)
        chosen = np.minimum(size[i], size[j]) >= needed
        i, j, needed = i[chosen], j[chosen], needed[chosen]
        apart = sketch[i] - sketch[j]
        apart = np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)
        for a, b in np.stack((i, j), axis=1)[(size[i] + size[j] - apart) // 2 >= needed].tolist():
            if joined.join(a, b):
                links.append((a, b))
        joined.settle()
        step += 1
    return links


def verified_links(side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect all linked ones; with two sides, pairs across them."""
    size, parts = np.array(list(map(len, sets))), np.stack(list(map(_count_parts, sets)))
    joined, links, two_sided = _Groups(len(sets)), [], side.min() != side.max()
    for i in range(len(sets) - 1):
        joined.settle()
        needed = _needed(size[i], size[i + 1 :], percent)
        possible = (joined.label[i + 1 :] != joined.label[i]) & (np.minimum(size[i], size[i + 1 :]) >= needed)
        if two_sided:
            possible &= side[i + 1 :] != side[i]
        others = np.flatnonzero(possible)
        others = others[np.minimum(parts[i], parts[i + 1 + others]).sum(axis=1) >= needed[others]] + i + 1
        for j in others.tolist():
            if joined.find(i) != joined.find(j):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (size[i] + size[j] - common):
                    joined.join(i, j)
                    links.append((i, j))
    return links


def _in_blocks(rows: DataFrame, parts: Column) -> DataFrame:
    """Copy rows so that each pair of a group meets in a block ``first``, ``second`` of bounded size.

    The documents of a group are dealt out to ``parts``; a block holds one part,
    or two as its ``side`` 0 and 1.
    """
    placed = rows.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    ordered = placed.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
    return ordered.withColumn("side", (F.col("own") > F.col("other")).cast("int")).drop("parts", "own", "other")


def _candidates(documents: DataFrame, by_keeper: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents that may be similar enough, and connect all that are."""
    spark, id_type = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    grams = rare_grams(documents, width, percent).select("piece", F.explode("prefix").alias("gram"))
    in_order = grams.repartition("gram").sortWithinPartitions("gram", "piece")
    path, schema = scratch_path(spark, "shared-grams"), "piece long, gram long"
    in_order.mapInArrow(lambda batches: with_partners(batches, percent), schema).write.parquet(path)
    shared = spark.read.schema(schema).parquet(path)
    # Only n-grams with more holders than a block takes need their number, and these are few: no shuffle to join them.
    path = scratch_path(spark, "frequent-grams")
    holders = shared.groupBy("gram").agg(F.count("*").alias("holders"))
    holders.where(F.col("holders") > BLOCK_DOCUMENTS).write.parquet(path)
    shared = shared.join(spark.read.schema("gram long, holders long").parquet(path), "gram", "left")
    keepers = by_keeper.where("doc_id = keeper")
    described = shared.join(keepers.select("doc_id", F.inline("pieces")), "piece").drop("piece")
    blocks = _in_blocks(described, F.ceil(F.coalesce("holders", F.lit(1)) / BLOCK_DOCUMENTS).cast("int"))
    keys = ["gram", "first", "second"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        change = np.zeros(len(rows), dtype=np.int64)
        for key in keys:
            change[1:] |= np.diff(rows[key].to_numpy()) != 0
        side, size = rows["side"].to_numpy(), rows["size"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, _PARTS)
        links = np.array(candidate_links(np.cumsum(change), side, size, sketch, percent), dtype=np.int64).reshape(-1, 2)
        ids = rows["doc_id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(links[:, 0])), ids.take(pa.array(links[:, 1]))], ["a", "b"])

    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Works on all groups that have ended; the last one may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
            if len(rows):
                last = np.logical_or.reduce([rows[key].to_numpy() != rows[key][-1].as_py() for key in keys])
                ended = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
                rest = rows.slice(ended)
                if ended:
                    yield compare(rows.slice(0, ended))
        if rest is not None and len(rest):
            yield compare(rest)

    in_order = blocks.repartition(*keys).sortWithinPartitions(*keys)
    return in_order.mapInArrow(compare_groups, f"a {id_type}, b {id_type}").distinct()


def _links(documents: DataFrame, by_keeper: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents with different sets, enough to connect all that are linked."""
    spark, id_type = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    groups = connect(_candidates(documents, by_keeper, width, percent)).withColumnRenamed("node", "doc_id")
    sizes = groups.join(by_keeper.where("doc_id = keeper").select("doc_id", "n_shingles"), "doc_id").groupBy("component")
    sizes = sizes.agg(F.count("*").alias("holders"), F.sum("n_shingles").alias("weight"))
    parts = F.ceil(F.greatest(F.col("holders") / BLOCK_DOCUMENTS, F.col("weight") / BLOCK_GRAMS, F.lit(1))).cast("int")
    path = scratch_path(spark, "candidate-groups")
    groups.join(sizes, "component").select("doc_id", "component", parts.alias("parts")).write.parquet(path)
    groups = spark.read.schema(f"doc_id {id_type}, component {id_type}, parts int").parquet(path)

    def collect_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([grams.tobytes() for _, grams in _row_sets(batch, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], batch["parts"], sets], names)

    names = ["doc_id", "component", "parts", "grams"]
    schema = f"doc_id {id_type}, component {id_type}, parts int, grams binary"
    sets = documents.select("doc_id", "text").join(groups, "doc_id").mapInArrow(collect_sets, schema)
    blocks = _in_blocks(sets, F.col("parts"))

    def verify(block: pa.Table) -> pa.Table:
        grams = [np.frombuffer(value.as_py(), dtype=np.uint64) for value in block["grams"]]
        links = np.array(verified_links(block["side"].to_numpy(), grams, percent), dtype=np.int64).reshape(-1, 2)
        ids = block["doc_id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(links[:, 0])), "b": ids.take(pa.array(links[:, 1]))})

    return blocks.groupBy("component", "first", "second").applyInArrow(verify, f"a {id_type}, b {id_type}")


def find_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A-Z count as a-z. Documents link when ``percent`` of their distinct runs
    of ``width`` words are common to both; a shorter text has its whole
    sequence as its only run. Texts without words, empty or null, link with
    nothing. Rows without an id are left out, and rows with the same id and
    different texts count as one document with several texts.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "gram-sets")
    sets = gram_sets(documents, width, percent)
    sets.write.parquet(path)
    sets = spark.read.schema(sets.schema).parquet(path)

    keepers = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("keeper"))
    by_keeper = sets.join(keepers, "digest", "left")
    components = connect(_links(documents, by_keeper, width, percent))
    placed = by_keeper.select("doc_id", "n_shingles", F.coalesce("keeper", "doc_id").alias("keeper"))
    placed = placed.join(components, placed["keeper"] == components["node"], "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("component", "keeper").alias("component_id"))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays.

    Columns stay as they are, and so do rows without an id.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "near-copies")
    found = find_components(documents, width, percent)
    found.where("doc_id != component_id").select("doc_id").distinct().write.parquet(path)
    copies = spark.read.schema(f"doc_id {dict(found.dtypes)['doc_id']}").parquet(path)
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: nine tenths of the three-word runs in common."""
    return find_components(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
