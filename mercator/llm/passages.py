"""Removal of passages that other documents hold already.

Texts are cut where their content says so: a gear hash rolls over the bytes,
and a new chunk starts at a word whose preceding bytes hash to zero in the
low bits, and at every line. Text inserted or deleted somewhere therefore
moves no cut further on, and a shared passage gives the same chunks in every
document. Neighbouring chunks that have ``MIN_WORDS`` together are a passage.
Passages overlap and are compared by a digest over all their words, so one
that is removed stands word for word in another document. The document with
the smallest id keeps it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.llm.text_arrays import SPACE, TextRows, find_words, hash_ranges, text_rows
from mercator.session import scratch_path

#: A word starts a chunk with a chance of one in this many (a power of two).
WORDS_PER_CUT = 4
#: Shortest passage that is compared and removed.
MIN_WORDS = 16

#: Bits in which documents with repeats are noted by a hash of their id (a power of two).
_NOTED_BITS = 1 << 24

#: Bytes before a word that decide whether it starts a chunk (a power of two).
_WINDOW = 8
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


class Chunks(NamedTuple):
    """Byte ranges of chunks in text order, the row of each, its number of words, and whether it starts a line."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    words: np.ndarray
    new_line: np.ndarray


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash of it and the bytes before it, ``_WINDOW`` in all.

    The hash shifts left by one and adds a code for each byte. Doubling the
    window until it is wide enough gives all hashes.
    """
    hashes, width = _GEAR[data], 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    return hashes


def cut_chunks(rows: TextRows) -> Chunks:
    """Cut every row into chunks of whole words, each with the white space after it."""
    data, words = rows.data, find_words(rows)
    if not len(words.starts):
        none = np.empty(0, dtype=np.int64)
        return Chunks(none, none, none, none, none)
    first = np.ones(len(words.row), dtype=bool)
    first[1:] = words.row[1:] != words.row[:-1]
    inside = words.starts - rows.offsets[words.row] >= _WINDOW
    zero = gear_hash(data)[words.starts - 1] >> np.uint32(32 - WORDS_PER_CUT.bit_length() + 1) == 0
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))[words.starts]
    new_line = np.ones(len(lines), dtype=bool)
    new_line[1:] = lines[1:] != lines[:-1]
    at = np.flatnonzero(first | new_line | (inside & zero))
    starts, row = words.starts[at], words.row[at]
    next_start = np.append(starts[1:], rows.offsets[-1])
    ends = np.minimum(next_start, rows.offsets[row + 1])
    return Chunks(starts, ends, row, np.diff(np.append(at, len(words.row))), (first | new_line)[at])


def find_passages(chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
    """First chunk of each passage and the one after its last, in text order.

    From every chunk on, and back from every end of a line, the fewest chunks
    that have ``MIN_WORDS``.
    """
    count = len(chunks.row)
    words = np.concatenate(([0], np.cumsum(chunks.words)))
    first = np.arange(count)
    end = np.searchsorted(words, words[:-1] + MIN_WORDS)
    line_end = np.append(np.flatnonzero(chunks.new_line)[1:], count) if count else first
    back = np.searchsorted(words, words[line_end] - MIN_WORDS, side="right") - 1
    first, end = np.concatenate((first, back)), np.concatenate((end, line_end))
    inside = (first >= 0) & (end <= count)
    first, end = first[inside], end[inside]
    one_row = chunks.row[first] == chunks.row[end - 1]
    return np.divmod(np.unique(first[one_row] * (count + 1) + end[one_row]), count + 1)


def _digests(rows: TextRows, chunks: Chunks, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Digests of the words of passages, whatever white space is between them."""
    space = SPACE[rows.data]
    kept = ~space
    kept[1:] |= ~space[:-1]
    places = np.concatenate(([0], np.cumsum(kept)))
    last_word = find_words(rows).ends[np.cumsum(chunks.words) - 1]
    plain = np.where(space, np.uint8(0x20), rows.data)[kept]
    return hash_ranges(plain, places[chunks.starts[first]], places[last_word[end - 1]]).view(np.int64)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``places`` (from 0, in text order) of passages that a document with a smaller id holds too."""
    spark, columns = documents.sparkSession, documents.select("doc_id", "text").where("doc_id is not null")
    id_type = columns.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_rows(batch["text"]):
                chunks = cut_chunks(rows)
                first, end = find_passages(chunks)
                row = chunks.row[first]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_digests(rows, chunks, first, end)),
                     batch["doc_id"].take(pa.array(row + rows.first_row)),
                     pa.array(place.astype(np.int32))],
                    ["digest", "doc_id", "place"],
                )

    passages = columns.mapInArrow(cut, f"digest long, doc_id {id_type}, place int")
    keeper = F.min("doc_id").over(Window.partitionBy("digest"))
    repeated = passages.withColumn("keeper", keeper).where("doc_id > keeper")
    path = scratch_path(spark, "repeated-passages")
    repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places")).write.parquet(path)
    return spark.read.schema(f"doc_id {id_type}, places array<int>").parquet(path)


def remove_passages(text: str, places: np.ndarray) -> str:
    """The text without its passages at ``places``."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    chunks = cut_chunks(TextRows(0, data, np.array([0, len(data)])))
    first, end = find_passages(chunks)
    change = np.zeros(len(chunks.row) + 1, dtype=np.int64)
    np.add.at(change, first[places], 1)
    np.add.at(change, end[places], -1)
    edges = np.diff(np.cumsum(change) > 0, prepend=False)
    bounds = np.flatnonzero(edges).reshape(-1, 2)
    kept, done = [], 0
    for start, stop in zip(chunks.starts[bounds[:, 0]].tolist(), chunks.ends[bounds[:, 1] - 1].tolist()):
        kept.append(data[done:start].tobytes())
        done = stop
    return b"".join([*kept, data[done:].tobytes()]).decode()


def _split_by_id(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may have one of ``ids``, and those that surely have none.

    The ids are noted as bits of a table small enough for every task, so
    texts that need no join are told apart without a shuffle.
    """

    def place(doc_id: str) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(doc_id), F.lit(_NOTED_BITS))
        return F.shiftright(bit, 6), (bit % 64).cast("int")

    word, bit = place("doc_id")
    noted = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    word, bit = place("row.doc_id")
    marked = documents.select(F.struct("*").alias("row")).join(F.broadcast(noted), word == F.col("word"), "left")
    found = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return marked.where(found).select("row.*"), marked.where(~found).select("row.*")


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without passages that a document with a smaller id has too.

    Every row stays, in the worst case with an empty text, and so do the
    columns; ``n_chars`` is brought in line with the new text where there is
    one. Repeats inside one document, and between rows with the same id, are
    left alone. A null text stays null.
    """
    schema = documents.schema
    repeated = repeated_passages(documents)
    touched, untouched = _split_by_id(documents, repeated)
    repeated = repeated.withColumnRenamed("doc_id", "of_document")
    rows = touched.select(F.struct("*").alias("row"))
    joined = rows.join(repeated, F.col("row.doc_id") == F.col("of_document"), "left").select("row", "places")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            at = rows.schema.get_field_index("text")
            texts = [
                text.as_py() if not places.is_valid or not text.is_valid
                else remove_passages(text.as_py(), np.array(places.as_py(), dtype=np.int64))
                for text, places in zip(rows["text"], batch["places"])
            ]
            yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    cleaned = joined.mapInArrow(remove, schema).union(untouched)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType))
    return cleaned


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each passage kept in one of them only."""
    return drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
