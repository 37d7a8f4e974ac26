"""Quality rules: which documents read like trusted text.

Two things decide on a document. Base rules reject texts that are very
short or mostly repeat themselves. The others are scored by the
log-likelihood ratio of two multinomials over hashed four-byte n-grams: one
counted over trusted documents, the other over the whole corpus. The ratio
is divided by the number of n-grams, so a long text is judged like a short
one, and a document is kept when it reaches ``MIN_SCORE``. Nothing is
sampled: the same document always gets the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.text_arrays import (
    SPACE,
    TextRows,
    count_repeats,
    find_words,
    hash_ranges,
    sum_by_row,
    text_rows,
    word_windows,
)

#: Hash buckets of each multinomial; bounds the model whatever the corpus size.
BUCKETS = 1 << 16
#: Trusted documents that the target multinomial is counted over, at most.
MAX_TRUSTED = 20_000
#: Mean log ratio per n-gram, in nats, below which a document is rejected.
MIN_SCORE = -0.25
#: Added to the seen and the expected count of each bucket, so rare n-grams weigh little.
PRIOR_COUNT = 5
MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated three-word windows.
MAX_REPEAT_PERCENT = 50

_GRAM = 4
_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte but the last three."""
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return grams * np.uint32(2654435761) >> np.uint32(16)


def _gram_ranges(rows: TextRows) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams of each row start and end among those of the group."""
    starts = rows.offsets[:-1]
    last = max(len(rows.data) - _GRAM + 1, 0)
    return np.minimum(starts, last), np.minimum(np.maximum(rows.offsets[1:] - _GRAM + 1, starts), last)


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> np.ndarray:
    """Ids of documents labelled good and not toxic; with more than ``limit``, those with the smallest hashes."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    rows = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()
    return np.sort(np.array([row[0] for row in rows], dtype=np.int64))


def fit_ratio(documents: DataFrame, trusted: np.ndarray) -> np.ndarray:
    """Log ratio of trusted to corpus frequency for each n-gram bucket.

    Every document is counted. Each task adds up its own documents, so what
    is shuffled and collected is bounded by the number of buckets. Without
    trusted documents all ratios are 0.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            is_trusted = np.isin(batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False), trusted)
            for rows in text_rows(batch["text"]):
                if len(rows.data) < _GRAM:
                    continue
                buckets = _gram_buckets(rows.data)
                corpus += np.bincount(buckets, minlength=BUCKETS)
                for start, end in np.stack(_gram_ranges(rows), axis=1)[is_trusted[rows.first_row :][: rows.rows]]:
                    target += np.bincount(buckets[start:end], minlength=BUCKETS) if end > start else 0
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(corpus[used]), pa.array(target[used])], ["bucket", "corpus", "target"]
        )

    counted = documents.select("doc_id", "text").mapInArrow(count, "bucket long, corpus long, target long")
    totals = counted.groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect()
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_corpus, in_target in totals:
        corpus[bucket], target[bucket] = in_corpus, in_target
    expected = corpus * target.sum() / max(corpus.sum(), 1)
    return np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT)).astype(np.float32)


def _measure(rows: TextRows, ratio: np.ndarray) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a group of rows."""
    data, n = rows.data, rows.rows
    words = find_words(rows)
    n_words = np.bincount(words.row, minlength=n)
    word_chars = sum_by_row(rows, ~SPACE[data] & (data & 0xC0 != 0x80))

    windows, first = word_windows(hash_ranges(data, words.starts, words.ends), words.row, 3)
    first = first[count_repeats(windows, words.row[first])[0]]
    repeats = np.zeros(len(words.row), dtype=bool)
    for i in range(3):
        repeats[first + i] = True
    n_repeat_words = np.bincount(words.row[repeats], minlength=n)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate((rows.offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((rows.offsets[1:], breaks)), kind="stable")
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_row = np.searchsorted(rows.offsets, starts, side="right") - 1
    n_dup_lines = np.bincount(line_row[count_repeats(hash_ranges(data, starts, ends), line_row)[1]], minlength=n)

    score = np.zeros(n)
    if len(data) >= _GRAM:
        sums = np.concatenate(([0], np.cumsum(ratio[_gram_buckets(data)], dtype=np.float64)))
        begin, end = _gram_ranges(rows)
        score = (sums[end] - sums[begin]) / np.maximum(end - begin, 1)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (score >= MIN_SCORE)
    return [n_words, word_chars, sum_by_row(rows, _SYMBOLS[data]), n_dup_lines, n_repeat_words, failed, kept, score]


def measure_quality(documents: DataFrame, ratio: np.ndarray) -> DataFrame:
    """One row per document with its word, symbol, line and repeat counts, its score and the verdict.

    Words are runs of characters other than space and tab to carriage
    return. A null text counts as one without words, which the base rules
    reject; so is an empty one. Texts of fewer than four bytes score 0.
    Repeated rows are judged alike. Only ``doc_id`` and ``text`` are read.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_rows(batch["text"]):
                ids = batch["doc_id"].slice(rows.first_row, rows.rows)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, _measure(rows, ratio))], ["doc_id", *names])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(measure, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def keep_quality(documents: DataFrame, ratio: np.ndarray) -> DataFrame:
    """The documents that pass all rules, with their columns as they are."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_rows(batch["text"]):
                yield batch.slice(rows.first_row, rows.rows).filter(pa.array(_measure(rows, ratio)[6]))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, against the labelled good ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return measure_quality(documents, fit_ratio(documents, trusted_ids(labels)))
