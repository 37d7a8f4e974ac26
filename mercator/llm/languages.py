"""Language identification by compression.

A text compresses best next to text of its own language. Each language gets
a raw-content dictionary of sample text; a document is compressed with every
one, and the smallest result names the language. Long texts are compressed
in blocks, since in one piece a long text would soon serve as its own
dictionary and blur the difference. Only lower-case letters and the gaps
between words are compared, so shouting, numbers and stray symbols carry no
weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The sample behind each dictionary: pieces of so many documents, and of so many characters each, at most.
SAMPLE_DOCUMENTS = 96
SAMPLE_CHARS = 2048
BLOCK_BYTES = 4096
#: Relative margin over the runner-up below which a prediction counts as rejected.
MIN_MARGIN = 0.01
#: Bytes of difference that make a language e times less likely, for the score.
_BYTES_PER_E = 4.0
UNKNOWN = "und"
_LEVEL = 9
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    return _NO_LETTERS.sub(" ", text.lower()).encode()


def _hold_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_dictionaries(documents: DataFrame) -> dict[str, bytes]:
    """Sample text of every language in ``documents`` (``doc_id``, ``text``, ``lang``).

    The sample is bounded by ``SAMPLE_DOCUMENTS`` and ``SAMPLE_CHARS``. It is
    taken from the documents whose ids have the smallest hashes; these hashes
    also say where in the whole text a piece begins. Rows without text or
    language take no part. The most frequent language comes first.
    """
    rows = documents.where("text is not null and lang is not null and trim(text) != ''")
    order = Window.partitionBy("lang").orderBy("place", "sample")
    place = F.xxhash64("doc_id")
    start = F.pmod(place, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sampled = (
        rows.select("lang", place.alias("place"), F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("sample"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .collect()
    )
    frequent = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    texts: dict[str, list[str]] = {row["lang"]: [] for row in frequent}
    for row in sorted(sampled, key=lambda row: (row["lang"], row["rank"])):
        texts[row["lang"]].append(row["sample"])
    return {lang: _letters(" ".join(parts)) for lang, parts in texts.items()}


class Identifier:
    """Compares compressed sizes under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._compressors = {lang: self._compressor(content) for lang, content in dictionaries.items()}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=_LEVEL)
        return zstandard.ZstdCompressor(dict_data=data, write_content_size=False)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is wide enough to rely on.

        A null text or one without a letter is ``und`` with score 0. Equal
        sizes go to the language with more documents.
        """
        if not text or not self._compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = _letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self._compressors.items()}
        best, *others = sorted(sizes, key=sizes.__getitem__)
        score = 1 / sum(math.exp((sizes[best] - size) / _BYTES_PER_E) for size in sizes.values())
        return best, score, not others or sizes[others[0]] >= sizes[best] * (1 + MIN_MARGIN)


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id`` with ``lang_pred``, ``score`` and ``reliable`` for every whole text."""

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            found = [identifier.identify(text.as_py()) for text in batch["text"]]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "lang_pred", "score", "reliable"])

    columns = documents.select("doc_id", "text")
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double, reliable boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    learnt = fit_dictionaries(documents.where(~_hold_out(F.col("doc_id"))))
    predicted = identify_languages(documents, learnt)
    return predicted.select("doc_id", _hold_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")
