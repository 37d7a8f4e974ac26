"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. These
are the entities to protect. A word can disclose one without being part of
it: when a name stands in the texts that hold an address and hardly anywhere
else, the name tells who is meant. How much a word t tells about an entity e
is their pointwise mutual information over the different texts of the corpus,
log p(e,t) / (p(e) p(t)), as a share of what there is to know about e,
-log p(e). Words that reach ``MIN_DISCLOSURE`` are removed from every text,
also from those without the entity.

Versions of one text share nearly all their words, and each rare one would
seem to disclose an entity in them. Where an entity's texts are that much
alike, only the words beside it can disclose it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.text_arrays import LOWER, TextRows, find_words, hash_ranges, mix, text_rows
from mercator.session import scratch_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")
#: Words on each side of an entity that can disclose it in versions of one text.
NEAR_WORDS = 5
#: Different texts that an entity and a word must share before they count.
MIN_TEXTS = 3
MIN_DISCLOSURE = 0.7
#: Texts are versions of one when a word of one stands in this share of them on average.
MIN_ALIKE = 0.7
#: ASCII letters in lower case, and a space for every ASCII sign, so a name is the same word before a comma.
_PLAIN = LOWER.copy()
_PLAIN[[code for code in range(0x21, 0x7F) if not chr(code).isalnum()]] = 0x20

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Looks back and forth from each @, so long texts without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def _is_byte(digits: str) -> bool:
    """Whether a number is at most 255; zeros before it, however many, change nothing."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """Start, kind and end of all personal data in a text, sorted; positions in code points."""
    found = list(_emails(text))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m.groups())]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _byte_places(data: np.ndarray, places: list[int]) -> np.ndarray:
    """Byte offsets of code point offsets."""
    firsts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return firsts[places]


class _HashedText:
    """The words of one text that are not part of its entities, with hashes and byte ranges."""

    def __init__(self, text: str, entities: list[Span]):
        self.data = np.frombuffer(text.encode(), dtype=np.uint8)
        self.starts = _byte_places(self.data, [span[0] for span in entities])
        self.ends = _byte_places(self.data, [span[2] for span in entities])
        plain = _PLAIN[self.data]
        words = find_words(TextRows(0, plain, np.array([0, len(plain)])))
        inside = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(inside, np.searchsorted(words.ends, self.starts, side="right"), 1)
        np.add.at(inside, np.searchsorted(words.starts, self.ends), -1)
        free = np.cumsum(inside[:-1]) == 0
        self.word_starts, self.word_ends = words.starts[free], words.ends[free]
        self.hashes = hash_ranges(plain, words.starts, words.ends)[free].view(np.int64)

    def near(self, entity: int) -> slice:
        """The words beside an entity."""
        before = np.searchsorted(self.word_ends, self.starts[entity], side="right")
        after = np.searchsorted(self.word_starts, self.ends[entity])
        return slice(max(before - NEAR_WORDS, 0), after + NEAR_WORDS)


def _word_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts: a digest of each text's words in order, and the hashes of its different words with their row."""
    for rows in text_rows(column):
        plain = _PLAIN[rows.data]
        words = find_words(rows._replace(data=plain))
        hashes = hash_ranges(plain, words.starts, words.ends)
        bounds = np.searchsorted(words.row, np.arange(rows.rows + 1))
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * (2 * (np.arange(len(hashes)) - bounds[words.row]) + 1).astype(np.uint64), out=sums[1:])
        yield mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), hashes.view(np.int64), words.row


def _observe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its digest, its entities with the words beside each, and all its words if it has entities."""
    for batch in batches:
        digests = [digest for digest, *_ in _word_sets(batch["text"])]
        entities, near, terms = [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            spans, beside = find_entities(text), {}
            hashed = _HashedText(text, spans) if spans else None
            for i, (start, kind, end) in enumerate(spans):
                written = text[start:end].lower() if kind == 0 else _NOT_DIGIT.sub("", text[start:end])
                beside.setdefault(f"{KINDS[kind]}:{written}", set()).update(hashed.hashes[hashed.near(i)].tolist())
            entities.append(list(beside))
            near.append(list(map(list, beside.values())))
            terms.append(np.unique(hashed.hashes) if hashed else [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(digests) if digests else [], pa.int64()), pa.array(entities, pa.list_(pa.string())),
             pa.array(near, pa.list_(pa.list_(pa.int64()))), pa.array(terms, pa.list_(pa.int64()))],
            ["copy", "entity", "near", "terms"])


def _collect(rows: DataFrame) -> list[np.ndarray]:
    """Columns of numbers, sorted by the first."""
    table = rows.toArrow()
    order = np.argsort(table[0].to_numpy())
    return [column.to_numpy()[order] for column in table.columns]


def _count_texts(documents: DataFrame, terms: np.ndarray, copies: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """In how many different texts each of the sorted ``terms`` stands.

    ``copies`` has the sorted digests of texts that occur more than once, and
    how often they do. Each of n copies adds one n-th.
    """
    shared = documents.sparkSession.sparkContext.broadcast((terms, copies))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, (copied, times) = shared.value
        counts = np.zeros(len(terms))
        for batch in batches:
            for digests, hashes, row in _word_sets(batch["text"]):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[at] == hashes
                found = np.unique(row[known] * len(terms) + at[known])
                weights = np.ones(len(digests))
                if len(copied):
                    of_copy = np.minimum(np.searchsorted(copied, digests), len(copied) - 1)
                    weights = np.where(copied[of_copy] == digests, 1 / times[of_copy], 1.0)
                counts += np.bincount(found % len(terms), weights[found // len(terms)], minlength=len(terms))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(terms[used]), pa.array(counts[used])], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term long, n double")
    return counted.groupBy("term").agg(F.round(F.sum("n")).alias("of_term"))


def disclosing_terms(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that disclose an entity.

    Copies of a text are one text, so copying a document does not make its
    words disclosing.
    """
    spark = documents.sparkSession
    seen_path, pairs_path = scratch_path(spark, "entity-texts"), scratch_path(spark, "entity-words")
    schema = "copy long, entity array<string>, near array<array<long>>, terms array<long>"
    documents.select("text").mapInArrow(_observe, schema).write.parquet(seen_path)
    seen = spark.read.schema(schema).parquet(seen_path)

    texts = seen.where(F.size("entity") > 0).dropDuplicates(["copy"])
    entities = texts.select(F.explode("entity").alias("entity")).groupBy("entity").agg(F.count("*").alias("of_entity"))
    mentions = texts.select("copy", F.explode(F.arrays_zip("entity", "near")).alias("found")).select("copy", "found.*")
    words = (
        mentions.join(entities.where(F.col("of_entity") >= MIN_TEXTS), "entity")
        .join(texts.select("copy", "terms"), "copy")
        .select("entity", "of_entity", "near", F.explode("terms").alias("term"))
    )
    pairs = words.groupBy("entity", "of_entity", "term").agg(
        F.count("*").alias("together"), F.max(F.expr("array_contains(near, term)")).alias("beside")
    )
    pairs.write.parquet(pairs_path)
    pairs = spark.read.schema(pairs.schema).parquet(pairs_path)
    often = pairs.where(F.col("together") >= MIN_TEXTS)
    (terms,) = _collect(often.select("term").distinct())
    if not len(terms):
        return terms

    copies = _collect(seen.groupBy("copy").agg(F.count("*").alias("times")).where("times > 1"))
    total = seen.count() - int((copies[1] - 1).sum())
    together, of_entity = F.col("together"), F.col("of_entity")
    alike = pairs.groupBy("entity").agg((F.sum(together * together) / F.sum(together * of_entity)).alias("alike"))
    rarity = F.log(F.lit(float(total)) / of_entity)
    # Among so many pairs some share texts by chance: the bound on that chance for one pair must outweigh their number.
    share = together / F.col("of_term")
    surprise = share * (F.log(share) + rarity) + (1 - share) * F.log((1 - share) / (1 - of_entity / F.lit(float(total))))
    told = (
        often.join(alike, "entity")
        .where(F.col("beside") | (F.col("alike") < MIN_ALIKE))
        .join(_count_texts(documents, terms, copies), "term")
        .where(F.col("of_term") * F.when(share < 1, surprise).otherwise(rarity) >= math.log(pairs.count()))
        .where(F.log(together * F.lit(float(total)) / (of_entity * F.col("of_term"))) >= MIN_DISCLOSURE * rarity)
    )
    return _collect(told.select("term").distinct())[0]


def personal_spans(text: str, terms: np.ndarray) -> list[Span]:
    """Entities of a text, and all other words whose hashes are in the sorted ``terms``."""
    entities = find_entities(text)
    if not len(terms):
        return entities
    hashed = _HashedText(text, entities)
    chosen = terms[np.minimum(np.searchsorted(terms, hashed.hashes), len(terms) - 1)] == hashed.hashes
    if not chosen.any():
        return entities
    places = np.cumsum(hashed.data & 0xC0 != 0x80)
    starts, ends = places[hashed.word_starts[chosen]] - 1, places[hashed.word_ends[chosen] - 1]
    return sorted([*entities, *((int(start), TERM, int(end)) for start, end in zip(starts, ends))])


def remove_spans(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents without their personal data; columns and order of columns stay.

    ``n_chars`` is brought in line with the new text where there is one. A
    null text stays null.
    """
    schema = documents.schema
    terms = documents.sparkSession.sparkContext.broadcast(disclosing_terms(documents))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if (text := value.as_py()) is None else remove_spans(text, personal_spans(text, terms.value))
                for value in batch["text"]
            ]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = documents.mapInArrow(clean, schema)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType))
    return cleaned


def list_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``found`` spans of every whole text; a null text has none."""
    terms = documents.sparkSession.sparkContext.broadcast(disclosing_terms(documents))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [
                [dict(zip(("start", "kind", "end"), span)) for span in personal_spans(text.as_py() or "", terms.value)]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "found"])

    columns = documents.select("doc_id", "text")
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(find, f"doc_id {id_type}, found array<struct<start:int,kind:int,end:int>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = list_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = map(count, range(TERM))
    base = F.filter("found", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
