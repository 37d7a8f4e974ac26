"""Packing documents into training sequences of a fixed length.

How full sequences can get depends only on how many pieces there are of each
length, so the plan is made on that histogram: a configuration linear program
whose patterns say which lengths share a sequence. It is solved in fractions by
multiplicative weights. Each step prices the lengths, higher the further one
lags behind, and lets a knapsack dynamic program find the patterns worth most
at these prices. The solution is then rounded to whole sequences, and best
fit places the pieces that this leaves over. Spark then deals the
pieces of each length out to the places of the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercator.llm.byte_pairs import byte_letters
from mercator.llm.remembered import MAX_REMEMBERED, Remembered
from mercator.llm.text_arrays import text_rows
from mercator.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

#: Steps of the multiplicative-weights solution, and how strongly the price of a length rises as it lags behind.
STEPS = 12
_PULL = 0.5
#: Patterns worth this share of the best are used before the last step; lengths without one grow dearer.
_NEARLY_BEST = 1 - 1e-9
#: Shares of the demand for a length that are rounding errors.
_LEAST = 1e-9
#: Share of all tokens that the fractional solution may leave to best fit.
_REST = 0.002

#: Words that need no normalising but lower case: ASCII, and Latin letters made of one code point each.
_LATIN = regex.compile(r"[\x21-\x7e\u00c0-\u012f\u0131-\u0148\u014a-\u017e]+")
#: How the tokenizer cuts words.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Controls that one side may take for white space and the other not; their texts are encoded whole.
_DOUBTFUL = ("\x1c", "\x1d", "\x1e", "\x1f")

_PIECES = "piece int, start long, length long, ids_crc32 long, task int, place long"


class TextEncoder:
    """Token ids of whole texts from a tokenizer that drops white space and case.

    Such ids can be put together word by word, so words seen before cost a
    look-up. New words of Latin letters go straight to the tokenizer's word
    model, all others through the whole tokenizer.
    """

    def __init__(self, path: str, remembered: int = MAX_REMEMBERED):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = {byte: letter for letter, byte in byte_letters().items()}
        self._words = Remembered(self._encode_word, remembered)
        self._parts = Remembered(self._encode_part, remembered)

    def _encode_part(self, part: str) -> bytes:
        written = "".join(map(self._letters.__getitem__, part.encode()))
        return np.array([token.id for token in self._tokenizer.model.tokenize(written)], dtype="<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if _LATIN.fullmatch(word) and not any(added in word for added in self._added):
            return b"".join(map(self._parts.__getitem__, _PARTS.findall(word.lower())))
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if any(mark in text for mark in _DOUBTFUL):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _load_encoder(path: str, remembered: int) -> TextEncoder:
    return TextEncoder(path, remembered)


def cut_pieces(
    documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, remembered: int = MAX_REMEMBERED
) -> DataFrame:
    """Every document's ids with the end id, cut into pieces that fit a sequence.

    Only documents longer than a sequence are cut. A null text counts as
    empty and gives a piece of one token. ``task`` and ``place`` number the
    pieces of each length within the task that made them. ``remembered``
    bounds the words whose ids a Python worker keeps, at up to 1 KB for each:
    fewer take less memory and more time.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = _load_encoder(tokenizer_path, remembered), TaskContext.get().partitionId(), defaultdict(int)
        end, width = np.array([END_ID], dtype="<u4").tobytes(), 4 * sequence_tokens
        for batch in batches:
            for group in text_rows(batch["text"]):
                rows = []
                for row, text in enumerate(batch["text"].slice(group.first_row, group.rows), group.first_row):
                    ids = encoder.encode(text.as_py() or "") + end
                    for start in range(0, len(ids), width):
                        part = ids[start : start + width]
                        length = len(part) // 4
                        rows.append((row, start // width, start // 4, length, zlib.crc32(part), task, places[length]))
                        places[length] += 1
                row, *columns = (np.array(column, dtype=np.int64) for column in zip(*rows))
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), *(pa.array(c).cast(kind) for c, kind in zip(columns, kinds))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"],
                )

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(cut, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, {_PIECES}")


#: How many pieces of each length share a sequence.
Pattern = dict[int, int]


class Plan(NamedTuple):
    """For each length, in order, runs of places: the first piece of a run, its first sequence, how many pieces of
    the length each of its sequences takes, and the offset of the first of them."""

    first_run: np.ndarray
    first_piece: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers (from 0 within a length)."""
        step = np.int64(1) << 44
        run_length = np.repeat(np.arange(len(self.first_run) - 1), np.diff(self.first_run))
        run = np.searchsorted(run_length * step + self.first_piece, length * step + number, side="right") - 1
        sequence, slot = np.divmod(number - self.first_piece[run], self.per_sequence[run])
        return self.sequence[run] + sequence, self.offset[run] + slot * length


def _knapsack(prices: np.ndarray, size: int) -> tuple[np.ndarray, list[int]]:
    """For each capacity, the highest price of a filling and the length to put in first; 0 leaves one token empty."""
    value, take = np.zeros(size + 1), [0] * (size + 1)
    for capacity in range(1, size + 1):
        worth = value[:capacity] + prices[capacity:0:-1]
        best = int(worth.argmax())
        value[capacity] = value[capacity - 1]
        if worth[best] > value[capacity]:
            value[capacity], take[capacity] = worth[best], capacity - best
    return value, take


class Fractional(NamedTuple):
    """How many sequences use each pattern, in fractions, and a number of sequences that no packing goes below."""

    uses: dict[tuple[tuple[int, int], ...], float]
    bound: float


def solve_fractional(counts: np.ndarray, size: int = SEQUENCE_TOKENS, steps: int = STEPS) -> Fractional:
    """Solve the configuration linear program: as few sequences as can hold ``counts[n]`` pieces of each length n.

    Every length has a price, its size times a weight. After each step a
    weight grows exponentially with how far its length lags behind the share
    of the demand due by then. The knapsack program gives the filling that is
    worth most at these prices for the room beside each length, and each
    length behind takes its own such pattern for what it lacks, as far as the
    demand for the other lengths in it goes. Before the last step only the
    best patterns count; after it the rest is priced again until next to
    nothing is left. Prices divided by the worth of the best pattern solve the dual
    program, hence the bound. The work depends on ``size`` and ``steps``,
    whatever the counts.
    """
    demand, lengths = counts.astype(float), np.arange(size + 1)
    least = _LEAST * demand
    left, uses, bound, step = demand.tolist(), defaultdict(float), 0.0, 0
    # Long pieces are harder to place, so they start a little dearer.
    weights = 1 + lengths / size / 100
    mean = np.zeros(size + 1)
    while lengths @ left > _REST * (lengths @ demand):
        open_ = np.array(left) > 0
        step = min(step + 1, steps)
        prices = np.where(open_, lengths * weights, -np.inf)
        value, take = _knapsack(prices, size)
        mean += lengths * weights / value[size]
        due = 1 - step / steps
        good = prices + value[::-1] >= (_NEARLY_BEST * value[size] if step < steps else 0)
        for lead in np.flatnonzero(open_ & good)[::-1].tolist():
            behind = left[lead] - demand[lead] * due
            if behind <= 0:
                continue
            pattern, room = Counter([lead]), size - lead
            while room:
                if take[room]:
                    pattern[take[room]] += 1
                room -= take[room] or 1
            used = min(behind / pattern[lead], *(left[n] / many for n, many in pattern.items()), behind)
            if used > 0:
                uses[tuple(sorted(pattern.items()))] += used
                for n, many in pattern.items():
                    left[n] -= many * used
                    if left[n] <= least[n]:
                        left[n] = 0.0
        weights *= np.exp(_PULL * (np.array(left) / np.maximum(demand, 1) - due))
    halves = np.sign(2 * lengths - size) + 1  # no sequence holds two pieces of more than half its size
    for prices in (lengths, halves, mean):
        value, _ = _knapsack(np.where(demand > 0, prices, -np.inf), size)
        bound = max(bound, float(demand @ prices) / max(value[size], _LEAST))
    return Fractional(dict(uses), bound)


def choose_patterns(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[Pattern, int]]:
    """Patterns (how many pieces of each length) and how many sequences use each, covering ``counts`` exactly.

    The fractional solution is rounded down and best fit places the rest, or
    it is first rounded up where the pieces last, the largest fractions
    first: whichever takes fewer sequences.
    """
    ordered = sorted(solve_fractional(counts, size).uses.items(), key=lambda item: (-(item[1] % 1), item[0]))
    left, patterns, plans = counts.astype(np.int64).tolist(), [], []
    for up in (0, 1):
        for pattern, fraction in ordered:
            uses = min(up or int(fraction), *(left[n] // many for n, many in pattern), left[pattern[0][0]])
            if uses:
                patterns.append((dict(pattern), uses))
                for n, many in pattern:
                    left[n] -= many * uses
        plans.append(patterns + _best_fit(left.copy(), size))
    return min(plans, key=lambda plan: sum(uses for _, uses in plan))


def _best_fit(left: list[int], size: int) -> list[tuple[Pattern, int]]:
    """Place what is left, longest first, where it leaves the least room; equal sequences are filled together."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    done: list[tuple[Pattern, int]] = []

    def put(free: int, pattern: Pattern, uses: int) -> None:
        if not free:
            done.append((pattern, uses))
            return
        if not open_[free]:
            insort(rooms, free)
        open_[free].append((pattern, uses))

    for length in range(size, 0, -1):
        many = left[length]
        while many:
            at = bisect_left(rooms, length)
            free = rooms[at] if at < len(rooms) else size
            pattern, uses = open_[free].pop() if at < len(rooms) else ({}, many)
            if at < len(rooms) and not open_[free]:
                rooms.pop(at)
            fit = min(free // length, many)
            full = min(uses, many // fit)
            put(free - fit * length, pattern | {length: pattern.get(length, 0) + fit}, full)
            if uses > full and pattern:
                put(free, pattern, uses - full)
            many -= fit * full
    return done + [group for groups in open_.values() for group in groups]


def make_plan(patterns: list[tuple[Pattern, int]], size: int = SEQUENCE_TOKENS) -> Plan:
    """Number the sequences of all patterns and list the places for each length."""
    runs, sequence, used = [], 0, np.zeros(size + 1, dtype=np.int64)
    for pattern, uses in patterns:
        offset = 0
        for length, many in sorted(pattern.items(), reverse=True):
            runs.append((length, used[length], sequence, many, offset))
            used[length] += many * uses
            offset += many * length
        sequence += uses
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return Plan(np.searchsorted(table[0], np.arange(size + 2)), *table[1:])


def pack_documents(
    documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, remembered: int = MAX_REMEMBERED
) -> DataFrame:
    """Pieces of all documents with the sequence and the offset they are packed at.

    ``remembered`` is the number of words that :func:`cut_pieces` may keep.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "token-pieces")
    pieces = cut_pieces(documents, tokenizer_path, sequence_tokens, remembered)
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("many"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("first"))
    counts = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for length, many in by_task.groupBy("length").agg(F.sum("many")).collect():
        counts[length] = many
    plan = make_plan(choose_patterns(counts, sequence_tokens), sequence_tokens)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch["length"].to_numpy(), batch["number"].to_numpy())
            kept = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    numbered = pieces.join(first, ["length", "task"]).withColumn("number", F.col("first") + F.col("place"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
