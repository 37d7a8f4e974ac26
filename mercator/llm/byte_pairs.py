"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has one encoding, so it has one last token. An
automaton over the vocabulary names the tokens that end at each position;
the one that belongs there is the one that is compatible with the last token
of the prefix before it, meaning that merging never joins bytes across
their border. Keeping only that token for every prefix and following the
tokens back from the end gives the ids that the ordered merges would give,
in time that grows with the length of the word.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from mercator.llm.remembered import MAX_REMEMBERED, Remembered

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level vocabularies of this family cut a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space beside other white space; without any, a text may be cut at each space.
TANGLED = regex.compile(r" \s|[^\S ] ")

def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes texts with the byte-level vocabulary of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        ids = content["model"]["vocab"]
        self._bytes = {number: bytes(letters[c] for c in token) for token, number in ids.items() if set(token) <= letters.keys()}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self._merge_rank[pair] = rank
            self._parts.setdefault(ids[left + right], pair)
        self._automaton = ahocorasick.Automaton()
        for number, token in self._bytes.items():
            if len(token) == 1 or number in self._parts:
                self._automaton.add_word(token.decode("latin-1"), (number, len(token)))
        self._automaton.make_automaton()

        self._added = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        self._bytes |= {number: text.encode() for text, number in self._added.items()}
        by_length = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words = Remembered(self._encode_word)
        self._after_space = Remembered(lambda piece: self._encode_words(" " + piece))
        self._names = list(map(str, range(max(self._bytes) + 1)))

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the rank that ends it."""
        found = self._edges.get((token, side))
        if found is None:
            found, at = [(token, math.inf)], token
            while at in self._parts:
                ended = self._merge_rank[self._parts[at]]
                at = self._parts[at][side]
                found.append((at, ended))
            self._edges[token, side] = found
        return found

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two.

        A merge across the border happens when its two sides stand there at
        the same time. Of equal merges the leftmost comes first.
        """
        fits = not any(
            (rank := self._merge_rank.get((a, b))) is not None and rank < a_ends and rank <= b_ends
            for a, a_ends in self._edge(left, 1)
            for b, b_ends in self._edge(right, 0)
        )
        if len(self._compatible) >= MAX_REMEMBERED:
            self._compatible.clear()
        self._compatible[left, right] = fits
        return fits

    def _encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode().decode("latin-1")
        last, known, decided = [(0, 0)] * len(data), self._compatible, -1
        for end, match in self._automaton.iter(data):
            if end != decided:
                before = end - match[1]
                if before >= 0:
                    pair = last[before][0], match[0]
                    fits = known.get(pair)
                    if not (self._fits(*pair) if fits is None else fits):
                        continue
                last[end] = match
                decided = end
        found, at = [], len(data) - 1
        while at >= 0:
            token, length = last[at]
            found.append(token)
            at -= length
        return tuple(found[::-1])

    def _encode_words(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._words.__getitem__, WORD.findall(text))))

    def _encode_plain(self, text: str) -> list[int]:
        """Ids of a text without added tokens."""
        if TANGLED.search(text) or text[-1:] == " ":
            return list(self._encode_words(text))
        first, *rest = text.split(" ")
        return [*self._encode_words(first), *chain.from_iterable(map(self._after_space.__getitem__, rest))]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Strings of added tokens get their own ids."""
        if not any(added in text for added in self._added):
            return self._encode_plain(text)
        ids: list[int] = []
        for i, part in enumerate(self._added_pattern.split(text)):
            ids += [self._added[part]] if i % 2 else self._encode_plain(part)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", errors="replace")

    def written(self, ids: Iterable[int]) -> str:
        """The decimal ids joined by commas."""
        return ",".join(map(self._names.__getitem__, ids))


@lru_cache(maxsize=1)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, loaded once in each Python worker."""
    return BytePairCodec(path)


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and the token ids of each whole text; a null or empty text has none."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer_path)
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                ids = [codec.encode(text.as_py() or "") for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(encode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and the text of its token ids; null ids count as none."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer_path)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or ()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    columns = encoded.select("doc_id", "ids")
    return columns.mapInArrow(decode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, text string")


def digest_round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text, decode its ids again, and return count and digests instead of the ids.

    ``ids_sha256`` is over the decimal ids joined by commas, and
    ``decoded_sha256`` over the decoded text in UTF-8. A null text counts as
    empty. Ids and texts stay in the task that made them.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(tokenizer_path)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(codec.written(ids).encode()).hexdigest())
                of_text.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    columns = documents.select("doc_id", "text")
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the byte-level vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return digest_round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
