"""Packing: the plan against the exact optimum on small sizes, and every piece against the tokenizers library."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercator.llm import packing


def _fewest_sequences(pieces, size):
    """The exact optimum, by trying every filling that holds the longest piece left."""

    @lru_cache(maxsize=None)
    def fewest(left):
        if not left:
            return 0
        fillings = {(left[1:], size - left[0])}
        best, seen = len(left), set()
        while fillings:
            rest, room = fillings.pop()
            if rest in seen:
                continue
            seen.add(rest)
            fits = [i for i, piece in enumerate(rest) if piece <= room]
            if not fits:
                best = min(best, 1 + fewest(rest))
            fillings |= {(rest[:i] + rest[i + 1 :], room - rest[i]) for i in fits}
        return best

    return fewest(tuple(sorted(pieces, reverse=True)))


def test_plan_is_close_to_the_exact_optimum():
    rng, exact = random.Random(8), 0
    for _ in range(60):
        size = rng.randint(5, 14)
        pieces = [rng.randint(1, size) for _ in range(rng.randint(1, 11))]
        counts = np.bincount(pieces, minlength=size + 1)
        optimum = _fewest_sequences(pieces, size)
        used = sum(uses for _, uses in packing.choose_patterns(counts, size))
        solution = packing.solve_fractional(counts, size)
        assert solution.bound <= optimum + 1e-9
        assert optimum <= used <= optimum + 1
        exact += used == optimum
    assert exact >= 54


@pytest.mark.parametrize("scale", [1, 1000, 10**10])
def test_fractional_solution_meets_the_demand(scale):
    counts = np.bincount(np.random.default_rng(2).integers(1, 65, 400), minlength=65) * scale
    solution = packing.solve_fractional(counts, 64)
    covered = np.zeros(65)
    for pattern, uses in solution.uses.items():
        assert sum(length * many for length, many in pattern) <= 64
        for length, many in pattern:
            covered[length] += many * uses
    assert (covered <= counts * (1 + 1e-6)).all() and covered @ np.arange(65) >= 0.998 * (counts @ np.arange(65))
    patterns = packing.choose_patterns(counts, 64)
    assert sum(uses for _, uses in patterns) <= 1.03 * solution.bound + 2
    assert all(sum(p.get(n, 0) * uses for p, uses in patterns) == counts[n] for n in range(65))


def test_no_pieces_need_no_sequences():
    assert packing.choose_patterns(np.zeros(4097, dtype=np.int64)) == []


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "word " * 9000), (-4, "\x1c İx 🙂 <|endoftext|>")]
    documents = given.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    expected = []
    for doc_id, text in documents.collect():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    found = packing.pack_documents(documents, path).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
