"""Hard negatives against a search of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from mercator.llm import hard_negatives
from sql_compare import canonical

SCHEMA = "vec_id long, embedding array<double>, label int, vector string"


@pytest.mark.parametrize("dims, size", [(64, 1), (7, 10**6), (3000, 300), (2, 2**29), (0, 1)])
def test_products_are_exact(dims, size):
    rng = np.random.default_rng(dims)
    left, right = rng.integers(-size, size + 1, (20, dims)), rng.integers(-size, size + 1, (30, dims))
    left[:1], right[:1] = size, -size
    assert (hard_negatives.exact_products(left, right) == left @ right.T).all()


def test_products_that_do_not_fit_are_refused():
    big = np.full((1, 4), 2**31)
    with pytest.raises(OverflowError):
        hard_negatives.exact_products(big, big)


def _plain(rows, anchors):
    """All anchors against all rows, one by one."""
    whole = [
        (i, label, [int(np.floor(256 * x)) for x in v])
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = []
    for anchor in sorted({i for i, *_ in whole if i in anchors}):
        label, vector = min((label, v) for i, label, v in whole if i == anchor)
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in whole if len(v) == len(vector)]
        scored.sort()
        for best, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][: hard_negatives.POSITIVES]:
            near = [s for s in scored if s[2] != label and s[1] != anchor and 30 * -best <= 100 * -s[0] <= 90 * -best]
            found += [(anchor, positive, n, i, -best, -s) for n, (s, i, _) in enumerate(near[: hard_negatives.NEGATIVES], 1)]
    return found


def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    coarse = rng.integers(-2, 3, (160, 6)) / 4  # many equal scores
    rows = [(i, v.tolist(), i % 4, "x") for i, v in enumerate(coarse + rng.integers(0, 2, 6))]
    rows += [(200 + i, [1.0, 0.5], i % 2, "x") for i in range(9)] + [(300, [], 1, "x"), (301, [], 1, "x"), (302, [], 2, "x")]
    rows += [(10, [0.5] * 6, 1, "x"), (11, [0.5] * 6, 3, "x"), (11, [0.5] * 6, 3, "x")]  # repeated ids
    rows += [(400, None, 1, "x"), (401, [None] * 6, 1, "x"), (402, [float("nan")] * 6, 1, "x"), (403, [float("inf")] * 6, 1, "x")]
    rows += [(404, [0.5] * 6, None, "x"), (None, [0.5] * 6, 1, "x"), (405, [2.0] * 6, 9, "x")]
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(rows, SCHEMA))
    anchors = {0, 5, 10, 11, 13, 200, 300, 404, 405}
    expected = canonical(_plain(rows, anchors))
    assert len(expected) > 100
    for size in (1 << 20, 60):
        monkeypatch.setattr(hard_negatives, "_BLOCK_VALUES", size)
        found = hard_negatives.mine_hard_negatives(vectors, vectors.where(vectors.vec_id.isin(*anchors)))
        assert canonical(found.collect()) == expected


def test_no_vectors(spark):
    empty = hard_negatives.labelled_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0
