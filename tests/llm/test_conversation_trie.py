"""The tree of shared beginnings against one built from plain tuples, on conversations made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from mercator.llm import conversation_trie
from sql_compare import canonical

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _plain(turns, ids=()):
    talks = {i: [] for i in ids}
    for conv, turn, role, text, *_ in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(x[2:] for x in sorted(talk)) for conv, talk in talks.items() if conv is not None}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(o) == len(node) + 1 for o in below),
            sum(not any(x[:-1] == o for x in members if x) for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o), sha256(ends.encode()).hexdigest(),
        ))
    return canonical(rows)


@pytest.mark.parametrize("shard_turns", [1 << 18, 5])
@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_those_of_plain_tuples(spark, seed, shard_turns):
    rng = random.Random(seed)
    turns = []
    for conv in rng.sample(range(-50, 4000), 90):
        for turn in range(rng.choice([1, 2, 3, 4, 9])):
            turns.append((conv, turn, "user", rng.choice(["a", "b", "é" * 9]) if turn < 4 else "same", "clash"))
    long = [(5000 + i, t, "user", "on and on", "clash") for i in range(2) for t in range(60 + i)]
    odd = [(6000, None, None, None, "x"), (6001, 0, "", "", "x"), (6001, None, "a", "b", "x"), (None, 0, "a", "b", "x")]
    turns += long + odd + [(7000 + i, 0, "user", "a", "x") for i in range(40)]
    rng.shuffle(turns)
    ids = spark.createDataFrame([(8000,), (5000,), (None,)], "conv_id long")
    found = conversation_trie.prefix_nodes(spark.createDataFrame(turns, SCHEMA), ids, shard_turns)
    assert canonical(found.collect()) == _plain(turns, [8000])


def test_equal_conversations_in_many_runs(spark):
    turns = [(i * 700, 0, "user", "hello", "x") for i in range(50)] + [(-3, 0, "user", "hello", "x"), (-3, 1, "bot", "hi", "x")]
    assert canonical(conversation_trie.prefix_nodes(spark.createDataFrame(turns, SCHEMA)).collect()) == _plain(turns)


def test_no_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_partners_of_parentheses():
    rng = random.Random(4)
    for size in [1, 2, 3, 50, 1000]:
        depth = [0]
        while len(depth) < size:
            depth.append(rng.randint(1, depth[-1] + 1))
        parens = np.zeros(2 * size, np.int64)
        parens[2 * np.arange(size) - depth] = 1
        excess, stack, partner = np.cumsum(2 * parens - 1), [], {}
        for at, opening in enumerate(parens.tolist()):
            if opening:
                stack.append(at)
            else:
                partner[stack.pop()] = at
        opens = np.flatnonzero(parens)
        assert conversation_trie.find_closes(excess, opens).tolist() == [partner[at] for at in opens.tolist()]
