"""The prefix trie equals one built turn by turn, also when its paths are spread over many tasks."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from farelake.llm import prefixes

SCHEMA = "c long, n int, role string, text string, depth string, id int, path int"


def plain_trie(turns, listed=()):
    """Nodes by brute force; ``turns`` as (conversation, turn, role, text)."""
    said = defaultdict(list)
    for c, n, role, text in turns:
        said[c].append(((n is not None, n or 0), role or "", text or ""))
    said = {c: [t[1:] for t in sorted(said.get(c, []))] for c in {*said, *listed}}
    members, below = defaultdict(list), defaultdict(set)
    for c, path in said.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
            if depth:
                below[tuple(path[: depth - 1])].add(tuple(path[:depth]))
    least = {node: min((c for c in m if c is not None), default=None) for node, m in members.items()}
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (len(members[node]) - 1) * words
        ends = sorted(c for c in members[node] if c is not None and len(said[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        above = least[node[:-1]] if node else None
        rows.append((least[node], len(node), above, len(members[node]), len(below[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def found(spark, turns, listed=None):
    df = spark.createDataFrame([(*t, "x", 1, 2) for t in turns], SCHEMA).repartition(5)
    ids = None if listed is None else spark.createDataFrame([(c,) for c in listed], "c long")
    return sorted((tuple(r) for r in prefixes.prefix_trie(df, "c", "n", "role", "text", ids).collect()), key=str)


@pytest.mark.parametrize("task_turns", [200_000, 40])
def test_trie_equals_a_plain_one(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefixes, "TASK_TURNS", task_turns)
    monkeypatch.setattr(prefixes, "ID_RANGE_BITS", 4)
    rng = random.Random(task_turns)
    turns = []
    for c in range(150):
        # A third are copies of one conversation, some are very long, and the rest branch early.
        length = 5 if c % 3 == 0 else 60 if c % 50 == 1 else rng.randrange(1, 7)
        for n in range(length):
            same = c % 3 == 0 or c % 50 == 1 and n < 55
            text = f"t{n} a\tb" if same else rng.choice(["", "one", "two  words", None, "é 😀"])
            turns.append((c, n, "user" if n % 2 else None, text))
    assert found(spark, turns) == plain_trie(turns)


def test_odd_conversations(spark):
    # Made-up turns: null ids, turns, roles and texts, repeated rows, and ids without turns.
    turns = [(7, 1, "a", "x y"), (7, None, "b", "z"), (7, 1, "a", "x y"), (None, 0, "b", "z"), (None, 1, None, None), (-3, None, "b", "z"), (2**60, 0, "b", "z")]
    assert found(spark, turns) == plain_trie(turns)
    assert found(spark, turns, [7, 8, 9]) == plain_trie(turns, [7, 8, 9])
    assert found(spark, [], []) == []
    assert found(spark, [], [4]) == plain_trie([], [4])


def test_role_and_text_are_told_apart(spark):
    turns = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "", "abc")]
    assert found(spark, turns) == plain_trie(turns)


def test_very_long_text(spark):
    turns = [(1, 0, "a", "word " * 400_000), (2, 0, "a", "word " * 400_000)]
    assert found(spark, turns)[0][6] == 400_000
