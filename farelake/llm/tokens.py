"""Counting word pieces without building them.

Every word is cut greedily into the longest pieces of a vocabulary. An automaton does that in one
pass over the bytes: a trie of the vocabulary whose nodes know, for the case that no longer piece
follows, how many pieces the bytes read so far make and at which node reading goes on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .words import word_slices

#: Translation that leaves all bytes alone: pieces tell upper from lower case.
_AS_IS = bytes(range(256))

#: Different words whose counts a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class Automaton:
    """``step[node << 8 | byte]`` is the next node. Where there is none, ``pieces[node]`` pieces are
    complete and reading goes on from ``back[node]``; -1 there means that no pieces fit."""

    step: dict[int, int]
    pieces: list[int]
    back: list[int]

    @classmethod
    def of(cls, vocabulary: list[bytes]) -> "Automaton":
        """``vocabulary`` has pieces that start a word, with a blank in front, and pieces that continue one.

        Node 0 is where a word goes on after a piece, node 1 (the blank) where it starts.
        """
        step, pieces, back, ends, sons = {32: 1}, [0, 0], [-1, -1], [False, b" " in vocabulary], [[32], []]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                following = step.get(node << 8 | byte)
                if following is None:
                    following = step[node << 8 | byte] = len(back)
                    sons[node].append(byte)
                    for column, value in ((back, -1), (pieces, 0), (ends, False), (sons, [])):
                        column.append(value)
                node = following
            ends[node] = True

        # Shorter pieces first: a node's case rests on those of its parent and of shorter nodes.
        level = [(step[byte], 0, byte) for byte in sons[0]]
        while level:
            for node, parent, byte in level:
                if ends[node]:
                    pieces[node], back[node] = 1, 0
                    continue
                count, at = pieces[parent], back[parent]
                while at >= 0 and (at << 8 | byte) not in step:
                    count, at = count + pieces[at], back[at]
                if at >= 0:
                    pieces[node], back[node] = count, step[at << 8 | byte]
            level = [(step[node << 8 | byte], node, byte) for node, _, _ in level for byte in sons[node]]
        return cls(step, pieces, back)

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1, for an unknown word, if the vocabulary doesn't cover it."""
        step, pieces, back = self.step, self.pieces, self.back
        node, total = 1, 0
        for byte in word:
            while (following := step.get(node << 8 | byte)) is None:
                total, node = total + pieces[node], back[node]
                if node < 0:
                    return 1
            node = following
        while node > 0:
            total, node = total + pieces[node], back[node]
        return total if node == 0 else 1


class _Counts(dict):
    """Word counts, computed when first asked for."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self.automaton.count(word)
        if len(word) <= 64:
            self[word] = count
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(spark: SparkSession, text: Column, vocabulary: list[bytes]) -> Column:
    """A struct of ``n_words`` and ``n_tokens`` of ``text``.

    Words are separated by blanks, tabs and line breaks, which aren't counted. Null and empty texts
    have none of either. The vocabulary is sent to every executor; it doesn't grow with the data.
    """
    automaton = spark.sparkContext.broadcast(Automaton.of(vocabulary))

    @F.pandas_udf("n_words long, n_tokens long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Counts(automaton.value)
        for texts in batches:
            found = []
            for one in texts:
                words = tokens = 0
                for part in word_slices(one, _AS_IS):
                    words += len(part)
                    tokens += sum(map(known.__getitem__, part))
                found.append((words, tokens))
            yield pd.DataFrame(found, columns=["n_words", "n_tokens"], dtype="int64")

    return of(text)
