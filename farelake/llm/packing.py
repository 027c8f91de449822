"""Packing tokenized documents into training sequences of a fixed length.

Best-fit decreasing takes the longest pieces first and puts each where it leaves the least room. Pieces
of one length are alike, so the packing is settled on the number of pieces of each length, which has at
most as many rows as a sequence has tokens, however many documents there are. It says which sequence
and offset the n-th piece of a length gets; numbering the pieces is all that runs over the data.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.operators.index import add_row_index

from .store import written
from .words import word_slices

_AS_IS = bytes(range(256))

#: Different words whose ids a Python worker remembers, and as many that it has met before those.
REMEMBERED_WORDS = 300_000

#: Token ids that a task returns at a time.
RETURNED_IDS = 4 << 20


class _Ids(dict):
    """The ids of words as little-endian 32-bit numbers, computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.earlier: dict[bytes, bytes] = {}
        parts = tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): parts(c.lower())[0][0] for c in map(chr, range(0x80, 0x130)) if c.isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word) or self._encoded(word)
        if len(self) >= REMEMBERED_WORDS:
            self.earlier = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if text[-1] in ".,;:!?" and text[:-1].isalnum() and max(text) < "\u0130":
            return self[word[:-1]] + self[word[-1:]]
        if word.isalpha():  # letters from A to Z: nothing to normalise or to part
            ids = [token.id for token in self.tokenizer.model.tokenize(text.lower())]
        elif text.isalpha() and max(text) < "\u0130":  # nor here, but the model has its own signs for these letters
            ids = [token.id for token in self.tokenizer.model.tokenize(text.lower().translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _ids_by(tokenizer: str) -> _Ids:
    """One memory for all tasks that a Python worker runs."""
    return _Ids(Tokenizer.from_str(tokenizer))


def token_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens: ``key, piece, start, length, ids``.

    ``tokenizer`` is the content of a tokenizer file. It must lower-case texts, drop white space and
    part letters from marks, so that words can be encoded one by one. A model that has signs of its own for
    letters must have them letter by letter. ``end_id`` ends each document; null and empty texts consist of it alone.
    Only documents of more than ``capacity`` tokens are cut. ``key`` is the document's ``doc_id``,
    ``piece`` counts its pieces from 0, ``start`` is the number of its tokens before the piece, and
    ``ids`` holds the token ids, four bytes each, lowest byte first. Repeated rows are documents of
    their own; other columns are left out, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    size, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _ids_by(shared.value)
        for batch in batches:
            rows, held = [], 0
            for key, one in zip(batch["key"], batch["text"]):
                ids = b"".join([b"".join(map(known.__getitem__, words)) for words in word_slices(one, _AS_IS)]) + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((key, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held >= 4 * RETURNED_IDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    columns = ["key", "piece", "start", "length", "ids"]
    narrow = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary")


class _Rooms:
    """A segment tree over the room left in open sequences, from 0 to ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.open: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have ``room`` left."""
        self.open.setdefault(room, []).append((first, count))
        node = self.leaves + room
        while node and not self.any[node]:
            self.any[node] = True
            node //= 2

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Sequences with the least room that holds ``length``, as ``(room, first, count)``."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.open[room].pop()
        if not self.open[room]:
            self.any[node] = False
            while node > 1 and not self.any[node ^ 1]:
                node //= 2
                self.any[node] = False
        return room, first, count


@dataclass(frozen=True)
class Packing:
    """Runs of pieces of one length, in the order of length: from piece ``index`` on, sequence after
    sequence from number ``first`` on takes ``each`` pieces, beginning at ``offset``."""

    index: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, counts: Mapping[int, int], capacity: int) -> "Packing":
        """Best-fit decreasing for ``counts[length]`` pieces of each length."""
        rooms, sequences, runs, below = _Rooms(capacity), 0, [], sum(counts.values())
        for length in sorted(counts, reverse=True):
            left = counts[length]
            below -= left
            index = below
            while left:
                found = rooms.take(length)
                if found is None:
                    count = -(-left // (capacity // length))
                    found, sequences = (capacity, sequences, count), sequences + count
                room, first, count = found
                # The room that a piece leaves is the least that is left, so it is filled up first.
                each = room // length
                filled = min(count, left // each)
                for some, pieces in ((filled, each), (1, left - filled * each)):
                    if count and some and pieces:
                        runs.append((index, first, pieces, capacity - room, length))
                        rooms.add(room - pieces * length, first, some)
                        index, left = index + some * pieces, left - some * pieces
                        first, count = first + some, count - some
                if count:
                    rooms.add(room, first, count)
        return cls(*np.array(sorted(runs), dtype="int64").reshape(-1, 5).T)

    def place(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers."""
        run = np.searchsorted(self.index, index, side="right") - 1
        nth = index - self.index[run]
        return self.first[run] + nth // self.each[run], self.offset[run] + nth % self.each[run] * self.length[run]


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each has among sequences of ``capacity`` tokens.

    ``pieces`` has the columns ``key``, ``piece`` and ``length`` (1 to ``capacity``), whose order numbers
    the pieces; all its columns are kept, except that it must not have the two added ones. It is stored
    once, so leave out ``ids`` where only places are asked for. A sequence's pieces lie side by side from
    offset 0 on. Lengths as frequent as a third of all rows are spread over tasks like others.
    """
    pieces = written(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(Packing.of(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for index in batches:
            sequence, offset = shared.value.place(index.to_numpy())
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = add_row_index(pieces, ["length", "key", "piece"], "number_by_length")
    return numbered.select(*pieces.columns, place("number_by_length").alias("place")).select(*pieces.columns, "place.*")


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences of packed ``pieces`` that carry their ``ids``: ``sequence_id, ids, ends``.

    ``ends`` lists where in the sequence each piece ends, for attention that stays within documents.
    """
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(F.col("offset") + F.col("length"))).alias("ends"),
    )
