"""Benchmark passages in training texts, found with suffix arrays over the training texts.

Each task turns some texts, bounded by their length, into one array of word numbers, sorts its suffixes, and looks
up every suffix of the benchmark by binary search. That gives all verbatim matches of at least a
window of words with their places, without shuffling a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import LOWER_ALPHANUMERIC, word_slices

#: Consecutive words that count as a match; a shorter benchmark item counts as a whole.
WINDOW_WORDS = 10

#: Most characters of benchmark texts that are sent to the executors at once.
MAX_BENCHMARK_CHARS = 200_000_000

#: Characters of texts that share a suffix array; a longer text has one of its own.
ARRAY_CHARS = 64 << 20

RESULT = "n_words long, n_hit long, matches array<struct<item_id string, words int, doc_word long, item_word long>>"


@dataclass(frozen=True)
class Windows:
    """The benchmark as the tasks need it: its words are numbered from 1.

    ``words`` holds all items one after the other, each followed by 0. The different windows are
    the rows of ``table`` (padded with 0) with their ``lengths``; window ``w`` starts at
    ``places[first[w]:first[w + 1]]`` in ``words``. ``item_at`` maps a place to an item.
    """

    numbers: dict[bytes, int]
    words: np.ndarray
    table: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> "Windows":
        numbers: dict[bytes, int] = {}
        texts = []
        for item_id, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for part in word_slices(text, LOWER_ALPHANUMERIC) for w in part]
            if words:
                texts.append((item_id, words))
        words = np.array([n for _, t in texts for n in (*t, 0)] + [0] * window, np.int32)
        starts = np.cumsum([0, *(len(t) + 1 for _, t in texts)])[:-1].astype(np.int64)
        places, lengths = [], []
        for start, (_, t) in zip(starts, texts):
            n = min(window, len(t))
            places.append(start + np.arange(len(t) - n + 1))
            lengths.append(np.full(len(t) - n + 1, n))
        if not texts:
            empty = np.empty(0, np.int64)
            return cls({}, words, np.empty((0, window), np.int32), empty, empty, np.zeros(1, np.int64), empty, [])
        places, lengths = np.concatenate(places), np.concatenate(lengths)
        table = words[places[:, None] + np.arange(window)]
        table[np.arange(window) >= lengths[:, None]] = 0
        table, which = np.unique(table, axis=0, return_inverse=True)
        which = which.ravel()
        order = np.argsort(which, kind="stable")
        first = np.searchsorted(which[order], np.arange(len(table) + 1))
        return cls(numbers, words, table, (table > 0).sum(1), places[order], first, starts, [i for i, _ in texts])


def _suffix_array(words: np.ndarray, longest: int) -> np.ndarray:
    """Places of the benchmark words in ``words``, in the order of the suffixes that start there.

    Suffixes are compared over at least ``longest`` words: by their first word, then by twice as
    many in each round, until all differ.
    """
    rank, reach = words.astype(np.int64), 1
    while reach < longest:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:]
        _, rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)
        if rank.max() + 1 == len(rank):
            break
        reach *= 2
    order = np.argsort(rank, kind="stable")
    return order[words[order] > 0]


def _bounds(words: np.ndarray, order: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For every window the range in ``order`` of the suffixes that start with it."""
    span = np.arange(windows.table.shape[1])
    used = span < windows.lengths[:, None]
    found = []
    for after_equal in (False, True):
        low, high = np.zeros(len(used), np.int64), np.full(len(used), len(order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            gap = words[order[middle][:, None] + span].astype(np.int64) - windows.table[active]
            gap[~used[active]] = 0
            sign = np.sign(gap[np.arange(len(gap)), (gap != 0).argmax(1)])
            right = (sign <= 0) if after_equal else (sign < 0)
            low[active[right]] = middle[right] + 1
            high[active[~right]] = middle[~right]
        found.append(low)
    return found[0], found[1]


def _match(texts: pd.Series, windows: Windows) -> pd.DataFrame:
    number, parts, sizes = windows.numbers.get, [], []
    for text in texts:
        n = 0
        for words in word_slices(text, LOWER_ALPHANUMERIC):
            parts.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
            n += len(words)
        parts.append(np.zeros(1, np.int32))
        sizes.append(n)
    ends = np.cumsum(np.array(sizes, np.int64) + 1)
    matches: list[list[dict]] = [[] for _ in sizes]
    hits = np.zeros(len(sizes), np.int64)
    result = pd.DataFrame({"n_words": np.array(sizes, np.int64), "n_hit": hits, "matches": matches})
    if not len(windows.table) or not len(sizes):
        return result
    shard = np.concatenate(parts)

    # A match can't pass a word that no benchmark item has (0), so stretches between such words
    # that are shorter than every window are left out of the suffix array.
    walls = np.flatnonzero(shard == 0)
    begins = np.r_[0, walls[:-1] + 1]
    long_enough = walls - begins >= windows.lengths.min()
    begins, lengths = begins[long_enough], (walls - begins)[long_enough] + 1
    if not len(begins):
        return result
    offsets = np.cumsum(lengths) - lengths
    origin = np.repeat(begins - offsets, lengths) + np.arange(lengths.sum())
    words = np.r_[shard[origin], np.zeros(windows.table.shape[1], np.int32)]
    item_lengths = np.diff(np.r_[windows.starts, len(windows.words) - windows.table.shape[1]]) - 1
    order = _suffix_array(words, int(item_lengths.max()))
    low, high = _bounds(words, order, windows)

    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    if not len(which):
        return result
    nth = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = origin[order[low[which] + nth]]
    change = np.zeros(len(shard) + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + windows.lengths[which], -1)
    covered = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
    doc_starts = ends - np.array(sizes) - 1
    result["n_hit"] = covered[ends - 1] - covered[doc_starts]

    # Each match of a window with each item that has it; matches that continue one another, the
    # next word of the text being the next word of the item, are one longer match.
    times = windows.first[which + 1] - windows.first[which]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    which, at = np.repeat(which, times), np.repeat(at, times)
    place = windows.places[windows.first[which] + nth]
    item = np.searchsorted(windows.starts, place, "right") - 1
    doc = np.searchsorted(ends, at, "right")
    line = at - place
    by = np.lexsort((at, line, item, doc))
    doc, item, line, at, place, length = (x[by] for x in (doc, item, line, at, place, windows.lengths[which]))
    new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (line[1:] != line[:-1]) | (at[1:] != at[:-1] + 1)]
    begin = np.flatnonzero(new)
    words_matched = np.diff(np.r_[begin, len(at)]) - 1 + length[begin]
    best = np.lexsort((at[begin], -words_matched, item[begin], doc[begin]))
    doc, item = doc[begin][best], item[begin][best]
    only = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])])
    for k in only:
        start = begin[best[k]]
        matches[doc[k]].append({
            "item_id": windows.item_ids[item[k]],
            "words": int(words_matched[best[k]]),
            "doc_word": int(at[start] - doc_starts[doc[k]]),
            "item_word": int(place[start] - windows.starts[item[k]]),
        })
    result["matches"] = matches
    return result


def benchmark_overlap(items: DataFrame, item_id: str, item_text: str, text: Column, window: int = WINDOW_WORDS) -> Column:
    """A struct column telling where ``text`` repeats passages of the benchmark ``items``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A match is
    ``window`` consecutive words of an item, or a whole item with fewer words. The struct has
    ``n_words``; ``n_hit``, the words that lie in a match; and ``matches``, for every item found the
    longest verbatim match: its words, and the 0-based words of the text and the item it starts at.

    Texts and items that are null or have no words match nothing. Items that share an id or a
    passage are all reported. The benchmark is sent to every executor, so it may have at most
    :data:`MAX_BENCHMARK_CHARS` characters; split a larger one and go through its parts in turn.
    """
    size = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; pass at most {MAX_BENCHMARK_CHARS} at a time")
    rows = items.select(F.col(item_id).cast("string"), F.col(item_text)).collect()
    windows = items.sparkSession.sparkContext.broadcast(Windows.of([tuple(r) for r in rows], window))

    @F.pandas_udf(RESULT)
    def overlap(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ends = np.cumsum([len(text or "") for text in texts])
            parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // ARRAY_CHARS)) + 1)
            yield pd.concat([_match(texts.iloc[part], windows.value) for part in parts], ignore_index=True)

    return overlap(text)


def without_contaminated(
    docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose ``text`` repeats no passage of the benchmark."""
    return docs.where(benchmark_overlap(items, item_id, item_text, F.col(text), window)["n_hit"] == 0)
