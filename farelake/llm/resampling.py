"""Drawing the documents that are most like a target corpus (importance resampling).

Documents are seen as bags of hashed word n-grams. Each hash bucket has a gain, the logarithm of how
much more frequent it is in the target texts than in the documents; a document's weight is the sum over
its n-grams. Adding Gumbel noise to the weights and taking the highest draws without replacement in
proportion to them.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.index import add_row_index

from .store import written
from .words import LOWER_ALPHANUMERIC

#: Consecutive words that make a feature, at most.
MOST_WORDS = 3

#: Bytes of text whose words are held at a time.
SLICE_BYTES = 4 << 20

#: Stands after each text of a batch; no UTF-8 text has this byte.
_END = b"\xff"
_WORD_OR_END = re.compile(rb"[^ \xff]+|\xff")

#: Different words that a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000


def _appending_tables(most: int) -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a CRC-32 becomes when ``n`` bytes are appended."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1).astype(np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(most):
        tables.append(one[tables[-1] & 255] ^ tables[-1] >> 8)
    return np.array(tables)


_MOST_BYTES = 64
_APPENDING = _appending_tables(_MOST_BYTES)


def _joined(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of their parts and the length of the right one."""
    left, rest = left.copy(), right_bytes.copy()
    some = slice(None)
    while True:
        n, crc = np.minimum(rest[some], _MOST_BYTES), left[some]
        left[some] = (
            _APPENDING[n, 0, crc & 255] ^ _APPENDING[n, 1, crc >> 8 & 255] ^ _APPENDING[n, 2, crc >> 16 & 255] ^ _APPENDING[n, 3, crc >> 24]
        )
        rest[some] -= n
        some = np.flatnonzero(rest)
        if not len(some):
            return left ^ right


class _Words(dict):
    """A word's CRC-32 and, above it, its number of bytes, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self[_END] = -1
        code = len(word) << 32 | zlib.crc32(word)
        if len(word) <= 64:
            self[word] = code
        return code


@dataclass(frozen=True)
class Features:
    """The features of some texts: the text each is in, its bucket, and the text of each word."""

    row: np.ndarray
    bucket: np.ndarray
    word_row: np.ndarray


def _slices(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Texts put together to about :data:`SLICE_BYTES`: their numbers, words to skip, and content.

    A longer text is cut between words; each further part begins with the last words of the one
    before, which are there to be followed and not to be counted again.
    """
    rows, skips, parts, held = [], [], [], 0
    for row, text in enumerate(texts):
        data, at, before = (text or "").encode("utf-8").translate(LOWER_ALPHANUMERIC), 0, []
        while at < len(data):
            end = data.find(b" ", at + SLICE_BYTES)
            part = b" ".join([*before, data[at : end if end >= 0 else len(data)]])
            rows.append(row)
            skips.append(len(before))
            parts += part, _END
            held += len(part)
            at = end if end >= 0 else len(data)
            before = part.rsplit(None, MOST_WORDS - 1)[1 - MOST_WORDS :]
            if held >= SLICE_BYTES:
                yield rows, skips, b" ".join(parts)
                rows, skips, parts, held = [], [], [], 0
    if rows:
        yield rows, skips, b" ".join(parts)


def features(texts: Iterable[str | None], buckets: int, known: _Words | None = None) -> Iterator[Features]:
    """All runs of one to three words within each text, hashed into ``buckets``, a few megabytes at a time."""
    known = _Words() if known is None else known
    known[_END] = -1
    for rows, skips, data in _slices(texts):
        found = _WORD_OR_END.findall(data)
        code = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
        ends = np.flatnonzero(code < 0)
        at = np.arange(len(code))
        text = np.searchsorted(ends, at)
        place = at - np.concatenate([[0], ends[:-1] + 1])[text]  # of a word within its text
        new = (code >= 0) & (place >= np.array(skips)[text])
        crc, length = (code & 0xFFFFFFFF).astype(np.uint32), np.where(code < 0, 0, code >> 32)
        row = np.array(rows)[text]

        hashes, holders, run = [crc[new]], [row[new]], crc
        blank = np.full(len(crc), zlib.crc32(b" "), np.uint32)
        for words in range(2, MOST_WORDS + 1):
            # run[i]: the words up to and with i; a run that leaves its text is masked.
            before = run[:-1]
            before = _joined(before, blank[: len(before)], np.ones(len(before), np.int64))
            run = _joined(before, crc[words - 1 :], length[words - 1 :])
            inside = (new & (place >= words - 1))[words - 1 :]
            hashes.append(run[inside])
            holders.append(row[words - 1 :][inside])
        yield Features(np.concatenate(holders), (np.concatenate(hashes) % np.uint32(buckets)).astype(np.int64), row[new])


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, known = np.zeros(buckets, np.int64), _Words()
        for batch in batches:
            for found in features(batch["text"], buckets, known):
                total += np.bincount(found.bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target against source frequency, each count raised by one."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    ratio = [(t + 1) * (s_all + n) / ((s + 1) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weights(docs: DataFrame, text: Column, gains: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight`` of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gain, known = shared.value, _Words()
        for texts in batches:
            n = len(texts)
            words, found_features, weight = (np.zeros(n, np.int64) for _ in range(3))
            for found in features(texts, len(gain), known):
                words += np.bincount(found.word_row, minlength=n)
                found_features += np.bincount(found.row, minlength=n)
                weight += np.bincount(found.row, gain[found.bucket], n).astype(np.int64)  # whole numbers, exact in doubles
            yield pd.DataFrame({"n_words": words, "n_features": found_features, "weight": weight})

    return of(text)


def resampled(
    docs: DataFrame, doc_id: str, text: str, targets: DataFrame, target_text: str,
    percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42,
) -> DataFrame:
    """``key, n_words, n_features, weight, score, rank`` for each row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn; ``rank`` numbers them from
    the highest ``score`` on, ties by ``key``, and is null for the others. ``key`` is the document's
    ``doc_id``; with ``seed`` it decides the noise, so reruns draw the same. Null texts have no words.
    Documents without features weigh 0. Repeated rows are documents of their own; a null ``doc_id``
    draws like an empty one. Empty tables are fine on either side. Both tables are counted in full.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(targets, target_text, buckets))
    narrow = docs.select(F.col(doc_id).alias("key"), weights(docs, F.col(text), gains).alias("w")).select("key", "w.*")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(narrow.withColumns({"score": score, "short": F.col("n_words") < min_words, "down": -score}), "scored")

    drawn = percent * scored.where("not short").count() // 100
    index = F.col("place_by_score")
    placed = add_row_index(scored, ["short", "down", "key"], "place_by_score")
    return placed.select("key", "n_words", "n_features", "weight", "score", F.when(index < drawn, index + 1).alias("rank"))
