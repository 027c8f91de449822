"""Near-equal texts by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in over half of the XXH64 hashes of the text's
word shingles. Texts whose fingerprints differ in few bits are linked. Candidates come from keys of
the Golay code (:mod:`.golay`) and are verified by their exact bit distance; every pair within the
distance is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .golay import fuzzy_keys
from .store import written
from .words import word_slices

#: Seed of the shingle hashes.
SEED = 42

#: The largest bit distance the keys of :mod:`.golay` cover.
MAX_BITS = 4

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _hashes(words: list[bytes], size: int) -> bytes:
    """The big-endian hashes of all shingles of ``size`` words, one after the other."""
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_digest
    return b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())])


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 if it has no words."""
    ones, shingles, rest = np.zeros((8, 8), np.int64), 0, []
    for words in word_slices(text):
        words = rest + words
        if len(words) >= shingle_words:
            found = np.frombuffer(_hashes(words, shingle_words), np.uint8).reshape(-1, 8)
            for byte in range(8):
                ones[byte] += np.bincount(found[:, byte], minlength=256) @ _BITS
            shingles += len(found)
            words = words[len(words) - shingle_words + 1 :]
        rest = words
    if not shingles and rest:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(rest), SEED), "big", signed=True)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a long column ``name``, replacing one of that name."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text)))


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        for at in range(0, len(values), 10_000):
            part = values[at : at + 10_000]
            rows, keys = fuzzy_keys(part)
            yield pd.DataFrame({"key": keys, "fingerprint": part[rows]})


def _spanning(members: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect exactly the members that chains of close pairs connect.

    Each member is reached once, from the first close one that is visited, so there are fewer links
    than members, and a group of mutual near copies needs little more than one comparison each.
    """
    left, right = [], []
    waiting = members
    while len(waiting):
        visit, waiting = [waiting[0]], waiting[1:]
        while visit and len(waiting):
            one = visit.pop()
            close = np.bitwise_count(waiting ^ one) <= max_bits
            if close.any():
                reached = waiting[close]
                left.append(np.full(len(reached), one))
                right.append(reached)
                visit.extend(reached)
                waiting = waiting[~close]
    return left, right


def _linked(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; a key's rows may continue in the next batch."""
        open_keys, open_values = np.empty(0, np.int64), np.empty(0, np.uint64)
        pieces: list[tuple[np.ndarray, np.ndarray]] = []

        def links(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            pair = starts[sizes == 2]
            close = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= max_bits]
            left, right = [values[close]], [values[close + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                a, b = _spanning(values[start : start + size], max_bits)
                left += a
                right += b
            found = pd.DataFrame({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})
            return found.drop_duplicates()

        for batch in batches:
            keys, values = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            if not len(keys):
                continue
            if len(open_keys) and keys[-1] == open_keys[0]:
                pieces.append((keys, values))
                continue
            keys = np.concatenate([open_keys, *(p[0] for p in pieces), keys])
            values = np.concatenate([open_values, *(p[1] for p in pieces), values])
            pieces = []
            last = np.searchsorted(keys, keys[-1])
            yield links(keys[:last], values[:last])
            open_keys, open_values = keys[last:], values[last:]
        keys = np.concatenate([open_keys, *(p[0] for p in pieces)])
        yield links(keys, np.concatenate([open_values, *(p[1] for p in pieces)]))

    return run


def near_copies(docs: DataFrame, doc_id: str, text: str, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Rows are in one component if a chain of fingerprints, each within ``max_bits`` bits of the next,
    connects them; it is named by its smallest ``doc_id``. Texts that are null, empty or only blanks
    have fingerprint 0 and are linked like any other. Repeated rows are returned as often as they
    occur. A component whose ids are all null has a null name.

    Work grows with the number of different fingerprints: equal ones are grouped first, so a text
    with a million copies is compared once.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = written(with_fingerprint(rows, "text", shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    groups = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "groups")
    keyed = groups.select("fingerprint").mapInPandas(_keyed, "key long, fingerprint long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_linked(max_bits), "a long, b long")
    merged = written(connected_components(links), "components")
    named = groups.join(merged.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = written(named, "named")
    first = written(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "first")
    names = written(named.join(first, "component").select("fingerprint", "component_id"), "names")
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, doc_id: str, text: str, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs``, all columns unchanged, with one document of each group of near copies: the smallest id.

    Ids tell documents apart. Rows that share an id stay if any of them does, and rows without an id
    always stay, so that no text is lost with its copies.
    """
    found = near_copies(docs, doc_id, text, shingle_words, max_bits)
    copies = found.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    copies = written(copies.select(F.col("doc_id").alias(doc_id)), "copies")
    return docs.join(copies, doc_id, "left_anti").select(docs.columns)
