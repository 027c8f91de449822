"""Resampling equals a plain count of all word n-grams, also for texts cut into slices."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from farelake.llm import resampling

BUCKETS = 50


def plain_features(text, buckets=BUCKETS):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_draw(docs, targets, percent, min_words):
    """``{doc_id: (features, weight, score, rank)}`` for different ids."""
    parts = {d: plain_features(t) for d, t in docs}
    s = Counter(b for _, found in parts.values() for b in found)
    t = Counter(b for text in targets for b in plain_features(text)[1])
    ratio = [(t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)) for b in range(BUCKETS)]
    rows = {}
    for d, (_, found) in parts.items():
        weight = sum(math.floor(1000 * math.log(ratio[b])) for b in found)
        h = int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long = sorted((d for d in parts if parts[d][0] >= min_words), key=lambda d: (-rows[d][2], d))
    rank = {d: i + 1 for i, d in enumerate(long[: percent * len(long) // 100])}
    return {d: (*row, rank.get(d)) for d, row in rows.items()}


def made_up_texts(n, seed):
    rng = random.Random(seed)
    bits = ["a", "B", "Zz", "é", "ÉÀ", "😀", "7", " ", "  ", "-", "\n", "\x00", "\x7f", "{", "`", "word", "w" * 70, "é" * 200]
    return ["".join(rng.choices(bits, k=rng.randrange(80))) for _ in range(n)] + [None, "", " .", "w" * 70]


@pytest.mark.parametrize("slice_bytes", [4 << 20, 30, 1])
def test_features_equal_plain_ones(monkeypatch, slice_bytes):
    monkeypatch.setattr(resampling, "SLICE_BYTES", slice_bytes)
    texts = made_up_texts(200, slice_bytes)
    rows, words = [[] for _ in texts], Counter()
    for found in resampling.features(texts, BUCKETS):
        words.update(found.word_row.tolist())
        for row, bucket in zip(found.row.tolist(), found.bucket.tolist()):
            rows[row].append(bucket)
    for i, text in enumerate(texts):
        n, want = plain_features(text)
        assert words[i] == n and sorted(rows[i]) == sorted(want)


def test_checksums_of_joined_texts():
    parts = [(b"", b""), (b"a", b""), (b"", b"b"), (b"ab", b"c" * 64), (b"x", b"y" * 1000), (b"q" * 99, b"z" * 65)]
    left, right = (np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in (0, 1))
    joined = resampling._joined(left, right, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_draw_equals_a_plain_one(spark):
    docs = list(enumerate(made_up_texts(400, 5) + ["one copy of a text that fills a third"] * 200))
    targets = made_up_texts(30, 6)
    df = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "d long, t string, key int, score string").repartition(6)
    wanted = spark.createDataFrame([(t,) for t in targets], "t string")
    found = resampling.resampled(df, "d", "t", wanted, "t", percent=10, min_words=5, buckets=BUCKETS)
    assert {r.key: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == plain_draw(docs, targets, 10, 5)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], "d long, t string")
    found = resampling.resampled(docs, "d", "t", docs.limit(0), "t", percent=50, min_words=3).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 0, 1]
    assert resampling.resampled(docs.limit(0), "d", "t", docs, "t").count() == 0
