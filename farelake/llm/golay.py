"""Keys that near-equal 64-bit fingerprints share, from the perfect binary Golay code.

The Golay code has 4,096 codewords of 23 bits, and every 23-bit value lies within 3 bits of exactly
one. The keys of a value are all codewords within 4 bits of it: one if its nearest codeword is
within 2 bits, otherwise six. Two values that differ in at most 2 bits always share such a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

import numpy as np

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011

#: Widths of the three segments of a fingerprint; none exceeds the 23 bits of a codeword.
SEGMENTS = (22, 21, 21)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of each 12-bit value; for each syndrome the error patterns of up to 4 bits that
    have it, padded with the first, and their number."""
    checks = np.zeros(4096, np.int64)
    for value in range(4096):
        rest = value << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        checks[value] = rest
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns[checks[error >> 11] ^ (error & 2047)].append(error)
    counts = np.array([len(p) for p in patterns])
    return checks, np.array([p + p[:1] * (6 - len(p)) for p in patterns]), counts


def codewords_near(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 23-bit value the indices (12 bits) of all codewords within 4 bits, six columns, and
    a mask of the columns that count."""
    checks, patterns, counts = _tables()
    syndrome = checks[values >> 11] ^ (values & 2047)
    return (values[:, None] ^ patterns[syndrome]) >> 11, np.arange(6) < counts[syndrome][:, None]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` arrays such that fingerprints within 4 bits of each other share a key.

    Of at most 4 differing bits over three segments, either some segment has none, and then one of
    the others has at most 2; or two segments have one each and the third at most 2. So a key is
    a codeword near one segment together with either the exact value of another segment, or one
    exact half of both others. Every key thus fixes at least 32 bits, which keeps unrelated
    fingerprints apart however many there are.
    """
    values = fingerprints.view(np.uint64)
    parts, shift = [], np.uint64(0)
    for width in SEGMENTS:
        parts.append(((values >> shift) & np.uint64((1 << width) - 1)).astype(np.int64))
        shift += np.uint64(width)
    near = [codewords_near(p) for p in parts]
    half = SEGMENTS[0] // 2
    halves = [(p & ((1 << half) - 1), p >> half) for p in parts]
    rows, keys, kind = [], [], 0

    def add(segment: int, exact: np.ndarray) -> None:
        nonlocal kind
        codes, real = near[segment]
        row, column = np.nonzero(real)
        rows.append(row)
        keys.append((np.int64(kind) << 40) | (exact[row] << 12) | codes[row, column])
        kind += 1

    for fuzzy, exact in permutations(range(3), 2):
        add(fuzzy, parts[exact])
    for fuzzy in range(3):
        one, other = (s for s in range(3) if s != fuzzy)
        for a in halves[one]:
            for b in halves[other]:
                add(fuzzy, (a << half) | b)
    return np.concatenate(rows), np.concatenate(keys)
