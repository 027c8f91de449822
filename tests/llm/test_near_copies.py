"""Fingerprints, Golay keys, components and near-copy groups against brute force."""

import random

import numpy as np
import xxhash

from farelake.llm import golay, simhash
from farelake.llm.components import connected_components


def plain_fingerprint(text: str | None, n: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(nodes, links):
    name = {n: n for n in nodes}

    def root(n):
        while name[n] != n:
            n = name[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        name[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    texts = ["A b C d e f g", "a\tb\nc", "", None, "  \n ", "Ärger über ÄÖ x y z", "one " * 50, "x"]
    monkeypatch.setattr("farelake.llm.words.SLICE_BYTES", 5)  # texts are cut into many slices
    for text in texts:
        assert simhash.fingerprint(text, 4) % 2**64 == plain_fingerprint(text, 4), text


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63 - 1, 3000)
    other = base.copy()
    for row in range(len(base)):
        for bit in rng.choice(64, row % 5, replace=False):
            other[row] ^= np.array(1, np.uint64).astype(np.int64) << np.int64(bit)
    keys = [[set() for _ in base] for _ in range(2)]
    for found, values in zip(keys, (base, other)):
        for row, key in zip(*golay.fuzzy_keys(values)):
            found[row].add(int(key))
    assert all(a & b for a, b in zip(*keys))
    assert max(map(len, keys[0])) <= 108


def test_every_value_is_near_one_codeword():
    codes, real = golay.codewords_near(np.arange(1 << 23, step=977))
    assert set(real.sum(1)) == {1, 6}
    assert codes.max() < 4096


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (260, 300), (300, 260)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)] + [(-4, 2**62)]
    rng.shuffle(links)
    df = spark.createDataFrame([*links, (None, 3), (3, None)], "a long, b long")
    found = dict(map(tuple, connected_components(df).collect()))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == components_of(linked, [(a, b) for a, b in links if a != b])
    assert connected_components(df.limit(0)).count() == 0


def test_near_copy_groups_match_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "x", "x", "X"]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(150)]
        texts.append(" ".join(text))
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[6]] * 30
    rows = [(i * 3 + 1, t, "mine", 0) for i, t in enumerate(texts)] + [(1, None, "mine", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    found = simhash.near_copies(docs.repartition(5), "doc_id", "text").collect()
    prints = {i: plain_fingerprint(t, 4) for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert len(found) == len(rows)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    groups = components_of(prints, links)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert 14 < len(set(groups.values())) < len(prints) / 2
    assert simhash.near_copies(docs.limit(0), "doc_id", "text").count() == 0


def test_dense_and_chained_members_stay_connected():
    dense = np.array([1 << a | 1 << b for a in range(40) for b in range(a)], np.uint64)
    chain = np.array([((1 << 4 * i) - 1) << 1 for i in range(1, 15)], np.uint64)
    for members in (dense, chain):
        left, right = simhash._spanning(members, 4)
        links = list(zip(np.concatenate(left).tolist(), np.concatenate(right).tolist()))
        assert len(links) == len(members) - 1
        assert len(set(components_of(members.tolist(), links).values())) == 1
