"""Links between embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from farelake.llm import vectors


def plain(rows, cosine):
    """Counts of links and smallest reachable ids, from every pair of usable vectors."""
    good = [
        (i, np.array(v, float), label) for i, v, label in rows
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    links, name = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    pairs = [
        (a, b) for k, (a, x, p) in enumerate(good) for b, y, q in good[:k]
        if p == q and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    while any(name[a] != name[b] for a, b in pairs):
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    return {i: (links[i], name[i], name[i] == i) for i in links}


@pytest.mark.parametrize("leaf, block", [(400, 1024), (40, 25)])
def test_links_match_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(vectors, "LEAF_VECTORS", leaf)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=32)
        for _ in range(25):
            rows.append((centre + rng.normal(size=32) * 0.1).astype(np.float32).tolist())
    rows += rng.normal(size=(300, 32)).astype(np.float32).tolist() + [rows[3]] * 60
    rows += [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0], [2.0], [-1.0]]
    rows = [(int(i), v, None if n % 50 == 49 else n % 2) for n, (i, v) in enumerate(zip(rng.permutation(len(rows)), rows))]
    df = spark.createDataFrame([(*r, 1.5) for r in rows], "id long, v array<float>, label int, n_links double")
    found = vectors.near_vectors(df.repartition(3), "id", "v", "label", 0.98).collect()
    expected = plain(rows, 0.98)
    assert len(found) == len(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert sum(got[i] == expected[i] for i in expected) >= 0.99 * len(rows)
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, *_ in got.values()) >= 0.99 * sum(n for n, *_ in expected.values()) > 1000


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "id long, v array<float>, label string")
    assert vectors.near_vectors(empty, "id", "v", "label").count() == 0
