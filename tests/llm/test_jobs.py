"""The jobs over a folder return what plain Python works out for each document. All texts are made up."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F
from test_contamination import plain as plain_passages
from test_personal import plain as plain_spans

import corpus_pipeline
from farelake.llm import jobs

PASSAGE = "which of these rivers flows through the largest number of different countries today"
ITEMS = [("b", PASSAGE), ("a", PASSAGE.upper()), ("c", "Say so"), (None, None)]


def _texts():
    rng = random.Random(11)
    words = "river stone über light paper seven open green cloud window table garden".split()
    texts = [None, "", " \n", "é", "mail a.b@c.org or +1 (212) 555-0187, 4111 1111 1111 1111 at 10.0.0.1", f"Quiz: {PASSAGE}?", "well, SAY so!"]
    for _ in range(12):
        text = " ".join(rng.choices(words, k=rng.randrange(30, 300)))
        texts += [text, text, text + " end"]
    return texts + ["long " * 60_000]


@pytest.fixture(scope="module")
def documents():
    return dict(enumerate(_texts(), 5))


@pytest.fixture
def folder(spark, scratch_dir, documents):
    rows = [(i, text, ("en", None)[i % 2], ("web", None, "é")[i % 3], len(text or "")) for i, text in documents.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_passages(spark, folder, documents):
    rows = jobs.benchmark_passages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        n_words, n_hit, found = plain_passages(documents[r.doc_id], ITEMS, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == digest(sorted(found))
    assert sum(r.contaminated for r in rows) == 2


def test_personal_data(spark, folder, documents):
    for r in jobs.personal_data(spark, folder).collect():
        spans = plain_spans(documents[r.doc_id] or "")
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r.base_sha256 == digest(listed) and set(listed) <= set(r.spans.split(","))
        assert len(listed) == (4 if r.doc_id == 9 else 0)


def test_near_copy_groups(spark, folder, documents):
    def fingerprint(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in documents.items()}
    group = {i: i for i in documents}
    for _ in documents:  # the smallest id spreads along the links
        group = {i: min(group[j] for j in documents if (prints[i] ^ prints[j]).bit_count() <= 4) for i in documents}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_copy_groups(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in documents}


def test_shuffled_shards(spark, folder, documents):
    rows, slots = jobs.shuffled_shards(spark, folder).collect(), defaultdict(list)
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        data = (documents[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_stages_keep_clean_documents(spark, folder, documents):
    docs = jobs.read(spark, folder, "documents")
    clean = corpus_pipeline.free_of_benchmarks(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(documents) - {10, 11}
    single = corpus_pipeline.one_of_near_copies(spark, docs, folder)
    kept = {r.doc_id for r in single.collect()}
    assert single.columns == docs.columns and kept == {r.component_id for r in jobs.near_copy_groups(spark, folder).collect()}
    for stage in (corpus_pipeline.free_of_benchmarks, corpus_pipeline.one_of_near_copies, corpus_pipeline.mixed_sources, corpus_pipeline.shuffled_shards):
        assert stage(spark, docs.where(F.lit(False)), folder).count() == 0
