"""Sharding and mixing: complete, balanced and repeatable, also with odd rows."""

from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from farelake.llm import jobs, mixture, shards, store


def plain_targets(sizes, weights, share):
    """Shares given by weight; what exceeds twice a source's size is shared again among the rest."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in target]
        total = sum(weight[s] for s in rest)
        over = [s for s in rest if free * weight[s] / total > 2 * sizes[s] + 1e-9]
        if not over:
            return target | {s: free * weight[s] / total for s in rest}
        target |= {s: 2.0 * sizes[s] for s in over}
        free -= sum(2.0 * sizes[s] for s in over)


def corpus(spark, n=3000):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7))
    text = F.when(F.col("id") % 97 == 0, None).when(F.col("id") % 89 == 0, " ").otherwise(F.repeat(F.lit("wörd "), (F.col("id") % 40 + F.when(F.col("id") % 500 == 7, 900).otherwise(1)).cast("int")))
    return spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"), F.lit("mine").alias("shard"), F.lit(1).alias("size"))


def test_word_count(spark):
    texts = ["", " ", None, "a", " a\tb\n c ", "a b", "x\x0by\x0cz\r", "\x1fq"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(mixture.word_count(F.col("t")))
    assert [r[0] for r in df.collect()] == [0, 0, 0, 1, 3, 1, 3, 1]


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, None: 100}, {"a": 10, "b": 1000, "c": 5, "d": 40}, {"x": 0, "y": 7}, {"é": 3, "z": 9, "Z": 1, None: 2}])
@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_targets_follow_weights_and_limits(spark, sizes, share):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixture.with_targets(totals, (3, 1, 2), share).collect()}
    assert found == pytest.approx(plain_targets(sizes, (3, 1, 2), share))


def test_mixture_meets_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_DOCS", 100)
    docs = corpus(spark)

    def draws(rows):
        sized = rows.select("doc_id", "source", mixture.row_key("doc_id", "text").alias("key"), mixture.word_count(F.col("text")).alias("size"))
        return {r.doc_id: r for r in mixture.with_draws(sized, (3, 1, 2), 1.5, 5).collect()}

    found = draws(docs)
    assert len(found) == 3000
    assert {i: r.draws for i, r in found.items()} == {i: r.draws for i, r in draws(docs.repartition(7)).items()}
    taken, target, shard_rows = Counter(), {}, Counter()
    for r in found.values():
        assert len(r.draws) <= 2
        taken[r.source] += r["size"] * len(r.draws)
        target[r.source] = r.target
        shard_rows.update(r.draws)
    for source, goal in target.items():
        assert abs(taken[source] - goal) <= 1
    assert set(shard_rows) == set(range(5))
    rows = mixture.mix_sources(docs, "doc_id", "text", "source", (3, 1, 2), 1.5, 5)
    assert rows.columns == docs.columns
    assert Counter(r.doc_id for r in rows.collect()) == {i: len(r.draws) for i, r in found.items() if r.draws}
    dealt = mixture.mix_sources(docs, "doc_id", "text", "source", (3, 1, 2), 1.5, 5, shard_name="shard").collect()
    assert Counter(r.shard for r in dealt) == shard_rows
    assert mixture.mix_sources(docs.limit(0), "doc_id", "text", "source", (3, 1, 2), 1.5).count() == 0


def test_words_taken_are_those_in_the_stored_mixture(spark, monkeypatch, scratch_dir):
    docs = corpus(spark, 600).unionByName(corpus(spark, 20))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    stored = {}

    def keep(df, name):
        return stored.setdefault(name, mixture.written(df, name))

    monkeypatch.setattr(jobs, "written", keep)
    found = jobs.source_mixture(spark, scratch_dir).collect()
    assert len(found) == 620
    words = Counter()
    for r in stored["mixture"].select("doc_id", mixture.word_count(F.col("text")).alias("n")).collect():
        words[r.doc_id] += r.n
    taken = Counter()
    for r in found:
        taken[r.doc_id] += r.taken
    assert +taken == +words and sum(words.values()) > 1.4 * sum(r["size"] for r in found)


def test_splitting_tree_deals_exact_shares(spark):
    units = spark.range(103).select(F.lit("s").alias("source"), F.col("id").alias("block"), F.lit(1).alias("turn"))
    for n in (1, 3, 8):
        counts = Counter(r.shard for r in mixture._deal(units, n, 1).collect())
        assert set(counts) == set(range(n)) and max(counts.values()) - min(counts.values()) <= 3


def test_quotas_follow_the_hypergeometric_distribution(spark):
    cases = [(10, 4, 5), (7, 7, 3), (50, 1, 25), (1, 0, 0), (0, 0, 0), (60, 45, 30)]
    for pool, marked, drawn in cases:
        steps = 2000
        chances = spark.range(steps).select(((F.col("id") + 0.5) / steps).alias("u"))
        numbers = [F.lit(n).cast("long") for n in (pool, marked, drawn)]
        found = Counter(r[0] for r in chances.select(mixture._hypergeometric(*numbers, F.col("u"))).collect())
        for k in range(drawn + 1):
            chance = comb(marked, k) * comb(pool - marked, drawn - k) / comb(pool, drawn)
            assert abs(found[k] / steps - chance) <= 1 / steps
    large = spark.range(1).select(mixture._hypergeometric(*[F.lit(n).cast("long") for n in (10**7, 3 * 10**6, 5 * 10**6)], F.lit(0.5)))
    assert abs(large.first()[0] - 1_500_000) <= 1


def test_tree_deals_every_source_by_its_quota(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 10 == 1, None).otherwise("other")
    units = spark.range(600).select(source.alias("source"), F.col("id").alias("block"), F.lit(1).alias("turn"))
    dealt = mixture._deal(units, 6, 1).collect()
    assert sorted(r.block for r in dealt) == list(range(600))
    assert Counter(r.shard for r in dealt) == dict.fromkeys(range(6), 100)
    hot = Counter(r.shard for r in dealt if r.source == "hot")
    assert all(15 < hot[n] < 55 for n in range(6)) and len(set(hot.values())) > 1


def test_fill_comes_near_the_room(spark):
    def filled(sizes, room):
        docs = F.array(*[F.struct(F.lit(i).cast("long").alias("key"), F.lit(n).cast("long").alias("size")) for i, n in enumerate(sizes)])
        return sorted(spark.range(1).select(mixture._fill(docs, F.lit(room).cast("long"))).first()[0])

    assert filled([5, 5, 5], 10) == [0, 1]
    assert filled([5, 9], 8) == [1]  # one above the room is nearer than three below
    assert filled([100], 40) == []
    assert filled([100], 60) == [0]
    assert filled([0, 3], 0) == [0]


def test_shards_hold_every_row_once_in_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 5000)
    docs = corpus(spark).unionByName(corpus(spark, 40)).unionByName(corpus(spark, 1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = shards.write_shards(docs, "doc_id", "text", 6)
    assert set(rows.columns) == {*docs.columns, "slot"}
    found = rows.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in found) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    in_order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert sum(a < b for a, b in zip(in_order, in_order[1:])) < 0.6 * len(in_order)
    assert shards.write_shards(docs.limit(0), "doc_id", "text", 6).count() == 0


def test_slots_depend_on_the_rows_alone(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(store, "TASK_BYTES", 20_000)
    docs = corpus(spark)

    def slots(rows):
        return {r.doc_id: (r["shard"], r.slot) for r in shards.write_shards(rows, "doc_id", "text", 3).collect()}

    first = slots(docs)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert slots(docs.repartition(5, "source")) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_number_of_tasks_grows_with_the_data():
    assert [store.tasks_for(n << 20, 4) for n in (0, 256, 257, 2560)] == [1, 1, 2, 10]
    assert store.tasks_for(1 << 60, 4) * 4 == store.MAX_TASKS


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(4000).select(shards.shard_of(F.col("id"), 9).alias("old"), shards.shard_of(F.col("id"), 10).alias("new")).collect()
    assert all(r.new in (r.old, 9) for r in moved)
    assert max(Counter(r.new for r in moved).values()) < 500
