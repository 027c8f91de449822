"""Mixing sources to target weights, exactly and repeatably, with DataFrame functions only.

Every source is cut into small blocks by a hash. Which blocks the mixture takes is settled on the
table of blocks: they are taken whole until a source's target is nearly met, and one more block is
taken in part to meet it. A splitting tree then divides the number of blocks of each source, its
quota, among the output shards: every node hands an exact share of its blocks to either side, and
draws how many of them come from each source from the multivariate hypergeometric distribution, as
if the whole mixture had been shuffled. Last, each source deals its blocks, in random order, to the
shards by these quotas.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import bounded_broadcast

from .store import tasks_for, text_bytes, written

#: Documents a block holds on average.
BLOCK_DOCS = 1024

#: A document is taken at most this often.
MAX_REPEATS = 2

#: Rows of small tables (sources, blocks) up to which they are sent to all executors.
MAX_BROADCAST_ROWS = 50_000

SEED = 20_240_602


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and the control characters 0x09 to 0x0D; null has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")
    return F.coalesce(F.length(F.ltrim(marks, F.lit(" \t\n\x0b\x0c\r"))), F.lit(0)).cast("long")


def with_targets(totals: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``totals`` (one row per ``source`` with its ``source_size``) with a ``target`` size for each.

    ``weights`` go to the sources by code point, null last, starting again when they run out. The
    targets share ``share`` times the total size by weight, but none exceeds :data:`MAX_REPEATS`
    times its source's size; what that leaves is shared again by weight among the others.
    """
    if not 0 <= share <= MAX_REPEATS:
        raise ValueError(f"share must lie between 0 and {MAX_REPEATS}")
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ranked = totals.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_REPEATS)) * F.col("source_size"))

    # Sources fill up in the order of their room for a unit of weight. If all before one are full,
    # the rest share what is left at one rate; the first source that this rate doesn't fill is the
    # first that isn't full, and later ones would give lower rates.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()) - full
    rate = left / F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = ranked.withColumn("rate", rate)
    kept = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))).over(Window.partitionBy())
    return (
        rated.withColumn("kept", kept)
        .withColumn("target", F.coalesce(F.least("most", F.col("kept") * F.col("weight")), "most"))
        .select(*totals.columns, "target")
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if ``use`` needs it for every array element."""
    return F.transform(F.array(value), use)[0]


def _fill(docs: Column, room: Column) -> Column:
    """Keys of ``docs`` (structs of ``key`` and ``size``) whose sizes add up to nearly ``room``.

    Each is taken, in order, if it still fits. Then the one that was left out whose size is nearest
    to the rest of the room is added, or replaces a taken one, if that brings the sum nearer.
    """
    none = F.array().cast("array<struct<key:long,size:long>>")
    start = F.struct(room.alias("room"), none.alias("taken"), none.alias("left"))

    def step(state: Column, doc: Column) -> Column:
        one = F.array(F.struct(doc["key"].alias("key"), doc["size"].alias("size")))
        fits = doc["size"] <= state["room"]
        return F.struct(
            F.when(fits, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.concat(state["taken"], one)).otherwise(state["taken"]).alias("taken"),
            F.when(fits, state["left"]).otherwise(F.concat(state["left"], one)).alias("left"),
        )

    def nearest(state: Column) -> Column:
        nothing = F.array(F.struct(F.lit(None).cast("long").alias("key"), F.lit(0).cast("long").alias("size")))

        def change(out: Column, into: Column) -> Column:
            gap = F.abs(state["room"] + out["size"] - into["size"])
            return F.struct(gap.alias("gap"), out["key"].alias("out"), into["key"].alias("into"))

        changes = F.transform(
            F.concat(nothing, state["taken"]), lambda out: F.array_min(F.transform(state["left"], lambda into: change(out, into)))
        )
        return F.array_min(changes)

    def finish(state: Column) -> Column:
        keys = F.transform(state["taken"], lambda d: d["key"])
        return _let(
            nearest(state),
            lambda best: F.when(
                best["gap"] < state["room"], F.concat(F.filter(keys, lambda k: ~k.eqNullSafe(best["out"])), F.array(best["into"]))
            ).otherwise(keys),
        )

    return _let(F.aggregate(docs, start, step), finish)


def _hypergeometric(pool: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` things out of ``pool`` are ``marked`` ones, for a uniform ``chance`` in [0, 1).

    Adds up the probabilities of all counts within 12 standard deviations of the mean; the rest are
    less likely than the rounding of a double.
    """
    size = F.greatest(pool, F.lit(1)).cast("double")
    mean = drawn * marked / size
    reach = 12 * F.sqrt(mean * (1 - marked / size) * (1 - drawn / size)) + 12
    low = F.greatest(F.lit(0).cast("long"), drawn + marked - pool, F.floor(mean - reach))
    high = F.least(drawn, marked, F.ceil(mean + reach))
    one, zero = F.lit(1.0), F.lit(0).cast("long")

    def step(state: Column, count: Column) -> Column:
        # Weights are relative to that of the lowest count.
        ratio = (marked - count).cast("double") * (drawn - count) / ((count + 1).cast("double") * (pool - marked - drawn + count + 1))
        rest = state["rest"] - state["weight"]
        return F.struct(
            rest.alias("rest"), (state["weight"] * ratio).alias("weight"), (state["passed"] + (rest > 0).cast("long")).alias("passed")
        )

    def walk(rest: Column) -> Column:
        return F.aggregate(F.sequence(low, high), F.struct(rest.alias("rest"), one.alias("weight"), zero.alias("passed")), step)

    return F.least(high, low + walk(-chance * walk(F.lit(0.0))["rest"])["passed"])


def _quotas(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each source of ``units``, ``ends``: its units that go to shard 0, to 0 and 1, and so on.

    A tree halves the shards until one is left. A node is a row with the quotas of all sources.
    """
    counts = units.groupBy("source").agg(F.count("*").alias("units"))
    nodes = counts.agg(F.sort_array(F.collect_list(F.struct("source", "units"))).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "quotas")
    first = F.floor(F.col("width") / 2).cast("int")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["units"])
        share = F.floor(total * first / F.col("width"))
        start = F.struct(total.alias("pool"), share.alias("share"), F.array().cast("array<long>").alias("drawn"))

        def draw(state: Column, quota: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "width", quota["source"]), 11)
            found = _hypergeometric(state["pool"], quota["units"], state["share"], bits / F.lit(float(1 << 53)))
            return _let(found, lambda n: F.struct(
                (state["pool"] - quota["units"]).alias("pool"), (state["share"] - n).alias("share"),
                F.concat(state["drawn"], F.array(n)).alias("drawn"),
            ))

        def side(shard: Column, width: Column, part: Callable[[Column, Column], Column]) -> Column:
            quotas = F.zip_with("quotas", "drawn", lambda q, n: F.struct(q["source"].alias("source"), part(q["units"], n).alias("units")))
            return F.struct(shard.alias("shard"), width.alias("width"), quotas.alias("quotas"))

        drawn = nodes.withColumn("drawn", F.aggregate("quotas", start, draw)["drawn"])
        sides = F.array(
            side(F.col("shard"), first, lambda units, n: n), side(F.col("shard") + first, F.col("width") - first, lambda units, n: units - n)
        )
        nodes = drawn.select(F.inline(sides)).where("width > 0")
    leaves = nodes.select("shard", F.inline("quotas"))
    up_to = F.sum("units").over(Window.partitionBy("source").orderBy("shard"))
    return leaves.select("source", up_to.alias("end")).groupBy("source").agg(F.sort_array(F.collect_list("end")).alias("ends"))


def _deal(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """``units`` with a ``shard`` each: every source's units in random order, by its quotas."""
    quotas = written(_quotas(units, shards, seed).withColumnRenamed("source", "of"), "quotas")
    quotas = bounded_broadcast(quotas, MAX_BROADCAST_ROWS)
    in_order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block", "turn"), "block", "turn")
    drawn = units.withColumn("drawn", F.row_number().over(in_order))
    shard = F.size(F.filter("ends", lambda end: end < F.col("drawn")))
    return drawn.join(quotas, drawn["source"].eqNullSafe(F.col("of"))).withColumn("shard", shard).drop("of", "ends", "drawn")


def with_draws(
    sized: DataFrame, weights: Sequence[float], share: float, shards: int = 1, seed: int = SEED
) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``draws``: the output shards that take the row.

    ``sized`` has a ``source``, a ``size`` (long) and a ``key`` (a hash of the row). Rows with equal keys are taken or left together. ``draws`` has up to
    :data:`MAX_REPEATS` entries and none for a row that isn't taken. The sizes taken of a source add
    up to nearly its target: no change of one document in the block that is taken in part, added or
    put in another's place, would come nearer.
    Nothing depends on partitions or the order of rows.
    """
    narrow = written(sized.select("source", "key", "size"), "sized")
    totals = narrow.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / F.lit(BLOCK_DOCS)).alias("blocks")
    )
    goals = written(with_targets(totals, weights, share), "targets")
    named = bounded_broadcast(goals.withColumnRenamed("source", "of"), MAX_BROADCAST_ROWS)

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(named, rows["source"].eqNullSafe(F.col("of"))).drop("of").withColumn("block", F.pmod("key", "blocks"))

    # A hash decides a key's block, so going through a source's blocks by number is a random order.
    sizes = in_blocks(narrow).groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("block_size"))
    sizes = written(sizes, "sizes")
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    room = wanted - whole * F.col("source_size") - F.coalesce(F.sum("block_size").over(before), F.lit(0))
    plan = sizes.select("source", "block", "block_size", whole.cast("int").alias("whole"), room.alias("room"))
    plan = written(plan, "plan")

    cut = plan.where("room > 0 and room < block_size").select(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), "room")
    cut = bounded_broadcast(cut, MAX_BROADCAST_ROWS)
    inside = in_blocks(narrow)
    inside = inside.join(cut, inside["source"].eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
    inside = inside.groupBy("cut_source", "cut_block", "room", "key").agg(F.sum("size").alias("size"))
    entry = F.struct(F.xxhash64(F.lit(seed), "key").alias("draw"), "key", "size")
    filled = inside.groupBy("cut_source", "cut_block", "room").agg(F.sort_array(F.collect_list(entry)).alias("docs"))
    filled = filled.select("cut_source", "cut_block", _fill(F.col("docs"), F.col("room")).alias("keys"))

    plan = plan.join(filled, plan["source"].eqNullSafe(filled["cut_source"]) & (plan["block"] == filled["cut_block"]), "left")
    times = F.col("whole") + F.when(F.col("room") > 0, 1).otherwise(0)
    units = plan.where(times > 0).select(
        "source", "block", F.explode(F.sequence(F.lit(1), times)).alias("turn"), "whole", "keys"
    )
    units = written(units.withColumn("keys", F.when(F.col("turn") > F.col("whole"), F.col("keys"))), "blocks")
    dealt = _deal(units, shards, seed).groupBy(F.col("source").alias("unit_source"), F.col("block").alias("unit_block"))
    dealt = written(dealt.agg(F.sort_array(F.collect_list(F.struct("turn", "shard", "keys"))).alias("units")), "units")
    dealt = bounded_broadcast(dealt, MAX_BROADCAST_ROWS)

    rows = in_blocks(sized)
    rows = rows.join(dealt, rows["source"].eqNullSafe(F.col("unit_source")) & (F.col("block") == F.col("unit_block")), "left")
    taking = F.filter("units", lambda u: u["keys"].isNull() | F.array_contains(u["keys"], F.col("key")))
    return rows.select(
        *sized.columns, "source_size", "target",
        F.coalesce(F.transform(taking, lambda u: u["shard"]), F.array().cast("array<int>")).alias("draws"),
    )


def row_key(doc_id: str, text: str, seed: int = SEED) -> Column:
    """The hash that stands for a row in the mixture."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def mix_sources(
    docs: DataFrame, doc_id: str, text: str, source: str, weights: Sequence[float], share: float, shards: int = 8,
    seed: int = SEED, shard_name: str | None = None,
) -> DataFrame:
    """The mixture: rows of ``docs``, all columns unchanged, as often as they are taken, shuffled.

    Sizes are counted in words. See :func:`with_targets` for weights and ``share``. Null sources are
    a source of their own; rows without words cost nothing and follow their block. Rows of one
    output shard lie together in random order. With ``shard_name`` the output shard, from 0, is
    added under that name, in place of a column that has it.
    """
    packed = docs.select(
        F.col(source).alias("source"), row_key(doc_id, text, seed).alias("key"), word_count(F.col(text)).alias("size"),
        F.struct("*").alias("row"),
    )
    plan = with_draws(packed, weights, share, shards, seed)
    taken = plan.select(F.posexplode("draws").alias("turn", "shard"), "key", "row")
    taken = taken.withColumn("draw", F.xxhash64(F.lit(seed), "turn", "key"))
    tasks = tasks_for(int(text_bytes(docs, text) * share), shards)
    mixed = (
        taken.repartitionById(shards * tasks, (F.col("shard") * tasks + F.pmod("draw", F.lit(tasks))).cast("int"))
        .sortWithinPartitions("shard", "draw")
    )
    if shard_name is None:
        return mixed.select("row.*")
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != shard_name]
    return mixed.select(*kept, F.col("shard").alias(shard_name))
