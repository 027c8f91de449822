"""Links between near-equal embeddings, found with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random projection. Vectors close
to a cut go to both sides. All vectors of a leaf are compared exactly, and several trees make sure
that a pair that one tree separates meets in another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .store import written

TREES = 4

#: Vectors a leaf holds on average.
LEAF_VECTORS = 400

#: Larger leaves are compared in blocks of about this size, every pair of blocks in a task of its own.
BLOCK_VECTORS = 1024

#: A vector goes to both sides of a cut if it is nearer than this many standard deviations of the
#: projected distance between two vectors that are just similar enough.
SPILL = 0.5

#: Vectors that the cuts are fitted on, about. Every vector is put into the trees.
SAMPLE_VECTORS = 20_000

#: Sampled vectors a node needs for a median of its own.
NODE_SAMPLE = 32

SEED = 7


@dataclass(frozen=True)
class Forest:
    """Cuts for vectors of one length. ``cuts[tree]`` has the upper nodes' medians, node 1 being the
    root and 2n and 2n + 1 the sides of n; ``level_cuts[tree]`` has one cut a level for deeper nodes."""

    directions: np.ndarray
    cuts: np.ndarray
    level_cuts: np.ndarray
    margin: float

    @classmethod
    def fit(cls, sample: np.ndarray, length: int, depth: int, cosine: float) -> "Forest":
        directions = np.random.default_rng([SEED, length]).normal(size=(TREES, depth, length))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        own = min(depth, max(0, int(math.log2(max(1, len(sample) / NODE_SAMPLE)))))
        cuts, level_cuts = np.zeros((TREES, 1 << own)), np.zeros((TREES, depth))
        for tree in range(TREES):
            seen = sample @ directions[tree].T if len(sample) else np.zeros((1, depth))
            level_cuts[tree] = np.median(seen, axis=0)
            node = np.ones(len(seen), np.int64)
            for level in range(own):
                for one, at in pd.Series(seen[:, level]).groupby(node).median().items():
                    cuts[tree, one] = at
                node = 2 * node + (seen[:, level] > cuts[tree, node])
        margin = SPILL * math.sqrt(max(0.0, 2 - 2 * cosine) / length)
        return cls(directions, cuts, level_cuts, margin)

    def leaves(self, units: np.ndarray) -> list[np.ndarray]:
        """The numbers of the leaves that each vector lies in."""
        rows, leaves = [], []
        for tree, directions in enumerate(self.directions):
            seen = units @ directions.T
            row, node = np.arange(len(units)), np.ones(len(units), np.int64)
            for level in range(len(directions)):
                own = node < self.cuts.shape[1]
                cut = np.where(own, self.cuts[tree, np.where(own, node, 0)], self.level_cuts[tree, level])
                gap = seen[row, level] - cut
                low, high = gap <= self.margin, gap >= -self.margin
                row, node = np.r_[row[low], row[high]], np.r_[2 * node[low], 2 * node[high] + 1]
            rows.append(row)
            leaves.append((np.int64(tree) << 56) | node)
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(units)))[:-1])


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares of very small or large numbers
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _place(forests: dict[int, Forest], depth: int, cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = dict(forests)
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].map(len)):
                if length not in known:
                    known[length] = Forest.fit(np.empty((0, length)), length, depth, cosine)
                leaves = known[length].leaves(_units(rows["vector"]))
                yield rows.assign(leaves=[x * 4099 + length for x in leaves])

    return run


def _compare(cosine: float):
    def run(leaf: pd.DataFrame) -> pd.DataFrame:
        """For each vector with links in this leaf, the vectors it has links with that no earlier leaf
        has counted, and the smallest id that links within the leaf lead to."""
        units = _units(leaf["vector"])
        label, block = leaf["label"].to_numpy(), leaf["block"].to_numpy()
        linked = (units @ units.T >= cosine) & (label[:, None] == label)
        if leaf["one"].iloc[0] != leaf["other"].iloc[0]:
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return pd.DataFrame({"first_id": [], "peer": [], "links": []})
        linked, ids = linked[np.ix_(some, some)], leaf["first_id"].to_numpy()[some]

        this = leaf["leaf"].iloc[0]
        earlier = [x[x < this] for x in leaf["leaves"].to_numpy()[some]]
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        in_leaf = np.zeros((len(some), len(names)), np.float32)
        in_leaf[np.repeat(np.arange(len(some)), [len(x) for x in earlier]), column] = 1
        links = (linked & (in_leaf @ in_leaf.T == 0)) @ leaf["copies"].to_numpy()[some]

        peer = ids
        while True:
            nearer = np.minimum(peer, np.where(linked, peer, np.iinfo(np.int64).max).min(axis=1))
            if (nearer == peer).all():
                return pd.DataFrame({"first_id": ids, "peer": peer, "links": links})
            peer = nearer

    return run


def near_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str, cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal and their cosine, in double precision, is at
    least ``cosine``. ``n_links`` counts the other rows a row is linked with, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row with that id.

    Rows without a label and vectors that are null, empty or zero, or hold nulls, NaN or infinities
    have no links; nor have vectors of different lengths. Ids must be unique longs. Equal vectors are
    compared once, however many there are. No pair below the threshold is linked; a pair above it
    is missed only if every tree separates it, which is rare by the choice of :data:`SPILL`.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    groups = written(
        rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors"
    )

    total = groups.count()
    depth = max(0, math.ceil(math.log(max(1, total / LEAF_VECTORS)) / math.log(1 / 0.54)))
    drawn = F.pmod(F.xxhash64("first_id"), F.lit(1 << 30)) < min(1.0, SAMPLE_VECTORS / max(1, total)) * (1 << 30)
    sample = groups.where(drawn).select("vector").toPandas()["vector"] if depth else pd.Series([], dtype=object)
    forests = {n: Forest.fit(_units(s), n, depth, cosine) for n, s in sample.groupby(sample.map(len))}
    labels = groups.schema["label"].dataType.simpleString()
    columns = f"label {labels}, vector array<double>, first_id long, copies long"
    placed = written(groups.mapInPandas(_place(forests, depth, cosine), f"{columns}, leaves array<long>"), "placed")

    crowded = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > BLOCK_VECTORS)
    crowded = written(crowded.select("leaf", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")), "crowded")
    members = placed.withColumn("leaf", F.explode("leaves")).join(crowded, "leaf", "left").fillna(1, ["blocks"])
    members = members.withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("*", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    found = members.groupBy("leaf", "one", "other").applyInPandas(_compare(cosine), "first_id long, peer long, links long")
    found = written(found, "found")

    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("first_id").alias("a"), F.col("peer").alias("b")))
    named = (
        groups.join(links, "first_id", "left")
        .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "label", "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
        .where("n_links > 0")
    )
    named = written(named, "named")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
