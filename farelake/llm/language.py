"""Language identification by nearest centroids of character n-grams.

A text becomes a TF-IDF vector of its letter n-grams. Each language has several centroids, found by
clustering labelled texts, and a text gets the language of the centroid it is closest to by cosine.
A text that is much further from all centroids than nearly all labelled texts are is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The language of a text without letters.
UNKNOWN = "und"

#: N-grams of one to three letters are hashed to so many dimensions.
DIMENSIONS = 1 << 13

#: Labelled texts of each language that the centroids are fitted on, about; all of a smaller one.
SAMPLE_TEXTS = 400

CLUSTERS = 4

#: A labelled text counts only if this part of its language's sample resembles it. So a few texts with
#: a wrong label, or in none, shape neither the centroids nor the limits.
ALIKE = 0.05

#: A text is rejected if its closeness is below :data:`SLACK` times this quantile of its language's sample.
LOW = 0.02
SLACK = 0.4

#: Characters that are turned into n-grams at a time.
SLICE_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the lower-cased text, with every run of other
    characters read as one blank; None if the text has no letters."""
    counts, letters = np.zeros(DIMENSIONS, np.int64), False
    for start in range(0, len(text or ""), SLICE_CHARS):
        part = f" {text[start : start + SLICE_CHARS].lower()} ".encode("utf-32-le")
        codes = np.frombuffer(part, np.uint32)
        other = ~_letters()[codes]
        codes = np.where(other, np.uint32(32), codes)[np.r_[True, ~(other[1:] & other[:-1])]]
        letters |= len(codes) > 1
        pairs = codes[:-1] * np.uint32(0x01000193) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x01000193) + codes[2:]
        mixed = np.concatenate([codes, pairs, triples]) * np.uint32(0x9E3779B1) >> np.uint32(32 - 13)
        counts += np.bincount(mixed, minlength=DIMENSIONS)
    return counts if letters else None


def _vectors(texts: pd.Series, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of the texts that have letters, and which these are."""
    counts = [ngram_counts(t) for t in texts]
    some = np.array([c is not None for c in counts], bool)
    if not some.any():
        return np.empty((0, DIMENSIONS), np.float32), some
    found = (np.log1p([c for c in counts if c is not None]) * idf).astype(np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True), some


def _attainable(centroids: np.ndarray) -> np.ndarray:
    """The highest cosine with each centroid that a text of 1, 2, ... different n-grams can have.

    Short texts have low cosines with any centroid, so closeness is the cosine as a part of this.
    """
    return np.sqrt(np.cumsum(np.sort(centroids**2, axis=1)[:, ::-1], axis=1))


def _closeness(vectors: np.ndarray, centroids: np.ndarray, attainable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the cosine with it and the closeness to it."""
    cosines = vectors @ centroids.T
    nearest, best = cosines.argmax(1), cosines.max(1)
    return nearest, best, best / attainable[nearest, np.count_nonzero(vectors, axis=1) - 1]


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    docs, total = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts = ngram_counts(text)
            if counts is not None:
                docs += counts > 0
                total += 1
    used = np.flatnonzero(docs)
    yield pd.DataFrame({"gram": np.r_[used, -1], "docs": np.r_[docs[used], total]})


def _cluster(idf: np.ndarray):
    def run(sample: pd.DataFrame) -> pd.DataFrame:
        """K-means by cosine, started from random texts; clusters of a few odd texts are dissolved."""
        vectors, _ = _vectors(sample.sort_values("draw")["text"], idf)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []}, dtype=object)
        alike = np.sort(vectors @ vectors.T, axis=1)[:, -math.ceil(ALIKE * len(vectors))]
        vectors = vectors[alike >= np.median(alike) / 2]
        centroids = vectors[:CLUSTERS].copy()
        for _ in range(10):
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
            nearest = (vectors @ centroids.T).argmax(1)
            sizes = np.bincount(nearest)
            centroids = np.array([vectors[nearest == c].mean(0) for c in np.flatnonzero(sizes * 20 >= len(vectors))])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        nearest, _, close = _closeness(vectors, centroids, _attainable(centroids))
        reach = float(np.quantile(close, LOW))
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": list(centroids[np.unique(nearest)]), "reach": reach})

    return run


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids with the language and the lowest accepted closeness of each."""

    idf: np.ndarray
    langs: list[str]
    centroids: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, text: str, lang: str) -> "LanguageModel":
        """Fit on the rows of ``labelled`` whose ``lang`` isn't null.

        How many texts have an n-gram is counted over all rows; the centroids are fitted on about
        :data:`SAMPLE_TEXTS` different texts of each language, chosen by a hash of the text. Without labelled
        rows there are no centroids: every text is then ``und``, and only texts without letters are
        rejected.
        """
        rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null")
        counted = rows.select("text").mapInPandas(_document_counts, "gram int, docs long").groupBy("gram").agg(F.sum("docs"))
        docs = dict(map(tuple, counted.collect()))
        total = docs.pop(-1, 0)
        idf = np.full(DIMENSIONS, np.log(1 + total) + 1)
        idf[list(docs)] = np.log((1 + total) / (1 + np.array(list(docs.values())))) + 1

        draw = F.xxhash64(F.lit("sample"), "text")
        drawn = rows.where(F.col("text").rlike(r"\p{L}")).withColumn("draw", draw)
        sizes = {r["lang"]: r["n"] for r in drawn.groupBy("lang").agg(F.count_distinct("draw").alias("n")).collect()}
        if not sizes:
            return cls(idf, [], np.empty((0, DIMENSIONS), np.float32), np.empty(0))
        part = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_TEXTS / n)]), F.col("lang"))
        sample = drawn.where(F.pmod("draw", F.lit(1 << 30)) < part * (1 << 30))
        sample = sample.dropDuplicates(["lang", "draw"])
        fitted = sample.groupBy("lang").applyInPandas(_cluster(idf), "lang string, centroid array<float>, reach double")
        found = sorted(fitted.collect(), key=lambda r: (r["lang"], r["centroid"]))
        return cls(
            idf, [r["lang"] for r in found],
            np.array([r["centroid"] for r in found], np.float32).reshape(-1, DIMENSIONS),
            np.array([r["reach"] * SLACK for r in found]),
        )

    def identify(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected``.

        A null text, or one without letters, has language ``und`` and score 0 and is rejected. Equal
        texts get equal results; between equally close centroids the first language wins.
        """
        model = text_model(self)

        @F.pandas_udf("lang string, score double, rejected boolean")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = [model(batch.iloc[at : at + 256]) for at in range(0, len(batch), 256)]
                yield pd.concat(parts, ignore_index=True) if parts else model(batch)

        return of(text)


def text_model(model: LanguageModel):
    """The function that identifies a series of texts."""
    langs = np.array([*model.langs, UNKNOWN], object)  # [-1] is UNKNOWN
    attainable = _attainable(model.centroids)

    def run(texts: pd.Series) -> pd.DataFrame:
        vectors, some = _vectors(texts, model.idf)
        best, score, rejected = np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
        if not model.langs:
            rejected = ~some
        elif len(vectors):
            best[some], cosine, close = _closeness(vectors, model.centroids, attainable)
            score[some] = cosine.clip(0, 1)
            rejected[some] = close < model.limits[best[some]]
        return pd.DataFrame({"lang": langs[best], "score": score, "rejected": rejected})

    return run
