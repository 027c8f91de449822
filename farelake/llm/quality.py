"""Document quality from the text and from where it comes from.

A classifier judges each text by its words. What it and known labels say about a site is pooled by
host and by path within the host. Posteriors of paths with few documents are drawn towards their
host, and those of such hosts towards all documents; how strongly follows from how much sites
really differ (empirical Bayes). A document's score joins its own evidence with its path's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, UnivariateFeatureSelector, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import written

#: Labelled documents the classifier is fitted on, about.
SAMPLE_DOCS = 20_000

#: The classifier chooses among the words of at least so many of these, and the most frequent if there
#: are more than its memory has room for.
LEAST_DOCS, WORDS = 8, 1 << 18

#: It looks for words whose tie to the labels is significant; so many of these may be so by chance.
FALSE_WORDS = 0.05

#: Bounds of a probability in log odds, so that no single piece of evidence is final.
_LEAST = 1e-4


#: Runs of letters, and runs of anything else but white space.
_WORD = r"\p{L}+|[^\p{L} \t\n\x0B\f\r]+"


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression on which words a text has, and on how various they are."""

    words: dict[str, float]
    variety: float
    intercept: float

    def score(self, text: Column, variety: Column) -> Column:
        """The probability that ``text`` is good."""
        find, weight = regex.compile(_WORD).findall, self.words

        @F.pandas_udf("double")
        def of_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([sum(weight.get(w, 0.0) for w in set(find(t.lower()))) for t in texts], dtype="float64")

        return 1 / (1 + F.exp(-(of_words(text) + self.variety * variety + self.intercept)))


def fit_classifier(docs: DataFrame, labels: DataFrame) -> TextClassifier | None:
    """A classifier of the ``text`` of ``docs`` (``doc_id``, ``text``), or None without any label.

    ``labels`` has a ``doc_id`` and ``good`` (0 or 1). About :data:`SAMPLE_DOCS` of them are used,
    chosen by a hash of the id, so they are few enough to be sent to the documents.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = docs.join(F.broadcast(chosen), "doc_id").withColumn("label", F.col("good").cast("double"))
    sample = written(_with_variety(sample.select("text", "label")), "labelled")
    if sample.isEmpty():
        return None
    telling = UnivariateFeatureSelector(featuresCol="known", labelCol="label", outputCol="telling", selectionMode="fdr")
    telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(FALSE_WORDS)
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=_WORD, gaps=False, minTokenLength=1),
        CountVectorizer(inputCol="words", outputCol="known", vocabSize=WORDS, minDF=LEAST_DOCS, binary=True),
        telling,
        VectorAssembler(inputCols=["telling", "variety"], outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.002),
    ]
    try:
        _, known, chosen, _, fitted = Pipeline(stages=stages).fit(sample.persist()).stages
    finally:
        sample.unpersist()
    *weights, variety = fitted.coefficients.toArray().tolist()
    vocabulary = known.vocabulary
    words = {vocabulary[i]: w for i, w in zip(sorted(chosen.selectedFeatures), weights) if w}
    return TextClassifier(words, variety, fitted.intercept)


def _with_variety(docs: DataFrame) -> DataFrame:
    """How many of the text's words are different, at most 1; repetitive texts have a low share."""
    words = F.split("text", r"\s+")
    return docs.withColumn("variety", F.size(F.array_distinct(words)) / F.size(words))


def _log_odds(p: Column) -> Column:
    kept = F.least(F.greatest(p, F.lit(_LEAST)), F.lit(1 - _LEAST))
    return F.log(kept / (1 - kept))


def _strength(groups: DataFrame, mean: str) -> float:
    """The number of documents that a group's prior is worth, by the method of moments.

    The variance of the groups' means beyond what chance explains is how much groups really differ.
    """
    rate, n = F.col("good") / F.col("n"), F.col("n")
    noise = F.col(mean) * (1 - F.col(mean)) / n
    found = groups.where("n > 1").agg(
        (F.sum(n * ((rate - F.col(mean)) ** 2 - noise)) / F.sum("n")).alias("real"),
        (F.sum(n * F.col(mean) * (1 - F.col(mean))) / F.sum("n")).alias("spread"),
    ).first()
    if not found["spread"]:
        return 1000.0
    return min(1000.0, max(1.0, found["spread"] / max(found["real"], 1e-9) - 1))


def document_quality(docs: DataFrame, doc_id: str, text: str, host: Column, path: Column, labels: DataFrame) -> DataFrame:
    """``(doc_id, text_score, site_score, score, keep)`` for every row of ``docs``; scores are from 0 to 1.

    ``labels`` (``doc_id``, ``good``) covers some documents; all are scored alike. ``text_score`` is
    the classifier's, ``site_score`` what the other documents of the path (and through it the host)
    suggest, ``score`` joins both, and ``keep`` tells whether it is at least a half.

    Null texts count as empty, null hosts and paths as sites of their own. Repeated rows are scored
    as often as they occur; of repeated labels the lower holds. Without labels all scores are 0.5.
    """
    labels = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    labels = written(labels, "labels")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), host.alias("host"), path.alias("path")
    )
    model = fit_classifier(rows.select("doc_id", "text"), labels)
    if model is None:
        scored = rows.withColumn("text_score", F.lit(0.5))
    else:
        scored = _with_variety(rows).withColumn("text_score", model.score(F.col("text"), F.col("variety")))
    scored = written(scored.select("doc_id", "host", "path", "text_score"), "scored")

    # A label counts fully, the classifier's word by how sure it is.
    judged = scored.join(labels, "doc_id", "left").select(
        "doc_id", "host", "path", "text_score",
        F.coalesce(F.col("good").cast("double"), "text_score").alias("evidence"),
        F.when(F.col("good").isNotNull(), 1.0).otherwise(F.abs(2 * F.col("text_score") - 1)).alias("weight"),
    )
    judged = written(judged, "judged")
    paths = judged.groupBy("host", "path").agg(F.sum(F.col("weight") * F.col("evidence")).alias("good"), F.sum("weight").alias("n"))
    paths = written(paths, "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    all_docs = paths.agg(F.sum("good"), F.sum("n")).first()
    prior = all_docs[0] / all_docs[1] if all_docs[1] else 0.5

    hosts = hosts.withColumn("prior", F.lit(prior))
    worth = _strength(hosts, "prior")
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + worth * prior) / (F.col("n") + worth)).alias("host_mean"))
    paths = written(paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of"), "paths")
    worth = _strength(paths, "host_mean")
    sites = paths.select(F.col("host").alias("site"), F.col("path").alias("part"), "good", "n", "host_mean")

    joined = judged.join(sites, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
    others = F.col("good") - F.col("weight") * F.col("evidence") + worth * F.col("host_mean")
    others = others / (F.col("n") - F.col("weight") + worth)
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("site_score")) - _log_odds(F.lit(prior))
    return (
        joined.withColumn("site_score", others)
        .withColumn("score", 1 / (1 + F.exp(-odds)))
        .select("doc_id", "text_score", "site_score", "score", (F.col("score") >= 0.5).alias("keep"))
    )
