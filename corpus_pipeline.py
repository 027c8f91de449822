"""From a folder of raw documents to shuffled training shards.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``docs`` is what the
step before kept, and returns the documents that go on; the last adds the shard and slot of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import jobs
from farelake.llm.contamination import without_contaminated
from farelake.llm.language import LanguageModel
from farelake.llm.mixture import mix_sources
from farelake.llm.shards import write_shards
from farelake.llm.simhash import without_near_copies
from farelake.llm.store import written


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages the labelled ones are in."""
    model = LanguageModel.fit(docs, "text", "lang")
    return docs.where(~model.identify(F.col("text"))["rejected"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return without_near_copies(docs, "doc_id", "text", shingle_words=4, max_bits=4)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return without_contaminated(docs, "text", jobs.read(spark, folder, "benchmark"), "item_id", "text")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mix_sources(docs, "doc_id", "text", "source", jobs.SOURCE_WEIGHTS, jobs.MIXTURE_SHARE)


def shuffled_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle everything into shards."""
    return write_shards(docs, "doc_id", "text", jobs.SHARDS)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("benchmark passages", free_of_benchmarks),
    ("mixture", mixed_sources),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents; each stage's result is stored before the next reads it."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
