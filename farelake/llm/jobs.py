"""The operators of this package applied to the tables of a corpus folder.

Each job takes ``(spark, folder)``, reads whole tables (``documents``, ``benchmark``,
``embeddings``, ``conversations``, ``labels``) from ``folder`` and returns one row per document,
vector or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.joins import bounded_broadcast

from .contamination import benchmark_overlap
from .language import LanguageModel
from .mixture import MAX_BROADCAST_ROWS, mix_sources, with_targets, word_count
from .packing import packed, token_pieces
from .personal import KINDS, personal_spans, train
from .quality import document_quality
from .resampling import resampled
from .shards import shard_of, write_shards
from .simhash import near_copies
from .store import written
from .tokens import read_vocabulary, token_counts
from .vectors import near_vectors

SHARDS = 24

#: Tokens of a training sequence, and the id that ends a document there.
SEQUENCE_TOKENS, END_ID = 4096, 1

#: Weights of the sources in alphabetical order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)

#: Size of the mixture against the size of all sources.
MIXTURE_SHARE = 1.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their number of words and word pieces.

    The vocabulary is the byte-level one of 50,000 pieces in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", token_counts(spark, F.col("text"), vocabulary).alias("c")).select("doc_id", "c.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the language of their text, learnt from two thirds of the labelled documents.

    ``held_out`` marks the third whose labels the model never saw, to measure it by.
    """
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = LanguageModel.fit(docs.where(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the places of personal data in their texts."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(spark)).alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s.plain", lambda s: s["kind"] == kind)).cast("long")

    kinds = F.array(*[F.lit(k) for k in KINDS])
    in_order = F.transform(
        F.concat("s.plain", "s.added"), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("rank"), s["end"], s["kind"])
    )
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("s.plain")), 256).alias("base_sha256"),
        listed(F.array_sort(in_order)).alias("spans"),
        F.size("s.added").alias("n_added"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words that repeat benchmark passages, and the items these come from."""
    docs, items = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    found = docs.select("doc_id", benchmark_overlap(items, "item_id", "text", F.col("text")).alias("o"))
    item_ids = F.array_sort(F.array_distinct(F.transform("o.matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "o.n_words",
        "o.n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("o.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("o.matches", lambda m: m["words"])), F.lit(0)).alias("longest_match"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as shuffled shards, with the shard and slot each has there."""
    rows = write_shards(read(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text", SHARDS)
    return rows.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words that a mixture of all sources takes from each, counted in the stored mixture."""
    docs = read(spark, folder, "documents").withColumn("row_hash", F.xxhash64("source", "doc_id", "text"))
    mixed = written(mix_sources(docs, "doc_id", "text", "source", SOURCE_WEIGHTS, MIXTURE_SHARE), "mixture")
    sized = written(docs.select("doc_id", "source", "row_hash", word_count(F.col("text")).alias("size")), "sized")

    # Equal rows are taken equally often, so each has its part of their rows in the mixture.
    rows = mixed.select("row_hash", F.lit(1).alias("taken"), F.lit(0).alias("given"))
    rows = rows.unionAll(sized.select("row_hash", F.lit(0), F.lit(1)))
    repeats = rows.groupBy("row_hash").agg((F.sum("taken") / F.sum("given")).cast("long").alias("repeats"))
    goals = with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), SOURCE_WEIGHTS, MIXTURE_SHARE)
    goals = bounded_broadcast(written(goals, "targets").withColumnRenamed("source", "of"), MAX_BROADCAST_ROWS)
    found = sized.join(repeats, "row_hash").join(goals, F.col("source").eqNullSafe(F.col("of")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their fingerprints and the group of near copies each belongs to."""
    found = near_copies(read(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their links to near-equal ones of the same label, and which one is kept."""
    return near_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding", "label", cosine=0.98)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a quality score; labelled ones that are good and not toxic are the model to follow.

    A document's site is its source, divided by language.
    """
    labels = read(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return document_quality(read(spark, folder, "documents"), "doc_id", "text", F.col("source"), F.col("lang"), labels)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut into token pieces and packed into training sequences, with each piece's place.

    The tokenizer is the one of 49,000 pieces with word ends in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read(spark, folder, "documents"), "doc_id", "text", file.read(), END_ID, SEQUENCE_TOKENS)
    places = packed(pieces.select("key", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)
    return places.withColumnRenamed("key", "doc_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their likeness to the benchmark texts; the drawn twentieth is ranked."""
    found = resampled(read(spark, folder, "documents"), "doc_id", "text", read(spark, folder, "benchmark"), "text")
    return found.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")
