"""Languages and quality learnt from part of the labelled documents and measured on the rest."""

import pytest
from pyspark.sql import functions as F

from farelake.llm.language import LanguageModel
from farelake.llm.quality import document_quality


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")


def test_languages_of_unseen_documents(spark, docs):
    seen = F.col("doc_id") % 2 == 0
    model = LanguageModel.fit(docs.where(seen), "text", "lang")
    found = docs.where(~seen).select("lang", model.identify(F.col("text")).alias("f")).toPandas()
    assert (found.lang == found.f.map(lambda f: f["lang"])).mean() > 0.97
    assert found.f.map(lambda f: f["rejected"]).mean() < 0.001
    # Made-up texts in no known language, and texts without letters.
    odd = [None, "", "123 !?", "привет как дела сегодня вечером", "qzx wvk jjq xxz qqk zzv", "the and of that is with", "ä"]
    df = spark.createDataFrame(list(enumerate(odd)), "id int, t string")
    rows = [r.f for r in df.coalesce(1).orderBy("id").select(model.identify(F.col("t")).alias("f")).collect()]
    assert [r.lang for r in rows[:3]] == ["und"] * 3 and [r.score for r in rows[:3]] == [0] * 3
    assert [r.rejected for r in rows[:6]] == [True] * 5 + [False]
    assert all(0 <= r.score <= 1 for r in rows)


def test_a_few_wrong_labels_admit_no_other_language(spark, docs):
    for lang in ("es", "fr"):
        seen, other = F.col("doc_id") % 2 == 0, F.col("lang") == lang
        wrong = docs.where(other & (F.col("doc_id") % 25 == 0)).withColumn("lang", F.lit("en"))
        model = LanguageModel.fit(docs.where(seen & ~other).unionByName(wrong), "text", "lang")
        found = docs.where(~seen).select("lang", F.length("text").alias("n"), model.identify(F.col("text"))["rejected"].alias("no")).toPandas()
        foreign = found[found.lang == lang]
        assert foreign.no.mean() > 0.97 and foreign[foreign.n > 4000].no.mean() > 0.97
        assert found[found.lang != lang].no.mean() < 0.002


def test_copies_crowd_out_no_text_of_a_small_language(spark, docs):
    few = docs.where("lang = 'es'").orderBy("doc_id").limit(130).select("doc_id", "text", "lang").toPandas()
    known = spark.createDataFrame(few[:30]).unionByName(docs.where("lang = 'en' and doc_id % 5 = 0").select("doc_id", "text", "lang"))
    copies = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("hola").alias("text"), F.lit("es").alias("lang"))
    model = LanguageModel.fit(known.unionByName(copies), "text", "lang")
    found = spark.createDataFrame(few[30:]).select(model.identify(F.col("text")).alias("f")).collect()
    assert sum(r.f.lang == "es" and not r.f.rejected for r in found) >= 97


def test_languages_without_labels(spark):
    df = spark.createDataFrame([("some text", None), ("12", None), (None, "en")], "t string, l string")
    for rows in (df.where("t is not null"), df.limit(0)):
        model = LanguageModel.fit(rows, "t", "l")
        assert [r.f.rejected for r in rows.select(model.identify(F.col("t")).alias("f")).collect()] == [False, True][: rows.count()]
    assert LanguageModel.fit(df, "t", "l").langs == []


def test_quality_of_unseen_documents(spark, docs, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    found = document_quality(docs, "doc_id", "text", F.col("source"), F.col("lang"), good.where("doc_id % 2 = 0"))
    unseen = found.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    kept = unseen.groupby(["quality", "toxic"]).keep.mean()
    assert kept[1, 0] > 0.99 and kept[0, 0] < 0.1 and kept[1, 1] < 0.4
    assert found.count() == docs.count()


def test_sparse_sites_follow_their_host(spark):
    rows = [(i, "some words", "good" if i % 2 else "bad", "a" if i < 190 else "b") for i in range(200)] + [(500, None, None, None), (501, "some words", "new", "x")]
    docs = spark.createDataFrame(rows, "id long, body string, h string, p string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(190)] + [(3, 1), (None, 1), (191, None)], "doc_id long, good int")
    found = {r.doc_id: r for r in document_quality(docs, "id", "body", F.col("h"), F.col("p"), labels).collect()}
    assert len(found) == len(rows)
    assert found[191].site_score > 0.75 > 0.6 > found[501].site_score > 0.4 > 0.25 > found[192].site_score
    nothing = document_quality(docs, "id", "body", F.col("h"), F.col("p"), labels.limit(0)).collect()
    assert {round(r.score, 6) for r in nothing} == {0.5}
    assert document_quality(docs.limit(0), "id", "body", F.col("h"), F.col("p"), labels).count() == 0
