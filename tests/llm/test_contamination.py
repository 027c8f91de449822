"""Benchmark passages found in texts, against a search of every window in every text."""

import random
import re

from pyspark.sql import functions as F

from farelake.llm import contamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, window):
    words, hit, found = words_of(text), set(), {}
    for item_id, item in items:
        item = words_of(item)
        n = min(window, len(item))
        for start in range(len(item) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == item[start : start + n]:
                    hit.update(range(at, at + n))
                    length = n
                    while at + length < len(words) and start + length < len(item) and words[at + length] == item[start + length]:
                        length += 1
                    found[item_id] = max(length, found.get(item_id, 0))
    return len(words), len(hit), found


def test_overlap_matches_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr("farelake.llm.words.SLICE_BYTES", 40)
    monkeypatch.setattr(contamination, "ARRAY_CHARS", 500)
    rng = random.Random(2)
    vocabulary = "the of a in Straße été 42 x9 model data über and".split()

    def some(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(str(i), some(rng.randrange(1, 25))) for i in range(20)]
    items += [("none", None), ("blank", "..!"), ("short", "One-Two, three"), ("3", some(12)), ("twin", items[3][1])]
    texts = [None, "", "?!", "one two THREE! one two", some(3000)]
    for _ in range(40):
        passage = words_of(rng.choice(items)[1])
        cut = rng.randrange(len(passage) + 1)
        texts.append(f"{some(rng.randrange(9))}\nfar away {', '.join(passage[cut:])} rest {some(rng.randrange(30))}")
    for window, chosen in ((10, items), (6, [i for i in items if len(words_of(i[1])) > 5])):
        bench = spark.createDataFrame(chosen, "item_id string, text string")
        docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
        column = contamination.benchmark_overlap(bench, "item_id", "text", F.col("text"), window)
        for row in docs.coalesce(2).select("doc_id", column.alias("o")).collect():
            n_words, n_hit, found = plain(texts[row.doc_id], chosen, window)
            assert (row.o.n_words, row.o.n_hit) == (n_words, n_hit), texts[row.doc_id]
            assert {m.item_id: m.words for m in row.o.matches} == found
            for m in row.o.matches:
                here = words_of(texts[row.doc_id])[m.doc_word : m.doc_word + m.words]
                assert any(here == words_of(t)[m.item_word : m.item_word + m.words] for i, t in chosen if i == m.item_id)


def test_contaminated_rows_go_and_others_stay_unchanged(spark):
    passage = "what is the name of the largest moon of the planet saturn"
    docs = spark.createDataFrame([(1, f"Quiz: {passage}?", 5), (2, "clean text", 6), (3, None, 7)], "id int, body string, n_hit int")
    bench = spark.createDataFrame([(9, passage)], "item long, question string")
    kept = contamination.without_contaminated(docs, "body", bench, "item", "question")
    assert sorted(map(tuple, kept.collect())) == [(2, "clean text", 6), (3, None, 7)]
    assert contamination.without_contaminated(docs, "body", bench.limit(0), "item", "question").count() == 3
    assert contamination.without_contaminated(docs.limit(0), "body", bench, "item", "question").count() == 0
