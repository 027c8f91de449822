"""Word pieces counted by the automaton against cutting words piece by piece."""

import os
import random

from pyspark.sql import functions as F

from farelake.llm import tokens


def plain(word: bytes, vocabulary: set[bytes]) -> int:
    rest, count = b" " + word, 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_automaton_counts_greedy_pieces():
    rng = random.Random(4)
    for alphabet in (b"ab", b"abc"):
        for _ in range(60):
            pieces = {bytes(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(8)}
            pieces |= {b" " + p for p in rng.sample(sorted(pieces), 4)} | ({b" "} if rng.random() < 0.5 else set())
            automaton = tokens.Automaton.of(sorted(pieces))
            for _ in range(60):
                word = bytes(rng.choices(alphabet, k=rng.randrange(1, 14)))
                assert automaton.count(word) == plain(word, pieces), (pieces, word)


def test_counts_of_a_public_vocabulary(spark, monkeypatch):
    monkeypatch.setattr("farelake.llm.words.SLICE_BYTES", 50)
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [None, "", " \n", "Hello wörld, hello!", "antidisestablishmentarianism " * 30, "😀" * 40, "x" * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = df.select("id", tokens.token_counts(spark, F.col("text"), vocabulary).alias("c")).select("id", "c.*").collect()
    for row in found:
        words = (texts[row.id] or "").encode().split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(plain(w, set(vocabulary)) for w in words))
