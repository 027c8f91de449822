"""Formatted conversations read back exactly, whatever their texts contain."""

import random
import time

from pyspark.sql import functions as F

from farelake.llm.chat import format_conversations, learnt_text, read_turns


def test_turns_survive_formatting(spark):
    rng = random.Random(8)
    bits = ["<", "|", ">", "\\", "\n", "turn", "end", "and", "é😀", " ", "<|turn|>", "<|end|>\n", "<|and|>", "<\\|", "<\\>", ""]
    rows = []
    for conversation in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", "".join(rng.choices(bits, k=3))])
            rows.append((conversation, turn, role, "".join(rng.choices(bits, k=rng.randrange(9)))))
    df = spark.createDataFrame([(*r, 1) for r in rows], "c long, turn int, role string, text string, formatted int").repartition(4)
    found = format_conversations(df, "c", "turn", "role", "text")
    found = found.select("c", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    found = found.collect()
    assert len(found) == 150
    for r in found:
        mine = [(role, text) for c, _, role, text in rows if c == r.c]
        assert [tuple(t) for t in r.turns] == mine
        assert r.learnt == "".join(text for role, text in mine if role == "assistant")
        assert r.formatted.count("<|turn|>") == sum(a != b for a, b in zip([None] + [m[0] for m in mine], [m[0] for m in mine]))


def test_layout_nulls_and_repeats(spark):
    # Made-up turns.
    rows = [(1, 2, "assistant", "Yes."), (1, 0, "user", "Hello."), (1, 1, "user", "There?"), (None, None, None, None), (None, 1, "user", "a"), (None, 1, "user", "a")]
    df = spark.createDataFrame(rows, "c long, n int, role string, text string")
    found = {r.c: r for r in format_conversations(df, "c", "n", "role", "text").collect()}
    assert found[1].formatted == "<|turn|>user\nHello.<|and|>There?<|end|>\n<|turn|>assistant\nYes.<|end|>\n"
    assert [found[1].formatted[s.start : s.end] for s in found[1].loss_spans] == ["Yes."]
    assert found[None].formatted == "<|turn|>\n<|end|>\n<|turn|>user\na<|and|>a<|end|>\n"
    assert format_conversations(df.limit(0), "c", "n", "role", "text").count() == 0


def test_long_conversation_takes_no_square_of_its_turns(spark):
    def seconds(turns):
        df = spark.range(turns).selectExpr("1 AS c", "id AS n", "if(id % 2 = 0, 'user', 'assistant') AS role", "repeat('word ', 20) AS text")
        start = time.perf_counter()
        found = format_conversations(df, "c", "n", "role", "text").selectExpr("length(formatted) AS n", "size(loss_spans) AS spans").first()
        assert found.spans == turns // 2 and found.n > 100 * turns
        return time.perf_counter() - start

    seconds(1000)  # compiles the plan
    assert seconds(100_000) < 10 * max(1.0, seconds(10_000))
