"""Personal data found by the fixed rules and by the trees. All data here is made up."""

import random
import re

import numpy as np

from pyspark.sql import functions as F

from farelake.llm import personal


def luhn(digits):
    total = 0
    for n, d in enumerate(reversed(digits)):
        d = int(d) * (1 + n % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(k, *m.span()) for k, (pattern, fits) in rules.items() for m in re.finditer(pattern, text) if fits(m)]
    return sorted(found, key=lambda s: (s[1], list(rules).index(s[0])))


def test_fixed_rules_match_their_patterns():
    rng = random.Random(6)
    bits = ["a", "b.c", "@", "@x.y", ".", "-", "1", "25", "256", "0012", "4111 1111 1111 1111", "+", "+1 (212) 555", "(", " ", "é", "😀", "%", "\n", "10.0.0.1", "5500000000000004"]
    for _ in range(6000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        assert personal.plain_spans(text) == plain(text), text
    assert personal.plain_spans("a" * 300_000 + "9" * 300_000) == []


def test_trees_add_loosely_written_data_and_leave_the_rest(spark):
    texts = [
        None, "", "please call (212) 555-0187 today", "mail jane.doe (at) example (dot) org now", "call +1 212 555 0187 or not",
        "order 2024-05-17 of version 3.10.2 on 17.05.2024", "the isbn 978-3-16-148410-0 page 12-14", "plain words only", "total 1 234 567 since 12:30:05",
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, plain int")
    trees = personal.train(spark)
    found = {r.id: r.s for r in df.select("id", personal.personal_spans(F.col("text"), trees).alias("s")).collect()}
    shown = lambda i, part: [(s.kind, texts[i][s.start : s.end]) for s in found[i][part]]
    assert shown(2, "added") == [("phone", "(212) 555-0187")]
    assert shown(3, "added") == [("email", "jane.doe (at) example (dot) org")]
    assert shown(4, "plain") == [("phone", "+1 212 555 0187")] and not found[4].added
    assert not any(found[i].plain or found[i].added for i in (0, 1, 5, 6, 7, 8))


def test_undivided_phones_and_short_ip_addresses_are_added(spark):
    # All numbers and addresses are made up for the test.
    cases = [
        ("please call 5551234567 12 times", "phone", "5551234567"), ("phone: (030) 1234567 or mail", "phone", "(030) 1234567"),
        ("mobile 0151 23456789 after six", "phone", "0151 23456789"), ("call (212)555-0187 now", "phone", "(212)555-0187"),
        ("the host fe80::1 is down", "ip", "fe80::1"), ("server 2001:db8::8a2e:370:7334 replied", "ip", "2001:db8::8a2e:370:7334"),
        ("order 5551234567 has shipped", None, None), ("invoice 2024 23456789 is paid", None, None), ("total 1 234 567 since 20240517", None, None),
        ("every item of text 1::2 and add::bad", None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(cases)], "id int, text string")
    found = {r.id: r.s.added for r in df.select("id", personal.personal_spans(F.col("text"), personal.train(spark)).alias("s")).collect()}
    shown = [[(s.kind, text[s.start : s.end]) for s in found[i]] for i, (text, *_) in enumerate(cases)]
    assert shown == [[(kind, value)] if kind else [] for _, kind, value in cases]


def test_trees_are_right_on_phrases_they_never_saw(spark):
    trees = personal.train(spark)
    right = wrong = missed = 0
    for text, kind in personal._phrases(2000, 99):
        found = personal.proposals(text)
        scores = trees.scores(np.array([p.features for p in found])) if found else []
        chosen = {p.kind for p, s in zip(found, scores) if s >= trees.thresholds[p.kind]}
        right += kind in chosen
        missed += kind is not None and kind not in chosen
        wrong += len(chosen - {kind})
    assert wrong < 0.05 * right and missed < 0.25 * right
