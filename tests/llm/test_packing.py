"""Packed sequences hold every token once, and are as few as plain best-fit decreasing needs."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm.packing import Packing, _Ids, packed, sequences, token_pieces

END = 1


def plain_best_fit(lengths, capacity):
    """Rooms left after putting each length, longest first, where it leaves the least."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return Counter(rooms)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=120))))
def test_packing_by_counts_is_best_fit_decreasing(case):
    capacity, lengths = case
    lengths.sort()
    sequence, offset = Packing.of(Counter(lengths), capacity).place(np.arange(len(lengths)))
    held = defaultdict(list)
    for length, s, o in zip(lengths, sequence.tolist(), offset.tolist()):
        held[s].append((o, length))
    for parts in held.values():
        parts.sort()
        assert all(o == sum(n for _, n in parts[:i]) for i, (o, _) in enumerate(parts))
    assert Counter(capacity - sum(n for _, n in p) for p in held.values()) == plain_best_fit(lengths, capacity)


@pytest.fixture(scope="module")
def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_documents_read_back_from_sequences(spark, tokenizer_file):
    rng = random.Random(3)
    bits = ["Hello", " ", "\n", "\t", "it's", "Ünï", "é", "́", " ", " ", "\x1f", "1234", "<|endoftext|>", "😀!?", "ΣΑΣ", "...", "\x85"]
    texts = [None, "", " ", *("".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(300)), "long words " * 3000, "x1" * 900]
    texts += ["a copy of a text"] * 150
    rows = [(i // 2 if i < 20 else i, t, "x", "y") for i, t in enumerate(texts)]  # some ids are repeated
    docs = spark.createDataFrame(rows, "d long, t string, ids string, length string").repartition(4)
    pieces = packed(token_pieces(docs, "d", "t", tokenizer_file, END, 64), 64)

    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(pieces).collect()}
    plain = Tokenizer.from_str(tokenizer_file)
    want = Counter()
    for d, t, *_ in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids + [END]
        want.update((d, i // 64, i, tuple(ids[i : i + 64])) for i in range(0, len(ids), 64))
    got = pieces.collect()
    assert Counter((r.key, r.piece, r.start, tuple(whole[r.sequence_id][r.offset : r.offset + r.length])) for r in got) == want
    assert sum(map(len, whole.values())) == sum(r.length for r in got)
    assert len(whole) == sum(plain_best_fit([r.length for r in got], 64).values())


def test_words_of_accented_letters_have_the_tokenizers_ids(tokenizer_file):
    plain = Tokenizer.from_str(tokenizer_file)
    known = _Ids(plain)
    for letter in map(chr, range(0xC0, 0x180)):
        for word in (letter, f"Caf{letter}s", f"{letter}{letter}."):
            assert np.frombuffer(known[word.encode()], "<u4").tolist() == plain.encode(word, add_special_tokens=False).ids


def test_no_documents(spark, tokenizer_file):
    docs = spark.createDataFrame([], "d string, t string")
    assert packed(token_pieces(docs, "d", "t", tokenizer_file, END, 64), 64).count() == 0
