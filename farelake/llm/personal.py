"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Plain formats are found by fixed rules (:func:`plain_spans`). For what people write less strictly,
such as a phone number without a country code or "name (at) host (dot) org", generous patterns
propose spans, which may overlap. Boosted trees score these by their format and the words around
them, and those above their kind's threshold are added. The trees are trained on made-up phrases.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Works outwards from each ``@``, so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` that follow the fixed rules, by start, then in the order of kinds.

    Matches of a kind don't overlap; the leftmost is taken first. IP addresses need four parts of at
    most 255, cards 12 to 19 digits with a valid check digit, phones a plus and 9 to 15 digits.
    """
    spans = list(_emails(text))
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


#: What may be personal data, by kind; a stretch of text can be proposed as several kinds.
_PROPOSALS = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+\s?(?:@|[(\[{]at[)\]}])\s?[\w-]{1,63}(?:\s?(?:\.|[(\[{]dot[)\]}])\s?[\w-]{2,63}){1,5}", re.I)),
    ("ip", re.compile(r"(?<![\w:.])(?:H(?::H){0,6}::(?:H(?::H){0,6})?|::H(?::H){0,6}|(?:H:){2,7}H)(?![\w:])".replace("H", "[0-9A-Fa-f]{1,4}"))),
    ("card", re.compile(r"(?<![\w.+-])[0-9]{4}(?:[\x20./-]{1,3}[0-9]{2,6}){2,4}(?!\w)")),
    # Groups of digits, of which the first is short, or one long group; a number after that is another.
    ("phone", re.compile(
        r"(?<![\w+/-])(?<![0-9]\.)(?:[(]?[0-9]{1,6}[)]?(?:(?:(?<=[)])|[\x20./-])[\x20./-]{0,2}[(]?[0-9]{2,12}[)]?){1,5}|[0-9]{6,15})(?![\w/])"
    )),
)

#: Words that announce each kind, and words that announce other numbers, in a few languages.
_CUES = tuple(
    re.compile(rf"(?:{words})\W*(?:\w+\W+)?\Z", re.I)
    for words in (
        "e-?mail|mail|write to|contact|schreiben an|écrire à|correo",
        "ip|ipv6|host|server|address|client|adresse|dirección",
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        "phone|tel|call|fax|mobile|cell|telefon|ruf|téléphone|appelez|teléfono|llame",
        "order|invoice|isbn|version|page|article|no|ref|id|date|on|from|since|score|total|price|rechnung|facture|factura",
    )
)


@dataclass(frozen=True)
class Proposal:
    kind: str
    start: int
    end: int
    features: list[float]


def proposals(text: str) -> list[Proposal]:
    """Everything in ``text`` that may be personal data, with what the trees judge it by."""
    found = []
    if not re.search(r"[0-9@(\[{]|::", text):
        return found
    for kind, pattern in _PROPOSALS:
        for m in pattern.finditer(text):
            value, before = m[0], text[max(0, m.start() - 30) : m.start()]
            groups = re.findall("[0-9]+", value)
            sizes, digits = [len(g) for g in groups] or [0], "".join(groups)
            found.append(Proposal(kind, *m.span(), [
                float(KINDS.index(kind)), float(len(value)), float(len(digits)), float(len(groups)), float(max(sizes)), float(min(sizes)),
                float(sizes[0]), float(sizes[-1]), float(value.count("-")), float(value.count(".")), float(value.count("/")), float(value.count(" ")),
                float(value.count(":")), float("(" in value), float("@" in value), float(groups[:1] > ["1900"] and groups[:1] < ["2100"] and sizes[0] == 4),
                float(12 <= len(digits) <= 19 and _luhn(digits)), float("::" in value), float(digits[:1] == "0"), *(float(bool(cue.search(before))) for cue in _CUES),
            ]))
    return found


def _phrases(n: int, seed: int) -> Iterator[tuple[str, str | None]]:
    """Made-up phrases, each with one value, and the value's kind if it is personal data."""
    rng = random.Random(seed)

    def fill(shape: str) -> str:
        return re.sub("[9hw]", lambda m: rng.choice({"9": "0123456789", "h": "0123456789abcdef", "w": "aeilmnorst"}[m[0]]), shape)

    def card() -> str:
        digits = fill("999999999999999")
        digits += next(d for d in "0123456789" if _luhn(digits + d))
        return rng.choice((". ", " / ", "  ", ".", "/")).join(digits[i : i + 4] for i in range(0, 16, 4))

    shapes = {
        "email": ("wwww@wwwwww.ww", "wwww.wwww (at) wwwwww (dot) www", "wwww[at]wwwww.www", "www99 [at] wwww [dot] ww", "wwww {at} wwwwww.www"),
        "ip": ("hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "hhhh:hhh::hhhh", "hhhh:hhhh:hh::h", "fe80::h", "fe80::hhhh:hhhh:hhhh:hhhh", "2001:db8::hhhh:hhh:hhhh"),
        "phone": ("(999) 999-9999", "999-999-9999", "999.999.9999", "0999 9999999"[:9] + "999", "(099) 9999 9999", "099/999 99 99", "099 99 99 99 99",
                  "9999999999", "09999999999", "(099) 9999999", "0199 99999999", "099 9999999", "(999)999-9999", "1-999-999-9999", "0999/999999"),
        None: ("2099-09-09", "09/09/1999", "19.09.2099", "1999-2009", "99.99", "9.99.999", "999-9-99-999999-9", "9999 9999", "99 999", "999 999 999", "99:99:99",
               "9999 9999 9999 9999", "9999-999999-99", "99-99", "99.999.999", "9999/99/99", "99 99 99", "999-99", "wwww(at)99", "9:99:99",
               "9999999999", "99999999", "999999", "9999 99999999", "9 999 999", "9999999999999", "20990909", "add::bad", "9::9", "99::9"),
    }
    words = "the and was for our see new old with paid made some text more".split()
    cues = {
        "email": ("mail", "e-mail:", "contact", "write to"), "ip": ("host", "server", "ip", "client"), "card": ("card", "visa", "credit card:", "carte"),
        "phone": ("call", "tel.", "phone:", "fax", "mobile", "telefon"), None: ("order", "invoice", "isbn", "version", "page", "on", "since", "total", "id"),
    }
    for _ in range(n):
        kind = rng.choice((*KINDS, None, None, None, None))
        value = card() if kind == "card" else fill(rng.choice(shapes[kind]))
        cue = rng.choice(cues[kind]) if rng.random() < 0.8 else rng.choice(words)
        yield f"{rng.choice(words)} {cue} {value} {rng.choice(words)}", kind


@dataclass(frozen=True)
class Trees:
    """Boosted trees as nested ``(feature, limit, at most, above)`` tuples, and thresholds by kind."""

    trees: list
    thresholds: dict[str, float]

    def scores(self, features: np.ndarray) -> np.ndarray:
        def value(tree, rows: np.ndarray) -> np.ndarray:
            if not isinstance(tree, tuple):
                return np.full(len(rows), tree)
            feature, limit, low, high = tree
            left, out = rows[:, feature] <= limit, np.empty(len(rows))
            out[left], out[~left] = value(low, rows[left]), value(high, rows[~left])
            return out

        return 1 / (1 + np.exp(-2 * sum(weight * value(tree, features) for weight, tree in self.trees)))


def _read_trees(text: str) -> list:
    """The trees that Spark's description of a boosted model lists."""
    lines = [line.strip() for line in text.splitlines()]
    at, trees = 0, []

    def node():
        nonlocal at
        line = lines[at]
        at += 1
        if line.startswith("Predict:"):
            return float(line.split()[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        at += 1  # the line "Else"
        return int(feature), float(limit), low, node()

    while at < len(lines):
        head = re.match(r"Tree \d+ \(weight (\S+)\):", lines[at])
        at += 1
        if head:
            trees.append((float(head[1]), node()))
    return trees


def train(spark: SparkSession, phrases: int = 4000, precision: float = 0.98) -> Trees:
    """Trees trained on ``phrases`` made-up phrases; other phrases set each kind's threshold so that
    at least ``precision`` of the spans above it are right. Always gives the same trees."""

    def rows(n: int, seed: int) -> list[tuple[Proposal, float]]:
        return [(p, float(p.kind == kind)) for text, kind in _phrases(n, seed) for p in proposals(text)]

    table = spark.createDataFrame([(Vectors.dense(p.features), y) for p, y in rows(phrases, 1)], ["features", "label"])
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(table.coalesce(1))
    trees = Trees(_read_trees(model.toDebugString), {})
    held_out = rows(phrases, 2)
    scores = trees.scores(np.array([p.features for p, _ in held_out]))
    thresholds = {}
    for kind in KINDS:
        mine = sorted(((s, y) for s, (p, y) in zip(scores, held_out) if p.kind == kind), reverse=True)
        right = np.cumsum([y for _, y in mine]) / np.arange(1, len(mine) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(mine[good[-1]][0])) if len(good) else 2.0
    return Trees(trees.trees, thresholds)


def personal_spans(text: Column, trees: Trees) -> Column:
    """A struct of ``plain`` and ``added``, arrays of ``kind, start, end`` in ``text``.

    Positions are code points from 0, ends exclusive. ``plain`` has the spans of the fixed rules;
    ``added`` those that only the trees found, of which none overlaps another span. Both are by start.
    Null and empty texts have none.
    """
    span = "array<struct<kind string, start long, end long>>"

    @F.pandas_udf(f"plain {span}, added {span}")
    def of(texts: pd.Series) -> pd.DataFrame:
        plain = [plain_spans(t or "") for t in texts]
        proposed = [(row, p) for row, t in enumerate(texts) for p in proposals(t or "")]
        added: list[list[Span]] = [[] for _ in plain]
        if proposed:
            scores = trees.scores(np.array([p.features for _, p in proposed]))
            chosen = [(s, row, p) for s, (row, p) in zip(scores, proposed) if s >= trees.thresholds[p.kind]]
            taken = [sorted((a, b) for _, a, b in spans) for spans in plain]
            for _, row, p in sorted(chosen, key=lambda c: (c[1], -c[0], c[2].start)):
                if all(b <= p.start or p.end <= a for a, b in taken[row]):
                    taken[row].append((p.start, p.end))
                    added[row].append((p.kind, p.start, p.end))
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))]
        return pd.DataFrame({"plain": [as_rows(s) for s in plain], "added": [as_rows(s) for s in added]})

    return of(text)
