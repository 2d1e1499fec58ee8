"""The filter audit against running the filters one after the other, on texts made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from dealflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_match_regular_expressions():
    rng = random.Random(1)
    signs = ["a", "b", "Z", "AB", " ", " ", "é", "你", "\n", "$", "\x1c", "x" * 70, "x" * 69 + "y"]
    texts = ["", "word", " ", *("".join(rng.choices(signs, k=n)) for n in (0, 3, 30, 500, 0, 3000))]
    raw = [t.encode() for t in texts]
    got = filter_audit.measure(np.frombuffer(b"".join(raw), "u1"), np.cumsum([0, *map(len, raw)]))
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        want = {
            "words": len(words),
            "distinct": len(set(words)),
            "capitals": len(re.findall("[A-Z]", text)),
            "points": len(text),
            "symbols": len(re.findall(r"[#$%&*|]", text)),
        }
        assert {k: v[i] for k, v in got.items()} == want


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit.Words, "hashes", lambda self: np.zeros(len(self.length), "u8"))
    text = b"ab cd ab ef cd " + b"y" * 100 + b"1 " + b"y" * 100 + b"2"
    got = filter_audit.measure(np.frombuffer(text, "u1"), np.array([0, len(text)]))
    assert got["distinct"].tolist() == [5]


def rejected_by(doc_id, text, rows):
    text = text or ""
    words = WORD.findall(text)
    fails = set()
    fails |= {"A"} if len(words) < 200 else set()
    fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
    fails |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    fails |= {"E"} if any(d < doc_id and (t or "") == text for d, t, *_ in rows) else set()
    return fails


def test_every_order_matches_running_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", "a", long, long, long + " $", "Same " * 300, "Same " * 300, long.upper(), "# " * 10, long, "é " * 200]
    rows = [(i, t, ["x", "y", None, ""][i % 4], 7) for i, t in enumerate(texts)]
    rows += [(3, long, "y", 7), (20, "w " * 90_000, "x", 7)]  # a repeated id, and a long text
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int")
    marks = [(3, 1, 0), (4, 1, 1), (6, 0, 1), (7, None, 1), (20, 1, None), (4, 0, 0), (99, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.judged(docs), labels)
    good, toxic = {d for d, q, _ in marks if q == 1}, {d for d, _, t in marks if t == 1}

    judged = [(s or "", d, rejected_by(d, t, rows)) for d, t, s, _ in rows]
    want, fallen = {}, {}
    for part in {p for p, *_ in judged}:
        own = [(d, f) for p, d, f in judged if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for k, name in enumerate(order):
                gone = [d for d, f in left if name in f]
                redundant = sum(name in f and bool(f & set(order[:k])) for _, f in own)
                left = [(d, f) for d, f in left if name not in f]
                only = sum(f == {name} for _, f in own)
                lost = [sum(d in marked for d in gone) for marked in (good, toxic)]
                want[part, order, k + 1] = [len(left), len(gone), redundant, only, *lost]
                fallen[part, name] = fallen.get((part, name), 0) + len(gone)
    for (part, order, step), row in want.items():
        row.append(fallen[part, order[step - 1]])
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == want
    assert filter_audit.audit(filter_audit.judged(docs.limit(0)), labels).count() == 0
