"""Fill-in-the-middle texts against a version over plain strings, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from dealflow.llm import fill_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    signs = ["a", "Z", " ", "é", "你", "\n", "<", "P", ">", "ab" * 30]
    made = ["".join(rng.choices(signs, k=n)) for n in (1, 2, 40, 300, 300, 50_000)]
    return [None, "", "a", "has <P> in it", "<<S", "x" * 200_000, *made, *(f"plain text number {i}." for i in range(40))]


@pytest.mark.parametrize("size", [7, 64, 5_000])
def test_any_part_can_be_read_from_frames(texts, size):
    rng = random.Random(size)
    for text in texts[1:10]:
        units = UNIT.findall(text)
        frames = fill_middle.Frames(list(fill_middle.compress(text.encode(), size)))
        assert frames.n == len(units)
        for _ in range(5):
            i, j = sorted(rng.choices(range(len(units) + 1), k=2))
            part = b"".join(frames.read(frames.place(i), frames.place(j)))
            assert part.decode() == "".join(units[i:j])


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    i, j = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_training_texts_and_their_restoration(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, "no id", "x")], "doc_id long, text string, frames string")
    frames = fill_middle.framed(docs)
    want = sorted([expected(i, t) for i, t, _ in [*rows, rows[-1], (None, "no id", "")]], key=str)
    assert {form for _, form, *_ in want} == {"plain", "psm", "spm"}
    made = fill_middle.training_texts(frames).drop("doc_id").collect()
    assert sorted(map(tuple, made), key=str) == want

    digests = {r.doc_id: r for r in fill_middle.training_digests(frames).collect()}
    for i, text in enumerate(texts):
        assert digests[i].output_sha256 == hashlib.sha256(expected(i, text)[-1].encode()).hexdigest()
        assert digests[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert fill_middle.training_digests(fill_middle.framed(docs.limit(0))).count() == 0


def test_shares_of_the_forms_can_be_set(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id long, text string")
    made = fill_middle.training_texts(fill_middle.framed(docs), plain=0, suffix_first=100)
    assert {r.form for r in made.collect()} == {"spm"}
