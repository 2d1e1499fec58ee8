"""Main text of pages: exact marginals, held-out accuracy, and odd markup. All pages here are made up."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from dealflow.llm import page_text


@pytest.fixture(scope="module")
def model():
    return page_text.learn()


def test_messages_give_exact_marginals():
    parent = [-1, 0, 0, 1, 1, 4]
    page = page_text.Page(parent, [[]] * 6, [[]] * 6, [None, None, "a", "b", None, "c"], [0] * 6)
    rng = np.random.default_rng(0)
    score, agree = rng.normal(size=6), rng.normal(size=(2, 2, 2))
    odds, edges = page_text.Forest([page]).marginals(score, agree)
    kinds = [int(t is not None) for t in page.text]
    total, ones, pairs = 0.0, np.zeros(6), np.zeros((2, 2, 2))
    for labels in product((0, 1), repeat=6):
        weight = sum(s * x for s, x in zip(score, labels))
        steps = [(kinds[i], labels[parent[i]], labels[i]) for i in range(1, 6)]
        weight = np.exp(weight + sum(agree[s] for s in steps))
        total += weight
        ones += weight * np.array(labels)
        for s in steps:
            pairs[s] += weight
    assert np.allclose(1 / (1 + np.exp(-odds)), ones / total)
    assert np.allclose(edges, pairs / total)


def wrong_share(model, pages, words):
    """Share of the characters on the pages that are judged against their label."""
    wrong = total = 0
    for html in pages:
        page = page_text.parse(html, words)
        odds, _ = page_text.Forest([page]).marginals(np.array(model.score(page)), model.agree)
        for text, label, x in zip(page.text, page.label, odds):
            total += len(text or "")
            wrong += len(text or "") * ((x > 0) != label)
    return wrong / total


def test_held_out_pages(model):
    composed = page_text.labelled_layouts(150, seed=7)[-150:]
    assert wrong_share(model, composed, words=True) < 0.01
    assert wrong_share(model, composed, words=False) < 0.1
    # Layouts that the model has not seen at all, nor parts of them.
    whole = page_text.labelled_layouts(0)
    known = page_text.fit([page_text.parse(p) for p in [*whole[::2], *page_text.labelled_layouts(150)[-150:]]])
    assert wrong_share(known, whole[1::2], words=True) < 0.15


def test_markup(model):
    text = "A first sentence, long enough to be read. And a second one follows it, as in any article."
    article = f"<ARTICLE class=post><h1>Caf&eacute; &amp; more</h1><p>{text}<P>One<br>two  <b>th</b>ree &lt;x&gt;<!-- <p>no --></article>"
    noise = "<script>var a = '</p><p>code';</script><nav><a href='/a'>Home</a></nav><div class='cookie'>We use cookies.</div>"
    want = f"Café & more {text} One two three <x>"
    assert model.main_texts([noise + article + "<footer>&copy; A company", None, ""]) == [want, "", ""]
    table = f"<table><tr><td>{text}<td>{text}<tr><td>{text}</table>"
    assert model.main_texts([f"<article><p>{text}</p>{table}</article>"]) == [" ".join([text] * 4)]
    for broken in ("<", "<a", "<p title=\"x>y", "</", "<!", "<!--", "<div" * 1000, "&#0;&#xFFFFFFFF;", "<p>" * 3000):
        model.main_texts([broken])


def test_pages_of_a_table(spark, model):
    text = "Some words of an article, which go on for a while and then come to an end. " * 3
    html = f"<nav><a href='/'>Start</a></nav><article><h1>Title</h1><p>{text}</p></article><footer>End</footer>"
    long = html.replace("</p>", "</p>" + f"<p>{text}</p>" * 3000)
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, "x"), (3, "v", "", "x"), (None, "w", long, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = page_text.main_text(pages, model).collect()
    want = " ".join(f"Title {text}".split())
    whole = " ".join(f"Title {text * 3001}".split())
    expected = [(1, "u", want), (1, "u", want), (2, None, ""), (3, "v", ""), (None, "w", whole)]
    assert sorted(map(tuple, got), key=str) == sorted([(*r, len(r[2])) for r in expected], key=str)
    assert page_text.main_text(pages.limit(0), model).count() == 0


def test_given_pages_yield_their_articles(spark, sf0001):
    rows = page_text.page_texts(spark, sf0001).join(spark.read.parquet(f"{sf0001}/pages.parquet"), "page_id").collect()
    assert rows
    for r in rows:
        inside = r.html.split("<article>")[1].split("</article>")[0]
        assert r.text == " ".join(t for t in page_text.parse(f"<article>{inside}").text if t)
