"""The whole way from documents to sequences, on texts made up here."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_decisions_of_each_stage_take_effect(spark, scratch):
    passage, text = prose(500, 60), prose(1, 400)
    words = text.split(" ")
    texts = {
        1: text,
        2: text,  # an exact copy
        3: " ".join([*words[:200], "changed", *words[201:]]),  # a near copy
        4: prose(4, 300) + " " + passage,
        5: prose(5, 300) + " " + passage + " " + prose(6, 200),
        6: "buy ### now " * 100,
        7: None,
        8: "",
        9: prose(9, 3_000),
    }
    rows = [(i, t, "en", len(t or ""), "own") for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, n_chars bigint, removed string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, scratch)
        assert docs.schema == before.schema
        kept.append({r.doc_id: r for r in docs.collect()})
    good, single, cut = kept
    assert set(good) == {1, 2, 3, 4, 5, 9}
    assert set(single) == set(cut) == {1, 4, 5, 9}
    assert passage in cut[4].text and passage not in cut[5].text
    assert all(r.n_chars == len(r.text) and r.removed == "own" for r in cut.values())

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {1, 4, 5, 9}
    assert max(p.offset + p.length for p in pieces) <= 2048

    nothing = f"{scratch}/nothing"
    spark.createDataFrame([], schema).write.parquet(f"{nothing}/documents.parquet")
    assert corpus_pipeline.run(spark, nothing).count() == 0
