"""Removal of passages that repeat across documents, exact to the word.

A passage is repeated if some run of ``RUN_WORDS`` words in it also stands in
another document, or earlier in its own, wherever it was pasted. Words are compared
without regard to case and spacing. The document with the smallest id keeps a
repeated run.

Comparing every run of a corpus would take one row per word. So the search has two steps:

1. Each run chooses the smallest hash of the shorter runs inside it. Equal runs
   choose equally, and neighbours mostly choose the same, so that few hashes remain.
2. Only runs whose choice also stands in another document are compared, each of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.common import stored
from dealflow.sources.tables import read_table

# Fewest words of a passage that is removed.
RUN_WORDS = 20
# Thai to Khmer, kana and Chinese characters: no spaces part their words, so each character counts as one.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
# Texts whose words are hashed together.
TEXTS = 200

_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The hashed words of each text, in order."""
    from xxhash import xxh3_64_intdigest

    words, counts = [], []
    for text in texts:
        low = (text or "").lower()
        own = WORD.findall(low) if not low.isascii() and ANY_UNSPACED.search(low) else low.split()
        words += own
        counts.append(len(own))
    codes, different = pd.factorize(np.array(words, dtype=object))
    hashes = np.array([xxh3_64_intdigest(w) for w in different], np.uint64)[codes]
    ends = np.cumsum(counts).tolist()
    return [hashes[end - n : end] for end, n in zip(ends, counts)]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _ODD + words[k : k + n]
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def chosen_runs(words: np.ndarray, run_words: int = RUN_WORDS) -> np.ndarray:
    """For every ``run_words`` words in a row, the smallest hash of the shorter runs inside."""
    size = (run_words + 1) // 2
    short, n = run_hashes(words, size), max(0, len(words) - run_words + 1)
    least = short[:n]
    for k in range(1, run_words - size + 1):
        least = np.minimum(least, short[k : k + n])
    return least


def possible_repeats(words: np.ndarray, shared: np.ndarray, run_words: int = RUN_WORDS) -> np.ndarray:
    """Hashes of the runs of ``run_words`` words whose chosen short run is in ``shared``."""
    return run_hashes(words, run_words)[np.isin(chosen_runs(words, run_words), shared)]


def repeated_spans(
    text: str, words: np.ndarray, elsewhere: np.ndarray, run_words: int = RUN_WORDS
) -> list[tuple[int, int]]:
    """Spans of ``text`` to remove: words of runs that stand in ``elsewhere`` or earlier in the text."""
    runs = run_hashes(words, run_words)
    again = np.ones(len(runs), bool)
    again[np.unique(runs, return_index=True)[1]] = False
    at = np.flatnonzero(again | np.isin(runs, elsewhere))
    if not len(at):
        return []
    steps = np.zeros(len(words) + 1, np.int64)
    steps[at] += 1
    steps[at + run_words] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[a][0], places[b - 1][1]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _digests(docs: DataFrame, find: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``digest`` and ``doc_id``, once for each different hash that ``find`` gives for a text and its ``_shared``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                shared = [_hashes(x.values) for x in batch.column("_shared")]
                words = word_hashes(batch.column("text").to_pylist())
                found = [np.unique(find(w, s)) for w, s in zip(words, shared)]
                columns = [
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.repeat(ids, [len(x) for x in found]), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", "doc_id"])

    found = docs.filter("doc_id IS NOT NULL").select("doc_id", "text", "_shared")
    return stored(found.mapInArrow(read, "digest bigint, doc_id bigint"), "repeat_digests")


def _hashes(values: pa.Array | np.ndarray | None) -> np.ndarray:
    return np.zeros(0, np.uint64) if values is None else np.asarray(values, np.int64).view(np.uint64)


def _shared(found: DataFrame, keeper_too: bool) -> DataFrame:
    """Per document, the digests that another one has too; without ``keeper_too``, one with a smaller id."""
    ids = found.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    both = found.join(ids.filter("keeper < last").select("digest", "keeper"), "digest")
    return (both if keeper_too else both.filter("doc_id > keeper")).groupBy("doc_id").agg(
        F.collect_set("digest").alias("_shared")
    )


def remove_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the cuts as ``removed``.

    ``removed`` lists start and end of each cut in characters of the original
    text. Every row stays, also one that loses its whole text. Texts of rows
    with equal ``doc_id`` do not count as repeats of each other; a NULL text
    stays NULL.
    """
    every = docs.withColumn("_shared", F.lit(None).cast("array<bigint>"))
    short = _digests(every, lambda words, _: chosen_runs(words, run_words))
    suspects = docs.select("doc_id", "text").join(_shared(short, keeper_too=True), "doc_id")
    long = _digests(suspects, lambda words, shared: possible_repeats(words, shared, run_words))

    @F.pandas_udf("text string, removed array<struct<start: int, end: int>>")
    def cut(texts: pd.Series, elsewhere: pd.Series) -> pd.DataFrame:
        left, removed = [], []
        for start in range(0, len(texts), TEXTS):
            some = texts.iloc[start : start + TEXTS].tolist()
            for text, words, known in zip(some, word_hashes(some), elsewhere.iloc[start : start + TEXTS]):
                spans = repeated_spans(text, words, _hashes(known), run_words)
                parts, at = [], 0
                for a, b in spans:
                    parts.append(text[at:a])
                    at = b
                left.append("".join([*parts, text[at:]]) if spans else text)
                removed.append([{"start": a, "end": b} for a, b in spans])
        return pd.DataFrame({"text": pd.Series(left, dtype=object), "removed": pd.Series(removed, dtype=object)})

    columns = [c for c in docs.columns if c not in ("text", "removed")]
    joined = docs.select(*columns, "text").join(_shared(long, keeper_too=False), "doc_id", "left")
    return joined.withColumn("_cut", cut("text", "_shared")).select(*columns, "_cut.text", "_cut.removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds too."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "removed")
