"""How text filters interact: what each one removes, by the order in which they run.

A filter that runs late looks harmless, because earlier ones already took what it
rejects. The audit tells for every order of five filters what each step removes,
how much of that other filters reject too, and which good texts it costs.

One pass over the UTF-8 bytes of a text measures it. A finite-state transducer
reads a byte, moves to the state *outside* or *inside* a word, and emits marks:
word begins, capital, code point, symbol. Its state depends on the last byte
alone, so the steps of all bytes are looked up in its tables at once. Each word
found goes into a hash table that compares the bytes of equal hashes, so the
count of different words is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.common import stored
from dealflow.sources.tables import read_table

# Filters: few words, repeated words, capitals, symbols, copies of an earlier text.
FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}

BEGIN, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8

_BYTES = np.arange(256)
_GAP = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
# State after a byte: 0 outside, 1 inside a word.
NEXT = (~_GAP).astype("u1")
# Marks that a byte emits, by the state before it.
EMIT = np.zeros((2, 256), "u1")
EMIT[0, ~_GAP] |= BEGIN
EMIT[:, (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))] |= CAPITAL
EMIT[:, (_BYTES & 0xC0) != 0x80] |= POINT
EMIT[:, list(b"#$%&*|")] |= SYMBOL

# Bytes of text that are measured at a time; a longer text is measured by itself.
CHUNK = 4 << 20
# Bytes of a word that are hashed and compared eight at a time; the rest of a longer word goes through ``hashlib``.
LANES = 64

_LOW = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], "u8")


class Words:
    """Words as spans of a byte array, with hashes and exact comparison."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.start, self.length = start, length
        self.data = np.concatenate([data, np.zeros(8, "u1")])
        # The eight bytes from every position on, as one number each.
        self.eight = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))
        self.rest = {
            int(i): hashlib.blake2b(self.data[start[i] + LANES : start[i] + length[i]], digest_size=16).digest()
            for i in np.flatnonzero(length > LANES)
        }

    def lane(self, words: np.ndarray, k: int) -> np.ndarray:
        return self.eight[self.start[words] + k] & _LOW[np.minimum(self.length[words] - k, 8)]

    def hashes(self) -> np.ndarray:
        h = self.length.astype("u8")
        words = np.arange(len(h))
        for k in range(0, LANES, 8):
            words = words[self.length[words] > k]
            if not len(words):
                break
            x = (h[words] ^ self.lane(words, k)) * np.uint64(0x9E3779B97F4A7C15)
            h[words] = x ^ (x >> np.uint64(29))
        for i, digest in self.rest.items():
            h[i] ^= np.frombuffer(digest, "<u8")[0]
        return h

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words ``a[i]`` and ``b[i]`` have the same bytes."""
        same = self.length[a] == self.length[b]
        for k in range(0, LANES, 8):
            at = np.flatnonzero(same & (self.length[a] > k))
            if not len(at):
                break
            same[at] = self.lane(a[at], k) == self.lane(b[at], k)
        if self.rest:
            for i in np.flatnonzero(same & (self.length[a] > LANES)):
                same[i] = self.rest[int(a[i])] == self.rest[int(b[i])]
        return same


def distinct_words(words: Words, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of different words of each text; ``text`` numbers the text of every word.

    All words enter one open hash table at once. Of those that meet at a free
    place one gets it; a word that finds itself there is a repeat, and one that
    finds another word moves on to the next place.
    """
    size = 1 << max(4, int(2 * len(text)).bit_length())
    table = np.full(size, -1, "i8")
    place = words.hashes() ^ (text.astype("u8") * np.uint64(0xC2B2AE3D27D4EB4F))
    place = ((place ^ (place >> np.uint64(32))) & np.uint64(size - 1)).astype("i8")
    new = np.zeros(len(text), bool)
    left = np.arange(len(text))
    while len(left):
        at = place[left]
        free = table[at] < 0
        table[at[free]] = left[free]
        holder = table[at]
        new[left[holder == left]] = True
        settled = (text[holder] == text[left]) & words.equal(holder, left)
        left = left[~settled]
        place[left] = (place[left] + 1) & (size - 1)
    return np.bincount(text[new], minlength=texts)


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Words, different words, capitals, code points and symbols of the texts ``data[bounds[i]:bounds[i + 1]]``."""
    texts = len(bounds) - 1
    out = {name: np.zeros(texts, "i8") for name in ("words", "distinct", "capitals", "points", "symbols")}
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    first = bounds[filled]
    state = NEXT[data]
    before = np.concatenate([np.zeros(1, "u1"), state[:-1]])
    before[first] = 0
    marks = EMIT[before, data]
    for name, mark in (("words", BEGIN), ("capitals", CAPITAL), ("points", POINT), ("symbols", SYMBOL)):
        out[name][filled] = np.add.reduceat(marks & mark != 0, first, dtype="i8")
    start = np.flatnonzero(marks & BEGIN)
    if len(start):
        length = np.add.reduceat(state, start, dtype="i8")
        out["distinct"] = distinct_words(Words(data, start, length), np.repeat(np.arange(texts), out["words"]), texts)
    return out


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of ``texts`` and the bounds of each in them."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, "i8" if pa.types.is_large_string(texts.type) else "i4")
    at = at[texts.offset : texts.offset + len(texts) + 1].astype("i8")
    joined = np.frombuffer(data, "u1") if data is not None else np.zeros(0, "u1")
    return joined[at[0] : at[-1]], at - at[0]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _bytes(pc.fill_null(batch["text"], ""))
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + CHUNK, "right")) - 1)
            part, own = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
            m = measure(part, own)
            failed = BIT["A"] * (m["words"] < 200)
            failed |= BIT["B"] * (100 * m["distinct"] < 50 * m["words"])
            failed |= BIT["C"] * (100 * m["capitals"] > 2 * m["points"])
            failed |= BIT["D"] * (m["symbols"] > 0)
            digests = [hashlib.blake2b(part[a:b], digest_size=16).digest() for a, b in zip(own, own[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(i, j - i),
                    pc.fill_null(batch["part"].slice(i, j - i), ""),
                    pa.array(digests, pa.binary()),
                    pa.array(failed, pa.int32()),
                ],
                ["doc_id", "part", "digest", "failed"],
            )
            i = j


def judged(docs: DataFrame, part: str = "source") -> DataFrame:
    """Per row of ``docs``: ``doc_id, part`` and ``failed``, the sum of ``BIT`` over the filters that reject it.

    A NULL text is judged as an empty one, a NULL ``part`` is the empty string.
    Of equal texts the row with the smallest ``doc_id`` passes filter E, with all
    its repetitions; so do rows without a ``doc_id``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col(part).cast("string").alias("part"), "text")
    own = stored(rows.mapInArrow(_judge, "doc_id long, part string, digest binary, failed int"), "judged_texts")
    # A group of copies may hold any share of the rows; keyed by text and id they spread evenly.
    first = own.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marked = own.join(first.withColumn("_first", F.lit(True)), ["digest", "doc_id"], "left")
    copy = F.col("doc_id").isNotNull() & F.col("_first").isNull()
    return marked.select("doc_id", "part", (F.col("failed") + F.when(copy, BIT["E"]).otherwise(0)).alias("failed"))


def _steps() -> Column:
    """All orders of the filters, step by step: the filter's bit and those of the filters before it."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        for k, name in enumerate(order):
            earlier = sum(BIT[f] for f in order[:k])
            rows.append(f"named_struct('filter_order', '{order}', 'step', {k + 1}, 'own', {BIT[name]}, 'earlier', {earlier})")
    return F.expr(f"array({', '.join(rows)})")


def audit(rejected: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters keeps and removes, per ``part``.

    ``rejected`` is the result of ``judged``. ``labels`` has ``doc_id, quality, toxic``;
    a text is good or toxic if any of its labels says so, and neither without one.
    ``shapley`` adds up what the step's filter removes over all orders.
    """
    known = labels.groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")
    )
    counted = (
        rejected.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
        .na.fill(0)
    )
    # At most one entry for every set of filters.
    sets = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))

    def total(value: str, where: str) -> Column:
        return F.expr(f"aggregate(filter(sets, s -> {where}), 0L, (a, s) -> a + {value})")

    fails, before = "s.failed & own != 0", "s.failed & earlier != 0"
    removed = f"{fails} AND NOT ({before})"
    # A text that k filters reject falls to each of them in one of k orders.
    turns = len(list(permutations(FILTERS)))
    return (
        sets.select("part", "sets", F.explode(_steps()).alias("s"))
        .select("part", "sets", "s.*")
        .select(
            "part",
            "filter_order",
            "step",
            total("s.n", f"NOT ({fails}) AND NOT ({before})").alias("kept"),
            total("s.n", removed).alias("removed"),
            total("s.n", f"{fails} AND {before}").alias("redundant"),
            total("s.n", "s.failed = own").alias("unique_fails"),
            total("s.good", removed).alias("good_lost"),
            total("s.toxic", removed).alias("toxic_lost"),
            total(f"s.n * {turns} div bit_count(s.failed)", fails).alias("shapley"),
        )
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five filters act on each other over all documents of a source, for every order of them."""
    docs = read_table(spark, sf_dir, "documents")
    return audit(judged(docs), read_table(spark, sf_dir, "labels"))
