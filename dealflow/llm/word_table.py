"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are cut into words and dealt into blocks. A block lists its different words
and writes each text as places in that list. Spark gathers equal words of all blocks,
encodes them together, and joins the ids back to the blocks, where every text takes
them by place. Decoding takes the piece of each id in the same way.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import tokens
from dealflow.sources.tables import read_table

# A byte-level tokenizer begins a new token at a space or line break that follows a visible
# character, and at a punctuation mark that follows a letter or digit. Only characters whose
# class is the same in every version of Unicode count here. The first set has all white space
# and invisible characters; the second has Latin, Cyrillic, Japanese, Chinese and Korean letters.
BLANK = "\\x00-\\x20\\x7f-\\xa0\\u1680\\u180e\\u2000-\\u200f\\u2028-\\u202f\\u205f-\\u2064\\u3000\\ufeff"
LETTERS = "A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
# What follows is looked at first, as few places have it.
CUT = f"(?=[ \\n])(?<=[^{BLANK}])|(?=[.,\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])(?<=[{LETTERS}])"
# Bytes of text in a block; a longer text has one of its own.
BLOCK_BYTES = 32 << 20
# Words that a task encodes at a time.
RUN_WORDS = 250_000


def words_of(text: Column) -> Column:
    """The words of a text with the white space before them; joined, they are the text."""
    return F.split(F.coalesce(text, F.lit("")), CUT, -1)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of texts of about ``BLOCK_BYTES``."""
    words = batch.column("words")
    ends = np.cumsum(pc.list_value_length(words).to_numpy(False))
    size = np.cumsum(np.r_[0, pc.binary_length(words.flatten()).to_numpy(False)], dtype="i8")[ends]
    cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers with the lowest bytes of all first, then the next, as they compress better apart."""
    return values.astype("<i4").view("u1").reshape(-1, 4).T.tobytes()


def _from_planes(planes: pa.Buffer) -> np.ndarray:
    return np.frombuffer(planes, "u1").reshape(4, -1).T.copy().view("<i4").ravel()


def _packed(ids: pa.Array, places: pa.ListArray) -> bytes:
    """Documents and their places, compressed."""
    columns = [
        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        pa.array([pc.list_value_length(places).to_numpy(False)], pa.list_(pa.int32())),
        pa.array([_planes(places.flatten().to_numpy())], pa.binary()),
    ]
    part = pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "places"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(part)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: pa.Buffer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The documents of ``_packed``, where each ends in the places, and the places."""
    part = pa.ipc.open_stream(packed).read_next_batch()
    places = _from_planes(part.column("places")[0].as_buffer())
    return part.column("doc_id").flatten(), np.cumsum(part.column("n").flatten().to_numpy()), places


def number_words(docs: DataFrame, texts: bool) -> DataFrame:
    """The ``words`` of each block or, for ``texts``, packed tables of each ``doc_id`` and its ``places`` in that list.

    The number of a ``block`` is a digest of its place and list, which tells that both come from the same list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        for batch in filter(lambda b: b.num_rows, batches):
            for part in _blocks(batch):
                words = part.column("words")
                coded = words.flatten().dictionary_encode()
                listed = coded.dictionary
                letters = tokens.binary_buffers(listed.cast(pa.large_binary()))[0]
                block = int.from_bytes(blake2b(letters, digest_size=8, key=str(at).encode()).digest(), "little", signed=True)
                if texts:
                    bounds = pa.array(np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy(False))], pa.int32())
                    places = pa.ListArray.from_arrays(bounds, coded.indices)
                    runs = [(k, tokens.TEXTS) for k in range(0, len(places), tokens.TEXTS)]
                    rows = pa.array([_packed(part.column("doc_id").slice(*run), places.slice(*run)) for run in runs])
                else:
                    rows = pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(rows), pa.int64()), rows], names=["block", "texts" if texts else "words"]
                )
                at += 1

    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))
    return words.mapInArrow(run, "block bigint, " + ("texts binary" if texts else "words array<string>"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, about ``RUN_WORDS`` at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= RUN_WORDS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def encode_distinct(words: DataFrame, definition: str) -> DataFrame:
    """The ids of each ``word``. Equal words are gathered, and encoded once for each run of rows.

    A row holds many words of one ``block``: their number ``n`` and, as ``coded``, the steps from
    place to place, the numbers of ids, and the ids. ``ids_by_place`` reads them.
    """
    shared = words.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            block, place = (run.column(c).to_numpy() for c in ("block", "place"))
            order = np.lexsort((place, block))
            block, place = block[order], place[order]
            word = run.column("word").combine_chunks().dictionary_encode()
            known = pa.array(tokens.encode_words(tokens.load(shared.value), word.dictionary.to_pylist()), pa.large_binary())
            joined, at = tokens.binary_buffers(known.take(word.indices.take(pa.array(order))))
            ids, at = joined.view("<i4"), at // 4
            cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
            coded = [
                _planes(np.concatenate([np.diff(place[a:b], prepend=0), np.diff(at[a : b + 1]), ids[at[a] : at[b]]]))
                for a, b in zip(cuts[:-1], cuts[1:])
            ]
            columns = [pa.array(block[cuts[:-1]]), pa.array(np.diff(cuts), pa.int32()), pa.array(coded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "n", "coded"])

    gathered = words.repartition("word").sortWithinPartitions("word")
    return gathered.mapInArrow(encode, "block bigint, n int, coded binary")


def ids_by_place(words: pa.Table) -> pa.Array:
    """The ids of the words of one block, in the order of their places."""
    parts = [(n, _from_planes(c.as_buffer())) for n, c in zip(words.column("n").to_pylist(), words.column("coded"))]
    places = np.concatenate([np.cumsum(values[:n]) for n, values in parts])
    ends = np.cumsum(np.concatenate([values[n : 2 * n] for n, values in parts]), dtype="i8") * 4
    ids = np.concatenate([values[2 * n :] for n, values in parts])
    buffers = [None, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(places), buffers).take(pa.array(np.argsort(places)))


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else one from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(1)
def piece_table(definition: str) -> pa.Array:
    """The bytes of every id. Added tokens stand for their own text."""
    d, letters = json.loads(definition), _byte_letters()
    added = {t["id"]: t["content"].encode() for t in d["added_tokens"]}
    pieces = {i: bytes(letters[c] for c in t) for t, i in d["model"]["vocab"].items() if i not in added} | added
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs``: its token ids, and the text that they decode to.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. A NULL text counts as empty and has no ids. Repeated rows and ids
    are kept, as each row is encoded for itself. ``docs`` is read twice; the job fails if
    the rows come in another order the second time.
    """
    listed = number_words(docs, False).select("block", F.posexplode("words").alias("place", "word"))
    known = encode_distinct(listed, definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def rebuild(texts: pa.Table, words: pa.Table) -> pa.Table:
        by_place = ids_by_place(words)
        pieces, out = piece_table(shared.value), []
        for packed in texts.column("texts"):
            documents, last, places = _unpacked(packed.as_buffer())
            joined, at = tokens.binary_buffers(by_place.take(pa.array(places)))
            ids, ends = joined.view("<u4"), at[np.r_[0, last]] // 4
            text, at_byte = tokens.binary_buffers(pieces.take(pa.array(ids)))
            text_ends = at_byte[ends]
            coded = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            decoded = [text[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(text_ends[:-1], text_ends[1:])]
            out.append([documents, pa.array(coded, pa.binary()), pa.array(decoded, pa.string())])
        return pa.table([pa.chunked_array(c) for c in zip(*out)], names=["doc_id", "ids", "decoded"])

    texts = number_words(docs, True).groupBy("block")
    return texts.cogroup(known.groupBy("block")).applyInArrow(rebuild, "doc_id bigint, ids binary, decoded string")


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document, to prove that encoding loses nothing."""
    definition = tokens.tokenizer_json(tokenizer_dir, "byte_bpe_50k.json")
    coded = encode_and_decode(read_table(spark, sf_dir, "documents"), definition)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
