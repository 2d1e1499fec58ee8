"""Best-fit packing of tokenised documents into sequences of fixed length.

Each sequence is filled greedily with the longest piece that still fits. Then
its smallest piece makes room for two waiting pieces, if those fill the gap more
tightly (best-two-fit). Pieces of equal length are interchangeable, so the whole
plan is made on the number of pieces per length: its cost depends on the length
of a sequence and not on the size of the corpus. Pieces then find their place by
their rank among the pieces of their length.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import tokens
from dealflow.llm.common import stored, with_positions
from dealflow.sources.tables import read_table

SEQUENCE = 2048
END = 0
# Words whose ids a worker keeps; about 150 MB.
REMEMBERED = 900_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

_encoders: dict[int, tokens.WordEncoder] = {}
# Words that the tokenizer takes as one run of letters in every version of Unicode.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Words that are encoded as one text.
JOINED = 200


def _words(texts: pa.Array) -> pa.Array:
    """The words of each text; a full stop or comma begins a new one, as the tokenizer never joins it to letters or digits."""
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), "([A-Za-z0-9])([.,])", r"\1 \2")
    return pc.ascii_split_whitespace(apart)


@functools.cache
def _word_ends(tokenizer) -> np.ndarray:
    """Whether each id of the vocabulary ends a word."""
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
    return ends


def _encode_joined(tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word. Those of letters only are encoded many at a time and parted after the ids that end a word."""
    plain = [i for i, w in enumerate(words) if _LETTERS.fullmatch(w)]
    joined = [" ".join([words[i] for i in plain[at : at + JOINED]]) for at in range(0, len(plain), JOINED)]
    encoded = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
    ids = np.array([i for e in encoded for i in e.ids], "<u4")
    ends = (4 * (np.flatnonzero(_word_ends(tokenizer)[ids]) + 1)).tolist()
    data, found = ids.tobytes(), [b""] * len(words)
    if len(ends) == len(plain):  # else the vocabulary marks no word ends
        for i, a, b in zip(plain, [0, *ends], ends):
            found[i] = data[a:b]
    others = [i for i, w in enumerate(words) if not found[i]]
    for i, own in zip(others, tokens.encode_words(tokenizer, [words[i] for i in others])):
        found[i] = own
    return found


def token_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE) -> DataFrame:
    """Encode the whole ``text`` of each document, end it with id 0 and cut it into pieces of at most ``size``.

    For tokenizers that drop white space and case. One row per piece: ``start``
    counts the document's ids before it. A NULL or empty text gives the piece
    that holds the end only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(hash(shared.value), tokens.WordEncoder(shared.value, REMEMBERED, _encode_joined))
        for whole in batches:
            for at in range(0, whole.num_rows, tokens.TEXTS):
                batch = whole.slice(at, tokens.TEXTS)
                ids, ends = encoder.encode(_words(batch.column("text")))
                rows = []
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(END)).astype("<u4", copy=False)
                    for k, start in enumerate(range(0, len(own), size)):
                        part = own[start : start + size]
                        rows.append((doc, k, start, len(part), zlib.crc32(part.tobytes())))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Places for the pieces of each length: ``n`` ranks from ``rank`` on go to successive sequences at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    n: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _largest_up_to(left: np.ndarray) -> np.ndarray:
    """For each size, the largest length not above it of which pieces are left (0: none)."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _best_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two waiting lengths that fill ``room`` most tightly; (0, 0) if no two fit."""
    fits = _largest_up_to(left)
    a = np.flatnonzero(left[: room + 1] > 0)
    if not len(a):
        return 0, 0
    b = fits[np.minimum(a, room - a)]
    b = np.where((b == a) & (left[a] < 2), fits[np.maximum(a - 1, 0)], b)
    total = np.where(b > 0, a + b, 0)
    best = int(total.argmax())
    return (int(a[best]), int(b[best])) if total[best] else (0, 0)


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> Plan:
    """Fill sequences of ``size`` from ``counts`` pieces per length.

    A filled sequence is repeated until one of its lengths runs out, which gives
    what filling one sequence after the other would.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    while left.any():
        waiting, inside, gap = left.copy(), [], size
        while gap and (fit := int(_largest_up_to(waiting)[gap])):
            inside.append(fit)
            waiting[fit] -= 1
            gap -= fit
        if gap and len(inside) > 1:
            smallest = inside[-1]
            a, b = _best_two(waiting, gap + smallest)
            if a + b > smallest:
                inside[-1:] = [a, b]
        lengths, uses = np.unique(inside, return_counts=True)
        times = int((left[lengths] // uses).min())
        offset = 0
        for length in inside:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        left[lengths] -= uses * times
        sequence += times
    columns = np.array(rows, np.int64).reshape(-1, 5)
    return Plan(*columns[np.lexsort((columns[:, 1], columns[:, 0]))].T)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``), and is
    read several times. Repeated rows are packed like any others.
    """
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(lengths, size)
    # Length and rank as one number; ranks stay below 2 to the 48th.
    first = (plan.length << 48) + plan.rank

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rank = rows.pop("_rank").to_numpy()
            at = np.searchsorted(first, (rows["length"].to_numpy() << 48) + rank, "right") - 1
            yield rows.assign(sequence_id=plan.sequence[at] + rank - plan.rank[at], offset=plan.offset[at])

    ranked = with_positions(pieces, sum(lengths.values()), ["length"], ["doc_id", "piece"], "_rank")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "_rank").mapInPandas(place, f"{kept}, sequence_id bigint, offset bigint")


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    definition = tokens.tokenizer_json(tokenizer_dir, "word_bpe_49k.json")
    return pack(stored(token_pieces(read_table(spark, sf_dir, "documents"), definition), "token_pieces"))
