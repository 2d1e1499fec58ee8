"""Fill-in-the-middle training texts: a document with its middle moved to the end.

A model that learns from such texts can fill gaps. A text is cut at two places
drawn from its id and becomes ``<P>prefix<S>suffix<M>middle`` or
``<S>suffix<P>prefix<M>middle``; some stay plain.

Texts are kept as seekable compressed frames: independent zstandard frames with
the number of units before each. To find the place of a cut, only the frame that
holds it is decompressed; to write a part or to digest it, its frames are
decompressed one after the other. So the frames of a corpus are made once and
serve any number of runs with other seeds, and no part of a long text has to be
expanded as a whole.

A unit is a run of ASCII letters or any other single character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.common import stored
from dealflow.sources.tables import read_table

MARKS = (b"<P>", b"<S>", b"<M>")
# Bytes of text in a frame, about.
FRAME = 32 << 10
# Documents that a worker holds at a time.
ROWS = 500

FRAMES_SCHEMA = "doc_id long, marked boolean, frames array<struct<unit: long, units: long, data: binary>>"
CUT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long"

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_POINT = (_BYTES & 0xC0) != 0x80

_packer = zstandard.ZstdCompressor(level=3)
_reader = zstandard.ZstdDecompressor()


def _units(data: bytes, after_letter: bool) -> np.ndarray:
    """Whether each byte begins a unit; ``after_letter`` tells whether a letter precedes ``data``."""
    raw = np.frombuffer(data, "u1")
    letter = _LETTER[raw]
    begins = _POINT[raw]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    if after_letter and len(raw) and letter[0]:
        begins[0] = False
    return begins


def compress(text: bytes, frame: int = FRAME) -> Iterator[tuple[int, int, bytes]]:
    """Frames of ``text``: the units that begin before the frame, those that begin in it, and its compressed bytes."""
    unit, at = 0, 0
    while at < len(text):
        end = min(at + frame, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:  # not within a character
            end += 1
        data = text[at:end]
        units = int(np.count_nonzero(_units(data, at > 0 and bool(_LETTER[text[at - 1]]))))
        yield unit, units, _packer.compress(data)
        unit, at = unit + units, end


class Frames:
    """Reads a compressed text from any unit on."""

    def __init__(self, frames: list[tuple[int, int, bytes]]):
        self.frames = frames
        self.n = frames[-1][0] + frames[-1][1] if frames else 0

    def place(self, unit: int) -> tuple[int, int]:
        """Frame and byte in it where ``unit`` begins; the end of the text for the number of units."""
        if unit >= self.n:
            return len(self.frames), 0
        k = int(np.searchsorted([f[0] for f in self.frames], unit, "right")) - 1
        first, units, data = self.frames[k]
        begins = np.flatnonzero(_units(_reader.decompress(data), False))
        # A run of letters that goes on from the frame before begins no unit here.
        return k, int(begins[len(begins) - units + unit - first])

    def read(self, start: tuple[int, int], stop: tuple[int, int]) -> Iterator[bytes]:
        """The bytes between two places, frame by frame."""
        for k in range(start[0], min(stop[0] + 1, len(self.frames))):
            if k == stop[0] and stop[1] == 0:
                return
            data = _reader.decompress(self.frames[k][2])
            yield data[start[1] if k == start[0] else 0 : stop[1] if k == stop[0] else len(data)]


@dataclass(frozen=True)
class Cut:
    """Form of a document and the units after which its prefix and its middle end."""

    form: str
    first: int
    second: int


def choose(doc_id: int | None, n: int, marked: bool, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> Cut:
    """Draw the form and the cuts of a document of ``n`` units from its id.

    ``plain`` percent of the texts stay as they are; so do empty ones and those
    that hold a mark themselves, as they could not be restored.
    ``suffix_first`` percent of the others begin with the suffix.
    """
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    a, b, c, d = (int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))
    if n == 0 or marked or c % 100 >= 100 - plain:
        return Cut("plain", 0, 0)
    first, second = sorted((a % (n + 1), b % (n + 1)))
    return Cut("spm" if d % 100 < suffix_first else "psm", first, second)


def arrange(text: Frames, cut: Cut) -> Iterator[bytes]:
    """The training text, piece by piece."""
    start, end = (0, 0), (len(text.frames), 0)
    if cut.form == "plain":
        yield from text.read(start, end)
        return
    first, second = text.place(cut.first), text.place(cut.second)
    parts = {b"<P>": (start, first), b"<S>": (second, end), b"<M>": (first, second)}
    for mark in MARKS if cut.form == "psm" else (b"<S>", b"<P>", b"<M>"):
        yield mark
        yield from text.read(*parts[mark])


def restore(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text from a training text and its form, piece by piece.

    The training text is framed anew while its marks are looked for, as its parts
    have to be read in another order than they come.
    """
    if form == "plain":
        yield from output
        return
    found: dict[bytes, int] = {}
    seen, tail = 0, b""

    def searched() -> Iterator[bytes]:
        nonlocal seen, tail
        for piece in output:
            window = tail + piece
            for mark in MARKS:
                if mark not in found and (at := window.find(mark)) >= 0:
                    found[mark] = seen - len(tail) + at
            seen, tail = seen + len(piece), window[-2:]
            yield piece

    pieces, starts, at = [], [], 0
    for piece in searched():
        starts.append(at)
        pieces.append(_packer.compress(piece) if piece else b"")
        at += len(piece)
    ends = {mark: min([x for x in found.values() if x > found[mark]], default=at) for mark in MARKS}
    for mark in (b"<P>", b"<M>", b"<S>"):
        low, high = found[mark] + len(mark), ends[mark]
        for start, data in zip(starts, pieces):
            if data and start < high:
                piece = _reader.decompress(data)
                if start + len(piece) > low:
                    yield piece[max(low - start, 0) : high - start]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), ROWS):
            yield batch.slice(i, ROWS)


def _frame_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frame = pa.struct([("unit", pa.int64()), ("units", pa.int64()), ("data", pa.binary())])
    schema = pa.schema([("doc_id", pa.int64()), ("marked", pa.bool_()), ("frames", pa.list_(frame))])
    for batch in _few(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            data = text.as_py() or b""
            frames = [{"unit": u, "units": n, "data": d} for u, n, d in compress(data)]
            rows.append({"doc_id": doc_id, "marked": any(m in data for m in MARKS), "frames": frames})
        yield pa.RecordBatch.from_pylist(rows, schema)


def framed(docs: DataFrame) -> DataFrame:
    """Every text as compressed frames, with whether it holds one of the marks. A NULL text is an empty one."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_frame_texts, FRAMES_SCHEMA)


def _chars(pieces: Iterable[bytes]) -> int:
    return sum(int(np.count_nonzero(_POINT[np.frombuffer(p, "u1")])) for p in pieces)


def _cut(batches: Iterator[pa.RecordBatch], texts: bool, options: dict) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        rows = []
        for row in batch.to_pylist():
            text = Frames([(f["unit"], f["units"], f["data"]) for f in row["frames"]])
            cut = choose(row["doc_id"], text.n, row["marked"], **options)
            out = {"doc_id": row["doc_id"], "n": text.n, "form": cut.form, "prefix_chars": None, "middle_chars": None}
            if cut.form != "plain":
                first, second = text.place(cut.first), text.place(cut.second)
                out["prefix_chars"] = _chars(text.read((0, 0), first))
                out["middle_chars"] = _chars(text.read(first, second))
            if texts:
                out["output"] = b"".join(arrange(text, cut)).decode()
            else:
                output, restored = hashlib.sha256(), hashlib.sha256()
                for piece in arrange(text, cut):
                    output.update(piece)
                for piece in restore(arrange(text, cut), cut.form):
                    restored.update(piece)
                out["output_sha256"], out["restored_sha256"] = output.hexdigest(), restored.hexdigest()
            rows.append(out)
        whole = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
        whole += [("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
        whole += [(c, pa.string()) for c in (["output"] if texts else ["output_sha256", "restored_sha256"])]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(whole))


def training_texts(frames: DataFrame, **options: int) -> DataFrame:
    """The training text of every document as ``output``, with its form and where it was cut.

    ``options`` are those of ``choose``. Repeated rows give repeated results.
    """
    return frames.mapInArrow(lambda b: _cut(b, True, options), f"{CUT_SCHEMA}, output string")


def training_digests(frames: DataFrame, **options: int) -> DataFrame:
    """Digests of every training text and of the original restored from it, to prove that no text was damaged."""
    columns = f"{CUT_SCHEMA}, output_sha256 string, restored_sha256 string"
    return frames.mapInArrow(lambda b: _cut(b, False, options), columns)


def filled_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut every document for fill-in-the-middle training and digest the result and its restoration."""
    frames = stored(framed(read_table(spark, sf_dir, "documents")), "text_frames")
    return training_digests(frames)
