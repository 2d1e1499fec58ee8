"""Token ids of many texts, by way of their words.

A text is cut where the tokenizer's own rules always begin a new token, so the
ids of a text are those of its words in order. Each different word of a batch
is encoded once, and Arrow's ``take`` puts the ids back in text order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts that are encoded at a time, to bound the memory of a worker.
TEXTS = 2_000

_tokenizers: dict[int, object] = {}


def tokenizer_json(folder: str | None, name: str) -> str:
    """The definition ``name`` of a tokenizer; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load(definition: str):
    """The tokenizer of ``definition``, without truncation and padding; built once per worker."""
    key = hash(definition)
    if key not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _tokenizers[key] = tokenizer
    return _tokenizers[key]


def encode_words(tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [np.array(e.ids, "<u4").tobytes() for e in encoded]


class WordEncoder:
    """Encodes lists of words and remembers up to ``remember`` of them between batches.

    Words beyond that are encoded anew in each batch. ``encode_new`` gives the ids of words as ``encode_words`` does.
    """

    def __init__(self, definition: str, remember: int, encode_new: Callable = encode_words):
        self.tokenizer = load(definition)
        self.known: dict[str, bytes] = {}
        self.remember = remember
        self.encode_new = encode_new

    def _ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = [words[i] for i in missing]
            fresh = self.encode_new(self.tokenizer, new)
            for i, ids in zip(missing, fresh):
                found[i] = ids
            room = self.remember - len(self.known)
            if room > 0:
                self.known.update(zip(new[:room], fresh))
        return found

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (lists of words) in one array, and the offsets of the texts in it."""
        flat = texts.flatten()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(texts).fill_null(0).to_numpy(False))]).astype("i8")
        if not len(flat):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, "i8")
        coded = pc.dictionary_encode(flat)
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.large_binary())
        data, offsets = binary_buffers(ids.take(coded.indices))
        return data.view("<u4"), offsets[bounds] // 4


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a large binary array, and the offsets of its values in them."""
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, "i8")[values.offset : values.offset + len(values) + 1]
    joined = np.frombuffer(data, "u1") if data is not None else np.zeros(0, "u1")
    return joined[at[0] : at[-1]], at - at[0]
