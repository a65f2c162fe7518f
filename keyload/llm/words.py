"""Vectorized word tokenization of Arrow text arrays, without creating a Python object per word."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from keyload.llm.arrays import offsets_to_parent_indices

SEPARATOR_CLASS = 0


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or ``SEPARATOR_CLASS`` if none matches."""
    indexed_patterns = list(enumerate(patterns, start=1))
    return bytes(
        next(
            (n for n, pattern in indexed_patterns if re.match(pattern, bytes([byte]))),
            SEPARATOR_CLASS,
        )
        for byte in range(256)
    )


def texts_to_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`texts_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts:
    """The words in a batch of texts, in order. A word is a maximal run of bytes of one non-separator class.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]``.
    All non-ASCII bytes must share a class so that multi-byte characters are never split.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, class_table: bytes):
        self.data, self.text_offsets = texts_to_buffers(texts)
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.text_offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(byte_classes[self._cuts[:-1]] != SEPARATOR_CLASS)
        self.starts, self.ends = self._cuts[self._runs], self._cuts[self._runs + 1]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    def strings(self) -> pa.Array:
        return (
            buffers_to_binary_array(self.data, self._cuts)
            .take(self._runs)
            .view(pa.string())
        )

    def hashes(self) -> np.ndarray:
        vocabulary, codes = distinct(self.strings())
        return hash_strings(vocabulary)[codes]

    def spans(
        self, start_word: np.ndarray, stop_word: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the ``start`` and ``end`` code point offsets of each range ``[start_word, stop_word)`` in its text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self.text_offsets[self.owners[start_word]],
                self.starts[start_word],
                self.ends[stop_word - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return {"start": start - text_start, "end": end - text_start}
