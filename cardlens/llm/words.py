"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP, _WORD, _PUNCTUATION = range(3)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` occupies ``bounds[i]:bounds[i + 1]``.

    ``punctuation`` holds the sorted indices of the words that are runs of punctuation.
    """

    values: pa.Array
    bounds: np.ndarray
    punctuation: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _text_starts: np.ndarray

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based vocabulary index, or 0 for out-of-vocabulary words."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1

    def byte_ranges(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word within the given text."""
        word_slice = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return (
            self._starts[word_slice] - self._text_starts[text_idx],
            self._ends[word_slice] - self._text_starts[text_idx],
        )


def split_words(texts: Sequence[bytes], verbatim: bool = False) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.

    With ``verbatim``, case is preserved and each run of other visible characters also counts as a word.
    """
    class_table = bytes(_classify_byte(byte, verbatim) for byte in range(256))
    joined = b" ".join([b"", *(texts if verbatim else map(bytes.lower, texts)), b""])
    byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries] != _GAP)
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]

    word_bytes = joined.translate(
        None, bytes(byte for byte in range(256) if class_table[byte] == _GAP)
    )
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    values = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    punctuation = np.flatnonzero(byte_classes[starts] == _PUNCTUATION)
    return Words(
        values,
        np.searchsorted(starts, text_starts),
        punctuation,
        starts,
        ends,
        text_starts,
    )


def _classify_byte(byte: int, keep_punctuation: bool) -> int:
    if byte >= 0x80 or chr(byte).isalnum():
        return _WORD
    return _PUNCTUATION if keep_punctuation and 0x20 < byte < 0x7F else _GAP
