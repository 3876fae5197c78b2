"""Vectorized word tokenization that represents words as offsets into one buffer instead of Python strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.common.arrays import lengths_to_bounds, from_binary, concat_ranges
from footfall.llm.common.hashing import xxh64

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Regex matching any character other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def byte_class(members: bytes) -> bytes:
    """Build a 256-entry lookup table for ``in_byte_class``."""
    return bytes(value in members for value in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to the given byte class."""
    return np.frombuffer(data.tobytes().translate(table), bool)


_IS_WHITE_SPACE = byte_class(WHITE_SPACE)


class Words(NamedTuple):
    """A tokenized batch of texts, where word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``t`` contains words ``bounds[t]:bounds[t + 1]``. Its bytes, including one trailing space, are
    ``data[byte_bounds[t]:byte_bounds[t + 1]]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``length``-word n-gram within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def single_spaced(self) -> Words:
        """Return a copy with exactly one space after each word."""
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts] = 1
        edges[self.ends + 1] -= 1
        data = self.data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
        offsets = lengths_to_bounds(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return Words(
            data, offsets[:-1], offsets[1:] - 1, self.bounds, offsets[self.bounds]
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = _IS_WHITE_SPACE
) -> Words:
    """Split texts on ``separators``, a ``byte_class`` that must include the space. Null texts have no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, byte_bounds = from_binary(terminated, np.uint8)
    edges = np.flatnonzero(np.diff(in_byte_class(data, separators), prepend=True))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, byte_bounds), byte_bounds)
