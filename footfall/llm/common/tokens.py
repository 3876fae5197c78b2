"""Tokenization with a ``tokenizers`` file, using a per-worker cache to avoid re-encoding repeated words."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.common.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    to_binary,
)
from footfall.llm.common.hashing import xxh64
from footfall.llm.common.words import byte_class, in_byte_class

_CACHE_SLOTS = 1 << 21
_CACHED_IDS = 1 << 23

_LETTER = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)))
_BREAK = byte_class(b" \n")
_MARKS = b".,;:!?#$%&*"

# The separator between words batched into one text, and the pattern for chunks that split cleanly from it on both sides.
_DIVIDER = b" 0"
_WHOLE_WORD = r"^[ \n][^0]*[\pL\pP]$"
_WORDS_PER_TEXT = 256

# Whitespace, punctuation and scripts that reveal whether a tokenizer uses context across word boundaries.
_PROBE = "It's a  test,\n\nnot. e.g.: 1.5 x!!\n  y \n z\u00a0 é \u0301 ΟΔΟΣ. 東京\u3000 in the\tend;\r\nof it.\nSo "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> "Encoder":
    """Load the encoder for a file, cached per process. The file must be at the same path on every machine."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split at word boundaries, and only the chunks missing from a fixed-size cache are tokenized.
    If splitting a probe text this way changes its ids, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            _CACHE_SLOTS, [("name", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._pool = np.zeros(_CACHED_IDS, np.uint32)
        self._used = 0

        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._mark = byte_class(bytes(set(_MARKS) - set(added_tokens.encode())))
        probe = pa.array([f"{_PROBE} {added_tokens} {_PROBE}"])
        data, bounds = from_binary(probe, np.uint8)
        chunks = to_binary(data, self._cuts(data, bounds))
        self._may_cut = np.array_equal(
            self._tokenize(chunks)[0], self._tokenize(probe)[0]
        )
        self._divider_ids = self._tokenize(pa.array([_DIVIDER]))[0]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts, each terminated by ``end_id``, and their bounds. Nulls are treated as empty."""
        data, bounds = from_binary(texts, np.uint8)
        chunk_bounds = self._cuts(data, bounds) if self._may_cut else np.unique(bounds)
        chunks = to_binary(data, chunk_bounds).dictionary_encode()
        codes = chunks.indices.to_numpy()
        dictionary_ids, starts, counts = self._look_up(chunks.dictionary)
        ids = dictionary_ids[concat_ranges(starts[codes], counts[codes])]
        id_bounds = lengths_to_bounds(counts[codes])[
            np.searchsorted(chunk_bounds, bounds)
        ]
        return np.insert(ids, id_bounds[1:], end_id), id_bounds + np.arange(len(bounds))

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return split offsets: between a letter and punctuation, and between non-whitespace and a space or newline."""
        non_space = data > 32
        # In UTF-8, all non-ASCII whitespace starts with the byte C2 or E1 to E3.
        non_space[1:] &= data[:-1] != 0xC2
        non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = non_space[:-1] & in_byte_class(
            data[1:], _BREAK
        ) | in_byte_class(data[:-1], _LETTER) & in_byte_class(data[1:], self._mark)
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids of distinct chunks with each chunk's offset and count, tokenizing any cache misses."""
        data, bounds = from_binary(chunks, np.uint8)
        hashes = xxh64(data, bounds[:-1], bounds[1:], seed=1) | 1
        slots = (xxh64(data, bounds[:-1], bounds[1:], seed=2) % _CACHE_SLOTS).astype(
            np.int64
        )
        entries = self._slots[slots]
        hits = np.flatnonzero(entries["name"] == hashes)
        misses = np.flatnonzero(entries["name"] != hashes)

        counts = entries["count"].astype(np.int64)
        cached_ids = self._pool[concat_ranges(entries["start"][hits], counts[hits])]
        is_word = np.asarray(
            pc.match_substring_regex(chunks.take(misses).cast(pa.string()), _WHOLE_WORD)
        )
        words = misses[is_word]
        non_words = misses[~is_word]
        misses = np.concatenate([words, non_words])
        tokenized = self._tokenize_words(chunks.take(words)), self._tokenize(
            chunks.take(non_words)
        )
        new_ids, counts[misses] = map(np.concatenate, zip(*tokenized))
        self._remember(slots[misses], hashes[misses], new_ids, counts[misses])

        order = np.concatenate([hits, misses])
        starts = np.empty_like(counts)
        starts[order] = lengths_to_bounds(counts[order])[:-1]
        return np.concatenate([cached_ids, new_ids]), starts, counts

    def _remember(
        self, slots: np.ndarray, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        if len(ids) > len(self._pool):
            return
        if self._used + len(ids) > len(self._pool):
            self._slots["name"], self._used = 0, 0
        starts = self._used + lengths_to_bounds(counts)[:-1]
        self._slots[slots] = np.rec.fromarrays(
            [hashes, starts, counts], dtype=self._slots.dtype
        )
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize many words per text, since the tokenizer's per-text overhead is about the cost of a word."""
        if self._may_cut and len(self._divider_ids) == 1:
            data, bounds = from_binary(
                pc.binary_join_element_wise(words, b"", _DIVIDER), np.uint8
            )
            ids, _ = self._tokenize(
                to_binary(data, np.append(bounds[:-1:_WORDS_PER_TEXT], len(data)))
            )
            ends = np.flatnonzero(ids == self._divider_ids[0])
            # There are extra separators if a word itself tokenizes to the separator id.
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._tokenize(words)

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )
