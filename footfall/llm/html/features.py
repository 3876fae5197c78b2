"""Per-block input features for the labeller: tag path, hashed bag of words, and text and layout statistics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from footfall.llm.common.arrays import lengths_to_bounds, run_indices
from footfall.llm.common.words import Words, byte_class, in_byte_class, split_words
from footfall.llm.html.blocks import BOILERPLATE, PATH_BITS, Block

_WORD_BUCKETS = 64
_SENTENCE_END = byte_class(b'.!?"')


def block_vectors(pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, along with the row bounds of each page."""
    blocks = [block for page in pages for block in page]
    bounds = lengths_to_bounds([len(page) for page in pages])
    words = split_words(pa.array([block.text for block in blocks], pa.string()))
    paths = np.array(
        [(block.path, block.inner_path) for block in blocks], np.int64
    ).reshape(-1, 2, 1)
    path_vectors = (paths >> np.arange(PATH_BITS) & 1).reshape(-1, 2 * PATH_BITS)
    columns = [
        path_vectors,
        paths[:, :, 0] & BOILERPLATE != 0,
        _word_vectors(words),
        *_numeric_features(blocks, words, bounds),
    ]
    return np.column_stack(columns).astype(np.float32), bounds


def _word_vectors(words: Words) -> np.ndarray:
    """Compute hashed term frequencies per block, smoothed to down-weight short blocks."""
    flat_indices = run_indices(words.bounds) * _WORD_BUCKETS + (
        words.hashes() & _WORD_BUCKETS - 1
    ).view(np.int64)
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    return counts / (words.counts[:, None] + 8)


def _numeric_features(
    blocks: Sequence[Block], words: Words, bounds: np.ndarray
) -> list[np.ndarray]:
    page_idx = run_indices(bounds)
    link_share = np.array([block.link_share for block in blocks])
    depth, *spans = (
        np.array([_structural_features(block) for block in blocks], np.int64)
        .reshape(-1, 7)
        .T
    )
    prose_cumsum = np.concatenate([[0], np.cumsum(words.counts * (1 - link_share))])
    page_totals = np.maximum(np.diff(prose_cumsum[bounds]), 1)[page_idx]
    position = np.arange(len(blocks)) - bounds[page_idx]
    last_byte = words.data[words.ends[words.bounds[1:] - 1] - 1]

    features = [
        np.log1p(words.counts) / 2,
        link_share,
        in_byte_class(last_byte, _SENTENCE_END),
    ]
    features += [
        np.log1p(depth) / 2,
        np.tanh(np.diff(depth, prepend=0) / 2) * (position > 0),
    ]
    for start, end in zip(spans[::2], spans[1::2]):
        prose_share = (
            prose_cumsum[bounds[page_idx] + end]
            - prose_cumsum[bounds[page_idx] + start]
        ) / page_totals
        features += [
            prose_share,
            position == start,
            position == end - 1,
            np.minimum(end - start, 8) / 8,
        ]
    return features


def _structural_features(block: Block) -> tuple[int, ...]:
    """Return the block's depth and the block index ranges of its element, parent and grandparent."""
    element = block.element
    parent = element.holder or element
    grandparent = parent.holder or parent
    return (
        element.depth,
        element.first,
        element.end,
        parent.first,
        parent.end,
        grandparent.first,
        grandparent.end,
    )
