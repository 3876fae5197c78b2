"""An index for approximate matching of word sequences under substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step
emits the current word, and a random bit derived from the step and that word decides whether to advance.
After an edit, two walks diverge but tend to resynchronize and then stay aligned, so a small edit distance
becomes a small Hamming distance. Sampling a few steps from each of many walks gives the keys of a
locality-sensitive hash (LSH). Words are represented as 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from footfall.llm.common.arrays import (
    lengths_to_bounds,
    merge_intervals,
    run_indices,
    concat_ranges,
    run_bounds,
)
from footfall.llm.common.hashing import chain, window_hashes

_KEYS_PER_WALK, _STEPS_PER_KEY = 4, 3
_WALK_COUNTS = (4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_PART_WORDS = 64
_PROBES = 500
_MAX_CELLS_PER_BATCH = 1 << 19
_PAIR_TABLE_BITS = 20


class RandomWalks:
    """A family of CGK random walks, defined by each walk's seed and the steps sampled from it."""

    def __init__(self, count: int, rng: np.random.Generator) -> None:
        self.count = count
        self._coins = rng.integers(1 << 64, size=count, dtype=np.uint64)
        self._samples = rng.random((_STEPS_PER_KEY, 1, count, _KEYS_PER_WALK))

    def embed(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int
    ) -> np.ndarray:
        """Return the CGK embeddings, indexed by step, window and walk, and zero-padded past each window's end."""
        lengths = ends - starts
        terminated = np.insert(
            words[concat_ranges(starts, lengths)], np.cumsum(lengths), 0
        )
        positions = np.repeat(
            lengths_to_bounds(lengths + 1)[:-1, None], self.count, axis=1
        )
        multipliers = chain(np.arange(steps, dtype=np.uint64)[:, None], self._coins) | 1
        embeddings = np.empty((steps, *positions.shape), np.uint64)
        for step in range(steps):
            terminated.take(positions, out=embeddings[step], mode="clip")
            # The top bit of the product decides whether to advance, so a walk never passes the 0 terminator.
            positions += (embeddings[step] * multipliers[step] >> 63).view(np.int64)
        return embeddings

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a row of LSH keys per window. A walk takes about two steps for each of its ``sizes`` words."""
        keys = np.empty((len(starts), self.count, _KEYS_PER_WALK), np.uint64)
        table_ids = np.arange(self.count * _KEYS_PER_WALK, dtype=np.uint64).reshape(
            self.count, -1
        )
        for batch in self.portions(sizes):
            size = sizes[batch, None, None]
            embeddings = self.embed(words, starts[batch], ends[batch], 2 * size.max())
            window = np.arange(len(size))[:, None, None]
            walk = np.arange(self.count)[:, None]
            keys[batch] = chain(size.astype(np.uint64), table_ids)
            for sample in self._samples:
                keys[batch] = chain(
                    keys[batch],
                    embeddings[(sample * 2 * size).astype(np.int64), window, walk],
                )
        return keys.reshape(len(starts), table_ids.size)

    def portions(self, sizes: np.ndarray) -> Iterator[slice]:
        """Slice the windows into batches whose embeddings fit in a few megabytes."""
        batch_size = max(
            1, _MAX_CELLS_PER_BATCH // (2 * sizes.max(initial=1) * self.count)
        )
        return (
            slice(start, start + batch_size)
            for start in range(0, len(sizes), batch_size)
        )


class EditIndex:
    """An LSH index of items (word hash sequences), each matched within ``max_edit_share`` of its length.

    Walks over long sequences rarely resynchronize, so an item of over 64 words is indexed as several parts.
    If the item matches within the edit ratio, so does at least one part; the whole item is then verified.

    The number of walks is increased until recall reaches ``target_recall`` on probes, which are parts with
    the maximum allowed number of random edits. Exact matches are always found.
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        max_edit_share: float,
        target_recall: float,
        seed: int = 0,
    ) -> None:
        self._words = words
        self._bounds = bounds
        self._max_edit_share = max_edit_share
        counts = -(-np.diff(bounds) // _PART_WORDS)
        self._item_of_part = item = run_indices(lengths_to_bounds(counts))
        starts = (
            bounds[item]
            + np.diff(bounds)[item]
            * concat_ranges(np.zeros_like(counts), counts)
            // counts[item]
        )
        self._part_bounds = np.append(starts, len(words))
        self._sizes = np.diff(self._part_bounds)
        self.walks = self._enough_walks(target_recall, np.random.default_rng(seed))

        keys = self._part_keys(self.walks, np.arange(len(self._sizes)))
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._key_parts = (order // keys.shape[1]).astype(np.int32)

        # Map each hashed word bigram to a bitmask of the sizes of the parts that contain it.
        self._pair_sizes = np.zeros(1 << _PAIR_TABLE_BITS, np.uint64)
        size_bits = np.uint64(1) << (self._sizes - 1).astype(np.uint64)
        np.bitwise_or.at(
            self._pair_sizes,
            _pair_slots(words),
            size_bits[run_indices(self._part_bounds)[:-1]],
        )

    def search(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        should_skip: Callable[[int, int], bool] | None = None,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text, item, minimum edit distance)`` for each match in the texts (word hash sequences).

        ``should_skip`` is called for each ``(text, item)`` candidate just before it would be verified.
        """
        items, starts = self._candidates(words, bounds)
        texts = np.searchsorted(bounds, starts, side="right") - 1
        for first, last in pairwise(run_bounds(items, texts)):
            text, item = texts[first], items[first]
            if should_skip and should_skip(text, item):
                continue
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]]
            max_edits = self._edits(len(pattern))
            spans = merge_intervals(
                starts[first:last] - len(pattern) - max_edits,
                starts[first:last] + 2 * len(pattern),
            )
            passages = (
                words[low:high]
                for low, high in np.clip(spans, bounds[text], bounds[text + 1]).T
            )
            distances = [
                passage_distance(pattern, p)
                for p in passages
                if len(p) >= len(pattern) - max_edits
            ]
            if distances and min(distances) <= max_edits:
                yield text, item, min(distances)

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate items and the start offsets of the windows that share a key with them."""
        starts, sizes = self._possible_windows(words)
        ends = np.minimum(
            starts + sizes, bounds[np.searchsorted(bounds, starts, side="right")]
        )
        pairs = [np.empty(0, np.int64)]
        for batch in self.walks.portions(sizes):
            keys = self.walks.keys(words, starts[batch], ends[batch], sizes[batch])
            first = np.searchsorted(self._keys, keys.ravel())
            hits = np.flatnonzero(self._keys.take(first, mode="clip") == keys.ravel())
            counts = (
                np.searchsorted(self._keys, keys.ravel()[hits], side="right")
                - first[hits]
            )
            items = self._item_of_part[
                self._key_parts[concat_ranges(first[hits], counts)]
            ]
            pairs.append(
                np.unique(
                    items * len(words)
                    + np.repeat(starts[batch][hits // keys.shape[1]], counts)
                )
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(words), 1))

    def _edits(self, size: int) -> int:
        return int(size * self._max_edit_share + 1e-9)

    def _part_keys(self, walks: RandomWalks, parts: np.ndarray) -> np.ndarray:
        return walks.keys(
            self._words,
            self._part_bounds[parts],
            self._part_bounds[parts + 1],
            self._sizes[parts],
        )

    def _enough_walks(
        self, target_recall: float, rng: np.random.Generator
    ) -> RandomWalks:
        if not len(self._sizes) or not self._max_edit_share:
            return RandomWalks(1, rng)
        parts = rng.integers(len(self._sizes), size=_PROBES)
        sizes = self._sizes[parts]
        probes = [
            apply_random_edits(
                self._words[start : start + size], self._edits(size), rng
            )
            for start, size in zip(self._part_bounds[parts], sizes)
        ]
        bounds = lengths_to_bounds([len(probe) for probe in probes])
        ends = np.minimum(bounds[:-1] + sizes, bounds[1:])
        for count in _WALK_COUNTS:
            walks = RandomWalks(count, rng)
            matches = walks.keys(
                np.concatenate(probes), bounds[:-1], ends, sizes
            ) == self._part_keys(walks, parts)
            if matches.any(axis=1).mean() >= target_recall:
                return walks
        raise ValueError(
            f"{count} walks do not reach a recall of {target_recall}; allow fewer edits"
        )

    def _possible_windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of all item-sized windows, pruning those that cannot match.

        An edit breaks at most two of an item's bigrams. A span that shares too few bigrams with the items
        of a given size need not be embedded at that size, which prunes nearly all of a text without matches.
        """
        size_masks = self._pair_sizes[_pair_slots(words)]
        hits = np.flatnonzero(size_masks != 0)
        size_masks = size_masks[hits]
        starts = [np.empty(0, np.int64)]
        sizes = [0]
        for size in np.flatnonzero(np.bincount(self._sizes)).tolist():
            min_bigrams = size - 1 - 2 * self._edits(size)
            max_span = size + self._edits(size) - 2
            if min_bigrams > 0:
                positions = hits[size_masks & 1 << size - 1 != 0]
                first = positions[: max(len(positions) - min_bigrams + 1, 0)]
                last = positions[min_bigrams - 1 :]
                is_dense = last - first <= max_span
                low, high = merge_intervals(
                    np.maximum(last[is_dense] - max_span, 0), first[is_dense] + 1
                )
                starts.append(concat_ranges(low, high - low))
            else:
                starts.append(np.arange(len(words)))
            sizes.append(size)
        return np.concatenate(starts), np.repeat(sizes, list(map(len, starts)))


def passage_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between ``pattern`` and any contiguous subsequence of ``text``."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for element in pattern:
        prev_row, row = row, row + 1
        np.minimum(row[1:], prev_row[:-1] + (text != element), out=row[1:])
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    edited = words.tolist()
    positions = np.sort(rng.choice(len(words), n_edits, replace=False))[::-1]
    for pos, op, word in zip(
        positions,
        rng.integers(3, size=n_edits),
        rng.integers(1, 1 << 63, n_edits).tolist(),
    ):
        edited[pos : pos + 1] = ([word], [], [word, edited[pos]])[op]
    return np.array(edited, np.uint64)


def _pair_slots(words: np.ndarray) -> np.ndarray:
    return (window_hashes(words, 2) >> 64 - _PAIR_TABLE_BITS).view(np.int64)
