"""Substring deduplication that finds repeated passages by doubling the window length at each level.

A window of words can repeat only if the half-length windows inside it do. Each level therefore keeps only
the passages covered by repeated windows, and the next searches them for windows twice as long, until no
passages remain. The full corpus is compared only once, using short hashes; a collision there just passes
a few extra words to the next level, which uses 64 hash bits in addition to those that select a bucket.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.common.arrays import (
    lengths_to_bounds,
    from_binary,
    run_indices,
    concat_ranges,
    run_bounds,
    to_binary,
)
from footfall.llm.common.hashing import chain, hash_longs, window_hashes
from footfall.llm.common.parcels import ShuffleRouter, unpack_integers, pack_records
from footfall.llm.common.tables import (
    KEY,
    to_keyed_rows,
    checkpoint_rows,
    from_keyed_rows,
)
from footfall.llm.common.tasks import map_texts, make_text_udf
from footfall.llm.common.words import Words, split_words
from footfall.plans.sizing import MEBIBYTE

_POSITIONS_SCHEMA = (
    "address bigint, id binary, copy binary, start binary, state binary, onward binary"
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PASSAGES_SCHEMA = f"id bigint, copy bigint, start bigint, n_words bigint, text string, later {_SPANS_TYPE}"

# The level whose window length equals the shortest repeat to remove.
_DECIDING_LEVEL = 1

# Window states: no duplicate found yet, has a duplicate, or duplicates an earlier window.
_UNKNOWN, _REPEATED, _LATER = range(3)


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 20,
    task_bytes: int = 3 * MEBIBYTE,
    fan_out: int = 1 << 15,
) -> DataFrame:
    """Remove from each ``text`` every window of ``min_words`` words that duplicates an earlier window.

    An earlier window starts in an earlier document, or at a lower offset in the same one. Windows are compared
    on the original input. Whitespace after a removed word is also removed; all other text is unchanged.

    Returns every row with its columns, plus ``n_words``, ``n_removed``, the ``removed`` spans ``(start, end)``
    as word offsets, and ``longest_repeat``: the largest of ``min_words``, twice that and so on, for which the
    document has a window that occurs twice in the corpus, or 0 if none. These overwrite columns of the same
    names. Null texts stay null, texts that are empty or shorter than a window are unchanged, and a duplicate
    row counts as a later occurrence. Rows with a null id sort last, and ties on id are broken by text. Empty
    input returns no rows.

    Tasks process about ``task_bytes`` of text at a time, or one longer document, and pack its windows into
    at most ``fan_out`` rows. With the defaults, grouping windows takes one shuffle for up to 96 GiB of text
    and two for up to 3 PiB. Neither setting affects the result.
    """
    if min_words < 1 or task_bytes < 1 or fan_out < 2:
        raise ValueError(
            "min_words and task_bytes must be positive, and fan_out at least 2"
        )
    rows = to_keyed_rows(docs)
    corpus = rows.select(
        *KEY, F.lit(0).cast("bigint").alias("start"), F.col("row.text").alias("text")
    )
    repeats = (
        reduce(
            DataFrame.union,
            _find_repeats_by_level(corpus, min_words, task_bytes, fan_out),
        )
        .toDF(*KEY, "length", "later")
        .groupBy(*KEY)
        .agg(
            F.max("length").alias("length"),
            F.sort_array(F.flatten(F.collect_list("later"))).alias("later"),
        )
    )
    with_spans = rows.join(repeats, KEY, "left").withColumn(
        "later", F.coalesce("later", F.array())
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    output_columns = {
        name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")
    }
    output_columns |= {
        "removed": F.col("later"),
        "longest_repeat": F.zeroifnull("length").cast("bigint"),
    }
    return from_keyed_rows(
        with_spans.withColumn("cut", remove_spans_udf("row.text", "later")),
        output_columns,
    )


def _find_repeats_by_level(
    passages: DataFrame, min_words: int, task_bytes: int, fan_out: int
) -> Iterator[DataFrame]:
    """Yield, level by level, document keys, the length of a repeat they contain, and any spans to remove.

    A passage has its document's key, its starting word offset, its ``text`` (null if too short for the next
    level) and, in ``later``, the spans covered by windows that duplicate an earlier one.
    """
    lengths = itertools.chain(
        [(min_words + 1) // 2],
        (min_words << doublings for doublings in itertools.count()),
    )
    for level_idx, (length, next_length) in enumerate(itertools.pairwise(lengths)):
        total_bytes = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        if not total_bytes and level_idx > _DECIDING_LEVEL:
            return
        router = ShuffleRouter.covering(total_bytes // task_bytes + 1, fan_out)
        level = _Level(
            length, next_length, router, "<u4" if level_idx < _DECIDING_LEVEL else "<u8"
        )
        repeats = checkpoint_rows(
            level.run(passages.select(*KEY, "start", "text"), task_bytes),
            f"repeats-of-{length}",
        )
        passages = repeats.filter(F.isnotnull("text"))
        if level_idx == _DECIDING_LEVEL:
            yield repeats.select(*KEY, F.lit(length), "later")
            passages, duplicates = _distinct_passages(passages)
            longest_repeat = F.expr(
                f"shiftleft({min_words}L, length(bin(n_words div {min_words})) - 1)"
            )
            yield duplicates.select(*KEY, longest_repeat, F.lit(None))
        elif level_idx > _DECIDING_LEVEL:
            yield repeats.select(*KEY, F.lit(length), F.lit(None))


def _distinct_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the passages deduplicated by text, and the keys and word counts of those with an exact duplicate.

    Exact duplicates repeat at every window length that fits in them, so later levels need only one copy, to
    match against other passages that overlap it.
    """
    first = F.min(F.struct(*KEY, "start")).alias("first")
    distinct = checkpoint_rows(
        passages.groupBy("text").agg(first, F.count("*").alias("copies")),
        "distinct-passages",
    )
    digest = F.unhex(F.md5("text")).alias("digest")
    duplicate_digests = distinct.filter("copies > 1").select(digest)
    duplicates = passages.select(*KEY, "n_words", digest).join(
        duplicate_digests, "digest", "left_semi"
    )
    return distinct.select("first.*", "text"), duplicates


class _Windows(NamedTuple):
    """Window positions and their duplicate states, as parallel arrays."""

    id: np.ndarray
    copy: np.ndarray
    start: np.ndarray
    state: np.ndarray

    @classmethod
    def received(cls, packed: pa.Table) -> _Windows:
        state = from_binary(packed["state"], np.uint8)[0].copy()
        return cls(
            unpack_integers(packed["id"]),
            unpack_integers(packed["copy"]),
            unpack_integers(packed["start"]),
            state,
        )

    def sent_to(
        self,
        addresses: np.ndarray,
        remaining_route: np.ndarray,
        **extra_columns: np.ndarray,
    ) -> dict:
        positions = {"id": self.id, "copy": self.copy, "start": self.start}
        return pack_records(
            addresses,
            positions,
            state=self.state,
            onward=remaining_route,
            **extra_columns,
        )

    def take(self, rows: np.ndarray | slice) -> _Windows:
        return _Windows(*(column[rows] for column in self))

    def lots(self, salt: int) -> np.ndarray:
        """Return a salted hash of each window's position, to distribute windows independently of their content."""
        positions = (
            column.view(np.uint64) for column in (self.id, self.copy, self.start)
        )
        return reduce(chain, positions, np.full(len(self.id), salt, np.uint64))

    def mark_twins(self, hashes: np.ndarray) -> None:
        """Among windows with the same hash, mark the first as ``_REPEATED`` and the rest as ``_LATER``."""
        rows = np.flatnonzero(self.state != _LATER)
        rows = rows[np.argsort(hashes[rows])]
        sizes = np.diff(run_bounds(hashes[rows]))
        rows = rows[np.repeat(sizes > 1, sizes)]
        bounds = lengths_to_bounds(sizes[sizes > 1])
        is_first = np.ones(len(rows), bool)
        for column in (self.id, self.copy, self.start):
            values = np.where(is_first, column[rows], np.iinfo(np.int64).max)
            is_first &= values == np.repeat(
                np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds)
            )
        self.state[rows] = np.where(is_first, _REPEATED, _LATER)


@dataclass(frozen=True)
class _Level:
    """One search level: shuffles windows into hash buckets, then routes the repeats back to their documents."""

    length: int
    next_length: int
    routes: ShuffleRouter
    name_type: str

    def run(self, passages: DataFrame, task_bytes: int) -> DataFrame:
        # Sort so that a retried task forms the same batches; otherwise it would route windows differently.
        sorted_passages = passages.sortWithinPartitions(*KEY, "start")
        windows = map_texts(
            sorted_passages,
            self._windows,
            f"{_POSITIONS_SCHEMA}, name binary",
            task_bytes,
        )
        buckets = self._delivered(windows, self._relay_windows)
        repeats = buckets.applyInArrow(
            lambda bucket: self._repeats(bucket), _POSITIONS_SCHEMA
        )
        bucketed_passages = passages.withColumn(
            "home", F.pmod(F.expr("xxhash64(id ^ copy)"), F.lit(self.routes.addresses))
        )
        cogrouped = bucketed_passages.groupBy("home").cogroup(
            self._delivered(repeats, self._relay_repeats)
        )
        return cogrouped.applyInArrow(
            lambda group, packed: self._survivors(group, packed), _PASSAGES_SCHEMA
        )

    def _delivered(
        self, packed: DataFrame, relay: Callable[[pa.Table], dict]
    ) -> GroupedData:
        """Route packed records through any intermediate shuffles and group them by final address."""
        for _ in range(self.routes.hops - 1):
            packed = packed.groupBy("address").applyInArrow(
                lambda group: pa.table(relay(group)), packed.schema
            )
        return packed.groupBy("address")

    def _windows(self, passages: pa.RecordBatch) -> dict:
        words = split_words(passages["text"])
        word_hashes, (row, first_words) = words.hashes(), words.windows(self.length)
        ids, copies, starts = (
            passages[name].to_numpy()[row] for name in (*KEY, "start")
        )
        windows = _Windows(
            ids,
            copies,
            starts + first_words - words.bounds[row],
            np.zeros(len(row), np.uint8),
        )
        hashes = window_hashes(word_hashes, self.length)[first_words]
        windows.mark_twins(hashes)
        address = self._scaled(windows.take(slice(1)).lots(0)).sum()
        return self._towards_buckets(
            windows,
            hashes,
            address,
            self._scaled(chain(hashes, word_hashes[first_words])),
        )

    def _relay_windows(self, packed: pa.Table) -> dict:
        windows, (address, remaining_route) = _Windows.received(
            packed
        ), self._whereabouts(packed)
        hashes = from_binary(packed["name"], self.name_type)[0]
        windows.mark_twins(
            chain(hashes.astype(np.uint64), remaining_route.view(np.uint64))
        )
        return self._towards_buckets(windows, hashes, address, remaining_route)

    def _towards_buckets(
        self, windows: _Windows, hashes: np.ndarray, address: int, targets: np.ndarray
    ) -> dict:
        """Route windows one hop. Duplicates are marked at each hop, so only the first goes to its hash bucket.
        The rest are salted across all buckets, so even a passage shared by a third of the corpus causes no skew.
        """
        duplicate_rows = np.flatnonzero(windows.state == _LATER)
        targets[duplicate_rows] = self._scaled(
            windows.take(duplicate_rows).lots(address + 1)
        )
        return windows.sent_to(
            *self.routes.step(address, targets), name=hashes.astype(self.name_type)
        )

    def _repeats(self, bucket: pa.Table) -> pa.Table:
        windows = _Windows.received(bucket)
        windows.mark_twins(from_binary(bucket["name"], self.name_type)[0])
        windows = windows.take(np.flatnonzero(windows.state != _UNKNOWN))
        doc_addresses = hash_longs(windows.id ^ windows.copy) % self.routes.addresses
        return pa.table(
            windows.sent_to(
                *self.routes.step(bucket["address"][0].as_py(), doc_addresses)
            )
        )

    def _relay_repeats(self, packed: pa.Table) -> dict:
        return _Windows.received(packed).sent_to(
            *self.routes.step(*self._whereabouts(packed))
        )

    def _whereabouts(self, packed: pa.Table) -> tuple[int, np.ndarray]:
        """Return the current address of the packed records and the remaining route of each window."""
        remaining_route = from_binary(packed["onward"], self.routes.onward_type)[0]
        return packed["address"][0].as_py(), remaining_route.astype(np.int64)

    def _scaled(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a shuffle address."""
        return ((hashes >> 32) * self.routes.addresses >> 32).view(np.int64)

    def _survivors(self, passages: pa.Table, packed: pa.Table) -> pa.Table:
        passages = passages.sort_by([(name, "ascending") for name in (*KEY, "start")])
        ids, copies, starts = (passages[name].to_numpy() for name in (*KEY, "start"))
        words = split_words(passages["text"])
        windows = _Windows.received(packed)
        # Adding a passage's offset converts a word's index in its document to its index in ``words``.
        offsets = words.bounds[:-1] - starts
        first_words = (
            windows.start + offsets[_find_passage_indices(windows, ids, copies, starts)]
        )

        low, high = self._covered(first_words, words)
        row = words.text_of(low)
        later_low, later_high = self._covered(
            first_words[windows.state == _LATER], words
        )
        span_bounds = np.append(np.searchsorted(later_low, low), len(later_low))
        span_offsets = offsets[row][run_indices(span_bounds)]
        spans = pa.StructArray.from_arrays(
            [later_low - span_offsets, later_high - span_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "id": ids[row],
                "copy": copies[row],
                "start": low - offsets[row],
                "n_words": high - low,
                "text": _excerpts(words, low, high, high - low >= self.next_length),
                "later": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            }
        )

    def _covered(
        self, first_words: np.ndarray, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word spans covered by windows, merging overlapping or adjacent windows within each text."""
        starts = np.sort(first_words)
        span_ids = np.cumsum(np.diff(starts, prepend=0) > self.length)
        bounds = run_bounds(span_ids, words.text_of(starts))
        return starts[bounds[:-1]], starts[bounds[1:] - 1] + self.length


def _find_passage_indices(
    windows: _Windows, ids: np.ndarray, copies: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the row index of the passage containing each window. The passages must be sorted."""
    unique_ids = np.unique(ids)
    unique_copies = np.unique(copies)

    def encode_keys(doc_ids: np.ndarray, doc_copies: np.ndarray) -> np.ndarray:
        return np.searchsorted(unique_ids, doc_ids) * len(
            unique_copies
        ) + np.searchsorted(unique_copies, doc_copies)

    doc_keys, doc_idx = np.unique(encode_keys(ids, copies), return_inverse=True)
    positions = (
        np.searchsorted(doc_keys, encode_keys(windows.id, windows.copy)) << 32
        | windows.start
    )
    return np.searchsorted(doc_idx << 32 | starts, positions, side="right") - 1


def _excerpts(
    words: Words, low: np.ndarray, high: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Return the text of each word span selected by ``mask``, and null for the others."""
    data = words.data.tobytes()
    spans = zip(
        words.starts[low].tolist(), words.ends[high - 1].tolist(), mask.tolist()
    )
    return pa.array(
        [data[start:end] if keep else None for start, end, keep in spans], pa.binary()
    ).view(pa.string())


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    row = run_indices(lengths_to_bounds(spans.value_lengths().to_numpy()))
    low, high = (
        column.to_numpy() + words.bounds[row] for column in spans.flatten().flatten()
    )
    byte_starts = words.starts[low]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[high], words.byte_bounds[row + 1] - 1
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.byte_bounds[1:] - 1] = keep_mask[
        concat_ranges(byte_starts, byte_ends - byte_starts)
    ] = False
    removed_bytes, removed_words = (
        np.bincount(row, lengths, len(texts)).astype(np.int64)
        for lengths in (byte_ends - byte_starts, high - low)
    )
    cleaned = to_binary(
        words.data[keep_mask],
        lengths_to_bounds(np.diff(words.byte_bounds) - 1 - removed_bytes),
    ).view(pa.string())
    cleaned = cleaned.take(
        pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    )
    return pa.StructArray.from_arrays(
        [cleaned, words.counts, removed_words], ["text", "n_words", "n_removed"]
    )
