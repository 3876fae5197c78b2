"""Benchmark decontamination: detect documents containing an exact or near-duplicate benchmark item.

Every item-length window of every text is a potential match. ``cgk.EditIndex`` generates candidate pairs by
locality-sensitive hashing of their CGK embeddings, then verifies each with the exact edit distance.

Deduplication can remove the middle of an item quoted by several documents, leaving only its prefix or
suffix. To catch these cases, item excerpts are indexed and searched the same way.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.cgk import EditIndex
from footfall.llm.common.arrays import lengths_to_bounds, run_indices, concat_ranges
from footfall.llm.common.tables import (
    KEY,
    to_keyed_rows,
    to_keyed_texts,
    checkpoint_rows,
    select_texts,
    with_prefix_sums,
    exclude_by_key,
)
from footfall.llm.common.tasks import map_texts
from footfall.llm.common.words import WHITE_SPACE, byte_class, split_words
from footfall.plans.sizing import MEBIBYTE

_SEPARATORS = byte_class(WHITE_SPACE + string.punctuation.encode())
_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]+"
_MATCHES_SCHEMA = "id bigint, copy bigint, item_id bigint, distance bigint"

# Fixed overhead for an item's index keys, regardless of its length.
_BYTES_PER_ITEM = 200
_EXCERPT_STEP = 4


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and benchmark block size for contamination detection.

    A passage matches an item if their word-level edit distance is at most ``max_edit_share`` times the item's
    word count, ignoring case and punctuation. Exact matches are always found. Recall at the maximum edit
    distance is approximately ``target_recall`` or better.

    An exact excerpt of ``excerpt_words`` words also matches; set it to ``None`` to disable this. Excerpts are
    taken at both ends of an item and at a stride of four words, so any quotation of ``excerpt_words + 3``
    words contains one.

    At most ``block_bytes`` of the benchmark, plus one item, is indexed and broadcast at a time. Larger
    benchmarks require one corpus scan per block.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    block_bytes: int = 16 * MEBIBYTE
    excerpt_words: int | None = 13

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.target_recall <= 1
            and self.block_bytes > 0
        ):
            raise ValueError(
                "max_edit_share is below 0.5, target_recall at most 1 and block_bytes positive"
            )
        if self.excerpt_words is not None and self.excerpt_words < 1:
            raise ValueError("excerpt_words must be positive")


class BenchmarkIndex:
    """Search index over a set of benchmark items and their excerpts."""

    def __init__(self, items: pa.Array | pa.ChunkedArray, config: MatchConfig) -> None:
        words, bounds = hash_normalized_words(items)
        self._items = EditIndex(
            words, bounds, config.max_edit_share, config.target_recall
        )

        length = config.excerpt_words or len(words)
        max_offsets = np.diff(bounds) - length
        counts = np.where(max_offsets > 0, -(-max_offsets // _EXCERPT_STEP) + 1, 0)
        self._item_of_excerpt = item_idx = run_indices(lengths_to_bounds(counts))
        starts = bounds[item_idx] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * _EXCERPT_STEP,
            max_offsets[item_idx],
        )
        lengths = np.full(len(starts), length)
        self._excerpts = EditIndex(
            words[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths),
            0,
            config.target_recall,
        )

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int | None]:
        """Map each matching ``(text, item)`` index pair to its minimum edit distance (``None`` if excerpt-only)."""
        words, bounds = hash_normalized_words(texts)
        matches = {
            (text_idx, item_idx): distance
            for text_idx, item_idx, distance in self._items.search(words, bounds)
        }

        def is_already_matched(text_idx: int, excerpt_idx: int) -> bool:
            return (text_idx, self._item_of_excerpt[excerpt_idx]) in matches

        for text_idx, excerpt_idx, _ in self._excerpts.search(
            words, bounds, is_already_matched
        ):
            matches[text_idx, self._item_of_excerpt[excerpt_idx]] = None
        return matches


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and ``matches`` as ``(item_id, distance)``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Null and empty texts on either side
    never match. Matches are sorted by item ID, and duplicate IDs are reported once with the minimum distance.
    The distance is null if the document contains only an excerpt of the item.

    Each row of ``docs`` is searched without truncation and produces one output row, including duplicates and
    rows with a null ID. Other columns are ignored. An empty benchmark marks every document as clean, and
    empty ``docs`` returns no rows.
    """
    texts = to_keyed_texts(docs)
    min_distances = (
        _find_matches(texts, benchmark, config)
        .groupBy(*KEY, "item_id")
        .agg(F.min("distance").alias("distance"))
    )
    doc_matches = min_distances.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "distance"))).alias("found")
    )
    return texts.join(doc_matches, KEY, "left").select(
        "doc_id",
        F.isnotnull("found").alias("contaminated"),
        F.coalesce("found", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    rows = to_keyed_rows(docs)
    return exclude_by_key(rows, _find_matches(select_texts(rows), benchmark, config))


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and split on whitespace and punctuation, then return word hashes and per-text bounds."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _SEPARATORS,
    )
    return words.hashes(), words.bounds


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            _search_block(texts, items, config)
            for items in _split_benchmark(benchmark, config)
        ),
    )


def _split_benchmark(benchmark: DataFrame, config: MatchConfig) -> Iterator[pa.Table]:
    """Split the benchmark into size-limited blocks, always yielding at least one."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    with_offsets = with_prefix_sums(
        items, ["item_id", "text"], before=F.octet_length("text") + _BYTES_PER_ITEM
    )
    with_blocks = checkpoint_rows(
        with_offsets.withColumn("block", F.expr(f"before div {config.block_bytes}")),
        "benchmark",
    )
    for block in sorted(
        row.block for row in with_blocks.select("block").distinct().collect()
    ) or [0]:
        yield with_blocks.filter(F.col("block") == block).toArrow().sort_by("before")


def _search_block(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    index = BenchmarkIndex(items["text"], config)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )

    def search_batch(batch: pa.RecordBatch) -> dict:
        index, item_ids = broadcast_index.value
        matches = index.search(batch["text"])
        row_idx, item_idx = np.array(list(matches), np.int64).reshape(-1, 2).T.copy()
        match_columns = {
            "item_id": item_ids.take(item_idx),
            "distance": pa.array(list(matches.values()), pa.int64()),
        }
        return {name: batch[name].take(row_idx) for name in KEY} | match_columns

    try:
        return checkpoint_rows(
            map_texts(texts, search_batch, _MATCHES_SCHEMA), "benchmark-matches"
        )
    finally:
        broadcast_index.destroy()
