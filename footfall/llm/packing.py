"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006) counts open sequences
by remaining capacity and places each piece so as to minimise the sum of the squared counts. This keeps a
wide range of gap sizes available, so later pieces are likely to find an exact fit.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common.arrays import lengths_to_bounds, run_indices, to_binary
from footfall.llm.common.tables import KEY, to_keyed_texts, checkpoint_rows
from footfall.llm.common.tasks import map_texts
from footfall.llm.common.tokens import load_encoder
from footfall.plans.workers import add_package_to_worker_path

_PIECE_KEY = [*KEY, "piece"]
_PIECES_SCHEMA = "id bigint, copy bigint, doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "id bigint, copy bigint, piece int, sequence_id bigint, offset bigint"
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece with the document key (``id``, ``copy``), ``doc_id``, the ``piece`` index, its
    ``start`` offset in the document, its ``length`` and its token ``ids`` as little-endian uint32. The first
    piece holds the remainder, so the end of a long document always has a full context window.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id are treated as
    regular documents. Extra columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_bounds = load_encoder(tokenizer_path).encode(
            batch["text"], eos_id
        )
        doc_lengths = np.diff(doc_bounds)
        piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
        doc_idx = run_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        return {name: batch[name].take(doc_idx) for name in (*KEY, "doc_id")} | {
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary(token_ids.astype("<u4"), lengths_to_bounds(lengths)),
        }

    return map_texts(to_keyed_texts(docs), split_batch, _PIECES_SCHEMA)


def assign_sequences(
    pieces: DataFrame, capacity: int, pool_size: int = 20_000
) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are hash-partitioned into pools of about ``pool_size`` rows, which are packed in parallel. Each
    pool is a representative sample of lengths regardless of input order or skew, so packing is nearly as
    efficient as with one global pool. Token ids are not sent to the packer. Pieces of equal length are
    processed in document order.
    """
    add_package_to_worker_path(pieces.sparkSession)
    pieces = checkpoint_rows(pieces, "pieces")
    n_pools = max(1, -(-pieces.count() // pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
        )
        sequence_ids, offsets = pack_sum_of_squares(pool["length"].to_numpy(), capacity)
        placements = {
            "sequence_id": sequence_ids * n_pools + pool["pool"].to_numpy(),
            "offset": offsets,
        }
        return pa.table({name: pool[name] for name in _PIECE_KEY} | placements)

    pool_rows = pieces.select(
        *_PIECE_KEY,
        "length",
        F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(n_pools)).alias("pool"),
    )
    return pieces.join(
        pool_rows.groupBy("pool").applyInArrow(pack_pool, _PLACEMENTS_SCHEMA),
        _PIECE_KEY,
    )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Build training sequences with ``sequence_id``, unpadded ``ids``, and per-piece ``doc_ids`` and ``offsets``.

    The offsets mark where attention should be reset. See ``split_into_pieces`` for null and duplicate handling.
    """
    placements = assign_sequences(
        split_into_pieces(docs, tokenizer_path, eos_id, capacity), capacity
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    return (
        placements.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids,
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the lengths in input order and return the sequence id and offset of each.

    Ties are broken by the smallest gap. Because the input is finite, a new sequence is opened only when a
    piece does not fit in any open sequence.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    placements, n_sequences = [], 0
    for length in lengths.tolist():
        residuals = gap_counts[length:].nonzero()[0]
        if len(residuals):
            # Placing a piece decrements one gap count and, unless it fills the sequence, increments another.
            cost_deltas = 2 * (
                gap_counts[residuals] - gap_counts[residuals + length]
            ) + (residuals > 0)
            gap = int(residuals[cost_deltas.argmin()]) + length
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        placements.append((sequence_id, capacity - gap))
    sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T.copy()
    return sequence_ids, offsets
