"""Block codec for token ids using a static range asymmetric numeral system (rANS).

Each block distributes up to 65,536 ids round-robin across 32 coders, whose output is interleaved in one
stream. A block can be decoded with only the shared frequency table. Its little-endian layout is:

* a header: the magic bytes ``RANS``, the CRC-32 of everything after the CRC field, and the number of ids;
* one checkpoint per segment of 16,384 ids: its stream offset, the CRC-32 of its ids as 32-bit integers,
  and the coder states. Decoding can start at any checkpoint and is vectorised across segments;
* the stream, as 32-bit words.
"""

import struct
import zlib
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from footfall.llm.common.arrays import lengths_to_bounds

_SCALE_BITS = 20
_SCALE = 1 << _SCALE_BITS
_MIN_STATE = 1 << 31

_LANES, _SEGMENT_STEPS, _SEGMENTS = 32, 512, 4
SEGMENT_IDS = _LANES * _SEGMENT_STEPS
BLOCK_IDS = SEGMENT_IDS * _SEGMENTS

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sII")
_CHECKPOINT = np.dtype([("place", "<u4"), ("crc", "<u4"), ("states", "<u8", _LANES)])


class CorruptBlock(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies normalised to ``2 ** 20`` slots. Encoding an id takes about ``20 - log2(frequency)`` bits."""

    def __init__(self, frequencies: np.ndarray) -> None:
        if frequencies.sum() != _SCALE:
            raise ValueError(f"frequencies must add up to {_SCALE}")
        self.frequencies = frequencies.astype(np.int64)
        self.first_slots = lengths_to_bounds(self.frequencies)[:-1]

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by scaling token counts, giving every observed id at least one slot."""
        free_slots = _SCALE - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"no more than {_SCALE} different ids can be coded")
        frequencies = (counts * (free_slots / max(counts.sum(), 1))).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += _SCALE - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)


def encode(ids: np.ndarray, table: FrequencyTable) -> list[bytes]:
    """Split token ids into blocks and encode all blocks in one vectorised pass."""
    if not len(ids):
        return []
    if ids.max() >= len(table.frequencies) or not table.frequencies[ids].all():
        raise ValueError("the frequency table lacks some of these ids")
    n_blocks = -(-len(ids) // BLOCK_IDS)
    n_steps = -(-min(len(ids), BLOCK_IDS) // _LANES)
    # Pad the last block with a sentinel id that spans all slots, so encoding it leaves the state unchanged.
    frequencies = np.append(table.frequencies, _SCALE).astype(np.uint64)
    first_slots = np.append(table.first_slots, 0).astype(np.uint64)
    padded_ids = np.full(n_blocks * n_steps * _LANES, len(table.frequencies), np.int32)
    padded_ids[: len(ids)] = ids
    padded_ids = padded_ids.reshape(n_blocks, n_steps, _LANES)

    states = np.full((n_blocks, _LANES), _MIN_STATE, np.uint64)
    words = np.empty(padded_ids.shape, "<u4")
    emitted = np.empty(padded_ids.shape, bool)
    checkpoints = np.zeros((n_blocks, _SEGMENTS), _CHECKPOINT)
    for step in reversed(range(n_steps)):
        symbols = padded_ids[:, step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = states >> 63 - _SCALE_BITS >= frequency
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequency
        )
        states = (quotient << _SCALE_BITS) + remainder + first_slots[symbols]
        if step % _SEGMENT_STEPS == 0:
            checkpoints["states"][:, step // _SEGMENT_STEPS] = states

    ids_per_block = (
        ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)
    )
    return list(map(_serialize_block, ids_per_block, checkpoints, words, emitted))


def decode(
    blocks: Sequence[bytes],
    table: FrequencyTable,
    start: int = 0,
    stop: int | None = None,
) -> np.ndarray:
    """Decode the ids in ``[start, stop)`` from consecutive blocks, skipping segments outside that range."""
    stop = len(blocks) * BLOCK_IDS if stop is None else stop
    first_block = start // BLOCK_IDS
    parsed_blocks = [
        _parse_block(block) for block in blocks[first_block : -(-stop // BLOCK_IDS)]
    ]
    if not parsed_blocks:
        return np.empty(0, "<u4")
    start, stop = start - first_block * BLOCK_IDS, stop - first_block * BLOCK_IDS
    segment_slice = slice(start // SEGMENT_IDS, -(-stop // SEGMENT_IDS))

    block_checkpoints, streams, sizes = zip(*parsed_blocks)
    stream_starts = np.repeat(
        lengths_to_bounds([len(stream) for stream in streams])[:-1],
        list(map(len, sizes)),
    )
    checkpoints, sizes = (
        np.concatenate(block_checkpoints)[segment_slice],
        np.concatenate(sizes)[segment_slice],
    )
    offsets = stream_starts[segment_slice] + checkpoints["place"]
    segments = _decode_segments(
        checkpoints["states"], offsets, np.concatenate([*streams, [0]]), table
    )

    if any(
        zlib.crc32(ids[:size]) != crc
        for ids, size, crc in zip(segments, sizes, checkpoints["crc"])
    ):
        raise CorruptBlock(
            "the decoded ids do not match their checksum; is this the right frequency table?"
        )
    n_skipped = segment_slice.start * SEGMENT_IDS
    return segments.ravel()[: sizes.sum()][start - n_skipped : stop - n_skipped]


def _decode_segments(
    states: np.ndarray, offsets: np.ndarray, stream: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode one row of ids per checkpoint. Values past the end of a partial segment are undefined."""
    states = states.astype(np.int64)
    last_read = offsets[:, None] - 1
    ids = np.empty((len(states), _SEGMENT_STEPS, _LANES), "<u4")
    for step in range(_SEGMENT_STEPS):
        slots = states & _SCALE - 1
        ids[:, step] = symbols = table.id_of_slot[slots].astype(np.intp)
        states = (
            table.frequencies[symbols] * (states >> _SCALE_BITS)
            + slots
            - table.first_slots[symbols]
        )
        needs_renorm = states < _MIN_STATE
        read_offsets = last_read + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | stream.take(read_offsets, mode="clip"), states
        )
        last_read = read_offsets[:, -1:]
    return ids.reshape(len(states), SEGMENT_IDS)


def _serialize_block(
    ids: np.ndarray, checkpoints: np.ndarray, words: np.ndarray, emitted: np.ndarray
) -> bytes:
    starts = np.arange(0, len(ids), SEGMENT_IDS)
    checkpoints = checkpoints[: len(starts)]
    checkpoints["place"] = lengths_to_bounds(emitted.sum(axis=1))[starts // _LANES]
    checkpoints["crc"] = [
        zlib.crc32(ids[start : start + SEGMENT_IDS].astype("<u4")) for start in starts
    ]
    body = (
        struct.pack("<I", len(ids)) + checkpoints.tobytes() + words[emitted].tobytes()
    )
    return _MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def _parse_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate a block and return its checkpoints, its stream and the number of ids in each segment."""
    magic, crc, n_ids = _HEADER.unpack_from(block.ljust(_HEADER.size))
    if magic != _MAGIC or zlib.crc32(block[8:]) != crc:
        raise CorruptBlock("a block does not match its checksum")
    sizes = np.minimum(n_ids - np.arange(0, n_ids, SEGMENT_IDS), SEGMENT_IDS)
    checkpoints = np.frombuffer(block, _CHECKPOINT, len(sizes), _HEADER.size)
    return (
        checkpoints,
        np.frombuffer(block[_HEADER.size + checkpoints.nbytes :], "<u4"),
        sizes,
    )
