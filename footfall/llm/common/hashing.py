"""Vectorized 64-bit hashing of byte spans and sliding windows."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE = 32
_LONG_SPAN = 256

SPARK_SEED = 42


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SPARK_SEED
) -> np.ndarray:
    """Return the XXH64 hash of each byte span. With the default seed it equals Spark's ``xxhash64``, unsigned."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts

    state = np.full(len(starts), seed, np.uint64) + _P5
    striped = np.flatnonzero((lengths >= _STRIPE) & (lengths < _LONG_SPAN))
    state[striped] = _process_stripes(
        uint64_view, starts[striped], lengths[striped] // _STRIPE, seed
    )
    state += lengths.astype(np.uint64)

    remaining = lengths & (_STRIPE - 1)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(remaining >= offset + 8)
        lane = _round(np.uint64(0), uint64_view[ends[rows] - remaining[rows] + offset])
        state[rows] = _rotate(state[rows] ^ lane, 27) * _P1 + _P4
    tail = uint64_view[ends - (remaining & 7)]
    rows = np.flatnonzero(remaining & 4 > 0)
    state[rows] = _rotate(state[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(remaining & 3 > offset)
        state[rows] = (
            _rotate(state[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * _P5, 11) * _P1
        )

    hashes = mix64(state)
    for row in np.flatnonzero(lengths >= _LONG_SPAN):
        hashes[row] = xxhash.xxh64_intdigest(padded[starts[row] : ends[row]], seed)
    return hashes


def hash_longs(values: np.ndarray) -> np.ndarray:
    """Hash integers exactly as Spark's ``xxhash64`` hashes a ``bigint`` column."""
    starts = np.arange(len(values)) * 8
    return xxh64(values.astype("<i8").view(np.uint8), starts, starts + 8).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _P1 + second)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes, in about ``log2(length)`` passes."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = chain(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _rotate(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(state + lane * _P2, 31) * _P1


def _process_stripes(
    uint64_view: np.ndarray, starts: np.ndarray, counts: np.ndarray, seed: int
) -> np.ndarray:
    seeds = np.full(len(starts), seed, np.uint64)
    lanes = [seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1]
    for stripe in range(counts.max(initial=0)):
        rows = np.flatnonzero(counts > stripe)
        for lane_index, lane in enumerate(lanes):
            lane[rows] = _round(
                lane[rows],
                uint64_view[starts[rows] + _STRIPE * stripe + 8 * lane_index],
            )
    state = sum(_rotate(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
    for lane in lanes:
        state = (state ^ _round(np.uint64(0), lane)) * _P1 + _P4
    return state
