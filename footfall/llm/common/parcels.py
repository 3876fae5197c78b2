"""Pack many small records into one row, so that a shuffle moves a few bytes per record instead of a full row."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.common.arrays import (
    lengths_to_bounds,
    from_binary,
    run_bounds,
    to_binary,
)


class ShuffleRouter(NamedTuple):
    """Routes records to one of ``base ** hops`` addresses, resolving one address digit per shuffle.

    A sender emits at most ``base`` packed rows, so they stay large regardless of the number of addresses.
    """

    base: int
    hops: int

    @classmethod
    def covering(cls, n_addresses: int, fan_out: int) -> ShuffleRouter:
        """Return the router that covers ``n_addresses`` in the fewest hops, with up to ``fan_out`` rows per sender."""
        hops = next(hops for hops in itertools.count(1) if fan_out**hops >= n_addresses)
        return cls(min(fan_out, math.ceil(n_addresses ** (1 / hops))), hops)

    @property
    def addresses(self) -> int:
        return self.base**self.hops

    @property
    def onward_type(self) -> np.dtype:
        return np.min_scalar_type(self.addresses // self.base - 1)

    def step(self, address: int, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's next-hop address and the remaining digits of its target."""
        remaining, digit = np.divmod(targets, self.base)
        return address // self.base + digit * (
            self.addresses // self.base
        ), remaining.astype(self.onward_type)


def pack_records(
    addresses: np.ndarray, integers: Mapping[str, np.ndarray], **raw: np.ndarray
) -> dict:
    """Pack records into one row per ``address``, preserving their order, and return the columns.

    ``integers`` are delta-encoded as varints, which suits values that change little from record to
    record. ``raw`` fields are stored unencoded and can be read with ``from_binary``.
    """
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    bounds = run_bounds(addresses)
    return {
        "address": addresses[bounds[:-1]].astype(np.int64),
        **{
            name: _encode_varints(values[order].astype(np.int64), bounds)
            for name, values in integers.items()
        },
        **{name: to_binary(values[order], bounds) for name, values in raw.items()},
    }


def unpack_integers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode one integer field from any number of packed rows."""
    data, byte_bounds = from_binary(column, np.uint8)
    ends = np.flatnonzero(data < 0x80)
    zigzag = data[ends].astype(np.uint64)
    extra_bytes = np.diff(ends, prepend=-1) - 1
    for byte_index in range(1, extra_bytes.max(initial=0) + 1):
        multibyte = np.flatnonzero(extra_bytes >= byte_index)
        zigzag[multibyte] |= (data[ends[multibyte] - byte_index] & 0x7F).astype(
            np.uint64
        ) << 7 * byte_index
    prefix_sums = lengths_to_bounds(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    bounds = np.searchsorted(ends, byte_bounds)
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode deltas as big-endian zigzag varints: seven bits per byte, top bit set on all but the last byte."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    zigzag = (deltas << 1 ^ deltas >> 63).view(np.uint64)

    lengths = np.ones(len(values), np.int64)
    multibyte = [np.flatnonzero(zigzag >= 0x80)]
    while len(multibyte[-1]):
        lengths[multibyte[-1]] += 1
        multibyte.append(
            multibyte[-1][zigzag[multibyte[-1]] >> 7 * len(multibyte) >= 0x80]
        )
    offsets = lengths_to_bounds(lengths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[1:] - 1] = zigzag & 0x7F
    for byte_index, rows in enumerate(multibyte[:-1], start=1):
        data[offsets[rows + 1] - 1 - byte_index] = (
            zigzag[rows] >> 7 * byte_index & 0x7F | 0x80
        )
    return to_binary(data, offsets[bounds])
