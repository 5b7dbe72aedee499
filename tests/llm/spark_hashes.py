"""Python implementations of Spark's ``hash`` and ``xxhash64`` for strings and 64-bit integers.

Both Spark functions skip nulls and use each value's hash as the seed for the next.
"""

from __future__ import annotations

import struct

import xxhash

_SEED = 42
_UINT32_MASK = 0xFFFFFFFF


def _encode_values(values):
    return (
        value.encode() if isinstance(value, str) else struct.pack("<q", value)
        for value in values
    )


def _to_signed(value, bits):
    return value - (value >> bits - 1 << bits)


def _rotate_left(value, bits):
    return (value << bits | (value & _UINT32_MASK) >> 32 - bits) & _UINT32_MASK


def murmur3(*values):
    """Compute Spark's ``hash``: 32-bit MurmurHash3, except that each tail byte is mixed as its own signed block."""
    state = _SEED
    for data in _encode_values(values):
        for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
            state = (
                _rotate_left(
                    state ^ _rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13
                )
                * 5
                + 0xE6546B64
            ) & _UINT32_MASK
        state ^= len(data)
        for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * multiplier & _UINT32_MASK
    return _to_signed(state, 32)


def xxhash64(*values):
    """Compute Spark's ``xxhash64``."""
    state = _SEED
    for data in _encode_values(values):
        state = xxhash.xxh64_intdigest(data, state)
    return _to_signed(state, 64)
