"""Golomb-Rice coding of sorted integers: each delta is a unary quotient and a binary remainder."""

import struct

import numpy as np

# Number of encoded values and the bit width of each remainder.
_HEADER = struct.Struct("<IB")


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode non-negative, ascending 64-bit integers in about 1.5 + log2(mean delta) bits each."""
    count = len(sorted_values)
    if not count:
        return _HEADER.pack(0, 0)
    bit_width = max((int(sorted_values[-1]) // count).bit_length() - 1, 0)
    deltas = np.diff(sorted_values, prepend=0).astype("<i8")
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(count, 8), 1, bit_width, "little"
    )
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return _HEADER.pack(count, bit_width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = np.zeros((count, 8), np.uint8)
    low_bytes = np.packbits(
        bits[: count * bit_width].reshape(count, bit_width), 1, "little"
    )
    remainders[:, : low_bytes.shape[1]] = low_bytes
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) | remainders.view("<i8").ravel())
