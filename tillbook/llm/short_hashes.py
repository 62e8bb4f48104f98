"""Vectorised 64-bit XXH3 hashing of words.

The overhead of calling ``xxhash`` far exceeds the cost of hashing one word. For inputs of up to 16
bytes, XXH3 is a few arithmetic operations on the leading and trailing bytes, which NumPy can apply
to all such words at once.
"""

import numpy as np
import xxhash

_LOW_32_BITS_MASK = 2**32 - 1


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the ``xxhash.xxh3_64`` hash of each ``data[start:stop]``, which must be non-empty."""
    sizes = stops - starts
    hashes = np.empty(len(starts), np.uint64)
    size_classes = (
        (1, 3, _hash_up_to_3_bytes),
        (4, 8, _hash_up_to_8_bytes),
        (9, 16, _hash_up_to_16_bytes),
        (17, len(data), _hash_individually),
    )
    for min_size, max_size, hash_fn in size_classes:
        rows = np.flatnonzero((min_size <= sizes) & (sizes <= max_size))
        if len(rows):
            hashes[rows] = hash_fn(data, starts[rows], sizes[rows])
    return hashes


def _hash_up_to_3_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    parts = data[starts + sizes - 1], sizes, data[starts], data[starts + (sizes >> 1)]
    packed = (
        np.stack(parts, axis=1, dtype=np.uint8, casting="unsafe").view("<u4").ravel()
    )
    hashes = (packed ^ 0x87275A9B).astype(np.uint64) * 0xC2B2AE3D27D4EB4F
    hashes ^= hashes >> 29
    hashes *= 0x165667B19E3779F9
    return hashes ^ (hashes >> 32)


def _hash_up_to_8_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    prefix, suffix = _read_prefix_and_suffix(data, starts, sizes, 4)
    hashes = (prefix << 32 | suffix) ^ 0xC73AB174C5ECD5A2
    hashes ^= hashes << 49 ^ hashes >> 15 ^ hashes << 24 ^ hashes >> 40
    hashes *= 0x9FB21C651E98DF25
    hashes ^= (hashes >> 35) + sizes.view(np.uint64)
    hashes *= 0x9FB21C651E98DF25
    return hashes ^ (hashes >> 28)


def _hash_up_to_16_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    prefix, suffix = _read_prefix_and_suffix(data, starts, sizes, 8)
    prefix ^= 0x6782737BEA4239B9
    suffix ^= 0xAF56BC3B0996523A
    hashes = (
        sizes.view(np.uint64)
        + prefix.byteswap()
        + suffix
        + (prefix * suffix ^ _multiply_high_64(prefix, suffix))
    )
    hashes ^= hashes >> 37
    hashes *= 0x165667919E3779F9
    return hashes ^ (hashes >> 32)


def _hash_individually(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    raw_bytes = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    return np.array(
        [xxhash.xxh3_64_intdigest(raw_bytes[start:stop]) for start, stop in bounds],
        np.uint64,
    )


def _read_prefix_and_suffix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> list[np.ndarray]:
    """Read the first and last ``width`` bytes of each range as little-endian integers."""
    uint_view = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=[1])
    return [
        uint_view[offsets].astype(np.uint64, copy=False)
        for offsets in (starts, starts + sizes - width)
    ]


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    left_low = left & _LOW_32_BITS_MASK
    left_high = left >> 32
    right_low = right & _LOW_32_BITS_MASK
    right_high = right >> 32
    cross_term = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross_term >> 32)
        + ((left_low * right_high + (cross_term & _LOW_32_BITS_MASK)) >> 32)
    )
