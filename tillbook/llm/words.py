"""Vectorised word splitting and shingling for batches of texts, backed by flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.short_hashes import hash_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def find_candidate_indices(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of all unsigned hashes found in ``targets``, plus some false positives."""
    mask = 2 ** (len(targets).bit_length() + 3) - 1
    is_occupied = np.zeros(mask + 1, bool)
    is_occupied[targets.view(np.int64) & mask] = True
    return np.flatnonzero(is_occupied[hashes.view(np.int64) & mask])


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Stably ``argsort`` unsigned hashes, presorting on the high bits, which rarely tie."""
    mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Create a zero-copy view of each text's bytes. Null texts become empty rows."""
        binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Convert numeric Arrow lists. Null lists become empty rows and null elements become -1."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        return cls(
            pc.fill_null(lists.flatten(), -1).to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"], dtype: type) -> Self:
        """Concatenate the rows of all parts, in order."""
        values = np.concatenate([np.empty(0, dtype), *(part.values for part in parts)])
        lengths = np.concatenate(
            [np.empty(0, np.int64), *(part.lengths for part in parts)]
        )
        return cls(values, lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self):
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def view(self, dtype: type) -> "Ragged":
        """Reinterpret each row's bytes as ``dtype``."""
        offsets = self.offsets * self.values.itemsize // np.dtype(dtype).itemsize
        return Ragged(self.values.view(dtype), offsets)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive ``bounds`` into a single row."""
        return Ragged(self.values, self.offsets[bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype=np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )


def ragged_arange(starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Return a ragged array whose row ``i`` is ``arange(starts[i], stops[i])``."""
    offsets = lengths_to_offsets(stops - starts)
    shifts = np.repeat(starts - offsets[:-1], stops - starts)
    return Ragged(np.arange(offsets[-1]) + shifts, offsets)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded words; return the ids per text and the dictionary."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = words.flatten().dictionary_encode()
    word_ids = Ragged(encoded.indices.to_numpy(), words.offsets.to_numpy())
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return word_ids.where(is_word[word_ids.values]), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def word_bounds(data: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return word start offsets (grouped by text) and end offsets into the flat byte buffer."""
    is_word = (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
    is_mid_word = np.zeros(len(is_word) + 1, bool)
    is_mid_word[1:-1] = is_word[:-1] & is_word[1:]
    is_mid_word[data.offsets] = False
    starts, ends = (
        np.flatnonzero(is_word & ~mask) for mask in (is_mid_word[:-1], is_mid_word[1:])
    )
    return Ragged(starts, starts.searchsorted(data.offsets)), ends + 1


def bytes_before(
    texts: pa.Array, row_idx: np.ndarray, word_idx: np.ndarray
) -> np.ndarray:
    """Return each given word's byte offset in its text, or the text length if past the last word."""
    data = Ragged.of_bytes(texts)
    starts, _ = word_bounds(data)
    positions = np.append(starts.values, len(data.values)).take(
        starts.offsets[row_idx] + word_idx, mode="clip"
    )
    return np.minimum(positions, data.offsets[row_idx + 1]) - data.offsets[row_idx]


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word in each text."""
    data = Ragged.of_bytes(texts)
    starts, stops = word_bounds(data)
    return starts.holding(hash_ranges(data.values, starts.values, stops))


def rolling_hashes(
    hashes: Ragged, size: int, *, short_rows_whole: bool = False
) -> Ragged:
    """Hash each sliding window of ``size`` hashes within a row, in order.

    Shorter rows produce no hashes or, with ``short_rows_whole``, a single hash of the whole row.
    """
    if not short_rows_whole:
        windows = _polynomial_hashes(hashes.values, size)
        counts = np.maximum(hashes.lengths - size + 1, 0)
        is_valid = np.ones(len(hashes.values), bool)
        is_valid[
            ragged_arange(hashes.offsets[:-1] + counts, hashes.offsets[1:]).values
        ] = False
        return Ragged(
            mix64(windows[is_valid[: len(windows)]]), lengths_to_offsets(counts)
        )
    windows = hashes.values.copy()
    for step in range(1, size):
        windows *= GOLDEN_GAMMA
        windows[:-step] += hashes.values[step:] * (hashes.remaining[:-step] > step)
    is_valid = hashes.remaining >= size
    is_valid[hashes.offsets[:-1][hashes.lengths > 0]] = True
    return hashes.holding(mix64(windows)).where(is_valid)


def _polynomial_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``size`` values in O(log size) passes."""
    if size == 1:
        return values
    suffix_size = 1 if size % 2 else size // 2
    prefixes = _polynomial_hashes(values, size - suffix_size)
    suffixes = (values if size % 2 else prefixes)[size - suffix_size :]
    return (
        prefixes[: len(suffixes)]
        * np.uint64(pow(int(GOLDEN_GAMMA), suffix_size, 2**64))
        + suffixes
    )


def hash_shingles(
    texts: pa.Array, size: int, *, short_rows_whole: bool = False
) -> Ragged:
    """Return a 64-bit hash of each ``size``-word shingle in each text, after lower-casing A-Z."""
    return rolling_hashes(
        hash_words(pc.ascii_lower(texts)), size, short_rows_whole=short_rows_whole
    )


def coverage_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of ``length`` positions, true where covered by a ``[start, stop)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
