"""Compact windows (Peng, Wang and Deng, "Near-duplicate sequence search at scale", 2023).

Take the Cartesian tree of a text's token hashes, with the minimum at the root. The subtree of the
token at ``centre`` spans a window, and all subsequences that lie in the window and contain the
centre have that token as their min-hash. One window therefore represents a quadratic number of
subsequences. For subsequences of at least ``w`` tokens, only the top of the tree is needed: about
two nodes per ``w`` tokens.
"""

import numpy as np

from tillbook.llm.words import Ragged

_POSITION_BITS = 32


def compact_windows(
    hashes: np.ndarray, tokens: Ragged, min_width: int, *, clipped: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first, centre and last token of each row's windows of at least ``min_width``.

    ``hashes`` has one hash per token, and the results are indices into it. On ties, the leftmost
    hash is the ancestor. With ``clipped``, a window extends no further to either side than a run
    of ``min_width`` tokens containing its centre.
    """
    ranks = hashes & ~np.uint64(2**_POSITION_BITS - 1)
    ranks |= np.arange(len(hashes), dtype=np.uint64)
    # A node spans at least min_width tokens iff it is the minimum of some run of that length.
    minima = _sliding_minima(ranks, min_width)
    fits_in_row = tokens.remaining[: len(minima)] >= min_width
    same_as_previous = np.zeros(len(minima) + 1, bool)
    same_as_previous[1:-1] = (
        (minima[1:] == minima[:-1]) & fits_in_row[1:] & fits_in_row[:-1]
    )
    first_runs = np.flatnonzero(fits_in_row & ~same_as_previous[:-1])
    nodes = minima[first_runs]
    centres = (nodes & (2**_POSITION_BITS - 1)).astype(np.int64)
    if clipped:
        return (
            first_runs,
            centres,
            np.flatnonzero(fits_in_row & ~same_as_previous[1:]) + min_width - 1,
        )

    # A subtree ends at the nearest smaller hash on each side. That is an ancestor, so also a node.
    padded_centres = np.concatenate([[-1], centres, [len(ranks)]])
    previous_smaller = padded_centres[_previous_smaller_indices(nodes) + 1]
    next_smaller = padded_centres[
        len(nodes) - _previous_smaller_indices(nodes[::-1])[::-1]
    ]
    rows = tokens.rows[centres]
    starts = np.maximum(previous_smaller + 1, tokens.offsets[rows])
    return starts, centres, np.minimum(next_smaller, tokens.offsets[rows + 1]) - 1


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller element, or -1, using binary descent."""
    minima = [values]
    while (span := 2 ** (len(minima) - 1)) * 2 <= len(values):
        minima.append(np.minimum(minima[-1][:-span], minima[-1][span:]))
    left_bounds = np.arange(len(values))
    for level in reversed(range(len(minima))):
        candidates = left_bounds - 2**level
        can_extend = (candidates >= 0) & (
            minima[level][np.maximum(candidates, 0)] >= values
        )
        left_bounds = np.where(can_extend, candidates, left_bounds)
    return left_bounds - 1
