"""Min-max hashing of shingle sets (Ji, Li, Yan, Tian and Zhang, 2013), and exact comparison.

Under a random permutation two sets have the same minimum with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased samples per
hash evaluation. They are drawn without replacement, so they have lower variance than two minima.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from tillbook.llm.words import GOLDEN_GAMMA, Ragged, mix64

_CELLS_PER_PRODUCT = 2**22


def compute_minmax_signatures(
    sets: Ragged, num_permutations: int, seed: int = 0
) -> np.ndarray:
    """Compute signatures of non-empty sets, indexed by (minimum or maximum, permutation, set)."""
    # The values are already uniform hashes, so multiplying by an odd number permutes them well.
    multipliers = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + seed % 2**64
    )
    values = sets.values.astype(np.uint32) | 1
    permuted = np.empty_like(values)
    starts = sets.offsets[:-1]
    signatures = np.empty((2, num_permutations, len(sets)), np.uint32)
    for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures


@dataclass(frozen=True)
class Banding:
    """LSH banding where each group of ``rows`` permutations yields a min band and a max band."""

    groups: int
    rows: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, rows: int, miss_rate: float, seed: int = 0
    ) -> Self:
        """Choose enough bands to limit the false negative rate at ``threshold`` to ``miss_rate``."""
        band_match_prob = threshold**rows
        num_bands = (
            math.log(miss_rate) / math.log1p(-band_match_prob)
            if band_match_prob < 1
            else 1
        )
        return cls(math.ceil(num_bands / 2), rows, seed)

    def buckets(self, sets: Ragged) -> Ragged:
        """Return a 64-bit bucket key per band for each set. Empty sets get no keys."""
        non_empty = Ragged(sets.values, np.unique(sets.offsets))
        signatures = compute_minmax_signatures(
            non_empty, self.groups * self.rows, self.seed
        )
        bands = signatures.reshape(2 * self.groups, self.rows, len(non_empty))
        keys = np.arange(1, len(bands) + 1, dtype=np.uint64)[:, None]
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_GAMMA + bands[:, row])
        offsets = np.searchsorted(non_empty.offsets, sets.offsets) * len(bands)
        return Ragged(keys.T.ravel().view(np.int64), offsets)


def find_linked_components(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Label each set in a bounded block with the lowest index in its connected component.

    Two sets are linked if their exact Jaccard similarity is at least ``threshold``.
    """
    intersection = _compute_intersection_sizes(sets)
    union = sets.lengths[:, None] + sets.lengths - intersection
    adjacency = (
        intersection * threshold.denominator >= union * threshold.numerator
    ) & (intersection > 0)
    labels = np.arange(len(sets))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute intersection sizes for pairs of different sets by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.diff(sets.values[order]) == 0
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = sets.rows[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = _CELLS_PER_PRODUCT // len(sets)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
