"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). A nondeterministic transducer can therefore guess token boundaries and validate only adjacent
pairs. The subset construction tracks all candidates at once and emits a token as soon as they agree
on it. The required lookahead depends on the vocabulary, not on the input text.
"""

import marshal
import math
from array import array
from collections.abc import Callable, Hashable, Mapping
from functools import cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillbook.llm.tasks import iter_slices_by_size
from tillbook.llm.words import Ragged

MAX_TRANSITIONS = 2**18
END_OF_PIECE = 256

_ALPHABET_SIZE = 257
_SYMBOLS_PER_RUN = 2**17

# A candidate tokenisation: its pending (complete but not yet emitted) tokens and partial token.
type Guess = tuple[tuple[int, ...], bytes]


class _LazyDict(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, factory: Callable):
        self._build = factory

    def __missing__(self, key: Hashable):
        value = self[key] = self._build(key)
        return value


class _KeyIndexer(dict):
    """Assigns each key a zero-based index on first access; ``in_order`` is the reverse lookup."""

    def __init__(self):
        self.in_order = []

    def __missing__(self, key: bytes) -> int:
        self.in_order.append(key)
        return self.setdefault(key, len(self))


class MergeTransducer:
    """A BPE encoder equivalent to repeatedly merging the lowest-ranked pair, leftmost first.

    States and transitions are built lazily and cached. The cache is cleared once it exceeds
    ``max_transitions``, which bounds memory without affecting the output.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._merges = cache(self._compile_merges)
        self._forget()

    def encode(self, pieces: Ragged) -> Ragged:
        """Encode the bytes of each piece as token ids."""
        symbols = np.insert(
            pieces.values.astype(np.int16), pieces.offsets[1:], END_OF_PIECE
        )
        offsets = pieces.offsets + np.arange(len(pieces) + 1)
        encoded = []
        for batch in iter_slices_by_size(pieces.lengths + 1, _SYMBOLS_PER_RUN):
            bounds = offsets[batch.start : batch.stop + 1]
            encoded.append(
                self.run(symbols[bounds[0] : bounds[-1]].tolist()).joined(
                    bounds - bounds[0]
                )
            )
        return Ragged.stacked(encoded, np.int32)

    def run(self, symbols: list[int]) -> Ragged:
        """Return the tokens emitted for each input symbol (a byte or ``END_OF_PIECE``)."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        transitions, transition = self._transitions, 0
        path = [
            transition := transitions[(transition >> 32) + symbol] for symbol in symbols
        ]
        outputs = pa.array(self._outputs.in_order, pa.large_binary())
        return Ragged.of_bytes(
            outputs.take(np.array(path, np.int64) & 0xFFFFFFFF)
        ).view(np.int32)

    def _forget(self) -> None:
        """Reset the cache. States are serialised, as tuples would use several times the memory."""
        self._transitions = _LazyDict(self._step)
        self._states, self._outputs = _KeyIndexer(), _KeyIndexer()
        self._transition([], (), is_whole=True)

    def _transition(
        self, candidates: list[Guess], emitted: tuple[int, ...], is_whole: bool
    ) -> int:
        """Pack the target state's base key (high 32 bits) and the output index (low 32 bits)."""
        state = self._states[marshal.dumps((candidates, is_whole), 2)]
        return (state * _ALPHABET_SIZE << 32) + self._outputs[
            array("i", emitted).tobytes()
        ]

    def _step(self, key: int) -> int:
        """Build a transition. ``is_whole`` means the first candidate spans the piece so far."""
        state, symbol = divmod(key, _ALPHABET_SIZE)
        candidates, is_whole = marshal.loads(self._states.in_order[state])
        completed = self._closed(candidates) if candidates else ()
        if symbol == END_OF_PIECE:
            # A piece that is in the vocabulary maps to that token, even if no merges produce it.
            token = (
                self._ranks.get(candidates[0][1]) if candidates and is_whole else None
            )
            return self._transition(
                [], completed if token is None else (token,), is_whole=True
            )
        next_byte = bytes([symbol])
        candidates = [
            (pending, partial + next_byte)
            for pending, partial in candidates
            if partial + next_byte in self._prefixes
        ]
        candidates.append((completed, next_byte))
        emitted = commonprefix([pending for pending, _ in candidates])
        is_whole = is_whole and not candidates[0][0]
        remaining = [
            (pending[len(emitted) :], partial) for pending, partial in candidates
        ]
        return self._transition(remaining, emitted, is_whole)

    def _closed(self, candidates: list[Guess]) -> tuple[int, ...]:
        """Return the pending and final tokens of the only candidate that can end a token here."""
        return next(
            (*pending, token)
            for pending, partial in candidates
            if (token := self._ranks.get(partial)) is not None
            and self._merges(token)
            and (not pending or self._stay_apart(pending[-1], token))
        )

    def _compile_merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """List the token's merges, each as its rank and the first and last parts before the merge.

        The list ends with an infinite-rank sentinel holding the full token. It is empty if merging
        cannot produce the token.
        """
        parts = [bytes([byte]) for byte in self._tokens[token]]
        merges = []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (rank := min(ranks)) == math.inf:
                return []
            merges.append((rank, parts[0], parts[-1]))
            index = ranks.index(rank)
            parts[index : index + 2] = [self._tokens[rank]]
        return [*merges, (math.inf, parts[0], parts[0])]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that two adjacent tokens are fully built with no merge across their boundary."""
        left_merges = iter(self._merges(left))
        right_merges = iter(self._merges(right))
        (left_rank, _, suffix), (right_rank, prefix, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_rank = self._ranks.get(suffix + prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, suffix = next(left_merges)
            else:
                right_rank, prefix, _ = next(right_merges)
