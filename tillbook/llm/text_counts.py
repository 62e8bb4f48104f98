"""Exact counts over the full text of each document, used by the quality filter rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import (
    GOLDEN_GAMMA,
    Ragged,
    coverage_mask,
    mix64,
    rolling_hashes,
    split_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def compute_text_counts(
    texts: pa.Array, tokenized: tuple[Ragged, pa.Array] | None = None
) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` per text. Pass ``tokenized`` to reuse a ``split_words`` result.

    The columns count words, code points in words, ``SYMBOLS`` characters, non-blank lines that
    duplicate an earlier line, and words in n-grams of length ``REPEAT_WINDOW`` that occur more
    than once in the text.
    """
    word_ids, vocabulary = tokenized or split_words(texts)
    text_bytes = Ragged.of_bytes(texts)
    return {
        "n_words": word_ids.lengths,
        "word_chars": word_ids.holding(
            pc.utf8_length(vocabulary).to_numpy()[word_ids.values]
        ).sums(),
        "n_symbols": text_bytes.where(_IS_SYMBOL[text_bytes.values]).lengths,
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, text_bytes), np.int64, len(text_bytes)
        ),
        "n_repeat_words": _count_repeated_words(word_ids),
    }


def _count_duplicate_lines(text: np.ndarray) -> int:
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: Ragged) -> np.ndarray:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    word_hashes = mix64(
        word_ids.rows.astype(np.uint64) * GOLDEN_GAMMA
        + word_ids.values.astype(np.uint64)
    )
    window_hashes = rolling_hashes(word_ids.holding(word_hashes), REPEAT_WINDOW).values
    starts = np.flatnonzero(word_ids.remaining >= REPEAT_WINDOW)[
        _is_duplicate(window_hashes)
    ]
    windows = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    windows[:, 0] = word_ids.rows[starts]
    windows[:, 1:] = word_ids.values[starts[:, None] + np.arange(REPEAT_WINDOW)]
    starts = starts[_is_duplicate(windows.view(f"V{4 * (REPEAT_WINDOW + 1)}").ravel())]
    return word_ids.where(
        coverage_mask(len(word_ids.values), starts, starts + REPEAT_WINDOW)
    ).lengths


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
