"""A word-level cache that avoids tokenising the same word repeatedly.

With the usual pre-tokenisation regex of byte-level tokenizers, no match spans from non-whitespace
into whitespace or from a letter into a full stop or comma, and there is no lookbehind. Text can
therefore be split at these boundaries and each word tokenised independently, together with its
leading whitespace.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import Ragged

SPLIT_BEFORE_CHARS = ".,"


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether text with the given last two bytes may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def _find_word_starts(texts: Ragged) -> np.ndarray:
    data = texts.values
    space_idx = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    is_start = np.zeros(len(data) + 1, bool)
    is_start[space_idx] = ~_WHITESPACE_SUFFIX_TABLE[
        data[space_idx - 2], data[space_idx - 1]
    ]
    for delimiter in SPLIT_BEFORE_CHARS.encode():
        delimiter_idx = np.flatnonzero(data[1:] == delimiter) + 1
        is_start[delimiter_idx] = _IS_LETTER[data[delimiter_idx - 1]]
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


class WordCache:
    """Caches token ids per word in two Arrow arrays, using a third of the memory of a dict.

    When full, it evicts the newer half, since words seen early tend to be frequent.
    """

    def __init__(self, encode_words: Callable[[list[str]], Ragged], max_bytes: int):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as 32-bit token ids. Null texts produce empty rows."""
        data = Ragged.of_bytes(texts)
        starts = _find_word_starts(data)
        words = Ragged(data.values, starts).to_binary().dictionary_encode()
        cache_idx = self._entries(words.dictionary)
        token_ids = Ragged.of_bytes(self._ids.take(cache_idx).take(words.indices)).view(
            np.int32
        )
        return token_ids.joined(np.searchsorted(starts, data.offsets))

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and adding any misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_idx = pc.fill_null(
            pc.index_in(self._words, value_set=words), -1
        ).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encode_words(decode_texts(new_words)).to_binary()
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return cache_idx


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"").to_numpy(
        zero_copy_only=False
    )
    return [text.decode("utf-8", "replace") for text in raw]
