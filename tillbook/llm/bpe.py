"""Byte-level BPE encoding and decoding of documents."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.tables import pack, unpack
from tillbook.llm.tasks import apply_in_slices, read_file, make_struct_array
from tillbook.llm.transducer import MergeTransducer
from tillbook.llm.utf8 import Utf8Stream
from tillbook.llm.word_cache import WordCache, decode_texts
from tillbook.llm.words import Ragged

# Pre-tokenization pattern for byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken does not classify as either.
_POST_UNICODE_16_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_IDS_PER_CHUNK = 4096
_MAX_CACHE_BYTES = 12 * 2**20


def encode_documents(
    docs: DataFrame, rank_file: str, *, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text with the ranks in a ``.tiktoken`` file.

    No special tokens are used. Null and empty texts produce an empty list, and duplicate rows are
    each encoded. The file is only needed on the submitting machine. With ``verify``, the ids are
    decoded again, and the job fails if any text does not round-trip.
    """
    ranks = read_file(rank_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(ranks).encode(texts)
        if verify and list(map(_get_decoder(ranks).decode, ids)) != decode_texts(texts):
            raise ValueError(
                f"a text does not survive the round trip through {rank_file}"
            )
        return ids.to_lists()

    return docs.withColumn("token_ids", apply_in_slices(encode, "array<int>", "text"))


def decode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``token_ids``.

    A null or empty list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes
    decode to U+FFFD.
    """
    ranks = read_file(rank_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_decoder(ranks).decode, Ragged.of_lists(id_lists)), pa.string()
        )

    return docs.withColumn("decoded", apply_in_slices(decode, "string", "token_ids"))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode in one step to audit a vocabulary, adding ``token_bytes`` and ``decoded``.

    ``token_bytes`` contains the ids as little-endian unsigned 32-bit integers.
    """
    ranks = read_file(rank_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(ranks).encode(texts)
        packed = ids.holding(ids.values.astype("<u4")).to_binary().cast(pa.binary())
        return make_struct_array(
            ids=packed, text=pa.array(map(_get_decoder(ranks).decode, ids), pa.string())
        )

    result = apply_in_slices(
        encode_and_decode, "struct<ids: binary, text: string>", "text"
    )
    return unpack(
        pack(docs, trip=result), token_bytes=col("trip.ids"), decoded=col("trip.text")
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line has a Base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _PreTokenizer:
    """Pins the split pattern's letters and numbers to Unicode 16, as ``regex`` has newer ones."""

    def __init__(self):
        newer_chars = regex.sub(
            r"\s*(\w+)\s*",
            lambda match: chr(int(match[1], 16)),
            _POST_UNICODE_16_CHARACTERS,
        )
        pinned_pattern = regex.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--[{newer_chars}]]",
            SPLIT_PATTERN,
        )
        self._newer = regex.compile(f"[{newer_chars}]")
        self._plain = regex.compile(SPLIT_PATTERN)
        self._pinned = regex.compile(pinned_pattern, regex.VERSION1)

    def pattern_for(self, words: list[str]) -> regex.Pattern:
        """Return the pinned pattern if newer characters occur, else its faster plain equivalent."""
        alphabet = "".join(set("".join(words)))
        return self._pinned if self._newer.search(alphabet) else self._plain


class TextEncoder:
    """Encodes texts as token ids, handling each match of the split pattern independently."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = MergeTransducer(ranks)
        self._splitter = _PreTokenizer()
        self._words = WordCache(self._encode_words, _MAX_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._words.encode(texts)

    def _encode_words(self, words: list[str]) -> Ragged:
        split = self._splitter.pattern_for(words).findall
        pieces = []
        offsets = [0]
        for word in words:
            pieces += split(word)
            offsets.append(len(pieces))
        encoded = self._transducer.encode(
            Ragged.of_bytes(pa.array(pieces, pa.large_string()))
        )
        return encoded.joined(np.array(offsets))


class TokenDecoder:
    """Decodes token ids incrementally, handling tokens that end within a multi-byte character."""

    def __init__(self, ranks: dict[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        tokens = ["�".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any buffered bytes."""
        utf8_stream = Utf8Stream()
        for chunk in chunks:
            # Viewing the ids as unsigned makes negative ids out-of-vocabulary too.
            ids = np.minimum(np.asarray(chunk, np.int32).view(np.uint32), self._unknown)
            yield utf8_stream.feed(self._tokens.take(ids).buffers()[2].to_pybytes())
        yield utf8_stream.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode the token ids of a whole document."""
        starts = range(0, len(ids), _IDS_PER_CHUNK)
        return "".join(
            self.stream(ids[start : start + _IDS_PER_CHUNK] for start in starts)
        )


@lru_cache(1)
def _get_encoder(ranks: bytes) -> TextEncoder:
    """Return the worker's cached encoder, so transducer states are reused across tasks."""
    return TextEncoder(parse_ranks(ranks))


@lru_cache(1)
def _get_decoder(ranks: bytes) -> TokenDecoder:
    return TokenDecoder(parse_ranks(ranks))
