"""Test BPE encoding against tiktoken and decoding against Python's codec, using synthetic text."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillbook.llm import bpe, queries
from tillbook.llm.tasks import read_file
from tillbook.llm.transducer import END_OF_PIECE, MergeTransducer
from tillbook.llm.utf8 import Utf8Stream
from tillbook.llm.words import Ragged

CHARACTERS = st.characters(exclude_categories=["Cs"])
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def rank_file():
    return queries.vocabulary("tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    return bpe.parse_ranks(read_file(rank_file))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.TextEncoder(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken_encoder(ranks)


@pytest.mark.parametrize("seed", range(40))
def test_random_vocabulary_matches_tiktoken_despite_state_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, start=256)}
    transducer = MergeTransducer(ranks, max_transitions=99)
    reference_encoder = tiktoken_encoder(ranks, ".+")
    for _ in range(20):
        pieces = ["".join(rng.choices("aabc", k=rng.randint(0, 30))) for _ in range(10)]
        encoded = transducer.encode(Ragged.of_bytes(pa.array(pieces)))
        assert [ids.tolist() for ids in encoded] == list(map(reference_encoder, pieces))


@pytest.mark.parametrize("unit", [b"a", b"ab", b"-", b"international", b"0123456789"])
def test_tokens_are_emitted_after_bounded_lookahead(ranks, unit):
    token_lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
    emitted = MergeTransducer(ranks).run([*unit * 2_000, END_OF_PIECE])
    pending_bytes = np.cumsum(1 - emitted.holding(token_lengths[emitted.values]).sums())
    assert pending_bytes.max() <= 2 * token_lengths.max()
    assert token_lengths[emitted.values].sum() == len(unit) * 2_000


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeTransducer({b"a": 0})


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(CHARACTERS) | st.text("a1'sé. \n\t\x1c\x85\xa0\u2003\u2028\u3000"),
        max_size=4,
    )
)
def test_word_splitting_preserves_token_ids(encoder, expected_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(expected_ids, texts))


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Each probe merges with the next byte unless the split pattern separates them.
    probes = "a1!"
    pairs = [probe.encode() + byte for probe in probes for byte in BYTE_RANKS]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [probe.join(characters) for probe in probes]
    encoded = bpe.TextEncoder(ranks).encode(pa.array(texts))
    assert all(map(np.array_equal, encoded, map(tiktoken_encoder(ranks), texts)))


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    stream = Utf8Stream()
    text = "".join(stream.feed(bytes(chunk)) for chunk in chunks) + stream.finish()
    assert text == bytes(sum(chunks, [])).decode("utf-8", "replace")


def test_streaming_decoder_emits_character_on_its_final_token(ranks):
    single_byte_chunks = [[ranks[bytes([byte])]] for byte in "a😀é".encode()]
    pieces = list(
        bpe.TokenDecoder(ranks).stream([*single_byte_chunks, [], single_byte_chunks[1]])
    )
    assert pieces == ["a", "", "", "", "😀", "", "é", "", "", "\ufffd"]


def test_round_trips_edge_case_long_and_duplicate_documents(
    spark, rank_file, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(0), 400_000),
        "a" * 20_000,
        " " * 5_000 + "x",
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), rank_file
    )
    decoded_df = bpe.decode_documents(encoded_df, rank_file)
    expected = [(doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows]
    assert_same_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_conflicting_columns_preserved(decoded_df.drop("token_ids", "decoded"))


def test_unknown_and_null_ids_decode_to_replacement_characters(spark, rank_file):
    token_ids_df = create_df(
        spark,
        [(None,), ([],), ([64, None, -7, 10**6, 65],)],
        {"token_ids": "array<int>"},
    )
    decoded = collect_sorted_rows(
        bpe.decode_documents(token_ids_df, rank_file), "decoded"
    )
    assert decoded == [("",), ("",), ("a\ufffd\ufffd\ufffdb",)]


def test_round_trip_query_digests_match_tiktoken(spark, test_data, expected_ids):
    expected = []
    for row in pq.read_table(test_data / "sf0.01/documents.parquet").to_pylist():
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = [
            sha256(content).hexdigest() for content in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, test_data / "sf0.01"), expected)
