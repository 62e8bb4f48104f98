"""Tests that token files store the exact tokenizer output in order and support zero-copy reads."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.token_files import (
    TokenShard,
    read_documents,
    read_manifest,
    write_token_files,
)


def expected_documents(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@pytest.mark.parametrize(
    ("name", "end_id", "length"),
    [
        ("byte_bpe_50k.json", 0, 2048),
        ("byte_bpe_50k.json", 70_000, 1),
        ("word_bpe_49k.json", 5, 7),
    ],
)
def test_documents_round_trip_in_order_across_shards(
    spark, folder, configure, name, end_id, length
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    tokenizer_file = f"{os.environ['TOKENIZER_DIR']}/{name}"
    texts = [
        *EDGE_CASE_TEXTS,
        "!",
        random_text(rng, 250_000),
        *[random_text(rng, size) for size in range(40)],
    ]
    rows = [
        *zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True),
        (None, "no id"),
    ]
    rows += rows[3:5]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    write_token_files(
        docs_df, folder, tokenizer_file, end_id=end_id, sequence_length=length
    )
    assert read_manifest(folder).count() > 1
    assert_same_rows(
        read_documents(folder), list(expected_documents(rows, tokenizer_file, end_id))
    )


def test_sequences_are_zero_copy_and_mask_only_padding(spark, folder):
    rows = [(0, random_text(random.Random(1), 250_000))]
    tokenizer_file = queries.vocabulary("json")
    write_token_files(
        create_documents_df(spark, rows),
        folder,
        tokenizer_file,
        end_id=9,
        sequence_length=100,
    )
    [(file_name, n_tokens, n_sequences)] = collect_sorted_rows(
        read_manifest(folder), "file", "n_tokens", "n_sequences"
    )
    shard = TokenShard(f"{folder.path}/{file_name}")
    allocated_before = pa.total_allocated_bytes()
    sequences = list(shard)
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(shard) == len(sequences) == n_sequences
    layouts = {(len(ids), len(mask), ids.dtype.name) for ids, mask in sequences}
    assert layouts == {(100, 100, "uint16")}
    [(*_, expected_bytes)] = expected_documents(rows, tokenizer_file, 9)
    stored_ids = np.concatenate([ids for ids, _ in sequences])
    assert stored_ids[:n_tokens].astype("<u4").tobytes() == expected_bytes
    assert shard[-1][1].to_pylist() == [i < n_tokens % 100 for i in range(100)]


def test_ignores_files_not_in_manifest_and_rejects_overwrite(spark, folder):
    docs_df = create_documents_df(spark, ["one", "two"])
    tokenizer_file = queries.vocabulary("json")
    write_token_files(docs_df, folder, tokenizer_file, end_id=0)
    Path(folder.path, "tokens-00000099.arrow").write_bytes(
        b"made-up debris of a lost task"
    )
    assert read_documents(folder).count() == 2
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, tokenizer_file, end_id=0)


def test_query_checksums_match_tokenizer_output(spark, test_data):
    rows = collect_sorted_rows(
        pq.read_table(
            test_data / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = expected_documents(rows, queries.vocabulary("json"), 0)
    assert_same_rows(
        queries.token_file_index(spark, test_data / "sf0.01"),
        [
            (*index_fields, zlib.crc32(token_bytes))
            for *index_fields, token_bytes in expected
        ],
    )
