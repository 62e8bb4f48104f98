"""Tests for the array helpers and shared DataFrame utilities."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import ascii_lower, create_documents_df, words_of
from tests.support import executed_plan, collect_sorted_rows
from tillbook.llm import tables, tasks
from tillbook.llm.words import bytes_before, hash_shingles, split_words, hash_words

TEXTS = st.lists(
    st.none() | st.text("abAé \t\n\x0b\x0c\r\x1c\xa0", max_size=30), max_size=6
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    word_ids, vocabulary = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert [vocabulary.take(row).to_pylist() for row in word_ids] == list(
        map(words_of, texts)
    )


@given(TEXTS)
def test_shingles_and_hashes_map_one_to_one(texts):
    hashes = hash_shingles(pa.array(texts, pa.string()), 3, short_rows_whole=True)
    shingles = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in (words_of(ascii_lower(text)) for text in texts)
    ]
    pairs = set(zip(sum(shingles, []), hashes.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))
    assert hashes.counted()[0].lengths.tolist() == [len(set(row)) for row in shingles]


def test_slices_are_size_bounded_and_keep_texts_intact():
    texts = pa.array(["x" * 4] * 4 + ["y" * 99, None, "", "z" * 11])
    batches = [texts[batch].to_pylist() for batch in tasks.iter_slices(texts, 10)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[1:]) <= 10 for batch in batches)


def test_file_writes_are_atomic(tmp_path):
    with pytest.raises(ConnectionError), tasks.new_file(
        f"file:{tmp_path}/a b/part"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "a b/part").exists()
    with tasks.new_file(f"file://{tmp_path}/a b/part") as file:
        file.write(b"whole")
    assert tasks.read_file(f"{tmp_path}/a b/part") == b"whole"


def test_split_by_id_handles_null_negative_and_boundary_ids(spark):
    ids = [None, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    docs_df = create_documents_df(spark, [(doc_id, "") for doc_id in ids])
    matched_df, unmatched_df = tables.split_by_id(
        docs_df, create_documents_df(spark, [(n, "") for n in ids[::2] * 2])
    )
    assert {row.doc_id for row in matched_df.collect()} == set(ids[::2])
    assert sorted(row.doc_id for row in unmatched_df.collect()) == sorted(ids[1::2])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1_000, False)])
def test_lookup_table_is_broadcast_based_on_measured_size(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillbook.operators.frames.MAX_BROADCAST_BYTES", limit)
    lookup_df = tables.materialize_for_join(
        spark.range(2).withColumn("long", lit("x" * 999))
    )
    plan = executed_plan(tables.join_on(spark.range(9), lookup_df, ["id"]))
    assert ("Broadcast" in plan) == is_broadcast


def test_skew_join_splits_null_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000).withColumn("key", expr("if(id % 3 = 0, NULL, id)"))
    assert "skew=true" in executed_plan(
        tables.join_on(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_offsets_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    offsets_df = tables.with_offset(spark.range(100), col("id"), col("id") % 3)
    expected = np.cumsum(np.arange(100) % 3) - np.arange(100) % 3
    assert sorted(collect_sorted_rows(offsets_df)) == list(enumerate(expected))


def test_word_hashes_match_xxhash_across_word_lengths():
    chars = "aZ\x00é語😀~" * 6
    words = [chars[start : start + size] for start in range(7) for size in range(1, 30)]
    texts = [
        " ".join(words),
        None,
        "",
        *words,
        " \t".join("x" * size for size in range(40)),
    ]
    expected = [
        [xxhash.xxh3_64_intdigest(word) for word in words_of(text)] for text in texts
    ]
    assert [
        row.tolist() for row in hash_words(pa.array(["skipped", *texts])[1:])
    ] == expected


@given(TEXTS, st.integers(0, 9))
def test_bytes_before_returns_word_boundary_offset(texts, word_index):
    byte_offsets = bytes_before(
        pa.array(texts, pa.string()), np.arange(len(texts)), word_index
    )
    suffixes = [
        (text or "").encode()[offset:].decode()
        for text, offset in zip(texts, byte_offsets, strict=True)
    ]
    assert list(map(words_of, suffixes)) == [
        words_of(text)[word_index:] for text in texts
    ]
