"""Tests for the queries (against reference SQL and on empty tables) and the end-to-end pipeline."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    apply_random_edits,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tillbook.llm import queries, sql
from tillbook.llm.bpe import decode_documents
from tillbook.session import materialize

QUERIES = [
    queries.bpe_round_trip,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.token_file_index,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.warc_round_trip,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    corpus_pipeline.run,
]


def write_tables(folder, docs=(), labels=()):
    pq.write_table(
        create_arrow_table(docs, {**DOCUMENTS_SCHEMA, "source": "string"}),
        folder / "documents.parquet",
    )
    pq.write_table(create_arrow_table(labels, LABELS_SCHEMA), folder / "labels.parquet")
    pq.write_table(create_arrow_table([], PAGES_SCHEMA), folder / "pages.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP),
    ],
    ids=["exact", "near", "warc"],
)
def test_query_matches_reference_sql(spark, test_data, query, statement):
    actual = query(spark, test_data / "sf0.01")
    expected = run_sql(test_data / "sf0.01", statement)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """Write synthetic tables with nulls, duplicates, invalid UTF-8 and output column name conflicts."""
    data_dir = tmp_path_factory.mktemp("odd")
    ids = pa.array([None, 1, 1, 2, 3, 2**63 - 1])
    texts = pa.array([b"a b", b"same", b"same", None, b"\xff\xe2\x82 " * 60, b""]).view(
        pa.string()
    )
    labels = pa.array([1, 0, None, 1, 0, 7])
    nulls = pa.nulls(len(ids), pa.string())
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": nulls},
        "labels": {"doc_id": ids, "quality": labels, "toxic": labels},
        "pages": {"page_id": ids, "url": nulls, "html": texts},
    }
    output_names = "kept size target repeats quality toxicity host verdict good passages decoded label"
    for name, columns in tables.items():
        conflicting_columns = dict.fromkeys(output_names.split(), ["mine"] * len(ids))
        pq.write_table(
            pa.table(conflicting_columns | columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES[:-1])
def test_query_preserves_edge_case_rows_without_leaking_conflicting_columns(
    spark, odd_tables, query
):
    rows = query(spark, odd_tables).collect()
    assert len(rows) == 6
    assert not any("mine" in tuple(row) for row in rows)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [random_text(rng, 100) for _ in range(40)]
    # Add synthetic junk, a duplicate with different whitespace and a near-duplicate with one word edited.
    junk = [" | ".join(random_words(rng, 60)) for _ in range(20)]
    texts = [
        *clean,
        *junk,
        clean[0].replace(" ", "\n"),
        apply_random_edits(rng, clean[1], 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "small" if doc_id < 10 else None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(5, 55)]
    data_dir = write_tables(tmp_path, [*rows, rows[2], (None, clean[3], None)], labels)

    input_df = docs_df = with_conflicting_columns(
        queries.table(spark, data_dir, "documents")
    )
    stage_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_counts.append(docs_df.count())
    assert stage_counts == [44, 41, 40, 60]

    decoded_df = decode_documents(
        corpus_pipeline.run(spark, data_dir), queries.vocabulary("tiktoken")
    )
    occurrences = Counter(
        collect_sorted_rows(decoded_df, "doc_id", "decoded", "source")
    )
    assert set(occurrences) == set(rows[:40])
    assert [occurrences[row] for row in rows[:10]] == [2] * 10
    assert sorted(occurrences[row] for row in rows[10:40]) == [1] * 20 + [2] * 10
