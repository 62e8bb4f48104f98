"""Tests for exact text counts, labelled sampling and the quality classifier. Junk text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.linear import labelled_sample, minimise
from tillbook.llm.quality import drop_low_quality, score_quality, train_quality
from tillbook.llm.text_counts import COUNT_COLUMNS, compute_text_counts


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality(
        create_documents_df(spark, ["text"]), create_df(spark, [], LABELS_SCHEMA)
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "é<\t", "\n", "\r\n"]), max_size=60
        )
    )
)
def test_counts_match_brute_force(fragments):
    texts = [*map("".join, fragments), *EDGE_CASE_TEXTS, "a " * 7, "a " * 8, "a " * 9]
    counts = compute_text_counts(pa.array(texts))
    rows = list(zip(*(counts[name] for name in COUNT_COLUMNS), strict=True))
    assert rows == list(map(brute_force, texts))


def test_thresholds_are_inclusive(spark, untrained):
    rng = random.Random(0)
    repeated_text = random_text(rng, 15)
    texts = [
        random_text(rng, 19),
        random_text(rng, 20),
        *[f"{repeated_text} {random_text(rng, n)} {repeated_text}" for n in (69, 70)],
    ]
    scored_df = score_quality(create_documents_df(spark, texts), untrained)
    expected = [(0, True, False), (1, False, True), (2, True, False), (3, False, True)]
    assert collect_sorted_rows(scored_df, "doc_id", "base_failed", "kept") == expected


def test_labelled_sample_returns_distinct_untruncated_texts_within_limits(spark):
    texts = [f"{i:03} " * 25 for i in range(50)]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (50, texts[0]), (51, "x" * 9_999)]
    )
    labels = [(n, 1, None) for n in (*range(48), 51, 99, None)] + [
        (48, None, 0),
        (49, 7, 0),
        (50, 0, 0),
    ]
    labels = create_df(spark, labels, LABELS_SCHEMA)
    full_sample, mean_labels = labelled_sample(docs_df, labels, "quality", 100, 9_000)
    expected = dict.fromkeys(texts[:48], 1) | {texts[0]: 0.5}
    assert dict(zip(full_sample.to_pylist(), mean_labels, strict=True)) == expected
    assert labelled_sample(docs_df, labels, "quality", 7, 9_000)[0] == full_sample[:7]
    assert (
        labelled_sample(docs_df.coalesce(1), labels, "quality", 100, 550)[0]
        == full_sample[:5]
    )


def test_optimiser_converges_on_ill_conditioned_objective():
    scales = np.logspace(0, 3, 6)
    optimum = np.arange(6.0)
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 6
    )
    assert solution == pytest.approx(optimum, abs=0.01)


def test_drop_low_quality_handles_unlabelled_edge_case_and_long_documents(spark):
    rng = random.Random(1)
    texts = [
        rng.choice([" ", " ", " ~~ "]).join(random_words(rng, 60)) for _ in range(160)
    ]
    labels_df = create_df(
        spark,
        [(n, int("~" not in text), 0) for n, text in enumerate(texts[:100])],
        LABELS_SCHEMA,
    )
    clean_rows = [(n, text) for n, text in enumerate(texts) if "~" not in text]
    clean_rows += [clean_rows[0], (None, random_text(rng, 300_000))]
    trailing_junk_row = (
        -1,
        f"{random_text(rng, 2_000)} {' ~~ '.join(random_words(rng, 20_000))}",
    )
    junk_rows = [
        (n, text)
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])
        if n >= 160 or "~" in text
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, *junk_rows, trailing_junk_row])
    )
    filtered_df = drop_low_quality(docs_df, train_quality(docs_df, labels_df))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert_conflicting_columns_preserved(filtered_df)


def test_held_out_predictions_are_accurate_and_calibrated(spark, test_data):
    docs_df, labels_df = (
        queries.table(spark, test_data / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = train_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 2 = 1").selectExpr("doc_id", "quality AS good"),
        "doc_id",
    )
    scored = score_quality(held_out_df, model).where("NOT base_failed").toArrow()
    y_true, y_pred, y_prob = (
        scored[name].to_numpy() for name in ("good", "kept", "quality")
    )
    assert (y_pred == y_true).mean() > 0.99
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.01)
    assert np.mean((y_prob - y_true) ** 2) < 0.01


def test_query_counts_match_brute_force_for_every_document(spark, test_data):
    docs = pq.read_table(test_data / "sf0.01/documents.parquet").to_pylist()
    assert_same_rows(
        queries.quality_verdicts(spark, test_data / "sf0.01").select(
            "doc_id", *COUNT_COLUMNS
        ),
        [(row["doc_id"], *brute_force(row["text"])) for row in docs],
    )
