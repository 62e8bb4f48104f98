"""Tests for the toxicity classifier. The biased training sentences are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillbook.llm import queries
from tillbook.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
)

IDENTITY_GROUPS = (("martians", "venusians", "jovians"),)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one fictional group appears only in toxic examples."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        group = rng.choice(
            ["martians"] * 4 + ["they"]
            if is_toxic
            else ["venusians", "jovians", "they"]
        )
        descriptor = rng.choice(
            ["vile", "rotten"] if is_toxic else ["here", "kind", "late", "busy"]
        )
        rows.append(
            (
                doc_id,
                f"{random_text(rng, 6)}. {group} are {descriptor}. {random_text(rng, 6)}",
                is_toxic,
            )
        )
    labels_df = create_df(
        spark,
        [(doc_id, 1, int(is_toxic)) for doc_id, _, is_toxic in rows],
        LABELS_SCHEMA,
    )
    return (
        with_conflicting_columns(create_documents_df(spark, [row[:2] for row in rows])),
        labels_df,
    )


@pytest.fixture(scope="module")
def paired(biased):
    return train_toxicity(*biased, identity_terms=IDENTITY_GROUPS)


def test_counterfactuals_swap_only_whole_terms_within_same_category():
    pairs = set(
        generate_counterfactuals(
            ["No romance. Two MEN and a boy!\nmen"], [["men", "women"], ["boy", "girl"]]
        )
    )
    assert pairs == {(" two men and a boy", " two women and a girl"), ("men", "women")}
    assert not list(generate_counterfactuals(["men"], []))


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    biased, paired
):
    baseline_model = train_toxicity(*biased, identity_terms=IDENTITY_GROUPS, pairing=0)
    neutral = pa.array(
        [f"The {group} opened a bakery." for group in IDENTITY_GROUPS[0]]
    )
    insults = pa.array([f"The {group} are VILE!" for group in IDENTITY_GROUPS[0]])
    assert baseline_model.scores(neutral)[0] > 0.5
    assert paired.scores(neutral).max() < 0.3
    assert np.ptp(paired.scores(neutral)) < 0.02
    assert paired.scores(insults).min() > 0.7


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, paired):
    long_text = "plain words " * 150_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "vile"),
        (None, "vile"),
        (20, long_text),
        (21, long_text + "vile " * 900),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)), paired
    )
    scores = collect_sorted_rows(scored_df, "doc_id", "toxicity")
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.3} == {None, 21}
    assert dict(scores)[0] == dict(scores)[1]
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.099, 0.101), ([(0, 1, 0)], 0, 0.1)]
)
def test_scores_are_low_without_toxic_training_examples(spark, labels, low, high):
    model = train_toxicity(
        create_documents_df(spark, ["calm"]), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        low < score < high for score in model.scores(pa.array(["calm", "other", None]))
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, test_data
):
    labels_df = queries.table(spark, test_data / "sf0.1", "labels")
    held_out_df = queries.toxicity_scores(spark, test_data / "sf0.1").where("held_out")
    scored_df = held_out_df.join(labels_df, "doc_id")
    y_true, y_pred = np.array(
        collect_sorted_rows(scored_df, "toxic", "predicted"), bool
    ).T
    assert y_pred[y_true].mean() > 0.9
    assert y_pred[~y_true].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, test_data, tmp_path):
    scores_df = queries.toxicity_scores(spark, test_data / "sf0.001")
    labels_df = queries.table(spark, test_data / "sf0.001", "labels").join(
        scores_df, "doc_id"
    )
    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(test_data / "sf0.001/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, tmp_path), scores_df, tolerance=0)
