"""A quality filter: two fixed rules, then a calibrated classifier on hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillbook.llm.linear import (
    FEATURE_BITS,
    Features,
    buckets,
    labelled_sample,
    log_loss,
    minimise,
    sigmoid,
)
from tillbook.llm.tables import pack, unpack
from tillbook.llm.tasks import apply_in_slices, iter_slices, make_struct_array
from tillbook.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from tillbook.llm.words import (
    GOLDEN_GAMMA,
    Ragged,
    hash_strings,
    mix64,
    lengths_to_offsets,
    split_words,
)

CHARACTER_NGRAMS = (2, 3)

# Every fourth training text is held out for calibration.
_CALIBRATION_STEP = 4
_VERDICT_SCHEMA = {
    **dict.fromkeys(COUNT_COLUMNS, "long"),
    "base_failed": "boolean",
    "kept": "boolean",
    "quality": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds for word count, percentage of repeated words and classifier score."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5

    def failed(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Flag texts that are too short or too repetitive, regardless of classifier score."""
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityModel:
    """A weight per hashed n-gram and a bias, both with calibration already applied."""

    weights: np.ndarray
    bias: float

    def probabilities(self, ngrams: list[Ragged]) -> np.ndarray:
        """Predict the probability of good quality from the mean weight of each n-gram type."""
        mean_weights = [
            group.holding(self.weights[group.values]).sums(np.float64)
            / np.maximum(group.lengths, 1)
            for group in ngrams
        ]
        return sigmoid(sum(mean_weights) + self.bias)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    ridge: float = 1e-3,
    max_rows: int = 10_000,
    max_bytes: int = 8 * 2**20,
) -> QualityModel:
    """Train on documents with a ``quality`` label, capped at ``max_rows`` and ``max_bytes``.

    Texts that fail the rules are excluded, since they are rejected regardless of score. Logits are
    calibrated on a held-out set (Platt, 1999). With no usable labels, every text scores 0.5, which
    passes the default threshold.
    """
    texts, targets = labelled_sample(docs, labels, "quality", max_rows, max_bytes)
    passes_rules = np.ones(len(texts), bool)
    for chunk in iter_slices(texts):
        passes_rules[chunk] = ~rules.failed(compute_text_counts(texts[chunk]))
    is_held_out = passes_rules & (np.cumsum(passes_rules) % _CALIBRATION_STEP == 0)
    weights, bias = _fit(
        texts.filter(passes_rules & ~is_held_out),
        targets[passes_rules & ~is_held_out],
        ridge,
    )
    logits = (
        sum(
            group.dot(weights) for group in _extract_features(texts.filter(is_held_out))
        )
        + bias
    )
    slope, intercept = _calibrate(logits, targets[is_held_out])
    return QualityModel((slope * weights).astype(np.float32), slope * bias + intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``compute_text_counts`` columns, ``base_failed``, ``kept`` and ``quality`` (0 to 1).

    Each row is scored independently on its full text, so duplicate rows get the same result. Null,
    empty and blank texts have all-zero counts and fail the minimum word count. Values exactly at a
    threshold pass.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        counts = compute_text_counts(texts, words)
        fails_rules = rules.failed(counts)
        quality = broadcast_model.value.probabilities(_hash_ngrams(texts, words))
        keep_mask = ~fails_rules & (quality >= rules.min_probability)
        return make_struct_array(
            **counts, base_failed=fails_rules, kept=keep_mask, quality=quality
        )

    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _VERDICT_SCHEMA.items())
    scored_docs = pack(
        docs,
        verdict=apply_in_slices(
            score_batch, f"struct<{fields}>", make_valid_utf8("text")
        ),
    )
    return unpack(
        scored_docs, **{name: col("verdict")[name] for name in _VERDICT_SCHEMA}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving the input schema."""
    return unpack(
        score_quality(pack(docs, text=col("text")), model, rules).where("kept")
    )


def _hash_ngrams(texts: pa.Array, words: tuple[Ragged, pa.Array]) -> list[Ragged]:
    """Return feature indices for word unigrams, bigrams and character n-grams, grouped by type."""
    word_ids, vocabulary = words
    hashes = hash_strings(vocabulary)[word_ids.values]
    # Hashing a bigram by its difference maps all doubled words to the same feature.
    bigrams = word_ids.holding(buckets(mix64(hashes - np.roll(hashes, -1))))
    ngram_groups = [
        word_ids.holding(buckets(hashes)),
        bigrams.where(word_ids.remaining > 1),
    ]

    # Left-pad every text with spaces so that no n-gram depends on the next text in the batch.
    padding = pa.scalar(" " * max(CHARACTER_NGRAMS), texts.type)
    padded = pc.binary_join_element_wise(
        padding, pc.fill_null(texts, ""), pa.scalar("", texts.type)
    )
    joined = Ragged.of_bytes(padded).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(CHARACTER_NGRAMS) + 1):
        ngram_hashes += np.roll(code_points, 1 - size)
        ngram_hashes *= GOLDEN_GAMMA
        if size in CHARACTER_NGRAMS:
            ngram_groups.append(Ragged(buckets(ngram_hashes), offsets))
    return ngram_groups


def _extract_features(texts: pa.Array) -> list[Features]:
    """Compute each text's relative n-gram frequencies, as one feature matrix per n-gram type."""
    feature_groups = [[] for _ in range(2 + len(CHARACTER_NGRAMS))]
    for chunk in iter_slices(texts):
        ngram_groups = _hash_ngrams(texts[chunk], split_words(texts[chunk]))
        for blocks, ngrams in zip(feature_groups, ngram_groups, strict=True):
            columns, counts = ngrams.counted()
            frequencies = counts / np.repeat(ngrams.lengths, columns.lengths)
            blocks.append(Features(columns, frequencies.astype(np.float32)))
    return [Features.stacked(blocks) for blocks in feature_groups]


def _fit(
    texts: pa.Array, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a ridge-penalised logistic regression and return its weights and bias."""
    feature_groups = _extract_features(texts)
    feature_counts = sum(
        np.bincount(group.columns.values, minlength=2**FEATURE_BITS)
        for group in feature_groups
    )
    columns = np.flatnonzero(feature_counts > 1)
    feature_groups = [group.among(columns) for group in feature_groups]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(
            sum(group.dot(params) for group in feature_groups) + params[-1], targets
        )
        weight_gradient = sum(
            group.column_sums(errors, len(columns)) for group in feature_groups
        )
        return (
            loss + ridge / 2 * params @ params,
            np.append(weight_gradient, errors.sum()) + ridge * params,
        )

    best_params = minimise(objective, len(columns) + 1)
    weights = np.zeros(2**FEATURE_BITS)
    weights[columns] = best_params[:-1]
    return weights, float(best_params[-1])


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, or return the identity if a class is missing."""
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    if not (n_positive and n_negative):
        return 1.0, 0.0
    smoothed_targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(params[0] * logits + params[1], smoothed_targets)
        return loss, np.array([errors @ logits, errors.sum()])

    slope, intercept = minimise(objective, 2)
    return float(slope), float(intercept)
