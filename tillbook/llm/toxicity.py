"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Frequently targeted groups are often mentioned in toxic texts, so a naive classifier learns that
the identity term itself is toxic. To reduce this bias, each labelled sentence with an identity term
is paired with copies that use other terms, and the loss penalizes each pair's logit difference.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tillbook.llm.linear import (
    FEATURE_BITS,
    Features,
    buckets,
    labelled_sample,
    log_loss,
    minimise,
    sigmoid,
)
from tillbook.llm.tasks import apply_in_slices, iter_slices
from tillbook.llm.words import Ragged, hash_strings, mix64, split_words

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "african", "arab", "european", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_WORD_STRIP_CHARS = string.punctuation + "¡¿«»‘’“”„…"
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_SWAPS_PER_SENTENCE = 2
_PRIOR_COUNT = 5
_MIN_FEATURES = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: the selected hashed features, their weights, and the intercept."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _extract_features(texts).among(self.columns).dot(self.weights) + self.bias
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    ridge: float = 3.0,
    max_rows: int = 20_000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Fit a model on documents with a ``toxic`` label, capped at ``max_rows`` and ``max_bytes``.

    The loss is the cross-entropy plus ``pairing`` times the squared logit difference of each
    counterfactual pair. If there are no labels, every text scores 0.1.
    """
    texts, targets = labelled_sample(docs, labels, "toxic", max_rows, max_bytes)
    chunks = list(iter_slices(texts))
    feature_batches = [_extract_features(texts[chunk]) for chunk in chunks]
    columns, scale = _select_features(
        feature_batches, [targets[chunk] for chunk in chunks]
    )
    examples = Features.stacked(
        [features.among(columns) for features in feature_batches]
    )
    pairs = [
        pair
        for chunk in chunks
        for pair in generate_counterfactuals(texts[chunk].to_pylist(), identity_terms)
    ]
    original, counterfactual = (
        _extract_selected_features([pair[side] for pair in pairs], columns)
        for side in (0, 1)
    )
    base_logit = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 9)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1] * scale
        n_features = len(columns)
        loss, errors = log_loss(
            examples.dot(weights) + base_logit + params[-1], targets
        )
        logit_diffs = original.dot(weights) - counterfactual.dot(weights)
        pairing_grad = original.column_sums(
            logit_diffs, n_features
        ) - counterfactual.column_sums(logit_diffs, n_features)
        weight_grad = (
            examples.column_sums(errors, n_features) + 2 * pairing * pairing_grad
        )
        total_loss = (
            loss + pairing * logit_diffs @ logit_diffs + ridge / 2 * params @ params
        )
        return total_loss, np.append(weight_grad * scale, errors.sum()) + ridge * params

    best_params = minimise(objective, len(columns) + 1, max_steps=500)
    return ToxicityModel(
        columns, best_params[:-1] * scale, base_logit + best_params[-1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed solely from each document's full text.

    Null and empty texts get the same score as a text with none of the model's features.
    """
    text = make_valid_utf8("text")
    score = apply_in_slices(lambda texts: pa.array(model.scores(texts)), "double", text)
    return docs.withColumn("toxicity", score)


def generate_counterfactuals(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (original, counterfactual) sentence pairs with all identity terms swapped."""
    replacements = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
        if len(set(group)) > 1
    }
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, replacements)) or '(?!)'})\b"
    )
    for text in texts:
        for sentence in filter(
            term_pattern.search, _SENTENCE_PATTERN.findall(text.lower())
        ):
            choose = random.Random(sentence).choice
            for _ in range(_SWAPS_PER_SENTENCE):
                yield sentence, term_pattern.sub(
                    lambda match, choice_fn=choose: choice_fn(replacements[match[0]]),
                    sentence,
                )


def _extract_features(texts: pa.Array) -> Features:
    """Hash lowercased words and their prefixes, which generalize to unseen inflections.

    Term counts and text lengths are scaled sublinearly, so a few insults still affect the score
    of a long text.
    """
    word_ids, vocabulary = split_words(texts)
    words = pc.utf8_lower(pc.utf8_trim(vocabulary, _WORD_STRIP_CHARS))
    stems = [
        mix64(hash_strings(pc.utf8_slice_codeunits(words, 0, n)) + n)
        for n in _STEM_LENGTHS
    ]
    word_features = buckets(np.stack([hash_strings(words), *stems], axis=1))
    text_features = Ragged(
        word_features[word_ids.values].ravel(),
        word_ids.offsets * word_features.shape[1],
    )
    columns, counts = text_features.counted()
    length_norm = (100 / (word_ids.lengths + 30)) ** 0.25
    return Features(
        columns,
        (np.sqrt(counts) * np.repeat(length_norm, columns.lengths)).astype("f4"),
    )


def _extract_selected_features(sentences: list[str], columns: np.ndarray) -> Features:
    texts = pa.array(sentences, pa.string())
    return Features.stacked(
        [_extract_features(texts[chunk]).among(columns) for chunk in iter_slices(texts)]
    )


def _select_features(
    feature_batches: Sequence[Features], label_batches: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the label, and a scale factor for each.

    One feature is selected per two examples, with a minimum of ``_MIN_FEATURES``. The scale is
    the squared log-count ratio between the two classes (based on Wang and Manning, 2012), which
    removes most of the ridge penalty from highly discriminative features.
    """
    toxic_counts, total_counts = np.zeros((2, 2**FEATURE_BITS))
    for features, labels in zip(feature_batches, label_batches, strict=True):
        toxic_counts += features.column_sums(labels, len(total_counts))
        total_counts += features.column_sums(np.ones(len(labels)), len(total_counts))
    n_examples = sum(map(len, label_batches))
    toxic_rate = (sum(map(np.sum, label_batches)) + 0.5) / (n_examples + 1)
    feature_scores = np.abs(toxic_counts - toxic_rate * total_counts) / np.sqrt(
        total_counts + _PRIOR_COUNT
    )
    columns = np.argsort(-feature_scores, kind="stable")[
        : max(n_examples // 2, _MIN_FEATURES)
    ]
    toxic_freq = toxic_counts[columns] / toxic_rate + _PRIOR_COUNT
    nontoxic_freq = (total_counts - toxic_counts)[columns] / (
        1 - toxic_rate
    ) + _PRIOR_COUNT
    return columns, np.log(toxic_freq / nontoxic_freq) ** 2
