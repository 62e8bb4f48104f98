"""Logistic regression on hashed features, fitted on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tillbook.llm.tables import text_or_empty
from tillbook.llm.words import Ragged
from tillbook.operators.frames import bloom_semi_join

FEATURE_BITS = 20
# Stop minimising when a step's predicted decrease is below this fraction of the objective value.
_TOLERANCE = 1e-5

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts and labels in hash order, up to the row and byte limits.

    Labels other than 0 and 1 are ignored. A text labelled more than once, under one id or several,
    gets the mean label. Only texts that fit within the limits are collected to the driver.
    """
    label = col(label_col).cast("double")
    text = make_valid_utf8(text_or_empty())
    doc_id = col("doc_id").cast("long").alias("doc_id")
    valid_labels = (
        labels.where(label.isin(0, 1)).groupBy(doc_id).agg(avg(label).alias("label"))
    )
    labelled_docs = bloom_semi_join(
        docs.select(doc_id, "text"), valid_labels.select("doc_id")
    )
    texts = labelled_docs.select(
        "doc_id", text.alias("text"), xxhash64(text).alias("draw")
    )
    selected = (
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .where(col("size") <= max_bytes)
        .distinct()
        .join(valid_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.round(avg("label"), 6).alias("label"), F.min("doc_id").alias("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("draw")))
        .where(col("bytes_so_far") <= max_bytes)
    )
    sample = texts.join(broadcast(selected), ["doc_id", "draw"]).select(
        "draw", "text", "label"
    )
    table = sample.distinct().toArrow().sort_by("draw")
    return table["text"].combine_chunks(), table["label"].to_numpy()


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to feature indices."""
    return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)


@dataclass(frozen=True)
class Features:
    """A sparse matrix in CSR form: each row's feature indices and their values."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence["Features"]) -> Self:
        """Concatenate the rows of all parts, in order."""
        values = np.concatenate(
            [np.empty(0, np.float32), *(part.values for part in parts)]
        )
        return cls(Ragged.stacked([part.columns for part in parts], np.int32), values)

    def among(self, columns: np.ndarray) -> "Features":
        """Select ``columns`` and reindex them in the given order."""
        index_map = np.full(2**FEATURE_BITS, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        reindexed = index_map[self.columns.values]
        mask = reindexed >= 0
        return Features(self.columns.holding(reindexed).where(mask), self.values[mask])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return self.columns.holding(weights[self.columns.values] * self.values).sums(
            np.float64
        )

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        terms = np.repeat(row_weights, self.columns.lengths)
        terms *= self.values
        return np.bincount(self.columns.values, terms, num_columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy and its gradient with respect to the logits."""
    return (
        float(np.sum(np.logaddexp(0, logits) - labels * logits)),
        sigmoid(logits) - labels,
    )


def minimise(objective: Objective, num_params: int, max_steps: int = 100) -> np.ndarray:
    """Return the minimiser of a smooth convex function, using L-BFGS from the origin."""
    params = np.zeros(num_params)
    history = deque(maxlen=5)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        slope = gradient @ direction
        if slope >= 0 or (history and -slope <= _TOLERANCE * max(loss, 1)):
            break
        while (trial := objective(params + direction))[0] > loss + 1e-4 * slope:
            direction, slope = direction / 2, slope / 2
        grad_delta = trial[1] - gradient
        if (curvature := direction @ grad_delta) > 0:
            history.append((direction, grad_delta, curvature))
        params, (loss, gradient) = params + direction, trial
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    result *= curvature / (grad_delta @ grad_delta)
    for (step, grad_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += (alpha - grad_delta @ result / curvature) * step
    return result
