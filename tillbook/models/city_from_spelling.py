"""Classify city spellings as a branch city or another city, using hand-labelled examples."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
)

from tillbook.branches import CITIES
from tillbook.functions.text import fold

log = logging.getLogger(__name__)

OTHER_TOWN = "otra"
LABELS = (*CITIES, OTHER_TOWN)
HOLD_OUT_EVERY = 5
NGRAM_SIZES = (1, 2, 3)
N_FEATURES = 2**14


def _add_ngram_features(spellings: DataFrame) -> DataFrame:
    """Add ``features``: hashed character n-grams of the normalized city, with boundary markers."""
    padded = concat(lit("^"), fold("ciudad"), lit("$"))
    ngrams = [
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}})).")) for n in NGRAM_SIZES
    ]
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(spellings.withColumn("grams", concat(*ngrams)))


def split_labels(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with a valid label into training and test sets, holding out every fifth id."""
    examples = labelled.where(col("etiqueta").isin(*LABELS))
    is_test = col("etiqueta_id") % HOLD_OUT_EVERY == 0
    return examples.where(~is_test), examples.where(is_test)


@dataclass(frozen=True)
class CityModel:
    """Naive Bayes city classifier. Feature hashing keeps its size independent of the data."""

    labels: list[str]
    bayes: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        """Fit on ``ciudad`` and ``etiqueta``, including duplicate and conflicting examples."""
        labels = sorted(
            row[0] for row in examples.select("etiqueta").distinct().collect()
        )
        if not labels:
            return cls([OTHER_TOWN], None)
        label_index = array_position(lit(labels), col("etiqueta")) - 1
        return cls(
            labels,
            NaiveBayes().fit(
                _add_ngram_features(examples).withColumn("label", label_index)
            ),
        )

    def predict(self, spellings: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence`` to rows with a ``ciudad`` column."""
        if self.bayes is None:
            return spellings.withColumns(
                {"predicted": lit(OTHER_TOWN), "confidence": lit(0.0)}
            )
        return self.bayes.transform(_add_ngram_features(spellings)).select(
            *spellings.columns,
            get(lit(self.labels), col("prediction").cast("int")).alias("predicted"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )

    def accuracy(self, examples: DataFrame) -> float | None:
        """Return the fraction of examples classified correctly, or None if the input is empty."""
        is_correct = col("predicted") == col("etiqueta")
        return self.predict(examples).agg(avg(is_correct.cast("int"))).first()[0]


def label_unknown_cities(staged: DataFrame, labelled: DataFrame) -> DataFrame:
    """Train a model and classify every unknown city spelling in either table.

    Test accuracy is logged and also stored as ``held_out_accuracy`` in the metadata of the
    ``predicted`` column, so it is persisted with the result.
    """
    train_df, test_df = split_labels(labelled)
    model = CityModel.train(train_df)
    accuracy = model.accuracy(test_df)
    log.warning("the accuracy on the held-out labels is %s", accuracy)
    spellings = (
        staged.select("ciudad", lit(1).alias("n_rows"))
        .union(labelled.select("ciudad", lit(0)))
        .where(~col("ciudad").isin(*CITIES))
        .groupBy("ciudad")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return model.predict(spellings).withMetadata(
        "predicted", {"held_out_accuracy": accuracy}
    )
