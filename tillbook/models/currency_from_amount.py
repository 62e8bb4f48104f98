"""Predict the currency of an amount using Gaussian naive Bayes on log amounts.

A row's currency is inferred from its feed, so validation cannot catch a batch in the wrong unit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    struct,
    to_json,
)

from tillbook.operators.frames import materialize_lookup, skew_join
from tillbook.reports.amounts import amount_counts
from tillbook.session import materialize

VARIANCE_FLOOR = 1e-9
# The log of a double lies between -745 and 710, so this width yields at most 23,280 grid cells.
CELL_WIDTH = 2**-4


def fit_currencies(counts: DataFrame) -> DataFrame:
    """Compute each currency's row count and the mean and variance of ``x``, weighted by ``n``."""
    means = counts.groupBy("moneda_origen").agg(
        expr("sum(x * n) / sum(n)").alias("mean")
    )
    return (
        counts.join(materialize_lookup(means), "moneda_origen")
        .groupBy("moneda_origen", "mean")
        .agg(
            F.sum("n").alias("n_rows"),
            (expr("sum(n * pow(x - mean, 2)) / sum(n)") + VARIANCE_FLOOR).alias(
                "variance"
            ),
        )
    )


def _negative_log_posterior(x: Column) -> Column:
    """Return the negative log posterior of each row's model at ``x``, up to a shared constant."""
    deviation = x - col("mean")
    return deviation * deviation / (2 * col("variance")) + (
        log("variance") / 2 - log("n_rows")
    )


def _find_candidate_models(counts: DataFrame, cell_width: float) -> DataFrame:
    """Return the models, with their currency ``code``, that may fit best in each non-empty ``cell``.

    A model is pruned if its minimum loss in the cell exceeds another model's maximum loss. This
    usually leaves one candidate, even if a corrupt currency column has high cardinality.
    """
    cells_json = counts.agg(to_json(collect_set("cell"))).first()[0]
    param_cols = ["mean", "variance", "n_rows"]
    models = (
        fit_currencies(counts)
        .groupBy(*param_cols)
        .agg(F.min("moneda_origen").alias("code"))
    )
    cell_models = models.withColumn(
        "cell", explode(from_json(lit(cells_json), "array<long>"))
    )
    left = col("cell") * cell_width
    right = (col("cell") + 1) * cell_width
    min_loss = _negative_log_posterior(greatest(left, least(right, col("mean"))))
    max_loss = greatest(_negative_log_posterior(left), _negative_log_posterior(right))
    thresholds = cell_models.groupBy("cell").agg(F.min(max_loss).alias("limit"))
    return (
        cell_models.join(thresholds, "cell")
        .where(min_loss <= col("limit"))
        .drop("limit")
    )


def currency_confusion(staged: DataFrame, cell_width: float = CELL_WIDTH) -> DataFrame:
    """Compute the row count and share of each predicted currency per date and feed.

    Ties go to the lowest currency code. ``cell_width`` must be a power of two and affects only
    performance, not the result.
    """
    counts = amount_counts(staged, "proc_date").withColumn("x", log("monto"))
    counts = materialize(counts.withColumn("cell", floor(col("x") / cell_width)))
    prediction = F.min(struct(_negative_log_posterior(col("x")), "code"))["code"]
    batch_window = Window.partitionBy("proc_date", "moneda_origen")
    return (
        skew_join(
            counts,
            materialize_lookup(_find_candidate_models(counts, cell_width)),
            ["cell"],
        )
        .groupBy("proc_date", "moneda_origen", "monto", "n")
        .agg(prediction.alias("predicted"))
        .groupBy("proc_date", "moneda_origen", "predicted")
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("share", col("n_rows") / F.sum("n_rows").over(batch_window))
    )
