"""Data quality and completeness queries for the staging layer."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.branches import BRANCHES
from tillbook.models.amount_limits import fit_sigma_clipped_limits
from tillbook.models.city_from_spelling import label_unknown_cities
from tillbook.models.currency_from_amount import currency_confusion
from tillbook.operators.synthetic import run_fault_injection, generate_sales_like
from tillbook.queries.snapshot import Snapshot
from tillbook.reports import (
    amounts,
    arrivals,
    duplicates,
    quality,
    recoverable,
    spellings,
    tills,
)


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by date, feed and violated rule."""
    return quality.rejection_summary(Snapshot(spark, data_dir).staged())


def dead_letter_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each rejected transaction was redelivered as a valid record."""
    return quality.rejection_resolution(Snapshot(spark, data_dir).staged())


def dead_letter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty dead letters per date and rejection reason."""
    return quality.rejection_sample(Snapshot(spark, data_dir).staged())


def dead_letter_amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead letters rejected only for a currency sign or locale separators, valued in USD."""
    snapshot = Snapshot(spark, data_dir)
    return recoverable.find_repairable_amounts(snapshot.staged(), snapshot.rates())


def strict_contract_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted rows that each proposed stricter contract rule would reject."""
    return quality.stricter_rules_impact(Snapshot(spark, data_dir).staged())


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into 10% of accepted rows and report whether the contract detects them."""
    return run_fault_injection(
        Snapshot(spark, data_dir).staged(), dict.fromkeys(BRANCHES, 0.1)
    )


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic test data matching the staging history's volume per date and branch."""
    return generate_sales_like(Snapshot(spark, data_dir).staged())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose valid duplicates have conflicting values within one date."""
    return duplicates.find_conflicting_duplicates(Snapshot(spark, data_dir).staged())


def dedupe_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows and USD dropped by deduplication, by whether they are true duplicates."""
    snapshot = Snapshot(spark, data_dir)
    return duplicates.summarize_dropped_duplicates(snapshot.staged(), snapshot.rates())


def id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts counted more than once because their IDs differ in case or padding."""
    snapshot = Snapshot(spark, data_dir)
    return duplicates.find_id_variants(snapshot.staged(), snapshot.rates())


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions shared by each pair of processing dates."""
    return arrivals.delivery_overlap(Snapshot(spark, data_dir).staged())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival lag, in days since the sale."""
    return arrivals.late_arrivals(Snapshot(spark, data_dir).staged())


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped runs, missing feeds and volume anomalies per day."""
    return arrivals.feed_completeness(Snapshot(spark, data_dir).staged())


def id_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of receipt numbers that are missing from staging."""
    return tills.find_receipt_gaps(Snapshot(spark, data_dir).staged())


def till_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each till's rejected, late and missing receipts, and how long it has been inactive."""
    return tills.build_till_scorecard(Snapshot(spark, data_dir).staged())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales whose amounts are high outliers for their currency."""
    return amounts.find_outliers(Snapshot(spark, data_dir).staged())


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each feed's amount distribution since its previous delivery."""
    return amounts.compute_drift(Snapshot(spark, data_dir).staged())


def amount_limits_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sigma-clipped lower and upper amount limits per currency as candidate contract rules."""
    return fit_sigma_clipped_limits(Snapshot(spark, data_dir).staged())


def learn_currency_from_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict currency from amount and return each predicted currency's share per delivery."""
    return currency_confusion(Snapshot(spark, data_dir).staged())


def unknown_city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely allowed city for each rejected city spelling."""
    return spellings.suggest_city_corrections(Snapshot(spark, data_dir).staged())


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city spellings into connected components linked by single typos."""
    return spellings.cluster_spellings(Snapshot(spark, data_dir).staged())


def learn_city_from_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unknown city spelling as a branch or ``otra`` using a trained model."""
    snapshot = Snapshot(spark, data_dir)
    return label_unknown_cities(snapshot.staged(), snapshot.city_labels())
