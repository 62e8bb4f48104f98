"""Synthetic sales and fault injection, for load-testing jobs and stress-testing the contract."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    format_string,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.branches import BUENOS_AIRES, LIMA, SANTIAGO, Branch
from tillbook.functions.dates import date_literal
from tillbook.functions.draws import RandomDraws
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.frames import evaluate_once, spread, union_all
from tillbook.operators.sampling import add_copy_number
from tillbook.session import materialize


@dataclass(frozen=True)
class BranchProfile:
    """Synthetic data settings for a branch. Ranges are inclusive, in whole currency units."""

    series: str
    amounts: tuple[int, int]
    negative_amounts: tuple[int, int]
    wrong_cities: tuple[str, ...]
    error_words: tuple[str, ...] = ()
    has_cents: bool = False

    @property
    def faults(self) -> tuple[str, ...]:
        """The fault types that can occur in the branch's feed."""
        return (
            ("city", "negative", "text") if self.error_words else ("city", "negative")
        )

    def draw_amount(self, draws: RandomDraws, bounds: tuple[int, int]) -> Column:
        """Return a uniformly distributed amount within the bounds, as a string column."""
        low, high = bounds
        if self.has_cents:
            return (draws.integer("amount", low * 100, high * 100) / 100).cast("string")
        return draws.integer("amount", low, high).cast("string")


# Each branch's ID prefix, amount ranges, invalid city names and error tokens.
PROFILES = {
    SANTIAGO: BranchProfile(
        "STGO",
        (5_000, 150_000),
        (-50_000, -500),
        ("Santiago_Err", "Stgo_Centro", "Valparaiso"),
    ),
    LIMA: BranchProfile(
        "LIMA", (10, 500), (-150, -1), ("Lim_Mal", "Callao", "Arequipa"), has_cents=True
    ),
    BUENOS_AIRES: BranchProfile(
        "BA",
        (1_000, 90_000),
        (-20_000, -100),
        ("BsAs_Erronea", "Baires_Mal", "Cordoba"),
        error_words=("TIMEOUT_REF", "NULO_ERROR", "NaN", "CRITICAL_ERR"),
    ),
}
MAX_DAYS_LATE = 30

# Exchange rates for synthetic sales: line number, currency, country and USD per unit.
SAMPLE_RATES = (
    (2, "CLP", "Chile", 0.0011),
    (3, "PEN", "Peru", 0.27),
    (4, "ARS", "Argentina", 0.001),
)

RECEIPTS_PER_TASK = 100_000


def _generate_receipt_sales(
    receipts_df: DataFrame, branch: Branch, seed: int
) -> DataFrame:
    """Generate a valid sale in the staging schema for each (proc_date, receipt_no) row."""
    profile = PROFILES[branch]
    draws = RandomDraws.seeded(seed, lit(branch.feed), "proc_date", "receipt_no")
    days_late = draws.integer("day", 0, MAX_DAYS_LATE).cast("int")
    return receipts_df.select(
        "proc_date",
        format_string(f"{profile.series}-%06d", "receipt_no").alias("id_transaccion"),
        lit(branch.city).alias("ciudad"),
        profile.draw_amount(draws, profile.amounts).alias("monto_original"),
        lit(branch.currency).alias("moneda_origen"),
        date_sub("proc_date", days_late).cast("string").alias("fecha_transaccion"),
    )


def generate_sales(
    spark: SparkSession, branch: Branch, n_sales: int, proc_date: date, seed: int = 0
) -> DataFrame:
    """Generate valid sales for one delivery, numbered from 1 and backdated by up to 30 days."""
    if n_sales < 0:
        raise ValueError(f"cannot generate {n_sales} sales")
    receipts_df = spark.range(1, n_sales + 1).toDF("receipt_no")
    return _generate_receipt_sales(
        receipts_df.withColumn("proc_date", date_literal(proc_date)), branch, seed
    )


def generate_sales_like(
    staged_df: DataFrame, seed: int = 0, receipts_per_task: int = RECEIPTS_PER_TASK
) -> DataFrame:
    """Generate valid sales that match the staged row counts per date and branch.

    Receipt numbers continue across dates. The result has the real data volume but none of the real
    values, so it can be shared for testing.
    """
    running_total = F.sum("count").over(
        Window.partitionBy("moneda_origen").orderBy("proc_date")
    )
    chunk_starts = sequence(
        col("last") - col("count") + 1, "last", lit(receipts_per_task)
    )
    chunks_df = materialize(
        staged_df.groupBy("proc_date", "moneda_origen")
        .count()
        .withColumn("last", running_total)
        .withColumn("start", explode(chunk_starts))
        .transform(spread)
    )
    receipt_numbers = sequence(
        "start", least(col("start") + receipts_per_task - 1, "last")
    )
    receipts_df = chunks_df.withColumn("receipt_no", explode(receipt_numbers))
    return union_all(
        _generate_receipt_sales(
            receipts_df.where(col("moneda_origen") == branch.currency), branch, seed
        )
        for branch in PROFILES
    )


def inject_faults(
    sales_df: DataFrame,
    fault_rates: Mapping[Branch, float],
    seed: int = 0,
    distinct: bool = False,
) -> DataFrame:
    """Inject a single fault into each sale, with the probability given for its branch.

    ``ciudad`` and ``monto_original`` are overwritten, and their original values are added as
    ``clean_ciudad`` and ``clean_monto``. ``fault`` holds the fault type, or null. Duplicate rows
    are sampled independently; set ``distinct`` if there are none to avoid a shuffle.
    """
    if not fault_rates or not all(0 <= rate <= 1 for rate in fault_rates.values()):
        raise ValueError("give a fault rate between 0 and 1 for at least one branch")
    numbered_df = sales_df if distinct else add_copy_number(sales_df)
    draws = RandomDraws(col("state"))
    fault_exprs = [
        when(
            (col("moneda_origen") == branch.currency)
            & (draws.uniform("faulty") < rate),
            _generate_fault(PROFILES[branch], draws),
        )
        for branch, rate in fault_rates.items()
    ]
    seeded_df = evaluate_once(
        numbered_df, "state", RandomDraws.seeded(seed, *numbered_df.columns).state
    )
    corrupted_df = evaluate_once(
        seeded_df, "damage", coalesce(*fault_exprs)
    ).withColumns(
        {
            "clean_ciudad": col("ciudad"),
            "clean_monto": col("monto_original"),
            "ciudad": coalesce("damage.city", "ciudad"),
            "monto_original": coalesce("damage.amount", "monto_original"),
        }
    )
    return corrupted_df.select(
        *sales_df.columns, "damage.fault", "clean_ciudad", "clean_monto"
    )


def _generate_fault(profile: BranchProfile, draws: RandomDraws) -> Column:
    """Return a struct with a random fault type and the replacement city or amount."""
    fault_type = draws.choice("kind", profile.faults)
    city = when(fault_type == "city", draws.choice("city", profile.wrong_cities))
    amount = when(
        fault_type == "negative", profile.draw_amount(draws, profile.negative_amounts)
    )
    if profile.error_words:
        amount = amount.when(
            fault_type == "text", draws.choice("word", profile.error_words)
        )
    return struct(fault_type.alias("fault"), city.alias("city"), amount.alias("amount"))


def run_fault_injection(
    staged_df: DataFrame,
    fault_rates: Mapping[Branch, float],
    seed: int = 0,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Corrupt a sample of the branches' valid rows and report which faults the contract detects."""
    currencies = [branch.currency for branch in fault_rates]
    valid_df = contract.accepted(staged_df).where(col("moneda_origen").isin(currencies))
    corrupted_df = inject_faults(
        valid_df.drop("ingestado_at", "monto"), fault_rates, seed
    )
    return contract.check(corrupted_df).select(
        "proc_date",
        "id_transaccion",
        col("clean_ciudad").alias("ciudad"),
        col("clean_monto").alias("monto_original"),
        "moneda_origen",
        "fecha_transaccion",
        "fault",
        col("ciudad").alias("new_ciudad"),
        col("monto_original").alias("new_monto"),
        (~col("is_valid")).alias("caught"),
    )
