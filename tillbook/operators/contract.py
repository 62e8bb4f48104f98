"""The data contract: validation rules and rejection reasons for staged rows."""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from tillbook.branches import CITIES
from tillbook.functions.numbers import is_finite, parse_amount
from tillbook.functions.reuse import built_once
from tillbook.functions.text import or_missing
from tillbook.operators.dedupe import Repeats
from tillbook.operators.frames import evaluate_once
from tillbook.operators.mend import Mend
from tillbook.schemas import STAGING

# Rejection reasons written to dead-letter records, and the separator between multiple reasons.
NOT_NUMERIC_REASON = "Monto no corresponde a un formato numerico valido (float/int)"
NOT_POSITIVE_REASON = "monto menor a cero"
BAD_CITY_REASON = "Ciudad no autorizada en contrato regional"
REASON_SEPARATOR = " o "


@dataclass(frozen=True)
class Rule:
    """A validation rule whose ``requirement`` is a SQL predicate on staging columns and ``monto``.

    A row passes if the predicate is true. ``name`` and ``reason`` describe the violation.
    """

    name: str
    requirement: str
    reason: str

    @property
    def met(self) -> Column:
        """The unmodified predicate, which can be pushed down to the scan when used as a filter."""
        return expr(self.requirement)

    @property
    def broken(self) -> Column:
        """Whether the row violates the rule; never null."""
        return ~self.met.eqNullSafe(True)


NOT_NUMERIC = Rule("not_numeric", "monto IS NOT NULL", NOT_NUMERIC_REASON)
NOT_POSITIVE = Rule("not_positive", "monto IS NULL OR monto > 0", NOT_POSITIVE_REASON)
BAD_CITY = Rule("bad_city", f"ciudad IN {CITIES}", BAD_CITY_REASON)


@built_once
def _parsed_amount() -> Column:
    return parse_amount(col("monto_original"))


@built_once
def _sale_columns() -> tuple[Column | str, ...]:
    return (
        "proc_date",
        or_missing("id_transaccion").alias("id_transaccion"),
        "ciudad",
        col("monto").alias("monto_original"),
        or_missing("moneda_origen").alias("moneda_origen"),
        or_missing("fecha_transaccion").alias("fecha_transaccion"),
    )


@built_once
def _validation_columns(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    is_rejected = reduce(or_, [rule.broken for rule in rules])
    reasons = concat_ws(
        REASON_SEPARATOR, *[when(rule.broken, rule.reason) for rule in rules]
    )
    return (~is_rejected).alias("is_valid"), when(is_rejected, reasons).alias(
        "motivo_rechazo"
    )


def with_amount(staged: DataFrame) -> DataFrame:
    """Add ``monto``: the staged amount parsed as a double, or null if it is not numeric."""
    return evaluate_once(staged, "monto", _parsed_amount())


@dataclass(frozen=True)
class Contract:
    """The repairs, validation rules and duplicate policy applied before publishing.

    Rejection reasons are reported in the order of ``rules``. NaN and positive infinity compare
    greater than zero, so they pass unless ``reject_non_finite`` marks them as non-numeric. The
    repairs in ``mends`` affect validated and published values, never staging or the raw record
    in a dead letter.
    """

    rules: tuple[Rule, ...] = (NOT_NUMERIC, NOT_POSITIVE, BAD_CITY)
    reject_non_finite: bool = False
    mends: tuple[Mend, ...] = ()
    repeats: Repeats = Repeats.DROP

    def _parsed(self, staged: DataFrame) -> DataFrame:
        parsed = with_amount(reduce(DataFrame.transform, self.mends, staged))
        if self.reject_non_finite:
            return parsed.withColumn("monto", when(is_finite("monto"), col("monto")))
        return parsed

    def check(self, staged: DataFrame) -> DataFrame:
        """Validate each row, adding ``monto``, ``is_valid`` and all reasons in ``motivo_rechazo``."""
        return self._parsed(staged).select("*", *_validation_columns(tuple(self.rules)))

    def accepted(self, staged: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with ``monto``."""
        return self._parsed(staged).where(
            reduce(and_, [rule.met for rule in self.rules])
        )

    def rejected(self, staged: DataFrame) -> DataFrame:
        """Return the rows that violate any rule, with ``motivo_rechazo``."""
        return self.check(staged).where("NOT is_valid").drop("is_valid", "monto")

    def valid_sales(self, staged: DataFrame) -> DataFrame:
        """Return the accepted rows ready to publish, with the amount as a double and no nulls."""
        return self.accepted(staged).select(*_sale_columns())

    def with_sale(self, staged: DataFrame, output_col: str) -> DataFrame:
        """Add each row's ``valid_sales`` output as a struct column, null for rejected rows."""
        validated = self.check(staged.selectExpr("*", "struct(*) AS as_staged"))
        sale = when(col("is_valid"), struct(*_sale_columns()))
        return validated.select("as_staged.*", sale.alias(output_col))

    def dead_letters(self, staged: DataFrame) -> DataFrame:
        """Return each rejected row as an unmodified ``raw_record`` struct with its reasons."""
        with_raw_record = staged.selectExpr(
            "*", f"struct({', '.join(STAGING)}) AS raw_record"
        )
        return self.rejected(with_raw_record).select(
            "proc_date", "raw_record", "motivo_rechazo"
        )

    def require_unique_ids(self, job: str) -> None:
        """Raise if the policy keeps duplicates, for jobs whose reruns match published rows by id."""
        if self.repeats is not Repeats.DROP:
            raise ValueError(f"{job} cannot keep repeats; use a backfill instead")


DEFAULT_CONTRACT = Contract()
FINITE_ONLY_CONTRACT = Contract(reject_non_finite=True)


def filter_valid_finite(staged: DataFrame) -> DataFrame:
    """Return the accepted rows with a finite ``monto``, for use in statistics."""
    return DEFAULT_CONTRACT.accepted(staged).where(is_finite("monto"))
