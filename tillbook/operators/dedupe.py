"""Deduplicate sales to one complete row per transaction.

Uses an aggregate rather than a window, so partial aggregation removes duplicates before the
shuffle. A hot key, even one covering a third of all rows, costs no more than any other.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, unix_date

from tillbook.functions.receipts import is_placeholder

# Among duplicates in a batch, keep the first in this sort order so that reruns are deterministic.
SURVIVOR_ORDER = ("fecha_transaccion", "moneda_origen", "monto_original", "ciudad")


def first_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ``order_by``, with named aggregates over all the key's rows.

    Ties are broken by the remaining columns.
    """
    key_and_sort_cols = {*key, *(col for col in order_by if isinstance(col, str))}
    row_struct = struct(
        *order_by, *[name for name in rows.columns if name not in key_and_sort_cols]
    )
    # This is a sort-based aggregate. Ids share long prefixes, so a leading hash speeds up the sort.
    aggregated = rows.groupBy(F.hash(*key), *key).agg(
        F.min(row_struct).alias("least"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    columns = [name if name in key else f"least.{name}" for name in rows.columns]
    return aggregated.select(*columns, *aggregates)


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate valid sales across feeds by processing date and id, adding a ``copies`` count."""
    return first_row_per_key(
        sales, ["proc_date", "id_transaccion"], SURVIVOR_ORDER, copies=count("*")
    )


class Repeats(StrEnum):
    """How to handle valid sales that share an id within one processing date."""

    DROP = "drop"
    KEEP_UNNUMBERED = "keep-unnumbered"
    KEEP = "keep"

    @property
    def exempt(self) -> Column:
        """Whether a sale is exempt from deduplication."""
        if self is Repeats.KEEP_UNNUMBERED:
            return is_placeholder("id_transaccion")
        return lit(self is Repeats.KEEP)

    def apply(self, sales: DataFrame) -> DataFrame:
        """Deduplicate sales, passing exempt rows through unchanged."""
        if self is Repeats.KEEP:
            return sales
        deduplicated = deduplicate_sales(sales.where(~self.exempt)).drop("copies")
        return (
            deduplicated
            if self is Repeats.DROP
            else deduplicated.union(sales.where(self.exempt))
        )


def newest_first(date_column: str) -> Column:
    """Return a sort key that orders dates descending."""
    return (-unix_date(date_column)).alias("age")


def latest_sale_order() -> list[Column | str]:
    """Return the sort keys that rank an id's current valid sale first across processing dates."""
    return [newest_first("proc_date"), *SURVIVOR_ORDER]


def get_latest_sales(sales: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each id's deduplicated sale from its latest processing date, in a single shuffle."""
    return first_row_per_key(
        sales, ["id_transaccion"], latest_sale_order(), **aggregates
    )
