"""Transaction ids: either ``<till series>-<receipt number>`` or a placeholder."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, substring_index

from tillbook.functions.text import MISSING, or_missing

# Ids that branches send for a sale without a receipt number.
PLACEHOLDER_IDS = ("", MISSING, "S/N")


def is_placeholder(sale_id: Column | str) -> Column:
    """Return whether the id is null or exactly matches a placeholder."""
    return or_missing(sale_id).isin(*PLACEHOLDER_IDS)


def is_receipt(sale_id: Column | str) -> Column:
    """Return whether the id is exactly an uppercase alphanumeric series, a hyphen and a number."""
    return rlike(sale_id, lit(r"\A[A-Z0-9]++-[0-9]{1,18}\z"))


def split_receipt_id(receipt_id: Column | str) -> tuple[Column, Column]:
    """Split a receipt id into ``series`` and ``number`` columns."""
    return (
        substring_index(receipt_id, "-", 1).alias("series"),
        substring_index(receipt_id, "-", -1).try_cast("bigint").alias("number"),
    )
