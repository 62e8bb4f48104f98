"""Read and write the exchange-rate file, a CSV with a header. Corrections are appended to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillbook.functions.numbers import parse_amount
from tillbook.operators.frames import assert_rows
from tillbook.schemas import to_ddl
from tillbook.sources.storage import Location

RATE_FILE_NAME = "tipo_cambio.csv"
RATE_FIELDS = ("codigo_moneda", "pais", "factor_usd")

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_rate_file(file: Location, *, by_name: bool = False) -> DataFrame:
    """Read the rate file as ``codigo_moneda``, ``factor_usd`` and a ``line_no`` sort key.

    The currency code and factor are read from the first and third fields, or by header name if
    ``by_name`` is set. A non-numeric factor fails the job.
    """
    reader = file.spark.read.options(multiLine="true", **LOSSLESS_CSV_OPTIONS)
    if not by_name:
        reader = reader.schema(to_ddl(dict.fromkeys(RATE_FIELDS, "string")))
    rates_df = reader.csv(file.path).select(
        struct("_metadata.file_path", monotonically_increasing_id()).alias("line_no"),
        coalesce("codigo_moneda", lit("")).alias("codigo_moneda"),
        parse_amount(col("factor_usd")).alias("factor_usd"),
    )
    error_message = concat(
        lit("the exchange rate is no number for currency "), "codigo_moneda"
    )
    return assert_rows(rates_df, col("factor_usd").isNotNull(), error_message)


def write_rate_file(rates_df: DataFrame, file: Location) -> None:
    """Write rates to a new CSV folder, ordered by ``line_no`` within and across part files."""
    sorted_df = rates_df.orderBy("line_no").select(*RATE_FIELDS)
    sorted_df.write.options(**LOSSLESS_CSV_OPTIONS).csv(file.path)
