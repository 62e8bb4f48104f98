"""Per-till reports. Each till numbers its receipts in its own series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_if, datediff

from tillbook.functions.dates import parse_day
from tillbook.functions.receipts import is_receipt, split_receipt_id
from tillbook.operators.contract import DEFAULT_CONTRACT, Contract
from tillbook.operators.ordered import find_gaps, pack_bitmaps


def _parse_receipt_numbers(staging_df: DataFrame) -> DataFrame:
    receipts_df = staging_df.where(is_receipt("id_transaccion"))
    return receipts_df.select("*", *split_receipt_id("id_transaccion"))


def find_receipt_gaps(staging_df: DataFrame) -> DataFrame:
    """Return the ranges of missing receipt numbers for each till series."""
    n_missing = col("last_missing") - col("first_missing") + 1
    return find_gaps(_parse_receipt_numbers(staging_df), "series", "number").withColumn(
        "n_missing", n_missing
    )


def build_till_scorecard(
    staging_df: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Summarize rejected rows, late rows, missing receipts and last delivery per till series.

    A row is late if it was delivered after its sale date. ``days_silent`` is measured up to the
    latest processing date in staging.
    """
    bitmaps_df = pack_bitmaps(
        contract.check(_parse_receipt_numbers(staging_df)),
        "series",
        "number",
        count("*").alias("n_rows"),
        count_if(~col("is_valid")).alias("rejected_rows"),
        count_if(parse_day(col("fecha_transaccion")) < col("proc_date")).alias(
            "late_rows"
        ),
        F.min("number").alias("least"),
        F.max("number").alias("greatest"),
        F.max("proc_date").alias("last_seen"),
    )
    n_receipts = F.sum(bit_count("bits"))
    tills_df = bitmaps_df.groupBy("series").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "rejected_rows", "late_rows")],
        n_receipts.alias("receipts"),
        (F.max("greatest") - F.min("least") + 1 - n_receipts).alias("missing_receipts"),
        F.max("last_seen").alias("last_seen"),
    )
    latest_date = staging_df.agg(F.max("proc_date")).scalar()
    return tills_df.withColumn("days_silent", datediff(latest_date, "last_seen"))
