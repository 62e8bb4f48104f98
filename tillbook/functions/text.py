"""Column expressions for strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    lit,
    lower,
    try_element_at,
)

# Sentinel for missing values in the staging and Gold layers.
MISSING = "None"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def or_missing(text: Column | str) -> Column:
    """Replace null with the ``MISSING`` sentinel."""
    return coalesce(text, lit(MISSING))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving accents and Unicode normalisation form."""
    return lower(strip(text))


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in ``mapping``, returning null if there is no match."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), text)
