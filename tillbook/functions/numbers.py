"""Parsing, formatting and rounding of amounts.

Published figures match Python's ``float``, ``repr`` and ``round`` bit for bit. Spark's casts and
its ``round`` each differ from those on some inputs, so they are only used where they agree.
"""

import math
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    format_string,
    initcap,
    isnan,
    java_method,
    length,
    lit,
    regexp_replace,
    rint,
    signum,
    substring_index,
    transform,
    translate,
    when,
)

from tillbook.functions.dates import instant_text
from tillbook.functions.text import strip

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_PLAIN_WORD_PATTERN = r"(?i)\A(?![in])[a-z]"
_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_ANY_NUMBER_PATTERN = (
    rf"(?i)\A[+-]?(?:inf|infinity|nan|"
    rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?)\z"
)


@cache
def _get_non_ascii_digits() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def parse_amount(text: Column) -> Column:
    """Parse text to the nearest double, returning null if it is not numeric.

    Accepts any case, surrounding whitespace, Unicode digits, single underscores between digits,
    ``inf`` and ``nan``. Rejects type suffixes (``12d``) and hexadecimal.
    """
    normalised = translate(strip(text), *_get_non_ascii_digits())
    castable = regexp_replace(normalised, r"(?i)_|[+-](?=nan)", "")
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(
            ~text.rlike(_PLAIN_WORD_PATTERN) & normalised.rlike(_ANY_NUMBER_PATTERN),
            castable,
        )
        .cast("double")
    )


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf


def number_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string: ``12.0``, ``2e-05``, ``nan``."""
    cast_text = number.cast("string")
    one_digit = format_string("%.0e", number)
    # A cast gives the shortest form up to 15 digits. Beyond that, before Java 19, it may emit
    # extra digits, which the Jackson library bundled with Spark never does.
    shortest = java_method(
        lit("com.fasterxml.jackson.core.io.NumberOutput"),
        lit("toString"),
        number,
        lit(True),
    )
    return (
        when(
            (length(cast_text) <= 16)
            & cast_text.contains(".")
            & ~cast_text.contains("E"),
            cast_text,
        )
        .when(isnan(number), "nan")
        .when(number == math.inf, "inf")
        .when(number == -math.inf, "-inf")
        .when(
            (F.abs(number) < 1e-320) & (one_digit.try_cast("double") == number),
            one_digit,
        )
        .when(number.isNotNull(), transform(array(shortest), _reformat_java_double)[0])
    )


def value_as_text(value: Column, data_type: str) -> Column:
    """Format a value of any type as a string. Floats are widened to double first."""
    if data_type in ("float", "double"):
        return number_text(value.cast("double"))
    if data_type == "boolean":
        return initcap(value.cast("string"))
    return instant_text(value) if data_type == "timestamp" else value.cast("string")


def _reformat_java_double(java_text: Column) -> Column:
    """Reformat Java's ``1.5E7``: fixed-point in [0.0001, 1e16), else with a two-digit exponent."""
    exponent = substring_index(java_text, "E", -1).try_cast("int")
    fixed_point = java_text.try_cast("decimal(38, 21)").cast("string")
    mantissa = regexp_replace(java_text, r"(\.0)?E.*", "")
    return (
        when(~java_text.contains("E"), java_text)
        .when(
            exponent.between(-4, 15),
            regexp_replace(fixed_point, r"(\.[0-9]+?)0*\z", "$1"),
        )
        .otherwise(format_string("%se%+03d", mantissa, exponent))
    )


def round_to_mills(number: Column) -> Column:
    """Round the exact binary value to three decimal places, with ties to even.

    Multiplying by 1000 can round to an exact half when the true product is only close to one.
    Dekker's exact product (1971) recovers the rounding error, which breaks such false ties.
    """
    scaled = number * 1000.0
    nearest = rint(scaled)
    split_product = number * float(2**27 + 1)
    high = split_product - (split_product - number)
    rounding_error = (high * 1000.0 - scaled) + (number - high) * 1000.0
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (rounding_error != 0)
    mills = when(is_false_tie, rint(scaled + signum(rounding_error) * 0.5)).otherwise(
        nearest
    )
    # At 2**43 and above, doubles are more than 0.001 apart, so rounding is a no-op.
    return when(F.abs(number) < float(2**43), mills / 1000.0).otherwise(number)
