"""Repairs for values that are valid but incorrectly formatted.

Each function returns null rather than guessing when the input is ambiguous or unparseable.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    upper,
    when,
)

from tillbook.branches import CITIES
from tillbook.functions.receipts import is_receipt
from tillbook.functions.text import fold, recode, strip

# Symbol patterns for each currency. PEN excludes "$", which would mean dollars in Lima.
_CURRENCY_SYMBOL_PATTERNS = {"CLP": r"CLP|\$", "PEN": r"PEN|S/\.?", "ARS": r"ARS|\$"}
_SPACES = " \N{NO-BREAK SPACE}"


def repair_id(text: Column) -> Column:
    """Normalise case and surrounding whitespace to get a valid receipt id."""
    normalised = upper(strip(text))
    return when(is_receipt(text), text).when(is_receipt(normalised), normalised)


def repair_city(text: Column) -> Column:
    """Return the allowed city that matches the text, ignoring case and surrounding whitespace."""
    canonical_city = recode(fold(text), {city.lower(): city for city in CITIES})
    return when(text.isin(*CITIES), text).otherwise(canonical_city)


def repair_amount(text: Column, currency: Column) -> Column:
    """Normalise an amount such as ``$ 1.250,50`` or ``1,250.50 ARS`` to ``1250.50``.

    Amounts have at most two decimals, so a separator before three digits is a thousands separator.
    """
    symbol_patterns = {
        code: rf"\A(?:{symbols})[{_SPACES}]?|[{_SPACES}]?(?:{symbols})\z"
        for code, symbols in _CURRENCY_SYMBOL_PATTERNS.items()
    }
    number = regexp_replace(strip(text), recode(currency, symbol_patterns), lit(""))

    def normalise_separators(decimal_sep: str, thousands_seps: str) -> Column:
        integer_pattern = (
            rf"[1-9][0-9]{{0,2}}(?:[{thousands_seps}][0-9]{{3}})++|[0-9]++"
        )
        is_match = number.rlike(
            rf"\A-?(?:{integer_pattern})(?:[{decimal_sep}][0-9]{{1,2}})?\z"
        )
        return when(is_match, translate(number, decimal_sep + thousands_seps, "."))

    return coalesce(
        normalise_separators(",", "." + _SPACES),
        normalise_separators(".", "," + _SPACES),
    )


def repair_date(text: Column) -> Column:
    """Parse a d/M/yyyy, yyyyMMdd or yyyy-M-d date, with optional zero padding and time."""
    date_text = regexp_replace(
        strip(text), r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z", ""
    )
    date_text = regexp_replace(
        date_text, r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$2-$1"
    )
    date_text = regexp_replace(
        date_text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    )
    return when(
        date_text.rlike(r"\A(?!0000)[0-9]{4}(?:-[0-9]{1,2}){2}\z"),
        date_text.try_cast("date"),
    )


def repair_csv_line(line: Column) -> Column:
    """Convert an unquoted, semicolon-delimited line to CSV, preserving commas within fields."""
    quoted = concat(lit('"'), replace(line, lit(";"), lit('","')), lit('"'))
    return when(line.contains(";") & ~line.contains('"'), quoted)


def repair_json_line(line: Column, keys: Sequence[str], id_key: str) -> Column:
    """Fix key casing and quote an integer id in a JSON line. Return null if nothing changes."""
    repaired = line
    for key in keys:
        wrong_case_pattern = rf'\A(?!.*"{key}")(.*?)"(?i:{key})"(?=\s*:)'
        repaired = regexp_replace(repaired, wrong_case_pattern, f'$1"{key}"')
    repaired = regexp_replace(
        repaired, rf'("{id_key}"\s*:\s*)([0-9]++)(?=\s*[,}}])', '$1"$2"'
    )
    return nullif(repaired, line)
