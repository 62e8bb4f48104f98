"""Parse a CSV line into fields.

Spark's CSV reader skips blank lines and cannot distinguish missing fields from trailing empty
fields. Delivery validation depends on both cases, so feeds are read as lines and split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# A quoted section, including escaped (doubled) quotes. If unterminated, it matches to end of line.
_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"?'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Quoting can begin only at a field's start."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is left unchanged."""
    unescaped = replace(
        regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
