"""Extract top-level members and their types from a JSON line.

With a string schema, ``from_json`` loses whether a value was quoted and ignores trailing text.
To detect both, every string is prefixed with a marker and an unmarked sentinel is appended before
parsing. The marked input cannot itself contain that sentinel.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tillbook.functions.numbers import number_text

_STRING_MARKER = "'"
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_PLAIN_STRING_PATTERN = r'[^"\\\x00-\x1f]*+'
_PLAIN_NUMBER_PATTERN = r"-?[1-9][0-9]{0,17}+(?:\.[0-9]{1,17}+)?"
_ENVELOPE_SCHEMA = "items array<map<string, string>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def extract_plain_values(line: Column, keys: Sequence[str], number_key: str) -> Column:
    """Extract the values of ``keys`` in ``get_value`` format, or null if the line is not plain.

    A plain line has the keys in order, a number for ``number_key``, and otherwise only strings
    without escapes. This regex fast path covers nearly all lines and is several times faster than
    the JSON parser.
    """
    escaped_keys = [re.escape(key) for key in keys]
    value_patterns = [
        (
            f"({_PLAIN_NUMBER_PATTERN})"
            if key == number_key
            else f'"({_PLAIN_STRING_PATTERN})"'
        )
        for key in keys
    ]
    members_pattern = ", ?".join(
        f'"{name}": ?{value}'
        for name, value in zip(escaped_keys, value_patterns, strict=True)
    )
    extra_member_pattern = f', ?"(?!(?:{"|".join(escaped_keys)})"){_PLAIN_STRING_PATTERN}": ?(?:"{_PLAIN_STRING_PATTERN}"|null)'
    # Any other line matches the second alternative, which captures nothing.
    pattern = rf"\A(?:\{{{members_pattern}(?:{extra_member_pattern})*+\}}\z|(?s:.*+))"
    markers = ["" if key == number_key else _STRING_MARKER for key in keys]
    replacement = "\n".join(
        f"{marker}${group}" for group, marker in enumerate(markers, start=1)
    )
    captured = nullif(
        regexp_replace(line, pattern, replacement), lit("\n".join(markers))
    )
    return split(captured, "\n")


def outline(line: Column) -> Column:
    """Truncate a line's plain values while preserving its validity, keys and types.

    A feed has few distinct outlines, so value-independent work can run once per outline.
    """
    string_pattern = rf'(: ?"){_PLAIN_STRING_PATTERN}(")'
    number_pattern = r"(: ?-?[1-9])[0-9]*+(?:\.[0-9]++)?(?=[,}])"
    return regexp_replace(
        line,
        f'"{_STRING_TAIL_PATTERN}(?:{string_pattern}|{number_pattern})?',
        '"$1$2$3$4',
    )


def parse_line(line: Column) -> Column:
    """Parse a line into the struct used by this module's accessors. Evaluate it once per row."""
    marked = regexp_replace(line, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":"end"}]}'))
    return from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _get_member_map(parsed: Column) -> Column:
    return get(parsed["items"], 0)


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def is_object(parsed: Column) -> Column:
    """Check whether the line is exactly one valid JSON object."""
    has_sentinel = get(parsed["items"], 1)["end"].isNotNull()
    return (
        parsed["damage"].isNull() & has_sentinel & _get_member_map(parsed).isNotNull()
    )


def has_key(parsed: Column, key: str) -> Column:
    """Check whether the object has the key, even if its value is null."""
    return map_contains_key(_get_member_map(parsed), _STRING_MARKER + key)


def _get_last_value(parsed: Column, marked_key: Column) -> Column:
    members = _get_member_map(parsed)
    position_from_end = array_position(reverse(map_keys(members)), marked_key).cast(
        "int"
    )
    return get(map_values(members), size(members) - position_from_end)


def get_value(parsed: Column, key: str) -> Column:
    """Return the key's value (the last, if duplicated) for ``value_type`` and ``value_text``."""
    return _get_last_value(parsed, lit(_STRING_MARKER + key))


def get_entries(parsed: Column) -> Column:
    """Return an array of (``json_key``, ``value``) structs, one per distinct key."""
    return transform(
        array_distinct(map_keys(_get_member_map(parsed))),
        lambda key: struct(
            _strip_marker(key).alias("json_key"),
            _get_last_value(parsed, key).alias("value"),
        ),
    )


def get_key_types(parsed: Column) -> Column:
    """Return an array of (``json_key``, ``value_type``) structs, one per distinct key."""
    return transform(
        get_entries(parsed),
        lambda member: struct(
            member["json_key"].alias("json_key"),
            value_type(member["value"]).alias("value_type"),
        ),
    )


def is_string_or_null(value: Column) -> Column:
    """Check whether the value is a JSON string or null."""
    return coalesce(value.startswith(_STRING_MARKER), lit(True))


def unescape_string(value: Column) -> Column:
    """Return the unescaped content of a value known to be a string or null."""
    return _strip_marker(value)


def value_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char == _STRING_MARKER, "string")
        .when(first_char.isNull(), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def value_text(value: Column) -> Column:
    """Convert a value to a string (``1.50`` to ``1.5``, ``true`` to ``True``), preserving nulls."""
    compact_json = regexp_replace(
        value, f'"{_STRING_MARKER}?+{_STRING_TAIL_PATTERN}', '"$1'
    )
    # A number that overflows a double is parsed as "Infinity", including the quotes.
    double_value = btrim(value, lit('"')).try_cast("double")
    return (
        when(value.startswith(_STRING_MARKER), _strip_marker(value))
        .when(value.rlike(r"\A-?[0-9]++\z"), value)
        .when(value == "true", "True")
        .when(value == "false", "False")
        .when(substring(value, 1, 1).isin("[", "{"), compact_json)
        .otherwise(number_text(double_value))
    )
