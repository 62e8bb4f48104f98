"""Compare column expressions with Python's ``float``, ``repr``, ``round`` and ``date``."""

import math
import random
import struct
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.awkward import EDGE_CASE_AMOUNTS
from tests.support import create_df
from tillbook.functions.dates import as_date, instant_text, parse_day, parse_instant
from tillbook.functions.numbers import number_text, parse_amount, round_to_mills
from tillbook.functions.text import WHITE_SPACE, fold


def evaluate(spark, spark_fn, values, data_type):
    df = create_df(spark, [(value,) for value in values], {"x": data_type})
    return df.coalesce(1).select(spark_fn(col("x"))).toArrow().column(0).to_pylist()


def assert_matches_python(spark, spark_fn, python_fn, values, data_type):
    results = evaluate(spark, spark_fn, values, data_type)
    mismatches = [
        (value, result)
        for value, result in zip(values, results, strict=True)
        if repr(result) != repr(python_fn(value))
    ]
    assert mismatches[:5] == []


def float_or_none(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def generate_doubles(n):
    rng = random.Random(1)
    edge_cases = [
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        2e23,
        1e16,
        9999999999999998.0,
        1e-4,
    ]
    powers = [2.0**k for k in range(-1074, 1024)] + [
        float(f"1e{k}") for k in range(-323, 309)
    ]
    subnormals = [k * 5e-324 for k in range(300)]
    random_values = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 19) for _ in range(n)]
    return [
        *edge_cases,
        *powers,
        *subnormals,
        *random_values,
        *struct.unpack(f"{n}d", rng.randbytes(8 * n)),
    ]


def test_parse_amount_matches_python_float(spark):
    # Fuzz the parser with synthetic malformed amounts.
    rng = random.Random(2)
    tokens = [*"0019..__+-eE", "inf", "INFINITY", "nAn", "d", "x", "İnf"]
    tokens += ["٣", "７", "𝟡", "²", "\x1c"]
    tokens += [
        "\0",
        " ",
        "\n",
        "\N{NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\N{MINUS SIGN}",
    ]
    fuzzed_values = [
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(30_000)
    ]
    padded_values = [f"{space}5{space}" for space in WHITE_SPACE]
    long_values = [
        "1" * 5000,
        "0." + "0" * 5000 + "1",
        "1_" * 20_000 + "1",
        "1e" + "9" * 30,
        "x" * 10**5,
    ]
    values = [None, *EDGE_CASE_AMOUNTS, *fuzzed_values, *padded_values, *long_values]
    assert_matches_python(spark, parse_amount, float_or_none, values, "string")


def test_double_formatting_matches_python_repr(spark):
    assert_matches_python(spark, number_text, repr, generate_doubles(20_000), "double")
    assert evaluate(spark, number_text, [None], "double") == [None]


def test_rounding_uses_exact_binary_value(spark):
    usd_amounts = [n * 0.0011 for n in range(5000, 60_000)] + [
        n / 100 * 0.27 for n in range(50_000)
    ]
    values = [*usd_amounts, 0.0625, -0.0005, -0.0004, *generate_doubles(20_000)]
    assert_matches_python(
        spark, round_to_mills, lambda x: round(x, 3), values, "double"
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(), min_size=1))
def test_doubles_round_trip_through_strings(spark, values):
    formatted = evaluate(spark, number_text, values, "double")
    parsed = evaluate(spark, parse_amount, formatted, "string")
    assert list(map(repr, parsed)) == list(map(repr, values))


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [None, "2023-02-29", "0000-01-01", "2026-6-10", "2026-06-10\n"]
    invalid += ["2026-06-10T1", "٢٠٢٦-٠٦-١٠"]
    expected = [*map(date.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(spark, parse_day, valid + invalid, "string") == expected


def test_timestamps_round_trip_in_utc(spark):
    timestamp = datetime(2026, 6, 10, 23, 59, 1, 50, UTC)
    [text] = evaluate(spark, instant_text, [timestamp], "timestamp")
    assert text == "2026-06-10T23:59:01.000050+00:00"
    invalid = [
        "2026-06-10T23:59:60+00:00",
        "2026-06-10T23:59:01Z",
        "2026-06-10 23:59:01+00:00",
    ]
    assert evaluate(spark, parse_instant, [text, *invalid], "string") == [
        timestamp,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "text", ["../x", "", "20260610", "2026-W24-3", "2026-6-10", "2026-02-30"]
)
def test_as_date_rejects_invalid_processing_dates(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        as_date(text)


def test_fold_preserves_accents_and_inner_whitespace(spark):
    values = [
        f"{WHITE_SPACE}CÓRDOBA  Sur{WHITE_SPACE}",
        "Lima\N{ZERO WIDTH SPACE}",
        None,
    ]
    assert evaluate(spark, fold, values, "string") == [
        "córdoba  sur",
        values[1].lower(),
        None,
    ]
