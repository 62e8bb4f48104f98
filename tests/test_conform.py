"""Compare feed parsing with Python's ``csv`` and ``json``. The malformed lines are synthetic."""

import csv
import json
import random
from datetime import UTC, datetime

from pyspark.sql.functions import col, when

from tests.support import DAY, assert_same_rows, create_df, collect_sorted_rows
from tillbook.branches import BUENOS_AIRES, SANTIAGO
from tillbook.functions import json_lines
from tillbook.operators.conform import (
    conform,
    filter_malformed,
    add_ingestion_timestamp,
    filter_well_formed,
)

LINES_SCHEMA = {
    "proc_date": "date",
    "file_id": "bigint",
    "line_no": "bigint",
    "raw_line": "string",
}
FIELDS = ("id_transaccion", "ciudad", "monto_original", "fecha_transaccion")
PLAIN_LINE = (
    '{"tx_id": "A-1", "sucursal": "Lima", "total": 10.5, "timestamp": "2026-06-10"}'
)


def run_conform(spark, branch, lines):
    rows = [(DAY, 1, line_no, line) for line_no, line in enumerate(lines, start=2)]
    return conform(branch, create_df(spark, rows, LINES_SCHEMA).repartition(2))


def assert_matches_reference_parser(spark, branch, lines, reference_parser):
    """Compare ``conform`` with a parser that returns a line's four fields or a rejection cause."""
    conformed_df = run_conform(spark, branch, lines)
    parsed = [
        (line, reference_parser(line) if line.strip(" \t") else "blank")
        for line in lines
    ]
    expected_well_formed = [
        (line, *fields) for line, fields in parsed if not isinstance(fields, str)
    ]
    expected_malformed = [
        (line, cause) for line, cause in parsed if isinstance(cause, str)
    ]
    assert_same_rows(
        filter_malformed(conformed_df).select("raw_line", "cause"), expected_malformed
    )
    assert_same_rows(
        filter_well_formed(conformed_df).select("raw_line", *FIELDS),
        expected_well_formed,
    )


def read_csv_line(line):
    fields = next(csv.reader([line]))
    return fields[:4] if len(fields) >= 4 else "short_row"


def refuse(constant):
    raise ValueError(constant)


def read_json_line(line):
    try:
        record = json.loads(line, parse_constant=refuse)
    except ValueError:
        return "not_object"
    if not isinstance(record, dict):
        return "not_object"
    if not set(BUENOS_AIRES.fields) <= set(record):
        return "missing_key"
    sale_id, city, total, sale_date = (record[key] for key in BUENOS_AIRES.fields)
    if not all(isinstance(value, str | None) for value in (sale_id, city, sale_date)):
        return "wrong_type"
    if isinstance(total, list | dict):
        total = json.dumps(total, separators=(",", ":"), ensure_ascii=False)
    return sale_id, city, str(total), sale_date


def json_line(total, extra_fields=""):
    return f'{{"tx_id": "A-1", "sucursal": "a\\"b\\\\", "total": {total}, "timestamp": null{extra_fields}}}'


def test_csv_parsing_matches_python(spark):
    rng = random.Random(3)
    fuzzed_lines = [
        "".join(rng.choices(',,,"""ab \\ñ#', k=rng.randint(0, 14)))
        for _ in range(20_000)
    ]
    long_lines = ['a,"' + 'x""' * 30_000 + '",c,d', "a,b,c," + "d" * 100_000]
    assert_matches_reference_parser(
        spark, SANTIAGO, [*fuzzed_lines, *long_lines], read_csv_line
    )


def test_json_amounts_of_any_type_are_converted_to_strings(spark):
    totals = [
        *["12", "-0", "1.50", "2e3", "1.25e+03", "1E7", "-0.0", "1e999", "-1e999"],
        *["1e-999", "0.00001", "true", "false", "null"],
        *["9" * 50, "100000000000000000000.0", "0.30000000000000004", "2e23"],
        *[
            '"1.50"',
            '"true"',
            '"1.0E7"',
            '"\'"',
            '""',
            '"[1]"',
            '"\\u00e9\\n\\ud83d\\ude00"',
        ],
        *["[]", '[1, "\'a\\"", null]', '{"z": {"é": 1.50}, "a": [true]}'],
        *[
            "NaN",
            "-Infinity",
            "01",
            "1.",
            ".5",
            "+1",
            "'1'",
            "True",
            "[1,]",
            '"\\q"',
            '"\t"',
        ],
    ]
    lines = [
        *map(json_line, totals),
        *[PLAIN_LINE.replace("10.5", total) for total in totals],
    ]
    assert_matches_reference_parser(spark, BUENOS_AIRES, lines, read_json_line)


def test_json_line_must_be_exactly_one_object(spark):
    line = json_line(1)
    lines = [
        *[
            f" \t{line}\r ",
            line + line,
            f"{line},{line}",
            f"{line} x",
            f"[{line}]",
            f"{line},",
        ],
        *[line + ',{"end":"end"}]}', line + '],"x":[1', line + '"'],
        *["null", '""', "7", "{}", "", " "],
        json_line(1, ', "total": 2, "tx_id": null'),
        json_line(1, ', "tx_id": 5'),
        json_line(1, ', "pago": {"total": 9, "total": 8}, "end": "end", "damage": "x"'),
        json_line(1).replace("total", "Total"),
        json_line(1).replace("total", "\\u0074otal"),
        json_line(1, ', "note": "' + 'x\\"' * 30_000 + '"'),
    ]
    assert_matches_reference_parser(spark, BUENOS_AIRES, lines, read_json_line)


def generate_fuzzed_json_lines():
    rng = random.Random(4)
    extra_key_lines = [
        f'{PLAIN_LINE[:-1]}, "{key}": "web"}}' for key in ("canal", "total", "tx_id")
    ]
    seed_lines = [PLAIN_LINE, *extra_key_lines, json_line(10.5, ', "x": [{"y": "z"}]')]

    def mutate_random_line():
        chars = list(rng.choice(seed_lines))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'"\\{}[]:,0-e. \t']
            )
        return "".join(chars)

    return [mutate_random_line() for _ in range(20_000)]


def test_fuzzed_json_parsing_matches_python(spark):
    assert_matches_reference_parser(
        spark, BUENOS_AIRES, generate_fuzzed_json_lines(), read_json_line
    )


def test_json_outline_preserves_keys_and_types(spark):
    def parse_key_types(json_col):
        parsed = json_lines.parse_line(json_col)
        return when(json_lines.is_object(parsed), json_lines.get_key_types(parsed))

    df = create_df(
        spark,
        [(line,) for line in set(generate_fuzzed_json_lines())],
        {"line": "string"},
    )
    df = df.withColumn("outline", json_lines.outline(col("line")))
    key_types_match = parse_key_types(df.line).eqNullSafe(parse_key_types(df.outline))
    assert collect_sorted_rows(df.where(~key_types_match)) == []
    assert collect_sorted_rows(df.where(df.line == PLAIN_LINE), "outline") == [
        ('{"tx_id": "", "sucursal": "", "total": 1, "timestamp": ""}',)
    ]


def test_ingestion_timestamp_can_be_overridden(spark):
    conformed_df = run_conform(spark, SANTIAGO, ["a,Lima,1,x", "b,Lima,2,y"])
    staged_df = add_ingestion_timestamp(conformed_df, datetime(2026, 6, 10, tzinfo=UTC))
    expected = ("CLP", "2026-06-10T00:00:00.000000+00:00")
    assert (
        collect_sorted_rows(staged_df, "moneda_origen", "ingestado_at")
        == [expected] * 2
    )
