"""Small synthetic test tables with key collisions and edge-case values."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import RATE_LINES, STAGED_SCHEMA, Sale, create_arrow_table, day
from tillbook import schemas
from tillbook.branches import CITIES, LIMA
from tillbook.queries.snapshot import CITY_LABELS_SCHEMA
from tillbook.sources.feed_files import get_record_schema

EDGE_CASE_IDS = [
    None,
    "None",
    "",
    "a-1",
    " A-1",
    "A-001",
    "B7-999999999999999999",
    "B7-5",
    "é",
    "😀",
    "ｚ",
]
EDGE_CASE_AMOUNTS = [
    *[
        "NaN",
        "-nan",
        "inf",
        "-inf",
        "1e999",
        "1e-999",
        "0",
        "-0.0",
        "-5",
        "0.0001",
        "9e24",
    ],
    *[
        "",
        "None",
        "12d",
        "0x1p3",
        "1,5",
        " 12 ",
        "1_0",
        "12.0",
        "+12",
        "7\N{NO-BREAK SPACE}",
    ],
]
EDGE_CASE_CITIES = [
    *[
        None,
        "",
        " ",
        "lima",
        " LIMA\t",
        "Santiago\N{NO-BREAK SPACE}",
        "Buenos  Aires",
        "Limaa",
    ],
    *[
        "Córdoba",
        'say "Lima", twice',
        "Li\r\nma",
        "#Lima",
        "back\\slash",
        "nul\0",
        '"\0',
    ],
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "None",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2026-02-30",
    ],
    *["2026-6-1", "10/06/2026", "2026-06-10 ", "2026-06-10T08:00:00", "2026-06-10\n"],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2026-06-10T23:59:59.999999+00:00",
        "2026-06-11T00:00:00+00:00",
        "1969-12-31T23:55:00+00:00",
    ],
    *[
        "2026-06-10T24:00:00+00:00",
        "2026-02-30T05:00:00+00:00",
        "2026-06-10T05:00:00-03:00",
        "",
    ],
]


def awkward_sales(n_sales: int, seed: int = 0) -> list[Sale]:
    """Generate sales over 20 days with date gaps and duplicate rows. About a third share one id."""
    rng = random.Random(seed)

    def maybe_inject_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    sales = []
    for _ in range(n_sales):
        offset = rng.choice([0, 1, 2, 3, 5, 8, 9, 17, 18, 19])
        sale_id = maybe_inject_edge_case(
            f"A-{rng.randrange(n_sales // 5)}", EDGE_CASE_IDS
        )
        sales.append(
            Sale(
                id="S/N" if rng.random() < 1 / 3 else sale_id,
                amount=maybe_inject_edge_case(
                    str(rng.choice([12, 5105, rng.randrange(1, 10**5)])),
                    EDGE_CASE_AMOUNTS,
                ),
                city=maybe_inject_edge_case(rng.choice(CITIES), EDGE_CASE_CITIES),
                currency=maybe_inject_edge_case(
                    rng.choice(["CLP", "PEN", "ARS"]), ["ARS", "ARS", "pen", " X"]
                ),
                sold=maybe_inject_edge_case(
                    str(day(offset - rng.randrange(-1, 3))), EDGE_CASE_DATES
                ),
                proc_date=day(offset),
                ingested=maybe_inject_edge_case(
                    f"{day(offset)}T05:{rng.randrange(25):02}:00.5+00:00",
                    EDGE_CASE_TIMESTAMPS,
                ),
            )
        )
    return sales + rng.choices(sales, k=n_sales // 10)


def _build_archive_rows(lines_by_file: dict[int, list[str]]) -> list[tuple]:
    """Build one archive row per line, using ``file_id // 10`` as the delivery day offset."""
    return [
        (file_id, line_no, day(file_id // 10), line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_json_line(**overrides) -> str:
    sale = {
        "tx_id": "A-1",
        "sucursal": "Buenos Aires",
        "total": 12,
        "timestamp": "2026-06-10",
    }
    return json.dumps(sale | overrides)


_HEADER = "id_transaccion,ciudad,monto,fecha"
_SANTIAGO_FILES = {
    200: [
        _HEADER,
        "C-1,Santiago,5105,2026-06-10",
        _HEADER,
        ",,,",
        'C-2,"a, ""b""",1e3,,extra',
    ],
    201: [
        "",
        "C-1,Lima,12,x",
        "C-3,Sant\riago,12,2026-06-10\r",
        'C-4,Santiago,7,"open',
    ],
    210: [_HEADER],
    220: [
        "\N{ZERO WIDTH NO-BREAK SPACE}a;b",
        "C-5,Santiago,9,2026-06-10",
        "",
        " \t",
        "C-6;x;1;y",
    ],
}
_BUENOS_AIRES_FILES = {
    202: [
        _make_json_line(),
        _make_json_line(total=None),
        _make_json_line(tx_id=None, total=1.5e16, extra=[1]),
    ],
    203: [
        _make_json_line(total=True, sucursal="Córdoba"),
        _make_json_line(total="NaN", tx_id="A-2"),
    ],
    221: [_make_json_line(tx_id=7), "{}", "[]", '{"tx_id": "A-1"', ""],
    222: [_make_json_line(total=[1, {"a": "b"}])],
    240: ["\N{ZERO WIDTH NO-BREAK SPACE}" + _make_json_line(), _make_json_line()],
}
_LIMA_AMOUNTS = [150.5, None, math.nan, -math.inf, -0.0, 1e7, 2e-5, 0.1 + 0.2, 1e22]


def write_tables(folder: Path, sales: list[Sale], with_deliveries: bool = True) -> str:
    """Write the sales as the staging history table, along with small feed, rate and label tables."""
    lineage_schema = {"file_id": "bigint", "line_no": "bigint", "proc_date": "date"}
    line_schema = {**lineage_schema, "raw_line": "string"}
    lima_schema = {"file_id": "bigint", "row_no": "bigint", "proc_date": "date"}
    lima_rows = [
        (
            file_id,
            row_no,
            day(file_id // 10),
            f"L-{row_no}" if row_no > 1 else None,
            "Lima",
            amount,
            None,
        )
        for file_id in (204, 230)
        for row_no, amount in enumerate(_LIMA_AMOUNTS, start=1)
    ]
    headerless_rows = [
        (205, 4, day(20), "C-9,Santiago,4,"),
        (205, 9, day(20), "C-8,Santiago,9,"),
    ]
    headerless_rows += [
        (-1, line_no, day(20), "C-7,Santiago,3,") for line_no in (-1, 0)
    ]
    mid_file_bom_rows = [
        (250, 4, day(25), "\N{ZERO WIDTH NO-BREAK SPACE}" + _make_json_line())
    ]
    rates = [*RATE_LINES, (7, "ARS", "", 0.002)]
    rate_versions = [(day(-9), *line) for line in rates] + [
        (day(2), 2, "CLP", "Chile", 0.5),
        (day(2), 3, "CLP", "Chile", 0.0012),
        (day(4), 2, "ARS", "Argentina", 0.0009),
        (day(99), 2, "PEN", "Peru", 9.0),
    ]
    tables = {
        "psa_ventas": ([sale.row for sale in sales], STAGED_SCHEMA),
        "ventas_santiago": (
            _build_archive_rows(_SANTIAGO_FILES) + headerless_rows,
            line_schema,
        ),
        "ventas_buenos_aires": (
            _build_archive_rows(_BUENOS_AIRES_FILES) + mid_file_bom_rows,
            line_schema,
        ),
        "ventas_lima": (lima_rows, {**lima_schema, **get_record_schema(LIMA)}),
        "tipo_cambio": (rates, schemas.RATE_LINES),
        "tipo_cambio_versiones": (
            rate_versions,
            {"valid_from": "date", **schemas.RATE_LINES},
        ),
        "ciudad_etiquetas": (
            [(1, "Limaa", "Lima"), (2, "Cusco", "otra")],
            CITY_LABELS_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        rows_to_write = rows if with_deliveries or name == "psa_ventas" else []
        pq.write_table(
            create_arrow_table(rows_to_write, schema), folder / f"{name}.parquet"
        )
    return str(folder)
