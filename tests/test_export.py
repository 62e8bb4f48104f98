"""Tests that exported files match each branch's source feed format."""

import csv
import json

from tests.awkward import awkward_sales
from tests.support import DAY, Sale, assert_same_rows, staged
from tillbook.branches import BRANCHES, BUENOS_AIRES, SANTIAGO
from tillbook.operators.frames import union_all
from tillbook.operators.synthetic import generate_sales, inject_faults
from tillbook.plans.export import export_feeds, read_exported_records
from tillbook.plans.ingest import ingest
from tillbook.schemas import SALE_COLUMNS
from tillbook.sources.deliveries import InboxSource


def test_exported_files_are_readable_by_standard_parsers(spark, folder, tmp_path):
    sales = awkward_sales(500)
    export_feeds(staged(spark, sales), InboxSource(folder))

    exported_cities = []
    for file in tmp_path.glob("ventas_santiago/*/*.csv"):
        header, *csv_records = csv.reader(file.read_text().split("\n")[:-1])
        assert tuple(header) == SANTIAGO.fields
        exported_cities += [record[1] for record in csv_records]
    staged_cities = [sale.city or "" for sale in sales if sale.currency == "CLP"]
    assert sorted(exported_cities) == sorted(
        city.replace("\r\n", "  ") for city in staged_cities
    )

    json_files = tmp_path.glob("ventas_buenos_aires/*/*.json")
    json_records = [
        json.loads(line)
        for file in json_files
        for line in file.read_text().splitlines()
    ]
    assert len(json_records) == sum(sale.currency == "ARS" for sale in sales)
    assert {tuple(record) for record in json_records} == {BUENOS_AIRES.fields}
    assert {type(record["total"]) for record in json_records} == {int, float, str}


def test_export_and_ingest_round_trip(spark, folder, lake):
    clean_df = union_all(generate_sales(spark, branch, 500, DAY) for branch in BRANCHES)
    sales_df = inject_faults(clean_df, dict.fromkeys(BRANCHES, 0.3)).select(
        "proc_date", *SALE_COLUMNS
    )
    inbox = InboxSource(folder / "inbox")
    export_feeds(sales_df, inbox)
    ingest(inbox, lake)
    assert_same_rows(lake.staging.read().drop("ingestado_at"), sales_df)


def test_reexport_overwrites_existing_partition(spark, folder):
    inbox = InboxSource(folder)
    export_feeds(
        staged(spark, [Sale(currency=b.currency) for b in BRANCHES]), inbox, [DAY]
    )
    export_feeds(staged(spark, []), inbox, [DAY])
    assert read_exported_records(inbox).isEmpty()
