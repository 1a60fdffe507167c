"""Ordered loading of export bundles. All codes and file contents are made up for the test."""

import hashlib
from decimal import Decimal

import pytest
from stockflow.operators.migration import finished_steps, load_bundles, with_loaded
from stockflow.streaming.ledger import run_folder

from tests.builders import build

PARTNERS = "CardCode,CardName,CardType\nS1,Mill,S\n"
ITEMS = "ItemCode,ItemName,ProcurementMethod,Mainsupplier\nFlour,Flour,B,s1\nBread,Bread,M,\n"
BOM = "TreeCode,ItemCode,Quantity\nbread,FLOUR,0.5\n"
STOCK = "ItemCode,OnHand\nFLOUR,12\nFLOUR,0\n"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def loaded(spark):
    t = build(spark, warehouses=[{"code": "MAIN"}], partners=[{"code": "C1", "name": "Shop"}])
    files = [
        # Needs what the next folder brings, and comes too early.
        ("m/0", "stock", "ItemCode,OnHand\nBread,1\n"),
        ("m/1", "business-partners", PARTNERS), ("m/1", "items", ITEMS), ("m/1", "bom", BOM), ("m/1", "stock", STOCK),
        # One bad row: the good partner isn't loaded either.
        ("m/2", "business-partners", "CardCode,CardName,CardType\nS2,Dairy,S\n,No Code,S\n"),
        # Sent again, with an order for an item that folder 1 brought.
        ("m/3", "stock", STOCK), ("m/3", "sales-orders", "DocNum,CardCode,DocDueDate\n7,c1,1/08/2026\n"),
        ("m/3", "sales-lines", "DocNum,LineNum,ItemCode,OpenQty,Price\n7,0,bread,3,4.50\n7,1,bread,0,4.50\n"),
        # The supplier of folder 2 was never loaded.
        ("m/4", "items", "ItemCode,ItemName,Mainsupplier\nMilk,Milk,S2\n"),
        ("m/5", "items", 'ItemCode,ItemName\n"Jam,Jam\n'),
    ]
    rows = [(f"{folder}/{kind}.csv", kind, text) for folder, kind, text in files]
    table = spark.createDataFrame(rows + rows[:2], "path string, kind string, content string")
    target = run_folder(spark, "migration-test")
    written = load_bundles(t, table, target, default_warehouse="main").collect()
    return t, table, target, written


def test_bundles_load_in_order_and_whole(loaded):
    _, _, _, written = loaded
    got = {(r.bundle, r.table_name, r.row_key): r.quantity for r in written}
    assert len(got) == len(written)
    files = {("m/1", "business-partners", PARTNERS): 1, ("m/1", "items", ITEMS): 2, ("m/1", "bom", BOM): 1, ("m/1", "stock", STOCK): 2}
    assert got == {
        ("m/1", "partners", "S1"): None, ("m/1", "products", "Flour"): None, ("m/1", "products", "Bread"): None,
        ("m/1", "bom_lines", "Bread/Flour"): Decimal("0.5"),
        ("m/1", "stock_moves", f"import:{digest(STOCK)}:2"): Decimal(12),
        **{(b, "import_batches", f"{kind}:{digest(text)}"): Decimal(n) for (b, kind, text), n in files.items()},
        ("m/3", "trade_orders", "SO-7"): None, ("m/3", "order_lines", "SO-7/1"): Decimal(3),
        **{k: v for k, v in got.items() if k[0] == "m/3" and k[1] == "import_batches"},
    }
    assert sum(k[:2] == ("m/3", "import_batches") for k in got) == 2  # the stock file was applied before


def test_errors_are_written_with_their_rows(spark, loaded):
    _, _, target, _ = loaded
    errors = spark.read.parquet(*[f"{step}/errors" for step in finished_steps(spark, target)]).collect()
    assert {(e.bundle, e.row_no) for e in errors} == {("m/0", 2), ("m/2", 3), ("m/4", 2), ("m/5", None)}


def test_a_second_run_writes_nothing(spark, loaded):
    t, table, target, _ = loaded
    steps = finished_steps(spark, target)
    assert load_bundles(t, table, target, default_warehouse="main").count() == 0
    assert finished_steps(spark, target) == steps
    after = with_loaded(t, target)
    assert sorted(r.code for r in after.partners.collect()) == ["C1", "S1"]
    assert [(r.warehouse_id, r.quantity) for r in after.stock_moves.collect()] == [(1, Decimal(12))]
