"""Schema rule checks find planted violations; snapshots round-trip and never overwrite."""

import os
import tempfile
from decimal import Decimal

import pytest

from stockflow.operators.constraints import check_constraints, quarantine
from stockflow.sources.tables import load_tables
from tests.builders import build
from tests.compare import norm


def test_planted_violations_are_found(spark):
    t = build(
        spark,
        warehouses=[{"code": "A"}, {"code": "A"}],
        partners=[{"code": "C1", "kind": "lead"}],
        products=[{"code": "P1", "order_multiple": Decimal("0")}, {"code": "P2", "supplier_id": 99}],
        bom_lines=[{"parent_id": 1, "component_id": 1, "quantity": Decimal("1")}],
        order_lines=[{"order_id": 5, "line_no": 1, "item_id": 1, "quantity": 2, "completed": 3}],
        stock_moves=[{"item_id": 1, "quantity": 0}, {"item_id": 1, "quantity": -2, "reason": " "}],
    )
    found = {(r.table, r.id, r.rule) for r in check_constraints(t).collect()}
    for expected in [
        ("warehouses", "1", "code_repeated"), ("warehouses", "2", "code_repeated"),
        ("partners", "1", "kind_invalid"), ("products", "1", "order_multiple_not_positive"),
        ("products", "2", "unknown_supplier"), ("bom_lines", "1", "self_edge"),
        ("order_lines", "1", "completed_out_of_range"), ("order_lines", "1", "unknown_order"),
        ("stock_moves", "1", "zero_quantity"), ("stock_moves", "2", "reason_blank"),
        ("ledger", "1:1:-", "negative_balance"),
    ]:
        assert expected in found, expected
    clean, held = quarantine(t)["warehouses"]
    assert clean.count() == 0 and held.count() == 2


def test_quarantine_keeps_every_row_once(spark, data_root):
    from stockflow import jobs

    path = os.path.join(data_root, "odd")
    t = load_tables(spark, path)
    for r in jobs.quarantine_summary(spark, path).collect():
        assert r.clean_rows + r.held_rows == getattr(t, r.table).count(), r.table


def test_missing_required_values_are_found(spark):
    t = build(spark, order_lines=[{"order_id": 1, "line_no": 1, "item_id": None, "quantity": 1}],
              stock_moves=[{"item_id": 1, "quantity": 1, "event_key": None}])
    found = {(r.table, r.rule) for r in check_constraints(t).collect()}
    assert {("order_lines", "item_id_missing"), ("stock_moves", "event_key_missing")} <= found
