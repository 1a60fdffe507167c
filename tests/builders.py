"""Small tables built row by row for operator tests. All values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockflow.sources.tables import SCHEMAS, Tables

TS = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)

DEFAULTS = {
    "warehouses": {"name": "w"},
    "partners": {"kind": "customer", "name": "p", "email": "", "phone": "", "address": "", "tax_id": "",
                 "credit_limit": Decimal("0"), "terms_days": 20, "lead_days": 7, "ppsr_ref": "", "active": True, "source_data": {}},
    "products": {"name": "item", "uom": "EA", "kind": "purchased", "batch_managed": False, "unit_cost": Decimal("1"),
                 "unit_price": Decimal("2"), "reorder_point": Decimal("0"), "order_multiple": Decimal("1"), "make_days": 2,
                 "source_data": {}},
    "bom_lines": {},
    "trade_orders": {"kind": "sales", "partner_id": 1, "warehouse_id": 1, "status": "open", "approval": "not_needed",
                     "approval_note": "", "due_on": dt.date(2026, 7, 1), "reference": "", "source_data": {}},
    "order_lines": {"completed": Decimal("0"), "unit_price": Decimal("2"), "unit_cost": Decimal("1")},
    "production_orders": {"warehouse_id": 1, "completed_qty": Decimal("0"), "status": "released",
                          "due_on": dt.date(2026, 7, 1), "source_data": {}},
    "batches": {"made_on": dt.date(2026, 1, 1), "supplier_lot": "", "on_hold": False, "hold_reason": ""},
    "stock_moves": {"warehouse_id": 1, "kind": "opening", "reason": "opening"},
    "invoices": {"kind": "receivable", "partner_id": 1, "issued_on": dt.date(2026, 1, 1), "due_on": dt.date(2026, 2, 1),
                 "paid": Decimal("0"), "ledger_ref": "L"},
    "activity": {"note": "n"},
    "export_files": {},
}


def _coerce(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal":
        return Decimal(str(value))
    return value


def build(spark, **tables) -> Tables:
    """A Tables bundle: each keyword is a list of dicts; missing columns take defaults."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = []
        for i, given in enumerate(tables.get(name, []), start=1):
            row = {"id": i, "created_at": TS, "updated_at": TS, "received_at": TS, "modified_at": TS}
            row.update(DEFAULTS.get(name, {}))
            if name == "stock_moves":
                row["event_key"] = f"e{i}"
            row.update(given)
            rows.append(tuple(_coerce(row.get(f.name), f.dataType) for f in schema.fields))
        frames[name] = spark.createDataFrame(rows, schema)
    return Tables(**frames)
