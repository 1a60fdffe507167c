"""Bulk postings on small tables built here."""

import datetime as dt
from decimal import Decimal

from stockflow.operators import postings
from stockflow.settings import Settings
from tests.builders import build

S = Settings()


def test_plan_production_numbers_new_runs_after_the_highest(spark):
    t = build(
        spark,
        warehouses=[{"code": "B"}, {"code": "A"}],
        products=[{"code": "FG", "kind": "made"}, {"code": "C1"}],
        bom_lines=[{"parent_id": 1, "component_id": 2, "quantity": Decimal("1")}],
        production_orders=[{"code": "MO-7", "item_id": 1, "planned_qty": 1}],
    )
    reqs = spark.createDataFrame(
        [(1, Decimal("5"), dt.date(2026, 8, 1), 2), (1, Decimal("5"), dt.date(2026, 8, 2), 1), (2, Decimal("5"), dt.date(2026, 8, 2), 3)],
        "item_id bigint, qty decimal(14,3), due_on date, seq int",
    )
    got = {r.seq: (r.code, r.warehouse_id, r.outcome) for r in postings.plan_production(t, reqs, S).outcomes.collect()}
    assert got == {1: ("MO-8", 2, "planned"), 2: ("MO-9", 2, "planned"), 3: (None, 2, "refused:not_made")}
