"""Production runs that compete for components, against plain sequential models."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import ceil

from stockflow import jobs
from stockflow.operators.changes import with_changes, write_changes
from stockflow.operators.production import complete_production, feasible_runs
from tests.builders import build
from tests.compare import duck
from tests.fefo_model import LEDGER

D = Decimal


def model(folder):
    con = duck(folder)
    con.execute(LEDGER)
    supply = defaultdict(D)
    for item, wh, q in con.execute(
        """SELECT m.item_id, m.warehouse_id, sum(m.quantity) FROM ledger m JOIN products p ON p.id = m.item_id WHERE NOT p.batch_managed GROUP BY ALL
           UNION ALL SELECT item_id, warehouse_id, sum(q) FROM (
             SELECT m.item_id, m.warehouse_id, m.batch_id, sum(m.quantity) q FROM ledger m JOIN batches b ON b.id = m.batch_id AND b.item_id = m.item_id
             JOIN products p ON p.id = m.item_id WHERE p.batch_managed AND NOT b.on_hold AND (b.expires_on IS NULL OR b.expires_on >= DATE '2026-07-01')
             GROUP BY ALL HAVING q > 0) GROUP BY ALL""").fetchall():
        supply[item, wh] = max(q, D(0))
    code = dict(con.execute("SELECT id, code FROM products").fetchall())
    bom = defaultdict(list)
    for parent, part, ratio in con.execute("SELECT parent_id, component_id, quantity FROM bom_lines").fetchall():
        bom[parent].append((part, ratio))
    need = lambda q, ratio: (q * ratio).quantize(D("0.001"), ROUND_HALF_UP)
    out = {}
    for run, item, wh, left in con.execute(
        """SELECT id, item_id, warehouse_id, planned_qty - completed_qty AS q FROM production_orders
           WHERE status IN ('planned', 'released') AND planned_qty > completed_qty ORDER BY due_on, code, id""").fetchall():
        allowed = []
        for part, ratio in bom[item]:
            q = left
            if need(q, ratio) > supply[part, wh]:
                q = D(ceil(left) - 1)
                while need(q, ratio) > supply[part, wh]:
                    q -= 1
            allowed.append((q, code[part], part))
        q = min(allowed)[0] if allowed else D(0)
        for part, ratio in bom[item]:
            supply[part, wh] -= need(q, ratio)
        supply[item, wh] += q
        out[run] = (left, q, min(allowed)[2] if allowed and q < left else None)
    return out


def test_feasible_runs_equal_the_sequential_model(spark, sf001):
    got = {r.production_order_id: (r.remaining, r.makeable, r.short_item_id) for r in jobs.feasible_runs(spark, sf001).collect()}
    assert got == model(sf001)


def two_levels(spark):
    """A cake needs batter, which needs flour; a biscuit needs flour too."""
    return build(
        spark, warehouses=[{"code": "A"}, {"code": "B"}],
        products=[{"code": "CAKE", "kind": "made"}, {"code": "BATTER", "kind": "made", "batch_managed": True, "shelf_life_days": 5},
                  {"code": "FLOUR", "batch_managed": True}, {"code": "BISCUIT", "kind": "made"}, {"code": "TOY", "kind": "made"}],
        bom_lines=[{"parent_id": 1, "component_id": 2, "quantity": 2}, {"parent_id": 2, "component_id": 3, "quantity": "0.5"}, {"parent_id": 4, "component_id": 3, "quantity": 1}],
        production_orders=[
            {"code": "MO-1", "item_id": 2, "planned_qty": 10, "due_on": dt.date(2026, 7, 1)},
            {"code": "MO-2", "item_id": 1, "planned_qty": "6.5", "due_on": dt.date(2026, 7, 2)},
            {"code": "MO-3", "item_id": 4, "planned_qty": 3, "due_on": dt.date(2026, 7, 3)},
            {"code": "MO-4", "item_id": 4, "planned_qty": 3, "due_on": dt.date(2026, 7, 3), "warehouse_id": 2},
            {"code": "MO-5", "item_id": 5, "planned_qty": 3},
        ],
        batches=[{"item_id": 3, "code": "F1", "expires_on": dt.date(2026, 8, 1)}, {"item_id": 3, "code": "F2", "expires_on": dt.date(2026, 9, 1)}],
        stock_moves=[{"item_id": 3, "batch_id": 2, "quantity": 3}, {"item_id": 3, "batch_id": 1, "quantity": 4}, {"item_id": 3, "batch_id": 1, "warehouse_id": 2, "quantity": 3}],
    )


def test_output_feeds_later_runs(spark):
    got = {r.production_order_id: (r.makeable, r.short_item_id) for r in feasible_runs(two_levels(spark)).collect()}
    assert got == {1: (D(10), None), 2: (D(5), 2), 3: (D(2), 3), 4: (D(3), None), 5: (D(0), None)}


def test_production_issues_what_earlier_requests_made(spark, tmp_path):
    t = two_levels(spark)
    asked = spark.createDataFrame(
        [(1, D(10), "a", "B1", 1), (2, D(5), "b", None, 2), (2, D(1), "c", None, 3), (3, D(3), "d", None, 4), (3, D(2), "e", None, 5), (4, D(3), "f", None, 6),
         (4, D(1), "g", None, 7), (1, D(1), "h", None, 8), (9, D(1), "i", None, 9), (3, D(1), "e", None, 10), (5, D(1), "j", "X", 11)],
        "run_id long, qty decimal(14,3), event string, batch string, seq int")
    posting = complete_production(t, asked)
    target = str(tmp_path / "run")
    got = {(r.event, r.qty): r.outcome for r in write_changes(posting, target).collect()}
    assert got == {
        ("a", D(10)): "completed", ("b", D(5)): "completed", ("c", D(1)): "refused:short_component", ("d", D(3)): "refused:short_component",
        ("e", D(2)): "completed", ("f", D(3)): "completed", ("g", D(1)): "refused:over_plan", ("h", D(1)): "refused:lot_required",
        ("i", D(1)): "refused:unknown_run", ("e", D(1)): "refused:duplicate_event", ("j", D(1)): "refused:not_batch_managed",
    }
    moves = {r.event_key: (r.item_id, r.batch_id, r.quantity) for r in spark.read.parquet(f"{target}/stock_moves").collect()}
    lot = spark.read.parquet(f"{target}/batches").first()
    assert (lot.code, lot.expires_on) == ("B1", dt.date(2026, 7, 6))
    assert moves == {
        "a": (2, lot.id, D(10)), "a:FLOUR:1": (3, 1, D(-4)), "a:FLOUR:2": (3, 2, D(-1)), "b": (1, None, D(5)), "b:BATTER": (2, lot.id, D(-10)),
        "e": (4, None, D(2)), "e:FLOUR": (3, 2, D(-2)), "f": (4, None, D(3)), "f:FLOUR": (3, 1, D(-3)),
    }
    after = with_changes(t, target)
    assert {r.code: r.status for r in after.production_orders.collect()} == {"MO-1": "closed", "MO-2": "released", "MO-3": "released", "MO-4": "closed", "MO-5": "released"}
    assert after.ledger.groupBy("item_id").sum("quantity").filter("`sum(quantity)` < 0").count() == 0
