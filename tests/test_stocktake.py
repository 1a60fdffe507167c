"""Stocktakes against a plain sequential model."""

from collections import defaultdict
from decimal import Decimal

from stockflow import jobs
from stockflow.operators.changes import write_changes
from tests.builders import build
from tests.compare import duck
from tests.fefo_model import LEDGER


def model(folder):
    con = duck(folder)
    con.execute(LEDGER)
    stock, events = defaultdict(Decimal), {r[0] for r in con.execute("SELECT event_key FROM ledger").fetchall()}
    for item, wh, lot, q in con.execute("SELECT item_id, warehouse_id, batch_id, sum(quantity) FROM ledger GROUP BY ALL").fetchall():
        stock[item, wh, lot] += q
    managed = dict(con.execute("SELECT id, batch_managed FROM products").fetchall())
    places = {r[0] for r in con.execute("SELECT id FROM warehouses").fetchall()}
    lots = dict(con.execute("SELECT id, item_id FROM batches").fetchall())
    out = {}
    for i, item, wh, lot, counted, event in con.execute("SELECT id, item_id, warehouse_id, batch_id, counted, event_key FROM count_sheets ORDER BY id").fetchall():
        record = stock[item, wh, lot] if lot else sum(q for (a, b, _), q in stock.items() if (a, b) == (item, wh))
        rule = ("unknown" if item not in managed or wh not in places else "lot" if lot and (not managed[item] or lots.get(lot) != item)
                else "quantity" if counted < 0 else "event" if counted != record and event in events else None)
        if rule:
            out[i] = (None, None, f"refused:{rule}")
            continue
        out[i] = (record, counted - record, "booked" if counted != record else "agreed")
        if counted != record:
            stock[item, wh, lot] += counted - record
            events.add(event)
    return out


def test_stocktake_equals_the_sequential_model(spark, sf0001):
    got = {r.count_id: (r.on_record, r.difference, r.outcome) for r in jobs.post_stocktake(spark, sf0001).collect()}
    assert got == model(sf0001)
