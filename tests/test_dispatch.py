"""Dispatch requests against a plain sequential model."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from stockflow import jobs
from stockflow.operators.changes import with_changes, write_changes
from stockflow.operators.dispatch import post_dispatch
from stockflow.sources.tables import REQUEST_SCHEMAS
from tests.builders import TS, build
from tests.compare import duck
from tests.fefo_model import LEDGER

D = Decimal
TODAY = dt.date(2026, 7, 1)


def requests(spark, rows):
    return spark.createDataFrame([(i, line, D(q), lot, event, TS) for i, line, q, lot, event in rows], REQUEST_SCHEMAS["ship_requests"])


def model(folder):
    """One request after the other, as the rules say."""
    con = duck(folder)
    con.execute(LEDGER)
    events = {e for row in con.execute("SELECT event_key, source_event FROM ledger").fetchall() for e in row}
    lines = {r[0]: list(r[1:]) for r in con.execute(
        """SELECT l.id, l.item_id, o.warehouse_id, l.quantity - l.completed FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
           WHERE o.kind = 'sales' AND o.status = 'open'""").fetchall()}
    managed = dict(con.execute("SELECT id, batch_managed FROM products").fetchall())
    lots = {r[0]: r[1:] for r in con.execute("SELECT id, item_id, on_hold, expires_on, made_on, code FROM batches").fetchall()}
    stock = defaultdict(D)
    for item, wh, lot, q in con.execute("SELECT item_id, warehouse_id, batch_id, sum(quantity) FROM ledger GROUP BY ALL").fetchall():
        stock[item, wh, lot if managed.get(item) else None] += q
    shelf = defaultdict(list)
    for (item, wh, lot), q in stock.items():
        if lot in lots and lots[lot][0] == item and q > 0 and not lots[lot][1] and not (lots[lot][2] and lots[lot][2] < TODAY):
            shelf[item, wh].append((lots[lot][2] or dt.date.max, lots[lot][3], lots[lot][4], lot))
    out = []
    for i, line, q, lot, event in con.execute("SELECT id, line_id, quantity, batch_id, event_key FROM ship_requests ORDER BY id").fetchall():
        refuse = lambda rule: out.append((i, 0, None, D(0), f"refused:{rule}"))
        if line not in lines:
            refuse("line")
            continue
        item, wh, left = lines[line]
        usable = [x[-1] for x in sorted(shelf[item, wh])] if managed.get(item) else [None]
        if lot is not None:
            usable = [x for x in usable if x == lot]
        if q <= 0 or q > left:
            refuse("quantity")
        elif lot is not None and (not managed.get(item) or lot not in lots or lots[lot][0] != item):
            refuse("lot")
        elif lot is not None and lots[lot][1]:
            refuse("held")
        elif lot is not None and lots[lot][2] and lots[lot][2] < TODAY:
            refuse("expired")
        elif sum(stock[item, wh, x] for x in usable) < q:
            refuse("stock")
        elif event in events:
            refuse("event")
        else:
            events.add(event)
            lines[line][2] -= q
            n = 0
            for x in usable:
                take = min(q, stock[item, wh, x])
                if take > 0:
                    n += 1
                    out.append((i, n, x, take, "shipped"))
                    stock[item, wh, x] -= take
                    q -= take
    return sorted(out, key=lambda r: r[:2])


def test_dispatch_equals_the_sequential_model(spark, sf001):
    got = jobs.post_dispatch(spark, sf001).select("request_id", "pick_no", "batch_id", "quantity", "outcome").collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == model(sf001)


def test_requests_see_earlier_ones_and_a_second_run_ships_nothing(spark, tmp_path):
    t = build(
        spark, products=[{"code": "P", "batch_managed": True}, {"code": "Q"}],
        batches=[{"item_id": 1, "code": "L1", "expires_on": dt.date(2026, 8, 1)}, {"item_id": 1, "code": "L2"}],
        trade_orders=[{"code": "SO-1"}, {"code": "SO-2"}],
        order_lines=[{"order_id": 1, "line_no": 1, "item_id": 1, "quantity": 9}, {"order_id": 2, "line_no": 1, "item_id": 2, "quantity": 4}],
        stock_moves=[{"item_id": 1, "batch_id": 1, "quantity": 4}, {"item_id": 1, "batch_id": 2, "quantity": 5}, {"item_id": 2, "quantity": 4}],
    )
    asked = requests(spark, [
        (1, 1, 2, 2, "a"), (2, 1, 5, None, "b"),  # takes all of L1 and one of L2
        (3, 1, 3, None, "c"),  # only two are left on the line
        (4, 1, 2, 1, "d"),  # L1 is used up
        (5, 2, 1, None, "b"),  # the event was used for another product
        (6, 2, 4, None, "e"), (7, 1, 2, None, "f"), (8, 99, 1, None, "g"),
    ])
    posting = post_dispatch(t, asked)
    target = str(tmp_path / "run")
    got = {(r.request_id, r.pick_no): (r.batch_id, r.quantity, r.outcome) for r in write_changes(posting, target).collect()}
    no = lambda rule: (None, D(0), f"refused:{rule}")
    assert got == {
        (1, 1): (2, D(2), "shipped"), (2, 1): (1, D(4), "shipped"), (2, 2): (2, D(1), "shipped"), (3, 0): no("quantity"), (4, 0): no("stock"),
        (5, 0): no("event"), (6, 1): (None, D(4), "shipped"), (7, 1): (2, D(2), "shipped"), (8, 0): no("line"),
    }
    after = with_changes(t, target)
    assert {r.code: r.status for r in after.trade_orders.collect()} == {"SO-1": "completed", "SO-2": "completed"}
    assert {r.id: r.completed for r in after.order_lines.collect()} == {1: D(9), 2: D(4)}
    assert after.ledger.groupBy().sum("quantity").first()[0] == 0
    assert spark.read.parquet(f"{target}/refused").count() == 4 and spark.read.parquet(f"{target}/audit").count() == 4
    assert {r.outcome for r in post_dispatch(after, asked).outcomes.collect()} == {"refused:line"}


def test_a_hot_product_is_decided_in_order_at_any_size(spark):
    n = 60_000
    t = build(
        spark, products=[{"code": "P", "batch_managed": True}],
        batches=[{"item_id": 1, "code": "L1", "expires_on": dt.date(2026, 8, 1)}, {"item_id": 1, "code": "L2"}],
        trade_orders=[{"code": "SO-1"}], order_lines=[{"order_id": 1, "line_no": 1, "item_id": 1, "quantity": 10 * n}],
        stock_moves=[{"item_id": 1, "batch_id": 1, "quantity": n // 2}, {"item_id": 1, "batch_id": 2, "quantity": n}],
    )
    asked = spark.range(n).selectExpr("id", "1L line_id", "cast(1 as decimal(14,3)) quantity", "if(id % 3 = 0, 1L, null) batch_id",
                                      "concat('day-', id) event_key", "timestamp'2026-07-01' requested_at")
    # All take L1 until it is empty; from then on those that name it are refused.
    got = {(r.batch_id, r.outcome): r["count"] for r in post_dispatch(t, asked).outcomes.groupBy("batch_id", "outcome").count().collect()}
    assert got == {(1, "shipped"): n // 2, (2, "shipped"): n // 3, (None, "refused:stock"): n // 6}
