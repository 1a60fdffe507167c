"""A sequential model of FEFO allocation, written straight from the rules,
to check the set-based operator against."""

from __future__ import annotations

import collections
from decimal import Decimal

from tests.compare import duck

LEDGER = """CREATE TABLE ledger AS SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) rn FROM stock_moves) WHERE rn = 1"""


def model_picks(folder: str, today: str = "2026-07-01"):
    con = duck(folder)
    con.execute(LEDGER)
    reqs = con.execute(
        """SELECT l.id, l.item_id, o.warehouse_id, l.quantity - l.completed
           FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
           WHERE o.kind = 'sales' AND o.status = 'open' AND l.quantity > l.completed
           ORDER BY o.due_on, o.code, l.line_no"""
    ).fetchall()
    managed = dict(con.execute("SELECT id, batch_managed FROM products").fetchall())
    lots = collections.defaultdict(list)
    for b, item, wh, q in con.execute(
        f"""SELECT m.batch_id, b.item_id, m.warehouse_id, sum(m.quantity) FROM ledger m JOIN batches b ON b.id = m.batch_id
            WHERE NOT b.on_hold AND (b.expires_on IS NULL OR b.expires_on >= DATE '{today}')
            GROUP BY m.batch_id, b.item_id, m.warehouse_id, b.expires_on, b.made_on, b.code
            HAVING sum(m.quantity) > 0 ORDER BY b.expires_on NULLS LAST, b.made_on, b.code, m.batch_id"""
    ).fetchall():
        lots[(item, wh)].append([b, q])
    on_hand = {(i, w): q for i, w, q in con.execute("SELECT item_id, warehouse_id, sum(quantity) FROM ledger GROUP BY 1, 2").fetchall()}
    out = []
    for line, item, wh, q in reqs:
        if not managed.get(item, False):
            have = on_hand.get((item, wh), Decimal(0))
            if have >= q:
                on_hand[(item, wh)] = have - q
                out.append((line, 1, None, q))
            else:
                out.append((line, 0, None, Decimal(0)))
            continue
        key_lots = lots[(item, wh)]
        if sum(x[1] for x in key_lots) < q:
            out.append((line, 0, None, Decimal(0)))
            continue
        left, n = q, 0
        for x in key_lots:
            if left <= 0:
                break
            if x[1] <= 0:
                continue
            take = min(left, x[1])
            x[1] -= take
            left -= take
            n += 1
            out.append((line, n, x[0], take))
    return out
