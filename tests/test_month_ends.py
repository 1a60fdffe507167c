import datetime as dt
from decimal import Decimal

from stockflow.operators.reports import stock_month_ends
from tests.builders import build


def test_months_without_movements_repeat_the_stock_and_late_rows_count_where_they_happened(spark):
    day = lambda y, m, d, h=0: dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc)
    t = build(spark, products=[{"code": "P", "unit_cost": "0.335"}], stock_moves=[
        {"item_id": 1, "quantity": 9, "created_at": day(2026, 2, 28, 23)},
        {"item_id": 1, "quantity": -2, "kind": "issue", "created_at": day(2026, 5, 1), "received_at": day(2026, 6, 9)},
        {"item_id": 1, "quantity": -1, "kind": "adjust", "created_at": day(2026, 5, 31, 23)},
        {"item_id": 1, "quantity": 5, "created_at": day(2026, 7, 1)},
        {"item_id": 2, "quantity": -1, "kind": "delivery", "created_at": day(2026, 6, 30)}])
    got = {(r.item_id, r.month_end.month): (r.on_hand, r.used, r.value) for r in stock_month_ends(t).collect()}
    d = Decimal
    assert got == {(1, 2): (9, 0, d("3.02")), (1, 3): (9, 0, d("3.02")), (1, 4): (9, 0, d("3.02")), (1, 5): (6, 2, d("2.01")), (1, 6): (6, 0, d("2.01")), (2, 6): (-1, 1, None)}
