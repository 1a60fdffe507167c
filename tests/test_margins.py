"""Orders sold for next to nothing: their margin has more digits than its column."""

from decimal import Decimal

import pytest

from stockflow.operators.relations import order_summary
from stockflow.operators.reports import approval_queue, quote_list, sales_order_list
from stockflow.plans.boards import money_board, month_end
from stockflow.plans.documents import order_detail

from tests.builders import build

LOWEST = Decimal("-99999.9")


@pytest.fixture(scope="module")
def tables(spark):
    return build(
        spark, warehouses=[{"code": "W"}], partners=[{"code": "C", "name": "Shop"}], products=[{"code": "A"}],
        trade_orders=[{"code": "SO-1", "approval": "pending"}, {"code": "QT-2", "kind": "quote"}],
        order_lines=[{"order_id": order, "line_no": 1, "item_id": 1, "quantity": 1, "unit_price": "0.01", "unit_cost": 20} for order in (1, 2)],
    )


def test_order_summary_holds_the_margin_of_a_giveaway(tables):
    assert {r.order_id: r.margin_pct for r in order_summary(tables).collect()} == {1: LOWEST, 2: LOWEST}


def test_order_detail_holds_the_margin_of_a_giveaway(tables):
    assert {r.order_id: r.margin_pct for r in order_detail(tables).collect()} == {1: LOWEST, 2: LOWEST}


def test_quote_list_holds_the_margin_of_a_giveaway(tables):
    assert [(r.code, r.margin_pct) for r in quote_list(tables).collect()] == [("QT-2", LOWEST)]


def test_sales_order_list_holds_the_margin_of_a_giveaway(tables):
    assert [(r.code, r.margin_pct) for r in sales_order_list(tables).collect()] == [("SO-1", LOWEST)]


def test_approval_queue_holds_the_margin_of_a_giveaway(tables):
    assert [(r.code, r.margin_pct) for r in approval_queue(tables).collect()] == [("SO-1", LOWEST)]


def test_money_board_holds_the_margin_of_a_giveaway(tables):
    assert [r.margin_pct for r in money_board(tables)["approvals"].collect()] == [LOWEST]


def test_month_end_holds_the_margin_of_a_giveaway(tables):
    assert [r.margin_pct for r in month_end(tables)["approvals"].collect()] == [LOWEST]
