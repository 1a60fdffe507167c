"""Requirements at every level of the bill of materials, on tables built here."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import ceil

from stockflow import jobs
from stockflow.operators.requirements import explode_requirements
from tests.builders import build
from tests.compare import duck


def test_needs_pass_through_three_levels_and_cycles_are_left_out(spark):
    made = {"kind": "made", "reorder_point": 0}
    t = build(
        spark,
        products=[
            {"code": "TOP", **made, "reorder_point": 10},
            {"code": "MIDDLE", **made, "order_multiple": 4}, {"code": "LOW", **made}, {"code": "RAW"},
            {"code": "X", **made, "reorder_point": 5}, {"code": "Y", **made}, {"code": "BELOW"},
            {"code": "BOUGHT", "reorder_point": 3}, {"code": "NEVER"},
        ],
        bom_lines=[
            {"parent_id": 1, "component_id": 2, "quantity": "0.5"}, {"parent_id": 2, "component_id": 3, "quantity": 2},
            {"parent_id": 3, "component_id": 4, "quantity": "0.3333"}, {"parent_id": 1, "component_id": 4, "quantity": 1},
            {"parent_id": 5, "component_id": 6, "quantity": 1}, {"parent_id": 6, "component_id": 5, "quantity": 1},
            {"parent_id": 6, "component_id": 7, "quantity": 1}, {"parent_id": 8, "component_id": 9, "quantity": 1},
        ],
        stock_moves=[{"item_id": 2, "quantity": 1}],
    )
    found = explode_requirements(t)
    got = {r.item_id: (r.action, r.level, r.dependent, r.projected, r.suggested) for r in found.plan.collect()}
    d = Decimal
    assert got == {
        1: ("make", 0, d(0), d(0), d(10)),
        2: ("make", 1, d(5), d(-4), d(4)),  # half of ten, less one in stock, in fours
        3: ("make", 2, d(8), d(-8), d(8)),
        4: ("buy", 3, d("12.666"), d("-12.666"), d(13)),  # 8 x 0.3333 to 3 places, and 10
        8: ("buy", 0, d(0), d(0), d(3)),
    }
    assert {r.code for r in found.left_out.collect()} == {"X", "Y", "BELOW"}


def test_plan_equals_a_walk_from_parent_to_parent(spark, sf0001):
    plan = {r.item_id: r for r in jobs.explode_requirements(spark, sf0001).collect()}
    con = duck(sf0001)
    items = {r[0]: r[1:] for r in con.execute("SELECT id, kind, reorder_point, order_multiple FROM products").fetchall()}
    parents = defaultdict(list)
    for parent, component, ratio in con.execute("SELECT parent_id, component_id, quantity FROM bom_lines").fetchall():
        if items[parent][0] == "made":
            parents[component].append((parent, ratio))
    free = {r.item_id: r.available + r.incoming - r.demand for r in jobs.reports.supply_and_demand(jobs.load_tables(spark, sf0001)).collect()}
    known = {}

    def suggest(item):
        if item not in known:
            above = [(suggest(p), ratio) for p, ratio in parents[item]]
            need = sum(((s[3] * ratio).quantize(Decimal("0.001"), ROUND_HALF_UP) for s, ratio in above), Decimal(0))
            _, point, step = items[item]
            projected = free.get(item, 0) - need
            known[item] = (max([s[0] + 1 for s, _ in above], default=0), need, projected, ceil((point - projected) / step) * step if projected < point else Decimal(0))
        return known[item]

    expected = {i: suggest(i) for i in items if suggest(i)[3] > 0}
    assert {i: (r.level, r.dependent, r.projected, r.suggested) for i, r in plan.items()} == expected
