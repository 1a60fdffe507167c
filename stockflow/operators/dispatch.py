"""Dispatch requests, some naming a lot, shipped in the order in which they came in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numbers import from_thousandths, qty, thousandths
from stockflow.functions.ordered import scan_sorted
from stockflow.operators.allocation import KEY, SALES_ORDER, place_of, shelf_rows
from stockflow.operators.in_order import decision_groups, known_events
from stockflow.operators.postings import Posting, _moves, _split_key, _stamp
from stockflow.operators.shelves import Shelf
from stockflow.session import cut_lineage
from stockflow.settings import Settings
from stockflow.sources.tables import Tables

PICKS = "request_id long, pick_no int, batch_id long, quantity long, outcome string"


def dispatcher():
    """Ships one group's requests as they pass, after its stock has passed."""
    shelves: dict[tuple, Shelf] = {}
    shipped: dict[int, int] = {}
    used: set[str] = set()

    def step(row):
        shelf = shelves.setdefault((row.item_id, row.warehouse_id), Shelf())
        if row.request_id is None:
            shelf.add(place_of(row), row.quantity)
            return ()
        if not 0 < row.quantity <= row.open_quantity - shipped.get(row.line_id, 0):
            rule = "quantity"
        elif row.lot_rule:
            rule = row.lot_rule
        elif not shelf.covers(row.quantity, row.batch_id):
            rule = "stock"
        elif row.known or row.event_key in used:
            rule = "event"
        else:
            if row.repeated:  # only lines and events that come again need remembering
                shipped[row.line_id] = shipped.get(row.line_id, 0) + row.quantity
                used.add(row.event_key)
            return [(row.request_id, n, lot, taken, "shipped") for n, (lot, taken) in enumerate(shelf.take(row.quantity, row.batch_id), 1)]
        return [(row.request_id, 0, None, 0, f"refused:{rule}")]

    return step


def post_shipments(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Ship sales lines ``requests[line_id, event, qty?, batch_id?]`` as :func:`post_dispatch`
    does, but by due date, order code and line number. Without ``qty`` a line ships
    what it has left."""
    given = lambda name, dtype: (F.col(name) if name in requests.columns else F.lit(None)).cast(dtype)
    left = t.order_lines.select(F.col("id").alias("line_id"), (F.col("quantity") - F.col("completed")).alias("left"))
    asked = requests.select("line_id", F.col("event").alias("event_key"), given("qty", "decimal(14,3)").alias("quantity"), given("batch_id", "long").alias("batch_id"))
    asked = cut_lineage(asked.join(left, "line_id", "left").select(
        F.monotonically_increasing_id().alias("id"), "line_id", F.coalesce("quantity", "left").alias("quantity"), "batch_id", "event_key"))
    return post_dispatch(t, asked, settings, order=SALES_ORDER)


def post_dispatch(t: Tables, requests: DataFrame, settings: Settings = Settings(), order: Sequence[str] = ()) -> Posting:
    """Ship ``requests[id, line_id, quantity, batch_id, event_key]`` by ascending id, or
    by the columns ``order`` of their lines and orders first.

    Each request sees what earlier ones shipped. It is filled whole, from the lot
    it names or else from the lots that expire first, or refused without effect.
    The first rule that applies gives the reason: ``line`` (not a line of an open
    sales order), ``quantity`` (not above 0, or more than the line has left),
    ``lot`` (the lot is another product's), ``held``, ``expired``, ``stock`` (not
    enough of it), ``event`` (shipped before, now or in the ledger).

    Outcomes have one row per pick, a refused request one with ``pick_no`` 0.
    Every product and warehouse is decided in one pass in which requests stream
    by, so its memory holds lots, not requests.
    """
    orders = t.trade_orders.filter((F.col("kind") == "sales") & (F.col("status") == "open")).select(
        F.col("id").alias("order_id"), "warehouse_id", "due_on", F.col("code").alias("order_code"))
    lines = t.order_lines.select(F.col("id").alias("line_id"), "line_no", "order_id", "item_id", (F.col("quantity") - F.col("completed")).alias("open_quantity"))
    asked = requests.select(F.col("id").alias("request_id"), "line_id", "quantity", "batch_id", "event_key").join(
        lines.join(orders, "order_id"), "line_id", "left")

    managed = t.products.select(F.col("id").alias("item_id"), "batch_managed")
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("item_id").alias("lot_item"), "on_hold", "expires_on")
    rule = (F.when(~F.coalesce("batch_managed", F.lit(False)) | ~F.col("lot_item").eqNullSafe(F.col("item_id")), "lot")
            .when(F.col("on_hold"), "held").when(F.col("expires_on") < F.lit(settings.today), "expired"))
    named = asked.filter("batch_id is not null").join(managed, "item_id", "left").join(lots, "batch_id", "left")
    asked = named.select(*asked.columns, rule.alias("lot_rule")).unionByName(asked.filter("batch_id is null"), allowMissingColumns=True)

    events = known_events(t, requests, "event_key")
    again = lambda key: requests.groupBy(key).agg((F.count("*") > 1).alias(f"{key}_again"))
    asked = cut_lineage(asked.join(events, "event_key", "left").join(again("line_id"), "line_id", "left").join(again("event_key"), "event_key", "left"))

    valid = asked.filter("order_id is not null")
    groups = cut_lineage(decision_groups(valid, KEY, "event_key"))
    passing = valid.select(
        *KEY, *order, "request_id", "line_id", thousandths("quantity").alias("quantity"), thousandths("open_quantity").alias("open_quantity"), "batch_id",
        "lot_rule", "event_key", F.coalesce("known", F.lit(False)).alias("known"), (F.col("line_id_again") | F.col("event_key_again")).alias("repeated"))
    rows = passing.unionByName(shelf_rows(t, groups, settings), allowMissingColumns=True).join(groups, KEY)
    # Stock has none of these columns and sorts first.
    decided = scan_sorted(rows, ["group"], [*order, "request_id"], dispatcher, PICKS)
    no_line = asked.filter("order_id is null").select(
        "request_id", F.lit(0).alias("pick_no"), F.lit(None).cast("long").alias("batch_id"), F.lit(0).cast("long").alias("quantity"), F.lit("refused:line").alias("outcome"))
    outcomes = cut_lineage(decided.unionByName(no_line).withColumn("quantity", from_thousandths("quantity")))
    return _booked(t, asked, outcomes, settings)


def _booked(t: Tables, asked: DataFrame, outcomes: DataFrame, settings: Settings) -> Posting:
    """Deliveries, advanced lines, finished orders and audit rows of what was shipped."""
    picks = outcomes.filter("pick_no > 0")
    sent = picks.groupBy("request_id").agg(F.sum("quantity").alias("sent"), F.count("*").alias("picks")).join(
        asked.select("request_id", "line_id", "order_id", "item_id", "warehouse_id", "order_code", "event_key"), "request_id")
    sent = cut_lineage(sent)
    moves = _moves(picks.join(sent, "request_id").select(
        _split_key(F.col("event_key"), F.col("picks"), F.col("pick_no")).alias("event_key"), "item_id", "warehouse_id", "batch_id", "line_id",
        F.lit(None).cast("long").alias("production_order_id"), F.lit("delivery").alias("kind"), (-F.col("quantity")).alias("quantity"),
        F.concat(F.lit("ship "), F.col("order_code")).alias("reason"), F.col("event_key").alias("source_event")), settings)

    stamp = _stamp(settings)
    per_line = sent.groupBy(F.col("line_id").alias("id")).agg(F.sum("sent").alias("sent"))
    of_orders = t.order_lines.join(sent.select("order_id").distinct(), "order_id", "left_semi").join(per_line, "id", "left")
    of_orders = of_orders.withColumn("completed", qty(F.col("completed") + F.coalesce("sent", F.lit(0))))
    lines = of_orders.filter("sent is not null").withColumn("updated_at", stamp).select(*t.order_lines.columns)
    done = of_orders.groupBy("order_id").agg(F.bool_and(F.col("completed") >= F.col("quantity")).alias("done")).filter("done")
    orders = t.trade_orders.join(done.select(F.col("order_id").alias("id")), "id", "left_semi").withColumns(
        {"status": F.lit("completed"), "updated_at": stamp})
    audit = sent.select(
        F.lit("ship").alias("action"), F.col("order_id").cast("string").alias("record_id"),
        F.to_json(F.struct("line_id", F.col("sent").cast("string").alias("quantity"), F.col("event_key").alias("event"))).alias("detail"),
        stamp.alias("created_at"))
    return Posting(outcomes, changes={"stock_moves": moves, "order_lines": lines, "trade_orders": orders.select(*t.trade_orders.columns)},
                   appended={"audit": audit})
