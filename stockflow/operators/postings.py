"""Bulk postings: single-record business actions applied to tables of requests.

Each posting takes a request DataFrame, checks every request against the
tables as they stand, and returns a :class:`Posting` with one outcome row per
request and the changed tables. Nothing changes in place; a refused request
carries its reason and has no effect. Changed rows get ``updated_at = as_of``.
Requests that act on the same record are applied in ``seq`` order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.numbers import money, qty
from stockflow.functions.scan import running_total
from stockflow.operators.matching import resolve_refs
from stockflow.operators.relations import customer_exposure, order_money
from stockflow.session import cut_lineage
from stockflow.settings import Settings
from stockflow.sources.tables import SCHEMAS, Tables


@dataclass
class Posting:
    """The result of a posting: one outcome row per request, new table versions or
    only the new and changed rows of tables, and rows to append (``audit`` among them)."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    changes: dict[str, DataFrame] = field(default_factory=dict)


def _stamp(settings: Settings) -> Column:
    return F.lit(settings.as_of)


def audit(action: str | Column, accepted: DataFrame, record: str, settings: Settings, *details: str) -> DataFrame:
    """One change-history row per accepted request: what was done, to which record, and the details as JSON."""
    return accepted.select(
        (F.lit(action) if isinstance(action, str) else action).alias("action"), F.col(record).cast("string").alias("record_id"),
        F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in details])).alias("detail"), _stamp(settings).alias("created_at"))


def _first_per(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _new_id(table: str, *parts) -> Column:
    """A stable id for a new row, hashed from its natural key so retries agree."""
    return F.abs(F.xxhash64(F.lit(table), *parts))


def _patch(table: DataFrame, changes: DataFrame, key: str, columns: list[str], settings: Settings) -> DataFrame:
    """Replace ``columns`` of rows named in ``changes[key, *columns]``."""
    renamed = changes.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = table.join(renamed, table[key] == renamed["_k"], "left")
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_hit"), _stamp(settings)).otherwise(F.col(c)).alias(c))
        else:
            out.append(table[c])
    return joined.select(*out)


def _floor_text(settings: Settings) -> str:
    return format(Decimal(str(settings.min_margin_pct)).normalize(), "f")


# --- approvals and order life cycle ------------------------------------------------------


def approval_checks(t: Tables, orders: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Reasons a sales order must wait: margin below the floor (NULL passes) and
    customer exposure above the limit by more than 0.005. ``orders[order_id]``."""
    exposure = customer_exposure(t, settings).select(
        "partner_id", (F.col("outstanding") + F.col("open_orders") - F.col("credit_limit")).alias("over")
    )
    o = (
        orders.select("order_id").distinct()
        .join(t.trade_orders.select(F.col("id").alias("order_id"), "code", "partner_id"), "order_id")
        .join(order_money(t).select("order_id", "margin_pct"), "order_id")
        .join(exposure, "partner_id", "left")
    )
    floor = float(settings.min_margin_pct)
    margin = F.when(
        F.col("margin_pct") < F.lit(floor),
        F.concat(F.lit("margin "), F.col("margin_pct").cast("string"), F.lit(f"% below {_floor_text(settings)}%")),
    )
    credit = F.when(
        F.col("over") > F.lit(Decimal("0.005")),
        F.concat(F.lit("over credit limit by "), money("over").cast("string")),
    )
    reasons = F.concat_ws("; ", margin, credit)
    return o.select("order_id", "code", reasons.alias("reasons"), (reasons != "").alias("needs_approval"))


def release_orders(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Release draft orders and quotes ``requests[order_id, seq?]``.

    A draft with lines opens, unless it is a sales order not yet approved
    that fails :func:`approval_checks`: that one stays draft and waits for
    approval with the reasons as its note.
    """
    reqs = requests.select("order_id").distinct()
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "kind", "status", "approval", "approval_note")
    has_lines = t.order_lines.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    checks = approval_checks(t, reqs, settings).select("order_id", "reasons")
    r = reqs.join(orders, "order_id").join(has_lines, "order_id", "left").join(checks, "order_id", "left")
    wait = (F.col("kind") == "sales") & (F.col("approval") != "approved") & (F.coalesce("reasons", F.lit("")) != "")
    outcome = (
        F.when(F.col("status") != "draft", "refused:not_draft")
        .when(F.col("has_lines").isNull(), "refused:no_lines")
        .when(wait, "pending").otherwise("released")
    )
    r = r.withColumn("outcome", outcome)
    out = r.select(
        "order_id", "outcome",
        F.when(F.col("outcome") == "released", "open").otherwise(F.col("status")).alias("status"),
        F.when(F.col("outcome") == "pending", "pending").otherwise(F.col("approval")).alias("approval"),
        F.when(F.col("outcome") == "pending", F.col("reasons")).otherwise(F.col("approval_note")).alias("approval_note"),
    )
    changed = out.filter(F.col("outcome").isin("pending", "released")).withColumnRenamed("order_id", "id")
    return Posting(
        out, {"trade_orders": _patch(t.trade_orders, changed, "id", ["status", "approval", "approval_note"], settings)},
        {"audit": audit(F.when(F.col("outcome") == "pending", "approval requested").otherwise("release"), changed, "id", settings,
                        "status", "approval", "approval_note")},
    )


CLOSED = ("completed", "cancelled", "won", "lost")


def decide_approvals(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Approve or reject orders waiting for approval.

    ``requests[order_id, decision ('approve'|'reject'), by?, reason?, seq]``;
    the first valid request per order counts. Approval needs a name and opens
    the order; rejection needs a reason and leaves the status. Both extend the
    note. Closed orders are refused.
    """
    cols = requests.columns
    r = requests.select(
        "order_id", "decision", "seq",
        (F.col("by") if "by" in cols else F.lit(None).cast("string")).alias("by"),
        (F.col("reason") if "reason" in cols else F.lit(None).cast("string")).alias("reason"),
    )
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "status", "approval", "approval_note")
    r = r.join(orders, "order_id")
    def blank(c: str) -> Column:
        return F.trim(F.coalesce(F.col(c), F.lit(""))) == ""

    reason = (
        F.when(F.col("status").isin(*CLOSED), "refused:closed")
        .when(F.col("approval") != "pending", "refused:not_pending")
        .when((F.col("decision") == "approve") & blank("by"), "refused:no_approver")
        .when((F.col("decision") == "reject") & blank("reason"), "refused:no_reason")
        .when(~F.col("decision").isin("approve", "reject"), "refused:unknown_decision")
    )
    r = r.withColumn("refusal", reason)
    valid = _first_per(r.filter(F.col("refusal").isNull()), "order_id")
    approve = F.col("decision") == "approve"
    decided = valid.select(
        "order_id", "seq",
        F.when(approve, "approved").otherwise("rejected").alias("outcome"),
        F.when(approve, "open").otherwise(F.col("status")).alias("new_status"),
        F.when(approve, "approved").otherwise("rejected").alias("new_approval"),
        F.when(approve, F.concat(F.col("approval_note"), F.lit("; approved by "), F.col("by")))
        .otherwise(F.concat(F.col("approval_note"), F.lit("; rejected: "), F.col("reason"))).alias("new_note"),
    )
    out = r.join(decided, ["order_id", "seq"], "left").select(
        "order_id",
        F.coalesce("refusal", "outcome", F.lit("refused:already_decided")).alias("outcome"),
        F.coalesce("new_status", "status").alias("status"),
        F.coalesce("new_approval", "approval").alias("approval"),
        F.coalesce("new_note", "approval_note").alias("approval_note"),
    )
    history = audit(F.when(F.col("outcome") == "approved", "approve").otherwise("reject"), decided, "order_id", settings, "new_status", "new_note")
    changes = decided.select(
        F.col("order_id").alias("id"), F.col("new_status").alias("status"), F.col("new_approval").alias("approval"),
        F.col("new_note").alias("approval_note"),
    )
    return Posting(out, {"trade_orders": _patch(t.trade_orders, changes, "id", ["status", "approval", "approval_note"], settings)}, {"audit": history})


def win_quotes(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Turn open or draft, unexpired quotes into draft sales orders with the same lines.

    ``requests[order_id, code?, due_on?]``. The new code swaps a leading
    'QT-' or 'Q-' for 'SO-' unless given; the reference falls back to the
    quote code. Outcomes: quote, outcome, sales_order, lines, total.
    """
    cols = requests.columns
    r = requests.select(
        "order_id",
        (F.col("code") if "code" in cols else F.lit(None).cast("string")).alias("new_code"),
        (F.col("due_on") if "due_on" in cols else F.lit(None).cast("date")).alias("new_due"),
    ).dropDuplicates(["order_id"])
    q = t.trade_orders.withColumnRenamed("id", "order_id")
    r = r.join(q, "order_id")
    outcome = (
        F.when((F.col("kind") != "quote") | ~F.col("status").isin("open", "draft"), "refused:not_open")
        .when(F.col("valid_until") < F.lit(settings.today), "refused:expired").otherwise("won")
    )
    r = r.withColumn("outcome", outcome).withColumn(
        "so_code", F.coalesce("new_code", F.regexp_replace("code", "(?i)^(QT|Q)-", "SO-"))
    )
    won = r.filter(F.col("outcome") == "won")
    stamp = _stamp(settings)
    new_orders = won.select(
        _new_id("trade_orders", "so_code").alias("id"), F.col("so_code").alias("code"), F.lit("sales").alias("kind"),
        "partner_id", "warehouse_id", F.lit("draft").alias("status"), F.lit("not_needed").alias("approval"),
        F.lit("").alias("approval_note"), F.coalesce("new_due", "due_on").alias("due_on"),
        F.lit(None).cast("date").alias("valid_until"),
        F.when(F.col("reference") == "", F.col("code")).otherwise(F.col("reference")).alias("reference"),
        F.col("order_id").alias("from_quote_id"), F.create_map().cast("map<string,string>").alias("source_data"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    lines = t.order_lines.join(won.select("order_id", "so_code"), "order_id")
    new_lines = lines.select(
        _new_id("order_lines", "so_code", "line_no").alias("id"), _new_id("trade_orders", "so_code").alias("order_id"),
        "line_no", "item_id", "quantity", qty(F.lit(0)).alias("completed"), "unit_price", "unit_cost",
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    copied = lines.groupBy("order_id").agg(
        F.count("*").alias("n"), money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("total_x")
    )
    out = r.join(copied, "order_id", "left").select(
        F.col("code").alias("quote"), "outcome",
        F.when(F.col("outcome") == "won", F.col("so_code")).alias("sales_order"),
        F.when(F.col("outcome") == "won", F.coalesce("n", F.lit(0))).otherwise(0).cast("int").alias("lines"),
        F.when(F.col("outcome") == "won", F.coalesce("total_x", money(F.lit(0)))).otherwise(money(F.lit(0))).alias("total"),
    )
    quotes = _patch(t.trade_orders, won.select(F.col("order_id").alias("id"), F.lit("won").alias("status")), "id", ["status"], settings)
    return Posting(
        out,
        {"trade_orders": quotes.unionByName(new_orders), "order_lines": t.order_lines.unionByName(new_lines)},
        {"trade_orders": new_orders, "order_lines": new_lines, "audit": audit("win-quote", won, "order_id", settings, "code", "so_code")},
    )


def _notes(rows: DataFrame, settings: Settings) -> DataFrame:
    """Activity rows for ``rows[record, note]``."""
    stamp = _stamp(settings)
    return rows.select(
        _new_id("activity", "record", "note", stamp.cast("string")).alias("id"), "record", "note",
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def lose_quotes(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Mark open or draft quotes lost, ``requests[order_id, reason]``, with a note 'Lost: reason'."""
    q = t.trade_orders.select(F.col("id").alias("order_id"), "code", "kind", "status")
    r = requests.select("order_id", "reason").dropDuplicates(["order_id"]).join(q, "order_id")
    ok = (F.col("kind") == "quote") & F.col("status").isin("open", "draft") & (F.trim(F.coalesce("reason", F.lit(""))) != "")
    r = r.withColumn("ok", ok)
    out = r.select(
        F.col("code").alias("quote"),
        F.when(F.col("ok"), "lost").otherwise(F.col("status")).alias("status"),
        F.when(F.col("ok"), F.concat(F.lit("Lost: "), F.col("reason"))).alias("note"),
    )
    lost = r.filter("ok")
    notes = _notes(lost.select(F.col("code").alias("record"), F.concat(F.lit("Lost: "), F.col("reason")).alias("note")), settings)
    orders = _patch(t.trade_orders, lost.select(F.col("order_id").alias("id"), F.lit("lost").alias("status")), "id", ["status"], settings)
    return Posting(out, {"trade_orders": orders, "activity": t.activity.unionByName(notes)},
                   {"activity": notes, "audit": audit("lose-quote", lost, "order_id", settings, "code", "reason")})


def cancel_orders(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Cancel draft or open sales and purchase orders with nothing fulfilled.

    ``requests[order_id, reason]``. Approval is left as it was.
    """
    o = t.trade_orders.select(F.col("id").alias("order_id"), "code", "kind", "status")
    started = t.order_lines.filter(F.col("completed") > 0).select("order_id").distinct().withColumn("started", F.lit(True))
    r = requests.select("order_id", "reason").dropDuplicates(["order_id"]).join(o, "order_id").join(started, "order_id", "left")
    outcome = (
        F.when(F.col("kind") == "quote", "refused:quote")
        .when(~F.col("status").isin("draft", "open"), "refused:closed")
        .when(F.col("started").isNotNull(), "refused:partly_fulfilled")
        .when(F.trim(F.coalesce("reason", F.lit(""))) == "", "refused:no_reason")
        .otherwise("cancelled")
    )
    r = r.withColumn("outcome", outcome)
    out = r.select("code", "outcome", F.when(F.col("outcome") == "cancelled", "cancelled").otherwise(F.col("status")).alias("status"))
    done = r.filter(F.col("outcome") == "cancelled").select(F.col("order_id").alias("id"), F.lit("cancelled").alias("status"))
    history = audit("cancel-order", r.filter(F.col("outcome") == "cancelled"), "order_id", settings, "code", "reason")
    return Posting(out, {"trade_orders": _patch(t.trade_orders, done, "id", ["status"], settings)}, {"audit": history})


def transition_production(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Release planned runs and close live ones, ``requests[run_id, action, reason?, seq]``.

    The first release and the first close per run count, in seq order; a
    release after a close is refused. Closing gives 'closed' if anything was
    made, else 'cancelled', and appends a note on the run.
    """
    cols = requests.columns
    r = requests.select(
        "run_id", "action", "seq", (F.col("reason") if "reason" in cols else F.lit("")).alias("reason")
    )
    runs = t.production_orders.select(F.col("id").alias("run_id"), "code", "status", "completed_qty")
    w = Window.partitionBy("run_id", "action").orderBy("seq")
    r = r.withColumn("_n", F.row_number().over(w)).join(runs, "run_id")
    closes = r.filter((F.col("action") == "close") & (F.col("_n") == 1)).select("run_id", F.col("seq").alias("close_seq"))
    r = r.join(closes, "run_id", "left")
    release_ok = (
        (F.col("action") == "release") & (F.col("_n") == 1) & (F.col("status") == "planned")
        & (F.col("close_seq").isNull() | (F.col("close_seq") > F.col("seq")))
    )
    close_ok = (F.col("action") == "close") & (F.col("_n") == 1) & F.col("status").isin("planned", "released")
    closed_status = F.when(F.col("completed_qty") > 0, "closed").otherwise("cancelled")
    r = r.withColumn("new_status", F.when(release_ok, "released").when(close_ok, closed_status))
    r = r.withColumn("outcome", F.when(release_ok | close_ok, F.lit("applied")).otherwise(F.lit("refused")))
    out = r.select("code", "action", F.coalesce("new_status", "status").alias("status"), "outcome")
    last = _first_per(
        r.filter(F.col("new_status").isNotNull()).withColumn("_desc", -F.col("seq")), "run_id", "_desc"
    ).select(F.col("run_id").alias("id"), F.col("new_status").alias("status"))
    notes = _notes(
        r.filter(close_ok).select(
            F.col("code").alias("record"),
            F.concat(F.lit("Closed: "), F.coalesce(F.nullif(F.trim("reason"), F.lit("")), F.lit("closed"))).alias("note"),
        ),
        settings,
    )
    return Posting(
        out,
        {"production_orders": _patch(t.production_orders, last, "id", ["status"], settings),
         "activity": t.activity.unionByName(notes)},
        {"activity": notes, "audit": audit(F.concat(F.col("action"), F.lit("-production")), r.filter(F.col("outcome") == "applied"), "run_id", settings,
                                           "code", "new_status", "reason")},
    )


# --- ledger --------------------------------------------------------------------------


LEDGER_COLUMNS = [f.name for f in SCHEMAS["stock_moves"].fields]


def append_moves(t: Tables, feed: DataFrame, ledger: DataFrame | None = None) -> Posting:
    """Load a movement feed into the ledger once per event key.

    Exact repeats (same id) collapse. Per event key the earliest row by
    ``created_at``, then ``id``, is the candidate; it is rejected for a zero
    quantity, a blank reason or an unknown item, warehouse or lot (or a lot of
    another item), else appended. Every other row of the key, and every row of
    a key already in ``ledger``, is a duplicate. One shuffle on the event key
    serves both the repeat collapse and the choice of candidate.
    """
    rows = feed.repartition("event_key").groupBy("event_key", "id").agg(
        *[F.first(c).alias(c) for c in LEDGER_COLUMNS if c not in ("event_key", "id")]
    )
    w = Window.partitionBy("event_key").orderBy("created_at", "id")
    rows = rows.withColumn("_rn", F.row_number().over(w))
    if ledger is not None:
        known = ledger.select("event_key").distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, "event_key", "left")
    else:
        rows = rows.withColumn("_known", F.lit(None).cast("boolean"))
    items = t.products.select(F.col("id").alias("item_id"), F.lit(True).alias("_item_ok"))
    whs = t.warehouses.select(F.col("id").alias("warehouse_id"), F.lit(True).alias("_wh_ok"))
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("item_id").alias("_lot_item"))
    judged = rows.join(items, "item_id", "left").join(whs, "warehouse_id", "left").join(lots, "batch_id", "left")
    bad_ref = (
        F.col("_item_ok").isNull() | F.col("_wh_ok").isNull()
        | (F.col("batch_id").isNotNull() & (F.col("_lot_item").isNull() | (F.col("_lot_item") != F.col("item_id"))))
    )
    verdict = (
        F.when((F.col("_rn") > 1) | F.col("_known").isNotNull(), "duplicate")
        .when(F.col("quantity") == 0, "rejected:zero_quantity")
        .when(F.trim(F.coalesce("reason", F.lit(""))) == "", "rejected:blank_reason")
        .when(bad_ref, "rejected:unknown_reference").otherwise("appended")
    )
    cand = judged.withColumn("outcome", verdict)
    outcomes = cand.select("id", "event_key", "outcome")
    accepted = cand.filter(F.col("outcome") == "appended").select(*LEDGER_COLUMNS)
    new_ledger = accepted if ledger is None else ledger.select(*LEDGER_COLUMNS).unionByName(accepted)
    return Posting(outcomes, {"ledger": new_ledger}, {"ledger": accepted})


def audit_rows(action: str, accepted: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One change-history row per accepted movement with a JSON detail of what was posted."""
    detail = F.to_json(
        F.struct("kind", "item_id", "warehouse_id", "batch_id", F.col("quantity").cast("string").alias("quantity")),
        {"ignoreNullFields": "false"},
    )
    return accepted.select(
        F.lit(action).alias("action"), F.col("event_key").alias("record_id"), detail.alias("detail"),
        _stamp(settings).alias("created_at"),
    )


# --- stock postings ------------------------------------------------------------------


def post_counts(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Book stock-count differences for products without lots.

    ``requests[item_id, warehouse_id, counted, event, seq?]``. The difference
    is counted - on record, where on record is the ledger balance (or the
    previous count of the same key in ``seq`` order); a nonzero difference
    books a 'count' movement. Every counted product is marked counted today.
    """
    bal = t.ledger.groupBy("item_id", "warehouse_id").agg(F.sum("quantity").alias("balance"))
    managed = t.products.select(F.col("id").alias("item_id"), "batch_managed")
    cols = requests.columns
    r = requests.select(
        "item_id", "warehouse_id", F.col("counted").cast("decimal(14,3)").alias("counted"), "event",
        (F.col("seq") if "seq" in cols else F.lit(0)).alias("seq"),
    ).join(managed, "item_id", "left").join(bal, ["item_id", "warehouse_id"], "left")
    w = Window.partitionBy("item_id", "warehouse_id").orderBy("seq")
    ok = (F.col("batch_managed") == F.lit(False)) & (F.col("counted") >= 0)
    r = r.withColumn("ok", ok)
    prev = F.last(F.when(F.col("ok"), F.col("counted")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("on_record", qty(F.coalesce(prev, F.col("balance"), F.lit(0))))
    r = r.withColumn("difference", qty(F.col("counted") - F.col("on_record")))
    out = r.select(
        "item_id", "warehouse_id", "on_record", "counted", "difference",
        F.when(F.col("ok"), "counted").when(F.col("batch_managed"), "refused:batch_managed")
        .when(F.col("batch_managed").isNull(), "refused:unknown_item").otherwise("refused:negative_count").alias("outcome"),
        "event",
    )
    booked = r.filter(F.col("ok") & (F.col("difference") != 0))
    stamp = _stamp(settings)
    moves = booked.select(
        _new_id("stock_moves", "event").alias("id"), "item_id", "warehouse_id", F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("bigint").alias("production_order_id"),
        F.lit("count").alias("kind"), F.col("difference").alias("quantity"),
        F.format_string("count: %s counted, %s on record", F.col("counted").cast("string"), F.col("on_record").cast("string")).alias("reason"),
        F.col("event").alias("event_key"), F.col("event").alias("source_event"), stamp.alias("created_at"),
        stamp.alias("updated_at"), stamp.alias("received_at"),
    )
    counted_items = r.filter("ok").select(F.col("item_id").alias("id")).distinct().withColumn("last_counted_on", F.lit(settings.today))
    return Posting(
        out,
        {"stock_moves": t.stock_moves.unionByName(moves),
         "products": _patch(t.products, counted_items, "id", ["last_counted_on"], settings)},
        {"stock_moves": moves, "audit": audit("count", r.filter("ok"), "item_id", settings, "warehouse_id", "on_record", "counted", "event")},
    )


def set_batch_holds(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Put lots on hold or release them in every warehouse.

    ``requests[batch_id, hold, reason?, seq]``; a hold needs a reason, a
    release clears it. Per lot the last valid request wins.
    """
    cols = requests.columns
    r = requests.select(
        "batch_id", "hold", "seq", (F.col("reason") if "reason" in cols else F.lit(None).cast("string")).alias("reason")
    )
    ok = ~F.col("hold") | (F.trim(F.coalesce("reason", F.lit(""))) != "")
    valid = r.filter(ok).join(t.batches.select(F.col("id").alias("batch_id")), "batch_id", "left_semi")
    last = valid.groupBy("batch_id").agg(F.max_by(F.struct("hold", "reason"), "seq").alias("_l")).select(
        F.col("batch_id").alias("id"), F.col("_l.hold").alias("on_hold"),
        F.when(F.col("_l.hold"), F.col("_l.reason")).otherwise(F.lit("")).alias("hold_reason"),
    )
    batches = _patch(t.batches, last, "id", ["on_hold", "hold_reason"], settings)
    out = batches.join(r.select(F.col("batch_id").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("batch_id"), "on_hold", "hold_reason"
    )
    history = audit(F.when(F.col("hold"), "hold-batch").otherwise("release-batch"), valid, "batch_id", settings, "reason")
    return Posting(out, {"batches": batches}, {"audit": history})


def apply_invoice_balances(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Replace the paid amount of invoices, ``requests[invoice_id, paid, ledger_ref, seq]``.

    Paid is replaced, not added to, and must lie within 0 and the total; the
    ledger evidence must not be blank. Requests per invoice apply in seq
    order; each outcome row shows paid and ledger_ref after its request.
    """
    inv = t.invoices.select(F.col("id").alias("invoice_id"), "code", "total", F.col("paid").alias("old_paid"),
                            F.col("ledger_ref").alias("old_ref"))
    r = requests.select("invoice_id", F.col("paid").cast("decimal(14,2)").alias("new_paid"),
                        F.col("ledger_ref").alias("new_ref"), "seq").join(inv, "invoice_id")
    outcome = (
        F.when((F.col("new_paid") < 0) | (F.col("new_paid") > F.col("total")), "refused:out_of_range")
        .when(F.trim(F.coalesce("new_ref", F.lit(""))) == "", "refused:no_evidence").otherwise("applied")
    )
    r = r.withColumn("outcome", outcome)
    w = Window.partitionBy("invoice_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    applied = F.col("outcome") == "applied"
    r = r.withColumn("paid", F.coalesce(F.last(F.when(applied, F.col("new_paid")), ignorenulls=True).over(w), F.col("old_paid")))
    r = r.withColumn("ledger_ref", F.coalesce(F.last(F.when(applied, F.col("new_ref")), ignorenulls=True).over(w), F.col("old_ref")))
    out = r.select("code", "outcome", money("paid").alias("paid"), "ledger_ref", "seq", "invoice_id")
    final = out.groupBy("invoice_id").agg(F.max_by(F.struct("paid", "ledger_ref"), "seq").alias("_l")).select(
        F.col("invoice_id").alias("id"), F.col("_l.paid").alias("paid"), F.col("_l.ledger_ref").alias("ledger_ref")
    )
    history = audit("invoice-balance", r.filter(applied), "invoice_id", settings, "code", "new_paid", "new_ref")
    return Posting(out.drop("seq", "invoice_id"), {"invoices": _patch(t.invoices, final, "id", ["paid", "ledger_ref"], settings)}, {"audit": history})


def append_notes(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Attach notes ``requests[ref, note]`` to the order they name or, failing
    that, the production run. Appended notes carry the stored code."""
    r = requests.select("ref", "note")
    refs = r.select(F.col("ref").alias("value")).distinct()
    by_order = cut_lineage(resolve_refs(t, refs, "order").select("value", F.col("status").alias("o_status"), F.col("matched_id").alias("o_id")))
    others = by_order.filter("o_status <> 'matched'").select("value")
    by_run = resolve_refs(t, others, "production").select("value", F.col("status").alias("r_status"), F.col("matched_id").alias("r_id"))
    orders = t.trade_orders.select(F.col("id").alias("o_id"), F.col("code").alias("o_code"))
    runs = t.production_orders.select(F.col("id").alias("r_id"), F.col("code").alias("r_code"))
    res = (
        by_order.join(by_run.hint("merge"), "value", "left").join(orders.hint("merge"), "o_id", "left").join(runs.hint("merge"), "r_id", "left")
        .select(
            F.col("value").alias("ref"),
            F.when(F.col("o_status") == "matched", F.col("o_code")).when(F.col("r_status") == "matched", F.col("r_code")).alias("record"),
            F.when((F.col("o_status") == "matched") | (F.col("r_status") == "matched"), "appended")
            .otherwise(F.concat(F.lit("refused:"), F.col("r_status"))).alias("outcome"),
        )
    )
    joined = r.join(res.hint("merge"), "ref")
    blank = F.trim(F.coalesce("note", F.lit(""))) == ""
    # Outcomes, notes and history all start from here; the references are resolved once.
    joined = cut_lineage(joined.withColumn("outcome", F.when(blank & (F.col("outcome") == "appended"), "refused:blank_note").otherwise(F.col("outcome"))))
    notes = _notes(joined.filter(F.col("outcome") == "appended").select("record", "note"), settings)
    out = joined.select("ref", F.when(F.col("outcome") == "appended", F.col("record")).alias("record"), "outcome")
    history = audit("log", joined.filter(F.col("outcome") == "appended"), "record", settings, "ref", "note")
    return Posting(out, {"activity": t.activity.unionByName(notes)}, {"activity": notes, "audit": history})


def upsert_bom(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Insert or replace BOM edges, ``requests[parent_id, component_id, quantity, seq]``.

    Refused: a self edge, a parent that is not a made product, or a
    quantity not above zero. The last accepted request per edge wins.
    Longer cycles are not checked.
    """
    made = t.products.filter(F.col("kind") == "made").select(F.col("id").alias("parent_id"), F.lit(True).alias("_made"))
    r = requests.select("parent_id", "component_id", F.col("quantity").cast("decimal(14,4)").alias("quantity"), "seq").join(
        made, "parent_id", "left"
    )
    reason = (
        F.when(F.col("parent_id") == F.col("component_id"), "self_edge")
        .when(F.col("_made").isNull(), "parent_not_made")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "quantity_not_positive")
    )
    r = r.withColumn("reason", reason)
    refused = r.filter(F.col("reason").isNotNull()).select("parent_id", "component_id", "quantity", "seq", "reason")
    latest = r.filter(F.col("reason").isNull()).groupBy("parent_id", "component_id").agg(
        F.max_by("quantity", "seq").alias("new_quantity")
    )
    stamp = _stamp(settings)
    merged = t.bom_lines.join(latest, ["parent_id", "component_id"], "full_outer").select(
        F.coalesce(F.col("id"), _new_id("bom_lines", "parent_id", "component_id")).alias("id"),
        "parent_id", "component_id",
        F.coalesce("new_quantity", "quantity").alias("quantity"),
        F.coalesce("created_at", stamp).alias("created_at"),
        F.when(F.col("new_quantity").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return Posting(merged.select("parent_id", "component_id", "quantity"), {"bom_lines": merged}, {
        "refused": refused, "audit": audit("set-bom", r.filter(F.col("reason").isNull()), "parent_id", settings, "component_id", "quantity")})


# --- records -------------------------------------------------------------------------

# Fields a person may enter per entity, with their defaults.
ADDABLE = {
    "warehouses": {"code": None, "name": None},
    "partners": {
        "code": None, "kind": None, "name": None, "email": "", "phone": "", "address": "", "tax_id": "",
        "credit_limit": Decimal("0"), "terms_days": 20, "lead_days": 7, "ppsr_ref": "", "active": True,
    },
    "products": {
        "code": None, "name": None, "uom": "EA", "kind": "purchased", "batch_managed": False, "shelf_life_days": None,
        "unit_cost": Decimal("0"), "unit_price": Decimal("0"), "reorder_point": Decimal("0"), "order_multiple": Decimal("1"),
        "supplier_id": None, "make_days": 2, "last_counted_on": None,
    },
    "trade_orders": {
        "code": None, "kind": None, "partner_id": None, "warehouse_id": None, "status": "draft", "approval": "not_needed",
        "approval_note": "", "due_on": None, "valid_until": None, "reference": "", "from_quote_id": None,
    },
    "invoices": {
        "code": None, "kind": None, "partner_id": None, "order_id": None, "issued_on": None, "due_on": None,
        "total": None, "paid": Decimal("0"), "ledger_ref": None,
    },
}

# Fields that may be changed after entry, per entity.
EDITABLE = {
    "warehouses": ("name",),
    "partners": ("name", "email", "phone", "address", "tax_id", "credit_limit", "terms_days", "lead_days", "ppsr_ref"),
    "products": ("name", "unit_cost", "unit_price", "reorder_point", "order_multiple", "shelf_life_days", "make_days"),
    "trade_orders": ("due_on", "valid_until", "reference"),
    "invoices": ("due_on", "ledger_ref"),
}


def _once(r: DataFrame, key: list, order: list, accepted: str, refusal: str) -> DataFrame:
    """Of rows with one key that pass all other checks, only the first is accepted; refused rows don't count."""
    passed = F.col("outcome") == accepted
    place = F.row_number().over(Window.partitionBy(*key, passed).orderBy(*order))
    return r.withColumn("_place", place).withColumn("outcome", F.when(passed & (F.col("_place") > 1), refusal).otherwise(F.col("outcome"))).drop("_place")


def add_records(t: Tables, entity: str, rows: DataFrame, settings: Settings = Settings()) -> Posting:
    """Append new records of one entity with defaults and reference checks.

    Codes must be new (ignoring case, also within the request table). Orders
    need a partner of the right kind (a supplier for purchases, a customer
    otherwise) and a warehouse; only quotes take ``valid_until``. Invoices
    need a partner, a positive total and ledger evidence.
    """
    if entity not in ADDABLE:
        raise ValueError(f"cannot add {entity}")
    table: DataFrame = getattr(t, entity)
    schema = SCHEMAS[entity]
    cols = rows.columns
    vals = [
        (F.col(c) if c in cols else F.lit(d)).cast(schema[c].dataType).alias(c) for c, d in ADDABLE[entity].items()
    ]
    r = rows.select("seq" if "seq" in cols else F.lit(0).alias("seq"), *vals)
    known = table.select(F.lower("code").alias("_lc")).distinct().withColumn("_exists", F.lit(True))
    r = r.join(known, F.lower("code") == F.col("_lc"), "left")
    missing = F.lit(False)
    for c, d in ADDABLE[entity].items():
        if d is None and c not in ("valid_until", "from_quote_id", "order_id", "shelf_life_days", "supplier_id", "last_counted_on"):
            missing = missing | F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")
    checks = [(missing, "refused:missing_field"), (F.col("_exists").isNotNull(), "refused:code_exists")]
    if entity == "partners":
        checks.append((~F.col("kind").isin("customer", "supplier"), "refused:kind"))
    if entity == "products":
        checks.append((~F.col("kind").isin("purchased", "made") | (F.col("order_multiple") <= 0), "refused:invalid_value"))
    if entity in ("trade_orders", "invoices"):
        want = (
            F.when(F.col("kind").isin("purchase", "payable"), "supplier").otherwise("customer")
        )
        p = t.partners.select(F.col("id").alias("_pid"), F.col("kind").alias("_pkind"))
        r = r.join(p, F.col("partner_id") == F.col("_pid"), "left")
        checks.append((F.col("_pid").isNull() | (F.col("_pkind") != want), "refused:partner"))
    if entity == "trade_orders":
        wh = t.warehouses.select(F.col("id").alias("_wid"))
        r = r.join(wh, F.col("warehouse_id") == F.col("_wid"), "left")
        checks.append((~F.col("kind").isin("quote", "sales", "purchase") | F.col("_wid").isNull(), "refused:reference"))
        r = r.withColumn("valid_until", F.when(F.col("kind") == "quote", F.col("valid_until")))
    if entity == "invoices":
        checks.append((~F.col("kind").isin("receivable", "payable") | (F.col("total") <= 0)
                       | (F.col("paid") < 0) | (F.col("paid") > F.col("total")), "refused:invalid_value"))
    outcome = F.lit("added")
    for cond, label in reversed(checks):
        outcome = F.when(cond, label).otherwise(outcome)
    r = _once(r.withColumn("outcome", outcome), [F.lower("code")], ["seq"], "added", "refused:repeated_code")
    stamp = _stamp(settings)
    added = r.filter(F.col("outcome") == "added")
    extra = {"created_at": stamp, "updated_at": stamp, "id": _new_id(entity, F.lower("code"))}
    if "source_data" in schema.fieldNames():
        extra["source_data"] = F.create_map().cast("map<string,string>")
    new_rows = added.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in schema.fieldNames()])
    return Posting(r.select("code", "outcome"), {entity: table.unionByName(new_rows)}, {entity: new_rows, "audit": audit("add", added, "code", settings, "code")})


def update_records(t: Tables, entity: str, changes: DataFrame, settings: Settings = Settings()) -> Posting:
    """Patch allow-listed fields, ``changes[id, field, value, seq]`` (value as text).

    Closed orders (completed, cancelled, won, lost) are refused. Each applied
    change records its value before and after. The last change per field wins.
    """
    table: DataFrame = getattr(t, entity)
    allowed = EDITABLE[entity]
    c = changes.select("id", "field", F.col("value").cast("string").alias("value"), "seq")
    status = table.select("id", *(["status"] if "status" in table.columns else []))
    known = table.select("id").withColumn("_known", F.lit(True))
    c = c.join(status, "id", "left").join(known, "id", "left")
    closed = F.col("status").isin(*CLOSED) if "status" in table.columns else F.lit(False)
    fits = F.coalesce(*[F.when(F.col("field") == f, F.col("value").try_cast(table.schema[f].dataType).isNotNull()) for f in allowed], F.lit(False))
    outcome = (
        F.when(F.col("_known").isNull(), "refused:unknown_record")
        .when(~F.col("field").isin(*allowed), "refused:not_editable").when(closed, "refused:closed")
        .when(F.col("value").isNotNull() & ~fits, "refused:invalid_value").otherwise("applied")
    )
    c = c.withColumn("outcome", outcome)
    current = table.select("id", *[F.col(f).cast("string").alias(f"_old_{f}") for f in allowed])
    before = F.coalesce(*[F.when(F.col("field") == f, F.col(f"_old_{f}")) for f in allowed])
    out = c.join(current, "id", "left").select(
        "id", "field", before.alias("before"), F.col("value").alias("after"), "outcome", "seq"
    )
    ok = c.filter(F.col("outcome") == "applied")
    last = ok.groupBy("id").pivot("field", list(allowed)).agg(F.max_by("value", "seq"))
    hit = last.withColumn("_hit", F.lit(True))
    joined = table.join(hit.select("id", "_hit", *[F.col(f).alias(f"_new_{f}") for f in allowed]), "id", "left")
    stamp = _stamp(settings)
    new_table = joined.select(*[
        F.coalesce(F.col(f"_new_{col}").cast(table.schema[col].dataType), F.col(col)).alias(col) if col in allowed
        else F.when(F.col("_hit"), stamp).otherwise(F.col(col)).alias(col) if col == "updated_at"
        else F.col(col) for col in table.columns
    ])
    return Posting(out.drop("seq"), {entity: new_table}, {"audit": audit("update", out.filter("outcome = 'applied'"), "id", settings, "field", "before", "after")})


def add_lines(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Add lines ``requests[order_id, line_no, item_id, quantity, unit_price]`` to draft orders.

    The product's current cost is frozen on the line; an order whose
    approval was requested or decided goes back to 'not_needed'.
    """
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "status")
    items = t.products.select(F.col("id").alias("item_id"), "unit_cost")
    taken = t.order_lines.select("order_id", "line_no").withColumn("_taken", F.lit(True))
    r = requests.select(
        "order_id", "line_no", "item_id", F.col("quantity").cast("decimal(14,3)").alias("quantity"),
        F.col("unit_price").cast("decimal(14,4)").alias("unit_price"),
    ).join(orders, "order_id", "left").join(items, "item_id", "left").join(taken, ["order_id", "line_no"], "left")
    outcome = (
        F.when(F.col("status").isNull(), "refused:unknown_order").when(F.col("status") != "draft", "refused:not_draft")
        .when(F.col("unit_cost").isNull(), "refused:unknown_item")
        .when((F.col("line_no") <= 0) | (F.col("quantity") <= 0) | (F.col("unit_price") < 0), "refused:invalid_value")
        .when(F.col("_taken").isNotNull(), "refused:line_exists").otherwise("added")
    )
    r = _once(r.withColumn("outcome", outcome), ["order_id", "line_no"], ["item_id", "quantity", "unit_price"], "added", "refused:line_exists")
    stamp = _stamp(settings)
    added = r.filter(F.col("outcome") == "added")
    lines = added.select(
        _new_id("order_lines", F.col("order_id").cast("string"), F.col("line_no").cast("string")).alias("id"),
        "order_id", "line_no", "item_id", "quantity", qty(F.lit(0)).alias("completed"), "unit_price",
        F.col("unit_cost").cast("decimal(14,4)").alias("unit_cost"), stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    reset = added.select(F.col("order_id").alias("id")).distinct().select(
        "id", F.lit("not_needed").alias("approval"), F.lit("").alias("approval_note")
    )
    orders_after = _patch(t.trade_orders, reset, "id", ["approval", "approval_note"], settings)
    return Posting(
        r.select("order_id", "line_no", "outcome", "unit_cost"),
        {"order_lines": t.order_lines.unionByName(lines), "trade_orders": orders_after},
        {"order_lines": lines},
    )


# --- lots, receipts, production, transfers, adjustments -------------------------------------


def register_batches(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Register lots ``requests[item_id, code, made_on?, expires_on?, supplier_id?, supplier_lot?, run_id?]``.

    A lot with the same code (ignoring case) for the item is reused when its
    source (supplier and run) matches, else refused. Expiry is the given
    date, else made date + shelf life, else none.
    """
    cols = requests.columns

    def opt(name, dtype):
        return (F.col(name) if name in cols else F.lit(None)).cast(dtype).alias(name)

    r = requests.select(
        "item_id", "code", F.coalesce(opt("made_on", "date"), F.lit(settings.today)).alias("made_on"),
        opt("expires_on", "date"), opt("supplier_id", "bigint"), F.coalesce(opt("supplier_lot", "string"), F.lit("")).alias("supplier_lot"),
        opt("run_id", "bigint"),
    )
    items = t.products.select(F.col("id").alias("item_id"), "shelf_life_days")
    old = t.batches.select(
        F.col("id").alias("old_id"), F.col("item_id").alias("_oi"), F.lower("code").alias("_oc"),
        F.col("supplier_id").alias("_os"), F.col("production_order_id").alias("_or"), F.col("expires_on").alias("_old_exp"),
    )
    r = r.join(items, "item_id", "left").join(old, (F.col("item_id") == F.col("_oi")) & (F.lower("code") == F.col("_oc")), "left")
    same_source = F.col("_os").eqNullSafe(F.col("supplier_id")) & F.col("_or").eqNullSafe(F.col("run_id"))
    w = Window.partitionBy("item_id", F.lower("code")).orderBy("made_on", "supplier_id", "run_id")
    r = r.withColumn("_first", F.first(F.struct("supplier_id", "run_id")).over(w)).withColumn("_n", F.row_number().over(w))
    new_same = F.col("_first.supplier_id").eqNullSafe(F.col("supplier_id")) & F.col("_first.run_id").eqNullSafe(F.col("run_id"))
    outcome = (
        F.when(F.col("shelf_life_days").isNull() & F.col("item_id").isNull(), "refused:unknown_item")
        .when(F.col("old_id").isNotNull(), F.when(same_source, "reused").otherwise("refused:other_source"))
        .when(F.col("_n") == 1, "created").when(new_same, "reused").otherwise("refused:other_source")
    )
    known_item = t.products.select(F.col("id").alias("_ki"))
    r = r.join(known_item, F.col("item_id") == F.col("_ki"), "left").withColumn(
        "outcome", F.when(F.col("_ki").isNull(), "refused:unknown_item").otherwise(outcome)
    )
    expiry = F.coalesce("expires_on", F.date_add("made_on", F.col("shelf_life_days")))
    new_id = _new_id("batches", F.col("item_id").cast("string"), F.lower("code"))
    r = r.withColumn("batch_id", F.when(F.col("outcome") == "created", new_id).when(F.col("outcome") == "reused", F.coalesce("old_id", new_id)))
    stamp = _stamp(settings)
    created = r.filter(F.col("outcome") == "created").select(
        F.col("batch_id").alias("id"), "item_id", "code", "made_on", expiry.alias("expires_on"), "supplier_id", "supplier_lot",
        F.col("run_id").alias("production_order_id"), F.lit(False).alias("on_hold"), F.lit("").alias("hold_reason"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    out = r.select(
        "item_id", "code", "outcome", "batch_id",
        F.when(F.col("outcome") == "refused:other_source", F.lit(None).cast("date"))
        .when(F.col("old_id").isNotNull(), F.col("_old_exp")).otherwise(expiry).alias("expires_on"),
    )
    return Posting(out, {"batches": t.batches.unionByName(created)}, {"batches": created})


def _moves(df: DataFrame, settings: Settings) -> DataFrame:
    """Ledger rows from ``df[event_key, item_id, warehouse_id, batch_id, line_id, production_order_id, kind, quantity, reason, source_event]``."""
    stamp = _stamp(settings)
    return df.select(
        _new_id("stock_moves", "event_key").alias("id"), "item_id", "warehouse_id", "batch_id", "line_id",
        "production_order_id", "kind", qty("quantity").alias("quantity"), "reason", "event_key", "source_event",
        stamp.alias("created_at"), stamp.alias("updated_at"), stamp.alias("received_at"),
    )


def plan_production(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Create planned runs ``requests[item_id, qty, due_on, warehouse_id?, code?, for_order_id?, seq]``.

    The product must be made and have a BOM. The warehouse defaults to the
    lowest warehouse code; the code defaults to the next 'MO-n' after the
    highest numbered run, numbered in seq order.
    """
    cols = requests.columns

    def opt(name, dtype):
        return (F.col(name) if name in cols else F.lit(None)).cast(dtype).alias(name)

    r = requests.select(
        "item_id", F.col("qty").cast("decimal(14,3)").alias("qty"), F.col("due_on").cast("date").alias("due_on"),
        opt("warehouse_id", "bigint"), opt("code", "string"), opt("for_order_id", "bigint"), "seq",
    )
    made = t.products.filter(F.col("kind") == "made").select(F.col("id").alias("item_id"), F.lit(True).alias("_made"))
    has_bom = t.bom_lines.select(F.col("parent_id").alias("item_id")).distinct().withColumn("_bom", F.lit(True))
    first_wh = t.warehouses.groupBy().agg(F.min_by("id", "code").alias("_default_wh"))
    whs = t.warehouses.select(F.col("id").alias("_wh"))
    codes = t.production_orders.select(F.lower("code").alias("_lc")).distinct().withColumn("_taken", F.lit(True))
    r = (
        r.join(made, "item_id", "left").join(has_bom, "item_id", "left").crossJoin(F.broadcast(first_wh))
        .withColumn("warehouse_id", F.coalesce("warehouse_id", "_default_wh"))
        .join(whs, F.col("warehouse_id") == F.col("_wh"), "left")
        .join(codes, F.lower("code") == F.col("_lc"), "left")
    )
    outcome = (
        F.when(F.col("_made").isNull(), "refused:not_made").when(F.col("_bom").isNull(), "refused:no_bom")
        .when((F.col("qty").isNull()) | (F.col("qty") <= 0) | F.col("due_on").isNull(), "refused:invalid_value")
        .when(F.col("_wh").isNull(), "refused:unknown_warehouse").when(F.col("_taken").isNotNull(), "refused:code_exists")
        .otherwise("planned")
    )
    # A given code is planned once; numbers follow the highest one, given ones included.
    given = F.col("code").isNotNull()
    r = _once(r.withColumn("outcome", outcome), [F.coalesce(F.lower("code"), F.col("seq").cast("string")), given], ["seq"], "planned", "refused:code_exists")
    number = F.regexp_extract("code", r"^MO-([0-9]+)$", 1).try_cast("long")
    top = t.production_orders.select(number.alias("n")).unionByName(r.filter(given).select(number.alias("n"))).agg(F.coalesce(F.max("n"), F.lit(0)).alias("_top"))
    unnamed = r.filter((F.col("outcome") == "planned") & ~given).select("seq", F.lit(1).alias("one"), F.floor(F.col("seq") / 10_000).alias("part"))
    numbered = running_total(unnamed.withColumn("all", F.lit(1)), ["all"], ["part"], ["seq"], "one", "_n").select("seq", "_n")
    r = r.join(numbered, "seq", "left").crossJoin(F.broadcast(top)).withColumn(
        "code", F.coalesce("code", F.when(F.col("_n").isNotNull(), F.concat(F.lit("MO-"), (F.col("_top") + F.col("_n")).cast("string")))))
    stamp = _stamp(settings)
    runs = r.filter(F.col("outcome") == "planned").select(
        _new_id("production_orders", F.col("code")).alias("id"), "code", "item_id", "warehouse_id",
        F.col("qty").alias("planned_qty"), qty(F.lit(0)).alias("completed_qty"), F.lit("planned").alias("status"),
        "due_on", "for_order_id", F.create_map().cast("map<string,string>").alias("source_data"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    out = r.select("seq", "item_id", "code", "warehouse_id", "qty", "due_on", "outcome")
    return Posting(out, {"production_orders": t.production_orders.unionByName(runs)}, {"production_orders": runs})


def _split_key(event: Column, picks: Column, pick_no: Column) -> Column:
    """The event key of one pick: the event itself for a single pick, else event:n."""
    return F.when(picks == 1, event).otherwise(F.concat_ws(":", event, pick_no.cast("string")))
