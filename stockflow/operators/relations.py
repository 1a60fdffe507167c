"""Derived relations that the reports build on.

* :func:`component_needs` - what live production runs still need.
* :func:`stock_position` - on hand, blocked, committed and incoming stock.
* :func:`batch_stock` - stock per lot and warehouse.
* :func:`order_summary` - money figures per order and its last activity.
* :func:`customer_exposure` - what each customer owes and has on order.

All are lazy. Each aggregates its facts once before joining dimensions, so a
fan-out join never multiplies the large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numbers import money, percent_1dp, qty, zero
from stockflow.settings import Settings
from stockflow.sources.tables import Tables

LIVE_RUN = ("planned", "released")


def _today(settings: Settings):
    return F.lit(settings.today)


def component_needs(t: Tables) -> DataFrame:
    """Per planned or released run and BOM component: what is still needed.

    ``remaining`` = (planned - completed) x BOM quantity, rounded per row to
    3 places. Single level: components of components are not expanded.
    """
    runs = t.production_orders.filter(F.col("status").isin(*LIVE_RUN)).select(
        F.col("id").alias("production_order_id"), F.col("item_id").alias("parent_id"), "warehouse_id",
        "status", "due_on", (F.col("planned_qty") - F.col("completed_qty")).alias("open_qty"),
    )
    bom = t.bom_lines.select("parent_id", F.col("component_id").alias("item_id"), "quantity")
    return runs.join(bom, "parent_id").select(
        "production_order_id", "item_id", "warehouse_id", "status", "due_on",
        qty(F.col("open_qty") * F.col("quantity")).alias("remaining"),
    )


def blocked_batches(t: Tables, settings: Settings) -> DataFrame:
    """Lots whose stock is blocked: on hold, or expired before today.

    A lot is usable on its expiry date and a NULL expiry never expires.
    """
    return t.batches.filter(
        F.col("on_hold") | (F.col("expires_on") < _today(settings))
    ).select(F.col("id").alias("batch_id"), F.lit(True).alias("is_blocked"))


def _open_lines(t: Tables, kind: str) -> DataFrame:
    """Lines of open orders of one kind with their order's warehouse and due date."""
    orders = t.trade_orders.filter((F.col("kind") == kind) & (F.col("status") == "open")).select(
        F.col("id").alias("order_id"), "warehouse_id", "due_on", F.col("code").alias("order_code")
    )
    return t.order_lines.join(orders, "order_id")


def stock_balances(t: Tables) -> DataFrame:
    """Ledger balance per (item, warehouse, lot); lot is NULL for products without lots.

    Every stock figure starts from this one aggregate, so a plan that needs
    several of them deduplicates and scans the movement feed once (Spark
    reuses the identical exchange) and later joins meet pre-aggregated rows.
    """
    return t.balances


def stock_position(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Stock per product and warehouse.

    ``on_hand`` sums the ledger; ``blocked`` is the part in held or expired
    lots; ``committed`` is open sales plus released runs' component needs;
    ``incoming`` is open purchases plus released runs' unfinished output.
    Pairs with no ledger row and nothing committed or incoming are left out.

    The five contributions are unioned and summed in one aggregation, which
    Spark pre-aggregates map-side before the single shuffle on the key.
    """
    z = zero(24, 3)
    balances = stock_balances(t).join(blocked_batches(t, settings), "batch_id", "left")
    moves = balances.select(
        "item_id", "warehouse_id", F.col("balance").alias("on_hand"),
        F.when(F.col("is_blocked"), F.col("balance")).otherwise(0).cast("decimal(24,3)").alias("blocked"),
        z.alias("committed"), z.alias("incoming"), F.lit(True).alias("has_ledger"),
    )
    sales = _open_lines(t, "sales").select(
        "item_id", "warehouse_id", z.alias("on_hand"), z.alias("blocked"),
        (F.col("quantity") - F.col("completed")).cast("decimal(24,3)").alias("committed"),
        z.alias("incoming"), F.lit(False).alias("has_ledger"),
    )
    purchases = _open_lines(t, "purchase").select(
        "item_id", "warehouse_id", z.alias("on_hand"), z.alias("blocked"), z.alias("committed"),
        (F.col("quantity") - F.col("completed")).cast("decimal(24,3)").alias("incoming"),
        F.lit(False).alias("has_ledger"),
    )
    needs = component_needs(t).filter(F.col("status") == "released").select(
        "item_id", "warehouse_id", z.alias("on_hand"), z.alias("blocked"),
        F.col("remaining").cast("decimal(24,3)").alias("committed"), z.alias("incoming"),
        F.lit(False).alias("has_ledger"),
    )
    output = t.production_orders.filter(F.col("status") == "released").select(
        "item_id", "warehouse_id", z.alias("on_hand"), z.alias("blocked"), z.alias("committed"),
        (F.col("planned_qty") - F.col("completed_qty")).cast("decimal(24,3)").alias("incoming"),
        F.lit(False).alias("has_ledger"),
    )
    parts = moves.unionByName(sales).unionByName(purchases).unionByName(needs).unionByName(output)
    return (
        parts.groupBy("item_id", "warehouse_id")
        .agg(
            qty(F.sum("on_hand")).alias("on_hand"),
            qty(F.sum("blocked")).alias("blocked"),
            qty(F.sum("committed")).alias("committed"),
            qty(F.sum("incoming")).alias("incoming"),
            F.max("has_ledger").alias("has_ledger"),
        )
        .filter(F.col("has_ledger") | (F.col("committed") != 0) | (F.col("incoming") != 0))
        .drop("has_ledger")
    )


def lot_balances(t: Tables) -> DataFrame:
    """Ledger balance per (batch, warehouse) for movements that name a lot."""
    return (
        stock_balances(t).filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id", "warehouse_id").agg(qty(F.sum("balance")).alias("on_hand"))
    )


def batch_stock(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Stock per lot and warehouse with dates, days to expiry, hold state and origin.

    One row per (lot, warehouse) with at least one ledger row; ``on_hand`` may
    be zero or negative. ``days_left`` is NULL for a lot that never expires.
    """
    b = t.batches.select(
        F.col("id").alias("batch_id"), "item_id", "made_on", "expires_on", "on_hold", "hold_reason",
        "supplier_id", "supplier_lot", "production_order_id",
    )
    suppliers = t.partners.select(F.col("id").alias("supplier_id"), F.col("code").alias("supplier"))
    runs = t.production_orders.select(
        F.col("id").alias("production_order_id"), F.col("code").alias("production_order")
    )
    return (
        lot_balances(t)
        .join(b, "batch_id")
        .join(suppliers, "supplier_id", "left")
        .join(runs, "production_order_id", "left")
        .select(
            "batch_id", "warehouse_id", "item_id", "on_hand", "made_on", "expires_on",
            F.datediff(F.col("expires_on"), _today(settings)).alias("days_left"),
            "on_hold", "hold_reason", "supplier", "supplier_lot", "production_order",
        )
    )


def order_values(t: Tables) -> DataFrame:
    """Money sums per order over its lines, exact and unrounded."""
    lines = t.order_lines
    return lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_x"),
        F.sum(F.col("quantity") * F.col("unit_cost")).alias("total_cost_x"),
        F.sum((F.col("quantity") - F.col("completed")) * F.col("unit_price")).alias("remaining_x"),
        F.sum(F.col("completed") * F.col("unit_price")).alias("completed_x"),
        F.sum(F.col("completed") * (F.col("unit_price") - F.col("unit_cost"))).alias("completed_margin_x"),
        F.sum(F.col("quantity") * (F.col("unit_price") - F.col("unit_cost"))).alias("margin_x"),
    )


def order_money(t: Tables) -> DataFrame:
    """Per order: rounded totals and margin percentage; 0 for an order with no lines."""
    v = order_values(t)
    orders = t.trade_orders.select(F.col("id").alias("order_id"))
    z = zero(14, 2)
    return orders.join(v, "order_id", "left").select(
        "order_id",
        F.coalesce(money("total_x"), z).alias("total"),
        F.coalesce(money("total_cost_x"), z).alias("total_cost"),
        F.coalesce(money("remaining_x"), z).alias("remaining_value"),
        F.coalesce(money("completed_x"), z).alias("completed_value"),
        F.coalesce(money("completed_margin_x"), z).alias("completed_margin"),
        percent_1dp("margin_x", "total_x").alias("margin_pct"),
    )


def last_note_at(t: Tables) -> DataFrame:
    """Newest note time per record text, exactly as typed."""
    return t.activity.groupBy("record").agg(F.max("created_at").alias("last_note_at"))


def order_summary(t: Tables) -> DataFrame:
    """Per order: total, total cost, remaining, completed value and margin,
    margin percentage and the later of its update and its newest note."""
    orders = t.trade_orders.select(F.col("id").alias("order_id"), F.col("code").alias("record"), "updated_at")
    last = orders.join(last_note_at(t), "record", "left").select(
        "order_id", F.greatest("updated_at", "last_note_at").alias("last_activity")
    )
    return order_money(t).join(last, "order_id")


def some_orders(t: Tables, wanted: Column) -> Tables:
    """The tables with only the wanted orders and their lines, so that sums over
    lines start from the lines they need."""
    orders = t.trade_orders.filter(wanted)
    lines = t.order_lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return t.replace(trade_orders=orders, order_lines=lines)


def orders_with_parties(t: Tables) -> DataFrame:
    """Order headers with their partner's code and name and their warehouse's code."""
    partners = t.partners.select(
        F.col("id").alias("partner_id"), F.col("code").alias("partner_code"), F.col("name").alias("partner")
    )
    warehouses = t.warehouses.select(F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse"))
    return t.trade_orders.withColumnRenamed("id", "order_id").join(partners, "partner_id").join(warehouses, "warehouse_id")


def orders_with_money(t: Tables, wanted: Column) -> DataFrame:
    """The wanted orders with partner, warehouse and the figures of :func:`order_money`."""
    t = some_orders(t, wanted)
    return orders_with_parties(t).join(order_money(t), "order_id")


def orders_with_summary(t: Tables, wanted: Column) -> DataFrame:
    """The wanted orders with partner, warehouse and the figures of :func:`order_summary`."""
    t = some_orders(t, wanted)
    return orders_with_parties(t).join(order_summary(t), "order_id")


def customer_exposure(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Per customer, active or not: ledger balance owed, value of open and draft
    sales (rounded per order), and days since the oldest overdue invoice."""
    today = _today(settings)
    inv = t.invoices.groupBy("partner_id").agg(
        F.sum(F.col("total") - F.col("paid")).alias("outstanding_x"),
        F.max(
            F.when((F.col("paid") < F.col("total")) & (F.col("due_on") < today), F.datediff(today, F.col("due_on")))
        ).alias("overdue_x"),
    )
    sales = t.trade_orders.filter((F.col("kind") == "sales") & F.col("status").isin("open", "draft")).select(
        F.col("id").alias("order_id"), "partner_id"
    )
    open_orders = (
        sales.join(order_values(t).select("order_id", "remaining_x"), "order_id")
        .groupBy("partner_id")
        .agg(F.sum(money("remaining_x")).alias("open_x"))
    )
    customers = t.partners.filter(F.col("kind") == "customer").select(
        F.col("id").alias("partner_id"), "code", "name", "credit_limit"
    )
    return (
        customers.join(inv, "partner_id", "left")
        .join(open_orders, "partner_id", "left")
        .select(
            "partner_id", "code", "name", "credit_limit",
            F.coalesce(money("outstanding_x"), zero(14, 2)).alias("outstanding"),
            F.coalesce(money("open_x"), zero(14, 2)).alias("open_orders"),
            F.coalesce(F.col("overdue_x"), F.lit(0)).cast("int").alias("oldest_overdue_days"),
        )
    )
