"""Reports: one DataFrame per question a planner, buyer or bookkeeper asks.

Each report is a projection of the derived relations in
:mod:`stockflow.operators.relations`, ends with its report order, and takes
its day thresholds as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.numbers import money, percent_1dp, qty, zero
from stockflow.operators.relations import (
    LIVE_RUN,
    batch_stock,
    blocked_batches,
    component_needs,
    customer_exposure,
    last_note_at,
    orders_with_money,
    orders_with_summary,
    stock_balances,
    stock_position,
)
from stockflow.settings import Settings
from stockflow.sources.tables import Tables


def _names(df: DataFrame, alias: str, key: str = "id", value: str = "code") -> DataFrame:
    return df.select(F.col(key).alias(f"{alias}_id"), F.col(value).alias(alias))


def usable_stock(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Ledger stock per (item, warehouse): on hand, blocked and usable.

    The part of :func:`stock_position` that the planning reports compare
    needs against; it skips the order and run contributions.
    """
    balances = stock_balances(t).join(blocked_batches(t, settings), "batch_id", "left")
    return balances.groupBy("item_id", "warehouse_id").agg(
        qty(F.sum("balance")).alias("on_hand"),
        qty(F.coalesce(F.sum(F.when(F.col("is_blocked"), F.col("balance"))), F.lit(0))).alias("blocked"),
    ).withColumn("usable", qty(F.col("on_hand") - F.col("blocked")))


# --- master data -----------------------------------------------------------------


def warehouse_summary(t: Tables) -> DataFrame:
    """Warehouses with the number of distinct products that ever moved there."""
    held = (
        t.stock_moves.select("warehouse_id", "item_id").distinct()
        .groupBy("warehouse_id").agg(F.count("*").alias("n"))
    )
    return (
        t.warehouses.join(held, t.warehouses["id"] == held["warehouse_id"], "left")
        .select("code", "name", F.coalesce("n", F.lit(0)).cast("int").alias("items_held"))
        .orderBy("code")
    )


def customer_list(t: Tables) -> DataFrame:
    """Active customers with contact details, tax id, credit terms and security registration."""
    return (
        t.partners.filter((F.col("kind") == "customer") & F.col("active"))
        .select("id", "code", "name", "email", "phone", "address", "tax_id", "credit_limit", "terms_days", "ppsr_ref")
        .orderBy("code", "id")
    )


def supplier_list(t: Tables) -> DataFrame:
    """Active suppliers with email, phone, lead days and payment terms."""
    return (
        t.partners.filter((F.col("kind") == "supplier") & F.col("active"))
        .select("id", "code", "name", "email", "phone", "lead_days", "terms_days")
        .orderBy("code", "id")
    )


def product_catalog(t: Tables) -> DataFrame:
    """The product master with the preferred supplier's name."""
    suppliers = _names(t.partners, "supplier", value="name")
    return (
        t.products.join(suppliers, "supplier_id", "left")
        .select(
            "id", "code", "name", "uom", "kind", "batch_managed", "shelf_life_days", "unit_cost", "unit_price",
            "reorder_point", "order_multiple", "supplier", "last_counted_on",
        )
        .orderBy("code", "id")
    )


def bom_costs(t: Tables) -> DataFrame:
    """Each BOM edge with the component's cost per unit of the parent (no roll-up)."""
    parent = t.products.select(F.col("id").alias("parent_id"), F.col("code").alias("product"), "name")
    comp = t.products.select(
        F.col("id").alias("component_id"), F.col("code").alias("component"),
        F.col("name").alias("component_name"), "uom", "unit_cost",
    )
    return (
        t.bom_lines.join(parent, "parent_id").join(comp, "component_id")
        .select(
            "parent_id", "component_id", "product", "name", "component", "component_name", "quantity", "uom",
            (F.col("quantity") * F.col("unit_cost")).cast("decimal(14,4)").alias("cost_per_unit"),
        )
        .orderBy("product", "component")
    )


# --- order lists -----------------------------------------------------------------


def quote_list(t: Tables) -> DataFrame:
    """All quotes with partner, status, dates, total, margin and last activity date."""
    return (
        orders_with_summary(t, F.col("kind") == "quote")
        .select(
            "code", "partner", "status", "due_on", "valid_until", "total", "margin_pct",
            F.to_date("last_activity").alias("last_activity"),
        )
        .orderBy(F.asc_nulls_last("status"), F.asc_nulls_last("valid_until"), "code")
    )


def sales_order_list(t: Tables) -> DataFrame:
    """All sales orders with warehouse, status, approval, total, remaining value and margin."""
    return (
        orders_with_money(t, F.col("kind") == "sales")
        .select(
            "code", "partner", "warehouse", "status", "approval", "due_on", "reference", "total",
            "remaining_value", "margin_pct",
        )
        .orderBy("due_on", "code")
    )


def purchase_order_list(t: Tables) -> DataFrame:
    """All purchase orders with supplier, warehouse, status, total and remaining value."""
    return (
        orders_with_money(t, F.col("kind") == "purchase")
        .select(
            "code", F.col("partner").alias("supplier"), "warehouse", "status", "due_on", "reference", "total",
            "remaining_value",
        )
        .orderBy("due_on", "code")
    )


def production_order_list(t: Tables) -> DataFrame:
    """Production runs with product, warehouse, quantities and linked order, released first."""
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"), "name")
    wh = _names(t.warehouses, "warehouse")
    orders = _names(t.trade_orders, "for_order")
    rank = F.when(F.col("status") == "released", 1).when(F.col("status") == "planned", 2).otherwise(3)
    return (
        t.production_orders.join(items, "item_id").join(wh, "warehouse_id")
        .join(orders, "for_order_id", "left")
        .select(
            "code", "item", "name", "warehouse", "status", "due_on", "planned_qty", "completed_qty",
            qty(F.col("planned_qty") - F.col("completed_qty")).alias("remaining"), "for_order",
            rank.cast("int").alias("rank"),
        )
        .orderBy("rank", "due_on", "code")
    )


# --- stock -----------------------------------------------------------------------


def stock_report(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Stock per product and warehouse with available = on hand - blocked - committed."""
    items = t.products.select(F.col("id").alias("item_id"), "code", "name", "uom")
    wh = _names(t.warehouses, "warehouse")
    return (
        stock_position(t, settings)
        .filter((F.col("on_hand") != 0) | (F.col("committed") != 0) | (F.col("incoming") != 0))
        .join(items, "item_id").join(wh, "warehouse_id")
        .select(
            "item_id", "warehouse_id", "code", "name", "warehouse", "uom", "on_hand", "blocked", "committed",
            qty(F.col("on_hand") - F.col("blocked") - F.col("committed")).alias("available"), "incoming",
        )
        .orderBy("code", "warehouse")
    )


def _lot_view(t: Tables, settings: Settings) -> DataFrame:
    """:func:`batch_stock` with lot, product and warehouse codes."""
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("code").alias("batch"))
    items = _names(t.products, "item")
    wh = _names(t.warehouses, "warehouse")
    return (
        batch_stock(t, settings).join(lots, "batch_id").join(items, "item_id")
        .join(wh, "warehouse_id")
    )


def batch_report(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Lots with nonzero stock per warehouse, with expiry, hold and origin."""
    return (
        _lot_view(t, settings).filter(F.col("on_hand") != 0)
        .select(
            "batch_id", "warehouse_id", "batch", "item", "warehouse", "made_on", "expires_on", "days_left",
            "on_hand", "on_hold", "supplier", "supplier_lot", "production_order",
        )
        .orderBy("item", F.asc_nulls_last("expires_on"), "batch", "warehouse")
    )


def expiring_stock(t: Tables, settings: Settings = Settings(), days: int = 30) -> DataFrame:
    """Lots with positive stock that expire within ``days`` or already have."""
    horizon = F.date_add(F.lit(settings.today), days)
    return (
        _lot_view(t, settings)
        .filter((F.col("on_hand") > 0) & (F.col("expires_on") <= horizon))
        .select(
            "batch_id", "warehouse_id", "batch", "item", "warehouse", "expires_on", "days_left", "on_hand",
            F.when(F.col("days_left") < 0, "expired: hold and dispose").otherwise("sell or use first").alias("action"),
        )
        .orderBy("expires_on", "batch", "warehouse")
    )


def count_due(t: Tables, settings: Settings = Settings(), days: int = 90) -> DataFrame:
    """Products in stock never counted, or not counted within ``days``."""
    today = F.lit(settings.today)
    totals = stock_balances(t).groupBy("item_id").agg(qty(F.sum("balance")).alias("on_hand"))
    items = t.products.select(F.col("id").alias("item_id"), "code", "name", "last_counted_on")
    return (
        items.join(totals.filter(F.col("on_hand") > 0), "item_id")
        .filter(F.col("last_counted_on").isNull() | (F.col("last_counted_on") < F.date_sub(today, days)))
        .select(
            "item_id", "code", "name", "on_hand", "last_counted_on",
            F.coalesce(F.datediff(today, "last_counted_on").cast("string"), F.lit("never")).alias("days_since"),
        )
        .orderBy(F.asc_nulls_first("last_counted_on"), "code")
    )


def movement_log(t: Tables) -> DataFrame:
    """The stock ledger with product, warehouse and lot codes, in time order."""
    return (
        t.ledger.join(_names(t.products, "item"), "item_id")
        .join(_names(t.warehouses, "warehouse"), "warehouse_id")
        .join(_names(t.batches, "batch"), "batch_id", "left")
        .select("item", "warehouse", "batch", "kind", "quantity", "reason", "event_key", "created_at")
        .orderBy("created_at", "event_key")
    )


def stock_month_ends(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Stock, usage and stock value per product and warehouse at every month end.

    Movements count in the UTC month in which they happened, however late they
    arrived. Months run from the first movement of a product at a warehouse to
    the last complete one; months without movements repeat the stock. Only
    monthly sums are put in order: each covers the months up to the next one.
    """
    this_month = F.trunc(F.lit(settings.today), "month")
    month = F.trunc(F.col("created_at").cast("date"), "month")
    used = F.when(F.col("kind").isin("issue", "delivery"), -F.col("quantity"))
    sums = t.ledger.withColumn("month", month).filter(F.col("month") < this_month).groupBy("item_id", "warehouse_id", "month").agg(
        F.sum("quantity").alias("change"), F.sum(used).alias("used"))
    in_order = Window.partitionBy("item_id", "warehouse_id").orderBy("month")
    stock = sums.withColumn("on_hand", F.sum("change").over(in_order)).withColumn("next", F.coalesce(F.lead("month").over(in_order), this_month))
    months = stock.withColumn("at", F.explode(F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))))
    costs = t.products.select(F.col("id").alias("item_id"), "unit_cost")
    return months.join(costs, "item_id", "left").select(
        "item_id", "warehouse_id", F.last_day("at").alias("month_end"), F.col("on_hand").cast("decimal(18,3)").alias("on_hand"),
        F.when(F.col("at") == F.col("month"), F.coalesce("used", zero())).otherwise(zero()).cast("decimal(18,3)").alias("used"),
        (F.col("on_hand").cast("decimal(18,3)") * F.col("unit_cost")).cast("decimal(18,2)").alias("value"))


def audit_log(audit: DataFrame) -> DataFrame:
    """The change history ``audit[id?, action, record_id, detail, created_at]`` in time order."""
    order = ["created_at", "id"] if "id" in audit.columns else ["created_at", "record_id"]
    return audit.select("action", "record_id", "detail", "created_at", *(["id"] if "id" in audit.columns else [])).orderBy(*order)


def activity_log(t: Tables) -> DataFrame:
    """All notes with the record they refer to, as typed, in time order."""
    return t.activity.select("id", "record", "note", "created_at").orderBy("created_at", "id")


# --- planning --------------------------------------------------------------------


def supply_and_demand(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """(item_id, available, incoming, demand, need) over all warehouses, for products
    that have any: usable stock; open purchases and live runs; open sales and the
    components of live runs; and the earliest due date of that demand. All rows
    meet in one aggregation by item.
    """
    z = zero(24, 3)
    null_date = F.lit(None).cast("date")

    def part(df, available=z, incoming=z, demand=z, need=null_date):
        return df.select(
            "item_id", available.cast("decimal(24,3)").alias("available"),
            incoming.cast("decimal(24,3)").alias("incoming"), demand.cast("decimal(24,3)").alias("demand"),
            need.alias("need"),
        )

    balances = stock_balances(t).join(blocked_batches(t, settings), "batch_id", "left")
    stock = part(balances.filter(F.col("is_blocked").isNull()), available=F.col("balance"))
    open_orders = t.trade_orders.filter(F.col("status") == "open").select(
        F.col("id").alias("order_id"), "kind", "due_on"
    )
    lines = t.order_lines.join(
        open_orders.filter(F.col("kind").isin("sales", "purchase")), "order_id"
    ).withColumn("open_qty", F.col("quantity") - F.col("completed"))
    purchases = part(lines.filter(F.col("kind") == "purchase"), incoming=F.col("open_qty"))
    sales = part(lines.filter(F.col("kind") == "sales"), demand=F.col("open_qty"), need=F.col("due_on"))
    runs = part(
        t.production_orders.filter(F.col("status").isin(*LIVE_RUN)),
        incoming=F.col("planned_qty") - F.col("completed_qty"),
    )
    needs = part(component_needs(t), demand=F.col("remaining"), need=F.col("due_on"))
    return (
        stock.unionByName(purchases).unionByName(sales).unionByName(runs).unionByName(needs)
        .groupBy("item_id")
        .agg(
            F.sum("available").alias("available"), F.sum("incoming").alias("incoming"),
            F.sum("demand").alias("demand"), F.min("need").alias("need"),
        )
    )


def replenishment_plan(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """What to buy or make, how much and by when.

    Per product over all warehouses: usable stock plus incoming supply
    (open purchases, planned and released runs) minus demand (open sales,
    component needs of live runs). Products projected below their reorder
    point get a suggestion rounded up to the order multiple, a need-by date
    (earliest demand, else today) and an order-by date (need-by minus the
    make or supplier lead time). Planning is single level and not time
    phased.
    """
    today = F.lit(settings.today)
    z = zero(24, 3)
    totals = supply_and_demand(t, settings)
    suppliers = t.partners.select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier"), "lead_days"
    )
    items = t.products.select(
        F.col("id").alias("item_id"), "code", "kind", "reorder_point", "order_multiple", "make_days", "supplier_id"
    )
    plan = (
        items.join(totals, "item_id", "left").join(suppliers, "supplier_id", "left")
        .select(
            "item_id", "code", "kind", "reorder_point", "order_multiple", "supplier",
            qty(F.coalesce("available", z)).alias("available"),
            qty(F.coalesce("incoming", z)).alias("incoming"),
            qty(F.coalesce("demand", z)).alias("demand"),
            F.coalesce("need", today).alias("need_by"),
            F.when(F.col("kind") == "made", F.col("make_days")).otherwise(F.coalesce("lead_days", F.lit(0))).alias("lead"),
        )
        .withColumn("projected", qty(F.col("available") + F.col("incoming") - F.col("demand")))
        .filter(F.col("projected") < F.col("reorder_point"))
    )
    # ceil(gap / multiple) on integers of thousandths, so the quotient is exact.
    gap = ((F.col("reorder_point") - F.col("projected")) * 1000).cast("decimal(38,0)")
    step = (F.col("order_multiple") * 1000).cast("decimal(38,0)")
    top = (gap + step - 1).cast("decimal(38,0)")
    units = ((top - F.pmod(top, step)) / step).cast("decimal(38,0)")
    order_by = F.date_sub("need_by", F.col("lead"))
    return (
        plan.select(
            "code",
            F.when(F.col("kind") == "made", "make").otherwise("buy").alias("action"),
            "available", "incoming", "demand", "projected", "reorder_point",
            qty(units * F.col("order_multiple")).alias("suggested"),
            F.coalesce("supplier", F.lit("(made here)")).alias("source"),
            "need_by", order_by.alias("order_by"),
            F.when(order_by < today, "late").when(order_by == today, "today").otherwise("on time").alias("timing"),
            "item_id",
        )
        .orderBy("order_by", "code")
    )


def can_make(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Per component need of a live run: usable stock in the run's warehouse and the shortfall.

    Each row is compared with the full usable stock; runs are not netted.
    """
    usable = usable_stock(t, settings).select(F.col("item_id"), "warehouse_id", "usable")
    runs = _names(t.production_orders, "production_order")
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("component"), "uom")
    z = zero(14, 3)
    return (
        component_needs(t).join(usable, ["item_id", "warehouse_id"], "left")
        .join(runs, "production_order_id").join(items, "item_id")
        .select(
            "production_order_id", "item_id", "production_order", "status", "due_on", "component", "uom",
            F.col("remaining").alias("needed"),
            F.coalesce("usable", z).alias("available"),
            qty(F.greatest(F.col("remaining") - F.coalesce("usable", z), z)).alias("short"),
        )
        .orderBy("due_on", "production_order", "component")
    )


def ship_plan(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Unfinished lines of open sales orders with usable stock at the order's
    warehouse, shortfall and lateness. Lines are not netted against each other."""
    today = F.lit(settings.today)
    orders = t.trade_orders.filter((F.col("kind") == "sales") & (F.col("status") == "open")).select(
        F.col("id").alias("order_id"), "code", "partner_id", "warehouse_id", "due_on"
    )
    usable = usable_stock(t, settings).select("item_id", "warehouse_id", "usable")
    z = zero(14, 3)
    remaining = qty(F.col("quantity") - F.col("completed"))
    return (
        t.order_lines.filter(F.col("completed") < F.col("quantity"))
        .join(orders, "order_id")
        .join(usable, ["item_id", "warehouse_id"], "left")
        .join(_names(t.partners, "partner", value="name"), "partner_id")
        .join(_names(t.warehouses, "warehouse"), "warehouse_id")
        .join(_names(t.products, "item"), "item_id")
        .select(
            F.col("id").alias("line_id"), "code", "partner", "due_on", "warehouse", "item", "line_no",
            remaining.alias("remaining"),
            F.coalesce("usable", z).alias("available"),
            qty(F.greatest(remaining - F.coalesce("usable", z), z)).alias("short"),
            F.when(F.col("due_on") < today, "late").otherwise("due").alias("timing"),
        )
        .orderBy("due_on", "code", "line_no")
    )


# --- follow-up -------------------------------------------------------------------


def supplier_chase(t: Tables, settings: Settings = Settings(), days: int = 7) -> DataFrame:
    """Open purchase orders due within ``days`` or overdue, with days late."""
    today = F.lit(settings.today)
    return (
        orders_with_money(t, (F.col("kind") == "purchase") & (F.col("status") == "open") & (F.col("due_on") <= F.date_add(today, days)))
        .select(
            "code", F.col("partner").alias("supplier"), "warehouse", "due_on", "remaining_value",
            F.greatest(F.datediff(today, "due_on"), F.lit(0)).alias("days_late"),
        )
        .orderBy("due_on", "code")
    )


def _orders_with_activity(t: Tables) -> DataFrame:
    """Order headers with the time of their last activity (no money figures, so
    the order lines are not read)."""
    orders = t.trade_orders.withColumnRenamed("id", "order_id")
    return orders.join(last_note_at(t), orders["code"] == F.col("record"), "left").select(
        *[orders[c] for c in orders.columns], F.greatest(orders["updated_at"], F.col("last_note_at")).alias("last_activity")
    )


def _follow_up_quotes(t: Tables, settings: Settings, quiet: int, days: int, money: bool = True) -> DataFrame:
    today = F.lit(settings.today)
    quiet_since = F.lit(settings.as_of - dt.timedelta(days=quiet))
    open_quotes = (F.col("kind") == "quote") & (F.col("status") == "open")
    source = orders_with_summary(t, open_quotes) if money else _orders_with_activity(t).filter(open_quotes)
    return source.filter((F.col("last_activity") < quiet_since) | (F.col("valid_until") <= F.date_add(today, days)))


def quote_follow_up(t: Tables, settings: Settings = Settings(), quiet: int = 5, days: int = 7) -> DataFrame:
    """Open quotes quiet for over ``quiet`` days or expiring within ``days``."""
    today = F.lit(settings.today)
    return (
        _follow_up_quotes(t, settings, quiet, days)
        .select(
            "code", "partner", "valid_until", "total",
            F.datediff(today, F.to_date("last_activity")).alias("days_quiet"),
            F.when(F.col("valid_until") < today, "expired")
            .when(F.col("valid_until") <= F.date_add(today, days), "expires this week")
            .otherwise("quiet").alias("why"),
        )
        .orderBy(F.asc_nulls_last("valid_until"), "code")
    )


def approval_queue(t: Tables) -> DataFrame:
    """Orders waiting for approval, whatever their status."""
    return (
        orders_with_money(t, F.col("approval") == "pending")
        .select("code", "partner", "total", "margin_pct", "approval_note", "due_on")
        .orderBy("due_on", "code")
    )


def credit_check(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Customers whose balance plus open and draft sales exceed their limit."""
    return (
        customer_exposure(t, settings)
        .filter(F.col("outstanding") + F.col("open_orders") > F.col("credit_limit"))
        .select(
            "partner_id", "code", "name", "credit_limit", "outstanding", "open_orders",
            money(F.col("outstanding") + F.col("open_orders") - F.col("credit_limit")).alias("over_by"),
            "oldest_overdue_days",
        )
        .orderBy(F.desc("over_by"), "code")
    )


def _unpaid(t: Tables, kind: str, alias: str) -> DataFrame:
    return (
        t.invoices.filter((F.col("kind") == kind) & (F.col("paid") < F.col("total")))
        .join(_names(t.partners, alias, value="name"), F.col("partner_id") == F.col(f"{alias}_id"))
        .withColumn("outstanding", money(F.col("total") - F.col("paid")))
    )


def age_bucket(days_overdue) -> F.Column:
    """'current' when not yet due, then 1-30, 31-60 and 60+ days overdue."""
    return (
        F.when(days_overdue <= 0, "current").when(days_overdue <= 30, "1-30")
        .when(days_overdue <= 60, "31-60").otherwise("60+")
    )


def receivables_ageing(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Unpaid receivables with the amount outstanding and an ageing bucket."""
    overdue = F.datediff(F.lit(settings.today), "due_on")
    return (
        _unpaid(t, "receivable", "customer")
        .select(
            "code", "customer", "issued_on", "due_on", "total", "paid", "outstanding",
            age_bucket(overdue).alias("age"), "ledger_ref",
        )
        .orderBy("due_on", "code")
    )


def payables_report(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Unpaid supplier bills with the amount outstanding and days overdue."""
    return (
        _unpaid(t, "payable", "supplier")
        .select(
            "code", "supplier", "issued_on", "due_on", "total", "paid", "outstanding",
            F.greatest(F.datediff(F.lit(settings.today), "due_on"), F.lit(0)).alias("days_overdue"), "ledger_ref",
        )
        .orderBy("due_on", "code")
    )


def customer_margins(t: Tables) -> DataFrame:
    """Sales margin by customer name (namesakes merge), drafts included, cancelled excluded."""
    sales = orders_with_money(t, (F.col("kind") == "sales") & (F.col("status") != "cancelled"))
    return (
        sales.groupBy(F.col("partner").alias("customer"))
        .agg(
            F.count("*").cast("int").alias("orders"),
            money(F.sum("completed_value")).alias("shipped_value"),
            money(F.sum("completed_margin")).alias("shipped_margin"),
            money(F.sum("remaining_value")).alias("open_value"),
        )
        .select(
            "customer", "orders", "shipped_value", "shipped_margin",
            percent_1dp("shipped_margin", "shipped_value").alias("margin_pct"), "open_value",
        )
        .orderBy(F.desc("shipped_margin"), "customer")
    )


def attention_list(t: Tables, settings: Settings = Settings(), quiet: int = 7, quote_quiet: int = 5,
                   quote_days: int = 7, expiry_days: int = 30) -> DataFrame:
    """Everything needing attention today, as (record, code, reason).

    Five branches: open or draft orders that are overdue, pending approval
    or quiet; quotes to chase; live runs past due or short of components;
    lots with stock that are held or near expiry; overdue receivables.
    Reasons of one row are joined with '; '.
    """
    today = F.lit(settings.today)
    orders = _orders_with_activity(t)
    quiet_since = F.lit(settings.as_of - dt.timedelta(days=quiet))
    o_overdue = F.col("due_on") < today
    o_pending = F.col("approval") == "pending"
    o_quiet = F.col("last_activity") < quiet_since
    order_rows = orders.filter(
        F.col("kind").isin("sales", "purchase") & F.col("status").isin("open", "draft") & (o_overdue | o_pending | o_quiet)
    ).select(
        F.lit("order").alias("record"), "code",
        F.concat_ws(
            "; ", F.when(o_overdue, "overdue"),
            F.when(o_pending, F.concat(F.lit("waiting for approval: "), F.col("approval_note"))),
            F.when(o_quiet, F.lit(f"quiet over {quiet} days")),
        ).alias("reason"),
    )
    quote_rows = _follow_up_quotes(t, settings, quote_quiet, quote_days, money=False).select(
        F.lit("quote").alias("record"), "code",
        F.when(F.col("valid_until") < today, "expired, still open")
        .when(
            F.col("valid_until") <= F.date_add(today, quote_days),
            F.concat(F.lit("expires "), F.date_format("valid_until", "yyyy-MM-dd"), F.lit(", no reply")),
        )
        .otherwise(F.lit(f"quiet over {quote_quiet} days")).alias("reason"),
    )
    short_runs = (
        can_make(t, settings).filter(F.col("needed") > F.col("available"))
        .select("production_order_id").distinct().withColumn("is_short", F.lit(True))
    )
    runs = t.production_orders.filter(F.col("status").isin(*LIVE_RUN)).join(
        short_runs, F.col("id") == F.col("production_order_id"), "left"
    )
    r_late = F.col("due_on") < today
    r_short = F.coalesce(F.col("is_short"), F.lit(False))
    run_rows = runs.filter(r_late | r_short).select(
        F.lit("production").alias("record"), "code",
        F.concat_ws("; ", F.when(r_late, "past due"), F.when(r_short, "short of components")).alias("reason"),
    )
    lots = _lot_view(t, settings).filter(
        (F.col("on_hand") > 0) & (F.col("on_hold") | (F.col("days_left") <= expiry_days))
    )
    lot_rows = lots.select(
        F.lit("batch").alias("record"),
        F.concat_ws(" ", "batch", "item", "warehouse").alias("code"),
        F.concat_ws(
            "; ", F.when(F.col("on_hold"), F.concat(F.lit("on hold: "), F.col("hold_reason"))),
            F.when(F.col("days_left") < 0, "expired with stock").when(
                F.col("days_left") <= expiry_days,
                F.concat(F.lit("expires in "), F.col("days_left").cast("string"), F.lit(" days")),
            ),
        ).alias("reason"),
    )
    invoice_rows = t.invoices.filter(
        (F.col("kind") == "receivable") & (F.col("paid") < F.col("total")) & (F.col("due_on") < today)
    ).select(
        F.lit("invoice").alias("record"), "code",
        F.concat(F.lit("overdue "), F.datediff(today, "due_on").cast("string"), F.lit(" days")).alias("reason"),
    )
    return (
        order_rows.unionByName(quote_rows).unionByName(run_rows).unionByName(lot_rows).unionByName(invoice_rows)
        .orderBy("record", "code", "reason")
    )
