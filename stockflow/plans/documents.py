"""Nested documents: one row per record with its sections as sorted arrays.

A section is built as ``groupBy(key).agg(sort_array(collect_list(struct)))``
over already-aggregated rows and left-joined to the header, with an empty
array where a record has nothing. Sections are sorted by placing the sort
keys first in the struct and projecting them away afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numbers import money, qty, zero
from stockflow.operators.relations import (
    batch_stock,
    order_money,
    orders_with_money,
    stock_position,
)
from stockflow.operators.reports import age_bucket, can_make
from stockflow.settings import Settings
from stockflow.sources.tables import Tables


def nest(rows: DataFrame, key: list[str], sort: list[Column], fields: list[Column], name: str) -> DataFrame:
    """Collect ``fields`` per ``key`` into an array sorted by ``sort``."""
    sort_names = [f"_k{i}" for i in range(len(sort))]
    packed = rows.select(
        *key, F.struct(*[s.alias(n) for s, n in zip(sort, sort_names)], F.struct(*fields).alias("_v")).alias("_e")
    )
    return packed.groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list("_e")), lambda e: e["_v"]).alias(name)
    )


def empty_array(df: DataFrame, name: str) -> Column:
    """``name`` with NULL (a record with nothing in the section) as an empty array."""
    return F.coalesce(F.col(name), F.array().cast(df.schema[name].dataType)).alias(name)


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def deliveries_by_order_lot(t: Tables) -> DataFrame:
    """Delivered quantity per (order, lot), positive."""
    lines = t.order_lines.select(F.col("id").alias("line_id"), "order_id")
    return (
        t.ledger.filter((F.col("kind") == "delivery") & F.col("batch_id").isNotNull())
        .join(lines, "line_id")
        .groupBy("order_id", "batch_id")
        .agg(qty(-F.sum("quantity")).alias("quantity"))
    )


def order_detail(t: Tables) -> DataFrame:
    """One nested record per order: header figures, lines, deliveries per lot and notes."""
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"))
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("code").alias("batch"), F.col("item_id"))
    lines = nest(
        t.order_lines.join(items, "item_id"), ["order_id"], [F.col("line_no")],
        [F.col("line_no"), F.col("item"), F.col("quantity"), F.col("completed"), F.col("unit_price")], "lines",
    )
    delivered = nest(
        deliveries_by_order_lot(t).join(lots, "batch_id").join(items, "item_id"), ["order_id"],
        [F.col("item"), F.col("batch")], [F.col("item"), F.col("batch"), F.col("quantity")], "deliveries",
    )
    orders = t.trade_orders.select(F.col("id").alias("order_id"), F.col("code").alias("record"))
    notes = nest(
        t.activity.join(orders, "record"), ["order_id"], [F.col("created_at"), F.col("note")],
        [F.col("created_at"), F.col("note")], "notes",
    )
    partners = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner"))
    head = (
        t.trade_orders.select(F.col("id").alias("order_id"), "code", "kind", "status", "partner_id")
        .join(partners, "partner_id")
        .join(order_money(t).select("order_id", "total", "margin_pct"), "order_id")
    )
    out = head.join(lines, "order_id", "left").join(delivered, "order_id", "left").join(notes, "order_id", "left")
    return out.select(
        "order_id", "code", "kind", "status", "partner", "total", "margin_pct",
        empty_array(out, "lines"), empty_array(out, "deliveries"), empty_array(out, "notes"),
    )


def item_detail(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """One nested record per product: stock in every warehouse (zeros included),
    lots with stock, components and where it is used."""
    wh = t.warehouses.select(F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse"))
    z = zero(14, 3)
    # Sparse positions per product, then every warehouse filled in from the
    # sorted warehouse list (one row, attached to every product).
    held = nest(
        stock_position(t, settings).join(wh, "warehouse_id"), ["item_id"], [F.col("warehouse")],
        [F.col("warehouse"), "on_hand", "blocked", "committed", "incoming"], "_held",
    )
    all_wh = wh.agg(F.sort_array(F.collect_list("warehouse")).alias("_all"))

    def cell(w):
        hit = F.filter(F.coalesce(F.col("_held"), F.array().cast(held.schema["_held"].dataType)), lambda s: s["warehouse"] == w)
        return F.when(F.size(hit) > 0, hit[0]).otherwise(
            F.struct(w.alias("warehouse"), z.alias("on_hand"), z.alias("blocked"), z.alias("committed"), z.alias("incoming"))
        )

    stock = (
        t.products.select(F.col("id").alias("item_id")).join(held, "item_id", "left")
        .join(F.broadcast(all_wh), how="cross")
        .select("item_id", F.transform("_all", cell).alias("stock"))
    )
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("code").alias("batch"))
    lot_rows = batch_stock(t, settings).filter(F.col("on_hand") != 0).join(lots, "batch_id").join(wh, "warehouse_id")
    batches = nest(
        lot_rows, ["item_id"], [*_nulls_last(F.col("expires_on")), F.col("batch"), F.col("warehouse")],
        [F.col("batch"), F.col("warehouse"), F.col("on_hand"), F.col("expires_on")], "batches",
    )
    codes = t.products.select(F.col("id").alias("other_id"), F.col("code").alias("other"))
    components = nest(
        t.bom_lines.join(codes, F.col("component_id") == F.col("other_id")).withColumnRenamed("parent_id", "item_id"),
        ["item_id"], [F.col("other"), F.col("quantity")],
        [F.col("other").alias("code"), F.col("quantity")], "components",
    )
    where_used = nest(
        t.bom_lines.join(codes, F.col("parent_id") == F.col("other_id")).withColumnRenamed("component_id", "item_id"),
        ["item_id"], [F.col("other"), F.col("quantity")],
        [F.col("other").alias("code"), F.col("quantity")], "where_used",
    )
    out = (
        t.products.select(F.col("id").alias("item_id"), "code", "name")
        .join(stock, "item_id", "left").join(batches, "item_id", "left")
        .join(components, "item_id", "left").join(where_used, "item_id", "left")
    )
    return out.select(
        "item_id", "code", "name", empty_array(out, "stock"), empty_array(out, "batches"),
        empty_array(out, "components"), empty_array(out, "where_used"),
    )


def order_documents(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Printable sales confirmations and purchase orders (not cancelled) and
    quotes (draft or open) with priced lines and, for sales, shipped lots.

    Line amounts are rounded one by one, so they may differ from the
    subtotal by cents.
    """
    wanted = (
        (F.col("kind").isin("sales", "purchase") & (F.col("status") != "cancelled"))
        | ((F.col("kind") == "quote") & F.col("status").isin("draft", "open"))
    )
    orders = t.trade_orders.filter(wanted).select(F.col("id").alias("order_id"), "code", "kind", "due_on", "partner_id")
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"), "name")
    lines = nest(
        t.order_lines.join(orders.select("order_id"), "order_id", "left_semi").join(items, "item_id"),
        ["order_id"], [F.col("line_no")],
        [F.col("line_no"), F.col("item"), F.col("name"), F.col("quantity"), F.col("unit_price"),
         money(F.col("quantity") * F.col("unit_price")).alias("line_amount")],
        "lines",
    )
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("code").alias("batch"), "expires_on")
    sales = orders.filter(F.col("kind") == "sales").select("order_id")
    shipped = nest(
        deliveries_by_order_lot(t).join(sales, "order_id", "left_semi").join(lots, "batch_id"),
        ["order_id"], [F.col("batch")], [F.col("batch"), F.col("expires_on"), F.col("quantity")], "shipped",
    )
    partners = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner"))
    out = (
        orders.join(partners, "partner_id")
        .join(order_money(t).select("order_id", F.col("total").alias("subtotal")), "order_id")
        .join(lines, "order_id", "left").join(shipped, "order_id", "left")
    )
    return out.select(
        "order_id", "code", "kind", "partner", "due_on", F.lit(settings.currency).alias("currency"), "subtotal",
        empty_array(out, "lines"), empty_array(out, "shipped"),
    )


def production_sheets(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Per live run: header, components with shortages, and usable lots of
    each component in the run's warehouse by expiry."""
    runs = t.production_orders.filter(F.col("status").isin("planned", "released"))
    needs = can_make(t, settings)
    components = nest(
        needs, ["production_order_id"], [F.col("component")],
        [F.col("component"), F.col("needed"), F.col("available"), F.col("short")], "components",
    )
    lots = t.batches.filter(
        ~F.col("on_hold") & (F.col("expires_on").isNull() | (F.col("expires_on") >= F.lit(settings.today)))
    ).select(F.col("id").alias("batch_id"), F.col("code").alias("batch"))
    usable = batch_stock(t, settings).filter(F.col("on_hand") > 0).join(lots, "batch_id").select(
        "item_id", "warehouse_id", "batch", "on_hand", "expires_on"
    )
    run_needs = needs.select("production_order_id", "item_id", "component").join(
        runs.select(F.col("id").alias("production_order_id"), "warehouse_id"), "production_order_id"
    )
    lot_rows = nest(
        run_needs.join(usable, ["item_id", "warehouse_id"]), ["production_order_id"],
        [F.col("component"), *_nulls_last(F.col("expires_on")), F.col("batch")],
        [F.col("component"), F.col("batch"), F.col("on_hand"), F.col("expires_on")], "lots",
    )
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"))
    wh = t.warehouses.select(F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse"))
    out = (
        runs.select(F.col("id").alias("production_order_id"), "code", "item_id", "warehouse_id", "due_on",
                    qty(F.col("planned_qty") - F.col("completed_qty")).alias("remaining"))
        .join(items, "item_id").join(wh, "warehouse_id")
        .join(components, "production_order_id", "left").join(lot_rows, "production_order_id", "left")
    )
    return out.select(
        "production_order_id", "code", "item", "warehouse", "due_on", "remaining",
        empty_array(out, "components"), empty_array(out, "lots"),
    )


def customer_statements(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Statement per customer with unpaid receivables: balance, terms and open
    invoices with days overdue. Selected by partner id, so namesakes are apart."""
    today = F.lit(settings.today)
    unpaid = t.invoices.filter((F.col("kind") == "receivable") & (F.col("paid") < F.col("total"))).select(
        "partner_id", "code", "issued_on", "due_on", money(F.col("total") - F.col("paid")).alias("outstanding"),
        F.greatest(F.datediff(today, "due_on"), F.lit(0)).alias("days_overdue"),
    )
    invoices = nest(
        unpaid, ["partner_id"], [F.col("due_on"), F.col("code")],
        [F.col("code"), F.col("issued_on"), F.col("due_on"), F.col("outstanding"), F.col("days_overdue")], "invoices",
    )
    balance = unpaid.groupBy("partner_id").agg(money(F.sum("outstanding")).alias("balance"))
    return (
        t.partners.select(F.col("id").alias("partner_id"), "code", "name", "terms_days")
        .join(balance, "partner_id").join(invoices, "partner_id")
        .select(
            "partner_id", "code", "name", today.alias("statement_date"), "terms_days",
            F.lit(settings.currency).alias("currency"), "balance", "invoices",
        )
    )


def statement_letters(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Draft statement letter per owing customer: total and aged invoices. Nothing is sent."""
    st = customer_statements(t, settings)
    lines = F.array_join(
        F.transform(
            "invoices",
            lambda i: F.format_string(
                "  %s issued %s, due %s: %s %s outstanding (%s)", i["code"], F.date_format(i["issued_on"], "yyyy-MM-dd"),
                F.date_format(i["due_on"], "yyyy-MM-dd"), F.lit(settings.currency), i["outstanding"].cast("string"),
                age_bucket(i["days_overdue"]),
            ),
        ),
        "\n",
    )
    body = F.concat(
        F.lit("Dear "), F.trim("name"), F.lit(",\n\nAs of "), F.date_format("statement_date", "yyyy-MM-dd"),
        F.lit(" your account shows "), F.lit(settings.currency), F.lit(" "), F.col("balance").cast("string"),
        F.lit(" outstanding on these invoices:\n"), lines,
        F.lit("\n\nOur terms are "), F.col("terms_days").cast("string"),
        F.lit(" days. Please arrange payment or let us know if anything is in dispute.\n"),
    )
    return st.select("partner_id", "code", "name", "balance", F.size("invoices").alias("invoices"), body.alias("body"))


def order_letters(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Draft cover letters per quote (draft or open), open sales order and open
    purchase order (a chase), with its lines. Nothing is sent."""
    wanted = (
        ((F.col("kind") == "quote") & F.col("status").isin("draft", "open"))
        | (F.col("kind").isin("sales", "purchase") & (F.col("status") == "open"))
    )
    orders = orders_with_money(t, wanted)
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"), "name")
    lines = nest(
        t.order_lines.join(orders.select("order_id"), "order_id", "left_semi").join(items, "item_id"),
        ["order_id"], [F.col("line_no")],
        [F.col("line_no"), F.col("item"), F.col("name"), F.col("quantity"), F.col("completed"), F.col("unit_price")],
        "lines",
    )
    out = orders.join(lines, "order_id", "left")
    out = out.select("*", empty_array(out, "lines").alias("_lines")).drop("lines").withColumnRenamed("_lines", "lines")
    is_purchase = F.col("kind") == "purchase"
    line_text = F.array_join(
        F.transform(
            F.filter("lines", lambda l: ~is_purchase | (l["quantity"] > l["completed"])),
            lambda l: F.format_string(
                "  %d. %s %s x %s at %s", l["line_no"], l["item"], l["name"],
                F.when(is_purchase, (l["quantity"] - l["completed"]).cast("string")).otherwise(l["quantity"].cast("string")),
                l["unit_price"].cast("string"),
            ),
        ),
        "\n",
    )
    opening = (
        F.when(F.col("kind") == "quote", F.format_string(
            "Thank you for your enquiry. Here is our quote %s, valid until %s:", F.col("code"),
            F.coalesce(F.date_format("valid_until", "yyyy-MM-dd"), F.lit("further notice"))))
        .when(F.col("kind") == "sales", F.format_string(
            "Thank you for your order %s. We confirm these lines, due %s:", F.col("code"),
            F.date_format("due_on", "yyyy-MM-dd")))
        .otherwise(F.format_string(
            "We are following up our purchase order %s, due %s. These lines are still open:", F.col("code"),
            F.date_format("due_on", "yyyy-MM-dd")))
    )
    closing = F.when(is_purchase, F.lit("Please confirm when we can expect delivery."))\
        .otherwise(F.format_string("Total %s %s excluding tax.", F.lit(settings.currency), F.col("total").cast("string")))
    body = F.concat(F.lit("Dear "), F.trim("partner"), F.lit(",\n\n"), opening, F.lit("\n"), line_text,
                    F.lit("\n\n"), closing, F.lit("\n"))
    return out.select("order_id", "code", "kind", "partner", F.size("lines").alias("lines"), body.alias("body"))
