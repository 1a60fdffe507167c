"""Checking every table against its schema rules, and quarantining offenders.

Parquet enforces no constraints, so the rules become one pass per table:
row rules (NOT NULL, enums, ranges, cross-column checks) are evaluated
together as an array of broken-rule names and exploded; uniqueness is a
count per key; references are anti joins. The result has one row per
(table, row id, rule). :func:`quarantine` splits each table into clean rows
and the rows that break a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.sources.tables import Tables

STATUSES = {
    "quote": ("draft", "open", "won", "lost"),
    "sales": ("draft", "open", "completed", "cancelled"),
    "purchase": ("draft", "open", "completed", "cancelled"),
}


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


# Columns that may be NULL; an invoice may also do without its order.
OPTIONAL = {
    "email", "shelf_life_days", "supplier_id", "last_counted_on", "valid_until", "from_quote_id", "for_order_id", "expires_on",
    "production_order_id", "batch_id", "line_id", "source_event",
}


def _row_rules(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    rules = rules | {f"{c}_missing": F.col(c).isNull() for c in df.columns if c not in OPTIONAL and f"{c}_blank" not in rules and not (table == "invoices" and c == "order_id")}
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.select(F.lit(table).alias("table"), F.col("id").cast("string").alias("id"), F.explode(broken).alias("rule"))


def _unique(df: DataFrame, table: str, keys: list[str], rule: str) -> DataFrame:
    dup = df.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    return df.join(dup, keys, "left_semi").select(F.lit(table).alias("table"), F.col("id").cast("string").alias("id"), F.lit(rule).alias("rule"))


def _refers(df: DataFrame, table: str, col: str, target: DataFrame, rule: str) -> DataFrame:
    ids = target.select(F.col("id").alias(col)).distinct()
    return df.filter(F.col(col).isNotNull()).join(ids, col, "left_anti").select(
        F.lit(table).alias("table"), F.col("id").cast("string").alias("id"), F.lit(rule).alias("rule")
    )


def check_constraints(t: Tables) -> DataFrame:
    """One row per (table, id, rule) broken."""
    w, p, i, b, o, ol, po, bt, m, inv, a = (
        t.warehouses, t.partners, t.products, t.bom_lines, t.trade_orders, t.order_lines, t.production_orders,
        t.batches, t.stock_moves, t.invoices, t.activity,
    )
    status_ok = F.lit(False)
    for kind, statuses in STATUSES.items():
        status_ok = status_ok | ((F.col("kind") == kind) & F.col("status").isin(*statuses))
    parts = [
        _row_rules(w, "warehouses", {"code_blank": _blank("code"), "name_blank": _blank("name")}),
        _unique(w, "warehouses", ["code"], "code_repeated"),
        _row_rules(p, "partners", {
            "code_blank": _blank("code"), "name_blank": _blank("name"),
            "kind_invalid": ~F.coalesce(F.col("kind").isin("customer", "supplier"), F.lit(False)),
            "negative_number": (F.col("credit_limit") < 0) | (F.col("terms_days") < 0) | (F.col("lead_days") < 0),
        }),
        _unique(p, "partners", ["code"], "code_repeated"),
        _row_rules(i, "products", {
            "code_blank": _blank("code"), "name_blank": _blank("name"),
            "kind_invalid": ~F.coalesce(F.col("kind").isin("purchased", "made"), F.lit(False)),
            "shelf_life_not_positive": F.col("shelf_life_days") <= 0,
            "order_multiple_not_positive": F.coalesce(F.col("order_multiple") <= 0, F.lit(True)),
            "negative_number": (F.col("unit_cost") < 0) | (F.col("unit_price") < 0) | (F.col("reorder_point") < 0) | (F.col("make_days") < 0),
        }),
        _unique(i, "products", ["code"], "code_repeated"),
        _refers(i, "products", "supplier_id", p, "unknown_supplier"),
        _row_rules(b, "bom_lines", {
            "self_edge": F.col("parent_id") == F.col("component_id"),
            "quantity_not_positive": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        }),
        _unique(b, "bom_lines", ["parent_id", "component_id"], "edge_repeated"),
        _refers(b, "bom_lines", "parent_id", i, "unknown_parent"),
        _refers(b, "bom_lines", "component_id", i, "unknown_component"),
        _row_rules(o, "trade_orders", {
            "code_blank": _blank("code"), "status_invalid": ~F.coalesce(status_ok, F.lit(False)),
            "approval_invalid": ~F.coalesce(F.col("approval").isin("not_needed", "pending", "approved", "rejected"), F.lit(False)),
            "due_on_missing": F.col("due_on").isNull(),
        }),
        _unique(o, "trade_orders", ["code"], "code_repeated"),
        _refers(o, "trade_orders", "partner_id", p, "unknown_partner"),
        _refers(o, "trade_orders", "warehouse_id", w, "unknown_warehouse"),
        _refers(o, "trade_orders", "from_quote_id", o, "unknown_quote"),
        _row_rules(ol, "order_lines", {
            "line_no_not_positive": F.coalesce(F.col("line_no") <= 0, F.lit(True)),
            "quantity_not_positive": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
            "completed_out_of_range": F.coalesce((F.col("completed") < 0) | (F.col("completed") > F.col("quantity")), F.lit(True)),
            "negative_price": (F.col("unit_price") < 0) | (F.col("unit_cost") < 0),
        }),
        _unique(ol, "order_lines", ["order_id", "line_no"], "line_repeated"),
        _refers(ol, "order_lines", "order_id", o, "unknown_order"),
        _refers(ol, "order_lines", "item_id", i, "unknown_item"),
        _row_rules(po, "production_orders", {
            "code_blank": _blank("code"),
            "status_invalid": ~F.coalesce(F.col("status").isin("planned", "released", "closed", "cancelled"), F.lit(False)),
            "planned_not_positive": F.coalesce(F.col("planned_qty") <= 0, F.lit(True)),
            "completed_out_of_range": F.coalesce((F.col("completed_qty") < 0) | (F.col("completed_qty") > F.col("planned_qty")), F.lit(True)),
        }),
        _unique(po, "production_orders", ["code"], "code_repeated"),
        _refers(po, "production_orders", "item_id", i, "unknown_item"),
        _refers(po, "production_orders", "warehouse_id", w, "unknown_warehouse"),
        _refers(po, "production_orders", "for_order_id", o, "unknown_order"),
        _row_rules(bt, "batches", {"code_blank": _blank("code"), "expires_before_made": F.col("expires_on") < F.col("made_on")}),
        _unique(bt, "batches", ["item_id", "code"], "code_repeated"),
        _refers(bt, "batches", "item_id", i, "unknown_item"),
        _refers(bt, "batches", "supplier_id", p, "unknown_supplier"),
        _refers(bt, "batches", "production_order_id", po, "unknown_run"),
        _row_rules(m.dropDuplicates(["id"]), "stock_moves", {
            "zero_quantity": F.coalesce(F.col("quantity") == 0, F.lit(True)), "reason_blank": _blank("reason"),
            "kind_invalid": ~F.coalesce(F.col("kind").isin("opening", "receipt", "output", "delivery", "issue", "transfer", "adjust", "count"), F.lit(False)),
        }),
        _unique(m.dropDuplicates(["id"]), "stock_moves", ["event_key"], "event_key_repeated"),
        _refers(m, "stock_moves", "item_id", i, "unknown_item").distinct(),
        _refers(m, "stock_moves", "warehouse_id", w, "unknown_warehouse").distinct(),
        _refers(m, "stock_moves", "batch_id", bt, "unknown_batch").distinct(),
        _refers(m, "stock_moves", "line_id", ol, "unknown_line").distinct(),
        _refers(m, "stock_moves", "production_order_id", po, "unknown_run").distinct(),
        m.dropDuplicates(["id"]).join(bt.select(F.col("id").alias("batch_id"), F.col("item_id").alias("_bi")), "batch_id")
        .filter(F.col("_bi") != F.col("item_id"))
        .select(F.lit("stock_moves").alias("table"), F.col("id").cast("string").alias("id"), F.lit("batch_of_other_item").alias("rule")),
        _row_rules(inv, "invoices", {
            "code_blank": _blank("code"),
            "kind_invalid": ~F.coalesce(F.col("kind").isin("receivable", "payable"), F.lit(False)),
            "total_not_positive": F.coalesce(F.col("total") <= 0, F.lit(True)),
            "paid_out_of_range": F.coalesce((F.col("paid") < 0) | (F.col("paid") > F.col("total")), F.lit(True)),
            "ledger_ref_blank": _blank("ledger_ref"),
        }),
        _unique(inv, "invoices", ["code"], "code_repeated"),
        _refers(inv, "invoices", "partner_id", p, "unknown_partner"),
        _refers(inv, "invoices", "order_id", o, "unknown_order"),
        _row_rules(a, "activity", {"note_blank": _blank("note")}),
    ]
    negative = (
        t.ledger.groupBy("item_id", "warehouse_id", "batch_id").agg(F.sum("quantity").alias("q")).filter("q < 0")
        .select(F.lit("ledger").alias("table"),
                F.concat_ws(":", F.col("item_id").cast("string"), F.col("warehouse_id").cast("string"),
                            F.coalesce(F.col("batch_id").cast("string"), F.lit("-"))).alias("id"),
                F.lit("negative_balance").alias("rule"))
    )
    out = negative
    for part in parts:
        out = out.unionByName(part)
    return out


def quarantine(t: Tables, violations: DataFrame | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table: (clean rows, offending rows with their rules)."""
    v = violations if violations is not None else check_constraints(t)
    out = {}
    for name, df in t.as_dict().items():
        if "id" not in df.columns or name == "export_files":
            continue
        bad = v.filter(F.col("table") == name).groupBy("id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
        keyed = df.withColumn("_sid", F.col("id").cast("string"))
        clean = keyed.join(bad, keyed["_sid"] == bad["id"], "left_anti").drop("_sid")
        held = keyed.join(bad.withColumnRenamed("id", "_sid"), "_sid").drop("_sid")
        out[name] = (clean, held)
    return out
