"""Boards and review packs: several sections computed over one stock position.

Each returns ``dict[str, DataFrame]``. :func:`flatten` turns a pack into one
table of (section, key, detail) rows, with each row's fields as JSON, for
writing to a single sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators import reports
from stockflow.operators.relations import LIVE_RUN, orders_with_parties
from stockflow.settings import Settings
from stockflow.sources.tables import Tables


def flatten(sections: dict[str, DataFrame]) -> DataFrame:
    """One row per section row: section name, its first column as text, and all fields as JSON."""
    out = None
    for name, df in sections.items():
        rows = df.select(
            F.lit(name).alias("section"), F.col(df.columns[0]).cast("string").alias("key"),
            F.to_json(F.struct(*df.columns)).alias("detail"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def week_board(t: Tables, settings: Settings = Settings(), days: int = 30) -> dict[str, DataFrame]:
    """A dated attention list, the ship plan and items projected below their reorder point."""
    t = t.pinned()
    today = F.lit(settings.today)
    orders = orders_with_parties(t)
    overdue = orders.filter(
        F.col("kind").isin("sales", "purchase") & (F.col("status") == "open") & (F.col("due_on") < today)
    ).select(F.lit("order").alias("record"), "code", F.lit("overdue").alias("reason"), F.col("due_on").alias("date"))
    pending = orders.filter(F.col("approval") == "pending").select(
        F.lit("approval").alias("record"), "code", F.col("approval_note").alias("reason"), F.col("due_on").alias("date")
    )
    lots = reports._lot_view(t, settings).filter(
        (F.col("on_hand") > 0) & (F.col("on_hold") | (F.col("expires_on") <= F.date_add(today, days)))
    ).select(
        F.lit("batch").alias("record"), F.concat_ws(" ", "batch", "item").alias("code"),
        F.when(F.col("on_hold"), "on hold").otherwise(
            F.concat(F.lit("expires "), F.date_format("expires_on", "yyyy-MM-dd"))
        ).alias("reason"),
        F.col("expires_on").alias("date"),
    )
    attention = overdue.unionByName(pending).unionByName(lots).orderBy(F.asc_nulls_last("date"), "record", "code")
    ship = reports.ship_plan(t, settings).select(
        "code", F.col("partner").alias("customer"), "due_on", "item", "remaining", "available", "short"
    )
    buy_make = reports.replenishment_plan(t, settings).join(
        t.products.select(F.col("id").alias("item_id"), "name"), "item_id"
    ).select("code", "name", "action", "projected", "reorder_point").orderBy("code")
    return {"attention": attention, "ship_plan": ship, "buy_and_make": buy_make}


def production_board(t: Tables, settings: Settings = Settings()) -> dict[str, DataFrame]:
    """Live runs, short components only, and positive lots by expiry."""
    t = t.pinned()
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"))
    runs = (
        t.production_orders.filter(F.col("status").isin(*LIVE_RUN)).join(items, "item_id")
        .select("code", "item", "status", "due_on", "planned_qty", "completed_qty").orderBy("due_on", "code")
    )
    short = (
        reports.can_make(t, settings).filter(F.col("needed") > F.col("available"))
        .select("production_order", "component", "needed", "available", "short", "due_on")
        .orderBy("due_on", "production_order", "component")
    )
    lots = (
        reports._lot_view(t, settings).filter(F.col("on_hand") > 0)
        .select("batch", "item", "warehouse", "expires_on", "days_left", "on_hand", "on_hold")
        .orderBy(F.asc_nulls_last("expires_on"), "batch", "warehouse")
    )
    return {"runs": runs, "component_shortages": short, "lots_by_expiry": lots}


def money_board(t: Tables, settings: Settings = Settings()) -> dict[str, DataFrame]:
    """Open receivables with days overdue, customers over credit and pending approvals."""
    receivables = reports.receivables_ageing(t, settings).select(
        "code", "customer", "due_on", "outstanding",
        F.greatest(F.datediff(F.lit(settings.today), "due_on"), F.lit(0)).alias("days_overdue"),
    )
    over = reports.credit_check(t, settings).select("code", "name", "credit_limit", "outstanding", "open_orders", "over_by")
    approvals = reports.approval_queue(t).select("code", "partner", "total", "margin_pct", "approval_note")
    return {"receivables": receivables, "over_credit": over, "approvals": approvals}


def weekly_review(t: Tables, settings: Settings = Settings()) -> dict[str, DataFrame]:
    """The attention list, the ship plan and the replenishment plan over one stock position."""
    t = t.pinned()
    return {
        "attention": reports.attention_list(t, settings),
        "ship_plan": reports.ship_plan(t, settings),
        "replenishment": reports.replenishment_plan(t, settings),
    }


def month_end(t: Tables, settings: Settings = Settings()) -> dict[str, DataFrame]:
    """Non-current receivables, credit check, approvals, expiring stock, counts due and supplier chase."""
    t = t.pinned()
    return {
        "receivables": reports.receivables_ageing(t, settings).filter(F.col("age") != "current"),
        "credit_check": reports.credit_check(t, settings),
        "approvals": reports.approval_queue(t),
        "expiring": reports.expiring_stock(t, settings),
        "count_due": reports.count_due(t, settings),
        "supplier_chase": reports.supplier_chase(t, settings),
    }


__all__ = ["flatten", "week_board", "production_board", "money_board", "weekly_review", "month_end"]
