"""Runnable jobs: each reads the tables under a folder and returns one result.

Every job takes ``(spark, path)`` plus optional settings, loads the table
bundle with explicit schemas and returns a lazy DataFrame. Write it with any
sink, for example ``job(spark, path).write.parquet(out)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import allocation as _allocation
from stockflow.operators import changes as _changes
from stockflow.operators import compliance as _compliance
from stockflow.operators import constraints as _constraints
from stockflow.operators import dispatch as _dispatch
from stockflow.operators import imports as _imports
from stockflow.operators import lineage as _lineage
from stockflow.operators import matching as _matching
from stockflow.operators import migration as _migration
from stockflow.operators import postings as _postings
from stockflow.operators import production as _production
from stockflow.operators import relations, reports
from stockflow.operators import requirements as _requirements
from stockflow.plans import boards as _boards
from stockflow.plans import documents as _documents
from stockflow.operators import stock_postings as _stock_postings
from stockflow.session import cut_lineage
from stockflow.settings import Settings
from stockflow.sources import exports as _exports
from stockflow.sources import snapshot as _snapshot
from stockflow.sources.tables import load_tables, read_table
from stockflow.streaming import ledger as _stream

DEFAULT = Settings()


def component_needs(spark: SparkSession, path: str) -> DataFrame:
    return relations.component_needs(load_tables(spark, path))


def stock_position(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return relations.stock_position(load_tables(spark, path), settings)


def batch_stock(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return relations.batch_stock(load_tables(spark, path), settings)


def order_summary(spark: SparkSession, path: str) -> DataFrame:
    return relations.order_summary(load_tables(spark, path))


def customer_exposure(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return relations.customer_exposure(load_tables(spark, path), settings)


def warehouse_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.warehouse_summary(load_tables(spark, path))


def customer_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_list(load_tables(spark, path))


def supplier_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.supplier_list(load_tables(spark, path))


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    return reports.product_catalog(load_tables(spark, path))


def bom_costs(spark: SparkSession, path: str) -> DataFrame:
    return reports.bom_costs(load_tables(spark, path))


def quote_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.quote_list(load_tables(spark, path))


def sales_order_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_order_list(load_tables(spark, path))


def purchase_order_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.purchase_order_list(load_tables(spark, path))


def production_order_list(spark: SparkSession, path: str) -> DataFrame:
    return reports.production_order_list(load_tables(spark, path))


def stock_report(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.stock_report(load_tables(spark, path), settings)


def batch_report(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.batch_report(load_tables(spark, path), settings)


def expiring_stock(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.expiring_stock(load_tables(spark, path), settings)


def count_due(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.count_due(load_tables(spark, path), settings)


def movement_log(spark: SparkSession, path: str) -> DataFrame:
    return reports.movement_log(load_tables(spark, path))


def activity_log(spark: SparkSession, path: str) -> DataFrame:
    return reports.activity_log(load_tables(spark, path))


def replenishment_plan(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.replenishment_plan(load_tables(spark, path), settings)


def can_make(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.can_make(load_tables(spark, path), settings)


def ship_plan(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.ship_plan(load_tables(spark, path), settings)


def supplier_chase(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.supplier_chase(load_tables(spark, path), settings)


def quote_follow_up(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.quote_follow_up(load_tables(spark, path), settings)


def approval_queue(spark: SparkSession, path: str) -> DataFrame:
    return reports.approval_queue(load_tables(spark, path))


def credit_check(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.credit_check(load_tables(spark, path), settings)


def receivables_ageing(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.receivables_ageing(load_tables(spark, path), settings)


def payables_report(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.payables_report(load_tables(spark, path), settings)


def customer_margins(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_margins(load_tables(spark, path))


def attention_list(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.attention_list(load_tables(spark, path), settings)


# --- compliance ------------------------------------------------------------------


def credit_security_findings(spark: SparkSession, path: str) -> DataFrame:
    return _compliance.credit_security_findings(load_tables(spark, path)).select("rule", "record", "partner")


def supplier_lot_findings(spark: SparkSession, path: str) -> DataFrame:
    return _compliance.supplier_lot_findings(load_tables(spark, path)).select("batch_id", "rule", "record")


def expired_stock_findings(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _compliance.expired_stock_findings(load_tables(spark, path), settings).select(
        "batch_id", "warehouse_id", "rule", "record", "on_hand"
    )


def empty_order_findings(spark: SparkSession, path: str) -> DataFrame:
    return _compliance.empty_order_findings(load_tables(spark, path)).select("rule", "record")


def buyer_detail_findings(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _compliance.buyer_detail_findings(load_tables(spark, path), settings).select("rule", "record", "partner")


def record_register(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _compliance.record_register(load_tables(spark, path), settings)


def retention_findings(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    t = load_tables(spark, path)
    return _compliance.retention_findings(_compliance.record_register(t, settings), settings)


def compliance_findings(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """All findings for the business, with no register of retained documents."""
    return _compliance.compliance(load_tables(spark, path), settings).select("rule", "record").distinct()


# --- allocation ------------------------------------------------------------------


def allocate_fefo(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _allocation.allocate_fefo(load_tables(spark, path), settings)


# --- genealogy -------------------------------------------------------------------


def trace_back(spark: SparkSession, path: str) -> DataFrame:
    """One step back from every lot made here."""
    return _lineage.trace_back(load_tables(spark, path))


def batch_trace_records(spark: SparkSession, path: str) -> DataFrame:
    return _lineage.batch_trace_records(load_tables(spark, path))


# --- documents -------------------------------------------------------------------


def order_detail(spark: SparkSession, path: str) -> DataFrame:
    return _documents.order_detail(load_tables(spark, path))


def item_detail(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _documents.item_detail(load_tables(spark, path), settings)


def order_documents(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _documents.order_documents(load_tables(spark, path), settings)


def production_sheets(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _documents.production_sheets(load_tables(spark, path), settings)


def customer_statements(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _documents.customer_statements(load_tables(spark, path), settings)


def statement_letters(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _documents.statement_letters(load_tables(spark, path), settings)


def order_letters(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _documents.order_letters(load_tables(spark, path), settings)


# --- boards and review packs (one table of section rows each) --------------------


def week_board(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _boards.flatten(_boards.week_board(load_tables(spark, path), settings))


def production_board(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _boards.flatten(_boards.production_board(load_tables(spark, path), settings))


def money_board(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _boards.flatten(_boards.money_board(load_tables(spark, path), settings))


def weekly_review(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _boards.flatten(_boards.weekly_review(load_tables(spark, path), settings))


def month_end(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return _boards.flatten(_boards.month_end(load_tables(spark, path), settings))


# --- ledger loading and reference resolution -------------------------------------


def append_moves(spark: SparkSession, path: str) -> DataFrame:
    """Load the whole movement feed into an empty ledger: one outcome per row."""
    t = load_tables(spark, path)
    return _postings.append_moves(t, t.stock_moves).outcomes


def audit_rows(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Change history for every movement the feed load accepts."""
    t = load_tables(spark, path)
    return _postings.audit_rows("move", _postings.append_moves(t, t.stock_moves).appended["ledger"], settings)


def resolve_refs(spark: SparkSession, path: str) -> DataFrame:
    """Resolve every note's record reference against orders, then against runs."""
    t = load_tables(spark, path)
    refs = t.activity.select(F.col("record").alias("value")).distinct()
    return _matching.resolve_refs(t, refs, "order").unionByName(_matching.resolve_refs(t, refs, "production"))


# --- exports from the previous system --------------------------------------------

IMPORT_DATE_ORDER = "dmy"
IMPORT_WAREHOUSE = "HAM"  # where rows without a warehouse belong


def _parsed(spark: SparkSession, path: str):
    """The tables and the parsed export rows, parsed once for every kind that reads them."""
    t = load_tables(spark, path)
    return t, cut_lineage(_exports.read_exports(t.export_files))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    return _exports.read_exports(load_tables(spark, path).export_files)


def conform_exports(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _exports.conform(parsed, IMPORT_DATE_ORDER)


def import_partners(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_partners(t, parsed).select("path", "row_no", "code", "outcome")


def import_products(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_products(t, parsed).select("path", "row_no", "code", "outcome")


def import_bom(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_bom(t, parsed).select("path", "row_no", "ratio", "outcome")


def import_opening_stock(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_opening_stock(t, parsed, t.export_files).select("path", "row_no", "quantity", "event_key", "outcome")


def import_batch_stock(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_batch_stock(t, parsed, t.export_files, settings, IMPORT_DATE_ORDER).select(
        "path", "row_no", "made_on", "expires_on", "outcome"
    )


def import_orders(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_orders(t, parsed, IMPORT_DATE_ORDER).select("path", "row_no", "code", "due_on", "outcome")


def import_order_lines(spark: SparkSession, path: str) -> DataFrame:
    t, parsed = _parsed(spark, path)
    return _imports.import_order_lines(t, parsed, IMPORT_DATE_ORDER).select("path", "row_no", "code", "line_no", "outcome")


def import_bundle(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    t = load_tables(spark, path)
    return _imports.import_bundle(t, t.export_files, IMPORT_DATE_ORDER, settings).counts


def load_bundles(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Load the prepared migration bundles; new rows, the manifest and errors go to a new folder."""
    files = read_table(spark, path, "migration_files")
    return _migration.load_bundles(load_tables(spark, path), files, _stream.run_folder(spark, "migration"),
                                   IMPORT_DATE_ORDER, settings, IMPORT_WAREHOUSE)


# --- streaming -------------------------------------------------------------------


def _feed(path: str) -> str:
    """The movement feed under ``path``: a folder of files, or the single table file
    (matched with a one-file pattern, since a file stream watches a folder)."""
    return f"{path.rstrip('/')}/stock_moves.parque[t]"


def stream_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Stream the movement feed into a new ledger and return the final ledger."""
    out = _stream.run_folder(spark, "stream-ledger")
    _stream.stream_ledger(spark, _feed(path), out).awaitTermination()
    return _stream.read_ledger(spark, out)


def stream_stock_balance(spark: SparkSession, path: str) -> DataFrame:
    """Stream the movement feed into running balances and return the final balances."""
    out = _stream.run_folder(spark, "stream-balance")
    _stream.stream_stock_balance(spark, _feed(path), out).awaitTermination()
    return _stream.read_balance(spark, out)


# --- validation and snapshots ----------------------------------------------------


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Every broken schema rule, one row per (table, id, rule)."""
    return _constraints.check_constraints(load_tables(spark, path))


def export_snapshot(spark: SparkSession, path: str, settings: Settings = DEFAULT, fmt: str = "parquet") -> DataFrame:
    """Snapshot every table into a new folder under the shared checkpoint folder; return its manifest."""
    target = _stream.run_folder(spark, "snapshot")
    return _snapshot.export_snapshot(load_tables(spark, path), target, fmt, settings)


def approval_checks(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Why each draft sales order must wait for approval (empty when it need not)."""
    t = load_tables(spark, path)
    drafts = t.trade_orders.filter((F.col("kind") == "sales") & (F.col("status") == "draft")).select(F.col("id").alias("order_id"))
    return _postings.approval_checks(t, drafts, settings).select("code", "reasons", "needs_approval")


def quarantine_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per table, how many rows pass every schema rule and how many are held back."""
    t = load_tables(spark, path)
    violations = cut_lineage(_constraints.check_constraints(t))
    parts = [
        clean.select(F.lit(name).alias("table"), F.lit("clean").alias("state")).unionByName(
            held.select(F.lit(name).alias("table"), F.lit("held").alias("state"))
        )
        for name, (clean, held) in _constraints.quarantine(t, violations).items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table").agg(
        F.count_if(F.col("state") == "clean").alias("clean_rows"), F.count_if(F.col("state") == "held").alias("held_rows")
    )


def stock_month_ends(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.stock_month_ends(load_tables(spark, path), settings)


# --- planning and postings that leave their results in a folder ------------------


def explode_requirements(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """What to buy and make at every level. Products left out because of a cycle in
    the bill of materials are listed in ``left_out`` beside the plan's folder."""
    found = _requirements.explode_requirements(load_tables(spark, path), settings)
    target = _stream.run_folder(spark, "requirements")
    found.left_out.write.parquet(f"{target}/left_out")
    return found.plan


def post_dispatch(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ship the day's dispatch requests; deliveries, changed lines and orders,
    refusals and audit rows go to a new folder."""
    t = load_tables(spark, path)
    posting = _dispatch.post_dispatch(t, read_table(spark, path, "ship_requests"), settings)
    return _changes.write_changes(posting, _stream.run_folder(spark, "dispatch"), settings)


def feasible_runs(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """How much of each live production run can be made, and what it is short of."""
    return _production.feasible_runs(load_tables(spark, path), settings)


def post_stocktake(spark: SparkSession, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Book the day's count sheets; movements, counted products, refusals and audit
    rows go to a new folder."""
    t = load_tables(spark, path)
    posting = _stock_postings.post_stocktake(t, read_table(spark, path, "count_sheets"), settings)
    return _changes.write_changes(posting, _stream.run_folder(spark, "stocktake"), settings)
