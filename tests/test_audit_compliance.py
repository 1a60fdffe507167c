"""Audit rows describe exactly what the ledger load appended; compliance
rules switch with the country and with missing settings."""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators import compliance
from stockflow.settings import Settings
from stockflow.sources.tables import load_tables
from tests.builders import build


def test_audit_rows_mirror_appended_moves(spark, data_root):
    path = os.path.join(data_root, "odd")
    audit = {r.record_id: r for r in jobs.audit_rows(spark, path).collect()}
    appended = jobs.append_moves(spark, path).filter(F.col("outcome") == "appended")
    ledger = load_tables(spark, path).stock_moves.join(appended.select("id"), "id", "left_semi").dropDuplicates(["id"])
    rows = {r.event_key: r for r in ledger.collect()}
    assert set(audit) == set(rows)
    for key, r in rows.items():
        detail = json.loads(audit[key].detail)
        assert set(detail) == {"kind", "item_id", "warehouse_id", "batch_id", "quantity"}
        assert detail["kind"] == r.kind and detail["item_id"] == r.item_id and detail["batch_id"] == r.batch_id
        assert Decimal(detail["quantity"]) == r.quantity and len(detail["quantity"].split(".")[1]) == 3
        assert audit[key].action == "move" and audit[key].created_at == dt.datetime(2026, 7, 1)


def test_country_and_setup_rules(spark):
    # Partner names, addresses, emails and tax numbers below are made up for the test.
    t = build(
        spark,
        partners=[
            {"code": "C1", "name": "No details"},
            {"code": "C2", "name": "Address only", "address": "1 Main St"},
            {"code": "C3", "name": "Tax id only", "tax_id": "123"},
            {"code": "C4", "name": "Email only", "email": "ap@example.test"},
        ],
        invoices=[{"code": "INV-1", "partner_id": 1, "total": Decimal("1500")},
                  {"code": "INV-2", "partner_id": 2, "total": Decimal("1500")},
                  {"code": "INV-3", "partner_id": 3, "total": Decimal("1500")},
                  {"code": "INV-4", "partner_id": 1, "total": Decimal("999")},
                  {"code": "INV-5", "partner_id": 4, "total": Decimal("1000.01")}],
    )
    nz = {r.record for r in compliance.buyer_detail_findings(t, Settings(country="NZ")).collect()}
    au = {r.record for r in compliance.buyer_detail_findings(t, Settings(country="AU")).collect()}
    assert nz == {"INV-1"}
    # Australia needs a tax id or an address; an email alone is not enough there.
    assert au == {"INV-1", "INV-5"}
    setup = [(r.rule, r.record) for r in compliance.compliance(t, None).collect()]
    assert setup == [("SETUP", "business")]
    ok = Settings(country="AU", retention_years=5, tax_number="51 824 753 556", recall_plan_ref="plan-1",
                  last_mock_recall=dt.date(2026, 3, 1), last_backup=dt.date(2026, 6, 29), backup_ref="b-1")
    rules = {r.rule for r in compliance.settings_findings(ok, spark).collect()}
    assert rules == set()
    stale = ok.at("2027-04-01T00:00:00Z")
    assert {r.rule for r in compliance.settings_findings(stale, spark).collect()} == {"MOCK_RECALL", "BACKUP_REVIEW"}
