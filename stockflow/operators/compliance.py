"""Record-keeping compliance findings.

Each check returns rows of (rule, record, finding, source) plus the columns a
reader needs to act on it. They check recorded evidence, not legal
compliance. Country variants are settings, folded into the plan as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.relations import batch_stock
from stockflow.settings import MIN_RETENTION_YEARS, Settings
from stockflow.sources.tables import Tables

# Where each rule comes from, as a short label.
SOURCES = {
    "records": "tax record-keeping rules",
    "gst": "tax invoice rules",
    "ppsr": "personal property securities register",
    "recall": "food recall rules",
    "house": "house rule",
}

FINDING_COLUMNS = ("rule", "record", "finding", "source")


def _empty(col) -> F.Column:
    return F.coalesce(col, F.lit("")) == ""


def record_register(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """The register of retained documents, one row per invoice.

    ``prepared_on`` is the issue date, ``completed_on`` the date it was
    settled (NULL while unpaid), ``period_end`` the end of the financial year
    it falls in (31 March in New Zealand, 30 June in Australia) and
    ``retain_until`` the latest of those plus the policy's retention years.
    ``reference`` is the archive reference of the source document.
    """
    month = 3 if settings.country == "NZ" else 6
    issued = F.col("issued_on")
    fy_end = F.make_date(
        F.when(F.month(issued) > month, F.year(issued) + 1).otherwise(F.year(issued)), F.lit(month), F.lit(31 if month == 3 else 30)
    )
    completed = F.when(F.col("paid") >= F.col("total"), F.to_date("updated_at"))
    base = F.greatest(issued, completed, fy_end) if settings.country == "NZ" else F.greatest(issued, completed)
    return t.invoices.select(
        F.col("id"), F.col("code").alias("name"), "kind", F.col("ledger_ref").alias("reference"),
        issued.alias("prepared_on"), completed.alias("completed_on"), fy_end.alias("period_end"),
        F.add_months(base, 12 * settings.retention_years).alias("retain_until"),
        F.col("ledger_ref").alias("source_ref"),
    ).orderBy("name", "id")


def retention_findings(records: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Retained documents with no archive reference, or kept for less than
    the larger of the policy and the legal minimum from their base date."""
    keep = max(MIN_RETENTION_YEARS[settings.country], settings.retention_years)
    cols = [F.col("prepared_on"), F.col("completed_on")]
    if settings.country == "NZ":
        cols.append(F.col("period_end"))
    minimum = F.add_months(F.greatest(*cols), 12 * keep)
    src = F.lit(SOURCES["records"])
    no_ref = records.filter(F.trim(F.coalesce("source_ref", F.lit(""))) == "").select(
        F.lit("SOURCE_EVIDENCE").alias("rule"), F.col("name").alias("record"),
        F.lit("Cannot be found again: nothing says where it is filed").alias("finding"), src.alias("source"),
    )
    short = records.filter(F.col("retain_until") < minimum).select(
        F.lit("RETAIN_UNTIL").alias("rule"), F.col("name").alias("record"),
        F.concat(F.lit("Would be destroyed too early; the earliest date allowed is "), F.date_format(minimum, "yyyy-MM-dd")).alias("finding"),
        src.alias("source"),
    )
    return no_ref.unionByName(short)


def buyer_detail_findings(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Receivables over 1,000, paid or not, whose buyer has no identifier on record.

    New Zealand needs one of email, phone, address or tax id; Australia a tax
    id or an address. NULL and '' are empty; white space alone is not.
    """
    p = t.partners
    if settings.country == "NZ":
        missing = _empty(p["email"]) & _empty(p["phone"]) & _empty(p["address"]) & _empty(p["tax_id"])
    else:
        missing = _empty(p["tax_id"]) & _empty(p["address"])
    buyers = p.filter(missing).select(F.col("id").alias("partner_id"), F.col("name").alias("partner"))
    return (
        t.invoices.filter((F.col("kind") == "receivable") & (F.col("total") > 1000))
        .join(buyers, "partner_id")
        .select(
            F.lit("BUYER_DETAILS").alias("rule"), F.col("code").alias("record"),
            F.concat(F.col("partner"), F.lit(": add an email, phone, address or tax number, as this invoice is above 1,000")).alias("finding"),
            F.lit(SOURCES["gst"]).alias("source"), "partner",
        )
    )


def credit_security_findings(t: Tables) -> DataFrame:
    """Active customers on credit terms with no security registration recorded."""
    return t.partners.filter(
        (F.col("kind") == "customer") & F.col("active") & (F.col("credit_limit") > 0)
        & (F.col("terms_days") > 0) & (F.col("ppsr_ref") == "")
    ).select(
        F.lit("PPSR_REGISTRATION").alias("rule"), F.col("code").alias("record"),
        F.concat(F.col("name"), F.lit(": goods sold on terms are unprotected until a security interest is registered")).alias("finding"),
        F.lit(SOURCES["ppsr"]).alias("source"), F.col("name").alias("partner"),
    )


def supplier_lot_findings(t: Tables) -> DataFrame:
    """Received lots with a supplier but no supplier lot number."""
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"))
    return (
        t.batches.filter(F.col("supplier_id").isNotNull() & (F.col("supplier_lot") == ""))
        .join(items, "item_id")
        .select(
            F.col("id").alias("batch_id"), F.lit("SUPPLIER_LOT").alias("rule"),
            F.concat_ws(" ", "item", "code").alias("record"),
            F.lit("Ask the supplier for their lot code; without it their recalls cannot be traced here").alias("finding"),
            F.lit(SOURCES["recall"]).alias("source"),
        )
    )


def expired_stock_findings(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Expired lots with positive stock that are not on hold."""
    lots = t.batches.select(F.col("id").alias("batch_id"), F.col("code").alias("batch"))
    items = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("item"))
    wh = t.warehouses.select(F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse"))
    return (
        batch_stock(t, settings)
        .filter((F.col("on_hand") > 0) & (F.col("expires_on") < F.lit(settings.today)) & ~F.col("on_hold"))
        .join(lots, "batch_id").join(items, "item_id").join(wh, "warehouse_id")
        .select(
            "batch_id", "warehouse_id", F.lit("EXPIRED_STOCK").alias("rule"),
            F.concat_ws(" ", "item", "batch", "warehouse").alias("record"),
            F.concat(F.col("on_hand").cast("string"), F.lit(" past its expiry date can still be picked; block or write off the lot")).alias("finding"),
            F.lit(SOURCES["house"]).alias("source"), "on_hand",
        )
    )


def empty_order_findings(t: Tables) -> DataFrame:
    """Open orders of any kind that have no lines."""
    return (
        t.trade_orders.filter(F.col("status") == "open")
        .join(t.order_lines.select(F.col("order_id").alias("id")), "id", "left_anti")
        .select(
            F.lit("EMPTY_ORDER").alias("rule"), F.col("code").alias("record"),
            F.lit("Nothing was ordered: add lines or cancel it").alias("finding"), F.lit(SOURCES["house"]).alias("source"),
        )
    )


def settings_findings(settings: Settings | None, spark) -> DataFrame:
    """Findings about the business settings themselves, on record 'business'."""
    rows = []
    if settings is None:
        rows.append(("SETUP", "business", "Business settings are missing, so no other rule was checked", "setup"))
    else:
        today = settings.today
        minimum = MIN_RETENTION_YEARS[settings.country]
        name = settings.name
        if settings.retention_years < minimum:
            rows.append(("RETENTION_POLICY", name,
                         f"Records are kept {settings.retention_years} years, {minimum - settings.retention_years} fewer than the law asks for",
                         SOURCES["records"]))
        if not settings.tax_number.strip():
            rows.append(("SELLER_TAX_NUMBER", name, "Tax invoices cannot show a tax number until one is entered", SOURCES["gst"]))
        if settings.food_business:
            if not settings.recall_plan_ref.strip():
                rows.append(("RECALL_PLAN", name, "Enter where the written plan for recalls is kept", SOURCES["recall"]))
            year_ago = today - dt.timedelta(days=365)
            if settings.last_mock_recall is None or settings.last_mock_recall < year_ago:
                rows.append(("MOCK_RECALL", name, "A practice recall is due: the last one is over a year old or unknown", SOURCES["recall"]))
        week_ago = today - dt.timedelta(days=7)
        if settings.last_backup is None or not settings.backup_ref or settings.last_backup < week_ago:
            rows.append(("BACKUP_REVIEW", name, "Back up the data and note where: the last week has no backup on record", SOURCES["house"]))
    return spark.createDataFrame(rows, "rule string, record string, finding string, source string")


def compliance(t: Tables, settings: Settings | None = Settings(), records: DataFrame | None = None) -> DataFrame:
    """Every compliance finding, one row per (rule, record).

    ``records`` is the register of retained documents, if the business keeps
    one. With no settings the only finding is SETUP.
    """
    spark = t.spark
    base = settings_findings(settings, spark)
    if settings is None:
        return base
    parts = [
        base,
        buyer_detail_findings(t, settings).select(*FINDING_COLUMNS),
        credit_security_findings(t).select(*FINDING_COLUMNS),
        expired_stock_findings(t, settings).select(*FINDING_COLUMNS),
        empty_order_findings(t).select(*FINDING_COLUMNS),
    ]
    if settings.food_business:
        parts.append(supplier_lot_findings(t).select(*FINDING_COLUMNS))
    if records is not None:
        parts.append(retention_findings(records, settings).select(*FINDING_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
