"""Table schemas and the table bundle.

Each business table is one Parquet (or JSON) folder with an explicit schema;
no schema is inferred. :func:`load_tables` returns a :class:`Tables` bundle of
lazy DataFrames, and :meth:`Tables.ledger` gives the stock ledger: the raw
movement feed with repeated and retried events removed.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import use_utc

QTY = T.DecimalType(14, 3)
RATE = T.DecimalType(14, 4)
MONEY = T.DecimalType(14, 2)
RAW = T.MapType(T.StringType(), T.StringType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


_S, _L, _I, _B, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampType()
_STAMPS = (("created_at", _TS), ("updated_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "warehouses": _schema(("id", _L), ("code", _S), ("name", _S), *_STAMPS),
    "partners": _schema(
        ("id", _L), ("code", _S), ("kind", _S), ("name", _S), ("email", _S), ("phone", _S),
        ("address", _S), ("tax_id", _S), ("credit_limit", MONEY), ("terms_days", _I),
        ("lead_days", _I), ("ppsr_ref", _S), ("active", _B), ("source_data", RAW), *_STAMPS,
    ),
    "products": _schema(
        ("id", _L), ("code", _S), ("name", _S), ("uom", _S), ("kind", _S), ("batch_managed", _B),
        ("shelf_life_days", _I), ("unit_cost", RATE), ("unit_price", MONEY), ("reorder_point", QTY),
        ("order_multiple", QTY), ("supplier_id", _L), ("make_days", _I), ("last_counted_on", _D),
        ("source_data", RAW), *_STAMPS,
    ),
    "bom_lines": _schema(("id", _L), ("parent_id", _L), ("component_id", _L), ("quantity", RATE), *_STAMPS),
    "trade_orders": _schema(
        ("id", _L), ("code", _S), ("kind", _S), ("partner_id", _L), ("warehouse_id", _L),
        ("status", _S), ("approval", _S), ("approval_note", _S), ("due_on", _D), ("valid_until", _D),
        ("reference", _S), ("from_quote_id", _L), ("source_data", RAW), *_STAMPS,
    ),
    "order_lines": _schema(
        ("id", _L), ("order_id", _L), ("line_no", _I), ("item_id", _L), ("quantity", QTY),
        ("completed", QTY), ("unit_price", RATE), ("unit_cost", RATE), *_STAMPS,
    ),
    "production_orders": _schema(
        ("id", _L), ("code", _S), ("item_id", _L), ("warehouse_id", _L), ("planned_qty", QTY),
        ("completed_qty", QTY), ("status", _S), ("due_on", _D), ("for_order_id", _L),
        ("source_data", RAW), *_STAMPS,
    ),
    "batches": _schema(
        ("id", _L), ("item_id", _L), ("code", _S), ("made_on", _D), ("expires_on", _D),
        ("supplier_id", _L), ("supplier_lot", _S), ("production_order_id", _L), ("on_hold", _B),
        ("hold_reason", _S), *_STAMPS,
    ),
    "stock_moves": _schema(
        ("id", _L), ("item_id", _L), ("warehouse_id", _L), ("batch_id", _L), ("line_id", _L),
        ("production_order_id", _L), ("kind", _S), ("quantity", QTY), ("reason", _S),
        ("event_key", _S), ("source_event", _S), *_STAMPS, ("received_at", _TS),
    ),
    "invoices": _schema(
        ("id", _L), ("code", _S), ("kind", _S), ("partner_id", _L), ("order_id", _L),
        ("issued_on", _D), ("due_on", _D), ("total", MONEY), ("paid", MONEY), ("ledger_ref", _S),
        *_STAMPS,
    ),
    "activity": _schema(("id", _L), ("record", _S), ("note", _S), *_STAMPS),
    "export_files": _schema(("path", _S), ("kind", _S), ("content", _S), ("modified_at", _TS)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Requests that come in from outside and are posted to the tables above.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "ship_requests": _schema(("id", _L), ("line_id", _L), ("quantity", QTY), ("batch_id", _L), ("event_key", _S), ("requested_at", _TS)),
    "count_sheets": _schema(("id", _L), ("item_id", _L), ("warehouse_id", _L), ("batch_id", _L), ("counted", QTY), ("event_key", _S), ("counted_at", _TS)),
    "migration_files": SCHEMAS["export_files"],
}

# Signed movement kinds: the first three add stock, the next two take it out,
# and the last three carry their own sign.
MOVE_KINDS = ("opening", "receipt", "output", "delivery", "issue", "transfer", "adjust", "count")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema."""
    base = path.rstrip("/")
    location = f"{base}/{name}.{fmt}" if fmt == "parquet" else f"{base}/{name}"
    return spark.read.schema({**SCHEMAS, **REQUEST_SCHEMAS}[name]).format(fmt).load(location)


def dedupe_events(moves: DataFrame, order_cols=("created_at", "id")) -> DataFrame:
    """One row per ``event_key``: the first by ``order_cols``.

    A single shuffle on ``event_key``; Spark inserts a per-partition group
    limit before it, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy("event_key").orderBy(*[F.col(c).asc() for c in order_cols])
    return moves.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


@dataclass(frozen=True)
class Tables:
    """The business tables as lazy DataFrames."""

    warehouses: DataFrame
    partners: DataFrame
    products: DataFrame
    bom_lines: DataFrame
    trade_orders: DataFrame
    order_lines: DataFrame
    production_orders: DataFrame
    batches: DataFrame
    stock_moves: DataFrame
    invoices: DataFrame
    activity: DataFrame
    export_files: DataFrame | None = None

    @cached_property
    def ledger(self) -> DataFrame:
        """The stock ledger: one movement per event key, the earliest by
        ``created_at`` and then ``id``. Exact repeats and retries drop out."""
        return dedupe_events(self.stock_moves)

    @property
    def spark(self) -> SparkSession:
        return self.stock_moves.sparkSession

    def with_ledger(self, ledger: DataFrame) -> "Tables":
        """A bundle that uses ``ledger`` (already one row per event key) as its
        ledger, for example the table the streaming ledger job maintains."""
        bundle = replace(self)
        bundle.__dict__["ledger"] = ledger
        return bundle

    @cached_property
    def balances(self) -> DataFrame:
        """Ledger balance per (item, warehouse, lot); lot is NULL for products without lots."""
        return self.ledger.groupBy("item_id", "warehouse_id", "batch_id").agg(
            F.sum("quantity").cast("decimal(24,3)").alias("balance")
        )

    def pinned(self) -> "Tables":
        """A bundle whose stock balances are materialised once in the checkpoint
        folder, so several reports share one stock position without reading the
        movement feed again. The ledger itself is not written."""
        from stockflow.session import cut_lineage

        bundle = replace(self)
        bundle.__dict__.update(ledger=self.ledger, balances=cut_lineage(self.balances))
        return bundle

    def replace(self, **changes: DataFrame) -> "Tables":
        """A new bundle with some tables swapped (nothing changes in place)."""
        return replace(self, **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Scan every business table under ``path`` (one file or folder per table)."""
    use_utc(spark)
    frames = {}
    for name in TABLE_NAMES:
        try:
            frames[name] = read_table(spark, path, name, fmt)
        except Exception:
            if name != "export_files":
                raise
            frames[name] = None
    return Tables(**frames)
