"""Carrying out a posting: its result written as changes, and read back into the tables.

A posting returns new rows and new versions of changed rows. They are written to
a folder of their own, one table each, so that nothing is rewritten in place and
a repeated attempt leaves no half-changed table. :func:`with_changes` gives the
tables as they stand afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators.postings import Posting
from stockflow.settings import Settings
from stockflow.sources.snapshot import path_exists
from stockflow.sources.tables import SCHEMAS, Tables

APPEND_ONLY = ("stock_moves", "activity")
AUDIT = T.StructType([T.StructField("action", T.StringType()), T.StructField("record_id", T.StringType()),
                      T.StructField("detail", T.StringType()), T.StructField("created_at", T.TimestampType())])


def changed_rows(posting: Posting, settings: Settings = Settings()) -> dict[str, DataFrame]:
    """New and changed rows per table. Postings that return whole tables stamp what
    they touch with the reporting instant."""
    stamped = {name: df.filter(F.col("updated_at") == F.lit(settings.as_of)) for name, df in posting.tables.items() if name in SCHEMAS}
    return {**stamped, **posting.changes}


def write_changes(posting: Posting, target: str, settings: Settings = Settings()) -> DataFrame:
    """Write a posting's outcomes, refusals, changed rows and audit rows to the new
    folder ``target``; return the outcomes as written."""
    spark = posting.outcomes.sparkSession
    posting.outcomes.write.parquet(f"{target}/outcomes")
    outcomes = spark.read.schema(posting.outcomes.schema).parquet(f"{target}/outcomes")
    if "outcome" in outcomes.columns:
        outcomes.filter(F.col("outcome").rlike("^(refused|rejected)")).write.parquet(f"{target}/refused")
    for name, rows in changed_rows(posting, settings).items():
        rows.select(*SCHEMAS[name].fieldNames()).write.parquet(f"{target}/{name}")
    if "audit" in posting.appended:
        posting.appended["audit"].select(*AUDIT.fieldNames()).write.parquet(f"{target}/audit")
    return outcomes


def with_changes(t: Tables, target: str) -> Tables:
    """The tables with the changes under ``target`` in place: a row with a known id
    replaces the old one, others are added."""
    replaced = {}
    for name, table in t.as_dict().items():
        if path_exists(t.spark, f"{target}/{name}"):
            changes = t.spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}")
            kept = table if name == "stock_moves" else table.join(changes.select("id"), "id", "left_anti")
            replaced[name] = kept.select(*SCHEMAS[name].fieldNames()).unionByName(changes)
    return t.replace(**replaced)


def append_audit(postings: Iterable[Posting], table: str) -> DataFrame:
    """Append what the postings accepted to the audit table at ``table``; return the table."""
    for posting in postings:
        posting.appended["audit"].select(*AUDIT.fieldNames()).write.mode("append").parquet(table)
    return posting.outcomes.sparkSession.read.schema(AUDIT).parquet(table)
