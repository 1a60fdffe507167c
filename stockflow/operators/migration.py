"""Loading prepared export bundles into the business tables, in order and whole or not at all.

Bundles load in the order of their folder names, each seeing what earlier ones
wrote. Only bundles that name the same new record can tell the difference, so
they are loaded in steps: a bundle's turn has come once no earlier waiting bundle
may still write a record that it names. Bundles without such ties load together,
however many there are, and the number of steps is the length of the longest
chain of ties.

Every step leaves a folder of its own: the new rows per table, a manifest of
applied files, the error rows and, written last, what was decided on each bundle.
A step without that last table was interrupted and is ignored, so a repeated run
loads its bundles again. Decided bundles never load twice.

Tables that grow with the bundles or the business are shuffled where they are
joined (``hint("merge")``), not copied to every machine; lists of bundles are short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators.imports import KINDS, Classified, classify_bundles, new_rows
from stockflow.session import cut_lineage
from stockflow.settings import Settings
from stockflow.sources.exports import file_digests
from stockflow.sources.tables import SCHEMAS, Tables

LOADED = ("partners", "products", "bom_lines", "batches", "stock_moves", "trade_orders", "order_lines")
MANIFEST = "bundle string, kind string, digest string, data_rows bigint, applied_at timestamp"
DECIDED = "bundle string, contents string, applied boolean"


def finished_steps(spark: SparkSession, target: str) -> list[str]:
    """Folders of the steps under ``target`` that ran to their end."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{target}/step-*/decided/_SUCCESS")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getParent().toString() for status in found or [])


def _read(spark: SparkSession, steps: list[str], name: str, schema: T.StructType | str) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{step}/{name}" for step in steps])


def with_loaded(t: Tables, target: str) -> Tables:
    """The tables together with everything loaded under ``target``."""
    steps = finished_steps(t.spark, target)
    if not steps:
        return t
    return t.replace(**{
        name: getattr(t, name).select(*SCHEMAS[name].fieldNames()).unionByName(_read(t.spark, steps, name, SCHEMAS[name]))
        for name in LOADED
    })


def _named_records(found: Classified, digests: DataFrame) -> DataFrame:
    """``bundle, record, writes``: every record a bundle names, and whether it may write it.
    A row in error may turn out good once an earlier bundle has loaded."""
    may_write = F.col("outcome").isin("inserted", "error")
    never = F.lit(False)

    def named(rows: DataFrame, *records: tuple[str, list[Column | str], Column]) -> DataFrame:
        each = [F.struct(F.concat_ws("\u0000", F.lit(what), *[F.lower(k) for k in key]).alias("record"), writes.alias("writes"))
                for what, key, writes in records]
        return rows.select("bundle", F.explode(F.array(*each)).alias("n")).select("bundle", "n.*")

    parts = [
        named(found.partners, ("partner", ["code"], may_write)),
        named(found.products, ("item", ["code"], may_write), ("partner", ["vendor"], never)),
        named(found.bom, ("item", ["p_lc"], never), ("item", ["c_lc"], never), ("bom", ["p_lc", "c_lc"], may_write)),
        named(found.stock, ("item", ["i_lc"], never)),
        named(found.lots, ("item", ["i_lc"], never), ("lot", ["i_lc", "batch"], may_write)),
        named(found.orders, ("order", ["code"], may_write), ("partner", ["who"], never)),
        named(found.lines, ("order", ["code"], never), ("item", ["i_lc"], never),
              ("line", ["code", F.col("line_no").cast("string")], may_write)),
        named(digests, ("file", ["kind", "digest"], F.lit(True))),
    ]
    names = parts[0]
    for part in parts[1:]:
        names = names.unionByName(part)
    return names.groupBy("bundle", "record").agg(F.max("writes").alias("writes"))


def _has_turn(bundles: DataFrame, named: DataFrame) -> DataFrame:
    """Bundles none of whose records may still be written by an earlier one. The first bundle always has its turn."""
    writers = named.filter("writes").groupBy("record").agg(F.min("bundle").alias("first"))
    must_wait = named.join(writers.hint("merge"), "record").filter(F.col("first") < F.col("bundle")).select("bundle").distinct()
    return bundles.join(must_wait, "bundle", "left_anti")


def _load_step(t: Tables, files: DataFrame, bundles: DataFrame, step: str, date_order: str | None, settings: Settings,
               default_warehouse: str) -> None:
    """Decide the bundles whose turn has come, and write what they load to ``step``."""
    found = classify_bundles(t, files, date_order, settings, default_warehouse)
    digests = file_digests(files)
    outcomes = found.outcomes().join(digests.hint("merge"), "path")
    errors = cut_lineage(
        outcomes.filter(F.col("outcome") == "error")
        .join(found.parsed.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("message")).hint("merge"), "path", "left")
        .select("bundle", "path", "kind", "row_no", F.coalesce("message", F.lit("row refused")).alias("message"))
    )
    # A file that can't be parsed stays so: its bundle loads nothing, and none waits for it.
    hopeless = errors.filter(F.col("row_no").isNull()).select("bundle").distinct()
    named = cut_lineage(_named_records(found, digests).join(hopeless.withColumn("hopeless", F.lit(True)), "bundle", "left")
                        .select("bundle", "record", (F.col("writes") & F.col("hopeless").isNull()).alias("writes")))
    failed = errors.select("bundle").distinct().withColumn("failed", F.lit(True))
    decided = cut_lineage(_has_turn(bundles, named).join(failed, "bundle", "left")
                          .select("bundle", "contents", F.col("failed").isNull().alias("applied")))
    applied = decided.filter("applied").select("bundle")
    for name, rows in new_rows(t, applied, found, settings).items():
        rows.select("bundle", *SCHEMAS[name].fieldNames()).write.parquet(f"{step}/{name}")
    data_rows = found.parsed.groupBy("path").agg(F.count("row_no").alias("data_rows"))
    digests.join(applied, "bundle", "left_semi").join(data_rows.hint("merge"), "path").select(
        "bundle", "kind", "digest", "data_rows", F.lit(settings.as_of).alias("applied_at")
    ).write.parquet(f"{step}/manifest")
    errors.join(decided, "bundle", "left_semi").write.parquet(f"{step}/errors")
    decided.write.parquet(f"{step}/decided")


def load_bundles(t: Tables, files: DataFrame, target: str, date_order: str | None = "dmy", settings: Settings = Settings(),
                 default_warehouse: str = "") -> DataFrame:
    """Load all bundles of ``files[path, kind, content]`` into tables under ``target``.

    Returns one row per row written by this call: ``bundle, table_name, row_key, quantity``,
    the applied files (table ``import_batches``) among them. A bundle with any error
    writes nothing. A file with the kind and content of one applied before is skipped.
    Running again with the same bundles writes nothing, not even for bundles that
    failed: they are tried again once their files differ.

    A row without a warehouse means ``default_warehouse``. Repeated rows of ``files``
    count once; rows without a folder or of an unknown kind are not read.
    """
    spark = t.spark
    before = finished_steps(spark, target)
    known = files.filter(F.col("kind").isin(*KINDS) & F.col("path").contains("/"))
    keyed = known.join(file_digests(known.select("path", "kind", F.coalesce("content", F.lit("")).alias("content")))
                       .distinct().hint("merge"), ["path", "kind"])
    one_each = cut_lineage(keyed.groupBy("bundle", "kind", "digest").agg(F.min(F.struct("path", "content")).alias("file"))
                           .select("bundle", "kind", "digest", "file.*"))
    bundles = cut_lineage(one_each.groupBy("bundle").agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list(F.concat("kind", F.lit(":"), "digest"))), ","), 256).alias("contents")))
    while True:
        steps = finished_steps(spark, target)
        waiting = bundles.join(_read(spark, steps, "decided", DECIDED).hint("merge"), ["bundle", "contents"], "left_anti")
        if waiting.isEmpty():
            break
        applied = _read(spark, steps, "manifest", MANIFEST).hint("merge")
        unread = one_each.join(waiting, "bundle", "left_semi").join(applied, ["kind", "digest"], "left_anti")
        _load_step(with_loaded(t, target), unread, waiting, f"{target}/step-{uuid.uuid4().hex}", date_order, settings, default_warehouse)
    return written_rows(with_loaded(t, target), [s for s in finished_steps(spark, target) if s not in before])


def written_rows(t: Tables, steps: list[str]) -> DataFrame:
    """What the given steps wrote, by the codes that people know the records by. ``t`` holds the loaded rows."""

    def rows(name: str) -> DataFrame:
        return _read(t.spark, steps, name, T.StructType([T.StructField("bundle", T.StringType()), *SCHEMAS[name].fields]))

    def codes(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col("id").alias(key), F.col("code").alias(f"{key}_code")).hint("merge")

    def written(df: DataFrame, name: str, key: Column, quantity: Column = F.lit(None)) -> DataFrame:
        return df.select("bundle", F.lit(name).alias("table_name"), key.alias("row_key"),
                         quantity.cast("decimal(14,4)").alias("quantity"))

    slash = F.lit("/")
    parts = [written(rows(name), name, F.col("code")) for name in ("partners", "products", "trade_orders")] + [
        written(rows("bom_lines").join(codes(t.products, "parent_id"), "parent_id").join(codes(t.products, "component_id"), "component_id"),
                "bom_lines", F.concat("parent_id_code", slash, "component_id_code"), F.col("quantity")),
        written(rows("batches").join(codes(t.products, "item_id"), "item_id"), "batches", F.concat("item_id_code", slash, "code")),
        written(rows("order_lines").join(codes(t.trade_orders, "order_id"), "order_id"),
                "order_lines", F.concat("order_id_code", slash, F.col("line_no").cast("string")), F.col("quantity")),
        written(rows("stock_moves"), "stock_moves", F.col("event_key"), F.col("quantity")),
        written(_read(t.spark, steps, "manifest", MANIFEST), "import_batches", F.concat("kind", F.lit(":"), "digest"), F.col("data_rows")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
