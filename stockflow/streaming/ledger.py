"""Keeping the ledger and stock balances current as movements stream in.

Movements arrive as files of the feed (in ``received_at`` order) and are
read with ``readStream`` and an explicit schema. Every micro-batch runs in
``foreachBatch``:

* the earliest row per event key (``received_at``, then ``id``) is the
  candidate; keys already in the ledger from earlier batches are dropped
  with an anti join, so a key is appended once no matter how late or how
  often it arrives. No watermark: event keys are unique forever, and
  dropping a late movement would corrupt balances;
* the batch's output is written to a folder named after the batch id in
  overwrite mode. When a restart replays a batch, Spark gives it the same
  id and data, so the replay rewrites the same folder and adds nothing;
  earlier batches are read only up to ``batch_id - 1``;
* counted event keys are kept in a key index partitioned by a hash bucket
  of the key, and a batch reads only the buckets its own keys fall in, so
  small batches do not scan every key seen so far.

The streaming checkpoint and all output live in a shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import checkpoint_dir
from stockflow.sources.tables import SCHEMAS

LEDGER_SCHEMA = SCHEMAS["stock_moves"]
OUT_COLUMNS = [
    "id", "item_id", "warehouse_id", "batch_id", "line_id", "production_order_id", "kind", "quantity", "reason",
    "event_key", "source_event", "created_at", "received_at",
]
REJECT_SCHEMA = T.StructType(list(LEDGER_SCHEMA.fields) + [T.StructField("rule", T.StringType())])
BALANCE_SCHEMA = "item_id bigint, warehouse_id bigint, on_hand decimal(18,3), moves bigint, last_created_at timestamp"


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows written by batches before ``before`` (folders ``batch=<n>``)."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    df = spark.read.schema(with_batch).parquet(folder)
    return df.filter(F.col("batch") < before).drop("batch")


def _earliest_per_key(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("event_key").orderBy("received_at", "id")
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _init(spark: SparkSession, folder: str, schema) -> None:
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/batch=-1")


def feed_stream(spark: SparkSession, feed: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def stream_ledger(spark: SparkSession, feed: str, out: str, files_per_batch: int | None = None,
                  available_now: bool = True):
    """Start the ledger stream: ``out/ledger``, ``out/rejects``, ``out/_checkpoint``.

    Rows with quantity 0 or a blank reason go to the rejects table with
    rule 'zero_quantity' or 'blank_reason'. Returns the StreamingQuery.
    """
    ledger_dir, rejects_dir, keys_dir = f"{out}/ledger", f"{out}/rejects", f"{out}/keys"
    _init(spark, ledger_dir, LEDGER_SCHEMA)
    _init(spark, rejects_dir, REJECT_SCHEMA)
    _write_keys(spark.createDataFrame([], KEY_SCHEMA), keys_dir, -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        rule = F.when(F.col("quantity") == 0, "zero_quantity").when(F.trim(F.coalesce("reason", F.lit(""))) == "", "blank_reason")
        tagged = batch.withColumn("rule", rule)
        tagged.filter(F.col("rule").isNotNull()).write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")
        valid = tagged.filter(F.col("rule").isNull()).drop("rule")
        fresh = _earliest_per_key(valid).join(_known_keys(spark, keys_dir, valid, batch_id), "event_key", "left_anti")
        fresh = fresh.select(*LEDGER_SCHEMA.fieldNames())
        fresh.write.mode("overwrite").parquet(f"{ledger_dir}/batch={batch_id}")
        _write_keys(spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_dir}/batch={batch_id}"), keys_dir, batch_id)

    writer = feed_stream(spark, feed, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, f"{out}/ledger", LEDGER_SCHEMA, 1 << 62).select(*OUT_COLUMNS)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, f"{out}/rejects", REJECT_SCHEMA, 1 << 62)


KEY_SCHEMA = T.StructType([T.StructField("event_key", T.StringType())])

# Hash buckets of the event-key index: more buckets let small batches read
# less of the index; each batch writes at most one file per bucket.
KEY_BUCKETS = 64


def _bucket() -> "F.Column":
    return F.pmod(F.xxhash64("event_key"), F.lit(KEY_BUCKETS)).cast("int")


def _write_keys(keys: DataFrame, folder: str, batch_id: int) -> None:
    keys.select("event_key", _bucket().alias("bucket")).repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(
        f"{folder}/batch={batch_id}"
    )


def _known_keys(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Keys counted by earlier batches, read only from the buckets ``batch`` touches."""
    buckets = [r[0] for r in batch.select(_bucket()).distinct().collect()]
    schema = T.StructType([T.StructField("event_key", T.StringType()), T.StructField("batch", T.LongType()),
                           T.StructField("bucket", T.IntegerType())])
    known = spark.read.schema(schema).parquet(folder)
    return known.filter(F.col("bucket").isin(buckets) & (F.col("batch") < batch_id)).select("event_key")
DELTA_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("warehouse_id", T.LongType()),
    T.StructField("on_hand", T.DecimalType(18, 3)), T.StructField("moves", T.LongType()),
    T.StructField("last_created_at", T.TimestampType()),
])


def _latest_before(spark: SparkSession, folder: str, batch_id: int) -> int:
    """The newest balance version written before ``batch_id`` (-1 is the empty start)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [
        int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
        if st.isDirectory() and st.getPath().getName().startswith("batch=")
    ]
    return max(v for v in versions if v < batch_id)


def stream_stock_balance(spark: SparkSession, feed: str, out: str, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Start the balance stream: ``out/keys`` (counted event keys) and
    ``out/balance`` (one full balance table per batch).

    Each batch counts the earliest row of every new event key and adds its
    per-(item, warehouse) change to the previous balance version, writing a
    new version named after the batch. A replayed batch reads the same
    previous version and rewrites the same folder.
    """
    keys_dir, balance_dir = f"{out}/keys", f"{out}/balance"
    _write_keys(spark.createDataFrame([], KEY_SCHEMA), keys_dir, -1)
    _init(spark, balance_dir, DELTA_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _earliest_per_key(batch).join(_known_keys(spark, keys_dir, batch, batch_id), "event_key", "left_anti")
        _write_keys(fresh, keys_dir, batch_id)
        delta = fresh.groupBy("item_id", "warehouse_id").agg(
            F.sum("quantity").alias("d_on_hand"), F.count("*").alias("d_moves"), F.max("created_at").alias("d_last"),
        )
        prev = spark.read.schema(DELTA_SCHEMA).parquet(f"{balance_dir}/batch={_latest_before(spark, balance_dir, batch_id)}")
        merged = prev.join(delta, ["item_id", "warehouse_id"], "full_outer").select(
            "item_id", "warehouse_id",
            (F.coalesce("on_hand", F.lit(0)) + F.coalesce("d_on_hand", F.lit(0))).cast("decimal(18,3)").alias("on_hand"),
            (F.coalesce("moves", F.lit(0)) + F.coalesce("d_moves", F.lit(0))).cast("bigint").alias("moves"),
            F.greatest("last_created_at", "d_last").alias("last_created_at"),
        )
        merged.write.mode("overwrite").parquet(f"{balance_dir}/batch={batch_id}")

    writer = feed_stream(spark, feed, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_balance(spark: SparkSession, out: str) -> DataFrame:
    """The newest balance version."""
    folder = f"{out}/balance"
    return spark.read.schema(DELTA_SCHEMA).parquet(f"{folder}/batch={_latest_before(spark, folder, 1 << 62)}")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
