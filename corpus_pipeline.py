"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, path)`` and returns a DataFrame that is written
as Parquet and read again for the next one. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.language import UNDETERMINED, fit_languages, identify_languages
from stockflow.llm.leaks import find_leaks
from stockflow.llm.packing import pack_documents
from stockflow.llm.queries import table, vocabulary
from stockflow.llm.repeats import remove_repeats
from stockflow.llm.shingle_join import group_near_duplicates
from stockflow.session import checkpoint_dir, cut_lineage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no n-gram of any language.

    Without a single labelled document there is nothing to tell by, and all are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    found = identify_languages(docs.select(*COLUMNS), model, lang_col="__lang", score_col="__score")
    return found.filter((F.col("__lang") != UNDETERMINED) & (F.col("__score") > 0.5)).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of near duplicates, keep one row: that with the smallest id, or one without an id if none has any.

    Rows are told apart by a number of their own, because ids can repeat or be missing.
    """
    rows = cut_lineage(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("__row")))
    groups = group_near_duplicates(rows, id_col="__row").join(rows.select("__row", "doc_id"), "__row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    return rows.join(cut_lineage(first.select("first.__row")), "__row", "left_semi").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Remove passages that occur twice or more; a document that is left without text goes."""
    cut = remove_repeats(docs.select(*COLUMNS))
    # A cut can fall inside a character, whose rest is dropped.
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", ""))
    left = cut.withColumn("text", F.coalesce(text, F.col("text"))).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that hold a benchmark item; they are told by their text, because ids can be missing."""
    keyed = docs.withColumn("__text", F.sha2("text", 256))
    leaks = find_leaks(keyed, table(spark, path, "benchmark"), id_col="__text").select("__text").distinct()
    return keyed.join(cut_lineage(leaks), "__text", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``path``; each stage's table goes to the shared checkpoint folder."""
    docs = table(spark, path, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
