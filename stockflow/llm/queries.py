"""The corpus jobs, each over the whole tables under a path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.divergence import judge_quality
from stockflow.llm.language import fit_languages, identify_languages
from stockflow.llm.leaks import find_leaks
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.packing import pack_documents
from stockflow.llm.periodic_runs import collapse_runs
from stockflow.llm.preference import learn_preferences, score_quality
from stockflow.llm.ranked_search import search_documents
from stockflow.llm.repeats import remove_repeats
from stockflow.llm.shingle_join import group_near_duplicates
from stockflow.llm.simhash import group_by_fingerprint
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.warc import archive_pages

WORD_BPE = "word_bpe_49k.json"


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def vocabulary(name: str = WORD_BPE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths."""
    docs = table(spark, path, "documents")
    model = fit_languages(docs.filter(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model, score_col="score")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    packed = pack_documents(table(spark, path, "documents"), vocabulary())
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(table(spark, path, "documents"), vocabulary())


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """A quality score for every document, learned from labelled pairs."""
    docs = table(spark, path, "documents")
    model = learn_preferences(docs, table(spark, path, "labels").filter(~held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page as it reads back from the web archives written for it."""
    return archive_pages(table(spark, path, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Text statistics of every document and whether it looks like a language."""
    return judge_quality(table(spark, path, "documents"))


def license_labels(spark: SparkSession, path: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(table(spark, path, "documents"))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(table(spark, path, "documents"), table(spark, path, "benchmark"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return group_near_duplicates(table(spark, path, "documents"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    cut = remove_repeats(table(spark, path, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(table(spark, path, "documents"), table(spark, path, "benchmark"))


def fingerprint_groups(spark: SparkSession, path: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of similar ones."""
    return group_by_fingerprint(table(spark, path, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with the most repeats
    (null if none), and digests of the list of runs and of the text without repeats."""
    runs = collapse_runs(docs)
    # Fractions are compared by their cross products; of equal ones the first stays.
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = runs.withColumn("top", strongest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
