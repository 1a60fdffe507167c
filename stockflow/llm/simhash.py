"""Near duplicates by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into segments of two bits, and each segment is mapped to
its number of set bits. The Manhattan distance of two such vectors is never more
than the number of bits in which the fingerprints differ, so similar ones are
close on that grid. Every fingerprint is entered in its own grid cell and in
those one step away: two that are at most two steps apart share a cell. What
meets in a cell is then compared bit by bit.

Cells that many fingerprints share are cut finer: with segments of one bit the
distance is exact, and a cell can't hold more than 65 fingerprints. So no list
and no comparison grows with the size of a group of copies.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.components import connected_components
from stockflow.llm.batches import in_parts
from stockflow.session import cut_lineage, job_step

WORDS = 3
SEED = 42
LOW_BITS = 0x5555555555555555  # the lower bit of each two-bit segment


def fingerprint(text: str | None, block: int = 65_536) -> int:
    """The SimHash of the text's three-word shingles, repeats included: a bit is set
    if more than half of their hashes have it. A text without words has 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(len(words) - WORDS + 1, 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(WORDS)]) if len(words) >= WORDS else [words])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, block):
        bits = np.unpackbits(hashes[start : start + block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def fingerprints(texts: DataFrame) -> DataFrame:
    """(id, fingerprint) of every row; the 64 bits are held in a signed long."""

    def rows(batches):
        for batch in in_parts(batches):
            found = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return texts.mapInArrow(rows, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(bits: Column) -> Column:
    """The number of set bits of each two-bit segment, packed like the segments."""
    upper = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseXOR(upper).bitwiseAND(F.lit(LOW_BITS)).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS)), 1))


def cells_around(counts: Column) -> Column:
    """A grid cell and every cell in which one segment holds one bit more or less."""
    masks = lambda pattern: F.array(*[F.lit(signed(pattern << i)) for i in range(0, 64, 2)])
    # 0 and 1 differ in the lower bit (no step from 2), 1 and 2 in both (no step from 0).
    steps = F.concat(F.filter(masks(1), lambda m: counts.bitwiseAND(F.shiftleft(m, 1)) == 0),
                     F.filter(masks(3), lambda m: counts.bitwiseAND(m) != 0))
    return F.concat(F.array(counts), F.transform(steps, lambda m: counts.bitwiseXOR(m)))


def bits_around(bits: Column) -> Column:
    """A fingerprint and those that differ from it in one bit."""
    return F.concat(F.array(bits), F.transform(F.array(*[F.lit(signed(1 << i)) for i in range(64)]), lambda m: bits.bitwiseXOR(m)))


@job_step
def link_fingerprints(distinct: DataFrame, crowd: int = 32) -> DataFrame:
    """(a, b): links enough to connect all distinct ``fingerprint`` values that
    differ in at most two bits, directly or through others.

    Cells with more than ``crowd`` fingerprints are cut finer.
    """
    counts = distinct.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
    listed = counts.select("fingerprint", F.explode(cells_around(F.col("counts"))).alias("cell"))
    shared = cut_lineage(listed.groupBy("cell").count().filter("count > 1"))
    met = cut_lineage(listed.join(shared, "cell"))

    few = met.filter(F.col("count") <= crowd)
    a, b = (few.select("cell", F.col("fingerprint").alias(name)) for name in ("a", "b"))
    compared = a.join(b, "cell").filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))

    crowded = met.filter(F.col("count") > crowd).select("fingerprint").distinct()
    finer = crowded.select("fingerprint", F.explode(bits_around(F.col("fingerprint"))).alias("cell"))
    lists = finer.groupBy("cell").agg(F.collect_list("fingerprint").alias("all")).filter(F.size("all") > 1)
    close = lists.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).filter("a <> b")
    return compared.select("a", "b").unionByName(close).distinct()


@job_step
def group_by_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = 32) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links reach, its own included.

    Documents link when their fingerprints differ in two bits or fewer. Null and
    empty texts have fingerprint zero and link like any other. Rows that share an
    id are each returned; rows without an id link like others, and a group in
    which no row has one keeps a null component. An empty table gives an empty
    result; other columns are not read.
    """
    found = cut_lineage(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    distinct = cut_lineage(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    reached = connected_components(link_fingerprints(distinct, crowd))
    groups = distinct.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = cut_lineage(groups.join(named, "component").select("fingerprint", "component_id"))
    return found.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
