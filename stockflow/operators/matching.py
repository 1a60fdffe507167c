"""Resolving typed references to records.

People type codes in any case, with partial codes or id prefixes. A
reference resolves to one record when exactly one matches exactly (code
ignoring case, or id text); otherwise partial matches (id prefix, code
prefix, name or code fragment) decide: one is a match, none is no match and
several are ambiguous, with the candidates listed.

Partial matching is an equi-join: fragments of codes (and prefixes of ids)
are exploded and joined on the typed value, so no reference is compared
with every record. Only values without an exact match take part, and
only fragments as long as one of those values are formed; the driver sees
just the short list of those lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.sources.tables import Tables


def _fragments(text: Column, lengths: list[int]) -> Column:
    """Every substring of ``text`` whose length is one of ``lengths``."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - F.lit(n - 1), F.lit(1)))
        return F.transform(starts, lambda s: F.substring(text, s, F.lit(n)))

    parts = [of_length(n) for n in lengths]
    return F.filter(F.flatten(F.array(*parts)), lambda x: F.length(x) > 0) if parts else F.array().cast("array<string>")


def _prefixes(text: Column, lengths: list[int]) -> Column:
    """The prefixes of ``text`` with the given lengths (where the text is long enough)."""
    return F.filter(
        F.array(*[F.when(F.length(text) >= n, F.substring(text, 1, n)) for n in lengths]), lambda x: x.isNotNull()
    ) if lengths else F.array().cast("array<string>")


def _spread(records: DataFrame) -> DataFrame:
    """``records`` for a join that shuffles them. Spark judges a table by its files, which
    say nothing of the fragments made from it, and might copy them all to every machine."""
    return records.hint("merge")


def resolve(refs: DataFrame, records: DataFrame, has_name: bool = False) -> DataFrame:
    """Resolve distinct ``refs.value`` against ``records[id, code, name?]``.

    Returns value, status ('matched', 'no_match', 'ambiguous'), matched_id
    and candidates (sorted ids; for 'ambiguous' only).
    """
    values = refs.select("value").distinct().filter(F.col("value").isNotNull())
    lv = values.withColumn("lv", F.lower("value"))
    recs = records.select("id", F.lower("code").alias("lcode"), *(["name"] if has_name else []))
    by_code = lv.join(_spread(recs.withColumnRenamed("lcode", "lv")), "lv").select("value", "id")
    by_id = values.join(_spread(records.select("id", F.col("id").cast("string").alias("value"))), "value").select("value", "id")
    exact = by_code.unionByName(by_id)

    # Only values without an exact match need partial matching, and only
    # fragments as long as one of those values can match them.
    open_values = lv.join(_spread(exact), "value", "left_anti").filter(F.col("value") != "")
    lengths = sorted(
        r[0] for r in open_values.select(F.length("value")).distinct().collect() if r[0] > 0
    )
    frag_source = F.lower("name") if has_name else F.col("lcode")
    frags = recs.select("id", F.explode(F.array_distinct(_fragments(frag_source, lengths))).alias("lv"))
    partial = open_values.join(_spread(frags), "lv").select("value", "id")
    if has_name:
        code_pre = recs.select("id", F.explode(F.array_distinct(_prefixes(F.col("lcode"), lengths))).alias("lv"))
        partial = partial.unionByName(open_values.join(_spread(code_pre), "lv").select("value", "id"))
    id_pre = records.select("id", F.explode(_prefixes(F.col("id").cast("string"), lengths)).alias("value"))
    partial = partial.unionByName(open_values.select("value").join(_spread(id_pre), "value").select("value", "id"))

    # A value has exact matches or partial ones, never both.
    hits = exact.unionByName(partial).filter(F.col("value") != "")
    found = values.withColumn("id", F.lit(None).cast("bigint")).unionByName(hits).groupBy("value").agg(
        F.sort_array(F.collect_set("id")).alias("ids"))
    n = F.size("ids")
    return found.select(
        "value", F.when(n == 1, "matched").when(n == 0, "no_match").otherwise("ambiguous").alias("status"),
        F.when(n == 1, F.col("ids")[0]).cast("bigint").alias("matched_id"),
        F.when(n > 1, F.col("ids")).otherwise(F.array().cast("array<bigint>")).alias("candidates"),
    )


def resolve_refs(t: Tables, refs: DataFrame, entity: str) -> DataFrame:
    """Resolve ``refs.value`` against one entity: order, production (run), product, customer or supplier."""
    if entity == "order":
        records, named = t.trade_orders.select("id", "code"), False
    elif entity == "production":
        records, named = t.production_orders.select("id", "code"), False
    elif entity == "product":
        records, named = t.products.select("id", "code", "name"), True
    elif entity in ("customer", "supplier"):
        records, named = t.partners.filter(F.col("kind") == entity).select("id", "code", "name"), True
    else:
        raise ValueError(f"unknown entity {entity!r}")
    return resolve(refs, records, named).withColumn("entity", F.lit(entity)).select(
        "value", "entity", "status", "matched_id", "candidates"
    )


def resolve_batches(t: Tables, refs: DataFrame) -> DataFrame:
    """Resolve ``refs[code, item_id?]`` to one lot: code ignoring case or id text.

    Several matching lots (items sharing a code, with no item named) are ambiguous.
    """
    has_item = "item_id" in refs.columns
    r = refs.select("code", *(["item_id"] if has_item else [])).distinct().withColumn("lc", F.lower("code"))
    lots = t.batches.select(F.col("id").alias("batch_id"), F.lower("code").alias("lc"), F.col("item_id").alias("lot_item"))
    by_code = r.join(lots, "lc")
    by_id = r.join(lots.drop("lc").withColumn("code", F.col("batch_id").cast("string")), "code")
    hits = by_code.select(r.columns + ["batch_id", "lot_item"]).unionByName(by_id.select(r.columns + ["batch_id", "lot_item"]))
    if has_item:
        hits = hits.filter(F.col("item_id").isNull() | (F.col("item_id") == F.col("lot_item")))
    keys = ["code"] + (["item_id"] if has_item else [])
    grouped = hits.select(*keys, "batch_id").distinct().groupBy(*keys).agg(
        F.sort_array(F.collect_list("batch_id")).alias("candidates")
    )
    out = r.join(grouped, keys, "left").withColumn("candidates", F.coalesce("candidates", F.array().cast("array<bigint>")))
    n = F.size("candidates")
    return out.select(
        *keys,
        F.when(n == 1, "matched").when(n == 0, "no_match").otherwise("ambiguous").alias("status"),
        F.when(n == 1, F.col("candidates")[0]).cast("bigint").alias("batch_id"),
        "candidates",
    )
