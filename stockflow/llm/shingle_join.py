"""Near duplicates: an exact Jaccard join of word-shingle sets.

Documents with equal sets count once. Every set's shingles are put in one
global order, the corpus's frequent ones last; two sets that are similar enough
share a shingle among the first few of each, so only those go into the index
lists. Entries that lie too late in their sets, or whose sets differ too much in
size, are skipped.

Most members of a list are alike. Each set is therefore first compared with one
leader only. What is left are sets of one list in different components: a
foreign set is compared with a leader, and the answers for the leader's
followers are derived from that - a follower shares at most as much with it as
the leader does plus what the follower has beyond the leader. Only followers
that could still reach the threshold are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.components import connected_components
from stockflow.llm.batches import in_parts
from stockflow.session import cut_lineage, job_step

WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
KEY = ["set_id", "n"]
NO_ID = 1 << 62  # rows without an id get a number from here on
PLACES = 1 << 26  # bits that tell which texts are asked for


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles, A-Z in lower
    case; fewer words count as one shingle, no word as none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        out = (out ^ each[i : len(each) - size + 1 + i]) * MIX
        out ^= out >> np.uint64(31)
    return np.unique(out)


def set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def sketch(hashes: np.ndarray) -> bytes:
    """How many of the set's shingles fall into each of about half as many buckets."""
    buckets = max(32, 1 << max(len(hashes) - 1, 1).bit_length() - 1)
    return np.minimum(np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets), 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """No two sets with these sketches share more shingles than this."""
    x, y = (np.frombuffer(side, np.uint8).astype(np.int64) for side in (a, b))
    x, y = (np.where(side == 255, 1 << 40, side) for side in (x, y))  # a full bucket may hold any number
    size = min(len(x), len(y))
    return int(np.minimum(x.reshape(-1, size).sum(0), y.reshape(-1, size).sum(0)).sum())


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def describe(texts: DataFrame, often: int = 8, block: int = 1_000_000) -> DataFrame:
    """A row (id, set_id, n, sketch) per document, and rows (shingle, times) of shingles
    that occur ``often`` times or more in a block of a task's shingles."""

    def rows(batches):
        held, size = [], 0

        def frequent():
            found, times = np.unique(np.concatenate(held), return_counts=True)
            found, times = found[times >= often], times[times >= often]
            nothing = pa.nulls(len(found), pa.int64())
            return pa.RecordBatch.from_arrays([pa.nulls(len(found), id_type), nothing, nothing, signed(found), pa.array(times), pa.nulls(len(found), pa.binary())], names)

        names = ["id", "set_id", "n", "shingle", "times", "sketch"]
        for batch in in_parts(batches):
            id_type = batch.column("id").type
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            nothing = pa.nulls(len(batch), pa.int64())
            ids, sizes = pa.array(map(set_id, sets), pa.int64()), pa.array(map(len, sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, sizes, nothing, nothing, pa.array(map(sketch, sets), pa.binary())], names)
            held += sets
            size += sum(map(len, sets))
            if size > block:
                yield frequent()
                held, size = [], 0
        if held:
            yield frequent()

    return texts.mapInArrow(rows, f"id {texts.schema['id'].dataType.simpleString()}, set_id long, n long, shingle long, times long, sketch binary")


def index_entries(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """(shingle, set_id, n, at, odd): the first shingles of each set in the global
    order. ``odd`` is how many thousandths of the set are not frequent in the
    corpus: an original is less odd than its edited copies."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches):
        known, times = shared.value
        listed = set()  # copies have the same entries; a task lists a set once
        for batch in in_parts(batches):
            if len(listed) > 1_000_000:
                listed.clear()
            out = []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                if not len(found) or (own := set_id(found)) in listed:
                    continue
                listed.add(own)
                rank = np.zeros(len(found), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, times[at], 0)
                n = len(found)
                first = found[np.lexsort((found, rank))[: n - int(np.ceil(threshold * n - 1e-9)) + 1]]
                out.append((first, own, n, int(1000 * (rank == 0).mean())))
            lengths = [len(x[0]) for x in out]
            each = lambda i: pa.array(np.repeat(np.array([x[i] for x in out], np.int64), lengths))
            yield pa.RecordBatch.from_arrays(
                [signed(np.concatenate([x[0] for x in out] or [np.empty(0, np.uint64)])), each(1), each(2),
                 pa.array(np.concatenate([np.arange(k) for k in lengths] or [np.empty(0)]).astype(np.int64)), each(3)],
                ["shingle", "set_id", "n", "at", "odd"])

    return texts.mapInArrow(rows, "shingle long, set_id long, n long, at long, odd long")


def only_with(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``texts`` whose id is among ``ids``, and a few others.

    A join would send every text over the network to find the wanted ones. Here each id
    sets one of ``PLACES`` bits, 8 MB at most, and texts whose bit is not set stay where they are.
    """
    place = F.xxhash64("id").bitwiseAND(F.lit(PLACES - 1)) + 1  # Spark's bitmaps count from 1
    # Dealt by bitmap first, so that no task makes a part of every bitmap.
    placed = ids.select(place.alias("place")).select("place", F.bitmap_bucket_number("place").alias("bucket")).repartition("bucket")
    bits = np.zeros(PLACES // 8, np.uint8)
    for row in placed.groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def asked_for(place: pd.Series) -> pd.Series:
        at = place.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return texts.filter(asked_for(place))


def overlaps(pairs: DataFrame, with_texts) -> DataFrame:
    """``pairs`` (a, an, b, bn) with ``shared``, the size of the intersection.

    The texts travel, not their shingles, which take more room. ``b`` names few
    sets, each in many pairs; their texts come second and are kept for a while.
    """

    def shared(batches):
        names, known = ["a", "an", "b", "bn"], {}
        for batch in in_parts(batches):
            out = []
            for a, b, left, right in zip(*(batch.column(c) for c in ("a", "b", "left", "right"))):
                if (b := b.as_py()) not in known:
                    if len(known) == 64:
                        known.clear()
                    known[b] = shingles(right.as_py())
                own = shingles(left.as_py())
                # Under a repeated id there can be another text than the one asked for.
                fits = set_id(own) == a.as_py() and set_id(known[b]) == b
                if not fits:
                    del known[b]
                out.append(len(np.intersect1d(own, known[b], assume_unique=True)) if fits else None)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(out, pa.int64())], [*names, "shared"])

    # A text that stands in the table twice under one id is met twice.
    return with_texts(pairs).mapInArrow(shared, "a long, an long, b long, bn long, shared long").filter("shared is not null").distinct()


def bounded(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (a, an, b, bn, ...) with ``most``, a bound on what they share that needs no texts."""
    columns = pairs.columns

    def bounds(batches):
        for batch in in_parts(batches, 4096):
            most = pa.array(map(most_shared, batch.column("left").to_pylist(), batch.column("right").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), most], [*columns, "most"])

    named = lambda k, s: sketches.select(F.col("set_id").alias(k), F.col("n").alias(f"{k}n"), F.col("sketch").alias(s))
    both = pairs.join(named("a", "left"), ["a", "an"]).join(named("b", "right"), ["b", "bn"])
    return both.mapInArrow(bounds, ", ".join(f"{c} long" for c in [*columns, "most"]))


def needed(an: Column, bn: Column, threshold: float) -> Column:
    """The smallest intersection at which two sets of these sizes link; in whole
    hundredths, so that sets exactly at the threshold link."""
    t = round(100 * threshold)
    return F.ceil(t * (an + bn) / F.lit(100 + t) - 1e-9)


def listed_entries(entries: DataFrame) -> DataFrame:
    """The entries whose shingle stands among the first of several sets, each once.

    Most shingles occur in one set only. The entries pass in order of shingle and
    set, so that a look at the neighbours tells them, and they are never written.
    """

    def rows(batches):
        held, shown = None, False  # the last entry so far, and whether the one before shares its shingle
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            shingle, owner = (table[c].to_numpy() for c in ("shingle", "set_id"))
            same = shingle[1:] == shingle[:-1]
            new = np.append(True, ~same | (owner[1:] != owner[:-1]))
            table, shingle = table.filter(pa.array(new)), shingle[new]
            same = shingle[1:] == shingle[:-1]
            before = np.append(shown, same)
            done = table.slice(0, len(table) - 1).filter(pa.array(before[:-1] | same))
            held, shown = table.slice(len(table) - 1).combine_chunks().to_batches()[0], bool(before[-1])
            yield from done.to_batches()
        if held is not None and shown:
            yield held

    in_order = entries.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    return cut_lineage(in_order.mapInArrow(rows, entries.schema))


@job_step
def link_leaders(entries: DataFrame, with_texts, sketches: DataFrame, threshold: float) -> DataFrame:
    """(a, an, b, bn, shared): each set linked with the leader that it meets most often, if they are similar enough."""
    # The least odd set of each list and size band leads it.
    entries = entries.withColumn("band", F.floor(F.log(F.col("n")) / F.log(F.lit(1 / threshold))))
    leads = cut_lineage(entries.groupBy("shingle", "band").agg(F.min(F.struct("odd", "n", "set_id")).alias("lead")))
    leads = leads.select("shingle", "band", F.col("lead.set_id").alias("b"), F.col("lead.n").alias("bn"))
    shared = entries.join(leads, ["shingle", "band"])
    votes = (shared.select(F.col("set_id").alias("a"), F.col("n").alias("an"), "b", "bn", "at").filter("a <> b")
             .groupBy("a", "an", "b", "bn").agg(F.count("*").alias("count"), F.min("at").alias("at")))
    enough = needed(F.col("an"), F.col("bn"), threshold)
    votes = votes.filter(F.col("an") - F.col("at") >= enough)
    chosen = votes.groupBy("a", "an").agg(F.max(F.struct("count", "b", "bn")).alias("best")).select("a", "an", "best.b", "best.bn")
    # Most sets only share a few phrases with their leader. Their sketches tell, so those texts need not travel.
    likely = cut_lineage(bounded(chosen, sketches).filter(F.col("most") >= enough).drop("most"))
    return overlaps(likely, with_texts).filter(F.col("shared") >= enough)


@job_step
def mixed_lists(entries: DataFrame, led: DataFrame) -> DataFrame:
    """The lists that several components meet in: every set with its component, its
    leader, what it shares with that, and the list's largest component, ``main``."""
    group = connected_components(led.select("a", "b"))
    follows = led.select(F.col("a").alias("set_id"), F.col("an").alias("n"), F.col("b").alias("leader"), F.col("bn").alias("leader_n"), "shared")
    members = (entries.select("shingle", *KEY, "at").join(follows, KEY, "left").join(group.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("shingle", *KEY, "at", F.coalesce("component", "set_id").alias("component"), F.coalesce("leader", "set_id").alias("leader"),
                       F.coalesce("leader_n", "n").alias("leader_n"), F.coalesce("shared", "n").alias("with_leader")))
    members = cut_lineage(members)
    sizes = members.groupBy("shingle", "component").count()
    mixed = (sizes.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("k")).filter("k > 1")
             .select("shingle", F.col("main.component").alias("main")))
    return members.join(cut_lineage(mixed), "shingle")


@job_step
def link_components(lists: DataFrame, with_texts, sketches: DataFrame, threshold: float) -> DataFrame:
    """(a, an, b, bn, shared) between sets of different components; the largest
    component of a list is only met by the others."""
    other = lists.filter("component <> main").select(
        "shingle", F.col("set_id").alias("a"), F.col("n").alias("an"), F.col("at").alias("a_at"), F.col("component").alias("a_component"))
    met = lists.select("shingle", F.col("set_id").alias("b"), F.col("n").alias("bn"), F.col("at").alias("b_at"), "component", "leader", "leader_n", "with_leader", "main")
    enough = needed(F.col("an"), F.col("bn"), threshold)
    candidates = other.join(met, "shingle").filter(
        (F.col("a_component") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("b")))
        & (F.least(F.col("an") - F.col("a_at"), F.col("bn") - F.col("b_at")) >= enough))
    candidates = cut_lineage(candidates.select("a", "an", "b", "bn", "leader", "leader_n", "with_leader").distinct())

    leaders = cut_lineage(bounded(candidates.select("a", "an", F.col("leader").alias("b"), F.col("leader_n").alias("bn")).distinct(), sketches))
    followers = cut_lineage(bounded(candidates.filter("b <> leader"), sketches).filter(F.col("most") >= enough))
    to_leader = cut_lineage(overlaps(leaders.filter(F.col("most") >= enough).select("a", "an", "b", "bn"), with_texts))
    # Where the bound already rules a leader out, it stands for the number shared.
    known = to_leader.unionByName(leaders.filter(F.col("most") < enough).withColumnRenamed("most", "shared"))
    derived = known.select("a", "an", F.col("b").alias("leader"), F.col("bn").alias("leader_n"), F.col("shared").alias("leader_shares"))
    possible = followers.join(derived, ["a", "an", "leader", "leader_n"]).filter(F.col("leader_shares") + F.col("bn") - F.col("with_leader") >= enough)
    rest = overlaps(cut_lineage(possible.select("a", "an", "b", "bn")), with_texts)
    return to_leader.unionByName(rest).filter((F.col("shared") >= enough) & (F.col("a") != F.col("b")))


@job_step
def link_sets(entries: DataFrame, with_texts, sketches: DataFrame, threshold: float) -> DataFrame:
    """(a, an, b, bn): enough links between sets to connect every component."""
    entries = listed_entries(entries)
    led = link_leaders(entries, with_texts, sketches, threshold)
    return led.unionByName(link_components(mixed_lists(entries, led), with_texts, sketches, threshold)).select("a", "an", "b", "bn")


@job_step
def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75,
                          frequent_shingles: int = 200_000) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``, the
    smallest id that links reach, its own included.

    Two documents link when the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``. A null or empty text has no shingles and
    links with nothing. Rows that share an id count as documents of their own,
    each returned; rows without an id link like others, and a group in which no
    row has one keeps a null component. Ids are whole numbers below 2**62. An empty table gives an empty result; other columns are not
    read. At most ``frequent_shingles`` shingles, the most frequent, are
    broadcast; they only order the lists.
    """
    # A row without an id is known by a number made from its text, above all ids.
    unnamed = F.xxhash64(text_col).bitwiseAND(F.lit(NO_ID - 1)).bitwiseOR(F.lit(NO_ID))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), unnamed).alias("id"), F.col(text_col).alias("text"))
    facts = cut_lineage(describe(texts))
    often = (facts.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "shingle").limit(frequent_shingles).toPandas())
    known = often["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    frequent = (known[order], often["times"].to_numpy(np.int64)[order])

    documents = facts.filter("set_id is not null").select("id", *KEY)
    sketches = cut_lineage(facts.filter("n > 0").select(*KEY, "sketch").dropDuplicates(KEY))
    classes = cut_lineage(documents.filter("n > 0").groupBy(*KEY).agg(F.min("id").alias("first_id")))

    def with_texts(pairs: DataFrame) -> DataFrame:  # one text of each set
        ids = lambda k: classes.select(F.col("set_id").alias(k), F.col("n").alias(f"{k}n"), F.col("first_id").alias("id"))
        left = cut_lineage(pairs.join(ids("a"), ["a", "an"]))
        right = cut_lineage(pairs.select("b", "bn").distinct().join(ids("b"), ["b", "bn"]))
        wanted = only_with(texts, left.select("id").unionByName(right.select("id")))
        named = lambda rows, name: rows.join(wanted, "id").drop("id").withColumnRenamed("text", name)
        return named(left, "left").join(named(right, "right"), ["b", "bn"])

    links = link_sets(index_entries(texts, frequent, threshold), with_texts, sketches, threshold)
    ids = lambda k: classes.select(F.col("set_id").alias(k), F.col("n").alias(f"{k}n"), F.col("first_id").alias(f"{k}_id"))
    linked = links.join(ids("a"), ["a", "an"]).join(ids("b"), ["b", "bn"]).select("a_id", "b_id")
    reached = connected_components(linked, "a_id", "b_id")
    found = classes.join(reached, F.col("first_id") == F.col("node"), "left").select(*KEY, F.coalesce("component", "first_id").alias("component"))
    named = lambda c: F.when(c < NO_ID, c)
    return (documents.join(cut_lineage(found), KEY, "left")
            .select(named(F.col("id")).alias(id_col), F.col("n").alias("n_shingles"), named(F.coalesce("component", "id")).alias("component_id")))
