"""Removing every passage that occurs twice or more in a corpus.

A passage is a byte string of ``length`` bytes. To meet its copies it is filed
under its anchor: the 32 bytes in it that hash lowest. Passages with one anchor
that start next to each other form a segment. Segments that occur twice are
repeated as a whole; where segments share an anchor but differ, a suffix array
over them finds the passages that they have in common.

An anchor with very many different segments is refined first: its passages are
split by their distance from the anchor and filed under the longer string that
all of them share, until every group is small. So no task ever holds an
unbounded group, and no passage is left out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts
from stockflow.llm.suffix_array import common_prefixes, suffix_array
from stockflow.session import cut_lineage, job_step

ANCHOR = 32  # bytes, a power of two
GROUP_LIMIT = 2048  # different segments that one suffix array may take from one anchor
BLOCK_BYTES = 1 << 18  # a suffix array takes about 90 times its text in memory
_BYTE_HASH = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of passage starts with one anchor: first and last start, the
    anchor's place and its hash. Ties go to the leftmost, so that equal passages
    have equal anchors wherever they stand."""
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, np.empty(0, np.uint64)
    h, size = _BYTE_HASH[data], 1
    while size < ANCHOR:
        h = (h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) ^ (h[size:] + (h[size:] >> np.uint64(29)))
        size *= 2
    h ^= h >> np.uint64(32)
    best, place, span, wanted = (h >> np.uint64(16)).astype(np.uint32), np.arange(len(h), dtype=np.int32), 1, length - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        left = best[:-step] <= best[step:]
        place = np.where(left, place[:-step], place[step:])
        best = np.minimum(best[:-step], best[step:])
        span += step
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    at = place[first].astype(np.int64)
    return first, last, at, h[at]


def signed(x: int) -> int:
    return x - (1 << 63)


def list_segments(texts: DataFrame, length: int) -> DataFrame:
    """(id, own, anchor, segment, start, stop, back) for each segment of each text.
    Passages start from ``start`` to ``stop``; the anchor is ``back`` bytes after
    ``start``. ``segment`` is a hash of the segment's bytes."""

    def rows(batches):
        for batch in in_parts(batches):
            ids, out = [], [[], [], [], [], []]
            per = []
            for text in batch.column("text").to_pylist():
                data = (text or "").encode("utf-8", "replace")
                first, last, at, h = anchors(np.frombuffer(data, np.uint8), length)
                per.append(len(first))
                out[0].append(h.view(np.int64))
                out[1].append(np.array([signed(xxhash.xxh3_64_intdigest(data[a : b + length])) for a, b in zip(first.tolist(), last.tolist())], np.int64))
                out[2].append(first)
                out[3].append(last)
                out[4].append(at - first)
            index = pa.array(np.repeat(np.arange(len(batch)), per))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(index), batch.column("own").take(index), *[pa.array(np.concatenate(x)) for x in out]], names)

    names = ["id", "own", "anchor", "segment", "start", "stop", "back"]
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {id_type}, own long, anchor long, segment long, start long, stop long, back long")


def shared_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each of the segments, the passage starts that some other place in them repeats."""
    text = np.frombuffer(b"\0".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    is_start = np.zeros(len(text) + 1, np.int64)
    np.add.at(is_start, begins, 1)
    np.add.at(is_start, begins + sizes - length + 1, -1)
    is_start = np.cumsum(is_start)[:-1] > 0
    order = suffix_array(text)
    run = np.cumsum(common_prefixes(text, order)[order] < length)  # suffixes in one run share a passage
    twice = np.bincount(run, weights=is_start[order]) >= 2
    repeated = np.zeros(len(text), bool)
    repeated[order] = twice[run]
    repeated &= is_start
    return [np.flatnonzero(repeated[b : b + n - length + 1]) for b, n in zip(begins, sizes)]


def compare(groups: DataFrame, length: int) -> DataFrame:
    """(anchor, segment, first, last): runs of repeated starts, relative to the
    whole segment, from rows (key, anchor, segment, shift, data)."""

    def rows(batches):
        held, size, key = [], 0, None

        def found():
            out = []
            for (anchor, segment, shift, _), starts in zip(held, shared_starts([x[3] for x in held], length)):
                if len(starts):
                    breaks = np.flatnonzero(np.diff(starts) > 1)
                    for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist()):
                        out.append((anchor, segment, shift + a, shift + b))
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 4)], ["anchor", "segment", "first", "last"])

        for batch in in_parts(batches):
            for row in zip(*[batch.column(c).to_pylist() for c in ("key", "anchor", "segment", "shift", "data")]):
                if row[0] != key and size > BLOCK_BYTES:
                    yield found()
                    held, size = [], 0
                key = row[0]
                held.append(row[1:])
                size += len(row[4])
        if held:
            yield found()

    dealt = groups.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(rows, "anchor long, segment long, first long, last long")


def refine(groups: DataFrame, length: int) -> DataFrame:
    """Split each row's range of distances from the anchor in two. A row's new key
    is the string that all passages in its half share."""

    def rows(batches):
        names = ["key", "anchor", "segment", "shift", "back", "low", "high", "data"]
        for batch in in_parts(batches):
            out = []
            for row in batch.to_pylist():
                data, back = row["data"], row["back"]
                nearest = back - (len(data) - length)  # distance of the last start; the first lies `back` before the anchor
                middle = (row["low"] + row["high"]) // 2
                for low, high in ((row["low"], middle), (middle + 1, row["high"])):
                    far, near = min(back, high), max(nearest, low)
                    if far >= near:
                        part = data[back - far : back - near + length]
                        common = data[back - low : back - high + length]
                        key = signed(xxhash.xxh3_64_intdigest(common, seed=(row["anchor"] + low * 1009 + high) & (1 << 63) - 1))
                        out.append((key, row["anchor"], row["segment"], row["shift"] + back - far, far, low, high, part))
            types = [pa.int64()] * 7 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 8, types)], names)

    return groups.mapInArrow(rows, "key long, anchor long, segment long, shift long, back long, low long, high long, data binary")


@job_step
def find_repeats(texts: DataFrame, length: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """(id, own, start, end) of repeated byte ranges; ranges of one text may overlap."""
    places = cut_lineage(list_segments(texts, length))
    counted = places.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(F.struct("id", "own", "start", "stop", "back")).alias("one"))
    counted = cut_lineage(counted)
    anchor = counted.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).filter("all > 1")
    several = cut_lineage(anchor.filter("kinds > 1").select("anchor"))
    whole = counted.filter("n > 1").select("anchor", "segment", F.lit(0).cast("long").alias("first"), (F.col("one.stop") - F.col("one.start")).alias("last"))

    # One text for each different segment of an anchor that has several.
    chosen = cut_lineage(counted.join(several, "anchor").select("anchor", "segment", "one.*"))
    listed = chosen.groupBy("id", "own").agg(F.collect_list(F.struct("anchor", "segment", "start", "stop", "back")).alias("cuts"))

    def cut(batches):
        for batch in in_parts(batches):
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                data, cuts = (text.as_py() or "").encode("utf-8", "replace"), cuts.as_py()
                parts = [data[c["start"] : c["stop"] + length] for c in cuts]
                fields = [pa.array([c[k] for c in cuts], pa.int64()) for k in ("anchor", "anchor", "segment", "back")]
                yield pa.RecordBatch.from_arrays([*fields, pa.array(parts, pa.binary())], ["key", "anchor", "segment", "back", "data"])

    groups = texts.join(listed, texts["id"].eqNullSafe(listed["id"]) & (texts["own"] == listed["own"])).select("text", "cuts")
    groups = (groups.mapInArrow(cut, "key long, anchor long, segment long, back long, data binary").dropDuplicates(["anchor", "segment"])
              .select("key", "anchor", "segment", F.lit(0).cast("long").alias("shift"), "back", F.lit(0).cast("long").alias("low"),
                      F.lit(length - ANCHOR).cast("long").alias("high"), "data"))
    groups = cut_lineage(groups)
    found = whole
    while True:
        sizes = groups.groupBy("key").count()
        crowded = cut_lineage(sizes.filter(F.col("count") > group_limit).select("key"))
        if crowded.isEmpty():
            return locate(places, found.unionByName(compare(groups, length)), length)
        found = found.unionByName(compare(groups.join(crowded, "key", "left_anti"), length))
        halves = cut_lineage(refine(groups.join(crowded, "key"), length).withColumn("same", F.xxhash64("data")))
        # Equal parts are repeated as a whole; one of them stays to be compared with the rest.
        alike = cut_lineage(halves.groupBy("key", "same").agg(F.count("*").alias("n"), F.min(F.struct("anchor", "segment")).alias("kept")))
        again = halves.join(alike.filter("n > 1").select("key", "same"), ["key", "same"])
        found = found.unionByName(again.select("anchor", "segment", F.col("shift").alias("first"), (F.col("shift") + F.length("data") - length).alias("last")))
        alone = alike.groupBy("key").count().filter("count > 1").select("key")
        kept = alike.join(alone, "key").select("key", "same", "kept.*")
        groups = cut_lineage(halves.join(cut_lineage(kept), ["key", "same", "anchor", "segment"]).drop("same"))


def locate(places: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Where the repeated parts of segments stand in the texts."""
    runs = cut_lineage(found.distinct())
    return places.join(runs, ["anchor", "segment"]).select(
        "id", "own", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte is removed that lies in a string of ``length`` bytes which also
    starts anywhere else in the table, in the same text too; all copies go.
    Strings are compared in the texts as given and never reach over two texts.
    A null or empty text keeps nothing and loses nothing. Repeated rows are
    copies of each other. Existing columns of these names are replaced; an empty
    table stays empty.
    """
    own = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), own.alias("own"), F.col(text_col).alias("text"))
    spans = find_repeats(texts, length, group_limit).groupBy("id", "own").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(column, spans):
        import pandas as pd

        out = []
        for text, found in zip(column, spans):
            data = (text or "").encode("utf-8", "replace")
            parts, end, removed = [], 0, 0
            for a, b in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if a > end or not removed and a == 0:
                    parts.append(data[end:a])
                    removed += 1
                end = max(end, b)
            kept = b"".join(parts) + data[end:]
            out.append((kept, len(data), len(data) - len(kept), removed))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    spans = spans.select(F.col("id").alias("__id"), F.col("own").alias("__text_hash"), F.col("spans").alias("__spans"))
    rows = docs.withColumn("__own", own)
    joined = rows.join(spans, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__text_hash")), "left")
    done = joined.withColumn("__cut", cut(F.col(text_col), F.col("__spans")))
    return done.withColumns({c: F.col(f"__cut.{c}") for c in ("kept", "n_bytes", "n_removed", "n_spans")}).drop("__own", "__id", "__text_hash", "__spans", "__cut")
