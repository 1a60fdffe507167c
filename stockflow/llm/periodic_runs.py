"""Periodic runs: stretches of a text in which the same words come round again and again.

The words of a batch of texts stand in one row of numbers, with a number of its
own between two texts. A dictionary of basic factors names every stretch of 1,
2, 4, 8... words, so that equal stretches have equal names. Where a stretch comes
again within twice its length, and once more after the same distance, its
occurrences form an arithmetic progression, whose difference is proposed as a
period. Each proposal is extended as far as the period holds; a run that several
stretches propose counts once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts

MIN_WORDS = 6
MIN_REPEATS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal; looks no more than twice as far."""
    done, size, end = 0, 32, min(len(a), len(b))
    while done < end:
        stop = min(done + size, end)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, size = stop, 2 * size
    return end


def find_runs(words: np.ndarray, reach: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, period, end) of every run in a row of numbered words, in order.

    ``reach`` is the longest period that can matter at each word. A run's period
    is its smallest; it holds at least four periods and six words, and neither
    neighbour continues it.
    """
    found = set()
    names, at, length = words, np.arange(len(words)), 1
    while len(at):
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        gap = np.where(name[1:] == name[:-1], np.diff(place), len(words) + 1)
        after, before = np.append(gap, len(words) + 1), np.insert(gap, 0, len(words) + 1)

        step = np.zeros(len(words) + 1, np.int64)
        step[place] = np.where(after <= np.minimum(2 * length, reach[place]), after, 0)
        start = np.flatnonzero(step)
        start = start[step[start + step[start]] == step[start]]
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(step[start], prepend=0) != 0))
        last_end = {}
        for low, period in zip(start[first].tolist(), step[start[first]].tolist()):
            if low + period < last_end.get(period, 0):
                continue  # inside the run that the stretch before proposed
            high = low + length
            low -= common_prefix(words[:low][::-1], words[period : low + period][::-1])
            high += common_prefix(words[high:], words[high + period :])
            last_end[period] = end = high + period
            if end - low >= max(MIN_WORDS, MIN_REPEATS * period):
                found.add((low, period, end))

        # Stretches that come again near enough are joined to ones of twice the length.
        near = np.minimum(after, before) <= reach[place]
        known = np.full(len(words) + length, -1)
        known[place[near]] = (np.cumsum(np.diff(name, prepend=name[:1]) != 0))[near]
        at = np.sort(place[near])
        at = at[known[at + length] >= 0]
        names = known[at] * np.int64(len(words)) + known[at + length]
        length *= 2
    return sorted(found)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words``, ``runs`` (by start, then period) and
    ``collapsed``, the words joined by a space, each run cut to its first period.

    Words are separated by ASCII white space and compared as written. A null or
    empty text has no words, no runs and an empty ``collapsed``. Null ids and
    repeated rows are returned as they are; an empty table gives an empty result;
    other columns are not read.
    """

    def rows(batches):
        for batch in in_parts(batches, 256):
            texts = [(text or "").encode("utf-8", "replace").split() for text in batch.column("text").to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            begin = np.append(0, np.cumsum(sizes + 1))
            numbers: dict[bytes, int] = {}
            words = np.empty(begin[-1], np.int64)
            for i, text in enumerate(texts):
                words[begin[i] : begin[i + 1] - 1] = [numbers.setdefault(w, len(numbers)) for w in text]
                words[begin[i + 1] - 1] = -1 - i
            runs = np.array(find_runs(words, np.repeat(sizes // MIN_REPEATS, sizes + 1)), np.int64).reshape(-1, 3)
            low, period, end = runs.T
            owner = np.searchsorted(begin, low, "right") - 1
            kept = np.ones(len(words), bool)
            for a, b in zip((low + period).tolist(), end.tolist()):
                kept[a:b] = False
            changed = set(owner.tolist())
            joined = [b" ".join([w for w, k in zip(t, kept[begin[i] : begin[i + 1]].tolist()) if k] if i in changed else t) for i, t in enumerate(texts)]
            each = pa.StructArray.from_arrays([pa.array(low - begin[owner]), pa.array(end - low), pa.array(period)], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(offsets, each), pa.array(joined, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {id_type}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
