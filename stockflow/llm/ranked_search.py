"""Ranked lexical search turned round: documents stream past an index of the queries.

The queries (items) are few and known, the documents many. So the inverted index
is built over the items' terms and broadcast, and each document's term counts run
through it once. Every task keeps a bounded heap of the best documents per item;
the heaps of all tasks are merged at the end.

An index holds a bounded number of postings. More items than fit make several
indexes, each with a pass of its own over the documents.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from heapq import heappush, heappushpop
from math import floor, inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts
from stockflow.session import cut_lineage, job_step

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def term_statistics(texts: DataFrame, held: int = 300_000) -> DataFrame:
    """(term, documents, terms): how many documents hold each term. The row of the
    null term counts the documents with any term, and all terms with repeats."""

    def rows(batches):
        having, documents, total = Counter(), 0, 0

        def counted():
            times = pa.array([documents, *having.values()], pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([None, *having], pa.binary()), times, pa.array([total, *[0] * len(having)], pa.int64())],
                ["term", "documents", "terms"])

        for batch in in_parts(batches):
            for text in batch.column("text").to_pylist():
                if found := terms(text):
                    documents, total = documents + 1, total + len(found)
                    having.update(set(found))
            if len(having) > held:
                yield counted()
                having, documents, total = Counter(), 0, 0
        yield counted()

    partial = texts.select("text").mapInArrow(rows, "term binary, documents long, terms long")
    return partial.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms"))


def item_terms(items: DataFrame) -> DataFrame:
    """(item, term, times) of every item."""

    def rows(batches):
        for batch in in_parts(batches):
            found = [(i, t, n) for i, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist())
                     for t, n in Counter(terms(text)).items()]
            item, term, times = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(term, pa.binary()), pa.array(times, pa.int64())],
                                             ["item", "term", "times"])

    return items.mapInArrow(rows, "item long, term binary, times long")


def build_index(postings: pa.Table, documents: int) -> tuple:
    """(number of each term, where its postings start, their items, what one unit
    of the term's frequency adds to each, the items' keys)."""
    postings = postings.sort_by("term")
    term = postings["term"].combine_chunks().dictionary_encode()
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in postings["documents"].to_pylist()], np.int64)
    keys, item = np.unique(postings["item"].to_numpy(), return_inverse=True)
    starts = np.searchsorted(term.indices.to_numpy(), np.arange(len(term.dictionary) + 1))
    numbers = {t: i for i, t in enumerate(term.dictionary.to_pylist())}
    return numbers, starts, item, weight * postings["times"].to_numpy(), keys


def search_index(texts: DataFrame, index: tuple, documents: int, total: int, top: int) -> DataFrame:
    """(item, id, score): the best documents of each task for every item."""
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def rows(batches):
        numbers, starts, items, gains, keys = shared.value
        heaps = [[] for _ in keys]
        lowest = np.ones(len(keys), np.int64)  # a score below this can't enter the item's heap
        for batch in in_parts(batches, max(1, min(512, 2_000_000 // max(len(keys), 1)))):
            owner, at, part = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = terms(text)
                counts = Counter(map(numbers.get, found))
                counts.pop(None, None)
                if counts:
                    length = 25 + 75 * len(found) * documents // total
                    times = np.fromiter(counts.values(), np.int64, len(counts))
                    owner.append(np.full(len(counts), row))
                    at.append(np.fromiter(counts, np.int64, len(counts)))
                    part.append(1_000_000_000 * times // (1000 * times + 8 * length))
            if not at:
                continue
            owner, at, part = map(np.concatenate, (owner, at, part))
            n = starts[at + 1] - starts[at]
            posting = np.arange(n.sum()) + np.repeat(starts[at] - n.cumsum() + n, n)
            scores = np.zeros((len(batch), len(keys)), np.int64)
            np.add.at(scores.reshape(-1), np.repeat(owner * len(keys), n) + items[posting], np.repeat(part, n) * gains[posting])
            ids = batch.column("id").to_pylist()
            changed = set()
            for row, item in np.argwhere(scores >= lowest).tolist():
                # Of equal scores the smaller id is the better one, and any id is better than none.
                entry = (int(scores[row, item]), -inf if ids[row] is None else -ids[row])
                if len(heaps[item]) < top:
                    heappush(heaps[item], entry)
                else:
                    heappushpop(heaps[item], entry)
                changed.add(item)
            for item in changed:
                if len(heaps[item]) == top:
                    lowest[item] = heaps[item][0][0]
        best = [(key, None if rank == -inf else -rank, score) for key, heap in zip(keys.tolist(), heaps) for score, rank in heap]
        yield pa.RecordBatch.from_arrays([pa.array([b[i] for b in best], pa.int64()) for i in range(3)], ["item", "id", "score"])

    return texts.mapInArrow(rows, "item long, id long, score long")


@job_step
def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", postings_per_index: int = 500_000) -> DataFrame:
    """(item id, ``rank``, document id, ``score``): the ``top`` documents of every item.

    The score is a whole-number BM25: rare terms count more, repeats of a term
    in a document count less and less, long documents are held back. Only
    scores above 0 are returned, so an item without terms, or whose terms no
    document holds, has no row. Equal scores go by ascending document id, ids
    that are null last. Null and empty texts have no terms. Repeated rows, of
    documents or of items, each count and are ranked on their own; an empty
    table on either side gives an empty result; other columns are not read.
    Document ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Items get a number of their own, because ids can repeat or be missing.
    items = cut_lineage(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")))
    statistics = cut_lineage(term_statistics(texts))
    everything = statistics.filter("term is null").first()
    documents, total = (everything.documents, everything.terms) if everything else (0, 0)

    postings = cut_lineage(item_terms(items.select("item", "text")).join(statistics.drop("terms"), "term"))
    indexes = max(1, -(-postings.count() // postings_per_index))
    found = []
    for i in range(indexes):
        some = postings.filter(F.pmod(F.xxhash64("item"), F.lit(indexes)) == i)
        found.append(search_index(texts, build_index(some.toArrow(), documents), documents, total, top))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(items.drop("text"), "item").select(
        F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
