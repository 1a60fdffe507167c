"""Benchmark items that occur in a corpus, word for word or paraphrased.

Passages are compared in a latent space: a randomised singular value
decomposition, computed by Spark over TF-IDF rows, maps word weights to a few
hundred directions. Windows of every document that lie near an item there are
candidates, and so is every place where a run of an item's words stands, so that
word-for-word copies are found however many items share the space. Each
candidate is then aligned with the item, and counts as a leak if their longest
common word sequence covers enough of the item. Looser matches must also hold
the item's answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 48, 24
RUN = 3
GROUP_WORDS = 20_000  # texts are searched together up to this many words
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """All ``WORD`` of a text in lower case. Blanking out the few different characters
    that stand between words takes a third of the time of a regular expression."""
    text = (text or "").lower()
    for character in set(text):
        if not (character.isalnum() or character == "_"):
            text = text.replace(character, " ")
    return text.split()


def places_of(item: list) -> dict:
    """Where each word stands in an item, as the bits of a number."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_length(length: int, met: list[int]) -> int:
    """Length of the longest common subsequence of an item of ``length`` words and a
    passage, given the places in the item of each passage word that the item holds."""
    everywhere = state = (1 << length) - 1
    for places in met:
        both = state & places
        state = ((state + both) | (state - both)) & everywhere
    return length - state.bit_count()


@dataclass(frozen=True)
class Item:
    id: object
    words: tuple[str, ...]
    answer: frozenset


def window_sums(ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each window of a text, the sum of its known words' (``ids`` >= 0) rows of
    ``weights``. Windows overlap by half, so each half is summed once."""
    halves = np.zeros((max(0, -(-(len(ids) - WINDOW) // STRIDE)) + 2, weights.shape[1]), np.float32)
    there, column = np.zeros(len(weights), bool), np.zeros(len(weights), np.int64)
    for first in range(0, len(halves), 20):  # a few halves share many words, whose rows are then read once
        part = ids[first * STRIDE : (first + 20) * STRIDE]
        at = np.flatnonzero(part >= 0)
        if not len(at):
            continue
        there[part[at]] = True
        words = np.flatnonzero(there)
        there[words] = False
        column[words] = np.arange(len(words))
        height = min(20, len(halves) - first)
        counts = np.bincount(at // STRIDE * len(words) + column[part[at]], minlength=height * len(words))
        halves[first : first + height] = counts.reshape(height, -1).astype(np.float32) @ weights[words]
    return halves[:-1] + halves[1:]


def run_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    each = (ids + 1).astype(np.uint64)
    keys = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for i in range(size):
        keys = (keys ^ each[i : i + len(keys)]) * MIX
        keys ^= keys >> np.uint64(31)
    return keys


class RunIndex:
    """Where runs of ``RUN`` words stand in items; a shorter item is one run."""

    def __init__(self, items: list[np.ndarray]):
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for i, ids in enumerate(items):
            size = min(RUN, len(ids))
            for at, key in enumerate(run_keys(ids, size).tolist()):
                self.places.setdefault(size, {}).setdefault(key, []).append((i, at))
        self.seen = {}
        for size, places in self.places.items():  # most keys of a text are ruled out by their first 20 bits
            self.seen[size] = np.zeros(1 << 20, bool)
            self.seen[size][np.fromiter(places, np.uint64, len(places)) >> np.uint64(44)] = True

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For each run of an item in a text: where it stands, the item, and where the item would begin."""
        for size, places in self.places.items():
            keys = run_keys(ids, size)
            at = np.flatnonzero(self.seen[size][keys >> np.uint64(44)])
            for start, key in zip(at.tolist(), keys[at].tolist()):
                for i, offset in places.get(key, ()):
                    yield start, i, start - offset


def likely_starts(ids: np.ndarray, first: np.ndarray, item: np.ndarray, last_place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``item`` would begin for each window (from word ``first`` on) that lies near it:
    the start that most shared words agree on, give or take three words. Also whether
    window and item share a word at all. ``last_place`` is item x word, -1 if absent."""
    longest = int(last_place.max(initial=0)) + 1
    padded = np.append(ids, np.full(WINDOW, -1))
    starts, shared = np.zeros(len(first), np.int64), np.zeros(len(first), bool)
    for part in range(0, len(first), 1024):
        some = slice(part, part + 1024)
        place = last_place[item[some, None], padded[first[some, None] + np.arange(WINDOW)]]
        width = longest + WINDOW + 6
        row, column = np.nonzero(place >= 0)
        votes = np.bincount(row * width + column - place[row, column] + longest + 3, minlength=len(place) * width).reshape(-1, width)
        sums = votes.cumsum(axis=1)
        around = np.where(votes[:, 4:-3] > 0, sums[:, 7:] - sums[:, :-7], 0)
        best = around.argmax(axis=1)
        starts[some] = first[some] + best + 1 - longest
        shared[some] = around.any(axis=1)
    return starts, shared


@dataclass(frozen=True)
class LatentSpace:
    """Word weights and the directions that passages are projected on."""

    place: dict[str, int]
    idf: np.ndarray
    directions: np.ndarray  # word x direction


def word_ids(words: list[str], place: dict[str, int]) -> np.ndarray:
    """The place of each word in the vocabulary, -1 for other words."""
    return np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))


def sketch_windows(docs: DataFrame, place: dict[str, int], text_col: str = "text", size: int = 512,
                   seed: int = 11) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of texts, in how many of them each word of ``place`` stands, and a
    sketch of all their windows.

    The matrix of windows times words is multiplied from the left by a random one
    that adds each window, with a random sign, to one of ``size`` rows. Products
    between words stay nearly the same, however many windows there are. Tasks sum
    their own windows, and the sums of all tasks are added up in pieces.
    """
    n_words, piece = len(place), 1 << 16
    shape = (size, n_words)

    def partial(batches):
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sketch, spread, n = np.zeros(size * n_words, np.float32), np.zeros(n_words, np.float32), 0
        for batch in in_parts(batches):
            n += len(batch)
            for text in batch.column("text").to_pylist():
                ids = word_ids(words_of(text), place)
                at = np.flatnonzero(ids >= 0)
                if not len(at):
                    continue
                known, half = ids[at], at // STRIDE
                spread[known] += 1  # once, however often a word stands there
                n_windows = max(0, -(-(len(ids) - WINDOW) // STRIDE)) + 1
                drawn = random.integers(2 * size, size=n_windows + 2)
                rows, signs = drawn // 2 * n_words, (drawn % 2 * 2 - 1).astype(np.float32)
                signs[[0, -1]] = 0  # no window begins before the text or in its last half
                for window in (half, half + 1):  # the two windows that a word lies in
                    np.add.at(sketch, rows[window] + known, signs[window])
        whole = np.concatenate([sketch, spread, np.array([n], np.float32)])
        for start in range(0, len(whole), piece):
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([whole[start : start + piece].tobytes()], pa.binary())], ["start", "part"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, part in zip(batch.column("start").to_pylist(), batch.column("part")):
                values = np.frombuffer(part.as_buffer(), np.float32)
                sums[start] = sums[start] + values if start in sums else values.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["start", "part"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(partial, "start long, part binary")
    summed = parts.repartition("start").mapInArrow(add, "start long, part binary").collect()
    whole = np.zeros(size * n_words + n_words + 1)
    for row in summed:
        values = np.frombuffer(row["part"])
        whole[row["start"] : row["start"] + len(values)] = values
    return int(whole[-1]), whole[-1 - n_words : -1], whole[: size * n_words].reshape(shape)


def fit_latent_space(docs: DataFrame, items: list[Item], text_col: str = "text", rank: int = 256, item_weight: float = 5.0) -> LatentSpace:
    """Fit on the items and every window of every document.

    The items together weigh ``item_weight`` times as much as all windows, so that
    the directions tell items apart rather than ordinary prose.

    The vocabulary is the items' words; other words cannot bring a passage
    nearer to an item. The more documents hold a word, the less it weighs, but
    it always weighs something, so that an item of common words has a vector
    too. Spark reads the documents once and reduces their windows to a sketch,
    whose size depends on the vocabulary only; the directions come from it.
    """
    place = {w: i for i, w in enumerate(sorted({w for item in items for w in item.words}))}
    total, spread, windows = sketch_windows(docs, place, text_col)
    idf = np.log1p(total / np.maximum(spread, 1))
    windows *= idf
    listed = np.array([np.bincount([place[w] for w in item.words], minlength=len(place)) for item in items]) * idf
    background, own = np.square(windows).sum(), np.square(listed).sum()
    if own and background:
        listed *= np.sqrt(item_weight * background / own)
    rows = np.concatenate([windows, listed])
    values, sides = np.linalg.eigh(rows @ rows.T)
    best = np.flatnonzero(values > 1e-9 * values[-1])[::-1][:rank]
    return LatentSpace(place, idf.astype(np.float32), (rows.T @ (sides[:, best] / np.sqrt(values[best]))).astype(np.float32))


def search(docs: DataFrame, items: list[Item], space: LatentSpace, near: float, exact: float, loose: float) -> DataFrame:
    """Leaks of ``items`` in ``docs`` (id, text); nothing is shuffled."""
    vectors = np.zeros((len(items), space.directions.shape[1]), np.float32)
    limits = np.full(len(items), near, np.float32)
    listed = [np.array([space.place[w] for w in item.words], np.int64) for item in items]
    last_place = np.full((len(items), len(space.place) + 1), -1, np.int32)  # the last column stands for other words
    for i, at in enumerate(listed):
        v = (space.directions[at] * space.idf[at, None]).sum(0)
        length = max(float(np.linalg.norm(v)), 1e-9)
        vectors[i] = v / length
        # A copy of an item comes as near to it as the share of the item that the directions hold.
        limits[i] *= min(1.0, length / max(float(np.linalg.norm(space.idf[at])), 1e-9))
        last_place[i, at] = np.arange(len(at))
    # What each word adds to a window's product with each item and, last, to its squared norm.
    weights = np.column_stack([space.idf[:, None] * (space.directions @ vectors.T), space.idf**2]).astype(np.float32)
    places = [places_of(at.tolist()) for at in listed]
    shared = docs.sparkSession.sparkContext.broadcast((items, space.place, weights, limits, RunIndex(listed), last_place, places))
    least = min(exact, loose)

    def leaks_in(texts: list[list[str]], items, place, weights, limits, runs, last_place, places):
        # The texts are laid one after another, each from a full stride on and with a free one behind it.
        n_windows = np.array([max(0, -(-(len(words) - WINDOW) // STRIDE)) + 1 for words in texts])
        ends = np.cumsum(n_windows + 2)
        begins = ends - n_windows - 2
        text_at = np.repeat(np.arange(len(texts)), n_windows + 2)
        ids = np.full(ends[-1] * STRIDE, -1)
        for begin, words in zip((begins * STRIDE).tolist(), texts):
            ids[begin : begin + len(words)] = word_ids(words, place)
        sums = window_sums(ids, weights)
        scores = sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1e-18))
        scores[ends - 2] = scores[ends[:-1] - 1] = -1  # no windows of one text
        verbatim, close = {(int(text_at[at // STRIDE]), i, start) for at, i, start in runs.find(ids)}, {}
        window, item = np.nonzero(scores >= limits)
        if len(window):
            starts, met = likely_starts(ids, window * STRIDE, item, last_place)
            window, item = window[met], item[met]
            for *at, score in zip(text_at[window].tolist(), item.tolist(), starts[met].tolist(), scores[window, item].tolist()):
                close[tuple(at)] = max(close.get(tuple(at), 0.0), score)
        best: dict[tuple[int, int], tuple] = {}
        begins, n_windows = begins.tolist(), n_windows.tolist()
        for text, i, start in verbatim | close.keys():
            words, length, begin = texts[text], len(items[i].words), begins[text]
            shift, slack, item_places = start - begin * STRIDE, 3 + length // 8, places[i]
            low, high = max(0, shift - slack), min(len(words), max(0, shift + length + slack))
            met = [item_places[word] for word in ids[begin * STRIDE + low : begin * STRIDE + high].tolist() if word in item_places]
            if len(met) < least * length - 1e-6 or reduce(or_, met, 0).bit_count() < least * length - 1e-6:
                continue  # too few words in common, in whatever order
            covered = common_length(length, met) / length
            if covered < least:
                continue
            answered = len(items[i].answer.intersection(words[low:high])) >= 0.8 * len(items[i].answer)
            if covered >= exact or covered >= loose and answered:
                cosine = close.get((text, i, start), 0.0)
                if (text, i, start) in verbatim:
                    first, last = max(0, shift // STRIDE - 1), min(n_windows[text], max(0, shift + length) // STRIDE + 1)
                    cosine = max(cosine, float(scores[begin + first : begin + last, i].max(initial=0.0)))
                best[text, i] = max(best.get((text, i), (0.0,)), (covered, min(1.0, cosine), -max(0, shift)))
        return [(text, items[i].id, -at, len(items[i].words), cosine, covered) for (text, i), (covered, cosine, at) in sorted(best.items())]

    def scan(batches):
        block = shared.value
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in in_parts(batches):
            texts, first, size = [], 0, 0
            for row, text in enumerate(batch.column("text").to_pylist(), 1):
                texts.append(words_of(text))
                size += len(texts[-1])
                if size >= GROUP_WORDS or row == len(batch):
                    at, *columns = list(zip(*leaks_in(texts, *block))) or [[]] * 6
                    docs = batch.column("id").take(pa.array([first + i for i in at], pa.int64()))
                    yield pa.RecordBatch.from_arrays([docs, *[pa.array(c, t) for c, t in zip(columns, types)]],
                                                     ["id", "item_id", "start_word", "item_words", "cosine", "covered"])
                    texts, first, size = [], row, 0

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {id_type}, item_id long, start_word long, item_words long, cosine double, covered double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               answer_col: str | None = None, near: float = 0.35, exact: float = 0.75, loose: float = 0.6,
               block_items: int = 200) -> DataFrame:
    """One row per document and benchmark item found in it: the ids, where the
    item begins (``start_word``), ``cosine`` of the window and item in the latent
    space, and ``covered``, the share of the item's words in the longest common
    sequence.

    A match counts from ``exact`` on, or from ``loose`` on if four fifths of the
    answer's words are there too. The answer is ``answer_col`` or, without one,
    the item's last sentence. The benchmark is searched in blocks of about
    ``block_items`` items, fewer than the space has directions, so that it holds
    each item whole; each block is searched in all documents. An item that
    stands word for word in a document is always found.

    Null and empty texts and items without a word leak nothing; items with equal
    text are each reported; repeated documents are each searched; other columns
    are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    listed = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text"), answer.alias("answer"))
    blocks = max(1, -(-listed.count() // block_items))
    found = None
    for block in range(blocks):
        items = []
        for row in listed.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect():
            if words := words_of(row["text"]):
                sentences = [s for s in re.split(r"[.!?]\s", row["text"]) if WORD.search(s)]
                items.append(Item(row["id"], tuple(words), frozenset(words_of(row["answer"] or sentences[-1]))))
        if items:
            part = search(texts, items, fit_latent_space(texts, items), near, exact, loose)
            found = part if found is None else found.unionByName(part)
    if found is None:
        id_type = texts.schema["id"].dataType.simpleString()
        found = spark.createDataFrame([], f"id {id_type}, item_id long, start_word long, item_words long, cosine double, covered double")
    return found.withColumnRenamed("id", id_col)
