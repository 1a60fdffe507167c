"""Packing documents into training sequences of several context sizes.

Every document is routed to the smallest context size (tier) that holds it;
whole windows of the largest size are cut off first. Each tier is packed on
its own, longest documents first, and what is left of a window is filled with
documents of shorter tiers, the last of them cut to fit. Windows of one tier
are then dealt into step groups of equal token budget and nearly equal
attention cost.

Every task packs its own input split, so nothing is shuffled and no window
depends on another task; only the last window of a task can be short.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts
from stockflow.llm.pieces import PieceTable, chunks_of, read_vocabulary

TIERS = (512, 1024, 2048, 4096)
COLUMNS = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "context_size", "step_group", "token_ids"]


@dataclass
class Piece:
    """A run of one document's ids: ``ids`` are little-endian 32-bit integers."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple["Piece", "Piece"]:
        return (Piece(self.doc, self.start, self.ids[: 4 * n], self.doc_tokens),
                Piece(self.doc, self.start + n, self.ids[4 * n :], self.doc_tokens))


@dataclass
class Packer:
    """Packs a stream of documents; holds about ``pool`` pieces back to choose from."""

    tiers: tuple[int, ...]
    step_tokens: int
    first_id: int
    pool: int = 2048
    waiting: dict[int, deque] = field(default_factory=dict)
    full: list = field(default_factory=list)
    sequences: int = 0
    steps: int = 0

    def __post_init__(self):
        self.tiers = tuple(sorted(self.tiers))
        self.waiting = {t: deque() for t in self.tiers}

    def route(self, piece: Piece) -> None:
        window = self.tiers[-1]
        while len(piece) >= window:
            head, piece = piece.cut(window)
            self.full.append((window, [head]))
        if len(piece):
            self.waiting[next(t for t in self.tiers if t >= len(piece))].append(piece)

    def held(self) -> int:
        return sum(map(len, self.waiting.values()))

    def pack(self, keep: int) -> None:
        """Build windows until at most ``keep`` pieces wait."""
        for tier in reversed(self.tiers):
            self.waiting[tier] = deque(sorted(self.waiting[tier], key=len, reverse=True))
        while self.held() > keep:
            tier = next(t for t in reversed(self.tiers) if self.waiting[t])
            window, gap = [], tier
            for t in (t for t in reversed(self.tiers) if t <= tier):
                while self.waiting[t] and len(self.waiting[t][0]) <= gap:
                    window.append(self.waiting[t].popleft())
                    gap -= len(window[-1])
            if gap and self.held():  # fill the gap with the head of the shortest piece that covers it
                t = next(t for t in self.tiers if self.waiting[t])
                head, rest = self.waiting[t].popleft().cut(gap)
                window.append(head)
                self.route(rest)
                gap = 0
            if gap:
                self.close(tier, window)
            else:
                self.full.append((tier, window))

    def close(self, tier: int, window: list[Piece]) -> None:
        """The last, short window of the task: cut into full windows of the
        smaller context sizes, so that only its end is padded."""
        for size in reversed(self.tiers):
            while sum(map(len, window)) >= size:
                part, gap = [], size
                while gap:
                    piece = window.pop(0)
                    if len(piece) > gap:
                        piece, rest = piece.cut(gap)
                        window.insert(0, rest)
                    part.append(piece)
                    gap -= len(piece)
                self.full.append((size, part))
        if window:
            self.full.append((self.tiers[-1], window))

    def emit(self):
        """Rows of the finished windows, dealt into step groups."""
        for tier in self.tiers:
            windows = sorted((w for t, w in self.full if t == tier), key=lambda w: -sum(len(p) ** 2 for p in w))
            groups = -(-len(windows) * tier // self.step_tokens)
            for n, window in enumerate(windows):
                lap, place = divmod(n, groups)
                group = place if lap % 2 == 0 else groups - 1 - place
                at = 0
                for piece in window:
                    yield (piece.doc, piece.start, len(piece), piece.doc_tokens, self.first_id + self.sequences, at, tier,
                           self.first_id + self.steps + group, piece.ids)
                    at += len(piece)
                self.sequences += 1
            self.steps += groups
        self.full.clear()


def pack_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, end_id: int = 2, step_tokens: int = 65_536) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    A document is its token ids followed by ``end_id``. Each id lies in exactly
    one piece: ``start`` and ``length`` say which, ``sequence_id`` and ``offset``
    where it lies, ``token_ids`` holds the ids as little-endian 32-bit integers.
    ``context_size`` is the tier of the sequence; sequences in one ``step_group``
    have one context size and together at most about ``step_tokens`` tokens.
    Sequences are full, except for at most one in each task.

    A null or empty text is one token, ``end_id``; long texts span several
    sequences; repeated rows are packed each; an empty table gives an empty
    result; other columns are not read.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        import numpy as np

        pieces = PieceTable(vocabulary, of=lambda ids: np.array(ids, "<u4").tobytes())
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 32)

        def rows(schema):
            columns = list(zip(*packer.emit())) or [[] for _ in COLUMNS]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], COLUMNS)

        for batch in batches:
            schema = [batch.column("id").type, *[pa.int64()] * 7, pa.binary()]
            for part in in_parts([batch], 1024):
                texts = [chunks_of(text) for text in part.column("text").to_pylist()]
                pieces.learn(texts)
                for doc, text in zip(part.column("id").to_pylist(), texts):
                    ids = b"".join(map(pieces.__getitem__, text)) + end
                    packer.route(Piece(doc, 0, ids, len(ids) // 4))
                if packer.held() > packer.pool:
                    packer.pack(packer.pool // 4)
                yield rows(schema)
        if packer.held():
            packer.pack(0)
            yield rows(schema)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    packed = texts.mapInArrow(
        pack, f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, context_size long, "
              "step_group long, token_ids binary")
    return packed.select(F.col("id").alias(id_col), *COLUMNS[1:])
