"""Tokenizer pieces of distinct pre-tokens.

Text repeats its words, so a tokenizer need see each of them only once. A
:class:`PieceTable` keeps what the tokenizer makes of every white-space-free
chunk met so far; documents are then looked up instead of tokenized.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

# What the split pattern of a word-ended BPE vocabulary gives on lower-case ASCII text.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON, read once on the driver and shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    one, two = (tokenizer.encode(x, add_special_tokens=False).ids for x in ("ab cd", "ab\n\n cd"))
    parts = [i for x in ("ab", "cd") for i in tokenizer.encode(x, add_special_tokens=False).ids]
    if not one == two == parts:
        raise ValueError("only vocabularies that drop white space between words can be looked up by chunk")
    return tokenizer


def chunks_of(text: str | None) -> list[str]:
    """The text cut at spaces and line feeds, A-Z in lower case. The tokenizer
    drops white space and lower-cases anyway, so no piece changes; text that
    may hold special strings keeps its case, because they are case-sensitive."""
    if not text:
        return []
    if "<|" not in text:
        text = text.encode("utf-8", "replace").lower().decode("utf-8")
    return text.replace("\n", " ").split(" ")


class PieceTable(dict):
    """chunk -> ``of(ids)``, filled by :meth:`learn`. Beyond ``limit`` chunks it starts
    afresh; what it held before is kept aside once, so that only chunks that have
    not come again since are forgotten."""

    def __init__(self, vocabulary: str, of: Callable[[list[int]], object], limit: int = 400_000):
        super().__init__()
        self.tokenizer = load_tokenizer(vocabulary)
        self.bpe = self.tokenizer.model.tokenize
        self.plain = self.tokenizer.encode("it's 42.", add_special_tokens=False).ids == self._ascii("it's") + self._ascii("42.")
        self.of, self.limit, self.before = of, limit, {}

    def _ascii(self, chunk: str) -> list[int]:
        return [piece.id for word in ASCII_WORDS.findall(chunk) for piece in self.bpe(word)]

    def learn(self, chunks: Iterable[set[str]]) -> None:
        """Tokenize the chunks that are not in the table yet, each once."""
        if len(self) > self.limit:
            self.before = dict(self)
            self.clear()
        new = set().union(*chunks).difference(self)
        rest = []
        for chunk in new:
            if chunk in self.before:
                self[chunk] = self.before[chunk]
            elif self.plain and chunk.isascii() and chunk.isprintable() and "<|" not in chunk and chunk.lower() == chunk:
                self[chunk] = self.of(self._ascii(chunk))
            else:
                rest.append(chunk)
        for start in range(0, len(rest), 4096):
            part = rest[start : start + 4096]
            for chunk, got in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[chunk] = self.of(got.ids)
