"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit per language. An n-gram sets its
language's bit in a few hashed slots; the bitwise AND of an n-gram's slots is
the set of all languages that (probably) contain it. A text's n-grams are
counted per language bit, each count is corrected for the filter's false
positives, and the language with the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts

UNDETERMINED = "und"


def ngrams(text: str, n: int) -> np.ndarray:
    """64-bit hashes of the text's character n-grams. Everything that is not a
    letter counts as one word boundary; case is ignored."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    if not len(chars):
        return np.empty(0, np.uint64)
    letters = letter_table()[chars]
    if not letters.any():
        return np.empty(0, np.uint64)
    chars = np.where(letters, chars, 32).astype(np.uint64)
    keep = letters | np.concatenate(([False], letters[:-1]))
    chars = np.concatenate(([np.uint64(32)], chars[keep], np.full(max(1, n - 1 - int(keep.sum())), np.uint64(32))))
    code = np.zeros(len(chars) - n + 1, np.uint64)
    for i in range(n):
        code = (code << np.uint64(16)) ^ chars[i : len(chars) - n + 1 + i]
    return code


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def slots_of(codes: np.ndarray, bits: int, hashes: int) -> list[np.ndarray]:
    """``hashes`` slots of each n-gram in a table of 2**bits slots."""
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [((mixed >> np.uint64(64 - bits - 11 * i)) & np.uint64((1 << bits) - 1)).astype(np.int64) for i in range(hashes)]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` (one bit per language, a row for every 64 of them), the languages by bit, and each
    language's chance that an absent n-gram seems present."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_hits: np.ndarray
    n: int
    hashes: int

    @classmethod
    def build(cls, found: dict[str, np.ndarray], n: int, bits: int, hashes: int) -> "LanguageFilter":
        languages = tuple(sorted(found))
        slots = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64)
        for i, language in enumerate(languages):
            for at in slots_of(found[language], bits, hashes):
                slots[i // 64, np.unique(at)] |= np.uint64(1 << i % 64)
        fill = np.array([((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, slots, fill**hashes, n, hashes)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the evidence; ``und`` without a letter."""
        codes = ngrams(text or "", self.n)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        places, hits = slots_of(codes, self.slots.shape[1].bit_length() - 1, self.hashes), []
        for i, slots in enumerate(self.slots):
            masks, times = np.unique(np.bitwise_and.reduce([slots[at] for at in places]), return_counts=True)
            hits += [times[(masks >> np.uint64(bit)) & np.uint64(1) == 1].sum() for bit in range(min(64, len(self.languages) - 64 * i))]
        hits = np.array(hits)
        true = np.clip((hits / len(codes) - self.false_hits) / np.maximum(1 - self.false_hits, 1e-9), 0, 1)
        best = int(true.argmax())  # ties: the first language by name
        runner_up = np.delete(true, best).max(initial=0.0)
        return self.languages[best], float(np.clip(0.5 + (true[best] - runner_up) / 2, 0, 1))


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = 1500, n: int = 4, bits: int = 20, hashes: int = 2,
                  min_docs: int = 3, ngrams_per_language: int = 50_000) -> LanguageFilter:
    """Fit the filter on at most ``docs_per_language`` labelled documents of each language.

    The sample is the documents whose id hashes lowest, so it repeats. An
    n-gram belongs to a language if at least ``min_docs`` of the sampled
    documents hold it (one, if the language has few documents); the
    ``ngrams_per_language`` most widespread are kept, which bounds what reaches
    the driver. Null labels and texts are ignored; every labelled language is learned.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.filter("lang is not null and text is not null")
    top = rows.groupBy("lang").count().collect()
    if not top:
        return LanguageFilter((), np.zeros((0, 1 << bits), np.uint64), np.zeros(0), n, hashes)
    # The share of each language's rows that fills its quota twice over, then the quota itself.
    share = F.create_map(*[F.lit(x) for r in top for x in (r["lang"], min(1.0, 2 * docs_per_language / r["count"]))])
    order = F.xxhash64("id", F.lit("sample"))
    near = rows.filter(F.pmod(order, F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    first = Window.partitionBy("lang").orderBy(order, "id", "text")
    sample = near.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= docs_per_language)

    def distinct(batches):
        for batch in in_parts(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes = np.unique(ngrams(text, n)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes)], ["lang", "code"])

    spread = sample.select("lang", "text").mapInArrow(distinct, "lang string, code long").groupBy("lang", "code").count()
    enough = F.create_map(*[F.lit(x) for r in top for x in (r["lang"], min_docs if r["count"] >= 20 * min_docs else 1)])
    common = Window.partitionBy("lang").orderBy(F.desc("count"), "code")
    kept = (spread.filter(F.col("count") >= F.element_at(enough, F.col("lang")))
            .withColumn("place", F.row_number().over(common)).filter(F.col("place") <= ngrams_per_language)
            .select("lang", "code").toPandas())
    found = {lang: part["code"].to_numpy(np.int64).view(np.uint64) for lang, part in kept.groupby("lang")}
    return LanguageFilter.build(found, n, bits, hashes)


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """``docs`` with the language of every whole text and a score from 0 to 1.

    0.5 means that two languages are equally likely. A text that is null, empty
    or without letters gets ``und`` and 0. Existing columns of these names are
    replaced; repeated rows are each judged; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**bits slots, whatever the data

    @F.pandas_udf("lang string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    found = docs.withColumn("__language", predict(F.col(text_col)))
    return (found.withColumn(lang_col, F.col("__language.lang")).withColumn(score_col, F.col("__language.score"))
            .drop("__language"))
