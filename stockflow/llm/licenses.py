"""Finding license texts: phrases, and blocks that contain a license template.

A block is a window of words, which can reach over line ends; windows overlap by
half, and each half can hold the template. A template counts as found in a block
when at least ``CONTAINMENT`` of its distinct words occur there, and all those
that name its license. The join is exact: words are
ordered by how many blocks hold them, rarest first, and only the rarest words
of a template, its prefix, can be the first word it shares with a block; blocks
that are too short, or that meet the prefix too late, are skipped.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import cut_lineage

# Phrases whose words must stand one after the other, and the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices by label: how authors declare each license in a file or page.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2.0"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is "
                 "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("cc-by-nc", "licensed under cc by-nc 4.0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4.0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
              "public license as published by the free software foundation either version 3 of the license"),
    ("bsd-3", "redistribution and use in source and binary forms with or without modification are permitted provided that "
              "the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license version 2.0"),
]
CONTAINMENT = 0.8
# Words that tell a license from others with a similar notice.
NAMES = {"mit", "apache", "gnu", "mozilla", "attribution", "nc", "noncommercial", "sharealike", "2", "3"}

# ASCII but for letters and digits; in texts of either case.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def lowered(text_col: str) -> Column:
    """A-Z in lower case; other letters as they are."""
    return F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)


def phrase_places(text_col: str) -> Column:
    """Array of (start word, label), one for each place where a phrase stands. The
    words are only looked at where a phrase occurs in the text at all."""
    pattern = "(?i)" + "|".join(SEPARATORS.join(p.split()) for p in PHRASES)
    spans = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        matches = lambda w, i, parts=parts: F.forall(
            F.sequence(F.lit(0), F.lit(len(parts) - 1)),
            lambda k: F.get(w, i + k) == F.element_at(F.array(*map(F.lit, parts)), k + 1))
        spans.append(lambda words, parts=parts, label=label, matches=matches: F.transform(
            F.filter(F.transform(words, lambda w, i: F.when((w == parts[0]) & F.coalesce(matches(words, i), F.lit(False)), i)),
                     lambda i: i.isNotNull()),
            lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label"))))
    # The one-element array binds the words to a name, so that they are split once.
    found = F.get(F.transform(F.array(words_of(lowered(text_col))), lambda words: F.concat(*[s(words) for s in spans])), F.lit(0))
    return F.when(F.col(text_col).rlike(pattern), found).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))


def template_words(text: str) -> list[str]:
    """The words of a template, in order."""
    return re.findall(WORD, text.translate(str.maketrans(UPPER, LOWER)))


def span_of(words: list[str]) -> int:
    """Half the length of the windows that a template is looked for in: a quarter more than its words, in steps of 16."""
    return -(-5 * len(words) // 64) * 16


def telling_words(words: list[str], threshold: float) -> list[str]:
    """Words of which a text with the template holds one at least: its longest name, or
    as many of its longest words as can't all be missing."""
    distinct = sorted(set(words), key=lambda w: (-len(w), w))
    names = [w for w in distinct if w in NAMES]
    return names[:1] or distinct[: len(distinct) - max(1, math.ceil(len(distinct) * threshold - 1e-9)) + 1]


def find_template_blocks(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = CONTAINMENT,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every (document, template) where a block reaches the threshold: id, label,
    template, the number of such ``blocks`` and the best ``containment``.

    Only templates are broadcast; they are a parameter, not data.
    """
    spark = docs.sparkSession
    texts = [(label, template_words(text)) for label, text in templates or TEMPLATES]
    listed = spark.createDataFrame(
        [(i, label, span_of(words), list(dict.fromkeys(words)), sorted(NAMES.intersection(words))) for i, (label, words) in enumerate(texts)],
        "template int, label string, span int, words array<string>, names array<string>")
    known = F.array(*[F.lit(w) for w in sorted({w for _, words in texts for w in words})])
    telling = sorted({w for _, words in texts for w in telling_words(words, threshold)})

    def windows(words: Column, span: int) -> Column:
        """Of a window, only the words count that some template has."""
        last = F.greatest(F.lit(0), F.ceil(F.size(words) / F.lit(span)).cast("int") - 2)
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
            F.lit(span).alias("span"), F.array_intersect(F.slice(words, k * span + 1, F.lit(2 * span)), known).alias("words")))

    spans = sorted({span_of(words) for _, words in texts})
    possible = docs.filter(reduce(or_, [F.lower(text_col).contains(w) for w in telling]))
    # The one-element array binds the words to a name, so that they are split once.
    each = F.get(F.transform(F.array(words_of(lowered(text_col))), lambda words: F.concat(*[windows(words, span) for span in spans])), F.lit(0))
    blocks = possible.select(F.col(id_col).alias("id"), F.explode(each).alias("block")).select("id", "block.span", "block.words")
    blocks = cut_lineage(blocks.filter(F.size("words") > 0))
    # How many blocks hold each template word: one row per word leaves each task.
    frequency = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("blocks"))
    ranked = (listed.select("template", "label", "span", "names", F.explode("words").alias("word")).join(frequency, "word", "left")
              .groupBy("template", "label", "span", "names")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("blocks", F.lit(0)).alias("n"), "word"))).alias("ordered"))
              .withColumn("words", F.col("ordered.word")).withColumn("size", F.size("words"))
              .withColumn("needed", F.ceil(F.col("size") * threshold - 1e-9).cast("int"))
              .select("template", "label", "span", "names", "words", "size", "needed"))
    ranked = cut_lineage(ranked)
    # A block that shares `needed` words has one of the first size - needed + 1.
    prefix = ranked.select("*", F.posexplode(F.slice("words", F.lit(1), F.col("size") - F.col("needed") + 1)).alias("at", "word"))
    rare = F.broadcast(prefix)
    candidates = (blocks.select("id", "span", "words", F.explode("words").alias("word"))
                  .join(rare.select("word", "span", "template", "label", "names", F.col("words").alias("wanted"), "size", "needed", "at"), ["word", "span"])
                  .filter((F.size(blocks["words"]) >= F.col("needed")) & (F.col("size") - F.col("at") >= F.col("needed"))
                          & (F.size(F.array_except("names", blocks["words"])) == 0)))
    shared = F.size(F.array_intersect("wanted", "words"))
    first = F.element_at(F.filter("wanted", lambda w: F.array_contains(F.col("words"), w)), 1)  # count each block once
    return (candidates.withColumn("shared", shared).filter((F.col("shared") >= F.col("needed")) & (F.col("word") == first))
            .groupBy("id", "template", "label").agg(F.count("*").alias("blocks"), F.max(F.col("shared") / F.col("size")).alias("containment"))
            .withColumnRenamed("id", id_col))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = CONTAINMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_base`` (places of a phrase),
    ``first_word`` and ``last_word`` (their smallest and largest start),
    ``base_labels``, ``labels`` (with those of matching blocks) and ``score``
    (the best containment; 1 where a phrase stands).

    A null text is empty: no words, no labels, score 0. Rows of one id each keep
    their own phrases and share the labels of matching blocks. An empty table
    gives an empty result; other columns are not read.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD))
    base = docs.select(F.col(id_col).alias("id"), words.cast("long").alias("n_words"), phrase_places(text_col).alias("places"))
    found = (find_template_blocks(docs, templates, threshold, id_col, text_col).withColumnRenamed(id_col, "found_id")
             .groupBy("found_id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment")))
    joined = base.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
    own, starts = F.col("places.label"), F.col("places.start")
    more = F.coalesce("found", F.array().cast("array<string>"))
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(own)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(own, more)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
