"""Quality rules: text statistics, and divergence from how a language usually looks.

Each language has two reference histograms, gathered from all its documents:
character classes and its most common words. A document is compared with every
language by Jensen-Shannon distance, and kept if one language is near enough.
Short documents are kept, because their histograms say little.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockflow.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Character classes by what remains when their members are deleted.
CLASSES = {"lower": "[a-z]+", "upper": "[A-Z]+", "digit": "[0-9]+", "mark": r"[!-/:-@\[-`{-~]+", "space": r"[\x00-\x20]+"}
WINDOW = 5


def removed(text: Column, pattern: str) -> Column:
    """How many characters of the text match the pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more."""

    def covered(starts: Column) -> Column:  # sorted starts of repeated windows: each covers up to the next, five words at most
        reach = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def again(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda o: F.sort_array(F.transform(
            F.filter(F.transform(o, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))
                 | (F.when(k > 0, F.get(o, k - 1)["h"]) == x["h"]).eqNullSafe(True)).alias("same"))), lambda x: x["same"]),
            lambda x: x["i"]))
        starts = let(ordered, twice)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(starts, covered))

    def windows(w: Column) -> Column:
        ahead = lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)])
        return F.slice(F.transform(w, ahead), F.lit(1), F.size(w) - WINDOW + 1)

    return F.when(F.size(words) > WINDOW, let(windows(words), again)).otherwise(F.lit(0).cast("long"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Word, symbol and repetition counts and character classes of every whole text; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    words = let(F.array_remove(F.split(text, SPACE), ""), counts)
    classes = [removed(text, pattern).alias(name) for name, pattern in CLASSES.items()]
    return docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), words.alias("w"), F.length(text).alias("chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        duplicate_lines(text).alias("n_dup_lines"), *classes,
    ).select("id", "lang", "w.*", "chars", "n_symbols", "word_chars", "n_dup_lines", *CLASSES)


def letter_words(docs: DataFrame, *keep: Column, text_col: str) -> DataFrame:
    """``keep`` and one lower-case ``word`` per run of letters."""
    return docs.select(*keep, F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")).filter("word <> ''")


def common_words(docs: DataFrame, text_col: str, lang_col: str, top: int) -> DataFrame:
    """(lang, word, share): the ``top`` most frequent words of each language, counted over all its documents."""
    known = docs.filter(F.col(lang_col).isNotNull())
    counted = letter_words(known, F.col(lang_col).cast("string").alias("lang"), text_col=text_col).groupBy("lang", "word").agg(F.count("*").alias("n"))
    counted = cut_lineage(counted.filter("n > 1"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    kept = counted.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= top)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    return kept.join(F.broadcast(totals), "lang").select("lang", "word", (F.col("n") / F.col("total")).alias("share"))


def part(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence of two histograms (base 2)."""
    side = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (side(p) + side(q)) / 2


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  top: int = 40, min_words: int = 50, max_class_distance: float = 0.25,
                  max_word_distance: float = 0.6) -> DataFrame:
    """One row per document: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``class_distance``,
    ``word_distance`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated five-word windows. The distances are those to the nearest of all
    languages; a document of ``min_words`` words or more is dropped when either
    is above its limit. ``lang`` only groups the documents that the references
    are gathered from. Only one short row for each language passes the driver.

    A null text is empty and fails. Rows that share an id are compared by their
    words together. Without any labelled document all distances are null and
    the base rules alone decide. An empty table gives an empty result; other
    columns are not read.
    """
    facts = cut_lineage(text_statistics(docs, id_col, text_col, lang_col))
    sums = facts.filter("lang is not null").groupBy("lang").agg(*[F.sum(c).alias(c) for c in [*CLASSES, "chars"]]).filter("chars > 0")
    common = cut_lineage(common_words(docs, text_col, lang_col, top))
    languages = sums.join(common.groupBy("lang").agg(F.sum("share").alias("covered")), "lang", "left").orderBy("lang").collect()
    # At most `top` words of each language, with their share in every language that has them among its own.
    references = F.broadcast(cut_lineage(common.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "share"))).alias("shares"))))

    def histogram(row) -> Column:
        shares = {c: row[c] / row["chars"] for c in CLASSES}
        values = {**shares, "other": 1 - sum(shares.values()), "covered": row["covered"] or 0.0}
        return F.struct(F.lit(row["lang"]).alias("lang"), *[F.lit(float(v)).alias(k) for k, v in values.items()])

    def class_distance(language: Column) -> Column:
        bins = [part(F.col(c) / F.col("chars"), language[c]) for c in CLASSES]
        rest = part(1 - sum(F.col(c) for c in CLASSES) / F.col("chars"), language["other"])
        return F.sqrt(F.greatest(sum(bins, rest), F.lit(0.0)))

    def word_distance(language: Column) -> Column:
        p, q = lambda x: x["n"] / F.col("total"), lambda x: x["shares"][language["lang"]]
        total = lambda of: F.aggregate("common", F.lit(0.0), lambda acc, x: acc + F.coalesce(of(x), F.lit(0.0)))
        matched = total(lambda x: part(p(x), q(x)) - q(x) / 2)  # words not met add q / 2
        mine = total(lambda x: F.when(q(x).isNotNull(), p(x)))
        rest = part(F.greatest(1 - mine, F.lit(0.0)), F.greatest(1 - language["covered"], F.lit(0.0)))
        return F.sqrt(F.greatest(matched + language["covered"] / 2 + rest, F.lit(0.0)))

    listed = F.array(*[histogram(row) for row in languages])
    nearest = lambda distance: F.array_min(F.transform(listed, distance)) if languages else F.lit(None).cast("double")
    long_enough = F.col("n_words") >= min_words
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    spoken = letter_words(docs, F.col(id_col).alias("id"), text_col=text_col)
    counted = (spoken.join(references, "word", "left").groupBy("id", F.when(F.col("shares").isNotNull(), F.col("word")).alias("word"))
               .agg(F.count("*").alias("n")))
    # Shares take more room than words: they are looked up where a document's counts have met, and only distances go on from there.
    heard = (counted.repartition("id").join(references, "word", "left").groupBy(F.col("id").alias("heard_id"))
             .agg(F.sum("n").alias("total"), F.collect_list(F.when(F.col("shares").isNotNull(), F.struct("n", "shares"))).alias("common"))
             .select("heard_id", F.when(F.col("total") > 0, nearest(word_distance)).alias("word_distance")))
    seen = facts.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        F.when(F.col("chars") > 0, nearest(class_distance)).alias("class_distance"))
    judged = seen.join(heard, F.col("id").eqNullSafe(F.col("heard_id")), "left")
    # Text without a single run of letters is as far from any language as can be.
    near = (F.col("class_distance") <= max_class_distance) & (F.coalesce("word_distance", F.lit(1.0)) <= max_word_distance)
    verdict = F.coalesce(near, F.lit(True)) if languages else F.lit(True)
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "class_distance", "word_distance", (~F.col("base_failed") & (~long_enough | verdict)).alias("kept"))
