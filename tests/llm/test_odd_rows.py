"""Cases in which ids are missing or repeat, and texts with few or no letters. All made up."""

import random

from stockflow.llm import language, repeats, shingle_join, warc

DOCS = "doc_id long, text string"


def test_any_letter_gives_a_language_and_nothing_else_does(spark):
    labelled = [(i, "the cat sat on the mat and then it slept", "en") for i in range(5)] + [(9 + i, "el gato se sienta en la casa y duerme", "es") for i in range(5)]
    model = language.fit_languages(spark.createDataFrame(labelled, DOCS + ", lang string"))
    for text in ("a", "\u00e9", " x ", "\u4e2d", "the cat sat"):
        assert model.predict(text)[0] in ("en", "es")
    for text in (None, "", "42", "\U0001f600\U0001f600\U0001f600\U0001f600", "\u3002\u3002\u3002\u3002\u3002"):
        assert model.predict(text) == ("und", 0.0)
    assert model.predict("el gato duerme en la casa")[0] == "es"


def test_more_than_64_languages_are_learned(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(4)), f"l{i:03}") for i in range(130)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS + ", lang string"))
    assert len(model.languages) == 130
    assert all(model.predict(text)[0] == lang for _, text, lang in rows)


def test_rows_without_an_id_pass_links_on(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (None, " ".join(words[10:] + ["a", "b", "c"])), (3, " ".join(words[20:] + ["a", "b", "c", "d"])), (None, "alone in here")]
    got = {(r.doc_id, r.component_id) for r in shingle_join.group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(1, 1), (None, 1), (3, 1), (None, None)}


def test_texts_without_ids_are_told_apart_by_more_than_a_checksum(spark):
    # Both begin alike and have the checksum 0x4ddb0c25.
    shared = "".join(chr(97 + (i * i) % 26) for i in range(300)) + "|" * 60
    rows = [(None, "plumless " + shared), (None, "buckeroo " + shared), (None, "unique " * 60)]
    got = {r.text[:6]: r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got["unique"] == 420 and got["plumle"] == got["bucker"] == 361


def test_a_page_id_with_two_payloads_keeps_both(spark):
    pages = spark.createDataFrame([(3, "u", "first"), (5, "u", "first"), (5, "u", "own")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_pages(pages).collect())
    assert got == [(3, "response", None, 5), (5, "response", None, 3), (5, "revisit", 3, 5)]
