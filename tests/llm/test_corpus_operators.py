"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests, some of them deliberately odd.
"""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.llm import divergence, language, leaks, licenses, packing, preference, queries, repeats, shingle_join, token_counts, warc
from stockflow.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, id string, n long, word string"  # the last three clash with inner names


def words(rng, n, size=400):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(3 + k % 5)) for k in (rng.randrange(size) for _ in range(n)))


def odd_rows():
    rng = random.Random(5)
    long_text, shared = words(rng, 30_000), words(rng, 70)
    texts = [None, "", " \n\t ", "one", "Two words", long_text, f"{words(rng, 40)} {shared} {words(rng, 30)}", f"{shared} {words(rng, 50)}",
             "aaaa" * 200, "à é î " * 90, "<|endoftext|> It's 42% <|ENDOFTEXT|>", *[words(rng, 120)] * 2]
    base = words(rng, 200).split()
    texts += [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (20, 90, 150)]
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.randrange(rng.choice([1, 2, 3, 256])) for _ in range(rng.randrange(40))) * rng.choice([1, 1, 4])
        text = np.frombuffer(data, np.uint8)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:], data[b:]]))


@pytest.mark.parametrize("limit", [8192, 2])
def test_repeated_passages_equal_brute_force(spark, odd, limit):
    rows = [(i, (t or "").encode()) for i, t, *_ in odd_rows()]
    seen = {}
    for _, data in rows:
        for i in range(len(data) - 199):
            seen[data[i : i + 200]] = seen.get(data[i : i + 200], 0) + 1
    expected = []
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append((doc, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    got = repeats.remove_repeats(odd, group_limit=limit).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted(((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=key) == sorted(expected, key=key)


def test_near_duplicates_equal_brute_force(odd):
    rows = [(i, t) for i, t, *_ in odd_rows()]
    sets = [set(shingle_join.shingles(t).tolist()) for _, t in rows]
    group = {i: i for i, _ in rows if i is not None}
    for _ in rows:
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if a is not None and b is not None and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = shingle_join.group_near_duplicates(odd).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group


def test_token_counts_and_packing_follow_the_tokenizer(odd, vocabulary, tokenizer):
    rows = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in odd_rows()]
    key = lambda x: (x[0] is None, str(x))
    counted = token_counts.count_tokens(odd, vocabulary).collect()
    assert sorted(((r.doc_id, r.n_tokens) for r in counted), key=key) == sorted(((i, len(x)) for i, x in rows), key=key)
    pieces = packing.pack_documents(odd, vocabulary).collect()
    one_copy = {i: [*x, 2] for i, x in rows}
    for doc, ids in one_copy.items():
        own = sorted({(p.start, bytes(p.token_ids)) for p in pieces if p.doc_id == doc})
        if doc != 7:  # the repeated row is cut in its own places
            assert [x for _, data in own for x in np.frombuffer(data, "<u4")] == ids
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 4096 and sum(windows.values()) == sum(len(x) + 1 for _, x in rows)


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b\r\nX: y", "é" * 50), (4, "http://c", None), (5, "http://d", "")]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [(got[i].record_type, got[i].refers_to) for i in range(1, 6)] == [
        ("response", None), ("revisit", 1), ("response", None), ("response", None), ("revisit", 4)]
    assert bytes(got[3].payload) == ("é" * 50).encode() and got[2].payload_bytes == 11
    assert got[2].payload_digest == warc.base32_sha1(b"<p>same</p>")
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_archives_are_refused():
    import zstandard

    record = warc.record(1, "http://a", b"payload", None)
    frame = zstandard.ZstdCompressor().compress(record)
    assert [warc.parse_record(x)["payload"] for x in warc.frames(frame)] == [b"payload"]
    for bad in (frame[:-3], frame + b"junk", struct.pack("<II", warc.DICTIONARY_MAGIC, 99)):
        with pytest.raises(ValueError):
            list(warc.frames(bad))
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"payload\r", b"changed\r"))


def test_licenses(spark):
    rows = [(1, "x y Under the MIT\nLicense; apache license, version 2"), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "the license"), (4, None), (5, "CC-BY-NC cc by nc")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 2, 6, "apache-2,mit")
    assert (got[2].base_labels, got[2].labels, got[2].score) == ("", "gpl-3", 1.0)
    assert (got[3].labels, got[4].n_words, got[4].labels, got[4].first_word) == ("", 0, "", None)
    assert (got[5].n_base, got[5].n_words) == (2, 6)


def test_wrapped_and_similar_license_notices(spark):
    wrapped = {label: "\n".join(" ".join(text.split()[i : i + 7]) for i in range(0, len(text.split()), 7)) for label, text in licenses.TEMPLATES}
    before = "some other words that stand before it " * 9
    rows = [(label, before + text) for label, text in wrapped.items()] + [("", "released under the BSD license")]
    got = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert all(label in got[label] for label in wrapped)
    assert got["mit"] == ["mit"] and got["cc-by"] == ["cc-by"] and got[""] == [""]


def test_quality_rules_count_repeated_windows(spark, odd):
    def repeated(text):
        w = (text or "").split()
        at = {}
        for i in range(len(w) - 4):
            at.setdefault(tuple(w[i : i + 5]), []).append(i)
        return len({j for found in at.values() if len(found) > 1 for i in found for j in range(i, i + 5)})

    docs = odd.withColumn("lang", F.lit("xx"))
    got = {(r.doc_id, r.n_words): r for r in divergence.judge_quality(docs).collect()}
    for i, text, *_ in odd_rows():
        assert got[i, len((text or "").split())].n_repeat_words == repeated(text)
    assert not got[0, 0].kept and got[0, 0].base_failed


def test_every_language_has_a_reference(spark):
    """Seventy made-up languages with words of their own: each document is near its own one."""
    letters = "abcdefghij"
    rows = [(i, " ".join(f"{letters[i // 10]}{letters[i % 10]}{letters[k % 7]}" for k in range(60 + i)), f"language {i}") for i in range(70)]
    got = divergence.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == 70 and max(r.word_distance for r in got) < 0.01 and max(r.class_distance for r in got) < 0.01


def test_languages_and_quality_on_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).join(queries.table(spark, sf001, "documents"), "doc_id").filter("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = queries.document_quality(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").filter("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_texts_without_letters_have_no_language(spark, odd):
    model = language.fit_languages(odd.withColumn("lang", F.lit("xx")))
    got = language.identify_languages(odd, model).filter("doc_id < 3").collect()
    assert {(r.lang_pred, r.lang_score) for r in got} == {("und", 0.0)}
    assert 0 <= preference.fit_preferences(np.empty((0, 19)), np.empty((0, 19))).score(preference.features(None)[None])[0] <= 1


def test_leaks_are_found_and_clean_documents_left(spark):
    rng = random.Random(9)
    items = [words(rng, 30, 5000) for _ in range(20)]
    edited = items[3].split()
    edited[5] = edited[17] = "other"
    docs = [words(rng, 150, 5000) for _ in range(60)]
    docs[4] += " " + items[0] + " " + words(rng, 60, 5000)
    docs[9] = " ".join(edited) + " " + docs[9]
    rows = spark.createDataFrame([*enumerate(docs), (60, None), (61, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (20, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(rows, bench).collect()} == {(4, 0), (9, 3)}
    assert leaks.find_leaks(rows, bench.limit(0)).count() == 0


def test_the_latent_space_counts_every_window_of_every_document(spark):
    # Each text has a word of its own in its first half window, and another one after 30 words, so in two windows.
    texts = [f"a{i} {'other ' * 29}b{i} {'other ' * 40}" for i in range(1500)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(3)
    place = {f"{c}{i}": i + 1500 * (c == "b") for c in "ab" for i in range(1500)}
    total, spread, windows = leaks.sketch_windows(docs, place)
    assert total == 1502 and (spread == 1).all()
    assert np.abs(windows[:, :1500]).sum(axis=0).tolist() == [1] * 1500
    squares = np.square(windows[:, 1500:]).sum(axis=0)  # two windows in one row add up to 2 or cancel out
    assert set(squares) <= {0, 2, 4} and (squares == 2).mean() > 0.9


def test_leaks_into_most_documents_are_found(spark):
    rng = random.Random(4)
    items = [words(rng, 30, 5000) for _ in range(20)]
    docs = [f"{words(rng, 10, 5000)} {items[0]}" for _ in range(40)] + [words(rng, 60, 5000) for _ in range(20)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for some in (docs, docs[:1], docs[-1:]):
        found = leaks.find_leaks(spark.createDataFrame(list(enumerate(some)), "doc_id long, text string"), bench).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, 0) for i, text in enumerate(some) if items[0] in text}


def test_verbatim_leaks_of_a_large_benchmark_are_found(spark):
    rng = random.Random(6)
    items = [words(rng, rng.choice((4, 15, 38, 59)), 5000) for _ in range(500)]
    docs = [f"{words(rng, 60, 5000)} {item} {words(rng, 60, 5000)}" for item in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(len(items))}


def test_one_row_of_each_group_is_kept(spark, tmp_path):
    rng = random.Random(8)
    twice, item, *single = [words(rng, 80, 5000) for _ in range(5)]
    rows = [(7, twice), (7, twice), (9, twice), (None, twice), (None, single[0]), (None, single[1]), (3, single[2]), (None, item)]
    docs = spark.createDataFrame([(i, t, "xx", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    expected = [(3, single[2]), (7, twice), (None, item), (None, single[0]), (None, single[1])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted(r.text for r in left.collect()) == sorted(t for _, t in expected)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert item not in {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, left, str(tmp_path)).collect()}


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for job in (lambda d: token_counts.count_tokens(d, vocabulary), lambda d: packing.pack_documents(d, vocabulary), repeats.remove_repeats,
                shingle_join.group_near_duplicates, licenses.scan_licenses, divergence.judge_quality,
                lambda d: language.identify_languages(d, language.fit_languages(d))):
        assert job(none).count() == 0


def test_only_word_counts_and_distances_of_documents_are_shuffled(spark, capsys):
    rows = [(1, "the cat and the dog " * 12, "en"), (1, "the sun and a moon " * 12, "en"), (None, "der Hund und die Katze " * 12, "de"), (None, "und der Mond " * 20, "de"),
            (2, None, "en"), (3, "12 34", None)]
    found = divergence.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    distances = {}
    for r in found.collect():
        distances.setdefault(r.doc_id, []).append(r.word_distance)
    assert {k: len(v) for k, v in distances.items()} == {1: 2, None: 2, 2: 1, 3: 1}
    assert all(len(set(v)) == 1 and v[0] is not None for k, v in distances.items() if k in (1, None))  # compared together
    assert distances[2] == distances[3] == [None]
    capsys.readouterr()
    found.explain("formatted")
    shuffled = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert shuffled and not any("shares#" in part or "common#" in part for part in shuffled)
