"""Near duplicates in made-up texts that share phrases and drift apart by edits."""

import random

from stockflow.llm import shingle_join
from stockflow.llm.shingle_join import group_near_duplicates, only_with, shingles


def drifting_texts():
    """Chains of texts, each an edit of the one before; all hold one phrase."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    phrase = [word() for _ in range(12)]
    for _ in range(25):
        text = [word() for _ in range(rng.randrange(8, 90))]
        for _ in range(8):
            yield " ".join(phrase + text)
            for _ in range(rng.randrange(1, 3)):
                text[rng.randrange(len(text))] = word()
            text = text[: rng.randrange(len(text) - 4, len(text) + 1)] or [word()]


def test_chains_of_edits_that_share_a_phrase_equal_brute_force(spark):
    texts = list(drifting_texts())
    sets = [set(shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
    assert 25 < len(set(group)) < len(texts)


def test_only_texts_that_are_asked_for_travel(spark):
    texts = spark.range(20_000).selectExpr("id", "concat('text ', id) text")
    asked = {r.id for r in only_with(texts, spark.range(0, 20_000, 10)).collect()}
    assert asked >= set(range(0, 20_000, 10)) and len(asked) < 2100
    assert only_with(texts, spark.range(0)).count() == 0


def test_texts_that_only_share_a_phrase_with_their_leader_stay_where_they_are(spark, monkeypatch):
    met, compared = [], []

    def counted(plain, counts):
        def run(pairs, other):
            counts.append(pairs.count())
            return plain(pairs, other)
        return run

    monkeypatch.setattr(shingle_join, "bounded", counted(shingle_join.bounded, met))
    monkeypatch.setattr(shingle_join, "overlaps", counted(shingle_join.overlaps, compared))
    rng = random.Random(5)
    phrase = min((f"phrase {i} that all texts hold" for i in range(1000)), key=lambda x: shingles(x).max())  # among the first shingles of each text
    texts = [f"{phrase} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(7)]
    got = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(7)}
    assert met[0] > 0 and sum(compared) == 0
