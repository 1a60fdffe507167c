"""Ranked search, periodic runs and fingerprint groups against brute force.

All texts are made up for the tests, some of them deliberately odd.
"""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from stockflow.llm import periodic_runs, queries, ranked_search, simhash

SCHEMA = "doc_id long, text string, id string, item long, term string, fingerprint string, runs long"  # the rest clashes with inner names


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None, None, None) for i, t in rows], SCHEMA)


def sentences(rng, n, size):
    return " ".join("".join(rng.choice("abcdé") for _ in range(1 + k % 3)) for k in (rng.randrange(size) for _ in range(n)))


def best_documents(docs, items, top=10):
    """The score as stated, document by document."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    having = Counter(w for _, t in found for w in set(t))
    out = []
    for item, text in items:
        scores = []
        for i, t in found:
            if t:
                tf, m = Counter(t), 100 - 75 + (75 * len(t) * n) // total
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * ((10**9 * tf[w]) // (1000 * tf[w] + 8 * m)) for w in terms(text))
                if score > 0:
                    scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def in_order(rows):
    return sorted(rows, key=lambda r: [(x is None, x or 0) for x in r])


@pytest.mark.parametrize("postings", [500_000, 40])
def test_ranked_search_equals_scoring_every_document(spark, postings):
    rng = random.Random(3)
    docs = [(i, sentences(rng, rng.choice([1, 5, 30, 200]), 60)) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]  # copies tie
    docs += [(None, docs[7][1]), docs[9], (2000, None), (2001, ""), (2002, "?!"), (2003, sentences(rng, 20_000, 60)), (2004, "It's ÉCOLE, école_x2")]
    items = [(i, sentences(rng, 12, 60)) for i in range(12)] + [(3, "école it IT it"), (None, docs[9][1]), (50, None), (51, "unheard-of-word"), (5, docs[7][1])]
    got = ranked_search.search_documents(table(spark, docs).repartition(5), spark.createDataFrame(items, "item_id long, text string"),
                                         postings_per_index=postings)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(map(tuple, got.collect())) == in_order(best_documents(docs, items))


def test_ranked_search_of_empty_tables(spark):
    docs, items = table(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def all_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if len(stretch) >= max(6, 4 * q) and not smaller:
                out.append((i, len(stretch), q))
            i = j
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 500]
    for _ in range(400):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randrange(40))]
        at = rng.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + words[at : at + rng.randint(1, 9)] * rng.randint(1, 7) + words[at:]))
    long = sentences(rng, 3000, 5000).split()
    texts.append("\x0b".join(long + long[100:900] * 5 + long[:50]))
    rows = [*enumerate(texts), (None, "b b b b b b b"), (3, texts[9])]
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 3000 else [(3000, 4000, 800)]  # the long text has one run, planted above
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(table(spark, rows)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert periodic_runs.collapse_runs(table(spark, rows).limit(0)).count() == 0


def test_digests_name_the_run_with_most_repeats(spark):
    rows = {r.doc_id: r for r in queries.run_digests(table(spark, [(1, "a b a b a b a b c c c c c c c"), (2, "a"), (3, None)])).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 8, 7, 1, 7000)
    for i in (2, 3):
        assert (rows[i].n_runs, rows[i].start, rows[i].exponent_milli) == (0, None, None)
        assert rows[i].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, prints):
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return [first[g] for g in group]


@pytest.mark.parametrize("crowd", [32, 2])
def test_fingerprint_groups_equal_brute_force(spark, crowd):
    rng = random.Random(6)
    base = sentences(rng, 400, 3000).split()
    texts = [None, "", " ", "One", "one two", "ONE two", "é é é é", sentences(rng, 20_000, 300)]
    texts += [sentences(rng, rng.randint(1, 30), 40) for _ in range(60)]
    texts += [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 400, 4)]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[-1]), (None, "nobody else says this here")]
    prints = [plain_fingerprint(t) for _, t in rows]
    expected = [(i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, components(rows, prints))]
    got = simhash.group_by_fingerprint(table(spark, rows), crowd=crowd)
    assert in_order((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got.collect()) == in_order((i, int(p, 16), c) for i, p, c in expected)
    assert simhash.group_by_fingerprint(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [32, 1])
def test_close_fingerprints_are_linked_wherever_the_bits_lie(spark, crowd):
    rng = random.Random(8)
    values = set()
    for _ in range(60):
        x = rng.choice([rng.getrandbits(64), 0, (1 << 64) - 1, 1 << 63])
        values |= {x, x ^ 1 << rng.randrange(64), x ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64), x ^ 7 << rng.randrange(61)}
    values = sorted(values)
    linked = simhash.link_fingerprints(spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long"), crowd)
    group = {v: v for v in values}
    for r in linked.collect():
        a, b = r.a % (1 << 64), r.b % (1 << 64)
        assert bin(a ^ b).count("1") <= 2
        old, new = group[a], group[b]
        group = {v: new if g == old else g for v, g in group.items()}
    expected = components([(v, None) for v in values], values)
    names = {}
    assert all(names.setdefault(group[v], e) == e for v, e in zip(values, expected)) and len(names) == len(set(expected))
