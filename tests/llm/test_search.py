"""The words are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from fleetlens.llm import search
from tests.llm.helpers import ODD_TEXTS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERIES = "item_id long, text string, DOC_ID string"


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, queries, k):
    counts = [(i, Counter(words(t))) for i, t in rows if i is not None]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    items = {}
    for item, text, _ in queries:
        if text is not None:
            items.setdefault(item, set()).update(words(text))
    out = []
    for item, sought in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                   for t in sought}
        scored = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n) // total if total else 0
            scored.append((-sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                                for t, w in weights.items() if c[t]), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1) if s < 0]
    return sorted(out, key=str)


def corpus(seed, n):
    rng = random.Random(seed)
    common = ["the", "of", "Und", "été", "7b"]
    rare = [f"w{i}" for i in range(200)]
    text = lambda m: " ".join(rng.choice(common) if rng.random() < 0.5 else rng.choice(rare)
                              for _ in range(m))
    return [(i, text(rng.randint(1, 60))) for i in range(n)], text


def found(spark, rows, queries, k=10, partitions=3):
    got = search.search(documents(spark, rows, partitions), spark.createDataFrame(queries, QUERIES), k)
    return sorted((tuple(r) for r in got.collect()), key=str)


def test_equals_scoring_every_document(spark):
    rows, text = corpus(1, 400)
    rows += [*enumerate(ODD_TEXTS, 1000), (None, "w1 w2"), rows[3], rows[3], (2000, rows[3][1])]
    queries = [(i, text(12), "x") for i in range(25)]
    queries += [(30, None, "x"), (31, "", "x"), (32, "nowhere", "x"), (0, "w7 w8", "x"), queries[1],
                (None, "w9", "x"), (33, "the", "x")]
    assert found(spark, rows, queries) == brute_force(rows, queries, 10)


def test_small_blocks_and_query_parts_change_nothing(spark, monkeypatch):
    rows, text = corpus(2, 300)
    queries = [(i, text(10), "x") for i in range(12)]
    monkeypatch.setattr(search, "QUERY_BYTES", 200)
    assert found(spark, rows, queries, 5) == brute_force(rows, queries, 5)


def test_stops_creating_accumulators_without_losing_documents():
    rng = np.random.default_rng(3)
    n, terms = 3000, 30
    held = rng.random((n, terms)) < np.linspace(0.001, 0.9, terms)
    tf = rng.integers(1, 5, (n, terms)) * held
    lengths = rng.integers(10, 300, n)
    rows, found_terms = np.nonzero(held)
    block = search.Block(np.arange(n), lengths, held.sum(axis=1), found_terms, tf[rows, found_terms], terms)
    weights = np.array([search.weight(n, int(h)) for h in held.sum(axis=0)])
    scores = np.where(held, weights * search.impact(np.maximum(tf, 1), lengths[:, None]), 0).sum(axis=1)
    ids, got = block.search(np.arange(terms), weights, 10)
    expected = np.lexsort((np.arange(n), -scores))[:10]
    assert ids.tolist() == expected.tolist() and got.tolist() == scores[expected].tolist()


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a", "x")], partitions=1) == []
    assert found(spark, [(1, "a")], [], partitions=1) == []
