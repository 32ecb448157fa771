import random

import numpy as np
import xxhash

from fleetlens.llm import graph, simhash
from tests.llm.helpers import ODD_TEXTS, by_id, documents


def slow_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(codes, bits):
    least = dict(codes)
    out = {i: i for i in least}
    changed = True
    while changed:
        changed = False
        for i, x in codes:
            for j, y in codes:
                if (x ^ y).bit_count() <= bits and out[j] > out[i]:
                    out[j], changed = out[i], True
    return out


def test_documents_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(400)]
    base = [rng.choices(words, k=300) for _ in range(25)]
    texts = [" ".join(b) for b in base]
    for b in base:  # copies with one changed word
        for _ in range(4):
            texts.append(" ".join([*b[:100], rng.choice(words), *b[101:]]))
    rows = [*enumerate([*texts, *ODD_TEXTS, *ODD_TEXTS])]
    codes = [(i, slow_fingerprint(t)) for i, t in rows]
    expected = slow_components(codes, 2)
    got = by_id(simhash.near_duplicates(documents(spark, rows)), "fingerprint", "component_id")
    assert [(i, f % 2**64, c) for i, f, c in got] == [(i, f, expected[i]) for i, f in codes]
    assert len(set(expected.values())) < len(rows) - len(ODD_TEXTS)


def test_large_groups_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    rng = random.Random(5)
    codes = {i: 7 ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for i in range(150)}
    codes = {i: c for i, c in codes.items() if [*codes.values()].index(c) == i}
    rows = [(i, simhash._signed(c)) for i, c in codes.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, code long"), 2)
    roots = {r.node: r.root for r in graph.components(links).collect()}
    expected = slow_components([*codes.items()], 2)
    assert {i: roots.get(i, i) for i in codes} == expected


def test_index_groups_equal_brute_force():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 2**14, 900, dtype=np.uint64) << np.uint64(20))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    expected = slow_components([*enumerate(codes.tolist())], 1)
    assert simhash.close_groups(codes, 1).tolist() == [expected[i] for i in range(len(codes))]


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "same text here"), (5, "same text here"), (9, "same text here"), (None, "alone")]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    assert got == {(None, 5), (5, 5), (9, 5), (None, None)}
    assert simhash.near_duplicates(documents(spark, [], 1)).count() == 0


def test_long_chain_has_one_root(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    roots = graph.components(links).collect()
    assert len(roots) == 300 and {r.root for r in roots} == {0}
