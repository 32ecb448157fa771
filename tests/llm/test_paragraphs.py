import random

import numpy as np

from fleetlens.llm import frames, paragraphs
from tests.llm.helpers import ODD_TEXTS, documents


def shingles(line):
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 20 else None


def slow_groups(rows):
    found = [(i, j, s) for i, t in rows for j, line in enumerate((t or "").split("\n"))
             if (s := shingles(line))]
    first = {(i, j): (i, j) for i, j, _ in found}
    changed = True
    while changed:
        changed = False
        for i, j, a in found:
            for k, n, b in found:
                if first[k, n] > first[i, j] and len(a & b) >= 0.8 * len(a | b):
                    first[k, n], changed = first[i, j], True
    return first


def test_groups_equal_brute_force(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    base = [[word() for _ in range(60)] for _ in range(8)]
    rows = [*enumerate(ODD_TEXTS, 100)]
    for i in range(60):
        lines = []
        for _ in range(rng.randint(1, 4)):
            words = [*rng.choice(base)]
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                words[rng.randrange(60)] = word()
            lines.append(" ".join(words))
        rows.append((i, "\n".join([*lines, "short line"])))
    got = {(r.doc_id, r.line): (r.first_doc, r.first_line)
           for r in paragraphs.near_paragraphs(documents(spark, rows)).collect()
           if r.line is not None and r.start is None}
    assert got == slow_groups(rows)
    per_doc = paragraphs.repeats_by_document(paragraphs.near_paragraphs(documents(spark, rows))).collect()
    assert {r.doc_id for r in per_doc} == {i for i, _ in rows}
    for r in per_doc:
        mine = {k[1] for k, v in got.items() if k[0] == r.doc_id and k != v}
        assert (r.n_repeated, set(r.lines)) == (len(mine), mine)


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    got = paragraphs.near_paragraphs(documents(spark, [(None, text), (4, text), (4, text)])).collect()
    assert {(r.first_doc, r.first_line) for r in got if r.line is not None} == {(4, 0)}
    assert paragraphs.near_paragraphs(documents(spark, [], 1)).count() == 0


def test_passages_inside_long_lines_are_found(spark):
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    shared = [words(paragraphs.SHARED_WORDS) for _ in range(30)]
    rows = [(2 * i + side, " ".join([*words(rng.randint(0, 90)), *passage, *words(rng.randint(0, 90))]))
            for i, passage in enumerate(shared) for side in (0, 1)]
    rows += [(i, " ".join(words(150))) for i in range(60, 80)]
    found = paragraphs.repeats_by_document(paragraphs.near_paragraphs(documents(spark, rows)))
    got = {r.doc_id: r.first_docs for r in found.collect()}
    assert got == {i: [i - 1] if i < 60 and i % 2 else [] for i, _ in rows}


def test_passages_ignore_line_breaks(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    short_lines = "\n".join(" ".join(words(16)) for _ in range(10))
    shared = words(paragraphs.SHARED_WORDS)
    across = lambda cut: " ".join([*words(40), *shared[:cut]]) + "\n" + " ".join([*shared[cut:], *words(40)])
    rows = [(1, short_lines), (2, short_lines), (3, across(25)), (4, across(31)), (5, " ".join(words(150))),
            (6, "\n".join(" ".join(words(20)) for _ in range(9)))]
    found = paragraphs.repeats_by_document(paragraphs.near_paragraphs(documents(spark, rows)))
    assert {r.doc_id: r.first_docs for r in found.collect()} == {1: [], 2: [1], 3: [], 4: [3], 5: [], 6: []}


def test_passages_are_found_in_full_length(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    base, rows = [words(200) for _ in range(4)], [(100, "same " * 80), (101, None)]
    for i in range(40):
        parts = [words(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(150)
            parts += [rng.choice(base)[at:at + rng.choice([30, 49, 50, 51, 90])], words(rng.randint(1, 9))]
        rows.append((i, "".join(w + rng.choice("  \n") for part in parts for w in part)))
    seen, want = set(), {}
    for i, text in sorted(rows):
        held, gone = (text or "").split(), set()
        for at in range(len(held) - paragraphs.SHARED_WORDS + 1):
            stretch = tuple(held[at:at + paragraphs.SHARED_WORDS])
            if stretch in seen:
                gone.update(range(at, at + paragraphs.SHARED_WORDS))
            seen.add(stretch)
        want[i] = gone
    found = paragraphs.repeats_by_document(paragraphs.near_paragraphs(documents(spark, rows))).collect()
    assert {r.doc_id: {w for p in r.passages for w in range(p.start, p.end)} for r in found} == want
    assert all(a.end < b.start for r in found for a, b in zip(r.passages, r.passages[1:]))
    assert sum(map(bool, want.values())) > 10


def test_sketches_never_rule_out_similar_sets(spark):
    rng = np.random.default_rng(1)
    rows, truth = [], []
    for i in range(3000):
        a = rng.choice(2 ** 62, rng.integers(1, 60), replace=False).astype(np.uint64)
        swap = rng.integers(0, len(a) // 3 + 1)
        b = np.concatenate([a[swap:], rng.integers(0, 2 ** 62, rng.integers(0, swap + 2)).astype(np.uint64)])
        common = len(np.intersect1d(a, b))
        truth.append(common / (len(a) + len(b) - common) >= 0.8)
        rows.append((i, len(a), *paragraphs._odd_bits(a), len(b), *paragraphs._odd_bits(b)))
    sketches = spark.createDataFrame(rows, "i int, size int, low long, high long, a_size int, a_low long, a_high long")
    kept = {r.i for r in sketches.filter(paragraphs._may_be_similar(0.8)).collect()}
    assert {i for i, t in enumerate(truth) if t} <= kept and len(kept) < 1.3 * sum(truth)


def test_copies_are_stored_as_blocks_of_stretches(spark, monkeypatch):
    stored, store = [], paragraphs.materialize

    def counted(df, name):
        out = store(df, name)
        stored.append(out.count())
        return out

    monkeypatch.setattr(paragraphs, "materialize", counted)
    text = " ".join(f"w{i}" for i in range(2000))
    found = paragraphs.shared_passages(documents(spark, [(i, text) for i in range(20)]), 1 << 20)
    assert sorted(map(tuple, found.collect())) == [(i, 0, 2000, 0, 0) for i in range(1, 20)]
    assert sum(stored) < 20 * (2000 - paragraphs.SHARED_WORDS) / 4


def test_edited_copies_are_compared_with_their_original_only(spark, monkeypatch):
    text = [f"word{i}" for i in range(60)]
    edited = [[*text[:i], f"edit{i}", *text[i + 1:]] for i in range(5, 55)]  # 0.84 like the text, not like each other
    compared, similar = [], paragraphs._similar

    def counted(pairs, *args):
        compared.append(pairs.distinct().count())
        return similar(pairs, *args)

    monkeypatch.setattr(paragraphs, "_similar", counted)
    found = paragraphs.near_paragraphs(documents(spark, [*enumerate(" ".join(w) for w in [*edited, text])]))
    assert {r.first_doc for r in found.filter("line is not null").collect()} == {0}
    assert sum(compared) < 3 * len(edited) and compared[1] == 0


def test_words_of_many_texts_are_hashed_together(monkeypatch):
    rng = random.Random(3)
    texts = [b"", b" \t\n", b"One  two\vONE\0 one", b"x " * 60, b"y" * 5000 + b" z",
             *(b" ".join(rng.choices([b"a", b"bc", b"\xc3\xa9", b"D"], k=k)) for k in (49, 50, 51, 400))]
    codes, ends = paragraphs._codes(texts)
    words = [w for t in texts for w in t.lower().split()]
    assert ends.tolist() == np.cumsum([len(t.split()) for t in texts]).tolist()
    assert len({*zip(words, codes.tolist())}) == len({*words}) == len({*codes.tolist()})
    calls, hashed = [], paragraphs._codes
    monkeypatch.setattr(paragraphs, "_codes", lambda part: calls.append(len(part)) or hashed(part))
    together = [*paragraphs._passage_keys(texts)]
    assert calls == [len(texts)]
    assert together == [k for t in texts for k in paragraphs._passage_keys([t])]
    monkeypatch.setattr(paragraphs, "_LETTERS", 100)
    monkeypatch.setattr(frames, "PORTION_BYTES", 100)
    assert together == [*paragraphs._passage_keys(texts)]


def test_parts_that_rows_of_several_tasks_hold_are_found(spark):
    texts = [(i, b"own%05d" % i + b"shared01" + b"last%04d" % i) for i in range(6)]
    rows = spark.createDataFrame(texts, "id long, text binary").repartition(6, "id")
    found = paragraphs._repeated_parts(rows, 1 << 20, "id long").collect()
    shared = int(np.frombuffer(b"shared01", np.int64)[0])
    assert sorted(map(tuple, found)) == [(i, 1, shared) for i in range(6)]
