import random

from fleetlens.llm import suffixes
from tests.llm.helpers import ODD_TEXTS, by_id, documents


def slow(rows):
    first = {}
    order = lambda i: 2 ** 63 - 1 if i is None else i
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - 49):
            s = t[p:p + 50]
            first[s] = min(first.get(s, 2 ** 63), order(i))
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < order(i):
                gone[p:p + 50] = b"\1" * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield i, bytearray(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_RUN_ROWS", 300)
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 50_000)
    rng = random.Random(8)
    base = ["".join(rng.choices("abé d\n", k=400)) for _ in range(6)]
    rows = [*enumerate([*ODD_TEXTS[:10], "aé" * 300, "aé" * 300, "é" + "aé" * 90, base[0]], 100)]
    for i in range(60):
        parts = []
        for _ in range(rng.randint(0, 4)):
            b, at = rng.choice(base), rng.randrange(350)
            parts += [b[at:at + rng.choice([30, 49, 50, 51, 80, 300])], rng.choice(["", "x", "own"])]
        rows.append((i, "".join(parts)))
    rows += [rows[-1], (None, base[1]), (None, base[1]), (7, base[2])]
    got = by_id(suffixes.remove_repeats(documents(spark, rows), 1 << 20),
                "kept", "n_bytes", "n_removed", "n_spans")
    assert got == sorted(slow(rows), key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))
    assert any(r[3] for r in got)


def test_merge_equals_sort():
    rng = random.Random(9)
    for n in (1, 2, 3, 7):
        runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 40)))
                for _ in range(n)]
        merged = [*suffixes.merge_runs([suffixes.front_code(r) for r in runs])]
        assert [m[2] for m in merged] == sorted(s for r in runs for s in r)
        assert all(runs[r][p] == s for r, p, s, _ in merged)
        for a, b in zip(merged, merged[1:]):
            assert b[3] == suffixes._common(a[2], b[2], 0)


def test_every_string_has_one_anchor():
    rng = random.Random(11)
    texts = [bytes(rng.choices(b"abcdef gh", k=n)) for n in (49, 50, 51, 400)]
    for text in [*texts, b"ab" * 3000, b"a" * 500, b"abc" * 40 + texts[3] + b"abc" * 40]:
        covered = []
        for at, start, end in suffixes.anchors(text):
            assert end <= at <= start + 34
            covered += range(start, end + 1)
        assert covered == [*range(len(text) - 49)]
    assert len(suffixes.anchors(b"ab" * 3000)) < 6000 / 30


def test_empty_table(spark):
    assert suffixes.remove_repeats(documents(spark, [], 1), 1 << 20).count() == 0


def test_common_text_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP_ROWS", 12)
    monkeypatch.setattr(suffixes, "SAMPLED", 1)
    rng = random.Random(10)
    own = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    note, rare = own(180), own(120)
    rows = [(i, own(rng.choice([0, 3, 90])) + note[rng.choice([0, 0, 20]):rng.choice([90, 180, 180])]
             + rng.choice(["", "the same end", own(70)])) for i in range(40)]
    rows += [(i, own(60) + rare + own(60)) for i in (40, 41)]
    rows += [rows[5], (None, note), (None, note), (7, note + own(50))]
    docs = documents(spark, rows)
    common = suffixes.common_anchors(docs)
    assert common and all(g in note.encode() or b"the same" in g for g in common)
    got = by_id(suffixes.remove_repeats(docs, 1 << 20), "kept", "n_bytes", "n_removed", "n_spans")
    assert got == sorted(slow(rows), key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))
