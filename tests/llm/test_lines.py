import random
from collections import Counter

from fleetlens.llm.lines import drop_repeated_lines
from tests.llm.helpers import ODD_TEXTS, by_id, documents


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def corpus():
    rng = random.Random(4)
    common = ["Menu", " menu\t", "MENU", "é", "É", "All rights", "", "  ", "rare"]
    docs = [(i, "\n".join(rng.choice([*common, f"own {i} {j}", f"own {i} {j}"])
                          for j in range(rng.randint(1, 12)))) for i in range(60)]
    return [*docs, *enumerate(ODD_TEXTS, 100), docs[3], (None, "menu\nx"), (None, "menu\nx")]


def expected(rows, min_docs, keep_first):
    count, first = Counter(), {}
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            count[k] += 1
            first[k] = min(first.get(k, (9e9,)), (-1 if i is None else i, text or ""))
    for i, text in rows:
        kept, seen, lines = [], set(), (text or "").split("\n")
        for line in lines:
            k = key(line)
            mine = keep_first and first[k] == (-1 if i is None else i, text or "") and k not in seen
            if not k or count[k] < min_docs or mine:
                kept.append(line)
            seen.add(k)
        yield i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)


def test_equals_brute_force(spark):
    rows = corpus()
    for min_docs, keep_first, bits in ((10, False, 1 << 20), (2, True, 1 << 20), (3, False, 64)):
        got = by_id(drop_repeated_lines(documents(spark, rows), min_docs, keep_first, bits),
                    "text", "n_lines", "n_dropped")
        want = sorted(expected(rows, min_docs, keep_first),
                      key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))
        assert got == want


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [], 1)).count() == 0
