import random
import re

from fleetlens.llm import decontaminate
from fleetlens.llm.decontaminate import find_passages, remove_passages
from tests.llm.helpers import ODD_TEXTS, documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_hits(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        n = min(window, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1) if n else ():
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(own), hit, sorted(found - {None})


def corpus():
    rng = random.Random(2)
    few = ["ab", "Cd", "é", "7", "x9"]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([0, 1, 2, 3, 5, 8, 12])))) for i in range(30)]
    items += [(3, "cd ab."), (None, "é é é é é é"), (40, None), (41, "..."), (5, items[5][1])]
    docs = [(i, ", ".join(rng.choices([*few, "own", "WORD"], k=rng.randint(0, 60)))) for i in range(80)]
    return [*docs, *enumerate(ODD_TEXTS[:10], 100), (1, docs[1][1])], items


def test_hits_equal_brute_force(spark, monkeypatch):
    docs, items = corpus()
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontaminate.AUTOMATON_BYTES, 300):
        monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", size)
        got = find_passages(documents(spark, docs), bench, window=4).collect()
        assert len(got) == len(docs)
        for r in got:
            n, hit, found = slow_hits(r.text, items, 4)
            assert (r.n_words, r["items"]) == (n, found)
            assert {i for s in r.spans for i in range(s.start, s.end)} == hit


def test_removal(spark):
    bench = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = [(1, "Keep this: one two, THREE four! and this and that"), (2, "one two three four"),
            (3, None), (4, "two three four one"), (5, "é one two three")]
    found = find_passages(documents(spark, docs), bench, window=4)
    assert {r.doc_id: r.text for r in remove_passages(found).collect()} == {
        1: "Keep this: ! and this and that", 3: None, 4: docs[3][1], 5: docs[4][1]}
    none = bench.limit(0)
    assert find_passages(documents(spark, docs), none).filter("size(spans) > 0").count() == 0
    assert remove_passages(find_passages(documents(spark, [], 1), bench)).count() == 0


def test_no_task_finds_and_removes_passages_at_once(spark):
    found = find_passages(documents(spark, [(1, "a b c")]), spark.createDataFrame([(1, "b c")], "item_id long, text string"))
    plan = remove_passages(found)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
