"""The languages are made up for the tests."""

import random

import numpy as np

from fleetlens.llm import language
from fleetlens.llm.labels import in_fold
from tests.llm.helpers import ODD_TEXTS

SCHEMA = "doc_id long, text string, lang string, score string, DOC_ID string"
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "er", "ö"], "cc": ["éau", "oi", "que", "en"]}


def table(spark, rows, partitions=3):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(partitions)


def test_predicts_held_out_documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(4, 200))]
        rows.append((i, " ".join(words).upper() if i % 9 == 0 else "!! ".join(words), lang))
    odd = [(i, t, None) for i, t in enumerate(ODD_TEXTS, 1000)] + [(None, "kato", None), rows[5], rows[5]]
    held_out = in_fold("doc_id", 4, 2)
    got = language.detect_languages(table(spark, rows + odd), held_out).withColumn("h", held_out).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    truth = {i: lang for i, _, lang in rows}
    judged = [r.lang_pred == truth[r.doc_id] for r in got if r.h and r.doc_id in truth]
    assert len(judged) > 100 and np.mean(judged) > 0.97
    for r in got:
        if r.doc_id is not None and r.doc_id >= 1000:
            text = ODD_TEXTS[r.doc_id - 1000] or ""
            assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text))


def test_nothing_to_learn_from(spark):
    held_out = in_fold("doc_id", 4, 2)
    got = language.detect_languages(table(spark, [(1, "ka", None), (2, None, "aa")], 1), held_out).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 2
    assert language.detect_languages(table(spark, [], 1), held_out).collect() == []


def test_windows_hold_every_run_once():
    text = bytes(random.Random(1).choices(range(97, 123), k=1000))
    data, counts = language.windows([text, b"", b"a" * language.WINDOW])
    assert counts.tolist() == [4, 1, 2]
    runs = [bytes(w[i:i + 4]) for w in data[:4] for i in range(language.WINDOW - 4)]
    assert runs[:997] == [text[i:i + 4] for i in range(997)]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = language.Network(3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    data, truth = rng.integers(97, 110, (6, language.WINDOW)).astype(np.uint8), rng.integers(0, 3, 6)
    loss = lambda: -np.log(net.probabilities(data)[np.arange(6), truth]).mean()
    for name, slopes in net.gradients(data, truth).items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        value, step = net.weights[name][at], 1e-3
        net.weights[name][at] = value + step
        up = loss()
        net.weights[name][at] = value - step
        slope = (up - loss()) / (2 * step)
        net.weights[name][at] = value
        assert np.isclose(slope, slopes[at], rtol=0.05), name
