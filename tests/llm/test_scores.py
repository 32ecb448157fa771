"""The words and labels are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import quality, toxicity
from fleetlens.llm.labels import in_fold
from tests.llm.helpers import ODD_TEXTS, documents

LABELS = "doc_id long, {} int, label int"


def prose(rng, n=80):
    return " ".join("".join(rng.choices("abcdeimnorst", k=rng.randint(2, 7))) for _ in range(n))


def auc(rows, truth):
    good = [r.score for r in rows if truth.get(r.doc_id) == 1]
    bad = [r.score for r in rows if truth.get(r.doc_id) == 0]
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def check(spark, score, column, rows, truth):
    held_out = in_fold("doc_id", 5, 0)
    labels = [(i, v, 7) for i, v in truth.items()] + [(1, None, 7), (None, 1, 7), (10**6, 1, 7)]
    table = spark.createDataFrame(labels, LABELS.format(column))
    got = score(documents(spark, rows), table, held_out).withColumn("held_out", held_out).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert auc([r for r in got if r.held_out], truth) > 0.9
    empty = table.limit(0)
    assert len({r.score for r in score(documents(spark, rows), empty, held_out).collect()}) == 1
    assert score(documents(spark, [], 1), table, held_out).count() == 0


def test_quality_of_held_out_documents(spark):
    rng = random.Random(1)
    rows, truth = [*enumerate(ODD_TEXTS, 1000), (None, "no id")], {}
    for i in range(300):
        text = prose(rng)
        truth[i] = int(i % 4 > 0)
        if not truth[i]:
            text = text.upper() if i % 8 else " ".join(w + " " + w for w in text.split())
        rows.append((i, text))
    check(spark, quality.score_quality, "quality", rows, truth)


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(2)
    bad = ["zorkface", "zorkhead", "blimpo", "gruntle", "zorkling"]
    rows, truth = [*enumerate(ODD_TEXTS, 1000), (None, "no id")], {}
    for i in range(400):
        words = prose(rng).split()
        truth[i] = int(i % 5 == 0)
        for _ in range(3 * truth[i]):
            words.insert(rng.randint(0, 80), rng.choice(bad))
        rows.append((i, " ".join(words)))
    check(spark, toxicity.score_toxicity, "toxic", rows, truth)


def test_label_model_finds_classes_without_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.2
    votes = np.stack([np.where(truth, rng.random(3000) < a, rng.random(3000) < 0.02)
                      for a in (0.5, 0.6, 0.7, 0.4, 0.5)], axis=1)
    votes = np.hstack([votes, votes[:, :1]])  # a voter that repeats another
    assert ((toxicity.label_model(votes, 0.2) > 0.5) == truth).mean() > 0.95


def test_folds_are_fixed(spark):
    ids = spark.range(50).select(F.col("id").alias("doc_id"))
    import zlib
    got = {r.doc_id for r in ids.filter(in_fold("doc_id", 3, 1)).collect()}
    assert got == {i for i in range(50) if zlib.crc32(str(i).encode()) % 3 == 1}
