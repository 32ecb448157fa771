import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import topk


def slow(rows, k):
    codes = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    for q, a in codes:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in codes if i != q)
            for rank, (s, i) in enumerate(scores[:k], 1):
                yield q, rank, i, -s


@pytest.mark.parametrize("n", [0, 1, 15, 500])
def test_equals_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(topk, "_STEP", 16)
    rng = random.Random(n)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.1, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(n)]
    rows += [(1000 + i, [0.25] * 6) for i in range(n // 5)]  # many equal vectors
    rows += [(2000, None), (2020, []), (2040, [None] * 6), (2060, [math.nan] * 6), (None, [1.0] * 6),
             (2080, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = topk.top_products(topk.whole_vectors(table.repartition(3)), F.col("vec_id") % 20 == 0, 20)
    assert sorted(map(tuple, got.collect())) == sorted(slow(rows, 20))
