from fractions import Fraction

import numpy as np
import pytest

from fleetlens.llm import whiten
from fleetlens.llm.eigen import Inertia, leading_eigenpairs

VECTORS = "vec_id long, code array<long>, whitened string, VEC_ID string"


def table(spark, rows, partitions=3):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTORS).repartition(partitions)


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    m = (q * np.array(values, float)) @ q.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    list(range(1, 61)), [5.0] * 40, [9.0] * 14 + [4.0] * 14 + [1.0] * 12, [2.0 ** -i for i in range(50)],
    [7.0, 3.0] + [0.0] * 20, [1e-9, 1e9, 1.0], [4.0], [1.0, 1.0 + 1e-12, 2.0]])
def test_finds_every_leading_pair(values):
    matrix = symmetric(values)
    found, vectors = leading_eigenpairs(matrix, 32)
    scale = max(values)
    expected = [v for v in sorted(values, reverse=True)[:32] if v > scale * 1e-12]
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=0, atol=scale * 1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=scale * 1e-12)


def test_inertia_counts_eigenvalues_below():
    matrix = symmetric([3.0, 3.0, -2.0, 0.5, 8.0])
    counts = [Inertia(matrix).below(v) for v in (-3, 0, 1, 2.9, 3.1, 9)]
    assert counts == [0, 1, 2, 2, 4, 5]


def test_no_variance_gives_no_pairs():
    assert leading_eigenpairs(np.zeros((3, 3)), 2)[1].shape == (3, 0)
    assert leading_eigenpairs(np.zeros((0, 0)), 2)[0].size == 0


def test_equals_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 20).astype(int) + 1_000_000
    rows = [*enumerate(x.tolist()), (3, x[3].tolist()), (900, None), (None, x[4].tolist())]
    kept = np.array([v for _, v in rows if v is not None])
    got = whiten.whiten(table(spark, rows), 5).collect()
    assert len(got) == len(kept) * 5 and {r.n for r in got} == {len(kept)}
    assert max(r.identity_error for r in got) < 1e-9
    centred = kept - kept.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(kept))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected = np.abs(centred @ axes / np.sqrt(values))
    by_id = {r.vec_id: [s.whitened for s in got if s.vec_id == r.vec_id][:5] for r in got[:100]}
    for i, v in by_id.items():
        if i is not None and i != 3:
            assert np.allclose(np.abs(v), expected[i], atol=1e-8)
    total, n = [sum(map(int, column)) for column in kept.T], len(kept)
    one = next(r for r in got if r.vec_id == 7)
    assert int(one.deviation) == sum((n * int(a) - s) ** 2 for a, s in zip(x[7], total))
    assert np.isclose(one.explained, values[one.component - 1] / (centred ** 2).sum() * len(kept))


def test_sums_are_exact_for_large_numbers():
    big = 2 ** 40
    x = np.array([[big, 1], [big + 1, 2], [-big, 5]], np.int64)
    sums = {(i, j): sum(int(a) * int(b) for a, b in zip(c, d))
            for i, c in enumerate([*x.T, [1] * 3]) for j, d in enumerate([*x.T, [1] * 3])}
    mean = [Fraction(sum(map(int, c)), 3) for c in x.T]
    expected = sum((int(a) - mean[0]) * (int(b) - mean[1]) for a, b in x) / 3
    assert whiten.covariance(sums, 2, 3)[0, 1] == float(expected)
    deviation = whiten._squares(x, 3, np.zeros(2, np.int64))
    assert int(deviation[1]) == (3 * (big + 1)) ** 2 + 36


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]):
        assert whiten.whiten(table(spark, rows, 1)).collect() == []
