"""Sketch-based reports stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest
from fleetlens.plans import call_jobs, cost_jobs
from fleetlens.sources.tables import read_table
from tests.helpers import data_dir, duckdb_rows

EXACT_PODS = """
WITH s AS (SELECT * FROM pod_usage QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1)
SELECT cluster_id, namespace, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT pod_id) FROM s GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_pods_within_five_percent(spark, odd_dir, scale):
    tables = odd_dir if scale == "odd" else data_dir(scale)
    _, exact = duckdb_rows(tables, EXACT_PODS)
    want = {(c, n, d): v for c, n, d, v in exact}
    got = {(r.cluster_id, r.namespace, r.day): r.pods_estimate
           for r in cost_jobs.approx_distinct_pods(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def _rank_ok(values, q, got):
    """``got`` is an observed value whose rank lies within 0.01 n of ceil(q n)."""
    n = len(values)
    if n == 0:
        return got is None
    target = math.ceil(q * n)
    lo = next(i for i, v in enumerate(values, 1) if v == got) if got in values else None
    if lo is None:
        return False
    hi = max(i for i, v in enumerate(values, 1) if v == got)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_rank_error(spark, odd_dir, scale):
    tables = odd_dir if scale == "odd" else data_dir(scale)
    _, rows = duckdb_rows(tables, """
      WITH c AS (SELECT * FROM llm_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ingested_at) = 1)
      SELECT lower(trim(model)), CAST(ts AT TIME ZONE 'UTC' AS DATE), list(latency_ms ORDER BY latency_ms)
      FROM c WHERE latency_ms IS NOT NULL GROUP BY ALL""")
    exact = {(m, d): v for m, d, v in rows}
    got = call_jobs.approx_latency_quantiles(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r.model, r.day)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, q, v), (r.model, r.day, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_usage_quantiles_rank_error(spark, odd_dir, scale):
    tables = odd_dir if scale == "odd" else data_dir(scale)
    _, rows = duckdb_rows(tables, """
      WITH s AS (SELECT * FROM pod_usage QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at) = 1)
      SELECT cluster_id, app, list(cpu_m ORDER BY cpu_m) FILTER (WHERE cpu_m IS NOT NULL),
             list(mem_mi ORDER BY mem_mi) FILTER (WHERE mem_mi IS NOT NULL)
      FROM s GROUP BY ALL""")
    exact = {(c, a): (cpu or [], mem or []) for c, a, cpu, mem in rows}
    for r in cost_jobs.approx_usage_quantiles(spark, tables).collect():
        cpu, mem = exact[(r.cluster_id, r.app)]
        assert (r.n_cpu, r.n_mem) == (len(cpu), len(mem))
        for vals, q, v in ((cpu, 0.5, r.p50_cpu_m), (cpu, 0.95, r.p95_cpu_m),
                           (mem, 0.5, r.p50_mem_mi), (mem, 0.95, r.p95_mem_mi)):
            assert _rank_ok(vals, q, v), (r.cluster_id, r.app, q)
