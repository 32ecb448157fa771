"""Small hand-built cases with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.cidr import cidr_range
from fleetlens.functions.quantity import cpu_millicores, memory_bytes
from fleetlens.operators import network, reliability
from fleetlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def _probes(spark, oks):
    rows = [(i, T0 + dt.timedelta(seconds=10 * i), 1, 7, "readiness", ok, 200, T0,
             T0 + dt.timedelta(seconds=10 * i + 1)) for i, ok in enumerate(oks, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["probe_results"])


def test_probe_outage_example(spark):
    # fail, fail, ok, fail, fail, fail, ok: one outage tripped at the sixth probe
    out = reliability.probe_outages(_probes(spark, [False, False, True, False, False, False, True]))
    rows = out.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.failures == 3
    assert r.start_ts == T0 + dt.timedelta(seconds=40)
    assert r.tripped_at == T0 + dt.timedelta(seconds=60)
    assert r.recovered_at == T0 + dt.timedelta(seconds=70)


def test_open_outage_has_no_recovery(spark):
    out = reliability.probe_outages(_probes(spark, [True, False, False, False, False])).collect()
    assert [(r.failures, r.recovered_at) for r in out] == [(4, None)]


def test_retry_example(spark):
    # gaps of 30, 60, 100, 120, 120, 120 s: retry 3 early, retry 6 over the limit
    gaps = [0, 30, 60, 100, 120, 120, 120]
    ts, rows = T0, []
    for i, g in enumerate(gaps):
        ts = ts + dt.timedelta(seconds=g)
        rows.append((i, ts, 1, "app", 9, i + 1, "Failed", "OutOfSync", None, 1, None))
    df = spark.createDataFrame(rows, SCHEMAS["sync_log"])
    got = {(r.retry, r.early, r.over_limit) for r in reliability.audit_retries(df).collect()}
    assert got == {(3, True, False), (6, False, True)}


def test_quantities(spark):
    df = spark.createDataFrame(
        [("500m", "512Mi"), ("2", "4Gi"), (" 0.5 ", "1G"), ("1.5m", "1.5Ki"), ("-1", "12mi"),
         (None, None), ("abc", "")], "cpu string, mem string")
    got = [tuple(r) for r in df.select(cpu_millicores(F.col("cpu")), memory_bytes(F.col("mem"))).collect()]
    assert got == [(500, 536870912), (2000, 4294967296), (500, 1000000000), (1, 1536),
                   (None, None), (None, None), (None, None)]


def test_cidr_bounds(spark):
    df = spark.createDataFrame([("10.0.0.5/24",), ("10.1.0.0/16",), ("256.0.0.0/8",),
                                ("10.0.0.0/33",), ("junk",), ("0.0.0.0/0",)], "c string")
    got = [r.r for r in df.select(cidr_range(F.col("c")).alias("r")).collect()]
    bounds = [None if g is None else (g.lo, g.hi) for g in got]
    assert bounds == [(167772160, 167772415), (167837696, 167903231), None, None, None,
                      (0, 4294967295)]


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_peering_groups_match_union_find(spark):
    # a chain 1-2-3-4, a pair 10-11, an isolated 20, a self-link on 30,
    # a peer 99 that is not a known network, and a repeated edge
    links = {1: [2], 2: [3], 3: [4], 4: [], 10: [11, 11], 11: [], 20: [], 30: [30], 31: [99]}
    rows = [(n, 1, f"net-{n}", "10.0.0.0/16", None, None, None, None, None, None, None, None,
             [], [], [], [], [(p, [], None) for p in peers], T0) for n, peers in links.items()]
    df = spark.createDataFrame(rows, SCHEMAS["networks"])
    got = {r.network_id: (r.group_id, r.group_size) for r in network.peering_groups(df).collect()}
    edges = [(a, b) for a, ps in links.items() for b in ps]
    assert got == _union_find(list(links), edges)


def test_days_are_utc_whatever_the_session_zone(spark):
    from fleetlens.plans import cost_jobs
    from tests.helpers import data_dir
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = cost_jobs.usage_rollup(spark, data_dir("sf0.001")).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    again = cost_jobs.usage_rollup(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)


def test_broadcast_only_under_the_bound(spark):
    from fleetlens.functions.joins import sized_broadcast
    small = spark.range(5)
    assert sized_broadcast(small, max_rows=10) is not small
    assert sized_broadcast(small, max_rows=3) is small


def test_validate_inputs_takes_other_rules(spark):
    from pyspark.sql import functions as F
    from fleetlens.operators.config import validate_inputs
    df = spark.createDataFrame([(1, "dev"), (2, "qa"), (3, None)], "id bigint, env string")
    rules = [("env_missing", F.col("env").isNull()),
             ("env_unknown", ~F.coalesce(F.col("env").isin("dev", "staging", "prod"), F.lit(True)))]
    got = {r.id: r.violations for r in validate_inputs(df, rules, keep=("id",)).collect()}
    assert got == {1: [], 2: ["env_unknown"], 3: ["env_missing"]}


def test_peering_groups_on_a_long_chain(spark):
    from fleetlens.operators import network
    from fleetlens.sources.tables import SCHEMAS
    # a made-up chain of 40 peered networks, numbered so labels travel far
    order = list(range(40, 0, -1))
    rows = [(n, 1, f"net-{n}", "10.0.0.0/16", None, None, None, None, None, None, None, None,
             [], [], [], [], [(m, [], None)] if m else [], T0)
            for n, m in zip(order, order[1:] + [None])]
    got = network.peering_groups(spark.createDataFrame(rows, SCHEMAS["networks"])).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(1, 40)}
