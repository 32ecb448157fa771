"""Composite reports, forecast, dependency impact and batch inference."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from fleetlens.inference.batch import RESULT_SCHEMA, batch_complete, run_batch_inference, user_prompts
from fleetlens.operators import graph
from fleetlens.operators.forecast import cost_forecast
from fleetlens.plans import reports
from fleetlens.sources.tables import read_table
from tests.helpers import data_dir


def test_fleet_audit_collects_every_audit(spark):
    out = reports.fleet_config_audit(spark, data_dir("sf0.01"))
    audits = {r.audit for r in out.select("audit").distinct().collect()}
    assert {"validate_inputs", "audit_cidrs", "audit_routes", "audit_placement",
            "audit_project_access", "audit_pins"} <= audits
    assert out.filter(F.col("finding").isNull()).count() == 0


def test_gitops_report_has_one_row_per_application(spark):
    out = reports.gitops_deploy_report(spark, data_dir("sf0.01"))
    assert out.count() == out.select("cluster_id", "app").distinct().count() > 0
    assert out.filter(F.col("drift_episodes") > 0).count() > 0


def _bfs(edges, max_depth):
    out = {}
    nodes = {d for _, d in edges} | {s for s, _ in edges}
    for src in nodes:
        seen, frontier, dist = {}, {src}, 0
        while frontier and dist < max_depth:
            dist += 1
            nxt = {n for s, n in edges if s in frontier} - set(seen)
            for n in nxt:
                seen[n] = dist
            frontier = nxt
        for n, d in seen.items():
            out[(src, n)] = d
    return out


def test_dependency_impact_matches_bfs(spark):
    # node depends_on: a chain a<-b<-c<-d, a cycle x->y->z->x, and a repeated edge
    pairs = [("b", "a"), ("c", "b"), ("d", "c"), ("y", "x"), ("z", "y"), ("x", "z"), ("b", "a")]
    edges = spark.createDataFrame(pairs, "node string, depends_on string")
    got = graph.dependency_impact(edges, max_depth=10).collect()
    expected = _bfs([(d, n) for n, d in pairs], 10)
    assert {(r.node, r.dependant): r.distance for r in got} == expected
    assert {r.node for r in got if r.on_cycle} == {"x", "y", "z"}
    short = graph.dependency_impact(edges, max_depth=2).collect()
    assert {r.node for r in short if r.cut_off} >= {"a"}
    assert max(r.distance for r in short) == 2


def test_batch_inference_restarts_and_reports_errors(spark, scratch):
    prompts = user_prompts(read_table(spark, data_dir("sf0.01"), "conversations"))
    # a made-up prompt that the test backend rejects
    bad = spark.createDataFrame([(-1, "small", "broken\x00prompt")], "id bigint, model string, prompt string")
    prompts = prompts.unionByName(bad)

    def factory():
        class Echo:
            def complete(self, model, batch):
                if any("\x00" in p for p in batch):
                    raise ValueError("bad prompt")
                return [(p[:10], len(p.split()), 1) for p in batch]
        return Echo()

    out = os.path.join(scratch, "inference")
    first = prompts.filter(F.col("id") % 2 == 0)
    run_batch_inference(spark, first, factory, out, batch_size=8)
    done = run_batch_inference(spark, prompts, factory, out, batch_size=8)
    rows = done.collect()
    assert len(rows) == prompts.count() == len({r.id for r in rows})
    errs = [r for r in rows if r.error]
    assert [r.id for r in errs] == [-1]
    assert all(r.completion is not None for r in rows if r.id != -1)
    direct = batch_complete(prompts.limit(5), factory, batch_size=2).collect()
    assert len(direct) == 5
    assert spark.read.schema(RESULT_SCHEMA).parquet(out).count() == len(rows)


def test_fleet_audit_holds_every_finding_of_each_audit(spark):
    from fleetlens.operators import config, network
    t = data_dir("sf0.01")
    clusters, networks = read_table(spark, t, "clusters"), read_table(spark, t, "networks")
    apps, pods = read_table(spark, t, "applications"), read_table(spark, t, "pods")
    out = reports.fleet_config_audit(spark, t)
    counts = {r.audit: r["count"] for r in out.groupBy("audit").count().collect()}
    expected = {
        "validate_inputs": config.validate_inputs(apps).select(F.explode("violations")).count(),
        "audit_exposure": config.audit_exposure(networks, pods, clusters).count(),
        "audit_cidrs": network.audit_cidrs(networks).count(),
        "audit_routes": network.audit_routes(networks).count(),
        "audit_placement": config.audit_placement(pods, clusters).count(),
        "audit_project_access": config.audit_project_access(apps, clusters).count(),
    }
    for audit, n in expected.items():
        assert counts.get(audit, 0) == n, audit


def test_every_distinct_prompt_has_its_own_id(spark):
    table = read_table(spark, data_dir("odd"), "conversations")
    prompts = user_prompts(table)
    distinct = table.filter("role = 'user' and text is not null").select("conv_id", "turn", "text").distinct()
    assert prompts.count() == prompts.select("id").distinct().count() == distinct.count()
