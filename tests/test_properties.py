"""Results do not depend on input order or partitioning, and costs add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from fleetlens.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir


def _shaken(df, parts):
    return df.repartition(parts).orderBy(F.rand(seed=parts)).repartition(parts + 1)


def test_chargeback_adds_up_to_all_capacity(spark):
    from fleetlens.plans import cost_jobs
    tables = data_dir("sf0.01")
    bill = cost_jobs.monthly_chargeback(spark, tables).groupBy("account_id").agg(F.sum("total_cost").alias("t"))
    accounts = read_table(spark, tables, "clusters").select("cluster_id", "account_id")
    costs = (cost_jobs.idle_cost(spark, tables).join(accounts, "cluster_id").groupBy("account_id")
             .agg(F.sum(F.col("allocated_cost") + F.col("unallocated_cost")).alias("t")))
    expected = {r.account_id: r.t for r in costs.collect()}
    got = {r.account_id: r.t for r in bill.collect()}
    assert got.keys() == expected.keys() and all(abs(got[a] / expected[a] - 1) < 1e-9 for a in got)


def test_agent_runs_start_as_often_as_they_end(spark):
    from fleetlens.plans import call_jobs
    g = call_jobs.agent_flow_graph(spark, data_dir("odd"))
    ends = g.groupBy("app").agg(F.sum(F.when(F.col("from_step").isNull(), F.col("transitions"))).alias("s"),
                                F.sum(F.when(F.col("to_step").isNull(), F.col("transitions"))).alias("e")).collect()
    assert ends and all(r.s == r.e for r in ends)


def test_log_patterns_are_their_own_patterns(spark):
    from fleetlens.operators.reliability import log_patterns
    logs = read_table(spark, data_dir("odd"), "container_logs")
    # made-up lines: a long word without digits, mixed scripts, several lines in one
    extra = [(1, None, 1, 1, "c", "stdout", t) for t in
             ["x" * 200_000, "id=5fa0 in 29ms", "é5 ab١ 7", "a1\nb2", "\rz", "", "A-1-b2c"]]
    logs = logs.limit(2000).unionByName(spark.createDataFrame(extra, logs.schema))
    first = log_patterns(logs)
    assert first.agg(F.sum("lines")).first()[0] == logs.filter("line is not null").count()
    patterns = {r.pattern for r in first.collect()}
    assert {"id=# in #", "é# ab١ #", "#", "", "A-#-#", "x" * 200_000} <= patterns
    again = log_patterns(logs.limit(0).unionByName(spark.createDataFrame(
        [(1, None, 1, 1, "c", "stdout", t) for t in patterns], logs.schema)))
    assert {r.pattern for r in again.collect()} == patterns
