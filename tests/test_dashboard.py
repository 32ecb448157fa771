"""The live dashboard gives one result for any arrival order, batch size or restart."""

from __future__ import annotations

import os
import random
import tempfile

import duckdb
import pytest

from fleetlens.sources.tables import read_table
from fleetlens.streaming import dashboard
from fleetlens.streaming import sql as stream_sql
from tests.helpers import assert_same_rows, duckdb_rows

TABLES = ("pod_usage", "llm_calls")


@pytest.fixture(scope="module")
def some_days(odd_dir):
    """The records of some days, with all of their copies, whenever these fell."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    con.execute(f"COPY (FROM '{odd_dir}/clusters.parquet') TO '{out}/clusters.parquet'")
    for table, key in zip(TABLES, ("sample_id", "call_id")):
        rows = f"FROM '{odd_dir}/{table}.parquet'"
        con.execute(f"COPY ({rows} WHERE {key} IN (SELECT {key} {rows} WHERE day(ts) IN (3, 4, 20))) "
                    f"TO '{out}/{table}.parquet'")
    return out


@pytest.fixture(scope="module")
def expected(some_days):
    return duckdb_rows(some_days, stream_sql.reference_sql("stream_fleet_dashboard"))[1]


def deliver(spark, tables, folders, parts, part, seed):
    """Append one part of each table, its rows dealt by a made-up order."""
    for table, folder in zip(TABLES, folders):
        rows = read_table(spark, tables, table).collect()
        random.Random(seed).shuffle(rows)
        schema = read_table(spark, tables, table).schema
        spark.createDataFrame(rows[part::parts], schema).coalesce(2).write.mode("append").parquet(folder)


def take_in(queries):
    for query in queries:
        query.processAllAvailable()


@pytest.mark.parametrize("seed, parts, files_per_batch, restart", [(1, 1, None, False), (2, 3, 1, True)])
def test_result_is_the_same_for_any_arrival(spark, some_days, scratch, expected, seed, parts, files_per_batch, restart):
    folders = [os.path.join(scratch, t) for t in TABLES]
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    start = lambda: dashboard.start_fleet_dashboard(spark, *folders, read_table(spark, some_days, "clusters"), out,
                                                    checkpoint, files_per_batch=files_per_batch)
    deliver(spark, some_days, folders, parts, 0, seed)
    queries = start()
    try:
        for part in range(1, parts):
            take_in(queries)
            if restart:
                for query in queries:
                    query.stop()
            deliver(spark, some_days, folders, parts, part, seed)
            if restart:
                queries = start()
        take_in(queries)
        assert all(query.isActive for query in queries)  # until stopped
    finally:
        for query in queries:
            query.stop()
    got = dashboard.fleet_dashboard(spark, out)
    assert got.columns == ["cluster_id", "hour", "pods", "cpu_m_s", "mem_mi_s", "usage_cost", "calls", "failures",
                           "tokens", "token_cost"]
    assert_same_rows(got.collect(), expected, "dashboard")


def test_no_record_is_kept_as_stream_state(spark, some_days, scratch):
    folders = [os.path.join(scratch, t) for t in TABLES]
    deliver(spark, some_days, folders, 50, 0, 3)
    queries = dashboard.start_fleet_dashboard(spark, *folders, read_table(spark, some_days, "clusters"),
                                              os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    try:
        take_in(queries)
        progress = [p for query in queries for p in query.recentProgress]
        assert sum(p["numInputRows"] for p in progress) > 0
        assert not any(p["stateOperators"] for p in progress)
    finally:
        for query in queries:
            query.stop()


def test_an_earlier_copy_moves_a_record_to_its_own_hour(spark, scratch):
    clusters = spark.createDataFrame([(1, 2, 3), (2, 2, 3)], "cluster_id bigint, cpu_price bigint, mem_price bigint")
    schema = "sample_id long, at string, cluster_id long, duration_s long, ingested string"

    def batch(number, *rows):
        usage = spark.createDataFrame(rows, schema).selectExpr(
            "sample_id", "to_timestamp(at) as ts", "cluster_id", "7 as pod_id", "duration_s", "10L as cpu_m",
            "null as req_cpu_m", "1L as mem_mi", "5L as req_mem_mi", "to_timestamp(ingested) as ingested_at")
        dashboard.hour_writer(os.path.join(scratch, "pod_usage"), dashboard.USAGE, clusters)(
            dashboard.current_records(usage, dashboard.USAGE), number)
        return {(r.cluster_id, r.hour.hour): (r.pods, r.cpu_m_s, r.usage_cost)
                for r in dashboard.fleet_dashboard(spark, scratch).collect()}

    late = (1, "2026-03-01 05:10:00", 1, 60, "2026-03-01 06:00:00")
    first = (1, "2026-03-01 03:10:00", 2, 60, "2026-03-01 04:00:00")
    cost = 60 * (10 * 2 + 5 * 3)
    assert batch(0, late) == {(1, 5): (1, 600, cost)}
    assert batch(1, late, first) == {(2, 3): (1, 600, cost)}
    assert batch(1, late, first) == {(2, 3): (1, 600, cost)}  # repeated after a failure
    # the earliest copy has no duration, so the record counts nowhere
    assert batch(2, late, first, (1, "2026-03-01 03:20:00", 2, 0, "2026-03-01 03:30:00")) == {}
