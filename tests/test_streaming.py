"""Stream jobs: equal to batch on in-order input, survive a restart, count late rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from fleetlens.sources.tables import read_table
from tests.helpers import assert_same_rows, duckdb_rows


def export(df, path, chunks=4, order="ts"):
    """Write ``df`` as ``chunks`` files in ``order``, one append per file."""
    ranged = df.repartitionByRange(chunks, order).withColumn("_c", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    for i in range(chunks):
        ranged.filter(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(path)
    return path


def _dirs(scratch, name):
    return os.path.join(scratch, name, "out"), os.path.join(scratch, name, "ck")


T0 = dt.datetime(2026, 3, 10)


def _usage_row(sample_id, ts, cluster_id=1):
    return (sample_id, ts, cluster_id, 1, "ns", "app", 7, 60, 100, 100, None, None, None, None,
            1, ts)


def test_no_burst_state_holds_more_than_two_spans():
    from fleetlens.streaming.stateful import error_bursts

    class State:
        exists, hasTimedOut, get, timeout = False, False, None, None
        getCurrentWatermarkMs = lambda self: 0
        setTimeoutTimestamp = lambda self, ms: setattr(self, "timeout", ms)
        update = lambda self, value: setattr(self, "get", value)

    state = State()
    calls = pd.DataFrame({"ts": pd.to_datetime([0, 10, 3_700], unit="s"), "call_id": [1, 2, 3],
                          "failed": [True, True, True], "judged": [False, False, True]})
    (rows,) = error_bursts((1, "a", 1), [calls], state, 3_600_000_000, 1, 0.5)
    assert [r for r in rows.call_id.tolist() if r is not pd.NA] == [3]
    assert state.timeout <= 7_200_001


def test_many_burst_windows_are_judged_at_once():
    from fleetlens.streaming.stateful import judge_windows
    hour = 3_600_000_000
    # made-up calls, as (time, id, failed)
    context = [(hour - 2, 1, True), (hour - 1, 2, True), (hour // 2, 3, False)]
    judged = [(2 * hour - 2, 5, True), (hour + 5, 4, True), (2 * hour - 1, 6, False)]
    calls = [[dict(zip(("at", "call_id", "failed"), c)) for c in w] for w in (judged + context, [], context + judged)]
    batch = pa.record_batch({"cluster_id": pa.array([1, 1, 2]), "app": pa.array(["a", "b", "a"]),
                             "window_start": pa.array([0, hour, 0], pa.timestamp("us", "UTC")),
                             "calls": pa.array(calls, pa.list_(pa.struct(
                                 {"at": pa.int64(), "call_id": pa.int64(), "failed": pa.bool_()})))})
    found = judge_windows(batch, hour, 4, 0.5)["bursts"].to_pylist()
    bursts = [(hour + 5, 4, 4, 3), (2 * hour - 2, 5, 4, 4), (2 * hour - 1, 6, 4, 3)]
    assert [[tuple(b.values()) for b in w] for w in found] == [bursts, [], bursts]


def _split_run(spark, scratch, src, name, job, first_files):
    files = sorted((f for f in os.listdir(src) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(src, f)))
    part = os.path.join(scratch, name, "src")
    os.makedirs(part)
    out, ck = _dirs(scratch, name)
    for f in files[:first_files]:
        os.link(os.path.join(src, f), os.path.join(part, f))
    job(spark, part, out, ck, files_per_batch=1)
    for f in files[first_files:]:
        os.link(os.path.join(src, f), os.path.join(part, f))
    job(spark, part, out, ck, files_per_batch=1)
    return out
