"""File round trips and small operators without a table of their own."""

from __future__ import annotations

import json
import os


from fleetlens.operators.values import diff_leaves
from fleetlens.operators.workspace import workspace_usage
from fleetlens.sources.tables import read_table
from tests.helpers import data_dir


def test_diff_leaves_between_value_sets(spark):
    left = spark.createDataFrame([("a", "/x", "1"), ("a", "/y", "2"), ("a", "/n", None)],
                                 "release string, path string, value string")
    right = spark.createDataFrame([("a", "/x", "1"), ("a", "/y", "3"), ("a", "/z", "4")],
                                  "release string, path string, value string")
    got = {tuple(r) for r in diff_leaves(left, right, ["release"]).collect()}
    assert got == {("a", "/y", "changed", "2", "3"), ("a", "/z", "added", None, "4"),
                   ("a", "/n", "removed", None, None)}
    assert diff_leaves(left, left, ["release"]).count() == 0


def test_workspace_usage_counts_stopped_as_zero(spark):
    # made-up workspace sessions for the test
    rows = [(1, "dind", 100, 2, 4, 1), (1, "dind", 50, 2, 4, 0), (1, "dood", 10, 1, 2, 1),
            (2, "dind", None, 4, 8, 1)]
    df = spark.createDataFrame(rows, "owner bigint, docker_mode string, duration_s bigint, "
                                     "cpu_count bigint, memory_gb bigint, start_count bigint")
    got = {(r.owner, r.docker_mode): (r.cpu_share_seconds, r.mib_seconds)
           for r in workspace_usage(df).collect()}
    assert got == {(1, "dind"): (100 * 2 * 1024, 100 * 4 * 1024), (1, "dood"): (10 * 1024, 10 * 2 * 1024),
                   (2, "dind"): (0, 0)}


def test_json_telemetry_round_trip_flags_bad_lines(spark, scratch):
    from fleetlens.sources.tables import read_telemetry
    usage = read_table(spark, data_dir("sf0.001"), "pod_usage")
    path = os.path.join(scratch, "usage_json")
    usage.write.json(path)
    # a made-up broken export line
    with open(os.path.join(path, "part-broken.json"), "w") as fh:
        fh.write('{"sample_id": "not a number", "ts": \n')
    back = read_telemetry(spark, path, "pod_usage", fmt="json")
    good = back.filter("NOT bad_row").drop("bad_row", "_corrupt_record")
    assert sorted(map(tuple, good.collect()), key=str) == sorted(map(tuple, usage.collect()), key=str)
    assert len(back.filter("bad_row").collect()) == 1
    parquet = read_telemetry(spark, os.path.join(data_dir("sf0.001"), "pod_usage.parquet"), "pod_usage")
    assert parquet.filter("bad_row").count() == 0


def test_command_line_lists_and_writes(spark, scratch, capsys):
    from fleetlens.__main__ import main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "allocate_cost" in listed and "daily_cost_report" in listed
    out = os.path.join(scratch, "daily")
    assert main(["daily_cost_report", data_dir("sf0.001"), "--output", out,
                 "--partition-by", "day"]) == 0
    days = [p for p in os.listdir(out) if p.startswith("day=")]
    assert days and spark.read.parquet(out).count() > 0


def _state_file(root, stack, day, objects, cluster=1):
    """A made-up state file with objects (kind, namespace, name, spec, record id)."""
    folder = os.path.join(root, day, stack)
    os.makedirs(folder, exist_ok=True)
    at = lambda i: f"{day}T00:00:{i:02d}.000Z"
    doc = {"serial": 3, "cluster_id": cluster, "day": day, "resources": [
        {"type": kind, "name": name, "instances": [
            {"index_key": ns, "attributes": spec, "record_id": i, "recorded_at": at(i)}]}
        for kind, ns, name, spec, i in objects]}
    with open(os.path.join(folder, f"{cluster}.json"), "w") as fh:
        json.dump(doc, fh)
