"""Secret ages and sharing against a plain Python version. All secrets here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from fleetlens.operators.secret_rotation import secret_rotation_audit

APPLICATIONS = "cluster_id long, name string, observed_at timestamp, helm_values string"
STATES = "cluster_id long, kind string, side string, namespace string, name string, snapshot_ts timestamp, spec string"


def _day(n):
    return dt.datetime(2024, 5, 1) + dt.timedelta(days=n)


def _expected(sightings):
    places = {}
    for place, ts, value in set(sightings):
        if value:
            places.setdefault(place, []).append((ts, value))
    current = {}
    for seen in places.values():
        seen.sort()
        current[seen[-1][1]] = current.get(seen[-1][1], 0) + 1
    for place, seen in places.items():
        last = seen[-1][1]
        start = len(seen)
        while start and seen[start - 1][1] == last:
            start -= 1
        yield (*place, len({v for _, v in seen}), seen[0][0], seen[start][0], current[last] - 1)


def test_equals_plain_version(spark):
    rng = random.Random(3)
    charts, states, sightings = [], [], []
    for day in range(8):
        for app in ("shop", "chat", "mail"):
            value = rng.choice(["made-up-1", "made-up-2", "", None])
            charts.append((1, f" {app.title()} ", _day(day), json.dumps(
                {"db": {"adminPassword": value, "host": "db"}, "api-token": 5})))
            sightings += [((1, "chart", app, "/db/adminPassword"), _day(day), value),
                          ((1, "chart", app, "/api-token"), _day(day), "5")]
        for side in ("desired", "live"):
            value = rng.choice(["made-up-1", "made-up-2", "made-up-3"])
            states.append((2, "Secret", side, "Web ", "login", _day(day), json.dumps({"data": {"k/1": value}})))
            sightings.append(((2, "object", "web/login", "/data/k~11"), _day(day), value))
    states += [(2, "Secret", "live", "web", "broken", _day(1), "{not json"), (2, "Secret", "live", "web", "none", _day(1), None),
               (2, "ConfigMap", "live", "web", "open", _day(1), '{"password": "made-up-1"}'), states[0]]
    charts += [charts[0], (1, "bad", _day(1), "a: [1"), (1, "none", _day(1), None)]
    got = secret_rotation_audit(spark.createDataFrame(charts, APPLICATIONS), spark.createDataFrame(states, STATES))
    assert "value" not in got.columns
    rows = [tuple(r) for r in got.collect()]
    assert sorted(rows) == sorted(_expected(sightings))
    assert not any("made-up" in str(cell) for row in rows for cell in row)


def test_empty_tables(spark):
    assert secret_rotation_audit(spark.createDataFrame([], APPLICATIONS),
                                 spark.createDataFrame([], STATES)).count() == 0
