"""Windows bounded in time, against a plain count over all pairs."""

import datetime as dt
import random

from fleetlens.functions.windows import trailing_distinct

T0 = dt.datetime(2026, 3, 1)


def test_trailing_distinct_counts_each_item_once(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), T0 + dt.timedelta(seconds=rng.randint(0, 500)), rng.randint(1, 6), i)
            for i in range(300)]
    rows += [rows[0][:3] + (300,), ("c", T0, 1, 301), ("c", T0 + dt.timedelta(seconds=60), 2, 302),
             ("c", T0 + dt.timedelta(seconds=61), 3, 303)]
    df = spark.createDataFrame(rows, "k string, at timestamp, item long, i long").repartition(4)
    got = trailing_distinct(df, ["k"], "at", "item", 60_000_000, "n")
    assert got.columns == ["k", "at", "item", "i", "n"]
    span = dt.timedelta(seconds=60)
    expected = {i: len({x[2] for x in rows if x[0] == k and at - span <= x[1] <= at}) for k, at, _, i in rows}
    assert {r.i: r.n for r in got.collect()} == expected


def test_a_node_with_many_outages_makes_no_pairs(spark):
    """Rows grow with the sightings, not with their pairs."""
    df = spark.range(20_000).selectExpr("1 as node", "timestamp_seconds(id) as at", "id % 7 as item")
    got = trailing_distinct(df, ["node"], "at", "item", 3600 * 1_000_000, "n")
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert got.count() == 20_000 and got.agg({"n": "max"}).first()[0] == 7
