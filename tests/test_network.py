"""Overlapping address ranges, against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from fleetlens.functions.cidr import cidr_range
from fleetlens.operators.network import overlapping_subnets


def ranges(spark, rows):
    df = spark.createDataFrame(rows, "network_id long, subnet_id long, cidr string")
    r = df.withColumn("r", cidr_range(F.col("cidr")))
    return r.select("network_id", "subnet_id", F.col("r.lo").alias("lo"), F.col("r.hi").alias("hi"))


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 3), i, f"10.0.{rng.randint(0, 3)}.{rng.randint(0, 255)}/{rng.randint(20, 32)}")
            for i in range(150)]
    rows += [(1, 200, "0.0.0.0/0"), (1, 201, "0.0.0.0/0"), (1, 202, "255.255.255.255/32"), (2, 203, "10.0.0.0/8")]
    subnets = ranges(spark, rows)
    r = [tuple(x) for x in subnets.collect()]
    expected = {(a[0], a[1], b[1]) for a in r for b in r
                if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]}
    got = [tuple(x) for x in overlapping_subnets(subnets).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
