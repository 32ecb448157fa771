"""As-of join: give each event the latest version of its key at or before it.

Versions (deployments) are few against events (calls). They are turned into
validity intervals ``[start, next start)`` per key, and each bounded interval
is listed once per UTC day it touches. Events then meet intervals on
(key, day) plus the interval bounds, so a hot key is spread over its days and
every event matches at most one interval. The open interval after a key's
last version is matched on the key alone. Neither join multiplies events by
versions; adaptive execution broadcasts the version side once it has
measured it, and shuffles both sides on (key, day) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.dedup import first_per_key


def asof_join(events: DataFrame, versions: DataFrame, keys: Sequence[str], event_ts: str,
              version_ts: str, tie: str, carry: Sequence[str]) -> DataFrame:
    """``events`` with ``carry`` columns of the latest version of the same
    ``keys`` whose ``version_ts`` <= ``event_ts``; ties on time go to the
    greatest ``tie``. Events without one get NULLs."""
    keys = list(keys)
    vk = [f"_vk{i}" for i in range(len(keys))]
    vc = [f"_vc{i}" for i in range(len(carry))]
    v = versions.filter(F.col(version_ts).isNotNull()).select(
        *[F.col(k).alias(r) for k, r in zip(keys, vk)], F.col(version_ts).alias("_start"),
        F.col(tie).alias("_tie"), *[F.col(c).alias(r) for c, r in zip(carry, vc)])
    v = first_per_key(v, [*vk, "_start"], [F.col("_tie").desc()])
    w = Window.partitionBy(*vk).orderBy("_start")
    v = v.withColumn("_end", F.lead("_start").over(w))
    # Both version sides are derived, so no hint: adaptive execution measures
    # them after their shuffle and broadcasts them when they are small.
    bounded = (v.filter(F.col("_end").isNotNull())
               .withColumn("_vday", F.explode(F.sequence(F.to_date("_start"), F.to_date("_end"))))
               .select(*vk, "_vday", "_start", "_end", *vc))
    last = (v.filter(F.col("_end").isNull())
            .select(*vk, F.col("_start").alias("_ostart"), *[F.col(r).alias(r + "o") for r in vc]))

    e = events.withColumn("_eday", F.to_date(event_ts))
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, vk)]
    j = e.join(bounded, cond + [F.col("_eday") == F.col("_vday"),
                                F.col(event_ts) >= F.col("_start"),
                                F.col(event_ts) < F.col("_end")], "left").drop(*vk)
    j = j.join(last, cond + [F.col(event_ts) >= F.col("_ostart")], "left").drop(*vk)
    out = j.select("*", *[F.coalesce(F.col(r), F.col(r + "o")).alias(c)
                          for c, r in zip(carry, vc)])
    return out.drop("_eday", "_vday", "_start", "_end", "_ostart", *vc, *[r + "o" for r in vc])
