"""Developer workspace usage.

A workspace with ``cpu_count`` cores and ``memory_gb`` GB gets cores × 1024
CPU shares and GB × 1024 MiB; a stopped workspace (``start_count`` 0) uses
nothing. Usage is summed per owner and Docker mode. An interval without a length
is still open and counts from the next load on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CPU_SHARES_PER_CORE = 1024
MIB_PER_GB = 1024


def workspace_usage(sessions: DataFrame) -> DataFrame:
    """CPU-share-seconds and MiB-seconds per (owner, docker_mode) from sessions
    with duration_s, cpu_count, memory_gb and start_count; settings left out have
    their defaults."""
    running = F.coalesce(F.col("start_count"), F.lit(0)) > 0
    secs = F.when(running, F.coalesce("duration_s", F.lit(0))).otherwise(F.lit(0))
    return sessions.groupBy("owner", F.coalesce("docker_mode", F.lit("dood")).alias("docker_mode")).agg(
        F.sum(secs * F.coalesce("cpu_count", F.lit(4)) * CPU_SHARES_PER_CORE).alias("cpu_share_seconds"),
        F.sum(secs * F.coalesce("memory_gb", F.lit(8)) * MIB_PER_GB).alias("mib_seconds"),
        F.count(F.lit(1)).alias("sessions"))


def workspace_peak_demand(sessions: DataFrame) -> DataFrame:
    """Per UTC day, the most workspaces, cores and memory in use at one moment, and the first
    moment with the most cores.

    An interval without a length runs until the workspace's next one, or to the end of the last
    day. Intervals are cut at midnight, so each day is summed up by itself, from one
    row per moment at which anything starts or stops.
    """
    micros = 86_400_000_000
    span = sessions.agg(F.to_date(F.min("ts")).alias("first"), F.to_date(F.max("ts")).alias("last"))
    order = Window.partitionBy("owner", "workspace").orderBy("ts", "session_id")
    start = F.unix_micros("ts")
    s = sessions.withColumn("next", F.lead(start).over(order)).join(F.broadcast(span))
    end = (F.unix_date("last") + 1).cast("bigint") * micros
    until = F.least(end, F.when(F.col("duration_s").isNull(), F.coalesce("next", end))
                    .otherwise(start + F.col("duration_s") * 1_000_000))
    s = (s.filter(F.col("start_count") > 0).select(
        start.alias("start"), until.alias("until"), F.coalesce("cpu_count", F.lit(4)).alias("cores"),
        F.coalesce("memory_gb", F.lit(8)).alias("memory")).filter("until > start"))
    s = s.withColumn("day", F.explode(F.expr(f"sequence(start div {micros}, (until - 1) div {micros})")))
    midnight = F.col("day") * micros
    change = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).cast("bigint").alias("running"),
                                       (F.col("cores") * sign).alias("cores"), (F.col("memory") * sign).alias("memory"))
    steps = s.select("day", F.explode(F.array(change(F.greatest("start", midnight), 1), change(F.col("until"), -1)))
                     .alias("c")).select("day", "c.*").filter(F.col("at") < midnight + micros)
    none = F.lit(0).cast("bigint")
    quiet = (span.filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("d"))
             .select(F.unix_date("d").cast("bigint").alias("day"))
             .select("day", midnight.alias("at"), none.alias("running"), none.alias("cores"), none.alias("memory")))
    amounts = ("running", "cores", "memory")
    moments = steps.unionByName(quiet).groupBy("day", "at").agg(*(F.sum(a).alias(a) for a in amounts))
    so_far = Window.partitionBy("day").orderBy("at")
    used = moments.select("day", "at", *(F.sum(a).over(so_far).alias(a) for a in amounts))
    return used.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.max("running").alias("peak_running"), F.max("cores").alias("peak_cores"), F.max("memory").alias("peak_memory_gb"),
        F.timestamp_micros(F.min(F.struct(-F.col("cores"), "at"))["at"]).alias("peak_at"))
