"""A live hourly table of the fleet from two streams, usage samples and LLM calls.

The streams run until they are stopped and resume where they were. No row is ever too
late: it corrects the hour it belongs to, however long ago that was reported. Nor does it
matter which copy of a record arrives first, since the earliest ingested one counts.

Each stream stores the rows it takes in. A record that came once counts as it is. Only of
ids that came again are all copies compared: where another copy counts now, the old one is
taken back. These changes are summed up per hour (and pod), so that the touched hours, and
no others, are then added up anew from few rows. All files carry the number of their
micro-batch and are overwritten when it is repeated, so a restart counts nothing twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.joins import sized_broadcast
from fleetlens.functions.pricing import normalized_calls, usage_terms
from fleetlens.sources.tables import read_stream
from fleetlens.streaming.sinks import read_latest


@dataclass(frozen=True)
class Source:
    """One stream of the dashboard.

    ``facts`` are what a record adds to its hour; ``counts`` says which records do. They are
    summed up per ``part`` of an hour first; ``totals`` are made of these sums and of
    ``counted``, their number of records, and ``priced`` finishes them.
    """
    table: str
    record_id: str
    prepare: Callable[[DataFrame], DataFrame]
    counts: str
    part: str
    facts: tuple[str, ...]
    totals: dict[str, str]
    priced: Callable[[DataFrame, DataFrame], DataFrame]
    measures: tuple[str, ...]


def _usage_facts(u: DataFrame) -> DataFrame:
    d = F.col("duration_s")
    return u.withColumns({
        "cpu_m_s": F.coalesce("cpu_m", F.lit(0)) * d, "mem_mi_s": F.coalesce("mem_mi", F.lit(0)) * d,
        "cpu_billed": usage_terms(d, F.col("cpu_m"), F.col("req_cpu_m"), F.lit(1)),
        "mem_billed": usage_terms(d, F.col("mem_mi"), F.col("req_mem_mi"), F.lit(1))})


def _usage_cost(hours: DataFrame, clusters: DataFrame) -> DataFrame:
    prices = sized_broadcast(clusters.select("cluster_id", "cpu_price", "mem_price"))
    cost = F.col("cpu_billed") * F.col("cpu_price") + F.col("mem_billed") * F.col("mem_price")
    return hours.join(prices, "cluster_id", "left").withColumn("usage_cost", cost)


def _call_facts(c: DataFrame) -> DataFrame:
    tokens = F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0))
    return normalized_calls(c).withColumns({
        "failures": F.col("failed").cast("bigint"), "tokens": tokens, "token_cost": F.col("cost")})


USAGE = Source(
    "pod_usage", "sample_id", _usage_facts, "duration_s > 0", "pod_id",
    ("cpu_m_s", "mem_mi_s", "cpu_billed", "mem_billed"),
    {"pods": "count_if(counted > 0 and part is not null)"},
    _usage_cost, ("pods", "cpu_m_s", "mem_mi_s", "usage_cost"))
CALLS = Source(
    "llm_calls", "call_id", _call_facts, "true", "cast(null as bigint)",
    ("failures", "tokens", "token_cost"), {"calls": "sum(counted)"},
    lambda hours, clusters: hours, ("calls", "failures", "tokens", "token_cost"))
MEASURES = (*USAGE.measures, *CALLS.measures)


def _hours_schema(source: Source) -> str:
    return "cluster_id bigint, hour bigint, counted bigint, " + ", ".join(f"{m} bigint" for m in source.measures)


def _copy_fields(source: Source) -> list[str]:
    # ties on the time of ingestion are settled by the other values, not by arrival
    return ["ingested_at", "cluster_id", "hour", "counts", "part", *source.facts]


def current_records(rows: DataFrame, source: Source) -> DataFrame:
    """Every row as a copy of its record: when it was ingested, its hour and what it adds there."""
    return source.prepare(rows).withColumns({
        "id": F.col(source.record_id), "hour": F.expr("unix_seconds(ts) div 3600"),
        "counts": F.coalesce(F.expr(source.counts), F.lit(False)), "part": F.expr(source.part),
    }).select("id", *_copy_fields(source))


def _changes(records: DataFrame, batch_id: int, source: Source, path: str) -> DataFrame:
    """What the micro-batch changes: copies that count from now on (``change`` is 1) and
    those that no longer do (-1). ``path`` takes the ids that came more than once."""
    new = F.col("batch") == batch_id
    arrived, earlier = records.filter(new), records.filter(~new)
    known = earlier.select("id").join(
        arrived.select(F.col("id").alias("new_id")), F.col("id").eqNullSafe(F.col("new_id")), "left_semi")
    twice = arrived.groupBy("id").count().filter("count > 1").select("id")
    # stored first, so that Spark knows how few they are and need not exchange all records
    known.union(twice).toDF("repeated_id").write.mode("overwrite").parquet(path)
    repeated = records.sparkSession.read.schema("repeated_id bigint").parquet(path)

    same = F.col("id").eqNullSafe(F.col("repeated_id"))
    fields = _copy_fields(source)
    once = arrived.join(repeated, same, "left_anti").select(F.lit(1).alias("change"), *fields)
    copy = F.struct(*fields)
    winners = records.join(repeated, same, "left_semi").groupBy("id").agg(
        F.min(copy).alias("now"), F.min(F.when(~new, copy)).alias("before"))
    winners = winners.filter(~F.col("now").eqNullSafe(F.col("before")))
    return (once.union(winners.select(F.lit(1), "now.*")).union(winners.select(F.lit(-1), "before.*"))
            .filter("counts and cluster_id is not null and hour is not null"))


def hour_writer(path: str, source: Source, clusters: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: store the new copies and sum up the hours that they change anew."""
    facts = ", ".join(f"{f} bigint" for f in source.facts)
    record_schema = ("id bigint, ingested_at timestamp, cluster_id bigint, hour bigint, counts boolean, "
                     f"part bigint, {facts}, batch bigint")
    part_schema = f"cluster_id bigint, hour bigint, part bigint, counted bigint, {facts}, batch bigint"

    def write(copies: DataFrame, batch_id: int) -> None:
        def stored(rows: DataFrame, name: str, schema: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch_id}")
            return rows.sparkSession.read.schema(schema).parquet(f"{path}/{name}").filter(F.col("batch") <= batch_id)

        records = stored(copies, "records", record_schema)
        changes = _changes(records, batch_id, source, f"{path}/repeated/batch={batch_id}")
        sums = changes.groupBy("cluster_id", "hour", "part").agg(
            F.sum("change").alias("counted"), *(F.sum(F.col("change") * F.col(f)).alias(f) for f in source.facts))
        # sorted by hour, so that later batches read little but their own hours
        parts = stored(sums.sortWithinPartitions("hour"), "parts", part_schema)

        touched = [r.hour for r in parts.filter(F.col("batch") == batch_id).select("hour").distinct().collect()]
        newest = parts.filter(F.col("hour").isin(touched)).groupBy("cluster_id", "hour", "part").agg(
            *(F.sum(c).alias(c) for c in ("counted", *source.facts)))
        totals = newest.groupBy("cluster_id", "hour").agg(
            *(F.expr(total).alias(n) for n, total in source.totals.items()),
            *(F.sum(c).alias(c) for c in ("counted", *source.facts)))
        (source.priced(totals, clusters).select("cluster_id", "hour", "counted", *source.measures)
         .write.mode("overwrite").parquet(f"{path}/hours/batch={batch_id}"))

    return write


def start_fleet_dashboard(spark: SparkSession, usage_source: str, calls_source: str, clusters: DataFrame,
                          output: str, checkpoint: str, every: str = "0 seconds",
                          files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start both streams over folders of Parquet exports. They take in new files ``every``
    so often until they are stopped; started again with the same folders, they go on."""
    queries = []
    for source, folder in ((USAGE, usage_source), (CALLS, calls_source)):
        rows = read_stream(spark, folder, source.table, files_per_batch)
        writer = current_records(rows, source).writeStream.foreachBatch(
            hour_writer(os.path.join(output, source.table), source, clusters))
        queries.append(writer.option("checkpointLocation", os.path.join(checkpoint, source.table))
                       .trigger(processingTime=every).start())
    return queries


def fleet_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """The table as of now: one row per cluster and UTC hour with samples or calls."""
    parts = []
    for source in (USAGE, CALLS):
        hours = read_latest(spark, os.path.join(output, source.table, "hours"), ["cluster_id", "hour"],
                            _hours_schema(source)).filter("counted > 0")
        parts.append(hours.select("cluster_id", "hour", *source.measures))
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return (both.groupBy("cluster_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"))
            .agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES)))
