"""Daily refresh: ingest the raw exports of some days into clean tables, then
rebuild the day-partitioned cost report from the clean usage.

Redeliveries are removed once, at ingest; the report reads the clean table
with partition pruning on the refreshed days and skips a second dedup.
Every write replaces only the refreshed days, so rerunning a day is safe.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import cost, ingest
from fleetlens.sources.sinks import read_runs, write_run
from fleetlens.sources.tables import SCHEMAS, read_table

INGESTS = {
    "pod_usage": ingest.usage_ingest,
    "llm_calls": ingest.llm_call_ingest,
    "probe_results": ingest.probe_ingest,
}


def _days(df: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    """Rows of ``days``, by bounds on ``ts`` that Parquet files can be skipped by."""
    if days is None:
        return df
    inside = F.lit(False)
    for day in days:
        start = F.lit(day).cast("timestamp")
        inside |= (F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY"))
    return df.filter(inside)


def refresh_days(spark: SparkSession, raw_dir: str, out_dir: str,
                 days: Sequence[dt.date] | None = None) -> dict[str, str]:
    """Refresh the clean tables and the daily cost report for ``days`` (all
    days when None); returns the folder of every table written."""
    written: dict[str, str] = {}
    for table, job in INGESTS.items():
        result = job(_days(read_table(spark, raw_dir, table), days))
        clean = os.path.join(out_dir, "clean", table)
        result.write(clean, os.path.join(out_dir, "quarantine", table), days)
        written[table] = clean
    usage_schema = T.StructType([*SCHEMAS["pod_usage"].fields, T.StructField("day", T.DateType())])
    clean_usage = read_runs(spark, written["pod_usage"], usage_schema)
    if days is not None:
        clean_usage = clean_usage.filter(F.col("day").isin(*days))
    report = cost.daily_cost(clean_usage, read_table(spark, raw_dir, "clusters"), unique=True)
    written["daily_cost_report"] = os.path.join(out_dir, "reports", "daily_cost")
    write_run(report, written["daily_cost_report"], days=days)
    return written
