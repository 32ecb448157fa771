"""Reliability jobs over the fleet tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import reliability
from fleetlens.sources.tables import read_table


def probe_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more failed readiness or liveness probes."""
    return reliability.probe_outages(read_table(spark, tables_dir, "probe_results"))


def startup_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds to the first successful startup probe per pod start."""
    return reliability.startup_latency(read_table(spark, tables_dir, "probe_results"))


def outage_call_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls served, and failed, by a pod during each of its probe outages."""
    return reliability.outage_call_impact(read_table(spark, tables_dir, "probe_results"),
                                          read_table(spark, tables_dir, "llm_calls"))


def audit_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync retries earlier than the backoff or beyond the retry limit."""
    return reliability.audit_retries(read_table(spark, tables_dir, "sync_log"))


def scale_to_zero_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle replica time, unserved backlog, overload and wake-ups per queue."""
    return reliability.scale_to_zero_report(read_table(spark, tables_dir, "queue_samples"))


def drift_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sync episodes per application with time to heal."""
    return reliability.drift_episodes(read_table(spark, tables_dir, "sync_log"))


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest sync observation per application."""
    return reliability.latest_state(read_table(spark, tables_dir, "sync_log"))


def project_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications and current sync status counts per project."""
    return reliability.project_status(read_table(spark, tables_dir, "applications"),
                                      read_table(spark, tables_dir, "sync_log"))


def extract_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last URL printed by each container."""
    return reliability.extract_endpoints(read_table(spark, tables_dir, "container_logs"))


def sync_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a revision's first sighting to its first successful sync."""
    return reliability.sync_lead_time(read_table(spark, tables_dir, "sync_log"))


def outage_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployment, failing neighbours and reached limits in the day before each outage."""
    tables = ("probe_results", "pods", "sync_log", "pod_usage")
    return reliability.outage_root_causes(*(read_table(spark, tables_dir, t) for t in tables))


def log_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages that differ only in ids and numbers, with their spread and span."""
    return reliability.log_patterns(read_table(spark, tables_dir, "container_logs"))


def incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages, error bursts and failed syncs of a cluster that belong together."""
    tables = ("probe_results", "llm_calls", "sync_log", "pods")
    return reliability.incident_timeline(
        reliability.fleet_alerts(*(read_table(spark, tables_dir, t) for t in tables)))
