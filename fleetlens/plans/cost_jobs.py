"""Cost and usage jobs over the fleet tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cost, usage
from fleetlens.operators.ingest import llm_call_ingest
from fleetlens.session import shared_folder
from fleetlens.sources.sinks import read_runs, write_run
from fleetlens.sources.tables import read_table


def allocate_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per cluster and namespace with cluster subtotals and a fleet total."""
    return cost.allocate_cost(read_table(spark, tables_dir, "pod_usage"),
                              read_table(spark, tables_dir, "clusters"))


def daily_cost_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Cost per cluster, namespace and day, with a cluster total per day; stored by
    day under ``output``, or a new shared folder, and read back."""
    report = cost.daily_cost(read_table(spark, tables_dir, "pod_usage"),
                             read_table(spark, tables_dir, "clusters"))
    output = output or shared_folder(spark, "daily_cost")
    write_run(report, output)
    return read_runs(spark, output, report.schema)


def idle_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unallocated capacity and cost in hours without LLM traffic, per cluster and day."""
    return cost.idle_cost(read_table(spark, tables_dir, "pod_usage"),
                          read_table(spark, tables_dir, "clusters"),
                          read_table(spark, tables_dir, "llm_calls"))


def top_cost_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most expensive pods of each cluster."""
    return cost.top_cost_pods(read_table(spark, tables_dir, "pod_usage"),
                              read_table(spark, tables_dir, "clusters"))


def app_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pod cost plus token cost per application."""
    return cost.app_total_spend(read_table(spark, tables_dir, "pod_usage"),
                                read_table(spark, tables_dir, "clusters"),
                                read_table(spark, tables_dir, "llm_calls"))


def usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak CPU and memory and distinct pods per cluster, namespace and day."""
    return usage.usage_rollup(read_table(spark, tables_dir, "pod_usage"))


def utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use over request, p95 CPU and share of samples over the limit per application."""
    return usage.utilization(read_table(spark, tables_dir, "pod_usage"))


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network counter increase and rate between consecutive samples of a pod."""
    return usage.counter_rate(read_table(spark, tables_dir, "pod_usage"))


def rightsizing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most common requests against p95 use per application."""
    return usage.rightsizing_report(read_table(spark, tables_dir, "pod_usage"))


def approx_distinct_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct pods per cluster, namespace and day."""
    return usage.approx_distinct_pods(read_table(spark, tables_dir, "pod_usage"))


def approx_usage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p95 CPU and memory use per application."""
    return usage.approx_usage_quantiles(read_table(spark, tables_dir, "pod_usage"))


def usage_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples more than three standard deviations from their pod's mean CPU."""
    return usage.usage_anomalies(read_table(spark, tables_dir, "pod_usage"))


def node_overcommit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested CPU and memory per node and hour against capacity."""
    return usage.node_overcommit(read_table(spark, tables_dir, "pod_usage"),
                                 read_table(spark, tables_dir, "clusters"))


def cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily cost per cluster and namespace from the history trend."""
    from fleetlens.operators.forecast import cost_forecast as forecast
    return forecast(read_table(spark, tables_dir, "pod_usage"),
                    read_table(spark, tables_dir, "clusters"))


def pod_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network counter resets per pod and day, as a restart signal."""
    return usage.pod_restarts(read_table(spark, tables_dir, "pod_usage"))


def node_idle_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity, allocated and unused cost per node and day."""
    return cost.node_idle_capacity(read_table(spark, tables_dir, "pod_usage"),
                                   read_table(spark, tables_dir, "clusters"))


def namespace_cost_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespace days costing more than twice their trailing seven-day mean."""
    return cost.namespace_cost_spikes(read_table(spark, tables_dir, "pod_usage"),
                                      read_table(spark, tables_dir, "clusters"))


def monthly_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bill per account and namespace, idle capacity included."""
    return cost.monthly_chargeback(read_table(spark, tables_dir, "pod_usage"),
                                   read_table(spark, tables_dir, "clusters"))


def serving_unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infrastructure cost per token of every model, beside its list price."""
    return cost.serving_unit_cost(read_table(spark, tables_dir, "pod_usage"),
                                  read_table(spark, tables_dir, "clusters"),
                                  llm_call_ingest(read_table(spark, tables_dir, "llm_calls")).clean)
