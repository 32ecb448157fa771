"""LLM call jobs over the fleet tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import calls
from fleetlens.sources.tables import read_table


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "llm_calls")


def llm_call_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token cost of every call, NULL for unpriced models."""
    return calls.llm_call_cost(_calls(spark, tables_dir))


def llm_call_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, failures, tokens, cost and latency percentiles per model and day."""
    return calls.llm_call_stats(_calls(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per model and day."""
    return calls.approx_latency_quantiles(_calls(spark, tables_dir))


def compare_canary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canary verdict per application."""
    return calls.compare_canary(_calls(spark, tables_dir))


def agent_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step trail, time, tokens, cost and first failure of every agent run."""
    return calls.agent_run_summary(_calls(spark, tables_dir))


def heavy_token_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty agent runs with the most tokens."""
    return calls.heavy_token_runs(_calls(spark, tables_dir))


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls at which the trailing one-hour failure rate of the application is over half."""
    return calls.error_bursts(_calls(spark, tables_dir))


def attach_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision deployed for each call's application at call time."""
    return calls.attach_revision(_calls(spark, tables_dir),
                                 read_table(spark, tables_dir, "sync_log"))


def cost_by_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, failure rate, cost and p95 latency per deployed revision."""
    return calls.cost_by_revision(_calls(spark, tables_dir),
                                  read_table(spark, tables_dir, "sync_log"))


def latency_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares latency model per LLM model."""
    return calls.latency_model(_calls(spark, tables_dir))


def top_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent error first lines per application."""
    return calls.top_error_messages(_calls(spark, tables_dir))


def model_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token cost per application and model, with each model's share."""
    return calls.model_cost_share(_calls(spark, tables_dir))


def canary_latency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power-of-two latency histograms of canary and stable calls per application."""
    return calls.canary_latency_distribution(_calls(spark, tables_dir))


def agent_flow_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how fast each agent step leads to each other."""
    return calls.agent_flow_graph(_calls(spark, tables_dir))
