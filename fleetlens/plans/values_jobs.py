"""Chart-value and manifest jobs over the fleet tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import secret_rotation, values
from fleetlens.sources.tables import read_table


def flatten_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart values of every application as JSON-pointer leaves."""
    return values.flatten_values(read_table(spark, tables_dir, "applications"))


def diff_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart-value leaves added, removed or changed between observations."""
    return values.diff_values(read_table(spark, tables_dir, "applications"))


def redact_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart-value leaves that must be masked, without their values."""
    return values.redact_secrets(read_table(spark, tables_dir, "applications"))


def manifest_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files split into documents, bad documents kept as error rows."""
    return values.manifest_documents(read_table(spark, tables_dir, "manifest_files"))


def resource_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared requests and limits × replicas of Git deployments, with subtotals."""
    return values.resource_footprint(read_table(spark, tables_dir, "manifest_files"))


def documented_values_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings in which deployed chart values depart from the documented ones."""
    return values.documented_values_drift(read_table(spark, tables_dir, "applications"))


def secret_rotation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age and sharing of every secret in chart values and cluster objects, never its value."""
    return secret_rotation.secret_rotation_audit(read_table(spark, tables_dir, "applications"),
                                                 read_table(spark, tables_dir, "resource_states"))
