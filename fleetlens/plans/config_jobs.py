"""Configuration and network audit jobs over the fleet tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import capacity, config, network, workspace
from fleetlens.sources.tables import read_table


def resolve_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective source and sync policy of every application."""
    return config.resolve_apps(read_table(spark, tables_dir, "applications"),
                               read_table(spark, tables_dir, "clusters"))


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of every application record."""
    return config.validate_inputs(read_table(spark, tables_dir, "applications"))


def app_config_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field changes between consecutive observations of each application."""
    return config.app_config_changes(read_table(spark, tables_dir, "applications"))


def normalize_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container requests and limits as millicores and bytes."""
    return config.normalize_resources(read_table(spark, tables_dir, "pods"))


def audit_pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image and chart version pins with their class and fleet-wide spread."""
    return config.audit_pins(read_table(spark, tables_dir, "pods"),
                             read_table(spark, tables_dir, "applications"))


def audit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risky network, container and grant settings."""
    return config.audit_exposure(read_table(spark, tables_dir, "networks"),
                                 read_table(spark, tables_dir, "pods"),
                                 read_table(spark, tables_dir, "clusters"))


def expand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared node labels, taints and port mappings of every cluster."""
    return config.expand_clusters(read_table(spark, tables_dir, "clusters"))


def effective_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object tags merged with module tags."""
    return config.effective_tags(read_table(spark, tables_dir, "resource_states"))


def project_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct repository and namespace grants of every project."""
    return config.project_allowlist(read_table(spark, tables_dir, "clusters"))


def audit_project_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications outside their grants and grants nothing uses."""
    return config.audit_project_access(read_table(spark, tables_dir, "applications"),
                                       read_table(spark, tables_dir, "clusters"))


def audit_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods placed against their selector or taints, and unsatisfiable selectors."""
    return config.audit_placement(read_table(spark, tables_dir, "pods"),
                                  read_table(spark, tables_dir, "clusters"))


def match_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods selected by every live service and how many expose its port."""
    return config.match_services(read_table(spark, tables_dir, "resource_states"),
                                 read_table(spark, tables_dir, "pods"))


def resolve_egress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NAT settings of every network after defaults."""
    return network.resolve_egress(read_table(spark, tables_dir, "networks"))


def egress_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly NAT cost by account and mode."""
    return network.egress_cost(read_table(spark, tables_dir, "networks"))


def audit_cidrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed, outside and overlapping address ranges."""
    return network.audit_cidrs(read_table(spark, tables_dir, "networks"))


def audit_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against observed default routes."""
    return network.audit_routes(read_table(spark, tables_dir, "networks"))


def peering_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of networks connected by peerings."""
    return network.peering_groups(read_table(spark, tables_dir, "networks"))


def workspace_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU and memory use of developer workspaces per owner and Docker mode."""
    return workspace.workspace_usage(read_table(spark, tables_dir, "workspace_sessions"))


def workspace_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most workspaces, cores and memory in use at one moment of each day."""
    return workspace.workspace_peak_demand(read_table(spark, tables_dir, "workspace_sessions"))


def node_loss_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the loss of each node would take, day by day, and whether the others could carry it."""
    return capacity.node_loss_impact(read_table(spark, tables_dir, "pod_usage"),
                                     read_table(spark, tables_dir, "pods"),
                                     read_table(spark, tables_dir, "clusters"))
