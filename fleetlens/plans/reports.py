"""Composite reports: several audits combined into one table a team reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import config, network, reliability, state
from fleetlens.operators.values import manifest_documents
from fleetlens.sources.tables import read_table

FINDING_COLUMNS = ["audit", "finding", "scope", "scope_id", "entity", "detail"]


def _findings(df: DataFrame, audit: str, finding: Column, scope: str, scope_id: Column,
              entity: Column, detail: Column) -> DataFrame:
    return df.select(F.lit(audit).alias("audit"), finding.cast("string").alias("finding"),
                     F.lit(scope).alias("scope"), scope_id.cast("bigint").alias("scope_id"),
                     entity.cast("string").alias("entity"), detail.cast("string").alias("detail"))


def fleet_config_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finding of the provisioning audits as one table: input rule
    violations, risky settings, address ranges, default routes, node
    placement, project grants, malformed resource quantities, unpinned
    versions and cluster declarations that cannot apply."""
    clusters = read_table(spark, tables_dir, "clusters")
    networks = read_table(spark, tables_dir, "networks")
    apps = read_table(spark, tables_dir, "applications")
    pods = read_table(spark, tables_dir, "pods")
    parts = [
        _findings(config.validate_inputs(apps).select("cluster_id", "name", "observed_at",
                                                      F.explode("violations").alias("v")),
                  "validate_inputs", F.col("v"), "cluster", F.col("cluster_id"), F.col("name"),
                  F.col("observed_at")),
        _findings(config.audit_exposure(networks, pods, clusters), "audit_exposure", F.col("rule"),
                  "entity", F.col("entity_id"), F.col("entity_id"), F.col("detail")),
        _findings(network.audit_cidrs(networks), "audit_cidrs", F.col("finding"), "network",
                  F.col("network_id"), F.col("a_id"), F.col("b_id")),
        _findings(network.audit_routes(networks), "audit_routes", F.col("finding"), "network",
                  F.col("network_id"), F.col("route_table_id"),
                  F.concat_ws(" -> ", "expected_kind", "observed_kind")),
        _findings(config.audit_placement(pods, clusters), "audit_placement", F.col("finding"),
                  "cluster", F.col("cluster_id"), F.col("pod_id"), F.col("node_id")),
        _findings(config.audit_project_access(apps, clusters), "audit_project_access",
                  F.col("finding"), "cluster", F.col("cluster_id"),
                  F.coalesce("app", "project"), F.col("value")),
        _findings(config.normalize_resources(pods).withColumn("finding", F.explode(F.array_compact(F.array(
                      F.when(F.col("malformed"), "malformed_quantity"),
                      F.when(F.col("req_over_limit"), "request_over_limit"))))),
                  "normalize_resources", F.col("finding"),
                  "pod", F.col("pod_id"), F.col("container"), F.lit(None)),
        _findings(config.audit_pins(pods, apps).filter(F.col("pin_class").isin("floating", "missing")),
                  "audit_pins", F.concat(F.lit("pin_"), F.col("pin_class")), "fleet", F.lit(None),
                  F.col("component"), F.col("kind")),
        _findings(config.expand_clusters(clusters).filter(F.col("error").isNotNull()),
                  "expand_clusters", F.col("error"), "cluster", F.col("cluster_id"), F.col("key"),
                  F.col("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gitops_deploy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: effective source and sync policy, grant violations,
    drift on the latest snapshot day, retry findings, drift episodes, the
    latest sync status and whether a Git manifest declares it."""
    clusters = read_table(spark, tables_dir, "clusters")
    apps = read_table(spark, tables_dir, "applications")
    states = read_table(spark, tables_dir, "resource_states")
    sync = read_table(spark, tables_dir, "sync_log")
    manifests = read_table(spark, tables_dir, "manifest_files")
    key = ["cluster_id", "app"]
    base = config.resolve_apps(apps, clusters).select(
        *key, "project", "source_kind", "repo_url", "target_revision", "auto_sync", "self_heal",
        "prune")
    access = (config.audit_project_access(apps, clusters).filter(F.col("app").isNotNull())
              .groupBy(*key).agg(F.count(F.lit(1)).alias("access_violations")))
    diff = state.diff_state(states, apps)
    last_day = diff.groupBy("cluster_id").agg(F.max("day").alias("day"))
    drift = (diff.join(last_day, ["cluster_id", "day"]).groupBy(*key).agg(
        F.count_if(F.col("status") == "changed").alias("changed_objects"),
        F.count_if(F.col("status") == "missing").alias("missing_objects"),
        F.count_if(F.col("status") == "extra").alias("extra_objects"),
        F.count_if(F.col("repairable") == F.lit(False)).alias("unrepairable_objects")))
    op_app = sync.filter(F.col("op_id").isNotNull()).select("op_id", *key).distinct()
    retries = (reliability.audit_retries(sync).join(op_app, "op_id").groupBy(*key).agg(
        F.count_if("early").alias("early_retries"),
        F.count_if("over_limit").alias("retries_over_limit")))
    episodes = reliability.drift_episodes(sync).groupBy(*key).agg(
        F.count(F.lit(1)).alias("drift_episodes"),
        F.count_if(F.col("healed_at").isNull()).alias("open_episodes"),
        F.avg("heal_s").alias("mean_heal_s"))
    latest = reliability.latest_state(sync).select(
        *key, F.col("sync_status").alias("sync_status"), F.col("health").alias("health"),
        F.col("revision").alias("live_revision"))
    declared = (manifest_documents(manifests).filter(F.col("ok") & (F.col("kind") == "Deployment"))
                .select(F.lower(F.trim("name")).alias("app")).distinct()
                .withColumn("in_git", F.lit(True)))
    out = base
    for part in (access, drift, retries, episodes, latest):
        out = out.join(part, key, "left")
    out = out.join(declared, "app", "left")
    zero = ["access_violations", "changed_objects", "missing_objects", "extra_objects",
            "unrepairable_objects", "early_retries", "retries_over_limit", "drift_episodes",
            "open_episodes"]
    return out.select(*key, *[c for c in out.columns if c not in key + zero + ["in_git"]],
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in zero],
                      F.coalesce("in_git", F.lit(False)).alias("declared_in_git"))


def dependency_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitive dependants of every stack and object recorded in the state snapshots."""
    from fleetlens.operators import graph
    return graph.dependency_impact(graph.state_dependencies(
        read_table(spark, tables_dir, "resource_states")))

