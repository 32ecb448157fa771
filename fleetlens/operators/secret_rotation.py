"""How old secrets are and how widely they are shared, without showing any."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.values import flatten_values, secret_leaf
from fleetlens.session import ship_package
from fleetlens.sources.yaml_docs import flatten_batches

_PLACE = ["cluster_id", "source", "holder", "path"]


def secret_rotation_audit(applications: DataFrame, resource_states: DataFrame) -> DataFrame:
    """Per place of a secret: how many values it had, since when it is known, when it
    took its current value, and how many other places hold that value now.

    Places are the sensitive leaves of chart values (``chart``, held by the
    application) and all leaves of Secret objects on either side (``object``, held by
    namespace and name). Null and empty values, and specs that are not JSON, are left
    out. Of values seen at the same time the greatest counts as the last.

    No result, stored table or message holds a value or a digest of one. Values do pass
    between tasks: set ``spark.io.encryption.enabled`` to protect shuffle files.
    """
    charts = flatten_values(applications).filter(secret_leaf(F.col("path"))).select(
        "cluster_id", F.lit("chart").alias("source"), F.col("app").alias("holder"), "path",
        F.col("observed_at").alias("ts"), "value")
    seen = (charts.unionByName(_object_leaves(resource_states)).filter("value != ''").distinct())

    order = Window.partitionBy(*_PLACE).orderBy("ts", "value")  # one place: a row per snapshot
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(order))
    places = (seen.withColumn("changed_at", F.when(changed, F.col("ts")))
              .groupBy(*_PLACE).agg(
                  F.size(F.collect_set("value")).cast("long").alias("distinct_values"),
                  F.min("ts").alias("first_seen"), F.max("changed_at").alias("changed_at"),
                  F.max_by("value", F.struct("ts", "value")).alias("value")))
    shared = places.groupBy("value").agg((F.count("*") - 1).alias("shared_places")).filter("shared_places > 0")
    return (places.join(shared, "value", "left")
            .select(*_PLACE, "distinct_values", "first_seen", "changed_at",
                    F.coalesce("shared_places", F.lit(0)).alias("shared_places")))


def _object_leaves(resource_states: DataFrame) -> DataFrame:
    """Leaves of all Secret objects; the holder is namespace and name."""
    ship_package(resource_states.sparkSession)
    keys = ["cluster_id", "holder", "ts"]
    specs = (resource_states.filter((F.col("kind") == "Secret") & F.col("spec").isNotNull())
             .select("cluster_id", F.concat(F.lower(F.trim("namespace")), F.lit("/"), "name").alias("holder"),
                     F.col("snapshot_ts").alias("ts"), "spec").distinct())
    leaves = specs.mapInPandas(
        lambda batches: flatten_batches(batches, "spec", keys, json.loads),
        "cluster_id long, holder string, ts timestamp, path string, value string, error string")
    return leaves.filter("path IS NOT NULL").select("cluster_id", F.lit("object").alias("source"), "holder",
                                                    "path", "ts", "value")
