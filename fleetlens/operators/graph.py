"""Transitive dependants in a dependency graph, by iterated joins.

Each round joins the newest frontier of (source, node, distance) to the edges
once, drops pairs already reached (so the first, shortest distance is kept),
and writes only the new pairs, as one part of a table in the session's checkpoint
folder. Lineage stays short and a lost executor repeats only one round. A node that
reaches itself is on a cycle; sources still expanding at ``max_depth`` are
flagged as cut off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import ensure_checkpoint_dir, shared_folder


def dependency_impact(edges: DataFrame, max_depth: int = 32) -> DataFrame:
    """For every node with dependants: each transitive dependant and its
    shortest distance, with ``on_cycle`` and ``cut_off`` flags.

    ``edges`` has columns ``node`` (the dependant) and ``depends_on``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.select(F.col("depends_on").alias("src"), F.col("node").alias("dst"))
         .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()).checkpoint()
    folder = shared_folder(spark, "dependants")
    pairs = T.StructType([*e.schema.fields, T.StructField("distance", T.IntegerType())])
    new, depth = e, 1
    while True:
        new.write.parquet(f"{folder}/distance={depth}")
        reached = spark.read.schema(pairs).parquet(folder)
        frontier = reached.filter(F.col("distance") == depth)
        if depth >= max_depth or frontier.isEmpty():
            break
        step = (frontier.select("src", F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct())
        new = step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
        depth += 1
    cut = (frontier.select("src").distinct().withColumn("cut_off", F.lit(True))
           if depth >= max_depth else None)
    out = reached.withColumn("on_cycle", F.col("src") == F.col("dst"))
    cyc = out.filter("on_cycle").select("src").distinct().withColumn("src_on_cycle", F.lit(True))
    out = out.join(cyc, "src", "left")
    if cut is not None:
        out = out.join(cut, "src", "left")
    else:
        out = out.withColumn("cut_off", F.lit(None).cast("boolean"))
    return out.select(F.col("src").alias("node"), F.col("dst").alias("dependant"), "distance",
                      F.coalesce("src_on_cycle", F.lit(False)).alias("on_cycle"),
                      F.coalesce("cut_off", F.lit(False)).alias("cut_off"))


# Declared order of the provisioning stacks: a stack depends on the ones listed.
STACK_DEPENDENCIES = {
    "002_gitops_install": ["001_init_cluster"],
    "003_gitops_config": ["002_gitops_install"],
}


def state_dependencies(resource_states: DataFrame) -> DataFrame:
    """Dependency edges of a fleet's state: each stack of a cluster depends on
    the stacks declared before it, and each recorded object on its stack."""
    spark = resource_states.sparkSession
    objects = (resource_states.select(
        "cluster_id", "stack",
        F.concat_ws("/", F.col("cluster_id").cast("string"), "stack", "kind",
                    F.lower(F.trim("namespace")), "name").alias("node")).distinct())
    stack_node = F.concat_ws("/", F.col("cluster_id").cast("string"), F.col("stack"))
    obj_edges = objects.select("node", stack_node.alias("depends_on"))
    declared = spark.createDataFrame(
        [(s, d) for s, deps in STACK_DEPENDENCIES.items() for d in deps], "stack string, dep string")
    stacks = objects.select("cluster_id", "stack").distinct()
    stack_edges = stacks.join(declared, "stack").select(
        stack_node.alias("node"),
        F.concat_ws("/", F.col("cluster_id").cast("string"), F.col("dep")).alias("depends_on"))
    return obj_edges.unionByName(stack_edges)
