"""Declared schemas of the fleet tables and a reader that applies them.

Reading by a declared schema means a drifted or mistyped export fails at the
scan instead of deep inside a job, and no pass over the data is spent on
inference. Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()
_MAP = T.MapType(_S, _S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NODE = _struct(("node_id", _L), ("node_name", _S), ("role", _S), ("cpu_m", _L),
               ("mem_mi", _L), ("labels", _MAP),
               ("taints", T.ArrayType(_struct(("key", _S), ("value", _S), ("effect", _S)))))
PROJECT = _struct(("project", _S), ("git_repo_url", _S), ("git_branch", _S),
                  ("target_namespaces", T.ArrayType(_S)),
                  ("helm_repos", T.ArrayType(_struct(("name", _S), ("url", _S), ("type", _S)))))
CONTAINER = _struct(("name", _S), ("image", _S), ("req_cpu", _S), ("req_mem", _S),
                    ("lim_cpu", _S), ("lim_mem", _S), ("privileged", _B))

SCHEMAS: dict[str, T.StructType] = {
    "clusters": _struct(
        ("cluster_id", _L), ("name", _S), ("account_id", _L), ("environment", _S),
        ("k3s_version", _S), ("servers_count", _L), ("agents_count", _L),
        ("http_port", _L), ("https_port", _L), ("server_node_labels", _MAP),
        ("server_node_taints", _MAP), ("agent_node_labels", _MAP),
        ("extra_ports", T.ArrayType(_struct(("host_port", _L), ("container_port", _L),
                                            ("protocol", _S)))),
        ("nodes", T.ArrayType(NODE)), ("projects", T.ArrayType(PROJECT)),
        ("cpu_price", _L), ("mem_price", _L), ("observed_at", _TS)),
    "applications": _struct(
        ("cluster_id", _L), ("project", _S), ("name", _S), ("path", _S),
        ("target_namespace", _S), ("auto_sync", _B), ("self_heal", _B), ("prune", _B),
        ("helm_chart", _S), ("helm_repo_url", _S), ("helm_version", _S),
        ("helm_values", _S), ("synced_revision", _L), ("observed_at", _TS)),
    "pods": _struct(
        ("pod_id", _L), ("cluster_id", _L), ("namespace", _S), ("app", _S),
        ("pod_name", _S), ("node_id", _L), ("replicas", _L), ("labels", _MAP),
        ("node_selector", _MAP),
        ("tolerations", T.ArrayType(_struct(("key", _S), ("operator", _S), ("value", _S),
                                            ("effect", _S)))),
        ("ports", T.ArrayType(_L)), ("containers", T.ArrayType(CONTAINER)),
        ("host_paths", T.ArrayType(_S)), ("started_at", _TS), ("observed_at", _TS)),
    "pod_usage": _struct(
        ("sample_id", _L), ("ts", _TS), ("cluster_id", _L), ("node_id", _L),
        ("namespace", _S), ("app", _S), ("pod_id", _L), ("duration_s", _L),
        ("cpu_m", _L), ("mem_mi", _L), ("req_cpu_m", _L), ("req_mem_mi", _L),
        ("lim_cpu_m", _L), ("lim_mem_mi", _L), ("net_bytes_total", _L),
        ("ingested_at", _TS)),
    "llm_calls": _struct(
        ("call_id", _L), ("trace_id", _S), ("ts", _TS), ("cluster_id", _L), ("app", _S),
        ("pod_id", _L), ("run_id", _L), ("step", _S), ("step_index", _L), ("model", _S),
        ("track", _S), ("latency_ms", _L), ("prompt_tokens", _L),
        ("completion_tokens", _L), ("status", _S), ("error", _S), ("ingested_at", _TS)),
    "probe_results": _struct(
        ("probe_id", _L), ("ts", _TS), ("cluster_id", _L), ("pod_id", _L), ("probe", _S),
        ("ok", _B), ("http_status", _L), ("started_at", _TS), ("ingested_at", _TS)),
    "queue_samples": _struct(
        ("sample_id", _L), ("ts", _TS), ("cluster_id", _L), ("queue_name", _S),
        ("depth", _L), ("replicas", _L), ("ingested_at", _TS)),
    "sync_log": _struct(
        ("event_id", _L), ("ts", _TS), ("cluster_id", _L), ("app", _S), ("op_id", _L),
        ("attempt", _L), ("phase", _S), ("sync_status", _S), ("health", _S),
        ("revision", _L), ("message", _S)),
    "resource_states": _struct(
        ("state_id", _L), ("snapshot_ts", _TS), ("cluster_id", _L), ("stack", _S),
        ("side", _S), ("app", _S), ("kind", _S), ("namespace", _S), ("name", _S),
        ("spec", _S), ("revision", _L), ("tags", _MAP), ("module_tags", _MAP),
        ("sensitive", _B)),
    "networks": _struct(
        ("network_id", _L), ("account_id", _L), ("name", _S), ("vpc_cidr", _S),
        ("enable_nat_instance", _B), ("enable_nat_gateway", _B),
        ("enable_nat_instance_eip", _B), ("enable_private_route_table", _B),
        ("create_nat_key_pair", _B), ("enable_nat_ssh", _B), ("nat_key_pair_name", _S),
        ("nat_sg_id", _S), ("ssh_allowed_cidrs", T.ArrayType(_S)),
        ("subnets", T.ArrayType(_struct(("subnet_id", _L), ("cidr", _S), ("tier", _S)))),
        ("route_tables", T.ArrayType(_struct(("route_table_id", _S), ("tier", _S)))),
        ("routes", T.ArrayType(_struct(("route_table_id", _S), ("destination_cidr", _S),
                                       ("target_kind", _S)))),
        ("peerings", T.ArrayType(_struct(("peer_network_id", _L),
                                         ("this_rts_ids", T.ArrayType(_S)),
                                         ("route_internet_via_peering", _B)))),
        ("observed_at", _TS)),
    "manifest_files": _struct(
        ("file_id", _L), ("repo", _S), ("path", _S), ("revision", _L),
        ("committed_at", _TS), ("content", _S)),
    "container_logs": _struct(
        ("log_id", _L), ("ts", _TS), ("cluster_id", _L), ("pod_id", _L),
        ("container", _S), ("stream", _S), ("line", _S)),
    "workspace_sessions": _struct(
        ("session_id", _L), ("ts", _TS), ("owner", _S), ("workspace", _S), ("docker_mode", _S),
        ("cpu_count", _L), ("memory_gb", _L), ("start_count", _L), ("duration_s", _L)),
    "conversations": _struct(
        ("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Days and hours in every report are UTC, so the session computes in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one fleet table from ``tables_dir`` by its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a folder of Parquet exports of one table as a stream."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


CORRUPT = "_corrupt_record"


def read_telemetry(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                   streaming: bool = False) -> DataFrame:
    """Exported telemetry of ``table`` from Parquet or JSON files, as a batch
    table or a stream, by the declared schema.

    JSON lines that do not fit the schema are kept, not dropped: they come
    back with NULL fields and the raw line in ``_corrupt_record``, and
    ``bad_row`` is true for them, so an ingest job can quarantine them.
    """
    use_utc(spark)
    schema = SCHEMAS[table]
    reader = spark.readStream if streaming else spark.read
    if fmt == "parquet":
        df = reader.schema(schema).parquet(path)
        return df.withColumn("bad_row", F.lit(False))
    if fmt == "json":
        with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])
        df = (reader.schema(with_corrupt).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).json(path))
        return df.withColumn("bad_row", F.col(CORRUPT).isNotNull())
    raise ValueError(f"unsupported format {fmt!r}")
