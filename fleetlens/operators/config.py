"""Configuration audits over applications, pods and cluster declarations.

Application records are history: a name is keyed trimmed and lower-cased per
cluster, and the current record is the one observed last. Nested
declarations (projects, nodes, containers, label maps) are flattened with
``explode`` so every check is a column expression or an equi-join on exploded
keys, never a comparison of every row with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.dedup import app_key, first_per_key
from fleetlens.functions.quantity import cpu_millicores, malformed, memory_bytes

BLANK = r"^\s*$"
# A valid application name: 1 to 63 lower-case letters, digits and hyphens,
# starting and ending with a letter or digit.
NAME_PATTERN = r"^[a-z0-9]([a-z0-9-]{0,61}[a-z0-9])?\z"


def _blank(col: Column) -> Column:
    return col.isNull() | col.rlike(BLANK)


def current_applications(applications: DataFrame) -> DataFrame:
    """The newest record of each (cluster_id, app), with ``app`` the key name."""
    a = applications.withColumn("app", app_key("name"))
    return first_per_key(a, ["cluster_id", "app"], [F.col("observed_at").desc()])


def projects(clusters: DataFrame) -> DataFrame:
    """One row per GitOps project declared on a cluster."""
    p = clusters.select("cluster_id", F.explode("projects").alias("p"))
    return p.select("cluster_id", "p.*")


def resolve_apps(applications: DataFrame, clusters: DataFrame) -> DataFrame:
    """Effective source and sync policy of every current application.

    Missing sync flags mean true; prune and self-heal only act when automatic
    sync is on. An application without a chart deploys its project's Git
    repository at the project's branch (main when unset).
    """
    a = current_applications(applications)
    proj = first_per_key(projects(clusters).select("cluster_id", "project", "git_repo_url",
                                                   "git_branch"),
                         ["cluster_id", "project"], [F.col("git_repo_url").asc()])
    j = a.join(proj.withColumn("_found", F.lit(True)), ["cluster_id", "project"], "left")
    git = F.coalesce(F.col("helm_chart"), F.lit("")) == ""
    auto = F.coalesce("auto_sync", F.lit(True))
    return j.select(
        "cluster_id", "app", "project", "target_namespace",
        F.when(git, "git").otherwise("helm").alias("source_kind"),
        F.when(git, F.col("git_repo_url")).otherwise(F.coalesce("helm_repo_url", F.lit("")))
        .alias("repo_url"),
        F.when(git, F.lit(None).cast("string")).otherwise(F.col("helm_chart")).alias("chart"),
        F.when(git, F.when(F.col("_found"), F.coalesce("git_branch", F.lit("main"))))
        .otherwise(F.coalesce("helm_version", F.lit(""))).alias("target_revision"),
        F.when(git, F.coalesce("path", F.lit(""))).alias("path"),
        auto.alias("auto_sync"),
        (auto & F.coalesce("self_heal", F.lit(True))).alias("self_heal"),
        (auto & F.coalesce("prune", F.lit(True))).alias("prune"))


def application_rules() -> list[tuple[str, Column]]:
    """The rules an application record must pass, in the order they are reported."""
    key = Window.partitionBy("cluster_id", app_key("name"), "observed_at")
    return [
        ("missing_namespace", _blank(F.col("target_namespace"))),
        ("invalid_name", ~F.coalesce(F.col("name").rlike(NAME_PATTERN), F.lit(False))),
        ("missing_source", _blank(F.col("helm_chart")) & _blank(F.col("path"))),
        ("duplicate_key", F.count(F.lit(1)).over(key) > 1),
    ]


def validate_inputs(records: DataFrame, rules: list[tuple[str, Column]] | None = None,
                    keep: tuple[str, ...] = ("cluster_id", "name", "observed_at")) -> DataFrame:
    """Every record with the list of rules it breaks (empty when clean), in
    rule order. ``rules`` are (name, broken-when condition) pairs; the default
    is the application rules. Repeated records are all kept."""
    rules = application_rules() if rules is None else rules
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return records.select(*keep, F.array_compact(checks).alias("violations"))


COMPARED_FIELDS = ["project", "path", "target_namespace", "auto_sync", "self_heal", "prune",
                   "helm_chart", "helm_repo_url", "helm_version", "helm_values",
                   "synced_revision"]
_FLAGS = {"auto_sync", "self_heal", "prune"}


def app_config_changes(applications: DataFrame) -> DataFrame:
    """Field-level changes between consecutive observations of each application."""
    def norm(c: str) -> Column:
        if c in _FLAGS:
            return F.when(F.coalesce(F.col(c), F.lit(True)), "true").otherwise("false")
        if c == "synced_revision":
            return F.col(c).cast("string")
        return F.coalesce(F.col(c), F.lit(""))

    a = (applications.select("cluster_id", app_key("name").alias("app"), "observed_at",
                             *[norm(c).alias(c) for c in COMPARED_FIELDS]).distinct())
    w = Window.partitionBy("cluster_id", "app").orderBy("observed_at", *COMPARED_FIELDS)
    a = a.select("cluster_id", "app", "observed_at", F.row_number().over(w).alias("n"),
                 *COMPARED_FIELDS, *[F.lag(c).over(w).alias(f"_prev_{c}") for c in COMPARED_FIELDS])
    changes = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_prev_{c}").alias("old_value"),
                                 F.col(c).alias("new_value")) for c in COMPARED_FIELDS])
    e = a.filter(F.col("n") > 1).select("cluster_id", "app", "observed_at",
                                        F.explode(changes).alias("c"))
    return (e.filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
            .select("cluster_id", "app", "observed_at", "c.field", "c.old_value", "c.new_value"))


def containers(pods: DataFrame) -> DataFrame:
    """One row per container of every pod."""
    return pods.select("pod_id", "cluster_id", "namespace", "app", "replicas",
                       F.explode("containers").alias("c")).select(
        "pod_id", "cluster_id", "namespace", "app", "replicas", "c.*")


def normalize_resources(pods: DataFrame) -> DataFrame:
    """Requests and limits of every container as millicores and bytes."""
    c = containers(pods)
    rc, lc = cpu_millicores(F.col("req_cpu")), cpu_millicores(F.col("lim_cpu"))
    rm, lm = memory_bytes(F.col("req_mem")), memory_bytes(F.col("lim_mem"))
    c = c.select("pod_id", F.col("name").alias("container"), "req_cpu", "lim_cpu", "req_mem",
                 "lim_mem", rc.alias("req_cpu_m"), lc.alias("lim_cpu_m"),
                 rm.alias("req_mem_bytes"), lm.alias("lim_mem_bytes"))
    bad = (malformed(F.col("req_cpu"), F.col("req_cpu_m"))
           | malformed(F.col("lim_cpu"), F.col("lim_cpu_m"))
           | malformed(F.col("req_mem"), F.col("req_mem_bytes"))
           | malformed(F.col("lim_mem"), F.col("lim_mem_bytes")))
    over = (F.coalesce(F.col("req_cpu_m") > F.col("lim_cpu_m"), F.lit(False))
            | F.coalesce(F.col("req_mem_bytes") > F.col("lim_mem_bytes"), F.lit(False)))
    return c.select("pod_id", "container", "req_cpu_m", "lim_cpu_m", "req_mem_bytes",
                    "lim_mem_bytes", bad.alias("malformed"), over.alias("req_over_limit"))


def _pin_class(version: Column) -> Column:
    v = version
    exact = v.rlike(r"^sha256:[0-9a-fA-F]+$") | v.rlike(r"^\d+\.\d+\.\d+$")
    ranged = (v.startswith("~>") | v.startswith("^") | v.startswith(">=") | v.contains("*")
              | F.exists(F.split(v, r"\."), lambda part: part == "x"))
    return (F.when(_blank(v), "missing").when(exact, "exact").when(v == "latest", "floating")
            .when(ranged, "range").otherwise("exact"))


def audit_pins(pods: DataFrame, applications: DataFrame) -> DataFrame:
    """Version pins of every image and chart, their class, uses and how many
    distinct versions each component runs across the fleet."""
    img = containers(pods).filter(F.col("image").isNotNull()).select("image")
    digest = F.instr("image", "@") > 0
    tagged = F.col("image").rlike(r":[^:/]*$")
    images = img.select(
        F.lit("image").alias("kind"),
        F.when(digest, F.substring_index("image", "@", 1))
        .when(tagged, F.regexp_extract("image", r"^(.*):[^:/]*$", 1))
        .otherwise(F.col("image")).alias("component"),
        F.when(digest, F.expr("substring(image, instr(image, '@') + 1)"))
        .when(tagged, F.regexp_extract("image", r":([^:/]*)$", 1)).alias("version"))
    charts = (applications.filter(~_blank(F.col("helm_chart")))
              .select(F.lit("chart").alias("kind"), F.trim("helm_chart").alias("component"),
                      F.trim("helm_version").alias("version")))
    pins = images.unionByName(charts)
    uses = pins.groupBy("kind", "component", "version").agg(F.count(F.lit(1)).alias("uses"))
    w = Window.partitionBy("kind", "component")
    distinct_versions = F.count("version").over(w)
    return uses.select("kind", "component", "version", _pin_class(F.col("version")).alias("pin_class"),
                       "uses", distinct_versions.alias("distinct_versions"))


DOCKER_SOCKET = "/var/run/docker.sock"
WORLD = "0.0.0.0/0"


def audit_exposure(networks: DataFrame, pods: DataFrame, clusters: DataFrame) -> DataFrame:
    """Risky settings: SSH open to the world, privileged containers, a mounted
    Docker socket and wildcard namespace grants."""
    ssh = (networks.filter(F.coalesce(F.col("enable_nat_ssh"), F.lit(False))
                           & F.coalesce(F.array_contains("ssh_allowed_cidrs", WORLD), F.lit(False)))
           .select(F.lit("ssh_open_world").alias("rule"), F.col("network_id").alias("entity_id"),
                   F.lit(WORLD).alias("detail")))
    priv = (containers(pods).filter(F.coalesce(F.col("privileged"), F.lit(False)))
            .select(F.lit("privileged_container").alias("rule"), F.col("pod_id").alias("entity_id"),
                    F.col("name").alias("detail")))
    sock = (pods.filter(F.coalesce(F.array_contains("host_paths", DOCKER_SOCKET), F.lit(False)))
            .select(F.lit("docker_socket").alias("rule"), F.col("pod_id").alias("entity_id"),
                    F.lit(DOCKER_SOCKET).alias("detail")))
    wild = (projects(clusters).filter(F.coalesce(F.array_contains("target_namespaces", "*"),
                                                 F.lit(False)))
            .select(F.lit("wildcard_namespace").alias("rule"),
                    F.col("cluster_id").alias("entity_id"), F.col("project").alias("detail")))
    return ssh.unionByName(priv).unionByName(sock).unionByName(wild).distinct()


def expand_clusters(clusters: DataFrame) -> DataFrame:
    """One row per declared node label, node taint and port mapping.

    Labels and taints reach only node 0 of their role; ``uncovered_nodes``
    counts the other nodes of the role, which they never reach.
    """
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def labels(col: str, role: str, count: str) -> DataFrame:
        e = clusters.select("cluster_id", count, F.explode(col).alias("key", "value"))
        return e.select("cluster_id", F.lit("label").alias("item"), F.lit(role).alias("role"),
                        "key", "value", null_s.alias("effect"),
                        F.lit(f"{role}-0").alias("target_node"),
                        (F.col(count) - 1).alias("uncovered_nodes"), null_l.alias("host_port"),
                        null_l.alias("container_port"), null_s.alias("protocol"),
                        null_s.alias("error"))

    t = clusters.select("cluster_id", "servers_count",
                        F.explode("server_node_taints").alias("key", "raw"))
    has_colon = F.instr("raw", ":") > 0
    taints = t.select(
        "cluster_id", F.lit("taint").alias("item"), F.lit("server").alias("role"), "key",
        F.when(has_colon, F.expr("substring(raw, 1, instr(raw, ':') - 1)")).otherwise(F.col("raw"))
        .alias("value"),
        F.when(has_colon, F.expr("substring(raw, instr(raw, ':') + 1)")).alias("effect"),
        F.lit("server-0").alias("target_node"), (F.col("servers_count") - 1).alias("uncovered_nodes"),
        null_l.alias("host_port"), null_l.alias("container_port"), null_s.alias("protocol"),
        F.when(~has_colon, F.lit("missing_effect")).alias("error"))

    def port_rows(df: DataFrame) -> DataFrame:
        return df.select("cluster_id", F.lit("port").alias("item"), null_s.alias("role"),
                         null_s.alias("key"), null_s.alias("value"), null_s.alias("effect"),
                         null_s.alias("target_node"), null_l.alias("uncovered_nodes"),
                         "host_port", "container_port", "protocol", null_s.alias("error"))

    http = clusters.select("cluster_id", F.coalesce("http_port", F.lit(8080)).alias("host_port"),
                           F.lit(80).cast("bigint").alias("container_port"),
                           F.lit("tcp").alias("protocol"))
    https = clusters.select("cluster_id", F.coalesce("https_port", F.lit(8443)).alias("host_port"),
                            F.lit(443).cast("bigint").alias("container_port"),
                            F.lit("tcp").alias("protocol"))
    extra = clusters.select("cluster_id", F.explode("extra_ports").alias("p")).select(
        "cluster_id", "p.host_port", "p.container_port",
        F.coalesce("p.protocol", F.lit("tcp")).alias("protocol"))
    return (labels("server_node_labels", "server", "servers_count")
            .unionByName(labels("agent_node_labels", "agent", "agents_count"))
            .unionByName(taints).unionByName(port_rows(http)).unionByName(port_rows(https))
            .unionByName(port_rows(extra)))


def effective_tags(resource_states: DataFrame) -> DataFrame:
    """Tags merged with module tags (module wins) and the keys it overrode."""
    empty = F.create_map().cast("map<string,string>")
    r = first_per_key(resource_states.select("state_id", "tags", "module_tags"), ["state_id"],
                      [F.col("state_id")])
    t, m = F.coalesce("tags", empty), F.coalesce("module_tags", empty)
    kept = F.map_filter(t, lambda k, v: ~F.array_contains(F.map_keys(m), k))
    return r.select("state_id", F.map_concat(kept, m).alias("effective_tags"),
                    F.array_sort(F.array_intersect(F.map_keys(t), F.map_keys(m)))
                    .alias("overridden_keys"))


def project_allowlist(clusters: DataFrame) -> DataFrame:
    """Distinct grants of every project: Git repository, chart repositories
    and target namespaces."""
    p = projects(clusters)
    repo = p.select("cluster_id", "project", F.lit("repo").alias("kind"),
                    F.col("git_repo_url").alias("value"))
    chart = p.select("cluster_id", "project", F.lit("chart_repo").alias("kind"),
                     F.explode("helm_repos.url").alias("value"))
    ns = p.select("cluster_id", "project", F.lit("namespace").alias("kind"),
                  F.explode("target_namespaces").alias("value"))
    out = repo.unionByName(chart).unionByName(ns)
    return out.filter(~_blank(F.col("value"))).distinct()


def audit_project_access(applications: DataFrame, clusters: DataFrame) -> DataFrame:
    """Applications outside their project's grants, grants nothing uses, and
    applications whose project does not exist."""
    a = current_applications(applications).select(
        "cluster_id", "project", "app", "helm_chart", "helm_repo_url", "target_namespace")
    p = projects(clusters).groupBy("cluster_id", "project").agg(
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("target_namespaces",
                                                             F.array().cast("array<string>")))))
        .alias("namespaces"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce(
            F.col("helm_repos.url"), F.array().cast("array<string>"))))).alias("chart_repos"),
        F.collect_set("git_repo_url").alias("git_repos"))
    j = a.join(p, ["cluster_id", "project"], "left")
    known = F.col("namespaces").isNotNull()
    allowed_repo = F.coalesce(F.array_contains(F.concat("git_repos", "chart_repos"),
                                               F.col("helm_repo_url")), F.lit(False))
    repo_bad = (j.filter(known & ~_blank(F.col("helm_chart")) & ~allowed_repo)
                .select("cluster_id", "project", F.lit("repo_not_allowed").alias("finding"), "app",
                        F.col("helm_repo_url").alias("value")))
    ns_bad = (j.filter(known & F.col("target_namespace").isNotNull()
                       & ~F.coalesce(F.array_contains("namespaces", F.col("target_namespace")),
                                     F.lit(False)))
              .select("cluster_id", "project", F.lit("namespace_not_allowed").alias("finding"),
                      "app", F.col("target_namespace").alias("value")))
    missing = (j.filter(~known).select("cluster_id", "project",
                                       F.lit("project_missing").alias("finding"), "app",
                                       F.col("project").alias("value")))
    grants = project_allowlist(clusters)
    used_ns = a.select("cluster_id", "project", F.col("target_namespace").alias("value"))
    used_repo = a.filter(~_blank(F.col("helm_chart"))).select("cluster_id", "project", F.col("helm_repo_url").alias("value"))
    unused_ns = (grants.filter(F.col("kind") == "namespace").drop("kind")
                 .join(used_ns, ["cluster_id", "project", "value"], "left_anti")
                 .select("cluster_id", "project", F.lit("unused_namespace").alias("finding"),
                         F.lit(None).cast("string").alias("app"), "value"))
    unused_repo = (grants.filter(F.col("kind") == "chart_repo").drop("kind")
                   .join(used_repo, ["cluster_id", "project", "value"], "left_anti")
                   .select("cluster_id", "project", F.lit("unused_chart_repo").alias("finding"),
                           F.lit(None).cast("string").alias("app"), "value"))
    return (repo_bad.unionByName(ns_bad).unionByName(missing).unionByName(unused_ns)
            .unionByName(unused_repo).distinct())


def nodes(clusters: DataFrame) -> DataFrame:
    """One row per declared node with its labels and taints."""
    return clusters.select("cluster_id", F.explode("nodes").alias("n")).select(
        "cluster_id", "n.node_id", "n.node_name", "n.role", "n.cpu_m", "n.mem_mi",
        F.coalesce("n.labels", F.create_map().cast("map<string,string>")).alias("labels"),
        F.coalesce("n.taints", F.array().cast(
            "array<struct<key:string,value:string,effect:string>>")).alias("taints"))


def _entries(labels: str) -> Column:
    """A map column as a sorted array of entries, which can be grouped and joined on."""
    return F.array_sort(F.map_entries(labels))


def audit_placement(pods: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pods placed against their node selector or on an untolerated NoSchedule
    taint, and pods whose selector no node of their cluster satisfies.

    Each distinct selector of a cluster is tested once, against the distinct
    label sets of its nodes, so a label that all nodes carry multiplies no rows.
    """
    n = nodes(clusters)
    p = pods.select("pod_id", "cluster_id", "node_id", "node_selector",
                    F.coalesce("tolerations", F.array().cast(
                        "array<struct<key:string,operator:string,value:string,effect:string>>"))
                    .alias("tolerations"))
    known_nodes = n.select("node_id")
    p = p.join(known_nodes.withColumn("_known", F.lit(True)), "node_id", "left").filter(
        F.col("node_id").isNull() | F.col("_known").isNotNull()).drop("_known")
    has_sel = F.coalesce(F.size("node_selector") > 0, F.lit(False))
    placed = p.filter(F.col("node_id").isNotNull()).join(
        n.select("node_id", "labels", "taints"), "node_id")
    mismatch = placed.filter(has_sel & ~F.forall(
        F.map_entries("node_selector"),
        lambda e: F.coalesce(F.col("labels")[e["key"]] == e["value"], F.lit(False))))

    def tolerated(taint: Column) -> Column:
        return F.exists("tolerations", lambda t: (
            (t["key"] == taint["key"])
            & ((t["operator"] == "Exists") | (t["value"] == taint["value"]))
            & (t["effect"].isNull() | (t["effect"] == "NoSchedule"))))

    untolerated = placed.filter(F.exists(
        "taints", lambda x: (x["effect"] == "NoSchedule") & ~F.coalesce(tolerated(x), F.lit(False))))
    selecting = p.filter(has_sel).withColumn("selector", _entries("node_selector"))
    sel = (selecting.select("cluster_id", "selector").distinct()
           .select("*", F.explode("selector").alias("entry")))
    node_labels = (n.select("cluster_id", _entries("labels").alias("label_set")).distinct()
                   .select("*", F.explode("label_set").alias("entry"))
                   .select("cluster_id", "label_set", "entry.key", "entry.value"))
    sat = (sel.select("cluster_id", "selector", "entry.key", "entry.value")
           .join(node_labels, ["cluster_id", "key", "value"])
           .groupBy("cluster_id", "selector", "label_set").agg(F.count(F.lit(1)).alias("hit"))
           .filter(F.col("hit") == F.size("selector")).select("cluster_id", "selector").distinct())
    unsat = selecting.join(sat, ["cluster_id", "selector"], "left_anti")

    def rows(df: DataFrame, finding: str) -> DataFrame:
        return df.select("pod_id", "cluster_id", "node_id", F.lit(finding).alias("finding"))

    return (rows(mismatch, "selector_mismatch").unionByName(rows(untolerated, "untolerated_taint"))
            .unionByName(rows(unsat, "unsatisfiable_selector")))


def latest_live_services(resource_states: DataFrame) -> DataFrame:
    s = resource_states.filter((F.col("side") == "live") & (F.col("kind") == "Service"))
    s = s.withColumn("namespace", F.lower(F.trim("namespace")))
    s = first_per_key(s, ["cluster_id", "namespace", "name"],
                      [F.col("snapshot_ts").desc(), F.col("state_id").desc()])
    return s.select("cluster_id", "namespace", F.col("name").alias("service"),
                    F.from_json("spec", "selector map<string,string>, targetPort bigint").alias("sp"))


def match_services(resource_states: DataFrame, pods: DataFrame) -> DataFrame:
    """Per live service: selector size, pods in its namespace carrying every
    selector label, and how many of them expose the target port.

    Pods are first counted by namespace, label set and ports. Selector entries
    then meet the entries of these few sets, not of every pod; a set matches
    when it hits every entry.
    """
    svc = latest_live_services(resource_states).select(
        "cluster_id", "namespace", "service",
        F.coalesce("sp.selector", F.create_map().cast("map<string,string>")).alias("selector"),
        F.col("sp.targetPort").alias("target_port"))
    svc = svc.withColumn("selector_size", F.size("selector").cast("int"))
    entries = svc.filter(F.col("selector_size") > 0).select(
        "cluster_id", "namespace", "service", "selector_size", "target_port",
        F.explode("selector").alias("key", "value"))
    alike = (pods.groupBy("cluster_id", "namespace", _entries("labels").alias("label_set"), "ports")
             .agg(F.count("pod_id").alias("pods")))
    labels = (alike.select("*", F.explode("label_set").alias("entry"))
              .select("cluster_id", "namespace", "label_set", "ports", "pods", "entry.key", "entry.value"))
    hits = (entries.join(labels, ["cluster_id", "namespace", "key", "value"])
            .groupBy("cluster_id", "namespace", "service", "label_set", "ports")
            .agg(F.count(F.lit(1)).alias("hit"), F.max("selector_size").alias("need"),
                 F.max("pods").alias("pods"), F.max("target_port").alias("target_port"))
            .filter(F.col("hit") == F.col("need")))
    exposes = F.array_contains("ports", F.col("target_port"))
    counts = hits.groupBy("cluster_id", "namespace", "service").agg(
        F.sum("pods").alias("matched_pods"),
        F.sum(F.when(exposes, F.col("pods")).otherwise(0)).alias("exposing_pods"))
    out = svc.join(counts, ["cluster_id", "namespace", "service"], "left")
    return out.select("cluster_id", "namespace", "service", "selector_size", "target_port",
                      F.coalesce("matched_pods", F.lit(0)).alias("matched_pods"),
                      F.coalesce("exposing_pods", F.lit(0)).alias("exposing_pods"))
