"""Chart values and Git manifests: flattened leaves, changes between
observations, secrets to mask, and the declared resource footprint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dedup import app_key, first_per_key
from fleetlens.functions.quantity import cpu_millicores, memory_bytes
from fleetlens.operators.config import current_applications
from fleetlens.session import ship_package
from fleetlens.sources.yaml_docs import flatten_batches, manifest_batches

LEAF_SCHEMA = ("cluster_id bigint, app string, observed_at timestamp, path string, "
               "value string, error string")
MANIFEST_SCHEMA = ("file_id bigint, doc_index int, kind string, namespace string, name string, "
                   "body string, ok boolean, error string")
# A leaf is secret when a path segment, lower-cased without - and _, contains one of these.
SECRET_WORDS = ["password", "secret", "salt", "token", "encryptionkey"]
MASK = "***"


def flatten_values(applications: DataFrame) -> DataFrame:
    """One row per scalar leaf of each application's chart values, keyed by a
    JSON pointer; a document that does not parse gives one error row."""
    return _flatten(_value_docs(applications).distinct())


def _value_docs(applications: DataFrame) -> DataFrame:
    return (applications.filter(F.col("helm_values").isNotNull())
            .select("cluster_id", app_key("name").alias("app"), "observed_at", "helm_values"))


def _flatten(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    keys = ["cluster_id", "app", "observed_at"]
    return docs.mapInPandas(lambda it: flatten_batches(it, "helm_values", keys), LEAF_SCHEMA)


def _segments(path: Column) -> Column:
    parts = F.slice(F.split(path, "/"), 2, 1 << 20)
    return F.transform(parts, lambda s: F.replace(F.replace(s, F.lit("~1"), F.lit("/")),
                                                  F.lit("~0"), F.lit("~")))


def secret_leaf(path: Column) -> Column:
    """A path segment names a password, secret, salt, token or encryption key."""
    pattern = "|".join(SECRET_WORDS)
    return F.exists(_segments(path), lambda s: F.lower(F.regexp_replace(s, "[-_]", "")).rlike(pattern))


def redact_secrets(applications: DataFrame) -> DataFrame:
    """Leaves that must be masked, by path; their values never leave here."""
    leaves = flatten_values(applications).filter(F.col("path").isNotNull())
    return (leaves.filter(secret_leaf(F.col("path")))
            .select("cluster_id", "app", "observed_at", "path", F.lit("name_match").alias("reason"))
            .distinct())


def mask_values(leaves: DataFrame) -> DataFrame:
    """Leaves with secret values replaced by a fixed mask: those whose path
    names a secret, and those flagged in a ``sensitive`` column when the
    leaves carry one. Masking twice is a no-op."""
    secret = F.col("path").isNotNull() & secret_leaf(F.col("path"))
    if "sensitive" in leaves.columns:
        secret = secret | F.coalesce(F.col("sensitive"), F.lit(False))
    return leaves.withColumn("value", F.when(secret, F.lit(MASK)).otherwise(F.col("value")))


def diff_values(applications: DataFrame) -> DataFrame:
    """Leaves added, removed or changed between consecutive observations of
    each application's chart values."""
    docs = first_per_key(_value_docs(applications), ["cluster_id", "app", "observed_at"],
                         [F.col("helm_values").asc()])
    w = Window.partitionBy("cluster_id", "app").orderBy("observed_at")
    obs = docs.withColumn("idx", F.row_number().over(w))
    leaves = _flatten(docs).filter(F.col("path").isNotNull())
    idx = obs.select("cluster_id", "app", "observed_at", "idx")
    cur = (leaves.join(idx, ["cluster_id", "app", "observed_at"])
           .select("cluster_id", "app", "idx", "path", F.col("value").alias("new_value"),
                   F.lit(True).alias("_new")))
    prev = cur.select("cluster_id", "app", (F.col("idx") + 1).alias("idx"), "path",
                      F.col("new_value").alias("old_value"), F.lit(True).alias("_old"))
    j = cur.join(prev, ["cluster_id", "app", "idx", "path"], "full_outer")
    j = j.join(idx.filter(F.col("idx") > 1), ["cluster_id", "app", "idx"])
    new, old = F.coalesce("_new", F.lit(False)), F.coalesce("_old", F.lit(False))
    change = (F.when(new & ~old, "added").when(~new & old, "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    out = j.select("cluster_id", "app", "observed_at", "path", change.alias("change"),
                   "old_value", "new_value")
    return out.filter(F.col("change").isNotNull())


def diff_leaves(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Leaves added (only in ``right``), removed (only in ``left``) or changed
    between two value sets with columns ``keys`` + path, value: for example
    documented chart values against deployed ones. Equal leaves give no row."""
    lt = left.select(*keys, "path", F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    rt = right.select(*keys, "path", F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    j = lt.join(rt, [*keys, "path"], "full_outer")
    new, old = F.coalesce("_new", F.lit(False)), F.coalesce("_old", F.lit(False))
    change = (F.when(new & ~old, "added").when(~new & old, "removed")
              .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed"))
    return (j.select(*keys, "path", change.alias("change"), "old_value", "new_value")
            .filter(F.col("change").isNotNull()))


def documented_values_drift(applications: DataFrame) -> DataFrame:
    """Leaves in which an application's current chart values and the documented
    values of its chart disagree: ``undocumented``, ``not_deployed`` or
    ``different``. Secret leaves are listed without their values.

    A chart's documented values are those of its first valid record. Each distinct
    values text is parsed once.
    """
    ship_package(applications.sparkSession)
    has_values = (F.col("helm_chart") != "") & F.col("helm_values").isNotNull()
    texts = applications.filter(has_values).select("helm_values").distinct().select(
        F.sha2("helm_values", 256).alias("text"), "helm_values")
    leaves = texts.mapInPandas(lambda it: flatten_batches(it, "helm_values", ["text"]),
                               "text string, path string, value string, error string")
    bad = leaves.filter("error is not null").select("text")
    leaves = leaves.filter("error is null").drop("error")

    def valid(records: DataFrame) -> DataFrame:
        return (records.filter(has_values).withColumn("text", F.sha2("helm_values", 256))
                .join(bad, "text", "left_anti"))

    documented = first_per_key(valid(applications), ["helm_chart"],
                               [F.col(c).asc() for c in ("observed_at", "cluster_id", "helm_values")])
    documented = documented.select("helm_chart", "text").join(leaves, "text").drop("text")
    current = valid(current_applications(applications)).select("cluster_id", "app", "helm_chart", "text")
    keys = ["cluster_id", "app", "helm_chart"]
    found = diff_leaves(current.drop("text").join(documented, "helm_chart"),
                        current.join(leaves, "text").drop("text"), keys)
    names = F.create_map(*map(F.lit, ("added", "undocumented", "removed", "not_deployed",
                                      "changed", "different")))
    shown = ~secret_leaf(F.col("path"))
    return found.select("cluster_id", "app", "path", F.col("helm_chart").alias("chart"),
                        names[F.col("change")].alias("finding"),
                        F.when(shown, F.col("old_value")).alias("documented"),
                        F.when(shown, F.col("new_value")).alias("deployed"))


def manifest_documents(manifest_files: DataFrame) -> DataFrame:
    """One row per non-blank document of every manifest file; malformed and
    kind-less documents are kept as rows with ok false and an error."""
    ship_package(manifest_files.sparkSession)
    return manifest_files.select("file_id", "content").mapInPandas(manifest_batches, MANIFEST_SCHEMA)


_DEPLOYMENT = ("spec struct<replicas: bigint, template: struct<spec: struct<containers: "
               "array<struct<name: string, resources: struct<requests: map<string,string>, "
               "limits: map<string,string>>>>>>>")


def resource_footprint(manifest_files: DataFrame) -> DataFrame:
    """Requests and limits × replicas of the newest Git version of every
    Deployment, by repository, namespace and application, with subtotals."""
    docs = manifest_documents(manifest_files).filter(F.col("ok") & (F.col("kind") == "Deployment"))
    files = manifest_files.select("file_id", "repo", "revision")
    d = docs.join(files, "file_id")
    d = first_per_key(d, ["repo", "namespace", "name"],
                      [F.col("revision").desc(), F.col("file_id").desc(), F.col("doc_index").desc()])
    d = d.withColumn("b", F.from_json("body", _DEPLOYMENT))
    c = d.select("repo", "namespace", F.col("name").alias("app"),
                 F.coalesce("b.spec.replicas", F.lit(1)).alias("replicas"),
                 F.explode_outer("b.spec.template.spec.containers").alias("c"))
    r, lim = F.col("c.resources.requests"), F.col("c.resources.limits")

    def total(expr: Column) -> Column:
        return F.coalesce(expr, F.lit(0))

    per = c.groupBy("repo", "namespace", "app", "replicas").agg(
        F.sum(total(cpu_millicores(r["cpu"]))).alias("rc"),
        F.sum(total(memory_bytes(r["memory"]))).alias("rm"),
        F.sum(total(cpu_millicores(lim["cpu"]))).alias("lc"),
        F.sum(total(memory_bytes(lim["memory"]))).alias("lm"))
    per = per.select("repo", "namespace", "app", *[(F.col(x) * F.col("replicas")).alias(x)
                                                   for x in ("rc", "rm", "lc", "lm")])
    g = per.groupingSets([["repo", "namespace", "app"], ["repo", "namespace"], ["repo"], []],
                         "repo", "namespace", "app").agg(
        *[F.sum(x).alias(x) for x in ("rc", "rm", "lc", "lm")], F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "app").when(F.col("gid") == 1, "namespace")
             .when(F.col("gid") == 3, "repo").otherwise("total"))
    return g.select(level.alias("level"), "repo", "namespace", "app",
                    F.col("rc").alias("req_cpu_m"), F.col("rm").alias("req_mem_bytes"),
                    F.col("lc").alias("lim_cpu_m"), F.col("lm").alias("lim_mem_bytes"))


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Documents of every YAML file under ``path`` (for example a Git
    checkout), one row per non-blank document, keyed by the file's path.

    Files are read whole (``wholetext``), one row per file, and split and
    parsed inside tasks exactly as ``manifest_documents`` does.
    """
    files = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
    keyed = files.withColumn("file_id", F.xxhash64("path"))
    docs = manifest_documents(keyed.select("file_id", "content"))
    return docs.join(keyed.select("file_id", "path"), "file_id").drop("file_id")
