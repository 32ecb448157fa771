"""Reliability reports: probe outages and slow starts, their effect on LLM
calls, GitOps retries and drift episodes, current sync state, queue
scale-to-zero behaviour and endpoints printed in container logs.

Ordered logic (gaps and islands, previous and next row) runs in windows
partitioned by one probe series, sync operation, application or queue; each
of those is bounded by an object's lifetime, not by the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.asof import asof_join
from fleetlens.functions.dedup import app_key, earliest_copy, first_per_key, top_per_key
from fleetlens.functions.windows import trailing_distinct
from fleetlens.operators.calls import deployments, error_bursts

SERIES = ["pod_id", "started_at", "probe"]


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def probe_outages(probes: DataFrame, threshold: int = 3) -> DataFrame:
    """Maximal runs of at least ``threshold`` consecutive failed readiness or
    liveness probes: first failure, the failure that trips the alarm, the next
    ok probe (NULL while open) and the run length."""
    return _outages(probes, threshold).select(*SERIES, "start_ts", "tripped_at", "recovered_at", "failures")


def _outages(probes: DataFrame, threshold: int = 3) -> DataFrame:
    """:func:`probe_outages` with the last failure and the cluster of the first."""
    p = earliest_copy(probes.select("probe_id", "ingested_at", "ts", "pod_id", "started_at",
                                    "probe", "ok", "cluster_id")
                      .filter(F.col("probe").isin("readiness", "liveness")), "probe_id")
    w = Window.partitionBy(*SERIES).orderBy("ts", "probe_id")
    p = p.withColumn("run", F.sum(F.col("ok").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    fails = p.filter(~F.col("ok"))
    wr = Window.partitionBy(*SERIES, "run").orderBy("ts", "probe_id")
    fails = fails.withColumn("n", F.row_number().over(wr))
    runs = fails.groupBy(*SERIES, "run").agg(
        F.count(F.lit(1)).alias("failures"), F.min("ts").alias("start_ts"), F.max("ts").alias("last_failure"),
        F.min_by("cluster_id", "n").alias("cluster_id"),
        F.min(F.when(F.col("n") == threshold, F.col("ts"))).alias("tripped_at"))
    runs = runs.filter(F.col("failures") >= threshold)
    # the ok probe that ends run r is the one that raises the running count to r + 1
    oks = p.filter(F.col("ok")).select(*SERIES, (F.col("run") - 1).alias("run"),
                                       F.col("ts").alias("recovered_at"))
    return runs.join(oks, [*SERIES, "run"], "left")


def startup_latency(probes: DataFrame, delay_s: int = 30, period_s: int = 10,
                    threshold: int = 30) -> DataFrame:
    """Per pod start: seconds to the first successful startup probe, and
    whether that exceeds delay + period × threshold (NULL counts as late)."""
    budget = delay_s + period_s * threshold
    p = earliest_copy(probes.select("probe_id", "ingested_at", "ts", "pod_id", "started_at",
                                    "probe", "ok"), "probe_id")
    first_ok = F.min(F.when((F.col("probe") == "startup") & F.col("ok"), F.col("ts")))
    g = p.groupBy("pod_id", "started_at").agg(first_ok.alias("ready_at"))
    secs = _seconds_between(F.col("ready_at"), F.col("started_at"))
    return g.select("pod_id", "started_at", secs.alias("seconds_to_ready"),
                    F.coalesce(secs > budget, F.lit(True)).alias("late"))


def outage_call_impact(probes: DataFrame, calls: DataFrame, threshold: int = 3) -> DataFrame:
    """Per probe outage: calls served by that pod from the first failure to
    recovery (no end while open), and how many failed.

    Outages are few, so each is listed once per UTC day it spans (an open one
    up to the pod's last call) and calls meet them on (pod, day) plus the time
    bounds; a call is only compared with the outages of its own pod and day.
    """
    out = probe_outages(probes, threshold)
    c = earliest_copy(calls.select("call_id", "ingested_at", "ts", "pod_id", "status"),
                      "call_id")
    c = c.select("pod_id", "ts", (F.lower(F.trim("status")) != "ok").alias("failed"))
    last_call = c.groupBy("pod_id").agg(F.max("ts").alias("last_ts"))
    spans = (out.join(last_call, "pod_id", "left")
             .withColumn("_end_day", F.to_date(F.coalesce("recovered_at", "last_ts")))
             .withColumn("day", F.explode(F.sequence(
                 F.to_date("start_ts"), F.greatest(F.to_date("start_ts"), F.col("_end_day"))))))
    # derived side: adaptive execution broadcasts it once measured as small
    spans = (spans.select(*SERIES, "start_ts", "recovered_at", "day")
             .withColumnRenamed("pod_id", "_pod").withColumnRenamed("day", "_day"))
    cd = c.withColumn("day", F.to_date("ts"))
    hit = cd.join(spans, (cd["pod_id"] == spans["_pod"]) & (cd["day"] == spans["_day"])
                  & (cd["ts"] >= spans["start_ts"])
                  & (spans["recovered_at"].isNull() | (cd["ts"] <= spans["recovered_at"])))
    counts = hit.groupBy("_pod", "started_at", "probe", "start_ts").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failed_calls"))
    counts = counts.withColumnRenamed("_pod", "pod_id")
    res = out.join(counts, [*SERIES, "start_ts"], "left")
    return res.select(*SERIES, "start_ts", "recovered_at",
                      F.coalesce("calls", F.lit(0)).alias("calls"),
                      F.coalesce("failed_calls", F.lit(0)).alias("failed_calls"))


def outage_root_causes(probes: DataFrame, pods: DataFrame, sync_log: DataFrame,
                       usage: DataFrame, threshold: int = 3, lead_up_h: int = 24) -> DataFrame:
    """Per probe outage, what in the ``lead_up_h`` hours before it may explain it: the last
    deployment of the pod's application, how many other pods of its node had an outage
    too, and whether the pod was at its CPU or memory limit.

    Each outage looks up the one latest deployment and limit sample before it, and neighbours
    are counted by a running sum, so a node or pod with many outages makes no pairs. Only
    samples at a limit, of pods with an outage, leave the usage scan's tasks.
    """
    span_us = lead_up_h * 3600 * 1_000_000
    recent = lambda ts: F.unix_micros(ts) >= F.unix_micros("start_ts") - span_us
    out = (probe_outages(probes, threshold).select(*SERIES, "start_ts")
           .join(pods.select("pod_id", "cluster_id", "app", "node_id"), "pod_id", "left"))

    placed = trailing_distinct(out.filter(F.col("node_id").isNotNull()), ["node_id"], "start_ts",
                               "pod_id", span_us, "_pods")
    out = (placed.withColumn("node_pods_down", F.col("_pods") - 1).drop("_pods")
           .unionByName(out.filter(F.col("node_id").isNull()).withColumn("node_pods_down", F.lit(0))))

    out = asof_join(out, deployments(sync_log), ["cluster_id", "app"], "start_ts", "ts", "event_id",
                    ["revision", "deployed_at"])
    fresh = recent(F.col("deployed_at"))

    limits = usage.filter((F.col("cpu_m") >= F.col("lim_cpu_m")) | (F.col("mem_mi") >= F.col("lim_mem_mi")))
    limits = (limits.select("pod_id", F.col("ts").alias("limit_ts"), "sample_id")
              .join(out.select("pod_id").distinct(), "pod_id", "left_semi"))
    out = asof_join(out, limits, ["pod_id"], "start_ts", "limit_ts", "sample_id", ["limit_ts"])
    return out.select(*SERIES, "start_ts", "cluster_id", "app", "node_id",
                      F.when(fresh, F.col("revision")).alias("deployed_revision"),
                      F.when(fresh, F.col("deployed_at")).alias("deployed_at"),
                      F.col("node_pods_down").cast("bigint").alias("node_pods_down"),
                      F.coalesce(recent(F.col("limit_ts")), F.lit(False)).alias("at_limit"))


def audit_retries(sync_log: DataFrame, limit: int = 5, base_s: int = 30, factor: int = 2,
                  cap_s: int = 120) -> DataFrame:
    """Sync retries that came before their backoff was due, or beyond the limit.

    Retry i of an operation is due min(base_s × factor^(i−1), cap_s) seconds
    after the previous attempt.
    """
    a = sync_log.filter(F.col("op_id").isNotNull()).select("op_id", "attempt", "ts", "event_id")
    w = Window.partitionBy("op_id").orderBy(F.col("attempt").asc_nulls_last(), "ts", "event_id")
    a = a.select("op_id", "ts", (F.row_number().over(w) - 1).alias("retry"),
                 F.lag("ts").over(w).alias("prev_ts"))
    r = a.filter(F.col("retry") >= 1)
    due = F.least(F.lit(base_s) * F.pow(F.lit(factor), F.col("retry") - 1), F.lit(cap_s))
    r = r.select("op_id", F.col("retry").cast("int").alias("retry"),
                 _seconds_between(F.col("ts"), F.col("prev_ts")).alias("gap_s"),
                 due.cast("bigint").alias("due_s"))
    r = r.withColumn("early", F.col("gap_s") < F.col("due_s")).withColumn(
        "over_limit", F.col("retry") > limit)
    return r.filter(F.col("early") | F.col("over_limit"))


def scale_to_zero_report(queue_samples: DataFrame, queue_length: int = 5) -> DataFrame:
    """Per queue, from samples that each hold until the next: replica-seconds
    on an empty queue, backlog-seconds with no replica, seconds with more
    backlog than replicas × ``queue_length``, and wake-ups from zero.

    Samples are ordered within (queue, UTC day), so a busy queue is spread
    over its days; each day's first and last sample are then linked to the
    neighbouring days through a table of two rows per queue and day.
    """
    queue = ["cluster_id", "queue_name"]
    q = (queue_samples.filter(F.col("depth").isNotNull())
         .select(*queue, "ts", "sample_id", "depth", "replicas")
         .withColumn("day", F.to_date("ts")))
    w = Window.partitionBy(*queue, "day").orderBy("ts", "sample_id")
    q = (q.withColumn("next_ts", F.lead("ts").over(w))
         .withColumn("prev_replicas", F.lag("replicas").over(w))
         .withColumn("_first", F.row_number().over(w) == 1))
    ends = q.filter(F.col("_first") | F.col("next_ts").isNull())
    edge = ends.groupBy(*queue, "day").agg(
        F.min("ts").alias("first_ts"),
        F.max_by("replicas", F.struct("ts", "sample_id")).alias("last_replicas"))
    wd = Window.partitionBy(*queue).orderBy("day")
    edge = edge.select(*queue, "day",
                       F.lead("first_ts").over(wd).alias("next_day_ts"),
                       F.lag("last_replicas").over(wd).alias("prev_day_replicas"))
    q = q.join(edge, [*queue, "day"], "left")
    nxt = F.coalesce("next_ts", "next_day_ts")
    prev = F.when(F.col("_first"), F.col("prev_day_replicas")).otherwise(F.col("prev_replicas"))
    q = q.select(*queue, "depth", "replicas",
                 F.coalesce(_seconds_between(nxt, F.col("ts")), F.lit(0.0)).alias("hold"),
                 prev.alias("prev"))
    d, r, h = F.col("depth"), F.col("replicas"), F.col("hold")
    return q.groupBy(*queue).agg(
        F.coalesce(F.sum(F.when(d == 0, h * r)), F.lit(0.0)).alias("idle_replica_s"),
        F.coalesce(F.sum(F.when((d > 0) & (r == 0), h)), F.lit(0.0)).alias("backlog_no_replica_s"),
        F.coalesce(F.sum(F.when(d > r * queue_length, h)), F.lit(0.0)).alias("overloaded_s"),
        F.count_if((r > 0) & (F.col("prev") == 0)).alias("wakeups"))


def drift_episodes(sync_log: DataFrame) -> DataFrame:
    """Out-of-sync episodes per application: from the OutOfSync row that opens
    one to the next Synced row (NULL while open), with the time to heal.
    Unknown rows change nothing."""
    s = sync_log.filter(F.col("sync_status").isin("Synced", "OutOfSync")).select(
        "cluster_id", "app", "ts", "event_id", "sync_status")
    w = Window.partitionBy("cluster_id", "app").orderBy("ts", "event_id")
    changes = (s.withColumn("prev", F.lag("sync_status").over(w))
               .filter(~F.col("sync_status").eqNullSafe(F.col("prev"))))
    starts = (changes.withColumn("healed_at", F.lead("ts").over(w))
              .filter(F.col("sync_status") == "OutOfSync"))
    return starts.select("cluster_id", "app", F.col("ts").alias("started_at"), "healed_at",
                         _seconds_between(F.col("healed_at"), F.col("ts")).alias("heal_s"))


def latest_state(sync_log: DataFrame, k: int = 1) -> DataFrame:
    """The newest ``k`` sync observations per application."""
    r = top_per_key(sync_log.select("cluster_id", "app", "ts", "event_id", "sync_status",
                                    "health", "revision"),
                    ["cluster_id", "app"], [F.col("ts").desc(), F.col("event_id").desc()],
                    k, "rank")
    return r.select("cluster_id", "app", F.col("rank").cast("int"), "ts", "sync_status",
                    "health", "revision")


def project_status(applications: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Per (cluster_id, project): sorted application names and how many are
    synced, out of sync, unknown or never reported."""
    apps = (applications.select("cluster_id", app_key("name").alias("app"), "project",
                                "observed_at")
            .groupBy("cluster_id", "app")
            .agg(F.max_by("project", F.struct("observed_at", "project")).alias("project")))
    status = first_per_key(sync_log.select("cluster_id", "app", "ts", "event_id", "sync_status"),
                           ["cluster_id", "app"], [F.col("ts").desc(), F.col("event_id").desc()])
    j = apps.join(status.select("cluster_id", "app", "sync_status"), ["cluster_id", "app"], "left")
    st = F.col("sync_status")
    return j.groupBy("cluster_id", "project").agg(
        F.sort_array(F.collect_set("app")).alias("apps"),
        F.count_if(st == "Synced").alias("synced"),
        F.count_if(st == "OutOfSync").alias("out_of_sync"),
        F.count_if(st == "Unknown").alias("unknown"),
        F.count_if(st.isNull()).alias("unreported"))


URL_PATTERN = r"https?://\S+"


def extract_endpoints(logs: DataFrame, pattern: str = URL_PATTERN) -> DataFrame:
    """First and last URL printed by each container and how many it printed.

    Matches are ordered by (ts, log_id, position in line); first and last are
    kept with min_by/max_by, which merge map-side.
    """
    m = (logs.filter(F.col("line").isNotNull())
         .select("cluster_id", "pod_id", "container", "ts", "log_id",
                 F.posexplode(F.regexp_extract_all("line", F.lit(pattern), 0)).alias("pos", "url")))
    order = F.struct("ts", "log_id", "pos")
    return m.groupBy("cluster_id", "pod_id", "container").agg(
        F.min_by("url", order).alias("first_url"), F.max_by("url", order).alias("last_url"),
        F.count(F.lit(1)).alias("urls"))


def sync_lead_time(sync_log: DataFrame) -> DataFrame:
    """Per (cluster_id, app, revision): when the revision was first seen in
    the sync log, when a sync of it first succeeded, the seconds between
    (NULL if it never succeeded) and how many sync attempts it took."""
    s = sync_log.select("cluster_id", "app", "revision", "ts", "phase", "op_id")
    g = s.groupBy("cluster_id", "app", "revision").agg(
        F.min("ts").alias("first_seen"),
        F.min(F.when(F.col("phase") == "Succeeded", F.col("ts"))).alias("deployed_at"),
        F.count("op_id").alias("attempts"))
    return g.withColumn("lead_s", _seconds_between(F.col("deployed_at"), F.col("first_seen")))


def log_patterns(logs: DataFrame) -> DataFrame:
    """Container log lines that differ only in ids and numbers, counted together.

    A pattern is the first line of a message in which every run of ASCII letters and digits
    with a digit in it is a single ``#``; the pattern of a pattern is itself. Rows are summed up
    per pod first, so a message that all pods repeat is counted from few rows.
    """
    first_line = F.regexp_extract("line", r"^[^\n\r]*", 0)
    pattern = F.regexp_replace(first_line, r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    by_pod = (logs.filter(F.col("line").isNotNull())
              .groupBy("container", "stream", pattern.alias("pattern"), "pod_id", "cluster_id").agg(
        F.count("*").alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return by_pod.groupBy("container", "stream", "pattern").agg(
        F.sum("lines").alias("lines"), F.count_distinct("pod_id").alias("pods"),
        F.count_distinct("cluster_id").alias("clusters"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))


#: Kinds of alerts, in the order that decides which came first at the same time.
ALERTS = ("outage", "error_burst", "failed_sync")


def fleet_alerts(probes: DataFrame, calls: DataFrame, sync_log: DataFrame, pods: DataFrame) -> DataFrame:
    """Probe outages, error bursts and failed syncs as ``cluster_id``, ``app``, ``kind`` (its
    place in ``ALERTS``), ``start`` and ``end``."""
    outages = _outages(probes).join(pods.select("pod_id", "app"), "pod_id", "left").select(
        "cluster_id", "app", F.lit(0).alias("kind"), F.col("start_ts").alias("start"),
        F.coalesce("recovered_at", "last_failure").alias("end"))
    moment = lambda df, kind: df.select("cluster_id", "app", F.lit(kind).alias("kind"),
                                        F.col("ts").alias("start"), F.col("ts").alias("end"))
    return (outages.unionByName(moment(error_bursts(calls), 1))
            .unionByName(moment(sync_log.filter(F.col("phase").isin("Failed", "Error")), 2)))


def incident_timeline(alerts: DataFrame, gap_s: int = 300) -> DataFrame:
    """Incidents of each cluster: :func:`fleet_alerts` that overlap, or follow each other within
    ``gap_s`` seconds, directly or through others.

    Alerts that start in the same span of ``gap_s`` always belong together. They are summed up
    first, so a cluster with very many alerts orders a few rows per hour, not all of them.
    """
    span = F.floor(F.unix_micros("start") / F.lit(gap_s * 1_000_000))
    spans = alerts.groupBy("cluster_id", span.alias("span")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "kind")).alias("first"),
        *(F.count_if(F.col("kind") == i).alias(f"{kind}s") for i, kind in enumerate(ALERTS)),
        F.collect_set("app").alias("apps"))
    cluster = Window.partitionBy("cluster_id").orderBy("span")
    until = F.max(F.unix_micros("end")).over(cluster.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("start") > until + gap_s * 1_000_000, F.lit(True)).cast("int")
    grouped = spans.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(cluster))
    kinds = F.array(*map(F.lit, ALERTS))
    return grouped.groupBy("cluster_id", "incident").agg(
        F.min("start").alias("started_at"), F.max("end").alias("ended_at"),
        F.get(kinds, F.min("first")["kind"]).alias("first_kind"),
        *(F.sum(f"{kind}s").alias(f"{kind}s") for kind in ALERTS),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("apps")))).alias("apps")).drop("incident")
