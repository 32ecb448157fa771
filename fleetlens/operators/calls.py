"""LLM call analytics: pricing, daily statistics, canary checks, agent runs,
error bursts, revision attribution and a latency model.

Calls keep one copy per ``call_id`` (the earliest ingested). Model and status
are compared trimmed and lower-cased; a call fails unless its status is ok.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.asof import asof_join
from fleetlens.functions.dedup import earliest_copy, top_per_key
from fleetlens.functions.pricing import is_priced, normalized_calls
from fleetlens.functions.windows import trailing_window
from fleetlens.operators.usage import percentile_disc, time_bucket


def distinct_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """One normalised, priced row per call_id with the named columns."""
    cols = list(dict.fromkeys(["call_id", "ingested_at", "model", "status",
                               "prompt_tokens", "completion_tokens", *columns]))
    return normalized_calls(earliest_copy(calls.select(*cols), "call_id"))


def llm_call_cost(calls: DataFrame) -> DataFrame:
    """Cost of every call; an unpriced model has NULL cost and ``priced`` false."""
    c = distinct_calls(calls)
    return c.select("call_id", "model", "prompt_tokens", "completion_tokens", "cost",
                    is_priced(F.col("model")).alias("priced"))


def llm_call_stats(calls: DataFrame, every: str | None = None) -> DataFrame:
    """Per (model, day): calls, failures, tokens, cost and latency percentiles.
    ``every`` switches the day to tumbling buckets of that width."""
    c = distinct_calls(calls, "ts", "latency_ms")
    return c.groupBy("model", time_bucket(every)).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum("cost").alias("cost"),
        percentile_disc("latency_ms", 0.5).alias("p50_ms"),
        percentile_disc("latency_ms", 0.95).alias("p95_ms"),
        percentile_disc("latency_ms", 0.99).alias("p99_ms"))


def approx_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per (model, day), with exact n.

    Each group keeps a bounded quantile summary whose rank error is at most
    n / accuracy, merged map-side.
    """
    c = distinct_calls(calls, "ts", "latency_ms").filter(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)),
                            accuracy)
    out = c.groupBy("model", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("model", "day", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(["p50_ms", "p95_ms",
                                                                    "p99_ms"])])


def compare_canary(calls: DataFrame, min_calls: int = 30, max_error_delta: float = 0.02,
                   max_p95_ratio: float = 1.2) -> DataFrame:
    """Canary against stable per (cluster_id, app): insufficient, fail or pass.

    One aggregation computes both tracks side by side, so there is a single
    shuffle on the application key and partial aggregates before it.
    """
    c = (distinct_calls(calls, "cluster_id", "app", "track", "latency_ms")
         .filter(F.col("track").isin("canary", "stable")))
    aggs = []
    for t in ("canary", "stable"):
        on = F.col("track") == t
        aggs += [F.count_if(on).alias(f"{t}_calls"),
                 F.count_if(on & F.col("failed")).alias(f"{t}_failures"),
                 F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY "
                        f"CASE WHEN track = '{t}' THEN latency_ms END)").cast("bigint")
                 .alias(f"{t}_p95_ms")]
    g = c.groupBy("cluster_id", "app").agg(*aggs)
    rate = {t: F.try_divide(F.col(f"{t}_failures").cast("double"),
                            F.when(F.col(f"{t}_calls") > 0, F.col(f"{t}_calls")).cast("double"))
            for t in ("canary", "stable")}
    g = g.select("cluster_id", "app", "canary_calls", "stable_calls",
                 rate["canary"].alias("canary_error_rate"),
                 rate["stable"].alias("stable_error_rate"), "canary_p95_ms", "stable_p95_ms")
    too_few = (F.col("canary_calls") < min_calls) | (F.col("stable_calls") < min_calls)
    worse = (F.coalesce(F.col("canary_error_rate") - F.col("stable_error_rate") > max_error_delta,
                        F.lit(False))
             | F.coalesce(F.col("canary_p95_ms") > F.lit(max_p95_ratio) * F.col("stable_p95_ms"),
                          F.lit(False)))
    verdict = F.when(too_few, "insufficient").when(worse, "fail").otherwise("pass")
    return g.withColumn("verdict", verdict)


def agent_run_summary(calls: DataFrame) -> DataFrame:
    """Per agent run: ordered step trail, start, elapsed time, calls, tokens,
    cost, whether every call was priced, and the first failed step.

    A run's calls are its steps, so collecting them per run is bounded by
    the run's length, not by the data.
    """
    c = (distinct_calls(calls, "ts", "cluster_id", "app", "run_id", "step", "step_index")
         .filter(F.col("run_id").isNotNull()))
    order = F.struct(F.col("step_index").isNull().alias("unindexed"), "step_index", "ts", "call_id")
    tokens = F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0))
    g = c.groupBy("run_id").agg(
        F.max("cluster_id").alias("cluster_id"), F.max("app").alias("app"),
        F.sort_array(F.collect_list(F.struct(order.alias("o"), F.col("step").alias("s"))))
        .alias("trail"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("calls"), F.sum(tokens).alias("tokens"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("cost"),
        (F.count_if(F.col("cost").isNull()) == 0).alias("cost_complete"),
        F.min_by("step", F.when(F.col("failed"), order)).alias("first_failed_step"))
    elapsed = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000)
    return g.select("run_id", "cluster_id", "app",
                    F.transform("trail", lambda x: x["s"]).alias("steps"), "started_at",
                    elapsed.cast("bigint").alias("elapsed_ms"), "calls", "tokens", "cost",
                    "cost_complete", "first_failed_step")


def agent_flow_graph(calls: DataFrame) -> DataFrame:
    """Which step follows which in agent runs, per application: how often, how often after a
    failure, as a share of all ways to go on, and the median seconds in between.

    ``from_step`` is NULL at the start of a run and ``to_step`` at its end, so each application
    has as many starts as ends. A call without a step counts as the empty step.
    """
    c = distinct_calls(calls.filter(F.col("run_id").isNotNull()),
                       "ts", "cluster_id", "app", "run_id", "step", "step_index")
    run = Window.partitionBy("cluster_id", "app", "run_id").orderBy(
        F.col("step_index").asc_nulls_last(), "ts", "call_id")
    c = c.withColumn("step", F.coalesce("step", F.lit("")))
    c = c.select("app", "step", "failed", F.lag("step").over(run).alias("before"),
                 F.lead("step").over(run).alias("after"),
                 (F.unix_micros(F.lead("ts").over(run)) - F.unix_micros("ts")).alias("gap_us"))
    steps = F.array_compact(F.array(
        F.when(F.col("before").isNull(), F.struct(
            F.lit(None).cast("string").alias("from_step"), F.col("step").alias("to_step"),
            F.lit(False).alias("failed"), F.lit(None).cast("bigint").alias("gap_us"))),
        F.struct(F.col("step").alias("from_step"), F.col("after").alias("to_step"), "failed", "gap_us")))
    g = c.select("app", F.explode(steps).alias("t")).groupBy("app", "t.from_step", "t.to_step").agg(
        F.count("*").alias("transitions"), F.count_if("t.failed").alias("after_failure"),
        (percentile_disc("t.gap_us", 0.5) / 1e6).alias("median_gap_s"))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("app", "from_step"))
    return g.select("app", "from_step", "to_step", "transitions", "after_failure", share.alias("share"),
                    "median_gap_s")


def heavy_token_runs(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` agent runs with the most tokens (ties by run_id).

    The global order is a per-partition top-k merged once, never a full sort.
    """
    c = (distinct_calls(calls, "cluster_id", "app", "run_id")
         .filter(F.col("run_id").isNotNull()))
    tokens = F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0))
    per_key = c.groupBy("run_id", "cluster_id", "app").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(tokens).alias("tokens"))
    runs = per_key.groupBy("run_id").agg(F.max("cluster_id").alias("cluster_id"),
                                         F.max("app").alias("app"),
                                         F.sum("calls").alias("calls"), F.sum("tokens").alias("tokens"))
    top = runs.orderBy(F.col("tokens").desc(), F.col("run_id").asc()).limit(k)
    w = Window.orderBy(F.col("tokens").desc(), F.col("run_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "cluster_id",
                      "app", "calls", "tokens")


def error_bursts(calls: DataFrame, span_s: int = 3600, min_calls: int = 5,
                 max_rate: float = 0.5) -> DataFrame:
    """Calls at which the application's trailing failure rate over
    ``[ts - span_s, ts]`` exceeds ``max_rate`` with at least ``min_calls`` calls."""
    c = distinct_calls(calls, "cluster_id", "app", "ts").select(
        "call_id", "cluster_id", "app", "ts", "failed")
    w = trailing_window(c, ["cluster_id", "app"], "ts", span_s * 1_000_000, {
        "window_calls": F.lit(1),
        "window_failures": F.coalesce(F.col("failed"), F.lit(False)).cast("int"),
    })
    return (w.filter((F.col("window_calls") >= min_calls)
                     & (F.col("window_failures") > F.lit(max_rate) * F.col("window_calls")))
            .select("call_id", "cluster_id", "app", "ts", "window_calls", "window_failures"))


def deployments(sync_log: DataFrame) -> DataFrame:
    """Successful syncs: the revision of an application from that time on."""
    return (sync_log.filter(F.col("phase") == "Succeeded")
            .select("cluster_id", "app", "ts", "event_id", "revision",
                    F.col("ts").alias("deployed_at")))


def with_revision(calls: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Calls with the revision deployed for their application at call time."""
    return asof_join(calls, deployments(sync_log), ["cluster_id", "app"], "ts", "ts",
                     "event_id", ["revision", "deployed_at"])


def attach_revision(calls: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Each call with the latest revision of its application deployed at or
    before it, or NULL if none."""
    c = earliest_copy(calls.select("call_id", "ingested_at", "ts", "cluster_id", "app"),
                      "call_id")
    return with_revision(c, sync_log).select("call_id", "ts", "cluster_id", "app", "revision",
                                             "deployed_at")


def cost_by_revision(calls: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Per (cluster_id, app, revision): calls, failure rate, cost and p95 latency."""
    c = distinct_calls(calls, "ts", "cluster_id", "app", "latency_ms")
    r = with_revision(c, sync_log)
    g = r.groupBy("cluster_id", "app", "revision").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures"),
        F.sum("cost").alias("cost"), percentile_disc("latency_ms", 0.95).alias("p95_ms"))
    return g.select("cluster_id", "app", "revision", "calls",
                    (F.col("failures") / F.col("calls")).alias("failure_rate"), "cost", "p95_ms")


def latency_model(calls: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per model, least squares latency_ms ~ 1 + prompt_tokens + completion_tokens.

    Only population moments are aggregated (map-side, numerically stable),
    and the 2×2 normal equations of the centred problem are solved in
    closed form, so the fit is one pass whatever the call volume.
    """
    c = (distinct_calls(calls, "latency_ms")
         .filter((F.col("status") == "ok") & F.col("latency_ms").isNotNull()
                 & F.col("prompt_tokens").isNotNull() & F.col("completion_tokens").isNotNull())
         .select("model", F.col("latency_ms").cast("double").alias("y"),
                 F.col("prompt_tokens").cast("double").alias("a"),
                 F.col("completion_tokens").cast("double").alias("b")))
    m = c.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("y").alias("my"), F.avg("a").alias("ma"),
        F.avg("b").alias("mb"), F.var_pop("a").alias("vaa"), F.var_pop("b").alias("vbb"),
        F.covar_pop("a", "b").alias("vab"), F.covar_pop("a", "y").alias("vay"),
        F.covar_pop("b", "y").alias("vby"), F.var_pop("y").alias("vyy"))
    det = F.col("vaa") * F.col("vbb") - F.col("vab") * F.col("vab")
    m = m.withColumn("det", det).filter(
        (F.col("rows") >= min_rows) & (F.col("det") > F.lit(1e-9) * F.col("vaa") * F.col("vbb")))
    ba = (F.col("vay") * F.col("vbb") - F.col("vby") * F.col("vab")) / F.col("det")
    bb = (F.col("vby") * F.col("vaa") - F.col("vay") * F.col("vab")) / F.col("det")
    m = m.withColumn("ba", ba).withColumn("bb", bb)
    intercept = F.col("my") - F.col("ba") * F.col("ma") - F.col("bb") * F.col("mb")
    r2 = F.when(F.col("vyy") > 0,
                (F.col("ba") * F.col("vay") + F.col("bb") * F.col("vby")) / F.col("vyy"))
    return m.select("model", intercept.alias("intercept"), F.col("ba").alias("per_prompt_token"),
                    F.col("bb").alias("per_completion_token"), r2.alias("r2"), "rows")


def first_line(col: str):
    """Text before the first line break, without surrounding white space."""
    head = F.regexp_extract(F.col(col), r"^([^\r\n]*)", 1)
    return F.regexp_replace(head, r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")


def top_error_messages(calls: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent first lines of error text per application."""
    c = (earliest_copy(calls.select("call_id", "ingested_at", "cluster_id", "app", "error")
                       .filter(F.col("error").isNotNull()), "call_id"))
    counts = (c.groupBy("cluster_id", "app", first_line("error").alias("message"))
              .agg(F.count(F.lit(1)).alias("calls")))
    ranked = top_per_key(counts, ["cluster_id", "app"],
                         [F.col("calls").desc(), F.col("message").asc()], k, "rank")
    return ranked.select("cluster_id", "app", F.col("rank").cast("int"), "message", "calls")


def model_cost_share(calls: DataFrame) -> DataFrame:
    """Per (cluster_id, app, model): calls, token cost and that model's share
    of the application's token cost (NULL for unpriced models or when the
    application has no priced cost)."""
    c = distinct_calls(calls, "cluster_id", "app")
    g = c.groupBy("cluster_id", "app", "model").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("cost").alias("cost"))
    w = Window.partitionBy("cluster_id", "app")
    total = F.sum("cost").over(w)
    return g.select("cluster_id", "app", "model", "calls", "cost",
                    F.try_divide(F.col("cost").cast("double"),
                                 F.when(total != 0, total).cast("double")).alias("cost_share"))


def canary_latency_distribution(calls: DataFrame) -> DataFrame:
    """Latency histograms of canary and stable calls per application, in
    power-of-two buckets [2^k, 2^(k+1)) ms (0 ms in its own bucket), with each
    bucket's share of its track, to see where a failing canary is slower.

    The bucket is the bit length of the latency, exact for every integer.
    """
    c = (distinct_calls(calls, "cluster_id", "app", "track", "latency_ms")
         .filter(F.col("track").isin("canary", "stable") & F.col("latency_ms").isNotNull()))
    bits = F.length(F.bin("latency_ms")) - 1
    zero = F.col("latency_ms") <= 0
    lo = F.when(zero, F.lit(0)).otherwise(F.pow(F.lit(2), bits).cast("bigint"))
    hi = F.when(zero, F.lit(1)).otherwise(F.pow(F.lit(2), bits + 1).cast("bigint"))
    g = c.groupBy("cluster_id", "app", "track", lo.alias("bucket_lo_ms"), hi.alias("bucket_hi_ms")).agg(
        F.count(F.lit(1)).alias("calls"))
    per_track = Window.partitionBy("cluster_id", "app", "track")
    return g.withColumn("share", F.col("calls") / F.sum("calls").over(per_track))
