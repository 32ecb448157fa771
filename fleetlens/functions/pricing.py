"""Prices and cost expressions, all in integer nano-USD so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast

# Token prices in nano-USD per token: model -> (input, output). Other models,
# such as embedding models, are unpriced.
MODEL_PRICES = {
    "small": (100, 400),
    "large": (1000, 4000),
}

# Monthly NAT prices in nano-USD by NAT mode.
NAT_MONTHLY_PRICES = {
    "instance": 1_500_000_000,
    "gateway": 32_000_000_000,
    "none": 0,
}


def usage_terms(duration: Column, used: Column, requested: Column, price: Column) -> Column:
    """duration × max(request, use) × price; the larger known value is billed
    (greatest skips NULL) and a term with neither value is 0."""
    return duration * F.coalesce(F.greatest(requested, used), F.lit(0)) * price


def priced_samples(usage: DataFrame, clusters: DataFrame) -> DataFrame:
    """Usage rows with their cluster's prices and ``cpu_cost``/``mem_cost``.

    Samples without a positive duration, or of a cluster without a row, are
    left out (inner join). The price side has one row per cluster and is
    broadcast after its size is checked.
    """
    prices = clusters.select("cluster_id", "cpu_price", "mem_price")
    kept = usage.filter(F.col("duration_s") > 0)
    joined = kept.join(sized_broadcast(prices), "cluster_id")
    return (joined
            .withColumn("cpu_cost", usage_terms(F.col("duration_s"), F.col("cpu_m"),
                                                F.col("req_cpu_m"), F.col("cpu_price")))
            .withColumn("mem_cost", usage_terms(F.col("duration_s"), F.col("mem_mi"),
                                                F.col("req_mem_mi"), F.col("mem_price")))
            .withColumn("cost", F.col("cpu_cost") + F.col("mem_cost")))


def normalized_model(col: str = "model") -> Column:
    return F.lower(F.trim(F.col(col)))


def _price_of(model: Column, index: int) -> Column:
    expr = None
    for name, prices in MODEL_PRICES.items():
        expr = (F.when(model == name, F.lit(prices[index])) if expr is None
                else expr.when(model == name, F.lit(prices[index])))
    return expr


def call_cost(model: Column, prompt_tokens: Column, completion_tokens: Column) -> Column:
    """prompt × input price + completion × output price; NULL when the model
    is unpriced or a token count is missing, never 0."""
    return (prompt_tokens.cast("bigint") * _price_of(model, 0)
            + completion_tokens.cast("bigint") * _price_of(model, 1))


def is_priced(model: Column) -> Column:
    return model.isin(*MODEL_PRICES)


def normalized_calls(calls: DataFrame) -> DataFrame:
    """Model and status trimmed and lower-cased, with ``failed`` and ``cost``."""
    out = (calls.withColumn("model", normalized_model("model"))
           .withColumn("status", F.lower(F.trim(F.col("status")))))
    return (out.withColumn("failed", F.col("status") != "ok")
            .withColumn("cost", call_cost(F.col("model"), F.col("prompt_tokens"),
                                          F.col("completion_tokens"))))
