"""Cost forecast per cluster and namespace from daily cost history.

A series runs from its first day with cost to the last day of the whole
history; days without samples cost nothing. One aggregation sums it up, the
least-squares line through its days is solved in closed form, and the next days
are projected from it, never below zero. A series of one day is projected flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.cost import daily_cost


def cost_forecast(usage: DataFrame, clusters: DataFrame, horizon_days: int = 7,
                  unique: bool = False) -> DataFrame:
    """Forecast daily cost for the ``horizon_days`` after the history's last day."""
    d = daily_cost(usage, clusters, unique).filter(F.col("namespace").isNotNull())
    m = d.groupBy("cluster_id", "namespace").agg(
        F.min("day").alias("first_day"), F.sum(F.col("cost").cast("double")).alias("total"),
        F.sum(F.col("cost").cast("double") * F.datediff("day", F.lit("1970-01-01"))).alias("moment"))
    m = m.withColumn("last_day", d.agg(F.max("day")).scalar())
    n = F.col("history_days").cast("double")
    middle = (F.unix_date("first_day") + F.unix_date("last_day")) / 2.0
    m = m.withColumn("history_days", (F.datediff("last_day", "first_day") + 1).cast("long"))
    slope = F.when(n > 1, 12 * (F.col("moment") - middle * F.col("total")) / (n * (n * n - 1))).otherwise(0.0)
    m = m.withColumn("slope", slope).withColumn(
        "intercept", F.col("total") / n - F.col("slope") * middle)
    future = m.withColumn("day", F.explode(F.sequence(F.date_add("last_day", 1),
                                                      F.date_add("last_day", horizon_days))))
    value = F.col("intercept") + F.col("slope") * F.unix_date("day").cast("double")
    return future.select("cluster_id", "namespace", "day",
                         F.greatest(F.round(value), F.lit(0.0)).cast("bigint").alias("forecast_cost"),
                         "slope", "history_days")
