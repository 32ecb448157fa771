"""Time-bounded window helpers that stay balanced when one key is hot.

A window partitioned only by an entity puts all of that entity's rows in one
task. When the frame is bounded in time, the rows can be split into time
buckets as wide as the frame: a row is evaluated in its own bucket, and a copy
of it is added to the next bucket as context. Each task then holds at most two
buckets of one key, whatever the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_window(df: DataFrame, keys: Sequence[str], ts: str, span_us: int,
                    totals: dict[str, Column]) -> DataFrame:
    """For every row, sums over the rows of its key with time in
    ``[ts - span_us, ts]`` (microseconds, both ends included, itself too).

    ``totals`` maps new column names to the integer columns to sum. Every row
    adds its value at its own time and takes it back once the span is over, so
    one running sum serves all rows, however many share a span.
    """
    t = F.unix_micros(F.col(ts))
    base = (df.withColumn("_t", t).withColumn("_bucket", F.floor(F.col("_t") / F.lit(span_us)))
            .withColumns({name: value.cast("long") for name, value in totals.items()}))
    targets = base.withColumn("_target", F.lit(True))
    context = (base.withColumn("_bucket", F.col("_bucket") + 1)
               .withColumn("_target", F.lit(False)))
    over = context.withColumn("_t", F.col("_t") + span_us + 1).withColumns(
        {name: -F.col(name) for name in totals})
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_t")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = targets.unionByName(context).unionByName(over).withColumns(
        {name: F.sum(name).over(w) for name in totals})
    return out.filter(F.col("_target")).drop("_t", "_bucket", "_target")


def trailing_distinct(df: DataFrame, keys: Sequence[str], ts: str, item: str, span_us: int,
                      name: str) -> DataFrame:
    """For every row, how many different ``item`` values the rows of its key have with time
    in ``[ts - span_us, ts]`` (microseconds, both ends included, its own too).

    Each sighting of an item counts until the item's next one, or until the span is over, so
    at any time an item counts once at most and a running sum serves all rows. No pairs
    of rows are made, and no task holds more than two spans of one key.
    """
    t = F.unix_micros(F.col(ts))
    sightings = df.select(*keys, item, t.alias("_t")).distinct()
    following = Window.partitionBy(*keys, item).orderBy("_t")
    until = F.least(F.col("_t") + span_us + 1, F.lead("_t").over(following))
    steps = sightings.withColumn("_until", until)
    bucket = F.floor(F.col("_t") / F.lit(span_us))
    steps = steps.withColumn("_bucket", F.explode(F.array(bucket, bucket + 1))).select(
        *keys, "_bucket", F.explode(F.array(
            F.struct(F.col("_t").alias("t"), F.lit(1).alias("step")),
            F.struct(F.col("_until").alias("t"), F.lit(-1).alias("step")))).alias("_s"))
    steps = steps.groupBy(*keys, "_bucket", F.col("_s.t").alias("_t")).agg(F.sum("_s.step").alias("_step"))
    rows = df.withColumn("_t", t).withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_t")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    both = (rows.withColumn("_target", F.lit(True))
            .unionByName(steps.withColumn("_target", F.lit(False)), allowMissingColumns=True))
    counted = both.withColumn(name, F.coalesce(F.sum("_step").over(w), F.lit(0)))
    return counted.filter("_target").drop("_t", "_bucket", "_target", "_step")
