"""Keep one row per key.

``row_number() = 1`` over a key lets Spark plan a partial group limit before
the shuffle, so repeated copies are thinned out map-side and only one row per
key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str | Column],
                  order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order``."""
    return top_per_key(df, keys, order, 1).drop("_rank")


def top_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                k: int, rank_col: str = "_rank") -> DataFrame:
    """The first ``k`` rows of each key by ``order``, numbered in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def null_count(df: DataFrame) -> Column:
    """How many of the row's columns are NULL."""
    total = F.lit(0)
    for c in df.columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def earliest_copy(df: DataFrame, key: str, ingested: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the copy ingested first (redeliveries arrive later);
    among copies ingested at the same time, the most complete one."""
    return first_per_key(df, [key], [F.col(ingested).asc_nulls_last(), null_count(df).asc()])


def app_key(name: Column | str = "name") -> Column:
    """Application names compare trimmed and lower-cased."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(col))
